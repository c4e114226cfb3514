"""Reading API response bodies: validity, status, messages and series.

A body is parsed with the declared response schema; unknown fields are
ignored. Measures come from each series' first observation only, and a later
usable series of the same measure wins over an earlier one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagegrid import schemas
from wagegrid.functions.codes import series_measure
from wagegrid.functions.values import parse_value

MEASURES = ["employment", "mean_wage", "median_wage"]

# Longer texts are checked without a variant, whose size Spark limits to 128 MiB;
# a variant of short elements takes several times the bytes of its text.
VARIANT_TEXT_BYTES = 16 << 20


def _marked(text: Column) -> Column:
    """The text as the first of two elements, its own hash the second.

    Parsers stop after the first JSON value. Only when the whole text is one value
    does its hash follow as the second element."""
    return F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]"))


def _is_long(text: Column) -> Column:
    return F.octet_length(text) > VARIANT_TEXT_BYTES


def parse_marked(text: Column) -> Column:
    """The marked text as a variant; null when it is too long for one."""
    return F.when(~_is_long(text), F.try_parse_json(_marked(text)))


def whole_value(marked: Column, text: Column) -> Column:
    """True when ``text``, of which ``marked`` is from parse_marked, is JSON."""
    parts = F.from_json(_marked(text), "array<string>")
    is_whole = F.when(_is_long(text), (F.size(parts) == 2) & (F.get(parts, F.lit(1)) == F.xxhash64(text).cast("string")))
    return F.coalesce(is_whole.otherwise(F.try_variant_get(marked, "$[1]", "bigint") == F.xxhash64(text)), F.lit(False))


def marked_status(marked: Column, text: Column) -> Column:
    """Top-level status text of a body parsed by parse_marked."""
    return (F.when(_is_long(text), F.from_json(text, "status string")["status"])
            .otherwise(F.try_variant_get(marked, "$[0].status", "string")))


def is_valid_json(text: Column) -> Column:
    """True when the whole text is one JSON value; false for null."""
    return whole_value(parse_marked(text), text)


def is_json_object(text: Column) -> Column:
    """True when the text is non-null JSON whose top level is an object."""
    return F.coalesce(text.rlike(r"^\s*\{") & is_valid_json(text), F.lit(False))


def parse_body(text: Column) -> Column:
    """The body as a struct of the declared response schema."""
    return F.from_json(text, schemas.RESPONSE_BODY)


def status_of(text: Column) -> Column:
    """Top-level status text of a body; null when absent or not JSON."""
    marked = parse_marked(text)
    return F.when(whole_value(marked, text), marked_status(marked, text))


def succeeded(text: Column) -> Column:
    """The body is a JSON object whose status is exactly REQUEST_SUCCEEDED."""
    return F.coalesce(is_json_object(text)
                      & (status_of(text) == schemas.REQUEST_SUCCEEDED), F.lit(False))


def refused(text: Column) -> Column:
    """The body is valid JSON with status REQUEST_NOT_PROCESSED."""
    return F.coalesce(is_valid_json(text)
                      & (status_of(text) == schemas.REQUEST_NOT_PROCESSED), F.lit(False))


def series_of(text: Column) -> Column:
    """The Results.series array of a body (null when absent)."""
    return parse_body(text)["Results"]["series"]


def message_text(text: Column) -> Column:
    """The message strings joined with '; ' in order."""
    return F.array_join(parse_body(text)["message"], "; ")


def series_first_values(series: Column) -> Column:
    """Per series, in order: its measure and its first observation's parsed
    value. Later observations are never read."""
    return F.transform(series, lambda s: F.struct(
        series_measure(s["seriesID"]).alias("measure"),
        parse_value(F.get(s["data"], 0)["value"]).alias("value")))


def last_usable(firsts: Column, measure: str) -> Column:
    """Value of the last series of a measure whose value is usable."""
    usable = F.filter(firsts, lambda x: (x["measure"] == measure) & x["value"].isNotNull())
    return F.try_element_at(usable, F.lit(-1))["value"]


def measures_of_series(series: Column) -> dict[str, Column]:
    firsts = series_first_values(series)
    return {m: last_usable(firsts, m) for m in MEASURES}


def measures_of_body(text: Column) -> dict[str, Column]:
    """Employment, mean and median wage read from a body's series."""
    return measures_of_series(series_of(text))


def as_wage(x: Column) -> Column:
    """A double wage as an exact decimal, null when it cannot be held."""
    return x.try_cast("decimal(30,12)")
