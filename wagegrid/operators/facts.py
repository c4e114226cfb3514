"""The stored fact table: its reduced state, its rules and its audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagegrid import schemas
from wagegrid.functions import codes, responses, wages
from wagegrid.operators.common import count_distinct_rows, mismatch_array, reasons_array

FACT_COLUMNS = schemas.FACT_COLUMNS

# Order in which rows of one key compete in the fact state: latest update,
# then latest creation, then available, then the greatest measures and raw
# text; the remaining columns only make the choice deterministic.
STATE_PRECEDENCE = [
    "updated_date", "created_date", "data_available", "employment",
    "median_wage", "mean_wage", "raw_api_response", "median_hourly",
    "mean_hourly", "wage_ratio", "wage_distribution",
    "bls_employment_series_id", "bls_median_wage_series_id",
    "bls_mean_wage_series_id"]


def fact_state(facts: DataFrame, columns: list[str] = FACT_COLUMNS) -> DataFrame:
    """One row per (occupation_code, data_year): the state other jobs start
    from, with its key and the wanted ``columns``.

    Rows without a code or year are left out. A single partial aggregation
    of ``max(struct(...))`` picks the winning row, so a key with many rows is
    reduced map-side before the shuffle; exact copies cannot change the
    result. Values are kept as stored, stale or invalid ones included.

    Rows compete up to the last wanted column only, which gives the same
    values: reports of availability or annual wages never read the raw text.
    """
    rows = facts.filter(F.col("occupation_code").isNotNull() & F.col("data_year").isNotNull())
    last = max(k for k, c in enumerate(STATE_PRECEDENCE) if c in columns)
    best = F.max(F.struct(*[F.col(c) for c in STATE_PRECEDENCE[:last + 1]])).alias("_best")
    reduced = rows.groupBy(*schemas.FACT_KEY).agg(best)
    return reduced.select(*[
        F.col(c) if c in schemas.FACT_KEY else F.col(f"_best.{c}").alias(c)
        for c in FACT_COLUMNS if c in schemas.FACT_KEY or c in columns])


SERIES_IDS = ["bls_employment_series_id", "bls_median_wage_series_id", "bls_mean_wage_series_id"]


def range_rules() -> list[tuple[Column, str]]:
    """Rules that the stored types of a fact set. Each rounds first, half away
    from zero, to the stored scale."""

    def over(c: str, scale: int, limit: float) -> Column:
        # A value too large for the decimal is compared as it is.
        return F.coalesce(F.abs(F.round(F.col(c).try_cast("decimal(38,6)"), scale)) >= F.lit(limit),
                          F.abs(F.col(c).cast("double")) >= F.lit(limit))

    employment = F.round(F.col("employment").cast("double"), 0)
    return [
        ((employment < -(2 ** 31)) | (employment > 2 ** 31 - 1), "employment_range"),
        (over("median_wage", 2, 1e8) | over("mean_wage", 2, 1e8), "wage_range"),
        (over("median_hourly", 2, 1e6) | over("mean_hourly", 2, 1e6), "hourly_range"),
        (over("wage_ratio", 4, 100), "ratio_range"),
        (F.greatest(*[F.coalesce(F.length(c), F.lit(0)) for c in SERIES_IDS])
         > schemas.SERIES_ID_MAX_LEN, "series_id_too_long")]


def fact_rule_reasons(df: DataFrame, dim_codes: DataFrame, raw_is_json: bool = False) -> DataFrame:
    """Adds ``reasons``: every rule of the fact table the row breaks.

    The row may carry stored types or unrounded candidate values (doubles and
    wide decimals) from a refresh. ``raw_is_json`` says that every non-null raw
    response already parsed as JSON (true of processed records, whose raw text is
    a body accepted as a JSON object), which spares a second parse.
    """
    known = dim_codes.select("occupation_code").distinct().withColumn("_known", F.lit(True))
    rows = df.join(known, "occupation_code", "left")
    code, year = F.col("occupation_code"), F.col("data_year")
    reasons = reasons_array(
        (code.isNull() | (code == ""), "null_code"),
        (F.length(code) > schemas.CODE_MAX_LEN, "code_too_long"),
        (year.isNull() | (year < schemas.YEAR_MIN) | (year > schemas.YEAR_MAX), "bad_year"),
        *range_rules(),
        (F.col("wage_distribution").isNotNull()
         & ~F.col("wage_distribution").isin(schemas.SKEW_LABELS), "bad_label"),
        (F.lit(False) if raw_is_json else
         F.col("raw_api_response").isNotNull()
         & ~responses.is_valid_json(F.col("raw_api_response")), "bad_json"),
        (F.col("_known").isNull(), "unknown_occupation"),
    )
    return rows.withColumn("reasons", reasons).drop("_known")


def fact_rejects(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Stored fact rows (copies once) that break a rule, with every reason."""
    checked = fact_rule_reasons(facts.distinct(), dim)
    return (checked.filter(F.size("reasons") > 0)
            .select("occupation_code", "data_year", "updated_date", "reasons"))


def orphan_facts(state: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact rows whose code, compared exactly, is absent from the dimension."""
    return (state.join(dim.select("occupation_code"), "occupation_code", "left_anti")
            .select("occupation_code", "data_year", "data_available"))


def duplicate_fact_keys(facts: DataFrame) -> DataFrame:
    """Keys of the stored table held by more than one row, copies counting."""
    counted = count_distinct_rows(facts, schemas.FACT_KEY, FACT_COLUMNS)
    return (counted.filter(F.col("row_count") > 1)
            .select("occupation_code", "data_year",
                    F.col("row_count").cast("bigint"),
                    F.col("distinct_rows").cast("bigint")))


def derived_field_audit(state: DataFrame) -> DataFrame:
    """Rows whose hourly wages, ratio or label disagree with values
    recomputed from the stored annual wages."""
    med, mean = F.col("median_wage"), F.col("mean_wage")
    mism = mismatch_array([
        ("median_hourly", F.col("median_hourly"), wages.hourly_wage(med)),
        ("mean_hourly", F.col("mean_hourly"), wages.hourly_wage(mean)),
        ("wage_ratio", F.col("wage_ratio"), wages.wage_ratio(mean, med)),
        ("wage_distribution", F.col("wage_distribution"), wages.wage_distribution(mean, med)),
    ])
    return (state.select("occupation_code", "data_year", mism.alias("mismatched"))
            .filter(F.size("mismatched") > 0))


def series_id_audit(state: DataFrame) -> DataFrame:
    """Rows whose series ids differ, exactly, from those built from the code."""
    code = F.col("occupation_code")
    mism = mismatch_array([
        ("bls_employment_series_id", F.col("bls_employment_series_id"),
         codes.employment_series_id(code)),
        ("bls_median_wage_series_id", F.col("bls_median_wage_series_id"),
         codes.median_wage_series_id(code)),
        ("bls_mean_wage_series_id", F.col("bls_mean_wage_series_id"),
         codes.mean_wage_series_id(code)),
    ])
    return (state.select("occupation_code", "data_year", mism.alias("mismatched"))
            .filter(F.size("mismatched") > 0))


def raw_response_audit(state: DataFrame) -> DataFrame:
    """Available rows whose stored measures disagree with their stored raw
    response re-read by the ingestion rules, or whose raw text is not JSON."""
    rows = state.filter(F.col("data_available") & F.col("raw_api_response").isNotNull())
    raw = F.col("raw_api_response")
    m = {k: F.when(responses.is_valid_json(raw), v)
         for k, v in responses.measures_of_body(raw).items()}
    mism = reasons_array(
        (~responses.is_valid_json(raw), "bad_json"),
        (~F.col("employment").cast("double").eqNullSafe(F.round(m["employment"], 0)),
         "employment"),
        (~F.col("mean_wage").eqNullSafe(F.round(responses.as_wage(m["mean_wage"]), 2)),
         "mean_wage"),
        (~F.col("median_wage").eqNullSafe(F.round(responses.as_wage(m["median_wage"]), 2)),
         "median_wage"),
    )
    return (rows.select("occupation_code", "data_year", mism.alias("mismatched"))
            .filter(F.size("mismatched") > 0))
