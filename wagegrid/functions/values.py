"""Parsing observation values and rounding numbers to the stored scale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagegrid.functions.codes import trim_space

# Characters a numeric value may consist of after trimming.
NUMERIC_TEXT = r"^[0-9eE+.\-]+$"


def parse_value(text: Column) -> Column:
    """Observation text to a double: trimmed, only digits, e, E, +, - and .,
    and a finite number; anything else (``-``, empty, ``1,234``, ``n/a``,
    ``Inf``, hex) is null."""
    t = trim_space(text)
    num = t.try_cast("double")
    finite = num.isNotNull() & ~F.isnan(num) & (F.abs(num) != F.lit(float("inf")))
    return F.when(t.rlike(NUMERIC_TEXT) & finite, num)


def as_decimal(x: Column, precision: int = 24, scale: int = 6) -> Column:
    """A double as an exact decimal (its shortest decimal form); null when
    it does not fit."""
    return x.try_cast(f"decimal({precision},{scale})")


def round_half_up(x: Column, scale: int) -> Column:
    """Round half away from zero; on decimals this is exact."""
    return F.round(x, scale)
