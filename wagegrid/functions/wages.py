"""Hourly wages, the mean-to-median ratio and the skew label.

Quotients are taken on exact decimals and rounded half away from zero, so
that a stored value equals the exact quotient rounded; the label compares
the unrounded ratio strictly, so a ratio shown as 1.1500 may carry either
of two labels.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagegrid import schemas
from wagegrid.functions.values import as_decimal


def hourly_wage(annual: Column, out_type: str = "decimal(18,2)") -> Column:
    """Annual wage / 2080, rounded half up to two places; null stays null."""
    q = as_decimal(annual, 30, 12) / F.lit(schemas.HOURS_PER_YEAR)
    return F.round(q, 2).try_cast(out_type)


def wage_ratio_exact(mean: Column, median: Column) -> Column:
    """mean / median when both exist and median > 0: exact where both are
    decimals of 20 digits, 6 of them after the point, else the doubles'."""
    top, bottom = as_decimal(mean, 20, 6), as_decimal(median, 20, 6)
    fits = (top.cast("double") == mean.cast("double")) & (bottom.cast("double") == median.cast("double"))
    quotient = mean.cast("double") / F.nullif(median.cast("double"), F.lit(0.0))
    return F.when(mean.isNotNull() & (median > 0),
                  F.when(fits, top / F.nullif(bottom, F.lit(0).cast("decimal(20,6)")))
                  .otherwise(quotient.try_cast("decimal(38,12)")))


def wage_ratio(mean: Column, median: Column, out_type: str = "decimal(20,4)") -> Column:
    """mean / median rounded half up to four places, else null."""
    return F.round(wage_ratio_exact(mean, median), 4).try_cast(out_type)


def wage_distribution(mean: Column, median: Column) -> Column:
    """Skew label of the unrounded ratio; a null ratio gives null."""
    r = wage_ratio_exact(mean, median)
    return (F.when(r > F.lit(schemas.RIGHT_SKEW_ABOVE).cast("decimal(4,2)"),
                   F.lit(schemas.RIGHT_SKEWED))
            .when(r < F.lit(schemas.LEFT_SKEW_BELOW).cast("decimal(4,2)"),
                  F.lit(schemas.LEFT_SKEWED))
            .when(r.isNotNull(), F.lit(schemas.SYMMETRIC)))
