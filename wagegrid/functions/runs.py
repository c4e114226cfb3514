"""Run outcome, run duration and the retention cutoff."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def refresh_status(error_count: Column, successful: Column) -> Column:
    """success without errors, else partial when anything succeeded, else failed."""
    return (F.when(error_count == 0, F.lit("success"))
            .when(successful > 0, F.lit("partial"))
            .otherwise(F.lit("failed")))


def refresh_duration_seconds(started: Column, finished: Column) -> Column:
    """Elapsed seconds rounded half up to two places, then to an integer
    (2.496 s gives 3); null when the fetch did not finish."""
    micros = F.timestamp_diff("MICROSECOND", started, finished)
    secs = (micros.cast("decimal(20,0)") / F.lit(1000000).cast("decimal(7,0)"))
    return F.round(F.round(secs, 2), 0).cast("int")


def retention_cutoff(as_of_year: int, years: int = 5) -> int:
    """First year kept: the current year minus ``years``."""
    return as_of_year - years


def retention_message(cutoff: int) -> str:
    return f"Cleaned data older than {cutoff}"
