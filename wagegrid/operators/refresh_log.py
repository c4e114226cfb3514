"""Reports and rules over the refresh log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagegrid import schemas
from wagegrid.operators.common import reasons_array

LATEST_REFRESH_COLUMNS = [
    "refresh_date", "data_year", "occupation_set", "occupations_requested",
    "occupations_successful", "refresh_status", "error_count"]


def latest_refresh(log: DataFrame) -> DataFrame:
    """The newest log row (null dates oldest, ties by the greater id) in seven
    columns; no row for an empty log. Planned as a top-1."""
    rows = log.distinct()
    top = rows.orderBy(F.col("refresh_date").desc_nulls_last(), F.col("id").desc_nulls_last())
    return top.limit(1).select(*LATEST_REFRESH_COLUMNS)


def refresh_log_rejects(log: DataFrame) -> DataFrame:
    """Distinct log rows that break the log's rules, with every reason."""
    required = ["id", "occupation_set", "occupations_requested",
                "occupations_successful", "api_calls_made"]
    year = F.col("data_year")
    reasons = reasons_array(
        (F.col("refresh_status").isNotNull()
         & ~F.col("refresh_status").isin(schemas.REFRESH_STATUSES), "bad_status"),
        (~F.coalesce(F.col("occupation_set").isin(schemas.OCCUPATION_SETS), F.lit(False)),
         "bad_set"),
        (year.isNull() | (year < schemas.YEAR_MIN) | (year > schemas.YEAR_MAX), "bad_year"),
        (F.greatest(*[F.col(c).isNull() for c in required]), "missing_required"),
    )
    return (log.distinct().select("id", "refresh_date", "refresh_status", reasons.alias("reasons"))
            .filter(F.size("reasons") > 0))


def refresh_history_by_year(log: DataFrame) -> DataFrame:
    """Per data year: runs by outcome, the last refresh and request totals."""
    st = F.col("refresh_status")

    def count_if(cond):
        return F.count(F.when(cond, 1))

    return log.distinct().groupBy("data_year").agg(
        F.count(F.lit(1)).alias("runs"),
        count_if(st == "success").alias("success_runs"),
        count_if(st == "partial").alias("partial_runs"),
        count_if(st == "failed").alias("failed_runs"),
        count_if(st.isNull() | ~st.isin(schemas.REFRESH_STATUSES)).alias("other_runs"),
        F.max("refresh_date").alias("last_refresh"),
        F.sum("occupations_requested").cast("bigint").alias("total_requested"),
        F.sum("occupations_successful").cast("bigint").alias("total_successful"))
