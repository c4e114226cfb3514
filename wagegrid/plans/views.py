"""The tables and both report views exposed to ad hoc Spark SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagegrid.operators import reports

LEVEL_SUMMARY_FOR_YEAR = "SELECT * FROM v_salary_summary_by_level WHERE data_year = :year"


def register_views(spark: SparkSession, state: DataFrame, dim: DataFrame, log: DataFrame) -> None:
    """Register the five named views over the given tables."""
    current = reports.current_salary_snapshot(dim, state)
    state.createOrReplaceTempView("scm_salary_data")
    dim.createOrReplaceTempView("occupation_definitions")
    log.createOrReplaceTempView("data_refresh_log")
    current.createOrReplaceTempView("v_current_salary_data")
    reports.level_wage_summary(current).createOrReplaceTempView("v_salary_summary_by_level")


def level_summary_for_latest_year(spark: SparkSession, state: DataFrame) -> DataFrame:
    """The summary view for the latest available year, with the year bound
    as a parameter rather than pasted into the SQL text."""
    year = reports.latest_available_year(state).first()["latest_year"]
    return spark.sql(LEVEL_SUMMARY_FOR_YEAR, args={"year": year})
