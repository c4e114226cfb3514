"""Reports over the fact state and the dimension.

"Current" is the latest year holding an available fact, over the whole
table; it is planned as an uncorrelated scalar subquery evaluated once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagegrid.functions import codes
from wagegrid.operators.common import global_row_number

SNAPSHOT_FACT_COLUMNS = [
    "data_year", "employment", "median_wage", "mean_wage", "median_hourly",
    "wage_ratio", "wage_distribution", "data_available"]
DIMENSION_REPORT_COLUMNS = [
    "occupation_code", "occupation_name", "occupation_category",
    "occupation_level", "scm_function"]
SUMMARY_COLUMNS = [
    "occupation_count", "total_employment", "avg_median_wage",
    "min_median_wage", "max_median_wage", "stddev_median_wage"]


def available_rows(state: DataFrame, year: int | None = None) -> DataFrame:
    """Available fact rows, optionally of one year (pruned at the scan)."""
    rows = state.filter(F.col("data_available"))
    if year is not None:
        rows = rows.filter(F.col("data_year") == year)
    return rows.select("occupation_code", "data_year", "employment", "median_wage", "mean_wage")


def latest_available_year(state: DataFrame) -> DataFrame:
    """One row: the greatest year with an available fact, or null."""
    return (state.filter(F.col("data_available"))
            .agg(F.max("data_year").cast("int").alias("latest_year")))


def latest_year_value(state: DataFrame) -> Column:
    """The latest available year as a scalar-subquery column."""
    return latest_available_year(state).scalar()


def data_exists(state: DataFrame, year: int) -> DataFrame:
    """Exactly one row: available facts of ``year`` and a 0/1 flag."""
    n = F.count(F.lit(1)).alias("record_count")
    counted = state.filter(F.col("data_available") & (F.col("data_year") == year)).agg(n)
    return counted.select(
        F.col("record_count").cast("bigint"),
        F.when(F.col("record_count") > 0, 1).otherwise(0).cast("int").alias("exists_flag"))


def current_salary_snapshot(dim: DataFrame, state: DataFrame) -> DataFrame:
    """Every occupation with its facts of the latest available year, or with
    null facts when it has no fact at all.

    Equivalent to filtering a full left join on ``year = latest or year is
    null``, but only the latest year's facts and the fact codes are read:
    occupations with facts in that year join them, occupations without any
    fact come from an anti join, and those with facts only in other years
    drop out. Fact columns that ``state`` leaves out are left out here too.
    """
    latest = latest_year_value(state)
    fact_cols = [c for c in SNAPSHOT_FACT_COLUMNS if c in state.columns]
    facts_y = state.filter(F.col("data_year") == latest).select("occupation_code", *fact_cols)
    dim_cols = dim.select(*DIMENSION_REPORT_COLUMNS)
    with_facts = dim_cols.join(facts_y, "occupation_code", "inner")
    never_loaded = dim_cols.join(state.select("occupation_code"), "occupation_code", "left_anti")
    nulls = [F.lit(None).cast(state.schema[c].dataType).alias(c) for c in fact_cols]
    never_loaded = never_loaded.select(*DIMENSION_REPORT_COLUMNS, *nulls)
    return with_facts.select(*DIMENSION_REPORT_COLUMNS, *fact_cols).unionByName(never_loaded)


def wage_summary(rows: DataFrame, group: list[str]) -> DataFrame:
    """Per group: row count (null medians included), employment sum, and the
    half-up average, minimum, maximum and population deviation of non-null
    median wages. The average is not weighted by employment."""
    med = F.col("median_wage")
    return rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("occupation_count"),
        F.sum("employment").cast("bigint").alias("total_employment"),
        F.round(F.avg(med), 6).cast("decimal(14,6)").alias("avg_median_wage"),
        F.min(med).alias("min_median_wage"),
        F.max(med).alias("max_median_wage"),
        F.stddev_pop(med).alias("stddev_median_wage"))


def level_wage_summary(current: DataFrame) -> DataFrame:
    """Summary by level and year over available current rows."""
    return wage_summary(current.filter(F.col("data_available")),
                        ["occupation_level", "data_year"])


def joined_available(state: DataFrame, dim: DataFrame, dim_cols: list[str]) -> DataFrame:
    """Available facts of every year with dimension attributes (inner join)."""
    return (state.filter(F.col("data_available"))
            .join(dim.select("occupation_code", *dim_cols), "occupation_code", "inner"))


def level_summary_all_years(state: DataFrame, dim: DataFrame) -> DataFrame:
    return wage_summary(joined_available(state, dim, ["occupation_level"]),
                        ["occupation_level", "data_year"])


def function_wage_summary(state: DataFrame, dim: DataFrame) -> DataFrame:
    return wage_summary(joined_available(state, dim, ["scm_function"]),
                        ["scm_function", "data_year"])


def levels_by_wage(summary: DataFrame) -> DataFrame:
    """The level summary ranked by average median wage, highest first.

    The summary has one row per level and year, so a single ordered window
    over it is small."""
    order = Window.orderBy(F.col("avg_median_wage").desc_nulls_last(),
                           F.col("occupation_level").asc_nulls_last(),
                           F.col("data_year").asc_nulls_last())
    return summary.withColumn("sort_rank", F.row_number().over(order).cast("int"))


def current_by_wage(current: DataFrame) -> DataFrame:
    """Available current rows ranked by median wage, highest first, ties by
    code. The rank is computed without gathering the rows in one task."""
    rows = current.filter(F.col("data_available"))
    order = [F.col("median_wage").desc_nulls_last(), F.col("occupation_code").asc_nulls_last()]
    return global_row_number(rows, order)


def salary_with_names(state: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact rows of every year with their occupation names."""
    return (state.join(dim.select("occupation_code", "occupation_name"), "occupation_code")
            .select("occupation_code", "occupation_name", "data_year", "employment",
                    "median_wage", "mean_wage", "data_available"))


def recent_salary_rows(state: DataFrame, dim: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` most recently updated available rows with names; the
    sort column is not returned. Planned as a top-k, not a full sort."""
    rows = (state.filter(F.col("data_available"))
            .join(dim.select("occupation_code", "occupation_name"), "occupation_code"))
    order = [F.col("updated_date").desc_nulls_last(), F.col("occupation_code").asc(),
             F.col("data_year").asc()]
    top = rows.orderBy(*order).limit(limit)
    ranked = top.withColumn("sort_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("sort_rank", "occupation_name", "data_year", "employment",
                         "median_wage", "mean_wage", "data_available")


def top_wages_per_level(current: DataFrame, k: int = 5) -> DataFrame:
    """Per level, the ``k`` best-paid current occupations, ties by code.

    The rank filter is planned with a partial per-partition limit before the
    shuffle, so a level holding most rows sends only ``k`` rows per task."""
    rows = current.filter(F.col("data_available") & F.col("median_wage").isNotNull())
    w = Window.partitionBy("occupation_level").orderBy(
        F.col("median_wage").desc(), F.col("occupation_code").asc())
    ranked = rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("occupation_level", F.col("rank").cast("int"), "occupation_code",
                         "occupation_name", "median_wage")


def employment_share_by_level(current: DataFrame) -> DataFrame:
    """Each level's share of the total employment of available current rows."""
    per_level = (current.filter(F.col("data_available"))
                 .groupBy("occupation_level")
                 .agg(F.coalesce(F.sum("employment"), F.lit(0)).cast("bigint")
                      .alias("total_employment")))
    total = F.sum("total_employment").over(Window.partitionBy(F.lit(1)))
    return per_level.withColumn(
        "share", F.when(total != 0, F.col("total_employment") / total).cast("double"))


def skew_label_counts(state: DataFrame) -> DataFrame:
    """Per year, how many available occupations carry each stored label."""
    return (state.filter(F.col("data_available"))
            .groupBy("data_year", "wage_distribution")
            .agg(F.count(F.lit(1)).alias("occupations")))


def coverage_gaps(dim: DataFrame, state: DataFrame, first_year: int = 2012) -> DataFrame:
    """Active occupations and years from ``first_year`` through the latest
    available year that hold no available fact.

    Each active occupation generates its own years from the scalar latest
    year, and an anti join on the key removes the years that have data."""
    latest = latest_year_value(state)
    years = F.when(latest >= first_year, F.sequence(F.lit(first_year), latest))
    grid = (dim.filter(F.coalesce(F.col("is_active"), F.lit(False)))
            .select("occupation_code", F.explode(years).alias("data_year")))
    have = state.filter(F.col("data_available")).select("occupation_code", "data_year")
    return grid.join(have, ["occupation_code", "data_year"], "left_anti")


def gap_request_plan(gaps: DataFrame) -> DataFrame:
    """One request for each unbroken stretch of an occupation's missing years."""
    code = F.col("occupation_code")
    stretch = F.col("data_year") - F.row_number().over(Window.partitionBy("occupation_code").orderBy("data_year"))
    return (gaps.select("occupation_code", "data_year", stretch.alias("_stretch")).groupBy("occupation_code", "_stretch")
            .agg(F.min("data_year").alias("_first"), F.max("data_year").alias("_last"), F.count("*").cast("int").alias("missing_years"))
            .select("occupation_code", codes.employment_series_id(code).alias("employment_series_id"),
                    codes.median_wage_series_id(code).alias("median_wage_series_id"),
                    codes.mean_wage_series_id(code).alias("mean_wage_series_id"),
                    F.col("_first").cast("string").alias("startyear"), F.col("_last").cast("string").alias("endyear"), "missing_years"))
