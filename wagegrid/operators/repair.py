"""Finding facts that can be corrected or filled from responses already landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagegrid import schemas
from wagegrid.functions import codes, wages
from wagegrid.functions import responses as R
from wagegrid.functions.values import parse_value
from wagegrid.operators import responses
from wagegrid.operators.common import likely_in, mismatch_array, reasons_array
from wagegrid.operators.facts import range_rules

#: Columns that a repair may change.
REPAIRED = [c for c in schemas.FACT_COLUMNS if c not in (*schemas.FACT_KEY, "raw_api_response", "created_date", "updated_date")]


def repaired_facts(state: DataFrame, now: str) -> DataFrame:
    """The facts rebuilt from their own raw responses and codes.

    Measures are read again where the raw response is valid JSON with a series;
    hourly wages, ratio, label and series ids are built anew. Adds ``repaired``, the
    sorted names of the columns that changed, and ``refused``, the range rules that
    the new values break: such a row stays as stored.
    """
    raw, code = F.col("raw_api_response"), F.col("occupation_code")
    read = state.withColumn("_series", F.when(R.is_valid_json(raw), R.series_of(raw)))
    read = read.withColumn("_firsts", F.when(F.size("_series") > 0, R.series_first_values(F.col("_series"))))
    again = F.col("_firsts").isNotNull()
    found = {m: R.last_usable(F.col("_firsts"), m) for m in R.MEASURES}
    new = read.select(
        F.struct(*schemas.FACT_COLUMNS).alias("_old"), *schemas.FACT_KEY,
        F.when(again, F.round(found["employment"], 0)).otherwise(F.col("employment").cast("double")).alias("employment"),
        *[F.when(again, F.round(R.as_wage(found[m]), 2)).otherwise(F.col(m)).alias(m) for m in ("median_wage", "mean_wage")],
        F.when(again, F.coalesce(*found.values()).isNotNull()).otherwise(F.col("data_available")).alias("data_available"))
    median, mean = F.col("median_wage"), F.col("mean_wage")
    new = new.select(
        "*", wages.hourly_wage(median).alias("median_hourly"), wages.hourly_wage(mean).alias("mean_hourly"),
        wages.wage_ratio(mean, median).alias("wage_ratio"), wages.wage_distribution(mean, median).alias("wage_distribution"),
        codes.employment_series_id(code).alias("bls_employment_series_id"),
        codes.median_wage_series_id(code).alias("bls_median_wage_series_id"),
        codes.mean_wage_series_id(code).alias("bls_mean_wage_series_id"))
    new = new.withColumn("refused", reasons_array(*range_rules()))
    stored = {f.name: f.dataType for f in schemas.SALARY_FACTS.fields}
    fits = F.size("refused") == 0
    new = new.select(*schemas.FACT_KEY, "_old", "refused", *[
        F.when(fits, F.col(c).try_cast(stored[c])).otherwise(F.col(f"_old.{c}")).alias(c) for c in REPAIRED])
    new = new.withColumn("repaired", mismatch_array([(c, F.col(c), F.col(f"_old.{c}")) for c in REPAIRED]))
    updated = F.when(F.size("repaired") > 0, F.lit(now).cast("timestamp_ntz")).otherwise(F.col("_old.updated_date"))
    kept = {"updated_date": updated, **{c: F.col(f"_old.{c}") for c in ("raw_api_response", "created_date")}}
    return new.select(*[kept[c].alias(c) if c in kept else F.col(c) for c in schemas.FACT_COLUMNS], "repaired", "refused")


def discovered_records(requests: DataFrame, attempts: DataFrame) -> DataFrame:
    """One record for each discovery request and year that its response holds.

    Its measures are read as if every series held that year's observations only.
    Years are texts of four digits; records without any measure are left out.
    """
    wanted = requests.filter(F.col("request_kind") == "discovery").select("request_id", "run_id", "occupation_code")
    found = responses.resolve_attempts(likely_in(attempts, wanted, "request_id"))
    found = found.filter(F.col("body").isNotNull()).select("request_id", R.series_of(F.col("body")).alias("_series"))
    years = F.array_distinct(F.flatten(F.transform(
        "_series", lambda s: F.transform(F.coalesce(s["data"], F.array()), lambda d: d["year"]))))
    rows = wanted.join(found, "request_id").select("*", F.explode(years).alias("_year")).filter(F.col("_year").rlike(r"\A[0-9]{4}\z"))
    firsts = F.transform("_series", lambda s: F.struct(
        codes.series_measure(s["seriesID"]).alias("measure"),
        parse_value(F.get(F.filter(s["data"], lambda d: d["year"] == F.col("_year")), 0)["value"]).alias("value")))
    rows = rows.select("request_id", "run_id", "occupation_code", F.col("_year").cast("int").alias("data_year"), firsts.alias("_firsts"))
    rows = rows.select("request_id", "run_id", "occupation_code", "data_year", *[R.last_usable(F.col("_firsts"), m).alias(m) for m in R.MEASURES])
    return responses.with_derived_wages(rows.filter(F.coalesce(*R.MEASURES).isNotNull()).withColumn("data_available", F.lit(True)))


def without_available(rows: DataFrame, facts: DataFrame) -> DataFrame:
    """The rows whose key has no available fact."""
    return rows.join(facts.filter("data_available").select(*schemas.FACT_KEY), schemas.FACT_KEY, "left_anti")


def requests_without_facts(requests: DataFrame, facts: DataFrame) -> DataFrame:
    """The refresh requests for one year whose key has no available fact. All requests
    of a key stay or go together, so its latest record can be chosen afterwards."""
    single = requests.filter((F.col("request_kind") == "refresh") & (F.col("start_year") == F.col("end_year")))
    return without_available(single.withColumn("data_year", F.col("start_year")), facts).select(*requests.columns)


def corrected_log(log: DataFrame, metrics: DataFrame, requests: DataFrame) -> DataFrame:
    """The refresh log, copies once, with the figures that the landed responses
    give for runs with requests. Adds ``corrected``, the sorted names of the columns
    that changed. The duration stays as logged."""
    figures = ["occupations_requested", "occupations_successful", "api_calls_made", "error_count", "error_details", "refresh_status"]
    asked = requests.filter(F.col("run_id").isNotNull()).select("run_id").distinct()
    new = metrics.join(asked, "run_id", "left_semi").select(F.col("run_id").alias("id"), F.struct(*figures).alias("_new"))
    rows = log.distinct().join(new, "id", "left")
    value = {c: F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)) for c in figures}
    names = [f.name for f in schemas.REFRESH_LOG.fields]
    return rows.select(*[value[c].alias(c) if c in value else F.col(c) for c in names],
                       mismatch_array([(c, F.col(c), value[c]) for c in figures]).alias("corrected"))


def fact_versions(state: DataFrame, writes: DataFrame, loaded: DataFrame) -> DataFrame:
    """Every version of each fact: its stored row, then each write of a run in
    ``loaded`` that changed a measure or the availability, with the run that opened
    it and the run that replaced it."""
    values = ["employment", "median_wage", "mean_wage", "data_available"]
    first = state.select(*schemas.FACT_KEY, F.lit(None).cast("timestamp_ntz").alias("requested_at"), F.lit(None).cast("bigint").alias("run_id"),
                         F.col("updated_date").alias("changed_at"), F.struct(*values).alias("_v"))
    rows = first.unionByName(writes.join(loaded.select("run_id"), "run_id").select(
        *schemas.FACT_KEY, "requested_at", "run_id", F.col("now").alias("changed_at"), F.struct(*values).alias("_v")))
    # The stored row has no run, and nulls come first.
    order = Window.partitionBy(*schemas.FACT_KEY).orderBy("requested_at", "run_id")
    rows = rows.withColumns({"_before": F.lag("_v").over(order), "_place": F.row_number().over(order)})
    opened = rows.filter((F.col("_place") == 1) | ~F.col("_v").eqNullSafe(F.col("_before")))
    erased = F.coalesce(~F.col("_v.data_available") & F.col("_before.data_available"), F.lit(False))
    return opened.select(
        *schemas.FACT_KEY, F.row_number().over(order).alias("version"), "run_id", F.lead("run_id").over(order).alias("replaced_by"),
        "changed_at", *[F.col(f"_v.{c}") for c in values], erased.alias("erased"))
