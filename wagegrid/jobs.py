"""Named jobs: each takes a session and the folder holding the tables and
returns its result as a DataFrame.

The jobs wire stored tables to the operators. The dimension is always the
result of the validated load and the facts are always the reduced fact
state, so every report starts from the same rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid import schemas
from wagegrid.functions import codes
from wagegrid.functions import responses as R
from wagegrid.operators import analytics, dimension, facts, refresh_log, repair, reports, responses, structure
from wagegrid.operators.common import likely_in
from wagegrid.plans import maintenance, refresh, replay, views
from wagegrid.session import checkpointed, fresh_dir
from wagegrid.sources import attempts, store
from wagegrid.sources.tables import read_table, table_path

# Parameters of the standard reports.
AVAILABLE_ROWS_YEAR = 2018
DATA_EXISTS_YEAR = 2019
ACTIVE_SET = "core"
ANNUAL_COLUMNS = ["updated_date", "data_available", "employment", "median_wage", "mean_wage"]
PLAN_SET, PLAN_START, PLAN_END = "both", 2024, 2024


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def dimension_table(spark: SparkSession, root: str) -> DataFrame:
    """The validated occupation dimension."""
    return dimension.load_occupations(_t(spark, root, "occupation_seed"))


def state_table(spark: SparkSession, root: str) -> DataFrame:
    """The reduced fact state."""
    return facts.fact_state(_t(spark, root, "salary_facts"))


def availability_table(spark: SparkSession, root: str) -> DataFrame:
    """Keys of the fact state and whether they hold data."""
    return facts.fact_state(_t(spark, root, "salary_facts"), ["data_available"])


def annual_table(spark: SparkSession, root: str) -> DataFrame:
    """The fact state without derived wages, series ids and raw responses."""
    return facts.fact_state(_t(spark, root, "salary_facts"), ANNUAL_COLUMNS)


def resolved_attempts(spark: SparkSession, root: str) -> DataFrame:
    return responses.resolve_attempts(_t(spark, root, "api_attempts"))


def records_table(spark: SparkSession, root: str) -> DataFrame:
    """One processed record per single-year request."""
    return responses.response_processing(_t(spark, root, "fetch_requests"),
                                         resolved_attempts(spark, root))


def measured_table(spark: SparkSession, root: str) -> DataFrame:
    """The same records without their raw responses."""
    return responses.measured_records(_t(spark, root, "fetch_requests"), measured_attempts(spark, root))


def measured_attempts(spark: SparkSession, root: str) -> DataFrame:
    return responses.resolve_measures(_t(spark, root, "api_attempts"))


def current_table(spark: SparkSession, root: str) -> DataFrame:
    return reports.current_salary_snapshot(dimension_table(spark, root), state_table(spark, root))


def current_annual_table(spark: SparkSession, root: str) -> DataFrame:
    """The current snapshot with annual figures only."""
    return reports.current_salary_snapshot(dimension_table(spark, root), annual_table(spark, root))


# Dimension.

def active_occupations(spark, root):
    return dimension.active_occupations(dimension_table(spark, root), ACTIVE_SET)


def request_plan(spark, root):
    return dimension.request_plan(dimension_table(spark, root), PLAN_SET, PLAN_START, PLAN_END)


def occupation_rejects(spark, root):
    return dimension.occupation_rejects(_t(spark, root, "occupation_seed"))


def duplicate_occupation_codes(spark, root):
    return dimension.duplicate_occupation_codes(_t(spark, root, "occupation_seed"))


def occupation_lookup(spark, root):
    return dimension.occupation_lookup(_t(spark, root, "fetch_requests"), dimension_table(spark, root))


def occupation_count(spark, root):
    return dimension.occupation_count(dimension_table(spark, root))


# Facts.

def fact_state(spark, root):
    return state_table(spark, root)


def fact_rejects(spark, root):
    return facts.fact_rejects(_t(spark, root, "salary_facts"), dimension_table(spark, root))


def orphan_facts(spark, root):
    return facts.orphan_facts(availability_table(spark, root), dimension_table(spark, root))


def duplicate_fact_keys(spark, root):
    return facts.duplicate_fact_keys(_t(spark, root, "salary_facts"))


def derived_field_audit(spark, root):
    return facts.derived_field_audit(state_table(spark, root))


def series_id_audit(spark, root):
    return facts.series_id_audit(state_table(spark, root))


def raw_response_audit(spark, root):
    return facts.raw_response_audit(state_table(spark, root))


# Responses.

def attempt_resolution(spark, root):
    return responses.attempt_resolution(_t(spark, root, "api_attempts"))


def series_observations(spark, root):
    return responses.series_observations(resolved_attempts(spark, root))


def measure_pivot(spark, root):
    return responses.measure_pivot(measured_attempts(spark, root))


def response_processing(spark, root):
    return records_table(spark, root)


def wage_derivation(spark, root):
    return responses.wage_derivation(measured_table(spark, root))


def missing_responses(spark, root):
    return responses.missing_responses(_t(spark, root, "fetch_requests"),
                                       resolved_attempts(spark, root))


def late_attempts(spark, root):
    return responses.late_attempts(_t(spark, root, "api_attempts"))


def attempt_retry_stats(spark, root):
    return responses.attempt_retry_stats(_t(spark, root, "fetch_requests"),
                                         resolved_attempts(spark, root))


def year_discovery(spark, root):
    return responses.year_discovery(_t(spark, root, "fetch_requests"), _t(spark, root, "api_attempts"))


def value_revisions(spark, root):
    return responses.value_revisions(measured_table(spark, root))


def response_structure(spark, root):
    return structure.response_structure(_t(spark, root, "api_attempts"))


def approx_distinct_occupations(spark, root):
    return responses.approx_distinct_occupations(measured_table(spark, root))


# Reports.

def available_rows(spark, root):
    return reports.available_rows(annual_table(spark, root), AVAILABLE_ROWS_YEAR)


def latest_available_year(spark, root):
    return reports.latest_available_year(availability_table(spark, root))


def data_exists(spark, root):
    return reports.data_exists(availability_table(spark, root), DATA_EXISTS_YEAR)


def current_salary_snapshot(spark, root):
    return current_table(spark, root)


def level_wage_summary(spark, root):
    return reports.level_wage_summary(current_annual_table(spark, root))


def levels_by_wage(spark, root):
    return reports.levels_by_wage(reports.level_wage_summary(current_annual_table(spark, root)))


def current_by_wage(spark, root):
    return reports.current_by_wage(current_table(spark, root))


def level_summary_all_years(spark, root):
    return reports.level_summary_all_years(annual_table(spark, root), dimension_table(spark, root))


def function_wage_summary(spark, root):
    return reports.function_wage_summary(annual_table(spark, root), dimension_table(spark, root))


def salary_with_names(spark, root):
    return reports.salary_with_names(annual_table(spark, root), dimension_table(spark, root))


def recent_salary_rows(spark, root):
    return reports.recent_salary_rows(annual_table(spark, root), dimension_table(spark, root))


def top_wages_per_level(spark, root):
    return reports.top_wages_per_level(current_annual_table(spark, root))


def employment_share_by_level(spark, root):
    return reports.employment_share_by_level(current_annual_table(spark, root))


def skew_label_counts(spark, root):
    return reports.skew_label_counts(state_table(spark, root))


def coverage_gaps(spark, root):
    return reports.coverage_gaps(dimension_table(spark, root), availability_table(spark, root))


def gap_request_plan(spark, root):
    return reports.gap_request_plan(coverage_gaps(spark, root))


# Refresh log.

def latest_refresh(spark, root):
    return refresh_log.latest_refresh(_t(spark, root, "refresh_log"))


def refresh_log_rejects(spark, root):
    return refresh_log.refresh_log_rejects(_t(spark, root, "refresh_log"))


def refresh_history_by_year(spark, root):
    return refresh_log.refresh_history_by_year(_t(spark, root, "refresh_log"))


# Analytics.

def wage_history(spark, root):
    return analytics.wage_history(annual_table(spark, root))


def median_wage_forecast(spark, root):
    return analytics.median_wage_forecast(annual_table(spark, root))


def weighted_level_wages(spark, root):
    return analytics.weighted_level_wages(annual_table(spark, root), dimension_table(spark, root))


def wage_growth_by_function(spark, root):
    return analytics.wage_growth_by_function(annual_table(spark, root), dimension_table(spark, root))


def wage_change_drivers(spark, root):
    return analytics.wage_change_drivers(annual_table(spark, root), dimension_table(spark, root))


def approx_wage_quantiles(spark, root):
    return analytics.approx_wage_quantiles(annual_table(spark, root), dimension_table(spark, root))


def occupation_wage_clusters(spark, root):
    return analytics.occupation_wage_clusters(state_table(spark, root), dimension_table(spark, root))


# Refresh runs.

UPSERT_NOW = "2026-12-01 00:00:00"


def _screened(spark, root):
    recs = refresh.run_records(_t(spark, root, "fetch_requests"), _t(spark, root, "api_attempts"))
    return refresh.screen_records(recs, dimension_table(spark, root))


def _screened_measures(spark, root, staged=False):
    """The screened records of all runs without their raw responses."""
    recs = refresh.measured_run_records(_t(spark, root, "fetch_requests"), _t(spark, root, "api_attempts"), staged)
    return refresh.screen_records(recs, dimension_table(spark, root))


def _latest_fetched(spark, root, requests, attempts, only="true"):
    """The latest accepted refresh record of each key, without its raw response."""
    recs = refresh.measured_refresh_records(requests, attempts)
    return refresh.upsert_batch_from_screened(refresh.screen_records(recs.filter(only), dimension_table(spark, root)))


def refresh_guard(spark, root):
    return refresh.refresh_guard(_t(spark, root, "refresh_runs"), availability_table(spark, root))


def run_metrics(spark, root):
    return refresh.run_metrics(_t(spark, root, "refresh_runs"), _t(spark, root, "fetch_requests"), _screened_measures(spark, root))


def occupation_set_coverage(spark, root):
    return refresh.occupation_set_coverage(_t(spark, root, "refresh_runs"),
                                           _t(spark, root, "fetch_requests"),
                                           dimension_table(spark, root))


def salary_upsert(spark, root):
    """Merge every accepted refresh record into a copy of the fact state,
    rewriting only the touched years from a staged copy."""
    path = fresh_dir(spark, "salary_upsert")
    store.Change(spark, path).replace("facts", state_table(spark, root)).publish()
    requests, attempts = _t(spark, root, "fetch_requests"), _t(spark, root, "api_attempts")
    batch = responses.with_raw_responses(_latest_fetched(spark, root, requests, attempts).transform(checkpointed),
                                         attempts).transform(checkpointed)
    upsert_into_store(spark, path, batch, UPSERT_NOW)
    return replay.read_facts(spark, path)


def upsert_into_store(spark, path, batch, now, rejects=None):
    """Merge one row per key into the stored facts, rewriting only its years, and
    quarantine ``rejects``."""
    change = store.Change(spark, path)
    years = batch.select("data_year").distinct()
    state = change.read("facts", schemas.SALARY_FACTS).join(years, "data_year", "left_semi")
    change.replace_years("facts", refresh.merge_batch(state, batch, F.lit(now).cast("timestamp_ntz")))
    if rejects is not None:
        change.append("quarantine", rejects.select(*replay.QUARANTINE.fieldNames()))
    change.publish()


def _replayed_store(spark, root):
    path = fresh_dir(spark, "salary_refresh")
    replay.init_store(spark, path, state_table(spark, root), _t(spark, root, "refresh_log"))
    return path, _replay_all(spark, root, path)


def _replay_all(spark, root, path):
    """Replay every refresh run into the store at ``path``."""
    screened = _screened_measures(spark, root, staged=True).transform(checkpointed)
    runs = _t(spark, root, "refresh_runs")
    metrics = refresh.run_metrics(runs, _t(spark, root, "fetch_requests"), screened)
    return replay.replay_into_store(spark, path, runs, screened, metrics, attempts=_t(spark, root, "api_attempts"))


def salary_refresh(spark, root):
    return _replayed_store(spark, root)[1]


def salary_refresh_facts(spark, root):
    return replay.read_facts(spark, _replayed_store(spark, root)[0])


def refresh_restart(spark, root):
    return replay.runs_to_resume(_t(spark, root, "refresh_runs"), _t(spark, root, "refresh_log"))


# Repairs. Each works on a store of its own and publishes what it changed there.

FOUND_COLUMNS = ["occupation_code", "data_year", "request_id", "employment", "median_wage", "mean_wage",
                 "median_hourly", "mean_hourly", "wage_ratio", "wage_distribution"]


def fact_repair(spark, root):
    """Rebuild the facts from their raw responses; refused repairs are kept aside
    with the rules they break."""
    rows = repair.repaired_facts(state_table(spark, root), UPSERT_NOW).transform(checkpointed)
    (store.Change(spark, fresh_dir(spark, "fact_repair")).replace("facts", rows.select(*schemas.FACT_COLUMNS))
     .replace("refused_repairs", rows.filter(F.size("refused") > 0).select(*schemas.FACT_KEY, "refused")).publish())
    return rows.drop("refused")


def refresh_log_repair(spark, root):
    """Correct the refresh log by the metrics of its runs."""
    rows = repair.corrected_log(_t(spark, root, "refresh_log"), run_metrics(spark, root),
                                _t(spark, root, "fetch_requests")).transform(checkpointed)
    store.Change(spark, fresh_dir(spark, "refresh_log_repair")).replace("refresh_log", rows.drop("corrected")).publish()
    return rows


def history_backfill(spark, root):
    """Fill years without an available fact from discovery responses. Backfilled
    facts have no raw response: theirs covers several years."""
    path = fresh_dir(spark, "history_backfill")
    store.Change(spark, path).replace("facts", state_table(spark, root)).publish()
    found = repair.discovered_records(_t(spark, root, "fetch_requests"), _t(spark, root, "api_attempts"))
    screened = refresh.screen_records(found, dimension_table(spark, root)).transform(checkpointed)
    batch = refresh.upsert_batch_from_screened(screened)
    rows = repair.without_available(batch, availability_table(spark, root)).transform(checkpointed)
    upsert_into_store(spark, path, rows.withColumn("raw_api_response", F.lit(None).cast("string")), UPSERT_NOW,
                      screened.filter(~F.col("accepted")))
    return rows.select(*FOUND_COLUMNS)


def lost_fact_recovery(spark, root):
    """Recover facts that refreshes erased or skipped although their data had been
    fetched: from the latest accepted record, else from the stored fact."""
    path, _ = _replayed_store(spark, root)
    attempts = _t(spark, root, "api_attempts")
    asked = repair.requests_without_facts(_t(spark, root, "fetch_requests"), replay.read_facts(spark, path)).transform(checkpointed)
    fetched = _latest_fetched(spark, root, asked, likely_in(attempts, asked, "request_id"), "data_available").transform(checkpointed)
    lost = responses.with_raw_responses(fetched, attempts)
    stored = (state_table(spark, root).filter("data_available").withColumn("request_id", F.lit(None).cast("bigint"))
              .select(*lost.columns))
    kept = repair.without_available(stored, replay.read_facts(spark, path)).join(fetched.select(*schemas.FACT_KEY), schemas.FACT_KEY, "left_anti")
    rows = lost.unionByName(kept).transform(checkpointed)
    upsert_into_store(spark, path, rows, UPSERT_NOW)
    return rows.select(*FOUND_COLUMNS, "raw_api_response")


def fact_versions(spark, root):
    """Every version of each fact over all refresh runs."""
    state = annual_table(spark, root)
    screened = _screened_measures(spark, root)
    classified = refresh.classify_runs(_t(spark, root, "refresh_runs"), _t(spark, root, "refresh_log")).transform(checkpointed)
    writes = refresh.run_writes(classified, screened, state).transform(checkpointed)
    decisions = refresh.replay_runs(classified, writes, state)
    return repair.fact_versions(state, writes, decisions.filter(F.col("outcome") == "loaded"))


# Loads, maintenance and views.

RETENTION_AS_OF_YEAR = 2025  # as of 2025-06-30
LIFECYCLE_AS_OF_YEAR = 2026  # as of 2026-12-01


def occupation_load(spark, root):
    """Validate the seed rows and write the dimension and its quarantine."""
    return maintenance.load_dimension(spark, _t(spark, root, "occupation_seed"), fresh_dir(spark, "occupation_load"))


def occupation_seeding(spark, root):
    """Insert occupations of which only code, name, category, level and function
    are given; the other columns get the table's defaults."""
    given = _t(spark, root, "occupation_seed").select(*schemas.DIMENSION_COLUMNS[:5])
    return maintenance.seed_occupations(spark, given, fresh_dir(spark, "occupation_seeding"), UPSERT_NOW)


def store_lifecycle(spark, root):
    """Create an empty store, load the occupations, replay every refresh run and
    purge expired years; the facts that are left."""
    path = fresh_dir(spark, "store_lifecycle")
    replay.create_store(spark, path)
    maintenance.load_dimension(spark, _t(spark, root, "occupation_seed"), path)
    _replay_all(spark, root, path)
    maintenance.retention_purge(spark, path, LIFECYCLE_AS_OF_YEAR)
    return replay.read_facts(spark, path)


def attempt_ingest(spark, root):
    """Parse landed attempts into a table parted by year."""
    path = fresh_dir(spark, "attempt_ingest")
    attempts.ingest_attempts(spark, table_path(root, "api_attempts"), path)
    return attempts.read_parsed(spark, path)


def retention_purge(spark, root):
    path = fresh_dir(spark, "retention_purge")
    (store.Change(spark, path).replace("facts", _t(spark, root, "salary_facts"))
     .replace("refresh_log", _t(spark, root, "refresh_log")).publish())
    return maintenance.retention_purge(spark, path, RETENTION_AS_OF_YEAR)


def cascade_delete(spark, root):
    path = fresh_dir(spark, "cascade_delete")
    maintenance.load_dimension(spark, _t(spark, root, "occupation_seed"), path)
    store.Change(spark, path).replace("facts", _t(spark, root, "salary_facts")).publish()
    return maintenance.cascade_delete(spark, path)


def sql_views(spark, root):
    state = state_table(spark, root)
    views.register_views(spark, state, dimension_table(spark, root), _t(spark, root, "refresh_log"))
    return views.level_summary_for_latest_year(spark, state)


def reject_reason_counts(spark, root):
    parts = [("occupation_seed", occupation_rejects(spark, root)),
             ("salary_facts", fact_rejects(spark, root)),
             ("refresh_log", refresh_log_rejects(spark, root))]
    exploded = None
    for name, df in parts:
        e = df.select(F.lit(name).alias("table_name"), F.explode("reasons").alias("reason"))
        exploded = e if exploded is None else exploded.unionByName(e)
    return exploded.groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("rejected_rows"))


def response_preview(spark, root):
    """Dry run for preview requests: names, series ids, status, messages,
    raw body and the derived record. Writes nothing."""
    req = _t(spark, root, "fetch_requests").filter(F.col("request_kind") == "preview")
    resolved = responses.resolve_attempts(likely_in(_t(spark, root, "api_attempts"), req, "request_id"))
    recs = responses.with_derived_wages(responses.response_processing(req, resolved, with_body=True))
    names = dimension.occupation_lookup(req, dimension_table(spark, root))
    j = recs.join(names, "occupation_code", "left").withColumnRenamed("body", "raw_body")
    code = F.col("occupation_code")
    return j.select(
        "request_id", "occupation_code", "occupation_name",
        codes.employment_series_id(code).alias("employment_series_id"),
        codes.median_wage_series_id(code).alias("median_wage_series_id"),
        codes.mean_wage_series_id(code).alias("mean_wage_series_id"),
        R.status_of(F.col("raw_body")).alias("status"),
        R.message_text(F.col("raw_body")).alias("messages"), "raw_body",
        "employment", "mean_wage", "median_wage", "data_available", "median_hourly",
        "mean_hourly", "wage_ratio", "wage_distribution")
