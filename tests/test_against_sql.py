"""Each job equals its reference SQL on the sf0.01 tables."""

import pytest

from tests.oracle import diff
from wagegrid import jobs
from wagegrid.operators import (analytics_sql, dimension_sql, facts_sql, refresh_log_sql,
                                repair_sql, reports_sql, responses_sql)
from wagegrid.plans import refresh_sql

CASES = {
    "occupation_load": (jobs.dimension_table, dimension_sql.OCCUPATION_LOAD_SQL),
    "occupation_rejects": (jobs.occupation_rejects, dimension_sql.OCCUPATION_REJECTS_SQL),
    "duplicate_occupation_codes": (jobs.duplicate_occupation_codes,
                                   dimension_sql.DUPLICATE_OCCUPATION_CODES_SQL),
    "active_occupations": (jobs.active_occupations, dimension_sql.ACTIVE_OCCUPATIONS_CORE_SQL),
    "request_plan": (jobs.request_plan, dimension_sql.REQUEST_PLAN_BOTH_2024_SQL),
    "occupation_lookup": (jobs.occupation_lookup, dimension_sql.OCCUPATION_LOOKUP_SQL),
    "occupation_count": (jobs.occupation_count, dimension_sql.OCCUPATION_COUNT_SQL),
    "fact_state": (jobs.fact_state, facts_sql.FACT_STATE_SQL),
    "fact_rejects": (jobs.fact_rejects, facts_sql.FACT_REJECTS_SQL),
    "orphan_facts": (jobs.orphan_facts, facts_sql.ORPHAN_FACTS_SQL),
    "duplicate_fact_keys": (jobs.duplicate_fact_keys, facts_sql.DUPLICATE_FACT_KEYS_SQL),
    "derived_field_audit": (jobs.derived_field_audit, facts_sql.DERIVED_FIELD_AUDIT_SQL),
    "series_id_audit": (jobs.series_id_audit, facts_sql.SERIES_ID_AUDIT_SQL),
    "attempt_resolution": (jobs.attempt_resolution, responses_sql.ATTEMPT_RESOLUTION_SQL),
    "series_observations": (jobs.series_observations, responses_sql.SERIES_OBSERVATIONS_SQL),
    "measure_pivot": (jobs.measure_pivot, responses_sql.MEASURE_PIVOT_SQL),
    "response_processing": (jobs.response_processing, responses_sql.RESPONSE_PROCESSING_SQL),
    "wage_derivation": (jobs.wage_derivation, responses_sql.WAGE_DERIVATION_SQL),
    "missing_responses": (jobs.missing_responses, responses_sql.MISSING_RESPONSES_SQL),
    "late_attempts": (jobs.late_attempts, responses_sql.LATE_ATTEMPTS_SQL),
    "attempt_retry_stats": (jobs.attempt_retry_stats, responses_sql.ATTEMPT_RETRY_STATS_SQL),
    "year_discovery": (jobs.year_discovery, responses_sql.YEAR_DISCOVERY_SQL),
    "value_revisions": (jobs.value_revisions, responses_sql.VALUE_REVISIONS_SQL),
    "available_rows": (jobs.available_rows, reports_sql.AVAILABLE_ROWS_2018_SQL),
    "latest_available_year": (jobs.latest_available_year, reports_sql.LATEST_AVAILABLE_YEAR_SQL),
    "data_exists": (jobs.data_exists, reports_sql.DATA_EXISTS_2019_SQL),
    "current_salary_snapshot": (jobs.current_salary_snapshot,
                                reports_sql.CURRENT_SALARY_SNAPSHOT_SQL),
    "level_wage_summary": (jobs.level_wage_summary, reports_sql.LEVEL_WAGE_SUMMARY_SQL),
    "levels_by_wage": (jobs.levels_by_wage, reports_sql.LEVELS_BY_WAGE_SQL),
    "current_by_wage": (jobs.current_by_wage, reports_sql.CURRENT_BY_WAGE_SQL),
    "level_summary_all_years": (jobs.level_summary_all_years,
                                reports_sql.LEVEL_SUMMARY_ALL_YEARS_SQL),
    "function_wage_summary": (jobs.function_wage_summary, reports_sql.FUNCTION_WAGE_SUMMARY_SQL),
    "salary_with_names": (jobs.salary_with_names, reports_sql.SALARY_WITH_NAMES_SQL),
    "recent_salary_rows": (jobs.recent_salary_rows, reports_sql.RECENT_SALARY_ROWS_SQL),
    "top_wages_per_level": (jobs.top_wages_per_level, reports_sql.TOP_WAGES_PER_LEVEL_SQL),
    "employment_share_by_level": (jobs.employment_share_by_level,
                                  reports_sql.EMPLOYMENT_SHARE_BY_LEVEL_SQL),
    "skew_label_counts": (jobs.skew_label_counts, reports_sql.SKEW_LABEL_COUNTS_SQL),
    "coverage_gaps": (jobs.coverage_gaps, reports_sql.COVERAGE_GAPS_SQL),
    "latest_refresh": (jobs.latest_refresh, refresh_log_sql.LATEST_REFRESH_SQL),
    "refresh_log_rejects": (jobs.refresh_log_rejects, refresh_log_sql.REFRESH_LOG_REJECTS_SQL),
    "refresh_history_by_year": (jobs.refresh_history_by_year,
                                refresh_log_sql.REFRESH_HISTORY_BY_YEAR_SQL),
    "wage_history": (jobs.wage_history, analytics_sql.WAGE_HISTORY_SQL),
    "median_wage_forecast": (jobs.median_wage_forecast, analytics_sql.MEDIAN_WAGE_FORECAST_SQL),
    "weighted_level_wages": (jobs.weighted_level_wages, analytics_sql.WEIGHTED_LEVEL_WAGES_SQL),
    "refresh_guard": (jobs.refresh_guard, refresh_sql.REFRESH_GUARD_SQL),
    "run_metrics": (jobs.run_metrics, refresh_sql.RUN_METRICS_SQL),
    "occupation_set_coverage": (jobs.occupation_set_coverage,
                                refresh_sql.OCCUPATION_SET_COVERAGE_SQL),
    "salary_upsert": (jobs.salary_upsert, refresh_sql.SALARY_UPSERT_SQL),
    "raw_response_audit": (jobs.raw_response_audit, refresh_sql.RAW_RESPONSE_AUDIT_SQL),
    "response_preview": (jobs.response_preview, refresh_sql.RESPONSE_PREVIEW_SQL),
    "refresh_restart": (jobs.refresh_restart, refresh_sql.REFRESH_RESTART_SQL),
    "retention_purge": (jobs.retention_purge, refresh_sql.RETENTION_PURGE_SQL),
    "cascade_delete": (jobs.cascade_delete, refresh_sql.CASCADE_DELETE_SQL),
    "attempt_ingest": (jobs.attempt_ingest, refresh_sql.ATTEMPT_INGEST_SQL),
    "sql_views": (jobs.sql_views, refresh_sql.SQL_VIEWS_SQL),
    "reject_reason_counts": (jobs.reject_reason_counts, refresh_sql.REJECT_REASON_COUNTS_SQL),
    "occupation_seeding": (jobs.occupation_seeding, repair_sql.OCCUPATION_SEEDING_SQL),
    "gap_request_plan": (jobs.gap_request_plan, repair_sql.GAP_REQUEST_PLAN_SQL),
    "wage_growth_by_function": (jobs.wage_growth_by_function, repair_sql.WAGE_GROWTH_BY_FUNCTION_SQL),
    "wage_change_drivers": (jobs.wage_change_drivers, repair_sql.WAGE_CHANGE_DRIVERS_SQL),
    "refresh_log_repair": (jobs.refresh_log_repair, repair_sql.REFRESH_LOG_REPAIR_SQL),
    "fact_repair": (jobs.fact_repair, repair_sql.FACT_REPAIR_SQL),
    "occupation_load_job": (jobs.occupation_load, dimension_sql.OCCUPATION_LOAD_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, root, name):
    job, sql = CASES[name]
    report = diff(job(spark, root), root, sql)
    assert report == "", f"{name}: {report}"
