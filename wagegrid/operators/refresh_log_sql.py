"""Reference SQL (DuckDB dialect) stating what the refresh-log jobs return."""

LATEST_REFRESH_SQL = """
SELECT refresh_date, data_year, occupation_set, occupations_requested, occupations_successful,
       refresh_status, error_count
FROM (SELECT DISTINCT * FROM refresh_log)
ORDER BY refresh_date DESC NULLS LAST, id DESC NULLS LAST LIMIT 1"""

REFRESH_LOG_REJECTS_SQL = """
WITH l AS (SELECT DISTINCT * FROM refresh_log),
r AS (SELECT id, refresh_date, refresh_status, list_sort(list_filter([
    CASE WHEN refresh_status IS NOT NULL AND refresh_status NOT IN ('success', 'partial', 'failed')
         THEN 'bad_status' END,
    CASE WHEN occupation_set IS NULL OR occupation_set NOT IN ('core', 'extended', 'both')
         THEN 'bad_set' END,
    CASE WHEN data_year IS NULL OR data_year < 1901 OR data_year > 2155 THEN 'bad_year' END,
    CASE WHEN id IS NULL OR occupation_set IS NULL OR occupations_requested IS NULL
              OR occupations_successful IS NULL OR api_calls_made IS NULL THEN 'missing_required' END
  ], lambda x: x IS NOT NULL)) AS reasons FROM l)
SELECT * FROM r WHERE len(reasons) > 0"""

REFRESH_HISTORY_BY_YEAR_SQL = """
SELECT data_year, count(*)::BIGINT AS runs,
  count(*) FILTER (WHERE refresh_status = 'success')::BIGINT AS success_runs,
  count(*) FILTER (WHERE refresh_status = 'partial')::BIGINT AS partial_runs,
  count(*) FILTER (WHERE refresh_status = 'failed')::BIGINT AS failed_runs,
  count(*) FILTER (WHERE refresh_status IS NULL
                   OR refresh_status NOT IN ('success', 'partial', 'failed'))::BIGINT AS other_runs,
  max(refresh_date) AS last_refresh, sum(occupations_requested)::BIGINT AS total_requested,
  sum(occupations_successful)::BIGINT AS total_successful
FROM (SELECT DISTINCT * FROM refresh_log) GROUP BY data_year"""
