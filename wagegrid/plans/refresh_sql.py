"""Reference SQL (DuckDB dialect) stating what the refresh, load and
maintenance jobs return."""

from wagegrid import schemas
from wagegrid.operators.dimension_sql import CLEAN_CODE_SQL, DIMENSION_CTES
from wagegrid.operators.facts_sql import FACT_STATE_CTES, LABEL_LIST
from wagegrid.operators.reports_sql import SNAPSHOT_CTES, summary_select
from wagegrid.operators.responses_sql import RECORDS_CTES, parse_value_sql, series_sql

SETS = "('core', 'extended', 'both')"
NORM_SET = r"lower(regexp_replace(occupation_set, '^\s+|\s+$', '', 'g'))"


def series_id_sql(suffix: str) -> str:
    return f"'{schemas.SERIES_PREFIX}' || {CLEAN_CODE_SQL} || '{suffix}'"


REFRESH_GUARD_SQL = f"""WITH {FACT_STATE_CTES},
y AS (SELECT data_year, count(*) AS n FROM fact_state WHERE data_available GROUP BY data_year)
SELECT r.run_id, r.data_year, coalesce(y.n, 0)::BIGINT AS existing_count,
  coalesce(y.n, 0) > 0 AND NOT coalesce(r.force_refresh, false) AS skip
FROM refresh_runs r LEFT JOIN y USING (data_year)"""

# Records of run requests screened by the fact rules, then per-run figures.
SCREENED_CTES = f"""{DIMENSION_CTES}, {RECORDS_CTES},
cand AS (
  SELECT d.*, {series_id_sql('01')} AS e_id, {series_id_sql('13')} AS md_id,
         {series_id_sql('04')} AS mn_id
  FROM derived d WHERE run_id IS NOT NULL),
screened AS (
  SELECT c.*, list_sort(list_filter([
      CASE WHEN c.occupation_code IS NULL OR c.occupation_code = '' THEN 'null_code' END,
      CASE WHEN length(c.occupation_code) > 10 THEN 'code_too_long' END,
      CASE WHEN data_year IS NULL OR data_year < 1901 OR data_year > 2155 THEN 'bad_year' END,
      CASE WHEN round(employment) < -2147483648 OR round(employment) > 2147483647
           THEN 'employment_range' END,
      CASE WHEN abs(round(median_wage::DECIMAL(38,6), 2)) >= 100000000
             OR abs(round(mean_wage::DECIMAL(38,6), 2)) >= 100000000 THEN 'wage_range' END,
      CASE WHEN abs(median_hourly) >= 1000000 OR abs(mean_hourly) >= 1000000 THEN 'hourly_range' END,
      CASE WHEN abs(wage_ratio) >= 100 THEN 'ratio_range' END,
      CASE WHEN wage_distribution IS NOT NULL AND wage_distribution NOT IN ({LABEL_LIST})
           THEN 'bad_label' END,
      CASE WHEN greatest(length(e_id), length(md_id), length(mn_id)) > 50 THEN 'series_id_too_long' END,
      CASE WHEN raw_api_response IS NOT NULL AND NOT json_valid(raw_api_response) THEN 'bad_json' END,
      CASE WHEN k.occupation_code IS NULL THEN 'unknown_occupation' END
    ], lambda x: x IS NOT NULL)) AS reasons
  FROM cand c LEFT JOIN (SELECT DISTINCT occupation_code FROM dimension) k
    ON c.occupation_code = k.occupation_code)
"""

RUN_METRICS_SQL = f"""WITH {SCREENED_CTES},
nreq AS (SELECT run_id, count(*) AS n FROM fetch_requests WHERE run_id IS NOT NULL GROUP BY run_id),
cnt AS (SELECT run_id, count(*) FILTER (WHERE len(reasons) = 0 AND data_available) AS ok,
          count(*) FILTER (WHERE len(reasons) > 0) AS err FROM screened GROUP BY run_id),
errs AS (SELECT run_id, string_agg(coalesce(occupation_code, '') || ': ' || array_to_string(reasons, ', '),
            '; ' ORDER BY occupation_code NULLS FIRST, request_id) AS details
         FROM (SELECT *, row_number() OVER (PARTITION BY run_id
                 ORDER BY occupation_code NULLS FIRST, request_id) AS rn
               FROM screened WHERE len(reasons) > 0) WHERE rn <= 100 GROUP BY run_id),
m AS (
  SELECT r.run_id, coalesce(nreq.n, 0)::INTEGER AS req, coalesce(cnt.ok, 0)::INTEGER AS ok,
         coalesce(cnt.err, 0)::INTEGER AS err, errs.details,
         epoch_us(r.fetch_finished_at) - epoch_us(r.fetch_started_at) AS us
  FROM refresh_runs r LEFT JOIN nreq USING (run_id) LEFT JOIN cnt USING (run_id)
  LEFT JOIN errs USING (run_id)
  WHERE {NORM_SET} IN {SETS})
SELECT run_id, req AS occupations_requested, ok AS occupations_successful, req AS api_calls_made,
  err AS error_count, CASE WHEN err > 0 THEN details END AS error_details,
  CASE WHEN err = 0 THEN 'success' WHEN ok > 0 THEN 'partial' ELSE 'failed' END AS refresh_status,
  CAST(round(round(us::DECIMAL(38,6) / 1000000, 2), 0) AS INTEGER) AS refresh_duration_seconds
FROM m"""

OCCUPATION_SET_COVERAGE_SQL = f"""WITH {DIMENSION_CTES},
q AS (SELECT f.run_id, f.occupation_code, d.occupation_code IS NOT NULL AS known, d.is_active,
        d.occupation_category, lower(regexp_replace(r.occupation_set, '^\\s+|\\s+$', '', 'g')) AS s
      FROM fetch_requests f LEFT JOIN dimension d USING (occupation_code)
      LEFT JOIN refresh_runs r USING (run_id) WHERE f.run_id IS NOT NULL)
SELECT run_id, count(*)::BIGINT AS requests,
  count(*) FILTER (WHERE NOT known)::BIGINT AS unknown_codes,
  count(*) FILTER (WHERE known AND NOT coalesce(is_active, false))::BIGINT AS inactive_codes,
  count(*) FILTER (WHERE known AND s IN ('core', 'extended')
                   AND occupation_category IS DISTINCT FROM s)::BIGINT AS off_set,
  (count(*) - count(DISTINCT occupation_code))::BIGINT AS repeated
FROM q GROUP BY run_id"""

UPSERT_NOW_SQL = "TIMESTAMP '2026-12-01 00:00:00'"

REFRESH_CTES = SCREENED_CTES.replace(
    "d WHERE run_id IS NOT NULL",
    "d WHERE request_id IN (SELECT request_id FROM fetch_requests WHERE request_kind = 'refresh')")
SALARY_UPSERT_SQL = f"""WITH {REFRESH_CTES}, {FACT_STATE_CTES},
acc AS (SELECT *, row_number() OVER (PARTITION BY occupation_code, data_year
          ORDER BY request_id DESC) AS rn FROM screened WHERE len(reasons) = 0),
b AS (SELECT occupation_code, data_year,
        CAST(round(employment) AS INTEGER) AS employment,
        CAST(round(median_wage::DECIMAL(38,6), 2) AS DECIMAL(10,2)) AS median_wage,
        CAST(round(mean_wage::DECIMAL(38,6), 2) AS DECIMAL(10,2)) AS mean_wage,
        median_hourly::DECIMAL(8,2) AS median_hourly, mean_hourly::DECIMAL(8,2) AS mean_hourly,
        wage_ratio::DECIMAL(6,4) AS wage_ratio, wage_distribution, data_available,
        raw_api_response, e_id, md_id, mn_id
      FROM acc WHERE rn = 1)
SELECT coalesce(s.occupation_code, b.occupation_code) AS occupation_code,
  coalesce(s.data_year, b.data_year) AS data_year,
  CASE WHEN b.occupation_code IS NOT NULL THEN b.employment ELSE s.employment END AS employment,
  CASE WHEN b.occupation_code IS NOT NULL THEN b.median_wage ELSE s.median_wage END AS median_wage,
  CASE WHEN b.occupation_code IS NOT NULL THEN b.mean_wage ELSE s.mean_wage END AS mean_wage,
  CASE WHEN b.occupation_code IS NOT NULL THEN b.median_hourly ELSE s.median_hourly END AS median_hourly,
  CASE WHEN b.occupation_code IS NOT NULL THEN b.mean_hourly ELSE s.mean_hourly END AS mean_hourly,
  CASE WHEN b.occupation_code IS NOT NULL THEN b.wage_ratio ELSE s.wage_ratio END AS wage_ratio,
  CASE WHEN b.occupation_code IS NOT NULL THEN b.wage_distribution ELSE s.wage_distribution END
    AS wage_distribution,
  CASE WHEN b.occupation_code IS NOT NULL THEN b.data_available ELSE s.data_available END
    AS data_available,
  CASE WHEN s.occupation_code IS NULL THEN b.e_id ELSE s.bls_employment_series_id END AS bls_employment_series_id,
  CASE WHEN s.occupation_code IS NULL THEN b.md_id ELSE s.bls_median_wage_series_id END AS bls_median_wage_series_id,
  CASE WHEN s.occupation_code IS NULL THEN b.mn_id ELSE s.bls_mean_wage_series_id END AS bls_mean_wage_series_id,
  CASE WHEN b.occupation_code IS NOT NULL THEN b.raw_api_response ELSE s.raw_api_response END
    AS raw_api_response,
  CASE WHEN s.occupation_code IS NULL THEN {UPSERT_NOW_SQL} ELSE s.created_date END AS created_date,
  CASE WHEN b.occupation_code IS NOT NULL THEN {UPSERT_NOW_SQL} ELSE s.updated_date END AS updated_date
FROM fact_state s FULL OUTER JOIN b
  ON s.occupation_code = b.occupation_code AND s.data_year = b.data_year"""

RAW_RESPONSE_AUDIT_SQL = f"""WITH {FACT_STATE_CTES},
f AS (SELECT *, {series_sql('raw_api_response')} AS series FROM fact_state
      WHERE data_available AND raw_api_response IS NOT NULL),
v AS (SELECT *, list_transform(series, lambda s: {{'m': CASE WHEN suffix(s.seriesID, '01') THEN 'employment'
        WHEN suffix(s.seriesID, '04') THEN 'mean_wage' WHEN suffix(s.seriesID, '13') THEN 'median_wage' END,
        'v': {parse_value_sql('s.data[1].value')}}}) AS firsts FROM f),
r AS (SELECT *,
  list_filter(firsts, lambda x: x.m = 'employment' AND x.v IS NOT NULL)[-1].v AS r_emp,
  list_filter(firsts, lambda x: x.m = 'mean_wage' AND x.v IS NOT NULL)[-1].v AS r_mean,
  list_filter(firsts, lambda x: x.m = 'median_wage' AND x.v IS NOT NULL)[-1].v AS r_med FROM v),
m AS (SELECT occupation_code, data_year, list_sort(list_filter([
    CASE WHEN NOT json_valid(raw_api_response) THEN 'bad_json' END,
    CASE WHEN employment::DOUBLE IS DISTINCT FROM round(r_emp) THEN 'employment' END,
    CASE WHEN mean_wage IS DISTINCT FROM round(r_mean::DECIMAL(38,6), 2) THEN 'mean_wage' END,
    CASE WHEN median_wage IS DISTINCT FROM round(r_med::DECIMAL(38,6), 2) THEN 'median_wage' END
  ], lambda x: x IS NOT NULL)) AS mismatched FROM r)
SELECT * FROM m WHERE len(mismatched) > 0"""

RESPONSE_PREVIEW_SQL = f"""WITH {DIMENSION_CTES}, {RECORDS_CTES}
SELECT d.request_id, d.occupation_code, coalesce(dm.occupation_name, 'Unknown') AS occupation_name,
  {series_id_sql('01').replace('occupation_code', 'd.occupation_code')} AS employment_series_id,
  {series_id_sql('13').replace('occupation_code', 'd.occupation_code')} AS median_wage_series_id,
  {series_id_sql('04').replace('occupation_code', 'd.occupation_code')} AS mean_wage_series_id,
  json_extract_string(s.body, '$.status') AS status,
  array_to_string(from_json(json_extract(s.body, '$.message'), '["VARCHAR"]'), '; ') AS messages,
  s.body AS raw_body, d.employment, d.mean_wage, d.median_wage, d.data_available,
  d.median_hourly, d.mean_hourly, d.wage_ratio, d.wage_distribution
FROM derived d LEFT JOIN resolution s USING (request_id)
LEFT JOIN dimension dm ON dm.occupation_code = d.occupation_code
WHERE d.request_kind = 'preview'"""

REFRESH_RESTART_SQL = """
SELECT run_id, row_number() OVER (ORDER BY requested_at, run_id)::INTEGER AS run_order
FROM refresh_runs WHERE run_id NOT IN (SELECT id FROM refresh_log WHERE id IS NOT NULL)"""

RETENTION_PURGE_SQL = """
SELECT 'salary_facts' AS table_name,
  count(*) FILTER (WHERE data_year < 2020)::BIGINT AS rows_deleted,
  count(*) FILTER (WHERE data_year >= 2020 OR data_year IS NULL)::BIGINT AS rows_kept,
  2020 AS cutoff_year, 'Cleaned data older than 2020' AS message FROM salary_facts
UNION ALL
SELECT 'refresh_log', count(*) FILTER (WHERE data_year < 2020)::BIGINT,
  count(*) FILTER (WHERE data_year >= 2020 OR data_year IS NULL)::BIGINT,
  2020, 'Cleaned data older than 2020' FROM refresh_log"""

CASCADE_DELETE_SQL = f"""WITH {DIMENSION_CTES},
gone AS (SELECT DISTINCT occupation_code FROM dimension WHERE is_active = false)
SELECT g.occupation_code, (SELECT count(*) FROM salary_facts f
                           WHERE f.occupation_code = g.occupation_code)::BIGINT AS facts_deleted
FROM gone g"""

ATTEMPT_INGEST_SQL = """
WITH a AS (SELECT DISTINCT * FROM api_attempts),
p AS (SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) = 'OBJECT'
                     ELSE false END AS body_valid FROM a)
SELECT request_id, attempt, occupation_code, start_year, end_year, called_at, landed_at, body,
  error_message, body_valid,
  CASE WHEN body_valid THEN json_extract_string(body, '$.status') END AS status,
  CASE WHEN body_valid THEN array_to_string(from_json(json_extract(body, '$.message'), '["VARCHAR"]'), '; ') END
    AS message_text,
  CASE WHEN body_valid THEN coalesce(json_array_length(body, '$.Results.series'), 0)::INTEGER END
    AS series_count
FROM p"""

SQL_VIEWS_SQL = f"""WITH {SNAPSHOT_CTES}
SELECT {summary_select('occupation_level')} FROM snapshot WHERE data_available
  AND data_year = (SELECT y FROM latest)
GROUP BY occupation_level, data_year"""


def _reject_counts_sql() -> str:
    from wagegrid.operators.dimension_sql import OCCUPATION_REJECTS_SQL
    from wagegrid.operators.facts_sql import FACT_REJECTS_SQL
    from wagegrid.operators.refresh_log_sql import REFRESH_LOG_REJECTS_SQL
    parts = [("occupation_seed", OCCUPATION_REJECTS_SQL), ("salary_facts", FACT_REJECTS_SQL),
             ("refresh_log", REFRESH_LOG_REJECTS_SQL)]
    union = " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, unnest(reasons) AS reason FROM ({sql})" for name, sql in parts)
    return (f"SELECT table_name, reason, count(*)::BIGINT AS rejected_rows FROM ({union}) "
            f"GROUP BY table_name, reason")


REJECT_REASON_COUNTS_SQL = _reject_counts_sql()
