"""Reference SQL (DuckDB dialect) stating what the response jobs return."""

from wagegrid import schemas
from wagegrid.operators.facts_sql import hourly_sql, label_sql, ratio_sql

SERIES_TYPE = '[{"seriesID":"VARCHAR","data":[{"year":"VARCHAR","value":"VARCHAR"}]}]'


def parse_value_sql(e: str) -> str:
    """Observation text to a finite double, else NULL."""
    t = rf"regexp_replace({e}, '^\s+|\s+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({t}, '[0-9eE+.\\-]+') "
            f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END")


def measure_sql(sid: str) -> str:
    return (f"CASE WHEN suffix({sid}, '01') THEN 'employment' "
            f"WHEN suffix({sid}, '04') THEN 'mean_wage' "
            f"WHEN suffix({sid}, '13') THEN 'median_wage' END")


def series_sql(body: str) -> str:
    """The Results.series array of a valid JSON body."""
    return (f"CASE WHEN {body} IS NOT NULL AND json_valid({body}) THEN "
            f"from_json(json_extract({body}, '$.Results.series'), '{SERIES_TYPE}') END")


def firsts_sql(series: str) -> str:
    return (f"list_transform({series}, lambda s: {{'measure': {measure_sql('s.seriesID')}, "
            f"'value': {parse_value_sql('s.data[1].value')}}})")


def last_usable_sql(firsts: str, measure: str) -> str:
    return f"list_filter({firsts}, lambda x: x.measure = '{measure}' AND x.value IS NOT NULL)[-1].value"


RESOLUTION_CTES = f"""
att AS (SELECT DISTINCT * FROM api_attempts),
att_f AS (
  SELECT *,
    CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_extract_string(body, '$.status') END AS status,
    CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj,
    coalesce(body IS NOT NULL AND json_valid(body), false) AS valid
  FROM att),
att_g AS (
  SELECT *, coalesce(is_obj AND status = '{schemas.REQUEST_SUCCEEDED}', false) AS succ,
         attempt BETWEEN 1 AND 3 AS counted FROM att_f),
resolution AS (
  SELECT request_id,
    min(CASE WHEN succ AND counted THEN attempt END) AS success_attempt,
    arg_min(body, attempt) FILTER (WHERE succ AND counted) AS body,
    count(DISTINCT attempt)::INTEGER AS attempts_seen,
    count(DISTINCT CASE WHEN counted AND NOT succ THEN attempt END)::INTEGER AS failures,
    bool_or(succ AND attempt > 3) AS late_success,
    arg_max(error_message, attempt) FILTER (WHERE error_message IS NOT NULL) AS last_error,
    count(DISTINCT CASE WHEN valid AND status = '{schemas.REQUEST_NOT_PROCESSED}' THEN attempt END)
      AS refused_calls,
    count(DISTINCT CASE WHEN body IS NULL THEN attempt END) AS thrown_calls
  FROM att_g GROUP BY request_id)
"""

RECORDS_CTES = RESOLUTION_CTES + f""",
rec_j AS (
  SELECT r.request_id, r.run_id, r.request_kind, r.occupation_code, r.start_year AS data_year,
         s.success_attempt, s.body, {series_sql('s.body')} AS series
  FROM fetch_requests r LEFT JOIN resolution s USING (request_id)
  WHERE r.start_year = r.end_year),
rec_v AS (SELECT *, coalesce(len(series), 0) > 0 AS has_series, {firsts_sql('series')} AS firsts
          FROM rec_j),
rec_m AS (
  SELECT request_id, run_id, request_kind, occupation_code, data_year,
    CASE WHEN has_series THEN {last_usable_sql('firsts', 'employment')} END AS employment,
    CASE WHEN has_series THEN {last_usable_sql('firsts', 'mean_wage')} END AS mean_wage,
    CASE WHEN has_series THEN {last_usable_sql('firsts', 'median_wage')} END AS median_wage,
    CASE WHEN has_series THEN body END AS raw_api_response, success_attempt
  FROM rec_v),
records AS (
  SELECT request_id, run_id, request_kind, occupation_code, data_year, employment, mean_wage,
    median_wage, coalesce(employment, mean_wage, median_wage) IS NOT NULL AS data_available,
    raw_api_response, success_attempt
  FROM rec_m),
derived AS (
  SELECT *, {hourly_sql('median_wage')} AS median_hourly, {hourly_sql('mean_wage')} AS mean_hourly,
         {ratio_sql('mean_wage', 'median_wage')} AS wage_ratio,
         {label_sql('mean_wage', 'median_wage')} AS wage_distribution
  FROM records)
"""

ATTEMPT_RESOLUTION_SQL = f"""WITH {RESOLUTION_CTES}
SELECT request_id, success_attempt, body, attempts_seen, failures FROM resolution"""

SERIES_OBSERVATIONS_SQL = f"""WITH {RESOLUTION_CTES},
ok AS (SELECT request_id, {series_sql('body')} AS series FROM resolution WHERE body IS NOT NULL),
ex AS (SELECT request_id, unnest(generate_series(1, len(series))) AS i, series FROM ok
       WHERE len(series) > 0)
SELECT request_id, (i - 1)::INTEGER AS position, series[i].seriesID AS series_id,
       {measure_sql('series[i].seriesID')} AS measure,
       series[i].data[1].year AS first_year, series[i].data[1].value AS first_value,
       {parse_value_sql('series[i].data[1].value')} AS value
FROM ex"""

MEASURE_PIVOT_SQL = f"""WITH {RESOLUTION_CTES},
ok AS (SELECT request_id, {series_sql('body')} AS series FROM resolution WHERE body IS NOT NULL),
f AS (SELECT request_id, series, {firsts_sql('series')} AS firsts FROM ok WHERE len(series) > 0)
SELECT request_id, {last_usable_sql('firsts', 'employment')} AS employment,
       {last_usable_sql('firsts', 'mean_wage')} AS mean_wage,
       {last_usable_sql('firsts', 'median_wage')} AS median_wage,
       len(series)::INTEGER AS series_count
FROM f"""

RESPONSE_PROCESSING_SQL = f"WITH {RECORDS_CTES} SELECT * FROM records"

WAGE_DERIVATION_SQL = f"""WITH {RECORDS_CTES}
SELECT request_id, median_hourly, mean_hourly, wage_ratio, wage_distribution FROM derived"""

MISSING_RESPONSES_SQL = f"""WITH {RESOLUTION_CTES}
SELECT r.request_id, r.run_id, r.occupation_code,
  CASE WHEN s.request_id IS NULL THEN 'no_attempt' WHEN s.late_success THEN 'late_success'
       ELSE 'all_failed' END AS reason,
  coalesce(s.attempts_seen, 0)::INTEGER AS attempts, s.last_error
FROM fetch_requests r LEFT JOIN resolution s USING (request_id)
WHERE s.success_attempt IS NULL"""

LATE_ATTEMPTS_SQL = """
SELECT DISTINCT request_id, attempt, called_at, landed_at,
  floor(epoch_us(landed_at) - epoch_us(called_at)) // 1000000 AS delay_seconds
FROM api_attempts WHERE epoch_us(landed_at) - epoch_us(called_at) > 3600000000"""

ATTEMPT_RETRY_STATS_SQL = f"""WITH {RESOLUTION_CTES}
SELECT r.run_id, count(*)::BIGINT AS requests, coalesce(sum(s.attempts_seen), 0)::BIGINT AS calls,
  count(*) FILTER (WHERE s.attempts_seen > 1)::BIGINT AS retried_requests,
  count(*) FILTER (WHERE s.success_attempt IS NULL)::BIGINT AS failed_requests,
  coalesce(sum(s.refused_calls), 0)::BIGINT AS refused_calls,
  coalesce(sum(s.thrown_calls), 0)::BIGINT AS thrown_calls
FROM fetch_requests r LEFT JOIN resolution s USING (request_id)
WHERE r.run_id IS NOT NULL GROUP BY r.run_id"""

YEAR_DISCOVERY_SQL = f"""WITH {RESOLUTION_CTES},
d AS (SELECT r.occupation_code, s.body FROM fetch_requests r LEFT JOIN resolution s USING (request_id)
      WHERE r.request_kind = 'discovery'),
y AS (SELECT occupation_code, body IS NOT NULL AS ok,
        CASE WHEN body IS NOT NULL THEN flatten(list_transform(coalesce({series_sql('body')}, []),
             lambda s: list_transform(coalesce(s.data, []), lambda o: o.year))) END AS years
      FROM d),
e AS (SELECT occupation_code, unnest(years) AS year FROM y WHERE ok)
SELECT c.occupation_code,
  CASE WHEN c.ok THEN coalesce(list_sort(f.ys), []::VARCHAR[]) END AS years
FROM (SELECT occupation_code, bool_or(ok) AS ok FROM y GROUP BY occupation_code) c
LEFT JOIN (SELECT occupation_code, list(DISTINCT year) AS ys FROM e WHERE year IS NOT NULL
           GROUP BY occupation_code) f USING (occupation_code)"""

VALUE_REVISIONS_SQL = f"""WITH {RECORDS_CTES}
SELECT occupation_code, data_year, count(*)::BIGINT AS fetches,
  count(DISTINCT median_wage)::BIGINT AS distinct_medians,
  arg_min_null(median_wage, request_id) AS first_median,
  arg_max_null(median_wage, request_id) AS last_median,
  count(DISTINCT median_wage) > 1 AS revised
FROM records WHERE request_kind = 'refresh' AND data_available
GROUP BY occupation_code, data_year"""

# Exact distinct counts; the approximate job is checked against these
# within its relative error.
DISTINCT_OCCUPATIONS_SQL = f"""WITH {RECORDS_CTES}
SELECT data_year, count(DISTINCT occupation_code)::DOUBLE AS approx_distinct
FROM records WHERE data_available GROUP BY data_year"""
