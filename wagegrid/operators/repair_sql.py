"""Reference SQL (DuckDB dialect) stating what the repair jobs and the reports on
gaps and wage changes return."""

from wagegrid import schemas
from wagegrid.operators.dimension_sql import DIMENSION_CTES
from wagegrid.operators.facts_sql import FACT_STATE_CTES, hourly_sql, label_sql, ratio_sql
from wagegrid.operators.reports_sql import BASE_CTES, COVERAGE_GAPS_SQL
from wagegrid.operators.responses_sql import firsts_sql, last_usable_sql, series_sql
from wagegrid.plans.refresh_sql import RUN_METRICS_SQL, UPSERT_NOW_SQL, series_id_sql

GAP_REQUEST_PLAN_SQL = f"""WITH gaps AS ({COVERAGE_GAPS_SQL}),
g AS (SELECT *, lag(data_year) OVER w AS before FROM gaps WINDOW w AS (PARTITION BY occupation_code ORDER BY data_year)),
s AS (SELECT *, sum(CASE WHEN before = data_year - 1 THEN 0 ELSE 1 END) OVER (
        PARTITION BY occupation_code ORDER BY data_year) AS stretch FROM g)
SELECT occupation_code, {series_id_sql('01')} AS employment_series_id, {series_id_sql('13')} AS median_wage_series_id,
  {series_id_sql('04')} AS mean_wage_series_id, min(data_year)::VARCHAR AS startyear, max(data_year)::VARCHAR AS endyear,
  count(*)::INTEGER AS missing_years
FROM s GROUP BY occupation_code, stretch"""

WAGE_GROWTH_BY_FUNCTION_SQL = f"""WITH {BASE_CTES},
g AS (SELECT scm_function, data_year,
        sum(employment::DOUBLE * median_wage) FILTER (WHERE employment IS NOT NULL AND median_wage IS NOT NULL)
          / nullif(sum(employment) FILTER (WHERE employment IS NOT NULL AND median_wage IS NOT NULL), 0) AS weighted_median
      FROM fact_state JOIN dimension USING (occupation_code) WHERE data_available GROUP BY ALL)
SELECT a.scm_function, a.data_year, a.weighted_median, b.weighted_median AS prev_weighted_median,
  (a.weighted_median - b.weighted_median) / nullif(b.weighted_median, 0) * 100 AS change_pct
FROM g a LEFT JOIN g b ON a.scm_function IS NOT DISTINCT FROM b.scm_function AND b.data_year = a.data_year - 1"""

WAGE_CHANGE_DRIVERS_SQL = f"""WITH {BASE_CTES},
r AS (SELECT occupation_code, scm_function, data_year, employment::DOUBLE AS n, median_wage::DOUBLE AS w
      FROM fact_state JOIN dimension USING (occupation_code)
      WHERE data_available AND median_wage IS NOT NULL AND employment > 0),
total AS (SELECT scm_function, data_year, sum(n * w) / sum(n) AS average FROM r GROUP BY ALL),
pairs AS (SELECT b.scm_function, b.data_year, a.w AS w0, b.w AS w1,
            a.n / sum(a.n) OVER g AS s0, b.n / sum(b.n) OVER g AS s1
          FROM r a JOIN r b ON a.occupation_code = b.occupation_code AND b.data_year = a.data_year + 1
          WINDOW g AS (PARTITION BY b.scm_function, b.data_year)),
effects AS (SELECT scm_function, data_year, sum((s0 + s1) / 2 * (w1 - w0)) AS pay_effect,
              sum((s1 - s0) * (w0 + w1) / 2) AS mix_effect FROM pairs GROUP BY ALL)
SELECT e.scm_function, e.data_year, t.average - b.average AS wage_change, pay_effect, mix_effect
FROM effects e
JOIN total t ON t.scm_function IS NOT DISTINCT FROM e.scm_function AND t.data_year = e.data_year
JOIN total b ON b.scm_function IS NOT DISTINCT FROM e.scm_function AND b.data_year = e.data_year - 1"""

_FIGURES = ["occupations_requested", "occupations_successful", "api_calls_made", "error_count", "error_details", "refresh_status"]
_LOG = [f"CASE WHEN m.run_id IS NULL THEN l.{f.name} ELSE m.{f.name} END AS {f.name}" if f.name in _FIGURES else f"l.{f.name}"
        for f in schemas.REFRESH_LOG.fields]
_CHANGED = ", ".join(f"CASE WHEN m.run_id IS NOT NULL AND l.{c} IS DISTINCT FROM m.{c} THEN '{c}' END" for c in _FIGURES)

REFRESH_LOG_REPAIR_SQL = f"""WITH metrics AS ({RUN_METRICS_SQL}),
m AS (SELECT * FROM metrics WHERE run_id IN (SELECT run_id FROM fetch_requests WHERE run_id IS NOT NULL))
SELECT {', '.join(_LOG)}, list_sort(list_filter([{_CHANGED}], lambda x: x IS NOT NULL)) AS corrected
FROM (SELECT DISTINCT * FROM refresh_log) l LEFT JOIN m ON l.id = m.run_id"""

# The load of occupations, from rows whose last three columns are the defaults.
_GIVEN = f"""(SELECT occupation_code, occupation_name, occupation_category, occupation_level, scm_function,
  true AS is_active, {UPSERT_NOW_SQL} AS created_date, {UPSERT_NOW_SQL} AS updated_date FROM occupation_seed)"""
OCCUPATION_SEEDING_SQL = f"WITH {DIMENSION_CTES.replace('FROM occupation_seed', f'FROM {_GIVEN}')} SELECT * FROM dimension"

_REBUILT = {
    "employment": "CAST(n_employment AS INTEGER)", "median_wage": "CAST(n_median AS DECIMAL(10,2))", "mean_wage": "CAST(n_mean AS DECIMAL(10,2))",
    "median_hourly": "CAST(h_median AS DECIMAL(8,2))", "mean_hourly": "CAST(h_mean AS DECIMAL(8,2))", "wage_ratio": "CAST(n_ratio AS DECIMAL(6,4))",
    "wage_distribution": "n_label", "data_available": "n_available", "bls_employment_series_id": series_id_sql("01"),
    "bls_median_wage_series_id": series_id_sql("13"), "bls_mean_wage_series_id": series_id_sql("04")}
_STORED = [f.name for f in schemas.SALARY_FACTS.fields]
_DIFFERS = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM r_{c} THEN '{c}' END" for c in _REBUILT)
_OUT = ", ".join(f"r_{c} AS {c}" if c in _REBUILT else
                 f"CASE WHEN len(repaired) > 0 THEN {UPSERT_NOW_SQL} ELSE updated_date END AS updated_date" if c == "updated_date" else c
                 for c in _STORED)

FACT_REPAIR_SQL = f"""WITH {FACT_STATE_CTES},
a AS (SELECT *, {series_sql('raw_api_response')} AS series FROM fact_state),
b AS (SELECT *, coalesce(len(series), 0) > 0 AS again, {firsts_sql('series')} AS firsts FROM a),
c AS (SELECT *, {last_usable_sql('firsts', 'employment')} AS f_e, {last_usable_sql('firsts', 'median_wage')} AS f_md,
        {last_usable_sql('firsts', 'mean_wage')} AS f_mn FROM b),
d AS (SELECT *, CASE WHEN again THEN round(f_e) ELSE employment END AS n_employment,
        CASE WHEN again THEN round(f_md::DECIMAL(38,6), 2) ELSE median_wage END AS n_median,
        CASE WHEN again THEN round(f_mn::DECIMAL(38,6), 2) ELSE mean_wage END AS n_mean,
        CASE WHEN again THEN coalesce(f_e, f_md, f_mn) IS NOT NULL ELSE data_available END AS n_available FROM c),
e AS (SELECT *, {hourly_sql('n_median')} AS h_median, {hourly_sql('n_mean')} AS h_mean,
        {ratio_sql('n_mean', 'n_median')} AS n_ratio, {label_sql('n_mean', 'n_median')} AS n_label FROM d),
f AS (SELECT *, NOT coalesce(abs(n_employment) > 2147483647 OR length({series_id_sql('01')}) > 50, false)
        AND coalesce(abs(n_median), 0) < 1e8 AND coalesce(abs(n_mean), 0) < 1e8 AND coalesce(abs(h_median), 0) < 1e6
        AND coalesce(abs(h_mean), 0) < 1e6 AND coalesce(abs(n_ratio), 0) < 100 AS fits FROM e),
g AS (SELECT *, {', '.join(f'CASE WHEN fits THEN {e} ELSE {c} END AS r_{c}' for c, e in _REBUILT.items())} FROM f),
h AS (SELECT *, list_sort(list_filter([{_DIFFERS}], lambda x: x IS NOT NULL)) AS repaired FROM g)
SELECT {_OUT}, repaired FROM h"""
