"""Reference SQL (DuckDB dialect) stating what the analytical jobs return."""

from wagegrid.operators.facts_sql import FACT_STATE_CTES
from wagegrid.operators.reports_sql import BASE_CTES

WAGE_HISTORY_SQL = f"""WITH {FACT_STATE_CTES},
r AS (SELECT occupation_code, data_year, median_wage,
        lag(data_year) OVER w AS prev_year, lag(median_wage) OVER w AS prev_median_wage
      FROM fact_state WHERE data_available AND median_wage IS NOT NULL
      WINDOW w AS (PARTITION BY occupation_code ORDER BY data_year))
SELECT *, CASE WHEN prev_median_wage IS NOT NULL AND prev_median_wage <> 0
  THEN (median_wage::DOUBLE - prev_median_wage::DOUBLE) / prev_median_wage::DOUBLE * 100 END
  AS change_pct
FROM r"""

MEDIAN_WAGE_FORECAST_SQL = f"""WITH {FACT_STATE_CTES},
p AS (SELECT occupation_code, data_year::DOUBLE AS x, median_wage::DOUBLE AS y, data_year
      FROM fact_state WHERE data_available AND median_wage IS NOT NULL),
fit AS (SELECT occupation_code, count(DISTINCT data_year)::INTEGER AS n_years,
          max(data_year)::INTEGER AS base_year, regr_slope(y, x) AS slope,
          regr_intercept(y, x) AS intercept
        FROM p GROUP BY occupation_code)
SELECT occupation_code, n_years, base_year, (base_year + 1)::INTEGER AS forecast_year, slope,
  intercept + slope * (base_year + 1) AS predicted_median
FROM fit WHERE n_years >= 3"""

WEIGHTED_LEVEL_WAGES_SQL = f"""WITH {BASE_CTES}
SELECT occupation_level, data_year, avg(median_wage::DOUBLE) AS plain_avg,
  CASE WHEN sum(employment) FILTER (WHERE median_wage IS NOT NULL) <> 0 THEN
    sum(employment::DOUBLE * median_wage::DOUBLE) FILTER (WHERE median_wage IS NOT NULL AND employment IS NOT NULL)
    / sum(employment::DOUBLE) FILTER (WHERE median_wage IS NOT NULL AND employment IS NOT NULL) END
    AS weighted_avg
FROM fact_state f JOIN dimension d USING (occupation_code) WHERE f.data_available
GROUP BY occupation_level, data_year"""

# Exact quantiles at rank ceil(q * n); the approximate job must land within
# its rank error of these.
WAGE_QUANTILES_SQL = f"""WITH {BASE_CTES},
v AS (SELECT occupation_level, data_year, median_wage::DOUBLE AS m,
        row_number() OVER (PARTITION BY occupation_level, data_year ORDER BY median_wage) AS rk,
        count(*) OVER (PARTITION BY occupation_level, data_year) AS n
      FROM fact_state f JOIN dimension d USING (occupation_code)
      WHERE f.data_available AND f.median_wage IS NOT NULL)
SELECT occupation_level, data_year, max(n)::BIGINT AS n_values,
  max(m) FILTER (WHERE rk = ceil(0.25 * n)) AS p25, max(m) FILTER (WHERE rk = ceil(0.5 * n)) AS p50,
  max(m) FILTER (WHERE rk = ceil(0.75 * n)) AS p75, max(m) FILTER (WHERE rk = ceil(0.9 * n)) AS p90
FROM v GROUP BY occupation_level, data_year"""
