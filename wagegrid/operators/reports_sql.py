"""Reference SQL (DuckDB dialect) stating what the report jobs return."""

from wagegrid.operators.dimension_sql import DIMENSION_CTES
from wagegrid.operators.facts_sql import FACT_STATE_CTES

BASE_CTES = f"{DIMENSION_CTES}, {FACT_STATE_CTES}"

# The snapshot filters after the left join, as the view it stands for.
SNAPSHOT_CTES = BASE_CTES + """,
latest AS (SELECT max(data_year) AS y FROM fact_state WHERE data_available),
snapshot AS (
  SELECT d.occupation_code, d.occupation_name, d.occupation_category, d.occupation_level,
         d.scm_function, f.data_year, f.employment, f.median_wage, f.mean_wage,
         f.median_hourly, f.wage_ratio, f.wage_distribution, f.data_available
  FROM dimension d LEFT JOIN fact_state f ON d.occupation_code = f.occupation_code
  WHERE f.data_year = (SELECT y FROM latest) OR f.data_year IS NULL)
"""


def summary_select(group: str) -> str:
    return f"""{group}, data_year, count(*)::BIGINT AS occupation_count,
  sum(employment)::BIGINT AS total_employment,
  CAST(round(avg(median_wage)::DECIMAL(38,10), 6) AS DECIMAL(14,6)) AS avg_median_wage,
  min(median_wage) AS min_median_wage, max(median_wage) AS max_median_wage,
  stddev_pop(median_wage::DOUBLE) AS stddev_median_wage"""


LEVEL_WAGE_SUMMARY_SQL = f"""WITH {SNAPSHOT_CTES}
SELECT {summary_select('occupation_level')} FROM snapshot WHERE data_available
GROUP BY occupation_level, data_year"""

LEVELS_BY_WAGE_SQL = f"""WITH {SNAPSHOT_CTES},
s AS (SELECT {summary_select('occupation_level')} FROM snapshot WHERE data_available
      GROUP BY occupation_level, data_year)
SELECT *, row_number() OVER (ORDER BY avg_median_wage DESC NULLS LAST,
                             occupation_level ASC NULLS LAST, data_year ASC)::INTEGER AS sort_rank
FROM s"""

CURRENT_SALARY_SNAPSHOT_SQL = f"WITH {SNAPSHOT_CTES} SELECT * FROM snapshot"

CURRENT_BY_WAGE_SQL = f"""WITH {SNAPSHOT_CTES}
SELECT *, row_number() OVER (ORDER BY median_wage DESC NULLS LAST, occupation_code)::INTEGER
  AS sort_rank
FROM snapshot WHERE data_available"""

LATEST_AVAILABLE_YEAR_SQL = f"""WITH {FACT_STATE_CTES}
SELECT max(data_year)::INTEGER AS latest_year FROM fact_state WHERE data_available"""

AVAILABLE_ROWS_2018_SQL = f"""WITH {FACT_STATE_CTES}
SELECT occupation_code, data_year, employment, median_wage, mean_wage FROM fact_state
WHERE data_available AND data_year = 2018"""

DATA_EXISTS_2019_SQL = f"""WITH {FACT_STATE_CTES}
SELECT count(*)::BIGINT AS record_count, CASE WHEN count(*) > 0 THEN 1 ELSE 0 END::INTEGER AS exists_flag
FROM fact_state WHERE data_available AND data_year = 2019"""


def joined_summary_sql(group: str) -> str:
    return f"""WITH {BASE_CTES}
SELECT {summary_select(group)}
FROM fact_state f JOIN dimension d USING (occupation_code) WHERE f.data_available
GROUP BY {group}, data_year"""


LEVEL_SUMMARY_ALL_YEARS_SQL = joined_summary_sql("occupation_level")
FUNCTION_WAGE_SUMMARY_SQL = joined_summary_sql("scm_function")

SALARY_WITH_NAMES_SQL = f"""WITH {BASE_CTES}
SELECT f.occupation_code, d.occupation_name, f.data_year, f.employment, f.median_wage,
       f.mean_wage, f.data_available
FROM fact_state f JOIN dimension d USING (occupation_code)"""

RECENT_SALARY_ROWS_SQL = f"""WITH {BASE_CTES},
r AS (SELECT d.occupation_name, f.data_year, f.employment, f.median_wage, f.mean_wage,
        f.data_available, row_number() OVER (ORDER BY f.updated_date DESC NULLS LAST,
        f.occupation_code, f.data_year)::INTEGER AS sort_rank
      FROM fact_state f JOIN dimension d USING (occupation_code) WHERE f.data_available)
SELECT sort_rank, occupation_name, data_year, employment, median_wage, mean_wage, data_available
FROM r WHERE sort_rank <= 10"""

TOP_WAGES_PER_LEVEL_SQL = f"""WITH {SNAPSHOT_CTES},
r AS (SELECT occupation_level, row_number() OVER (PARTITION BY occupation_level
        ORDER BY median_wage DESC, occupation_code)::INTEGER AS rank,
        occupation_code, occupation_name, median_wage
      FROM snapshot WHERE data_available AND median_wage IS NOT NULL)
SELECT * FROM r WHERE rank <= 5"""

EMPLOYMENT_SHARE_BY_LEVEL_SQL = f"""WITH {SNAPSHOT_CTES},
l AS (SELECT occupation_level, coalesce(sum(employment), 0)::BIGINT AS total_employment
      FROM snapshot WHERE data_available GROUP BY occupation_level)
SELECT occupation_level, total_employment,
  CASE WHEN sum(total_employment) OVER () <> 0
       THEN total_employment::DOUBLE / sum(total_employment) OVER () END AS share
FROM l"""

SKEW_LABEL_COUNTS_SQL = f"""WITH {FACT_STATE_CTES}
SELECT data_year, wage_distribution, count(*)::BIGINT AS occupations FROM fact_state
WHERE data_available GROUP BY data_year, wage_distribution"""

COVERAGE_GAPS_SQL = f"""WITH {BASE_CTES},
latest AS (SELECT max(data_year) AS y FROM fact_state WHERE data_available),
grid AS (SELECT d.occupation_code, g.data_year FROM dimension d,
           (SELECT unnest(generate_series(2012, (SELECT y FROM latest))) AS data_year) g
         WHERE coalesce(d.is_active, false))
SELECT occupation_code, data_year::INTEGER AS data_year FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM fact_state f WHERE f.data_available
                  AND f.occupation_code = g.occupation_code AND f.data_year = g.data_year)"""
