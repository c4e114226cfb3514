"""Reference SQL (DuckDB dialect) stating what the fact jobs return."""

from wagegrid import schemas
from wagegrid.operators.dimension_sql import CLEAN_CODE_SQL, DIMENSION_CTES

FACT_COLUMN_LIST = ", ".join(schemas.FACT_COLUMNS)

# One row per key: latest update, then creation, availability, measures, raw
# text, and the remaining columns for a deterministic choice; nulls lowest.
FACT_STATE_CTES = f"""
fact_ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY occupation_code, data_year
      ORDER BY updated_date DESC NULLS LAST, created_date DESC NULLS LAST,
               data_available DESC NULLS LAST, employment DESC NULLS LAST,
               median_wage DESC NULLS LAST, mean_wage DESC NULLS LAST,
               raw_api_response DESC NULLS LAST, median_hourly DESC NULLS LAST,
               mean_hourly DESC NULLS LAST, wage_ratio DESC NULLS LAST,
               wage_distribution DESC NULLS LAST, bls_employment_series_id DESC NULLS LAST,
               bls_median_wage_series_id DESC NULLS LAST,
               bls_mean_wage_series_id DESC NULLS LAST) AS rn
  FROM salary_facts WHERE occupation_code IS NOT NULL AND data_year IS NOT NULL),
fact_state AS (SELECT {FACT_COLUMN_LIST} FROM fact_ranked WHERE rn = 1)
"""

FACT_STATE_SQL = f"WITH {FACT_STATE_CTES} SELECT * FROM fact_state"


def half_up_div_sql(num: str, den: str) -> str:
    """Integer ``num / den`` rounded half away from zero (den > 0)."""
    n, d = f"CAST(({num}) AS HUGEINT)", f"CAST(({den}) AS HUGEINT)"
    return (f"(CASE WHEN {n} >= 0 THEN (2 * {n} + {d}) // (2 * {d}) "
            f"ELSE -((2 * (-{n}) + {d}) // (2 * {d})) END)")


def scaled_int_sql(x: str, scale: int = 6) -> str:
    """A number as an integer count of 10^-scale units."""
    return f"CAST(round(CAST({x} AS DOUBLE) * {10 ** scale}) AS HUGEINT)"


def hourly_sql(x: str, width: int = 18) -> str:
    """Annual wage / 2080 rounded half up to 2 places, exactly."""
    units = scaled_int_sql(x)
    q = half_up_div_sql(f"{units} * 100", f"{schemas.HOURS_PER_YEAR} * 1000000")
    return f"CASE WHEN {x} IS NOT NULL THEN {cents_to_decimal(q, width)} END"


def cents_to_decimal(q: str, width: int = 18, scale: int = 2) -> str:
    """Exact DECIMAL from an integer count of 10^-scale units."""
    return (f"CAST(CAST({q} AS DECIMAL(18,0)) * CAST('0.{'0' * (scale - 1)}1' AS DECIMAL({scale + 1},{scale})) "
            f"AS DECIMAL({width},{scale}))")


def ratio_exact_cond_sql(mean: str, median: str) -> str:
    return f"({mean} IS NOT NULL AND {median} > 0)"


def ratio_sql(mean: str, median: str, width: int = 20) -> str:
    """mean / median rounded half up to 4 places, exactly."""
    q = half_up_div_sql(f"{scaled_int_sql(mean)} * 10000", scaled_int_sql(median))
    return f"CASE WHEN {ratio_exact_cond_sql(mean, median)} THEN {cents_to_decimal(q, width, 4)} END"


def label_sql(mean: str, median: str) -> str:
    """Skew label of the unrounded ratio, compared exactly in integers."""
    m, d = scaled_int_sql(mean), scaled_int_sql(median)
    return (f"CASE WHEN {ratio_exact_cond_sql(mean, median)} THEN "
            f"CASE WHEN 100 * {m} > 115 * {d} THEN '{schemas.RIGHT_SKEWED}' "
            f"WHEN 100 * {m} < 85 * {d} THEN '{schemas.LEFT_SKEWED}' "
            f"ELSE '{schemas.SYMMETRIC}' END END")


LABEL_LIST = ", ".join(f"'{v}'" for v in schemas.SKEW_LABELS)

FACT_REJECTS_SQL = f"""WITH {DIMENSION_CTES},
f AS (SELECT DISTINCT * FROM salary_facts),
checked AS (
  SELECT f.*, list_sort(list_filter([
      CASE WHEN f.occupation_code IS NULL OR f.occupation_code = '' THEN 'null_code' END,
      CASE WHEN length(f.occupation_code) > 10 THEN 'code_too_long' END,
      CASE WHEN data_year IS NULL OR data_year < 1901 OR data_year > 2155 THEN 'bad_year' END,
      CASE WHEN round(employment) < -2147483648 OR round(employment) > 2147483647
           THEN 'employment_range' END,
      CASE WHEN abs(median_wage) >= 100000000 OR abs(mean_wage) >= 100000000 THEN 'wage_range' END,
      CASE WHEN abs(median_hourly) >= 1000000 OR abs(mean_hourly) >= 1000000 THEN 'hourly_range' END,
      CASE WHEN abs(wage_ratio) >= 100 THEN 'ratio_range' END,
      CASE WHEN wage_distribution IS NOT NULL AND wage_distribution NOT IN ({LABEL_LIST})
           THEN 'bad_label' END,
      CASE WHEN greatest(coalesce(length(bls_employment_series_id), 0),
                         coalesce(length(bls_median_wage_series_id), 0),
                         coalesce(length(bls_mean_wage_series_id), 0)) > 50
           THEN 'series_id_too_long' END,
      CASE WHEN raw_api_response IS NOT NULL AND NOT json_valid(raw_api_response) THEN 'bad_json' END,
      CASE WHEN d.occupation_code IS NULL THEN 'unknown_occupation' END
    ], lambda x: x IS NOT NULL)) AS reasons
  FROM f LEFT JOIN (SELECT DISTINCT occupation_code FROM dimension) d
    ON f.occupation_code = d.occupation_code)
SELECT occupation_code, data_year, updated_date, reasons FROM checked WHERE len(reasons) > 0
"""

ORPHAN_FACTS_SQL = f"""WITH {DIMENSION_CTES}, {FACT_STATE_CTES}
SELECT occupation_code, data_year, data_available FROM fact_state f
WHERE NOT EXISTS (SELECT 1 FROM dimension d WHERE d.occupation_code = f.occupation_code)"""

DUPLICATE_FACT_KEYS_SQL = f"""
SELECT occupation_code, data_year, count(*)::BIGINT AS row_count,
       count(DISTINCT ({FACT_COLUMN_LIST}))::BIGINT AS distinct_rows
FROM salary_facts GROUP BY occupation_code, data_year HAVING count(*) > 1"""

DERIVED_FIELD_AUDIT_SQL = f"""WITH {FACT_STATE_CTES},
re AS (
  SELECT occupation_code, data_year, median_hourly, mean_hourly, wage_ratio, wage_distribution,
         {hourly_sql('median_wage')} AS e_median_hourly,
         {hourly_sql('mean_wage')} AS e_mean_hourly,
         {ratio_sql('mean_wage', 'median_wage')} AS e_wage_ratio,
         {label_sql('mean_wage', 'median_wage')} AS e_wage_distribution
  FROM fact_state),
m AS (
  SELECT occupation_code, data_year, list_sort(list_filter([
      CASE WHEN median_hourly IS DISTINCT FROM e_median_hourly THEN 'median_hourly' END,
      CASE WHEN mean_hourly IS DISTINCT FROM e_mean_hourly THEN 'mean_hourly' END,
      CASE WHEN wage_ratio IS DISTINCT FROM e_wage_ratio THEN 'wage_ratio' END,
      CASE WHEN wage_distribution IS DISTINCT FROM e_wage_distribution THEN 'wage_distribution' END
    ], lambda x: x IS NOT NULL)) AS mismatched FROM re)
SELECT * FROM m WHERE len(mismatched) > 0"""

SERIES_ID_AUDIT_SQL = f"""WITH {FACT_STATE_CTES},
m AS (
  SELECT occupation_code, data_year, list_sort(list_filter([
      CASE WHEN bls_employment_series_id IS DISTINCT FROM
           '{schemas.SERIES_PREFIX}' || {CLEAN_CODE_SQL} || '01' THEN 'bls_employment_series_id' END,
      CASE WHEN bls_median_wage_series_id IS DISTINCT FROM
           '{schemas.SERIES_PREFIX}' || {CLEAN_CODE_SQL} || '13' THEN 'bls_median_wage_series_id' END,
      CASE WHEN bls_mean_wage_series_id IS DISTINCT FROM
           '{schemas.SERIES_PREFIX}' || {CLEAN_CODE_SQL} || '04' THEN 'bls_mean_wage_series_id' END
    ], lambda x: x IS NOT NULL)) AS mismatched FROM fact_state)
SELECT * FROM m WHERE len(mismatched) > 0"""
