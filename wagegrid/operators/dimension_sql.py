"""Reference SQL (DuckDB dialect) stating what the dimension jobs return.

Each constant is a complete query over the stored tables registered as
views under their own names; the tests compare the Spark jobs with them.
"""

from wagegrid import schemas

LEVEL_LIST = ", ".join(f"'{v}'" for v in schemas.LEVELS)
FUNCTION_LIST = ", ".join(f"'{v}'" for v in schemas.FUNCTIONS)

# Seed rows with their trimmed code, row reasons and fate; then the dimension.
DIMENSION_CTES = rf"""
seed_rows AS (SELECT DISTINCT * FROM occupation_seed),
seed_checked AS (
  SELECT *, list_sort(list_filter([
      CASE WHEN code_t IS NULL OR code_t = '' THEN 'null_code' END,
      CASE WHEN length(code_t) > 10 THEN 'code_too_long' END,
      CASE WHEN occupation_name IS NULL THEN 'null_name' END,
      CASE WHEN length(occupation_name) > 255 THEN 'name_too_long' END,
      CASE WHEN occupation_category IS NULL
                OR occupation_category NOT IN ('core', 'extended') THEN 'bad_category' END,
      CASE WHEN occupation_level IS NOT NULL
                AND occupation_level NOT IN ({LEVEL_LIST}) THEN 'bad_level' END,
      CASE WHEN scm_function IS NOT NULL
                AND scm_function NOT IN ({FUNCTION_LIST}) THEN 'bad_function' END
    ], lambda x: x IS NOT NULL)) AS row_reasons
  FROM (SELECT *, regexp_replace(occupation_code, '^\s+|\s+$', '', 'g') AS code_t FROM seed_rows)),
seed_latest AS (
  SELECT *, updated_date IS NOT DISTINCT FROM
            max(updated_date) OVER (PARTITION BY code_t) AS is_latest
  FROM seed_checked WHERE len(row_reasons) = 0),
seed_valid AS (
  SELECT *, sum(CASE WHEN is_latest THEN 1 ELSE 0 END) OVER (PARTITION BY code_t) AS n_latest
  FROM seed_latest),
dimension AS (
  SELECT code_t AS occupation_code, occupation_name, occupation_category, occupation_level,
         scm_function, is_active, created_date, updated_date
  FROM seed_valid WHERE is_latest AND n_latest = 1),
seed_rejected AS (
  SELECT occupation_code, occupation_name, occupation_category, occupation_level,
         scm_function, is_active, created_date, updated_date, row_reasons AS reasons
  FROM seed_checked WHERE len(row_reasons) > 0
  UNION ALL
  SELECT occupation_code, occupation_name, occupation_category, occupation_level,
         scm_function, is_active, created_date, updated_date, ['duplicate_key'] AS reasons
  FROM seed_valid WHERE n_latest > 1)
"""

OCCUPATION_LOAD_SQL = f"WITH {DIMENSION_CTES} SELECT * FROM dimension"

OCCUPATION_REJECTS_SQL = f"WITH {DIMENSION_CTES} SELECT * FROM seed_rejected"

DUPLICATE_OCCUPATION_CODES_SQL = r"""
WITH t AS (SELECT *, regexp_replace(occupation_code, '^\s+|\s+$', '', 'g') AS code_t
           FROM occupation_seed)
SELECT code_t AS occupation_code, count(*)::BIGINT AS row_count,
       count(DISTINCT (occupation_code, occupation_name, occupation_category, occupation_level,
                       scm_function, is_active, created_date, updated_date))::BIGINT AS distinct_rows
FROM t WHERE code_t IS NOT NULL GROUP BY code_t HAVING count(*) > 1
"""

ACTIVE_OCCUPATIONS_CORE_SQL = f"""WITH {DIMENSION_CTES}
SELECT occupation_code, occupation_name FROM dimension
WHERE coalesce(is_active, false) AND occupation_category = 'core'"""

# The code's hyphens removed and zero-padded to at least six characters.
CLEAN_CODE_SQL = ("lpad(replace(occupation_code, '-', ''), "
                  "greatest(length(replace(occupation_code, '-', '')), 6)::INTEGER, '0')")

REQUEST_PLAN_BOTH_2024_SQL = f"""WITH {DIMENSION_CTES}
SELECT occupation_code,
       '{schemas.SERIES_PREFIX}' || {CLEAN_CODE_SQL} || '01' AS employment_series_id,
       '{schemas.SERIES_PREFIX}' || {CLEAN_CODE_SQL} || '13' AS median_wage_series_id,
       '{schemas.SERIES_PREFIX}' || {CLEAN_CODE_SQL} || '04' AS mean_wage_series_id,
       '2024' AS startyear, '2024' AS endyear
FROM dimension WHERE coalesce(is_active, false)"""

OCCUPATION_LOOKUP_SQL = f"""WITH {DIMENSION_CTES}
SELECT c.occupation_code, coalesce(d.occupation_name, 'Unknown') AS occupation_name
FROM (SELECT DISTINCT occupation_code FROM fetch_requests) c
LEFT JOIN dimension d USING (occupation_code)"""

OCCUPATION_COUNT_SQL = f"WITH {DIMENSION_CTES} SELECT count(*)::BIGINT AS occupation_count FROM dimension"
