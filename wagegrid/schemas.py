"""Declared schemas of the stored tables and of the API response, and the
value domains that the validations check.

Tables are always read with these schemas and never inferred: an empty
partitioned table has no schema to infer, and the partition column would
come back last.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Occupation levels, in their declared order.
LEVELS = [
    "Management",
    "Core SCM Professional",
    "SCM-Adjacent Analytical",
    "Operational/Support",
    "Other",
]

# Supply-chain functions, in their declared order.
FUNCTIONS = [
    "Procurement & Sourcing",
    "Transportation & Logistics",
    "Supply Chain Planning",
    "Production Planning",
    "Supply Chain Analysis",
    "Process Optimization",
    "General Operations",
    "Other SCM Functions",
]

# Occupation categories and the sets a refresh may ask for.
CATEGORIES = ["core", "extended"]
OCCUPATION_SETS = ["core", "extended", "both"]

# Wage-skew labels given by the mean-to-median ratio.
RIGHT_SKEWED = "Right-skewed (high earners)"
LEFT_SKEWED = "Left-skewed (compressed)"
SYMMETRIC = "Relatively symmetric"
SKEW_LABELS = [RIGHT_SKEWED, LEFT_SKEWED, SYMMETRIC]

# Refresh outcomes stored in the log.
REFRESH_STATUSES = ["success", "partial", "failed"]

# API response status of a processed request.
REQUEST_SUCCEEDED = "REQUEST_SUCCEEDED"
REQUEST_NOT_PROCESSED = "REQUEST_NOT_PROCESSED"

# Series id layout: prefix, thirteen zeros, the six-digit code, a measure suffix.
SERIES_PREFIX = "OEUN" + "0" * 13
EMPLOYMENT_SUFFIX = "01"
MEAN_WAGE_SUFFIX = "04"
MEDIAN_WAGE_SUFFIX = "13"

# Hours in a working year, dividing annual wages into hourly ones.
HOURS_PER_YEAR = 2080

# Skew thresholds on the unrounded mean / median ratio.
RIGHT_SKEW_ABOVE = 1.15
LEFT_SKEW_BELOW = 0.85

# Maximum attempts per request that count.
MAX_ATTEMPTS = 3

# Length and range limits of the stored columns.
CODE_MAX_LEN = 10
NAME_MAX_LEN = 255
SERIES_ID_MAX_LEN = 50
YEAR_MIN, YEAR_MAX = 1901, 2155


def _fields(*specs) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in specs])


S, I, L, B, TS = (T.StringType(), T.IntegerType(), T.LongType(),
                  T.BooleanType(), T.TimestampNTZType())
WAGE = T.DecimalType(10, 2)
HOURLY = T.DecimalType(8, 2)
RATIO = T.DecimalType(6, 4)

OCCUPATION_SEED = _fields(
    ("occupation_code", S), ("occupation_name", S), ("occupation_category", S),
    ("occupation_level", S), ("scm_function", S), ("is_active", B),
    ("created_date", TS), ("updated_date", TS))

# The loaded dimension has the same eight columns.
OCCUPATION_DIMENSION = OCCUPATION_SEED

REFRESH_RUNS = _fields(
    ("run_id", L), ("requested_at", TS), ("data_year", I),
    ("occupation_set", S), ("force_refresh", B), ("fetch_started_at", TS),
    ("fetch_finished_at", TS))

FETCH_REQUESTS = _fields(
    ("request_id", L), ("run_id", L), ("occupation_code", S),
    ("start_year", I), ("end_year", I), ("request_kind", S),
    ("planned_at", TS))

API_ATTEMPTS = _fields(
    ("request_id", L), ("attempt", I), ("occupation_code", S),
    ("start_year", I), ("end_year", I), ("called_at", TS), ("landed_at", TS),
    ("body", S), ("error_message", S))

SALARY_FACTS = _fields(
    ("occupation_code", S), ("data_year", I), ("employment", I),
    ("median_wage", WAGE), ("mean_wage", WAGE), ("median_hourly", HOURLY),
    ("mean_hourly", HOURLY), ("wage_ratio", RATIO), ("wage_distribution", S),
    ("data_available", B), ("bls_employment_series_id", S),
    ("bls_median_wage_series_id", S), ("bls_mean_wage_series_id", S),
    ("raw_api_response", S), ("created_date", TS), ("updated_date", TS))

REFRESH_LOG = _fields(
    ("id", L), ("refresh_date", TS), ("data_year", I), ("occupation_set", S),
    ("occupations_requested", I), ("occupations_successful", I),
    ("api_calls_made", I), ("refresh_duration_seconds", I),
    ("bls_api_key_used", S), ("error_count", I), ("error_details", S),
    ("refresh_status", S))

TABLES = {
    "occupation_seed": OCCUPATION_SEED,
    "refresh_runs": REFRESH_RUNS,
    "fetch_requests": FETCH_REQUESTS,
    "api_attempts": API_ATTEMPTS,
    "salary_facts": SALARY_FACTS,
    "refresh_log": REFRESH_LOG,
}

# Tables of a store that jobs maintain.
STORE_TABLES = {
    "occupations": OCCUPATION_DIMENSION,
    "facts": SALARY_FACTS,
    "refresh_log": REFRESH_LOG,
}

# Values of columns that an insert leaves out; all others become null. NOW is the
# time of the insert.
NOW = object()
COLUMN_DEFAULTS = {
    "occupations": {"occupation_level": "Other", "scm_function": "Other SCM Functions",
                    "is_active": True, "created_date": NOW, "updated_date": NOW},
    "facts": {"data_available": False, "created_date": NOW, "updated_date": NOW},
    "refresh_log": {"refresh_date": NOW, "error_count": 0, "refresh_status": "success"},
}

FACT_KEY = ["occupation_code", "data_year"]
FACT_COLUMNS = [f.name for f in SALARY_FACTS.fields]
DIMENSION_COLUMNS = [f.name for f in OCCUPATION_DIMENSION.fields]

# The nine value columns an upsert replaces on an existing key.
UPSERT_VALUE_COLUMNS = [
    "employment", "median_wage", "mean_wage", "median_hourly", "mean_hourly",
    "wage_ratio", "wage_distribution", "data_available", "raw_api_response"]

# The fields of a response body that the jobs read; others are ignored.
OBSERVATION = T.StructType([
    T.StructField("year", S), T.StructField("value", S)])
SERIES = T.StructType([
    T.StructField("seriesID", S),
    T.StructField("data", T.ArrayType(OBSERVATION))])
RESPONSE_BODY = T.StructType([
    T.StructField("status", S),
    T.StructField("message", T.ArrayType(S)),
    T.StructField("Results", T.StructType([
        T.StructField("series", T.ArrayType(SERIES))]))])
