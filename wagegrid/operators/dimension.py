"""The occupation dimension: load with validation, lookups and request plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagegrid import schemas
from wagegrid.functions import codes
from wagegrid.operators.common import count_distinct_rows, reasons_array

SEED_COLUMNS = schemas.DIMENSION_COLUMNS


def _with_load_checks(seed: DataFrame) -> DataFrame:
    """Distinct input rows with the trimmed code and their row-level reasons."""
    code_t = codes.trim_space(F.col("occupation_code"))
    rows = seed.select(*SEED_COLUMNS).distinct().withColumn("_code", code_t)
    reasons = reasons_array(
        (F.col("_code").isNull() | (F.col("_code") == ""), "null_code"),
        (F.length("_code") > schemas.CODE_MAX_LEN, "code_too_long"),
        (F.col("occupation_name").isNull(), "null_name"),
        (F.length("occupation_name") > schemas.NAME_MAX_LEN, "name_too_long"),
        (~F.coalesce(F.col("occupation_category").isin(schemas.CATEGORIES), F.lit(False)),
         "bad_category"),
        (F.col("occupation_level").isNotNull()
         & ~F.col("occupation_level").isin(schemas.LEVELS), "bad_level"),
        (F.col("scm_function").isNotNull()
         & ~F.col("scm_function").isin(schemas.FUNCTIONS), "bad_function"),
    )
    return rows.withColumn("_reasons", reasons)


def classify_seed_rows(seed: DataFrame) -> DataFrame:
    """Every distinct input row with its fate: ``kept``, ``superseded`` or
    ``rejected``, and the sorted reasons of a rejected row.

    Among valid rows of one trimmed code the latest ``updated_date`` wins
    (null oldest); when different rows share that latest value, every valid
    row of the code is rejected as a duplicate key.
    """
    rows = _with_load_checks(seed)
    valid = F.size("_reasons") == 0
    by_code = Window.partitionBy("_code")
    latest = F.max(F.when(valid, F.col("updated_date"))).over(by_code)
    n_valid = F.sum(F.when(valid, 1).otherwise(0)).over(by_code)
    is_latest = valid & (F.col("updated_date").eqNullSafe(latest)
                         | (latest.isNull() & F.col("updated_date").isNull()))
    n_latest = F.sum(F.when(is_latest, 1).otherwise(0)).over(by_code)
    rows = (rows.withColumn("_is_latest", is_latest)
            .withColumn("_n_latest", F.when(n_valid > 0, n_latest)))
    dup = valid & (F.col("_n_latest") > 1)
    fate = (F.when(~valid | dup, F.lit("rejected"))
            .when(F.col("_is_latest"), F.lit("kept"))
            .otherwise(F.lit("superseded")))
    reasons = F.when(dup, F.array(F.lit("duplicate_key"))).otherwise(F.col("_reasons"))
    return (rows.withColumn("fate", fate).withColumn("reasons", reasons)
            .drop("_reasons", "_is_latest", "_n_latest"))


def load_occupations(seed: DataFrame) -> DataFrame:
    """The dimension: one validated row per trimmed code, eight columns.

    Null level, function, flag and dates stay null; no default fills them.
    """
    rows = classify_seed_rows(seed).filter(F.col("fate") == "kept")
    return rows.select(F.col("_code").alias("occupation_code"), *SEED_COLUMNS[1:])


def occupation_rejects(seed: DataFrame) -> DataFrame:
    """Distinct input rows the load rejects, as given, with every reason."""
    rows = classify_seed_rows(seed).filter(F.col("fate") == "rejected")
    return rows.select(*SEED_COLUMNS, "reasons")


def duplicate_occupation_codes(seed: DataFrame) -> DataFrame:
    """Trimmed codes occurring in more than one input row (copies count)."""
    rows = seed.withColumn("_code", codes.trim_space(F.col("occupation_code")))
    rows = rows.filter(F.col("_code").isNotNull())
    counted = count_distinct_rows(rows, ["_code"], ["_code", *SEED_COLUMNS])
    return (counted.filter(F.col("row_count") > 1)
            .select(F.col("_code").alias("occupation_code"),
                    F.col("row_count").cast("bigint"),
                    F.col("distinct_rows").cast("bigint")))


def normalize_set(occupation_set: str | None) -> str | None:
    """The set argument trimmed and lower-cased; None when unknown."""
    if occupation_set is None:
        return None
    s = occupation_set.strip().lower()
    return s if s in schemas.OCCUPATION_SETS else None


def active_occupations(dim: DataFrame, occupation_set: str = "both") -> DataFrame:
    """Code and name of active occupations of a set; ``both`` takes every
    category and an unknown set gives no rows."""
    s = normalize_set(occupation_set)
    rows = dim.filter(F.coalesce(F.col("is_active"), F.lit(False)))
    if s is None:
        rows = rows.filter(F.lit(False))
    elif s != "both":
        rows = rows.filter(F.col("occupation_category") == s)
    return rows.select("occupation_code", "occupation_name")


def request_plan(dim: DataFrame, occupation_set: str = "both",
                 start_year: int = 2024, end_year: int = 2024) -> DataFrame:
    """One API request per active occupation of a set: three series ids and
    the year range as text. No credential travels with the request."""
    occ = active_occupations(dim, occupation_set)
    code = F.col("occupation_code")
    return occ.select(
        code,
        codes.employment_series_id(code).alias("employment_series_id"),
        codes.median_wage_series_id(code).alias("median_wage_series_id"),
        codes.mean_wage_series_id(code).alias("mean_wage_series_id"),
        F.lit(str(start_year)).alias("startyear"),
        F.lit(str(end_year)).alias("endyear"))


def occupation_lookup(codes_df: DataFrame, dim: DataFrame) -> DataFrame:
    """Name for each distinct code, whether or not active, else ``Unknown``."""
    wanted = codes_df.select("occupation_code").distinct()
    names = dim.select("occupation_code", "occupation_name")
    return (wanted.join(names, "occupation_code", "left")
            .select("occupation_code",
                    F.coalesce("occupation_name", F.lit("Unknown")).alias("occupation_name")))


def occupation_count(dim: DataFrame) -> DataFrame:
    """Number of definitions, inactive ones included."""
    return dim.agg(F.count(F.lit(1)).cast("bigint").alias("occupation_count"))
