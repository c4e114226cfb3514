"""Ingesting landed API attempts into a parsed table of a store.

The store keeps a ledger of the files it has read, so a rerun opens only new ones.
Files are read with the declared schema, never inferred. Each body is parsed once;
rows whose body is present but not a JSON object are quarantined as well. Rows, ledger
and quarantine change together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagegrid import schemas
from wagegrid.functions import responses as R
from wagegrid.session import checkpointed
from wagegrid.sources import store
from wagegrid.sources.tables import accept_repeated_names, if_present

PARSED = T.StructType([
    *schemas.API_ATTEMPTS.fields, T.StructField("body_valid", T.BooleanType()), T.StructField("status", T.StringType()),
    T.StructField("message_text", T.StringType()), T.StructField("series_count", T.IntegerType())])
LEDGER = T.StructType([T.StructField("path", T.StringType()), T.StructField("modificationTime", T.TimestampType()),
                       T.StructField("length", T.LongType())])


def parse_attempts(attempts: DataFrame) -> DataFrame:
    """Distinct attempts with validity, status, joined messages and the
    number of series of each body."""
    rows = attempts.distinct()
    valid = R.is_json_object(F.col("body"))
    msg = F.from_json("body", "message array<string>")["message"]
    n_series = F.coalesce(F.json_array_length(F.get_json_object("body", "$.Results.series")), F.lit(0))
    return rows.select(
        "*", valid.alias("body_valid"),
        F.when(valid, R.status_of(F.col("body"))).alias("status"),
        F.when(valid, F.array_join(msg, "; ")).alias("message_text"),
        F.when(valid, n_series).cast("int").alias("series_count"))


def read_landed(spark: SparkSession, *paths: str, fmt: str = "parquet") -> DataFrame:
    """Landed attempts in Parquet or JSON Lines, with the declared schema."""
    accept_repeated_names(spark)
    if not paths:
        return spark.createDataFrame([], schemas.API_ATTEMPTS)
    df = spark.read.schema(schemas.API_ATTEMPTS).format(fmt).load(list(paths))
    return df.select(*schemas.API_ATTEMPTS.fieldNames())


def landed_files(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The files under ``path``: path, time and size. Their content is not read."""
    suffix = {"pathGlobFilter": "*.parquet"} if fmt == "parquet" else {}
    reader = spark.read.format("binaryFile").options(recursiveFileLookup="true", **suffix)
    found = if_present(lambda: reader.load(path))
    return spark.createDataFrame([], LEDGER) if found is None else found.select(*LEDGER.fieldNames())


def ingest_attempts(spark: SparkSession, landing: str, path: str, fmt: str = "parquet") -> int:
    """Add the attempts of files that the store at ``path`` has not read yet, and
    return how many files were new. Files that were rewritten count as new; rows
    that the table already holds are not added again."""
    change = store.Change(spark, path)
    new = landed_files(spark, landing, fmt).join(change.read("ledger", LEDGER), LEDGER.fieldNames(), "left_anti").transform(checkpointed)
    files = [r["path"] for r in new.select("path").collect()]  # as Spark's own list of input files
    if not files and "attempts" in change.tables:
        return 0
    parsed = parse_attempts(read_landed(spark, *files, fmt=fmt))
    if change.tables.get("attempts"):
        # Copies of a row agree in these three, and hold its hash.
        row = F.xxhash64(*schemas.API_ATTEMPTS.fieldNames())
        known = change.read("attempts", PARSED).select("end_year", "request_id", "attempt", row.alias("_row")).distinct()
        same = ["end_year", "request_id", "attempt", "_row"]
        parsed = parsed.withColumn("_row", row).join(known, same, "left_anti").select(*PARSED.fieldNames())
    parsed = parsed.withColumn(store.PARTITION, F.col("end_year")).transform(checkpointed)
    (change.append("attempts", parsed)
     .append("quarantine", parsed.filter(F.col("body").isNotNull() & ~F.col("body_valid")))
     .append("ledger", new).publish())
    return len(files)


def read_parsed(spark: SparkSession, path: str, table: str = "attempts") -> DataFrame:
    """The parsed attempts, or with ``table`` quarantine those that are not JSON."""
    return store.read(spark, path, table, PARSED)
