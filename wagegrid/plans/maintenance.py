"""Loading, retention and cascading deletes on the tables of a store.

Every job takes the folder of a store, whoever created it, and publishes its work
as one change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagegrid import schemas
from wagegrid.functions.runs import retention_cutoff, retention_message
from wagegrid.operators import dimension
from wagegrid.session import checkpointed
from wagegrid.sources import store

REJECTED_OCCUPATIONS = T.StructType([*schemas.OCCUPATION_SEED.fields, T.StructField("reasons", T.ArrayType(T.StringType()))])


def _stored(value: Column, kind: T.DataType) -> Column:
    """A value at its stored type, numbers rounded half away from zero."""
    if isinstance(kind, T.DecimalType):
        return F.round(value.try_cast("decimal(38,12)"), kind.scale).try_cast(kind)
    if isinstance(kind, (T.IntegerType, T.LongType)):
        return F.round(value.try_cast("decimal(38,12)"), 0).try_cast(kind)
    return value.try_cast(kind)


def conform_rows(rows: DataFrame, table: str, now: dt.datetime | str) -> DataFrame:
    """``rows`` with exactly the columns of a store's ``table``, at their types.

    A column that ``rows`` lacks gets the table's default, ``now`` for the dates; a
    null in a column that it has stays null. Values that do not fit their type
    become null, so check ranges first where that matters.
    """
    defaults, given = schemas.COLUMN_DEFAULTS[table], set(rows.columns)

    def column(field: T.StructField) -> Column:
        if field.name in given:
            return _stored(F.col(field.name), field.dataType)
        value = defaults.get(field.name)
        return F.lit(now if value is schemas.NOW else value).cast(field.dataType)

    return rows.select(*[column(f).alias(f.name) for f in schemas.STORE_TABLES[table].fields])


def load_dimension(spark: SparkSession, seed: DataFrame, path: str) -> DataFrame:
    """Fill the store's occupations from ``seed``: the validated rows, beside the
    rejected rows with reasons and the superseded ones. Together they account for
    every distinct input row."""
    rows = dimension.classify_seed_rows(seed).transform(checkpointed)
    fate = lambda name: rows.filter(F.col("fate") == name)
    (store.Change(spark, path)
     .replace("occupations", fate("kept").select(F.col("_code").alias("occupation_code"), *schemas.DIMENSION_COLUMNS[1:]))
     .replace("rejected_occupations", fate("rejected").select(*schemas.DIMENSION_COLUMNS, "reasons"))
     .replace("superseded_occupations", fate("superseded").select(*schemas.DIMENSION_COLUMNS))
     .publish())
    return store.read(spark, path, "occupations", schemas.OCCUPATION_DIMENSION)


def seed_occupations(spark: SparkSession, rows: DataFrame, path: str, now: dt.datetime | str) -> DataFrame:
    """Fill the store's occupations from rows that may lack columns."""
    return load_dimension(spark, conform_rows(rows, "occupations", now), path)


def retention_purge(spark: SparkSession, path: str, as_of_year: int, years: int = 5) -> DataFrame:
    """Delete fact and log rows whose data_year is below ``as_of_year - years``;
    null years stay. Other years are not touched, and facts and log change
    together. Returns per table the rows deleted and kept."""
    cutoff, change, out = retention_cutoff(as_of_year, years), store.Change(spark, path), []
    for table, name in [("facts", "salary_facts"), ("refresh_log", "refresh_log")]:
        # A table has few years, so their counts fit the driver.
        counts = change.read(table, schemas.STORE_TABLES[table]).groupBy("data_year").count().collect()
        old = [r for r in counts if r["data_year"] is not None and r["data_year"] < cutoff]
        deleted = sum(r["count"] for r in old)
        change.drop_years(table, [r["data_year"] for r in old])
        out.append((name, deleted, sum(r["count"] for r in counts) - deleted, cutoff, retention_message(cutoff)))
    change.publish()
    return spark.createDataFrame(
        out, "table_name string, rows_deleted bigint, rows_kept bigint, cutoff_year int, message string")


def cascade_delete(spark: SparkSession, path: str) -> DataFrame:
    """Delete inactive occupations and every fact row of those codes; only the
    years holding such rows are rewritten. Returns the facts deleted per code."""
    change = store.Change(spark, path)
    dim = change.read("occupations", schemas.OCCUPATION_DIMENSION)
    facts = change.read("facts", schemas.SALARY_FACTS)
    gone = dim.filter(F.col("is_active") == F.lit(False)).select("occupation_code").distinct().transform(checkpointed)
    hit = facts.join(gone, "occupation_code", "left_semi")
    per_code = hit.groupBy("occupation_code").agg(F.count(F.lit(1)).alias("facts_deleted"))
    result = (gone.join(per_code, "occupation_code", "left")
              .select("occupation_code", F.coalesce("facts_deleted", F.lit(0)).cast("bigint").alias("facts_deleted"))
              .transform(checkpointed))
    years = hit.select("data_year").distinct().transform(checkpointed)
    # Null-safe, so that facts without a year are kept or deleted by their code.
    remaining = (facts.join(F.broadcast(years), facts["data_year"].eqNullSafe(years["data_year"]), "left_semi")
                 .join(gone, "occupation_code", "left_anti"))
    (change.replace_years("facts", remaining, [r["data_year"] for r in years.collect()])
     .replace("occupations", dim.join(gone, "occupation_code", "left_anti")).publish())
    return result
