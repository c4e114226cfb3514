"""Readers for the stored tables, always with their declared schema."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wagegrid import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: a Parquet file or folder."""
    return os.path.join(root, f"{name}.parquet")


def accept_repeated_names(spark: SparkSession) -> None:
    """Let JSON objects that repeat a field name parse, the last value winning."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema, columns in table order.

    Filters and projections applied later reach the Parquet scan.
    """
    accept_repeated_names(spark)
    schema = schemas.TABLES[name]
    df = spark.read.schema(schema).parquet(table_path(root, name))
    return df.select(*[f.name for f in schema.fields])


def if_present(load: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``load`` reads, or None when its path does not exist."""
    try:
        return load()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
