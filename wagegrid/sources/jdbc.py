"""Appending to and reading from a relational database table over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_table(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append every row of ``df`` to ``table``; the table is created when absent."""
    df.write.mode("append").jdbc(url, table, properties=properties or {})


def read_partitioned(spark: SparkSession, url: str, table: str, column: str, lower: int,
                     upper: int, partitions: int, properties: dict | None = None) -> DataFrame:
    """Read ``table`` split into ``partitions`` ranges of a numeric column,
    each range fetched by its own task."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})
