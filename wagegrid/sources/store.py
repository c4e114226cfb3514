"""Stored tables with all-or-nothing changes.

A store is a folder. A change first writes its rows to new folders and then one
manifest, a single small file that names the folders of every table. Readers follow
the newest manifest, so they see all of a change or nothing of it, over any number
of tables. A job that stops earlier leaves folders that no manifest names.

Rows are parted by ``data_year`` where a table has it. A change of some years names
the old folders of all others again, so those are never rewritten; deleting a year
only stops naming it. Files stay in place, so that a DataFrame read before a change
stays valid; retired_folders lists those that are no longer needed. One writer at a
time: a second one that starts from the same version is refused.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagegrid.sources.tables import if_present

PARTITION = "data_year"
MANIFEST = "version long, name string, folder string, part string"
NULL_YEAR = "__HIVE_DEFAULT_PARTITION__"


def _part(year: int | None) -> str:
    return f"{PARTITION}={NULL_YEAR if year is None else year}"


def _manifests(spark: SparkSession, path: str) -> DataFrame:
    found = if_present(lambda: spark.read.schema(MANIFEST).parquet(f"{path}/manifests"))
    return spark.createDataFrame([], MANIFEST) if found is None else found


def _newest(spark: SparkSession, path: str) -> tuple[int, dict[str, list[tuple[str, str]]]]:
    """The version, and each table's folders with the parts of them that count."""
    rows = _manifests(spark, path)
    version = rows.agg(F.max("version")).first()[0] or 0
    tables: dict[str, list[tuple[str, str]]] = {}
    for r in rows.where(F.col("version") == version).collect():
        tables.setdefault(r["name"], []).extend([(r["folder"], r["part"])] if r["folder"] else [])
    return version, tables


def table_names(spark: SparkSession, path: str) -> list[str]:
    """Tables of the store, empty ones included."""
    return sorted(_newest(spark, path)[1])


def read(spark: SparkSession, path: str, name: str, schema: T.StructType) -> DataFrame:
    """A table as the newest manifest has it; empty when it holds no rows."""
    return _read(spark, path, name, schema, _newest(spark, path)[1].get(name, []))


def _read(spark: SparkSession, path: str, name: str, schema: T.StructType, parts: list[tuple[str, str]]) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    base = f"{path}/tables/{name}"
    found = spark.read.schema(schema).option("basePath", base).parquet(*[f"{base}/folder={f}/{p}" for f, p in parts])
    return found.select(*[f.name for f in schema.fields])


def retired_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders that earlier manifests name and the newest does not. They can be
    removed once no reader uses an earlier version."""
    _, tables = _newest(spark, path)
    used = {(name, folder, part) for name, parts in tables.items() for folder, part in parts}
    named = {(r["name"], r["folder"], r["part"]) for r in _manifests(spark, path).where("folder is not null").drop("version").distinct().collect()}
    return sorted(f"{path}/tables/{name}/folder={folder}/{part}" for name, folder, part in named - used)


class Change:
    """One change of a store, visible to readers from publish() on."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.version, self.tables = _newest(spark, path)

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """A table as it was before this change."""
        return _read(self.spark, self.path, name, schema, self.tables.get(name, []))

    def _write(self, name: str, df: DataFrame) -> list[tuple[str, str]]:
        folder = f"f{uuid.uuid4().hex}"
        target = f"{self.path}/tables/{name}/folder={folder}"
        if PARTITION not in df.columns:
            df.write.parquet(target)
            return [(folder, "")]
        rows = df.hint("rebalance", PARTITION)  # a large year goes to several tasks
        if "occupation_code" in df.columns:
            rows = rows.sortWithinPartitions(PARTITION, "occupation_code")
        rows.write.partitionBy(PARTITION).parquet(target)
        years = self.spark.read.schema(f"{PARTITION} int").parquet(target).distinct().collect()
        return [(folder, _part(r[0])) for r in years]

    def create(self, *names: str) -> Change:
        """Make tables that hold nothing, whatever they held before."""
        self.tables |= {name: [] for name in names}
        return self

    def replace(self, name: str, df: DataFrame) -> Change:
        """Give a table new content."""
        self.tables[name] = self._write(name, df)
        return self

    def replace_years(self, name: str, df: DataFrame, years: Iterable[int | None] = ()) -> Change:
        """Give the years in ``df``, and those of ``years``, new content; other
        years stay as they are. A year without rows in ``df`` is emptied."""
        new = self._write(name, df)
        gone = {part for _, part in new} | {_part(y) for y in years}
        self.tables[name] = [x for x in self.tables.get(name, []) if x[1] not in gone] + new
        return self

    def append(self, name: str, df: DataFrame) -> Change:
        """Add rows to a table."""
        self.tables[name] = self.tables.get(name, []) + self._write(name, df)
        return self

    def drop_years(self, name: str, years: Iterable[int | None]) -> Change:
        """Delete all rows of some years."""
        gone = {_part(y) for y in years}
        self.tables[name] = [x for x in self.tables.get(name, []) if x[1] not in gone]
        return self

    def publish(self) -> None:
        """Make the change visible, by one file in a folder that must be new."""
        self.version += 1
        rows = [(name, folder, part) for name, parts in self.tables.items() for folder, part in parts or [(None, None)]]
        (self.spark.createDataFrame(rows, "name string, folder string, part string").coalesce(1)
         .write.mode("error").parquet(f"{self.path}/manifests/version={self.version}"))
