"""Streaming over an archive: its attempts land again in the order they came."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid.jobs import dimension_table
from wagegrid.session import fresh_dir
from wagegrid.sources.tables import read_table
from wagegrid.streaming import records


SLICES = 8


def land_in_arrival_order(rows: DataFrame, out: str, slices: int = SLICES) -> None:
    """Write ``rows`` as ``slices`` folders, one after another, each with the next
    stretch of ``landed_at``. Late rows and exact copies are kept. A stretch often lies
    in one file of ``rows``; it is spread over several, so that all tasks share it."""
    at = F.unix_micros(F.col("landed_at").cast("timestamp"))
    cuts = rows.agg(F.percentile_approx(at, [k / slices for k in range(1, slices)], 1000)).first()[0] or []
    place = reduce(lambda a, b: a + b, [F.coalesce(at > c, F.lit(False)).cast("int") for c in cuts], F.lit(0))
    for k in range(slices):
        rows.filter(place == k).repartition("request_id").write.parquet(f"{out}/part-{k:04d}")


def _streamed(spark: SparkSession, root: str, with_metrics: bool) -> tuple[str, DataFrame, DataFrame | None, DataFrame | None]:
    base = fresh_dir(spark, "attempt_stream")
    land_in_arrival_order(read_table(spark, root, "api_attempts"), f"{base}/landing")
    requests = read_table(spark, root, "fetch_requests")
    runs = read_table(spark, root, "refresh_runs") if with_metrics else None
    dim = dimension_table(spark, root) if with_metrics else None
    # A batch for each slice: its cost is not to be paid again for every file of a large archive.
    files = len(spark.read.parquet(f"{base}/landing/*").inputFiles())
    stream = records.read_attempt_stream(spark, f"{base}/landing/*", files_per_batch=-(-files // SLICES))
    records.start(spark, stream, requests, f"{base}/out", f"{base}/checkpoint", runs=runs, dim=dim,
                  with_response=not with_metrics).awaitTermination()
    return f"{base}/out", requests, runs, dim


def attempt_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The record of each request, kept current while the attempts arrive."""
    out, requests, _, _ = _streamed(spark, root, with_metrics=False)
    return records.read_records(spark, out, requests)


def run_metrics_stream(spark: SparkSession, root: str) -> DataFrame:
    """The metrics of each run, kept current while the attempts arrive."""
    out, requests, runs, dim = _streamed(spark, root, with_metrics=True)
    return records.read_metrics(spark, out, runs, requests, dim)
