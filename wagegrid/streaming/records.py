"""Per-request records and run metrics kept up to date while attempts
arrive as a stream.

Each micro-batch reduces its attempts to the first counted success of each
request, and writes their records as one partition of a changelog keyed by the
batch id, which a replayed batch simply overwrites. Readers take the record with
the smallest attempt of each request. Taking a minimum cannot be changed by late
rows arriving in any order, by exact copies, or by a micro-batch replayed after a
failure, so no watermark is needed and no row is ever dropped. The changelog is the
only state: response bodies are stored once and never held in memory between
batches. Run metrics are recomputed for the runs a batch touched and kept the same
way; they need the numbers of the records only, so a stream that keeps nothing but
metrics can leave the response bodies where they landed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wagegrid import schemas
from wagegrid.functions import responses as R
from wagegrid.operators import responses
from wagegrid.plans import refresh
from wagegrid.session import checkpointed
from wagegrid.sources.tables import if_present

#: The changelog of records. Numbers and the raw response are those of one attempt.
REVISIONS = ("request_id bigint, run_id bigint, employment double, mean_wage double, median_wage double, "
             "raw_api_response string, success_attempt int, batch_id bigint")
METRIC_COLUMNS = ["run_id", "occupations_requested", "occupations_successful", "api_calls_made",
                  "error_count", "error_details", "refresh_status", "refresh_duration_seconds"]
METRICS = ("run_id bigint, occupations_requested int, occupations_successful int, api_calls_made int, error_count int, "
           "error_details string, refresh_status string, refresh_duration_seconds int, batch_id bigint")


def read_attempt_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Landed attempt files as a stream, read with the declared schema."""
    return (spark.readStream.schema(schemas.API_ATTEMPTS)
            .option("maxFilesPerTrigger", files_per_batch).parquet(path))


def _revisions(spark: SparkSession, out: str) -> DataFrame:
    found = if_present(lambda: spark.read.schema(REVISIONS).parquet(os.path.join(out, "records")))
    return spark.createDataFrame([], REVISIONS) if found is None else found


def read_records(spark: SparkSession, out: str, requests: DataFrame, with_response: bool = True) -> DataFrame:
    """The current record of every single-year request: that of its first success,
    or the no-response record when none has arrived yet."""
    return _current(_revisions(spark, out), requests, with_response)


def _current(revisions: DataFrame, requests: DataFrame, with_response: bool) -> DataFrame:
    values = [*R.MEASURES, *["raw_api_response"] * with_response]
    first = revisions.groupBy("request_id").agg(
        *[F.min_by(c, "success_attempt").alias(c) for c in values], F.min("success_attempt").alias("success_attempt"))
    return responses.single_year(requests).join(first, "request_id", "left").select(
        "request_id", "run_id", "request_kind", "occupation_code", "data_year", *R.MEASURES,
        F.coalesce(*R.MEASURES).isNotNull().alias("data_available"), *values[len(R.MEASURES):], "success_attempt")


def _metrics(revisions: DataFrame, runs: DataFrame, requests: DataFrame, dim: DataFrame) -> DataFrame:
    """Metrics of ``runs`` from the current records of ``requests``."""
    current = _current(revisions, requests, with_response=False).filter(F.col("run_id").isNotNull())
    return refresh.run_metrics(runs, requests, refresh.screen_records(responses.with_derived_wages(current), dim))


def read_metrics(spark: SparkSession, out: str, runs: DataFrame, requests: DataFrame,
                 dim: DataFrame) -> DataFrame:
    """Current metrics of every run with a valid set."""
    kept = if_present(lambda: spark.read.schema(METRICS).parquet(os.path.join(out, "metrics")))
    if kept is None:
        return _metrics(_revisions(spark, out), runs, requests, dim)
    newest = F.max_by(F.struct(*METRIC_COLUMNS[1:]), "batch_id").alias("_r")
    latest = kept.groupBy("run_id").agg(newest).select("run_id", "_r.*")
    # No success has arrived for the other runs.
    done = kept.select("run_id").distinct()
    waiting = _metrics(*[rows.join(done, "run_id", "left_anti") for rows in (_revisions(spark, out), runs, requests)], dim)
    return latest.unionByName(waiting)


def start(spark: SparkSession, attempts: DataFrame, requests: DataFrame, out: str,
          checkpoint: str, runs: DataFrame | None = None, dim: DataFrame | None = None,
          available_now: bool = True, with_response: bool = True) -> StreamingQuery:
    """Start the stream; with ``runs`` and ``dim`` it also keeps run metrics.
    Without ``with_response`` the records have no raw responses, and bodies are
    read where they lie.

    ``requests``, ``runs`` and ``dim`` are static inputs.
    """
    def write(rows: DataFrame, batch_id: int, name: str) -> None:
        (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(os.path.join(out, name)))

    def write_batch(arrived: DataFrame, batch_id: int) -> None:
        found = (responses.response_processing(requests, responses.first_successes(arrived)) if with_response
                 else responses.measured_records(requests, responses.resolve_measures(arrived)))
        write(found.filter(F.col("success_attempt").isNotNull())
              .select("request_id", "run_id", *R.MEASURES, *["raw_api_response"] * with_response, "success_attempt"), batch_id, "records")
        if runs is None or dim is None:
            return
        revisions = _revisions(spark, out)
        touched = revisions.filter(F.col("batch_id") == batch_id).select("run_id").distinct().transform(checkpointed)
        write(_metrics(*[rows.join(touched, "run_id", "left_semi") for rows in (revisions, runs, requests)], dim), batch_id, "metrics")

    writer = attempts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
