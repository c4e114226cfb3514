"""Replaying refresh runs into the tables of a store, restartably.

The touched years of the facts, one log row for each loaded run, the rejected
records with their reasons and the last processed run are published as one change.
A job that stops at any point leaves the store as it was, and the next one
processes every run after the recorded one: nothing is done twice or by half.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagegrid import schemas
from wagegrid.operators.common import global_row_number
from wagegrid.plans import refresh
from wagegrid.session import checkpointed
from wagegrid.sources import store

PROGRESS = T.StructType([T.StructField("requested_at", T.TimestampNTZType()), T.StructField("run_id", T.LongType())])
QUARANTINE = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("run_id", T.LongType()),
    T.StructField("occupation_code", T.StringType()), T.StructField("data_year", T.IntegerType()),
    T.StructField("reasons", T.ArrayType(T.StringType()))])


def create_store(spark: SparkSession, path: str) -> None:
    """Create all tables of a store empty; anything they held is gone."""
    store.Change(spark, path).create(*schemas.STORE_TABLES, "quarantine", "progress").publish()


def init_store(spark: SparkSession, path: str, state: DataFrame, log: DataFrame) -> None:
    """Create a store that holds the given facts and log; exact copies of log
    rows are kept once."""
    (store.Change(spark, path).create(*schemas.STORE_TABLES, "quarantine", "progress")
     .replace("facts", state).replace("refresh_log", log.distinct()).publish())


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    return store.read(spark, path, "facts", schemas.SALARY_FACTS)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    return store.read(spark, path, "refresh_log", schemas.REFRESH_LOG)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return store.read(spark, path, "quarantine", QUARANTINE)


def replay_into_store(spark: SparkSession, path: str, runs: DataFrame, screened: DataFrame,
                      metrics: DataFrame, stop_after: tuple | None = None,
                      attempts: DataFrame | None = None) -> DataFrame:
    """Replay the runs after the store's last one, up to ``stop_after``
    (requested_at, run_id) when given, and publish the result. Returns one
    row per processed run. ``attempts`` are needed when ``screened`` lacks the
    raw responses."""
    change = store.Change(spark, path)
    order, todo = F.struct("requested_at", "run_id"), runs

    def at(run: tuple):
        return F.struct(F.lit(run[0]).cast("timestamp_ntz"), F.lit(run[1]).cast("bigint"))

    last = change.read("progress", PROGRESS).first()
    if last is not None:
        todo = todo.filter(order > at(last))
    if stop_after is not None:
        todo = todo.filter(order <= at(stop_after))
    todo = todo.transform(checkpointed)
    newest = todo.agg(F.max(order).alias("run")).select("run.*").first()
    state = change.read("facts", schemas.SALARY_FACTS)

    classified = refresh.classify_runs(todo, change.read("refresh_log", schemas.REFRESH_LOG)).transform(checkpointed)
    writes = refresh.run_writes(classified, screened, state).transform(checkpointed)
    decisions = refresh.replay_runs(classified, writes, state).transform(checkpointed)
    results = refresh.refresh_results(decisions, metrics).transform(checkpointed)
    loaded = decisions.filter(F.col("outcome") == "loaded").select("run_id")
    touched = writes.join(loaded, "run_id").select("data_year").distinct()
    facts = refresh.replayed_facts(state.join(touched, "data_year", "left_semi"), writes, decisions, attempts)
    rejects = screened.filter(~F.col("accepted")).join(loaded, "run_id", "left_semi")
    if newest["run_id"] is not None:
        (change.replace_years("facts", facts)
         .append("refresh_log", refresh.log_rows(results, classified))
         .append("quarantine", rejects.select(*QUARANTINE.fieldNames()))
         .replace("progress", spark.createDataFrame([newest], PROGRESS))
         .publish())
    return results


def runs_to_resume(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Runs whose id is not yet in the log, with their 1-based position in
    (requested_at, run_id) order among them."""
    todo = runs.join(log.select(F.col("id").alias("run_id")).distinct(), "run_id", "left_anti")
    ranked = global_row_number(todo.select("run_id", "requested_at"),
                               [F.col("requested_at").asc(), F.col("run_id").asc()], "run_order")
    return ranked.select("run_id", "run_order")
