"""Ingesting landed files, and reading bodies of any size. All bodies are made up."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from wagegrid import jobs, schemas
from wagegrid.functions import responses as R
from wagegrid.operators.common import likely_in
from wagegrid.session import fresh_dir
from wagegrid.sources import attempts

T0 = dt.datetime(2024, 1, 1)
OK = '{"status": "REQUEST_SUCCEEDED", "message": [], "Results": {"series": [{}, {}]}}'


def _row(request, body, attempt=1, year=2024):
    return (request, attempt, "11-1111", year, year, T0, T0, body, None)


@pytest.mark.parametrize("fmt", ["parquet", "json"])
def test_a_rerun_reads_new_files_only(spark, tmp_path, monkeypatch, fmt):
    landing, path = str(tmp_path / "landing"), fresh_dir(spark, "ingest_test")
    land = lambda rows: spark.createDataFrame(rows, schemas.API_ATTEMPTS).coalesce(1).write.mode("append").format(fmt).save(landing)
    os.mkdir(landing)
    assert attempts.ingest_attempts(spark, landing, path, fmt) == 0 and attempts.read_parsed(spark, path).count() == 0
    land([_row(1, OK), _row(1, OK), _row(2, "{broken"), _row(3, None, year=2023)])
    assert attempts.ingest_attempts(spark, landing, path, fmt) == 1
    assert attempts.ingest_attempts(spark, landing, path, fmt) == 0
    land([_row(1, OK), _row(4, "[1]")])
    opened, read = [], attempts.read_landed
    monkeypatch.setattr(attempts, "read_landed", lambda s, *paths, **k: opened.extend(paths) or read(s, *paths, **k))
    assert attempts.ingest_attempts(spark, landing, path, fmt) == 1 and len(opened) == 1
    got = {r.request_id: r for r in attempts.read_parsed(spark, path).collect()}
    assert attempts.read_parsed(spark, path).count() == 4 and got[1].series_count == 2
    assert {r.request_id for r in attempts.read_parsed(spark, path, "quarantine").collect()} == {2, 4}


def test_a_body_larger_than_a_variant_is_valid(spark):
    pad = F.repeat(F.lit("[0],"), 35_000_000)  # 140 MB
    rows = spark.range(3).select("id", F.concat(F.lit('{"status": "REQUEST_SUCCEEDED", "pad": ['), pad, F.lit("0]}"), F.array(F.lit(""), F.lit(" x"), F.lit("}"))[F.col("id").cast("int")]).alias("body"))
    assert [r.ok for r in rows.select("id", R.succeeded(F.col("body")).alias("ok")).orderBy("id").collect()] == [True, False, False]


def test_likely_members(spark):
    keys = spark.range(0, 50_000, 50).withColumnRenamed("id", "k")
    rows = spark.range(50_000).withColumnRenamed("id", "k")
    passed = likely_in(rows, keys, "k")
    assert passed.join(keys, "k").count() == 1000 and passed.count() < 3000
    assert likely_in(rows, keys, "k", max_words=1).join(keys, "k").count() == 1000
    assert likely_in(rows, keys.limit(0), "k").count() == 0


def test_no_body_is_exchanged_for_run_metrics(spark, root):
    for job in (jobs.run_metrics, jobs.measure_pivot, jobs.wage_derivation):
        plan = job(spark, root)._jdf.queryExecution().optimizedPlan().toString()
        above = plan[:plan.index("Aggregate [request_id")]
        assert "body" not in above and "raw_api_response" not in above
