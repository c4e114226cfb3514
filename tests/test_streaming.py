"""The streaming jobs end equal to the batch jobs, also after a stop."""

import os

import pytest

from tests.conftest import data_dir
from wagegrid import jobs
from wagegrid.sources.tables import read_table
from wagegrid.streaming import arrival, records


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_streaming_jobs_equal_batch(spark):
    root = data_dir("sf0.001")
    assert _same(arrival.attempt_stream_ingest(spark, root), jobs.response_processing(spark, root))
    assert _same(arrival.run_metrics_stream(spark, root), jobs.run_metrics(spark, root))


def test_stream_restarts_from_its_checkpoint(spark, tmp_path):
    root, landed = data_dir("sf0.001"), tmp_path / "landing"
    rows = read_table(spark, root, "api_attempts")
    arrival.land_in_arrival_order(rows, str(landed), slices=4)
    assert _same(spark.read.parquet(str(landed / "*")), rows)
    requests = read_table(spark, root, "fetch_requests")
    out, checkpoint, arriving = str(tmp_path / "out"), str(tmp_path / "checkpoint"), tmp_path / "arriving"
    arriving.mkdir()
    for k, name in enumerate(sorted(os.listdir(landed))):
        os.symlink(landed / name, arriving / name)
        if k in (1, 3):
            records.start(spark, records.read_attempt_stream(spark, str(arriving / "*")), requests, out, checkpoint).awaitTermination()
    assert _same(records.read_records(spark, out, requests), jobs.response_processing(spark, root))


@pytest.mark.parametrize("job", [arrival.attempt_stream_ingest, arrival.run_metrics_stream])
def test_many_files_take_few_batches_and_no_held_state(spark, tmp_path, monkeypatch, job):
    root, started, start = data_dir("sf0.001"), [], records.start
    for name in ("api_attempts", "fetch_requests", "refresh_runs", "occupation_seed"):
        read_table(spark, root, name).repartition(5).write.parquet(str(tmp_path / f"{name}.parquet"))
    monkeypatch.setattr(records, "start", lambda *a, **k: started.append(start(*a, **k)) or started[-1])
    job(spark, str(tmp_path))
    batches = [p for p in started[0].recentProgress if p.numInputRows]
    assert 1 < len(batches) <= arrival.SLICES and not any(p.stateOperators for p in batches)


def test_a_stretch_of_one_large_file_is_spread_over_several(spark, tmp_path):
    rows = read_table(spark, data_dir("sf0.001"), "api_attempts").coalesce(1)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"  # joins small partitions such as these
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        arrival.land_in_arrival_order(rows, str(tmp_path / "landing"), slices=2)
    finally:
        spark.conf.set(setting, before)
    for part in (tmp_path / "landing").iterdir():
        assert len(list(part.glob("*.parquet"))) > 1


def test_metrics_alone_move_no_response_bodies(spark, monkeypatch):
    outs, start = [], records.start
    monkeypatch.setattr(records, "start", lambda *a, **k: outs.append(a[3]) or start(*a, **k))
    arrival.run_metrics_stream(spark, data_dir("sf0.001"))
    assert "raw_api_response" not in spark.read.parquet(f"{outs[0]}/records").columns
