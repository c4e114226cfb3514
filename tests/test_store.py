"""Stored tables: changes are whole or absent, and jobs on them survive a stop."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from tests import plain
from tests.conftest import data_dir
from wagegrid import jobs, schemas
from wagegrid.operators import responses
from wagegrid.plans import maintenance, refresh, replay
from wagegrid.session import fresh_dir
from wagegrid.sources import store

T0, T1 = dt.datetime(2024, 1, 1), dt.datetime(2025, 6, 1)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _fact(code, year, median, ids="x", created=T0, updated=T0):
    return (code, year, 5, None if median is None else Decimal(median), None, None, None, None, None, median is not None, ids, ids, ids, None, created, updated)


def _facts(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.SALARY_FACTS)


def test_a_change_is_seen_after_publishing_only(spark):
    path = fresh_dir(spark, "store_test")
    assert store.table_names(spark, path) == [] and store.read(spark, path, "facts", schemas.SALARY_FACTS).count() == 0
    replay.create_store(spark, path)
    assert set(schemas.STORE_TABLES) < set(store.table_names(spark, path))
    assert replay.read_facts(spark, path).schema == schemas.SALARY_FACTS
    a, b, c = _fact("A", 2020, "1.00"), _fact("B", None, "2.00"), _fact("C", 2021, "3.00")
    change = store.Change(spark, path).append("facts", _facts(spark, a, b, c))
    assert replay.read_facts(spark, path).count() == 0
    change.publish()
    before = replay.read_facts(spark, path)
    new = _fact("A", 2020, "9.00")
    late = store.Change(spark, path)
    store.Change(spark, path).replace_years("facts", _facts(spark, new), [None]).publish()
    assert _rows(before) == _rows(_facts(spark, a, b, c))  # still readable, as it was
    assert _rows(replay.read_facts(spark, path)) == _rows(_facts(spark, new, c))
    assert len(store.retired_folders(spark, path)) == 2
    with pytest.raises(AnalysisException):
        late.drop_years("facts", [2021]).publish()
    assert replay.read_facts(spark, path).count() == 2


def test_upsert_leaves_other_rows_and_stored_ids_alone(spark):
    state = _facts(spark, _fact("A", 2020, "1.00", None, None), _fact("B", 2020, "2.00", None, None, None))
    write = _facts(spark, _fact("B", 2020, None), _fact("12-34", 2020, "7.00"))
    got = {r.occupation_code: r for r in refresh.merge_batch(state, write, F.lit(T1).cast("timestamp_ntz")).collect()}
    assert tuple(got["A"]) == _fact("A", 2020, "1.00", None, None)
    assert tuple(got["B"]) == _fact("B", 2020, None, None, None, T1)
    assert got["12-34"].bls_mean_wage_series_id.endswith("00123404") and got["12-34"].created_date == T1


def test_defaults_fill_omitted_columns_only(spark):
    given = spark.createDataFrame([("11-1", "x", "core", None), ("11-2", None, "core", "Other")],
                                  "occupation_code string, occupation_name string, occupation_category string, occupation_level string")
    path = fresh_dir(spark, "seeding_test")
    got = maintenance.seed_occupations(spark, given, path, T1).collect()
    assert [tuple(r) for r in got] == [("11-1", "x", "core", None, "Other SCM Functions", True, T1, T1)]
    rejected = store.read(spark, path, "rejected_occupations", maintenance.REJECTED_OCCUPATIONS).collect()
    assert [(r.occupation_code, r.reasons) for r in rejected] == [("11-2", ["null_name"])]
    log = spark.createDataFrame([(7, 2024, 2.5, None)], "id int, data_year int, api_calls_made double, error_count int")
    row = maintenance.conform_rows(log, "refresh_log", T1).first()
    assert (row.refresh_date, row.api_calls_made, row.error_count, row.refresh_status) == (T1, 3, None, "success")
    fact = maintenance.conform_rows(spark.createDataFrame([("A", 2020, 10.005)], "occupation_code string, data_year int, median_wage double"), "facts", T1).first()
    assert (fact.median_wage, fact.data_available, fact.created_date) == (Decimal("10.01"), False, T1)


def test_another_session_purges_a_store(spark):
    path = fresh_dir(spark, "purge_test")
    store.Change(spark, path).replace("facts", _facts(spark, _fact("A", 2014, "1"), _fact("A", 2015, "1"), _fact("A", None, "1"))).create("refresh_log").publish()
    out = maintenance.retention_purge(spark.newSession(), path, 2020).collect()
    assert [tuple(r)[:4] for r in out] == [("salary_facts", 1, 2, 2015), ("refresh_log", 0, 0, 2015)]
    assert {r.data_year for r in replay.read_facts(spark, path).collect()} == {2015, None}


def test_a_stop_between_any_two_writes_changes_nothing(spark, monkeypatch):
    root = data_dir("sf0.001")
    runs = jobs._t(spark, root, "refresh_runs")
    screened = jobs._screened(spark, root).checkpoint()
    metrics = refresh.run_metrics(runs, jobs._t(spark, root, "fetch_requests"), screened).checkpoint()
    state, log = jobs.state_table(spark, root).checkpoint(), jobs._t(spark, root, "refresh_log")

    def content(path):
        return [_rows(f(spark, path)) for f in (replay.read_facts, replay.read_log, replay.read_quarantine)]

    whole, stopped = fresh_dir(spark, "whole"), fresh_dir(spark, "stopped")
    for path in (whole, stopped):
        replay.init_store(spark, path, state, log)
    start = content(stopped)
    replay.replay_into_store(spark, whole, runs, screened, metrics)
    write, writes = DataFrameWriter.parquet, []

    def stop_at(k):
        def parquet(self, path, *args, **kwargs):
            writes.append(path)
            if len(writes) > k:
                raise KeyboardInterrupt
            return write(self, path, *args, **kwargs)
        return parquet

    for k in range(5):  # facts, log, quarantine, progress, manifest
        writes.clear()
        with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
            patched.setattr(DataFrameWriter, "parquet", stop_at(k))
            replay.replay_into_store(spark, stopped, runs, screened, metrics)
        assert content(stopped) == start
    replay.replay_into_store(spark, stopped, runs, screened, metrics)
    assert content(stopped) == content(whole) != start
    replay.replay_into_store(spark, stopped, runs, screened, metrics)
    assert content(stopped) == content(whole)


def test_lifecycle_equals_a_replay_from_nothing(spark):
    root = data_dir("sf0.001")
    got = {(r.occupation_code, r.data_year): (r.created_date, r.updated_date, r.employment, r.median_wage, r.mean_wage, r.data_available, r.raw_api_response)
           for r in jobs.store_lifecycle(spark, root).collect()}
    want = {key: (states[0][1], *states[-1][1:]) for key, states in plain.replay(spark, root, stored=False).items() if key[1] >= 2021}
    assert want and got == want


def test_raw_responses_are_fetched_for_the_last_writes_only(spark, monkeypatch):
    root, asked = data_dir("sf0.001"), []
    fetch = responses.with_raw_responses
    monkeypatch.setattr(responses, "with_raw_responses", lambda rows, attempts: asked.append(rows) or fetch(rows, attempts))
    jobs.salary_upsert(spark, root)
    jobs.lost_fact_recovery(spark, root)
    assert len(asked) == 3
    for rows in asked:
        assert "raw_api_response" not in rows.columns
        assert rows.count() == rows.select("occupation_code", "data_year").distinct().count()


def test_recovery_reads_again_only_what_was_asked_for_lost_facts(spark, monkeypatch):
    root, asked = data_dir("sf0.001"), []
    read = refresh.measured_refresh_records
    monkeypatch.setattr(refresh, "measured_refresh_records", lambda *tables: asked.append(tables) or read(*tables))
    jobs.lost_fact_recovery(spark, root)
    [(requests, attempts)] = asked
    wanted = {(r.occupation_code, r.start_year) for r in requests.collect()}
    known = {(r.occupation_code, r.data_year) for r in jobs.salary_refresh_facts(spark, root).filter("data_available").collect()}
    assert wanted and known and not wanted & known
    assert attempts.count() < jobs._t(spark, root, "api_attempts").count() / 2


def test_measures_are_grouped_before_records_are_joined(spark, capsys):
    root = data_dir("sf0.001")
    refresh.measured_run_records(jobs._t(spark, root, "fetch_requests"), jobs._t(spark, root, "api_attempts"), staged=True).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Aggregate" not in plan
