"""The set-based replay equals a run-by-run replay written plainly."""

import pandas as pd
from pyspark.sql import functions as F

from wagegrid import jobs, schemas
from wagegrid.plans import refresh, replay
from wagegrid.session import fresh_dir


def sequential_replay(state: pd.DataFrame, runs: pd.DataFrame, writes: pd.DataFrame,
                      logged: set):
    """Process runs one at a time in (requested_at, run_id) order."""
    avail = {(r.occupation_code, r.data_year): bool(r.data_available)
             for r in state.itertuples()}
    values = {}
    out = {}
    runs = runs.sort_values(["requested_at", "run_id"])
    by_run = {k: g for k, g in writes.groupby("run_id")}
    for r in runs.itertuples():
        norm = r.occupation_set.strip().lower() if isinstance(r.occupation_set, str) else None
        if r.run_id in logged:
            out[r.run_id] = ("logged", None)
            continue
        if norm not in schemas.OCCUPATION_SETS:
            out[r.run_id] = ("invalid_set", None)
            continue
        count = sum(1 for (c, y), a in avail.items() if y == r.data_year and a)
        forced = bool(r.force_refresh) if pd.notna(r.force_refresh) else False
        if count > 0 and not forced:
            out[r.run_id] = ("skipped", count)
            continue
        out[r.run_id] = ("loaded", count)
        for w in by_run.get(r.run_id, pd.DataFrame()).itertuples():
            key = (w.occupation_code, w.data_year)
            avail[key] = bool(w.data_available) if pd.notna(w.data_available) else False
            values[key] = (w.median_wage, w.run_id)
    return out, values


def test_replay_matches_sequential(spark, root):
    state = jobs.state_table(spark, root).checkpoint(eager=True)
    runs = jobs._t(spark, root, "refresh_runs")
    log = jobs._t(spark, root, "refresh_log")
    screened = jobs._screened(spark, root).checkpoint(eager=True)
    classified = refresh.classify_runs(runs, log)
    writes = refresh.run_writes(classified, screened, state)
    decisions = refresh.replay_runs(classified, writes, state)
    got = {r.run_id: (r.outcome, r.existing_count) for r in decisions.collect()}

    logged = {r.id for r in log.select("id").distinct().collect()}
    exp, exp_values = sequential_replay(
        state.toPandas(), runs.toPandas(),
        writes.select("run_id", "occupation_code", "data_year", "data_available",
                      "median_wage").toPandas(), logged)
    assert got == exp

    facts = refresh.replayed_facts(state, writes, decisions)
    last_writes = {(r.occupation_code, r.data_year): r.median_wage for r in facts.collect()}
    for key, (median, _) in exp_values.items():
        assert last_writes[key] == (None if pd.isna(median) else median)


def test_restart_after_any_stop_gives_same_facts(spark, root):
    state = jobs.state_table(spark, root)
    runs = jobs._t(spark, root, "refresh_runs")
    log = jobs._t(spark, root, "refresh_log")
    screened = jobs._screened(spark, root).checkpoint(eager=True)
    metrics = refresh.run_metrics(runs, jobs._t(spark, root, "fetch_requests"), screened)

    whole = fresh_dir(spark, "replay-whole")
    replay.init_store(spark, whole, state, log)
    replay.replay_into_store(spark, whole, runs, screened, metrics)

    ordered = runs.orderBy("requested_at", "run_id").select("requested_at", "run_id").collect()
    cut = ordered[len(ordered) // 3]
    parts = fresh_dir(spark, "replay-parts")
    replay.init_store(spark, parts, state, log)
    replay.replay_into_store(spark, parts, runs, screened, metrics,
                             stop_after=(cut["requested_at"], cut["run_id"]))
    replay.replay_into_store(spark, parts, runs, screened, metrics)
    replay.replay_into_store(spark, parts, runs, screened, metrics)

    cols = schemas.FACT_COLUMNS
    a = replay.read_facts(spark, whole).select(*cols)
    b = replay.read_facts(spark, parts).select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    la, lb = replay.read_log(spark, whole), replay.read_log(spark, parts)
    assert lb.groupBy("id").count().filter(F.col("count") > 1).count() == 0
    assert la.select("id").exceptAll(lb.select("id")).count() == 0
    assert lb.select("id").exceptAll(la.select("id")).count() == 0
