"""Operators on small rows built here, with nulls, copies and odd values."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from wagegrid import schemas
from wagegrid.operators import dimension, facts, reports, responses

T0 = dt.datetime(2024, 1, 1)


def body(series, status="REQUEST_SUCCEEDED"):
    return json.dumps({"status": status, "message": [], "Results": {"series": series}})


def s(code_suffix, *vals):
    return {"seriesID": "OEUN000000000000013108" + code_suffix,
            "data": [{"year": "2024", "value": v} for v in vals]}


def test_response_rules(spark):
    # Invented bodies covering the response-handling cases.
    rows = [
        (1, 1, body([s("101", "1200"), s("104", "100000"), s("113", "-")])),
        (2, 1, '{"status": "REQUEST_SUCCEEDED", "Results": '),   # truncated, then success
        (2, 2, body([s("101", "5")])),
        (3, 4, body([s("101", "5")])),                            # only attempt 4 succeeded
        (4, 1, body([], "REQUEST_SUCCEEDED")),                    # no series
        (5, 1, body([s("101"), s("104"), s("113")])),             # empty data
        (6, 1, body([s("104", "10"), s("104", "20"), s("104", "-")])),
        (7, 1, body([s("101", "-", "5")])),                        # first observation unusable
        (8, 1, body([s("102", "77")])),                            # unknown measure
        (9, 1, None),
        (1, 1, body([s("101", "1200"), s("104", "100000"), s("113", "-")])),  # exact copy
    ]
    att = spark.createDataFrame(
        [(r, a, "13-1081", 2024, 2024, T0, T0, b, None) for r, a, b in rows], schemas.API_ATTEMPTS)
    req = spark.createDataFrame(
        [(r, None, "13-1081", 2024, 2024, "preview", T0) for r in range(1, 11)], schemas.FETCH_REQUESTS)
    rec = {r.request_id: r for r in
           responses.response_processing(req, responses.resolve_attempts(att)).collect()}
    assert (rec[1].employment, rec[1].mean_wage, rec[1].median_wage, rec[1].data_available) == \
        (1200.0, 100000.0, None, True)
    assert rec[2].success_attempt == 2 and rec[2].employment == 5.0
    assert rec[3].success_attempt is None and rec[3].data_available is False
    assert rec[4].raw_api_response is None and rec[4].data_available is False
    assert rec[5].raw_api_response is not None and rec[5].data_available is False
    assert rec[6].mean_wage == 20.0
    assert rec[7].employment is None and rec[7].raw_api_response is not None
    assert rec[8].data_available is False and rec[8].raw_api_response is not None
    assert rec[9].success_attempt is None
    assert rec[10].raw_api_response is None and rec[10].data_available is False
    res = {r.request_id: r for r in responses.attempt_resolution(att).collect()}
    assert res[1].attempts_seen == 1 and res[2].failures == 1 and res[3].failures == 0


def test_snapshot_and_level_summary(spark):
    d = [("A", "Management", True), ("B", "Management", False), ("C", "Management", True),
         ("D", "Other", True), ("E", "Other", True), ("F", "Other", True)]
    dim = spark.createDataFrame(
        [(c, c, "core", lvl, "Other SCM Functions", act, T0, T0) for c, lvl, act in d],
        schemas.OCCUPATION_DIMENSION)
    f = [("A", 2023, 90, "95000", True), ("A", 2024, 100, "100000", True),
         ("B", 2024, 300, "120000", True), ("C", 2024, 50, None, True),
         ("D", 2023, 10, "40000", True), ("F", 2024, None, None, False),
         ("F", 2025, None, None, False)]
    rows = [(c, y, e, None if m is None else Decimal(m), None, None, None, None, None, a,
             "x", "x", "x", None, T0, T0) for c, y, e, m, a in f]
    state = spark.createDataFrame(rows, schemas.SALARY_FACTS)
    cur = reports.current_salary_snapshot(dim, state)
    got = sorted((r.occupation_code, r.data_year) for r in cur.collect())
    assert got == [("A", 2024), ("B", 2024), ("C", 2024), ("E", None), ("F", 2024)]
    summ = reports.level_wage_summary(cur).collect()
    assert len(summ) == 1
    r = summ[0]
    assert (r.occupation_level, r.data_year, r.occupation_count, r.total_employment) == \
        ("Management", 2024, 3, 450)
    assert (r.avg_median_wage, r.min_median_wage, r.max_median_wage) == \
        (Decimal("110000.000000"), Decimal("100000.00"), Decimal("120000.00"))
    assert abs(r.stddev_median_wage - 10000.0) < 1e-9


def test_dimension_load_keeps_latest_and_rejects_ties(spark):
    later = dt.datetime(2025, 1, 1)
    seed = [
        (" 11-1111 ", "Old", "core", "Management", None, True, T0, T0),
        ("11-1111", "New", "core", "Management", None, True, T0, later),
        ("22-2222", "X", "core", "Other", None, True, T0, later),
        ("22-2222", "Y", "core", "Other", None, True, T0, later),
        ("33-3333", None, "Core", "Nope", "bad", None, None, None),
        ("33-3333", None, "Core", "Nope", "bad", None, None, None),
    ]
    df = spark.createDataFrame(seed, schemas.OCCUPATION_SEED)
    kept = {r.occupation_code: r.occupation_name for r in dimension.load_occupations(df).collect()}
    assert kept == {"11-1111": "New"}
    rej = {(r.occupation_code, r.occupation_name): r.reasons
           for r in dimension.occupation_rejects(df).collect()}
    assert rej[("22-2222", "X")] == ["duplicate_key"]
    assert rej[("33-3333", None)] == ["bad_category", "bad_function", "bad_level", "null_name"]
    assert len(rej) == 3


def test_fact_state_precedence(spark):
    base = ("A", 2020, 1, Decimal("1"), None, None, None, None, None, True, "x", "x", "x", None)
    later = dt.datetime(2025, 1, 1)
    rows = [base + (T0, T0), base[:2] + (5,) + base[3:] + (T0, later),
            base[:2] + (9,) + base[3:] + (T0, later), base[:2] + (9,) + base[3:] + (T0, later),
            (None,) + base[1:] + (T0, later)]
    df = spark.createDataFrame(rows, schemas.SALARY_FACTS)
    out = facts.fact_state(df).collect()
    assert [(r.occupation_code, r.employment) for r in out] == [("A", 9)]


def test_top_k_plans_partial_limit(spark):
    dim_rows = [(f"C{i}", "n", "core", "Management", None, True, T0, T0) for i in range(20)]
    dim = spark.createDataFrame(dim_rows, schemas.OCCUPATION_DIMENSION)
    fact_rows = [(f"C{i}", 2024, 1, Decimal(i), None, None, None, None, None, True, "x", "x", "x",
                  None, T0, T0) for i in range(20)]
    cur = reports.current_salary_snapshot(dim, spark.createDataFrame(fact_rows, schemas.SALARY_FACTS))
    top = reports.top_wages_per_level(cur)
    assert [r.occupation_code for r in top.orderBy("rank").collect()] == [f"C{i}" for i in range(19, 14, -1)]
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "python" not in plan.lower()
    assert F is not None
