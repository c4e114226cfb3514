"""Repairs and histories against plain replays and readings of the same rows."""

import json
import re

import pytest

from tests.conftest import data_dir
from tests.plain import cents, replay, whole
from wagegrid import jobs
from wagegrid.operators.responses import resolve_attempts


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def root(request):
    return data_dir(request.param)


def _number(text):
    text = (text or "").strip()
    try:
        return float(text) if re.fullmatch(r"[0-9eE+.\-]+", text) and abs(float(text)) != float("inf") else None
    except ValueError:
        return None


def test_versions_and_recovery(spark, root):
    facts, want = replay(spark, root), set()
    for (code, year), states in facts.items():
        opened = [s for k, s in enumerate(states) if k == 0 or s[2:6] != states[k - 1][2:6]]
        for k, s in enumerate(opened):
            after = opened[k + 1][0] if k + 1 < len(opened) else None
            want.add((code, year, k + 1, s[0], after, *s[1:6], bool(k and not s[5] and opened[k - 1][5])))
    got = [tuple(r) for r in jobs.fact_versions(spark, root).collect()]
    assert len(got) == len(want) and set(got) == want

    lost = {key: (None, *states[0][2:5], states[0][6]) for key, states in facts.items() if states[0][0] is None and states[0][5]}
    records = jobs.refresh.refresh_records(jobs._t(spark, root, "fetch_requests"), jobs._t(spark, root, "api_attempts"))
    accepted = jobs.refresh.screen_records(records, jobs.dimension_table(spark, root)).filter("accepted and data_available").collect()
    for r in sorted(accepted, key=lambda r: r.request_id):
        lost[r.occupation_code, r.data_year] = (r.request_id, whole(r.employment), cents(r.median_wage), cents(r.mean_wage), r.raw_api_response)
    lost = {key: row for key, row in lost.items() if not (key in facts and facts[key][-1][5])}
    got = {(r.occupation_code, r.data_year): (r.request_id, r.employment, r.median_wage, r.mean_wage, r.raw_api_response) for r in jobs.lost_fact_recovery(spark, root).collect()}
    assert got == lost


def test_backfill_reads_each_year_of_discovery_responses(spark, root):
    bodies = {r.request_id: json.loads(r.body) for r in resolve_attempts(jobs._t(spark, root, "api_attempts")).filter("body is not null").collect()}
    known = {r.occupation_code for r in jobs.dimension_table(spark, root).collect()}
    available = {(r.occupation_code, r.data_year) for r in jobs.state_table(spark, root).filter("data_available").collect()}
    want = {}
    for q in sorted(jobs._t(spark, root, "fetch_requests").filter("request_kind = 'discovery'").collect(), key=lambda q: q.request_id):
        series = (bodies.get(q.request_id, {}).get("Results") or {}).get("series") or []
        for year in {d["year"] for s in series for d in s.get("data") or [] if re.fullmatch("[0-9]{4}", d["year"] or "")}:
            read = {}
            for s in series:
                values = [_number(d["value"]) for d in s.get("data") or [] if d["year"] == year]
                if values and values[0] is not None:
                    read[s["seriesID"][-2:]] = values[0]
            people, mean, median = (read.get(k) for k in ("01", "04", "13"))
            fits = (people or 0) < 2 ** 31 and not (median and mean and mean / median >= 99.99995)
            if (people, mean, median) != (None,) * 3 and fits and q.occupation_code in known and (q.occupation_code, int(year)) not in available:
                want[q.occupation_code, int(year)] = (q.request_id, whole(people), cents(median), cents(mean))
    got = {(r.occupation_code, r.data_year): (r.request_id, r.employment, r.median_wage, r.mean_wage) for r in jobs.history_backfill(spark, root).collect()}
    assert got == want


def test_structure_counts_every_field(spark, root):
    names = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}
    want = {}

    def walk(path, value):
        yield path, names[type(value)]
        for name, x in (value.items() if isinstance(value, dict) else ()):
            yield from walk(f"{path}.{name}", x)
        for x in (value if isinstance(value, list) else ()):
            yield from walk(f"{path}[]", x)

    for r in jobs._t(spark, root, "api_attempts").distinct().collect():
        try:
            fields = list(walk("$", json.loads(r.body)))
        except (TypeError, ValueError):
            continue
        for field in set(fields):
            n, times, first, last = want.get(field, (0, 0, r.called_at, r.called_at))
            want[field] = n + 1, times + fields.count(field), min(first, r.called_at), max(last, r.called_at)
    assert {(r.path, r.json_type): tuple(r)[2:] for r in jobs.response_structure(spark, root).collect()} == want
