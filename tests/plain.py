"""Refresh runs replayed one after another, to compare set-based jobs with."""

from decimal import ROUND_HALF_UP, Decimal

from wagegrid import jobs, schemas


def cents(x):
    return None if x is None else Decimal(repr(float(x))).quantize(Decimal("0.01"), ROUND_HALF_UP)


def whole(x):
    return None if x is None else int(Decimal(repr(float(x))).quantize(Decimal(1), ROUND_HALF_UP))


def replay(spark, root, stored=True):
    """Per key its states in order: run, time, employment, median and mean wage,
    availability and raw response. With ``stored`` they begin with the stored facts,
    and logged runs are left out."""
    facts, logged = {}, set()
    if stored:
        for r in jobs.state_table(spark, root).collect():
            facts[r.occupation_code, r.data_year] = [(None, r.updated_date, r.employment, r.median_wage, r.mean_wage, r.data_available, r.raw_api_response)]
        logged = {r.id for r in jobs._t(spark, root, "refresh_log").select("id").collect()}
    accepted = {}
    for r in jobs._screened(spark, root).filter("accepted").collect():
        accepted.setdefault(r.run_id, []).append(r)
    for run in sorted(jobs._t(spark, root, "refresh_runs").collect(), key=lambda r: (r.requested_at, r.run_id)):
        holds = any(states[-1][5] for (_, year), states in facts.items() if year == run.data_year)
        if run.run_id in logged or (run.occupation_set or "").strip().lower() not in schemas.OCCUPATION_SETS or holds and not run.force_refresh:
            continue
        last = {(r.occupation_code, r.data_year): r for r in sorted(accepted.get(run.run_id, []), key=lambda r: r.request_id)}
        for key, r in last.items():
            facts.setdefault(key, []).append((run.run_id, run.fetch_finished_at or run.fetch_started_at, whole(r.employment), cents(r.median_wage),
                                              cents(r.mean_wage), r.data_available, r.raw_api_response))
    return facts
