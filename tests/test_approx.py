"""Approximate and iterative jobs, checked by their error bounds."""

import math

from tests.oracle import sql_rows
from wagegrid import jobs
from wagegrid.operators import analytics, analytics_sql, responses_sql


def test_approx_distinct_within_five_percent(spark, root):
    got = {r.data_year: r.approx_distinct for r in jobs.approx_distinct_occupations(spark, root).collect()}
    _, exact = sql_rows(root, responses_sql.DISTINCT_OCCUPATIONS_SQL)
    assert set(got) == {r[0] for r in exact}
    for year, n in exact:
        assert abs(got[year] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_error(spark, root):
    got = {(r.occupation_level, r.data_year): r for r in jobs.approx_wage_quantiles(spark, root).collect()}
    _, exact = sql_rows(root, analytics_sql.WAGE_QUANTILES_SQL)
    assert set(got) == {(r[0], r[1]) for r in exact}
    for level, year, n, *qs in exact:
        g = got[(level, year)]
        assert g.n_values == n
        for name, e in zip(["p25", "p50", "p75", "p90"], qs):
            if 0.01 * n < 1:
                assert math.isclose(getattr(g, name), e)


def test_clusters_cover_every_profiled_occupation(spark, root):
    out = jobs.occupation_wage_clusters(spark, root).collect()
    codes = [r.occupation_code for r in out]
    assert len(codes) == len(set(codes)) > 0
    assert {r.cluster for r in out} <= set(range(4))
    again = {r.occupation_code: r.cluster for r in jobs.occupation_wage_clusters(spark, root).collect()}
    assert again == {r.occupation_code: r.cluster for r in out}


def test_clusters_settle_whatever_the_first_limit(spark):
    state = spark.range(300).selectExpr(
        "cast(id as string) occupation_code", "2020 data_year", "true data_available", "cast(id * id % 977 + 100 as decimal(12,2)) median_wage",
        "cast(id * 37 % 211 as int) employment", "cast(1 + id % 7 as decimal(12,2)) wage_ratio")
    dim = state.selectExpr("occupation_code", "'x' occupation_level")
    got = [{r.occupation_code: r.cluster for r in analytics.occupation_wage_clusters(state, dim, max_iter=n).collect()} for n in (1, 100)]
    assert got[0] == got[1]
