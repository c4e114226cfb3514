"""Hard negatives against a search over all pairs. All rows are made up."""

import math
import random

import pytest
from pyspark.sql import functions as F

from wagegrid.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score double, rank int"


def _rows(n, dims, seed, labels=4):
    rng = random.Random(seed)
    return [(k, rng.randrange(labels), [rng.gauss(0.05, 0.2) for _ in range(dims)], 0.5, 1) for k in range(n)]


def _expected(rows, every, scale=256):
    rows = [(i, l, [math.floor(scale * x) for x in v]) for i, l, v, *_ in rows
            if None not in (i, l, v) and v and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for i, label, v in {r[0]: r for r in reversed(rows) if r[0] % every == 0}.values():
        score = lambda r: sum(a * b for a, b in zip(v, r[2]))
        others = sorted((r for r in rows if r[0] != i), key=lambda r: (-score(r), r[0]))
        for p in [r for r in others if r[1] == label][:5]:
            hard = [r for r in others if r[1] != label and 50 * score(p) <= 100 * score(r) <= 95 * score(p)]
            out |= {(i, p[0], k, r[0], score(p), score(r)) for k, r in enumerate(hard[:3], 1)}
    return out


def _single(rows, spark):
    """The rows as the table holds them, in single precision."""
    return [tuple(r) for r in spark.createDataFrame(rows, SCHEMA).collect()]


ODD = [(None, 1, [1.0, 1.0], 0.0, 0), (901, None, [1.0], 0.0, 0), (902, 1, None, 0.0, 0), (903, 1, [], 0.0, 0), (904, 1, [None, 2.0], 0.0, 0),
       (905, 1, [float("nan")], 0.0, 0), (906, 1, [float("-inf")], 0.0, 0), (907, 2, [0.5], 0.0, 0), (910, 1, [0.0] * 12, 0.0, 0)]


@pytest.mark.parametrize("rows, every", [(_rows(300, 20, 1), 10), (_rows(60, 3, 2, labels=2) + ODD, 5), (_rows(40, 8, 3, labels=1), 4), ([(k, k % 3, [0.25, -0.5], 0.0, 0) for k in range(30)], 6)])
def test_hard_negatives_equal_a_full_search(spark, rows, every):
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = [tuple(r) for r in hard_negatives.mine(frame, F.col("vec_id") % every == 0, block=20).collect()]
    assert len(got) == len(set(got)) and set(got) == _expected(_single(rows, spark), every)


def test_very_large_components_keep_exact_scores(spark):
    rows = [(k, k % 2, [float(2 ** 20) + k, 3.0 * k], 0.0, 0) for k in range(12)]
    got = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") < 2, least=1, most=100).collect()
    assert {tuple(r)[4:] for r in got} <= {(sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(rows[a][2], rows[p][2])),
                                            sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(rows[a][2], rows[n][2])))
                                           for a in range(2) for p in range(12) for n in range(12)}


def test_no_rows_or_no_anchors(spark):
    frame = spark.createDataFrame(_rows(20, 4, 4), SCHEMA)
    assert hard_negatives.mine(frame.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.mine(frame, F.lit(None).cast("boolean")).count() == 0
