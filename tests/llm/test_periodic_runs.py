"""Periodic runs against a search with every period. All texts are made up."""

import random

import pytest

from wagegrid.llm import jobs, periodic_runs


def _plain(words, least, times):
    found = {}
    for q in range(1, len(words) // times + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            shorter = any(all(words[k] == words[k + r] for k in range(start, start + length - r)) for r in range(1, q))
            if i > start and length >= max(least, times * q) and not shorter:
                found[start, length, q] = True
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def _text(rng):
    words = []
    for _ in range(rng.randint(0, 8)):
        block = [rng.choice("aAbcdefghij"[:rng.choice([1, 2, 3, 11])]) for _ in range(rng.randint(1, 7))]
        words += (block * rng.randint(1, 9))[:rng.randint(1, 60)]
    return rng.choice([" ", "\n", " \t"]).join(words)


@pytest.mark.parametrize("least, times", [(6, 4), (3, 2), (2, 2), (10, 3)])
def test_runs_equal_a_plain_search(spark, least, times):
    rng = random.Random(least)
    texts = [_text(rng) for _ in range(150)] + [None, "", "  ", "x", "é " * 9 + "É", "a b c " * 5000]
    rows = [(k if k else None, t, "n") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[5:9], "doc_id long, text string, runs string").repartition(3)
    got = periodic_runs.collapse_runs(docs, least, times).collect()
    assert len(got) == len(rows) + 4
    for r in got:
        words = (texts[r.doc_id or 0] or "").split()
        if len(words) > 1000:
            assert [tuple(x) for x in r.runs] == [(0, 15000, 3)] and r.text == "a b c"
            continue
        want = _plain(words, least, times)
        gone = {k for s, n, q in want for k in range(s + q, s + n)}
        assert [tuple(x) for x in r.runs] == want and r.n_words == len(words)
        assert r.text == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_report_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "x " + "a b " * 4 + "c " * 8), (2, None)], "doc_id long, text string")
    one, two = sorted(jobs.periodic_runs(docs).collect())
    assert one[1:6] == (2, 1, 8, 2, 4000) and two[1:6] == (0, None, None, None, None)
    assert jobs.periodic_runs(docs.limit(0)).count() == 0
