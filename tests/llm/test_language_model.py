"""Word frequencies of the language model against plain counts. All texts are
made up."""

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from wagegrid.llm import language_model

WORDS = "Ab ab cd EF é x 12 qu".split()


def _tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


@pytest.mark.parametrize("common", [2, 1 << 10])
def test_word_scores_equal_plain_counts(spark, common):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(WORDS + [f"w{k}"], k=rng.randint(0, 30))) for k in range(60)] + [None, "", "\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") % 4 != 1, common=common).collect()}
    counts = {}
    for k, text in enumerate(texts):
        for token in _tokens(text) if k % 4 != 1 else ():
            counts[token] = counts.get(token, 0) + 1
    total = sum(counts.values())
    for k, text in enumerate(texts):
        own = _tokens(text)
        base = sum(math.log10((counts.get(t, 0) + 1) / (total + len(counts) + 1)) for t in own)
        assert (got[k].n_tokens, got[k].n_known, got[k].train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert math.isclose(got[k].base_score, base, rel_tol=1e-9)


def test_counts_are_the_same_however_they_are_merged(spark):
    docs = spark.createDataFrame([(" ".join(random.Random(k).choices(WORDS, k=50)),) for k in range(40)], "text string").coalesce(1)
    one, two = ({tuple(r) for r in language_model.gather(docs, F.lit(True), held=h).collect()} for h in (3, 1 << 20))
    assert one == two and len(one) > 8
    codes, n = language_model._merged([(np.array([3, 1]), np.array([1, 2])), (np.array([1]), np.array([5]))])
    assert codes.tolist() == [1, 3] and n.tolist() == [7, 1]


def _made_up_runs():
    rng = np.random.default_rng(5)
    data = rng.choice(np.frombuffer(b"aab c", np.uint8), 4000).astype(np.int64)
    seen = sum(data[k:len(data) - 6 + k] << (8 * (6 - k)) for k in range(7))
    return np.unique(seen, return_counts=True)


def _mixer(runs, n):
    short, at = np.unique(runs & 0xFFFFFF, return_inverse=True)
    gates, size = language_model.GATES, len(language_model.ORDERS)
    return language_model.Mixer(short, np.bincount(at, n), np.full((gates, size), 0.25), np.tile(1 / (1 + np.exp(-language_model.STEPS)), (gates, 1)))


def test_chances_of_all_next_bytes_add_up_to_one():
    runs, n = _made_up_runs()
    contexts = np.unique(runs >> 8)
    every = (contexts[:, None] << 8 | np.arange(256)).ravel()
    times = np.zeros(len(every), np.int64)
    times[np.searchsorted(every, runs)] = n
    mixer = _mixer(every, times)
    mixer.weights += np.random.default_rng(1).normal(0, 0.2, mixer.weights.shape)
    chances = 10 ** mixer.log10(every, times).reshape(len(contexts), 256)
    assert np.allclose(chances.sum(1), 1, atol=1e-4)


def test_online_learning_makes_the_corpus_likelier(spark):
    runs, n = _made_up_runs()
    rows = spark.createDataFrame(list(zip(runs.tolist(), n.tolist())), "code long, n long").repartition(3, F.shiftright("code", 8).bitwiseAND(0xFFFFFF))
    before, after = _mixer(runs, n), language_model.fit_mixer(rows)

    def unseen(mixer):  # each occurrence judged by the others
        guesses, gate, went = mixer.inputs(runs, n, own=1)
        return (np.repeat(n, 8) * np.log(1 / (1 + np.exp(-mixer.mixed(guesses, gate) * (2 * went - 1))))).sum()

    assert unseen(after) > 0.9 * unseen(before)


def test_counts_are_packed_before_they_are_shuffled(spark, capsys):
    docs = spark.createDataFrame([(1, "one two two"), (2, "two three")], "doc_id long, text string")
    counts = language_model.gather(docs, F.col("doc_id") == 1)
    counts.explain()
    assert "Aggregate" not in capsys.readouterr().out
    assert sorted(r.n for r in counts.where("word").collect()) == [1, 1, 2]
    runs = counts.where("not word")
    assert runs.count() == runs.select("code").distinct().count() and runs.agg(F.sum("n")).first()[0] == len("one two two ") + 1
