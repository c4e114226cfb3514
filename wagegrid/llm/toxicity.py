"""Toxicity scores by weak supervision.

Voters are terms (whole words, or the first bytes of words) that are far more
frequent in texts marked toxic, and patterns of writing. A generative label
model estimates how often each voter is right and how much voters repeat one
another. A linear classifier over many more terms learns from its posterior
labels and scores all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagegrid.llm import textarrays as ta
from wagegrid.session import checkpointed

PREFIXES = (4, 5, 6)
BLOCK = 4096
#: Shares of capitals, of ``!`` and of other signs from which a pattern votes.
PATTERNS = {"capitals": 0.3, "exclamations": 0.02, "signs": 0.15}


@dataclass
class Model:
    """Weights of terms, by hash in ascending order, and of the patterns."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float


def _terms(found: ta.Words) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each term, repeats included."""
    text = found.text
    prefixes = [found.prefixes(n) for n in PREFIXES]
    return (np.concatenate([text, *[text[p != 0] for p in prefixes]]),
            np.concatenate([found.hashes, *[p[p != 0] for p in prefixes]]))


def _patterns(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether each pattern holds, a column for each."""
    size = np.maximum(np.diff(starts), 1)
    counts = []
    for inside in ((data >= 65) & (data <= 90), data == 33, (data > 32) & ~ta.LETTERS_AND_DIGITS[data]):
        sums = np.concatenate([[0], np.cumsum(inside)])
        counts.append((sums[starts[1:]] - sums[starts[:-1]]) / size)
    return np.array(counts).T >= np.array(list(PATTERNS.values()))


def _pairs(text: np.ndarray, term: np.ndarray, terms: int) -> tuple[np.ndarray, np.ndarray]:
    """Each pair of a text and a term once."""
    pairs = ta.distinct(text * terms + term)
    return pairs // terms, pairs % terms


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _blocks(rows: int) -> list[slice]:
    """The driver works through this many rows at a time."""
    return [slice(k, k + BLOCK) for k in range(0, rows, BLOCK)]


def label_model(votes: np.ndarray, marks: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Posterior probability that each text is toxic, from ``votes`` (texts by
    voters, true where a voter says toxic, else it abstains) and ``marks``, the
    given labels, which are one more voter that may err and never abstains.

    Expectation maximisation estimates how often each voter fires for either
    class, twice: in between, what voters have in common beyond the class (the
    correlation of their residuals, from 0.3 on) divides their weight, so that
    near copies of one voter don't count several times.
    """
    votes = np.column_stack([votes, marks]).astype(bool)
    posterior, share = np.where(marks > 0, 0.9, 0.1), np.ones(votes.shape[1])
    prior = np.log(marks.sum() + 0.5) - np.log((1 - marks).sum() + 0.5)  # the classes' balance is given
    for _ in range(2):
        fires, shared = _rates(votes, posterior), 0
        for own in _blocks(len(votes)):
            residual = votes[own] - np.outer(posterior[own], fires[0]) - np.outer(1 - posterior[own], fires[1])
            shared = shared + residual.T @ residual
        size = np.sqrt(np.diag(shared) / len(votes)) + 1e-6
        shared = shared / len(votes) / np.outer(size, size)
        share = 1 / np.maximum(np.where(shared > 0.3, shared, 0)[:-1].sum(0), 1)
        share[-1] = 1
        for _ in range(rounds):
            fires = _rates(votes, posterior)
            yes = share * (np.log(fires[0]) - np.log(fires[1]))
            no = np.zeros(len(yes))
            no[-1] = np.log1p(-fires[0][-1]) - np.log1p(-fires[1][-1])
            before = posterior
            posterior = _sigmoid(prior + no.sum() + np.concatenate([votes[own].astype(np.float32) @ (yes - no) for own in _blocks(len(votes))]))
            if np.abs(posterior - before).max() < 1e-4:
                break
    return posterior


def _rates(votes: np.ndarray, posterior: np.ndarray) -> np.ndarray:
    """How often each voter fires for toxic and for clean texts."""
    weights = np.array([posterior, 1 - posterior])
    fired = sum(weights[:, own] @ votes[own].astype(np.float32) for own in _blocks(len(votes)))
    return (fired + 0.5) / (weights.sum(1, keepdims=True) + 1)


def linear_classifier(begin: np.ndarray, term: np.ndarray, terms: int, target: np.ndarray, ridge: float = 1e-4, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels over sparse 0/1 features, by
    gradient steps with a rate of its own for each weight. The features of
    text k are ``term`` from ``begin[k]`` up to ``begin[k + 1]``."""
    weights, bias = np.zeros(terms), 0.0
    squares, bias_squares = np.full(terms, 1e-8), 1e-8
    for _ in range(steps):
        slope, error = ridge * weights * len(target), np.empty(len(target))
        for own in _blocks(len(target)):
            first = begin[own.start:own.stop + 1]
            features, size = term[first[0]:first[-1]], np.diff(first)
            sums = np.concatenate([[0], np.cumsum(weights[features])])[first - first[0]]
            error[own] = _sigmoid(np.diff(sums) + bias) - target[own]
            slope += np.bincount(features, np.repeat(error[own], size), terms)
        slope, away = slope / len(target), error.mean()
        squares, bias_squares = squares + slope ** 2, bias_squares + away ** 2
        weights -= 0.5 * slope / np.sqrt(squares)
        bias -= 0.5 * away / np.sqrt(bias_squares)
    return weights, float(bias)


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 40_000, terms: int = 4096, voters: int = 256, support: int = 5) -> Model:
    """Learn to score the texts of ``docs`` (doc_id, text) from ``labels``
    (doc_id, toxic), of which about ``rows`` at most are used, picked by a hash
    of their doc_id.

    Rows without doc_id or label are left out. Without labels of both classes
    the model gives every text the share of toxic labels, or 0.
    """
    marked = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, rows / max(1, marked.count()))
    picked = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    # At most about ``rows`` narrow rows, so they fit beside every task.
    sample = checkpointed(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic"))
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Model(np.zeros(0, np.uint64), np.zeros(len(PATTERNS)), 40.0 if 1 in sizes else -40.0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, data, starts in ta.pieces(batches, limit=4 * ta.PIECE_BYTES):
            text, term = _terms(ta.words(data, starts, ta.LETTERS_AND_DIGITS))
            known, term = np.unique(term, return_inverse=True)
            text, term = _pairs(text, term, max(1, len(known)))
            toxic = np.bincount(term, texts.column("toxic").to_numpy(zero_copy_only=False)[text], len(known))
            seen = np.bincount(term, minlength=len(known))
            yield pa.RecordBatch.from_arrays([pa.array(known.view(np.int64)), pa.array(seen), pa.array(toxic.astype(np.int64))], ["term", "seen", "toxic"])

    clean = F.col("seen") - F.col("toxic")
    lift = F.log((F.col("toxic") + 0.5) / (sizes[1] + 1)) - F.log((clean + 0.5) / (sizes[0] + 1))
    best = (sample.mapInArrow(count, "term long, seen long, toxic long").groupBy("term")
            .agg(F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic")).where(F.col("seen") >= support)
            .select("term", (F.abs(lift) * F.sqrt("seen")).alias("weight"), lift.alias("lift"))
            .where("abs(lift) > 1").orderBy(F.desc("weight"), "term").limit(terms).toArrow().to_pandas())
    known = np.sort(best.term.to_numpy(np.int64).view(np.uint64))
    members = ta.HashSet(known)

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, data, starts in ta.pieces(batches):
            text, term = _features(data, starts, members)
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32()), pa.array(term.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([texts.column("toxic"), lists], ["toxic", "terms"])

    seen = sample.mapInArrow(present, "toxic int, terms array<int>").toArrow().combine_chunks()
    terms_of = seen.column("terms").combine_chunks()
    begin, term = terms_of.offsets.to_numpy().astype(np.int64), terms_of.flatten().to_numpy()
    begin -= begin[0]
    width = len(known) + len(PATTERNS)
    # The surest signs of toxic texts vote, and so do the patterns.
    sure = best[best.lift > 3].head(voters).term.to_numpy(np.int64).view(np.uint64)
    voting = np.full(width, -1)
    voting[np.searchsorted(known, sure)] = np.arange(len(sure))
    voting[len(known):] = len(sure) + np.arange(len(PATTERNS))
    votes = np.zeros((len(seen), len(sure) + len(PATTERNS)), bool)
    for own in _blocks(len(seen)):
        first = begin[own.start:own.stop + 1]
        voter = voting[term[first[0]:first[-1]]]
        votes[np.repeat(np.arange(own.start, own.start + len(first) - 1), np.diff(first))[voter >= 0], voter[voter >= 0]] = True
    weights, bias = linear_classifier(begin, term, width, label_model(votes, seen.column("toxic").to_numpy()))
    return Model(known, weights, bias)


def _features(data: np.ndarray, starts: np.ndarray, members: ta.HashSet) -> tuple[np.ndarray, np.ndarray]:
    """Text and number of each feature that a text has, once each, by text."""
    text, term = _terms(ta.words(data, starts, ta.LETTERS_AND_DIGITS))
    at, place = members.find(term) if len(members.sorted) else (np.zeros(0, np.int64),) * 2
    own, pattern = np.nonzero(_patterns(data, starts))
    return _pairs(np.concatenate([text[at], own]), np.concatenate([place, pattern + len(members.sorted)]), len(members.sorted) + len(PATTERNS))


def score_toxicity(docs: DataFrame, model: Model) -> tuple[DataFrame, str]:
    """``docs`` with a further column, whose name is returned too: the
    probability from 0 to 1 that its ``text`` is toxic. Null texts count as
    empty; an empty text gets the score of a text without any known term."""
    name = ta.unused("score", docs.columns)
    members = ta.HashSet(model.terms)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, data, starts in ta.pieces(batches):
            text, term = _features(data, starts, members)
            scores = _sigmoid(np.bincount(text, model.weights[term], len(texts)) + model.bias)
            yield pa.RecordBatch.from_arrays([*texts.columns, pa.array(scores)], [*texts.schema.names, name])

    return docs.mapInArrow(score, T.StructType([*[T.StructField(f.name, f.dataType) for f in docs.schema], T.StructField(name, T.DoubleType())])), name


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.7) -> DataFrame:
    """``docs`` without the rows that score ``limit`` or more."""
    scored, name = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.where(F.col(name) < limit).select(docs.columns)
