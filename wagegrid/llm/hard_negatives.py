"""Hard negatives: rows of another class that are nearly as close to an anchor as
its own positives.

Anchors are searched in blocks against all rows by threshold joins. Each task puts
its rows into an inverted index by dimension, which leaves out the last dimensions
of a row where their norm cannot lift any score to the threshold. Partial scores
are added up over the index, and pairs are dropped that the remaining norms cannot
bring there. Thresholds start high and sink until every window has enough rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagegrid.session import checkpointed

#: Dimensions of an index list, and rows and anchors compared at a time.
GROUP, ROWS, ANCHORS = 8, 4096, 1024
#: Whole numbers up to here are exact as doubles.
EXACT = 2.0 ** 53


def whole_vectors(column: pa.Array, scale: float) -> np.ndarray:
    """Components times ``scale``, rounded down; short vectors end in zeros."""
    size = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), size.max(initial=0)))
    inside = np.arange(out.shape[1]) < size[:, None]
    out[inside] = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(out * scale)


def _tails(vectors: np.ndarray) -> np.ndarray:
    """The norm of each vector from each dimension on, 0 past the last."""
    out = np.zeros((len(vectors), vectors.shape[1] + 1))
    out[:, :-1] = np.sqrt(np.cumsum(vectors[:, ::-1] ** 2, axis=1))[:, ::-1]
    return out


def _fitted(vectors: np.ndarray, width: int) -> np.ndarray:
    """``vectors`` with ``width`` dimensions."""
    return np.pad(vectors, ((0, 0), (0, max(0, width - vectors.shape[1]))))[:, :width]


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of pairs of vectors of whole numbers, held to 64 bits."""
    if np.sqrt((a ** 2).sum(1).max(initial=0) * (b ** 2).sum(1).max(initial=0)) < EXACT:
        return np.einsum("ij,ij->i", a, b).astype(np.int64)
    limit = 2 ** 63 - 1
    return np.array([max(-limit, min(limit, sum(int(x) * int(y) for x, y in zip(p, q)))) for p, q in zip(a, b)], np.int64)


class Index:
    """Rows by dimension, for scores of at least ``lowest`` with some query."""

    def __init__(self, vectors: np.ndarray, reach: np.ndarray, lowest: float):
        self.vectors, self.tails = vectors, _tails(vectors)
        # From here on a row's dimensions add less than any threshold.
        self.stop = (self.tails * reach >= max(lowest, 1e-300)).sum(1)
        self.lists = []
        for low in range(0, vectors.shape[1], GROUP):
            rows = np.flatnonzero(self.stop > low)
            self.lists.append((low, rows, vectors[rows, low:low + GROUP]))
        self.stop = np.minimum(-(-self.stop // GROUP) * GROUP, vectors.shape[1])

    def search(self, queries: np.ndarray, lowest: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, row and score of each pair that reaches its query's threshold."""
        scores = np.zeros((len(queries), len(self.vectors)))
        for low, rows, values in self.lists:
            part = queries[:, low:low + GROUP] @ values.T
            if len(rows) == len(self.vectors):
                scores += part
            else:
                scores[:, rows] += part
        rest = _tails(queries)[:, self.stop] * self.tails[np.arange(len(self.stop)), self.stop]
        slack = 1e-9 * np.abs(scores).max(initial=0) + 1e-6
        query, row = np.nonzero(scores + rest + slack >= lowest[:, None])
        exact = _products(queries[query], self.vectors[row])
        true = exact >= lowest[query]
        return query[true], row[true], exact[true]


@dataclass
class Windows:
    """What to find: for each window an anchor (by number), the least and the
    greatest score, and whether rows must have the anchor's label or another."""

    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same: bool

    def pick(self, some: np.ndarray, low: np.ndarray | None = None) -> Windows:
        return Windows(self.anchor[some], (self.low if low is None else low)[some], self.high[some], self.same)


def _first(window: np.ndarray, score: np.ndarray, ids: np.ndarray, size: int) -> np.ndarray:
    """The best ``size`` of each window: highest scores, then lowest ids."""
    order = np.lexsort((ids, -score, window))
    begin = np.append(True, window[order][1:] != window[order][:-1])[:len(order)]
    place = np.arange(len(order)) - np.maximum.accumulate(np.where(begin, np.arange(len(order)), 0))
    return order[place < size]


def _search(rows: DataFrame, anchors: pa.Table, windows: Windows, numbers: np.ndarray, size: int, scale: float) -> DataFrame:
    """The best ``size`` rows of each window: window, rank, vec_id, score and n,
    how many were found. Each task sends no more than that for a window."""
    vectors = whole_vectors(anchors.column("embedding").combine_chunks(), scale)
    used = np.unique(windows.anchor)
    sent = rows.sparkSession.sparkContext.broadcast(
        (vectors[used], anchors.column("vec_id").to_numpy()[used], anchors.column("label").to_numpy()[used],
         np.searchsorted(used, windows.anchor), windows, numbers))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, ids, labels, anchor, windows, numbers = sent.value
        order = np.argsort(anchor, kind="stable")
        begin = np.searchsorted(anchor[order], np.arange(len(ids) + 1))
        lowest = np.full(len(ids), np.inf)
        np.minimum.at(lowest, anchor, windows.low)
        found = [np.zeros((3, 0), np.int64)]
        for batch in batches:
            for k in range(0, len(batch), ROWS):
                part = batch.slice(k, ROWS)
                own = whole_vectors(part.column("embedding"), scale)
                width = max(own.shape[1], vectors.shape[1])
                own, own_ids, own_labels = _fitted(own, width), part.column("vec_id").to_numpy(), part.column("label").to_numpy()
                queries = _fitted(vectors, width)
                index = Index(own, _tails(queries).max(0), lowest.min())
                for q in range(0, len(ids), ANCHORS):
                    query, row, score = index.search(queries[q:q + ANCHORS], lowest[q:q + ANCHORS])
                    query += q
                    fits = ((labels[query] == own_labels[row]) == windows.same) & (ids[query] != own_ids[row])
                    query, row, score = query[fits], row[fits], score[fits]
                    times = np.diff(begin)[query]
                    window = order[np.repeat(begin[query] - np.cumsum(times) + times, times) + np.arange(times.sum())]
                    row, score = np.repeat(own_ids[row], times), np.repeat(score, times)
                    fits = (score >= windows.low[window]) & (score <= windows.high[window])
                    found.append(np.array([window[fits], row[fits], score[fits]]))
                window, row, score = np.concatenate(found, axis=1)
                found = [np.array([window, row, score])[:, _first(window, score, row, size)]]
        if found[0].size:
            yield pa.RecordBatch.from_arrays([pa.array(numbers[found[0][0]]), *map(pa.array, found[0][1:])], ["window", "vec_id", "score"])

    best = Window.partitionBy("window").orderBy(F.desc("score"), "vec_id")
    return checkpointed(rows.mapInArrow(search, "window long, vec_id long, score long").withColumn("rank", F.row_number().over(best))
                        .where(F.col("rank") <= size).withColumn("n", F.count("*").over(Window.partitionBy("window"))))


def fill(rows: DataFrame, anchors: pa.Table, windows: Windows, starts: list[np.ndarray], size: int, scale: float) -> DataFrame:
    """The best ``size`` rows of each window, with thresholds that sink from each
    of ``starts`` to the next, and to the windows' own, where rows are missing."""
    numbers, parts = np.arange(len(windows.anchor)), []
    for low in [*starts, windows.low]:
        last = low is windows.low
        found = _search(rows, anchors, windows.pick(numbers, np.maximum(low, windows.low)), numbers, size, scale)
        parts.append(found if last else found.where(F.col("n") == size))
        if last:
            break
        full = parts[-1].where("rank = 1").select("window").toArrow().column(0).to_numpy()
        numbers = np.setdiff1d(numbers, full)
        if not len(numbers):
            break
    return reduce(DataFrame.unionByName, parts).drop("n")


def mine(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
         scale: float = 256.0, block: int = 20_000) -> DataFrame:
    """Find hard negatives for the rows of ``rows`` (vec_id, label, embedding,
    anything else) for which ``anchor`` holds.

    Scores are inner products of the components times ``scale``, rounded down.
    Higher scores come first, ties by vec_id. Each anchor's positives are its
    first ``positives`` other rows of the same label. For each of them, the first
    ``negatives`` rows of other labels are returned whose score is ``least`` to
    ``most`` hundredths of the positive's: anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score.

    Rows without id or label, and those whose vector is null or has a null or
    infinite component or none, take no part. Short vectors end in zeros. Rows
    that repeat an id are further candidates, but never of an anchor of that id.
    Scores end at 64 bits. Anchors are taken in blocks of about ``block``, whose
    vectors, scores and windows travel to all tasks.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = checkpointed(rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)) & (F.size("embedding") > 0))
                        .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"),
                                F.coalesce(anchor, F.lit(False)).alias("anchor")))
    chosen = rows.where("anchor").drop("anchor").dropDuplicates(["vec_id"])
    blocks = 1 + chosen.count() // block
    longest = rows.select(F.sqrt(F.max(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + (F.abs(x) * scale + 1) ** 2)))).first()[0] or 0.0
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    out = [rows.sparkSession.createDataFrame([], schema)]
    for k in range(blocks):
        own = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == k).toArrow()
        if not len(own):
            continue
        norm = np.sqrt((whole_vectors(own.column("embedding").combine_chunks(), scale) ** 2).sum(1)) * longest
        every = Windows(np.arange(len(own)), np.full(len(own), -np.inf), np.full(len(own), np.inf), same=True)
        near = fill(rows, own, every, [norm * 0.25, norm * 0.1], positives, scale).toArrow()
        anchors, positive, score = (near.column(c).to_numpy() for c in ("window", "vec_id", "score"))
        # Python's whole numbers, since a score may fill 64 bits.
        low = np.array([-(-least * s // 100) for s in score.tolist()], np.float64)
        high = np.array([most * s // 100 for s in score.tolist()], np.float64)
        some = np.flatnonzero(low <= high)
        if not len(some):
            continue
        windows = Windows(anchors[some], low[some], high[some], same=False)
        found = fill(rows, own, windows, [windows.high - 0.2 * (windows.high - windows.low)], negatives, scale)
        names = rows.sparkSession.createDataFrame(pa.table({
            "window": np.arange(len(some)), "anchor_id": own.column("vec_id").to_numpy()[anchors[some]],
            "positive_id": positive[some], "positive_score": score[some]}))
        out.append(found.join(names, "window").select(
            "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    return reduce(DataFrame.unionByName, out)
