"""Benchmark decontamination with suffix arrays over the training texts.

Each task takes its texts in shards of a few megabytes, sorts their word
suffixes and binary-searches every suffix of the test items in that order. Only
suffixes that begin like some test suffix are sorted: the others can't match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagegrid.llm import textarrays as ta
from wagegrid.session import checkpointed

#: Words of a run that counts as a match; shorter items count as a whole.
WINDOW = 13
HIT = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("length", T.LongType())]))
_ARROW_HIT = pa.struct([("start", pa.int64()), ("length", pa.int64())])


class Suffixes:
    """The suffixes of test items, by the number of words that must match."""

    def __init__(self, items: pa.Table, window: int):
        parts: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for rows, data, starts in ta.pieces(items.to_batches()):
            found, ids = ta.words(data, starts, ta.LETTERS_AND_DIGITS), rows.column("item_id").to_numpy()
            count = np.diff(found.first)
            for size in range(1, window + 1):
                at = np.flatnonzero(found.within(size))
                at = at[(count == size)[found.text[at]]] if size < window else at
                if len(at):
                    parts.setdefault(size, []).append((np.array([found.hashes[at + k] for k in range(size)]), ids[found.text[at]]))
        self.sizes = {}
        for size, found in parts.items():
            table, ids = (np.concatenate(x, axis=-1) for x in zip(*found))
            self.sizes[size] = table, ids, ta.HashSet(_heads(table.T.ravel(), size)[::size])


def _heads(hashes: np.ndarray, size: int) -> np.ndarray:
    return ta.runs(hashes, min(3, size))


def _search(shard: np.ndarray, tests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each test suffix begins and ends among the sorted suffixes of the
    shard. Both have a row per word; each word narrows the range by a binary
    search over all test suffixes at once."""
    low, high = np.zeros(tests.shape[1], np.int64), np.full(tests.shape[1], shard.shape[1])
    for have, want in zip(shard, tests):
        edges = []
        for above in (False, True):
            a, b = low.copy(), high.copy()
            while (open_ := a < b).any():
                middle = (a + b) // 2
                seen = have[np.minimum(middle, len(have) - 1)]
                right = open_ & ((seen <= want) if above else (seen < want))
                a, b = np.where(right, middle + 1, a), np.where(open_ & ~right, middle, b)
            edges.append(a)
        low, high = edges
    return low, high


def _matches(found: ta.Words, tests: Suffixes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and item of each match."""
    out = [(np.zeros(0, np.int64),) * 3]
    for size, (table, items, heads) in tests.sizes.items():
        at, _ = heads.find(_heads(found.hashes, size))
        inside = found.within(size)
        at = at[at < len(inside)]
        at = at[inside[at]]
        if not len(at):
            continue
        shard = np.array([found.hashes[at + k] for k in range(size)])
        order = np.lexsort(shard[::-1])
        low, high = _search(shard[:, order], table)
        n = high - low
        places = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        out.append((at[order][places], np.full(len(places), size), np.repeat(items, n)))
    return tuple(np.concatenate(x) for x in zip(*out))


def _lists(values: pa.Array, owner: np.ndarray, rows: int) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(rows + 1)), pa.int32()), values)


def _spans(first: np.ndarray, size: np.ndarray, found: ta.Words, rows: int) -> pa.Array:
    """The longest runs of matched words, each with its place in its text."""
    cover = np.zeros(len(found.hashes) + 1, np.int64)
    np.add.at(cover, first, 1)
    np.add.at(cover, first + size, -1)
    hit = np.concatenate([[False], np.cumsum(cover[:-1]) > 0, [False]])
    opens, closes = hit[1:] & ~hit[:-1], hit[:-1] & ~hit[1:]
    edges = found.first[1:-1]
    edges = edges[(edges > 0) & (edges < len(found.hashes))]
    opens[edges], closes[edges] = hit[edges + 1], hit[edges]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes)
    owner = np.searchsorted(found.first, start, "right") - 1
    spans = pa.StructArray.from_arrays([pa.array(start - found.first[owner]), pa.array(end - start)], fields=list(_ARROW_HIT))
    return _lists(spans, owner, rows)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = 4 << 20) -> tuple[DataFrame, dict[str, str]]:
    """Find the test items of ``benchmark`` (item_id, text) in the ``text`` of
    ``docs``.

    Returns ``docs`` with three more columns and a dict of their names, which
    avoid those of ``docs``: n_words, spans (start and length of each longest
    run of matched words) and items (ids of the items matched). Words are runs
    of letters, digits and non-ASCII characters, A-Z lower-cased. A match is
    ``window`` words in a row of an item, or all words of a shorter one. Null
    texts have no words; null items, and items without words or id, match
    nothing. Rows that repeat an id are one item. Items are searched in blocks of
    about ``block_bytes`` of text, one after another, so that no worker ever holds
    more than one block; each is one more step over the same rows.
    """
    names = {x: ta.unused(x, docs.columns) for x in ("n_words", "spans", "items")}
    found = docs.withColumns({names["n_words"]: F.lit(0).cast("long"), names["spans"]: F.array().cast(HIT), names["items"]: F.array().cast("array<bigint>")})
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in found.schema])
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block) if blocks > 1 else items
        tests = docs.sparkSession.sparkContext.broadcast(Suffixes(own.toArrow(), window))

        def search(batches: Iterator[pa.RecordBatch], tests=tests) -> Iterator[pa.RecordBatch]:
            for rows, data, starts in ta.pieces(batches):
                seen = ta.words(data, starts, ta.LETTERS_AND_DIGITS)
                first, size, item = _matches(seen, tests.value)
                owner = np.searchsorted(seen.first, first, "right") - 1
                pairs = np.unique(np.array([owner, item]), axis=1) if len(item) else np.zeros((2, 0), np.int64)
                new = {names["n_words"]: pa.array(np.diff(seen.first)), names["spans"]: _spans(first, size, seen, len(rows)),
                       names["items"]: _lists(pa.array(pairs[1]), pairs[0], len(rows))}
                for c in ("spans", "items"):  # what earlier blocks found
                    old = rows.column(names[c])
                    if len(old.flatten()):
                        both = [[*a, *b] for a, b in zip(old.to_pylist(), new[names[c]].to_pylist())]
                        new[names[c]] = pa.array(both, new[names[c]].type)
                yield pa.RecordBatch.from_arrays([new.get(c, rows.column(c)) for c in rows.schema.names], rows.schema.names)

        found = found.mapInArrow(search, schema)
        if blocks > 1:
            found = checkpointed(found)
            tests.unpersist()
    return found, names


def n_hit(spans):
    """Words covered by ``spans``, which may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))

    def add(s, x):
        end = x["start"] + x["length"]
        return F.struct(F.greatest(s["end"], end).alias("end"),
                        (s["n"] + F.greatest(F.lit(0), end - F.greatest(s["end"], x["start"]))).alias("n"))

    return F.aggregate(F.array_sort(spans), start, add, lambda s: s["n"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, share: float = 0.05) -> DataFrame:
    """``docs`` without the rows of whose words at least ``share`` are in runs
    that also occur in ``benchmark``."""
    found, names = find_benchmark(docs, benchmark)
    hit = n_hit(names["spans"])
    return found.where(~((hit > 0) & (hit >= share * F.col(names["n_words"])))).select(docs.columns)
