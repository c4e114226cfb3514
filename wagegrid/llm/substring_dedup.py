"""Remove every byte that a long string repeats from earlier in the corpus.

A prefix-free parse cuts the work: rolling hashes pick a trigger in each window
of the wanted length, and the windows with one trigger form a phrase. Equal
windows have equal triggers, so they can only lie in phrases with one trigger.
Of equal phrases all but the first are repeats as a whole, however often a
passage occurs. Only the windows of distinct phrases that share a trigger are
then put in order one by one. What meets is fingerprints in blocks of bytes,
shared out by trigger or window, after each task has settled its own repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagegrid.llm import textarrays as ta
from wagegrid.session import checkpointed

#: Bytes of a rolling hash, in per cent of the length that counts as a repeat.
TRIGGER = 44
#: Fingerprints of one bucket: where it goes, what it says, whose it is.
SENT = "bucket int, groups binary, prints binary, owners binary, starts binary, sizes binary, settled binary, docs binary, hashes binary"
SENT_NAMES = [x.split()[0] for x in SENT.split(", ")]
#: Spans of the texts of one block, and those of one text.
FOUND = "block int, owners binary, starts binary, sizes binary, open binary, docs binary, hashes binary"
SPANS = "doc_id long, hash long, starts binary, sizes binary, open binary"


def phrases(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows, trigger and fingerprint of each phrase
    of the texts in ``data``."""
    gram = max(1, length * TRIGGER // 100)
    width = length - gram + 1
    n = len(data) - length + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    at = np.arange(len(data) - gram + 1)
    grams = ta.byte_runs(data, at, at + gram)
    # The low bits hold the place, so the least value is also the leftmost.
    place = np.uint64((1 << 24) - 1)
    least, span = (grams & ~place) | (at.astype(np.uint64) & place), 1
    while span * 2 <= width:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    least = np.minimum(least[:n], least[width - span:width - span + n])
    window = np.arange(n)
    trigger = window + ((least.astype(np.int64) - window) & int(place))
    inside = np.ones(n, bool)
    for s in range(1, length):  # windows must not leave their text
        inside[(starts[1:] - s)[(starts[1:] - s >= 0) & (starts[1:] - s < n)]] = False
    opens = inside & np.append(True, (trigger[1:] != trigger[:-1]) | ~inside[:-1])
    closes = inside & np.append((trigger[1:] != trigger[:-1]) | ~inside[1:], True)
    first, last = np.flatnonzero(opens), np.flatnonzero(closes)
    return first, last - first + 1, grams[trigger[first]], ta.byte_runs(data, first, last + length)


def _send(groups: np.ndarray, prints: np.ndarray, owner: np.ndarray, start: np.ndarray, size: np.ndarray, docs: np.ndarray, hashes: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Deal fingerprints out by group. Of equal ones here only the first need
    meet others; the rest are settled and go anywhere."""
    order = np.lexsort((start, hashes[owner], docs[owner], prints, groups))
    again = np.zeros(len(order), bool)
    again[order[1:]] = (prints[order[1:]] == prints[order[:-1]]) & (groups[order[1:]] == groups[order[:-1]])
    bucket = (np.where(again, ta.mixed(groups + start.astype(np.uint64)), groups) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    rows = []
    for b, (x, y) in enumerate(zip(cuts, cuts[1:])):
        if y > x:
            own = order[x:y]
            used, which = np.unique(owner[own], return_inverse=True)
            columns = (groups[own] >> np.uint64(32)).astype("<u4"), prints[own], which.astype("<u4"), start[own].astype("<u4"), size[own].astype("<u2"), again[own], docs[used], hashes[used]
            rows.append((b, *(c.tobytes() for c in columns)))
    if rows:
        bucket, *blobs = zip(*rows)
        yield pa.RecordBatch.from_arrays([pa.array(bucket, pa.int32()), *[pa.array(x, pa.binary()) for x in blobs]], SENT_NAMES)


def _owners(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text of each entry of all rows, and the texts' ids and hashes."""
    shift = np.cumsum([0, *(len(x) // 8 for x in rows.docs)])
    owner = np.concatenate([np.frombuffer(x, "<u4").astype(np.int64) + s for x, s in zip(rows.owners, shift)])
    return owner, _column(rows.docs, np.int64), _column(rows.hashes, np.int64)


def _column(blocks: pd.Series, kind: type | str) -> np.ndarray:
    return np.concatenate([np.frombuffer(x, kind) for x in blocks])


def _settle(rows: pd.DataFrame, phrases: bool, blocks: int) -> pd.DataFrame:
    """The repeats in a bucket and, of ``phrases``, those left open: the first
    of their kind that share their group with others."""
    owner, docs, hashes = _owners(rows)
    groups, prints, gone = _column(rows.groups, "<u4"), _column(rows.prints, np.uint64), _column(rows.settled, bool).copy()
    start, size = _column(rows.starts, "<u4"), _column(rows.sizes, "<u2")
    live = np.flatnonzero(~gone)
    live = live[np.lexsort((start[live], hashes[owner[live]], docs[owner[live]], prints[live], groups[live]))]
    same_group = groups[live[1:]] == groups[live[:-1]]
    same = np.append(False, same_group & (prints[live[1:]] == prints[live[:-1]]))
    gone[live[same]] = True
    kinds = live[~same]
    shared = groups[kinds[1:]] == groups[kinds[:-1]]
    open_ = np.zeros(len(gone), bool)
    open_[kinds[np.append(False, shared) | np.append(shared, False)[:len(kinds)]]] = True
    at = np.flatnonzero(gone | open_ if phrases else gone)
    block = (ta.mixed((docs + hashes).view(np.uint64)) % np.uint64(blocks)).astype(np.int64)[owner[at]]
    order = np.argsort(block, kind="stable")
    cuts = np.searchsorted(block[order], np.arange(blocks + 1))
    out = []
    for b, (x, y) in enumerate(zip(cuts, cuts[1:])):
        if y > x:
            own = at[order[x:y]]
            used, which = np.unique(owner[own], return_inverse=True)
            out.append((b, *(c.tobytes() for c in (which.astype("<u4"), start[own], size[own], open_[own], docs[used], hashes[used]))))
    return pd.DataFrame(out, columns=[x.split()[0] for x in FOUND.split(", ")])


def _by_text(found: DataFrame, only_open: bool = False) -> DataFrame:
    """One row for each text with all its spans, or with those left open."""

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        owner, docs, hashes = _owners(rows)
        columns = [_column(rows.starts, "<u4"), _column(rows.sizes, "<u2"), _column(rows.open, bool)]
        at = np.flatnonzero(columns[2]) if only_open else np.flatnonzero(~columns[2])
        at = at[np.lexsort((hashes[owner[at]], docs[owner[at]]))]
        doc, text = docs[owner[at]], hashes[owner[at]]
        cuts = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (text[1:] != text[:-1])))[:len(at)]
        parts = list(zip(cuts, np.append(cuts[1:], len(at))))
        blobs = {name: [c[at[a:b]].tobytes() for a, b in parts] for name, c in zip(("starts", "sizes", "open"), columns)}
        return pd.DataFrame({"doc_id": doc[cuts], "hash": text[cuts], **blobs})

    return found.groupBy("block").applyInPandas(merge, SPANS)


def _read(texts: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray]]:
    """First window and number of windows of each span, by text."""
    columns = (texts.column(c).to_pylist() for c in ("starts", "sizes"))
    return [(np.frombuffer(a or b"", "<u4").astype(np.int64), np.frombuffer(b or b"", "<u2").astype(np.int64)) for a, b in zip(*columns)]


def drop_repeats(docs: DataFrame, length: int = 100, bucket_bytes: int = 32 << 20) -> DataFrame:
    """Remove from each text of ``docs`` (doc_id, text, anything else) the bytes
    covered by a string of ``length`` bytes that also starts earlier: in a text
    with a smaller doc_id, or before in the same text.

    Returns doc_id, kept (the remaining bytes), n_bytes, n_removed and n_spans,
    one row per input row. Texts are UTF-8; what remains may not be. Null texts
    are empty. Rows without a doc_id come before all others; rows that share
    one are ordered by a hash of their text, and equal rows are one document.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_id"), F.xxhash64("text").alias("hash"), F.coalesce("text", F.lit("")).alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + total // bucket_bytes

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, data, starts in ta.pieces(batches, limit=2 * ta.PIECE_BYTES):
            first, size, trigger, prints = phrases(data, starts, length)
            owner = np.searchsorted(starts, first, "right") - 1
            yield from _send(trigger, prints, owner, first - starts[owner], size, texts.column("doc_id").to_numpy(), texts.column("hash").to_numpy(), buckets)

    found = checkpointed(docs.where(F.octet_length("text") >= length).mapInArrow(parse, SENT).groupBy("bucket").applyInPandas(lambda rows: _settle(rows, True, buckets), FOUND))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, data, starts in ta.pieces(batches, limit=2 * ta.PIECE_BYTES):
            rows = _read(texts)
            first = np.concatenate([a + s for (a, _), s in zip(rows, starts)])
            size = np.concatenate([b for _, b in rows])
            begin = np.repeat(first, size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            owner = np.searchsorted(starts, begin, "right") - 1
            prints = ta.byte_runs(data, begin, begin + length)
            # A second hash, of the first half, makes equal fingerprints of
            # different windows unlikely in any corpus.
            half = ta.byte_runs(data, begin, begin + length // 2) << np.uint64(32)
            yield from _send(half | (ta.mixed(prints) >> np.uint64(32)), prints, owner, begin - starts[owner], np.ones(len(begin), np.int64), texts.column("doc_id").to_numpy(), texts.column("hash").to_numpy(), buckets)

    opened = _by_text(found, only_open=True)
    more = docs.join(opened, ["doc_id", "hash"]).mapInArrow(windows, SENT).groupBy("bucket").applyInPandas(lambda rows: _settle(rows, False, buckets), FOUND)
    spans = _by_text(found.unionByName(more))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, data, starts in ta.pieces(batches):
            out = []
            for (start, size), a, b in zip(_read(texts), starts, starts[1:]):
                cover = np.bincount(start, minlength=b - a + 1) - np.bincount(start + size + length - 1, minlength=b - a + 1)
                gone = np.cumsum(cover)[:b - a] > 0
                out.append((data[a:b][~gone].tobytes(), int(b - a), int(gone.sum()), int((gone & ~np.append(False, gone[:-1])[:b - a]).sum())))
            yield pa.RecordBatch.from_arrays([texts.column("doc_id"), *[pa.array(x, kind) for x, kind in zip(zip(*out), (pa.binary(), *[pa.int64()] * 3))]], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return (docs.join(spans, ["doc_id", "hash"], "left").mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
            .withColumn("doc_id", F.nullif("doc_id", F.lit(-(1 << 63)))))
