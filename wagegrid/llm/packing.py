"""Pack tokenized documents into sequences of a fixed length.

Only narrow rows (a piece's length and checksum) are packed, in shards of even
size: best fit first, then a local search that moves and exchanges pieces
between bins that are not full.
"""

from __future__ import annotations

import base64
import heapq
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from wagegrid.llm import textarrays as ta
from wagegrid.session import checkpointed

#: How the vocabulary's words are split before their merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
NAMES = [c.split()[0] for c in PIECE.split(", ")]


def _after_white(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """True where white space of any script ends just before a place. Some
    quotes and dashes that begin with the same bytes count as well."""
    one, two, three = (np.where(places >= k, data[places - k], 0) for k in (1, 2, 3))
    ascii_white = (one == 32) | (one >= 0x09) & (one <= 0x0D) | (one >= 0x1C) & (one <= 0x1F)
    return ascii_white | (two == 0xC2) & ((one == 0x85) | (one == 0xA0)) | (three == 0xE2) & ((two == 0x80) | (two == 0x81)) \
        | (three == 0xE3) & (two == 0x80) | (three == 0xE1) & (two == 0x9A)


class Encoder:
    """Token ids of many texts at once.

    Equal to the ``tokenizers`` file, but many times faster: texts are cut at
    single spaces, where the vocabulary never merges, and each distinct part is
    encoded once. Texts in which white space meets a space are encoded whole,
    and those that hold a special token's string go to ``tokenizers`` itself.
    """

    def __init__(self, ranks: bytes, whole: bytes, room: int = 1_000_000):
        import tiktoken
        from tokenizers import Tokenizer

        pairs = {base64.b64decode(t): int(i) for t, i in (line.split() for line in ranks.splitlines() if line)}
        self.fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=pairs, special_tokens={})
        self.whole = Tokenizer.from_str(whole.decode())
        self.special = [t.content.encode() for t in self.whole.get_added_tokens_decoder().values()]
        self.bytes = np.zeros(max(pairs.values()) + 1, np.int64)
        self.bytes[list(pairs.values())] = [len(t) for t in pairs]
        self.room = room
        self._forget()

    def _forget(self) -> None:
        self.known, self.at, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _plain(self, text: bytes) -> np.ndarray:
        return np.array(self.fast.encode_ordinary(text.decode("utf-8", "replace")), np.uint32)

    def _learn(self, raw: bytes, data: np.ndarray, hashes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> None:
        """Encode new parts: in one go where each begins with a space and does
        not end with white space, else one by one."""
        parts = [raw[a:b] for a, b in zip(begin.tolist(), end.tolist())]
        joint = (data[begin] == 32) & ~_after_white(data, end)
        order = np.concatenate([np.flatnonzero(joint), np.flatnonzero(~joint)])
        ids = self._plain(b"".join(parts[i] for i in order[:joint.sum()].tolist()))
        ends = np.searchsorted(np.cumsum(self.bytes[ids]), np.cumsum((end - begin)[order[:joint.sum()]])) + 1
        alone = [self._plain(parts[i]) for i in order[joint.sum():].tolist()]
        size = np.concatenate([np.diff(ends, prepend=0), [len(x) for x in alone]]).astype(np.int64)
        at = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, ids, *alone])
        known = np.concatenate([self.known, hashes[order]])
        place = np.argsort(known)
        self.known, self.at, self.size = known[place], np.concatenate([self.at, at])[place], np.concatenate([self.size, size])[place]

    def _apart(self, raw: bytes, data: np.ndarray, spaces: np.ndarray, starts: np.ndarray) -> dict[int, np.ndarray]:
        """Ids of the texts that can't be cut at spaces, by number."""
        out = {}
        for i in dict.fromkeys((np.searchsorted(starts, spaces[_after_white(data, spaces)], "right") - 1).tolist()):
            out[i] = self._plain(raw[starts[i]:starts[i + 1]])
        for special in self.special:
            at = raw.find(special)
            while at >= 0:
                i = int(np.searchsorted(starts, at, "right")) - 1
                out[i] = np.array(self.whole.encode(raw[starts[i]:starts[i + 1]].decode(), add_special_tokens=False).ids, np.uint32)
                at = raw.find(special, max(at + 1, int(starts[i + 1])))
        return out

    def encode(self, data: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
        """The ids of each text of ``data``, which begin at ``starts``."""
        raw = data.tobytes()
        spaces = np.flatnonzero(data == 32)
        opens = data == 32
        opens[starts[:-1][np.diff(starts) > 0]] = True
        begin = np.flatnonzero(opens)
        end = np.append(begin[1:], len(data))[:len(begin)]
        hashes, first, part = np.unique(ta.byte_runs(data, begin, end), return_index=True, return_inverse=True)
        if len(self.known) > self.room:
            self._forget()
        place = np.searchsorted(self.known, hashes)
        new = np.append(self.known, np.uint64(0))[place] != hashes
        if new.any():
            self._learn(raw, data, hashes[new], begin[first[new]], end[first[new]])
        place = np.searchsorted(self.known, hashes)[part]
        at, size = self.at[place], self.size[place]
        after = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(at - after[:-1], size) + np.arange(after[-1])]
        cuts = after[np.searchsorted(begin, starts)].tolist()
        apart = self._apart(raw, data, spaces, starts)
        return [apart[i] if i in apart else ids[a:b] for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]


def tokenized_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int, end_id: int) -> DataFrame:
    """Cut the ids of each text of ``docs``, closed by ``end_id``, into pieces
    of ``capacity`` ids, of which the first may be shorter."""
    files = []
    for name in ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json"):
        with open(os.path.join(tokenizer_dir, name), "rb") as f:
            files.append(f.read())
    sent = docs.sparkSession.sparkContext.broadcast(files)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*sent.value)
        end = np.array([end_id], "<u4")
        for texts, data, starts in ta.pieces(batches):
            rows = []
            for doc, ids in enumerate(encoder.encode(data, starts)):
                size = len(ids) + 1
                ids = np.append(ids, end).astype("<u4").tobytes()
                cuts = [0, *range(size % capacity or capacity, size + 1, capacity)]
                rows += [(doc, k, a, b - a, zlib.crc32(ids[4 * a:4 * b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            owner, piece, *rest = (pa.array(x, pa.int64()) for x in zip(*rows))
            yield pa.RecordBatch.from_arrays([texts.column("doc_id").take(owner), piece.cast(pa.int32()), *rest], NAMES)

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(cut, PIECE)


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Put each size, largest first, into the bin that it fills most."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r: some bin has room r
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = open_rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            own = by_room[room].pop()
            if not by_room[room]:
                open_rooms &= ~(1 << room)
        else:
            room, own = capacity, len(bins)
            bins.append([])
        bins[own].append(i)
        if room > size:
            by_room[room - size].append(own)
            open_rooms |= 1 << (room - size)
    return bins


def exchange(bins: list[list[int]], sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Empty bins by local search.

    From the emptiest bin on, one or two pieces move to a fuller bin that is
    not full, for nothing, for one smaller piece or for two, so that the sum of
    squared fills grows. It ends at the fewest bins possible or when no bin has
    such an exchange.
    """
    least = -(-int(sizes.sum()) // capacity)
    fill = np.array([sizes[b].sum() for b in bins])
    count = len(bins)
    # A row for all that a bin can give back: nothing, one piece or two.
    owner, total, given = np.zeros(0, np.int64), np.zeros(0, np.int64), []

    def offers(own: list[int]) -> list[tuple[int, ...]]:
        return [(), *((i,) for i in own), *((i, j) for n, i in enumerate(own) for j in own[:n])]

    def add(numbers: list[int]) -> None:
        nonlocal owner, total
        rows = [(b, x) for b in numbers if 0 < fill[b] < capacity for x in offers(bins[b])]
        owner = np.append(owner, np.array([b for b, _ in rows], np.int64))
        total = np.append(total, np.array([sizes[list(x)].sum() for _, x in rows], np.int64))
        given.extend(x for _, x in rows)

    if count > least:
        add(range(len(bins)))
    waiting = [(int(fill[b]), b) for b in range(len(bins)) if fill[b] < capacity]
    heapq.heapify(waiting)
    stuck: set[tuple[int, ...]] = set()
    parked: list[tuple[int, int]] = []  # stuck bins, until one of them fits into new room
    while count > least and waiting:
        was, source = heapq.heappop(waiting)
        kind = tuple(sorted(sizes[bins[source]].tolist()))
        if was != fill[source] or not bins[source]:
            continue
        if kind in stuck:
            heapq.heappush(parked, (was, source))
            continue
        best, offer, at = 0, (), -1
        others = (fill[owner] >= was) & (owner != source)
        for x in offers(bins[source])[1:]:
            gain = sizes[list(x)].sum() - total
            score = np.where(others & (gain > 0) & (fill[owner] + gain <= capacity), gain * (fill[owner] - was + gain), 0)
            if len(score) and score.max() > best:
                best, offer, at = int(score.max()), x, int(score.argmax())
        if not best:
            stuck.add(kind)
            heapq.heappush(parked, (was, source))
            continue
        target, back = int(owner[at]), given[at]
        bins[source] = [i for i in bins[source] if i not in offer] + list(back)
        bins[target] = [i for i in bins[target] if i not in back] + list(offer)
        changed = (owner == source) | (owner == target)
        owner, total, given = owner[~changed], total[~changed], [x for x, c in zip(given, changed.tolist()) if not c]
        for b in (source, target):
            fill[b] = sizes[bins[b]].sum() if bins[b] else 0
            heapq.heappush(waiting, (int(fill[b]), b))
        add([source, target])
        count -= not bins[source]
        while parked and parked[0][0] <= capacity - fill[source]:
            back_again = heapq.heappop(parked)
            stuck.discard(tuple(sorted(sizes[bins[back_again[1]]].tolist())))
            heapq.heappush(waiting, back_again)
    return [b for b in bins if b]


def pack(docs: DataFrame, tokenizer_dir: str, capacity: int = 1024, end_id: int = 2, shard_pieces: int = 50_000) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, text, anything else) into sequences
    of at most ``capacity`` tokens.

    Returns a row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset. Only texts longer than a sequence are cut. Null and
    empty texts are a single ``end_id``. Repeated rows, and rows without a
    doc_id, are packed like others; an empty table gives an empty result.
    Shards of about ``shard_pieces`` pieces are packed on their own, so each
    can leave one bin that is not full.
    """
    pieces = checkpointed(tokenized_pieces(docs, tokenizer_dir, capacity, end_id))
    shards = max(1, round(pieces.count() / shard_pieces))

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([*batches, pd.DataFrame(columns=NAMES)], ignore_index=True)
        if rows.empty:
            return
        sizes = rows.length.to_numpy(np.int64)
        bins = exchange(best_fit(sizes, capacity), sizes, capacity)
        order = np.concatenate(bins)
        number = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        before = np.cumsum(sizes[order]) - sizes[order]
        first = np.searchsorted(number, np.arange(len(bins)))
        rows = rows.iloc[order].astype({"doc_id": "Int64"})
        yield rows.assign(sequence_id=(TaskContext.get().partitionId() << 32) + number, offset=before - before[first][number])

    sent = pieces.selectExpr("cast(doc_id as string) doc_id", *NAMES[1:])
    return sent.repartition(shards).mapInPandas(fill, PIECE + ", sequence_id long, offset long")
