"""Periodic runs: stretches of words that repeat one block over and over.

The words of a text are sorted by what follows them. Neighbours in that order are
then united by decreasing length of what they share (their LCP), so that each
class holds the places of one repeated string. Where two places of a class become
neighbours at a distance of no more than that length, the block between them
repeats at once: they seed a run, whose first place is its least seed.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wagegrid.llm import textarrays as ta

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def seed_length(least: int, times: int) -> int:
    """The most words that surely come again, one period on or back, from each
    place of any wanted run but its last ones."""
    return min(max(least, times * q) - 2 * q + 1 for q in range(1, least + 1))


def _edges(values: np.ndarray) -> np.ndarray:
    """True where a value differs from the one before, for the first, and past
    the last."""
    return np.concatenate([[True], values[1:] != values[:-1], [True]]) if len(values) else np.ones(1, bool)


def repetitive_parts(found: ta.Words, size: int, times: int) -> np.ndarray:
    """Begin and end of the stretches of words that can hold a run: each next
    ``size`` words come again in the same text, somewhere near enough for
    ``times`` repeats within the stretch."""
    inside = np.flatnonzero(found.within(size))
    text = found.text[inside].astype(np.uint64)
    names = ta.mixed(ta.runs(found.hashes, size)[inside] + ta.mixed(text + np.uint64(1)))
    order = np.argsort(names, kind="stable")
    gap = np.diff(inside[order])
    gap[_edges(names[order])[1:-1]] = len(found.hashes) + 1
    near = np.full(len(found.hashes), len(found.hashes) + 1)
    np.minimum.at(near, inside[order][1:], gap)
    np.minimum.at(near, inside[order][:-1], gap)
    again = np.flatnonzero(near <= len(found.hashes))
    if not len(again):
        return np.zeros((0, 2), np.int64)
    new = _edges(again - np.arange(len(again))) | _edges(found.text[again])
    begin, end = again[new[:-1]], again[new[1:]] + 1
    least = np.minimum.reduceat(near, begin)
    end = end + size - 1
    return np.array([begin, end]).T[least * times <= end - begin]


class Suffixes:
    """All places of ``words`` in the order of what follows them.

    The order is refined by twice as many words at a time; ``levels`` has each
    place's class at every step. The last word must differ from all others."""

    def __init__(self, words: np.ndarray):
        self.places = np.argsort(words, kind="stable")
        edges, size = _edges(words[self.places]), 1
        classes = np.maximum.accumulate(np.where(edges[:-1], np.arange(len(words)), 0))
        names = np.empty(len(words), np.int64)
        names[self.places] = classes
        self.levels = [names]
        while len(open_ := np.flatnonzero(~(edges[:-1] & edges[1:]))):
            own, after = classes[open_], names[self.places[open_] + size]
            order = np.argsort(own * len(words) + after, kind="stable")
            self.places[open_], after = self.places[open_][order], after[order]
            new = np.append(True, (own[1:] != own[:-1]) | (after[1:] != after[:-1]))
            classes[open_] = open_[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
            names = names.copy()
            names[self.places] = classes
            self.levels.append(names)
            edges, size = _edges(classes), size * 2

    def shared(self) -> np.ndarray:
        """How many words each place and the next in order have in common."""
        a, b = self.places[:-1], self.places[1:]
        length = np.zeros(len(a), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            length += (self.levels[k][a + length] == self.levels[k][b + length]) << k
        return length


def _worth_uniting(places: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """The neighbours, by number, of the classes in which some two places are
    no farther apart than the most that any two share."""
    joined = shared > 0
    group = np.concatenate([[0], np.cumsum(~joined)])
    order = np.lexsort((places, group))
    gap = np.diff(places[order])
    gap[group[1:] != group[:-1]] = np.iinfo(np.int64).max
    least, most = np.full(group[-1] + 1, np.iinfo(np.int64).max), np.zeros(group[-1] + 1, np.int64)
    np.minimum.at(least, group[1:], gap)
    np.maximum.at(most, group[1:], shared)
    return np.flatnonzero(joined & (least <= most)[group[1:]])


def seeds(places: np.ndarray, shared: np.ndarray) -> dict[tuple[int, int], int]:
    """The first place of each run, by its end and its period.

    Classes are intervals of the sorted places. Each is known by both its ends
    and keeps its places in ascending order; the smaller joins the larger.
    """
    pairs = _worth_uniting(places, shared)
    pairs = pairs[np.argsort(-shared[pairs], kind="stable")]
    place = places.tolist()
    other: dict[int, int] = {}
    members: dict[int, list[int]] = {}
    first: dict[tuple[int, int], int] = {}
    for k, length in zip(pairs.tolist(), shared[pairs].tolist()):
        low, high = other.get(k, k), other.get(k + 1, k + 1)
        large, small = members.pop(low, None) or [place[k]], members.pop(k + 1, None) or [place[k + 1]]
        if len(small) > len(large):
            large, small = small, large
        near = []
        for n, x in enumerate(small):
            at = bisect(large, x)
            # Only pairs with no other place between them are new neighbours.
            if at and (n == 0 or small[n - 1] < large[at - 1]):
                near.append((large[at - 1], x))
            if at < len(large) and (n + 1 == len(small) or small[n + 1] > large[at]):
                near.append((x, large[at]))
        for a, b in near:
            if b - a <= length:
                run = b + length, b - a
                if first.get(run, a) >= a:
                    first[run] = a
        if len(small) == 1:
            large.insert(bisect(large, small[0]), small[0])
        else:
            large += small
            large.sort()
        other[low], other[high], members[low] = high, low, large
    return first


def runs_of(found: ta.Words, least: int, times: int) -> np.ndarray:
    """Start, length and period of each run in all texts, by start, then period."""
    size = seed_length(least, times)
    parts = repetitive_parts(found, size, times)
    if not len(parts):
        return np.zeros((0, 3), np.int64)
    # The parts in a row, with a word of its own after each.
    length = parts[:, 1] - parts[:, 0] + 1
    part = np.repeat(np.arange(len(parts)), length)
    shift = parts[:, 0] - np.cumsum(length) + length
    place = np.arange(len(part)) + shift[part]
    last = np.cumsum(length) - 1
    words = ta.mixed(found.hashes[np.minimum(place, len(found.hashes) - 1)] + ta.mixed(part.astype(np.uint64)))
    words[last] = np.arange(len(parts), dtype=np.uint64)
    suffixes = Suffixes(words)
    shared = suffixes.shared()
    first = seeds(suffixes.places, np.where(shared < size, 0, shared))
    runs = np.array([(a, end - a, q) for (end, q), a in first.items()], np.int64).reshape(-1, 3)
    runs = runs[runs[:, 1] >= np.maximum(least, times * runs[:, 2])]
    runs[:, 0] += shift[part[runs[:, 0]]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(docs: DataFrame, least: int = 6, times: int = 4) -> DataFrame:
    """Find the periodic runs in the words of each text of ``docs`` (doc_id, text,
    anything else) and keep one block of each.

    A run is a longest stretch of at least ``least`` words that repeats its
    shortest block ``times`` times or more; the last time may be cut short.
    Returns doc_id, n_words, runs (start, length and period in words, by start and
    period) and text, one row per input row: the words, joined by one space, that
    no run holds after its first block. Words stand between ASCII white space and
    differ by case. Null and empty texts have no words and give an empty text.

    A text is handled whole by one task, in about 200 bytes of memory a word.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, data, starts in ta.pieces(batches):
            found = ta.words(data, starts, ta.NOT_SPACE, lowered=False)
            runs = runs_of(found, least, times)
            owner = np.searchsorted(found.first, runs[:, 0], "right") - 1
            cover = np.zeros(len(found.hashes) + 1, np.int64)
            np.add.at(cover, runs[:, 0] + runs[:, 2], 1)
            np.add.at(cover, runs[:, 0] + runs[:, 1], -1)
            kept, changed = np.cumsum(cover[:-1]) == 0, set(owner.tolist())
            out = []
            for k in range(len(texts)):
                words = data[starts[k]:starts[k + 1]].tobytes().split()
                out.append(b" ".join(compress(words, kept[found.first[k]:found.first[k + 1]].tolist()) if k in changed else words))
            spans = pa.StructArray.from_arrays([pa.array(runs[:, 0] - found.first[owner]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], fields=list(_RUN))
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32()), spans)
            yield pa.RecordBatch.from_arrays([texts.column("doc_id"), pa.array(np.diff(found.first)), lists, pa.array(out, pa.binary()).cast(pa.string())],
                                             ["doc_id", "n_words", "runs", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        collapse, f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, text string")
