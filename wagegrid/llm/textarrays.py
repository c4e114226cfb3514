"""Words of many texts as arrays: the shared base of the text operators.

Texts stay UTF-8 bytes in Arrow buffers. Words and word runs are 64-bit hashes,
computed for a few megabytes of text at a time, so that memory does not depend
on the size of a partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text taken at a time, unless one text is longer.
PIECE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)

LETTERS_AND_DIGITS = np.zeros(256, bool)
LETTERS_AND_DIGITS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
LOWERED = np.arange(256, dtype=np.uint8)
LOWERED[0x41:0x5B] += 32


@lru_cache(4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2 ** 64."""
    out = np.full((2, size), _BASE, np.uint64)
    out[1] = pow(_BASE, -1, 1 << 64)
    out[:, 0] = 1
    return tuple(np.cumprod(out, axis=1, dtype=np.uint64))


@lru_cache(2)
def _codes(lowered: bool) -> np.ndarray:
    """A random number for each byte value, with A-Z as a-z if ``lowered``."""
    codes = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
    return codes[LOWERED] if lowered else codes


def _sums(data: np.ndarray, lowered: bool) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_codes(lowered)[data] * _powers(_capacity(len(data) + 1))[0][:len(data)], out=sums[1:])
    return sums


def _between(sums: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    return (sums[end] - sums[begin]) * _powers(_capacity(len(sums)))[1][begin]


def byte_runs(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from each ``begin`` up to each ``end``."""
    return mixed(_between(_sums(data, False), begin, end))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _MIX
    return h ^ (h >> np.uint64(32))


def runs(h: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` neighbours in ``h``."""
    out = h[:max(0, len(h) - size + 1)].copy()
    for k in range(1, size):
        out = mixed(out) + h[k:k + len(out)]
    return mixed(out)


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut Arrow batches into runs of rows with about ``limit`` bytes of text:
    the rows, their bytes and where each text starts, with the end at last.
    Null texts are empty."""
    for batch in batches:
        text = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
        if not len(text):
            continue
        _, starts, data = text.buffers()
        starts = np.frombuffer(starts, np.int64)[text.offset:text.offset + len(text) + 1]
        data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
        i = 0
        while i < len(text):
            j = max(i + 1, int(np.searchsorted(starts, starts[i] + limit, "right")) - 1)
            yield batch.slice(i, j - i), data[starts[i]:starts[j]], starts[i:j + 1] - starts[i]
            i = j


@dataclass
class Words:
    """The words of a piece in order; ``first`` has each text's first word, and
    the number of words at last."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    sums: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """The number of the text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def prefixes(self, size: int) -> np.ndarray:
        """Hashes of the words' first ``size`` bytes; 0 for words that are not
        longer."""
        ends = np.minimum(self.starts + size, self.ends)
        found = mixed(_between(self.sums, self.starts, ends) + np.uint64(size))
        return np.where(self.ends - self.starts > size, found, np.uint64(0))

    def within(self, size: int) -> np.ndarray:
        """True for each word from which ``size`` words follow in its text,
        itself counted, for the runs of that size."""
        n = max(0, len(self.hashes) - size + 1)
        ends = np.repeat(self.first[1:], np.diff(self.first))[:n]
        return np.arange(n) + size <= ends


def _capacity(size: int) -> int:
    return max(PIECE_BYTES * 2, 1 << (size - 1).bit_length())


def words(data: np.ndarray, starts: np.ndarray, members: np.ndarray, lowered: bool = True) -> Words:
    """The longest runs of bytes of ``members`` in each text, A-Z as a-z if
    ``lowered``."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = members[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = np.zeros(len(data) + 1, bool)
    closes[1:] = inside[:-1] & ~inside[1:]
    # A text's end also ends its last word.
    edges = starts[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inside[edges]
    closes[edges] = inside[edges - 1]
    begin, end = np.flatnonzero(opens), np.flatnonzero(closes)
    sums = _sums(data, lowered)
    return Words(mixed(_between(sums, begin, end)), begin, end, np.searchsorted(begin, starts), sums)


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


class HashSet:
    """Sorted hashes behind a bit table that turns most others away."""

    def __init__(self, hashes: np.ndarray, bits: int = 20):
        self.sorted = distinct(np.asarray(hashes, np.uint64))
        self.mask = np.uint64((1 << bits) - 1)
        self.table = np.zeros(1 << bits, bool)
        self.table[(self.sorted & self.mask).astype(np.int64)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where ``hashes`` has members, and their places in the sorted set."""
        at = np.flatnonzero(self.table[(hashes & self.mask).astype(np.int64)])
        if not len(at):
            return at, at
        place = np.minimum(np.searchsorted(self.sorted, hashes[at]), len(self.sorted) - 1)
        true = self.sorted[place] == hashes[at]
        return at[true], place[true]


def unused(name: str, columns: list[str]) -> str:
    """``name``, made longer until no column has it."""
    taken = {c.lower() for c in columns}
    while name in taken:
        name += "_"
    return name
