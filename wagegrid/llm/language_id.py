"""Language identification with hyperdimensional profiles.

Every letter has a random vector of signs. Three letters in a row are bound into
one vector, by permuting each letter's vector by its place and multiplying them,
and a text is the sum of these vectors. So is a language, over all its texts; a
text is in the language whose vector points most nearly the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagegrid.llm import textarrays as ta

#: Signs of a vector, a multiple of 64.
WIDTH = 1024
#: Texts, and kinds of three letters, that are summed at a time.
TEXTS, GRAMS = 1024, 4096
UNKNOWN = "und"


@lru_cache(1)
def _letters() -> np.ndarray:
    """Each character's lower-case letter as a number, 0 if it is no letter."""
    lower = lambda c: ord(c.lower()) if len(c.lower()) == 1 else ord(c)
    return np.array([lower(chr(k)) if chr(k).isalpha() else 0 for k in range(0x110000)], np.int32)


def _numbered(values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``values``, which are below ``size``, and each value's place
    among them."""
    if size > 1 << 24:
        return np.unique(values, return_inverse=True)
    seen = np.zeros(size, np.int32)
    seen[values] = 1
    known = np.flatnonzero(seen)
    seen[known] = np.arange(len(known))
    return known, seen[values]


def letter_vectors(letters: np.ndarray) -> np.ndarray:
    """The random signs of each letter. They depend on the letter alone."""
    blocks = letters[:, None].astype(np.uint64) * np.uint64(WIDTH) + np.arange(1, WIDTH // 64 + 1, dtype=np.uint64)
    bits = np.unpackbits(ta.mixed(ta.mixed(blocks)).astype("<u8").view(np.uint8), axis=1)
    return bits.astype(np.int8) * 2 - 1


def _grams(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text and kind of each run of three letters, and the letters of each kind.
    The ends of words take part as a letter 0, which never stands in the middle."""
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.int32)
    begin = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[starts]
    text = np.repeat(np.arange(len(starts) - 1), np.diff(begin))
    line = np.zeros(len(codes) + len(starts), np.int32)
    at = np.arange(len(codes)) + text + 1
    line[at] = _letters()[codes]
    inside = line[at] != 0
    at, text = at[inside], text[inside]
    letters, short = _numbered(line, 0x110000)
    short = short.astype(np.int64)
    kind = (short[at - 1] * len(letters) + short[at]) * len(letters) + short[at + 1]
    kinds, kind = _numbered(kind, len(letters) ** 3)
    return text, kind, letters[np.array([kinds // len(letters) ** 2, kinds // len(letters) % len(letters), kinds % len(letters)])]


def _bundles(owner: np.ndarray, kind: np.ndarray, letters: np.ndarray, owners: int) -> np.ndarray:
    """For each of ``owners``, the sum of the vectors of its runs of letters."""
    out = np.zeros((owners, WIDTH), np.float32)
    for low in range(0, letters.shape[1], GRAMS):
        some = letters[:, low:low + GRAMS]
        bound = np.ones((some.shape[1], WIDTH), np.int8)
        for place, own in enumerate(some):
            known, which = np.unique(own, return_inverse=True)
            bound *= np.roll(letter_vectors(known), 2 - place, axis=1)[which]
        picked = (kind >= low) & (kind < low + GRAMS)
        cell = owner[picked] * some.shape[1] + kind[picked] - low
        counts = np.bincount(cell, minlength=owners * some.shape[1]).reshape(owners, -1)
        out += counts.astype(np.float32) @ bound.astype(np.float32)
    return out


def text_vectors(data: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
    """The vectors of some texts at a time, in order."""
    for k in range(0, len(starts) - 1, TEXTS):
        own = starts[k:k + TEXTS + 1]
        text, kind, letters = _grams(data[own[0]:own[-1]], own - own[0])
        yield _bundles(text, kind, letters, len(own) - 1)


@dataclass
class Profiles:
    """Languages in ascending order and their vectors, of length 1."""

    languages: list[str]
    vectors: np.ndarray


def fit_profiles(docs: DataFrame) -> Profiles:
    """Learn each language of ``docs`` (text, lang) from all its texts.

    Rows without text or language teach nothing. The driver receives one vector
    for each language. A language without any letter in its texts is not learned.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for texts, data, starts in ta.pieces(batches):
            lang = texts.column("lang").dictionary_encode()
            text, kind, letters = _grams(data, starts)
            for name, own in zip(lang.dictionary.to_pylist(), _bundles(lang.indices.to_numpy()[text], kind, letters, len(lang.dictionary))):
                sums[name] = sums.get(name, 0) + own.astype(np.float64)
        for name, own in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([name] * WIDTH), pa.array(np.arange(WIDTH)), pa.array(own)], ["lang", "place", "value"])

    found = (docs.where("text is not null and lang is not null").select("lang", "text")
             .mapInArrow(bundle, "lang string, place long, value double")
             .groupBy("lang", "place").agg(F.sum("value").alias("value")).toArrow().to_pandas())
    table = found.pivot(index="lang", columns="place", values="value").sort_index()
    size = np.sqrt((table.to_numpy(np.float64) ** 2).sum(1))
    table, size = table[size > 0], size[size > 0]
    return Profiles(list(table.index), table.to_numpy(np.float64).reshape(-1, WIDTH) / size[:, None])


def identify(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Name the language of each text of ``docs`` (doc_id, text, anything else).

    Returns doc_id, lang_pred and score, the cosine between the text and the
    language (0 where it is negative), one row per input row. Null texts and
    texts without a letter are ``und`` with score 0, as are all texts when no
    language was learned. Of equal cosines the first language by name wins.
    """
    names = np.array([*profiles.languages, UNKNOWN], object)
    vectors = profiles.vectors.T.astype(np.float32)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, data, starts in ta.pieces(batches):
            best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            at = 0
            for own in text_vectors(data, starts) if len(names) > 1 else ():
                size = np.sqrt((own.astype(np.float64) ** 2).sum(1))
                cosine = own @ vectors / np.maximum(size, 1)[:, None]
                known = np.flatnonzero(size > 0)
                best[at + known] = cosine[known].argmax(1)
                score[at + known] = np.clip(cosine[known].max(1), 0, 1)
                at += len(own)
            yield pa.RecordBatch.from_arrays([texts.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(name, f"doc_id {kind}, lang_pred string, score double")
