"""Score texts with a language model that mixes the guesses of several contexts.

Each byte is coded as eight binary choices. For each choice, six predictors
know how it went after the same 1 to 6 preceding bytes in the training corpus.
Gated weights mix their guesses in the logistic domain. They are learned online,
by mending them after each part of the corpus. A last table corrects the mixed
probability by what it was worth.

A choice depends on seven bytes only. So the corpus is gathered as counts of runs
of seven bytes, and each distinct run is scored once, not at each place. Runs
that end alike share a partition, which counts all their longer contexts exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagegrid.llm import textarrays as ta
from wagegrid.llm.components import free_shuffles
from wagegrid.session import checkpointed

#: Preceding bytes that each predictor knows; the longest sets a run's length.
ORDERS = (1, 2, 3, 4, 5, 6)
ORDER = max(ORDERS)
#: Contexts up to this length are few, and their counts travel to all tasks.
SHORT = 2
SPACE, END = 0x20, 0x0A
GATES = 8 * (len(ORDERS) + 1) * (ORDER + 1)
STEPS = np.linspace(-9, 9, 37)
#: Text taken at a time. The seven-byte runs of a text take many times its memory.
PIECE = 1 << 19
#: Counts are added up in so many buckets of codes.
BUCKETS = 1 << 13


def stream(data: np.ndarray, found: ta.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs of seven bytes that end at each coded byte, and the first and the
    end of each text among them. A text is coded as its words in lower case, a
    space after each, and an end."""
    texts, size = len(found.first) - 1, found.ends - found.starts
    shift = np.concatenate([[0], np.cumsum(size + 1)])
    begin = shift[:-1] + (ORDER + 1) * found.text + ORDER  # in the stream, after padding
    out = np.full(int(shift[-1]) + (ORDER + 1) * texts, SPACE, np.uint8)
    inner = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    out[np.repeat(begin, size) + inner] = ta.LOWERED[data[np.repeat(found.starts, size) + inner]]
    last = shift[found.first[1:]] + (ORDER + 1) * np.arange(1, texts + 1) - 1
    out[last] = END
    first = np.concatenate([[0], last[:-1] + 1]).astype(np.int64)[:texts]
    coded = np.ones(len(out), bool)
    for k in range(ORDER):
        out[first + k], coded[first + k] = END, False
    runs = np.zeros(len(out), np.int64)
    for k in range(ORDER + 1):
        runs[k:] |= out[:len(out) - k].astype(np.int64) << (8 * k)
    return runs[coded], first - ORDER * np.arange(texts), last + 1 - ORDER * np.arange(1, texts + 1)


def letters_before(runs: np.ndarray) -> np.ndarray:
    """How many letters of its word precede the last byte of each run, as far
    as the run shows them."""
    count, inside = np.zeros(len(runs), np.int64), np.ones(len(runs), bool)
    for k in range(1, ORDER + 1):
        byte = (runs >> (8 * k)) & 0xFF
        inside &= (byte != SPACE) & (byte != END)
        count += inside
    return count


def nested(grams: np.ndarray, n: np.ndarray) -> np.ndarray:
    """How often each context went on with the first 0 to 8 bits of its byte,
    for sorted distinct ``grams`` (a context and the byte after it) met ``n``
    times."""
    out = np.empty((len(grams), 9))
    for bits in range(9):
        begin = np.flatnonzero(np.append(True, np.diff(grams >> (8 - bits)) != 0))
        out[:, bits] = np.repeat(np.add.reduceat(n, begin), np.diff(np.append(begin, len(grams))))
    return out


@dataclass
class Mixer:
    """grams, times: counts of the short contexts with the byte after them;
    weights and refined are by gate: the place in the word, how many contexts
    were seen before and the number of the bit."""

    grams: np.ndarray
    times: np.ndarray
    weights: np.ndarray
    refined: np.ndarray

    def inputs(self, runs: np.ndarray, n: np.ndarray, own: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Guesses of all orders, gates and outcomes. ``runs``, met ``n`` times
        in training, must hold all runs with their longer contexts; ``own``
        occurrences of each run are taken out of its counts."""
        went = (runs[:, None] >> (7 - np.arange(8))) & 1
        guesses = np.empty((len(runs), 8, len(ORDERS)), np.float32)
        known = np.zeros((len(runs), 8), np.int64)
        for k, order in enumerate(ORDERS):
            mask = (1 << 8 * (order + 1)) - 1
            codes, times = (self.grams, self.times) if order <= SHORT else (runs, n)
            grams, at = np.unique(codes & mask, return_inverse=True)
            counts = nested(grams, np.bincount(at, times, len(grams)))
            counts = counts[at if order > SHORT else np.searchsorted(grams, runs & mask)]
            same, other = np.maximum(counts[:, 1:] - own, 0), counts[:, :-1] - counts[:, 1:]
            guesses[:, :, k] = np.log((same + 0.02) / (other + 0.02)) * (2 * went - 1) * (same + other > 0)
            known += same + other > 0
        place = letters_before(runs)[:, None] * (len(ORDERS) + 1)
        return guesses.reshape(-1, len(ORDERS)), ((place + known) * 8 + np.arange(8)).ravel(), went.ravel()

    def mixed(self, guesses: np.ndarray, gate: np.ndarray) -> np.ndarray:
        """Mixed log odds that each choice is 1."""
        return np.clip((guesses * self.weights[gate]).sum(1), -9, 9)

    def learn(self, runs: np.ndarray, n: np.ndarray, prior: float, steps: int = 32) -> np.ndarray:
        """Go through all training occurrences of ``runs`` in ``steps`` parts and
        mend the weights after each, by what they got wrong.

        Returns by gate what was learned, in a form that adds up over partitions:
        how firmly the weights are known (their precision), precision times
        weights, and for each step of the mixed log odds how many choices were
        made and how many were 1."""
        guesses, gate, went = self.inputs(runs, n, own=1)
        times, size = np.repeat(n, 8), len(ORDERS)
        begin = prior * np.eye(size)
        precision, own = np.tile(begin, (GATES, 1, 1)), Mixer(self.grams, self.times, self.weights.copy(), self.refined)
        part = np.repeat(ta.mixed(runs.view(np.uint64)) % np.uint64(steps), 8)
        for step in range(steps):
            at = np.flatnonzero((part == step) & (times > 0))
            known, of = guesses[at], gate[at]
            mixed = own.mixed(known, of)
            error = times[at] * (went[at] - 1 / (1 + np.exp(-mixed)))
            # The curvature of a parabola that lies below the log likelihood and
            # touches it here. Its top is never a worse place, however far away.
            far = np.maximum(np.abs(mixed), 1e-3)
            bend = times[at] * np.tanh(far / 2) / (2 * far)
            slope = np.stack([np.bincount(of, error * known[:, i], GATES) for i in range(size)], 1)
            for i in range(size):
                bent = bend * known[:, i]
                for j in range(i + 1):
                    more = np.bincount(of, bent * known[:, j], GATES)
                    precision[:, i, j] += more
                    if i != j:
                        precision[:, j, i] += more
            own.weights += np.linalg.solve(precision, slope[:, :, None])[:, :, 0]
        cell = gate * len(STEPS) + np.rint((own.mixed(guesses, gate) + 9) * 2).astype(np.int64)
        made = [np.bincount(cell, w, self.refined.size).reshape(self.refined.shape) for w in (times, times * went)]
        total = (precision @ own.weights[:, :, None])[:, :, 0] - prior * self.weights
        return np.concatenate([(precision - begin).reshape(GATES, -1), total, *made], 1)

    def log10(self, runs: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Log probability of the last byte of each run, given the others."""
        guesses, gate, went = self.inputs(runs, n)
        mixed = self.mixed(guesses, gate)
        low = np.minimum(((mixed + 9) * 2).astype(np.int64), len(STEPS) - 2)
        part = (mixed + 9) * 2 - low
        refined = self.refined[gate, low] * (1 - part) + self.refined[gate, low + 1] * part
        chance = (1 / (1 + np.exp(-mixed)) + refined) / 2
        return np.log10(np.where(went, chance, 1 - chance)).reshape(-1, 8).sum(1)


def _counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = np.sort(values)
    edges = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)
    return values[edges], np.diff(np.append(edges, len(values)))


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Each code once, with the sum of its counts."""
    codes, n = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    begin = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[:len(codes)])
    return codes[begin], np.add.reduceat(n[order], begin) if len(begin) else n


def gather(docs: DataFrame, training: Column, held: int = 1 << 20) -> DataFrame:
    """All words (``word`` true) of the rows of ``docs`` for which ``training``
    holds, and the runs of seven bytes of all rows: columns word, code and n, the
    occurrences in training. The end of a text is the word 0. A task adds up its
    counts for about ``held`` codes of either kind before it sends them, packed in
    one row for each bucket."""

    def counter(learned: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts: dict[bool, list] = {True: [], False: []}
            for texts, data, starts in ta.pieces(batches, limit=PIECE):
                found = ta.words(data, starts, ta.NOT_SPACE)
                parts[False].append(_counted(stream(data, found)[0]))
                if learned:
                    parts[True].append(_counted(np.append(found.hashes.view(np.int64), np.zeros(len(texts), np.int64))))
                for word in parts:
                    if sum(len(code) for code, _ in parts[word]) > 2 * held:
                        parts[word] = [_merged(parts[word])]
                        if len(parts[word][0][0]) > held:
                            yield _packed(word, *parts[word].pop(), learned)
            for word in parts:
                if parts[word]:
                    yield _packed(word, *_merged(parts[word]), learned)
        return count

    learned = F.coalesce(training, F.lit(False))
    sent = [docs.where(rows).select("text").mapInArrow(counter(known), "bucket int, code binary, n binary")
            for rows, known in ((learned, True), (~learned, False))]
    return sent[0].unionByName(sent[1]).repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_totals, "word boolean, code long, n long")


def _packed(word: bool, code: np.ndarray, n: np.ndarray, learned: bool) -> pa.RecordBatch:
    """A row for each bucket with its codes and counts; those of words come after
    those of runs. Counts are 0 where nothing is ``learned``."""
    bucket = (ta.mixed(code.view(np.uint64)) % np.uint64(BUCKETS)).astype(np.int16)
    order = np.argsort(bucket, kind="stable")
    ends = np.cumsum(np.bincount(bucket, minlength=BUCKETS))
    offsets = pa.py_buffer((8 * np.append(0, ends)).astype(np.int32))
    columns = [pa.Array.from_buffers(pa.binary(), BUCKETS, [None, offsets, pa.py_buffer(values[order])]) for values in (code, n * learned)]
    rows = pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS, dtype=np.int32) + BUCKETS * word), *columns], ["bucket", "code", "n"])
    return rows.filter(pa.array(np.diff(ends, prepend=0) > 0))


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each code once with the sum of its counts, from packed rows in the order of
    their buckets. Only one bucket is held at a time."""
    rows = ((bucket, code, n) for b in batches for bucket, code, n in zip(b.column("bucket").to_pylist(), b.column("code"), b.column("n")))
    done: dict[bool, list] = {True: [], False: []}

    def sent(word: bool) -> pa.RecordBatch:
        code, n = (np.concatenate(x) for x in zip(*done[word]))
        done[word] = []
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(code), word)), pa.array(code), pa.array(n)], ["word", "code", "n"])

    for bucket, found in groupby(rows, lambda row: row[0]):
        word = bucket >= BUCKETS
        done[word].append(_merged([tuple(np.frombuffer(x.as_buffer(), np.int64) for x in row[1:]) for row in found]))
        if sum(len(code) for code, _ in done[word]) >= 1 << 16:
            yield sent(word)
    for word in done:
        if done[word]:
            yield sent(word)


def _whole(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of all rows of a partition."""
    parts = [(b.column("code").to_numpy(), b.column("n").to_numpy()) for b in batches]
    return tuple(np.concatenate([np.zeros(0, np.int64), *(p[k] for p in parts)]) for k in (0, 1))


def _summed(runs: DataFrame, measure: Callable[[np.ndarray, np.ndarray], np.ndarray], like: tuple[int, ...]) -> np.ndarray:
    """The sum over all partitions of an array that ``measure`` makes of each."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, n = _whole(batches)
        if len(code):
            values = measure(code, n).ravel()
            cell = np.flatnonzero(values)
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(values[cell])], ["cell", "value"])

    found = runs.mapInArrow(measured, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow().to_pandas()
    out = np.zeros(int(np.prod(like)))
    out[found.cell] = found.value
    return out.reshape(like)


def fit_mixer(runs: DataFrame, passes: int = 2, prior: float = 20.0) -> Mixer:
    """Learn to mix from all ``runs`` (code, n), which are partitioned by their
    contexts of SHORT + 1 bytes. In each of the ``passes``, all partitions learn
    online from the same weights on; what they learn is then averaged, each weight
    by how firmly its partition knows it."""
    short = (runs.groupBy(F.col("code").bitwiseAND((1 << 8 * (SHORT + 1)) - 1).alias("code")).agg(F.sum("n").alias("n"))
             .toArrow().to_pandas())
    size = len(ORDERS)
    mixer = Mixer(short.code.to_numpy(np.int64), short.n.to_numpy(np.int64), np.full((GATES, size), 0.25),
                  np.tile(1 / (1 + np.exp(-STEPS)), (GATES, 1)))
    for _ in range(passes):
        learned = _summed(runs, lambda code, n: mixer.learn(code, n, prior), (GATES, size * size + size + 2 * len(STEPS)))
        precision, total, made, ones = np.split(learned, np.cumsum([size * size, size, len(STEPS)]), 1)
        precision = precision.reshape(GATES, size, size) + prior * np.eye(size)
        mixer.weights = np.linalg.solve(precision, (total + prior * mixer.weights)[:, :, None])[:, :, 0]
    mixer.refined = np.clip((ones + prior * mixer.refined) / (made + prior), 1e-5, 1 - 1e-5)
    return mixer


def places(runs: np.ndarray, common: int) -> tuple[np.ndarray, np.ndarray]:
    """The two slots, of twice ``common``, that may hold each run."""
    mixed = ta.mixed(runs.view(np.uint64))
    return ((mixed >> np.uint64(32)) % np.uint64(common)).astype(np.int64), (mixed % np.uint64(common)).astype(np.int64) + common


def score_runs(runs: DataFrame, size: int = 1 << 16) -> DataFrame:
    """Each of ``runs`` (code, n) with its log10 probability as value. Partitions have about ``size`` runs, however many there are."""
    context = F.shiftright("code", 8).bitwiseAND((1 << 8 * (SHORT + 1)) - 1)
    runs = checkpointed(runs.repartition(1 + runs.count() // size, context))
    free_shuffles(runs.sparkSession)
    mixer = fit_mixer(runs)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, n = _whole(batches)
        if len(code):
            value = mixer.log10(code, n).astype(np.float32)
            yield pa.RecordBatch.from_arrays([*map(pa.array, (code, n, value))], ["code", "n", "value"])

    return checkpointed(runs.mapInArrow(score, "code long, n long, value float"))


def common_table(runs: DataFrame, common: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes and values of about ``common`` of the most frequent ``runs``, each in
    one of its two slots. Where both are taken by others, a run is left out."""
    share = 1 - common / max(1, runs.count())
    least = runs.agg(F.percentile_approx("n", share, 10_000)).first()[0] if share > 0 else -1
    head = runs.where(F.col("n") > least).select("code", "value", "n").toArrow()
    order = np.argsort(head.column("n").to_numpy(), kind="stable")  # the most frequent come last and stay
    code, value = (head.column(c).to_numpy()[order] for c in ("code", "value"))
    held, values = np.full(2 * common, -1), np.zeros(2 * common, np.float32)
    one, two = places(code, common)
    held[one], values[one] = code, value
    left = held[one] != code
    held[two[left]], values[two[left]] = code[left], value[left]
    return held, values


def score_texts(docs: DataFrame, training: Column, common: int = 1 << 18, common_runs: int = 1 << 21) -> DataFrame:
    """Score the texts of ``docs`` (doc_id, text, anything else) by a model of
    those rows for which ``training`` holds.

    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score and score: log10 probabilities of the text under smoothed word
    frequencies and under the mixed contexts. Tokens are words between white
    space, A-Z lower-cased, and one end per text. Null texts are empty; rows
    without training rows are scored by an untrained model.

    The most frequent words, a slot for each of ``common``, and runs, about
    ``common_runs``, travel to all tasks; all others are joined.
    """
    gathered = checkpointed(gather(docs, training))
    free_shuffles(docs.sparkSession)
    words, runs = gathered.where("word").select("code", "n"), score_runs(gathered.where("not word").select("code", "n"))
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = next((r.n for r in words.where("code = 0").collect()), 0)
    slot = F.col("code").bitwiseAND(common - 1)
    head = (words.groupBy(slot.alias("slot")).agg(F.max(F.struct("n", "code")).alias("best"))
            .select("slot", "best.n", "best.code").toArrow().to_pandas())
    codes, counts = np.zeros(common, np.int64), np.zeros(common, np.int64)
    codes[head.slot], counts[head.slot] = head.code, head.n
    held, values = common_table(runs, common_runs)
    sent = docs.sparkSession.sparkContext.broadcast((codes, counts, held, values))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts, held, values = sent.value

        def others(of: np.ndarray, text: np.ndarray, texts: int) -> pa.ListArray:
            return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(texts + 1)), pa.int32()), pa.array(of))

        for texts, data, starts in ta.pieces(batches, limit=PIECE):
            found = ta.words(data, starts, ta.NOT_SPACE)
            word, text = found.hashes.view(np.int64), found.text
            at = word & (common - 1)
            seen = (codes[at] == word) & (counts[at] > 0)
            sums = np.bincount(text[seen], np.log10(counts[at[seen]] + 1.0), len(texts)) + np.log10(ends + 1)
            coded, first, last = stream(data, found)
            one, two = places(coded, common_runs)
            at = np.where(held[one] == coded, one, two)
            met = held[at] == coded
            logs = np.concatenate([[0], np.cumsum(np.where(met, values[at], 0), dtype=np.float64)])
            rest = np.flatnonzero(~met)
            yield pa.RecordBatch.from_arrays(
                [texts.column("doc_id"), pa.array(np.diff(found.first) + 1), pa.array(np.bincount(text[seen], minlength=len(texts)) + int(ends > 0)),
                 pa.array(sums), pa.array(logs[last] - logs[first]), others(word[~seen], text[~seen], len(texts)),
                 others(coded[rest], np.searchsorted(last, rest, "right"), len(texts))],
                ["doc_id", "n_tokens", "known", "logs", "score", "others", "runs"])

    scored = checkpointed(docs.selectExpr("cast(doc_id as bigint) doc_id", "text")
                          .mapInArrow(score, "doc_id long, n_tokens long, known long, logs double, score double, others array<bigint>, runs array<bigint>"))
    scored = scored.withColumn("row", F.monotonically_increasing_id())
    rare = (scored.select("row", F.explode("others").alias("code")).join(words, "code")
            .groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count("*").alias("found")))
    rest = (scored.select("row", F.explode("runs").alias("code")).join(runs.select("code", "value"), "code")
            .groupBy("row").agg(F.sum("value").alias("rest")))
    return scored.join(rare, "row", "left").join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("found", F.lit(0))).alias("n_known"), F.lit(int(total[0])).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(total[0] + total[1] + 1))).alias("base_score"),
        (F.col("score") + F.coalesce("rest", F.lit(0.0))).alias("score"))
