"""Join texts whose sets of word runs are nearly equal, and group them.

Texts that may be similar meet first: their sets are cut into so many parts, by
hash, that two sets similar enough must agree in a whole part. Sets that meet are
first sifted by their count vectors alone: run hashes fall into coordinates, and
the sum of the smaller counts bounds what two sets share. Without that, texts that
only share a phrase would chain most of a large corpus into one group. Within each
group that is left, an R-tree over count vectors finds the pairs to verify.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagegrid.llm import textarrays as ta
from wagegrid.llm.components import connected_components, free_shuffles
from wagegrid.session import checkpointed

COORDINATES, LEAF = 64, 16
SIFT_COORDINATES, MANY = 128, 255


def shingle_sets(data: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of the runs of ``size`` words of each text, by text, and
    where each text's begin. A text with fewer words has one run of them all."""
    found = ta.words(data, starts, ta.NOT_SPACE)
    count = np.diff(found.first)
    inside = found.within(size)
    text, runs = found.text[:len(inside)][inside], ta.runs(found.hashes, size)[inside]
    for n in range(1, size):
        short = np.flatnonzero(count == n)
        if len(short):
            text = np.append(text, short)
            runs = np.append(runs, ta.runs(found.hashes, n)[found.first[short]])
    order = np.lexsort((runs, text))
    text, runs = text[order], runs[order]
    new = np.append(True, (text[1:] != text[:-1]) | (runs[1:] != runs[:-1]))[:len(text)]
    return runs[new], np.searchsorted(text[new], np.arange(len(count) + 1))


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return sums[first[1:]] - sums[first[:-1]]


def _signatures(runs: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of each set."""
    return tuple(_sums(ta.mixed(runs ^ np.uint64(k)), first).view(np.int64) for k in (0, 5))


def count_vectors(runs: np.ndarray, first: np.ndarray) -> list[bytes]:
    """How many members of each set fall into each coordinate, a byte each; MANY
    stands for that number or more."""
    sets = len(first) - 1
    place = np.repeat(np.arange(sets), np.diff(first)) * SIFT_COORDINATES + (runs % np.uint64(SIFT_COORDINATES)).astype(np.int64)
    counts = np.minimum(np.bincount(place, minlength=sets * SIFT_COORDINATES), MANY).astype(np.uint8)
    return [x.tobytes() for x in counts.reshape(sets, SIFT_COORDINATES)]


def unsent(runs: np.ndarray, first: np.ndarray, sent: set[int]) -> tuple[np.ndarray, np.ndarray]:
    """The sets that are not in ``sent`` yet, each once; they are added to it.
    So a task sends the keys of equal sets once, however many texts have them."""
    new = np.zeros(len(first) - 1, bool)
    for k, name in enumerate(_signatures(runs, first)[0].tolist()):
        new[k] = name not in sent
        sent.add(name)
    size = np.diff(first)
    return runs[np.repeat(new, size)], np.concatenate([[0], np.cumsum(size[new])])


def part_counts(least: np.ndarray, largest: np.ndarray, percent: int, miss: float = 1e-9) -> tuple[np.ndarray, np.ndarray]:
    """Into how many parts to cut sets of ``least`` to ``largest`` members, and
    how many empty parts a set may have before those get keys too.

    Sets of similarity p differ in at most (1 - p) / (1 + p) of their summed
    sizes. Cut into more parts than that, they agree in some parts for certain.
    Parts that are empty in both say nothing, so there are as many parts more as
    a set may leave empty.

    Large sets need far fewer parts: differences fall into parts by hash, and
    hardly ever into all of them. Such sets are cut so that two similar ones
    agree nowhere with a chance below ``miss``. Large parts keep texts apart
    that share a passage only.
    """
    differ = (2 * largest * (100 - percent)) // (100 + percent)
    rough = 1.1 * (differ + 1)
    bare = rough * np.exp(-least / rough)  # parts that the smallest sets leave empty on average
    spare = np.ceil(bare + 4 * np.sqrt(bare)).astype(np.int64)
    parts = differ + 1 + spare
    few = np.unique(np.ceil(1.04 ** np.arange(1, 1 + np.log(parts.max() + 1) / np.log(1.04)))).astype(np.int64)[:, None]
    untouched = (1 - 1 / few) ** differ
    filled = 1 - (1 - 1 / few) ** (least * percent // 100)
    enough = few[np.argmax((1 - untouched * filled) ** few < miss, axis=0), 0]
    fewer = ((1 - untouched * filled) ** few < miss).any(0) & (enough < parts)
    return np.where(fewer, enough, parts), np.where(fewer, enough, spare)


def part_keys(runs: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which two sets of the wanted similarity share at least one, and
    the number of each key's text.

    A key names all members of one part of a set, as part_counts cuts it. Sizes
    fall into classes by steps of 1 / p, so that similar sets lie in one class
    or in neighbours; each set is cut for its own class with the one above and
    with the one below.
    """
    size = np.diff(first)
    owner = np.repeat(np.arange(len(size)), size)
    edges = [1]
    while len(edges) < 4 or edges[-3] <= size.max(initial=1):
        edges.append(max(edges[-1] + 1, -(-edges[-1] * 100 // percent)))
    edges = np.array(edges)
    level = np.searchsorted(edges, np.maximum(size, 1), "right") - 1
    # By the lower class of the two, from -1.
    cut, bare = part_counts(np.append(edges[0], edges[:-2]), np.append(edges[1], edges[2:]) - 1, percent)
    keys, owners = [], []
    for lower in (level, level - 1):
        parts, spare = cut[lower + 1], bare[lower + 1]
        begin = np.concatenate([[0], np.cumsum(parts)])
        place = begin[owner] + (ta.mixed(runs + np.uint64(77)) % parts[owner].astype(np.uint64)).astype(np.int64)
        total = np.zeros(begin[-1], np.uint64)
        np.add.at(total, place, ta.mixed(runs ^ np.uint64(0xABCDEF)))
        text = np.repeat(np.arange(len(size)), parts)
        number = np.arange(begin[-1]) - begin[text]
        key = ta.mixed(total + ta.mixed((lower[text] + 2).astype(np.uint64) << np.uint64(32) | number.astype(np.uint64)))
        full = np.bincount(place, minlength=begin[-1]) > 0
        empty = parts - np.bincount(text[full], minlength=len(size))
        used = (size[text] > 0) & (full | (empty > spare)[text])
        keys.append(key[used])
        owners.append(text[used])
    return np.concatenate(keys), np.concatenate(owners)


def _changes(values: np.ndarray) -> np.ndarray:
    """True where a value differs from the one before, and for the first."""
    return np.append(True, values[1:] != values[:-1])[:len(values)]


def _short(keys: np.ndarray) -> bytes:
    """The upper six bytes of each key. Inside a bucket they tell keys apart;
    a rare false match only has two more sets verified."""
    return (keys >> np.uint64(16)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _long(short: bytes) -> np.ndarray:
    keys = np.zeros((len(short) // 6, 8), np.uint8)
    keys[:, :6] = np.frombuffer(short, np.uint8).reshape(-1, 6)
    return keys.view("<u8").ravel()


class Tree:
    """An R-tree of two levels over count vectors."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        order = np.lexsort((points[:, 1], points[:, 0], sizes))
        self.leaves = np.array_split(order, -(-len(order) // LEAF))
        self.high = np.array([points[x].max(0) for x in self.leaves])
        self.least = np.array([sizes[x].min() for x in self.leaves])
        self.points, self.sizes = points, sizes

    def near(self, point: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Points that may share enough with ``point``."""
        share = percent / (100 + percent) - 1e-9
        open_ = np.minimum(self.high, point).sum(1) >= share * (self.least + size)
        if not open_.any():
            return np.zeros(0, np.int64)
        at = np.concatenate([x for x, o in zip(self.leaves, open_) if o])
        return at[np.minimum(self.points[at], point).sum(1) >= share * (self.sizes[at] + size)]


def links(nodes: np.ndarray, sets: list[np.ndarray], percent: int, side: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links between the sets that connect all that similar pairs connect, or
    those between sets of different sides where ``side`` is given. Pairs that
    earlier links already connect are not verified again."""
    sizes = np.array([len(s) for s in sets])
    points = np.array([np.bincount((s % np.uint64(COORDINATES)).astype(np.int64), minlength=COORDINATES) for s in sets])
    tree, root, out = Tree(points, sizes), np.arange(len(sets)), []
    for i in range(len(sets)):
        for j in tree.near(points[i], sizes[i], percent):
            if root[i] == root[j] or side is not None and side[i] == side[j]:
                continue
            at = np.minimum(np.searchsorted(sets[j], sets[i]), sizes[j] - 1)
            common = int((sets[j][at] == sets[i]).sum())
            if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                root[root == root[j]] = root[i]
                out.append((int(nodes[i]), int(nodes[j])))
    return out


def possible_links(nodes: np.ndarray, points: np.ndarray, sizes: np.ndarray, percent: int, side: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect all sets which may be similar by their count vectors,
    or those of different sides where ``side`` is given."""
    tree, root, out = Tree(points, sizes), np.arange(len(nodes)), []
    for i in range(len(nodes)):
        near = tree.near(points[i], sizes[i], percent)
        near = near[(root[near] != root[i]) & (True if side is None else side[near] != side[i])]
        for other, at in zip(*np.unique(root[near], return_index=True)):
            root[root == other] = root[i]
            out.append((int(nodes[i]), int(nodes[near[at]])))
    return out


def in_blocks(members: DataFrame, by: list[str], block: int) -> DataFrame:
    """``members`` (root, step, the columns ``by`` that name a set, anything else)
    with the block of each, ``own``, and the blocks that it meets, ``others``.

    Sets of a group of over ``block`` fall into blocks by size, and each block
    meets those of its own step and of the next ones.
    """
    steps = members.groupBy("root", "step").agg(F.count("*").alias("sets"))
    blocks = F.map_from_entries(F.collect_list(F.struct("step", F.ceil(F.col("sets") / block))))
    large = checkpointed(steps.groupBy("root").agg(blocks.alias("blocks"), F.sum("sets").alias("total")).where(F.col("total") > block).drop("total"))
    number = lambda at, k: F.shiftleft(at, 32) + k
    of_step = lambda at: F.when(F.try_element_at("blocks", at) > 0, F.transform(
        F.sequence(F.lit(0).cast("long"), F.try_element_at("blocks", at) - 1), lambda k: number(at, k))).otherwise(F.array().cast("array<bigint>"))
    small, own = F.col("blocks").isNull(), F.pmod(F.xxhash64(*by), F.try_element_at("blocks", F.col("step")))
    return members.join(large, "root", "left").select(
        *members.columns, F.when(small, 0).otherwise(number(F.col("step"), own)).alias("own"),
        F.when(small, F.array(F.lit(0).cast("long"))).otherwise(
            F.concat(*[of_step(F.col("step") + k) for k in (-1, 0, 1)])).alias("others"))


def meetings(dealt: DataFrame, *columns: str) -> DataFrame:
    """A row for each pair of blocks, i and j, that a set of in_blocks is in."""
    return (dealt.withColumn("other", F.explode("others"))
            .select("root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", *columns))


def sifted(met: DataFrame, sets: DataFrame, percent: int, block: int, bucket_rows: int = 100_000) -> DataFrame:
    """Links (a, b) that connect all sets which met and may be similar.

    ``met`` (a, b) links every set to the least one of those that it shares a key
    with, so two sets that share a key are linked to the same one, or one to the
    other. Those around one set are compared by the count vectors in ``sets`` (a, step,
    n, counts); chains over other sets are not followed.
    """
    met = checkpointed(met.distinct())
    around = met.selectExpr("b as root", "a").unionByName(met.selectExpr("b as root", "b as a").distinct())
    dealt = meetings(in_blocks(around.join(sets, "a"), ["a"], block), "a", "n", "counts")
    buckets = 1 + met.count() // bucket_rows

    def sift(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["root", "i", "j"], ignore_index=True)
        new = np.flatnonzero(_changes(rows.root.to_numpy()) | _changes(rows.i.to_numpy()) | _changes(rows.j.to_numpy()))
        nodes, sizes, own = rows.a.to_numpy(), rows.n.to_numpy(), rows.own.to_numpy()
        counts = np.frombuffer(b"".join(rows.counts), np.uint8).reshape(-1, SIFT_COORDINATES)
        ends, inner, out = np.append(new[1:], len(rows)), (rows.i == rows.j).to_numpy(), []
        for x, y in zip(new, ends):
            if y - x > 1:
                points = np.where(counts[x:y] == MANY, np.float32(np.inf), counts[x:y])
                out += possible_links(nodes[x:y], points, sizes[x:y], percent, None if inner[x] else own[x:y])
        return pd.DataFrame(out, columns=["a", "b"]).astype("int64")

    return (dealt.groupBy(F.pmod(F.xxhash64("root", "i", "j"), F.lit(buckets)).alias("bucket"))
            .applyInPandas(sift, "a long, b long"))


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80, block: int = 1000, bucket_bytes: int = 32 << 20, hashed: bool = False) -> DataFrame:
    """Group the texts of ``docs`` (doc_id, text, anything else) that chains of
    similar pairs connect.

    Two texts are similar when the sets of their runs of ``size`` words share
    at least ``percent`` of their union. Returns doc_id, n_shingles and
    component_id, the smallest doc_id of the group, one row per input row.
    Texts without words, null ones included, are similar to nothing. Rows
    without a doc_id belong to groups but never name them. Groups of over ``block``
    distinct sets are compared in pairs of blocks of similar sizes. With
    ``hashed``, text_hash is returned too, the xxhash64 of each row's text.
    """
    docs = docs.selectExpr("cast(doc_id as bigint) doc_id", "text", "xxhash64(text) text_hash")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + total // bucket_bytes

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, data, starts in ta.pieces(batches, limit=2 * ta.PIECE_BYTES):
            runs, first = shingle_sets(data, starts, size)
            yield pa.RecordBatch.from_arrays(
                [texts.column("doc_id"), texts.column("text_hash"), pa.array(np.diff(first)), *map(pa.array, _signatures(runs, first)),
                 pa.array(count_vectors(runs, first), pa.binary())],
                ["doc_id", "text_hash", "n", "a", "b", "counts"])

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = set()
        for _, data, starts in ta.pieces(batches, limit=2 * ta.PIECE_BYTES):
            runs, first = unsent(*shingle_sets(data, starts, size), sent)
            keys, owner = part_keys(runs, first, percent)
            bucket = (keys % np.uint64(buckets)).astype(np.int64)
            order = np.lexsort((owner, bucket))
            keys, owner, bucket = keys[order], owner[order], bucket[order]
            # Each set is named once for all its keys in a bucket.
            used = np.flatnonzero(_changes(bucket) | _changes(owner))
            sets, times = _signatures(runs, first)[0][owner[used]], np.diff(np.append(used, len(keys))).astype("<u4")
            begin = np.flatnonzero(_changes(bucket))
            cuts, names = np.append(begin, len(keys)), np.append(np.searchsorted(used, begin), len(used))
            if len(keys):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket[begin]), pa.array([_short(keys[x:y]) for x, y in zip(cuts, cuts[1:])], pa.binary()),
                     *(pa.array([v[x:y].tobytes() for x, y in zip(names, names[1:])], pa.binary()) for v in (sets, times))],
                    ["bucket", "keys", "sets", "times"])

    rows = checkpointed(docs.mapInArrow(signed, "doc_id long, text_hash long, n long, a long, b long, counts binary"))

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        keys = _long(b"".join(rows["keys"]))
        sets = np.repeat(np.frombuffer(b"".join(rows.sets), np.int64), np.frombuffer(b"".join(rows.times), "<u4"))
        order = np.lexsort((sets, keys))
        keys, sets = keys[order], sets[order]
        new = np.flatnonzero(_changes(keys))
        least = np.repeat(sets[new], np.diff(np.append(new, len(keys))))
        differ = sets != least
        return pd.DataFrame({"a": sets[differ], "b": least[differ]}).drop_duplicates()

    met = docs.mapInArrow(keyed, "bucket long, keys binary, sets binary, times binary").groupBy("bucket").applyInPandas(meet, "a long, b long")
    step = F.floor(F.log(F.col("n")) / (float(np.log(100 / percent)) or 1e-6))  # similar sets are one step apart at most
    distinct = rows.where("n > 0").groupBy("a").agg(F.max(F.struct("n", "counts")).alias("one")).select("a", "one.*").withColumn("step", step)
    near = connected_components(sifted(met, distinct, percent, 4 * block))
    free_shuffles(docs.sparkSession)
    # One text for each distinct set that may be similar to another.
    chosen = rows.where("n > 0").groupBy("a", "b").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_hash")).alias("one"), F.max("n").alias("n"))
    chosen = (chosen.join(near.withColumnRenamed("node", "a"), "a")
              .groupBy(F.col("one.doc_id").alias("chosen_id"), F.col("one.text_hash").alias("chosen_text"), "root").agg(F.max(step).alias("step")))
    # All is dealt out on these narrow rows, so that the sets themselves move only once.
    chosen = in_blocks(chosen, ["chosen_id", "chosen_text"], block)

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, data, starts in ta.pieces(batches):
            runs, first = shingle_sets(data, starts, size)
            blobs = pa.array([runs[x:y].tobytes() for x, y in zip(first, first[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([*(texts.column(c) for c in dealt_by), pa.array(_signatures(runs, first)[0]), blobs], [*dealt_by, "a", "runs"])

    dealt_by = ["root", "own", "others"]
    same = (docs["text_hash"] == chosen["chosen_text"]) & docs["doc_id"].eqNullSafe(chosen["chosen_id"])
    sets = docs.join(chosen, same).select(*dealt_by, "text").mapInArrow(sets_of, "root long, own long, others array<bigint>, a long, runs binary")
    dealt = meetings(sets, "a", "runs")

    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows[rows.runs.map(len) > 0].drop_duplicates("a")
        side = None if rows.i.equals(rows.j) else rows.own.to_numpy()
        pairs = links(rows.a.to_numpy(), [np.frombuffer(r, np.uint64) for r in rows.runs], percent, side) if len(rows) > 1 else []
        return pd.DataFrame(pairs, columns=["a", "b"]).astype("int64")

    linked = connected_components(dealt.groupBy("root", "i", "j").applyInPandas(verify, "a long, b long"))
    free_shuffles(docs.sparkSession)
    groups = rows.where("n > 0").groupBy("a").agg(F.min("doc_id").alias("least"), F.count("*").alias("texts")).join(linked.withColumnRenamed("node", "a"), "a", "left")
    root = F.coalesce("root", "a")
    names_ = groups.groupBy(root.alias("root")).agg(F.min("least").alias("component"), F.sum("texts").alias("texts")).where("texts > 1").drop("texts")
    named = checkpointed(groups.select("a", root.alias("root")).join(names_, "root").select("a", "component"))
    return (rows.withColumn("a", F.when(F.col("n") > 0, F.col("a"))).join(named, "a", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"), *["text_hash"] * hashed))


def keep_one_per_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of similar texts, that with the
    smallest doc_id. Texts without words all stay, as do rows without a
    doc_id."""
    dropped = (similar_groups(docs, size, percent, hashed=True).where("doc_id <> component_id")
               .selectExpr("doc_id as dropped_id", "text_hash as dropped_text"))
    same = (docs["doc_id"] == dropped["dropped_id"]) & (F.xxhash64(docs["text"]) == dropped["dropped_text"])
    return docs.join(dropped, same, "left_anti").select(docs.columns)
