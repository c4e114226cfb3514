"""Each operator on small tables with odd rows, against plain Python over the
same rows. All texts are made up for the tests."""

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wagegrid.llm import decontaminate, exact_dedup, jaccard_join, language_model, lines, packing, substring_dedup, toxicity, url_filter, warc
from wagegrid.session import fresh_dir

SCHEMA = "doc_id long, text string, source string, digest string, score double, n int"
WORDS = [f"{a}{b}" for a in ("ba", "co", "dé", "fu", "gi", "THE") for b in ("ra", "sto", "ti", "ul", "x")]


def _text(seed, size):
    return " ".join(random.Random(seed).choices(WORDS, k=size))


PASSAGE = _text("passage", 60)
TEXTS = [
    None, "", " ", "one", "one", None, "a  b\n\tc ", "İé — x", _text(1, 80), _text(1, 80), _text(1, 80) + " end",
    _text(2, 40) + " " + PASSAGE + " " + _text(3, 40), PASSAGE + "\n" + _text(4, 90), _text(5, 30) + "\n" + PASSAGE,
    "a" * 700, "ab" * 300 + "a" * 200, _text(6, 20_000), "<|endoftext|> x",
]


@pytest.fixture(scope="module")
def rows():
    """Texts with extra columns whose names clash with the operators' own; the
    last row has no id."""
    ids = [*range(len(TEXTS) - 1), None]
    return [(i, t, f"s{k % 12}", "x", 0.5, 1) for k, (i, t) in enumerate(zip(ids, TEXTS))]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_exact_groups(docs, none, rows):
    got = _by_id(exact_dedup.exact_groups(docs, salts=2))
    groups = {}
    for i, t, *_ in rows:
        groups.setdefault(t or "", []).append(i)
    for i, t, *_ in rows:
        own = groups[t or ""]
        keep = max((x for x in own if x is not None), default=None)
        assert got[i][1:] == (keep, len(own), i == keep, hashlib.sha256((t or "").encode()).hexdigest())
    assert exact_dedup.exact_groups(none).count() == 0
    kept = exact_dedup.drop_exact_copies(docs.unionByName(docs))
    assert kept.count() == len(groups) and kept.columns == docs.columns


def test_copies_are_dropped_by_id_and_text(spark):
    rows = [(1, "a b c d e f"), (2, "a b c d e f"), (None, "a b c d e f"), (1, "other words"), (2, "more words")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in exact_dedup.drop_exact_copies(frame).collect()} == {rows[1], rows[3], rows[4]}
    assert {tuple(r) for r in jaccard_join.keep_one_per_group(frame).collect()} == {rows[0], rows[2], rows[3], rows[4]}


def test_repeated_substrings(docs, none, rows):
    got, seen = _by_id(substring_dedup.drop_repeats(docs, bucket_bytes=20_000)), set()
    for i, t, *_ in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        raw, gone = (t or "").encode(), set()
        for k in range(len(raw) - 99):
            if raw[k:k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(raw[k:k + 100])
        spans = sum(k - 1 not in gone for k in gone)
        assert got[i][1:] == (bytes(b for k, b in enumerate(raw) if k not in gone), len(raw), len(gone), spans)
    assert substring_dedup.drop_repeats(none).count() == 0


def test_a_text_without_id_connects_others(spark):
    words = _text("chain", 200).split()
    texts = [" ".join(words[k:k + 150]) for k in (0, 10, 20)]
    frame = spark.createDataFrame(list(zip([1, None, 2], texts)), "doc_id long, text string")
    assert {r.component_id for r in jaccard_join.similar_groups(frame).collect()} == {1}


def test_large_similar_sets_share_keys():
    rng = np.random.default_rng(1)
    for percent, n in itertools.product((80, 90), (3, 20, 120, 700)):
        for _ in range(40):
            more = n * (100 - percent) // percent
            common, own = rng.integers(1, 1 << 63, n, np.uint64), rng.integers(1, 1 << 63, more, np.uint64)
            cut = int(rng.integers(0, more + 1))
            a, b = np.sort(np.append(common, own[:cut])), np.sort(np.append(common, own[cut:]))
            keys, owner = jaccard_join.part_keys(np.append(a, b), np.array([0, len(a), len(a) + len(b)]), percent)
            assert len(np.intersect1d(keys[owner == 0], keys[owner == 1]))


def test_equal_sets_are_sent_once():
    runs, first, sent = np.array([1, 2, 1, 2, 3, 1, 2], np.uint64), np.array([0, 2, 4, 5, 7]), set()
    got = jaccard_join.unsent(runs, first, sent)
    assert got[0].tolist() == [1, 2, 3] and got[1].tolist() == [0, 2, 3]
    assert jaccard_join.unsent(runs, first, sent)[1].tolist() == [0]


@pytest.mark.parametrize("block", [3, 1000])
def test_sets_that_share_a_passage_only_are_not_chained(spark, block):
    """Each set shares a fifth with the next one; two are nearly equal."""
    members = np.random.default_rng(2).integers(1, 1 << 63, 1100, np.uint64)
    sets = [np.sort(members[80 * k:80 * k + 100]) for k in range(12)]
    sets.append(np.sort(np.append(sets[5][:95], members[-5:])))
    first = np.cumsum([0, *map(len, sets)])
    counts = jaccard_join.count_vectors(np.concatenate(sets), first)
    frame = spark.createDataFrame([(k, 20, 100, bytearray(c)) for k, c in enumerate(counts)], "a long, step long, n long, counts binary")
    met = spark.createDataFrame([(k + 1, k) for k in range(11)] + [(12, 4), (5, 4), (12, 4)], "a long, b long")
    assert {frozenset(r) for r in jaccard_join.sifted(met, frame, 80, block).collect()} == {frozenset((5, 12))}


def test_similar_groups(docs, none, rows):
    got = _by_id(jaccard_join.similar_groups(docs, size=3, percent=90, block=2, bucket_bytes=10_000))
    sets = {}
    for i, t, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]), key=lambda x: (x is None, x))
                root = {k: low if v == high else v for k, v in root.items()}
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(sets[i]), root[i]) for i in sets}
    assert jaccard_join.similar_groups(none).count() == 0
    assert jaccard_join.keep_one_per_group(docs, 3, 90).count() == len(sets) - sum(root[i] != i for i in sets)


@pytest.mark.parametrize("block", [100, 1 << 20])
def test_benchmark_matches(spark, docs, none, block):
    items = spark.createDataFrame([(1, PASSAGE), (2, "One!"), (3, None), (None, PASSAGE), (4, "")], "item_id long, text string")
    found, names = decontaminate.find_benchmark(docs, items, block_bytes=block)
    got = {r.doc_id: (r[names["n_words"]], r.hit, sorted(r[names["items"]])) for r in found.withColumn("hit", decontaminate.n_hit(names["spans"])).collect()}
    assert got[3] == (1, 1, [2]) and got[0] == (0, 0, []) and got[8] == (80, 0, [])
    assert [got[i] for i in (11, 12, 13)] == [(140, 60, [1]), (150, 60, [1]), (90, 60, [1])]
    assert decontaminate.drop_contaminated(docs, items).count() == len(TEXTS) - 5
    assert decontaminate.drop_contaminated(none, items.limit(0)).count() == 0


@pytest.mark.parametrize("block", [60, 1 << 20])
def test_an_item_of_several_texts_counts_once(spark, block):
    texts = [_text(f"item{k}", 14) for k in range(4)]
    items = spark.createDataFrame([(7, t) for t in texts] + [(8, "only"), (8, "two words")], "item_id long, text string")
    frame = spark.createDataFrame([(1, " x ".join(texts)), (2, "two words only")], "doc_id long, text string")
    found, names = decontaminate.find_benchmark(frame, items, block_bytes=block)
    got = {r.doc_id: (sorted(r[names["items"]]), r.hit) for r in found.withColumn("hit", decontaminate.n_hit(names["spans"])).collect()}
    assert got == {1: ([7], 56), 2: ([8], 3)}


def test_packing(docs, none, rows):
    folder = os.environ["TOKENIZER_DIR"]
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    got = packing.pack(docs, folder, capacity=64).collect()
    for i, t, *_ in rows:
        ids = [*plain.encode(t or "", add_special_tokens=False).ids, 2]
        pieces = sorted((r for r in got if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in pieces] == [0, *range(len(ids) % 64 or 64, len(ids), 64)]
        import numpy as np, zlib
        assert all(r.ids_crc32 == zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes()) for r in pieces)
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 64
    assert len(sequences) <= sum(r.length for r in got) / 64 + 2
    assert packing.pack(none, folder).count() == 0


def test_exchange_empties_a_bin():
    import numpy as np
    sizes = np.array([6, 4, 5, 5, 5, 3, 2])
    assert len(packing.exchange([[0, 5], [1, 2], [3, 4], [6]], sizes, 10)) == 3


def test_language_model(spark, docs, none):
    more = spark.createDataFrame([(1000 + k, _text(k, 200)) for k in range(60)], "doc_id long, text string")
    got = _by_id(language_model.score_texts(more, F.col("doc_id") % 7 != 2))
    held = [r for i, r in got.items() if i % 7 == 2]
    assert all(r.n_tokens == 201 and r.n_known <= 201 for r in got.values())
    assert sum(r.score for r in held) < 0 and sum(r.score for r in held) > -2.2 * sum(r.n_tokens for r in held)
    assert language_model.score_texts(docs, F.lit(True)).where("score < 0 and base_score <= 0").count() == len(TEXTS)
    assert language_model.score_texts(docs, F.lit(False)).where("n_known = 0").count() == len(TEXTS)
    assert language_model.score_texts(none, F.lit(True)).count() == 0


def test_contexts_are_counted_apart(spark):
    runs = np.unique(np.random.default_rng(1).integers(0, 1 << 55, 400_000))
    seen, new = runs[::2], runs[1::2]
    code, n = np.concatenate([seen, new]), np.repeat([3, 0], [len(seen), len(new)])
    frame = spark.createDataFrame(pa.table({"code": code, "n": n}))
    got = language_model.score_runs(frame, size=1 << 16).toArrow().to_pandas()
    # A run met three times is all that its context knows; others know nothing of it.
    assert got[got.n > 0].value.min() > got[got.n == 0].value.max()


def test_runs_beyond_the_common_ones_count(spark, docs):
    few, all_ = (_by_id(language_model.score_texts(docs, F.col("doc_id") % 3 != 1, common_runs=c)) for c in (2, 1 << 16))
    assert all(abs(few[i].score - all_[i].score) < 1e-3 + 1e-5 * abs(all_[i].score) for i in all_)


def test_shared_lines(docs, none):
    text = spark_text = "shared line\nown {0}\n\nshared line"
    rows = docs.sparkSession.createDataFrame([(k, f"s{k}", text.format(k)) for k in range(5)] + [(9, None, spark_text), (None, "s1", None)], "doc_id long, source string, text string")
    got = _by_id(lines.drop_shared_lines(rows, sites=5))
    assert got[3][1:] == ("own 3\n", 4, 2) and got[9][1:] == ("own {0}\n", 4, 2) and got[None][1:] == (None, 0, 0)
    assert not any(r.n_removed for r in lines.drop_shared_lines(rows, sites=6).collect())
    assert lines.drop_shared_lines(none).count() == 0


def test_toxicity(spark, docs, none):
    bad = ["grumblefool", "snotwit"]
    texts = [(k, _text(k, 50) + (f" {bad[k % 2]} x" if k % 5 == 0 else "")) for k in range(600)]
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(400)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    corpus = spark.createDataFrame(texts, "doc_id long, text string")
    model = toxicity.fit_toxicity(corpus, labels)
    scored, name = toxicity.score_toxicity(corpus, model)
    assert all((r[name] >= 0.7) == (r.doc_id % 5 == 0) for r in scored.where("doc_id >= 400").collect())
    scored, name = toxicity.score_toxicity(docs, model)
    assert name != "score" and scored.where(F.col(name).between(0, 1)).count() == len(TEXTS)
    assert toxicity.drop_toxic(docs, labels.limit(0)).count() == len(TEXTS)
    assert toxicity.drop_toxic(none, labels).count() == 0


def test_url_filter(spark):
    urls = ["http://A.Example.org/en/12?x", "https://example.org/es/1", "http://badexample.org/x", "x.org/", None, "http://h.com", "http://h.com/de/1#a", "ftp://n.net/q?a=1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.filter_urls(pages, ["org/", "com/fr/"], ["example.org/es/", "example.org/en/1", "com/de/"]).collect()}
    assert [got[k].rule for k in range(8)] == ["example.org/en/1", "example.org/es/", "org/", None, None, None, "com/de/", None]
    assert [got[k].verdict for k in (0, 1, 2, 6)] == ["block", "block", "allow", "block"]
    assert got[0][1:3] == ("a.example.org", "/en/12") and got[4][1:3] == ("", "") == got[3][1:3] and got[5][1:3] == ("h.com", "")
    assert {r.verdict for r in url_filter.filter_urls(pages, [], []).collect()} == {"allow"}
    assert url_filter.filter_urls(pages.limit(0), ["org/"], []).count() == 0


def test_warc_round_trip(spark):
    html = ["", None, "x\r\n\r\nWARC/1.1\r\ny", "é" * 500, "same", "same", "\r\n\r\n", "WARC/1.1"]
    pages = spark.createDataFrame([(k, "http://a b/\r\né", h) for k, h in enumerate(html)] + [(None, None, "same"), (5, "u", "same")], "page_id long, url string, html string")
    path = fresh_dir(spark, "warc_test")
    warc.write_archives(pages, path, segment_bytes=100, chunk_bytes=70)
    got = warc.read_archives(spark, path).collect()
    assert len(got) == 10 and all(r.intact for r in got)
    assert {r.page_id: r.refers_to for r in got if r.record_type == "revisit"} == {0: 1, 4: 5, None: 5}
    assert all(bytes(r.payload) == (html[r.page_id] or "").encode() for r in got if r.record_type == "response")
    assert all(r.payload_bytes == len((html[r.page_id] or "").encode()) for r in got if r.page_id is not None)
    warc.write_archives(pages.limit(0), path + "-none")
    assert warc.read_archives(spark, path + "-none").count() == 0
