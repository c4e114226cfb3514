"""Corpus jobs: each reads its tables under a root folder and returns the
result of one operator over all their rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid.llm import decontaminate
from wagegrid.llm import exact_dedup as exact
from wagegrid.llm import hard_negatives as negatives
from wagegrid.llm import jaccard_join, language_id, language_model, lines, packing
from wagegrid.llm import periodic_runs as periodic
from wagegrid.llm import substring_dedup
from wagegrid.llm import toxicity as toxic
from wagegrid.llm import url_filter as urls
from wagegrid.llm import warc as archives
from wagegrid.llm.packaging import ship_package
from wagegrid.session import fresh_dir
from wagegrid.sources.tables import table_path


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(table_path(root, name))


def exact_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Each document with its group of identical texts and the row that stays."""
    return exact.exact_groups(table(spark, root, "documents"))


def url_filter(spark: SparkSession, root: str) -> DataFrame:
    """Each page's URL with the rule that decides it and the verdict."""
    return urls.filter_urls(table(spark, root, "pages"), allow=["org/", "com/fr/"],
                            block=["example.org/es/", "example.org/en/1", "com/de/"])


def warc_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages as WARC records, read the archives back and report
    each capture's payload, record type and revisit target."""
    path = fresh_dir(spark, "warc")
    archives.write_archives(table(spark, root, "pages"), path)
    return archives.read_archives(spark, path).drop("payload")


def benchmark_decontamination(spark: SparkSession, root: str) -> DataFrame:
    """Each document with the benchmark items whose words it repeats, and
    whether they are a twentieth of its words or more."""
    found, _ = decontaminate.find_benchmark(table(spark, root, "documents").select("doc_id", "text"),
                                            table(spark, root, "benchmark"))
    hit, ids = F.col("n_hit"), F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return (found.withColumn("n_hit", decontaminate.n_hit("spans"))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
                    ((hit > 0) & (20 * hit >= F.col("n_words"))).alias("contaminated")))


def sequence_packing(spark: SparkSession, root: str) -> DataFrame:
    """The place of each piece of each document in sequences of 1,024 tokens."""
    return packing.pack(table(spark, root, "documents"), os.environ["TOKENIZER_DIR"])


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Each document's probability of being toxic. A third of the documents,
    by a checksum of their id, is held out: their labels are never read."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    model = toxic.fit_toxicity(docs, labels.where(~held_out))
    scored, name = toxic.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(name).alias("score"),
                         (F.col(name) >= 0.7).cast("int").alias("predicted"))


def shared_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the lines that ten or more sources share."""
    return lines.drop_shared_lines(table(spark, root, "documents"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's log probability. A seventh of the documents, by a
    checksum of their id, is held out of the training corpus."""
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2, F.lit(False))
    scored = language_model.score_texts(table(spark, root, "documents"), ~held_out)
    return scored.withColumn("held_out", held_out)


def ngram_jaccard_join(spark: SparkSession, root: str) -> DataFrame:
    """Each document with its group of texts whose sets of three-word runs
    share nine tenths of their union, directly or by a chain."""
    return jaccard_join.similar_groups(table(spark, root, "documents"), size=3, percent=90)


def repeated_substring_removal(spark: SparkSession, root: str) -> DataFrame:
    """Each document's length, and what is left of it, without the strings of
    100 bytes that start earlier in the corpus."""
    kept = substring_dedup.drop_repeats(table(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives of every fiftieth row of ``vectors``, by vec_id."""
    return negatives.mine(vectors, F.col("vec_id") % 50 == 0)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Each text's runs: their number, the longest one, and digests of all runs
    and of the words that are left when each run keeps one block."""
    found = periodic.collapse_runs(docs)
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    longest = F.element_at(F.array_sort(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))), 1)
    found = found.withColumn("longest", F.when(F.size("runs") > 0, longest))
    length, period = F.col("longest.length"), F.col("longest.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"))


def language_identification(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language. A quarter of the documents, by a checksum of
    their id, is held out: their languages are never read."""
    docs = table(spark, root, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    found = language_id.identify(docs, language_id.fit_profiles(docs.where(~held_out)))
    return found.withColumn("held_out", held_out).select("doc_id", "held_out", "lang_pred", "score")
