"""The corpus pipeline: documents in, packed training sequences out.

Each stage takes all rows that the stage before it kept and passes whole
documents on; the last returns their places in the sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wagegrid.llm import decontaminate, exact_dedup, jaccard_join, jobs, packing, toxicity
from wagegrid.session import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic, by a model of the labelled ones."""
    return toxicity.drop_toxic(docs, jobs.table(spark, sf_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    jobs.ship_package(spark)
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose sets of five-word runs share four
    fifths of their union."""
    jobs.ship_package(spark)
    return jaccard_join.keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat the benchmark in a twentieth of their words."""
    return decontaminate.drop_contaminated(docs, jobs.table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents that are left into sequences of 1,024 tokens."""
    jobs.ship_package(spark)
    return packing.pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``. Each result is
    written as Parquet and read again by the next stage."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"pipeline/{name.replace(' ', '_')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
