"""Exact deduplication of whole texts, safe against very large groups.

Copies meet in three steps, each grouping by the full text beside its digest:
inside each task, then among the tasks that share a salt, then across salts. A
text that fills a third of the corpus therefore reaches any reducer as a few
rows, not as one row per document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagegrid.llm.textarrays import unused
from wagegrid.session import checkpointed


def exact_groups(docs: DataFrame, salts: int = 16) -> DataFrame:
    """Label each row of ``docs`` (doc_id, text, anything else) with its group
    of identical texts; the largest doc_id of a group stays.

    Returns doc_id, keep_id, group_size, kept and text_sha256, one row per
    input row. A null text counts as empty. Rows without a doc_id never stay
    while their group has a row with one; a group of only such rows keeps all
    of them, with a null keep_id. Rows that repeat the winner's doc_id and text
    are all marked as kept. An empty table gives an empty result. Should two
    different texts ever share a digest, the job stops instead of merging them.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.sha2(text, 256).alias("digest"))
    salted = (rows.withColumn("salt", F.spark_partition_id() % salts)
              .groupBy("salt", "digest", "text")
              .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    whole = (salted.groupBy("digest", "text")
             .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    groups = (whole.groupBy("digest")
              .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"),
                   F.count("*").alias("texts"))
              .where((F.col("group_size") > 1)
                     & F.when(F.col("texts") > 1,
                              F.raise_error(F.lit("two texts share one digest")).cast("boolean"))
                     .otherwise(F.lit(True)))
              .drop("texts"))
    # Written out, so that the join below can split the rows of a hot digest.
    groups = checkpointed(groups)
    found = F.col("group_size").isNotNull()
    keep = F.when(found, F.col("keep_id")).otherwise(F.col("doc_id"))
    return (rows.select("doc_id", "digest").join(groups, "digest", "left")
            .select("doc_id", keep.alias("keep_id"),
                    F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep).alias("kept"),
                    F.col("digest").alias("text_sha256")))


def drop_exact_copies(docs: DataFrame, salts: int = 16) -> DataFrame:
    """``docs`` with one row per distinct text and all its columns: the row
    that exact_groups keeps. Rows equal in doc_id and text become one."""
    key = lambda i, digest: F.concat_ws(":", F.col(i).cast("string"), digest)
    dropped = exact_groups(docs, salts).where(~F.col("kept")).select(key("doc_id", F.col("text_sha256")).alias("dropped"))
    name = unused("row_key", docs.columns)
    rows = docs.withColumn(name, key("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256)))
    # Both steps need the rows dealt by this one key, so texts move once.
    return rows.join(dropped, rows[name] == dropped["dropped"], "left_anti").dropDuplicates([name]).select(docs.columns)
