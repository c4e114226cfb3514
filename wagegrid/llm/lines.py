"""Boilerplate lines: those that many sites share.

How many sites a line spreads over is estimated by HyperLogLog sketches, which
merge on the way to each reducer, so a line that is everywhere costs one small
sketch per task. Lines whose estimate is close to the limit are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagegrid.session import checkpointed


def _line_hash(line):
    """Two independent 64-bit hashes: one alone would merge lines at scale."""
    return F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit("line"), line).alias("b"))


def shared_lines(docs: DataFrame, sites: int = 10, margin: float = 0.2, log_size: int = 10) -> DataFrame:
    """Hashes (column ``line``) of the lines of ``docs`` (source, text) that at
    least ``sites`` distinct sources hold.

    ``margin`` is the distance from the limit, as a share of it, within which
    exact counts replace estimates; it is over five standard errors of sketches
    with 2 ** ``log_size`` registers. Rows without a source count for no site;
    blank lines are never shared.
    """
    lines = (docs.where("source is not null")
             .select("source", F.explode(F.split("text", "\n")).alias("text"))
             .where(F.trim("text") != "").select("source", _line_hash(F.col("text")).alias("line")))
    spread = checkpointed(lines.groupBy("line").agg(F.hll_sketch_agg("source", F.lit(log_size)).alias("sketch"))
                          .select("line", F.hll_sketch_estimate("sketch").alias("sites"))
                          .where(F.col("sites") >= sites * (1 - margin)))
    near = spread.where(F.col("sites") <= sites * (1 + margin)).select("line")
    exact = (lines.join(near, "line", "left_semi").distinct().groupBy("line").count()
             .where(F.col("count") >= sites).select("line"))
    return spread.where(F.col("sites") > sites * (1 + margin)).select("line").unionByName(exact)


def drop_shared_lines(docs: DataFrame, sites: int = 10) -> DataFrame:
    """Remove the lines that at least ``sites`` sources share from each text of
    ``docs`` (doc_id, source, text, anything else).

    Returns doc_id, text, n_lines and n_removed, one row per input row; null
    texts stay null with no lines. Rows without a doc_id, and repeated rows,
    are cleaned like others.
    """
    rows = docs.select("doc_id", "source", "text")
    shared = checkpointed(shared_lines(rows, sites))
    own = (rows.select("doc_id", F.explode(F.array_distinct(F.split("text", "\n"))).alias("text"))
           .select("doc_id", _line_hash(F.col("text")).alias("line"))
           .join(shared, "line", "left_semi").groupBy(F.col("doc_id").alias("owner")).agg(F.collect_set("line").alias("gone")))
    lines = F.split("text", "\n")
    kept = F.when(F.col("gone").isNull(), lines).otherwise(F.filter(lines, lambda x: ~F.array_contains("gone", _line_hash(x))))
    return (rows.join(own, F.col("doc_id").eqNullSafe(F.col("owner")), "left")
            .select("doc_id", F.array_join(kept, "\n").alias("text"),
                    F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
                    F.when(F.col("text").isNull(), 0).otherwise(F.size(lines) - F.size(kept)).cast("long").alias("n_removed")))
