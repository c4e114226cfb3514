"""Connected components of a graph of any size."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """The least node that each node of ``edges`` (a, b: long) is connected
    with: columns node and root.

    Each round points every node's larger neighbours, then its smaller ones, at
    the least node near it, until all edges end at a root. Rounds grow with the
    logarithm of the longest path. Only minima are kept by node, never its
    neighbours, and no edge reaches the driver.
    """
    edges = checkpointed(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        both = edges.unionByName(edges.selectExpr("b as a", "a as b"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.where("b > a").join(least, "a").selectExpr("b as a", "least as b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.explode(F.array(F.struct("a", "least"), F.struct(F.col("b").alias("a"), "least"))).alias("e"))
        edges = checkpointed(smaller.select("e.a", F.col("e.least").alias("b")).where("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.selectExpr("a as node", "b as root").unionByName(edges.selectExpr("b as node", "b as root").distinct())
        seen = now


def free_shuffles(spark: SparkSession) -> None:
    """Delete the files of finished shuffles that nothing refers to any more.

    Spark does so only when the driver collects garbage, which a job with a few
    very large steps may not reach before the disks are full.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
