"""Spark session and scratch-location helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "wagegrid") -> SparkSession:
    """A session with the settings the jobs are written for.

    AQE re-plans joins and coalesces shuffle partitions at run time; the UI
    stays off; timestamps are wall-clock values without a zone.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.driver.memory", "8g")
    )
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh folder of its own, which is then also
    installed as the checkpoint directory.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="wagegrid-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    return os.path.join(work_root(spark), "jobs", purpose, uuid.uuid4().hex)


def checkpointed(df):
    """Materialize ``df`` reliably in the checkpoint folder, cutting its
    lineage; the folder is the session's ``spark.checkpoint.dir``."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
