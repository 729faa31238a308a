"""Spark session settings and the shared working folder.

Jobs never create a session themselves; :func:`create_session` is for the command line and for
tests. :func:`work_dir` names a fresh folder under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) for tables a job writes and for streaming checkpoints.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC days, adaptive execution with skew handling.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def create_session(
    master: str | None = None,
    app_name: str = "feedpulse",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: every day, bucket and run time of the jobs is UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode, a private folder is created and registered
    as the checkpoint folder. On a cluster an unset value is an error: a folder local to the
    driver machine would not be visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if re.fullmatch(r"local(\[.*\])?", sc.master):
        root = tempfile.mkdtemp(prefix="feedpulse-")
        spark.conf.set("spark.checkpoint.dir", root)
        sc.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared checkpoint folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/feedpulse/{name}-{uuid.uuid4().hex[:12]}"
