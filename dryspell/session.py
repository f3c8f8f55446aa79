"""Session settings the jobs rely on, and the shared storage root."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Pin UTC and adaptive execution; all time arithmetic in the jobs is UTC.

    Joins leave rows where they are if these are together by a part of the join's
    key: fields and their values stay by grid and calendar month.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder (``spark.checkpoint.dir``) for stores and checkpoints.

    The setting is read from the session; it is never invented here, because a
    machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path and sc.getCheckpointDir():
        # Spark works in a folder of its own for each session, below the one it was
        # given. Stores belong in the latter, where the next session finds them.
        path = sc.getCheckpointDir().rstrip("/").rpartition("/")[0]
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        # A single-machine session has no shared folder: give it a fresh scratch one.
        path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def store_root(spark: SparkSession, root: str) -> str:
    """Store area of one input folder under the shared folder."""
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/dryspell/{tag}"
