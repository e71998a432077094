"""Spark session and shared-folder helpers."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "taskpulse", shuffle_partitions: int | None = None,
                  **conf) -> SparkSession:
    """A session configured for the reports: adaptive execution on (runtime
    re-planning, partition coalescing, skew-join splitting)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for k, v in settings.items():
        b = b.config(k, v)
    return b.getOrCreate()


def avoid_huge_methods(spark: SparkSession) -> None:
    """Have Spark generate small methods where one for a whole stage would pass
    8000 bytes: HotSpot never compiles those and runs them interpreted. A limit
    that the session already has set stays."""
    key = "spark.sql.codegen.hugeMethodLimit"
    if spark.conf.get(key) == "65535":  # Spark's default
        spark.conf.set(key, "8000")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables: the session's
    checkpoint directory (``spark.checkpoint.dir``).

    Only a local session without one (a test or a laptop run) gets a fresh
    temporary folder of its own; a cluster session without one is an error,
    since a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="taskpulse-")
    sc.setCheckpointDir(path)
    return (sc.getCheckpointDir() or path).rstrip("/")


def output_dir(spark: SparkSession, root: str) -> str:
    """Lasting output folder of the jobs over the tables under ``root``: every
    session with the same ``spark.checkpoint.dir`` gets the same one."""
    base = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return f"{base.rstrip('/')}/taskpulse/{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"
