"""Versioned tables in a shared folder.

A job never rewrites a table in place: it writes a new version folder
``{root}/v={stamp}`` and readers take the newest version whose write has
committed (Spark leaves a ``_SUCCESS`` marker when a write job commits).
A reader therefore sees the old version until the new one is complete, and
a job that stops half-way leaves only an uncommitted folder that no reader
picks. Nothing is deleted.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

PREFIX = "v="


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Paths of the committed versions under ``root``, oldest first."""
    fs, path = _fs(spark, root)
    if not fs.exists(path):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(status.getPath().toString())
    return sorted(found, key=lambda p: p.rsplit("/", 1)[-1])


def latest_version(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a glob pattern whose write has committed, by path."""
    fs, path = _fs(spark, f"{pattern}/_SUCCESS")
    return sorted(s.getPath().getParent().toString() for s in fs.globStatus(path) or [])


def new_version(root: str) -> str:
    """A fresh version folder name; versions sort by creation time."""
    return f"{root.rstrip('/')}/{PREFIX}{time.time_ns():020d}"


def write_version(df: DataFrame, root: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a new version of the table at ``root`` and return
    the version's path. The write fails rather than touch an existing
    folder."""
    path = new_version(root)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def commit(spark: SparkSession, version: str) -> None:
    """Mark a version that holds several tables as complete, once all of them
    are written."""
    fs, path = _fs(spark, f"{version}/_SUCCESS")
    fs.create(path, True).close()


def read_latest(spark: SparkSession, root: str, schema: StructType, table: str = "") -> DataFrame:
    """The newest committed version of the table at ``root`` (or of one table
    of a set of them); no rows while there is no version."""
    path = latest_version(spark, root)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/{table}").select(schema.names)
