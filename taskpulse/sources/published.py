"""Published exports as lasting versions.

The cleaned rows of every export that became a snapshot are written once and stay
readable when a newer export replaces it. A run takes in only files that are not
stored yet; rejected files and repeats add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpulse.operators.normalize import normalize_tasks, task_schema
from taskpulse.sources.snapshots import published_files
from taskpulse.sources.versions import commit, committed_versions, new_version

#: What makes a stored file the one that a record describes.
RECORD = ("file_id", "environment", "file_name", "size_bytes", "modified_at", "landed_at")


def new_files(files: DataFrame, taken: DataFrame | None) -> DataFrame:
    """Records of published files that are not among those ``taken``."""
    published = published_files(files)
    return published if taken is None else published.join(taken, list(RECORD), "left_anti")


def _stored_files(spark: SparkSession, target: str) -> DataFrame | None:
    versions = committed_versions(spark, target)
    return spark.read.parquet(*[f"{v}/files" for v in versions]) if versions else None


def store_versions(files: DataFrame, lines: DataFrame, target: str) -> None:
    """Write the cleaned rows of all newly published files under ``target``. Without
    any, no line is read."""
    found = new_files(files, _stored_files(files.sparkSession, target)).select(*RECORD).cache()
    if not found.isEmpty():
        version = new_version(target)
        stamp = F.lit(version.rsplit("/", 1)[-1]).alias("version")
        rows = lines.join(found.select("file_id"), "file_id", "left_semi")
        normalize_tasks(rows).select("*", stamp).write.parquet(f"{version}/tasks")
        found.select("*", stamp).write.parquet(f"{version}/files")
        commit(files.sparkSession, version)
    found.unpersist()


def stored_versions(files: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Records of the published files, and their cleaned rows as stored."""
    spark, stored = files.sparkSession, _stored_files(files.sparkSession, target)
    if stored is None:
        return published_files(files).limit(0), spark.createDataFrame([], task_schema(spark))
    current = published_files(files).join(stored, list(RECORD)).select(*RECORD, "version")
    rows = spark.read.parquet(*[f"{v}/tasks" for v in committed_versions(spark, target)])
    return current, rows.join(current.select("file_id", "version"), ["file_id", "version"], "left_semi").drop("version")
