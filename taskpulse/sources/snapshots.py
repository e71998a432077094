"""Landed export files: validation, publication and the active snapshot.

Each environment (scheduler installation) sends full snapshots of its
tasks over time. Files are taken per environment in landing order: a file
identical to the one before it (same name, size and modification time) is
a repeat and is skipped; a file lacking required columns is rejected; any
other file is published and becomes the environment's active snapshot. A
late file (older modification time) still replaces by landing order.

Everything here is a DataFrame job over the file table (one row per file)
and the line table: outcomes are window functions per environment, and the
active lines are a semi-join of the lines with the active files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskpulse.operators.normalize import normalize_tasks
from taskpulse.sources.export import missing_columns
from taskpulse.sources.versions import write_version

PUBLISHED, REJECTED, SKIPPED = "published", "rejected", "skipped"


def landing_order() -> list[Column]:
    """Files are taken in landing order; ties go by file id."""
    return [F.col("landed_at").asc(), F.col("file_id").asc()]


def file_outcomes(files: DataFrame) -> DataFrame:
    """Outcome of every landed file, and which file is each environment's
    active snapshot.

    Returns ``file_id, environment, outcome, missing_columns, is_active``.
    """
    content = F.struct("file_name", "size_bytes", "modified_at")
    landing = Window.partitionBy("environment").orderBy(*landing_order())
    judged = files.select(
        "file_id", "environment", "landed_at", missing_columns(F.col("headers")).alias("_missing"),
        F.coalesce(F.lag(content).over(landing) == content, F.lit(False)).alias("_repeat"),
    ).withColumn("outcome", F.when(F.col("_repeat"), SKIPPED).when(F.size("_missing") > 0, REJECTED).otherwise(PUBLISHED))
    place = F.struct("landed_at", "file_id")
    newest = F.max(F.when(F.col("outcome") == PUBLISHED, place)).over(Window.partitionBy("environment"))
    return judged.select(
        "file_id",
        "environment",
        "outcome",
        F.when(F.col("outcome") == REJECTED, F.array_join("_missing", ", ")).otherwise("").alias("missing_columns"),
        F.coalesce(place == newest, F.lit(False)).alias("is_active"),
    )


def published_files(files: DataFrame) -> DataFrame:
    """Records of the files that became a snapshot, superseded ones included."""
    kept = file_outcomes(files).where(F.col("outcome") == PUBLISHED).select("file_id")
    return files.join(kept, "file_id", "left_semi")


def active_lines(lines: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Lines of each environment's active file, with the environment."""
    active = outcomes.where("is_active").select("file_id", "environment")
    return lines.join(active, "file_id", "inner")


def active_snapshot(lines: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Cleaned task rows of the active files, with their environment."""
    return normalize_tasks(active_lines(lines, outcomes), extra=("environment",))


def accepted_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of the files whose headers carry every required column."""
    ok = files.where(F.size(missing_columns(F.col("headers"))) == 0).select("file_id")
    return lines.join(ok, "file_id", "left_semi")


def ingest(lines: DataFrame, files: DataFrame, target: str) -> None:
    """Validate every landed file, write the rejected ones with their
    missing columns (``rejected_files``), and write the cleaned lines of the
    accepted ones (``tasks``), each as a new version under ``target``."""
    checked = files.select("file_id", "file_name", missing_columns(F.col("headers")).alias("missing"))
    rejected = checked.where(F.size("missing") > 0).select(
        "file_id", "file_name", F.array_join("missing", ", ").alias("missing_columns")
    )
    write_version(rejected, f"{target}/rejected_files")
    write_version(normalize_tasks(accepted_lines(lines, files)), f"{target}/tasks")


def publish(lines: DataFrame, files: DataFrame, target: str) -> DataFrame:
    """Write the active snapshot of every environment as a new version under
    ``target`` and return every file's outcome."""
    outcomes = file_outcomes(files)
    write_version(active_snapshot(lines, outcomes), f"{target}/snapshot", partition_by=("environment",))
    return outcomes
