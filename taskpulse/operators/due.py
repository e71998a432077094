"""What the schedules of the active exports call for: runs that did not happen,
and the load of the days ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskpulse.functions.cron import due_times, last_due, starts_by_hour
from taskpulse.sources.snapshots import active_snapshot, file_outcomes


def active_schedules(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per environment and DAG of its active export: the schedule of the DAG's
    first line, its last run, its number of tasks and when the export was made."""
    tasks = active_snapshot(lines, file_outcomes(files))
    dags = tasks.groupBy("environment", "dag_id").agg(
        F.min_by("schedule", F.struct("file_id", "line_no")).alias("schedule"), F.max("last_run").alias("last_run"),
        F.count(F.lit(1)).alias("total_tasks"), F.min("file_id").alias("file_id"))
    return dags.join(files.select("file_id", "modified_at"), "file_id").drop("file_id")


def missed_runs(files: DataFrame, lines: DataFrame) -> DataFrame:
    """DAGs with the latest time at which their schedule called for a run before
    the export was made, and whether they have not run since. Both are null for
    schedules that never call for one."""
    due = active_schedules(files, lines).withColumn("due", due_times(F.col("schedule")))
    dated = due.withColumn("expected_run", last_due(F.col("due"), F.col("modified_at")))
    late = F.coalesce(F.col("last_run") < F.col("expected_run"), F.lit(True))
    return dated.select("environment", "dag_id", "schedule", "last_run", "expected_run",
                        F.when(F.col("expected_run").isNotNull(), late).alias("missed"))


def planned_load(files: DataFrame, lines: DataFrame, days: int = 7) -> DataFrame:
    """Per environment and hour of the ``days`` days after its active export was
    made: the starts that schedules call for, and the DAGs and tasks they start.
    DAGs with equal schedules are counted together before their hours are."""
    alike = active_schedules(files, lines).groupBy("environment", "modified_at", "schedule").agg(
        F.count(F.lit(1)).alias("dags"), F.sum("total_tasks").alias("tasks"))
    due = alike.withColumn("due", due_times(F.col("schedule"))).where(F.col("due").isNotNull())
    hours = due.select("environment", "dags", "tasks", F.inline(starts_by_hour(F.col("due"), F.col("modified_at"), days)))
    return hours.groupBy("environment", "hour").agg(
        F.sum(F.col("starts") * F.col("dags")).alias("n_starts"), F.sum("dags").alias("n_dags"),
        F.sum(F.col("starts") * F.col("tasks")).alias("n_tasks"))
