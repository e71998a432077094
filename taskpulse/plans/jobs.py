"""One job per report. Each takes a Spark session and the folder holding
the tables (``task_export``, ``export_files``, ``report_requests``) and
returns a DataFrame; nothing is collected."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpulse.operators import due, durations, explore, failures, history, normalize, pages, schedules, summary, views, volume
from taskpulse.schema import TASK_COLUMNS
from taskpulse.session import output_dir
from taskpulse.sources import export
from taskpulse.sources.tables import EXPORT_FILES, REPORT_REQUESTS, read_lines, read_table
from taskpulse.sources.versions import write_version


def lines(spark: SparkSession, root: str) -> DataFrame:
    return read_lines(spark, root)


def files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, EXPORT_FILES)


def requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, REPORT_REQUESTS)


def tasks(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned task table over every landed line."""
    return normalize.normalize_tasks(lines(spark, root))


def stored_tasks(spark: SparkSession, root: str, columns: Sequence[str] = TASK_COLUMNS) -> DataFrame:
    """Cleaned task table written once to the shared folder, for jobs that
    build many reports from it: each report then reads the typed columns it
    needs instead of parsing the raw cells again. Cells that none of ``columns``
    comes from are not parsed at all."""
    cleaned = tasks(spark, root).select(*columns)
    return spark.read.schema(cleaned.schema).parquet(write_version(cleaned, f"{output_dir(spark, root)}/page_tasks"))


def dags(spark: SparkSession, root: str) -> DataFrame:
    return summary.dag_summary(tasks(spark, root))


# Sources -----------------------------------------------------------------

def scan_export(spark, root):
    return export.scan_export(lines(spark, root))


def validate_export(spark, root):
    return export.validate_export(files(spark, root), lines(spark, root))


def source_metadata(spark, root):
    return export.source_metadata(files(spark, root), lines(spark, root))


# Cleaning ----------------------------------------------------------------

def clean_run_times(spark, root):
    return normalize.clean_run_times(lines(spark, root))


def clean_durations(spark, root):
    return normalize.clean_durations(lines(spark, root))


def clean_row_counts(spark, root):
    return normalize.clean_row_counts(lines(spark, root))


def clean_states(spark, root):
    return normalize.clean_states(lines(spark, root))


def label_states(spark, root):
    return normalize.label_states(lines(spark, root))


def classify_schedules(spark, root):
    return normalize.classify_schedules(lines(spark, root))


def add_display_columns(spark, root):
    return tasks(spark, root).select("file_id", "line_no", "duration_display", "rows_display")


def normalize_tasks(spark, root):
    return tasks(spark, root)


def describe_schedules(spark, root):
    return schedules.describe_schedules(tasks(spark, root))


# Summary -----------------------------------------------------------------

def dag_state_counts(spark, root):
    return summary.dag_state_counts(tasks(spark, root))


def dag_summary(spark, root):
    return dags(spark, root)


def reference_date(spark, root):
    return summary.reference_date(tasks(spark, root))


# Freshness is measured at a fixed time so that the report is reproducible.
FRESHNESS_AT = datetime(2026, 7, 4, 0, 0, 0)


def data_freshness(spark, root):
    return summary.data_freshness(tasks(spark, root), FRESHNESS_AT)


def platform_health(spark, root):
    return summary.platform_health(tasks(spark, root))


def overview_kpis(spark, root):
    return summary.overview_kpis(tasks(spark, root))


def state_distribution(spark, root):
    return summary.state_distribution(tasks(spark, root))


# Failures ----------------------------------------------------------------

def failure_tasks(spark, root):
    return failures.failure_tasks(tasks(spark, root))


def failure_recency(spark, root):
    return failures.failure_recency(tasks(spark, root))


def failure_kpis(spark, root):
    return failures.failure_kpis(tasks(spark, root))


def failure_timeline(spark, root):
    return failures.failure_timeline(tasks(spark, root))


def top_failing_dags(spark, root):
    return failures.top_failing_dags(dags(spark, root))


def failed_dag_alerts(spark, root):
    t = tasks(spark, root)
    return failures.failed_dag_alerts(summary.dag_summary(t), t)


def blocked_dag_alerts(spark, root):
    return failures.blocked_dag_alerts(dags(spark, root))


# Volume ------------------------------------------------------------------

def task_volume_rank(spark, root):
    return volume.task_volume_rank(tasks(spark, root))


def dag_relative_volume(spark, root):
    return volume.dag_relative_volume(tasks(spark, root))


def top_volume_tasks(spark, root):
    return volume.top_volume_tasks(tasks(spark, root))


def top_volume_dags(spark, root):
    return volume.top_volume_dags(tasks(spark, root))


def tasks_of_top_dags(spark, root):
    return volume.tasks_of_top_dags(tasks(spark, root))


def volume_kpis(spark, root):
    return volume.volume_kpis(tasks(spark, root))


def volume_hierarchy(spark, root):
    return volume.volume_hierarchy(tasks(spark, root))


def volume_tasks(spark, root):
    return volume.volume_tasks(tasks(spark, root))


# Durations ---------------------------------------------------------------

def duration_kpis(spark, root):
    return durations.duration_kpis(tasks(spark, root))


def duration_kpis_approx(spark, root):
    return durations.duration_kpis_approx(tasks(spark, root))


def duration_classes(spark, root):
    return durations.duration_classes(tasks(spark, root))


def duration_histogram_log(spark, root):
    return durations.duration_histogram_log(tasks(spark, root))


def duration_histogram_linear(spark, root):
    return durations.duration_histogram_linear(tasks(spark, root))


def slowest_tasks(spark, root):
    return durations.slowest_tasks(tasks(spark, root))


def slowest_dags(spark, root):
    return durations.slowest_dags(tasks(spark, root))


def duration_tasks(spark, root):
    return durations.duration_tasks(tasks(spark, root))


# Schedules and explorer ----------------------------------------------------

def first_row_per_dag(spark, root):
    return schedules.first_row_per_dag(tasks(spark, root))


def schedule_kpis(spark, root):
    return schedules.schedule_kpis(schedules.first_row_per_dag(tasks(spark, root)))


def schedule_distribution(spark, root):
    return schedules.schedule_distribution(schedules.first_row_per_dag(tasks(spark, root)))


def daily_start_hours(spark, root):
    return schedules.daily_start_hours(schedules.first_row_per_dag(tasks(spark, root)))


def schedule_table(spark, root):
    return schedules.schedule_table(dags(spark, root))


def dag_status(spark, root):
    return explore.dag_status(dags(spark, root))


def dag_detail(spark, root):
    return explore.dag_detail(dags(spark, root))


def dag_composition(spark, root):
    return explore.dag_composition(tasks(spark, root))


def filter_options(spark, root):
    t = tasks(spark, root)
    return explore.filter_options(t, schedules.first_row_per_dag(t))


# Saved report views ---------------------------------------------------------

def search_dags(spark, root):
    return views.search_dags(requests(spark, root), dags(spark, root))


def schedule_views(spark, root):
    return views.schedule_views(requests(spark, root), dags(spark, root))


def dag_tasks(spark, root):
    # Lines of other DAGs need no cleaning.
    picked = views.picked_dags(requests(spark, root)).select(F.col("dag_id").alias("_dag"))
    raw = lines(spark, root)
    wanted = raw.join(picked, F.coalesce(raw["DAG_ID"], F.lit("")) == F.col("_dag"), "left_semi")
    return views.dag_tasks(requests(spark, root), normalize.normalize_tasks(wanted))


def failure_view_counts(spark, root):
    return views.failure_view_counts(requests(spark, root), tasks(spark, root))


def volume_view_totals(spark, root):
    return views.volume_view_totals(requests(spark, root), tasks(spark, root))


# Dashboard pages -------------------------------------------------------------

# A page is built from many reports over the same tasks: the cleaned table
# is written once and every section reads it.

def overview_page(spark, root, now: datetime | None = None):
    """``now`` is the time at which freshness is measured; the clock's by default."""
    t = stored_tasks(spark, root)
    return pages.overview_page(t, summary.dag_summary(t), now)


def failures_page(spark, root):
    return pages.failures_page(stored_tasks(spark, root, pages.FAILURE_COLUMNS))


def dag_explorer_page(spark, root):
    t = stored_tasks(spark, root)
    return pages.dag_explorer_page(requests(spark, root), t, summary.dag_summary(t))


def volume_page(spark, root):
    return pages.volume_page(stored_tasks(spark, root))


def performance_page(spark, root):
    return pages.performance_page(stored_tasks(spark, root))


def schedule_page(spark, root):
    t = stored_tasks(spark, root)
    return pages.schedule_page(t, summary.dag_summary(t))


# Successive exports -----------------------------------------------------------

def environment_summary(spark, root):
    return history.environment_summary(files(spark, root), lines(spark, root))


def rejected_files_report(spark, root):
    return history.rejected_files_report(files(spark, root))


def dag_state_history(spark, root):
    return history.dag_state_history(files(spark, root), tasks(spark, root))


def snapshot_changes(spark, root):
    return history.snapshot_changes(files(spark, root), tasks(spark, root))


def volume_tree_views(spark, root):
    return volume.volume_tree_views(requests(spark, root), tasks(spark, root))


def unreadable_cells(spark, root):
    return normalize.unreadable_cells(lines(spark, root))


# Schedules against runs ---------------------------------------------------------

def missed_runs(spark, root):
    return due.missed_runs(files(spark, root), lines(spark, root))


def planned_load(spark, root):
    return due.planned_load(files(spark, root), lines(spark, root))
