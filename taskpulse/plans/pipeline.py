"""Jobs that write: ingest, publish, stream, export and the scheduled
refresh. Each takes a Spark session and the folder holding the landed tables
and returns what the job reports. A job's output keeps its place in the shared
folder (``taskpulse.session.output_dir``): a run adds a version, and readers see
the version before it until the new one is complete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpulse.operators import as_of, history, pages, summary, views
from taskpulse.operators.normalize import normalize_tasks, task_schema
from taskpulse.plans.jobs import files, lines, requests, stored_tasks, tasks
from taskpulse.session import output_dir
from taskpulse.sources import published, sinks, snapshots
from taskpulse.sources.tables import EXPORT_FILES, table_path
from taskpulse.sources.versions import commit, latest_version, new_version, read_latest
from taskpulse.streaming import deadlines, refresh


def ingest_export(spark: SparkSession, root: str) -> DataFrame:
    """Validate every landed file, report rejected ones, write the cleaned
    lines of accepted files as a new task-table version and return it."""
    target = f"{output_dir(spark, root)}/ingest"
    snapshots.ingest(lines(spark, root), files(spark, root), target)
    return read_latest(spark, f"{target}/tasks", task_schema(spark))


def publish_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every landed file and the active file of each
    environment; the active snapshot is written as a new version."""
    return snapshots.publish(lines(spark, root), files(spark, root), output_dir(spark, root))


def active_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The active snapshot as last published: ``environment`` and the task
    table; no rows before the first publication."""
    return read_latest(spark, f"{output_dir(spark, root)}/snapshot", task_schema(spark, "environment string"))


def snapshot_refresh_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the refresh stream over all files that landed since its last run
    and return each environment's active rows. File records are only ever
    added to the table; one that was taken is not read again."""
    target = f"{output_dir(spark, root)}/stream"
    refresh.start(spark, table_path(root, EXPORT_FILES), lambda: lines(spark, root), target).awaitTermination()
    return refresh.active_rows(spark, target)


def overdue_exports(spark: SparkSession, root: str) -> DataFrame:
    """Watch the files that landed since the last run and return every alert
    raised so far about an environment whose next export is overdue."""
    target = f"{output_dir(spark, root)}/deadlines"
    deadlines.start(spark, table_path(root, EXPORT_FILES), target).awaitTermination()
    return deadlines.alerts(spark, target)


def run_history(spark: SparkSession, root: str) -> DataFrame:
    """Merge the runs that newly published exports report into the stored history
    and return it. Exports taken in before are not read again."""
    target, landed = f"{output_dir(spark, root)}/run_history", files(spark, root)
    runs = history.reported_runs(landed, tasks(spark, root)).schema
    taken = read_latest(spark, target, landed.schema, "files")
    found = published.new_files(landed, taken).select(landed.columns)
    if latest_version(spark, target) is None or not found.isEmpty():
        version = new_version(target)
        fresh = normalize_tasks(lines(spark, root).join(F.broadcast(found.select("file_id")), "file_id", "left_semi"))
        merged = history.merge_runs(read_latest(spark, target, runs, "runs"), history.reports_of(found, fresh))
        merged.write.parquet(f"{version}/runs")
        taken.unionByName(found).write.parquet(f"{version}/files")
        commit(spark, version)
    return read_latest(spark, target, runs, "runs").drop("reported_by")


def failure_episodes(spark: SparkSession, root: str) -> DataFrame:
    """When tasks began to fail and when they recovered, over the run history."""
    return history.failure_episodes(run_history(spark, root))


def run_norms(spark: SparkSession, root: str) -> DataFrame:
    """Successful runs against their tasks' earlier ones, over the run history."""
    return history.run_norms(run_history(spark, root))


def running_peaks(spark: SparkSession, root: str) -> DataFrame:
    """The most runs in progress at once per environment and day, over the run history."""
    return history.running_peaks(run_history(spark, root))


def overview_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Store every newly published export as a version and answer the saved
    overview requests from the versions live when they were made."""
    target, landed = f"{output_dir(spark, root)}/versions", files(spark, root)
    published.store_versions(landed, lines(spark, root), target)
    return as_of.overview_as_of(requests(spark, root), *published.stored_versions(landed, target))


def owner_digests(spark: SparkSession, root: str) -> DataFrame:
    """Write each team the list of its failed and blocked tasks in the active
    exports, and return the teams with their counts."""
    active = snapshots.active_snapshot(lines(spark, root), snapshots.file_outcomes(files(spark, root)))
    version = sinks.write_digests(active, f"{output_dir(spark, root)}/digests")
    return spark.read.parquet(f"{version}/manifest").drop("path")


def export_report(spark: SparkSession, root: str) -> DataFrame:
    """Write every saved request's export and return its name. The cleaned
    tasks are written once and every export reads that version."""
    version = sinks.write_exports(requests(spark, root), stored_tasks(spark, root), f"{output_dir(spark, root)}/exports")
    return spark.read.parquet(f"{version}/manifest").select("request_id", "report_name")


def export_dag_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write the task table of every DAG picked in the explorer and return the
    exports' names and sizes."""
    version = sinks.write_dag_tables(requests(spark, root), stored_tasks(spark, root), f"{output_dir(spark, root)}/dag_tables")
    return spark.read.parquet(f"{version}/manifest").drop("path")


def refresh_reports(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled entry point: publish newly landed files, write the active
    snapshot as a new version, rewrite every page's report table and the
    saved exports from it, and return the snapshot's DAG summary.

    Saved requests often show the same rows. These are written once: the table
    ``explorer_requests`` tells where each request's explorer page is, and the
    exports' manifest where its export is."""
    publish_snapshot(spark, root)
    # Reports read the written version, not the lineage that produced it.
    active = active_snapshot(spark, root).drop("environment")
    asked = requests(spark, root)
    target = f"{output_dir(spark, root)}/reports"
    version = new_version(target)
    summed = summary.dag_summary(active)
    summed.write.parquet(f"{version}/dag_summary")
    dags = spark.read.schema(summed.schema).parquet(f"{version}/dag_summary")
    views.alike(asked).write.parquet(f"{version}/explorer_requests")
    alike = spark.read.parquet(f"{version}/explorer_requests")
    reports = {
        "overview": pages.overview_page(active, dags),
        "failures": pages.failures_page(active),
        "explorer": pages.shared_explorer_page(asked, alike, active, dags),
        "volume": pages.volume_page(active),
        "performance": pages.performance_page(active),
        "schedule": pages.schedule_page(active, dags),
    }
    for name, report in reports.items():
        report.write.parquet(f"{version}/{name}")
    commit(spark, version)
    sinks.write_exports(asked, active, f"{output_dir(spark, root)}/exports", dags=dags, shared=True)
    return dags
