"""Writing jobs: versions, publication, the refresh stream across restarts,
and exports."""

from __future__ import annotations

import csv
import glob
import gzip
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taskpulse.operators import pages, summary
from taskpulse.operators.normalize import task_schema
from taskpulse.plans import jobs, pipeline
from taskpulse.schema import EXPORT_COLUMNS
from taskpulse.session import output_dir
from taskpulse.sources import snapshots
from taskpulse.sources.versions import committed_versions, latest_version, read_latest, write_version
from taskpulse.streaming import refresh


def _sorted(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_versions_are_read_newest_committed_first(spark, scratch):
    first = write_version(spark.range(3), f"{scratch}/t")
    second = write_version(spark.range(5), f"{scratch}/t")
    names = [p.rsplit("/", 1)[-1] for p in committed_versions(spark, f"{scratch}/t")]
    assert names == [first.rsplit("/", 1)[-1], second.rsplit("/", 1)[-1]]
    os.makedirs(f"{scratch}/t/v=99999999999999999999")  # an unfinished write: no commit marker
    assert latest_version(spark, f"{scratch}/t").endswith(second.rsplit("/", 1)[-1])


def test_repeats_rejects_and_late_files(spark):
    required = list(EXPORT_COLUMNS)
    rows = [
        (1, "a", "x.xls", 10, "2026-01-01 00:00:00", "2026-01-01 01:00:00", required),
        (2, "a", "x.xls", 10, "2026-01-01 00:00:00", "2026-01-02 01:00:00", required),  # repeat of 1
        (3, "a", "y.xls", 11, "2026-01-03 00:00:00", "2026-01-03 01:00:00", required[1:]),  # lacks DAG_ID
        (4, "a", "z.xls", 12, "2025-12-30 00:00:00", "2026-01-04 01:00:00", [" " + h for h in required]),  # late
        (5, "b", "x.xls", 10, "2026-01-01 00:00:00", "2026-01-01 02:00:00", ["dag_id"] + required[1:]),
    ]
    files = spark.createDataFrame(rows, "file_id bigint, environment string, file_name string, size_bytes bigint, "
                                        "modified_at string, landed_at string, headers array<string>")
    files = files.withColumn("modified_at", F.col("modified_at").cast("timestamp_ntz")).withColumn(
        "landed_at", F.col("landed_at").cast("timestamp_ntz"))
    out = {r.file_id: (r.outcome, r.missing_columns, r.is_active) for r in snapshots.file_outcomes(files).collect()}
    assert out == {
        1: ("published", "", False),
        2: ("skipped", "", False),
        3: ("rejected", "DAG_ID", False),
        4: ("published", "", True),
        5: ("rejected", "DAG_ID", False),
    }


def _land(spark, land, records):
    for r in records:
        spark.createDataFrame([r], refresh.FILES_SCHEMA).coalesce(1).write.parquet(f"{land}/file={r.file_id}")


def test_stream_survives_restarts_and_matches_batch(spark, tiny, scratch):
    """Half of the files, with their lines, land before a restart; the records
    arrive newest first."""
    files = sorted(jobs.files(spark, tiny).collect(), key=lambda r: (r.landed_at, r.file_id), reverse=True)
    columns = ("environment", "file_id", "line_no", "state", "last_run")
    want = _sorted(snapshots.active_snapshot(jobs.lines(spark, tiny), snapshots.file_outcomes(jobs.files(spark, tiny))), *columns)
    land, stored, target = f"{scratch}/files", f"{scratch}/lines", f"{scratch}/stream"
    half = len(files) // 2
    for part in (files[:half], files[half:], []):
        ids = [r.file_id for r in part]
        jobs.lines(spark, tiny).where(F.col("file_id").isin(*ids)).write.mode("append").parquet(stored)
        _land(spark, land, part)
        refresh.start(spark, f"{land}/*", lambda: spark.read.parquet(stored), target, files_per_batch=1).awaitTermination()
    assert _sorted(refresh.active_rows(spark, target), *columns) == want


def test_running_stream_reads_lines_that_land_later(spark, tiny, scratch):
    first, second = jobs.files(spark, tiny).where(F.size("headers") >= 10).orderBy("landed_at").limit(2).collect()
    lines, stored = jobs.lines(spark, tiny), f"{scratch}/lines"
    _land(spark, f"{scratch}/files", [first])
    lines.where(F.col("file_id") == first.file_id).write.parquet(stored)
    read = lambda: spark.read.parquet(stored)
    for number, record in enumerate([first, second]):
        if number:
            lines.where(F.col("file_id") == second.file_id).write.mode("append").parquet(stored)
        refresh.apply_batch(spark.createDataFrame([record], refresh.FILES_SCHEMA), number, read, f"{scratch}/stream")
    both = spark.createDataFrame([first, second], refresh.FILES_SCHEMA)
    want = snapshots.active_snapshot(lines, snapshots.file_outcomes(both))
    assert want.count() > 0
    assert _sorted(refresh.active_rows(spark, f"{scratch}/stream"), "file_id", "line_no") == _sorted(want, "file_id", "line_no")


def test_ingest_keeps_only_accepted_files(spark, tiny, scratch):
    lines = jobs.lines(spark, tiny)
    files = jobs.files(spark, tiny)
    bad = files.agg(F.min("file_id")).first()[0]
    files = files.withColumn("headers", F.when(F.col("file_id") == bad, F.array(F.lit("DAG_ID"))).otherwise(F.array(*map(F.lit, EXPORT_COLUMNS))))
    snapshots.ingest(lines, files, scratch)
    rejected = read_latest(spark, f"{scratch}/rejected_files", StructType.fromDDL("file_id bigint, missing_columns string"))
    assert [tuple(r) for r in rejected.collect()] == [(bad, ", ".join(EXPORT_COLUMNS[1:]))]
    written = read_latest(spark, f"{scratch}/tasks", task_schema(spark))
    assert written.count() == lines.where(F.col("file_id") != bad).count()


def test_readers_keep_the_old_version_until_a_new_one_is_complete(spark, scratch):
    schema = spark.range(1).schema
    assert read_latest(spark, scratch, schema).count() == 0
    write_version(spark.range(3), scratch)
    fails = spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        write_version(fails, scratch)
    assert read_latest(spark, scratch, schema).count() == 3


def test_refresh_without_an_accepted_file_has_no_rows(spark, tiny, scratch):
    jobs.lines(spark, tiny).limit(20).write.parquet(f"{scratch}/task_export.parquet")
    jobs.files(spark, tiny).withColumn("headers", F.array(F.lit("x"))).write.parquet(f"{scratch}/export_files.parquet")
    jobs.requests(spark, tiny).limit(5).write.parquet(f"{scratch}/report_requests.parquet")
    assert pipeline.refresh_reports(spark, scratch).count() == 0


def exported(entry, column: str) -> list[str]:
    """One column of an export, file after file."""
    files = sorted(glob.glob(f"{entry.path}/*.csv.gz"))
    return [row[column] for f in files for row in csv.DictReader(gzip.open(f, "rt", encoding="utf-8"))]


def test_refresh_writes_equal_explorer_lists_once(spark, tiny, scratch):
    for name, rows in (("task_export", jobs.lines(spark, tiny)), ("export_files", jobs.files(spark, tiny))):
        rows.write.parquet(f"{scratch}/{name}.parquet")
    some = jobs.requests(spark, tiny).where("page = 'explorer'")
    asked = some.unionByName(some.withColumn("request_id", F.col("request_id") + 1000000))
    asked.write.parquet(f"{scratch}/report_requests.parquet")
    dags = pipeline.refresh_reports(spark, scratch)
    version = committed_versions(spark, f"{output_dir(spark, scratch)}/reports")[-1]
    shared, alike = (spark.read.parquet(f"{version}/{name}") for name in ("explorer", "explorer_requests"))
    whole = pages.dag_explorer_page(asked, pipeline.active_snapshot(spark, scratch).drop("environment"), dags)
    assert 0 < 2 * shared.count() <= whole.count()
    assert Counter(pages.explorer_page_of_each(shared, alike).collect()) == Counter(whole.collect())
