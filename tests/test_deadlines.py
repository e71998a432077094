"""Alerts about overdue exports, against a plain loop over the same files."""

from __future__ import annotations

from datetime import datetime, timedelta

from taskpulse.schema import EXPORT_COLUMNS
from taskpulse.streaming import deadlines
from taskpulse.streaming.refresh import FILES_SCHEMA

START = datetime(2024, 2, 27, 6)

# Landings made up for the test: environment, hours after START, content number,
# and whether the headers are complete.
LANDINGS = [
    ("north", 0, 1, True), ("south", 0, 1, True), ("north", 24, 2, True),
    ("north", 30, 2, True),    # a repeat, which does not count as the next export
    ("south", 47, 3, False),   # rejected, neither
    ("south", 48, 4, True),    # lands on the deadline itself: overdue
    ("east", 50, 1, False),    # never published
    ("North", 60, 1, True), ("north", 71, 5, True), ("west", 72, 1, True),
    ("north", 118, 6, True), ("west", 120, 1, True),  # a repeat on the deadline
]


def _records():
    return [(i, env, f"export-{content}.csv", content, START, START + timedelta(hours=hours),
             list(EXPORT_COLUMNS) if complete else ["DAG_ID"])
            for i, (env, hours, content, complete) in enumerate(LANDINGS)]


def _expected(records):
    last, published, now = {}, {}, max(r[5] for r in records)
    for r in records:
        if last.get(r[1]) != r[2:5] and len(r[6]) > 1:
            published.setdefault(r[1], []).append(r)
        last[r[1]] = r[2:5]
    late = []
    for files in published.values():
        for r, following in zip(files, [f[5] for f in files[1:]] + [now]):
            if following >= r[5] + timedelta(days=2):
                late.append((r[0], r[1], r[5], r[5] + timedelta(days=2)))
    return sorted(late)


def _alerts(spark, target):
    return sorted(tuple(r) for r in deadlines.alerts(spark, target).collect())


def test_alerts_are_the_same_however_the_files_are_dealt_to_batches(spark, scratch):
    records = _records()
    want = _expected(records)
    assert {r[1] for r in want} == {"south", "North", "west"}
    for size in (len(records), 5, 2):
        target = f"{scratch}/by-{size}"
        for number, at in enumerate(range(0, len(records), size)):
            batch = spark.createDataFrame(records[at:at + size], FILES_SCHEMA)
            deadlines.apply_batch(batch, number, target)
            assert _alerts(spark, target) == _expected(records[:at + size])
        deadlines.apply_batch(batch, number, target)  # a batch delivered again changes nothing
        assert _alerts(spark, target) == want


def test_a_restarted_stream_goes_on_where_it_stopped(spark, scratch):
    records, land, target = _records(), f"{scratch}/files", f"{scratch}/watch"
    for part in (records[:5], records[5:], []):
        if part:
            spark.createDataFrame(part, FILES_SCHEMA).coalesce(1).write.mode("append").parquet(land)
        deadlines.start(spark, land, target).awaitTermination()
    assert _alerts(spark, target) == _expected(records)


def test_an_interrupted_batch_is_done_again(spark, scratch):
    records = _records()
    deadlines.apply_batch(spark.createDataFrame(records[:6], FILES_SCHEMA), 0, scratch)
    rest = spark.createDataFrame(records[6:], FILES_SCHEMA)
    rest.select("file_id").write.parquet(f"{scratch}/batch=1/v=0/alerts")  # left by a run that was stopped
    deadlines.apply_batch(rest, 1, scratch)
    assert _alerts(spark, scratch) == _expected(records)


def test_without_files_there_is_no_alert(spark, scratch):
    assert _alerts(spark, scratch) == []
    deadlines.apply_batch(spark.createDataFrame([], FILES_SCHEMA), 0, scratch)
    assert _alerts(spark, scratch) == []
