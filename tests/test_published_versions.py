"""Lasting versions of published exports, and what is computed from them. All
exports are made up for the test."""

from __future__ import annotations

import csv
import glob
import random
from datetime import datetime, time, timedelta
from statistics import median

import pytest
from pyspark.sql import functions as F

from taskpulse.operators import as_of, history, normalize
from taskpulse.schema import EXPORT_COLUMNS
from taskpulse.sources import published
from taskpulse.sources.versions import committed_versions
from taskpulse.streaming.refresh import FILES_SCHEMA

DAY = datetime(2026, 5, 1)


def landed(spark, rows):
    """Records of (id, environment, day of landing, name, whether a column lacks)."""
    return spark.createDataFrame([(i, env, name, 9, DAY, DAY + timedelta(day), list(EXPORT_COLUMNS[int(bad):]))
                                  for i, env, day, name, bad in rows], FILES_SCHEMA)


def exported(spark, rows):
    """Lines of (file, DAG, task, state, run, duration in days, rows, owner)."""
    cells = [(f, n, dag, task, "", "", "0 0 * * *", state, run, duration, count, owner)
             for n, (f, dag, task, state, run, duration, count, owner) in enumerate(rows)]
    return spark.createDataFrame(cells, "file_id long, line_no long, " + ", ".join(f"{c} string" for c in EXPORT_COLUMNS))


@pytest.fixture(scope="module")
def lines(spark):
    return exported(spark, [(f, dag, "t", state, f"2026-04-{10 + f} 00:00", "0.5", str(f), "o") for f, dag, state in [
        (1, "a", "success"), (1, "b", "failed"), (2, "b", "upstream_failed"), (3, "a", "success"), (4, "c", "success"), (5, "d", "success")]])


def test_each_published_export_is_stored_once(spark, lines, scratch):
    first = [(1, "x", 0, "f1", False), (2, "y", 1, "f2", False), (3, "x", 2, "f3", True), (5, "y", 3, "f2", False)]
    files = landed(spark, first)
    for _ in range(2):  # the second run finds nothing new
        published.store_versions(files, lines, scratch)
        assert len(committed_versions(spark, scratch)) == 1
    records, rows = published.stored_versions(files, scratch)
    assert {r["file_id"] for r in records.collect()} == {1, 2} and rows.count() == 3  # one rejected, one a repeat
    more = landed(spark, [*first, (4, "x", 4, "f4", False)])
    published.store_versions(more, lines.where("file_id = 4"), scratch)
    records, rows = published.stored_versions(more, scratch)
    assert len(committed_versions(spark, scratch)) == 2 and {r["file_id"] for r in rows.collect()} == {1, 2, 4}


def test_figures_are_those_of_the_exports_live_at_a_time(spark, lines):
    files = landed(spark, [(1, "x", 0, "f1", False), (2, "y", 1, "f2", False), (4, "x", 4, "f4", False)])
    times = [DAY - timedelta(microseconds=1), DAY, DAY + timedelta(1), DAY + timedelta(4, microseconds=-1), DAY + timedelta(4), DAY + timedelta(400)]
    asked = spark.createDataFrame([*((i, "overview", t) for i, t in enumerate(times)), (9, "volume", DAY)], "request_id long, page string, requested_at timestamp_ntz")
    found = sorted(map(tuple, as_of.overview_as_of(asked, files, normalize.normalize_tasks(lines.where("file_id != 3"))).collect()))
    run = lambda f: datetime(2026, 4, 10 + f)
    none, one, two = (0, 0, 0, 0, 0, None, 0, None), (1, 2, 2, 1, 0, 50.0, 2, run(1)), (2, 2, 3, 1, 1, 33.3, 4, run(2))
    last = (2, 2, 2, 0, 1, 50.0, 6, run(4))
    assert found == [(i, *r) for i, r in enumerate([none, one, two, two, last, last])]


def test_blocks_make_up_a_span(spark):
    spans = [(0, 1), (3, 17), (5, 6), (2**59 - 5, 2**59), (0, 2**59), (6, 6)]
    rows = spark.createDataFrame(spans, "a long, b long").select("a", "b", as_of.blocks_of_span(F.col("a"), F.col("b")).alias("found")).collect()
    for low, high, found in rows:
        pieces = sorted((b["block"] << b["level"], (b["block"] + 1) << b["level"]) for b in found)
        assert all(x[1] == y[0] for x, y in zip(pieces, pieces[1:])) and (not pieces or (pieces[0][0], pieces[-1][1]) == (low, high))
        assert bool(pieces) == (low < high)


def test_episodes_follow_the_order_of_runs(spark):
    states = ["failed", "skipped", "upstream_failed", "success", "success", "FAILED", "failed", "running", "Success", "failed"]
    rows = [("e", "d", "t", DAY + timedelta(i), s, 1.0, 1) for i, s in enumerate(states)] + [("e", "d", "u", DAY, "success", 1.0, 1)]
    runs = spark.createDataFrame(rows[::-1], "environment string, dag_id string, task_id string, last_run timestamp_ntz, state string, duration_s double, rows_affected long")
    found = [((r[3] - DAY).days, (r[4] - DAY).days, r[5], r[6] and (r[6] - DAY).days) for r in history.failure_episodes(runs).orderBy("started_at").collect()]
    assert found == [(0, 2, 2, 3), (6, 9, 2, None)]
    late = runs.withColumn("state", F.when(F.col("last_run") == DAY + timedelta(8), "success").otherwise(F.col("state")))
    assert history.failure_episodes(late).count() == 3


def test_norms_are_medians_of_earlier_runs(spark):
    seconds, counts = [10.0, 0.0, 30.0, 20.0, 0.0, 40.0], [0, 0, 0, 5, 7, 12]
    rows = [("e", "d", "t", DAY + timedelta(i), "success", s, n) for i, (s, n) in enumerate(zip(seconds, counts))]
    rows.append(("e", "d", "t", DAY + timedelta(hours=1), "failed", 999.0, 999))
    runs = spark.createDataFrame(rows, "environment string, dag_id string, task_id string, last_run timestamp_ntz, state string, duration_s double, rows_affected long")
    found = [tuple(r)[4:] for r in history.run_norms(runs).orderBy("last_run").collect()]
    assert found == [(1, 10.0, 0.0, None, None), (2, 10.0, 3.0, None, None), (3, 20.0, 1.0, None, None), (4, 20.0, 0.0, 5.0, 1.4), (5, 20.0, 2.0, 6.0, 2.0)]


def test_a_long_history_costs_no_more_per_run(spark):
    """Medians over one task's 60,000 runs, against those of the sorted values."""
    n = 60_000
    seconds = [float(i * 7919 % 10_007) for i in range(n)]
    i = F.col("id")
    runs = spark.range(0, n, 1, 1).select(
        F.lit("a").alias("environment"), F.lit("d").alias("dag_id"), F.lit("t").alias("task_id"),
        F.timestamp_add("SECOND", i, F.lit(DAY).cast("timestamp_ntz")).alias("last_run"), F.lit("success").alias("state"),
        (i * 7919 % 10_007).cast("double").alias("duration_s"), (i % 5).alias("rows_affected"))
    found = {r.n_earlier: r for r in history.run_norms(runs).collect()}
    assert sorted(found) == list(range(1, n))
    for k in (2, 3, 10, 999, 31_234, n - 1):
        assert found[k].typical_s == median(s for s in seconds[:k] if s > 0)
        assert found[k].typical_rows == median(r % 5 for r in range(k) if r % 5)


def test_running_peaks_count_like_a_plain_loop(spark):
    rnd = random.Random(8)
    runs = [(rnd.choice("ab"), DAY + timedelta(minutes=30 * rnd.randrange(200)), rnd.choice([0.0, 1800.0, 3600.5, 90000.0, 1e300])) for _ in range(150)]
    timed = [(env, start, seconds) for env, start, seconds in runs if seconds and start.time() != time()]
    best = {}
    for env, now, _ in sorted(timed):
        n = sum(e == env and s <= now and (now - s).total_seconds() < seconds for e, s, seconds in timed)
        if n > best.get((env, now.date()), (0, None))[0]:
            best[env, now.date()] = n, now
    runs = spark.createDataFrame(runs, "environment string, last_run timestamp_ntz, duration_s double")
    found = history.running_peaks(runs)
    assert {(r["environment"], r["day"]): (r["peak"], r["peak_at"]) for r in found.collect()} == best
    assert history.running_peaks(runs.limit(0)).isEmpty()


def test_new_reports_are_shuffled_once(spark, lines):
    files = landed(spark, [(1, "x", 0, "f1", False), (3, "x", 2, "f3", False)])
    told = history.reports_of(published.new_files(files, None), normalize.normalize_tasks(lines))
    merged = history.merge_runs(spark.createDataFrame([], told.schema), told)
    assert {(r.dag_id, r.last_run.day) for r in merged.collect()} == {("a", 11), ("b", 11), ("a", 13)}
    plan = merged._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("max_by(") == 1 and "strategy=broadcast" in plan
