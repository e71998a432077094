"""Cleaning rules on hand-written cells, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from taskpulse.operators import normalize
from taskpulse.schema import EXPORT_COLUMNS


def _lines(spark, column, values):
    rows = [(1, i + 1, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, f"file_id bigint, line_no bigint, {column} string")
    others = [F.lit(None).cast("string").alias(c) for c in EXPORT_COLUMNS if c != column]
    return df.select("file_id", "line_no", column, *others)


def _one(df, col):
    return [r[col] for r in df.orderBy("line_no").collect()]


def test_run_times(spark):
    cells = [
        "46123.5",  # serial with half a day
        " 46123 ",  # padded serial
        "1000",  # not above 1000
        "45",
        "2026-06-28 14:05",
        "2026-06-28T14:05:09.250Z",
        "2026-06-28T14:05:09+02:00",  # offset dropped, wall time kept
        "2026-06-28",
        "03/04/2026",  # month first when valid
        "25/12/2025",  # else day first
        "00/00/0000",
        "2026-13-45 25:00:00",
        "Never Run",
        "N/A",
        "",
        None,
        "yesterday",
        "#VALUE!",
    ]
    got = _one(normalize.clean_run_times(_lines(spark, "Task_Last_Run_Date", cells)), "last_run")
    assert got == [
        dt.datetime(2026, 4, 11, 12, 0),
        dt.datetime(2026, 4, 11, 0, 0),
        None,
        None,
        dt.datetime(2026, 6, 28, 14, 5),
        dt.datetime(2026, 6, 28, 14, 5, 9, 250000),
        dt.datetime(2026, 6, 28, 14, 5, 9),
        dt.datetime(2026, 6, 28),
        dt.datetime(2026, 3, 4),
        dt.datetime(2025, 12, 25),
        None,
        None,
        None,
        None,
        None,
        None,
        None,
        None,
    ]


def test_serials_end_with_the_last_spreadsheet_date(spark):
    cells = ["2958465", "2958465.5", "2958466", "1e300"]
    got = _one(normalize.clean_run_times(_lines(spark, "Task_Last_Run_Date", cells)), "last_run")
    assert got == [dt.datetime(9999, 12, 31), dt.datetime(9999, 12, 31, 12), None, None]


def test_durations(spark):
    cells = ["0.5", "1.2e-05", "-0.1", "0", "0:02:15.5", "-1:30:00", "-0:01:30", "12:30", "1 day, 2:03:04",
             "1:2:3:4", "N/A", "", None, "inf", "nan"]
    got = _one(normalize.clean_durations(_lines(spark, "Task_Duration", cells)), "duration_s")
    want = [43200.0, 1.2e-05 * 24 * 3600, 0.0, 0.0, 135.5, -1800.0, 90.0, 0.0, 0.0, 3723.0, 0.0, 0.0, 0.0, 0.0, 0.0]
    assert got == pytest.approx(want)


def test_row_counts(spark):
    cells = ["12.9", "-5000", "2500000000.0", " 42 ", "1e3", "-12.9", "N/A", "NaN", "inf", "1d", "#REF!", "1,234",
             "", None, "-", "n/a", "9999022497"]
    got = _one(normalize.clean_row_counts(_lines(spark, "Rows_Affected_Total", cells)), "rows_affected")
    assert got == [12, -5000, 2500000000, 42, 1000, -12, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 9999022497]


def test_states(spark):
    rows = [(1, 1, " success ", "x"), (1, 2, "success\t", "x"), (1, 3, "", "Never Run"), (1, 4, "nan", " Never Run "),
            (1, 5, None, "2026-01-01"), (1, 6, "FAILED", "x"), (1, 7, "queued", "Never Run"), (1, 8, "  ", "N/A")]
    df = spark.createDataFrame(rows, "file_id bigint, line_no bigint, Task_State string, Task_Last_Run_Date string")
    got = normalize.label_states(normalize.with_export_columns(df)).orderBy("line_no").collect()
    assert [(r.state, r.state_label) for r in got] == [
        ("success", "Succès"), ("success", "Succès"), ("never_run", "Jamais exécutée"), ("never_run", "Jamais exécutée"),
        ("unknown", "Inconnu"), ("FAILED", "FAILED"), ("queued", "queued"), ("unknown", "Inconnu"),
    ]


def test_schedule_categories(spark):
    cells = ["None", "nan", "", None, "1 day, 0:00:00", "11 days, 0:00:00", "@daily", "0 1 * * * *", "*/5 * * * *",
             "0 * * * *", "0 */2 * * *", "0 1,13 * * *", "0 4 1 1 *", "0 4 15 * *", "0 4 * * 1", "0 2 * 6 *",
             "  0  2 * * *  ", "0 7-19 * * *"]
    got = _one(normalize.classify_schedules(_lines(spark, "Schedule_Cron", cells)), "schedule_category")
    assert got == ["Manuel", "Manuel", "Manuel", "Manuel", "Journalier", "Journalier", "Personnalisé", "Personnalisé",
                   "Intra-journalier", "Journalier", "Intra-journalier", "Intra-journalier", "Annuel / Ponctuel",
                   "Mensuel", "Hebdomadaire", "Journalier", "Journalier", "Journalier"]


def test_display_columns(spark):
    rows = [(1, 1, 0.0, 0), (1, 2, 5.9, 999), (1, 3, 125.0, 1250), (1, 4, 3723.0, 999999), (1, 5, 360000.0, 2500000000),
            (1, 6, -3.0, -5000), (1, 7, 60.0, 1000000)]
    df = spark.createDataFrame(rows, "file_id bigint, line_no bigint, duration_s double, rows_affected bigint")
    got = normalize.add_display_columns(df).orderBy("line_no").collect()
    assert [(r.duration_display, r.rows_display) for r in got] == [
        ("—", "0"), ("05s", "999"), ("02m 05s", "1.2K"), ("01h 02m 03s", "1000.0K"), ("100h 00m 00s", "2.5B"),
        ("—", "-5000"), ("01m 00s", "1.0M"),
    ]


def test_normalize_keeps_every_line(spark, tiny, odd):
    from taskpulse.plans import jobs

    for root in (tiny, odd):
        raw = jobs.lines(spark, root)
        assert jobs.tasks(spark, root).count() == raw.count()


def test_huge_durations_are_no_durations(spark):
    cells = [("9999999999999999:00:00", 9999999999999999 * 3600.0), ("1e999", 0.0), ("0:00:1e999", 0.0), ("0.5", 43200.0)]
    lines = spark.createDataFrame([(1, i, c) for i, (c, _) in enumerate(cells)], "file_id bigint, line_no bigint, Task_Duration string")
    got = normalize.normalize_tasks(lines).orderBy("line_no").select("duration_s").collect()
    assert [r[0] for r in got] == [v for _, v in cells]


def test_unreadable_cells_are_listed_as_stored(spark):
    """Invented cells: the first line reads well, the others don't."""
    lines = spark.createDataFrame(
        [(1, 1, "Never Run", "0:00:00", " -3 "), (1, 2, "2026-02-30", " 12:30", "1,234"),
         (1, 3, "2026-02-03T04:05+0200", "1e999", "1e999"), (1, 4, None, "N/A", "99999999999999999999"),
         (1, 5, "12", "9999999999999999:00:00", "inf")],
        "file_id bigint, line_no bigint, Task_Last_Run_Date string, Task_Duration string, Rows_Affected_Total string")
    got = {(r.line_no, r.column_name, r.raw_value) for r in normalize.unreadable_cells(lines).collect()}
    assert got == {
        (2, "Task_Last_Run_Date", "2026-02-30"), (2, "Task_Duration", " 12:30"), (2, "Rows_Affected_Total", "1,234"),
        (3, "Task_Last_Run_Date", "2026-02-03T04:05+0200"), (3, "Task_Duration", "1e999"), (3, "Rows_Affected_Total", "1e999"),
        (5, "Task_Last_Run_Date", "12"), (5, "Rows_Affected_Total", "inf"),
    }


def test_generated_methods_stay_small_enough_to_be_compiled(spark):
    key, session = "spark.sql.codegen.hugeMethodLimit", spark.newSession()
    normalize.normalize_tasks(_lines(session, "Owner", ["x"]))
    assert session.conf.get(key) == "8000"
    session.conf.set(key, "9000")
    normalize.normalize_tasks(_lines(session, "Owner", ["x"]))
    assert session.conf.get(key) == "9000"
