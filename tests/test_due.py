"""Due times of schedules against a search minute by minute."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from taskpulse.functions.cron import due_times, last_due, starts_by_hour
from taskpulse.plans import jobs
from taskpulse.sources.snapshots import file_outcomes

NAMES = {n: i for i, n in enumerate("sun mon tue wed thu fri sat".split())} | {
    n: i + 1 for i, n in enumerate("jan feb mar apr may jun jul aug sep oct nov dec".split())}
LIMITS = ((0, 59), (0, 23), (1, 31), (1, 12), (0, 7))
# Made up for the tests, valid and not.
SCHEDULES = [
    "0 2 * * *", "*/15 * * * *", "7/20 3-5 * * *", "30 4 1,15 * 5", "0 0 29 2 *", "0 0 29 FEB *", "5 5 31 * *", "0 12 * * 7", "0 12 * * 5-7",
    "0 6 * jan-Mar MON,wed", "0 0 */10 * */3", "59 23 31 12 *", "0 9-17/4 * * 1-5", " 10  1 * *  * ", "0 0 30 2 1", "0 0 * * 2/2", "1,1,2 0,0 * * *",
    "@hourly", "@daily", "@weekly", "@monthly", "@yearly", "1 day, 3:05:00", "1 day, 23:59:59",
    "0 0 30 2 *", "0 2 1 13 *", "60 * * * *", "5-1 * * * *", "*/0 * * * *", "* * * *", "* * * * * *", "None", "", None, "@once", "1 day, 24:00:00", "a b c d e",
    "0 0 31 4,6 *", "1,, * * * *", "0 0 * * fri-sun", "-5 * * * *", "2 days, 1:00:00", "0 0 0 * *", "*/5/5 * * * *", "99999999999 * * * *",
]
TIMES = [datetime(2026, 3, 1, 0, 0), datetime(2026, 4, 12, 6, 31, 20), datetime(2028, 2, 29, 0, 0, 1), datetime(2026, 12, 31, 23, 59, 59), datetime(2027, 1, 1, 2, 0)]


def allowed(text: str | None) -> tuple | None:
    """The five sets of a schedule by the plainest reading, and its day fields."""
    text = (text or "").strip()
    text = {"@hourly": "0 * * * *", "@daily": "0 0 * * *", "@weekly": "0 0 * * 0", "@monthly": "0 0 1 * *", "@yearly": "0 0 1 1 *"}.get(text, text)
    if text.startswith("1 day, "):
        hour, minute, _ = text[7:].split(":")
        text = f"{minute} {hour} * * *"
    fields, sets = text.split(), []
    if len(fields) != 5:
        return None
    number = lambda v: NAMES[v.lower()] if v.isalpha() else int(v) if v.isdecimal() else -1
    try:
        for field, (low, high) in zip(fields, LIMITS):
            found = set()
            for item in field.split(","):
                span, *step = item.split("/")
                top = min(high, 6) if high == 7 else high
                a, b = (low, top) if span == "*" else (number(span), top if step else number(span)) if "-" not in span else map(number, span.split("-"))
                if not low <= a <= b <= high or len(step) > 1 or step and int(step[0]) == 0:
                    return None
                found |= set(range(a, b + 1, int(step[0]) if step else 1))
            sets.append({v % 7 for v in found} if high == 7 else found)
    except (KeyError, ValueError):
        return None
    return *sets, "*" in (fields[2], fields[4])


def on_day(rule: tuple, day: date) -> bool:
    _, _, days, months, weekdays, both = rule
    hits = day.day in days, day.isoweekday() % 7 in weekdays
    return day.month in months and (all(hits) if both else any(hits))


def last_by_hand(text: str | None, at: datetime) -> datetime | None:
    rule = allowed(text)
    for back in range(3000 if rule else 0):
        day = at.date() - timedelta(back)
        if on_day(rule, day):
            minute = datetime.combine(day, datetime.max.time()).replace(second=0, microsecond=0)
            for k in range(1440):
                t = minute - timedelta(minutes=k)
                if t <= at and t.hour in rule[1] and t.minute in rule[0]:
                    return t
    return None


def starts_by_hand(text: str | None, after: datetime) -> dict[datetime, int]:
    rule, found = allowed(text), defaultdict(int)
    first = after.replace(second=0, microsecond=0)
    for k in range(7 * 1440 + 2 if rule else 0):
        t = first + timedelta(minutes=k)
        if after < t <= after + timedelta(7) and t.minute in rule[0] and t.hour in rule[1] and on_day(rule, t.date()):
            found[t.replace(minute=0)] += 1
    return dict(found)


def test_due_times_match_every_minute(spark):
    rows = [(s, t) for s in SCHEDULES for t in TIMES]
    df = spark.createDataFrame(rows, "schedule string, at timestamp_ntz").withColumn("due", due_times(F.col("schedule")))
    found = df.select("schedule", "at", last_due(F.col("due"), F.col("at")).alias("last"), starts_by_hour(F.col("due"), F.col("at"), 7).alias("hours")).collect()
    for row in found:
        assert row["last"] == last_by_hand(row["schedule"], row["at"]), row["schedule"]
        assert {h["hour"]: h["starts"] for h in row["hours"] or ()} == starts_by_hand(row["schedule"], row["at"]), row["schedule"]
    assert sum(r["last"] is not None for r in found) == 24 * len(TIMES)


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_missed_runs_and_load_of_active_exports(spark, request, folder):
    root = request.getfixturevalue(folder)
    outcomes = jobs.files(spark, root).join(file_outcomes(jobs.files(spark, root)).where("is_active").select("file_id"), "file_id")
    made = {r["environment"]: (r["file_id"], r["modified_at"]) for r in outcomes.collect()}
    dags, starts, missed = {}, defaultdict(lambda: [0, 0, 0]), {}
    for env, (file_id, at) in made.items():
        for dag in jobs.summary.dag_summary(jobs.tasks(spark, root).where(F.col("file_id") == file_id)).collect():
            due = last_by_hand(dag["schedule"], at)
            missed[env, dag["dag_id"]] = (dag["schedule"], dag["last_run"], due, None if due is None else dag["last_run"] is None or dag["last_run"] < due)
            for hour, n in starts_by_hand(dag["schedule"], at).items():
                starts[env, hour] = [a + b for a, b in zip(starts[env, hour], (n, 1, n * dag["total_tasks"]))]
    assert {(r[0], r[1]): tuple(r)[2:] for r in jobs.missed_runs(spark, root).collect()} == missed
    assert {(r[0], r[1]): list(r)[2:] for r in jobs.planned_load(spark, root).collect()} == dict(starts)
