"""Invariants between reports, and reports without a fixed statement."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from taskpulse.operators import  summary
from taskpulse.plans import jobs


def test_summary_covers_every_line(spark, odd):
    t = jobs.tasks(spark, odd)
    d = summary.dag_summary(t)
    assert d.agg(F.sum("total_tasks")).first()[0] == t.count()
    assert d.count() == t.select("dag_id").distinct().count()


def test_reports_do_not_depend_on_input_partitioning(spark, tiny):
    t = jobs.tasks(spark, tiny)
    rounded = F.round("avg_duration_min", 9).alias("avg_duration_min")

    def rows(df):
        return sorted(summary.dag_summary(df).withColumn("avg_duration_min", rounded).collect())

    assert rows(t) == rows(t.repartition(7, "task_id"))


def test_freshness_day_boundaries(spark):
    rows = [(1, 1, dt.datetime(2026, 7, 2, 1, 0))]
    t = spark.createDataFrame(rows, "file_id bigint, line_no bigint, last_run timestamp_ntz")
    at = summary.data_freshness(t, dt.datetime(2026, 7, 4, 0, 0)).first()
    assert (at.age_days, at.level, at.label) == (1, "green", "il y a 1 j")
    at = summary.data_freshness(t, dt.datetime(2026, 7, 4, 1, 0)).first()
    assert (at.age_days, at.level, at.label) == (2, "amber", "il y a 2 j")
    none = summary.data_freshness(t.where(F.lit(False)), dt.datetime(2026, 7, 4)).first()
    assert (none.age_days, none.level, none.label) == (None, None, "date inconnue")


def test_pages_hold_their_sections_and_agree_with_the_reports(spark, tiny):
    from taskpulse.operators import pages

    t = jobs.tasks(spark, tiny)
    overview = pages.overview_page(t, summary.dag_summary(t), dt.datetime(2026, 7, 4))
    sections = {r.section for r in overview.select("section").distinct().collect()}
    assert sections == {"kpis", "health", "freshness", "state_donut", "top_failing_dags", "failed_dag_alerts",
                        "blocked_dag_alerts"}
    tiles = {r.item: r.value for r in overview.where("section = 'kpis'").collect()}
    assert tiles["total_tasks"] == t.count()
    volume_tiles = {r.item: r.value for r in pages.volume_page(t).where("section = 'kpis'").collect()}
    assert volume_tiles["tasks_with_rows"] == t.where("rows_affected > 0").count()
    schedule = pages.schedule_page(t, summary.dag_summary(t))
    assert schedule.where("section = 'table'").count() == t.select("dag_id").distinct().count()
    explorer = pages.dag_explorer_page(jobs.requests(spark, tiny), t, summary.dag_summary(t))
    listed = explorer.where("section = 'dags'").groupBy("request_id").count().collect()
    assert all(r["count"] > 0 for r in listed)
