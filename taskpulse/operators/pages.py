"""Dashboard pages as one long table each.

A page shows several sections (KPI tiles, charts, tables). Each page
operator returns all of them in one DataFrame with the columns
``request_id`` (set on sections that belong to one saved request), ``section``,
``position`` (order inside the section), ``item`` (what a row is about),
``value`` (its main figure), ``text`` (its display text) and ``file_id`` (set
on tasks listed in file order; ``position`` is then the line). The sections are the report operators themselves, so a page is a union of small
aggregates and bounded top-k lists plus the page's task table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskpulse.operators import durations, explore, failures, schedules, summary, views, volume

# Columns of the task table that the failures page reads.
FAILURE_COLUMNS = ("file_id", "line_no", "dag_id", "task_id", "script_name", "schedule", "state", "state_label", "last_run",
                   "duration_display")


def _text(c: Column) -> Column:
    return c.cast("string")


def tiles(section: str, one_row: DataFrame, columns: list[str]) -> DataFrame:
    """A one-row KPI DataFrame as one row per tile: numeric columns fill
    ``value``, every column fills ``text``."""
    numeric = {f.name for f in one_row.schema.fields if f.dataType.typeName() in ("long", "integer", "double")}
    rows = F.array(*[
        F.struct(
            F.lit(i + 1).cast("bigint").alias("position"),
            F.lit(c).alias("item"),
            (F.col(c).cast("double") if c in numeric else F.lit(None).cast("double")).alias("value"),
            _text(F.col(c)).alias("text"),
        )
        for i, c in enumerate(columns)
    ])
    return one_row.select(F.inline(rows)).select(
        F.lit(None).cast("bigint").alias("request_id"), F.lit(section).alias("section"), "position", "item", "value", "text",
        F.lit(None).cast("bigint").alias("file_id"),
    )


def rows(section: str | Column, df: DataFrame, position: Column, item: Column, value: Column, text: Column,
         request_id: Column | None = None, file_id: Column | None = None) -> DataFrame:
    """A table section: one row per row of ``df``."""
    rid = request_id if request_id is not None else F.lit(None)
    file = file_id if file_id is not None else F.lit(None)
    return df.select(
        rid.cast("bigint").alias("request_id"), F.lit(section).alias("section"), position.cast("bigint").alias("position"),
        _text(item).alias("item"), value.cast("double").alias("value"), _text(text).alias("text"),
        file.cast("bigint").alias("file_id"),
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def overview_page(tasks: DataFrame, dags: DataFrame, now: datetime | None = None) -> DataFrame:
    """KPIs, platform health, freshness, state donut, top failing DAGs and
    the failed and blocked DAG alerts."""
    kpis = summary.overview_kpis(tasks)
    top = failures.top_failing_dags(dags)
    failed = failures.failed_dag_alerts(dags, tasks)
    blocked = failures.blocked_dag_alerts(dags)
    states = summary.state_distribution(tasks)
    return _union([
        tiles("kpis", kpis, [c for c in kpis.columns]),
        tiles("health", summary.platform_health(tasks), ["n_ok", "n_ko", "problems", "label"]),
        tiles("freshness", summary.data_freshness(tasks, now), ["age_days", "level", "label"]),
        rows("state_donut", states, F.col("position"), F.col("label"), F.col("n"),
             F.concat(F.col("percent").cast("string"), F.lit("%"))),
        rows("top_failing_dags", top, F.col("position"), F.col("dag_id"), F.col("failed"), F.col("short_label")),
        rows("failed_dag_alerts", failed, F.col("position"), F.col("dag_id"), F.col("failed"),
             F.concat_ws(" · ", F.col("age_days").cast("string"), F.when(F.col("is_stale"), F.lit("stale")))),
        rows("blocked_dag_alerts", blocked, F.col("position"), F.col("dag_id"), F.col("upstream_failed"),
             F.col("last_run_text")),
    ])


def failures_page(tasks: DataFrame) -> DataFrame:
    """Failure KPIs, the failure timeline and the failed and
    upstream-failed task tables (in file order)."""
    listed = failures.failure_tasks(tasks)
    timeline = failures.failure_timeline(tasks)
    return _union([
        tiles("kpis", failures.failure_kpis(tasks),
              ["failed_tasks", "upstream_failed_tasks", "recent_failures", "impacted_dags", "healthy_dags"]),
        rows("timeline", timeline, F.lit(None), F.concat_ws(" / ", "dag_id", "state_label"), F.col("n"),
             F.col("last_run").cast("string")),
        # Both tables in one pass over the tasks.
        rows(F.concat("state", F.lit("_tasks")), listed, F.col("line_no"), F.concat_ws(" / ", "dag_id", "task_id"), F.lit(None),
             F.concat_ws(" · ", "script_name", "last_run_text", "duration_display", "schedule_description"),
             file_id=F.col("file_id")),
    ])


def dag_explorer_page(requests: DataFrame, tasks: DataFrame, dags: DataFrame, naming: DataFrame | None = None) -> DataFrame:
    """For every saved explorer request: its searched and sorted DAG list
    with status dots, and, for the DAG it names, the detail card,
    reliability, composition and task table. ``naming`` holds the requests whose
    DAGs to show, where they are others than those whose lists to show."""
    naming = requests if naming is None else naming
    status = explore.dag_status(dags)
    listed = views.search_dags(requests, dags.join(status, "dag_id"), ("dag_id", "status", "reliability"))
    chosen = naming.where((F.col("page") == "explorer") & (F.size("dag_ids") >= 1)).select(
        "request_id", F.element_at("dag_ids", 1).alias("dag_id"))
    detail = chosen.join(explore.dag_detail(dags).join(status, "dag_id"), "dag_id")
    composition = chosen.join(explore.dag_composition(tasks), "dag_id")
    about = F.concat_ws(" · ", "operator_type", "state_label", "last_run_text", "duration_display", "rows_text")
    table = views.picked_tasks(naming, tasks).select("request_ids", "file_id", "line_no", "task_id", about.alias("about"))
    table = table.select(F.explode("request_ids").alias("request_id"), "*")
    return _union([
        rows("dags", listed, F.col("position"), F.col("dag_id"), F.lit(None),
             F.concat_ws(" · ", "status", "reliability"), F.col("request_id")),
        rows("detail", detail, F.lit(1), F.col("dag_id"), F.col("success_rate"),
             F.concat_ws(" · ", "owner", "schedule_category", "schedule_description", "total_rows_text", "rate_text",
                         "reliability"), F.col("request_id")),
        rows("composition", composition, F.col("position"), F.col("state_label"), F.col("n"), F.lit(None),
             F.col("request_id")),
        rows("tasks", table, F.col("line_no"), F.col("task_id"), F.lit(None),
             F.col("about"), F.col("request_id"), F.col("file_id")),
    ])


def shared_explorer_page(requests: DataFrame, alike: DataFrame, tasks: DataFrame, dags: DataFrame) -> DataFrame:
    """The explorer page with each DAG list and each named DAG once, under the first
    request that shows it. ``alike`` (``views.alike``) tells which that is."""
    first = [requests.join(alike.select(F.col(c).alias("request_id")), "request_id", "left_semi") for c in ("list_of", "dag_of")]
    return dag_explorer_page(first[0], tasks, dags, first[1])


def explorer_page_of_each(shared: DataFrame, alike: DataFrame) -> DataFrame:
    """The rows of ``dag_explorer_page`` from those of ``shared_explorer_page``."""
    shown = F.when(F.col("section") == "dags", F.col("list_of")).otherwise(F.col("dag_of"))
    parts = alike.select(F.col("request_id").alias("_asked"), F.explode(F.array("list_of", "dag_of")).alias("request_id"), "list_of", "dag_of")
    return shared.join(parts.distinct(), "request_id").where(F.col("request_id") == shown).withColumn(
        "request_id", F.col("_asked")).select(shared.columns)


def volume_page(tasks: DataFrame) -> DataFrame:
    """Volume KPIs, the DAG-to-task volume tree and the tasks with rows."""
    k = volume.volume_kpis(tasks)
    tree = volume.volume_hierarchy(tasks)
    listed = volume.volume_tasks(tasks)
    return _union([
        tiles("kpis", k, k.columns),
        rows("hierarchy", tree, F.lit(None), F.col("id"), F.col("value"), F.col("parent")),
        rows("tasks", listed, F.col("position"), F.concat_ws(" / ", "dag_id", "task_id"), F.col("rows_affected"),
             F.concat_ws(" · ", "rows_text", "state_label", "last_run_text")),
    ])


def performance_page(tasks: DataFrame) -> DataFrame:
    """Duration KPIs, duration classes and log histogram, slowest tasks and
    DAGs, and the measured-task table."""
    k = durations.duration_kpis(tasks)
    return _union([
        tiles("kpis", k, k.columns),
        rows("classes", durations.duration_classes(tasks), F.col("position"), F.col("label"), F.col("n"), F.lit(None)),
        rows("histogram_log", durations.duration_histogram_log(tasks), F.col("bin"),
             F.concat_ws(" – ", F.col("lower").cast("string"), F.col("upper").cast("string")), F.col("n"), F.lit(None)),
        rows("slowest_tasks", durations.slowest_tasks(tasks), F.col("position"), F.col("label"), F.col("duration_min"),
             F.col("duration_display")),
        rows("slowest_dags", durations.slowest_dags(tasks), F.col("position"), F.col("short_label"),
             F.col("total_min"), F.col("total_text")),
        rows("tasks", durations.duration_tasks(tasks), F.col("position"), F.concat_ws(" / ", "dag_id", "task_id"),
             F.col("duration_min"), F.concat_ws(" · ", "state_label", "duration_display", "last_run_text")),
    ])


def schedule_page(tasks: DataFrame, dags: DataFrame) -> DataFrame:
    """Schedule KPIs, category distribution, daily start hours and the
    per-DAG schedule table with descriptions."""
    firsts = schedules.first_row_per_dag(tasks)
    dist = schedules.schedule_distribution(firsts)
    hours = schedules.daily_start_hours(firsts)
    table = schedules.schedule_table(dags)
    return _union([
        tiles("kpis", schedules.schedule_kpis(firsts), ["total_dags", "daily_dags", "intraday_dags"]),
        rows("distribution", dist, F.col("position"), F.col("schedule_category"), F.col("n"),
             F.concat(F.col("percent").cast("string"), F.lit("%"))),
        rows("start_hours", hours, F.col("hour"), F.col("hour"), F.col("n"), F.lit(None)),
        rows("table", table, F.col("position"), F.col("dag_id"), F.col("total_tasks"),
             F.concat_ws(" · ", "schedule_category", "schedule_description", "rate_text", "schedule")),
    ])
