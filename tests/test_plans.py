"""Physical plans: no Python in the cleaning job, no shuffle in it, and one
shuffle for the per-DAG summary."""

from __future__ import annotations

from taskpulse.operators import normalize, summary
from taskpulse.plans import jobs
from taskpulse.session import output_dir
from taskpulse.sources.tables import TASK_EXPORT, read_table
from taskpulse.sources.versions import latest_version


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_is_one_stage_without_python(spark, tiny):
    plan = _plan(normalize.normalize_tasks(read_table(spark, tiny, TASK_EXPORT)))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_summary_shuffles_once(spark, tiny):
    plan = _plan(summary.dag_summary(normalize.normalize_tasks(read_table(spark, tiny, TASK_EXPORT))))
    assert plan.count("Exchange hashpartitioning") == 1


def test_scan_prunes_columns(spark, tiny):
    plan = _plan(normalize.normalize_tasks(read_table(spark, tiny, TASK_EXPORT)).select("dag_id", "rows_affected"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "Task_Duration" not in scan and "Bash_Script_Name" not in scan


def test_failures_page_cleans_only_the_cells_it_shows(spark, tiny):
    jobs.failures_page(spark, tiny)
    stored = spark.read.parquet(latest_version(spark, f"{output_dir(spark, tiny)}/page_tasks")).columns
    assert "duration_display" in stored and not {"rows_affected", "rows_display", "schedule_category"} & set(stored)
