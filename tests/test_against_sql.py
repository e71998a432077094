"""Every report with a DuckDB statement returns the same rows as the
statement, over the small tables and over the copy with odd rows."""

from __future__ import annotations

import pytest

from taskpulse.operators import duckdb_sql
from taskpulse.plans import jobs, pipeline

from helpers import assert_same_rows, duck

# Columns that no statement fixes: the free-text schedule description.
FREE_TEXT = {"failure_tasks": ["schedule_description"], "dag_detail": ["schedule_description"],
             "schedule_table": ["schedule_description"], "duration_kpis_approx": ["median_min", "p95_min"]}


def _job(name):
    return getattr(jobs, name, None) or getattr(pipeline, name)


@pytest.mark.parametrize("name", duckdb_sql.available())
@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_report_matches_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    df = _job(name)(spark, root)
    if name in FREE_TEXT:
        df = df.drop(*FREE_TEXT[name])
    assert_same_rows(df, duck(root), duckdb_sql.statement(name))
