"""A hand-made 12-line export (invented workflows, not real data) and the
report values worked out by hand from the rules."""

from __future__ import annotations

import datetime as dt

import pytest
from taskpulse.operators import  normalize, summary
from taskpulse.schema import EXPORT_COLUMNS

LINES = [
    ("billing", "extract", "BashOperator", "extract.sh", "0 2 * * *", "success", "46213.5", "0:01:00", "1000", "team_b"),
    ("billing", "load", "BashOperator", "load.sh", "0 2 * * *", "failed", "2026-07-03 12:00:00", "0.5", "500", "team_b"),
    ("billing", "audit", "BashOperator", "audit.sh", "0 2 * * *", "failed", "2026-07-03 11:59:59", "N/A", "-100", "team_b"),
    ("billing", "notify", "EmptyOperator", "N/A", "None", "queued", "N/A", "N/A", "N/A", "team_a"),
    ("catalog", "extract", "BashOperator", "extract.sh", "*/5 7-19 * * *", "success", "2026-07-09 08:00:00", "0:02:00", "1000", "team_a"),
    ("catalog", "load", "BashOperator", "load.sh", "*/5 7-19 * * *", "upstream_failed", "2026-07-09 08:00:00", "N/A", "0", "team_a"),
    ("catalog", "index", "BashOperator", "index.sh", "*/5 7-19 * * *", "upstream_failed", "2026-07-09 08:00:00", "N/A", "0", "team_a"),
    ("archive", "purge", "BashOperator", "purge.sh", "0 1 15 * *", "failed", "2026-07-02 12:00:00", "0:00:30", "0", "team_c"),
    ("reports", "build", "BashOperator", "build.sh", "1 day, 0:00:00", "success", "2026-07-10 00:00:00", "0:03:00", "250", "team_c"),
    ("reports", "send", "BashOperator", "send.sh", "1 day, 0:00:00", "success", "2026-07-10 00:00:00", "0:10:00", "", "team_c"),
    ("reports", "tidy", "BashOperator", "tidy.sh", "1 day, 0:00:00", "", "2026-07-10 00:00:00", "N/A", "", "team_c"),
    ("sandbox", "trial", "BashOperator", "trial.sh", "None", "", "Never Run", "N/A", "N/A", "team_c"),
]


@pytest.fixture(scope="module")
def tasks(spark):
    rows = [(1, i + 1, *line) for i, line in enumerate(LINES)]
    schema = "file_id bigint, line_no bigint, " + ", ".join(f"{c} string" for c in EXPORT_COLUMNS)
    return normalize.normalize_tasks(spark.createDataFrame(rows, schema)).cache()


@pytest.fixture(scope="module")
def dags(tasks):
    return summary.dag_summary(tasks).cache()


def test_dag_summary(dags):
    got = {r.dag_id: r for r in dags.collect()}
    assert set(got) == {"archive", "billing", "catalog", "reports", "sandbox"}
    b = got["billing"]
    assert (b.total_tasks, b.total_rows, b.last_run, b.success, b.failed, b.success_rate, b.has_failure) == (
        4, 1400, dt.datetime(2026, 7, 10, 12), 1, 2, 25.0, True)
    assert b.avg_duration_min == pytest.approx(180.25)
    assert (b.schedule_category, b.owner) == ("Journalier", "team_b")
    c = got["catalog"]
    assert (c.success_rate, c.upstream_failed, c.schedule_category, c.owner) == (33.3, 2, "Intra-journalier", "team_a")
    r = got["reports"]
    assert (r.success_rate, r.unknown, r.has_failure, r.total_rows) == (66.7, 1, False, 250)
    s = got["sandbox"]
    assert (s.last_run, s.never_run, s.success_rate, s.schedule_category) == (None, 1, 0.0, "Manuel")


def test_overview_figures(tasks):
    assert summary.reference_date(tasks).first().reference_date == dt.datetime(2026, 7, 10, 12)
    h = summary.platform_health(tasks).first()
    assert (h.label, h.n_ok, h.n_ko, h.problems) == ("Dégradé", 2, 3, 5)
    k = summary.overview_kpis(tasks).first()
    assert (k.total_dags, k.total_tasks, k.success, k.failed, k.upstream_failed, k.skipped, k.running,
            k.success_rate, k.total_rows) == (5, 12, 4, 3, 2, 0, 0, 33.3, 2650)
    states = summary.state_distribution(tasks).orderBy("position").collect()
    assert [r.n for r in states] == [4, 3, 0, 2, 0, 1, 1]
    assert [r.percent for r in states] == [36, 27, 0, 18, 0, 9, 9]


SCHEDULES = [
    ("2 days, 0:00:00", "Personnalisé"),
    ("11 days, 0:00:00", "Journalier"),
    ("0 * * * *", "Journalier"),
    ("0 7-19 * * *", "Journalier"),
    ("* * * * *", "Intra-journalier"),
    ("0-30 2 * * *", "Journalier"),
    ("5/10 * * * 1-5", "Intra-journalier"),
    ("0 */6 * * *", "Intra-journalier"),
    ("0 8-12/4 * * *", "Intra-journalier"),
    ("0 12 * * 1,3,7", "Hebdomadaire"),
    ("0 2 1,15 * *", "Mensuel"),
    ("0 2 15 * 1", "Mensuel"),
    ("0 2 */2 * *", "Mensuel"),
    ("0 2 * 6 *", "Journalier"),
    ("0 2 1 1,7 *", "Annuel / Ponctuel"),
    ("0 2 1 13 *", "Annuel / Ponctuel"),
    ("0 2 * * MON", "Hebdomadaire"),
    ("0 */0 * * *", "Intra-journalier"),
    ("@once", "Personnalisé"),
    ("@daily", "Personnalisé"),
]
