"""Required columns of a task export and the fixed vocabularies of the reports."""

from __future__ import annotations

# The ten columns every export must carry, in the order used when listing
# missing ones.
EXPORT_COLUMNS = (
    "DAG_ID",
    "Task_ID",
    "Operator_Type",
    "Bash_Script_Name",
    "Schedule_Cron",
    "Task_State",
    "Task_Last_Run_Date",
    "Task_Duration",
    "Rows_Affected_Total",
    "Owner",
)

# The seven known task states, in report order, with their French labels.
STATE_LABELS = (
    ("success", "Succès"),
    ("failed", "Échec"),
    ("skipped", "Ignorée"),
    ("upstream_failed", "Échec amont"),
    ("running", "En cours"),
    ("never_run", "Jamais exécutée"),
    ("unknown", "Inconnu"),
)
KNOWN_STATES = tuple(s for s, _ in STATE_LABELS)

# States that make a task a problem task.
PROBLEM_STATES = ("failed", "upstream_failed")

# Schedule frequency categories.
CAT_MANUAL = "Manuel"
CAT_DAILY = "Journalier"
CAT_INTRADAY = "Intra-journalier"
CAT_WEEKLY = "Hebdomadaire"
CAT_MONTHLY = "Mensuel"
CAT_YEARLY = "Annuel / Ponctuel"
CAT_CUSTOM = "Personnalisé"

# Duration classes: lower edge in minutes (left-closed) and label.
DURATION_CLASSES = (
    (0.0, "< 1 min"),
    (1.0, "1 – 5 min"),
    (5.0, "5 – 15 min"),
    (15.0, "15 – 30 min"),
    (30.0, "30 – 60 min"),
    (60.0, "1 – 4 h"),
    (240.0, "4 – 24 h"),
    (1440.0, "> 24 h"),
)

# Columns of the cleaned task table, in output order.
TASK_COLUMNS = (
    "file_id",
    "line_no",
    "dag_id",
    "task_id",
    "operator_type",
    "script_name",
    "schedule",
    "state",
    "state_label",
    "last_run",
    "duration_s",
    "duration_min",
    "rows_affected",
    "owner",
    "schedule_category",
    "duration_display",
    "rows_display",
)

# Columns of the per-DAG summary, in output order.
DAG_COLUMNS = (
    "dag_id",
    "total_tasks",
    "total_rows",
    "last_run",
    "avg_duration_min",
    "schedule",
    "schedule_category",
    "owner",
    *KNOWN_STATES,
    "success_rate",
    "has_failure",
)

# File order of export lines: ties and "first row" follow it.
FILE_ORDER = ("file_id", "line_no")
