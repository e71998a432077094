"""The cleaning job: raw export lines to the typed task table.

Three chained projections over the lines, with no shuffle: the raw cells
are stripped once, then cut into the pieces the parsers need (one pattern
check and one split per cell), then combined into typed values. Every
parser is total (see ``taskpulse.functions.parse``), so no line is ever
dropped, merged or deduplicated. The per-column cleaners select from the
same job; column pruning keeps only what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taskpulse.functions import formats as fmt
from taskpulse.functions import parse
from taskpulse.functions.schedule import category_of
from taskpulse.functions.text import finite, split_ws, strip, to_number
from taskpulse.schema import EXPORT_COLUMNS, TASK_COLUMNS
from taskpulse.session import avoid_huge_methods

KEY = ("file_id", "line_no")

# Cells passed through as stored (null as ''), with their task-table names.
PASSED_THROUGH = (
    ("DAG_ID", "dag_id"),
    ("Task_ID", "task_id"),
    ("Operator_Type", "operator_type"),
    ("Bash_Script_Name", "script_name"),
    ("Schedule_Cron", "schedule"),
    ("Owner", "owner"),
)


def with_export_columns(raw: DataFrame) -> DataFrame:
    """Make sure all ten export columns exist (absent ones as null text)."""
    missing = [c for c in EXPORT_COLUMNS if c not in raw.columns]
    return raw.select("*", *[F.lit(None).cast("string").alias(c) for c in missing]) if missing else raw


def normalize_tasks(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Clean whole export lines into the task table (``TASK_COLUMNS``).

    ``raw`` carries ``file_id``, ``line_no`` and the ten export columns as
    text (missing ones are treated as empty). File order, which later
    reports use for "first" and for ties, is ``(file_id, line_no)``.
    Columns named in ``extra`` are carried through unchanged, first.
    """
    avoid_huge_methods(raw.sparkSession)
    raw = with_export_columns(raw)
    passed = [F.coalesce(F.col(src), F.lit("")).alias(dst) for src, dst in PASSED_THROUGH]
    keep = [*extra, *KEY]
    stripped = raw.select(
        *keep,
        *passed,
        strip(F.col("Task_State")).alias("_st"),
        strip(F.col("Task_Last_Run_Date")).alias("_rd"),
        strip(F.col("Task_Duration")).alias("_du"),
        strip(F.col("Rows_Affected_Total")).alias("_rc"),
        strip(F.col("Schedule_Cron")).alias("_sc"),
    )
    names = [dst for _, dst in PASSED_THROUGH]
    rd = parse.run_time_parts(F.col("_rd"))
    du = parse.duration_parts(F.col("_du"))
    pieces = stripped.select(
        *keep,
        *names,
        parse.task_state(F.col("_st"), F.col("_rd")).alias("state"),
        *[c.alias(f"_rd_{k}") for k, c in rd.items()],
        *[c.alias(f"_du_{k}") for k, c in du.items()],
        parse.row_count(F.col("_rc")).alias("rows_affected"),
        "_sc",
        split_ws(F.col("_sc")).alias("_sf"),
    )
    typed = pieces.select(
        *keep,
        *names,
        "state",
        fmt.state_label(F.col("state")).alias("state_label"),
        parse.run_time_value(*[F.col(f"_rd_{k}") for k in rd]).alias("last_run"),
        parse.duration_value(*[F.col(f"_du_{k}") for k in du]).alias("duration_s"),
        "rows_affected",
        category_of(F.col("_sc"), F.col("_sf")).alias("schedule_category"),
    )
    out = typed.withColumn("duration_min", F.col("duration_s") / 60)
    return add_display_columns(out).select(*extra, *TASK_COLUMNS)


def task_schema(spark: SparkSession, extra: str = "") -> StructType:
    """Schema of the task table, after the columns that ``extra`` declares."""
    names = tuple(c.split()[0] for c in extra.split(",") if c)
    raw = spark.createDataFrame([], ", ".join(filter(None, [extra, "file_id bigint, line_no bigint"])))
    return normalize_tasks(raw, extra=names).schema


def clean_run_times(raw: DataFrame) -> DataFrame:
    """Last-run cell as ``last_run`` (timestamp_ntz or null)."""
    return normalize_tasks(raw).select(*KEY, "last_run")


def clean_durations(raw: DataFrame) -> DataFrame:
    """Duration cell as ``duration_s`` and ``duration_min``."""
    return normalize_tasks(raw).select(*KEY, "duration_s", "duration_min")


def clean_row_counts(raw: DataFrame) -> DataFrame:
    """Row-count cell as ``rows_affected`` (bigint, 0 when unreadable)."""
    return normalize_tasks(raw).select(*KEY, "rows_affected")


def clean_states(raw: DataFrame) -> DataFrame:
    """Normalised ``state``."""
    return normalize_tasks(raw).select(*KEY, "state")


def label_states(raw: DataFrame) -> DataFrame:
    """``state`` with its French ``state_label``."""
    return normalize_tasks(raw).select(*KEY, "state", "state_label")


def classify_schedules(raw: DataFrame) -> DataFrame:
    """Frequency category of each line's schedule."""
    return normalize_tasks(raw).select(*KEY, "schedule_category")


def add_display_columns(tasks: DataFrame) -> DataFrame:
    """Display text of the duration and row count of cleaned tasks."""
    return tasks.withColumn("duration_display", fmt.duration_text(F.col("duration_s"))).withColumn(
        "rows_display", fmt.compact_count(F.col("rows_affected"))
    )


def unreadable_cells(raw: DataFrame) -> DataFrame:
    """Run-time, duration and row-count cells that hold something which
    cleaning can't read and turns into null or zero, as stored."""
    date, duration, count = (strip(F.col(c)) for c in ("Task_Last_Run_Date", "Task_Duration", "Rows_Affected_Total"))
    read = {
        "Task_Last_Run_Date": (date, parse.run_time_value(**parse.run_time_parts(date))),
        "Task_Duration": (duration, parse.duration_reading(**parse.duration_parts(duration))),
        "Rows_Affected_Total": (count, finite(to_number(count))),
    }
    absent = {"Task_Last_Run_Date": ("", "N/A", "Never Run")}
    cells = F.array(*[
        F.when(value.isNull() & ~cell.isin(*absent.get(name, ("", "N/A"))),
               F.struct(F.lit(name).alias("column_name"), F.col(name).alias("raw_value")))
        for name, (cell, value) in read.items()
    ])
    return with_export_columns(raw).select(*KEY, F.inline(F.filter(cells, lambda c: c.isNotNull())))
