"""Per-DAG summary and snapshot-level indicators.

All aggregations here are partial-then-final (map-side combine), so a DAG
holding a large share of the lines costs one pre-aggregated row per task
before the shuffle. Snapshot scalars (the reference date) are scalar
subqueries, evaluated once and inlined as literals: no join is needed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskpulse.functions import formats as fmt
from taskpulse.schema import DAG_COLUMNS, KNOWN_STATES, PROBLEM_STATES, STATE_LABELS


def _count_state(s: str) -> Column:
    return F.count_if(F.col("state") == s).cast("bigint").alias(s)


def success_rate(success: Column, total: Column) -> Column:
    """``success / total * 100`` rounded to one decimal (ties to even on
    the tenths); null when ``total`` is 0."""
    return fmt.round1(F.try_divide(success.cast("double"), total) * 100)


def dag_state_counts(tasks: DataFrame) -> DataFrame:
    """Per DAG, rows in each of the seven known states (zero-filled)."""
    return tasks.groupBy("dag_id").agg(*[_count_state(s) for s in KNOWN_STATES])


def dag_summary(tasks: DataFrame) -> DataFrame:
    """One row per DAG: task count, total rows, last run, mean duration,
    schedule / category / owner of its first row in file order, state
    counts, success rate and failure flag. One shuffle on ``dag_id``."""
    first = F.min_by(
        F.struct("schedule", "schedule_category", "owner"), F.struct("file_id", "line_no")
    )
    agg = tasks.groupBy("dag_id").agg(
        F.count(F.lit(1)).alias("total_tasks"),
        F.try_sum("rows_affected").alias("total_rows"),
        F.max("last_run").alias("last_run"),
        F.avg("duration_min").alias("avg_duration_min"),
        first.alias("_first"),
        *[_count_state(s) for s in KNOWN_STATES],
    )
    return agg.select(
        "dag_id",
        "total_tasks",
        "total_rows",
        "last_run",
        "avg_duration_min",
        F.col("_first.schedule").alias("schedule"),
        F.col("_first.schedule_category").alias("schedule_category"),
        F.col("_first.owner").alias("owner"),
        *KNOWN_STATES,
        success_rate(F.col("success"), F.col("total_tasks")).alias("success_rate"),
        ((F.col("failed") + F.col("upstream_failed")) > 0).alias("has_failure"),
    ).select(*DAG_COLUMNS)


def reference_value(tasks: DataFrame) -> Column:
    """The snapshot's data time (latest ``last_run``) as a scalar subquery."""
    return tasks.select(F.max("last_run")).scalar()


def reference_date(tasks: DataFrame) -> DataFrame:
    """One row: the latest run time over all tasks, with its display text."""
    return tasks.agg(F.max("last_run").alias("reference_date")).select(
        "reference_date", fmt.full_date_text(F.col("reference_date")).alias("reference_text")
    )


def data_freshness(tasks: DataFrame, now: datetime | None = None) -> DataFrame:
    """How old the snapshot is at ``now`` (default: the current local
    time): whole days, a colour level and a French label."""
    now_col = (F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz") if now is not None
               else F.localtimestamp())
    ref = F.col("reference_date")
    age = F.when(ref.isNotNull(), F.greatest(F.lit(0), F.timestamp_diff("DAY", ref, now_col))).cast("bigint")
    level = F.when(age.isNull(), F.lit(None)).when(age <= 1, F.lit("green")).when(age <= 3, F.lit("amber")).otherwise(
        F.lit("red")
    )
    label = (
        F.when(age.isNull(), F.lit("date inconnue"))
        .when(age == 0, F.lit("aujourd'hui"))
        .otherwise(F.concat(F.lit("il y a "), age.cast("string"), F.lit(" j")))
    )
    return tasks.agg(F.max("last_run").alias("reference_date")).select(
        "reference_date", age.alias("age_days"), level.cast("string").alias("level"), label.alias("label")
    )


def platform_health(tasks: DataFrame, critical: int = 10) -> DataFrame:
    """DAGs with and without failures, problem task count and the health
    label (``Sain`` / ``Dégradé`` / ``Critique`` from ``critical`` problems)."""
    per_dag = tasks.groupBy("dag_id").agg(F.count_if(F.col("state").isin(*PROBLEM_STATES)).alias("p"))
    out = per_dag.agg(
        F.count_if(F.col("p") == 0).cast("bigint").alias("n_ok"),
        F.count_if(F.col("p") > 0).cast("bigint").alias("n_ko"),
        F.coalesce(F.sum("p"), F.lit(0)).cast("bigint").alias("problems"),
    )
    label = (
        F.when(F.col("problems") == 0, F.lit("Sain"))
        .when(F.col("problems") >= critical, F.lit("Critique"))
        .otherwise(F.lit("Dégradé"))
    )
    return out.withColumn("label", label)


def overview_kpis(tasks: DataFrame) -> DataFrame:
    """Headline figures of the overview."""
    out = tasks.agg(
        F.count_distinct("dag_id").alias("total_dags"),
        F.count(F.lit(1)).alias("total_tasks"),
        *[_count_state(s) for s in ("success", "failed", "upstream_failed", "skipped", "running")],
        F.coalesce(F.try_sum("rows_affected"), F.lit(0)).cast("bigint").alias("total_rows"),
    )
    return out.select(
        "total_dags",
        "total_tasks",
        "success",
        "failed",
        "upstream_failed",
        "skipped",
        "running",
        success_rate(F.col("success"), F.col("total_tasks")).alias("success_rate"),
        "total_rows",
        fmt.compact_count(F.col("total_rows"), (1, 1, 0)).alias("total_rows_text"),
    )


def state_distribution(tasks: DataFrame) -> DataFrame:
    """Seven rows in report order: count, label and whole-number share of
    each known state (other states are left out of the shares)."""
    counts = tasks.agg(*[_count_state(s) for s in KNOWN_STATES])
    total = sum((F.col(s) for s in KNOWN_STATES), F.lit(0))
    denom = F.when(total == 0, F.lit(1)).otherwise(total)
    rows = F.array(*[
        F.struct(F.lit(i + 1).cast("bigint").alias("position"), F.lit(s).alias("state"), F.lit(label).alias("label"),
                 F.col(s).alias("n"))
        for i, (s, label) in enumerate(STATE_LABELS)
    ])
    out = counts.select(F.inline(rows), denom.alias("_d"))
    return out.select(
        "position", "state", "label", "n", F.rint(F.col("n") / F.col("_d") * 100).cast("bigint").alias("percent")
    )
