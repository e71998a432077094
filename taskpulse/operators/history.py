"""Reports over successive exports: what each environment shows now, and how
its tasks changed from one published export to the next."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import heappop, heappush, heappushpop

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from taskpulse.schema import PROBLEM_STATES
from taskpulse.sources.snapshots import REJECTED, file_outcomes, landing_order, published_files


def environment_summary(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per environment, its active file with its times and its DAG and task
    counts. An environment without a published file keeps its row."""
    judged = files.join(file_outcomes(files).select("file_id", "is_active"), "file_id")
    record = F.struct("file_id", "file_name", "landed_at", "modified_at")
    now = judged.groupBy("environment").agg(F.max(F.when(F.col("is_active"), record)).alias("f"))
    per_dag = lines.groupBy("file_id", F.coalesce("DAG_ID", F.lit("")).alias("dag_id")).agg(F.count(F.lit(1)).alias("n"))
    counts = per_dag.groupBy(F.col("file_id").alias("active_file_id")).agg(
        F.count(F.lit(1)).alias("n_dags"), F.sum("n").alias("n_tasks"))
    return now.withColumn("active_file_id", F.col("f.file_id")).join(counts, "active_file_id", "left").select(
        "environment", "active_file_id", "f.file_name", "f.landed_at", "f.modified_at",
        F.coalesce("n_dags", F.lit(0)).alias("n_dags"), F.coalesce("n_tasks", F.lit(0)).alias("n_tasks"),
    )


def rejected_files_report(files: DataFrame) -> DataFrame:
    """Per rejected file, what its sender is told."""
    rejected = file_outcomes(files).where(F.col("outcome") == REJECTED).select("file_id", "missing_columns")
    return files.join(rejected, "file_id").select(
        "file_id", "environment", "file_name", "landed_at",
        F.concat(F.lit("Colonnes manquantes : "), F.col("missing_columns")).alias("message"),
    )


def dag_state_history(files: DataFrame, tasks: DataFrame) -> DataFrame:
    """Failed and upstream-failed tasks per DAG in every published export."""
    counts = tasks.groupBy("file_id", "dag_id").agg(
        F.count_if(F.col("state") == "failed").alias("failed"),
        F.count_if(F.col("state") == "upstream_failed").alias("upstream_failed"),
    )
    return counts.join(published_files(files).select("file_id", "environment", "landed_at"), "file_id").select(
        "environment", "file_id", "landed_at", "dag_id", "failed", "upstream_failed")


def snapshot_changes(files: DataFrame, tasks: DataFrame) -> DataFrame:
    """Tasks whose state differs between a published export and the one before
    it in the same environment, or that only one of the two has.

    Each task state counts twice: as the new state in its own export's
    comparison and as the old one in the next export's. Both then meet in one
    aggregation, without a join of two exports.
    """
    landing = Window.partitionBy("environment").orderBy(*landing_order())
    chain = published_files(files).select(
        "environment", "file_id", F.lag("file_id").over(landing).alias("before"), F.lead("file_id").over(landing).alias("after"))
    states = tasks.groupBy("file_id", "dag_id", "task_id").agg(F.min_by("state", "line_no").alias("state"))
    none = F.lit(None).cast("string")
    sides = F.array(
        F.struct(F.col("file_id").alias("file"), F.col("before").alias("previous"), none.alias("old"), F.col("state").alias("new")),
        F.struct(F.col("after").alias("file"), F.col("file_id").alias("previous"), F.col("state").alias("old"), none.alias("new")),
    )
    compared = states.join(chain, "file_id").select("environment", "dag_id", "task_id", F.inline(sides))
    pairs = compared.where(F.col("file").isNotNull() & F.col("previous").isNotNull()).groupBy(
        "environment", "file", "previous", "dag_id", "task_id").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    return pairs.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "environment", F.col("file").alias("file_id"), F.col("previous").alias("previous_file_id"), "dag_id", "task_id",
        F.col("old").alias("previous_state"), F.col("new").alias("state"))


RUN = ("environment", "dag_id", "task_id", "last_run")


def reported_runs(files: DataFrame, tasks: DataFrame) -> DataFrame:
    """Every task run that a published export reports, with ``reported_by``:
    the place of the line that tells most recently how it went."""
    return _latest_reports(reports_of(published_files(files), tasks))


def reports_of(published: DataFrame, tasks: DataFrame) -> DataFrame:
    """What each line of these published exports tells of a run. The exports'
    records, one per landed file, go to the tasks, so that those stay where they
    are read."""
    source = F.broadcast(published.select("file_id", "environment", "modified_at", "landed_at"))
    return tasks.join(source, "file_id").select(
        *RUN, "state", "duration_s", "rows_affected",
        F.struct("modified_at", "landed_at", "file_id", "line_no").alias("reported_by")).where(F.col("last_run").isNotNull())


def merge_runs(stored: DataFrame, found: DataFrame) -> DataFrame:
    """History with newly found reports of runs. Runs that newer exports no longer show
    stay, and merging the same runs again changes nothing."""
    return _latest_reports(stored.unionByName(found))


def _latest_reports(runs: DataFrame) -> DataFrame:
    told = F.struct("state", "duration_s", "rows_affected", "reported_by")
    return runs.groupBy(*RUN).agg(F.max_by(told, "reported_by").alias("r")).select(*RUN, "r.*")


TASK = ("environment", "dag_id", "task_id")


def failure_episodes(runs: DataFrame) -> DataFrame:
    """Spells of failed runs of a task: from its first problem run since it last
    succeeded to the success that ends the spell, if there is one yet.

    Runs in other states neither begin nor end a spell. Each run belongs to the
    spell that its number of earlier successes names, so the result depends on the
    runs alone and not on the order in which exports told of them."""
    problem, success = F.col("state").isin(*PROBLEM_STATES), F.col("state") == "success"
    earlier = Window.partitionBy(*TASK).orderBy("last_run").rowsBetween(Window.unboundedPreceding, -1)
    told = runs.where(problem | success).withColumn("spell", F.coalesce(F.count_if(success).over(earlier), F.lit(0)))
    spells = told.groupBy(*TASK, "spell").agg(
        F.min(F.when(problem, F.col("last_run"))).alias("started_at"), F.max(F.when(problem, F.col("last_run"))).alias("last_problem_at"),
        F.count_if(problem).alias("n_runs"), F.min(F.when(success, F.col("last_run"))).alias("recovered_at"))
    return spells.where("n_runs > 0").drop("spell")


class Median:
    """Exact median of the positive numbers added so far. They are kept in two
    halves, so a further one costs the logarithm of their number."""

    def __init__(self):
        self.low, self.high = [], []  # the lower half is negated: its largest comes first

    def add(self, value: float | None) -> None:
        if value is not None and value > 0:
            heappush(self.high, -heappushpop(self.low, -value))
            if len(self.high) > len(self.low):
                heappush(self.low, -heappop(self.high))

    def value(self) -> float | None:
        if len(self.low) > len(self.high):
            return float(-self.low[0])
        return 0.5 * -self.low[0] + 0.5 * self.high[0] if self.low else None


def _earlier_medians(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the medians of each task's earlier runs. Runs come task by task, by time;
    a task may go on in the next batch."""
    seconds, rows = Median(), Median()
    for batch in batches:
        typical_s, typical_rows = [], []
        for n, s, r in zip(*(batch.column(c).to_pylist() for c in ("n_earlier", "duration_s", "rows_affected"))):
            if n == 0:
                seconds, rows = Median(), Median()
            typical_s.append(seconds.value())
            typical_rows.append(rows.value())
            seconds.add(s)
            rows.add(r)
        medians = [pa.array(typical_s, pa.float64()), pa.array(typical_rows, pa.float64())]
        yield pa.RecordBatch.from_arrays([*batch.columns, *medians], [*batch.schema.names, "typical_s", "typical_rows"])


def run_norms(runs: DataFrame) -> DataFrame:
    """Each successful run's duration and row count as a multiple of the median of
    the task's earlier successful runs that measured any.

    Runs are sorted by task and time and read once, so a long history costs no more
    per run than a short one."""
    earlier = Window.partitionBy(*TASK).orderBy("last_run").rowsBetween(Window.unboundedPreceding, -1)
    known = runs.where(F.col("state") == "success").select(
        *RUN, "duration_s", "rows_affected", F.count(F.lit(1)).over(earlier).alias("n_earlier"))
    schema = StructType([*known.schema, StructField("typical_s", DoubleType()), StructField("typical_rows", DoubleType())])
    return known.mapInArrow(_earlier_medians, schema).where("n_earlier > 0").select(
        *RUN, "n_earlier", "typical_s", (F.col("duration_s") / F.col("typical_s")).alias("duration_ratio"),
        "typical_rows", (F.col("rows_affected") / F.col("typical_rows")).alias("rows_ratio"))


def running_peaks(runs: DataFrame) -> DataFrame:
    """Per environment and day on which a run starts, the most runs in progress at
    once and the first moment of that many.

    A run that ends as another starts doesn't overlap it. Runs dated exactly
    midnight are left out, as cells that hold only a date read so. Starts and ends
    are summed within each hour, and each hour adds what was running before it, so
    no task holds a whole environment."""
    start = F.col("last_run")
    # Longer runs than this end after any date there is.
    lasted = F.least("duration_s", F.lit(9e11)).cast("decimal(18,6)")
    timed = runs.where((start != start.cast("date").cast("timestamp_ntz")) & (lasted > 0))
    edges = F.array(F.struct(start.alias("at"), F.lit(1).alias("change"), F.lit(1).alias("starts")),
                    F.struct((start + F.make_dt_interval(secs=lasted)).alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("starts")))
    moments = timed.select("environment", F.inline(edges)).groupBy("environment", "at").agg(
        F.sum("change").alias("change"), F.sum("starts").alias("starts"))
    hour = ("environment", "day", "hour")
    moments = moments.withColumns({"day": F.col("at").cast("date"), "hour": F.hour("at")})
    earlier = Window.partitionBy("environment").orderBy("day", "hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy(*hour).agg(F.sum("change").alias("change")).select(
        *hour, F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    running = moments.withColumn("since", F.sum("change").over(Window.partitionBy(*hour).orderBy("at"))).join(hours, list(hour))
    most = F.struct((-F.col("before") - F.col("since")).alias("n"), "at")
    return running.where("starts > 0").groupBy("environment", "day").agg(F.min(most).alias("m")).select(
        "environment", "day", (-F.col("m.n")).alias("peak"), F.col("m.at").alias("peak_at"))
