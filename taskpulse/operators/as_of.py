"""Figures of all environments together, as they stood at any past time.

Each published export is live from its landing until the next one of its
environment lands. A figure at some time adds up the exports live then. To answer
many requests without joining each with every live export, time is cut into
blocks of 1, 2, 4, ... microseconds: the span of an export is a few whole blocks,
figures are added up per block, and a request reads the one block of each size
that holds its time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskpulse.operators.summary import success_rate
from taskpulse.sources.snapshots import landing_order

#: Block sizes, as powers of two; the largest holds all times up to the year 9999.
LEVELS = 59
SUMS = ("n_environments", "total_dags", "total_tasks", "success", "failed", "upstream_failed", "total_rows")


def micros(at: Column) -> Column:
    """Microseconds since the first day of year 1, whatever the session's time zone."""
    span = (at - F.expr("TIMESTAMP_NTZ'0001-01-01 00:00:00'")).cast("interval second")
    return (span.cast("decimal(18,6)") * 1_000_000).cast("long")


def blocks_of_span(start: Column, end: Column) -> Column:
    """The fewest whole blocks that make up the times from ``start`` up to, but not
    including, ``end``."""
    found = []
    for level in range(LEVELS + 1):
        low, high = F.shiftright(start + (2**level - 1), level), F.shiftright(end, level)
        block = lambda b: F.struct(F.lit(level).alias("level"), b.alias("block"))
        found += [F.when((low < high) & (low % 2 == 1), block(low)), F.when((low < high) & (high % 2 == 1), block(high - 1))]
    return F.filter(F.array(*found), lambda b: b.isNotNull())


def live_spans(published: DataFrame, tasks: DataFrame) -> DataFrame:
    """``start`` and ``end`` of spans of time, with what is to be added to the
    figures of every moment in them."""
    landing = Window.partitionBy("environment").orderBy(*landing_order())
    live = published.withColumn("next", F.lead("landed_at").over(landing)).select(
        "file_id", micros(F.col("landed_at")).alias("start"), F.coalesce(micros(F.col("next")), F.lit(2**LEVELS)).alias("end"))
    count = lambda state: F.count_if(F.col("state") == state).alias(state)
    figures = tasks.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("total_tasks"), count("success"), count("failed"), count("upstream_failed"),
        F.sum("rows_affected").alias("total_rows"), F.max("last_run").alias("reference_date"))
    exports = live.join(figures, "file_id", "left").withColumn("n_environments", F.lit(1)).drop("file_id")

    # A DAG that several environments have at once counts once: its spans are joined where they meet.
    of_dag = Window.partitionBy("dag_id").orderBy("start", "end")
    spans = tasks.select("file_id", "dag_id").distinct().join(live, "file_id")
    apart = F.coalesce(F.col("start") > F.max("end").over(of_dag.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False))
    runs = spans.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(of_dag.rowsBetween(Window.unboundedPreceding, 0)))
    dags = runs.groupBy("dag_id", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    dags = dags.groupBy("start", "end").agg(F.count(F.lit(1)).alias("total_dags"))
    return exports.unionByName(dags, allowMissingColumns=True)


def overview_as_of(requests: DataFrame, published: DataFrame, tasks: DataFrame) -> DataFrame:
    """For each saved overview request, the headline figures of all exports that
    were live when it was made; zeros and no date if none was.

    ``published`` has the records of published exports and ``tasks`` their cleaned
    rows. Exports that landed later play no part."""
    spans = live_spans(published, tasks).where("start < end")
    figures = [*[F.sum(c).alias(c) for c in SUMS], F.max("reference_date").alias("reference_date")]
    blocks = spans.select("*", F.explode(blocks_of_span(F.col("start"), F.col("end"))).alias("b")).groupBy("b").agg(*figures)
    asked = requests.where(F.col("page") == "overview").select("request_id", micros(F.col("requested_at")).alias("at"))
    places = F.array(*[F.struct(F.lit(k).alias("level"), F.shiftright("at", k).alias("block")) for k in range(LEVELS + 1)])
    found = asked.select("request_id", F.explode(places).alias("b")).join(blocks, "b", "left").groupBy("request_id").agg(*figures)
    zero = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in SUMS]
    return found.select("request_id", *zero, "reference_date").select(
        "request_id", "n_environments", "total_dags", "total_tasks", "failed", "upstream_failed",
        success_rate(F.col("success"), F.col("total_tasks")).alias("success_rate"), "total_rows", "reference_date")
