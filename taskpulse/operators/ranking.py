"""Exact row numbers over a total order, without a single-task window.

``Window.orderBy(...)`` with no partition key, or a window partitioned by a
key that holds a large share of the rows, sends all of those rows to one
task. ``number_rows`` instead range-partitions the rows by
``(group keys, order keys)`` so the sort is spread over all tasks, counts
the rows of every (partition, group) slice, and turns those counts into
offsets. The offsets table has at most ``partitions + groups`` rows.

The range bounds come from a sample, and a re-run of the range shuffle may
draw another sample, so the tagged rows (partition id and position inside
the partition) are checkpointed once to the session's shared checkpoint
folder: the counts and the rows then come from the same materialized
assignment, also when an executor is lost.

The order keys must make the order total (end with a unique key such as
``file_id, line_no``); row numbers are then deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskpulse.session import shared_dir

_PID = "_rn_pid"
_MID = "_rn_mid"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_rows(
    df: DataFrame,
    order: Sequence,
    group: Sequence[str] = (),
    name: str = "position",
    base: int = 1,
) -> DataFrame:
    """Add ``name``: the ``base``-based position of each row within its
    ``group`` (whole table when empty) in ``order``.

    ``order`` holds column names or sort expressions (``F.desc(...)``).
    """
    group = list(group)
    keys = [F.col(g).asc_nulls_first() for g in group] + [_as_col(c) for c in order]
    # An explicit partition count: adaptive execution never coalesces or
    # splits such a repartition, so every reader of the (reused) range
    # shuffle sees the same partitions and the same partition ids.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
    )
    shared_dir(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    gkeys = [f"_rn_g{i}" for i in range(len(group))]
    slices = tagged.groupBy(
        F.col(_PID).alias("_rn_spid"), *[F.col(g).alias(k) for g, k in zip(group, gkeys)]
    ).agg(F.count(F.lit(1)).alias("_rn_n"), F.min(_MID).alias("_rn_first"))
    earlier = Window.partitionBy(*gkeys).orderBy("_rn_spid").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_rn_before", F.coalesce(F.sum("_rn_n").over(earlier), F.lit(0)))
    slices = slices.drop("_rn_n")
    cond = F.col(_PID) == F.col("_rn_spid")
    for g, k in zip(group, gkeys):
        cond = cond & F.col(g).eqNullSafe(F.col(k))
    if group:
        joined = tagged.join(slices, cond, "inner")
    else:
        # One row per partition: its size is bounded by the partition count.
        joined = tagged.join(F.broadcast(slices), cond, "inner")
    pos = F.col(_MID) - F.col("_rn_first") + F.col("_rn_before") + F.lit(base)
    return joined.select(*[F.col(c) for c in df.columns], pos.cast("bigint").alias(name))


def number_small_groups(df: DataFrame, order: Sequence, group: Sequence[str], name: str = "position") -> DataFrame:
    """Row numbers within groups known to be small (for example the labels
    of one DAG); a plain window is cheapest there."""
    w = Window.partitionBy(*group).orderBy(*[_as_col(c) for c in order])
    return df.withColumn(name, F.row_number().over(w).cast("bigint"))


def number_top(df: DataFrame, order: Sequence, n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` with their position: a top-k
    (partial top-k per task, then a merge of at most ``n`` rows per task)."""
    cols = [_as_col(c) for c in order]
    top = df.orderBy(*cols).limit(n)
    # At most n rows remain, so a single ordered window is fine here.
    return top.withColumn(name, F.row_number().over(Window.orderBy(*cols)).cast("bigint"))
