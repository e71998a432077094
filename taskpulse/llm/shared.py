"""Shared folder and ordering helpers of the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taskpulse.session import shared_dir


#: Folders of the tables stored for a result that isn't stored itself yet.
_working: ContextVar[list[str] | None] = ContextVar("working", default=None)


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder name under the shared folder that no other run uses."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query within as soon as it ends,
    not when the driver happens to collect their handles."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: later steps do not
    compute it again, also when executors are lost."""
    spark, path = df.sparkSession, new_folder(df.sparkSession, name)
    with shuffles_removed(spark):
        df.write.parquet(path)
    if (made := _working.get()) is not None:
        made.append(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_alone(spark: SparkSession, make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store what ``make`` returns, then remove the tables that it stored on the
    way. For results much smaller than those."""
    made: list[str] = []
    before = _working.set(made)
    try:
        found = make()
    finally:
        _working.reset(before)
    found = stored(found, name)
    for folder in made:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return found


def stored_by(df: DataFrame, name: str, key: str) -> DataFrame:
    """As ``stored``, in one bucket per shuffle partition by the hash of ``key``:
    each join on it moves only the other side. For tables with long rows that
    several joins read."""
    spark, table = df.sparkSession, f"{name}_{uuid.uuid4().hex}"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with shuffles_removed(spark):
        df.repartition(parts, key).write.bucketBy(parts, key).saveAsTable(table, format="parquet", path=new_folder(spark, name))
    found = spark.table(table)
    # Only the name goes: the files of a table with a path of its own stay.
    spark.sql(f"DROP TABLE {table}")
    return found


def order_bucket(df: DataFrame, key: str, buckets: int | None = None) -> Column:
    """A column expression that gives each value of the whole-number column
    ``key`` the number of its bucket; buckets follow the order of the key and
    hold about equally many rows.

    The bounds are approximate quantiles of the key, so its values may lie
    anywhere in the range of a long. Equal keys share a bucket; a null key
    belongs to the first one.
    """
    spark = df.sparkSession
    buckets = buckets or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / buckets for i in range(1, buckets)] or [1.0]
    found = df.agg(F.percentile_approx(F.col(key).cast("long"), shares, max(10_000, 20 * buckets))).first()[0]
    bounds = sorted(set(found or ()))[:buckets - 1]
    if not bounds:
        return F.lit(0)
    # One text literal becomes one constant array. The search by halves counts the bounds below the key.
    table = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(table, at + step - 1) < F.col(key), at + step).otherwise(at))


def with_running_total(df: DataFrame, key: str, value: str, name: str, group: str | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows before this one in the
    order of ``key`` (within ``group``, if named).

    No task holds the whole table or a whole group: sums run inside ordered
    buckets, and each bucket adds the total of the buckets before it. Rows
    with equal keys follow each other in any order. ``df`` is read twice, so
    it should be a stored table.
    """
    part = [group] if group else []
    df = df.withColumn("_bucket", order_bucket(df, key))
    before = Window.partitionBy(*part, "_bucket").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*part).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(*part, "_bucket").agg(F.sum(value).alias("_total"))
    offsets = totals.select(*[F.col(g).alias("_group") for g in part], F.col("_bucket").alias("_of"),
                            F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    same = F.col("_bucket") == F.col("_of")
    if group:
        same &= F.col(group).eqNullSafe(F.col("_group"))
    rows = df.withColumn("_local", F.coalesce(F.sum(value).over(before), F.lit(0)))
    return (rows.join(offsets, same)
            .withColumn(name, (F.col("_local") + F.col("_offset")).cast("long"))
            .drop("_local", "_offset", "_bucket", "_of", "_group"))
