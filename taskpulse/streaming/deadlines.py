"""Raise one alert for every environment whose next export is overdue.

The landed-file records are read as a stream in landing order. A published file
sets a deadline: two days later, the age at which its data is no longer fresh,
another one should have replaced it. The clock is the newest landing of any file of
any environment, so an environment that sends nothing is found by the files of the
others.

What a micro-batch leaves to the next one is small whatever has landed before: the
last record of each environment, by which a repeat is known and the clock is read,
and its published file whose deadline has not come. Each batch writes these and its
alerts to a folder of its own, which counts once it is complete. A batch that was
interrupted is done again from the state before it, and a complete one is not
repeated, so a restart neither loses nor doubles an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StructField, StructType

from taskpulse.sources.snapshots import PUBLISHED, file_outcomes, landing_order
from taskpulse.sources.versions import commit, complete_folders, latest_version, new_version
from taskpulse.streaming.refresh import FILES_SCHEMA, landed_files

#: Time after which a published file should have been replaced.
ALLOWED = "INTERVAL '2' DAY"

ALERTS_SCHEMA = StructType([FILES_SCHEMA[c] for c in ("file_id", "environment", "landed_at")]
                           + [StructField("alert_at", FILES_SCHEMA["landed_at"].dataType)])

# A record with whether its replacement is still awaited.
STATE_SCHEMA = StructType([*FILES_SCHEMA, StructField("awaited", BooleanType())])


def with_deadlines(files: DataFrame, state: DataFrame) -> DataFrame:
    """The records of ``state`` and the newly landed ``files``, each with
    ``awaited`` (a published file without an alert so far), ``alert_at``, ``next_at``
    (landing of the next published file), ``overdue`` and ``is_last`` (of its
    environment). A record that comes twice counts once."""
    fresh = files.dropDuplicates(["file_id"]).join(state, "file_id", "left_anti")
    known = state.unionByName(fresh.withColumn("awaited", F.lit(None).cast("boolean")))
    judged = known.join(file_outcomes(known).select("file_id", "outcome"), "file_id").withColumn(
        "awaited", F.coalesce("awaited", F.col("outcome") == PUBLISHED))
    now = known.select(F.max("landed_at")).scalar()
    return judged.select(
        *STATE_SCHEMA.names,
        (F.col("landed_at") + F.expr(ALLOWED)).alias("alert_at"),
        F.lead("landed_at").over(Window.partitionBy("environment", "awaited").orderBy(*landing_order())).alias("next_at"),
        F.lead("file_id").over(Window.partitionBy("environment").orderBy(*landing_order())).isNull().alias("is_last"),
    ).withColumn("overdue", F.col("awaited") & (F.col("alert_at") <= F.coalesce("next_at", now)))


def apply_batch(files: DataFrame, batch_id: int, target: str) -> None:
    """Process one micro-batch of landed files (see the module docstring)."""
    spark, folder = files.sparkSession, f"{target}/batch={batch_id}"
    if latest_version(spark, folder):
        return
    before = latest_version(spark, f"{target}/batch={batch_id - 1}")
    state = (spark.read.schema(STATE_SCHEMA).parquet(f"{before}/state") if before
             else spark.createDataFrame([], STATE_SCHEMA))
    version, records = new_version(folder), with_deadlines(files, state).cache()
    records.where("overdue").select(ALERTS_SCHEMA.names).write.parquet(f"{version}/alerts")
    waits = F.col("awaited") & ~F.col("overdue") & F.col("next_at").isNull()
    records.where(waits | F.col("is_last")).withColumn("awaited", waits).select(STATE_SCHEMA.names).write.parquet(
        f"{version}/state")
    commit(spark, version)
    records.unpersist()


def start(spark: SparkSession, files_path: str, target: str, files_per_batch: int | None = None,
          available_now: bool = True) -> StreamingQuery:
    """Start watching the landed-file records at ``files_path``. Progress, deadlines
    and alerts are kept under ``target``, from where a later start goes on. With
    ``available_now`` the stream takes what has landed and stops."""
    writer = landed_files(spark, files_path, files_per_batch).writeStream.foreachBatch(
        lambda batch, number: apply_batch(batch, number, target)
    ).option("checkpointLocation", f"{target}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def alerts(spark: SparkSession, target: str) -> DataFrame:
    """Every alert raised so far: the file whose successor is overdue, and since when."""
    done = complete_folders(spark, f"{target}/batch=*/v=*")
    if not done:
        return spark.createDataFrame([], ALERTS_SCHEMA)
    return spark.read.schema(ALERTS_SCHEMA).parquet(*[f"{folder}/alerts" for folder in done])
