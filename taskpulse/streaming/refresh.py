"""Keep each environment's active snapshot current as export files land.

The landed-file records are read as a stream with a declared schema; a
file's lines must be in place when its record lands. Each micro-batch:

1. adds its records to those of all earlier batches and judges all files by
   the rules of the batch publisher (``taskpulse.sources.snapshots``), so a
   file that is delivered late takes its place in landing order;
2. writes the cleaned lines of every newly active file, read at that moment,
   under ``snapshots/batch={id}``;
3. writes the records with their outcomes, and the batch that holds each
   file's rows, under ``files/batch={id}``. Readers follow the newest one, so
   a snapshot is replaced whole or not at all.

A batch that is run again after a failure overwrites its own folders with
the same content, and the stream's checkpoint records which records each
batch holds: a restart neither loses nor repeats a file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, TimestampNTZType

from taskpulse.operators.normalize import normalize_tasks, task_schema
from taskpulse.sources.snapshots import file_outcomes

# Schema of the landed-file records.
FILES_SCHEMA = StructType([
    StructField("file_id", LongType()),
    StructField("environment", StringType()),
    StructField("file_name", StringType()),
    StructField("size_bytes", LongType()),
    StructField("modified_at", TimestampNTZType()),
    StructField("landed_at", TimestampNTZType()),
    StructField("headers", ArrayType(StringType())),
])


def _newest_files(spark: SparkSession, target: str, before: int | None = None) -> DataFrame | None:
    """File records as the last committed batch (before batch ``before``)
    left them."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{target}/files")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    done = {int(s.getPath().getName().removeprefix("batch=")): s.getPath().toString()
            for s in fs.listStatus(path) if fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))}
    done = {batch: folder for batch, folder in done.items() if before is None or batch < before}
    return spark.read.parquet(done[max(done)]) if done else None


def apply_batch(files: DataFrame, batch_id: int, read_lines: Callable[[], DataFrame], target: str) -> None:
    """Process one micro-batch of landed files (see the module docstring)."""
    known = files.dropDuplicates(["file_id"]).withColumn("held_in", F.lit(None).cast("bigint"))
    earlier = _newest_files(files.sparkSession, target, before=batch_id)
    if earlier is not None:
        earlier = earlier.select(known.columns)
        known = earlier.unionByName(known.join(earlier, "file_id", "left_anti"))
    judged = known.join(file_outcomes(known).drop("environment"), "file_id")
    fresh = F.col("is_active") & F.col("held_in").isNull()

    active = judged.where(fresh).select("file_id", "environment")
    rows = normalize_tasks(read_lines().join(active, "file_id"), extra=("environment",))
    rows.write.mode("overwrite").parquet(f"{target}/snapshots/batch={batch_id}")
    judged.withColumn("held_in", F.when(fresh, F.lit(batch_id)).otherwise(F.col("held_in"))).write.mode(
        "overwrite").parquet(f"{target}/files/batch={batch_id}")


def _source_folder(spark: SparkSession, files_path: str) -> tuple[str, str | None]:
    """A file stream watches a folder: the records' folder itself, or, when
    they are a single file, its parent filtered to that file's name."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(files_path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return path.getParent().toString(), path.getName()
    return files_path, None


def landed_files(spark: SparkSession, files_path: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of the landed-file records at ``files_path``."""
    reader = spark.readStream.schema(FILES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    folder, pattern = _source_folder(spark, files_path)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(folder)


def start(spark: SparkSession, files_path: str, read_lines: Callable[[], DataFrame], target: str,
          files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the refresh stream over the landed-file records at
    ``files_path``; ``read_lines`` gives the export lines in place when it is
    called. The stream keeps its progress under ``target`` and resumes from
    there. With ``available_now`` it processes what has landed and stops;
    otherwise it keeps running."""
    writer = landed_files(spark, files_path, files_per_batch).writeStream.foreachBatch(
        lambda batch, number: apply_batch(batch, number, read_lines, target)
    ).option("checkpointLocation", f"{target}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def active_rows(spark: SparkSession, target: str) -> DataFrame:
    """Cleaned rows of every environment's active file, as of the last
    committed batch: ``environment`` plus the task-table columns."""
    schema = task_schema(spark, "environment string")
    files = _newest_files(spark, target)
    if files is None:
        return spark.createDataFrame([], schema)
    chosen = files.where("is_active").select("file_id", F.col("held_in").alias("batch"))
    rows = spark.read.schema(StructType([*schema, StructField("batch", LongType())])).parquet(f"{target}/snapshots")
    return rows.join(chosen, ["file_id", "batch"], "left_semi").select(schema.names)
