"""Access to the stored tables: the landed export lines (``task_export``),
the landed files (``export_files``) and saved report requests
(``report_requests``), one Parquet dataset each under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TASK_EXPORT = "task_export"
EXPORT_FILES = "export_files"
REPORT_REQUESTS = "report_requests"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of ``root`` (``{root}/{name}.parquet``)."""
    return spark.read.parquet(table_path(root, name))


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """The landed export lines, read as they are split."""
    return read_table(spark, root, TASK_EXPORT)
