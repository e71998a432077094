"""Export files: header validation, line scan and source metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskpulse.functions.text import strip
from taskpulse.operators.ranking import number_rows
from taskpulse.schema import EXPORT_COLUMNS

LINE_KEY = ("file_id", "line_no")


def missing_columns(headers: Column) -> Column:
    """Required export columns absent from a header row, in their listed order.

    Headers are trimmed and compared case-sensitively; order and extra
    names do not matter.
    """
    trimmed = F.transform(headers, lambda h: strip(h))
    required = F.array(*[F.lit(c) for c in EXPORT_COLUMNS])
    return F.filter(required, lambda c: ~F.coalesce(F.array_contains(trimmed, c), F.lit(False)))


def scan_export(lines: DataFrame) -> DataFrame:
    """Export lines with the ten columns bound by name, absent cells as ''
    and ``row_seq``, the 1-based position in file order over the table."""
    cols = [F.coalesce(F.col(c), F.lit("")).alias(c) if c in lines.columns else F.lit("").alias(c)
            for c in EXPORT_COLUMNS]
    base = lines.select(*LINE_KEY, *cols)
    numbered = number_rows(base, [F.col("file_id"), F.col("line_no")], name="row_seq")
    return numbered.select(*LINE_KEY, "row_seq", *EXPORT_COLUMNS)


def line_counts(lines: DataFrame) -> DataFrame:
    """Lines per file (partial aggregation before the shuffle, so a file
    holding most lines costs no more than any other)."""
    return lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_rows"))


def validate_export(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per landed file: accepted or not, the missing columns and its line
    count, with the user-facing message."""
    miss = missing_columns(F.col("headers"))
    checked = files.select("file_id", miss.alias("_missing"))
    out = checked.join(line_counts(lines), "file_id", "left").select(
        "file_id",
        (F.size("_missing") == 0).alias("ok"),
        F.array_join("_missing", ", ").alias("missing"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
    )
    message = F.when(
        F.col("ok"), F.concat(F.col("n_rows").cast("string"), F.lit(" ligne(s) détectée(s), structure conforme."))
    ).otherwise(F.concat(F.lit("Colonnes manquantes : "), F.col("missing")))
    return out.withColumn("message", message)


def source_metadata(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Name and modification time of every file that contributes lines,
    with the caption ``Source : name  ·  maj DD/MM HH:MM``."""
    present = lines.select("file_id").distinct()
    kept = files.join(present, "file_id", "left_semi")
    caption = F.concat(
        F.lit("Source : "), F.col("file_name"), F.lit("  ·  maj "), F.date_format("modified_at", "dd/MM HH:mm")
    )
    return kept.select("file_id", "file_name", "modified_at", caption.alias("caption"))
