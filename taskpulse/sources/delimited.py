"""Loading delimited export files as they land in a drop folder.

Each landed file has a folder of its own, named ``file_id=N``. Files need not
agree: columns are bound by each file's own header line. That line is read first,
alone, and only files that have every required column are read further. A file
that can't be opened, or breaks off while it is read, is set aside like one that
lacks columns, and the others are loaded.

Cells may hold line breaks, so a file is read from its start by one task; the
files of a folder are read side by side. In a file whose lines end with CR LF, a
CR LF inside a cell is read as LF; all else in a cell stays as it was written.
"""

from __future__ import annotations

import csv
import io
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpulse.schema import EXPORT_COLUMNS
from taskpulse.sources.versions import commit, latest_version, new_version

#: Bytes within which a header line must end.
HEADER_BYTES = 1 << 20
FILES = "file_id long, path string, headers array<string>, missing_columns array<string>, message string"
LINES = "file_id long, place long, " + ", ".join(f"{c} string" for c in EXPORT_COLUMNS)
UNREADABLE = "Fichier illisible"


def landed_files(spark: SparkSession, folder: str) -> dict[int, list[str]]:
    """Paths of the data files in each ``file_id=N`` folder."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found: dict[int, list[str]] = {}
    for status in fs.listStatus(path):
        name, _, number = status.getPath().getName().partition("=")
        if name == "file_id" and number.isdecimal() and status.isDirectory():
            inside = [s.getPath() for s in fs.listStatus(status.getPath())]
            found[int(number)] = [p.toString() for p in inside if not p.getName().startswith(("_", "."))]
    return found


def read_header(spark: SparkSession, path: str, separator: str) -> list[str] | None:
    """The names in a file's first line, or None if it can't be read as text."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    place = jvm.org.apache.hadoop.fs.Path(path)
    try:
        stream = place.getFileSystem(conf).open(place)
        try:
            codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(place)
            start = bytes((codec.createInputStream(stream) if codec else stream).readNBytes(HEADER_BYTES))
        finally:
            stream.close()
        # The last character may be cut in two.
        text = start.decode("utf-8-sig", "strict" if len(start) < HEADER_BYTES else "ignore")
        return next(csv.reader(io.StringIO(text, newline=""), delimiter=separator), [])
    except (Py4JJavaError, UnicodeDecodeError, csv.Error):
        return None


def check_headers(spark: SparkSession, folder: str, separator: str = ",") -> list[dict]:
    """Every landed file with its trimmed header names, the required columns that
    it lacks, and what its sender is told if it is rejected."""

    def check(file_id: int, paths: list[str]) -> dict:
        headers = read_header(spark, paths[0], separator) if len(paths) == 1 else None
        names = [h.strip() for h in headers or []]
        missing = [c for c in EXPORT_COLUMNS if c not in names] if headers is not None else []
        message = UNREADABLE if headers is None else "Colonnes manquantes : " + ", ".join(missing) if missing else None
        return {"file_id": file_id, "path": paths[0] if paths else None, "headers": names, "missing_columns": missing, "message": message}

    with ThreadPoolExecutor(16) as pool:
        return list(pool.map(lambda item: check(*item), sorted(landed_files(spark, folder).items())))


def read_cells(spark: SparkSession, folder: str, files: list[dict], separator: str) -> DataFrame:
    """The lines of accepted files, columns bound by each file's header. ``place``
    grows along a file."""
    width = max(len(f["headers"]) for f in files)
    cells = [f"_c{i}" for i in range(width)]
    rows = (spark.read.schema(", ".join(f"{c} string" for c in cells) + ", file_id long")
            .options(basePath=folder, multiLine=True, header=True, sep=separator, quote='"', escape='"', encoding="UTF-8")
            .csv([f["path"] for f in files]).withColumn("place", F.monotonically_increasing_id()))
    places = [(f["file_id"], [f["headers"].index(c) for c in EXPORT_COLUMNS]) for f in files]
    bound = rows.join(F.broadcast(spark.createDataFrame(places, "file_id long, at array<int>")), "file_id")  # a row per file
    return bound.select("file_id", "place", *[
        F.coalesce(F.get(F.array(*cells), F.get("at", F.lit(i))), F.lit("")).alias(c) for i, c in enumerate(EXPORT_COLUMNS)])


def load_exports(spark: SparkSession, folder: str, target: str, separator: str = ",") -> DataFrame:
    """Load all files under ``folder`` as a new version under ``target``: their
    lines, and what became of each file. Returns the lines (see ``loaded_lines``)."""
    version = new_version(target)
    files = check_headers(spark, folder, separator)
    for attempt in range(len(files) + 1):
        accepted = [f for f in files if f["message"] is None]
        rows = read_cells(spark, folder, accepted, separator) if accepted else spark.createDataFrame([], LINES)
        try:
            rows.write.parquet(f"{version}/lines-{attempt}")
            break
        except (PySparkException, Py4JJavaError) as error:
            broken = [f for f in accepted if f["path"].partition(":")[2].lstrip("/") in str(error)]
            if not broken:
                raise
            for file in broken:
                file["message"] = UNREADABLE
    spark.createDataFrame([tuple(f.values()) for f in files], FILES).write.parquet(f"{version}/files")
    spark.createDataFrame([(attempt,)], "attempt int").write.parquet(f"{version}/complete")
    commit(spark, version)
    return loaded_lines(spark, target)


def loaded_lines(spark: SparkSession, target: str) -> DataFrame:
    """Lines of the accepted files as last loaded: ``file_id``, ``line_no`` (from
    1, in file order) and the ten export columns, every cell as it was written."""
    version = latest_version(spark, target)
    attempt = spark.read.parquet(f"{version}/complete").first()[0]
    lines = spark.read.parquet(f"{version}/lines-{attempt}")
    first = lines.groupBy("file_id").agg(F.min("place").alias("first"))
    return lines.join(F.broadcast(first), "file_id").select("file_id", (F.col("place") - F.col("first") + 1).alias("line_no"), *EXPORT_COLUMNS)


def rejected_files(spark: SparkSession, target: str) -> DataFrame:
    """Files that the last load set aside, with their missing columns and what
    their sender is told."""
    return spark.read.parquet(f"{latest_version(spark, target)}/files").where("message is not null").select(
        "file_id", F.array_join("missing_columns", ", ").alias("missing_columns"), "message")
