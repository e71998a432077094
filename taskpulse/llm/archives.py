"""WARC archives of pages with a two-level capture index.

Archives are ordinary ``.warc.gz`` files: each record is a compressed member
of its own, so one range read fetches one record. Equal payloads are stored
once; later copies are revisit records.

The index sorts captures by URL with the host reversed (``com,example)/path``)
and stores them in compressed blocks. A sparse directory keeps the first key of
each block. A lookup searches the directory by halves, reads one block or a few
neighbours, and then the records by their byte ranges.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpulse.llm.shared import new_folder

#: Payloads under this many bytes are always stored in full.
LEAST_SHARED = 1000
BLOCK_CAPTURES = 1000
#: Head of the HTTP response in a record, before its payload.
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
#: Copies of one payload are spread over this many keys.
SALTS = 64
CAPTURE = ("page_id long, url string, url_key string, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long, file string, offset long, length long")
BLOCK = "first_key string, last_key string, captures int, block binary"


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels in reverse, then port, path and query.
    Null and unreadable URLs are keys of their own."""
    try:
        parts = urlsplit(url or "")
        host, port = parts.hostname, parts.port
    except ValueError:
        return url or ""
    if not host:
        return url or ""
    rest = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return ",".join(reversed(host.split("."))) + (f":{port}" if port else "") + ")" + rest


def record(row: dict) -> bytes:
    """One WARC record, compressed by itself."""
    block = b"" if row["refers_to"] is not None else HTTP + row["payload"]
    digest = base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    lines = [
        "WARC/1.1", f"WARC-Type: {row['record_type']}",
        f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, str(row['page_id']))}>", "WARC-Date: 1970-01-01T00:00:00Z",
        "WARC-Target-URI: " + (row["url"] or "about:blank").replace("\r", "%0D").replace("\n", "%0A"),
        f"WARC-Payload-Digest: sha1:{digest}", f"X-Page-Id: {row['page_id']}", f"X-Payload-Length: {row['payload_bytes']}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if row["refers_to"] is not None:
        lines[-2:-2] = ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                        f"WARC-Refers-To: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, str(row['refers_to']))}>",
                        f"X-Refers-To: {row['refers_to']}"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 4, mtime=0)


def parsed(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of one compressed record."""
    head, _, body = gzip.decompress(data).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, body[:int(headers["Content-Length"])].removeprefix(HTTP)


def with_revisits(pages: DataFrame) -> DataFrame:
    """Add digest and size of each payload (the html in UTF-8, null counts as
    empty) and ``refers_to``: of equal payloads of ``LEAST_SHARED`` bytes or
    more, the largest ``page_id`` is kept and the others refer to it."""
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha1("payload"),
                               "_salt": F.pmod(F.xxhash64("page_id"), F.lit(SALTS))})
    shared = (pages.where(F.col("payload_bytes") >= LEAST_SHARED).groupBy(F.col("payload_digest").alias("_digest"))
              .agg(F.max("page_id").alias("_kept"), F.count("*").alias("_copies")).where("_copies > 1")
              .withColumn("_at", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))).drop("_copies"))
    joined = pages.join(shared, (F.col("payload_digest") == F.col("_digest")) & (F.col("_salt") == F.col("_at")), "left")
    return joined.withColumn("refers_to", F.when(F.col("_kept") != F.col("page_id"), F.col("_kept"))).select(
        "page_id", "url", "payload_bytes", "payload_digest", "refers_to",
        F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"),
        F.when(F.col("refers_to").isNull(), "response").otherwise("revisit").alias("record_type"))


def write_archives(pages: DataFrame) -> DataFrame:
    """Write a record for every row of ``pages`` (``page_id``, ``url``,
    ``html``); returns the captures: where each record lies. A task that runs
    again writes a file of its own name, and only the files of tasks that
    ended are in the captures."""
    folder = new_folder(pages.sparkSession, "archives")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = fs.FileSystem.from_uri(folder)
        store.create_dir(top, recursive=True)
        path, at, out = f"{top}/{uuid.uuid4().hex}.warc.gz", 0, None
        try:
            for batch in batches:
                rows = batch.to_pylist()
                for row in rows:
                    out = out or store.open_output_stream(path, compression=None)
                    data = record(row)
                    out.write(data)
                    row |= {"url_key": url_key(row["url"]), "file": path.removeprefix(f"{top}/"), "offset": at, "length": len(data)}
                    at += len(data)
                names = [part.split()[0] for part in CAPTURE.split(", ")]
                types = {"long": pa.int64(), "string": pa.string()}
                yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], types[part.split()[1]])
                                                  for n, part in zip(names, CAPTURE.split(", "))], names)
        finally:
            if out:
                out.close()

    with_revisits(pages).mapInArrow(write, CAPTURE).write.parquet(f"{folder}/captures")
    return pages.sparkSession.read.schema(CAPTURE).parquet(f"{folder}/captures").withColumn("folder", F.lit(folder))


def write_index(captures: DataFrame) -> str:
    """Sort the captures by URL key into compressed blocks; returns the folder
    of the blocks, which are rows with their first and last key."""
    folder = new_folder(captures.sparkSession, "capture-index")

    def block(rows: list[dict]) -> pa.RecordBatch:
        lines = "\n".join(json.dumps([r["url_key"], *(r[n] for n in ("page_id", "folder", "file", "offset", "length"))]) for r in rows)
        return pa.RecordBatch.from_arrays(
            [pa.array([rows[0]["url_key"]]), pa.array([rows[-1]["url_key"]]), pa.array([len(rows)], pa.int32()),
             pa.array([gzip.compress(lines.encode(), 5, mtime=0)], pa.binary())], ["first_key", "last_key", "captures", "block"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            held += batch.to_pylist()
            while len(held) >= BLOCK_CAPTURES:
                yield block(held[:BLOCK_CAPTURES])
                held = held[BLOCK_CAPTURES:]
        if held:
            yield block(held)

    ordered = captures.select("url_key", "page_id", "folder", "file", "offset", "length")
    ordered = ordered.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    ordered.mapInArrow(blocks, BLOCK).write.parquet(folder)
    return folder


@dataclass
class CaptureIndex:
    """Lookups of single URLs through the sparse directory."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        rows = self.spark.read.parquet(self.folder).select("first_key", "last_key").orderBy("first_key", "last_key").collect()
        self.first, self.last = [r["first_key"] for r in rows], [r["last_key"] for r in rows]

    def find(self, url: str | None) -> list[tuple[dict[str, str], bytes]]:
        """The records of a URL, in the order of their page ids."""
        key = url_key(url)
        low, high = bisect_left(self.last, key), bisect_right(self.first, key)
        if low >= high:
            return []
        near = self.spark.read.parquet(self.folder).where(F.col("first_key").between(self.first[low], self.first[high - 1]))
        lines = [json.loads(x) for r in near.collect() for x in gzip.decompress(r["block"]).decode().split("\n")]
        found = []
        for _, _, folder, file, offset, length in sorted((x for x in lines if x[0] == key), key=lambda x: x[1]):
            store, top = fs.FileSystem.from_uri(folder)
            with store.open_input_file(f"{top}/{file}") as data:
                found.append(parsed(data.read_at(length, offset)))
        return found


def read_archives(spark: SparkSession, index: str) -> DataFrame:
    """Every record that the index names, read by its byte range and checked:
    the payload's size and digest are those of the bytes read, or for a
    revisit those that its record states. Ranges of one archive are read in
    order, by one task or several."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("block").to_pylist():
                rows = list(zip(*(json.loads(x) for x in gzip.decompress(data).decode().split("\n"))))
                yield pa.RecordBatch.from_arrays([pa.array(rows[2]), pa.array(rows[3]), pa.array(rows[4], pa.int64()),
                                                  pa.array(rows[5], pa.int64())], ["folder", "file", "offset", "length"])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, data, found = None, None, []
        for batch in batches:
            for row in batch.to_pylist():
                if (row["folder"], row["file"]) != name:
                    if data:
                        data.close()
                    name = row["folder"], row["file"]
                    store, top = fs.FileSystem.from_uri(row["folder"])
                    data = store.open_input_file(f"{top}/{row['file']}")
                headers, payload = parsed(data.read_at(row["length"], row["offset"]))
                stated = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                refers = headers.get("X-Refers-To")
                if refers is None and hashlib.sha1(payload).hexdigest() != stated:
                    raise ValueError(f"record at {row['offset']} of {row['file']} is damaged")
                page = headers["X-Page-Id"]
                found.append((None if page == "None" else int(page), int(headers["X-Payload-Length"]), stated,
                              "response" if refers is None else "revisit", refers and int(refers)))
            columns = list(zip(*found)) or [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
            found = []
        if data:
            data.close()

    ranges = spark.read.schema(BLOCK).parquet(index).select("block").mapInArrow(
        entries, "folder string, file string, offset long, length long")
    part = F.expr("offset div (64L << 20)")
    ordered = ranges.repartition("file", part).sortWithinPartitions("folder", "file", "offset")
    return ordered.mapInArrow(records, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
