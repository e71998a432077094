"""Corpus token ids in succinct shards (wavelet matrices).

A shard holds the ids of consecutive documents as one bit-plane per bit of an
id. Level by level, the ids whose bit is 0 move before those whose bit is 1;
the planes and running counts of their ones answer, from the compressed form:

* ``access(i)``: the id at position i;
* ``rank(id, i)``: how often an id occurs before position i;
* ``select(id, k)``: the position of an id's k-th occurrence.

Shards are rows of a Parquet dataset, so Spark commits them as a whole and a
lost executor leaves no partial file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taskpulse.llm.encoding import blocks, encoder, offsets_of
from taskpulse.llm.shared import new_folder

#: Ids after which a shard is closed, at the end of a document.
SHARD_TOKENS = 1 << 20
#: Bits between two stored counts of ones.
STEP = 512

SHARD = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("first", pa.int64()), ("n_tokens", pa.int64()),
                   ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                   ("zeros", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())),
                   ("ranks", pa.list_(pa.binary()))])
SHARD_DDL = ("part int, shard int, first long, n_tokens long, doc_ids array<long>, lengths array<long>, "
             "zeros array<long>, planes array<binary>, ranks array<binary>")


class WaveletMatrix:
    """One sequence of ids below 2 ** (number of planes)."""

    def __init__(self, n: int, zeros: list[int], planes: list[bytes], ranks: list[bytes]):
        self.n, self.zeros, self.planes, self.ranks = n, zeros, planes, ranks

    @classmethod
    def of(cls, ids: np.ndarray, levels: int) -> WaveletMatrix:
        zeros, planes, ranks = [], [], []
        for level in reversed(range(levels)):
            ones = (ids >> level & 1).astype(bool)
            packed = np.packbits(ones)
            filled = np.zeros(-(-len(packed) // (STEP // 8)) * (STEP // 8), np.uint8)
            filled[:len(packed)] = packed
            counts = np.bitwise_count(filled).reshape(-1, STEP // 8).sum(1, dtype=np.uint32)
            planes.append(packed.tobytes())
            ranks.append(offsets_of(counts)[:-1].astype("<u4").tobytes())
            zeros.append(int(len(ids) - ones.sum()))
            ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(len(ids), zeros, planes, ranks)

    def _bit(self, level: int, i: int) -> int:
        return self.planes[level][i >> 3] >> (7 - (i & 7)) & 1

    def _ones(self, level: int, i: int) -> int:
        """Ones before position i of a plane."""
        if not i:
            return 0
        step = (i - 1) // STEP
        low = step * STEP // 8
        count = int.from_bytes(self.ranks[level][4 * step:4 * step + 4], "little")
        count += int.from_bytes(self.planes[level][low:i >> 3], "big").bit_count()
        return count + ((self.planes[level][i >> 3] >> (8 - (i & 7))).bit_count() if i & 7 else 0)

    def access(self, i: int) -> int:
        found = 0
        for level, zeros in enumerate(self.zeros):
            bit, ones = self._bit(level, i), self._ones(level, i)
            found = found << 1 | bit
            i = zeros + ones if bit else i - ones
        return found

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of an id before ``end`` lie after the last level."""
        low = 0
        for level, zeros in enumerate(self.zeros):
            a, b = self._ones(level, low), self._ones(level, end)
            one = token >> (len(self.zeros) - 1 - level) & 1
            low, end = (zeros + a, zeros + b) if one else (low - a, end - b)
        return low, end

    def rank(self, token: int, end: int) -> int:
        if token >> len(self.zeros):
            return 0
        low, high = self._range(token, end)
        return high - low

    def select(self, token: int, k: int) -> int | None:
        """Position of the occurrence number ``k`` (from 0), None beyond the last."""
        if k < 0 or k >= self.rank(token, self.n):
            return None
        i = self._range(token, self.n)[0] + k
        for level in reversed(range(len(self.zeros))):
            one = i >= self.zeros[level]
            want = i - self.zeros[level] if one else i
            low, high = want, self.n - 1  # the first position with enough equal bits up to it
            while low < high:
                middle = (low + high) // 2
                ones = self._ones(level, middle + 1)
                if (ones if one else middle + 1 - ones) > want:
                    high = middle
                else:
                    low = middle + 1
            i = low
        return i

    def ids(self) -> np.ndarray:
        """All ids, in order."""
        found = np.zeros(self.n, np.uint32)
        for level in reversed(range(len(self.zeros))):
            ones = np.unpackbits(np.frombuffer(self.planes[level], np.uint8), count=self.n).astype(bool)
            found[self.zeros[level]:] |= np.uint32(1 << (len(self.zeros) - 1 - level))
            before = np.empty_like(found)
            before[~ones], before[ones] = found[:self.zeros[level]], found[self.zeros[level]:]
            found = before
        return found


def write_shards(docs: DataFrame, tokenizer: str, end_id: int, shard_tokens: int = SHARD_TOKENS) -> str:
    """Encode ``text`` of every document (null counts as empty), append
    ``end_id`` and write the ids in ascending ``doc_id`` order. Returns the
    folder. Repeated ids keep one entry per row, in any order; an empty table
    gives a folder without shards. A null ``doc_id`` sorts first."""

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard, first = TaskContext.get().partitionId(), 0, 0
        held, doc_ids, lengths = [], [], []
        levels = max(encoder(tokenizer).tokenizer.get_vocab_size() - 1, end_id).bit_length()

        def close() -> pa.RecordBatch:
            ids = np.concatenate(held)
            matrix = WaveletMatrix.of(ids.astype(np.uint16) if levels <= 16 else ids, levels)
            row = {"part": part, "shard": shard, "first": first, "n_tokens": matrix.n, "doc_ids": doc_ids,
                   "lengths": lengths, "zeros": matrix.zeros, "planes": matrix.planes, "ranks": matrix.ranks}
            return pa.RecordBatch.from_pylist([row], SHARD)

        for batch in blocks(batches):
            ids, at = encoder(tokenizer).encode(batch.column("text"))
            ids = np.insert(ids, at[1:], end_id)
            at += np.arange(len(at))
            names, low = batch.column("doc_id").to_pylist(), 0
            while low < len(names):
                room = shard_tokens - sum(map(len, held))
                high = min(len(names), max(low + 1, int(np.searchsorted(at, at[low] + room))))
                held.append(ids[at[low]:at[high]])
                doc_ids += names[low:high]
                lengths += np.diff(at[low:high + 1]).tolist()
                low = high
                if sum(map(len, held)) >= shard_tokens:
                    yield close()
                    shard, first = shard + 1, first + sum(lengths)
                    held, doc_ids, lengths = [], [], []
        if doc_ids:
            yield close()

    folder = new_folder(docs.sparkSession, "token-shards")
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shards, SHARD_DDL).write.option("compression", "zstd").parquet(folder)
    return folder


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shards with ``start``: the number of ids before each of them."""
    shards = spark.read.schema(SHARD_DDL).parquet(folder)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # a row for each task that wrote
    offsets = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return shards.join(offsets, "part").withColumn("start", F.col("offset") + F.col("first"))


def document_ids(shards: DataFrame) -> DataFrame:
    """Per document, from the shards: where its ids start among all ids, how
    many there are and their CRC-32 as little-endian 32-bit integers."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = WaveletMatrix(row["n_tokens"], row["zeros"], row["planes"], row["ranks"]).ids().astype("<u4")
                at = offsets_of(np.array(row["lengths"]))
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(at, at[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + at[:-1]),
                     pa.array(row["lengths"], pa.int64()), pa.array(crc, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return shards.drop("ranks").withColumn("ranks", F.array().cast("array<binary>")).mapInArrow(
        digests, "doc_id long, start long, n_tokens long, ids_crc32 long")
