"""Pack encoded documents into training sequences of a fixed capacity.

The packing is planned on the length histogram: best fit over counts, longest
first, places thousands of equally long pieces in one step. The histogram has
at most ``capacity`` rows, so the plan is small however many documents there
are. Each piece then takes the slot of its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskpulse.llm.encoding import blocks, encoder, offsets_of
from taskpulse.llm.shared import stored

PIECE_DDL = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, turn long"


def turns(values: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """The number of earlier equal values for each of ``values``, those counted in
    ``seen`` (by value) included; ``seen`` then counts these, too."""
    order = np.argsort(values, kind="stable")
    counts = np.bincount(values, minlength=len(seen))
    turn = np.empty(len(values), np.int64)
    turn[order] = np.arange(len(values)) - (np.cumsum(counts) - counts - seen)[values[order]]
    seen += counts
    return turn


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, with_ids: bool = False) -> DataFrame:
    """Encode every whole text (null counts as empty), append ``end_id``, and
    cut documents longer than ``capacity`` into pieces of that many ids; the
    last piece may be shorter. ``turn`` numbers the pieces of one length that a
    ``task`` made. ``with_ids`` adds the ids themselves."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in blocks(batches):
            ids, at = encoder(tokenizer).encode(batch.column("text"))
            ids = np.insert(ids, at[1:], end_id).astype("<u4")
            at = at + np.arange(len(at))
            count = -(-np.diff(at) // capacity)
            row = np.repeat(np.arange(batch.num_rows), count)
            piece = np.arange(len(row)) - np.repeat(offsets_of(count)[:-1], count)
            first = at[row] + piece * capacity
            last = np.minimum(first + capacity, at[row + 1])
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(first, last)]
            columns = [batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()),
                       pa.array(piece * capacity, pa.int64()), pa.array(last - first), pa.array(crc, pa.int64()),
                       pa.array(np.full(len(row), task, np.int32)), pa.array(turns(last - first, seen))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "turn"]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(np.append(first, len(ids)), pa.int32()),
                                                        pa.array(ids.astype(np.int32))))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECE_DDL + ", ids array<int>" * with_ids)


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best fit, longest first, over counts of pieces per length.

    Rows of the plan: length, first rank, first sequence, offset. The pieces
    of that length from that rank on go one each to the sequences from there
    on. Rows are in order of length and rank.
    """
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free ids -> runs of sequences (first, how many)
    open_rooms: list[int] = []
    plan, next_sequence = [], 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect_left(open_rooms, length)
            if at == len(open_rooms):
                opened = -(-left // (capacity // length))
                room[capacity].append((next_sequence, opened))
                insort(open_rooms, capacity)
                next_sequence += opened
                continue
            free = open_rooms[at]
            first, many = room[free].pop()
            take = min(many, left)
            if take < many:
                room[free].append((first + take, many - take))
            if not room[free]:
                open_rooms.pop(at)
            plan.append((length, rank, first, capacity - free))
            if free > length:
                if not room[free - length]:
                    insort(open_rooms, free - length)
                room[free - length].append((first, take))
            left, rank = left - take, rank + take
    return np.array(sorted(plan), np.int64).reshape(-1, 4)


def with_rank(pieces: DataFrame) -> DataFrame:
    """Add ``rank``, the position (from 0) of each piece among those of its length,
    in place of ``task`` and ``turn``. The counts are stored, so that Spark knows
    their size and, while they are few, moves them instead of the pieces."""
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (pieces.groupBy("length", "task").count()
               .withColumn("_before", F.coalesce(F.sum("count").over(earlier), F.lit(0))).drop("count"))
    return pieces.join(stored(offsets, "ranks"), ["length", "task"]).withColumn("rank", F.col("turn") + F.col("_before")).drop("task", "turn", "_before")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece (columns ``length``, from 1 to ``capacity``, ``task`` and
    ``turn``; others are kept) a ``sequence_id`` and its ``offset`` there.
    Sequences are filled without gaps. ``pieces`` must be a stored table, as a
    task that runs again may number its pieces otherwise; an empty one gives no
    rows."""
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(counts, capacity)
    longest = int(max(counts.values(), default=0)) + 1
    keys = plan[:, 0] * longest + plan[:, 1]
    names = [c for c in pieces.columns if c not in ("task", "turn", "sequence_id", "offset")]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            row = plan[np.searchsorted(keys, length * longest + rank, side="right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(row[:, 2] + rank - row[:, 1]), pa.array(row[:, 3])],
                [*names, "sequence_id", "offset"])

    kept = with_rank(pieces).select(*names, "rank")
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.select(*names).schema)
    return kept.mapInArrow(place, f"{ddl}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """Encode, cut and pack whole documents: one row per piece."""
    return pack(stored(cut_pieces(docs, tokenizer, end_id, capacity), "pieces"), capacity)


def packed_sequences(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """The training sequences themselves: ``sequence_id``, its ``ids``, and the
    ``doc_ids`` and ``lengths`` of its pieces in order."""
    pieces = stored(cut_pieces(docs, tokenizer, end_id, capacity, with_ids=True), "pieces")
    parts = pack(pieces, capacity)
    rows = parts.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias("p"))
    return rows.select("sequence_id", F.flatten("p.ids").alias("ids"), F.col("p.doc_id").alias("doc_ids"),
                       F.transform("p.ids", F.size).alias("lengths"))
