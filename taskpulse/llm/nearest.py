"""Exact nearest vectors by inner product, with the threshold algorithm.

Each task holds a block of queries and reads its share of the vectors in
shards. A shard has one list per dimension, sorted by value. A query reads all
lists from the end that its own component favours; what it has not met after
some depth scores at most the sum of the values at that depth, each times the
query's component. Reading stops when that bound cannot beat the worst of the
best vectors so far, from earlier shards, too. A query whose lists would have to
be read through takes the shard as a whole.

Components are made whole numbers first, so scores are exact and do not depend
on the order of the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskpulse.llm.encoding import offsets_of
from taskpulse.llm.shared import stored

#: Components in a shard, and those of the queries that one task holds.
SHARD = 1 << 18
HELD = 1 << 22
NOTHING = -np.iinfo(np.int64).max
MATCHES = "query_id long, vec_id long, score long"


def inner(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors; those too large for a long
    become the nearest one."""
    largest = [int(np.abs(x.astype(np.float64)).max(initial=0)) for x in (rows, others)]
    if largest[0] * largest[1] * rows.shape[1] < 1 << 53:
        return (rows.astype(np.float64) @ others.T.astype(np.float64)).astype(np.int64)
    return np.clip(rows.astype(object) @ others.T.astype(object), NOTHING + 1, -NOTHING).astype(np.int64)


class BestMatches:
    """The ``k`` best vectors so far for each of many queries of one length."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.score = np.full((len(ids), k), NOTHING)
        self.match = np.zeros((len(ids), k), np.int64)
        self.read = 0  # vectors scored, over all queries

    def add(self, chosen: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        """Score ``rows`` (in order of their ``ids``) for the chosen queries."""
        for part in np.array_split(chosen, len(chosen) * len(ids) // HELD + 1):
            score = inner(self.queries[part], rows)
            self.read += score.size
            low, high = np.searchsorted(ids, self.ids[part]), np.searchsorted(ids, self.ids[part], "right")
            for own in np.flatnonzero(low < high):  # a query is no match of itself
                score[own, low[own]:high[own]] = NOTHING
            least = self.score[part, -1]
            if len(ids) > self.k:
                least = np.maximum(least, np.partition(score, len(ids) - self.k, axis=1)[:, len(ids) - self.k])
            row, column = np.nonzero((score >= least[:, None]) & (score > NOTHING))
            row = np.concatenate([row, np.repeat(np.arange(len(part)), self.k)])
            found = np.concatenate([score[row[:len(column)], column], self.score[part].ravel()])
            match = np.concatenate([ids[column], self.match[part].ravel()])
            order = np.lexsort((match, -found, row))
            first = np.searchsorted(row[order], np.arange(len(part)))
            best = order[first[:, None] + np.arange(self.k)]
            self.score[part], self.match[part] = found[best], match[best]

    def search(self, ids: np.ndarray, rows: np.ndarray) -> None:
        """Take in a shard of vectors."""
        order = np.argsort(ids, kind="stable")
        ids, rows, size = ids[order], rows[order], rows.shape[1]
        lists = np.argsort(rows, axis=0)
        depths = np.array([0, *(1 << np.arange(max(0, (len(ids) // max(size, 1)).bit_length())))])
        depths = depths[depths * size < len(ids)]
        columns = np.arange(size)
        lowest, highest = (rows[lists[at], columns].astype(np.float64) for at in (depths, len(ids) - 1 - depths))
        bound = np.maximum(self.queries, 0) @ highest.T + np.minimum(self.queries, 0) @ lowest.T
        # Sums of large numbers are rounded; the bound must not fall below the truth.
        bound += np.abs(bound) * 1e-9 + np.abs(self.queries).sum(1)[:, None] * np.abs(rows).max(initial=0) * 1e-12
        done = bound < self.score[:, -1:]
        done[self.score[:, -1] == NOTHING] = False
        whole = np.flatnonzero(~done.any(axis=1))
        if len(whole):
            self.add(whole, ids, rows)
        for query in np.flatnonzero(done.any(axis=1)):
            depth = depths[done[query].argmax()]
            if depth:
                q = self.queries[query]
                met = np.unique(np.concatenate([lists[len(ids) - depth:, q > 0].ravel(), lists[:depth, q < 0].ravel()]))
                self.add(np.array([query]), ids[met], rows[met])


def by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The vectors of a batch as matrices, one for each length: (length, ids, rows)."""
    vectors, ids = batch.column("vector"), batch.column("vec_id").to_numpy()
    size = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    flat, at = vectors.flatten().to_numpy(zero_copy_only=False), offsets_of(size)[:-1]
    for length in np.unique(size).tolist():
        some = np.flatnonzero(size == length)
        yield length, ids[some], flat[at[some][:, None] + np.arange(length)]


def whole_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    """``vec_id`` and ``vector``, the components times ``scale``, rounded down.
    Vectors that are null or hold a null or non-finite component are left out."""
    parts = F.transform("embedding", lambda x: x.cast("double"))
    odd = F.exists(parts, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & ~odd).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(parts, lambda x: F.floor(x * scale)).alias("vector"))


def top_matches(vectors: DataFrame, queries: Column, k: int = 5, scale: float = 256.0) -> DataFrame:
    """For each row of ``vectors`` (``vec_id``, ``embedding``) that meets the
    condition ``queries`` on ``vec_id``: the ``k`` others with the highest inner
    product, all if there are fewer, ties to the smaller id. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    Vectors that are null or hold a null or non-finite component take no part,
    nor do rows with a null id, and only vectors of equal length meet. ``vec_id``
    should be unique: rows with equal ids are no matches of each other, but count
    one by one elsewhere. An empty table gives no rows."""
    rows = stored(whole_vectors(vectors, scale).where(F.col("vec_id").isNotNull()), "vectors")
    asked = rows.where(queries)
    width = F.greatest(F.size("vector"), F.lit(1))
    total, held = (df.agg(F.coalesce(F.sum(width), F.lit(0))).first()[0] for df in (rows, asked))
    parts = min(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // SHARD) or 1)
    blocks = -(-held // HELD) or 1
    part, block = F.pmod(F.xxhash64("vec_id"), F.lit(parts)), F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(blocks))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    dealt = asked.select("*", F.lit(0).alias("side"), every(parts).alias("part"), block.alias("block")).unionByName(
        rows.select("*", F.lit(1).alias("side"), part.alias("part"), every(blocks).alias("block")))
    dealt = dealt.select("vec_id", "vector", "side", (F.col("part").cast("long") * blocks + F.col("block")).alias("task"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (batch.slice(low, high - low) for batch in batches for low, high in runs(batch))
        for _, own in groupby(pieces, lambda piece: piece.column("task")[0].as_py()):
            asked, shards, best = {}, {}, {}

            def take(length: int) -> None:
                ids, found = zip(*shards.pop(length))
                if length in asked:
                    if length not in best:
                        best[length] = BestMatches(*(np.concatenate(x) for x in zip(*asked[length])), k)
                    best[length].search(np.concatenate(ids), np.concatenate(found))

            for piece in own:
                query = piece.column("side")[0].as_py() == 0
                for length, ids, found in by_length(piece):
                    (asked if query else shards).setdefault(length, []).append((ids, found))
                    if not query and sum(map(len, (i for i, _ in shards[length]))) * max(length, 1) >= SHARD:
                        take(length)
            for length in list(shards):
                take(length)
            for b in best.values():
                query, place = np.nonzero(b.score > NOTHING)
                yield pa.RecordBatch.from_arrays([pa.array(b.ids[query]), pa.array(b.match[query, place]), pa.array(b.score[query, place])],
                                                 ["query_id", "vec_id", "score"])

    def runs(batch: pa.RecordBatch) -> list[tuple[int, int]]:
        """Where the rows of one task and side lie in a batch."""
        key = batch.column("task").to_numpy() * 2 + batch.column("side").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(key)) + 1).tolist(), len(key)]
        return [(low, high) for low, high in zip(cuts, cuts[1:]) if high > low]

    found = dealt.repartition(parts * blocks, "task").sortWithinPartitions("task", "side").mapInArrow(search, MATCHES)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
