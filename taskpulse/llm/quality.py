"""Quality classifier: a factorisation machine.

Features are the hashed words of a text, statistics of its structure and, if
named, numeric columns of its row. Every pair of features has an interaction,
given by the product of their low-rank factors; the sum over all pairs takes
linear time, as half of the squared sum less the sum of squares.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskpulse.llm.encoding import blocks, offsets_of
from taskpulse.llm.hashing import text_bytes, word_hashes

BUCKETS = 1 << 15
FACTORS = 8
#: Labelled rows that a model learns from at most; the choice is by hash.
SAMPLE = 12_000
STATISTICS = 9
#: Columns of documents that tell of their quality.
METADATA = ("n_chars",)
#: Whether a byte is a capital, digit, symbol, loud mark, pause or line end.
CLASSES = np.array([np.isin(np.arange(256), list(kind)) for kind in (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>=_~^@\\{}[]", b"!?", b".,;:", b"\n")])


@dataclass
class Features:
    """Sparse rows: features ``index`` with ``value``, rows beginning at ``at``."""

    at: np.ndarray
    index: np.ndarray
    value: np.ndarray


def features(texts: pa.Array, metadata: list[np.ndarray]) -> Features:
    """The features of each text. Words count once, scaled to unit length."""
    data, at = text_bytes(texts)
    hashes, words = word_hashes(data, at, fold=True)
    n, chars = np.diff(words), np.diff(at)
    row = np.repeat(np.arange(len(n)), n)
    seen = np.unique(row * BUCKETS + (hashes % np.uint64(BUCKETS)).astype(np.int64))
    row, index = seen // BUCKETS, seen % BUCKETS
    distinct = np.bincount(row, minlength=len(n))
    marks = [np.diff(np.concatenate([[0], np.cumsum(kind[data])])[at]) for kind in CLASSES]
    per = np.maximum(n, 1)
    dense = [np.minimum(3 * m / per, 6) for m in marks] + [
        np.minimum(chars / per / 10, 2), np.log1p(n) / 10, distinct / per ** 0.75 / 2]
    dense += [np.nan_to_num(np.sign(m) * np.log1p(np.abs(m)) / 10) for m in metadata]
    width = len(dense) + 1  # the last one is always 1
    order = np.argsort(np.concatenate([row, np.repeat(np.arange(len(n)), width)]), kind="stable")
    fixed = np.tile(np.arange(BUCKETS, BUCKETS + width), len(n))
    values = np.column_stack([*dense, np.ones(len(n))]).ravel()
    return Features(offsets_of(distinct + width), np.concatenate([index, fixed])[order],
                    np.concatenate([1 / np.sqrt(distinct[row]), values])[order].astype(np.float32))


@dataclass
class FactorisationMachine:
    weights: np.ndarray  # one per feature
    factors: np.ndarray  # FACTORS per feature

    def score(self, x: Features) -> np.ndarray:
        """Probability of label 1 for each row."""
        linear = np.add.reduceat(self.weights[x.index] * x.value, x.at[:-1])
        parts = self.factors[x.index] * x.value[:, None]
        pairs = np.add.reduceat(parts, x.at[:-1]) ** 2 - np.add.reduceat(parts * parts, x.at[:-1])
        return 1 / (1 + np.exp(-np.clip(linear + pairs.sum(1) / 2, -30, 30)))

    @classmethod
    def fit(cls, rows: list[Features], labels: np.ndarray, count: int, steps: int = 1200, batch: int = 128,
            rate: float = 0.05) -> FactorisationMachine:
        """Stochastic gradient descent with a step size of its own for each
        weight; both labels weigh the same in total. ``rows`` have one row each.
        Without rows, every score is 0.5."""
        random = np.random.default_rng(7)
        both = np.zeros((count, FACTORS + 1), np.float32)
        both[:, 1:] = random.normal(0, 0.05, (count, FACTORS)) if len(rows) else 0
        history = np.full_like(both, 1e-4)
        weight = len(labels) / 2 / np.maximum(np.bincount(labels, minlength=2), 1)[labels]
        while steps > 0 and len(rows):
            order = random.permutation(len(rows))
            for k in range(0, len(order), batch):
                steps -= 1
                chosen = order[k:k + batch]
                some = [rows[i] for i in chosen]
                x = Features(offsets_of(np.array([len(r.index) for r in some])),
                             np.concatenate([r.index for r in some]), np.concatenate([r.value for r in some]))
                machine = cls(both[:, 0], both[:, 1:])
                error = np.repeat((machine.score(x) - labels[chosen]) * weight[chosen], np.diff(x.at))[:, None]
                parts = machine.factors[x.index] * x.value[:, None]
                sums = np.repeat(np.add.reduceat(parts, x.at[:-1]), np.diff(x.at), axis=0)
                slope = error * x.value[:, None] * np.column_stack([np.ones(len(x.index), np.float32), sums - parts])
                order_of = np.argsort(x.index, kind="stable")
                used, first = np.unique(x.index[order_of], return_index=True)
                total = np.add.reduceat(slope[order_of].astype(np.float32), first) / len(some)
                total += 1e-5 * both[used]
                history[used] += total ** 2
                both[used] -= rate * total / np.sqrt(history[used])
        return cls(both[:, 0].copy(), both[:, 1:].copy())


def train(docs: DataFrame, labels: DataFrame, label: str, metadata: tuple[str, ...] = (), sample: int = SAMPLE) -> FactorisationMachine:
    """Learn column ``label`` (0 or 1; others are passed over) of ``labels``
    from the texts with the same ``doc_id``. At most ``sample`` labelled rows,
    chosen by a hash of their id, come to the driver as features."""
    chosen = (labels.where(F.col(label).isin(0, 1)).select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(sample))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, most=1 << 20):
            x = features(batch.column("text"), [batch.column(f"_m{k}").to_numpy(zero_copy_only=False) for k in range(len(metadata))])
            at = pa.array(x.at, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id"), batch.column("_label"), pa.ListArray.from_arrays(at, pa.array(x.index, pa.int32())),
                 pa.ListArray.from_arrays(at, pa.array(x.value))], ["_id", "_label", "index", "value"])

    texts = docs.select("doc_id", "text", *[F.col(m).cast("double").alias(f"_m{k}") for k, m in enumerate(metadata)])
    found = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).drop("doc_id").mapInArrow(
        rows, "_id long, _label int, index array<int>, value array<float>").toArrow().sort_by("_id")
    one = [Features(np.array([0, len(i)]), i.values.to_numpy(), v.values.to_numpy()) for i, v in zip(found["index"], found["value"])]
    return FactorisationMachine.fit(one, found["_label"].to_numpy(), BUCKETS + STATISTICS + len(metadata) + 1)


def score(docs: DataFrame, model: FactorisationMachine, metadata: tuple[str, ...] = ()) -> DataFrame:
    """Add ``score``, the probability (0 to 1) of label 1, from the whole text.
    Null texts count as empty, null metadata as 0. All columns are kept but an
    earlier ``score``; an empty table gives no rows."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [c for c in docs.columns if c != "score"]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, most=1 << 20):
            more = [batch.column(f"_m{k}").to_numpy(zero_copy_only=False) for k in range(len(metadata))]
            found = shared.value.score(features(batch.column("text"), more)).astype(np.float64)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(found)], [*names, "score"])

    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*names).schema)
    return docs.select(*names, *[F.col(m).cast("double").alias(f"_m{k}") for k, m in enumerate(metadata)]).mapInArrow(
        scored, f"{ddl}, score double")


def held_out() -> Column:
    """Whether a document is set aside from training: one in five, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def classify(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """Train on the labelled documents that are not held out and score all of
    ``docs``: adds ``held_out``, ``score`` and ``predicted`` (1 from ``least``
    on). The columns ``METADATA`` are features, too, where ``docs`` has them. A
    null ``doc_id`` counts as not held out and is never labelled."""
    metadata = tuple(c for c in METADATA if c in docs.columns)
    model = train(docs, labels.where(~held_out()), "quality", metadata)
    return score(docs, model, metadata).withColumns({
        "held_out": F.coalesce(held_out(), F.lit(False)), "predicted": (F.col("score") >= least).cast("int")})
