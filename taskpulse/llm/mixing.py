"""Mix sources to target weights by fixed-length blocks.

The words of each source, in ``doc_id`` order, are cut into blocks of equal
length. The plan gives every output shard its number of blocks per source, by
chance but so that each source meets its target in total. A source's slots run
through a pseudorandom permutation of its block numbers, pass after pass, so
no block comes a second time before all have come once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskpulse.llm.shared import stored, with_running_total

BLOCK_WORDS = 128
SHARD_SLOTS = 1 << 20
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@dataclass
class Source:
    name: str | None
    size: int
    target: float = 0.0
    blocks: int = 0
    slots: int = 0


def share_out(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Divide ``total`` by weight, where nobody gets over ``most`` times their
    size; what is left over goes to the others, again by weight."""
    found, free = [0.0] * len(sizes), [i for i, size in enumerate(sizes) if size]
    while free:
        unit = total / sum(weights[i] for i in free)
        full = [i for i in free if weights[i] * unit > most * sizes[i]]
        for i in full or free:
            found[i] = most * sizes[i] if full else weights[i] * unit
            total -= found[i]
        free = [i for i in free if i not in set(full)] if full else []
    return found


def permuted(index: np.ndarray, count: int, key: str) -> np.ndarray:
    """The place of each of ``index`` (below ``count``) in a pseudorandom
    permutation: a keyed Feistel network on just enough bits, repeated for
    numbers that leave the range."""
    half = max(1, (max(count - 1, 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    keys = np.frombuffer(hashlib.sha256(key.encode()).digest(), np.uint64)
    found, out = index.astype(np.uint64), np.ones(len(index), bool)
    while out.any():
        left, right = found[out] >> np.uint64(half), found[out] & low
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(29))) >> np.uint64(17) & low)
        found[out] = left << np.uint64(half) | right
        out = found >= count
    return found.astype(np.int64)


def plan_mix(sources: list[Source], seed: int, shard_slots: int = SHARD_SLOTS) -> list[tuple[int, int, int, int]]:
    """Rows (shard, source, first slot, slots). The counts of a shard are a
    multinomial draw, given that every source uses up exactly its slots."""
    random, left, plan, shard = np.random.default_rng(seed), np.array([s.slots for s in sources], np.int64), [], 0
    while left.sum():
        drawn = random.multivariate_hypergeometric(left, min(shard_slots, int(left.sum())), method="marginals")
        plan += [(shard, i, sources[i].slots - int(left[i]), int(n)) for i, n in enumerate(drawn) if n]
        left, shard = left - drawn, shard + 1
    return plan


@dataclass
class Mix:
    sizes: DataFrame  # doc_id, source, size, _source (number), first (word of the source)
    sources: list[Source]
    slots: DataFrame  # shard, _source, block, turn (0 for the first use of a block)
    pieces: DataFrame  # doc_id, _source, block, low, high (words of the document)


def mix_blocks(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total: float = 1.5, most: float = 2.0,
               seed: int = 11, block_words: int = BLOCK_WORDS) -> Mix:
    """Plan a mix of ``total`` times all words. Sources in code-point order,
    null last, take ``weights`` in turn; none gives over ``most`` times its
    words. Texts without words (or null) have no blocks. The driver holds one
    row per source, as the weights themselves do."""
    words = F.filter(F.split(F.coalesce("text", F.lit("")), "[ \t\n\x0b\f\r]+"), lambda w: w != "")
    sizes = stored(docs.select("doc_id", "source", F.size(words).cast("long").alias("size")), "document-sizes")
    found = sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()
    sources = [Source(r["source"], r["size"]) for r in sorted(found, key=lambda r: (r["source"] is None, r["source"]))]
    share = share_out([s.size for s in sources], [weights[i % len(weights)] for i in range(len(sources))],
                      total * sum(s.size for s in sources), most)
    for source, target in zip(sources, share):
        source.target = target
        source.blocks = -(-source.size // block_words)
        source.slots = min(round(target / source.size * source.blocks), int(most * source.blocks)) if source.size else 0

    spark = docs.sparkSession
    numbers = spark.createDataFrame([(i, s.name, s.size, s.target) for i, s in enumerate(sources)],
                                    "_source int, _name string, source_size long, target double")
    sizes = sizes.join(F.broadcast(numbers), F.col("source").eqNullSafe(F.col("_name"))).drop("_name")
    sizes = stored(with_running_total(stored(sizes, "sized"), "doc_id", "size", "first", group="_source"), "placed")

    blocks, names = [s.blocks for s in sources], [f"{seed} {s.name!r}" for s in sources]

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                i = row["_source"]
                for low in range(row["first"], row["first"] + row["n"], 1 << 18):
                    slot = np.arange(low, min(low + (1 << 18), row["first"] + row["n"]))
                    turn, block = slot // blocks[i], slot % blocks[i]
                    for t in np.unique(turn):
                        block[turn == t] = permuted(block[turn == t], blocks[i], f"{names[i]} {t}")
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(slot), row["shard"], np.int32)), pa.array(np.full(len(slot), i, np.int32)),
                         pa.array(block), pa.array(turn.astype(np.int32))], ["shard", "_source", "block", "turn"])

    plan = spark.createDataFrame(plan_mix(sources, seed), "shard int, _source int, first long, n long")
    drawn = plan.repartition("shard", "_source").mapInArrow(slots, "shard int, _source int, block long, turn int")
    last = F.expr(f"(first + size - 1) div {block_words}")
    pieces = sizes.where("size > 0").withColumn("block", F.explode(F.sequence(F.expr(f"first div {block_words}"), last)))
    start = F.col("block") * block_words - F.col("first")
    pieces = pieces.select("doc_id", "_source", "block", F.greatest(start, F.lit(0)).alias("low"),
                           F.least(start + block_words, F.col("size")).alias("high"))
    return Mix(sizes, sources, drawn, pieces)


def taken_words(docs: DataFrame, **settings) -> DataFrame:
    """Per document its ``size``, its source's ``source_size`` and ``target``,
    and how many words the mix takes of it, repeats counted."""
    mix = mix_blocks(docs, **settings)
    uses = mix.slots.groupBy("_source", "block").agg(F.count("*").alias("uses"))
    taken = (mix.pieces.join(uses, ["_source", "block"]).groupBy("doc_id")
             .agg(F.sum((F.col("high") - F.col("low")) * F.col("uses")).alias("taken")).withColumnRenamed("doc_id", "_id"))
    return mix.sizes.join(taken, F.col("doc_id") == F.col("_id"), "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix as documents with the columns of ``docs``: a row for each time
    that a document is used, whose text is the words taken that time. A text
    taken whole is unchanged; of others, each run of words keeps its own white
    space, and runs are joined by a line end. Other columns stay as they are,
    but for ``n_chars``."""
    mix = mix_blocks(docs, **settings)
    used = mix.pieces.join(mix.slots.drop("shard"), ["_source", "block"]).groupBy("doc_id", "turn").agg(
        F.array_sort(F.collect_list(F.struct("low", "high"))).alias("_runs"))
    parts = used.groupBy(F.col("doc_id").alias("_id")).agg(F.array_sort(F.collect_list("_runs")).alias("_parts"))
    sized = mix.sizes.select(F.col("doc_id").alias("_of"), F.col("size").alias("_size"))
    rows = docs.join(parts.join(sized, F.col("_id") == F.col("_of")), F.col("doc_id") == F.col("_id")).drop("_id", "_of")
    names = docs.columns

    def cut(text: str, runs: list[dict], size: int) -> str:
        joined: list[list[int]] = []
        for run in runs:
            if joined and joined[-1][1] == run["low"]:
                joined[-1][1] = run["high"]
            else:
                joined.append([run["low"], run["high"]])
        if joined == [[0, size]]:
            return text
        spans = [m.span() for m in WORD.finditer(text)]
        return "\n".join(text[spans[low][0]:spans[high - 1][1]] for low, high in joined)

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = zip(batch.column("text").to_pylist(), batch.column("_parts").to_pylist(), batch.column("_size").to_pylist())
            made = [(i, cut(text, runs, size)) for i, (text, parts, size) in enumerate(given) for runs in parts]
            row, text = pa.array([i for i, _ in made], pa.int64()), pa.array([t for _, t in made], pa.string())
            yield pa.RecordBatch.from_arrays([text if c == "text" else batch.column(c).take(row) for c in names], names)

    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    mixed = rows.select(*names, "_parts", "_size").mapInArrow(texts, ddl)
    return mixed.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in names else mixed
