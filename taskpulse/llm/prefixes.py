"""The prefix trie of conversations: what they share from their first turn on.

Conversations are sorted by their turns, so those that share a prefix stand
side by side, and the common prefix of two neighbours is the deepest node they
share. Each task takes a range of the sorted conversations and goes through its
neighbours in order of falling depth, joining them by union-find: each union
makes a node, or adds a branch to one.

Nodes on the path to a neighbouring range lie in several tasks. They leave a task
contracted to one row each, and rows of the same node are then added up. Every
figure of a node is a sum over its conversations, provided that a node which
several ranges share counts as new in the first of them only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskpulse.llm.repeats import shared_prefix
from taskpulse.llm.shared import order_bucket, stored
from taskpulse.llm.similarity import whole_groups

#: Bytes of a turn in the sort key of a conversation.
TURN = 16
NOBODY = hashlib.sha256().hexdigest()
WORDS = r"[^\x20\x09-\x0D]+"
NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "ends_sha256 string, part int, node binary, above binary")


@dataclass(eq=False)
class Node:
    """A node where conversations end or part, with the sums below it."""

    depth: int
    low: int  # first and last of its conversations
    high: int
    convs: int = 0
    least: int = 2**63 - 1
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: str | None = None


class Forest:
    """The trie over one range of sorted, different conversations."""

    def __init__(self, keys: list[bytes], before: bytes | None, after: bytes | None):
        self.keys = keys
        common = lambda a, b: shared_prefix(a, b, 0) // TURN
        self.shared = [common(a, b) for a, b in zip(keys, keys[1:])]
        #: Depth down to which the ranges before and after have the same nodes; -1 if there is none.
        self.left = -1 if before is None else common(before, keys[0])
        self.right = -1 if after is None else common(keys[-1], after)
        self.rows: list[tuple[Node, int, int, int, Node | None]] = []  # node, depth, children, saved, parent

    def close(self, node: Node, parent: Node | None, words: np.ndarray) -> None:
        """Write a finished node and the turns between it and its parent."""
        children = node.children
        for depth in range(node.depth, parent.depth if parent else -1, -1):
            new = not (node.low == 0 and depth <= self.left)
            node.saved += (node.convs - new) * int(words[depth - 1]) if depth else 0
            self.rows.append((node, depth, children, node.saved, parent if parent and depth == parent.depth + 1 else node))
            children = int(new)
        if parent:
            parent.convs += node.convs
            parent.least = min(parent.least, node.least)
            parent.children += children
            parent.leaves += node.leaves
            parent.saved += node.saved
            parent.high = max(parent.high, node.high)

    def build(self, words: list[np.ndarray], copies: list[int], least: list[int], ends: list[str]) -> None:
        last = len(self.keys) - 1
        top = [Node(len(key) // TURN, i, i, copies[i], least[i], ends=ends[i]) for i, key in enumerate(self.keys)]
        for node, following in zip(top, [*self.shared, self.right]):
            node.leaves = int(following < node.depth)  # else the next conversation goes on from here
        root = list(range(len(top)))

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = i = root[root[i]]
            return i

        for i in np.argsort(-np.array(self.shared, np.int64), kind="stable").tolist():
            one, other = find(i), find(i + 1)
            parent = top[one]
            if parent.depth > self.shared[i]:
                parent = Node(self.shared[i], top[one].low, top[one].high)
                self.close(top[one], parent, words[top[one].low])
            self.close(top[other], parent, words[top[other].low])
            root[other], top[one] = one, parent
        whole = top[find(last)]
        if whole.depth:
            below, whole = whole, Node(0, 0, last)
            self.close(below, whole, words[0])
        self.close(whole, None, words[0])

    def prefixes(self, key: bytes, depth: int) -> list[bytes]:
        """A digest of each prefix of a conversation, down to ``depth``."""
        digest, found = xxhash.xxh3_128(), []
        for d in range(depth + 1):
            found.append(digest.digest())
            digest.update(key[TURN * d:TURN * (d + 1)])
        return found

    def nodes(self, part: int) -> pa.RecordBatch:
        """All nodes as rows. A node that other ranges have, too, is named by the
        digest of its prefix, and so is a parent of that kind."""
        first, last = self.prefixes(self.keys[0], self.left), self.prefixes(self.keys[-1], self.right)

        def name(node: Node, depth: int) -> bytes | None:
            if node.low == 0 and depth <= self.left:
                return first[depth]
            return last[depth] if node.high == len(self.keys) - 1 and depth <= self.right else None

        out = []
        for node, depth, children, saved, parent in self.rows:
            above = name(parent, depth - 1) if depth else None
            ends = node.ends if depth == node.depth else None
            out.append((node.least, depth, parent.least if depth and above is None else None, node.convs, children, node.leaves, saved,
                        ends, part, name(node, depth), above))
        types = [pa.int64()] * 7 + [pa.string(), pa.int32(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], [x.split()[0] for x in NODES.split(", ")])


def sequences(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per conversation its turns as one sort key, and their numbers of words."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col("turn"), F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")).alias("digest"),
                    F.regexp_count(text, F.lit(WORDS)).alias("words"))
    own = turns.select("conv_id", turn.alias("t")).unionByName(conversations.select("conv_id", F.lit(None).alias("t")))
    own = own.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return own.select("conv_id", F.unhex(F.array_join("t.digest", "")).alias("key"), F.col("t.words").alias("words"))


def distinct_sequences(convs: DataFrame) -> DataFrame:
    """The different sequences, how many conversations have each, the smallest
    of these, and the SHA-256 of all their ids. The ids of a common sequence are
    joined in many parts; one task then hashes the parts one after another, as
    that hash asks."""
    parts = convs.withColumn("bucket", order_bucket(convs, "conv_id")).groupBy("key", "bucket").agg(
        F.first("words").alias("words"), F.count("*").alias("copies"), F.min("conv_id").alias("least"),
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "words", "copies", "least", "ends"]
        held = None
        for batch in batches:
            out = []
            for row in zip(*(batch.column(c).to_pylist() for c in ("key", "words", "copies", "least", "ids"))):
                if held and held[0] == row[0]:
                    held[2] += row[2]
                    held[4].update(b"," + row[4].encode())
                    continue
                if held:
                    out.append((*held[:4], held[4].hexdigest()))
                held = [*row[:4], hashlib.sha256(row[4].encode())]
            yield _sequence_rows(out, names)
        if held:
            yield _sequence_rows([(*held[:4], held[4].hexdigest())], names)

    return parts.repartition("key").sortWithinPartitions("key", "bucket").mapInArrow(
        hashed, "key binary, words array<int>, copies long, least long, ends string")


def _sequence_rows(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    types = (pa.binary(), pa.list_(pa.int32()), pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)], names)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per different prefix of the conversations in ``turns`` (``conv_id``,
    ``turn``, ``role``, ``text``), from the empty one at depth 0 on.

    ``conversations`` names further ones, by ``conv_id``, that may have no turn.
    Columns: ``conv_id``, the smallest conversation with this prefix, which with
    ``depth`` identifies it; ``parent_conv_id``, that of the prefix one turn
    shorter; ``n_convs`` that have it; ``n_children``, the prefixes one turn
    longer; ``n_leaves``, those in its subtree that no conversation goes on from;
    ``saved_tokens``, the words that need not be computed again when
    conversations share their prefixes, over its subtree; ``ends_sha256`` of the
    ascending, comma-joined ids of the conversations that end here.

    Turns without a number come first, and equal numbers follow a digest of role
    and text; repeated rows are turns of their own. Null roles and texts are
    empty. Rows without ``conv_id`` are left out. An empty table gives no rows. A
    conversation is one record: 16 bytes and a count for each turn."""
    conversations = turns.limit(0) if conversations is None else conversations
    distinct = distinct_sequences(stored(sequences(turns, conversations), "conversations"))
    ranges = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The range of each row is written down: drawn anew, the bounds could differ.
    dealt = stored(distinct.repartitionByRange(ranges, "key").withColumn("part", F.spark_partition_id()), "sorted-conversations")
    ends = dealt.groupBy("part").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    order = Window.orderBy("part")  # one row per range
    ends = ends.select("part", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    guards = ends.select("part", F.explode(F.array(
        F.struct(F.lit(-1).alias("side"), F.col("before").alias("key")), F.struct(F.lit(1).alias("side"), F.col("after").alias("key")))).alias("g"))
    rows = dealt.withColumn("side", F.lit(0)).unionByName(guards.select("part", "g.*").where("key is not null"), allowMissingColumns=True)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 1):
            for part in np.unique(table["task"].to_numpy()).tolist():
                some = table.filter(pa.compute.equal(table["task"], part))
                side, keys = some["side"].to_numpy(), some["key"].to_pylist()
                low, high = np.searchsorted(side, [0, 1])
                forest = Forest(keys[low:high], *(x[0] if x else None for x in (keys[:low], keys[high:])))
                own = some.slice(low, high - low)
                words = own["words"].combine_chunks()
                at, flat = words.offsets.to_numpy(), words.values.to_numpy(zero_copy_only=False)
                forest.build([flat[a:b] for a, b in zip(at, at[1:])], *(own[c].to_pylist() for c in ("copies", "least", "ends")))
                yield forest.nodes(part)

    found = rows.withColumnRenamed("part", "task").repartition(ranges, "task").sortWithinPartitions("task", "side", "key").mapInArrow(build, NODES)
    found = stored(found, "nodes")
    split = found.where("node is not null")
    merged = split.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")], F.max("ends_sha256").alias("ends_sha256"),
        F.min_by(F.struct("part", "above"), "part").alias("p")).select("*", "p.part", "p.above").drop("p")
    # Children find a split parent by its name and their own range, so the children of a common one spread over the ranges.
    parents = split.select("part", "node").join(merged.select("node", "conv_id"), "node").select(
        F.col("part").alias("_part"), F.col("node").alias("_node"), F.col("conv_id").alias("_parent"))
    nodes = found.where("node is null").unionByName(merged)
    nodes = nodes.join(parents, (F.col("part") == F.col("_part")) & (F.col("above") == F.col("_node")), "left")
    return nodes.select("conv_id", "depth", F.coalesce("parent_conv_id", "_parent").alias("parent_conv_id"), "n_convs", "n_children",
                        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NOBODY)).alias("ends_sha256"))
