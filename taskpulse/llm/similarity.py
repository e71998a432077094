"""Exact Jaccard join of documents on word n-grams, in a metric space.

One less the Jaccard similarity is a distance, so the triangle inequality tells
which documents cannot be near each other:

1. Single shingles are the first pivots. Two documents that link share one of
   the first few shingles of each, in an order that puts common ones last;
   documents are copied to the regions of those shingles only. Counts of
   shingles in hash cells are further pivots: their differences never exceed
   the number of shingles that two documents do not share.
2. What passes is joined to islands. Within an island, documents are pivots:
   everyone belongs to the nearest one, and also visits the regions in which a
   document within the threshold may be at home. Regions are split in the same
   way until they are small, and joined exactly.

Large regions and islands are dealt to several tasks in blocks, so that each
pair still meets once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskpulse.llm.components import connected, smallest_reachable
from taskpulse.llm.encoding import blocks, offsets_of
from taskpulse.llm.hashing import run_hashes, text_bytes, word_hashes
from taskpulse.llm.shared import stored

#: Cells of a small document; larger ones have twice as many, and so on, at
#: least one for ``PER_CELL`` shingles, as else chance would hide differences.
CELLS = 64
PER_CELL = 20
BUCKETS = 1 << 16
#: Members of a region, and of an island, that form one block.
REGION_BLOCK = 4096
ISLAND_BLOCK = 1024
#: Pairs that a task holds before it keeps only the groups they form.
PAIRS = 1 << 19
#: Members that are joined pair by pair, without further pivots.
SMALL = 64


def common_levels(docs: DataFrame, words: int) -> np.ndarray:
    """How common the shingles of each of ``BUCKETS`` hash classes are over all
    documents: 0 for usual, then one more for each doubling."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in blocks(batches, most=1 << 20):
            found, _ = run_hashes(*word_hashes(*text_bytes(batch.column("text")), fold=True), words)
            total += np.bincount((found >> np.uint64(4) & np.uint64(BUCKETS - 1)).astype(np.int64), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS, dtype=np.int32)), pa.array(total)], ["class", "n"])

    found = docs.select("text").mapInArrow(counts, "class int, n long").groupBy("class").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(BUCKETS)
    total[found["class"]] = found["n"]
    usual = np.median(total)
    excess = (total - usual) / (8 * np.sqrt(usual) + 50)
    return np.clip(np.floor(np.log2(np.maximum(excess, 0.5))) + 1, 0, 15).astype(np.uint64)


def shingle_sets(texts: pa.Array, words: int, levels: np.ndarray) -> Iterator[np.ndarray]:
    """The shingles of each text as ascending numbers, the common ones last."""
    found, at = run_hashes(*word_hashes(*text_bytes(texts), fold=True), words)
    found = found >> np.uint64(4)
    found |= levels[(found & np.uint64(BUCKETS - 1)).astype(np.int64)] << np.uint64(60)
    for low, high in zip(at, at[1:]):
        yield np.unique(found[low:high])


def cell_count(size: int) -> int:
    return CELLS << max(0, (size - 1) // (CELLS * PER_CELL)).bit_length()


def describe_sets(docs: DataFrame, words: int, percent: int, levels: np.ndarray) -> DataFrame:
    """Per document the size and a digest of its set, the shingles whose
    regions it visits, and its counts per cell."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, most=1 << 20):
            sizes, digests, first, cells = [], [], [], []
            for s in shingle_sets(batch.column("text"), words, levels):
                sizes.append(len(s))
                digests.append(xxhash.xxh3_128_digest(s.tobytes()))
                first.append(s[:len(s) + 1 - -(-percent * len(s) // 100)] if len(s) else s)
                count = cell_count(len(s))
                count = np.bincount((s & np.uint64(count - 1)).astype(np.int64), minlength=count)
                cells.append(np.minimum(count, 255).astype(np.uint8).tobytes())
            lists = pa.ListArray.from_arrays(pa.array(offsets_of(np.array([len(x) for x in first])), pa.int32()),
                                             pa.array(np.concatenate(first).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), lists, pa.array(cells, pa.binary())],
                ["doc_id", "n_shingles", "digest", "pivots", "cells"])

    return docs.select("doc_id", "text").mapInArrow(
        rows, "doc_id long, n_shingles long, digest binary, pivots array<long>, cells binary")


def in_blocks(members: DataFrame, group: str, size: str, most: int) -> DataFrame:
    """Deal groups of over ``most`` members out: ``side`` is a member's own
    block, and it goes to the tasks of all pairs (``low``, ``high``) of that
    block with another one or itself. Small groups are one block."""
    count = F.ceil(F.col(size) / most).cast("int")
    members = members.withColumn("side", F.pmod(F.xxhash64("doc_id"), count).cast("int"))
    members = members.withColumn("_other", F.explode(F.sequence(F.lit(0), count - 1)))
    return members.withColumns({"low": F.least("side", "_other"), "high": F.greatest("side", "_other")}).drop("_other", size).withColumn(
        "task", F.xxhash64(group, "low", "high"))


def whole_groups(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    """Tables of complete groups (rows with equal ``task``, which are side by
    side) of about ``most`` rows; a larger group is a table of its own."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= most:
            table = pa.Table.from_batches(held).combine_chunks()
            task = table["task"].to_numpy()
            cut = int(np.searchsorted(np.arange(len(task)), np.flatnonzero(task != task[-1]).max(initial=-1) + 1))
            if cut:
                yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def most_apart(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Shingles that two linked sets of these sizes have on one side only, at most."""
    return a + b - 2 * -(-percent * (a + b) // (100 + percent))


class CellCounts:
    """Counts per cell of many documents, compared at the coarser of two."""

    def __init__(self, cells: list[bytes]):
        self.width = np.array([len(c) for c in cells])
        self.place, self.counts = {}, {}
        read = lambda rows, width: np.frombuffer(b"".join([cells[i] for i in rows]), np.uint8).reshape(-1, width).astype(np.int16)
        for width in np.unique(self.width).tolist():
            own, finer = np.flatnonzero(self.width == width), np.flatnonzero(self.width == 2 * width)
            folded = read(finer, 2 * width)
            folded = np.minimum(folded[:, :width] + folded[:, width:], 255)
            self.counts[width] = np.concatenate([read(own, width), folded])
            self.place[width] = np.zeros(len(cells), np.int64)
            self.place[width][np.concatenate([own, finer])] = np.arange(len(own) + len(finer))

    def apart(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """For pairs of documents (their cells differ by one doubling at most)
        a number of shingles that only one of the two has, at least."""
        width, found = np.minimum(self.width[x], self.width[y]), np.zeros(len(x), np.int64)
        for w in np.unique(width).tolist():
            some = np.flatnonzero(width == w)
            for part in np.array_split(some, len(some) * w // (1 << 22) + 1):
                found[part] = np.abs(self.counts[w][self.place[w][x[part]]] - self.counts[w][self.place[w][y[part]]]).sum(1)
        return found


def shared_regions(sets: DataFrame) -> DataFrame:
    """The regions of single shingles that at least two documents visit
    (``doc_id, region, members``). Near copies visit many together: regions with
    the same visitors are one, so each such pair is compared once."""
    visitors = Window.partitionBy("pivot")
    low, high = F.min("doc_id").over(visitors), F.max("doc_id").over(visitors)
    visits = sets.select("doc_id", F.explode("pivots").alias("pivot")).withColumns({
        "members": F.count("*").over(visitors), "low": low, "high": high, "mark": F.bit_xor(F.xxhash64("doc_id")).over(visitors)})
    return visits.where("low < high").select("doc_id", F.xxhash64("members", "low", "high", "mark").alias("region"), "members").repartition(
        "doc_id").distinct()


def find_islands(sets: DataFrame, percent: int) -> DataFrame:
    """Documents (``node``) that may link with others, by island (``root``)."""
    members = in_blocks(shared_regions(sets), "region", "members", REGION_BLOCK).join(sets.select("doc_id", "n_shingles", "cells"), "doc_id")

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 1 << 16):
            task, ids, size = (table[c].to_numpy() for c in ("task", "doc_id", "n_shingles"))
            cells = CellCounts(table["cells"].to_pylist())
            side, split = table["side"].to_numpy(), table["low"].to_numpy() != table["high"].to_numpy()
            one, other, rows, step, held = [], [], np.arange(len(ids)), 1, 0
            while len(rows):
                rows = rows[rows + step < len(ids)]
                twin = rows + step
                rows = rows[(task[rows] == task[twin]) & (100 * size[rows] >= percent * size[twin])]
                twin = rows + step
                for k in range(0, len(rows), 1 << 16):
                    x, y = rows[k:k + (1 << 16)], twin[k:k + (1 << 16)]
                    good = (cells.apart(x, y) <= most_apart(size[x], size[y], percent)) & (~split[x] | (side[x] != side[y]))
                    one.append(x[good])
                    other.append(y[good])
                    held += int(good.sum())
                    if held > PAIRS:  # what they connect says as much as the pairs
                        label = smallest_reachable(np.concatenate(one), np.concatenate(other), len(ids))
                        moved = np.flatnonzero(label != np.arange(len(ids)))
                        one, other, held = [moved], [label[moved]], 0
                step += 1
            names, place = np.unique(ids, return_inverse=True)
            label = smallest_reachable(place[np.concatenate([*one, []]).astype(int)], place[np.concatenate([*other, []]).astype(int)], len(names))
            moved = np.flatnonzero(label != np.arange(len(names)))
            yield pa.RecordBatch.from_arrays([pa.array(names[moved]), pa.array(names[label[moved]])], ["a", "b"])

    ordered = members.repartition("task").sortWithinPartitions("task", "n_shingles")
    return connected(ordered.mapInArrow(near, "a long, b long"))


def pair_intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of each pair of sets."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for low in range(0, int(column.max(initial=-1)) + 1, 2048):
        part = slice(*np.searchsorted(column, [low, low + 2048]))
        has = np.zeros((len(sets), 2048), np.float32)
        has[row[part], column[part] - low] = 1
        common += has @ has.T
    return common.astype(np.int32)


def metric_join(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All ordered pairs (i, j) of different sets that link, each once."""
    size = np.array([len(s) for s in sets], np.int32)
    reach, found = 2 * (1 - percent / 100) + 1e-9, []
    open_regions = [(np.arange(len(sets)), np.ones(len(sets), bool))]  # members, and who is at home
    while open_regions:
        members, home = open_regions.pop()
        regions = []
        if len(members) > SMALL:
            pivots = members[np.linspace(0, len(members) - 1, 8).astype(int)]
            flat, at = np.concatenate([sets[i] for i in members]), offsets_of(size[members])[:-1]
            shared = np.stack([np.add.reduceat(np.isin(flat, sets[p]), at, dtype=np.int64) for p in pivots], 1)
            distance = 1 - shared / (size[members][:, None] + size[pivots] - shared)
            nearest = distance.argmin(1)
            visits = distance <= distance.min(1, keepdims=True) + reach
            regions = [(members[visits[:, r]], (home & (nearest == r))[visits[:, r]]) for r in range(len(pivots))]
            regions = [(m, h) for m, h in regions if h.any()]
        if regions and sum(len(m) ** 2 for m, _ in regions) < 0.7 * len(members) ** 2:
            open_regions += regions
            continue
        common = pair_intersections([sets[i] for i in members])
        linked = 100 * common >= percent * (size[members][:, None] + size[members] - common)
        np.fill_diagonal(linked, False)
        one, other = np.nonzero(linked & home[:, None])
        found.append((members[one], members[other]))
    return tuple(np.concatenate(x) for x in zip(*found))


def jaccard_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document (``doc_id`` unique) the size of its shingle set
    (``n_shingles``), how many others it links with (``n_links``) and the
    smallest ``doc_id`` that it reaches by links (``component_id``).

    Two documents link when 100 * shared >= ``percent`` * all of their distinct
    shingles of ``words`` words, A-Z in lower case. A text of fewer words is
    one shingle; null, empty and blank texts have none and link with nothing."""
    levels = common_levels(docs, words)
    found = stored(describe_sets(docs, words, percent, levels), "shingle-sets")
    texts = found.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("one"), F.count("*").alias("copies"), F.max("n_shingles").alias("shingles"))
    texts = stored(texts, "distinct-sets")
    # The few further copies are named, not the many first ones: the long rows then seldom need a shuffle.
    filled = found.where("n_shingles > 0 and doc_id is not null")
    copies = filled.select("doc_id").join(texts.select(F.col("one").alias("doc_id")), "doc_id", "left_anti")
    ones = filled.join(stored(copies, "further-copies"), "doc_id", "left_anti")
    islands = find_islands(ones, percent)
    islands = islands.unionByName(islands.select(F.col("root").alias("node"), "root").distinct())
    islands = islands.join(texts.select(F.col("one").alias("node"), "copies", "shingles"), "node")
    # A document of many shingles weighs as several members.
    sizes = islands.groupBy("root").agg(F.sum(F.ceil(F.col("shingles") / 1024)).alias("members"))
    islands = stored(islands.join(sizes, "root").drop("shingles").withColumnRenamed("node", "doc_id"), "islands")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 1 << 9):
            sets = list(shingle_sets(table["text"].combine_chunks(), words, levels))
            task, ids, copies, side = (table[c].to_numpy() for c in ("task", "doc_id", "copies", "side"))
            split = table["low"].to_numpy() != table["high"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(task)) + 1), len(task)]
            for low, high in zip(cuts, cuts[1:]):
                one, other = (x + low for x in metric_join(sets[low:high], percent))
                if split[low]:
                    one, other = one[side[one] != side[other]], other[side[one] != side[other]]
                order = np.argsort(ids[low:high])
                place = np.argsort(order)
                label = smallest_reachable(place[one - low], place[other - low], high - low)
                links = np.bincount(one - low, copies[other], high - low).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(ids[low:high]), pa.array(ids[low:high][order][label[place]]), pa.array(links)],
                                                 ["node", "root", "links"])

    # Islands grow with the corpus, so their texts meet them in a shuffle at every size.
    dealt = in_blocks(islands, "root", "members", ISLAND_BLOCK).hint("merge")
    # Most texts are on no island and stay where they are.
    members = docs.select("doc_id", "text").join(islands.select("doc_id"), "doc_id", "left_semi").join(dealt, "doc_id")
    joined = members.repartition("task").sortWithinPartitions("task").mapInArrow(join, "node long, root long, links long")
    joined = stored(joined, "joined")
    if islands.where(F.col("members") > ISLAND_BLOCK).isEmpty():
        roots = joined.select("node", "root")
    else:
        roots = connected(joined.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = joined.groupBy("node").agg(F.sum("links").alias("links"))
    texts = (texts.join(roots.withColumnRenamed("node", "one"), "one", "left")
             .join(links.withColumnRenamed("node", "one"), "one", "left")
             .select("digest", F.coalesce("root", "one").alias("_root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("_links")))
    return found.select("doc_id", "n_shingles", "digest").join(texts, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("_links", F.lit(0)).alias("n_links"), F.coalesce("_root", "doc_id").alias("component_id"))
