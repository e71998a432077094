"""Remove byte strings that the corpus holds more than once.

Every byte covered by a string of a given length that also starts anywhere
else is removed. The search sorts suffixes, but only those that matter:

1. Each string of that length contains an anchor, the place of its smallest
   local hash; equal strings have it at the same offset. Only anchors whose
   next bytes, a gram of half the length, occur twice or more can lie in a
   repeated string.
2. Tasks sort the suffixes at these anchors and exchange the sorted runs
   front-coded: each suffix as the length of the prefix that it shares with
   the one before it, and the rest.
3. A loser tree merges the runs. It carries the shared prefix lengths along,
   so bytes known to be equal are never compared again.
4. Among neighbours that share at least a gram, the strings around the anchor
   are compared at every offset.

Grams at over ``COMMON`` anchors take no part in steps 2 to 4, as one task would
get all their surroundings. The strings around them are counted by their
digests, first in each task and then over all.

Passages of a number of words are found in the same way, by the fewest bytes
that so many words can have, and then compared word by word.
"""

from __future__ import annotations

import re
import struct
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskpulse.llm.encoding import blocks
from taskpulse.llm.hashing import STEP, mix, powers, text_bytes
from taskpulse.llm.shared import stored

LENGTH = 400
#: Anchors with equal grams that one task may compare.
COMMON = 4096
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
BYTE_VALUES = np.random.default_rng(30).integers(1, 2**63, 256, np.uint64)
HEAD = struct.Struct("<HHHIQQ")  # shared prefix, rest, left context, copies, context id


def gram_and_places(length: int) -> tuple[int, int]:
    """For strings of ``length`` bytes: the size of a gram, and the number of
    places where the anchor of a string may stand."""
    return length // 2, length - length // 2 + 1


def sliding_places(data: np.ndarray, places: int) -> np.ndarray:
    """For each start of ``places`` neighbouring positions, the position whose
    next eight bytes have the smallest hash (the first, if equal)."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray((len(data),), "<u8", padded.data, strides=(1,)).copy()
    keys = (mix(words) & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(data), dtype=np.uint64)
    rows = -(-len(keys) // places) + 1
    full = np.full(rows * places, np.iinfo(np.uint64).max, np.uint64)
    full[:len(keys)] = keys
    full = full.reshape(rows, places)
    ahead = np.minimum.accumulate(full, axis=1).ravel()
    behind = np.minimum.accumulate(full[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:len(keys)], ahead[places - 1:places - 1 + len(keys)])
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def anchors(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchors of all strings of ``length`` bytes within a text, as positions
    in ``data`` and as the numbers of their texts."""
    size = np.diff(at)
    text = np.repeat(np.arange(len(size)), np.maximum(size - length + 1, 0))
    if not len(text):
        return text, text
    counts = np.bincount(text, minlength=len(size))
    start = np.arange(len(text)) + np.repeat(at[:-1] - (np.cumsum(counts) - counts), counts)
    found = sliding_places(data, gram_and_places(length)[1])[start]
    new = np.concatenate([[True], (np.diff(found) != 0) | (np.diff(text) != 0)])
    return found[new], text[new]


def find_anchors(docs: DataFrame, length: int) -> DataFrame:
    """Per document its size, a digest of its text, and its anchors."""
    gram, _ = gram_and_places(length)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, most=1 << 20):
            data, at = text_bytes(batch.column("text"))
            found, text = anchors(data, at, length)
            raw = data.tobytes()
            grams = np.fromiter((xxhash.xxh3_64_intdigest(raw[a:a + gram]) for a in found.tolist()), np.uint64, len(found))
            lists = pa.array(np.searchsorted(text, np.arange(len(at))), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(at)),
                 pa.array([xxhash.xxh3_128_digest(raw[a:b]) for a, b in zip(at, at[1:])], pa.binary()),
                 pa.ListArray.from_arrays(lists, pa.array(found - at[text])),
                 pa.ListArray.from_arrays(lists, pa.array(grams.view(np.int64)))],
                ["doc_id", "n_bytes", "digest", "places", "grams"])

    return docs.select("doc_id", "text").mapInArrow(
        rows, "doc_id long, n_bytes long, digest binary, places array<long>, grams array<long>")


def shared_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, given that ``known`` bytes are equal."""
    end = min(len(a), len(b))
    if a[known:end] == b[known:end]:
        return end
    x = int.from_bytes(a[known:end], "big") ^ int.from_bytes(b[known:end], "big")
    return end - (x.bit_length() + 7) // 8


def front_coded(contexts: dict[int, tuple[bytes, bytes, int]]) -> bytes:
    """A sorted run of (suffix, left context, copies) by context id."""
    out, last = [], b""
    for key, (suffix, left, copies) in sorted(contexts.items(), key=lambda x: x[1][0]):
        same = shared_prefix(last, suffix, 0)
        out += [HEAD.pack(same, len(suffix) - same, len(left), copies, key >> 64, key & (2**64 - 1)), suffix[same:], left]
        last = suffix
    return b"".join(out)


def decoded(run: bytes) -> Iterator[tuple[bytes, int, tuple[int, int, bytes]]]:
    """Suffix, prefix shared with the one before, and (id, copies, left)."""
    at, last = 0, b""
    while at < len(run):
        same, rest, left, copies, high, low = HEAD.unpack_from(run, at)
        at += HEAD.size
        last = last[:same] + run[at:at + rest]
        yield last, same, (high << 64 | low, copies, run[at + rest:at + rest + left])
        at += rest + left


def merge_runs(runs: list[bytes]) -> Iterator[tuple[bytes, int, tuple[int, int, bytes]]]:
    """All suffixes of sorted runs in order, each with the length of the prefix
    that it shares with the one before.

    A loser tree: an inner node holds the run that lost there, and how much its
    suffix shares with the winner. Of two suffixes, the one that shares more
    with the last winner comes first; only equals are compared, from there on."""
    width = 1 << max(0, len(runs) - 1).bit_length()
    streams = [decoded(run) for run in runs]
    heads = [next(s, None) for s in streams] + [None] * (width - len(runs))
    shared = [0] * width
    losers = [0] * width

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's shared length is set to the winner's."""
        x, y = heads[a], heads[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        same = shared_prefix(x[0], y[0], shared[a])
        winner, loser = (a, b) if x[0][same:same + 1] <= y[0][same:same + 1] else (b, a)
        shared[loser] = same
        return winner, loser

    best = list(range(width)) if width > 1 else [0]
    level = width
    while level > 1:
        level //= 2
        for node in range(level):
            best[node], losers[level + node] = play(best[2 * node], best[2 * node + 1])
    winner = best[0]
    while heads[winner] is not None:
        suffix, _, value = heads[winner]
        yield suffix, shared[winner], value
        heads[winner] = next(streams[winner], None)
        shared[winner] = heads[winner][1] if heads[winner] else 0
        node = (width + winner) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def repeated_offsets(members: list[tuple[bytes, tuple[int, int, bytes]]], length: int) -> np.ndarray:
    """For contexts around equal grams: which of the strings of ``length`` bytes
    that contain the gram also occur elsewhere, first the one that begins leftmost."""
    _, places = gram_and_places(length)
    weights = powers(places - 1 + length)
    span = np.zeros((len(members), places - 1 + length), np.uint8)
    left, right = np.zeros(len(members), np.int64), np.zeros(len(members), np.int64)
    for i, (suffix, (_, _, before)) in enumerate(members):
        left[i], right[i] = len(before), len(suffix)
        span[i, places - 1 - len(before):places - 1 + len(suffix)] = np.frombuffer(before + suffix, np.uint8)
    strings = np.empty((places, len(members)), np.uint64)
    for k in range(0, len(members), 2048):
        sums = np.zeros((len(span[k:k + 2048]), span.shape[1] + 1), np.uint64)
        np.cumsum(BYTE_VALUES[span[k:k + 2048]] * weights, axis=1, out=sums[:, 1:])
        strings[:, k:k + 2048] = (sums[:, length:] - sums[:, :-length]).T
    back = places - 1 - np.arange(places)[:, None]
    whole = (left >= back) & (right >= length - back)
    # Places beyond the ends of a text get values that no other row has.
    strings = np.where(whole, strings, mix(np.arange(1, len(members) + 1, dtype=np.uint64)))
    order = np.argsort(strings, axis=1)
    ranked = np.take_along_axis(strings, order, axis=1)
    same = np.zeros((places, len(members) + 1), bool)
    same[:, 1:-1] = ranked[:, 1:] == ranked[:, :-1]
    twice = np.empty_like(whole)
    np.put_along_axis(twice, order, same[:, 1:] | same[:, :-1], axis=1)
    copies = np.array([copies for _, (_, copies, _) in members])
    return ((twice | (copies > 1)) & whole).T


def batch_of(ddl: str, **columns: list) -> pa.RecordBatch:
    """A batch with the columns of ``ddl``; those not given are null."""
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    kinds |= {f"array<{name}>": pa.list_(kind) for name, kind in kinds.items()}
    names, count = dict(part.split() for part in ddl.split(", ")), len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([pa.array(columns[n], kinds[k]) if n in columns else pa.nulls(count, kinds[k])
                                       for n, k in names.items()], list(names))


#: Rows of two kinds: where pieces of a document begin and end, and how often a
#: piece was seen, with one place of it.
PIECES = "doc_id long, starts array<long>, ends array<long>, piece binary, copies long, start long"


def counted(texts: list[tuple[int, bytes, np.ndarray, np.ndarray]]) -> dict[str, list]:
    """Columns ``piece``, ``copies``, ``doc_id`` and ``start`` of the different
    pieces of (id, text, starts, ends)."""
    seen: dict[bytes, list[int]] = {}
    for key, raw, starts, ends in texts:
        for a, b in zip(starts.tolist(), ends.tolist()):
            seen.setdefault(xxhash.xxh3_128_digest(raw[a:b]), [0, key, a])[0] += 1
    copies, keys, places = zip(*seen.values()) if seen else ((), (), ())
    return {"piece": list(seen), "copies": copies, "doc_id": keys, "start": places}


def find_contexts(docs: DataFrame, candidates: DataFrame, buckets: int, length: int) -> DataFrame:
    """Rows of three kinds: sorted runs of the contexts of candidate anchors
    (``bucket``, ``run``), the context ids of each document's anchors, and as
    pieces the strings whose anchors are in ``common``."""
    gram, before = gram_and_places(length)
    ddl = f"bucket int, run binary, places array<long>, ids array<binary>, {PIECES}"

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, most=1 << 20):
            runs, ids, pieces = defaultdict(dict), [], []
            keys, texts, places, common = (batch.column(c).to_pylist() for c in ("doc_id", "text", "places", "common"))
            for doc, text, at, often in zip(keys, texts, places, common):
                raw, own = (text or "").encode(), []
                for a in at:
                    left, suffix = raw[max(0, a - before + 1):a], raw[a:a + length]
                    key = xxhash.xxh3_128_intdigest(left + suffix, len(left))
                    run = runs[xxhash.xxh3_64_intdigest(suffix[:gram]) % buckets]
                    run[key] = (suffix, left, run[key][2] + 1 if key in run else 1)
                    own.append(key.to_bytes(16, "big"))
                ids.append(own)
                if often:
                    anchor = sliding_places(np.frombuffer(raw, np.uint8), before)[:len(raw) - length + 1]
                    starts = np.flatnonzero(np.isin(anchor, often))
                    pieces.append((doc, raw, starts, starts + length))
            yield batch_of(ddl, doc_id=keys, places=places, ids=ids)
            yield batch_of(ddl, bucket=list(runs), run=[front_coded(r) for r in runs.values()])
            yield batch_of(ddl, doc_id=[p[0] for p in pieces], starts=[p[2] for p in pieces], ends=[p[3] for p in pieces])
            yield batch_of(ddl, **counted(pieces))

    return docs.select("doc_id", "text").join(candidates, "doc_id").mapInArrow(rows, ddl)


def merge_contexts(runs: DataFrame, length: int) -> DataFrame:
    """Merge the runs of each bucket; returns per context id the offsets at
    which repeated strings begin, as ranges relative to the anchor."""
    gram, places = gram_and_places(length)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = defaultdict(list)
        for batch in batches:
            for bucket, run in zip(batch.column("bucket").to_pylist(), batch.column("run").to_pylist()):
                held[bucket].append(run)
        for bucket in sorted(held):
            found: list[tuple[bytes, int, int]] = []
            group: list = []
            twins: dict[int, int] = {}  # place in the group by context id

            def close() -> None:
                if len(group) > 1 or group and group[0][1][1] > 1:
                    for (_, (key, _, _)), twice in zip(group, repeated_offsets(group, length)):
                        edges = np.flatnonzero(np.diff(np.concatenate([[False], twice, [False]]).astype(np.int8)))
                        found.extend((key.to_bytes(16, "big"), int(a) - places + 1, int(b) - places) for a, b in zip(edges[::2], edges[1::2]))

            for suffix, same, value in merge_runs(held.pop(bucket)):
                if same < gram:
                    close()
                    group, twins = [], {}
                if (twin := twins.setdefault(value[0], len(group))) < len(group):
                    group[twin] = (suffix, (value[0], group[twin][1][1] + value[1], value[2]))
                else:
                    group.append((suffix, value))
            close()
            ids, low, high = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary()), pa.array(low, pa.int64()), pa.array(high, pa.int64())],
                                             ["id", "low", "high"])

    return runs.select("bucket", "run").repartition("bucket").mapInArrow(rows, "id binary, low long, high long")


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """Per document with repeated strings of ``length`` bytes (at least 16):
    ``_spans``, where they begin and end. Spans may overlap."""
    found = stored(find_anchors(docs, length), "anchors")
    # Of equal texts one takes part in the search; all of them go as a whole.
    texts = found.groupBy("digest").agg(F.min("doc_id").alias("_one"), F.count("*").alias("_copies"))
    ones = found.join(texts.select(F.col("_one").alias("doc_id")), "doc_id", "left_semi")
    places = ones.select("doc_id", F.explode(F.arrays_zip("places", "grams")).alias("a")).select(
        "doc_id", F.col("a.places").alias("place"), F.col("a.grams").alias("gram"))
    # From a table of their own, so that the join can split a gram that many documents share.
    often = stored(places.groupBy("gram").count().where("count > 1"), "repeated-grams")
    candidates = places.join(often, "gram").groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("count") <= COMMON, F.col("place"))).alias("places"),
        F.collect_list(F.when(F.col("count") > COMMON, F.col("place"))).alias("common"))
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    contexts = stored(find_contexts(docs, candidates, buckets, length), "contexts")
    repeated = merge_contexts(contexts.where("run is not null"), length)
    own = contexts.where("ids is not null").select("doc_id", F.explode(F.arrays_zip("places", "ids")).alias("a"))
    spans = own.join(repeated, F.col("a.ids") == F.col("id")).select(
        "doc_id", (F.col("a.places") + F.col("low")).alias("low"), (F.col("a.places") + F.col("high") + length).alias("high"))
    spans = spans.unionByName(repeated_pieces(contexts))
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("_spans"))
    whole = found.join(texts.where("_copies > 1"), "digest").where(F.col("n_bytes") >= length).select(
        "doc_id", F.array(F.struct(F.lit(0).cast("long").alias("low"), F.col("n_bytes").alias("high"))).alias("_spans"))
    return spans.join(whole, "doc_id", "left_anti").unionByName(whole)


def joined(spans: list[dict] | None) -> list[tuple[int, int]]:
    """The spans in order, those that touch or overlap as one."""
    runs: list[tuple[int, int]] = []
    for low, high in sorted((s["low"], s["high"]) for s in spans or ()):
        if runs and low <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(runs[-1][1], high)
        else:
            runs.append((low, high))
    return runs


def repeated_pieces(pieces: DataFrame) -> DataFrame:
    """The spans (``doc_id``, ``low``, ``high``) of all pieces that occur more
    than once. Only pieces that occur once go back to their documents, so no
    task gets all places of a common one."""
    once = pieces.where("piece is not null").groupBy("piece").agg(
        F.sum("copies").alias("copies"), F.min("doc_id").alias("doc_id"), F.min("start").alias("start")).where("copies = 1")
    once = once.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list("start").alias("once"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for key, starts, ends, once in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "starts", "ends", "once"))):
                once = set(once or ())
                found += [(key, *run) for run in joined([{"low": a, "high": b} for a, b in zip(starts, ends) if a not in once])]
            ids, low, high = zip(*found) if found else ((), (), ())
            yield batch_of("doc_id long, low long, high long", doc_id=ids, low=low, high=high)

    return pieces.where("starts is not null").join(once, F.col("doc_id") == F.col("_id"), "left").select(
        "doc_id", "starts", "ends", "once").mapInArrow(rows, "doc_id long, low long, high long")


def without_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Per document ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for key, text, spans in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "_spans"))):
                raw, runs = (text or "").encode(), joined(spans)
                ends = [0, *(high for _, high in runs)]
                kept = b"".join(raw[a:b] for a, b in zip(ends, [*(low for low, _ in runs), len(raw)]))
                out.append((key, len(raw), len(raw) - len(kept), len(runs), kept))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 5, types)],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.select("doc_id", "text").join(spans, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove strings of ``length`` bytes that occur more than once. Per
    document (``doc_id`` unique): ``n_bytes``, ``n_removed``, ``n_spans``
    (removed runs) and ``kept``, the remaining bytes. A null text is empty; a
    text under ``length`` bytes keeps all. A cut may fall inside a character."""
    return without_spans(docs, repeated_spans(docs, length))


def passage_spans(docs: DataFrame, words: int) -> DataFrame:
    """Passages of over ``words`` words (at least 8) that occur more than once, with
    equal white space between the words: per document that has any, ``_spans``, the
    bytes where they begin and end, in order and apart from each other."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks([batch], most=1 << 20):
                texts = []
                for key, text, spans in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "_spans"))):
                    raw = (text or "").encode()
                    at = np.array([m.span() for m in WORD.finditer(raw)], np.int64).reshape(-1, 2)
                    first = [np.arange(np.searchsorted(at[:, 0], low), np.searchsorted(at[:, 1], high, "right") - words)
                             for low, high in joined(spans)]
                    first = np.concatenate(first)
                    if len(first):
                        texts.append((key, raw, at[first, 0], at[first + words, 1]))
                yield batch_of(PIECES, doc_id=[t[0] for t in texts], starts=[t[2] for t in texts], ends=[t[3] for t in texts])
                yield batch_of(PIECES, **counted(texts))

    # A word and the space after it have two bytes or more.
    near = docs.select("doc_id", "text").join(repeated_spans(docs, 2 * words + 1), "doc_id")
    passages = stored(near.mapInArrow(rows, PIECES), "passages")
    return repeated_pieces(passages).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("low", "high"))).alias("_spans"))


def outside(text: Column, spans: Column) -> Column:
    """What is left of a text without spans as ``passage_spans`` gives them."""
    raw = text.cast("binary")

    def piece(i: Column) -> Column:
        low = F.coalesce(F.get(spans, i - 1)["high"], F.lit(0))
        high = F.coalesce(F.get(spans, i)["low"], F.octet_length(text))
        return F.substring(raw, (low + 1).cast("int"), (high - low).cast("int")).cast("string")

    return F.array_join(F.transform(F.sequence(F.lit(0), F.size(spans)), piece), "")


def remove_passages(docs: DataFrame, words: int) -> DataFrame:
    """Remove the passages that ``passage_spans`` finds. Returns the columns of
    ``remove_repeats``; cuts fall between words."""
    return without_spans(docs, passage_spans(docs, words))
