"""Threshold-scaled document fingerprints.

A fingerprint keeps every five-word shingle whose hash lies below a fixed
fraction of the hash range. It therefore grows with the document, fingerprints
of parts merge into that of the whole, and the share of one document contained
in another can be estimated however unequal the two are. A document all of
whose hashes lie above the bound keeps its smallest one, so only texts without
words have an empty fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskpulse.llm.shared import order_bucket
from taskpulse.llm.words import bound, window_hashes, word_hashes

SHINGLE_WORDS = 5
#: Share of all shingles that a fingerprint keeps.
FRACTION = 0.25


def sketch(text: Column, fraction: float = FRACTION) -> Column:
    """The kept shingle hashes in ascending order. Texts under five words are
    one shingle; null, empty and blank texts give an empty array."""
    highest = F.lit(int(-(2**63) + fraction * 2**64))

    def kept(shingles: Column) -> Column:
        low = F.array_sort(F.array_distinct(F.filter(shingles, lambda h: h < highest)))
        return bound(low, lambda a: F.when(F.size(a) > 0, a).when(F.size(shingles) > 0, F.array(F.array_min(shingles))).otherwise(a))

    def shingled(hashes: Column) -> Column:
        short = F.when(F.size(hashes) > 0, F.array(F.xxhash64(hashes))).otherwise(F.array().cast("array<bigint>"))
        return F.when(F.size(hashes) >= SHINGLE_WORDS, window_hashes(hashes, SHINGLE_WORDS)).otherwise(short)

    return bound(bound(word_hashes(text), shingled), kept)


def merged(one: Column, other: Column, fraction: float = FRACTION) -> Column:
    """The sketch of two texts together, from their sketches."""
    highest = F.lit(int(-(2**63) + fraction * 2**64))
    both = F.array_sort(F.array_union(one, other))
    return bound(both, lambda a: F.when(F.get(a, F.lit(0)) < highest, F.filter(a, lambda h: h < highest)).otherwise(F.slice(a, 1, 1)))


def containment(part: Column, whole: Column) -> Column:
    """Estimated share (0 to 1) of the shingles of ``part`` that ``whole`` has.
    Two empty sketches are alike (1); an empty one is unlike any other (0)."""
    share = F.size(F.array_intersect(part, whole)) / F.size(part)
    return F.when(F.size(part) > 0, share).otherwise(F.when(F.size(whole) == 0, 1.0).otherwise(0.0))


def printed(hashes: Column) -> Column:
    return F.array_join(F.transform(hashes, lambda h: F.hex(h)), " ")


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add ``next_text``: the text of the next document in ascending ``doc_id``
    order; the first one follows the last. Rows with equal ids follow each
    other in the order of their texts' hashes.

    Documents are windowed in ordered buckets; the first document of each
    bucket also visits the bucket before it."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("_bucket", order_bucket(docs, "doc_id"))
    # One row for each bucket, whose number is a setting of the session.
    heads = docs.groupBy("_bucket").agg(F.min(F.struct(F.coalesce("doc_id", F.lit(-(2**63))))).alias("_head"))
    ring = Window.orderBy("_bucket")
    last = Window.orderBy(F.desc("_bucket"))
    heads = heads.select(F.col("_head.col1").alias("_first"),
                         F.coalesce(F.lag("_bucket").over(ring), F.first("_bucket").over(last)).alias("_visits"))
    own = F.struct(F.lit(False).alias("guest"), F.col("_bucket").alias("bucket"))
    guest = F.struct(F.lit(True).alias("guest"), F.col("_visits").alias("bucket"))
    rows = docs.join(F.broadcast(heads), F.coalesce("doc_id", F.lit(-(2**63))) == F.col("_first"), "left")
    rows = rows.withColumn("_at", F.explode(F.when(F.col("_visits").isNull(), F.array(own)).otherwise(F.array(own, guest))))
    order = Window.partitionBy("_at.bucket").orderBy("_at.guest", "doc_id", F.xxhash64("text"))
    return (rows.withColumn("next_text", F.lead("text").over(order))
            .where(~F.col("_at.guest")).select("doc_id", "text", "next_text"))


def edit_resistance(docs: DataFrame, fraction: float = FRACTION) -> DataFrame:
    """Fingerprint every whole text and an edited form of it, whose last
    quarter gives way to the beginning of the next document, and compare the
    text's fingerprint with the edited one and with the next document's.
    A null text counts as empty; an empty table gives no rows."""
    rows = with_next_text(docs).withColumn("n_chars", F.char_length("text").cast("long"))
    cut = F.expr("int(n_chars div 4)")
    rows = rows.withColumn("edited", F.concat(F.left("text", F.col("n_chars").cast("int") - cut), F.left("next_text", cut)))
    sketches = F.struct(sketch(F.col("text"), fraction).alias("own"), sketch(F.col("edited"), fraction).alias("edited"),
                        sketch(F.col("next_text"), fraction).alias("next"))
    compared = bound(sketches, lambda s: F.struct(
        printed(s["own"]).alias("fingerprint"), printed(s["edited"]).alias("edited_fingerprint"),
        containment(s["own"], s["edited"]).alias("near_edited"), containment(s["own"], s["next"]).alias("near_next")))
    return rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), compared.alias("s")).select(
        "doc_id", "n_chars", "edited_sha256", "s.*")
