"""The corpus operators with production settings, over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpulse.llm import (
    archives, fingerprints, infilling, lengths, mixing, nearest, packing, quality, repeats, rules, similarity, wavelet)
from taskpulse.llm.encoding import tokenizer_file

WORD_TOKENIZER = "word_bpe_49k.json"


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def token_shards(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of all documents to succinct shards and read them back:
    per document its place among all ids, their number and checksum."""
    folder = wavelet.write_shards(documents(spark, root), tokenizer_file(WORD_TOKENIZER), end_id=2)
    return wavelet.document_ids(wavelet.read_shards(spark, folder))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens."""
    return packing.pack_documents(documents(spark, root), tokenizer_file(WORD_TOKENIZER), end_id=1, capacity=4096)


def token_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Documents by encoded length, with the tokens kept at every context limit."""
    return lengths.length_histogram(documents(spark, root), tokenizer_file(WORD_TOKENIZER))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, and how they bear an edit."""
    return fingerprints.edit_resistance(documents(spark, root))


def voted_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all documents by weighed votes of rules."""
    return rules.judge_quality(documents(spark, root))


def classified_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents with the quality classifier."""
    docs, labels = documents(spark, root), spark.read.parquet(f"{root}/labels.parquet")
    docs = docs.select("doc_id", "text", *[c for c in quality.METADATA if c in docs.columns])
    return quality.classify(docs, labels).select("doc_id", "held_out", "score", "predicted")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Mix the sources of all documents to their target weights."""
    return mixing.taken_words(documents(spark, root))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, index the captures and read every record back."""
    captures = archives.write_archives(spark.read.parquet(f"{root}/pages.parquet"))
    return archives.read_archives(spark, archives.write_index(captures))


def unrepeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Remove repeated 400-byte strings from all documents."""
    found = repeats.remove_repeats(documents(spark, root))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of all documents whose four-word shingles are 85 % alike."""
    return similarity.jaccard_components(documents(spark, root), words=4, percent=85)


def infilled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents for filling in the middle and restore their texts from
    that: digests of both."""
    found = infilling.fill_in_middle(documents(spark, root))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(infilling.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest of all vectors, for one vector in fifty."""
    return nearest.top_matches(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 50 == 0, k=5)
