"""Exact token counts of a corpus for every context limit.

Documents are counted by encoded length; sums over the longer lengths then
answer, for any limit, how many documents are cut and how many tokens stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskpulse.llm.encoding import blocks, encoder
from taskpulse.llm.shared import stored, with_running_total


def length_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Number of ``documents`` per encoded length ``n_tokens`` (a null or empty
    text has length 0). Each task counts its own documents first."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            _, at = encoder(tokenizer).encode(batch.column("text"))
            length, many = np.unique(np.diff(at), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(length), pa.array(many)], ["n_tokens", "documents"])

    found = docs.select("text").mapInArrow(counts, "n_tokens long, documents long")
    return found.groupBy("n_tokens").agg(F.sum("documents").alias("documents"))


def length_histogram(docs: DataFrame, tokenizer: str) -> DataFrame:
    """One row per length that occurs, as context limit ``n_tokens``:

    * ``documents``: documents of exactly that length;
    * ``documents_cut``, ``tokens_cut_from``: longer documents and their tokens;
    * ``tokens_kept``: tokens left when every document is cut at the limit;
    * ``share_whole``: share of all documents that fit whole, the inverse of
      the length quantile.

    An empty table gives no rows."""
    counts = stored(length_counts(docs, tokenizer), "length-counts")
    total = counts.agg(F.sum("documents"), F.sum(F.col("documents") * F.col("n_tokens"))).first()
    longest_first = counts.withColumn("_shorter", -F.col("n_tokens"))
    longest_first = longest_first.withColumn("_tokens", F.col("documents") * F.col("n_tokens"))
    sums = stored(with_running_total(longest_first, "_shorter", "documents", "documents_cut"), "length-sums")
    sums = with_running_total(sums, "_shorter", "_tokens", "tokens_cut_from")
    return sums.select(
        "n_tokens", "documents", "documents_cut", "tokens_cut_from",
        (F.lit(total[1]) - F.col("tokens_cut_from") + F.col("documents_cut") * F.col("n_tokens")).alias("tokens_kept"),
        (1 - F.col("documents_cut") / F.lit(total[0])).alias("share_whole"))


def tokens_at_limits(histogram: DataFrame, limits: list[int]) -> dict[int, int]:
    """Tokens kept at each of a few context limits, also between the lengths
    that occur."""
    kept = [F.coalesce(F.sum(F.least("n_tokens", F.lit(limit)) * F.col("documents")), F.lit(0)) for limit in limits]
    return dict(zip(limits, histogram.agg(*kept).first())) if limits else {}


def length_quantiles(histogram: DataFrame, shares: list[float]) -> dict[float, int | None]:
    """For each share, the shortest length that at least that share of the
    documents does not exceed; None for an empty table."""
    found = [F.min(F.when(F.col("share_whole") >= share, F.col("n_tokens"))) for share in shares]
    return dict(zip(shares, histogram.agg(*found).first())) if shares else {}
