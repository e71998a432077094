"""Quality rules that vote, weighed by how reliable they turn out to be.

Each rule votes good or bad or abstains. Expectation maximisation over all
documents estimates how often each rule is right, without labels, and every
document gets the probability that it is good. No single rule rejects one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskpulse.llm.shared import stored
from taskpulse.llm.words import BLANKS, bound, window_hashes, word_hashes

SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 8
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def removed(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are among ``characters``."""
    return (F.char_length(text) - F.char_length(F.translate(text, characters, ""))).cast("long")


def repeated_words(hashes: Column) -> Column:
    """Words inside eight-word runs that the text has twice or more."""

    def covered(runs: Column) -> Column:
        # Equal runs stand side by side once sorted with their places.
        placed = F.array_sort(F.arrays_zip(runs.alias("h"), F.sequence(F.lit(0), F.size(runs) - 1).alias("i")))

        def places(a: Column) -> Column:
            near = lambda x, k: F.coalesce(x["h"] == F.get(a, k)["h"], F.lit(False))
            twin = lambda x, k: near(x, k - 1) | near(x, k + 1)
            return F.array_sort(F.transform(F.filter(a, twin), lambda x: x["i"]))

        start = F.struct(F.lit(0).alias("n"), F.lit(-REPEAT_WORDS).alias("last"))
        step = lambda s, i: F.struct((s["n"] + F.least(F.lit(REPEAT_WORDS), i - s["last"])).alias("n"), i.alias("last"))
        return F.aggregate(bound(placed, places), start, step, lambda s: s["n"])

    return bound(window_hashes(hashes, REPEAT_WORDS), lambda runs: F.when(
        F.size(F.array_distinct(runs)) < F.size(runs), covered(runs)).otherwise(0)).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts over the whole text of each document; all 0 for null or empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, BLANKS, "") != "")
    from_words = bound(word_hashes(text), lambda h: F.struct(
        F.size(h).cast("long").alias("n_words"), repeated_words(h).alias("n_repeat_words"),
        F.size(F.array_distinct(h)).cast("long").alias("n_distinct_words")))
    return docs.select(
        "doc_id", from_words.alias("w"), (F.char_length(text) - removed(text, BLANKS)).alias("word_chars"),
        removed(text, SYMBOLS).alias("n_symbols"), removed(text, CAPITALS).alias("n_capitals"),
        removed(text, "!?").alias("n_exclamations"),
        bound(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))).cast("long").alias("n_dup_lines"),
        F.size(lines).cast("long").alias("n_lines"),
    ).select("doc_id", "w.*", "word_chars", "n_symbols", "n_capitals", "n_exclamations", "n_dup_lines", "n_lines")


def votes() -> dict[str, Column]:
    """The rules, over the columns of ``text_statistics``: 1 votes good, -1
    votes bad, 0 abstains."""
    words, chars = F.col("n_words"), F.col("word_chars")
    share = lambda name, of: F.coalesce(F.try_divide(F.col(name), of), F.lit(0.0))
    length = share("word_chars", words)
    symbols, calls = share("n_symbols", words), share("n_exclamations", words)
    capitals, runs = share("n_capitals", chars), share("n_repeat_words", words)
    lines = share("n_dup_lines", F.col("n_lines"))
    bad = {
        "too_short": words < 20,
        "odd_words": (length < 2) | (length > 15),
        "many_symbols": symbols > 0.3,
        "many_capitals": capitals > 0.4,
        "many_exclamations": calls > 0.5,
        "repeated_runs": runs > 0.3,
        "repeated_lines": lines > 0.5,
    }
    good = {
        "plain_words": (words >= 20) & length.between(3, 10) & (symbols < 0.05) & (capitals < 0.2) & (calls < 0.1),
        "varied_text": (words >= 50) & (runs < 0.1) & (lines < 0.2) & (symbols < 0.1) & (calls < 0.1),
    }
    return {name: F.when(rule, -1).otherwise(0) for name, rule in bad.items()} | {
        name: F.when(rule, 1).otherwise(0) for name, rule in good.items()}


def fit_votes(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> list[float]:
    """Expectation maximisation over how many documents cast each combination
    of votes. Returns for each rule the log odds that a vote of it is right.

    Good and bad are as likely before any vote, and a rule is taken to be
    right in four of five votes until the agreement of the others tells."""
    weights = [math.log(4)] * (len(patterns[0][0]) if patterns else 0)
    for _ in range(rounds):
        right, cast = [4.0] * len(weights), [5.0] * len(weights)
        for pattern, n in patterns:
            good = 1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, pattern))))
            for r, v in enumerate(pattern):
                if v:
                    right[r] += n * (good if v > 0 else 1 - good)
                    cast[r] += n
        accuracy = [min(0.99, max(0.5, a / b)) for a, b in zip(right, cast)]
        weights = [math.log(a / (1 - a)) for a in accuracy]
    return weights


def judge_quality(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Count, vote and weigh: per document its statistics, ``base_failed``
    (under 20 words, or over 30 % of them in repeated runs), ``quality`` (the
    probability that it is good) and ``kept`` (not ``base_failed``, and
    ``quality`` at least ``least``). Null and empty texts fail the base rule;
    an empty table gives no rows. The driver sees one row per combination of
    votes, 2 ** 9 at most."""
    rules = votes()
    counted = stored(text_statistics(docs), "text-statistics")
    cast = counted.groupBy(*[v.alias(name) for name, v in rules.items()]).count().collect()
    weights = fit_votes(sorted((tuple(r[name] for name in rules), r["count"]) for r in cast))
    odds = F.lit(0.0)
    for rule, weight in zip(rules.values(), weights):
        odds += rule * F.lit(weight)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = counted.withColumns({"base_failed": failed, "quality": 1 / (1 + F.exp(-odds))})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least))
