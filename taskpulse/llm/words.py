"""Column expressions on words, in built-in functions only.

A word is a run of characters other than ASCII white space.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often (or in
    whatever loop) the expression uses it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def word_hashes(text: Column) -> Column:
    """A 64-bit hash of each word, in order; none for null or blank texts."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), "[ \t\n\x0b\f\r]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def window_hashes(hashes: Column, width: int) -> Column:
    """A hash of each run of ``width`` words, given the words' hashes as a
    bound value; none for shorter texts."""
    starts = F.when(F.size(hashes) >= width, F.sequence(F.lit(0), F.size(hashes) - width)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(width)]))
