"""String helpers with Python-like semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() and str.split() treat as white space:
# tab, line feed, vertical tab, form feed, carriage return, the file /
# group / record / unit separators, space, next line, no-break space and
# the Unicode space separators.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same set as a regular-expression character class.
WHITESPACE_CLASS = "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]"

INT_RE = r"^[+-]?[0-9]+$"
DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
NUMBER_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip(c: Column) -> Column:
    """Trim surrounding white space (no regular expression); null becomes ''."""
    return F.trim(F.coalesce(c, F.lit("")), F.lit(WHITESPACE))


def split_ws(c: Column) -> Column:
    """Split an already stripped string on runs of white space.

    Runs are first collapsed to one space, so the split itself takes Java's
    single-character fast path instead of compiling a pattern per row. The
    empty string gives an empty array, like Python's ``str.split()``.
    """
    single = F.regexp_replace(c, WHITESPACE_CLASS + "+", " ")
    return F.when(c == "", F.array().cast("array<string>")).otherwise(F.split(single, " "))


def to_int(c: Column) -> Column:
    """Optionally signed integer text to bigint, else null."""
    return F.when(c.rlike(INT_RE), c.try_cast("bigint"))


def to_number(c: Column) -> Column:
    """Decimal text with an optional exponent to double, else null."""
    return F.when(c.rlike(NUMBER_RE), c.try_cast("double"))


def finite(c: Column) -> Column:
    """The number, or null when it is infinite."""
    return F.nullif(F.nullif(c, F.lit(float("inf"))), F.lit(float("-inf")))


def shorten(c: Column, keep: int, limit: int) -> Column:
    """``c`` when it has at most ``limit`` characters, else its first
    ``keep`` characters followed by an ellipsis."""
    return F.when(F.length(c) <= limit, c).otherwise(F.concat(F.substring(c, 1, keep), F.lit("…")))
