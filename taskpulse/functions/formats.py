"""Display formats of the reports (French dashboard conventions).

Reports return typed columns and put formatted text in extra columns.
Rounding of one-decimal values follows Python's ``format(x, '.1f')``:
the exact binary value, ties to even (``format_number`` does the same).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from taskpulse.schema import STATE_LABELS

DASH = "—"


def _pattern(c: Column, pattern: str) -> Column:
    return F.call_function("format_number", c, F.lit(pattern))


def _decimals(c: Column, places: int) -> Column:
    return _pattern(c, "0" if places == 0 else "0." + "0" * places)


def round1(x: Column) -> Column:
    """Round to one decimal, ties to even on ``x * 10`` (pandas ``round(1)``)."""
    return F.rint(x * 10) / 10


def state_label(state: Column) -> Column:
    """French label of a known state; any other state is its own label."""
    pairs = []
    for s, label in STATE_LABELS:
        pairs += [F.lit(s), F.lit(label)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), state), state)


def two_digits(x: Column) -> Column:
    """Whole number zero-padded to at least two digits (``7`` -> ``07``,
    ``123`` -> ``123``)."""
    text = x.cast("bigint").cast("string")
    return F.when((x >= 0) & (x < 10), F.concat(F.lit("0"), text)).otherwise(text)


def duration_text(seconds: Column) -> Column:
    """``HHh MMm SSs`` / ``MMm SSs`` / ``SSs``; hours never wrap; ``—`` when
    the duration is not positive."""
    h = F.floor(seconds / 3600)
    m = F.floor((seconds % 3600) / 60)
    x = F.floor(seconds % 60)
    return (
        F.when(seconds <= 0, F.lit(DASH))
        .when(h > 0, F.concat(two_digits(h), F.lit("h "), two_digits(m), F.lit("m "), two_digits(x), F.lit("s")))
        .when(m > 0, F.concat(two_digits(m), F.lit("m "), two_digits(x), F.lit("s")))
        .otherwise(F.concat(two_digits(x), F.lit("s")))
    )


def compact_count(n: Column, decimals=(1, 1, 1)) -> Column:
    """Count with a B / M / K suffix from 10^9 / 10^6 / 10^3, else the
    integer itself. ``decimals`` gives the places for B, M and K."""
    db, dm, dk = decimals
    return (
        F.when(n >= 1_000_000_000, F.concat(_decimals(n / 1e9, db), F.lit("B")))
        .when(n >= 1_000_000, F.concat(_decimals(n / 1e6, dm), F.lit("M")))
        .when(n >= 1_000, F.concat(_decimals(n / 1e3, dk), F.lit("K")))
        .otherwise(n.cast("bigint").cast("string"))
    )


def thousands(n: Column) -> Column:
    """Integer with comma thousands separators: ``1,234,567``."""
    return _pattern(n, "#,##0")


def rate_text(rate: Column, places: int, sep: str = "") -> Column:
    """Success rate as ``66.7 %`` (places=1, sep=' ') or ``67%``."""
    return F.concat(_decimals(rate, places), F.lit(sep + "%"))


def datetime_text(ts: Column, null_text: str = DASH) -> Column:
    """``YYYY-MM-DD  HH:MM`` (two spaces)."""
    return F.coalesce(F.date_format(ts, "yyyy-MM-dd  HH:mm"), F.lit(null_text))


def day_month_text(ts: Column, null_text: str = DASH) -> Column:
    """``DD/MM  HH:MM`` (two spaces)."""
    return F.coalesce(F.date_format(ts, "dd/MM  HH:mm"), F.lit(null_text))


def full_date_text(ts: Column, null_text: str = "N/A") -> Column:
    """``DD/MM/YYYY  HH:MM`` (two spaces)."""
    return F.coalesce(F.date_format(ts, "dd/MM/yyyy  HH:mm"), F.lit(null_text))


def stamp_text(ts: Column) -> Column:
    """Snapshot stamp used in export names: ``YYYY-MM-DD_HHhMM``."""
    return F.date_format(ts, "yyyy-MM-dd_HH'h'mm")


def minutes_text(minutes: Column) -> Column:
    """Minutes as ``Hh MMm`` / ``Mm SSs`` / ``Ss``."""
    h = F.floor(minutes / 60)
    m = F.floor(minutes % 60)
    s = F.floor((minutes * 60) % 60)
    return (
        F.when(h > 0, F.format_string("%dh %02dm", h, m))
        .when(m > 0, F.format_string("%dm %02ds", m, s))
        .otherwise(F.format_string("%ds", s))
    )


def hours_minutes_text(minutes: Column) -> Column:
    """Minutes as ``Hh MMm`` or ``Mm``."""
    h = F.floor(minutes / 60)
    m = F.floor(minutes % 60)
    return F.when(h > 0, F.format_string("%dh %02dm", h, m)).otherwise(F.format_string("%dm", m))
