"""Parsers for the raw text cells of an export.

Every parser is a total function: unreadable input gives null (run time) or
zero (duration, row count), never an error, so a bad cell cannot fail a job.

Parsers that need several pieces of a cell come in two steps: ``*_parts``
builds the pieces from the stripped cell (one pattern check and one split)
and ``*_value`` combines them. The cleaning job evaluates the steps in
successive projections, so each piece is computed once per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from taskpulse.functions.text import DECIMAL_RE, INT_RE, NUMBER_RE, finite, strip, to_int, to_number

# Spreadsheet day serials (1900 date system) count days from this date.
_SERIAL_EPOCH = "TIMESTAMP_NTZ'1899-12-30 00:00:00'"
# First serial past 9999-12-31.
_SERIAL_LIMIT = 2958466.0
_MS_PER_DAY = 86_400_000

# ISO date, optional time (HH:MM, HH:MM:SS, fractional seconds) after a
# space or 'T', optional 'Z' or numeric offset. Group 1 is the date-time
# without the offset, which Spark's timestamp cast reads as wall time.
ISO_RE = (
    r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
    r"(?:[ T][0-9]{1,2}:[0-9]{1,2}(?::[0-9]{1,2}(?:\.[0-9]+)?)?)?)"
    r"(?:Z|[+-][0-9]{2}:[0-9]{2})?$"
)
SLASH_RE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _timestamp(text: Column) -> Column:
    """Date-time text to ``timestamp_ntz``; impossible dates and times (and
    year 0) give null."""
    return F.when(~text.startswith("0000"), text.try_cast("timestamp_ntz"))


def _serial_to_ts(v: Column) -> Column:
    days = F.floor(v)
    ms = F.rint((v - days) * F.lit(float(_MS_PER_DAY))).cast("bigint")
    total = days * F.lit(_MS_PER_DAY) + ms
    return F.timestamp_add("MILLISECOND", total, F.expr(_SERIAL_EPOCH))


def run_time_parts(s: Column) -> dict[str, Column]:
    """Pieces of a stripped last-run cell: the number it spells (if any),
    its ISO date-time and the fields of a slash date."""
    body = F.regexp_extract(s, ISO_RE, 1)
    return {
        "num": F.when(s.rlike(DECIMAL_RE), s.try_cast("double")),
        "iso": F.when(body != "", _timestamp(body)),
        "iso_form": body != "",
        "slash": F.when(s.rlike(SLASH_RE), F.split(s, "/")),
        "missing": s.isin("Never Run", "N/A", ""),
    }


def run_time_value(num: Column, iso: Column, iso_form: Column, slash: Column, missing: Column) -> Column:
    """Last-run time from its pieces.

    A decimal number above 1000 is a spreadsheet serial, and an impossible date
    (null) if it lies past 9999-12-31, where spreadsheets end; other text except
    ``Never Run`` and ``N/A`` is an ISO date-time (offset dropped, wall time
    kept), else a month-first, else a day-first slash date. Anything else is
    null.
    """
    a, b, y = F.get(slash, 0), F.get(slash, 1), F.get(slash, 2)
    month_first = _timestamp(F.concat_ws("-", y, a, b))
    day_first = _timestamp(F.concat_ws("-", y, b, a))
    serial = F.when((num > 1000) & (num < _SERIAL_LIMIT), _serial_to_ts(num))
    return (
        F.when(num.isNotNull(), serial)
        .when(missing, F.lit(None).cast("timestamp_ntz"))
        .when(iso_form, iso)
        .when(slash.isNotNull(), F.coalesce(month_first, day_first))
    )


def duration_parts(s: Column) -> dict[str, Column]:
    """Pieces of a stripped duration cell: the number it spells (if any)
    and its ``:``-separated parts."""
    return {"num": to_number(s), "hms": F.when(s.contains(":"), F.split(s, ":"))}


def duration_reading(num: Column, hms: Column) -> Column:
    """Duration in seconds: a number is a fraction of a day (positive only);
    ``H:M:S[.f]`` text reads its first three parts. Anything else, and what is
    too large for a double, is null."""
    h = to_int(strip(F.get(hms, 0)))
    m = to_int(strip(F.get(hms, 1)))
    sec = to_number(strip(F.get(hms, 2)))
    from_hms = F.when(
        (F.size(hms) >= 3) & h.isNotNull() & m.isNotNull() & sec.isNotNull(),
        h.cast("double") * 3600 + m.cast("double") * 60 + sec,
    )
    return finite(F.when(num.isNotNull(), F.when(num > 0, num * 24 * 3600).otherwise(F.lit(0.0))).when(
        hms.isNotNull(), from_hms
    ))


def duration_value(num: Column, hms: Column) -> Column:
    """Duration in seconds, 0 when it can't be read."""
    return F.coalesce(duration_reading(num, hms), F.lit(0.0))


def row_count(s: Column) -> Column:
    """Stripped row-count cell to bigint: a finite number truncated toward
    zero, anything else 0."""
    exact = F.when(s.rlike(INT_RE), s.try_cast("bigint"))
    # An exponent can overflow to infinity; the cast to bigint then gives
    # null, like any value out of range. The number is referenced once, so a
    # filter on the count stays cheap when pushed into the cleaning job.
    approx = F.when(s.rlike(NUMBER_RE), s.try_cast("double")).try_cast("bigint")
    return F.coalesce(exact, approx, F.lit(0).cast("bigint"))


def task_state(state: Column, run_time_cell: Column) -> Column:
    """Stripped state; a blank or ``nan`` state becomes ``never_run`` when the
    stripped run-time cell says ``Never Run``, else ``unknown``. Case is kept."""
    never = run_time_cell == "Never Run"
    return F.when(state.isin("", "nan"), F.when(never, F.lit("never_run")).otherwise(F.lit("unknown"))).otherwise(state)
