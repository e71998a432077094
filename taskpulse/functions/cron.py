"""When a schedule calls for a run: cron fields as sets of values, and the dates
and times they match. All are expressions over the row itself.

A schedule has five fields: minute, hour, day of the month, month and weekday
(0 to 6 from Sunday, and 7). Each is a comma list of ``*``, a value, a range, or
one of these with a step; months and weekdays may be English three-letter names.
Presets such as ``@daily`` and ``1 day, H:MM:SS`` intervals count as the fields
they stand for.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from taskpulse.functions.text import split_ws, strip

PRESETS = {"@hourly": "0 * * * *", "@daily": "0 0 * * *", "@weekly": "0 0 * * 0", "@monthly": "0 0 1 * *", "@yearly": "0 0 1 1 *"}
DAILY_AT = r"^1 day, ([0-9]{1,2}):([0-9]{2}):[0-5][0-9]$"
MONTHS = dict(zip("jan feb mar apr may jun jul aug sep oct nov dec".split(), range(1, 13)))
WEEKDAYS = dict(zip("sun mon tue wed thu fri sat".split(), range(7)))
#: Name, lowest value, highest one that ``*`` reaches, highest one allowed, names.
FIELDS = (("minutes", 0, 59, 59, {}), ("hours", 0, 23, 23, {}), ("days", 1, 31, 31, {}), ("months", 1, 12, 12, MONTHS),
          ("weekdays", 0, 6, 7, WEEKDAYS))
#: Days in which every schedule without a month restriction falls due, and the
#: months in which every other one does (29 February can be eight years away).
NEAR, FAR = 62, 97


def _values(field: Column, low: int, top: int, high: int, names: dict[str, int]) -> Column:
    """The values that a field allows, or null if it isn't valid."""
    value = "|".join(["[0-9]{1,9}", *names])
    form = rf"(?i)^(\*|(?:{value})(?:-(?:{value}))?)(?:/([0-9]{{1,9}}))?$"

    def number(text: Column) -> Column:
        known = F.try_element_at(F.create_map(*map(F.lit, chain(*names.items()))), F.lower(text)) if names else F.lit(None)
        return F.coalesce(known, text.try_cast("int"))

    def item(text: Column) -> Column:
        span, step = F.regexp_extract(text, form, 1), F.regexp_extract(text, form, 2)
        ends = F.split(span, "-")
        first = F.when(span == "*", low).otherwise(number(F.get(ends, F.lit(0))))
        last = F.when(F.size(ends) == 2, number(F.get(ends, F.lit(1)))).when((span == "*") | (step != ""), top).otherwise(first)
        by = F.when(step == "", 1).otherwise(step.try_cast("int"))
        fits = (span != "") & (first >= low) & (last <= high) & (first <= last) & (by > 0)
        return F.when(fits, F.sequence(first, last, by))

    found = F.transform(F.split(field, ","), item)
    found = F.when(F.forall(found, lambda v: v.isNotNull()), F.flatten(found))
    return F.transform(found, lambda v: v % 7) if high == 7 else found


def due_times(schedule: Column) -> Column:
    """A schedule as sets of values: ``minutes``, ``hours``, ``days``, ``months``,
    ``weekdays``, and ``either``: whether one of the two day fields suffices, as
    neither is ``*``. Null for what is no valid schedule."""
    text = strip(schedule)
    preset = F.try_element_at(F.create_map(*map(F.lit, chain(*PRESETS.items()))), text)
    daily = F.when(text.rlike(DAILY_AT), F.regexp_replace(text, DAILY_AT, "$2 $1 * * *"))
    fields = split_ws(F.coalesce(preset, daily, text))
    sets = [_values(F.get(fields, F.lit(i)), *limits) for i, (_, *limits) in enumerate(FIELDS)]
    either = (F.get(fields, F.lit(2)) != "*") & (F.get(fields, F.lit(4)) != "*")
    found = F.struct(*[s.alias(name) for s, (name, *_) in zip(sets, FIELDS)], either.alias("either"))
    return F.when(F.size(fields) == 5, F.get(F.filter(F.array(found), lambda f: ~F.exists(
        F.array(*[f[name].isNull() for name, *_ in FIELDS]), lambda x: x)), F.lit(0)))


def falls_on(due: Column, day: Column) -> Column:
    """Whether a schedule (see ``due_times``) calls for a run on a date."""
    date = F.array_contains(due["days"], F.dayofmonth(day))
    weekday = F.array_contains(due["weekdays"], F.dayofweek(day) - 1)
    return F.array_contains(due["months"], F.month(day)) & F.when(due["either"], date | weekday).otherwise(date & weekday)


def _last_day(due: Column, day: Column) -> Column:
    """The last date up to ``day`` on which a schedule calls for a run."""
    within = lambda first, last: F.array_max(F.filter(F.sequence(first, last), lambda d: falls_on(due, d)))
    months = F.filter(F.transform(F.sequence(F.lit(0), F.lit(FAR - 1)), lambda i: F.add_months(F.trunc(day, "month"), -i)),
                      lambda m: F.array_contains(due["months"], F.month(m)))
    return F.coalesce(F.when(falls_on(due, day), day), within(F.date_sub(day, NEAR), day),
                      F.array_max(F.transform(months, lambda m: within(m, F.least(F.last_day(m), day)))))


def _at(day: Column, minutes: Column) -> Column:
    return F.timestamp_add("MINUTE", minutes, day.cast("timestamp_ntz"))


def last_due(due: Column, at: Column) -> Column:
    """The latest minute up to ``at`` at which a schedule calls for a run; null if
    it never does."""
    today, hour, minute = F.to_date(at), F.hour(at), F.minute(at)
    earlier = F.array_max(F.filter(due["hours"], lambda h: h < hour)) * 60 + F.array_max(due["minutes"])
    this_hour = F.when(F.array_contains(due["hours"], hour), hour * 60 + F.array_max(F.filter(due["minutes"], lambda m: m <= minute)))
    last = F.array_max(due["hours"]) * 60 + F.array_max(due["minutes"])
    return F.coalesce(F.when(falls_on(due, today), _at(today, F.coalesce(this_hour, earlier))), _at(_last_day(due, F.date_sub(today, 1)), last))


def starts_by_hour(due: Column, after: Column, days: int) -> Column:
    """The hours of the ``days`` days that follow ``after`` with the number of runs
    that a schedule calls for in each (``hour``, ``starts``), hours without one
    left out. A run due at ``after`` itself doesn't count, one due at the end does."""
    end = F.timestamp_add("DAY", F.lit(days), after)
    dates = F.filter(F.sequence(F.to_date(after), F.to_date(end)), lambda d: falls_on(due, d))

    def hours(day: Column) -> Column:
        def count(hour: Column) -> Column:
            start = _at(day, hour * 60)
            inside = F.filter(F.array_distinct(due["minutes"]), lambda m: (F.timestamp_add("MINUTE", m, start) > after) & (
                F.timestamp_add("MINUTE", m, start) <= end))
            return F.struct(start.alias("hour"), F.size(inside).cast("long").alias("starts"))

        return F.transform(F.array_distinct(due["hours"]), count)

    return F.filter(F.flatten(F.transform(dates, hours)), lambda h: h["starts"] > 0)
