"""Scalar column helpers.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands of the registration mart: label and inclusive upper bound, in
# ascending order.  Ages above the last bound fall in '45+', NULL in 'Unknown'.
AGE_BANDS = [("<18", 17), ("18-24", 24), ("25-34", 34), ("35-44", 44)]
AGE_TOP_BAND = "45+"
AGE_UNKNOWN = "Unknown"

# Label of the all-users row of the funnel (Russian for "overall").
OVERALL_LABEL = "общая"

RATE_TYPE = "decimal(9,3)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_group(age: Column | str) -> Column:
    """Age band with inclusive bounds; impossible ages are not cleaned."""
    age = _col(age)
    expr = F.when(age.isNull(), F.lit(AGE_UNKNOWN))
    for label, upper in AGE_BANDS:
        expr = expr.when(age <= upper, F.lit(label))
    return expr.otherwise(F.lit(AGE_TOP_BAND))


def exact_rate(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator rounded half up to three places; NULL when the denominator is 0.

    Both sides are cast to ``decimal(19,0)`` so the quotient is exact decimal
    arithmetic (a literal divisor would round twice), and ``try_divide``
    turns a zero divisor into NULL instead of an ANSI error.
    """
    n = _col(numerator).cast("decimal(19,0)")
    d = _col(denominator).cast("decimal(19,0)")
    return F.round(F.try_divide(n, d), 3).cast(RATE_TYPE)


def day_of(ts: Column | str) -> Column:
    """Calendar day of a wall-clock timestamp."""
    return F.to_date(_col(ts))


def week_start(ts_or_date: Column | str) -> Column:
    """Monday on or before the day."""
    return F.trunc(F.to_date(_col(ts_or_date)), "week")


def month_start(ts_or_date: Column | str) -> Column:
    """First day of the month."""
    return F.trunc(F.to_date(_col(ts_or_date)), "month")


def week_offset(later_week: Column | str, earlier_week: Column | str) -> Column:
    """Whole weeks between two Mondays (negative when ``later_week`` is earlier)."""
    return F.floor(F.datediff(_col(later_week), _col(earlier_week)) / F.lit(7)).cast("int")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from ``start`` to ``end`` by the wall clock, rounded down, whatever the session's time zone."""

    def second_of_day(c: Column) -> Column:
        return F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)

    start, end = _col(start), _col(end)
    seconds = F.datediff(end, start).cast("bigint") * 86400 + second_of_day(end) - second_of_day(start)
    return F.floor(seconds / F.lit(60)).cast("bigint")


def end_of_day(day: Column | str) -> Column:
    """Start of the next day; a time is "not after the end of day d" when it is before this."""
    return F.date_add(_col(day), 1).cast("timestamp_ntz")


def rolling_window_start(as_of: Column | str | dt.date, months: int = 2) -> Column:
    """First day of the month ``months`` before ``as_of``'s month.

    With the default the window spans the run month and the two before it.
    """
    c = F.lit(as_of) if isinstance(as_of, dt.date) else _col(as_of)
    return F.add_months(F.trunc(c, "month"), -months)


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A wall-clock timestamp literal, independent of any time zone."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def status_filter(status: Column | str, value: str) -> Column:
    """Exact, case- and space-sensitive status predicate for ``where``.

    A plain equality, so the Parquet scan receives it as a pushed filter;
    NULL statuses are dropped by ``where`` as non-matching.
    """
    return _col(status) == F.lit(value)


def status_is(status: Column | str, value: str) -> Column:
    """Exact, case- and space-sensitive status match that is never NULL (for values, not filters)."""
    return F.coalesce(_col(status) == F.lit(value), F.lit(False))
