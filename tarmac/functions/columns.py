"""Reusable column expressions.

All of them are compositions of ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_date(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """The date ``year-month-day``, or NULL for a NULL part or an impossible date.

    ``make_date`` raises on 30 February under ANSI mode, so the parts are
    joined and parsed with ``try_to_date``, which yields NULL instead.
    """
    text = F.concat_ws("-", F.col(year) if isinstance(year, str) else year,
                       F.col(month) if isinstance(month, str) else month,
                       F.col(day) if isinstance(day, str) else day)
    parts_present = (
        (F.col(year) if isinstance(year, str) else year).isNotNull()
        & (F.col(month) if isinstance(month, str) else month).isNotNull()
        & (F.col(day) if isinstance(day, str) else day).isNotNull()
    )
    return F.when(parts_present, F.try_to_date(text, "yyyy-M-d"))


def flight_date() -> Column:
    """Calendar date of a flight row from ``Year``, ``Month`` and ``DayofMonth``."""
    return calendar_date("Year", "Month", "DayofMonth")


def hhmm_minutes(col: Column | str) -> Column:
    """Minutes after midnight of an ``hhmm`` clock integer (``758`` is 478)."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.floor(c / 100) * 60 + F.pmod(c, F.lit(100))).cast("int")


def normalized_status(col: Column | str = "status") -> Column:
    """Feed status with surrounding spaces removed, in upper case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def nonblank(col: Column | str) -> Column:
    """True when a string is neither NULL nor empty."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (c != "")


def count_where(cond: Column) -> Column:
    """Number of rows in the group for which ``cond`` is true (NULL counts as false)."""
    return F.count(F.when(cond, F.lit(1)))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


# The epoch as a wall-clock timestamp; cast from text so no time zone applies.
_EPOCH_NTZ = "1970-01-01 00:00:00"


def wall_clock_instant(col: Column | str) -> Column:
    """A ``TIMESTAMP_NTZ`` wall-clock time as a ``TIMESTAMP`` read as UTC.

    Watermarks and event-time windows need ``TIMESTAMP``; mapping through
    microseconds since the epoch keeps hour boundaries on whole hours
    whatever the session time zone.
    """
    c = F.col(col) if isinstance(col, str) else col
    epoch = F.lit(_EPOCH_NTZ).cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, c))


def instant_wall_clock(col: Column | str) -> Column:
    """Inverse of :func:`wall_clock_instant`: back to a ``TIMESTAMP_NTZ``."""
    c = F.col(col) if isinstance(col, str) else col
    epoch = F.lit(_EPOCH_NTZ).cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), epoch)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down (negative allowed)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.floor(F.timestamp_diff("MICROSECOND", s, e) / F.lit(1_000_000)).cast("long")
