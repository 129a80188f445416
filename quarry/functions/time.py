"""Time column helpers: month-first order dates, ISO-8601 instants and durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.numbers import ColumnOrName, col

# 'MM/dd/yy HH:mm' as written by the store exports; two-digit years are 20yy.
ORDER_DATE_PATTERN = r"^([0-9]{2})/([0-9]{2})/([0-9]{2}) ([0-9]{2}):([0-9]{2})\z"

# ISO-8601 duration with weeks, days, hours, minutes and (fractional) seconds.
DURATION_PATTERN = r"^P(?:([0-9]+)W)?(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+(?:\.[0-9]+)?)S)?)?\z"

# Seconds in one unit of each duration group, in pattern order.
DURATION_UNIT_SECONDS = (604800, 86400, 3600, 60, 1)

WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def parse_order_date(c: ColumnOrName) -> Column:
    """``'MM/dd/yy HH:mm'`` text as ``timestamp_ntz``; other text or impossible dates give NULL."""
    c = col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(c, ORDER_DATE_PATTERN, i).cast("int")

    stamp = F.try_make_timestamp_ntz(
        part(3) + F.lit(2000), part(1), part(2), part(4), part(5), F.lit(0)
    )
    return F.when(c.rlike(ORDER_DATE_PATTERN), stamp)


def utc_wall_clock(c: ColumnOrName) -> Column:
    """An ISO-8601 instant (``2022-11-03T19:19:19Z``) as its UTC wall-clock ``timestamp_ntz``.

    Counts the microseconds since 1970, so clock changes of the session's zone play no part.
    """
    seconds = F.unix_micros(F.try_to_timestamp(col(c))).cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def weekday_name(c: ColumnOrName) -> Column:
    """Full English weekday name (``'Monday'``) of a timestamp."""
    return F.date_format(col(c), "EEEE")


def weekday_position(c: ColumnOrName) -> Column:
    """Monday = 1 … Sunday = 7."""
    return F.weekday(col(c)) + F.lit(1)


def duration_seconds(c: ColumnOrName) -> Column:
    """Seconds of an ISO-8601 duration ``P[nW][nD][T[nH][nM][n[.n]S]]`` with at least one number.

    ``'P0D'`` is 0; years, months, a bare ``'P'`` and malformed text are NULL.
    """
    c = col(c)
    total = None
    for group, unit in enumerate(DURATION_UNIT_SECONDS, start=1):
        piece = F.regexp_extract(c, DURATION_PATTERN, group)
        value = F.coalesce(F.nullif(piece, F.lit("")).cast("double"), F.lit(0.0)) * F.lit(float(unit))
        total = value if total is None else total + value
    valid = c.rlike(DURATION_PATTERN) & c.rlike("[0-9]") & ~c.rlike(r"T\z")
    return F.when(valid, total)
