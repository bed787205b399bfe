"""Durations between wall-clock instants without time zone.

A duration is computed from calendar day numbers and the time-of-day fields, so
no session time zone or daylight-saving rule can shift it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftwise.functions.parsing import time_of_day_seconds


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(numerator: Column, denominator: int) -> Column:
    """Integral division of longs, truncating toward zero (SQL ``div``)."""
    return F.call_function("div", numerator.cast("bigint"), F.lit(denominator).cast("bigint"))


def wall_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a wall-clock timestamp."""
    t = _col(ts)
    return (
        F.unix_date(F.to_date(t)).cast("bigint") * 86400
        + F.hour(t) * 3600
        + F.minute(t) * 60
        + F.second(t)
    )


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``; negative when end is earlier."""
    return wall_seconds(end) - wall_seconds(start)


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero, as int."""
    return int_div(seconds_between(start, end), 60).cast("int")


def legacy_minutes(seconds: Column) -> Column:
    """Minutes as the original database stored them, which can lose one minute.

    The source divided seconds by 3600.00 keeping seven decimals, multiplied by
    60 and cut the result to an integer: 60 s gives 0, 120 s gives 1, 180 s
    gives 3.  Computed in integers, truncating toward zero for negative values.
    """
    hours_e7 = int_div(seconds.cast("bigint") * 10000000, 3600)
    return int_div(hours_e7 * 60, 10000000).cast("int")


def at_time_of_day(day: str | Column, time_text: str | Column) -> Column:
    """The wall-clock instant of ``day`` at ``HH:mm:ss`` text; NULL time is midnight."""
    return F.timestamp_add(
        "SECOND", time_of_day_seconds(time_text), _col(day).cast("timestamp_ntz")
    )
