"""Column expressions shared by the operators.

Everything here builds a ``pyspark.sql.Column`` from built-in functions, so the
expressions stay inside whole-stage code generation; no Python runs per row.
"""

from shiftwise.functions.codes import direction, norm_code
from shiftwise.functions.parsing import (
    date_error,
    parse_punches,
    punch_error_id,
    punch_timestamp,
    time_error,
    time_of_day_seconds,
    too_long_error,
    work_date,
)
from shiftwise.functions.timecalc import (
    at_time_of_day,
    legacy_minutes,
    minutes_between,
    seconds_between,
    wall_seconds,
)

__all__ = [
    "at_time_of_day",
    "date_error",
    "direction",
    "legacy_minutes",
    "minutes_between",
    "norm_code",
    "parse_punches",
    "punch_error_id",
    "punch_timestamp",
    "seconds_between",
    "time_error",
    "time_of_day_seconds",
    "too_long_error",
    "wall_seconds",
    "work_date",
]
