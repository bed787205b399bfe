"""Worked, overtime, late and early minutes, exception status and holidays.

Each measure is a conditional column over an employee-day that already holds
``in_ts``/``out_ts`` and its shift window; rows that fail a condition get NULL,
never 0, as the timesheet has always stored them.  Durations are whole
minutes truncated toward zero, computed on wall-clock time.

Established quirks that are kept by default (see ``Policy``):

* worked minutes include breaks and overtime;
* overnight shifts have a negative length, so their overtime is worked minutes
  plus that magnitude;
* late minutes include the grace period once the grace is exceeded;
* the early-going test fires for people who stay after the shift end plus
  grace, giving a negative or zero value; ``early_rule='before_end'`` counts
  minutes left before the end instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.functions import legacy_minutes, minutes_between, seconds_between
from shiftwise.policy import (
    DEFAULT_POLICY,
    STATUS_ABSENT,
    STATUS_MISSED_IN,
    STATUS_MISSED_OUT,
    STATUS_OK,
    Policy,
)
from shiftwise.schemas import OVERTIME_TYPE


def worked_minutes_expr(policy: Policy = DEFAULT_POLICY) -> F.Column:
    """Minutes from first in to last out; a missing exit counts as the entry."""
    out = F.coalesce(F.col("out_ts"), F.col("in_ts"))
    if policy.minute_rule == "legacy":
        return legacy_minutes(seconds_between(F.col("in_ts"), out))
    return minutes_between(F.col("in_ts"), out)


def overtime_expr() -> F.Column:
    """Worked minutes beyond the shift length; NULL unless strictly beyond."""
    return F.when(
        F.col("regular_min") > F.col("shift_min"), F.col("regular_min") - F.col("shift_min")
    ).cast(OVERTIME_TYPE)


def late_expr() -> F.Column:
    """Minutes from shift start to first entry, once past start plus grace."""
    deadline = F.timestamp_add("MINUTE", F.col("tolerance_min"), F.col("shift_start_ts"))
    return F.when(F.col("in_ts") > deadline, minutes_between("shift_start_ts", "in_ts"))


def early_expr(policy: Policy = DEFAULT_POLICY) -> F.Column:
    """Early-going minutes under the policy's rule (see module notes)."""
    if policy.early_rule == "before_end":
        limit = F.timestamp_add("MINUTE", -F.col("tolerance_min"), F.col("shift_end_ts"))
        return F.when(F.col("out_ts") < limit, minutes_between("out_ts", "shift_end_ts"))
    limit = F.timestamp_add("MINUTE", -F.col("tolerance_min"), F.col("out_ts"))
    return F.when(F.col("shift_end_ts") < limit, minutes_between("out_ts", "shift_end_ts"))


def status_expr(policy: Policy = DEFAULT_POLICY) -> F.Column:
    """Exception status; the first rule that holds wins.

    Both times NULL on a shift other than the day off: absent.  No exit, or an
    exit equal to the entry: missed out.  No entry: missed in.  Otherwise OK.
    """
    in_ts, out_ts = F.col("in_ts"), F.col("out_ts")
    return (
        F.when(
            in_ts.isNull() & out_ts.isNull() & (F.col("shift_code") != policy.day_off_code),
            F.lit(STATUS_ABSENT),
        )
        .when(out_ts.isNull() | (out_ts == in_ts), F.lit(STATUS_MISSED_OUT))
        .when(in_ts.isNull(), F.lit(STATUS_MISSED_IN))
        .otherwise(F.lit(STATUS_OK))
    )


def worked_minutes(days: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``days`` with ``regular_min``."""
    return days.withColumn("regular_min", worked_minutes_expr(policy))


def overtime_minutes(days: DataFrame) -> DataFrame:
    """``days`` (with ``regular_min`` and ``shift_min``) with ``overtime_min``."""
    return days.withColumn("overtime_min", overtime_expr())


def late_minutes(days: DataFrame) -> DataFrame:
    """``days`` with ``late_min``."""
    return days.withColumn("late_min", late_expr())


def early_minutes(days: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``days`` with ``early_min`` under the policy's early rule."""
    return days.withColumn("early_min", early_expr(policy))


def classify_exceptions(days: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``days`` with ``exception_status``."""
    return days.withColumn("exception_status", status_expr(policy))


def add_measures(days: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """All measures and the status, before the holiday rule, in one projection."""
    with_regular = days.withColumn("regular_min", worked_minutes_expr(policy))
    return with_regular.withColumns(
        {
            "overtime_min": overtime_expr(),
            "late_min": late_expr(),
            "early_min": early_expr(policy),
            "exception_status": status_expr(policy),
        }
    )


def holiday_dates(holidays: DataFrame) -> DataFrame:
    """Distinct holiday dates, marked ``is_holiday``."""
    return holidays.select(F.col("holiday_date").alias("work_date")).distinct().withColumn("is_holiday", F.lit(True))


def apply_holidays(days: DataFrame, holidays: DataFrame) -> DataFrame:
    """On a holiday, all worked minutes become overtime and regular becomes 0.

    Applies in every org unit; a date listed twice counts once.  Both new values
    read the values before the rule, so they are set in one projection.
    """
    flagged = days.join(holiday_dates(holidays), "work_date", "left")
    on_holiday = F.coalesce(F.col("is_holiday"), F.lit(False))
    return flagged.withColumns(
        {
            "overtime_min": F.when(on_holiday, F.col("regular_min").cast(OVERTIME_TYPE)).otherwise(
                F.col("overtime_min")
            ),
            "regular_min": F.when(on_holiday, F.lit(0)).otherwise(F.col("regular_min")),
        }
    ).drop("is_holiday")
