"""First entry and last exit of each employee-day.

Direction flags are not trusted: the first entry is the earliest punch of the
employee and day and the last exit the latest, in any org unit.  Stored
timesheet rows of the same employee and day (any org unit) take part, so a
late punch can only widen a stored day, never shrink it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.schemas import DAY_KEY, EMPLOYEE_DAY


def batch_bounds(staged: DataFrame) -> DataFrame:
    """Earliest and latest new punch per (employee_code, work_date).

    Partial aggregation keeps the shuffle at one row per key and task, so a
    badge shared by thousands of people costs no more than any other key.
    """
    return (
        staged.filter(F.col("employee_code").isNotNull() & F.col("work_date").isNotNull())
        .groupBy(*EMPLOYEE_DAY)
        .agg(F.min("punch_ts").alias("batch_in"), F.max("punch_ts").alias("batch_out"))
    )


def prior_bounds(stored: DataFrame, touched: DataFrame) -> DataFrame:
    """Stored first-in and last-out of the employee-days in ``touched``, any org unit.

    ``touched`` holds (employee_code, work_date) pairs, for example staged rows.
    One row per pair with at least one stored row; NULL times are ignored.
    """
    keys = touched.filter(F.col("work_date").isNotNull()).select(*EMPLOYEE_DAY).distinct()
    return (
        stored.select(*EMPLOYEE_DAY, "in_ts", "out_ts")
        .join(keys, EMPLOYEE_DAY, "left_semi")
        .groupBy(*EMPLOYEE_DAY)
        .agg(F.min("in_ts").alias("prior_in"), F.max("out_ts").alias("prior_out"))
    )


def day_span(days: DataFrame, bounds: DataFrame, prior: DataFrame | None) -> DataFrame:
    """``days`` with ``in_ts`` and ``out_ts``: new punches folded with stored times.

    ``bounds`` are the batch's earliest and latest punch per employee-day
    (``batch_bounds``); ``prior`` the stored times (``prior_bounds``) or None.
    """
    spans = bounds
    if prior is not None:
        spans = spans.join(prior, EMPLOYEE_DAY, "left")
    else:
        spans = spans.withColumn("prior_in", F.lit(None).cast("timestamp_ntz")).withColumn(
            "prior_out", F.lit(None).cast("timestamp_ntz")
        )
    spans = spans.select(
        *EMPLOYEE_DAY,
        F.least("batch_in", "prior_in").alias("in_ts"),
        F.greatest("batch_out", "prior_out").alias("out_ts"),
    )
    return days.join(spans, EMPLOYEE_DAY, "left")


def first_in(days: DataFrame, staged: DataFrame, prior: DataFrame | None) -> DataFrame:
    """Each employee-day's first entry: earliest new punch or stored in time."""
    return day_span(days, batch_bounds(staged), prior).select(*DAY_KEY, "in_ts")


def last_out(days: DataFrame, staged: DataFrame, prior: DataFrame | None) -> DataFrame:
    """Each employee-day's last exit: latest new punch or stored out time."""
    return day_span(days, batch_bounds(staged), prior).select(*DAY_KEY, "out_ts")
