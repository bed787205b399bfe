"""Attendance by shift day, and planned against present staff per hour.

The nightly timesheet books a punch on its calendar day, which splits a night
shift in two.  Here a punch belongs to the nearest planned shift of its
employee, so an exit after midnight counts on the day the shift began.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwise.functions import time_of_day_seconds, wall_seconds
from shiftwise.functions.timecalc import int_div
from shiftwise.operators.assignments import authorised, covered_days
from shiftwise.operators.audits import file_date
from shiftwise.operators.measures import add_measures, apply_holidays
from shiftwise.operators.shifts import resolved_roster, shift_definitions
from shiftwise.plans.materialize import materialize
from shiftwise.policy import DEFAULT_POLICY, Policy
from shiftwise.schemas import DAY_KEY, EMPLOYEE_DAY

#: A punch further than this from every shift stays on its calendar day.
REACH_MINUTES = 240
#: Calendar days in reach of a shift, counted from its own date: it can start just after midnight and end late the next day.
DAYS_AFTER = (-1, 0, 1, 2)


def shift_times(resolved: DataFrame, shifts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Resolved roster days with the window of their shift; an end not after the start is on the next day.

    ``shift_min`` is the true length, also overnight.  A shift without a start
    or an end has no window: all its columns but the code are NULL.  Times of
    day are read once per definition, not per roster day.
    """
    start, end = time_of_day_seconds("start_time"), time_of_day_seconds("end_time")
    windows = shift_definitions(shifts, policy).filter("start_time IS NOT NULL AND end_time IS NOT NULL").select(
        "org_unit", "shift_code", "tolerance_min", start.alias("from_s"), F.when(end > start, end).otherwise(end + 86400).alias("to_s")
    ).filter("from_s IS NOT NULL AND to_s IS NOT NULL")
    at = lambda seconds: F.timestamp_add("SECOND", F.col(seconds), F.col("work_date").cast("timestamp_ntz"))
    return resolved.select(*DAY_KEY, "shift_code").join(windows, ["org_unit", "shift_code"], "left").select(
        *DAY_KEY, "shift_code", at("from_s").alias("shift_start_ts"), at("to_s").alias("shift_end_ts"),
        int_div(F.col("to_s") - F.col("from_s"), 60).cast("int").alias("shift_min"), "tolerance_min", "from_s", "to_s",
    )


def planned_shifts(resolved: DataFrame, shifts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The days of ``shift_times`` whose shift has a start and an end."""
    return shift_times(resolved, shifts, policy).filter("shift_min IS NOT NULL")


def _nearest_day() -> Column:
    """Date of the nearest shift in reach of ``punch_s``, the earlier of two at one distance; NULL if none."""
    def shift(i: int) -> Column:
        start, end = F.col(f"start_{i}"), F.col(f"end_{i}")
        away = F.greatest(start - F.col("punch_s"), F.col("punch_s") - end, F.lit(0).cast("bigint"))
        day = F.date_add("work_date", -DAYS_AFTER[i])
        return F.when(start.isNotNull() & (away <= REACH_MINUTES * 60), F.struct(away.alias("away"), start.alias("start"), day.alias("day")))

    return F.least(*[shift(i) for i in range(len(DAYS_AFTER))])["day"]


def shift_day_timesheet(
    staged: DataFrame, master: dict[str, DataFrame], policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """One row per org unit, employee and shift day with punches and an authorised assignment.

    ``staged`` are typed rows, read twice (``stage_clean_punches`` writes them).  A roster has one shift per
    day, so at most four are in reach of a calendar day; they stand side by side
    in its row, and each punch picks the nearest.  Punches are joined once on
    employee and day and never paired with a whole roster.  The resolved roster
    is written once; as its files and those of the punches are far smaller than
    their rows, merge joins keep Spark from gathering them in one place.
    """
    resolved = materialize(resolved_roster(master["roster"], master["shift_overrides"]).select(*DAY_KEY, "shift_code"))
    shifts = planned_shifts(resolved, master["shifts"], policy)
    reach_s = REACH_MINUTES * 60
    after = F.sequence(F.when(F.col("from_s") < reach_s, -1).otherwise(0), int_div(F.col("to_s") + reach_s, 86400).cast("int"))
    midnight = F.unix_date("work_date").cast("bigint") * 86400
    reached = shifts.select(
        *DAY_KEY, (midnight + F.col("from_s")).alias("start"), (midnight + F.col("to_s")).alias("end"), F.explode(after).alias("after")
    ).withColumn("work_date", F.date_add("work_date", F.col("after")))
    near = reached.groupBy(*DAY_KEY).agg(
        *[F.max(F.when(F.col("after") == n, F.col(c))).alias(f"{c}_{i}") for i, n in enumerate(DAYS_AFTER) for c in ("start", "end")]
    )

    punches = staged.filter("employee_code IS NOT NULL AND punch_ts IS NOT NULL").select(*EMPLOYEE_DAY, "punch_ts")
    units = authorised(master["assignments"], policy).select("org_unit", "employee_code").distinct()
    days = punches.select(*EMPLOYEE_DAY).distinct().join(units, "employee_code").join(near, DAY_KEY, "left")
    booked = (
        punches.withColumn("punch_s", wall_seconds("punch_ts")).join(days.hint("merge"), EMPLOYEE_DAY)
        .select("org_unit", "employee_code", F.coalesce(_nearest_day(), F.col("work_date")).alias("work_date"), "punch_ts")
        .groupBy(*DAY_KEY).agg(F.min("punch_ts").alias("in_ts"), F.max("punch_ts").alias("out_ts"))
    )
    planned = shift_times(resolved, master["shifts"], policy).drop("from_s", "to_s")
    rows = covered_days(booked, master["assignments"], policy).join(planned.hint("merge"), DAY_KEY, "left")
    return apply_holidays(add_measures(rows, policy), master["holidays"]).select(
        *DAY_KEY, "in_ts", "out_ts", "regular_min", "overtime_min", "late_min", "early_min", "shift_code", "exception_status"
    )


def staffing_coverage(
    shift_days: DataFrame, punches: DataFrame, master: dict[str, DataFrame], policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Planned and present employees per org unit and clock hour, over the dates that have landed.

    ``shift_days`` is the result of ``shift_day_timesheet``.  A planned shift
    counts in every hour it overlaps, presence from first in to last out with
    both ends; nobody is planned on holidays.
    """
    resolved = resolved_roster(master["roster"], master["shift_overrides"])
    holidays = master["holidays"].select(F.col("holiday_date").alias("work_date"))
    shifts = planned_shifts(resolved, master["shifts"], policy).join(holidays, "work_date", "left_anti")

    def hours(rows: DataFrame, first: Column, last: Column, planned: int) -> DataFrame:
        hour = lambda ts: F.timestamp_add("HOUR", F.hour(ts), F.to_date(ts).cast("timestamp_ntz"))
        each = F.explode(F.sequence(hour(first), hour(last), F.expr("INTERVAL 1 HOUR")))
        return rows.select("org_unit", "employee_code", each.alias("hour_start"), F.lit(planned).alias("planned"), F.lit(1 - planned).alias("present"))

    before_end = F.timestamp_add("SECOND", F.lit(-1), F.col("shift_end_ts"))
    staff = hours(shifts, F.col("shift_start_ts"), before_end, 1).union(
        hours(shift_days, F.col("in_ts"), F.col("out_ts"), 0)
    )
    first, last = punches.agg(F.min(file_date()), F.max(file_date())).first()
    return (
        staff.filter(F.to_date("hour_start").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
        .groupBy("org_unit", "hour_start", "employee_code").agg(F.max("planned").alias("planned"), F.max("present").alias("present"))
        .groupBy("org_unit", "hour_start").agg(F.sum("planned").alias("planned"), F.sum("present").alias("present"))
        .withColumn("gap", F.col("planned") - F.col("present"))
    )
