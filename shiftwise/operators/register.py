"""The monthly attendance register: one mark per employee and calendar day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.operators.measures import holiday_dates
from shiftwise.operators.shifts import resolved_roster
from shiftwise.policy import DEFAULT_POLICY, STATUS_ABSENT, STATUS_MISSED_IN, STATUS_MISSED_OUT, STATUS_OK, Policy
from shiftwise.schemas import DAY_KEY, EMPLOYEE_DAY

HOLIDAY, DAY_OFF, ELSEWHERE = "HOL", "OFF", "ELSE"


def attendance_register(
    roster: DataFrame, overrides: DataFrame, holidays: DataFrame, timesheet: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Marks of each org unit, employee and month over the dates the timesheet spans.

    A day is marked with its timesheet status; without a timesheet row it is a
    holiday, a day off, a day worked in another org unit, or an absence, in
    this order.  Calendar days that are neither planned nor worked are NULL.
    """
    first, last = timesheet.agg(F.min("work_date"), F.max("work_date")).first()
    spanned = roster.filter(F.col("work_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    planned = resolved_roster(spanned, overrides).select(*DAY_KEY, "shift_code")
    worked = timesheet.groupBy(*DAY_KEY).agg(F.max("exception_status").alias("status"))
    anywhere = timesheet.select(*EMPLOYEE_DAY).distinct().withColumn("elsewhere", F.lit(True))
    days = (
        planned.join(worked, DAY_KEY, "full_outer")
        .join(anywhere, EMPLOYEE_DAY, "left")
        .join(holiday_dates(holidays), "work_date", "left")
    )
    mark = (
        F.when(F.col("status").isNotNull(), F.col("status"))
        .when(F.col("is_holiday"), HOLIDAY)
        .when(F.col("shift_code").isNull() | (F.col("shift_code") == policy.day_off_code), DAY_OFF)
        .when(F.col("elsewhere"), ELSEWHERE)
        .otherwise(STATUS_ABSENT)
    )
    month = F.trunc("work_date", "MONTH").alias("month")
    months = (
        days.select("org_unit", "employee_code", month, F.day("work_date").alias("day"), mark.alias("mark"))
        .groupBy("org_unit", "employee_code", "month")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("day", "mark"))).alias("by_day"),
            F.count(F.when(F.col("mark").isin(STATUS_OK, STATUS_MISSED_OUT, STATUS_MISSED_IN), 1)).alias("present_days"),
            F.count(F.when(F.col("mark") == STATUS_ABSENT, 1)).alias("absent_days"),
        )
    )
    calendar = F.sequence(F.lit(1), F.day(F.last_day("month")))
    marks = F.transform(calendar, lambda day: F.try_element_at("by_day", day))
    return months.select("org_unit", "employee_code", "month", marks.alias("marks"), "present_days", "absent_days")
