"""Planned, overridden and defined shifts, and roster audits.

Shift resolution for an employee-day (org unit, employee, day):

1. planned code: the roster row of the key; of several, the greatest code.
2. override: an override of the org unit and employee whose closed range
   covers the day (a NULL end never matches); of several, the latest start,
   then the greatest code.  A matching override with a NULL code erases the
   plan.  Overrides apply even without a roster row.
3. definition: the primary-language definition of (org unit, code); of
   several, the greatest (start, end, tolerance).  Both ends are placed on the
   work date, so an overnight shift ends before it starts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.functions import at_time_of_day, time_of_day_seconds
from shiftwise.functions.timecalc import int_div
from shiftwise.policy import DEFAULT_POLICY, Policy
from shiftwise.schemas import DAY_KEY


def roster_plan(roster: DataFrame) -> DataFrame:
    """One row per roster key: the greatest code and the number of plans."""
    return roster.groupBy(*DAY_KEY).agg(
        F.max("shift_code").alias("planned_code"), F.count(F.lit(1)).alias("plan_count")
    )


def roster_shift(days: DataFrame, roster: DataFrame) -> DataFrame:
    """``days`` with ``planned_code``: the planned shift of each key, NULL if none."""
    plan = roster_plan(roster).select(*DAY_KEY, "planned_code")
    return days.join(plan, DAY_KEY, "left")


def override_choice(keys: DataFrame, overrides: DataFrame) -> DataFrame:
    """The winning override per key that any override covers.

    Returns (org_unit, employee_code, work_date, override_code).  Only keys
    with a covering override appear.
    """
    k = keys.select(*DAY_KEY).alias("k")
    o = overrides.filter(F.col("valid_to").isNotNull()).alias("o")
    cond = (
        (F.col("k.org_unit") == F.col("o.org_unit"))
        & (F.col("k.employee_code") == F.col("o.employee_code"))
        & (F.col("k.work_date") >= F.col("o.valid_from"))
        & (F.col("k.work_date") <= F.col("o.valid_to"))
    )
    return (
        k.join(o, cond, "inner")
        .groupBy("k.org_unit", "k.employee_code", "k.work_date")
        .agg(F.max(F.struct(F.col("o.valid_from"), F.col("o.shift_code"))).alias("pick"))
        .select(*DAY_KEY, F.col("pick.shift_code").alias("override_code"))
    )


def override_shift(planned: DataFrame, overrides: DataFrame) -> DataFrame:
    """``planned`` (with ``planned_code``) plus ``overridden`` and the resolved ``shift_code``."""
    choice = override_choice(planned, overrides).withColumn("matched", F.lit(True))
    return (
        planned.join(choice, DAY_KEY, "left")
        .withColumn("overridden", F.coalesce("matched", F.lit(False)))
        .withColumn(
            "shift_code",
            F.when(F.col("overridden"), F.col("override_code")).otherwise(F.col("planned_code")),
        )
        .drop("matched", "override_code")
    )


def shift_definitions(shifts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One primary-language definition per (org_unit, shift_code), the greatest window."""
    return (
        shifts.filter(F.col("language_code") == policy.primary_language)
        .groupBy("org_unit", "shift_code")
        .agg(F.max(F.struct("start_time", "end_time", "tolerance_min")).alias("d"))
        .select(
            "org_unit",
            "shift_code",
            F.col("d.start_time").alias("start_time"),
            F.col("d.end_time").alias("end_time"),
            F.col("d.tolerance_min").alias("tolerance_min"),
        )
    )


def shift_length(start_time: F.Column, end_time: F.Column) -> F.Column:
    """Whole minutes from start to end time of day; negative overnight; NULL if either is NULL."""
    return F.when(
        start_time.isNotNull() & end_time.isNotNull(),
        int_div(time_of_day_seconds(end_time) - time_of_day_seconds(start_time), 60).cast("int"),
    )


def shift_window(
    days: DataFrame, shifts: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """``days`` (with ``shift_code``) plus the shift's start, end, length and grace.

    Shift definitions are a small table, which Spark broadcasts, so the day rows
    are not shuffled for this lookup.
    """
    defs = shift_definitions(shifts, policy).withColumn("defined", F.lit(True))
    joined = days.join(defs, ["org_unit", "shift_code"], "left")
    defined = F.coalesce(F.col("defined"), F.lit(False))
    return joined.withColumns(
        {
            "shift_start_ts": F.when(defined, at_time_of_day("work_date", "start_time")),
            "shift_end_ts": F.when(defined, at_time_of_day("work_date", "end_time")),
            "shift_min": shift_length(F.col("start_time"), F.col("end_time")),
        }
    ).drop("start_time", "end_time", "defined")


def resolve_shifts(
    keys: DataFrame,
    roster: DataFrame,
    overrides: DataFrame,
    shifts: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    dates: list[dt.date] | None = None,
) -> DataFrame:
    """Full shift resolution of distinct keys: plan, override and calendar window.

    ``dates`` (all dates of the keys) limits the roster to those dates before
    it is reduced, so a run reads and aggregates the roster of its own days,
    not all history.
    """
    if dates is not None:
        roster = roster.filter(F.col("work_date").isin(dates))
    return shift_window(override_shift(roster_shift(keys, roster), overrides), shifts, policy)


def resolved_roster(roster: DataFrame, overrides: DataFrame) -> DataFrame:
    """Every planned roster day with its effective shift after overrides."""
    plan = roster_plan(roster)
    return override_shift(plan, overrides).select(
        *DAY_KEY,
        "planned_code",
        F.col("plan_count").cast("bigint").alias("plan_count"),
        "overridden",
        "shift_code",
    )


def roster_conflicts(roster: DataFrame) -> DataFrame:
    """Roster keys planned more than once, their distinct codes and the chosen one."""
    return (
        roster.groupBy(*DAY_KEY)
        .agg(
            F.count(F.lit(1)).alias("plans"),
            F.array_sort(F.collect_set("shift_code")).alias("codes"),
            F.max("shift_code").alias("chosen"),
        )
        .filter(F.col("plans") > 1)
    )


def overlapping_overrides(overrides: DataFrame) -> DataFrame:
    """Days covered by two or more overrides of one employee in one org unit.

    Each row's closed range is expanded to its days; the days of one key then
    aggregate with partial aggregation, so no pairs of overrides are formed.
    """
    covering = overrides.filter(
        F.col("valid_to").isNotNull() & (F.col("valid_to") >= F.col("valid_from"))
    ).select(
        "org_unit",
        "employee_code",
        "valid_from",
        "shift_code",
        F.explode(F.sequence("valid_from", "valid_to")).alias("work_date"),
    )
    return (
        covering.groupBy(*DAY_KEY)
        .agg(
            F.count(F.lit(1)).alias("overrides"),
            F.max(F.struct("valid_from", "shift_code")).alias("pick"),
        )
        .filter(F.col("overrides") > 1)
        .select(*DAY_KEY, "overrides", F.col("pick.shift_code").alias("shift_code"))
    )


def shift_definition_conflicts(shifts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Shifts defined more than once in one org unit in the primary language."""
    primary = shifts.filter(F.col("language_code") == policy.primary_language)
    window = F.struct("start_time", "end_time", "tolerance_min")
    return (
        primary.groupBy("org_unit", "shift_code")
        .agg(
            F.count(F.lit(1)).alias("definitions"),
            F.count_distinct(window).alias("distinct_windows"),
            F.max(window).alias("best"),
        )
        .filter(F.col("definitions") > 1)
        .select(
            "org_unit",
            "shift_code",
            "definitions",
            "distinct_windows",
            F.col("best.tolerance_min").alias("chosen_tolerance"),
        )
    )


def unknown_shift_codes(
    roster: DataFrame, shifts: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Roster (org unit, code) pairs with no primary-language definition."""
    defined = (
        shifts.filter(F.col("language_code") == policy.primary_language)
        .select("org_unit", "shift_code")
        .distinct()
    )
    return (
        roster.groupBy("org_unit", "shift_code")
        .agg(F.count(F.lit(1)).alias("days"))
        .join(defined, ["org_unit", "shift_code"], "left_anti")
    )
