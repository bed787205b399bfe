"""Matching punches to effective-dated assignments, and assignment audits.

An assignment row lets an employee's punches through for an org unit when its
status is authorised and its date range (both ends inclusive, a NULL end open)
covers the punch's work date.  Codes compare exactly unless an operator says
otherwise.

Punches are never joined to assignments row by row on the employee code alone:
a shared gate badge can carry a large share of all punches.  They are first
reduced to distinct (employee, day) pairs, which are matched, and the
coverage is joined back on (employee, day) where a join is needed at all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.functions import norm_code, work_date
from shiftwise.plans.materialize import dealt, materialize
from shiftwise.policy import DEFAULT_POLICY, Policy
from shiftwise.schemas import DAY_KEY, EMPLOYEE_DAY


#: Stands for the end of a range without one.
OPEN_END = dt.date(9999, 12, 31)


def authorised(assignments: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Assignment rows that can cover a day: authorised, range not backwards."""
    return assignments.filter(
        (F.col("auth_status") == policy.authorised_status)
        & F.col("valid_from").isNotNull()
        & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("valid_from")))
    ).select("org_unit", "employee_code", "valid_from", "valid_to")


def _covers(day: F.Column, valid_from: F.Column, valid_to: F.Column) -> F.Column:
    return (day >= valid_from) & (valid_to.isNull() | (day <= valid_to))


def day_coverage(
    employee_days: DataFrame, assignments: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """(employee_code, work_date, org_unit) for every covering assignment row.

    ``employee_days`` must be distinct on (employee_code, work_date); the
    result has one row per covering assignment row, so repeated assignment
    rows repeat.
    """
    a = authorised(assignments, policy).alias("a")
    d = employee_days.select(*EMPLOYEE_DAY).alias("d")
    return d.join(
        a,
        (F.col("d.employee_code") == F.col("a.employee_code"))
        & _covers(F.col("d.work_date"), F.col("a.valid_from"), F.col("a.valid_to")),
        "inner",
    ).select("d.employee_code", "d.work_date", "a.org_unit")


def covered_days(days: DataFrame, assignments: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Rows of ``days`` whose org unit, employee and date an authorised assignment covers, each kept once."""
    a, d = authorised(assignments, policy).alias("a"), days.alias("d")
    same = (F.col("d.org_unit") == F.col("a.org_unit")) & (F.col("d.employee_code") == F.col("a.employee_code"))
    return d.join(a, same & _covers(F.col("d.work_date"), F.col("a.valid_from"), F.col("a.valid_to")), "left_semi")


def distinct_employee_days(staged: DataFrame) -> DataFrame:
    """Distinct (employee_code, work_date) of staged rows with a code and a date."""
    return (
        staged.filter(F.col("employee_code").isNotNull() & F.col("work_date").isNotNull())
        .select(*EMPLOYEE_DAY)
        .distinct()
    )


def match_assignments(
    staged: DataFrame, assignments: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Attach the org unit of every covering authorised assignment to each staged row.

    One row per (staged row, assignment row) pair; unmatched rows vanish.  The
    coverage (one row per employee-day and covering assignment) is written
    first, so Spark knows its size: a small one is broadcast and the punches are
    not shuffled; a large one is joined on (employee, day), where adaptive
    execution splits a hot badge-day across tasks.
    """
    coverage = materialize(day_coverage(distinct_employee_days(staged), assignments, policy))
    return staged.join(coverage, EMPLOYEE_DAY, "inner").select(
        "org_unit", "employee_code", "work_date", "punch_ts"
    )


def employee_days(
    staged: DataFrame, assignments: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Distinct (org_unit, employee_code, work_date) a batch touches.

    Overlapping assignments in one org unit give one row; concurrent
    assignments in two org units give two rows for the same employee and day.
    """
    return (
        day_coverage(distinct_employee_days(staged), assignments, policy)
        .select(*DAY_KEY)
        .distinct()
    )


def match_assignments_relaxed(
    staged: DataFrame, assignments: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Employee-days matched after trimming and upper-casing both codes.

    One row per (org_unit, normalised code, work_date); ``employee_code`` is the
    assignment's code as stored, the least one when several normalise alike.
    """
    days = (
        staged.filter(F.col("employee_code").isNotNull() & F.col("work_date").isNotNull())
        .select(norm_code("employee_code").alias("code_key"), "work_date")
        .distinct()
        .alias("d")
    )
    a = authorised(assignments, policy).withColumn("code_key", norm_code("employee_code")).alias("a")
    return (
        days.join(
            a,
            (F.col("d.code_key") == F.col("a.code_key"))
            & _covers(F.col("d.work_date"), F.col("a.valid_from"), F.col("a.valid_to")),
        )
        .groupBy("a.org_unit", "d.code_key", "d.work_date")
        .agg(F.min("a.employee_code").alias("employee_code"))
        .select("org_unit", "employee_code", "work_date")
    )


def assignments_as_of(
    assignments: DataFrame, as_of: dt.date, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Each employee's authorised org units on ``as_of``, and how many at once."""
    day = F.lit(as_of).cast("date")
    per_unit = (
        authorised(assignments, policy)
        .filter(_covers(day, F.col("valid_from"), F.col("valid_to")))
        .groupBy("employee_code", "org_unit")
        .agg(F.max(F.col("valid_to").isNull()).alias("open_ended"))
    )
    return per_unit.withColumn(
        "n_org_units", F.count(F.lit(1)).over(Window.partitionBy("employee_code")).cast("bigint")
    )


def _merged_ranges(assignments: DataFrame, policy: Policy) -> DataFrame:
    """Authorised ranges per (employee, org unit), merged into disjoint spans.

    A NULL end is open.  Merging first bounds the rows each employee brings to
    the overlap join by the number of separate spans, not raw history rows.
    """
    far = F.lit(OPEN_END)
    rows = authorised(assignments, policy).select(
        "employee_code", "org_unit", "valid_from", F.coalesce("valid_to", far).alias("valid_to")
    ).distinct()
    w = Window.partitionBy("employee_code", "org_unit").orderBy("valid_from", "valid_to")
    prior_end = F.max("valid_to").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = rows.withColumn(
        "new_span",
        F.when(prior_end.isNull() | (F.col("valid_from") > F.date_add(prior_end, 1)), 1).otherwise(0),
    ).withColumn("span", F.sum("new_span").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return starts.groupBy("employee_code", "org_unit", "span").agg(
        F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to")
    )


def overlapping_assignments(assignments: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Employees authorised in two org units on a shared day, with the first such day."""
    spans = _merged_ranges(assignments, policy)
    a, b = spans.alias("a"), spans.alias("b")
    pairs = a.join(
        b,
        (F.col("a.employee_code") == F.col("b.employee_code"))
        & (F.col("a.org_unit") < F.col("b.org_unit"))
        & (F.col("a.valid_from") <= F.col("b.valid_to"))
        & (F.col("b.valid_from") <= F.col("a.valid_to")),
    )
    return pairs.groupBy(
        F.col("a.employee_code").alias("employee_code"),
        F.col("a.org_unit").alias("org_unit_a"),
        F.col("b.org_unit").alias("org_unit_b"),
    ).agg(F.min(F.greatest("a.valid_from", "b.valid_from")).alias("overlap_from"))


def assignment_timeline(assignments: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Periods of each employee that never overlap, each with the org units that cover it.

    Merged ranges of one org unit neither overlap nor touch, so wherever one
    starts or ends the set of units changes, and a period lasts from one such
    day to the next.
    """
    spans = _merged_ranges(assignments, policy).select("employee_code", "org_unit", "valid_from", "valid_to")
    after = F.when(F.col("valid_to") < F.lit(OPEN_END), F.date_add("valid_to", 1))
    cuts = spans.select("employee_code", F.explode(F.array("valid_from", after)).alias("cut")).filter("cut IS NOT NULL").distinct()
    last = F.date_sub(F.lead("cut").over(Window.partitionBy("employee_code").orderBy("cut")), 1)
    covers = (F.col("c.employee_code") == F.col("s.employee_code")) & F.col("c.cut").between(F.col("s.valid_from"), F.col("s.valid_to"))
    return (
        cuts.withColumn("last", last).alias("c").join(spans.alias("s"), covers)
        .groupBy("c.employee_code", F.col("c.cut").alias("valid_from"), F.col("c.last").alias("valid_to"))
        .agg(F.array_sort(F.collect_set("s.org_unit")).alias("org_units"))
    )


def backward_assignment_ranges(assignments: DataFrame) -> DataFrame:
    """Assignment rows whose end date is before their start date; they never match."""
    return assignments.filter(
        F.col("valid_to").isNotNull() & (F.col("valid_to") < F.col("valid_from"))
    ).select("org_unit", "employee_code", "auth_status", "valid_from", "valid_to")


def unmatched_punches(
    punches: DataFrame, assignments: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Dated punches no authorised assignment covers, per landed employee code.

    Counts are pre-aggregated per (code, day) before the coverage test, so a
    busy badge adds one row per day to the join, not one per punch.
    """
    per_day = materialize(
        punches.select("employee_code", work_date("attendance_date").alias("work_date"))
        .filter(F.col("work_date").isNotNull())
        .groupBy("employee_code", "work_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    covered = day_coverage(
        per_day.filter(F.col("employee_code").isNotNull()).select(*EMPLOYEE_DAY), assignments, policy
    ).select(*EMPLOYEE_DAY).distinct()
    left = per_day.join(covered, EMPLOYEE_DAY, "left_anti")
    # A NULL code never matches; the anti join keeps it as its own group.
    return left.groupBy("employee_code").agg(
        F.sum("n").cast("bigint").alias("punches"),
        F.min("work_date").alias("first_date"),
        F.max("work_date").alias("last_date"),
    )


def code_case_mismatches(punches: DataFrame, assignments: DataFrame) -> DataFrame:
    """Landed codes that match an assigned code only after trim and upper-case.

    Every badge has its own code, so a task that counts punches where it reads
    them holds nearly all codes.  They are dealt out by code first, those of a
    busy badge in several shares.  Assigned codes are counted with them, which
    tells the unknown ones without another pass over the punches.
    """
    share = F.pmod(F.xxhash64("file_name"), F.lit(16))
    landed = punches.select("employee_code", share.alias("share"), F.lit(1).alias("punch"))
    assigned = assignments.select("employee_code", F.lit(0).alias("share"), F.lit(None).alias("punch"))
    codes = dealt(landed.union(assigned).filter("employee_code IS NOT NULL"), "employee_code", "share")
    unknown = (
        codes.groupBy("employee_code")
        .agg(F.count("punch").alias("punches"), F.count(F.lit(1)).alias("rows"))
        .filter("punches = rows")
        .select("employee_code", norm_code("employee_code").alias("normalized_code"), "punches")
    )
    normalised = assignments.select(norm_code("employee_code").alias("normalized_code")).hint("merge")
    return unknown.join(normalised, "normalized_code", "left_semi").select("employee_code", "normalized_code", "punches")


def assignment_transfers(assignments: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Moves of an employee from one org unit to another.

    Authorised ranges are merged into spans per (employee, org unit) first.
    Taking an employee's spans in order of start date (then org unit), each
    span is compared with the earlier one that ended last: it is a transfer if
    that one was in another org unit and had ended.  ``gap_days`` counts the days between leaving and
    joining (0 for a move on the next day).  The window runs over one
    employee's merged spans, which history, not punches, bounds.
    """
    spans = _merged_ranges(assignments, policy)
    order = Window.partitionBy("employee_code").orderBy("valid_from", "org_unit", "valid_to")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    linked = spans.withColumn("last", F.max(F.struct("valid_to", "org_unit")).over(earlier)).select(
        "employee_code",
        F.col("last.org_unit").alias("from_org_unit"),
        F.col("last.valid_to").alias("left_on"),
        F.col("org_unit").alias("to_org_unit"),
        F.col("valid_from").alias("joined_on"),
    )
    return linked.filter(
        F.col("from_org_unit").isNotNull()
        & (F.col("to_org_unit") != F.col("from_org_unit"))
        & (F.col("joined_on") > F.col("left_on"))
    ).select(
        "employee_code",
        "from_org_unit",
        "to_org_unit",
        "left_on",
        "joined_on",
        (F.datediff("joined_on", "left_on") - 1).alias("gap_days"),
    )
