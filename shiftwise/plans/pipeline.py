"""The timesheet pipeline: punches in, timesheet rows out.

Two forms share the same rules.

``batch_days`` treats all given punches as one run against the stored
timesheet: employee-days, first in and last out, resolved shift, measures,
status and the holiday rule.

``sequential_days`` gives the result of running every landed file as its own
batch, in file-name order, each against the timesheet the previous files left
behind, without running the files one after another.  Because a run only ever
widens a day's span and a NULL never overwrites a stored value, the sequence
collapses to:

* per employee-day and file, the file's earliest and latest punch;
* a running minimum and maximum over files in name order, seeded with the
  stored times of that employee-day (any org unit): the span after each file;
* the measures of each (org unit, employee, day, file) from that span;
* per key, the span after the last file and, for each measure, the value of
  the last file in which it was not NULL.

Merging that with the stored rows (``coalesce(new, stored)``) equals the
file-by-file result.  Every step is a partial aggregation, a window over the
few files that touch one employee-day, or a key join, so the whole backlog
runs as one parallel plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.functions import parse_punches
from shiftwise.operators.assignments import day_coverage, distinct_employee_days
from shiftwise.operators.bounds import batch_bounds, day_span, prior_bounds
from shiftwise.operators.measures import add_measures, apply_holidays
from shiftwise.operators.shifts import resolve_shifts
from shiftwise.operators.timesheet import on_dates, touched_dates
from shiftwise.plans.materialize import materialize
from shiftwise.policy import DEFAULT_POLICY, Policy
from shiftwise.schemas import DAY_KEY, EMPLOYEE_DAY

DAY_COLUMNS = [
    *DAY_KEY,
    "in_ts",
    "out_ts",
    "planned_code",
    "overridden",
    "shift_code",
    "shift_start_ts",
    "shift_end_ts",
    "shift_min",
    "tolerance_min",
    "regular_min",
    "overtime_min",
    "late_min",
    "early_min",
    "exception_status",
]


def stored_on_dates(stored: DataFrame, days: DataFrame) -> DataFrame:
    """Stored rows on the work dates of ``days`` (a date filter)."""
    return on_dates(stored, touched_dates(days))


def day_keys(staged: DataFrame, assignments: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Distinct (org_unit, employee_code, work_date) the staged rows touch."""
    return (
        day_coverage(distinct_employee_days(staged), assignments, policy)
        .select(*DAY_KEY)
        .distinct()
    )


def batch_days(
    staged: DataFrame,
    master: dict[str, DataFrame],
    policy: Policy = DEFAULT_POLICY,
    use_stored: bool = True,
    holidays: bool = True,
) -> DataFrame:
    """All computed columns of each employee-day of one run.

    ``staged`` are typed rows (``stage_punches``); they are reduced once to
    per-employee-day bounds, which every later step reads.  With ``use_stored`` the
    stored timesheet's times of the same employee-days widen the span.  With
    ``holidays`` the holiday rule is applied to regular and overtime minutes.
    """
    bounds = materialize(batch_bounds(staged))
    dates = touched_dates(bounds)
    keys = materialize(day_keys(bounds, master["assignments"], policy))
    prior = None
    if use_stored:
        stored = on_dates(master["timesheet"], dates)
        prior = prior_bounds(stored, keys)
    spans = day_span(keys, bounds, prior)
    days = add_measures(
        resolve_shifts(
            spans, master["roster"], master["shift_overrides"], master["shifts"], policy, dates
        ),
        policy,
    )
    if holidays:
        days = apply_holidays(days, master["holidays"])
    return days.select(*DAY_COLUMNS)


def file_day_bounds(punches: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per accepted file and employee-day: the file's earliest and latest punch.

    Reads the raw rows once.  Each (file, employee, day) group is reduced with
    partial aggregation and written once (``materialize``); its lowest row
    error travels with it, and files with any error are dropped as a whole by
    an anti join against the written list of rejected files.
    Rows without a code or a date are kept only for that validation.  With
    ``policy.on_error == 'row'`` invalid rows are dropped one by one instead
    and no file is rejected.
    """
    typed = parse_punches(punches).select("file_name", "employee_code", "work_date", "punch_ts", "error_id")
    if policy.on_error == "row":
        typed = typed.filter(F.col("error_id").isNull())
    groups = materialize(
        typed.groupBy("file_name", *EMPLOYEE_DAY)
        .agg(
            F.min("punch_ts").alias("batch_in"),
            F.max("punch_ts").alias("batch_out"),
            F.min("error_id").alias("error_id"),
        )
    )
    rejected = materialize(
        groups.groupBy("file_name")
        .agg(F.min("error_id").alias("file_error"))
        .filter(F.col("file_error").isNotNull())
        .select("file_name")
    )
    return (
        groups.join(rejected, "file_name", "left_anti")
        .filter(F.col("employee_code").isNotNull() & F.col("work_date").isNotNull())
        .select("file_name", *EMPLOYEE_DAY, "batch_in", "batch_out")
    )


def _latest(name: str) -> F.Column:
    """Value of ``name`` in the last file by name, NULL included."""
    return F.max_by(F.col(name), F.col("file_name"))


def _last_set(name: str) -> F.Column:
    """Value of ``name`` in the last file (by name) where it is not NULL."""
    return F.max_by(F.col(name), F.when(F.col(name).isNotNull(), F.col("file_name")))


def computed_file_days(
    punches: DataFrame,
    master: dict[str, DataFrame],
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """What each accepted file, run in name order, computes for the keys it touches.

    One row per ``file_name`` and (org_unit, employee_code, work_date), with the
    span after that file and the measures, shift and status that follow from it.
    """
    file_days = file_day_bounds(punches, policy)
    keys = materialize(day_keys(file_days, master["assignments"], policy))
    matched = keys.select(*EMPLOYEE_DAY).distinct()
    # The dates of the written reduction cover every key's date and are cheap to read.
    dates = touched_dates(file_days)
    prior = prior_bounds(on_dates(master["timesheet"], dates), matched)

    running = Window.partitionBy(*EMPLOYEE_DAY).orderBy("file_name").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    spans = (
        file_days.join(matched, EMPLOYEE_DAY, "left_semi")
        .join(prior, EMPLOYEE_DAY, "left")
        .select(
            "file_name",
            *EMPLOYEE_DAY,
            F.least(F.min("batch_in").over(running), F.col("prior_in")).alias("in_ts"),
            F.greatest(F.max("batch_out").over(running), F.col("prior_out")).alias("out_ts"),
        )
    )
    shifts = resolve_shifts(
        keys, master["roster"], master["shift_overrides"], master["shifts"], policy, dates
    )
    return apply_holidays(
        add_measures(spans.join(shifts, EMPLOYEE_DAY, "inner"), policy), master["holidays"]
    )


def sequential_days(
    punches: DataFrame,
    master: dict[str, DataFrame],
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Final new values per key after running each accepted file in name order.

    Returns one row per (org_unit, employee_code, work_date) touched by any
    accepted file, with ``in_ts``, ``out_ts``, the measures, ``shift_code``,
    ``exception_status`` and ``batch_id`` (the first file that touched the key,
    which is the batch that inserts it when it has no stored row).
    """
    return final_days(computed_file_days(punches, master, policy), policy)


def final_days(file_days: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """What is left of ``computed_file_days`` after the last file."""
    measure = _latest if policy.clear_stale else _last_set
    return file_days.groupBy(*DAY_KEY).agg(
        _latest("in_ts").alias("in_ts"),
        _latest("out_ts").alias("out_ts"),
        measure("regular_min").alias("regular_min"),
        measure("overtime_min").alias("overtime_min"),
        measure("late_min").alias("late_min"),
        measure("early_min").alias("early_min"),
        _last_set("shift_code").alias("shift_code"),
        _last_set("exception_status").alias("exception_status"),
        F.min("file_name").alias("batch_id"),
    )
