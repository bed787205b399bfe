"""Ready-to-run jobs over a folder of tables.

Each function takes a ``SparkSession`` and the folder that holds the tables
(``<folder>/<table>.parquet``) and returns a lazy DataFrame.  Parameters that a
run fixes (run date, batch id, as-of date) default to the values of the
quarter-close restatement and can be passed explicitly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.operators import archive, badges, history, occupancy, payroll, register, shift_days
from shiftwise.operators import assignments as asg
from shiftwise.operators import audits, measures, punches, reports, sessions, shifts, timesheet
from shiftwise.operators.bounds import batch_bounds, day_span
from shiftwise.operators.bounds import prior_bounds as prior_bounds_op
from shiftwise.plans.jobs import restated_rows
from shiftwise.plans.materialize import materialize
from shiftwise.plans.pipeline import batch_days, computed_file_days, day_keys, sequential_days, stored_on_dates
from shiftwise.plans.remeasure import RECOMPUTED, remeasured_rows
from shiftwise.plans.replay import replay_failed_batches as replay
from shiftwise.policy import DEFAULT_POLICY, DEFAULT_RUN_DATE, Policy
from shiftwise.schemas import DAY_KEY
from shiftwise.sources import load_master_data, read_punches, read_table, table_path

ONE_RUN_BATCH_ID = "batch-1"
DEFAULT_AS_OF = dt.date(2026, 3, 15)


def _punches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_punches(spark, table_path(tables_dir, "punches"))


def _staged_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of every accepted file, taken as one run."""
    return punches.stage_punches(punches.accepted_punches(_punches(spark, tables_dir)))


def _one_run_days(
    spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY, holidays: bool = True
) -> DataFrame:
    master = load_master_data(spark, tables_dir)
    return batch_days(_staged_batch(spark, tables_dir), master, policy, holidays=holidays)


# --- whole runs ---------------------------------------------------------------


def build_timesheet(
    spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """The timesheet after running every landed file as its own batch, in name order.

    Each file's batch id is its file name.  Rejected files change nothing.
    """
    master = load_master_data(spark, tables_dir)
    days = sequential_days(_punches(spark, tables_dir), master, policy)
    return timesheet.upsert_timesheet(master["timesheet"], days, F.col("batch_id"), run_date, policy)


def backfill_timesheet(
    spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Restate the timesheet from all valid punch rows as one run, ignoring stored rows.

    Invalid rows are left out one by one instead of rejecting their file.
    """
    return restated_rows(_punches(spark, tables_dir), load_master_data(spark, tables_dir), run_date, policy)


def daily_attendance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First in, last out and worked minutes of each authorised employee-day.

    Uses every row with a valid date and time, whatever its file; no stored rows.
    """
    staged = punches.stage_punches(_punches(spark, tables_dir)).filter(
        F.col("punch_ts").isNotNull()
    )
    master = load_master_data(spark, tables_dir)
    bounds = materialize(batch_bounds(staged))
    keys = day_keys(bounds, master["assignments"])
    return measures.worked_minutes(day_span(keys, bounds, None)).select(
        *DAY_KEY, "in_ts", "out_ts", "regular_min"
    )


def load_master_data_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each master table a run reads."""
    master = load_master_data(spark, tables_dir)
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        for name, df in master.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# --- landing and validation ---------------------------------------------------


def read_landed_punches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed punch rows exactly as landed, with their file name."""
    return _punches(spark, tables_dir)


def validate_punch_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted or rejected, per landed file, with the rejecting error."""
    return punches.validate_punch_batch(_punches(spark, tables_dir))


def quarantine_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid punch rows, each with its own error."""
    return punches.quarantine_bad_rows(_punches(spark, tables_dir))


def reject_batch(
    spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Failure-log rows for every row of every rejected file."""
    return punches.reject_batch(_punches(spark, tables_dir), run_date)


def normalize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each punch's attendance date text parsed into a calendar date."""
    return punches.normalize_dates(_punches(spark, tables_dir))


def stage_punches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the accepted files."""
    return _staged_batch(spark, tables_dir)


# --- employee-days of one run ---------------------------------------------------


def match_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted punch with the org unit of every covering authorised assignment."""
    return asg.match_assignments(_staged_batch(spark, tables_dir), read_table(spark, tables_dir, "assignments"))


def match_assignments_relaxed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee-days matched ignoring case and surrounding spaces of codes."""
    return asg.match_assignments_relaxed(
        _staged_batch(spark, tables_dir), read_table(spark, tables_dir, "assignments")
    )


def employee_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct org unit, employee and day combinations of the run."""
    return asg.employee_days(_staged_batch(spark, tables_dir), read_table(spark, tables_dir, "assignments"))


def prior_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored first-in and last-out of the employee-days the run touches."""
    staged = _staged_batch(spark, tables_dir)
    stored = read_table(spark, tables_dir, "timesheet")
    keys = staged.filter(F.col("work_date").isNotNull()).select("employee_code", "work_date")
    return prior_bounds_op(stored_on_dates(stored, keys), keys)


def first_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First entry of each employee-day of the run."""
    return _one_run_days(spark, tables_dir).select(*DAY_KEY, "in_ts")


def last_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last exit of each employee-day of the run."""
    return _one_run_days(spark, tables_dir).select(*DAY_KEY, "out_ts")


def roster_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned shift of each employee-day of the run."""
    return _one_run_days(spark, tables_dir).select(*DAY_KEY, F.col("planned_code").alias("shift_code"))


def override_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned shift, override flag and resolved shift of each employee-day."""
    return _one_run_days(spark, tables_dir).select(*DAY_KEY, "planned_code", "overridden", "shift_code")


def shift_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved shift placed on the calendar, with length and grace."""
    return _one_run_days(spark, tables_dir).select(
        *DAY_KEY, "shift_code", "shift_start_ts", "shift_end_ts", "shift_min", "tolerance_min"
    )


def worked_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worked minutes from first in to last out."""
    return _one_run_days(spark, tables_dir, holidays=False).select(
        *DAY_KEY, "in_ts", "out_ts", "regular_min"
    )


def overtime_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worked minutes beyond the shift length, before the holiday rule."""
    return _one_run_days(spark, tables_dir, holidays=False).select(
        *DAY_KEY, "regular_min", "shift_min", "overtime_min"
    )


def late_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late-arrival minutes past the shift start plus grace."""
    return _one_run_days(spark, tables_dir).select(
        *DAY_KEY, "in_ts", "shift_start_ts", "tolerance_min", "late_min"
    )


def early_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Early-going measure under the established rule."""
    return _one_run_days(spark, tables_dir).select(
        *DAY_KEY, "out_ts", "shift_end_ts", "tolerance_min", "early_min"
    )


def early_leaving_before_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrected early-leaving measure: minutes left before the shift end minus grace."""
    policy = Policy(early_rule="before_end")
    return _one_run_days(spark, tables_dir, policy).select(
        *DAY_KEY, "out_ts", "shift_end_ts", "tolerance_min", "early_min"
    )


def legacy_minute_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worked minutes with the legacy rounding beside the exact figure."""
    days = _one_run_days(spark, tables_dir, holidays=False)
    legacy = measures.worked_minutes_expr(Policy(minute_rule="legacy"))
    return days.select(*DAY_KEY, legacy.alias("regular_min"), F.col("regular_min").alias("default_min"))


def classify_exceptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exception status of each employee-day."""
    return _one_run_days(spark, tables_dir).select(
        *DAY_KEY, "in_ts", "out_ts", "shift_code", "exception_status"
    )


def apply_holidays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regular and overtime minutes after the holiday rule."""
    return _one_run_days(spark, tables_dir).select(*DAY_KEY, "regular_min", "overtime_min")


# --- merging one run into the timesheet ---------------------------------------


def update_timesheet_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows the run touches, merged with the run's values."""
    stored = read_table(spark, tables_dir, "timesheet")
    return timesheet.update_timesheet_rows(stored, _one_run_days(spark, tables_dir))


def new_timesheet_rows(
    spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Rows the run inserts for keys without a stored row."""
    stored = read_table(spark, tables_dir, "timesheet")
    return timesheet.new_timesheet_rows(
        stored, _one_run_days(spark, tables_dir), ONE_RUN_BATCH_ID, run_date
    )


def upsert_timesheet(
    spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """The timesheet after one run of all accepted files."""
    stored = read_table(spark, tables_dir, "timesheet")
    return timesheet.upsert_timesheet(
        stored, _one_run_days(spark, tables_dir), ONE_RUN_BATCH_ID, run_date
    )


def upsert_timesheet_clear_stale(
    spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """One run's upsert where recomputed measures replace stored ones, NULL included."""
    policy = Policy(clear_stale=True)
    stored = read_table(spark, tables_dir, "timesheet")
    return timesheet.upsert_timesheet(
        stored, _one_run_days(spark, tables_dir, policy), ONE_RUN_BATCH_ID, run_date, policy
    )


def upsert_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows one run inserts, updates and leaves alone."""
    stored = read_table(spark, tables_dir, "timesheet")
    keys = asg.employee_days(_staged_batch(spark, tables_dir), read_table(spark, tables_dir, "assignments"))
    return timesheet.upsert_counts(stored, keys)


def reopened_stored_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored days a run reopens, with old and new first-in and last-out."""
    stored = read_table(spark, tables_dir, "timesheet")
    return timesheet.reopened_stored_days(stored, _one_run_days(spark, tables_dir))


# --- master-data views ----------------------------------------------------------


def resolved_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every planned roster day with its effective shift after overrides."""
    return shifts.resolved_roster(
        read_table(spark, tables_dir, "roster"), read_table(spark, tables_dir, "shift_overrides")
    )


def assignments_as_of(
    spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Authorised org units per employee on a date."""
    return asg.assignments_as_of(read_table(spark, tables_dir, "assignments"), as_of)




# --- master-data audits -----------------------------------------------------------


def overlapping_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees authorised in two org units on a shared day."""
    return asg.overlapping_assignments(read_table(spark, tables_dir, "assignments"))


def backward_assignment_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assignment rows ending before they start."""
    return asg.backward_assignment_ranges(read_table(spark, tables_dir, "assignments"))


def unmatched_punches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated punches no authorised assignment covers, per landed code."""
    return asg.unmatched_punches(_punches(spark, tables_dir), read_table(spark, tables_dir, "assignments"))


def code_case_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed codes matching an assigned code only after trim and upper-case."""
    return asg.code_case_mismatches(_punches(spark, tables_dir), read_table(spark, tables_dir, "assignments"))


def roster_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster keys planned more than once."""
    return shifts.roster_conflicts(read_table(spark, tables_dir, "roster"))


def overlapping_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days covered by several overrides of one employee and org unit."""
    return shifts.overlapping_overrides(read_table(spark, tables_dir, "shift_overrides"))


def shift_definition_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shifts defined more than once in the primary language."""
    return shifts.shift_definition_conflicts(read_table(spark, tables_dir, "shifts"))


def unknown_shift_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster codes without a primary-language definition in their org unit."""
    return shifts.unknown_shift_codes(
        read_table(spark, tables_dir, "roster"), read_table(spark, tables_dir, "shifts")
    )


# --- punch audits -------------------------------------------------------------------


def duplicate_punches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Punches recorded more than once."""
    return audits.duplicate_punches(_punches(spark, tables_dir))


def late_arriving_punches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Punches per days of landing delay."""
    return audits.late_arriving_punches(_punches(spark, tables_dir))


def file_batch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary of each landed file."""
    return audits.file_batch_audit(_punches(spark, tables_dir))


def io_flag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direction flag values and how they read."""
    return audits.io_flag_profile(_punches(spark, tables_dir))


def top_punching_badges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest badge codes."""
    return audits.top_punching_badges(_punches(spark, tables_dir))


def employee_daily_punch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Punches per badge and day."""
    return audits.employee_daily_punch_counts(_punches(spark, tables_dir))


def approx_distinct_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct badges per day."""
    return audits.approx_distinct_employees(_punches(spark, tables_dir))


def work_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each badge's punches split into sessions at long gaps."""
    return sessions.work_sessions(_punches(spark, tables_dir))


def net_worked_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worked minutes without breaks, from entry-exit pairs."""
    return sessions.net_worked_minutes(_punches(spark, tables_dir))


def overnight_shift_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Night-shift days measured across midnight."""
    roster = shifts.resolved_roster(
        read_table(spark, tables_dir, "roster"), read_table(spark, tables_dir, "shift_overrides")
    )
    nights = roster.filter(F.col("shift_code") == "NGT")
    return sessions.overnight_shift_days(_punches(spark, tables_dir), nights)


# --- timesheet reports ----------------------------------------------------------------


def _timesheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "timesheet")


def monthly_attendance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals per employee and org unit."""
    return reports.monthly_attendance_summary(_timesheet(spark, tables_dir))


def org_unit_daily_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily headcount per org unit."""
    return reports.org_unit_daily_headcount(_timesheet(spark, tables_dir))


def late_arrival_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five most often late employees per org unit and month."""
    return reports.late_arrival_ranking(_timesheet(spark, tables_dir))


def overtime_by_org_unit_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holiday and ordinary overtime per org unit and month."""
    return reports.overtime_by_org_unit_month(
        _timesheet(spark, tables_dir), read_table(spark, tables_dir, "holidays")
    )


def exception_rate_by_org_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of days per org unit and exception status."""
    return reports.exception_rate_by_org_unit(_timesheet(spark, tables_dir))


def holiday_work_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who worked on holidays."""
    return reports.holiday_work_report(
        _timesheet(spark, tables_dir), read_table(spark, tables_dir, "holidays")
    )


def shift_adherence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late starts per shift and org unit."""
    return reports.shift_adherence(_timesheet(spark, tables_dir))


def arrival_time_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First entries per hour of day and org unit."""
    return reports.arrival_time_histogram(_timesheet(spark, tables_dir))


def rolling_7day_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worked minutes over trailing seven days."""
    return reports.rolling_7day_minutes(_timesheet(spark, tables_dir))


def longest_work_streak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest run of consecutive worked days per employee."""
    return reports.longest_work_streak(_timesheet(spark, tables_dir))


def weekly_hours_breach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee weeks over 48 hours."""
    return reports.weekly_hours_breach(
        _timesheet(spark, tables_dir), read_table(spark, tables_dir, "holidays")
    )


def cross_org_unit_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee-days stored in more than one org unit."""
    return reports.cross_org_unit_days(_timesheet(spark, tables_dir))


def duplicate_timesheet_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored keys held by more than one row."""
    return reports.duplicate_timesheet_keys(_timesheet(spark, tables_dir))


def timesheet_measure_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows whose minutes disagree with their own times."""
    return reports.timesheet_measure_audit(
        _timesheet(spark, tables_dir),
        read_table(spark, tables_dir, "shifts"),
        read_table(spark, tables_dir, "holidays"),
    )


def stale_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows marked late although within grace."""
    return reports.stale_late_rows(_timesheet(spark, tables_dir), read_table(spark, tables_dir, "shifts"))


def planned_vs_recorded_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned against recorded shift per org unit."""
    return reports.planned_vs_recorded_shift(
        read_table(spark, tables_dir, "roster"), _timesheet(spark, tables_dir)
    )


def approx_arrival_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of arrival time per org unit."""
    return reports.approx_arrival_quantiles(_timesheet(spark, tables_dir))


def failure_log_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected files per run date and error."""
    return reports.failure_log_summary(read_table(spark, tables_dir, "failure_log"))


def absence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned working days with no timesheet entry in any org unit.

    The timesheet's date range is two numbers read back to the driver, so the
    roster scan is limited to it by a plain filter.
    """
    ts = _timesheet(spark, tables_dir)
    span = ts.agg(F.min("work_date").alias("lo"), F.max("work_date").alias("hi")).first()
    if span is None or span["lo"] is None:
        return spark.createDataFrame([], "org_unit int, employee_code string, work_date date, shift_code string")
    roster = read_table(spark, tables_dir, "roster").filter(
        F.col("work_date").between(F.lit(span["lo"]), F.lit(span["hi"]))
    )
    planned = shifts.resolved_roster(roster, read_table(spark, tables_dir, "shift_overrides")).filter(
        F.col("shift_code").isNotNull() & (F.col("shift_code") != DEFAULT_POLICY.day_off_code)
    )
    holidays = measures.holiday_dates(read_table(spark, tables_dir, "holidays")).select("work_date")
    present = ts.select("employee_code", "work_date").distinct()
    return (
        planned.join(holidays, "work_date", "left_anti")
        .join(present, ["employee_code", "work_date"], "left_anti")
        .select(*DAY_KEY, "shift_code")
    )


def replay_failed_batches(
    spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """The timesheet after the corrected rows of the failure log have run as one batch."""
    master = load_master_data(spark, tables_dir)
    return replay(read_table(spark, tables_dir, "failure_log"), master, run_date)


def restatement_diff(
    spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Stored timesheet fields a restatement from all valid punches would change."""
    master = load_master_data(spark, tables_dir)
    restated = restated_rows(_punches(spark, tables_dir), master, run_date)
    return timesheet.restatement_diff(master["timesheet"], restated)


def missed_exit_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of two or more consecutive days with a missed exit, per employee."""
    return reports.missed_exit_streaks(_timesheet(spark, tables_dir))


def assignment_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves of employees between org units, with the days between leaving and joining."""
    return asg.assignment_transfers(read_table(spark, tables_dir, "assignments"))


def badge_sharing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Badge-days with punches at two org units' gates within five minutes."""
    return sessions.badge_sharing_days(_punches(spark, tables_dir))


def gate_throughput_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Punches per landing gate and hour of day, with the busiest date's figure."""
    return reports.gate_throughput_by_hour(_punches(spark, tables_dir))


def pending_assignment_punches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worked days that wait for an assignment to be authorised."""
    return reports.pending_assignment_punches(_punches(spark, tables_dir), read_table(spark, tables_dir, "assignments"))


def shift_day_timesheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The timesheet by shift day: a night shift's exit counts on the day the shift began."""
    staged = punches.stage_clean_punches(_punches(spark, tables_dir))
    return shift_days.shift_day_timesheet(staged, load_master_data(spark, tables_dir))


def staffing_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned and present employees per org unit and clock hour."""
    return shift_days.staffing_coverage(
        shift_day_timesheet(spark, tables_dir), _punches(spark, tables_dir), load_master_data(spark, tables_dir)
    )


def timesheet_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each timesheet row while the landed files run one by one."""
    master = load_master_data(spark, tables_dir)
    return history.timesheet_history(master["timesheet"], computed_file_days(_punches(spark, tables_dir), master))


def punch_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All usable punches as typed history, one row per badge and instant."""
    return archive.merge_entries(archive.archive_entries(_punches(spark, tables_dir)))


def attendance_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One mark per employee and calendar day, month by month."""
    master = load_master_data(spark, tables_dir)
    return register.attendance_register(master["roster"], master["shift_overrides"], master["holidays"], master["timesheet"])


def peak_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most people present at once per org unit and date, and when."""
    return occupancy.peak_occupancy(shift_day_timesheet(spark, tables_dir)).select("org_unit", "day", "peak", "peak_ts", "staff")


def short_rest_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rests of less than eleven hours between two presences of an employee."""
    return occupancy.short_rest_periods(shift_day_timesheet(spark, tables_dir))


def likely_badge_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assigned codes one character away from the badge codes that no assignment knows."""
    staged = punches.stage_clean_punches(_punches(spark, tables_dir))
    return badges.likely_badge_owners(staged, read_table(spark, tables_dir, "assignments"))


def assignment_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of each employee that never overlap, with the org units that cover them."""
    return asg.assignment_timeline(read_table(spark, tables_dir, "assignments"))


def payroll_adjustments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals after all landed files, and what changed since the stored timesheet was paid."""
    master = load_master_data(spark, tables_dir)
    days = materialize(sequential_days(_punches(spark, tables_dir), master))
    return payroll.payroll_adjustments(master["timesheet"], payroll.monthly_changes(master["timesheet"], days))


def remeasure_timesheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored days recomputed from their own times under today's master data."""
    rows = remeasured_rows(load_master_data(spark, tables_dir))
    return rows.select("row_id", *DAY_KEY, *RECOMPUTED, "authorised", "changed")
