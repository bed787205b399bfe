"""Hand-derived cases for each timesheet rule and boundary."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shiftwise.operators.measures import classify_exceptions
from shiftwise.operators.punches import stage_punches
from shiftwise.operators.timesheet import upsert_timesheet
from shiftwise.plans.pipeline import batch_days, sequential_days
from shiftwise.policy import Policy
from tests.builders import DAY, EMP, master, punch, punches, ts

MEASURES = ["shift_code", "regular_min", "overtime_min", "late_min", "early_min", "exception_status"]


def one_run(spark, rows, policy=Policy(), **tables):
    m = master(spark, **tables)
    days = batch_days(stage_punches(punches(spark, rows)), m, policy)
    return [tuple(r[c] for c in MEASURES) for r in days.orderBy("org_unit", "work_date").collect()]


def dec(v):
    return None if v is None else Decimal(v).quantize(Decimal("0.0001"))


CASES = {
    "on_time": (["09:00:00", "13:00:00", "18:00:00"], ("GEN", 540, None, None, None, "EXOK")),
    "at_both_tolerances": (["09:15:00", "18:15:00"], ("GEN", 540, None, None, None, "EXOK")),
    "late": (["09:18:00", "18:00:00"], ("GEN", 522, None, 18, None, "EXOK")),
    "stays_late": (["09:00:00", "19:00:00"], ("GEN", 600, dec(60), None, -60, "EXOK")),
    "leaves_early": (["09:00:00", "16:00:00"], ("GEN", 420, None, None, None, "EXOK")),
    "one_punch": (["09:00:00"], ("GEN", 0, None, None, None, "EXMO")),
    "exit_only_repeated": (["18:00:00", "18:00:00"], ("GEN", 0, None, 540, None, "EXMO")),
    "null_time_is_midnight": ([None, "09:00:00"], ("GEN", 540, None, None, None, "EXOK")),
    "blank_time_is_midnight": (["  ", "09:00:00"], ("GEN", 540, None, None, None, "EXOK")),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_single_day_rules(spark, name):
    times, expected = CASES[name]
    assert one_run(spark, [punch(t) for t in times]) == [expected]


def test_holiday_listed_twice_moves_worked_minutes_to_overtime(spark):
    holidays = [(DAY, "Made-up holiday"), (DAY, "Made-up holiday, second name")]
    got = one_run(spark, [punch("09:30:00"), punch("15:30:00")], holidays=holidays)
    assert got == [("GEN", 0, dec(360), 30, None, "EXOK")]


def test_override_ending_on_the_day_applies(spark):
    overrides = [(1, EMP, DAY - dt.timedelta(days=3), DAY, "EVE")]
    got = one_run(spark, [punch("14:00:00"), punch("22:00:00")], overrides=overrides)
    assert got == [("EVE", 480, None, None, None, "EXOK")]


def test_override_without_end_never_matches(spark):
    overrides = [(1, EMP, DAY - dt.timedelta(days=3), None, "EVE")]
    got = one_run(spark, [punch("09:00:00"), punch("18:00:00")], overrides=overrides)
    assert got == [("GEN", 540, None, None, None, "EXOK")]


def test_override_to_null_erases_the_plan(spark):
    overrides = [(1, EMP, DAY, DAY, None)]
    got = one_run(spark, [punch("09:30:00"), punch("19:30:00")], overrides=overrides)
    assert got == [(None, 600, None, None, None, "EXOK")]


def test_overlapping_overrides_pick_latest_start(spark):
    overrides = [
        (1, EMP, DAY - dt.timedelta(days=3), DAY + dt.timedelta(days=1), "EVE"),
        (1, EMP, DAY - dt.timedelta(days=1), DAY + dt.timedelta(days=1), "MOR"),
    ]
    got = one_run(spark, [punch("06:00:00"), punch("14:00:00")], overrides=overrides)
    assert got == [("MOR", 480, None, None, None, "EXOK")]


def test_override_applies_without_roster_row(spark):
    overrides = [(1, EMP, DAY, DAY, "EVE")]
    got = one_run(spark, [punch("14:00:00"), punch("22:00:00")], roster=[], overrides=overrides)
    assert got == [("EVE", 480, None, None, None, "EXOK")]


def test_day_off_has_no_window(spark):
    roster = [(1, EMP, DAY, "OFF")]
    got = one_run(spark, [punch("10:00:00"), punch("14:00:00")], roster=roster)
    assert got == [("OFF", 240, None, None, None, "EXOK")]


def test_night_shift_does_not_roll_over(spark):
    nxt = DAY + dt.timedelta(days=1)
    roster = [(1, EMP, DAY, "NGT"), (1, EMP, nxt, "NGT")]
    got = one_run(spark, [punch("22:00:00"), punch("06:00:00", day=nxt)], roster=roster)
    assert got == [
        ("NGT", 0, dec(960), None, -960, "EXMO"),
        ("NGT", 0, dec(960), None, None, "EXMO"),
    ]


def test_legacy_minute_rule_loses_a_minute(spark):
    rows = [punch("09:00:00"), punch("17:01:00")]
    assert one_run(spark, rows)[0][1] == 481
    assert one_run(spark, rows, Policy(minute_rule="legacy"))[0][1] == 480


def test_two_org_units_count_the_day_twice(spark):
    assignments = [(1, EMP, "A", dt.date(2023, 1, 1), None), (2, EMP, "A", dt.date(2023, 1, 1), None)]
    got = one_run(spark, [punch("09:00:00"), punch("13:00:00"), punch("18:00:00")], assignments=assignments)
    assert got == [("GEN", 540, None, None, None, "EXOK"), (None, 540, None, None, None, "EXOK")]


@pytest.mark.parametrize(
    "assignments",
    [
        [(1, EMP, "P", dt.date(2023, 1, 1), None)],
        [(1, EMP, "A", dt.date(2023, 1, 1), DAY - dt.timedelta(days=1))],
        [(1, EMP, "A", DAY + dt.timedelta(days=1), None)],
        [(1, "E000000099", "A", dt.date(2023, 1, 1), None)],
        [(1, EMP, "A", DAY, DAY - dt.timedelta(days=5))],
    ],
)
def test_unauthorised_punches_vanish(spark, assignments):
    assert one_run(spark, [punch("09:00:00")], assignments=assignments) == []


def test_codes_compare_exactly(spark):
    rows = [punch("09:00:00", emp=EMP.lower()), punch("10:00:00", emp=EMP + "  ")]
    assert one_run(spark, rows) == []


def _run_files(spark, rows, stored=(), policy=Policy()):
    m = master(spark, timesheet=stored)
    days = sequential_days(punches(spark, rows), m, policy)
    out = upsert_timesheet(m["timesheet"], days, F.col("batch_id"), dt.date(2024, 2, 1), policy)
    return out.orderBy("org_unit", "work_date").collect()


def test_batches_in_order_widen_the_day(spark):
    out = _run_files(spark, [punch("09:00:00", file="a.csv"), punch("19:00:00", file="b.csv")])
    assert [(r.regular_min, r.overtime_min, r.late_min, r.early_min, r.exception_status) for r in out] == [
        (600, dec(60), None, -60, "EXOK")
    ]
    assert out[0].batch_id == "a.csv" and out[0].in_ts == ts(DAY, "09:00:00")


def test_batches_out_of_order_keep_stale_late_minutes(spark):
    out = _run_files(spark, [punch("18:00:00", file="a.csv"), punch("09:00:00", file="b.csv")])
    assert [(r.regular_min, r.late_min, r.exception_status) for r in out] == [(540, 540, "EXOK")]
    cleared = _run_files(
        spark, [punch("18:00:00", file="a.csv"), punch("09:00:00", file="b.csv")], policy=Policy(clear_stale=True)
    )
    assert [(r.regular_min, r.late_min) for r in cleared] == [(540, None)]


def test_rejected_file_changes_nothing(spark):
    rows = [punch("09:00:00"), punch("13:00:00"), punch("18:00:00"), punch("25:61:00")]
    assert _run_files(spark, rows) == []


def test_empty_batch_changes_nothing(spark):
    assert _run_files(spark, []) == []


STATUS_TABLE = [
    ("09:00:00", "18:00:00", "GEN", "EXOK"),
    ("09:00:00", "09:00:00", "GEN", "EXMO"),
    ("09:00:00", None, "GEN", "EXMO"),
    (None, "18:00:00", "GEN", "EXMI"),
    (None, None, "GEN", "EXAB"),
    (None, None, "OFF", "EXMO"),
    (None, None, None, "EXMO"),
]


def test_status_table(spark):
    rows = [
        (ts(DAY, i) if i else None, ts(DAY, o) if o else None, code, want)
        for i, o, code, want in STATUS_TABLE
    ]
    df = spark.createDataFrame(rows, "in_ts timestamp_ntz, out_ts timestamp_ntz, shift_code string, want string")
    got = classify_exceptions(df).collect()
    assert all(r.exception_status == r.want for r in got)


def test_row_level_rejection_keeps_the_valid_rows(spark):
    from shiftwise.operators.punches import failure_rows

    rows = [punch("09:00:00"), punch("13:00:00"), punch("18:00:00"), punch("25:61:00")]
    policy = Policy(on_error="row")
    out = _run_files(spark, rows, policy=policy)
    assert [(r.regular_min, r.exception_status) for r in out] == [(540, "EXOK")]
    log = failure_rows(punches(spark, rows), dt.date(2024, 2, 1), policy).collect()
    assert [(r.attendance_time, r.error_id, r.error_message) for r in log] == [("25:61:00", 2, "invalid time")]
    whole = failure_rows(punches(spark, rows), dt.date(2024, 2, 1)).collect()
    assert len(whole) == 4 and {r.error_id for r in whole} == {2}


def test_corrected_early_leaving_rule(spark):
    policy = Policy(early_rule="before_end")
    # Leaves at 16:00 on a 09:00-18:00 shift with 15 minutes of grace: 120 minutes early.
    assert one_run(spark, [punch("09:00:00"), punch("16:00:00")], policy)[0][4] == 120
    # Stays until 19:00: not early under the corrected rule.
    assert one_run(spark, [punch("09:00:00"), punch("19:00:00")], policy)[0][4] is None
    # Leaves at 17:50, within the grace period: not early.
    assert one_run(spark, [punch("09:00:00"), punch("17:50:00")], policy)[0][4] is None


def test_clear_stale_replaces_stored_measures_with_null(spark):
    stored_row = (
        "STORED-ROW-1", 1, EMP, DAY, ts(DAY, "09:40:00"), ts(DAY, "09:40:00"), ts(DAY, "09:40:00"),
        ts(DAY, "18:00:00"), ts(DAY, "18:00:00"), ts(DAY, "18:00:00"), 500, None, 40, None, "GEN",
        "EXOK", "seed", 0, 1, "AUTH", 1, 1, 1, 1, "BE", DAY,
    )
    m = master(spark, timesheet=[stored_row])
    rows = [punch("09:00:00")]
    for policy, late in ((Policy(), 40), (Policy(clear_stale=True), None)):
        days = batch_days(stage_punches(punches(spark, rows)), m, policy)
        out = upsert_timesheet(m["timesheet"], days, "b", dt.date(2024, 2, 1), policy).collect()
        assert [(r.row_id, r.in_ts, r.regular_min, r.late_min) for r in out] == [
            ("STORED-ROW-1", ts(DAY, "09:00:00"), 540, late)
        ]
