"""Shape of the physical plans: no Python evaluation, no pair explosion."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from shiftwise.plans import runs

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "name",
    ["build_timesheet", "upsert_timesheet", "backfill_timesheet", "work_sessions", "net_worked_minutes",
     "overnight_shift_days", "overlapping_assignments", "absence_report"],
)
def test_no_python_or_cartesian_nodes(spark, small_dir, name):
    plan = _plan(getattr(runs, name)(spark, small_dir))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plan has {node}"


def test_punch_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    plan = _plan(runs.late_arriving_punches(spark, small_dir))
    assert "ReadSchema: struct<employee_code:string,attendance_date:string,file_name:string>\n" in plan
    plan = _plan(runs.assignments_as_of(spark, small_dir))
    assert "PushedFilters: [IsNotNull(auth_status), EqualTo(auth_status,A)" in plan


def test_file_name_filled_from_landed_file(spark, tmp_path):
    from shiftwise.sources import read_punches

    # A made-up landed CSV file without a file-name column.
    landed = tmp_path / "att_20260301_s000_101a.csv"
    landed.write_text("E000000007,2026-03-01, 08:00:00,I\nE000000007,,,\n")
    rows = read_punches(spark, str(tmp_path), fmt="csv").collect()
    assert [r.file_name for r in rows] == ["att_20260301_s000_101a.csv"] * 2
    assert rows[0].attendance_time == " 08:00:00"
    assert rows[1].attendance_date is None


def test_other_landing_formats(spark, tmp_path):
    from shiftwise import schemas
    from shiftwise.sources import read_punches

    # Made-up landed rows, written once as JSON lines and once as ORC.
    (tmp_path / "json").mkdir()
    (tmp_path / "json" / "att_20260302_s000_101b.json").write_text(
        '{"employee_code": "E000000007", "attendance_date": "2026-03-02", "attendance_time": "08:00:00", "io_flag": "I"}\n'
    )
    rows = read_punches(spark, str(tmp_path / "json"), fmt="json").collect()
    assert [(r.employee_code, r.file_name) for r in rows] == [("E000000007", "att_20260302_s000_101b.json")]
    spark.createDataFrame(
        [("E000000008", "2026-03-02", "09:00:00", "O", "att_20260302_s000_102a.csv")], schemas.PUNCHES
    ).write.orc(str(tmp_path / "orc"))
    rows = read_punches(spark, str(tmp_path / "orc"), fmt="orc").collect()
    assert [(r.employee_code, r.file_name) for r in rows] == [("E000000008", "att_20260302_s000_102a.csv")]


def test_badge_index_is_not_gathered(spark):
    import datetime as dt
    import re

    from shiftwise import schemas
    from shiftwise.operators.badges import likely_badge_owners

    # Made-up codes: the index has many times the rows of the code list it comes from.
    staged = spark.createDataFrame([("E13", dt.date(2026, 3, 2))], "employee_code string, work_date date")
    assigned = spark.createDataFrame([(101, "E12", "A", dt.date(2026, 1, 1), None)], schemas.MASTER_TABLES["assignments"])
    owners = likely_badge_owners(staged, assigned)
    assert re.search(r"SortMergeJoin.*\nLeft keys \[1\]: \[key#", _plan(owners))
    assert [tuple(r) for r in owners.collect()] == [("E13", "E12", 1, 1)]


def test_shift_days_read_what_was_written_once(spark):
    from shiftwise.operators.punches import stage_clean_punches
    from shiftwise.operators.shift_days import shift_day_timesheet
    from tests.builders import DAY, EMP, master, punch, punches

    rows = punches(spark, [punch("08:00:00"), punch("17:00:00"), punch("17:00:00"), punch("8am")])
    days = shift_day_timesheet(stage_clean_punches(rows), master(spark))
    plan = _plan(days)
    assert "attendance_time" not in plan and "collect_list" not in plan  # texts were read before, shifts are plain columns
    assert [(r.work_date, r.in_ts.hour, r.out_ts.hour, r.shift_code) for r in days.collect()] == [(DAY, 8, 17, "GEN")]
    assert days.first().employee_code == EMP


def test_filters_on_typed_punches_read_no_texts(spark):
    from shiftwise.operators.punches import stage_clean_punches
    from tests.builders import punch, punches

    staged = stage_clean_punches(punches(spark, [punch("08:00:00"), punch("8am")])).filter("punch_ts IS NOT NULL")
    assert "attendance_time" not in _plan(staged)
    assert [r.punch_ts.hour for r in staged.collect()] == [8]


@pytest.mark.parametrize("name", ["duplicate_punches", "work_sessions", "code_case_mismatches"])
def test_small_groups_are_dealt_out_first(spark, small_dir, name):
    assert "REPARTITION_BY_NUM" in _plan(getattr(runs, name)(spark, small_dir))
