"""The parallel multi-file run against a file-by-file replay."""

from __future__ import annotations

from shiftwise.plans import runs
from tests.compare import assert_same
from tests.sequential_oracle import replay_files


def test_build_timesheet_equals_file_by_file_replay(spark, small_dir):
    con = replay_files(small_dir)
    assert_same(runs.build_timesheet(spark, small_dir), con, "SELECT * FROM timesheet")


def test_replaying_the_result_changes_nothing(spark, small_dir):
    from shiftwise.operators.timesheet import upsert_timesheet
    from shiftwise.plans.pipeline import sequential_days
    from shiftwise.sources import load_master_data, read_punches, table_path

    master = load_master_data(spark, small_dir)
    punches = read_punches(spark, table_path(small_dir, "punches"))
    first = upsert_timesheet(
        master["timesheet"], sequential_days(punches, master), "x", runs.DEFAULT_RUN_DATE
    )
    first = first.checkpoint()
    again_master = dict(master, timesheet=first)
    second = upsert_timesheet(first, sequential_days(punches, again_master), "x", runs.DEFAULT_RUN_DATE)
    cols = first.columns
    a = sorted(tuple(r) for r in first.select(*cols).collect())
    b = sorted(tuple(r) for r in second.select(*cols).collect())
    assert a == b
