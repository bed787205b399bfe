"""Jobs that write: restatement by date partition and the quarantine split."""

from __future__ import annotations

from pyspark.sql import functions as F

from shiftwise import schemas
from shiftwise.plans import runs
from shiftwise.plans.jobs import split_quarantine
from shiftwise.sources import read_table, table_path


def test_quarantine_split_keeps_every_row_once(spark, small_dir, tmp_path):
    valid, bad = str(tmp_path / "valid"), str(tmp_path / "bad")
    split_quarantine(spark, table_path(small_dir, "punches"), valid, bad)
    total = read_table(spark, small_dir, "punches").count()
    n_valid = spark.read.parquet(valid).count()
    n_bad = spark.read.parquet(bad).count()
    assert n_valid + n_bad == total
    assert spark.read.parquet(bad).filter(F.col("error_id").isNull()).count() == 0


def test_command_line_report(spark, small_dir, tmp_path):
    from shiftwise.__main__ import main

    out = str(tmp_path / "report")
    main(["report", "monthly_attendance_summary", small_dir, out])
    assert spark.read.parquet(out).count() == runs.monthly_attendance_summary(spark, small_dir).count()


def test_transfers_start_from_the_unit_left_last(spark):
    from datetime import date

    from shiftwise.operators.assignments import assignment_transfers

    # Made-up spans: unit 2 lies within unit 1; the move to unit 3 comes from unit 1.
    rows = [
        (1, "E1", "A", date(2025, 1, 1), date(2025, 12, 31)),
        (2, "E1", "A", date(2025, 3, 1), date(2025, 4, 30)),
        (3, "E1", "A", date(2026, 1, 1), None),
    ]
    found = assignment_transfers(spark.createDataFrame(rows, schemas.ASSIGNMENTS)).collect()
    assert [(r.from_org_unit, r.to_org_unit, r.gap_days) for r in found] == [(1, 3, 0)]


def test_archive_takes_each_file_once(spark, tmp_path):
    from shiftwise.operators.archive import merge_entries
    from shiftwise.plans.jobs import archive_punches
    from tests.builders import punch, punches

    # Made-up landed rows: one sent twice with another direction, one invalid.
    first = [punch("08:00:00", file="att_20240110_a.csv"), punch("9h05", file="att_20240110_a.csv")]
    second = [punch("08:00:00", file="b.csv", flag="O"), punch("17:00:00", file="b.csv", flag="O")]
    archive, apart = str(tmp_path / "archive"), str(tmp_path / "apart")
    for i, rows in enumerate([first, second, first, first + second]):
        punches(spark, rows).write.parquet(str(tmp_path / str(i)))
        archive_punches(spark, str(tmp_path / str(i)), archive, apart)
    rows = merge_entries(spark.read.parquet(archive)).orderBy("punch_ts").collect()
    assert [(r.direction, r.copies, r.first_file, r.last_file) for r in rows] == [
        (None, 2, "att_20240110_a.csv", "b.csv"), ("O", 1, "b.csv", "b.csv"),
    ]
    assert [r.attendance_time for r in spark.read.parquet(apart).collect()] == ["9h05"]
