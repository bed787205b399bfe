"""The punch text rules, case by case.

The date and time texts below are made up for the test, including the
deliberately malformed ones.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shiftwise.functions import (
    date_error,
    punch_error_id,
    punch_timestamp,
    time_error,
    work_date,
)

DATES = [
    ("2026-03-01", dt.date(2026, 3, 1), False),
    ("  2026-03-01  ", dt.date(2026, 3, 1), False),
    ("2026-03-01 00:00:00", dt.date(2026, 3, 1), False),
    ("2026-03-01 23:59:59", dt.date(2026, 3, 1), False),
    ("2026-03-01 24:00:00", None, True),
    ("2026-03-01  00:00:00", None, True),
    ("2026-03-01T00:00:00", None, True),
    ("2026-02-30", None, True),
    ("2026-13-01", None, True),
    ("2026-1-05", None, True),
    ("18/03/2026", None, True),
    ("", None, False),
    ("   ", None, False),
    (None, None, False),
]

TIMES = [
    ("09:05:00", 9 * 3600 + 5 * 60, False),
    (" 09:05:00", 9 * 3600 + 5 * 60, False),
    ("23:59:59", 86399, False),
    ("00:00:00", 0, False),
    ("24:00:00", None, True),
    ("25:61:00", None, True),
    ("9h05", None, True),
    ("07:5", None, True),
    ("9:05:00", None, True),
    ("", 0, False),
    ("  ", 0, False),
    (None, 0, False),
]


@pytest.mark.parametrize("text,expected,error", DATES)
def test_date_rules(spark, text, expected, error):
    row = (
        spark.createDataFrame([(text,)], "attendance_date string")
        .select(work_date().alias("d"), date_error().alias("e"))
        .first()
    )
    assert (row.d, row.e) == (expected, error)


@pytest.mark.parametrize("text,seconds,error", TIMES)
def test_time_rules(spark, text, seconds, error):
    row = (
        spark.createDataFrame([("2026-03-01", text)], "attendance_date string, attendance_time string")
        .select(punch_timestamp().alias("t"), time_error().alias("e"))
        .first()
    )
    expected = None if seconds is None else dt.datetime(2026, 3, 1) + dt.timedelta(seconds=seconds)
    assert (row.t, row.e) == (expected, error)


def test_lowest_error_wins_and_lengths_count_raw(spark):
    rows = [
        ("E1", "2026-02-30", "25:00:00", "I"),
        ("E1", "2026-03-01", "25:00:00", "INOUT1"),
        ("E" * 61, "2026-03-01", "09:00:00", "I"),
        ("E" * 60, "2026-03-01", "09:00:00", "IN   "),
        (None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "employee_code string, attendance_date string, attendance_time string, io_flag string")
    got = [r.e for r in df.select(punch_error_id().alias("e")).collect()]
    assert got == [1, 2, 3, None, None]


def test_punch_instant_is_wall_clock(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 2026-03-08 02:30 does not exist in New York local time; as wall-clock text it does.
        row = (
            spark.createDataFrame([("2026-03-08", "02:30:00")], "attendance_date string, attendance_time string")
            .select(punch_timestamp().alias("t"), F.hour(punch_timestamp()).alias("h"))
            .first()
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.t == dt.datetime(2026, 3, 8, 2, 30) and row.h == 2


def test_single_pass_parse_equals_column_rules(spark):
    from shiftwise.functions import parse_punches

    rows = [
        (code, d, t, flag, "f.csv")
        for d, _, _ in DATES
        for t, _, _ in TIMES
        for code, flag in (("E1", "I"), ("E" * 61, "IN"), (None, "INOUT1"))
    ]
    df = spark.createDataFrame(
        rows, "employee_code string, attendance_date string, attendance_time string, io_flag string, file_name string"
    )
    by_column = df.select(work_date().alias("w"), punch_timestamp().alias("t"), punch_error_id().alias("e"))
    single = parse_punches(df).select(F.col("work_date").alias("w"), F.col("punch_ts").alias("t"), F.col("error_id").alias("e"))
    assert by_column.exceptAll(single).count() == 0 and single.exceptAll(by_column).count() == 0


def test_tabs_and_line_ends_are_white_space(spark):
    from shiftwise.functions import norm_code, parse_punches
    from tests.builders import punches

    # Made-up row with a tab and a line end around its values.
    row = parse_punches(punches(spark, [("e1\t", "2024-01-10\r\n", "\t08:00:00", "I", "f.csv")])).first()
    assert row.error_id is None and row.punch_ts.hour == 8
    assert punches(spark, [("e1\t", None, None, None, None)]).select(norm_code("employee_code")).first()[0] == "E1"
