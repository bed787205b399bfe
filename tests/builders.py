"""Small hand-built tables for rule tests.

All codes, names and times here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shiftwise import schemas

DAY = dt.date(2024, 1, 10)
EMP = "E000000001"

# Shift definitions of the rule tests: code, start, end, grace minutes.
SHIFT_ROWS = [
    ("GEN", "09:00:00", "18:00:00", 15),
    ("MOR", "06:00:00", "14:00:00", 10),
    ("EVE", "14:00:00", "22:00:00", 5),
    ("NGT", "22:00:00", "06:00:00", 15),
    ("OFF", None, None, None),
]


def punch(time: str | None, day: dt.date = DAY, emp: str = EMP, file: str = "f1.csv", flag: str = "I"):
    return (emp, day.isoformat(), time, flag, file)


def master(
    spark: SparkSession,
    assignments=None,
    roster=None,
    overrides=(),
    holidays=(),
    timesheet=(),
    org_units=(1, 2),
) -> dict[str, DataFrame]:
    """Master tables; by default one open authorised assignment in org unit 1, rostered GEN."""
    if assignments is None:
        assignments = [(1, EMP, "A", dt.date(2023, 1, 1), None)]
    if roster is None:
        roster = [(1, EMP, DAY + dt.timedelta(days=i), "GEN") for i in range(-2, 3)]
    shifts = [
        (ou, code, 1, start, end, tol, code.lower())
        for ou in org_units
        for code, start, end, tol in SHIFT_ROWS
    ] + [(ou, "GEN", 2, "00:00:00", "01:00:00", 0, "translated") for ou in org_units]
    return {
        "assignments": spark.createDataFrame(list(assignments), schemas.ASSIGNMENTS),
        "roster": spark.createDataFrame(list(roster), schemas.ROSTER),
        "shift_overrides": spark.createDataFrame(list(overrides), schemas.SHIFT_OVERRIDES),
        "shifts": spark.createDataFrame(shifts, schemas.SHIFTS),
        "holidays": spark.createDataFrame(list(holidays), schemas.HOLIDAYS),
        "timesheet": spark.createDataFrame(list(timesheet), schemas.TIMESHEET),
    }


def punches(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), schemas.PUNCHES)


def ts(day: dt.date, hhmmss: str) -> dt.datetime:
    h, m, s = (int(x) for x in hhmmss.split(":"))
    return dt.datetime(day.year, day.month, day.day, h, m, s)
