"""Gate throughput and days that wait for authorisation, on small hand-worked cases."""

from __future__ import annotations

from datetime import date

from shiftwise import schemas
from shiftwise.operators.reports import gate_throughput_by_hour, pending_assignment_punches
from tests.builders import ts

# Made-up landed punches: one sent again, one invalid, one from a file of another kind.
PUNCHES = [
    ("E1", "2026-03-02", "08:00:00", "I", "att_20260302_s000_105a.csv"),
    ("E1", "2026-03-02", "08:00:00", "I", "att_20260303_s001_105a.csv"),
    ("E2", "2026-03-02", "08:30:00", "I", "att_20260302_s000_105a.csv"),
    ("E1", "2026-03-03", "08:10:00", "O", "att_20260303_s000_105a.csv"),
    ("E1", "2026-03-03", "25:00:00", "O", "att_20260303_s000_105a.csv"),
    ("E1", "2026-03-03", None, "O", "manual.csv"),
]


def test_gate_throughput(spark):
    rows = gate_throughput_by_hour(spark.createDataFrame(PUNCHES, schemas.PUNCHES)).collect()
    assert {tuple(r) for r in rows} == {(105, "a", 8, 3, 2), (None, None, 0, 1, 1)}


def test_pending_days(spark):
    spans = [
        (1, "E1", "P", date(2026, 3, 1), None),
        (1, "E1", "P", date(2026, 3, 1), None),
        (2, "E1", "A", date(2026, 3, 3), date(2026, 3, 3)),
        (1, "E2", "R", date(2026, 3, 1), None),
    ]
    found = pending_assignment_punches(spark.createDataFrame(PUNCHES, schemas.PUNCHES), spark.createDataFrame(spans, schemas.ASSIGNMENTS))
    day = date(2026, 3, 2)
    assert [tuple(r) for r in found.collect()] == [(1, "E1", day, 2, ts(day, "08:00:00"), ts(day, "08:00:00"))]
