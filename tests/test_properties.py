"""Properties of the day computation over generated punches.

The punch rows are made up by the generator for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shiftwise.operators.punches import stage_punches
from shiftwise.plans.pipeline import batch_days, sequential_days
from tests.builders import DAY, master, punches

EMPS = ["E000000001", "E000000002"]

punch_rows = st.lists(
    st.tuples(
        st.sampled_from(EMPS),
        st.integers(min_value=0, max_value=2),
        st.integers(min_value=0, max_value=23 * 3600 + 59 * 60),
        st.sampled_from(["I", "O"]),
        st.sampled_from(["a.csv", "b.csv", "c.csv"]),
    ),
    min_size=1,
    max_size=12,
)


def _rows(spec):
    out = []
    for emp, day, sec, flag, file in spec:
        d = DAY + dt.timedelta(days=day)
        t = f"{sec // 3600:02d}:{sec % 3600 // 60:02d}:{sec % 60:02d}"
        out.append((emp, d.isoformat(), t, flag, file))
    return out


def _tables(spark):
    assignments = [(1, e, "A", dt.date(2023, 1, 1), None) for e in EMPS] + [
        (2, EMPS[0], "A", DAY, None)
    ]
    return master(spark, assignments=assignments)


def _days(spark, rows, cols):
    df = batch_days(stage_punches(punches(spark, rows)), _tables(spark))
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


COLS = ["org_unit", "employee_code", "work_date", "in_ts", "out_ts", "regular_min", "overtime_min",
        "late_min", "early_min", "exception_status"]


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(spec=punch_rows, seed=st.integers(0, 1000))
def test_order_and_repeats_change_nothing(spark, spec, seed):
    rows = _rows(spec)
    shuffled = rows + rows[: len(rows) // 2]
    random.Random(seed).shuffle(shuffled)
    assert _days(spark, rows, COLS) == _days(spark, shuffled, COLS)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(spec=punch_rows)
def test_days_unique_and_split_keeps_all_but_late(spark, spec):
    """Running the files one by one changes no time, measure or status except late minutes."""
    cols = ["org_unit", "employee_code", "work_date", "in_ts", "out_ts", "regular_min", "overtime_min",
            "early_min", "exception_status"]
    rows = _rows(spec)
    one = _days(spark, rows, cols)
    keys = [r[:3] for r in one]
    assert len(keys) == len(set(keys))
    split = sequential_days(punches(spark, rows), _tables(spark))
    got = sorted(tuple(r[c] for c in cols) for r in split.collect())
    assert got == one
