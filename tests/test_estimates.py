"""Queries without an exact result, checked against brute-force exact values."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shiftwise import schemas
from shiftwise.functions import work_date
from shiftwise.plans import runs
from shiftwise.sources import read_table
from tests.builders import DAY, EMP, master, ts
from tests.compare import duck_connection


def _dirs():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return [d for d in (os.path.join(root, "sf0.001"), os.path.join(root, "odd")) if os.path.isdir(d)]


def test_distinct_badge_estimate_within_five_percent(spark):
    for tables_dir in _dirs():
        est = runs.approx_distinct_employees(spark, tables_dir)
        punches = read_table(spark, tables_dir, "punches")
        exact = (
            punches.select("employee_code", work_date().alias("work_date"))
            .filter(F.col("work_date").isNotNull() & F.col("employee_code").isNotNull())
            .groupBy("work_date")
            .agg(F.count_distinct("employee_code").alias("n"), F.count(F.lit(1)).alias("rows"))
        )
        joined = est.join(exact, "work_date", "full_outer").collect()
        assert all(r.exact_rows == r.rows for r in joined)
        assert max(abs(r.employees_est - r.n) / r.n for r in joined) <= 0.05


def test_arrival_quantiles_within_one_percent_of_rank(spark):
    for tables_dir in _dirs():
        q = {r.org_unit: r for r in runs.approx_arrival_quantiles(spark, tables_dir).collect()}
        stored = read_table(spark, tables_dir, "timesheet").filter(F.col("in_ts").isNotNull())
        arrivals = stored.select(
            "org_unit", (F.hour("in_ts") * 60 + F.minute("in_ts") + F.second("in_ts") / 60.0).alias("a")
        ).collect()
        by_unit: dict = {}
        for r in arrivals:
            by_unit.setdefault(r.org_unit, []).append(r.a)
        assert set(by_unit) == set(q)
        for unit, values in by_unit.items():
            n = len(values)
            assert q[unit].rows == n
            for value, p in ((q[unit].p50, 0.5), (q[unit].p90, 0.9)):
                below = sum(v < value for v in values)
                at_most = sum(v <= value for v in values)
                assert below <= (p + 0.01) * n and at_most >= (p - 0.01) * n


def test_master_data_summary_counts_every_table(spark):
    for tables_dir in _dirs():
        con = duck_connection(tables_dir)
        got = {r.table: r.rows for r in runs.load_master_data_summary(spark, tables_dir).collect()}
        for name in schemas.MASTER_TABLES:
            assert got[name] == con.sql(f"SELECT count(*) FROM {name}").fetchall()[0][0]


def test_replay_repairs_day_first_dates_and_merges(spark, tmp_path):
    from shiftwise.plans.replay import replay_failed_batches

    # Made-up failure-log rows of a file rejected for its day-first dates,
    # and a made-up stored row for the same day.
    log_rows = [
        (EMP, DAY.strftime("%d/%m/%Y"), "09:00:00", "I", "att_x.csv", dt.date(2024, 1, 11), "F", 1, "invalid date"),
        (EMP, DAY.strftime("%d/%m/%Y"), " 19:00:00", "O", "att_x.csv", dt.date(2024, 1, 11), "F", 1, "invalid date"),
        (EMP, DAY.strftime("%d/%m/%Y"), "9h05", "O", "att_x.csv", dt.date(2024, 1, 11), "F", 1, "invalid date"),
    ]
    stored_row = (
        "STORED-ROW-1", 1, EMP, DAY, ts(DAY, "08:30:00"), ts(DAY, "08:30:00"), ts(DAY, "08:30:00"),
        None, None, None, 0, None, None, None, "GEN", "EXMO", "seed", 0, 1, "AUTH", 1, 1, 1, 1, "BE", DAY,
    )
    m = master(spark, timesheet=[stored_row])
    log = spark.createDataFrame(log_rows, schemas.FAILURE_LOG)
    out = replay_failed_batches(log, m, dt.date(2024, 2, 1)).collect()
    assert len(out) == 1
    row = out[0]
    assert row.row_id == "STORED-ROW-1"
    assert (row.in_ts, row.out_ts) == (ts(DAY, "08:30:00"), ts(DAY, "19:00:00"))
    assert (row.regular_min, row.exception_status) == (630, "EXOK")
