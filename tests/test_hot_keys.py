"""Generated tables with a hot badge, a huge file and odd rows, against the SQL.

All rows are made up by the test: one shared badge carries a third of all
punches, one landed file holds a third of them, and some rows are repeated,
blank, lower-case or invalid.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from shiftwise import schemas
from shiftwise.plans import reference_sql as sql
from shiftwise.plans import runs
from tests.builders import master
from tests.compare import assert_same, duck_connection

HOT = "E000000001"
QUERIES = [
    "build_timesheet", "upsert_timesheet", "work_sessions", "net_worked_minutes", "duplicate_punches",
    "employee_daily_punch_counts", "match_assignments", "top_punching_badges", "reject_batch",
    "file_batch_audit", "daily_attendance", "late_arrival_ranking", "badge_sharing_days",
]


@pytest.fixture(scope="module")
def hot_dir(spark, tmp_path_factory):
    rng = random.Random(7)
    folder = tmp_path_factory.mktemp("hot")
    base = dt.date(2024, 1, 8)
    emps = [f"E{n:09d}" for n in range(2, 40)]
    rows = []
    for i in range(3000):
        emp = HOT if i % 3 == 0 else rng.choice(emps)
        day = base + dt.timedelta(days=rng.randrange(5))
        sec = rng.randrange(5 * 3600, 23 * 3600)
        file = "att_20240115_s000_001a.csv" if i % 3 == 1 else f"att_202401{rng.randrange(10, 20)}_s000_{rng.randrange(1, 4):03d}b.csv"
        rows.append((emp, day.isoformat(), f"{sec // 3600:02d}:{sec % 3600 // 60:02d}:{sec % 60:02d}", rng.choice("IO"), file))
    rows += rows[:200]
    rows += [
        (HOT.lower(), base.isoformat(), "09:00:00", "i", "att_20240116_s000_002a.csv"),
        (HOT + "  ", base.isoformat(), " 10:00:00", "IN", "att_20240116_s000_002a.csv"),
        (None, base.isoformat(), "10:00:00", None, "att_20240116_s000_002a.csv"),
        (HOT, "  ", None, "O", "att_20240116_s000_002a.csv"),
        (HOT, base.isoformat(), "9h05", "O", "att_20240117_s000_003a.csv"),
        (HOT, base.isoformat(), "12:00:00", "O", "att_20240117_s000_003a.csv"),
    ]
    m = master(
        spark,
        assignments=[(1, e, "A", dt.date(2023, 1, 1), None) for e in [HOT, *emps]]
        + [(2, HOT, "A", base + dt.timedelta(days=2), None)],
        roster=[(1, e, base + dt.timedelta(days=d), "GEN") for e in [HOT, *emps] for d in range(5)],
    )
    for name, df in m.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    spark.createDataFrame(rows, schemas.PUNCHES).write.parquet(str(folder / "punches.parquet"))
    spark.createDataFrame([], schemas.FAILURE_LOG).write.parquet(str(folder / "failure_log.parquet"))
    return str(folder)


@pytest.mark.parametrize("name", QUERIES)
def test_hot_badge_and_huge_file(spark, hot_dir, name):
    con = duck_connection(hot_dir)
    assert_same(getattr(runs, name)(spark, hot_dir), con, getattr(sql, f"{name.upper()}_SQL"))


def test_shared_badge_is_flagged(spark, hot_dir):
    flagged = runs.badge_sharing_days(spark, hot_dir).collect()
    assert flagged and {r.employee_code for r in flagged} >= {HOT}
