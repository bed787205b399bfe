"""Each query against its reference SQL in DuckDB, over the same tables."""

from __future__ import annotations

import os

import pytest

from shiftwise.plans import reference_sql as sql
from shiftwise.plans import runs
from tests.compare import assert_same, duck_connection

# Query name -> function of (spark, tables_dir) where the name differs.
RENAMED = {"read_punches": runs.read_landed_punches}
RUN_FUNCTIONS = {
    name for name, obj in vars(runs).items() if callable(obj) and getattr(obj, "__module__", "") == runs.__name__
}
NAMES = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(sql)
    if name.endswith("_SQL") and name[: -len("_SQL")].lower() in RUN_FUNCTIONS | set(RENAMED)
)


def _fn(name):
    return RENAMED.get(name) or getattr(runs, name)


@pytest.fixture(scope="module")
def folders():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    dirs = [os.path.join(root, "sf0.001")]
    if os.path.isdir(os.path.join(root, "odd")):
        dirs.append(os.path.join(root, "odd"))
    return {d: duck_connection(d) for d in dirs}


def test_every_reference_has_a_query():
    assert len(NAMES) >= 60


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, folders, name):
    statement = getattr(sql, f"{name.upper()}_SQL")
    for tables_dir, con in folders.items():
        assert_same(_fn(name)(spark, tables_dir), con, statement)


@pytest.mark.parametrize("name", ["build_timesheet", "work_sessions", "overnight_shift_days", "weekly_hours_breach"])
def test_session_time_zone_changes_nothing(spark, folders, name):
    statement = getattr(sql, f"{name.upper()}_SQL")
    tables_dir, con = next(iter(folders.items()))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(_fn(name)(spark, tables_dir), con, statement)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
