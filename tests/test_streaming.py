"""Incremental runs: restarts, retries and rejected files."""

from __future__ import annotations

from pyspark.sql import functions as F
from shiftwise.plans import runs
from shiftwise.sources import read_table
from shiftwise.streaming import (
    live_headcount,
    streaming_daily_headcount,
)
from tests.compare import normalise


def _rounds(punches, n=3):
    names = sorted(r[0] for r in punches.select("file_name").distinct().collect())
    size = -(-len(names) // n)
    return [names[i : i + size] for i in range(0, len(names), size)]


def _land(punches, landing, names):
    punches.filter(F.col("file_name").isin(names)).repartition("file_name").write.mode(
        "append"
    ).parquet(landing)


def test_live_headcount_survives_restarts(spark, small_dir, tmp_path):
    punches = read_table(spark, small_dir, "punches")
    landing, state, ckpt = (str(tmp_path / p) for p in ("landing", "state", "ckpt"))
    for names in _rounds(punches, 2):
        _land(punches, landing, names)
        streaming_daily_headcount(spark, landing, state, ckpt)
    streaming_daily_headcount(spark, landing, state, ckpt)
    got = normalise(live_headcount(spark, state, read_table(spark, small_dir, "assignments")).collect())
    matched = runs.match_assignments(spark, small_dir)
    want = normalise(
        matched.groupBy("org_unit", "work_date")
        .agg(F.count_distinct("employee_code"), F.count(F.lit(1)))
        .collect()
    )
    assert got == want


def test_file_split_over_triggers_counts_whole_or_not_at_all(spark, tmp_path):
    from tests.builders import master, punch, punches

    landing, state, ckpt = (str(tmp_path / p) for p in ("landing", "state", "ckpt"))
    assignments = master(spark)["assignments"]
    # made-up rows: one file is clean, the other's bad row lands last
    parts = [[punch("08:00:00", file="bad.csv"), punch("08:00:00", file="good.csv")], [punch("17:00:00", file="good.csv")], [punch("5 pm", file="bad.csv")]]
    seen = []
    for rows in parts:
        punches(spark, rows).write.mode("append").parquet(landing)
        streaming_daily_headcount(spark, landing, state, ckpt)
        seen.append([(r.present, r.punches) for r in live_headcount(spark, state, assignments).collect()])
    assert seen == [[(1, 2)], [(1, 3)], [(1, 2)]]
