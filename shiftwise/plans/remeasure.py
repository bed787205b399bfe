"""Recomputing stored timesheet days after master data changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise import schemas
from shiftwise.operators.assignments import day_coverage
from shiftwise.operators.measures import add_measures, apply_holidays
from shiftwise.operators.shifts import override_shift, roster_shift, shift_window
from shiftwise.operators.timesheet import MEASURES, on_dates, touched_dates
from shiftwise.plans.materialize import scratch_scope
from shiftwise.policy import DEFAULT_POLICY, Policy
from shiftwise.schemas import DAY_KEY, EMPLOYEE_DAY
from shiftwise.sources import load_master_data, overwrite_timesheet_dates, write_staged

RECOMPUTED = ["shift_code", *MEASURES, "exception_status"]


def remeasured_rows(master: dict[str, DataFrame], policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every stored row with its shift, measures and status computed anew from its own times.

    Where neither roster nor override gives a shift, the stored one stays.
    ``authorised``: an authorised assignment in the row's unit covers the day.
    ``changed``: any recomputed value differs from the stored one.
    """
    stored = master["timesheet"]
    keys = stored.select(*DAY_KEY).distinct()
    resolved = override_shift(roster_shift(keys, master["roster"]), master["shift_overrides"]).select(*DAY_KEY, F.col("shift_code").alias("resolved"))
    covered = day_coverage(keys.select(*EMPLOYEE_DAY).distinct(), master["assignments"], policy).distinct().withColumn("covered", F.lit(True))
    held = stored.withColumn("stored", F.struct(*RECOMPUTED)).join(resolved, DAY_KEY, "left").join(covered, DAY_KEY, "left")
    rows = held.withColumn("shift_code", F.coalesce("resolved", "shift_code")).drop("tolerance_min")
    rows = apply_holidays(add_measures(shift_window(rows, master["shifts"], policy), policy), master["holidays"])
    types = {f.name: f.dataType for f in schemas.TIMESHEET.fields}
    rows = rows.withColumns({c: F.col(c).cast(types[c]) for c in RECOMPUTED})
    same = [F.col(c).eqNullSafe(F.col(f"stored.{c}")) for c in RECOMPUTED]
    unchanged = same[0]
    for one in same[1:]:
        unchanged &= one
    return rows.select(*schemas.TIMESHEET_COLUMNS, F.coalesce("covered", F.lit(False)).alias("authorised"), (~unchanged).alias("changed"))


def remeasure_into_timesheet(
    spark: SparkSession, master_dir: str, timesheet: DataFrame, timesheet_path: str, staging_path: str, policy: Policy = DEFAULT_POLICY
) -> None:
    """Write the recomputed values into the live timesheet; dates without a change are not rewritten."""
    with scratch_scope(spark):
        rows = remeasured_rows(load_master_data(spark, master_dir) | {"timesheet": timesheet}, policy)
        write_staged(on_dates(rows, touched_dates(rows.filter("changed"))).select(*schemas.TIMESHEET_COLUMNS), staging_path)
    overwrite_timesheet_dates(spark.read.schema(schemas.TIMESHEET).parquet(staging_path), timesheet_path)
