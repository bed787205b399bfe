"""Re-submitting rejected punch rows from the failure log.

A rejected file is logged row by row with its raw text.  Dates in the
day-first ``dd/MM/yyyy`` layout are read as such; rows that are still invalid
stay out one by one.  All others run as one batch against the stored
timesheet, so rows logged twice change nothing, nor does a second replay.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise import schemas
from shiftwise.functions.parsing import trimmed
from shiftwise.operators.punches import clean_rows, quarantine_bad_rows, stage_punches
from shiftwise.operators.timesheet import touched_date_rows, upsert_timesheet
from shiftwise.plans.materialize import scratch_scope
from shiftwise.plans.pipeline import batch_days
from shiftwise.policy import DEFAULT_POLICY, Policy
from shiftwise.sources import load_master_data, overwrite_timesheet_dates, write_staged
from shiftwise.streaming.increment import read_live_timesheet

REPLAY_BATCH_ID = "replay"
DAY_FIRST = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$"


def corrected_rows(failure_log: DataFrame) -> DataFrame:
    """Failure-log rows as punches, real day-first dates rewritten as ``yyyy-MM-dd``."""
    text = trimmed(F.col("attendance_date"))
    day_first = F.when(text.rlike(DAY_FIRST), F.regexp_replace(text, DAY_FIRST, "$3-$2-$1"))
    real = F.when(F.try_to_date(day_first, "yyyy-MM-dd").isNotNull(), day_first)
    return failure_log.withColumn("attendance_date", F.coalesce(real, F.col("attendance_date"))).select(*schemas.PUNCH_COLUMNS)


def _days(failure_log: DataFrame, master: dict[str, DataFrame], policy: Policy) -> DataFrame:
    return batch_days(stage_punches(clean_rows(corrected_rows(failure_log))), master, policy)


def replay_failed_batches(
    failure_log: DataFrame, master: dict[str, DataFrame], run_date: dt.date, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """The whole timesheet after the corrected rows have run as one batch."""
    return upsert_timesheet(master["timesheet"], _days(failure_log, master, policy), REPLAY_BATCH_ID, run_date, policy)


def replay_into_timesheet(
    spark: SparkSession,
    failure_log: DataFrame,
    master_dir: str,
    timesheet_path: str,
    staging_path: str,
    still_invalid_path: str,
    run_date: dt.date,
    policy: Policy = DEFAULT_POLICY,
) -> None:
    """Replace the dates that the corrected rows touch; write rows that are still invalid apart, with their error."""
    with scratch_scope(spark):
        write_staged(quarantine_bad_rows(corrected_rows(failure_log)), still_invalid_path)
        master = load_master_data(spark, master_dir) | {"timesheet": read_live_timesheet(spark, timesheet_path)}
        days = _days(failure_log, master, policy)
        write_staged(touched_date_rows(master["timesheet"], days, REPLAY_BATCH_ID, run_date, policy), staging_path)
    overwrite_timesheet_dates(spark.read.schema(schemas.TIMESHEET).parquet(staging_path), timesheet_path)
