"""Jobs that write: one-shot batch run, restatement and quarantine split.

These wrap the operators with the writers of ``shiftwise.sources``.  The live
timesheet is a Parquet folder partitioned by ``work_date``; every job replaces
only the date partitions it computes, after staging them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise import schemas
from shiftwise.operators.archive import archive_entries, unusable_rows
from shiftwise.operators.audits import file_date
from shiftwise.operators.history import timesheet_history
from shiftwise.operators.punches import (
    accepted_punches,
    clean_rows,
    quarantine_bad_rows,
    reject_batch,
    stage_punches,
)
from shiftwise.operators.timesheet import new_timesheet_rows, touched_date_rows
from shiftwise.plans.materialize import materialize, scratch_scope
from shiftwise.plans.pipeline import batch_days, computed_file_days
from shiftwise.policy import DEFAULT_POLICY, Policy
from shiftwise.sources import append_failure_log, load_master_data, overwrite_timesheet_dates, read_punches, write_staged
from shiftwise.sources.writers import replace_dates
from shiftwise.streaming.increment import apply_batch, path_exists, read_live_timesheet

RESTATEMENT_BATCH_ID = "backfill"


def run_batch(
    spark: SparkSession,
    punches_path: str,
    master_dir: str,
    timesheet_path: str,
    failure_log_path: str,
    staging_path: str,
    run_date: dt.date,
    fmt: str = "parquet",
    policy: Policy = DEFAULT_POLICY,
    batch_key: str | None = None,
) -> None:
    """Run the landed files under ``punches_path`` once: validate, log, merge, write.

    Each file is its own batch in name order.  Use ``process_increment`` to
    consume a landing folder with exactly-once bookkeeping; this entry point is
    for a given set of files, such as a manual re-run.  Each call is a new
    batch, whatever its staging folder holds; only a ``batch_key`` given again
    marks a retry of the same files.
    """
    rows = read_punches(spark, punches_path, fmt)
    apply_batch(
        spark, rows, master_dir, timesheet_path, failure_log_path, staging_path, run_date,
        batch_key or uuid.uuid4().hex, policy,
    )


def upsert_one_run(
    spark: SparkSession,
    punches_path: str,
    master_dir: str,
    timesheet_path: str,
    staging_path: str,
    run_date: dt.date,
    batch_id: str,
    fmt: str = "parquet",
    policy: Policy = DEFAULT_POLICY,
) -> None:
    """Write all accepted files as one run into the live timesheet.

    The merged rows of the touched dates are staged under ``batch_id`` and then
    replace those dates; other dates stay.  The same run again changes nothing.
    With ``Policy(clear_stale=True)`` recomputed NULL measures clear stored ones.
    """
    staged = f"{staging_path.rstrip('/')}/{batch_id}"
    with scratch_scope(spark):
        master = load_master_data(spark, master_dir)
        master["timesheet"] = read_live_timesheet(spark, timesheet_path)
        batch = stage_punches(accepted_punches(read_punches(spark, punches_path, fmt)))
        days = batch_days(batch, master, policy)
        write_staged(touched_date_rows(master["timesheet"], days, batch_id, run_date, policy), staged)
    overwrite_timesheet_dates(spark.read.schema(schemas.TIMESHEET).parquet(staged), timesheet_path)


def log_rejected_files(
    spark: SparkSession,
    punches_path: str,
    failure_log_path: str,
    run_date: dt.date,
    batch_key: str | None = None,
    fmt: str = "parquet",
) -> None:
    """Append every row of every rejected file to the failure log; a known key is a retry."""
    with scratch_scope(spark):
        rows = reject_batch(read_punches(spark, punches_path, fmt), run_date)
        append_failure_log(rows, failure_log_path, batch_key or uuid.uuid4().hex)


def restated_rows(
    punches: DataFrame, master: dict[str, DataFrame], run_date: dt.date, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Timesheet rows rebuilt from all valid punch rows as one run, ignoring stored rows."""
    days = batch_days(stage_punches(clean_rows(punches)), master, policy, use_stored=False)
    return new_timesheet_rows(None, days, RESTATEMENT_BATCH_ID, run_date, policy)


def restate_timesheet(
    spark: SparkSession,
    punches_path: str,
    master_dir: str,
    timesheet_path: str,
    staging_path: str,
    run_date: dt.date,
    fmt: str = "parquet",
    policy: Policy = DEFAULT_POLICY,
    first_date: dt.date | None = None,
    last_date: dt.date | None = None,
) -> None:
    """Replace the timesheet dates the valid punches cover with a restatement.

    Whole dates are replaced, so stored rows without punches go.  Give
    ``first_date`` and ``last_date`` (inclusive) to keep to dates whose punches
    are complete; a few late punches would otherwise replace an older day.
    """
    master = load_master_data(spark, master_dir)
    with scratch_scope(spark):
        rows = restated_rows(read_punches(spark, punches_path, fmt), master, run_date, policy)
        if first_date:
            rows = rows.filter(F.col("work_date") >= F.lit(first_date))
        if last_date:
            rows = rows.filter(F.col("work_date") <= F.lit(last_date))
        write_staged(rows, staging_path)
    overwrite_timesheet_dates(
        spark.read.schema(schemas.TIMESHEET).parquet(staging_path), timesheet_path
    )


def split_quarantine(
    spark: SparkSession, punches_path: str, valid_path: str, quarantine_path: str, fmt: str = "parquet"
) -> None:
    """Write valid punch rows and invalid ones (with their error) to separate folders."""
    punches = read_punches(spark, punches_path, fmt)
    clean_rows(punches).write.mode("overwrite").parquet(valid_path)
    quarantine_bad_rows(punches).write.mode("overwrite").parquet(quarantine_path)


def _archive(spark: SparkSession, rows: DataFrame, path: str, date: str) -> None:
    """Put the rows of landed files into a table by date; rows of the same files there are replaced."""
    new = materialize(rows)
    if path_exists(spark, path):
        files = materialize(new.select("file_name").distinct())
        there = spark.read.schema(new.schema).parquet(path)
        # a corrected file may have left rows on dates that it no longer holds; their partitions are rewritten too
        held = there.join(files, "file_name", "left_semi").select(date)
        dates = [r[0] for r in new.select(date).union(held).distinct().collect()]
        others = there.filter(F.col(date).isin(dates)).join(files, "file_name", "left_anti")
        new = materialize(others.unionByName(new))
    replace_dates(new, path, date)


def archive_punches(
    spark: SparkSession, punches_path: str, archive_path: str, unusable_path: str, fmt: str = "parquet"
) -> None:
    """Add landed files to the punch archive, by work date, and unusable rows apart, by landing date.

    Read the archive with ``merge_entries``.  The same files again change
    nothing.  Files whose name holds no date are filed under 1970-01-01.
    """
    punches = read_punches(spark, punches_path, fmt)
    landed = F.coalesce(file_date(), F.lit(dt.date(1970, 1, 1))).alias("landed_date")
    with scratch_scope(spark):
        _archive(spark, archive_entries(punches), archive_path, "work_date")
        _archive(spark, unusable_rows(punches).select("*", landed), unusable_path, "landed_date")


def write_timesheet_history(
    spark: SparkSession,
    punches_path: str,
    master_dir: str,
    history_path: str,
    fmt: str = "parquet",
    policy: Policy = DEFAULT_POLICY,
) -> None:
    """Write every version of the timesheet rows that the landed files give, by work date."""
    master = load_master_data(spark, master_dir)
    with scratch_scope(spark):
        days = computed_file_days(read_punches(spark, punches_path, fmt), master, policy)
        replace_dates(timesheet_history(master["timesheet"], days, policy), history_path)
