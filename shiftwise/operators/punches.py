"""Validation and typing of landed punches.

A landed file is one batch.  A file is accepted only when every row is valid;
one bad row rejects the whole file, and all of its rows go to the failure log
with the file's lowest error id.  ``quarantine_bad_rows`` is the row-level
alternative used by restatements.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise import schemas
from shiftwise.functions import date_error, parse_punches, work_date
from shiftwise.plans.materialize import materialize
from shiftwise.policy import DEFAULT_POLICY, ERROR_MESSAGES, Policy


def error_message(error_id: F.Column) -> F.Column:
    """Text of a failure-log error id."""
    expr = F.lit(None).cast("string")
    for eid, msg in sorted(ERROR_MESSAGES.items(), reverse=True):
        expr = F.when(error_id == eid, F.lit(msg)).otherwise(expr)
    return expr


def normalize_dates(punches: DataFrame) -> DataFrame:
    """Parse each row's attendance date text into a calendar date.

    ``work_date`` drops any time part; blank or invalid text gives NULL.
    ``is_valid`` is false only for non-blank text that is not a valid date.
    """
    return punches.select(
        "attendance_date",
        "file_name",
        work_date("attendance_date").alias("work_date"),
        (~date_error("attendance_date")).alias("is_valid"),
    )


def with_row_errors(punches: DataFrame) -> DataFrame:
    """Add ``error_id``: the lowest error of each raw row, NULL when valid."""
    return parse_punches(punches).drop("work_date", "punch_ts")


def validate_punch_batch(punches: DataFrame) -> DataFrame:
    """Accept or reject each landed file.

    One row per file: ``rows`` (repeats included), ``bad_rows`` (rows with an
    error), ``error_id`` (lowest over the file, NULL when clean) and
    ``accepted``.  Partial aggregation keeps the shuffle to one row per file
    and task, whatever the file sizes.
    """
    return (
        with_row_errors(punches)
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("error_id").alias("bad_rows"),
            F.min("error_id").alias("error_id"),
        )
        .withColumn("accepted", F.col("error_id").isNull())
    )


def accepted_punches(punches: DataFrame, file_status: DataFrame | None = None) -> DataFrame:
    """The raw rows of accepted files: the batch a timesheet run consumes.

    The file verdicts are written first.  Spark knows that table's size and
    broadcasts the rejected files, so the punches are filtered where they are
    read and a file holding a large share of all rows never lands in one task.
    """
    status = file_status if file_status is not None else materialize(validate_punch_batch(punches))
    rejected = status.filter(~F.col("accepted")).select("file_name")
    return punches.join(rejected, "file_name", "left_anti").select(*schemas.PUNCH_COLUMNS)


def stage_punches(batch: DataFrame) -> DataFrame:
    """Type batch rows into employee code, work date and punch instant.

    One row per batch row, repeats kept.  ``employee_code`` and ``io_flag`` stay
    raw; ``punch_ts`` is the work date at the time (blank time is midnight).
    """
    return parse_punches(batch).select("employee_code", "work_date", "punch_ts", "io_flag")


def quarantine_bad_rows(punches: DataFrame) -> DataFrame:
    """Only the invalid rows, each with its own lowest error id, as raw text."""
    return with_row_errors(punches).filter(F.col("error_id").isNotNull()).select(
        *schemas.PUNCH_COLUMNS, "error_id"
    )


def clean_rows(punches: DataFrame) -> DataFrame:
    """Rows without any error, whatever the rest of their file holds."""
    return with_row_errors(punches).filter(F.col("error_id").isNull()).select(
        *schemas.PUNCH_COLUMNS
    )


def stage_clean_punches(punches: DataFrame) -> DataFrame:
    """``stage_punches`` of ``clean_rows``, reading each row's texts once.

    The typed rows are written before any filter: Spark moves a filter to the
    scan, where it would parse the texts again for each of its conditions.
    """
    typed = materialize(parse_punches(punches).select("employee_code", "work_date", "punch_ts", "io_flag", "error_id"))
    return typed.filter("error_id IS NULL").drop("error_id")


def reject_batch(
    punches: DataFrame, run_date: dt.date, file_status: DataFrame | None = None
) -> DataFrame:
    """Failure-log rows: every row of every rejected file, raw and untrimmed.

    Each row carries the run date, status ``'F'`` and its file's lowest error.
    """
    status = file_status if file_status is not None else materialize(validate_punch_batch(punches))
    rejected = status.filter(~F.col("accepted")).select("file_name", "error_id")
    return punches.join(rejected, "file_name", "inner").select(
        *schemas.PUNCH_COLUMNS,
        F.lit(run_date).cast("date").alias("run_date"),
        F.lit("F").alias("status"),
        F.col("error_id").cast("int").alias("error_id"),
        error_message(F.col("error_id")).alias("error_message"),
    )


def failure_rows(
    punches: DataFrame,
    run_date: dt.date,
    policy: Policy = DEFAULT_POLICY,
    file_status: DataFrame | None = None,
) -> DataFrame:
    """Failure-log rows under the policy's ``on_error`` rule.

    'file': every row of each rejected file, with the file's lowest error.
    'row': only the invalid rows, each with its own lowest error.
    """
    if policy.on_error == "row":
        return quarantine_bad_rows(punches).select(
            *schemas.PUNCH_COLUMNS,
            F.lit(run_date).cast("date").alias("run_date"),
            F.lit("F").alias("status"),
            F.col("error_id").cast("int").alias("error_id"),
            error_message(F.col("error_id")).alias("error_message"),
        )
    return reject_batch(punches, run_date, file_status)
