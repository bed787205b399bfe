"""Audits of the landed punches: repeats, lateness, files, flags and busy badges.

Every audit is one or two grouped aggregations over the raw rows; partial
aggregation means a badge that carries a large share of all punches adds only
one row per group and task to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.functions import direction, punch_timestamp, work_date
from shiftwise.plans.materialize import dealt, materialize
from shiftwise.policy import MAX_IO_FLAG_LENGTH

FILE_DATE_PATTERN = r"att_([0-9]{8})"


def file_date(file_name: str = "file_name") -> F.Column:
    """The landing date encoded after ``att_`` in a file name (yyyyMMdd)."""
    return F.try_to_date(
        F.nullif(F.regexp_extract(F.col(file_name), FILE_DATE_PATTERN, 1), F.lit("")), "yyyyMMdd"
    )


def duplicate_punches(punches: DataFrame) -> DataFrame:
    """Punches of one badge at one instant recorded more than once.

    Nearly every punch is a group of its own, so grouping where the files are
    read would save no shuffle and hold a whole file split in memory.  The rows
    are dealt out first.
    """
    rows = punches.select("employee_code", punch_timestamp().alias("punch_ts"), "file_name").filter(
        F.col("employee_code").isNotNull() & F.col("punch_ts").isNotNull()
    )
    return (
        dealt(rows, "employee_code", "punch_ts").groupBy("employee_code", "punch_ts")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("file_name").alias("files"))
        .filter(F.col("copies") > 1)
    )


def late_arriving_punches(punches: DataFrame) -> DataFrame:
    """Punches and badges per number of days between punch day and landing day."""
    lag = F.datediff(file_date(), work_date()).cast("int")
    return (
        punches.select("employee_code", lag.alias("lag_days"))
        .filter(F.col("lag_days") >= 1)
        .groupBy("lag_days")
        .agg(F.count(F.lit(1)).alias("punches"), F.count_distinct("employee_code").alias("employees"))
    )


def file_batch_audit(punches: DataFrame) -> DataFrame:
    """Size, badges, date range and late rows of each landed file."""
    rows = punches.select("file_name", "employee_code", work_date().alias("work_date"))
    return rows.groupBy("file_name", file_date().alias("file_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("employee_code").alias("employees"),
        F.count(F.when(F.col("work_date").isNull(), 1)).alias("undated"),
        F.min("work_date").alias("min_work_date"),
        F.max("work_date").alias("max_work_date"),
        F.count(F.when(F.col("work_date") < file_date(), 1)).alias("late_rows"),
    )


def io_flag_profile(punches: DataFrame) -> DataFrame:
    """Each direction flag value, how it reads, whether it is too long, and its rows."""
    return punches.groupBy("io_flag").agg(
        F.count(F.lit(1)).alias("rows")
    ).select(
        "io_flag",
        direction("io_flag").alias("direction"),
        F.coalesce(F.length("io_flag") > MAX_IO_FLAG_LENGTH, F.lit(False)).alias("too_long"),
        "rows",
    )


def top_punching_badges(punches: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` badge codes with the most punches, with their share of all rows.

    The per-code counts are reduced with partial aggregation and checkpointed;
    the top rows are taken with a bounded sort (``orderBy().limit()``), and only
    the overall row count, a single number, is read back to the driver.
    """
    counts = materialize(punches.groupBy("employee_code").agg(F.count(F.lit(1)).alias("punches")))
    total = counts.agg(F.sum("punches")).first()[0]
    ranked = (
        counts.filter(F.col("employee_code").isNotNull())
        .orderBy(F.desc("punches"), F.asc("employee_code"))
        .limit(top)
    )
    order = Window.orderBy(F.desc("punches"), F.asc("employee_code"))
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "employee_code",
        "punches",
        (F.col("punches") / F.lit(total if total else None)).cast("double").alias("share"),
    )


def employee_daily_punch_counts(punches: DataFrame) -> DataFrame:
    """Punches and files per badge and day, flagging odd counts."""
    return (
        punches.select("employee_code", work_date().alias("work_date"), "file_name")
        .filter(F.col("employee_code").isNotNull() & F.col("work_date").isNotNull())
        .groupBy("employee_code", "work_date")
        .agg(F.count(F.lit(1)).alias("punches"), F.count_distinct("file_name").alias("files"))
        .withColumn("odd", F.col("punches") % 2 == 1)
    )


def approx_distinct_employees(punches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an estimate of distinct badges per day (HyperLogLog++)."""
    return (
        punches.select("employee_code", work_date().alias("work_date"))
        .filter(F.col("work_date").isNotNull() & F.col("employee_code").isNotNull())
        .groupBy("work_date")
        .agg(
            F.count(F.lit(1)).alias("exact_rows"),
            F.approx_count_distinct("employee_code", rsd).cast("double").alias("employees_est"),
        )
    )
