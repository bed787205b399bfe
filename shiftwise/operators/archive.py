"""Landed punches as typed history without repeats.

Entries are kept per landing file, so a file archived twice adds nothing;
``merge_entries`` turns them into one row per badge and instant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwise import schemas
from shiftwise.functions import direction, parse_punches


def _usable() -> Column:
    return F.col("error_id").isNull() & F.col("employee_code").isNotNull() & F.col("punch_ts").isNotNull()


def archive_entries(punches: DataFrame) -> DataFrame:
    """One row per file, badge and instant of the usable rows, with its copies and directions.

    A row is usable when it has no error, a badge code and a date, also where
    its file is rejected for other rows.
    """
    rows = parse_punches(punches).filter(_usable()).withColumn("way", direction("io_flag"))
    return rows.groupBy("employee_code", "punch_ts", "work_date", "file_name").agg(
        F.count(F.lit(1)).alias("copies"), F.min("way").alias("least_way"), F.max("way").alias("most_way")
    )


def merge_entries(entries: DataFrame) -> DataFrame:
    """One row per badge and instant over all files; ``direction`` is NULL where flags disagree or say nothing."""
    merged = entries.groupBy("employee_code", "punch_ts", "work_date").agg(
        F.min("least_way").alias("least"), F.max("most_way").alias("most"), F.sum("copies").alias("copies"),
        F.min("file_name").alias("first_file"), F.max("file_name").alias("last_file"),
    )
    way = F.when(F.col("least") == F.col("most"), F.col("least")).alias("direction")
    return merged.select("employee_code", "punch_ts", "work_date", way, "copies", "first_file", "last_file")


def unusable_rows(punches: DataFrame) -> DataFrame:
    """The rows an archive cannot hold, as landed."""
    return parse_punches(punches).filter(~_usable()).select(*schemas.PUNCH_COLUMNS)
