"""A live count of authorised employees present per org unit and day.

A file counts only if all of its rows are valid, and its rows may arrive over
several triggers.  So the stream keeps, in Spark's state store, one entry for
each file, employee and day with the number of punches and the lowest error.
Every trigger hands on the entries it changed, and they replace their earlier
values in a table by work date.  A file's verdict is taken when the table is
read: a bad row that comes late still takes back all that the file had counted.
State and table grow with the entries, not with the triggers, and a trigger that
runs again after a restart replaces the same entries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shiftwise.functions import parse_punches
from shiftwise.operators.assignments import day_coverage
from shiftwise.operators.timesheet import on_dates, touched_dates
from shiftwise.plans.materialize import materialize, scratch_scope
from shiftwise.schemas import EMPLOYEE_DAY
from shiftwise.sources.writers import replace_dates
from shiftwise.streaming.increment import landing_stream, path_exists

ENTRY = ["file_name", *EMPLOYEE_DAY]
STATE = "file_name string, employee_code string, punches long, error_id int, work_date date"
#: Where entries without a date are kept; they only matter for their file's verdict.
NO_DATE = dt.date(1000, 1, 1)


def file_entries(rows: DataFrame) -> DataFrame:
    """Punches and the lowest error per file, employee and day; works on streams and tables alike."""
    typed = parse_punches(rows).withColumn("work_date", F.coalesce("work_date", F.lit(NO_DATE)))
    return typed.groupBy(*ENTRY).agg(F.count(F.lit(1)).alias("punches"), F.min("error_id").cast("int").alias("error_id"))


def live_headcount(spark: SparkSession, state_path: str, assignments: DataFrame) -> DataFrame:
    """Present employees and matched punches per org unit and day, so far.

    Each covering assignment row repeats an employee's punches, as matching
    them one by one would.
    """
    entries = spark.read.schema(STATE).parquet(state_path)
    rejected = entries.groupBy("file_name").agg(F.max("error_id").alias("error")).filter("error IS NOT NULL").select("file_name")
    valid = entries.join(rejected, "file_name", "left_anti").filter((F.col("work_date") != F.lit(NO_DATE)) & F.col("employee_code").isNotNull())
    counts = valid.groupBy(*EMPLOYEE_DAY).agg(F.sum("punches").alias("n"))
    per_employee = (
        day_coverage(counts, assignments).join(counts, EMPLOYEE_DAY)
        .groupBy("org_unit", "work_date", "employee_code").agg(F.sum("n").alias("punches"))
    )
    return per_employee.groupBy("org_unit", "work_date").agg(
        F.count(F.lit(1)).alias("present"), F.sum("punches").cast("bigint").alias("punches")
    )


def streaming_daily_headcount(
    spark: SparkSession,
    landing_path: str,
    state_path: str,
    checkpoint_path: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Fold every landed file not yet counted into the headcount table, then stop."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        with scratch_scope(spark):
            changed = materialize(batch.select(*[f.split()[0] for f in STATE.split(", ")]))
            if path_exists(spark, state_path):
                there = on_dates(spark.read.schema(STATE).parquet(state_path), touched_dates(changed))
                same = [F.col(f"t.{c}").eqNullSafe(F.col(f"c.{c}")) for c in ENTRY]
                kept = there.alias("t").join(changed.alias("c"), same[0] & same[1] & same[2], "left_anti")
                changed = materialize(kept.unionByName(changed))
            replace_dates(changed, state_path)

    query = (
        file_entries(landing_stream(spark, landing_path, fmt, max_files_per_trigger))
        .writeStream.outputMode("update").foreachBatch(handle)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
