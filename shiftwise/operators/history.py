"""Every version of each timesheet row as punch files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.operators.timesheet import MEASURES, NEW_VALUES
from shiftwise.policy import DEFAULT_POLICY, Policy
from shiftwise.schemas import DAY_KEY


def timesheet_history(stored: DataFrame, file_days: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per timesheet row and version.

    ``file_days`` holds the values that each file computes for a key
    (``computed_file_days``).  A row starts with its stored state, or with the
    file that inserts it, and a file adds a version when the merge changes any
    value.  ``from_file`` made the version (NULL: stored) and ``to_file``
    replaced it (NULL: the present one).  A window holds the files of one
    timesheet row only.
    """
    ids = stored.select(*DAY_KEY, F.col("row_id").alias("stored_row_id"))
    start = stored.select(*DAY_KEY, F.col("row_id").alias("stored_row_id"), F.lit(None).cast("string").alias("from_file"), *NEW_VALUES)
    later = file_days.join(ids, DAY_KEY, "left").select(*DAY_KEY, "stored_row_id", F.col("file_name").alias("from_file"), *NEW_VALUES)

    row = Window.partitionBy(*DAY_KEY, "stored_row_id").orderBy(F.asc_nulls_first("from_file"))
    so_far = row.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    keeps_old = lambda name: not (policy.clear_stale and name in MEASURES)
    state = F.struct(*[(F.last(c, ignorenulls=True).over(so_far) if keeps_old(c) else F.col(c)).alias(c) for c in NEW_VALUES])
    states = start.unionByName(later).select(*DAY_KEY, "stored_row_id", "from_file", state.alias("state"))
    changed = states.withColumn("before", F.lag("state").over(row)).filter(~F.col("state").eqNullSafe(F.col("before")))
    return changed.select(
        *DAY_KEY, "stored_row_id", F.row_number().over(row).alias("version"), "from_file",
        F.lead("from_file").over(row).alias("to_file"), *[F.col(f"state.{c}").alias(c) for c in NEW_VALUES],
    )
