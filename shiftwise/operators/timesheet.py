"""Merging computed employee-days into the stored timesheet.

The timesheet is both the output and the state of the job: a stored row keeps
its id, batch, status and audit columns, while its times, measures, shift and
status take the new value wherever the new value is not NULL.  Rows are never
deleted.  Keys (org unit, employee, day) that have no stored row are inserted
with the insert defaults.

Only the dates a batch touches take part in the join; all other stored rows
pass through untouched, so a run shuffles the touched dates, not the history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwise import schemas
from shiftwise.plans.materialize import materialize
from shiftwise.policy import DEFAULT_POLICY, Policy
from shiftwise.schemas import DAY_KEY

MEASURES = ["regular_min", "overtime_min", "late_min", "early_min"]
NEW_VALUES = ["in_ts", "out_ts", *MEASURES, "shift_code", "exception_status"]


def row_id_for(org_unit: Column, employee_code: Column, work_date: Column) -> Column:
    """A GUID-shaped id derived from the key, stable when a batch is replayed."""
    digest = F.upper(
        F.md5(
            F.concat_ws(
                "|",
                org_unit.cast("string"),
                F.length(employee_code).cast("string"),
                employee_code,
                work_date.cast("string"),
            )
        )
    )
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.substring(digest, 13, 4),
        F.substring(digest, 17, 4),
        F.substring(digest, 21, 12),
    )


def _batch_value(batch_id: str | Column) -> Column:
    return batch_id if isinstance(batch_id, Column) else F.lit(batch_id)


def touched_dates(days: DataFrame) -> list[dt.date]:
    """The distinct work dates of a batch; the calendar bounds them (a few hundred a year)."""
    rows = days.select("work_date").distinct().filter(F.col("work_date").isNotNull()).collect()
    return sorted(r.work_date for r in rows)


def on_dates(table: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Rows of a table on these dates.

    The filter names the dates, so that of a table partitioned by date only
    their partitions are read; a join with the dates would read them all.
    """
    return table.filter(F.col("work_date").isin(dates))


def off_dates(table: DataFrame, dates: list[dt.date]) -> DataFrame:
    """All other rows of a table."""
    return table.filter(~F.coalesce(F.col("work_date").isin(dates), F.lit(False)))


def _new_side(days: DataFrame, batch_id: str | Column) -> DataFrame:
    cols = [F.col(c).alias(f"new_{c}") for c in NEW_VALUES]
    return days.select(*DAY_KEY, *cols, _batch_value(batch_id).alias("new_batch_id"), F.lit(True).alias("is_new"))


def merge_rows(
    stored: DataFrame,
    days: DataFrame,
    batch_id: str | Column,
    run_date: dt.date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Full outer merge on the key, with ``is_new``/``is_stored`` presence flags.

    Returns the 26 timesheet columns plus the two flags.  Stored rows sharing a
    key are each merged with the key's new values.
    """
    s = stored.select(*schemas.TIMESHEET_COLUMNS).withColumn("is_stored", F.lit(True))
    j = s.join(_new_side(days, batch_id), DAY_KEY, "full_outer")
    is_new = F.coalesce(F.col("is_new"), F.lit(False))
    is_stored = F.coalesce(F.col("is_stored"), F.lit(False))

    def merged(target: str, new: str) -> Column:
        return F.coalesce(F.col(f"new_{new}"), F.col(target))

    def measure(name: str) -> Column:
        if policy.clear_stale:
            return F.when(is_new, F.col(f"new_{name}")).otherwise(F.col(name))
        return merged(name, name)

    def kept(name: str, default: Column) -> Column:
        return F.when(is_stored, F.col(name)).otherwise(default)

    org = F.col("org_unit")
    run = F.lit(run_date).cast("date")
    values = {
        "row_id": kept("row_id", row_id_for(org, F.col("employee_code"), F.col("work_date"))),
        "org_unit": org,
        "employee_code": F.col("employee_code"),
        "work_date": F.col("work_date"),
        "in_ts": merged("in_ts", "in_ts"),
        "rounded_in_ts": merged("rounded_in_ts", "in_ts"),
        "clock_in_ts": merged("clock_in_ts", "in_ts"),
        "out_ts": merged("out_ts", "out_ts"),
        "rounded_out_ts": merged("rounded_out_ts", "out_ts"),
        "clock_out_ts": merged("clock_out_ts", "out_ts"),
        "regular_min": measure("regular_min"),
        "overtime_min": measure("overtime_min").cast(schemas.OVERTIME_TYPE),
        "late_min": measure("late_min"),
        "early_min": measure("early_min"),
        "shift_code": merged("shift_code", "shift_code"),
        "exception_status": merged("exception_status", "exception_status"),
        "batch_id": kept("batch_id", F.col("new_batch_id")),
        "row_version": kept("row_version", F.lit(0)),
        "assignment_no": kept("assignment_no", F.lit(1)),
        "timesheet_status": kept("timesheet_status", F.lit(policy.new_row_status)),
        "empng_ou": kept("empng_ou", org),
        "empin_ou": kept("empin_ou", org),
        "tmprc_ou": kept("tmprc_ou", org),
        "tmsch_ou": kept("tmsch_ou", org),
        "created_by": kept("created_by", F.lit(policy.created_by)),
        "created_date": kept("created_date", run),
    }
    typed = [
        values[f.name].cast(f.dataType).alias(f.name) for f in schemas.TIMESHEET.fields
    ]
    return j.select(*typed, is_new.alias("is_new"), is_stored.alias("is_stored"))


def update_timesheet_rows(
    stored: DataFrame, days: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Stored rows whose key a batch touches, merged with the new values."""
    touched = on_dates(stored, touched_dates(days))
    merged = merge_rows(touched, days, "", dt.date(1970, 1, 1), policy)
    return merged.filter(F.col("is_new") & F.col("is_stored")).select(*schemas.TIMESHEET_COLUMNS)


def new_timesheet_rows(
    stored: DataFrame | None,
    days: DataFrame,
    batch_id: str | Column,
    run_date: dt.date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Full 26-column rows for batch keys that have no stored row yet."""
    fresh = days
    if stored is not None:
        stored_keys = on_dates(stored, touched_dates(days)).select(*DAY_KEY)
        fresh = days.join(stored_keys, DAY_KEY, "left_anti")
    org, run = F.col("org_unit"), F.lit(run_date)
    values = {
        "row_id": row_id_for(org, F.col("employee_code"), F.col("work_date")),
        **{f"{kind}_{end}_ts": F.col(f"{end}_ts") for kind in ("rounded", "clock") for end in ("in", "out")},
        "batch_id": _batch_value(batch_id),
        "row_version": F.lit(0),
        "assignment_no": F.lit(1),
        "timesheet_status": F.lit(policy.new_row_status),
        **{c: org for c in ("empng_ou", "empin_ou", "tmprc_ou", "tmsch_ou")},
        "created_by": F.lit(policy.created_by),
        "created_date": run,
    }
    return fresh.select(*[values.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in schemas.TIMESHEET.fields])


def upsert_timesheet(
    stored: DataFrame,
    days: DataFrame,
    batch_id: str | Column,
    run_date: dt.date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """The whole timesheet after a batch: merged touched dates plus untouched rows.

    Stored rows on dates the batch does not touch are passed through without a
    shuffle; only the touched dates go through the key join.
    """
    days = materialize(days)
    dates = touched_dates(days)
    touched = on_dates(stored, dates)
    untouched = off_dates(stored, dates).select(*schemas.TIMESHEET_COLUMNS)
    merged = merge_rows(touched, days, batch_id, run_date, policy).select(*schemas.TIMESHEET_COLUMNS)
    return merged.unionByName(untouched)


def touched_date_rows(
    stored: DataFrame,
    days: DataFrame,
    batch_id: str | Column,
    run_date: dt.date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Every timesheet row of the dates a batch touches, after the merge.

    This is what a run writes back: whole date partitions, merged.
    """
    days = materialize(days)
    touched = on_dates(stored, touched_dates(days))
    return merge_rows(touched, days, batch_id, run_date, policy).select(*schemas.TIMESHEET_COLUMNS)


def upsert_counts(stored: DataFrame, days: DataFrame) -> DataFrame:
    """Rows one run inserts, stored rows it updates, and stored rows it leaves alone.

    Stored rows on untouched dates are counted without joining them.
    """
    dates = touched_dates(days)
    keys = days.select(*DAY_KEY).withColumn("is_new", F.lit(True))
    touched = (
        on_dates(stored, dates)
        .select(*DAY_KEY)
        .withColumn("is_stored", F.lit(True))
        .join(keys, DAY_KEY, "full_outer")
        .select(
            F.coalesce(F.col("is_new"), F.lit(False)).alias("is_new"),
            F.coalesce(F.col("is_stored"), F.lit(False)).alias("is_stored"),
        )
    )
    rest = off_dates(stored, dates).select(
        F.lit(False).alias("is_new"), F.lit(True).alias("is_stored")
    )
    new, old = F.col("is_new"), F.col("is_stored")
    return touched.unionByName(rest).agg(
        F.count(F.when(new & ~old, 1)).alias("inserted"),
        F.count(F.when(new & old, 1)).alias("updated"),
        F.count(F.when(old & ~new, 1)).alias("untouched"),
    )


def file_counts(stored: DataFrame, file_days: DataFrame) -> DataFrame:
    """Rows that each file, run in name order, inserts and updates: ``file_name``, ``inserted``, ``updated``.

    ``file_days`` has one row per file and key.  A key without a stored row is
    inserted by the first of its files and updated by the later ones; stored
    rows that share a key count one by one.
    """
    held = on_dates(stored, touched_dates(file_days)).groupBy(*DAY_KEY).agg(F.count(F.lit(1)).alias("held"))
    first = file_days.groupBy(*DAY_KEY).agg(F.min("file_name").alias("first_file"))
    keys = file_days.select("file_name", *DAY_KEY).join(first, DAY_KEY).join(held, DAY_KEY, "left")
    inserts = F.col("held").isNull() & (F.col("file_name") == F.col("first_file"))
    return keys.groupBy("file_name").agg(
        F.count(F.when(inserts, 1)).alias("inserted"),
        F.sum(F.when(inserts, 0).otherwise(F.coalesce("held", F.lit(1)))).alias("updated"),
    )


def reopened_stored_days(stored: DataFrame, days: DataFrame) -> DataFrame:
    """Stored rows a batch reopens, with their old and new first-in and last-out."""
    new = days.select(*DAY_KEY, F.col("in_ts").alias("new_in"), F.col("out_ts").alias("new_out"))
    return (
        on_dates(stored, touched_dates(days))
        .join(new, DAY_KEY, "inner")
        .select(
            "row_id",
            *DAY_KEY,
            F.col("in_ts").alias("old_in"),
            F.col("out_ts").alias("old_out"),
            "new_in",
            "new_out",
            (
                ~F.col("new_in").eqNullSafe(F.col("in_ts"))
                | ~F.col("new_out").eqNullSafe(F.col("out_ts"))
            ).alias("changed"),
        )
    )


DIFF_FIELDS = ["in_ts", "out_ts", *MEASURES, "shift_code", "exception_status"]


def restatement_diff(stored: DataFrame, restated: DataFrame) -> DataFrame:
    """Fields of stored rows that a restatement would change.

    ``restated`` holds one row per key (a restatement).  One output row per
    stored row and field whose stored value differs from the restated one,
    NULL differing from any value; values are given as text.  Only keys
    present in both are compared.
    """
    new = restated.select(*DAY_KEY, *[F.col(c).alias(f"new_{c}") for c in DIFF_FIELDS])
    joined = on_dates(stored, touched_dates(restated)).join(new, DAY_KEY, "inner")
    changes = F.array(
        *[
            F.when(
                ~F.col(c).eqNullSafe(F.col(f"new_{c}")),
                F.struct(
                    F.lit(c).alias("field"),
                    F.col(c).cast("string").alias("stored_value"),
                    F.col(f"new_{c}").cast("string").alias("restated_value"),
                ),
            )
            for c in DIFF_FIELDS
        ]
    )
    return (
        joined.select("row_id", *DAY_KEY, F.explode(F.filter(changes, lambda x: x.isNotNull())).alias("c"))
        .select("row_id", *DAY_KEY, "c.field", "c.stored_value", "c.restated_value")
    )
