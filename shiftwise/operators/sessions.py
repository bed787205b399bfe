"""Ordered-punch analyses: work sessions, break pairing and night shifts.

These need each badge's punches in time order.  A plain window partitioned by
badge would put a shared gate badge (a large share of all punches) into one
task, so the ordered work is split into (badge, time bucket) partitions whose
size is bounded by construction, and the few values that cross a bucket
boundary are carried over through a small per-bucket summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.functions import direction, parse_punches, punch_timestamp, seconds_between, wall_seconds
from shiftwise.functions.timecalc import int_div
from shiftwise.plans.materialize import dealt
from shiftwise.schemas import DAY_KEY


def dated_punches(punches: DataFrame) -> DataFrame:
    """(employee_code, punch_ts, io_flag) of rows with a code and a valid date and time."""
    return parse_punches(punches).select("employee_code", "punch_ts", "io_flag").filter(
        F.col("employee_code").isNotNull() & F.col("punch_ts").isNotNull()
    )


def _bucket(ts: Column, seconds: int) -> Column:
    return int_div(wall_seconds(ts), seconds)


def with_neighbours(
    rows: DataFrame, group: list[str], order: str, bucket: str, carry: list[str]
) -> DataFrame:
    """Add ``prev_<c>`` and ``next_<c>`` for each ``c`` in ``carry``.

    Rows are ordered by the sortable column ``order`` within ``group``;
    ``bucket`` must be non-decreasing in ``order``.  Neighbours inside a
    bucket come from a window over (group, bucket); at a bucket edge they come
    from the last row of the previous non-empty bucket or the first row of the
    next one, found in a per-bucket summary.
    """
    part = Window.partitionBy(*group, bucket).orderBy(order)
    packed = F.struct(F.col(order).alias("o"), *[F.col(c).alias(c) for c in carry])
    local = rows.withColumn("_row", packed).withColumns(
        {"_prev": F.lag("_row").over(part), "_next": F.lead("_row").over(part)}
    )
    edges = rows.groupBy(*group, bucket).agg(
        F.min(packed).alias("_first"), F.max(packed).alias("_last")
    )
    across = Window.partitionBy(*group).orderBy(bucket)
    edges = edges.select(
        *group,
        bucket,
        F.lag("_last").over(across).alias("_prev_bucket"),
        F.lead("_first").over(across).alias("_next_bucket"),
    )
    joined = local.join(edges, [*group, bucket], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_prev_bucket"))
    nxt = F.coalesce(F.col("_next"), F.col("_next_bucket"))
    out = joined.withColumns(
        {**{f"prev_{c}": prev[c] for c in carry}, **{f"next_{c}": nxt[c] for c in carry}}
    )
    return out.drop("_row", "_prev", "_next", "_prev_bucket", "_next_bucket")


def work_sessions(punches: DataFrame, gap_minutes: int = 240) -> DataFrame:
    """Each badge's punches split into sessions at gaps longer than ``gap_minutes``.

    Time is cut into buckets exactly ``gap_minutes`` wide.  Inside a bucket
    every punch but the first has a predecessor less than a gap earlier, so
    only a bucket's first punch can start a session: it does when the latest
    punch of the earlier buckets is more than a gap before it, or there is
    none.  Each punch then belongs to the latest start at or before its bucket.
    A badge has few punches in a bucket, so raw rows are dealt out by badge and
    bucket before they are grouped, which keeps the groups of a task few; the
    one window runs over the per-(badge, bucket) summary, whose size is
    bounded by the calendar span, however many punches a badge carries.
    """
    gap_seconds = gap_minutes * 60
    rows = dated_punches(punches).withColumn("bucket", _bucket(F.col("punch_ts"), gap_seconds))
    buckets = dealt(rows.drop("io_flag"), "employee_code", "bucket").groupBy("employee_code", "bucket").agg(
        F.min("punch_ts").alias("first_ts"), F.max("punch_ts").alias("last_ts"), F.count(F.lit(1)).alias("in_bucket")
    )
    earlier = Window.partitionBy("employee_code").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    upto = Window.partitionBy("employee_code").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prev_last = F.max("last_ts").over(earlier)
    starts = buckets.withColumn(
        "start_ts",
        F.when(
            prev_last.isNull() | (seconds_between(prev_last, F.col("first_ts")) > gap_seconds),
            F.col("first_ts"),
        ),
    ).withColumn("session_start", F.max("start_ts").over(upto))
    return (
        starts.groupBy("employee_code", "session_start")
        .agg(F.max("last_ts").alias("session_end"), F.sum("in_bucket").alias("punches"))
        .select(
            "employee_code",
            "session_start",
            "session_end",
            "punches",
            int_div(seconds_between("session_start", "session_end"), 60).alias("minutes"),
        )
    )


def net_worked_minutes(punches: DataFrame) -> DataFrame:
    """Worked minutes without breaks, pairing each entry with the exit right after it.

    Per badge and day, distinct (instant, direction) punches are ordered by
    time, entries before exits at equal times.  An entry immediately followed
    by an exit is a pair; every other punch is unpaired.  Instants have whole
    seconds, so the ordered window of a badge and day holds at most 172,800
    distinct rows, however often a shared badge is swiped.
    """
    rows = (
        dated_punches(punches)
        .select("employee_code", "punch_ts", direction("io_flag").alias("dir"))
        .filter(F.col("dir").isNotNull())
        .distinct()
        .withColumn("work_date", F.to_date("punch_ts"))
    )
    order = Window.partitionBy("employee_code", "work_date").orderBy("punch_ts", "dir")
    linked = rows.withColumns(
        {
            "prev_dir": F.lag("dir").over(order),
            "next_dir": F.lead("dir").over(order),
            "next_punch_ts": F.lead("punch_ts").over(order),
        }
    )
    opens = (F.col("dir") == "I") & F.coalesce(F.col("next_dir") == "O", F.lit(False))
    closes = (F.col("dir") == "O") & F.coalesce(F.col("prev_dir") == "I", F.lit(False))
    marked = linked.withColumns(
        {
            "pair_seconds": F.when(opens, seconds_between("punch_ts", "next_punch_ts")),
            "paired": opens | closes,
        }
    )
    return marked.groupBy("employee_code", "work_date").agg(
        F.count("pair_seconds").alias("pairs"),
        F.coalesce(int_div(F.sum("pair_seconds"), 60), F.lit(0)).cast("bigint").alias("net_min"),
        F.count(F.when(~F.col("paired"), 1)).alias("unpaired"),
    )


def overnight_shift_days(punches: DataFrame, night_days: DataFrame) -> DataFrame:
    """Punches of each night-shift day from 18:00 to 12:00 the next day.

    ``night_days`` holds (org_unit, employee_code, work_date).  Each punch
    falls in at most one such window, the one of the day of ``punch_ts - 18h``
    when that instant is before 18:00, so the match is an equi-join on
    (badge, day) after reducing punches to one row per badge and day.
    """
    shifted = F.timestamp_add("HOUR", F.lit(-18), F.col("punch_ts"))
    per_day = (
        dated_punches(punches)
        .withColumn("shifted", shifted)
        .filter(F.hour("shifted") < 18)
        .groupBy("employee_code", F.to_date("shifted").alias("work_date"))
        .agg(
            F.min("punch_ts").alias("in_ts"),
            F.max("punch_ts").alias("out_ts"),
            F.count(F.lit(1)).alias("punches"),
        )
    )
    return night_days.select(*DAY_KEY).join(per_day, ["employee_code", "work_date"], "inner").select(
        *DAY_KEY,
        "in_ts",
        "out_ts",
        int_div(seconds_between("in_ts", "out_ts"), 60).alias("worked_min"),
        "punches",
    )


GATE_UNIT_PATTERN = r"_([0-9]+)[A-Za-z]*\.csv$"


def badge_sharing_days(punches: DataFrame, within_minutes: int = 5) -> DataFrame:
    """Days on which a badge punches at gates of two org units within a few minutes.

    The gate's org unit is the number before the gate letter at the end of the
    landing file name.  Per badge, distinct (instant, gate unit) punches are
    ordered by time then unit; an event is a punch whose predecessor was at
    another unit's gate at most ``within_minutes`` earlier.  One row per badge
    and day of the later punch with at least one event.  Ordering runs per
    (badge, minute) bucket, at most 60 instants times the number of units.
    """
    gate_unit = F.regexp_extract(F.col("file_name"), GATE_UNIT_PATTERN, 1)
    rows = (
        punches.select("employee_code", punch_timestamp().alias("punch_ts"), gate_unit.alias("unit_text"))
        .filter(F.col("employee_code").isNotNull() & F.col("punch_ts").isNotNull() & (F.col("unit_text") != ""))
        .select("employee_code", "punch_ts", F.col("unit_text").cast("int").alias("gate_unit"))
        .distinct()
        .withColumns(
            {"bucket": _bucket(F.col("punch_ts"), 60), "ord": F.struct("punch_ts", "gate_unit")}
        )
    )
    linked = with_neighbours(rows, ["employee_code"], "ord", "bucket", ["punch_ts", "gate_unit"])
    events = linked.filter(
        F.col("prev_gate_unit").isNotNull()
        & (F.col("prev_gate_unit") != F.col("gate_unit"))
        & (seconds_between("prev_punch_ts", "punch_ts") <= within_minutes * 60)
    )
    return events.groupBy("employee_code", F.to_date("punch_ts").alias("work_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.min("punch_ts").alias("first_event"),
        F.max("punch_ts").alias("last_event"),
    )
