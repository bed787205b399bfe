"""Presence over time: how many people are in at once, and how long they rest in between.

Both read attendance by shift day (``shift_day_timesheet``), so that a night
shift is one presence across midnight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.functions import minutes_between, seconds_between

#: Rest between two presences that working-time rules ask for.
REST_MINUTES = 660


def joined_presences(rows: DataFrame, *keys: str) -> DataFrame:
    """Presences of the same ``keys`` that overlap, touch or repeat as one: the keys, ``in_ts``, ``out_ts``."""
    order = Window.partitionBy(*keys).orderBy("in_ts", "out_ts")
    before = F.max("out_ts").over(order.rowsBetween(Window.unboundedPreceding, -1))
    spans = (
        rows.select(*keys, "in_ts", "out_ts").distinct()
        .withColumn("opens", F.coalesce((F.col("in_ts") > before).cast("int"), F.lit(1)))
        .withColumn("span", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    )
    return spans.groupBy(*keys, "span").agg(F.min("in_ts").alias("in_ts"), F.max("out_ts").alias("out_ts")).drop("span")


def peak_occupancy(shift_days: DataFrame) -> DataFrame:
    """The most employees present at one instant of each date, the first such instant, and the date's staff.

    Both ends of a presence count.  Arrivals and departures are added up per
    second first, so the running sum of one org unit and date goes over at most
    86,400 rows, however many people there are.
    """
    midnight = lambda day: day.cast("timestamp_ntz")
    days = F.explode(F.sequence(F.to_date("in_ts"), F.to_date("out_ts")))
    each = joined_presences(shift_days, "org_unit", "employee_code").select("*", days.alias("day"))
    from_ts = F.greatest("in_ts", midnight(F.col("day")))
    leaves = F.when(F.to_date("out_ts") == F.col("day"), F.col("out_ts"))  # others stay past the end of the date
    moves = each.select("org_unit", "day", F.explode(F.array(
        F.struct(from_ts.alias("ts"), F.lit(1).alias("come"), F.lit(0).alias("go")),
        F.struct(leaves.alias("ts"), F.lit(0).alias("come"), F.lit(1).alias("go")))).alias("m")).select("org_unit", "day", "m.*")
    seconds = moves.filter("ts IS NOT NULL").groupBy("org_unit", "day", "ts").agg(F.sum("come").alias("come"), F.sum("go").alias("go"))
    order = Window.partitionBy("org_unit", "day").orderBy("ts")
    gone = F.coalesce(F.sum("go").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    present = seconds.withColumn("present", F.sum("come").over(order.rowsBetween(Window.unboundedPreceding, 0)) - gone)
    earliest = F.struct("present", seconds_between(F.col("ts"), midnight(F.col("day"))))
    peaks = present.groupBy("org_unit", "day").agg(F.max("present").alias("peak"), F.max_by("ts", earliest).alias("peak_ts"))
    staff = each.select("org_unit", "day", "employee_code").distinct().groupBy("org_unit", "day").agg(F.count(F.lit(1)).alias("staff"))
    return peaks.join(staff, ["org_unit", "day"])


def short_rest_periods(shift_days: DataFrame, minutes: int = REST_MINUTES) -> DataFrame:
    """Rests of an employee, in all org units together, that are shorter than ``minutes``.

    Days with a single punch have no known length and do not count.
    """
    presences = joined_presences(shift_days.filter("out_ts > in_ts"), "employee_code")
    following = F.lead("in_ts").over(Window.partitionBy("employee_code").orderBy("in_ts"))
    rests = presences.select("employee_code", F.col("out_ts").alias("rest_start"), following.alias("rest_end"))
    short = rests.filter(seconds_between(F.col("rest_start"), F.col("rest_end")) < minutes * 60)
    return short.withColumn("rest_min", minutes_between("rest_start", "rest_end").cast("int"))
