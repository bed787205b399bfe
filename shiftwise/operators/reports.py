"""Attendance and payroll reports over the stored timesheet.

All reports read every stored row, duplicates included, and compare codes
exactly.  They are grouped aggregations with partial (map-side) aggregation;
where a report needs distinct employees per group, rows are first reduced to
one row per (group, employee) instead of using several distinct aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.functions import at_time_of_day, minutes_between, punch_timestamp
from shiftwise.operators.measures import holiday_dates
from shiftwise.operators.punches import clean_rows, stage_punches
from shiftwise.operators.shifts import roster_plan, shift_definitions, shift_length
from shiftwise.policy import STATUS_MISSED_OUT
from shiftwise.schemas import OVERTIME_TYPE

TOTAL_TYPE = "decimal(25,4)"


def _month(col: str = "work_date") -> F.Column:
    return F.trunc(F.col(col), "month")


def top_k_per_group(
    df: DataFrame, group: list[str], order: list, k: int, salt_of: str, salt_buckets: int = 64
) -> DataFrame:
    """The first ``k`` rows per group under ``order``, with a ``rank`` column.

    Two stages keep a large group out of a single task: rows are ranked
    within (group, salt) sub-groups, where the salt is a hash of ``salt_of``,
    and only each sub-group's first ``k`` rows are ranked again per group.
    """
    salt = F.pmod(F.xxhash64(F.col(salt_of)), F.lit(salt_buckets))
    salted = df.withColumn("_salt", salt)
    first = salted.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*group, "_salt").orderBy(*order))
    ).filter(F.col("_r") <= k)
    return (
        first.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("int"))
        .filter(F.col("rank") <= k)
        .drop("_salt", "_r")
    )


def monthly_attendance_summary(ts: DataFrame) -> DataFrame:
    """Days, regular and overtime totals, late and missed-exit days per employee, unit and month."""
    return ts.groupBy("employee_code", "org_unit", _month().alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.coalesce(F.sum("regular_min"), F.lit(0)).cast("bigint").alias("regular_total"),
        F.coalesce(F.sum("overtime_min"), F.lit(0)).cast(TOTAL_TYPE).alias("overtime_total"),
        F.count("late_min").alias("late_days"),
        F.count(F.when(F.col("exception_status") == STATUS_MISSED_OUT, 1)).alias("missed_out_days"),
    )


def org_unit_daily_headcount(ts: DataFrame) -> DataFrame:
    """Distinct employees present, late and missing an exit per org unit and day."""
    per_employee = ts.groupBy("org_unit", "work_date", "employee_code").agg(
        F.max(F.col("late_min").isNotNull()).alias("late"),
        F.max(F.coalesce(F.col("exception_status") == STATUS_MISSED_OUT, F.lit(False))).alias("missed"),
    )
    return per_employee.groupBy("org_unit", "work_date").agg(
        F.count(F.lit(1)).alias("present"),
        F.count(F.when(F.col("late"), 1)).alias("late"),
        F.count(F.when(F.col("missed"), 1)).alias("missed_out"),
    )


def late_arrival_ranking(ts: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` most often late employees per org unit and month."""
    late = ts.filter(F.col("late_min").isNotNull())
    per_employee = late.groupBy("org_unit", _month().alias("month"), "employee_code").agg(
        F.count_distinct("work_date").alias("late_days"),
        F.sum("late_min").cast("bigint").alias("late_total"),
    )
    ranked = top_k_per_group(
        per_employee,
        ["org_unit", "month"],
        [F.desc("late_days"), F.desc("late_total"), F.asc("employee_code")],
        top,
        salt_of="employee_code",
    )
    return ranked.select("org_unit", "month", "rank", "employee_code", "late_days", "late_total")


def overtime_by_org_unit_month(ts: DataFrame, holidays: DataFrame) -> DataFrame:
    """Overtime per org unit and month, split into holiday and ordinary overtime."""
    flagged = ts.join(holiday_dates(holidays), "work_date", "left")
    on_holiday = F.coalesce(F.col("is_holiday"), F.lit(False))
    per_employee = flagged.groupBy("org_unit", _month().alias("month"), "employee_code").agg(
        F.sum("overtime_min").alias("ot"),
        F.sum(F.when(on_holiday, F.col("overtime_min"))).alias("hot"),
        F.max(F.coalesce(F.col("overtime_min") > 0, F.lit(False))).alias("has_ot"),
    )
    return per_employee.groupBy("org_unit", "month").agg(
        F.coalesce(F.sum("ot"), F.lit(0)).cast(TOTAL_TYPE).alias("overtime_total"),
        F.coalesce(F.sum("hot"), F.lit(0)).cast(TOTAL_TYPE).alias("holiday_overtime"),
        F.count(F.when(F.col("has_ot"), 1)).alias("employees"),
    )


def exception_rate_by_org_unit(ts: DataFrame) -> DataFrame:
    """Rows and share of rows per org unit and exception status."""
    counts = ts.groupBy("org_unit", "exception_status").agg(F.count(F.lit(1)).alias("rows"))
    unit_total = F.sum("rows").over(Window.partitionBy("org_unit"))
    return counts.withColumn("share", (F.col("rows") / unit_total).cast("double"))


def holiday_work_report(ts: DataFrame, holidays: DataFrame) -> DataFrame:
    """Employees and overtime per holiday and org unit."""
    named = (
        holidays.groupBy(F.col("holiday_date").alias("work_date")).agg(
            F.min("holiday_name").alias("holiday_name")
        )
    )
    per_employee = ts.join(named, "work_date", "inner").groupBy(
        "work_date", "holiday_name", "org_unit", "employee_code"
    ).agg(F.sum("overtime_min").alias("ot"))
    return per_employee.groupBy(
        F.col("work_date").alias("holiday_date"), "holiday_name", "org_unit"
    ).agg(
        F.count(F.lit(1)).alias("employees"),
        F.sum("ot").cast(TOTAL_TYPE).alias("overtime_total"),
    )


def shift_adherence(ts: DataFrame) -> DataFrame:
    """Days, late days, late share and mean lateness per org unit and shift."""
    return ts.groupBy("org_unit", "shift_code").agg(
        F.count(F.lit(1)).alias("days"),
        F.count("late_min").alias("late_days"),
        (F.count("late_min") / F.count(F.lit(1))).cast("double").alias("late_share"),
        F.avg("late_min").cast("double").alias("avg_late"),
    )


def arrival_time_histogram(ts: DataFrame) -> DataFrame:
    """Number of first entries per org unit and hour of day."""
    return (
        ts.filter(F.col("in_ts").isNotNull())
        .groupBy("org_unit", F.hour("in_ts").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )


def employee_day_totals(ts: DataFrame) -> DataFrame:
    """Regular minutes per employee and date over all org units."""
    return ts.groupBy("employee_code", "work_date").agg(
        F.sum("regular_min").cast("bigint").alias("day_total")
    )


def rolling_7day_minutes(ts: DataFrame) -> DataFrame:
    """Worked minutes over the seven days ending on each day an employee worked.

    The window runs over one employee's distinct dates (bounded by the
    calendar), never over raw rows.
    """
    days = employee_day_totals(ts).withColumn("day_no", F.unix_date("work_date"))
    last7 = Window.partitionBy("employee_code").orderBy("day_no").rangeBetween(-6, 0)
    return days.select(
        "employee_code",
        "work_date",
        "day_total",
        F.sum("day_total").over(last7).cast("bigint").alias("minutes_7d"),
        F.count(F.lit(1)).over(last7).alias("days_7d"),
    )


def longest_work_streak(ts: DataFrame) -> DataFrame:
    """Each employee's longest run of consecutive worked dates and its first date."""
    dates = ts.select("employee_code", "work_date").distinct()
    by_date = Window.partitionBy("employee_code").orderBy("work_date")
    islands = dates.withColumn(
        "island", F.date_sub(F.col("work_date"), F.row_number().over(by_date))
    )
    streaks = islands.groupBy("employee_code", "island").agg(
        F.count(F.lit(1)).cast("int").alias("streak_days"), F.min("work_date").alias("streak_start")
    )
    best = streaks.groupBy("employee_code").agg(
        F.max(F.struct("streak_days", F.negative(F.unix_date("streak_start")).alias("neg"), "streak_start")).alias("b")
    )
    return best.select("employee_code", "b.streak_days", "b.streak_start")


def week_start(col: str) -> F.Column:
    """The Monday on or before a date (calendar arithmetic, no time zone)."""
    return F.date_sub(F.col(col), (F.dayofweek(col) + 5) % 7)


def weekly_hours_breach(ts: DataFrame, holidays: DataFrame, limit_min: int = 2880) -> DataFrame:
    """Employee weeks whose recorded working minutes exceed ``limit_min`` (48 hours)."""
    flagged = ts.join(holiday_dates(holidays), "work_date", "left")
    on_holiday = F.coalesce(F.col("is_holiday"), F.lit(False))
    minutes = F.coalesce(F.col("regular_min").cast("bigint"), F.lit(0)) + F.when(
        on_holiday, F.coalesce(F.col("overtime_min").cast("bigint"), F.lit(0))
    ).otherwise(F.lit(0))
    return (
        flagged.groupBy("employee_code", week_start("work_date").alias("week_start"))
        .agg(F.sum(minutes).cast("bigint").alias("minutes"), F.count_distinct("work_date").alias("days"))
        .filter(F.col("minutes") > limit_min)
    )


def cross_org_unit_days(ts: DataFrame) -> DataFrame:
    """Employee-days counted in more than one org unit, with the minutes involved."""
    return (
        ts.groupBy("employee_code", "work_date")
        .agg(
            F.count_distinct("org_unit").alias("org_units"),
            F.count(F.lit(1)).alias("rows"),
            F.sum("regular_min").cast("bigint").alias("total_regular"),
            F.max("regular_min").alias("max_regular"),
        )
        .filter(F.col("org_units") > 1)
    )


def failure_log_summary(log: DataFrame) -> DataFrame:
    """Rejected files, rows and employees per run date and error."""
    return log.groupBy("run_date", "error_id").agg(
        F.count_distinct("file_name").alias("files"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("employee_code").alias("employees"),
    )


def arrival_minutes(ts_col: str = "in_ts") -> F.Column:
    """Minutes after midnight of a wall-clock instant, seconds as fractions."""
    t = F.col(ts_col)
    return (F.hour(t) * 60 + F.minute(t) + F.second(t) / 60.0).cast("double")


def approx_arrival_quantiles(ts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of first-entry time per org unit."""
    return (
        ts.filter(F.col("in_ts").isNotNull())
        .groupBy("org_unit")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.percentile_approx(arrival_minutes(), [0.5, 0.9], accuracy).alias("q"),
        )
        .select("org_unit", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def timesheet_measure_audit(ts: DataFrame, shifts: DataFrame, holidays: DataFrame) -> DataFrame:
    """Stored rows whose worked or overtime minutes disagree with their own times."""
    defs = (
        shift_definitions(shifts).select(
            "org_unit", "shift_code", shift_length(F.col("start_time"), F.col("end_time")).alias("shift_min")
        )
    )
    rows = (
        ts.filter(F.col("in_ts").isNotNull())
        .join(defs, ["org_unit", "shift_code"], "left")
        .join(holiday_dates(holidays), "work_date", "left")
    )
    worked = minutes_between(F.col("in_ts"), F.coalesce(F.col("out_ts"), F.col("in_ts")))
    on_holiday = F.coalesce(F.col("is_holiday"), F.lit(False))
    expected = rows.withColumn("worked", worked).withColumns(
        {
            "expected_regular": F.when(on_holiday, F.lit(0)).otherwise(F.col("worked")),
            "expected_overtime": F.when(on_holiday, F.col("worked").cast(OVERTIME_TYPE)).otherwise(
                F.when(F.col("worked") > F.col("shift_min"), F.col("worked") - F.col("shift_min")).cast(
                    OVERTIME_TYPE
                )
            ),
        }
    )
    return expected.filter(
        ~F.col("regular_min").eqNullSafe(F.col("expected_regular"))
        | ~F.col("overtime_min").eqNullSafe(F.col("expected_overtime"))
    ).select(
        "row_id", "org_unit", "employee_code", "work_date", "regular_min", "expected_regular",
        "overtime_min", "expected_overtime",
    )


def stale_late_rows(ts: DataFrame, shifts: DataFrame) -> DataFrame:
    """Stored rows still marked late although the stored first entry is within grace."""
    defs = shift_definitions(shifts)
    rows = ts.filter(F.col("late_min").isNotNull() & F.col("in_ts").isNotNull()).join(
        defs.withColumnRenamed("tolerance_min", "grace"), ["org_unit", "shift_code"], "inner"
    )
    start = at_time_of_day("work_date", "start_time")
    return rows.filter(
        F.col("grace").isNotNull() & (F.col("in_ts") <= F.timestamp_add("MINUTE", F.col("grace"), start))
    ).select(
        "row_id", "org_unit", "employee_code", "work_date", "in_ts", "late_min",
        F.col("grace").alias("tolerance_min"),
    )


def duplicate_timesheet_keys(ts: DataFrame) -> DataFrame:
    """Keys held by more than one stored row, their ids and whether their times agree."""
    return (
        ts.groupBy("org_unit", "employee_code", "work_date")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.array_sort(F.collect_list("row_id")).alias("row_ids"),
            (F.count_distinct(F.struct("in_ts", "out_ts")) == 1).alias("same_times"),
        )
        .filter(F.col("copies") > 1)
    )


def planned_vs_recorded_shift(roster: DataFrame, ts: DataFrame) -> DataFrame:
    """Stored rows per org unit, planned roster shift and recorded shift."""
    plan = roster_plan(roster).select("org_unit", "employee_code", "work_date", F.col("planned_code").alias("planned"))
    return (
        ts.join(plan, ["org_unit", "employee_code", "work_date"], "left")
        .groupBy("org_unit", "planned", F.col("shift_code").alias("recorded"))
        .agg(F.count(F.lit(1)).alias("days"))
    )


def missed_exit_streaks(ts: DataFrame, min_days: int = 2) -> DataFrame:
    """Runs of at least ``min_days`` consecutive dates on which an employee missed an exit.

    A date counts when any of the employee's stored rows that day (any org
    unit) has status missed-out.  The window runs over one employee's distinct
    dates, which the calendar bounds.
    """
    dates = (
        ts.filter(F.col("exception_status") == STATUS_MISSED_OUT)
        .select("employee_code", "work_date")
        .distinct()
    )
    by_date = Window.partitionBy("employee_code").orderBy("work_date")
    islands = dates.withColumn("island", F.date_sub(F.col("work_date"), F.row_number().over(by_date)))
    return (
        islands.groupBy("employee_code", "island")
        .agg(
            F.min("work_date").alias("streak_start"),
            F.max("work_date").alias("streak_end"),
            F.count(F.lit(1)).cast("int").alias("days"),
        )
        .filter(F.col("days") >= min_days)
        .select("employee_code", "streak_start", "streak_end", "days")
    )


LANDING_GATE = r"^att_[0-9]{8}_s[^_]+_([0-9]+)([A-Za-z])\.csv$"


def gate_throughput_by_hour(punches: DataFrame) -> DataFrame:
    """Punches per gate and hour of day over all dates, and on the busiest date.

    Org unit and gate come from the landing file name; other names form one
    group with NULL for both.  A punch sent again counts once per gate.
    """
    gate = lambda group: F.nullif(F.regexp_extract("file_name", LANDING_GATE, group), F.lit(""))
    rows = clean_rows(punches).select(
        gate(1).cast("int").alias("org_unit"), gate(2).alias("gate"), "employee_code", punch_timestamp().alias("punch_ts")
    )
    per_date = (
        rows.filter(F.col("punch_ts").isNotNull())
        .distinct()
        .groupBy("org_unit", "gate", F.hour("punch_ts").alias("hour"), F.to_date("punch_ts").alias("date"))
        .agg(F.count(F.lit(1)).alias("punches"))
    )
    return per_date.groupBy("org_unit", "gate", "hour").agg(
        F.sum("punches").alias("punches"), F.max("punches").alias("peak_punches")
    )


def pending_assignment_punches(punches: DataFrame, assignments: DataFrame) -> DataFrame:
    """Worked days that only a pending assignment covers, with their punches.

    The punches are reduced to employee-days before any join, so a shared
    badge adds one row per day.
    """
    days = (
        stage_punches(clean_rows(punches))
        .filter(F.col("employee_code").isNotNull() & F.col("work_date").isNotNull())
        .groupBy("employee_code", "work_date")
        .agg(F.count(F.lit(1)).alias("punches"), F.min("punch_ts").alias("in_ts"), F.max("punch_ts").alias("out_ts"))
    )
    ranges = assignments.filter(F.col("auth_status").isin("P", "A")).select(
        "org_unit", "employee_code", "auth_status", "valid_from", "valid_to"
    )
    covering = days.join(ranges, "employee_code").filter(
        (F.col("valid_from") <= F.col("work_date")) & (F.col("valid_to").isNull() | (F.col("work_date") <= F.col("valid_to")))
    )
    authorised = covering.filter("auth_status = 'A'").select("employee_code", "work_date").distinct()
    columns = ["org_unit", "employee_code", "work_date", "punches", "in_ts", "out_ts"]
    pending = covering.filter("auth_status = 'P'").select(*columns).distinct()
    return pending.join(authorised, ["employee_code", "work_date"], "left_anti").select(*columns)
