"""Declared schemas of every table the engine reads or writes.

Nothing is inferred from data: readers pass these ``StructType``s explicitly.
All columns are nullable, as in the landing and master tables.
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

OVERTIME_TYPE = DecimalType(15, 4)

# Raw landing rows: every column is text, exactly as the devices send it.
PUNCHES = StructType(
    [
        StructField("employee_code", StringType()),
        StructField("attendance_date", StringType()),
        StructField("attendance_time", StringType()),
        StructField("io_flag", StringType()),
        StructField("file_name", StringType()),
    ]
)

ASSIGNMENTS = StructType(
    [
        StructField("org_unit", IntegerType()),
        StructField("employee_code", StringType()),
        StructField("auth_status", StringType()),
        StructField("valid_from", DateType()),
        StructField("valid_to", DateType()),
    ]
)

ROSTER = StructType(
    [
        StructField("org_unit", IntegerType()),
        StructField("employee_code", StringType()),
        StructField("work_date", DateType()),
        StructField("shift_code", StringType()),
    ]
)

SHIFT_OVERRIDES = StructType(
    [
        StructField("org_unit", IntegerType()),
        StructField("employee_code", StringType()),
        StructField("valid_from", DateType()),
        StructField("valid_to", DateType()),
        StructField("shift_code", StringType()),
    ]
)

SHIFTS = StructType(
    [
        StructField("org_unit", IntegerType()),
        StructField("shift_code", StringType()),
        StructField("language_code", IntegerType()),
        StructField("start_time", StringType()),
        StructField("end_time", StringType()),
        StructField("tolerance_min", IntegerType()),
        StructField("shift_desc", StringType()),
    ]
)

HOLIDAYS = StructType(
    [
        StructField("holiday_date", DateType()),
        StructField("holiday_name", StringType()),
    ]
)

TIMESHEET = StructType(
    [
        StructField("row_id", StringType()),
        StructField("org_unit", IntegerType()),
        StructField("employee_code", StringType()),
        StructField("work_date", DateType()),
        StructField("in_ts", TimestampNTZType()),
        StructField("rounded_in_ts", TimestampNTZType()),
        StructField("clock_in_ts", TimestampNTZType()),
        StructField("out_ts", TimestampNTZType()),
        StructField("rounded_out_ts", TimestampNTZType()),
        StructField("clock_out_ts", TimestampNTZType()),
        StructField("regular_min", IntegerType()),
        StructField("overtime_min", OVERTIME_TYPE),
        StructField("late_min", IntegerType()),
        StructField("early_min", IntegerType()),
        StructField("shift_code", StringType()),
        StructField("exception_status", StringType()),
        StructField("batch_id", StringType()),
        StructField("row_version", IntegerType()),
        StructField("assignment_no", IntegerType()),
        StructField("timesheet_status", StringType()),
        StructField("empng_ou", IntegerType()),
        StructField("empin_ou", IntegerType()),
        StructField("tmprc_ou", IntegerType()),
        StructField("tmsch_ou", IntegerType()),
        StructField("created_by", StringType()),
        StructField("created_date", DateType()),
    ]
)

FAILURE_LOG = StructType(
    [
        StructField("employee_code", StringType()),
        StructField("attendance_date", StringType()),
        StructField("attendance_time", StringType()),
        StructField("io_flag", StringType()),
        StructField("file_name", StringType()),
        StructField("run_date", DateType()),
        StructField("status", StringType()),
        StructField("error_id", IntegerType()),
        StructField("error_message", StringType()),
    ]
)

MASTER_TABLES = {
    "assignments": ASSIGNMENTS,
    "roster": ROSTER,
    "shift_overrides": SHIFT_OVERRIDES,
    "shifts": SHIFTS,
    "holidays": HOLIDAYS,
    "timesheet": TIMESHEET,
}

TIMESHEET_COLUMNS = [f.name for f in TIMESHEET.fields]
FAILURE_LOG_COLUMNS = [f.name for f in FAILURE_LOG.fields]
PUNCH_COLUMNS = [f.name for f in PUNCHES.fields]

# Key of a timesheet row and of an employee-day in one org unit.
DAY_KEY = ["org_unit", "employee_code", "work_date"]
# Employee and calendar day, across org units.
EMPLOYEE_DAY = ["employee_code", "work_date"]

__all__ = [
    "ASSIGNMENTS",
    "DAY_KEY",
    "EMPLOYEE_DAY",
    "FAILURE_LOG",
    "HOLIDAYS",
    "PUNCHES",
    "ROSTER",
    "SHIFTS",
    "SHIFT_OVERRIDES",
    "TIMESHEET",
]
