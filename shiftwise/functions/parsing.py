"""Parsing and validation of the raw punch text.

Accepted formats, after trimming surrounding spaces:

* attendance_date: ``yyyy-MM-dd`` naming a real calendar day, optionally
  followed by one space and a valid 24-hour ``HH:mm:ss`` (the time part is
  dropped).  Blank or NULL is no error but gives no date.
* attendance_time: 24-hour ``HH:mm:ss``.  Blank or NULL means midnight.

Any other text is an error: it rejects the whole landed file in the nightly job
and is quarantined row by row in the restatement.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwise.policy import (
    ERROR_INVALID_DATE,
    ERROR_INVALID_TIME,
    ERROR_MALFORMED,
    ERROR_TOO_LONG,
    MAX_EMPLOYEE_CODE_LENGTH,
    MAX_IO_FLAG_LENGTH,
)

# 24-hour wall-clock time of day.
TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
# Calendar date, optionally followed by one space and a 24-hour time.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$"


def trimmed(text: Column) -> Column:
    """Text without leading and trailing white space, tabs and line ends included."""
    return F.trim(text, F.lit(" \t\n\r\f\v"))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _blank(text: Column) -> Column:
    return text.isNull() | (text == "")


def work_date(attendance_date: str | Column = "attendance_date") -> Column:
    """The calendar date of the date text, or NULL when blank or invalid."""
    text = trimmed(_col(attendance_date))
    return F.when(
        text.rlike(DATE_PATTERN), F.substring(text, 1, 10).try_cast("date")
    )


def date_error(attendance_date: str | Column = "attendance_date") -> Column:
    """True when the date text is neither blank nor a valid date."""
    text = trimmed(_col(attendance_date))
    return ~_blank(text) & work_date(text).isNull()


def time_error(attendance_time: str | Column = "attendance_time") -> Column:
    """True when the time text is neither blank nor a valid 24-hour time."""
    text = trimmed(_col(attendance_time))
    return F.coalesce(~_blank(text) & ~text.rlike(TIME_PATTERN), F.lit(False))


def too_long_error(
    employee_code: str | Column = "employee_code", io_flag: str | Column = "io_flag"
) -> Column:
    """True when a code or flag is wider than its typed staging column."""
    return F.coalesce(F.length(_col(employee_code)) > MAX_EMPLOYEE_CODE_LENGTH, F.lit(False)) | F.coalesce(
        F.length(_col(io_flag)) > MAX_IO_FLAG_LENGTH, F.lit(False)
    )


def punch_error_id(
    employee_code: str | Column = "employee_code",
    attendance_date: str | Column = "attendance_date",
    attendance_time: str | Column = "attendance_time",
    io_flag: str | Column = "io_flag",
) -> Column:
    """Lowest error id of a raw punch row, NULL for a valid row."""
    return F.least(
        F.when(date_error(attendance_date), F.lit(ERROR_INVALID_DATE)),
        F.when(time_error(attendance_time), F.lit(ERROR_INVALID_TIME)),
        F.when(too_long_error(employee_code, io_flag), F.lit(ERROR_TOO_LONG)),
    )


def time_of_day_seconds(time_text: str | Column) -> Column:
    """Seconds after midnight of ``HH:mm:ss`` text; blank or NULL is 0, invalid NULL."""
    text = trimmed(_col(time_text))
    seconds = (
        F.substring(text, 1, 2).cast("int") * 3600
        + F.substring(text, 4, 2).cast("int") * 60
        + F.substring(text, 7, 2).cast("int")
    )
    return F.when(_blank(text), F.lit(0)).when(text.rlike(TIME_PATTERN), seconds)


def punch_timestamp(
    attendance_date: str | Column = "attendance_date",
    attendance_time: str | Column = "attendance_time",
) -> Column:
    """Wall-clock instant of a punch: its date at its time of day, no time zone.

    NULL when the date is blank or invalid, or the time is invalid.
    """
    return _add_seconds(work_date(attendance_date), time_of_day_seconds(attendance_time))


def parse_punches(punches: DataFrame) -> DataFrame:
    """``punches`` plus ``work_date``, ``punch_ts`` and ``error_id``, parsed once.

    Same results as ``work_date()``, ``punch_timestamp()`` and
    ``punch_error_id()``, but each trimmed text and each pattern test is
    evaluated once per row in a first projection that the later one reads,
    instead of once per derived column.  This roughly halves the parsing cost
    of a punch scan.  A row that its reader marked as ``malformed`` has that
    error alone.
    """
    staged = punches.withColumns(
        {"_pp_date": trimmed(F.col("attendance_date")), "_pp_time": trimmed(F.col("attendance_time"))}
    ).withColumns(
        {
            "_pp_date_ok": F.col("_pp_date").rlike(DATE_PATTERN),
            "_pp_time_blank": _blank(F.col("_pp_time")),
            "_pp_time_ok": F.coalesce(F.col("_pp_time").rlike(TIME_PATTERN), F.lit(False)),
        }
    ).withColumn(
        "_pp_day",
        F.when(F.col("_pp_date_ok"), F.substring(F.col("_pp_date"), 1, 10).try_cast("date")),
    )
    text = F.col("_pp_time")
    seconds = F.when(F.col("_pp_time_blank"), F.lit(0)).when(
        F.col("_pp_time_ok"),
        F.substring(text, 1, 2).cast("int") * 3600
        + F.substring(text, 4, 2).cast("int") * 60
        + F.substring(text, 7, 2).cast("int"),
    )
    error = F.least(
        F.when(~_blank(F.col("_pp_date")) & F.col("_pp_day").isNull(), F.lit(ERROR_INVALID_DATE)),
        F.when(~F.col("_pp_time_blank") & ~F.col("_pp_time_ok"), F.lit(ERROR_INVALID_TIME)),
        F.when(too_long_error(), F.lit(ERROR_TOO_LONG)),
    )
    if "malformed" in punches.columns:
        error = F.when(F.col("malformed"), F.lit(ERROR_MALFORMED)).otherwise(error)
    return staged.withColumns(
        {
            "work_date": F.col("_pp_day"),
            "punch_ts": _add_seconds(F.col("_pp_day"), seconds),
            "error_id": error,
        }
    ).drop("_pp_date", "_pp_time", "_pp_date_ok", "_pp_time_blank", "_pp_time_ok", "_pp_day")


def _add_seconds(day: Column, seconds: Column) -> Column:
    """Wall-clock instant ``seconds`` after midnight of ``day`` (no time zone)."""
    return day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
