"""Constants of the attendance rules, in one place.

``Policy`` holds the codes and switches that the timesheet rules read.  The
defaults reproduce the established behaviour of the nightly timesheet job,
including its known quirks (stale measures survive a NULL, early-going fires
for people who stay late); the switches turn on the corrected variants.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Error ids and messages of the failure log, lowest id wins for a rejected file.
ERROR_INVALID_DATE = 1
ERROR_INVALID_TIME = 2
ERROR_TOO_LONG = 3
ERROR_MALFORMED = 4
ERROR_RUN_FAILED = 5
ERROR_MESSAGES = {
    ERROR_INVALID_DATE: "invalid date",
    ERROR_INVALID_TIME: "invalid time",
    ERROR_TOO_LONG: "value too long",
    ERROR_MALFORMED: "malformed record",
    ERROR_RUN_FAILED: "run failed",
}

# Widths of the typed staging columns; longer raw values reject the file.
MAX_EMPLOYEE_CODE_LENGTH = 60
MAX_IO_FLAG_LENGTH = 5

# Exception statuses of a timesheet day.
STATUS_ABSENT = "EXAB"
STATUS_MISSED_OUT = "EXMO"
STATUS_MISSED_IN = "EXMI"
STATUS_OK = "EXOK"

# Date of the quarter-close restatement run the shipped jobs default to.
DEFAULT_RUN_DATE = dt.date(2026, 4, 1)


@dataclass(frozen=True)
class Policy:
    """Codes and switches of one timesheet run.

    authorised_status: assignment status that lets punches through.
    primary_language: language code of the shift definitions used for times.
    day_off_code: shift code of a rostered day off (no absence on it).
    new_row_status: timesheet_status given to inserted rows.
    created_by: created_by given to inserted rows.
    clear_stale: when True, recomputed measures replace stored ones even when
        NULL; by default a NULL never overwrites a stored value.
    early_rule: 'after_end' keeps the established early-going test (fires when
        the last exit is after the shift end plus grace); 'before_end' counts
        minutes left before the shift end minus grace.
    minute_rule: 'exact' truncates seconds / 60; 'legacy' reproduces the
        seven-decimal rounding of the original database, which can lose a minute.
    on_error: 'file' rejects a landed file when any of its rows is invalid
        (all its rows go to the failure log); 'row' sets aside only the
        invalid rows and runs the rest of the file.
    """

    authorised_status: str = "A"
    primary_language: int = 1
    day_off_code: str = "OFF"
    new_row_status: str = "AUTH"
    created_by: str = "BE"
    clear_stale: bool = False
    early_rule: str = "after_end"
    minute_rule: str = "exact"
    on_error: str = "file"


DEFAULT_POLICY = Policy()
