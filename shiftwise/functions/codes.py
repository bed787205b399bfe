"""Normalisation of codes and direction flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftwise.functions.parsing import trimmed


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_code(code: str | Column) -> Column:
    """A code with surrounding white space removed, in upper case."""
    return F.upper(trimmed(_col(code)))


def direction(io_flag: str | Column = "io_flag") -> Column:
    """'I' for an entry flag ('I', 'IN'), 'O' for an exit flag ('O', 'OUT'), else NULL.

    Case and surrounding spaces are ignored.  The timesheet rules never read the
    direction; it serves the profiling and break-pairing reports.
    """
    flag = norm_code(io_flag)
    return F.when(flag.isin("I", "IN"), F.lit("I")).when(flag.isin("O", "OUT"), F.lit("O"))
