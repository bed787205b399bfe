"""shiftwise: time-and-attendance analytics on Spark.

Raw clock punches become one timesheet row per org unit, employee and day.  The
package is a set of DataFrame-to-DataFrame operators (``shiftwise.operators``),
column expressions (``shiftwise.functions``), readers and writers
(``shiftwise.sources``), whole jobs (``shiftwise.plans``) and incremental
Structured Streaming runs (``shiftwise.streaming``).
"""

__all__ = ["schemas", "policy"]
