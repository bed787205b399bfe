"""Command line: ``python -m shiftwise <command> ...``.

Commands:
  nightly  LANDING MASTER_DIR TIMESHEET FAILURE_LOG CHECKPOINT [--run-date D] [--format F]
           consume newly landed punch files into the live timesheet
  restate  PUNCHES MASTER_DIR TIMESHEET STAGING [--from D] [--to D] [--run-date D] [--format F]
           rebuild the timesheet dates the valid punches cover; whole dates are
           replaced, so limit them to days whose punches are complete
  report   NAME TABLES_DIR OUTPUT
           write one report (a function of shiftwise.plans.runs) as Parquet
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shiftwise")
    sub = parser.add_subparsers(dest="command", required=True)
    nightly = sub.add_parser("nightly")
    for name in ("landing", "master_dir", "timesheet", "failure_log", "checkpoint"):
        nightly.add_argument(name)
    restate = sub.add_parser("restate")
    for name in ("punches", "master_dir", "timesheet", "staging"):
        restate.add_argument(name)
    restate.add_argument("--from", dest="first_date", type=dt.date.fromisoformat)
    restate.add_argument("--to", dest="last_date", type=dt.date.fromisoformat)
    for p in (nightly, restate):
        p.add_argument("--run-date", type=dt.date.fromisoformat, default=dt.date.today())
        p.add_argument("--format", default="parquet")
    report = sub.add_parser("report")
    for name in ("name", "tables_dir", "output"):
        report.add_argument(name)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"shiftwise-{args.command}").getOrCreate()
    if args.command == "nightly":
        from shiftwise.streaming import process_increment

        process_increment(
            spark, args.landing, args.master_dir, args.timesheet, args.failure_log,
            args.checkpoint, run_date=args.run_date, fmt=args.format,
        )
    elif args.command == "restate":
        from shiftwise.plans.jobs import restate_timesheet

        restate_timesheet(
            spark, args.punches, args.master_dir, args.timesheet, args.staging,
            run_date=args.run_date, fmt=args.format, first_date=args.first_date, last_date=args.last_date,
        )
    else:
        from shiftwise.plans import runs

        getattr(runs, args.name)(spark, args.tables_dir).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
