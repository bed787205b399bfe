"""File-by-file replay of the nightly job in DuckDB, as a brute-force check.

Every landed file is run as its own batch in file-name order against the
timesheet the previous files left behind, exactly as the job is specified.
"""

from __future__ import annotations

from shiftwise.plans import reference_sql as R
from tests.compare import duck_connection


def replay_files(tables_dir: str, run_date: str = "2026-04-01", clear_stale: bool = False):
    """The DuckDB connection holding table ``timesheet`` after replaying all files."""
    con = duck_connection(tables_dir)
    con.execute("CREATE TABLE ts AS SELECT * FROM timesheet")
    con.execute("DROP VIEW timesheet")
    con.execute("ALTER TABLE ts RENAME TO timesheet")
    file_status = con.sql(R.VALIDATE_PUNCH_BATCH_SQL).fetchall()
    accepted = sorted(f for f, _, _, _, ok in file_status if ok)
    con.execute(f"CREATE TABLE rows_all AS {R.PUNCH_ROWS_SQL}")
    for name in accepted:
        quoted = name.replace("'", "''")
        batch = f"SELECT * FROM rows_all WHERE file_name = '{quoted}'"
        days = R.days_sql(batch)
        con.execute(f"CREATE TABLE ts_next AS {R.upsert_sql(days, quoted, run_date)}")
        con.execute("DROP TABLE timesheet")
        con.execute("ALTER TABLE ts_next RENAME TO timesheet")
    return con
