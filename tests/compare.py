"""Comparing Spark results with DuckDB reference results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = [
    "punches",
    "assignments",
    "roster",
    "shift_overrides",
    "shifts",
    "holidays",
    "timesheet",
    "failure_log",
]


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with one view per table of ``tables_dir``."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')"
        )
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return normalise(tuple(r[c] for c in columns) for r in df.select(*columns).collect())


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return normalise(tuple(r[i] for i in idx) for r in rel.fetchall())


def assert_same(spark_df, con, sql: str, columns: list[str] | None = None) -> None:
    cols = columns or spark_df.columns
    got = spark_rows(spark_df, cols)
    want = duck_rows(con, sql, cols)
    if got != want:
        missing = [r for r in want if r not in set(got)][:5]
        extra = [r for r in got if r not in set(want)][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected\nmissing: {missing}\nextra: {extra}"
        )
