"""Small helpers the text operators share."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_row_id(df: DataFrame, *extra: str) -> str:
    """A column name that ``df`` does not use, whatever extra columns it has."""
    taken = {c.lower() for c in [*df.columns, *extra]}
    name = "_row"
    while name in taken:
        name += "_"
    return name


def put(df: DataFrame, **columns) -> DataFrame:
    """``df`` with the given columns last; existing columns of those names are replaced."""
    names = {c.lower() for c in columns}
    kept = [df[f"`{c}`"] for c in df.columns if c.lower() not in names]
    return df.select(*kept, *[expr.alias(name) for name, expr in columns.items()])


def spread(df: DataFrame, name: str, struct) -> DataFrame:
    """``df`` with a struct-typed expression evaluated once and its fields appended.

    Existing columns with the fields' names are replaced.
    """
    held = with_row_id(df, name)
    staged = df.withColumn(held, struct)
    fields = [f.name for f in staged.schema[held].dataType.fields]
    taken = {f.lower() for f in fields}
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in taken]
    return staged.select(*kept, *[F.col(f"{held}.{f}").alias(f) for f in fields])


def shared_folder(df: DataFrame) -> str:
    """A new folder that all executors share.

    It lies under ``spark.checkpoint.dir``, or the folder set on the context.
    Where neither is set, a local session takes a temporary folder, and a
    cluster the warehouse folder.
    """
    spark = df.sparkSession
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        one_machine = re.match(r"local(\[|$)", spark.sparkContext.master)
        base = tempfile.mkdtemp(prefix="run-") if one_machine else spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/tables/{uuid.uuid4().hex}"


def write_once(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back, so later steps do not recompute it."""
    path = shared_folder(df)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
