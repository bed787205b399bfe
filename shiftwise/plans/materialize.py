"""Cutting lineage at reuse points.

A DataFrame that several branches of a plan read (the per-file reduction of
the punches, the day rows that both the date filter and the merge use) is
written once as a Parquet table under the cluster's checkpoint folder and read
back, so the punches are scanned once and a lost executor recomputes from the
written table rather than from the raw files.  One job writes it; Parquet
keeps it compact and columnar for the readers.

The folder is the session's checkpoint folder (``spark.checkpoint.dir`` /
``SparkContext.setCheckpointDir``); without one, a cluster uses the warehouse
folder, which its machines share, and a local session a temporary folder.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """A folder for tables between steps that all machines of the session share."""
    if base := spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir():
        return base
    if spark.sparkContext.master.startswith("local"):
        return tempfile.mkdtemp(prefix="run-")
    return spark.conf.get("spark.sql.warehouse.dir")


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back."""
    base = shared_dir(df.sparkSession)
    path = f"{base.rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path, compression="zstd")
    _register(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` over all shuffle partitions of the session.

    For groups of few rows each: the tasks that read the files then keep no
    groups in memory.  The number is given because Spark would otherwise merge
    the parts by their compressed size, which says little about their groups.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


_JOB = threading.local()


def _register(path: str) -> None:
    if scopes := getattr(_JOB, "scopes", None):
        scopes[-1].append(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove the tables ``materialize`` writes inside the block once it ends.

    For jobs that finish their writes inside the block (a micro-batch, a
    restatement); a DataFrame returned to a caller must not outlive it.  Each
    thread has its own list, so jobs that run side by side keep their tables.
    """
    made: list[str] = []
    if not hasattr(_JOB, "scopes"):
        _JOB.scopes = []
    _JOB.scopes.append(made)
    try:
        yield
    finally:
        _JOB.scopes.pop()
        remove_own(spark, made)


def remove_own(spark: SparkSession, made: list[str]) -> None:
    """Delete folders that the calling job wrote itself."""
    for path in made:
        hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
