"""Reading landed punches and master data with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shiftwise import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir`` (``<dir>/<name>.parquet``)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema.

    The location may be a single Parquet file or a directory, partitioned or not.
    """
    schema = schemas.MASTER_TABLES.get(name) or {
        "punches": schemas.PUNCHES,
        "failure_log": schemas.FAILURE_LOG,
    }[name]
    df = spark.read.schema(schema).parquet(table_path(tables_dir, name))
    return df.select(*schema.fieldNames())


#: How CSV files are read: nothing is trimmed, and a record with another number of fields stays as text.
CSV_OPTIONS = {
    "header": "false", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "corrupt", "columnPruning": "false",
}
CSV_PUNCHES = StructType([*schemas.PUNCHES.fields, StructField("corrupt", StringType())])


def landed_csv(df: DataFrame) -> DataFrame:
    """Rows read with ``CSV_PUNCHES`` as raw punches with a ``malformed`` mark.

    A record needs four fields, or five where the file carries its name.  A
    malformed one keeps whatever fields it has.
    """
    signs = F.regexp_replace(F.regexp_replace("corrupt", '"[^"]*"', ""), "[^,]", "")
    malformed = F.col("corrupt").isNotNull() & (F.length(signs) != 3)
    return with_landing_file_name(df, malformed.alias("malformed"))


def read_punches(
    spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """Read landed punch files as text, one row per landed row.

    The schema is declared, never inferred: the four punch columns and
    ``file_name`` are all text.  When the landed data carries no file name, the
    name of the file the row came from (without directory) fills it.  Nothing
    is trimmed, parsed or filtered.  CSV rows also say whether their record was
    ``malformed``, which rejects the file when it is validated.
    """
    options = options or {}
    if fmt == "csv":
        return landed_csv(spark.read.schema(CSV_PUNCHES).options(**CSV_OPTIONS | options).csv(path))
    return with_landing_file_name(spark.read.schema(schemas.PUNCHES).options(**options).format(fmt).load(path))


def source_file_name() -> F.Column:
    """Name (without directory) of the file a row was read from.

    ``input_file_name()`` gives the URI-escaped path; the last segment is
    unescaped, keeping a literal ``+``.  Unlike the ``_metadata`` column it
    adds nothing to a scan whose query never reads the name.
    """
    last = F.element_at(F.split(F.input_file_name(), "/"), -1)
    return F.url_decode(F.regexp_replace(last, r"\+", "%2B"))


def with_landing_file_name(df: DataFrame, *more: F.Column) -> DataFrame:
    """Fill a missing ``file_name`` from the file each row was read from."""
    return df.select(
        "employee_code",
        "attendance_date",
        "attendance_time",
        "io_flag",
        F.coalesce(F.col("file_name"), source_file_name()).alias("file_name"),
        *more,
    )


def load_master_data(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Assignments, roster, overrides, shifts, holidays and the stored timesheet.

    Returns a dict of lazily read DataFrames keyed by table name; only the
    columns and rows a job uses are ever scanned.
    """
    return {name: read_table(spark, tables_dir, name) for name in schemas.MASTER_TABLES}
