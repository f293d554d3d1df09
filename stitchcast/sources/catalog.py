"""Manage tables in the Spark catalog for access by SQL users and tools."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from stitchcast.functions.expressions import literal
from stitchcast.session import get_file_system
from stitchcast.sources.writing import write_with_row_count

WRITE_MODES = ("append", "replace", "fail")


class TableExistsError(RuntimeError):
    """Raised when a write in ``fail`` mode targets an existing table."""


def write_named_table(
    df: DataFrame, name: str, location: str, mode: str = "append"
) -> int:
    """Write a DataFrame to an external table under ``location`` and return the row count.

    Every mode creates the table if it is missing. If it exists, ``append`` adds rows, ``fail``
    raises an error and ``replace`` switches the table location to a new directory once the write
    completes, so a failed write leaves the old rows readable. The table is dropped and recreated
    only when the schema changes.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}.")
    spark = df.sparkSession
    exists = spark.catalog.tableExists(name)
    if exists and mode == "fail":
        raise TableExistsError(f"The table {name} exists already.")
    if exists and mode == "append":
        return write_with_row_count(
            df, lambda writer: writer.saveAsTable(name, "parquet", "append")
        )

    path = f"{location}/{uuid.uuid4().hex}"
    n_rows = write_with_row_count(df, lambda writer: writer.parquet(path))
    if exists and _is_external(spark, name) and spark.table(name).dtypes == df.dtypes:
        fs, hadoop_path = get_file_system(spark, path)
        location_literal = literal(fs.makeQualified(hadoop_path(path)).toString())
        spark.sql(
            f"ALTER TABLE IDENTIFIER({literal(name)}) SET LOCATION {location_literal}"
        )
        return n_rows
    if exists:
        drop_external_table(spark, name)
    spark.catalog.createTable(name, path, "parquet", df.schema)
    return n_rows


def _is_external(spark: SparkSession, name: str) -> bool:
    return spark.catalog.getTable(name).tableType == "EXTERNAL"


def drop_external_table(spark: SparkSession, name: str) -> None:
    """Drop an external table from the catalog without deleting its data files."""
    if not _is_external(spark, name):
        raise ValueError(
            f"{name} is not an external table; dropping it would delete its data."
        )
    spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": name})
