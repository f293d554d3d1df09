"""Read and write Parquet datasets that are bucketed and sorted by a key for shuffle-free joins.

Spark reads bucketing metadata only from the catalog. Each call registers a temporary external table
and drops it before returning, leaving only the data files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stitchcast.functions.expressions import literal
from stitchcast.session import get_file_system


def default_buckets(spark: SparkSession) -> int:
    """Return the shuffle partition count, so a single shuffle can both group and bucket."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def _temporary_external_table(
    spark: SparkSession, folder: str
) -> Iterator[tuple[str, str]]:
    fs, make_path = get_file_system(spark, folder)
    table_name = f"stitchcast_{uuid.uuid4().hex}"
    try:
        yield table_name, fs.makeQualified(make_path(folder)).toString()
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(df: DataFrame, folder: str, key: str, n_buckets: int) -> None:
    """Write ``df`` to a new folder with at most one sorted file per bucket."""
    writer = df.repartition(n_buckets, key).write.bucketBy(n_buckets, key).sortBy(key)
    with _temporary_external_table(df.sparkSession, folder) as (table_name, location):
        writer.saveAsTable(
            table_name, format="parquet", path=location, compression="zstd"
        )


def read_bucketed(
    spark: SparkSession, folder: str, schema: str, key: str, n_buckets: int
) -> DataFrame:
    """Read a folder written by :func:`write_bucketed`. The key and bucket count must match."""
    with _temporary_external_table(spark, folder) as (table_name, location):
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) "
            f"INTO {n_buckets} BUCKETS LOCATION {literal(location)}"
        )
        return spark.table(table_name)
