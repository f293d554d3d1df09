"""Checkpoint and stage intermediate results so that they survive executor loss.

Results are written to the shared directory configured in ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stitchcast.session import get_file_system

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        root = tempfile.mkdtemp(prefix="stitchcast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame for reuse, preserving its partitioning and ordering."""
    _get_scratch_root(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(
    df: DataFrame, path: str, rows_per_file: int = 100_000
) -> DataFrame:
    """Materialize a large DataFrame as Parquet in a new directory and read it back.

    Unlike a checkpoint, this supports column pruning and splits the output of a skewed task
    across many downstream tasks.
    """
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[str]:
    """Create a temporary staging directory and delete it when the context exits."""
    staging_dir = new_scratch_path(spark, "workspace")
    fs, hadoop_path = get_file_system(spark, staging_dir)
    fs.mkdirs(hadoop_path(staging_dir))
    try:
        yield staging_dir
    finally:
        fs.delete(hadoop_path(staging_dir), True)
