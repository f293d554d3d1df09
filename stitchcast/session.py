"""Helpers for Spark sessions, Hadoop file system access and concurrent jobs."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Spark's default sizes are tuned for clusters and would leave local cores idle on small inputs.
_LOCAL_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.buffer.pageSize": "2m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "5000",
}


def get_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the project defaults.

    Any other session also works, since results do not depend on the time zone or ANSI mode.
    """
    local_defaults = _LOCAL_DEFAULTS if (master or "").startswith("local") else {}
    settings = {**_DEFAULTS, **local_defaults, **(conf or {})}
    builder = SparkSession.builder.appName("stitchcast").config(map=settings)
    return (builder.master(master) if master else builder).getOrCreate()


def get_file_system(
    spark: SparkSession, path: str
) -> tuple[JavaObject, Callable[[str], JavaObject]]:
    """Return the Hadoop ``FileSystem`` that Spark uses for a path, and the ``Path`` constructor."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path(path).getFileSystem(hadoop_conf), hadoop_path


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that straggler tasks do not leave the cluster idle.

    Returns the results in input order. Any exception is raised after all actions have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
