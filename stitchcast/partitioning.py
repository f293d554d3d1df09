"""Partitioning and salting helpers for data skewed toward one shop, sheet or file."""

import math
from collections.abc import Mapping
from statistics import fmean
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id

from stitchcast.functions.expressions import RUNNING_FRAME, exprs, named, over
from stitchcast.scratch import materialize
from stitchcast.session import get_file_system
from stitchcast.settings import Keys

_PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)
_SALTS = 1024

# Sales data is about 20x larger in a task's hash tables and sort buffers than in Parquet.
_FILE_BYTES_PER_TASK = 8 << 20
_FILES_MEASURED = 32


def get_partition_count(spark: SparkSession) -> int:
    """Return the partition count for compute-heavy stages: the max of cores and shuffle partitions."""
    config_values = (
        spark.conf.get(setting, None) or "" for setting in _PARTITION_SETTINGS
    )
    return max(
        [
            spark.sparkContext.defaultParallelism,
            *map(int, filter(str.isdigit, config_values)),
        ]
    )


def _estimate_partitions_from_size(df: DataFrame) -> int:
    """Estimate a partition count from sampled input file sizes, or return 0 if there are no files."""

    def get_file_size(uri: str) -> int:
        fs, make_path = get_file_system(df.sparkSession, unquote(uri))
        return fs.getFileStatus(make_path(unquote(uri))).getLen()

    uris = [] if df.isStreaming else sorted(df.inputFiles())
    if not uris:
        return 0
    mean_size = fmean(
        map(get_file_size, uris[:: math.ceil(len(uris) / _FILES_MEASURED)])
    )
    return math.ceil(mean_size * len(uris) / _FILE_BYTES_PER_TASK)


def repartition_for_compute(df: DataFrame, keys: Keys) -> DataFrame:
    """Repartition by keys for a stage that is compute-heavy relative to its input size.

    Adaptive query execution coalesces partitions by size, which would leave cores idle while a few
    tasks expand and fit thousands of series. Large inputs get more partitions, not larger ones.
    """
    return df.repartition(
        max(get_partition_count(df.sparkSession), _estimate_partitions_from_size(df)),
        *keys,
    )


def repartition_for_aggregation(df: DataFrame, keys: Keys) -> DataFrame:
    """Repartition by keys for a high-cardinality aggregation with about one group per input row.

    Map-side aggregation would not reduce the shuffle and would hold an entire split in memory.
    """
    num_partitions = _estimate_partitions_from_size(df)
    if num_partitions <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(num_partitions, *keys)


def ensure_min_parallelism(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition an input that has fewer partitions than cores. Larger inputs are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *columns)
        if df.rdd.getNumPartitions() < num_cores
        else df
    )


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so Spark does not broadcast a DataFrame whose size it underestimates.

    Size estimates ignore rows added by gap filling, and stored series compress so well that a
    file under the broadcast threshold can take hundreds of megabytes in memory.
    """
    return df.hint("merge")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Keys,
    *,
    position: str,
    span: tuple[str, str],
    width: int,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with one row per key, using range salts to split skewed keys.

    The salt is a row's ``position`` integer-divided by ``width``. Each lookup row is replicated for
    every salt in its ``span``, the first and last position for its key, so small keys add no
    overhead and a hot key is distributed across many tasks.
    """
    start, end = span
    salts_expr = (
        f"explode(sequence(({start}) div {width}, ({end}) div {width})) AS salt"
    )
    salted = rows.selectExpr("*", f"({position}) div {width} AS salt")
    return salted.join(lookup.selectExpr("*", salts_expr), [*keys, "salt"], how).drop(
        "salt"
    )


def _with_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    return rows.selectExpr("*", f"int(pmod(xxhash64({spread_by}), {_SALTS})) AS salt")


def _aggregate_salted_groups(
    salted: DataFrame, keys: Keys, aggregates: Mapping[str, str]
) -> DataFrame:
    return salted.groupBy(*keys).agg(
        *exprs(*named(aggregates), "collect_set(salt) AS salts")
    )


def _join_salted_groups(
    salted: DataFrame, groups: DataFrame, keys: Keys, how: str
) -> DataFrame:
    replicated = groups.selectExpr("*", "explode(salts) AS salt").drop("salts")
    return salted.join(prevent_broadcast(replicated), [*keys, "salt"], how).drop("salt")


def with_group_aggregates(
    rows: DataFrame,
    keys: Keys,
    aggregates: Mapping[str, str],
    *,
    spread_by: str,
    having: str = "true",
) -> DataFrame:
    """Add group-level aggregates to each row, keeping only groups that satisfy ``having``.

    Each row gets one of 1,024 salts from the hash of ``spread_by``, and aggregates are replicated
    only to the salts in their group. A single-row group needs one copy; a hot key spans many tasks.
    """
    salted = _with_salt(rows, spread_by)
    return _join_salted_groups(
        salted,
        _aggregate_salted_groups(salted, keys, aggregates).filter(having),
        keys,
        "inner",
    )


def salted_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Keys, *, spread_by: str
) -> DataFrame:
    """Left join a lookup table with few rows per key, salted as in :func:`with_group_aggregates`."""
    salted = _with_salt(rows, spread_by)
    matched_lookup = _aggregate_salted_groups(salted, keys, {}).join(
        prevent_broadcast(lookup), list(keys)
    )
    return _join_salted_groups(salted, matched_lookup, keys, "left")


def top_n_per_key(df: DataFrame, keys: Keys, order_by: str, limit: int) -> DataFrame:
    """Return the first ``limit`` rows per key with their 1-based ``position``.

    For limits up to 1,000, Spark applies the limit before the shuffle, so hot keys stay small.
    """
    ranked = df.selectExpr("*", f"row_number() {over(keys, order_by)} AS position")
    return ranked.filter(f"position <= {int(limit)}")


def with_row_number(df: DataFrame, keys: Keys, *order_by: Column | str) -> DataFrame:
    """Add a 1-based row number per key as ``position``, without shuffling a key to a single task.

    Rows are range-partitioned and sorted, which splits large keys. Each partition numbers its rows,
    offset by the key's row count in earlier partitions. The checkpoint pins the sampled range
    boundaries, so row numbers are deterministic across task retries.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .select("*", spark_partition_id().alias("range_no"))
        .select("*", monotonically_increasing_id().alias("serial"))
    )
    partition_sizes = partitioned.groupBy(*keys, "range_no").agg(
        *exprs("count(*) AS n_rows", "max(serial) AS last_serial")
    )
    cumulative_count = f"sum(n_rows) {over(keys, 'range_no', RUNNING_FRAME)}"
    offsets = partition_sizes.selectExpr(
        *keys, "range_no", f"{cumulative_count} - last_serial AS shift"
    )
    return partitioned.join(offsets, [*keys, "range_no"], "left").selectExpr(
        *df.columns, "serial + shift AS position"
    )
