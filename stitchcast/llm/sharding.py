"""Build sorted, size-balanced shards with histogram sort (Kale and Krishnan, ICPP 1993).

No sampling is used. Each pass computes exact row and byte counts between candidate boundaries on a
narrow table of keys and sizes. The next pass probes only the intervals whose splitters are still
out of tolerance. The full documents are then shuffled once. Only built-in functions run on the
executors.
"""

import json
from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from stitchcast.functions.expressions import exprs, literal, over
from stitchcast.llm.columns import pack_columns, unpack_columns
from stitchcast.partitioning import get_partition_count
from stitchcast.scratch import materialize

CONTENT_ORDER = """unhex(concat(
    lpad(hex(xxhash64(text)), 16, '0'), lpad(hex(xxhash64(doc_id)), 16, '0')))"""
"""A pseudo-random sort key that keeps duplicate texts adjacent and breaks ties by id hash."""

TEXT_AND_ID_BYTES = "coalesce(octet_length(text), 0) + 8"

# Keys are hex strings, so every key sorts before this value.
_MAX_KEY_SENTINEL = "G"


class Splitter(NamedTuple):
    """The first key of a range, and the exact number of rows before it."""

    key: str
    rows_below: int


def _array_literal(values: Sequence, element_type: str) -> str:
    """Build an array expression that Spark constant-folds into one literal at any length."""
    return f"from_json({literal(json.dumps(values))}, 'ARRAY<{element_type}>')"


def _interval_index(boundaries: Sequence[str]) -> str:
    """Build SQL that counts the sorted boundaries at or below ``key`` using binary search."""
    steps = [2**power for power in reversed(range(len(boundaries).bit_length()))]
    reached = f"get({_array_literal(boundaries, 'STRING')}, n + step - 1) <= key"
    return f"aggregate({_array_literal(steps, 'INT')}, 0, (n, step) -> IF({reached}, n + step, n))"


def _compute_histogram(sizes_df: DataFrame, boundaries: set[str]) -> list[Row]:
    """Return the row count, byte count and min/max key of each non-empty interval, in key order."""
    histogram_df = sizes_df.groupBy(
        expr(_interval_index(sorted(boundaries))).alias("interval_no")
    ).agg(
        *exprs(
            "count(*) AS n_rows",
            "sum(size) AS n_bytes",
            "min(key) AS low",
            "max(key) AS high",
        ),
        expr("min(group_hash) = max(group_hash) AS is_one_group"),
    )
    return sorted(histogram_df.collect())


def _generate_probe_keys(bucket: Row, count: int) -> set[str]:
    """Return evenly spaced keys within a histogram bucket, at least one of which splits it."""
    width = max(len(bucket.low), len(bucket.high))
    low, high = (int(key.ljust(width, "0"), 16) for key in (bucket.low, bucket.high))
    probe_values = (
        high - (high - low) * step // (count + 1) for step in range(1, count + 1)
    )
    return {min(f"{value:0{width}X}", bucket.high) for value in probe_values}


def _should_skip_split(bucket: Row, error: float, max_row_size: int) -> bool:
    return bucket.low == bucket.high or (
        bucket.is_one_group and error <= max_row_size / 2
    )


def find_splitters(
    sizes_df: DataFrame, n_parts: int, tolerance: float, probes: int
) -> list[Splitter]:
    """Find the splitters that range-partition rows into parts of nearly equal size.

    ``sizes_df`` has a hex ``key``, a ``size`` and a ``group_hash``. A splitter is accepted when the
    bytes below it are within ``tolerance`` times the mean part size of the target, or when a single
    key spans the target. To keep a group intact, it may also be off by half the largest row. Each
    pass tries ``probes`` boundaries per unresolved splitter, so the histogram size is independent
    of the data size.
    """
    max_row_size = sizes_df.agg(F.max("size")).first()[0] or 0
    splitters: dict[int, Splitter] = {}
    boundaries: set[str] = set()
    while len(splitters) < n_parts - 1:
        buckets = _compute_histogram(sizes_df, boundaries)
        rows_below = [0, *accumulate(bucket.n_rows for bucket in buckets)]
        bytes_below = [0, *accumulate(bucket.n_bytes for bucket in buckets)]
        edges = [*(bucket.low for bucket in buckets), _MAX_KEY_SENTINEL]
        max_error = tolerance * bytes_below[-1] / n_parts

        unresolved = Counter()
        for part in set(range(1, n_parts)) - set(splitters):
            target = bytes_below[-1] * part / n_parts
            idx = bisect_right(bytes_below, target) - 1
            nearest = min(
                range(idx, len(edges))[:2], key=lambda i: abs(bytes_below[i] - target)
            )
            error = abs(bytes_below[nearest] - target)
            if error <= max_error or _should_skip_split(
                buckets[idx], error, max_row_size
            ):
                splitters[part] = Splitter(edges[nearest], rows_below[nearest])
            else:
                unresolved[idx] += 1
        boundaries = set()
        for idx, n_targets in unresolved.items():
            boundaries |= {
                edges[idx],
                edges[idx + 1],
                *_generate_probe_keys(buckets[idx], probes * n_targets),
            }
    return sorted(splitters.values())


def assign_shards(
    documents: DataFrame,
    n_shards: int,
    *,
    key: str = CONTENT_ORDER,
    size: str = TEXT_AND_ID_BYTES,
    group: str = "text",
    tolerance: float = 0.0005,
) -> DataFrame:
    """Sort rows into shards of nearly equal byte size, adding ``size``, ``shard`` and ``slot``.

    ``key`` is a SQL expression for a short string or binary sort key, and each shard is a
    contiguous key range. ``slot`` is a row's zero-based position in its shard. A shard deviates
    from the mean size by at most twice the ``tolerance``, or by the largest row. Adjacent rows with
    the same ``group`` (by default, duplicate texts) share a shard unless that would violate this
    bound. Each shard is sorted by as many tasks as the session allows. Their starting slots come
    from the histogram, so no task has to hold a whole shard.

    Null keys sort first, and null or negative sizes count as 0. Rows with the same key, such as
    duplicates, share a shard and get consecutive slots ordered by row hash. Small inputs may leave
    some shards empty, and empty input produces empty output. Other columns are preserved, except
    those replaced by the three output columns.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1.")
    packed_df = pack_columns(
        documents,
        key=f"coalesce(hex(binary({key})), '')",
        size=f"greatest(bigint({size}), 0)",
        group_hash=f"xxhash64({group})",
    )
    sizes_df = materialize(packed_df.drop("given"))
    shard_starts = [
        Splitter("", 0),
        *find_splitters(sizes_df, n_shards, tolerance, probes=32),
    ]
    n_tasks = get_partition_count(documents.sparkSession)
    task_starts = (
        find_splitters(sizes_df, n_tasks, 0.25, probes=4) if n_tasks > n_shards else []
    )

    ranges = sorted({*shard_starts, *task_starts})
    shard_ids = [bisect_right(shard_starts, start) - 1 for start in ranges]
    slot_offsets = [
        start.rows_below - shard_starts[shard_id].rows_below
        for start, shard_id in zip(ranges, shard_ids, strict=True)
    ]
    range_no = _interval_index([start.key for start in ranges[1:]])
    assigned_df = packed_df.selectExpr(
        "*", f"{range_no} AS range_no", "xxhash64(string(given)) AS row_hash"
    )
    partitioned_df = assigned_df.repartitionById(len(ranges), "range_no")
    row_number = f"row_number() {over(['range_no'], 'key, row_hash')}"
    return unpack_columns(
        partitioned_df,
        size="size",
        shard=f"{_array_literal(shard_ids, 'INT')}[range_no]",
        slot=f"{_array_literal(slot_offsets, 'BIGINT')}[range_no] + {row_number} - 1",
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write :func:`assign_shards` output to a new directory as Parquet, partitioned by shard."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
