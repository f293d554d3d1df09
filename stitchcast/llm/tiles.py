"""Compare nodes that share a bucket without materializing a row per pair.

Each bucket is split into blocks of bounded size, and each pair of blocks is a *tile* that one task
compares as a matrix. A pair that shares several buckets is assigned to the lowest bucket id, so it
is compared exactly once. A tile emits one row per linked node, with its link count and the minimum
node of its connected component within the tile.

When only cluster membership is needed, a *prepass* first compares nodes within individual blocks of
skewed buckets. The nodes it connects form a cluster (the ``camp`` column), whose blocks do not need
to be compared with each other.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stitchcast.functions.expressions import exprs
from stitchcast.llm.mapping import ColumnTypes, map_groups
from stitchcast.partitioning import (
    prevent_broadcast,
    top_n_per_key,
    with_group_aggregates,
)
from stitchcast.settings import Keys

TILE_ASSIGNMENT_COLUMNS = {
    "bucket": pa.int64(),
    "tile": pa.int64(),
    "side": pa.int32(),
    "node": pa.binary(),
}
LINK_COLUMNS = {"node": pa.binary(), "other": pa.binary(), "n_links": pa.int64()}

_VALUES_PER_BLOCK = 1 << 20
_VALUES_PER_PRODUCT = 2048
_PREPASS_TILES_PER_NODE = 2
_IS_SKEWED = f"n_blocks > {_PREPASS_TILES_PER_NODE}"


def _blocks_needed(block_rows: int, condition: str = "true") -> str:
    n_nodes = f"count_if({condition})"
    n_values = f"sum(IF({condition}, n_values, 0))"
    n_blocks = f"ceil(greatest({n_nodes} / {int(block_rows)}, {n_values} / {_VALUES_PER_BLOCK}))"
    return f"least({n_nodes}, {n_blocks})"


def _explode_buckets(nodes: DataFrame, *columns: str) -> DataFrame:
    return nodes.selectExpr(*columns, "explode(buckets) AS bucket", "node", "n_values")


def _assign_blocks(nodes: DataFrame, block_rows: int, scope: Keys) -> DataFrame:
    """Hash each node to a ``block`` out of ``n_blocks`` in every bucket with multiple nodes."""
    aggs = {"n_nodes": "count(*)", "n_blocks": _blocks_needed(block_rows)}
    members_df = with_group_aggregates(
        _explode_buckets(nodes, *scope),
        [*scope, "bucket"],
        aggs,
        spread_by="node",
        having="n_nodes > 1",
    )
    block = "pmod(xxhash64(node), n_blocks) AS block"
    return members_df.selectExpr("*", block, "0L AS camp_start", "0L AS camp_blocks")


def _assign_cluster_blocks(nodes: DataFrame, block_rows: int, scope: Keys) -> DataFrame:
    """Assign nodes to blocks, giving dedicated blocks to clusters larger than one block.

    Such a cluster gets ``camp_blocks`` blocks starting at ``camp_start``. They are numbered after
    the mixed blocks, which hold all other nodes in the bucket.
    """
    keys = [*scope, "bucket"]
    postings_df = _explode_buckets(nodes, *scope, "camp")
    n_blocks = _blocks_needed(block_rows)
    cluster_aggs = {"camp_blocks": f"IF({n_blocks} > 1, {n_blocks}, 0)"}
    clustered_df = postings_df.filter("camp IS NOT NULL")
    sized_df = with_group_aggregates(
        clustered_df, [*keys, "camp"], cluster_aggs, spread_by="node"
    ).unionByName(
        postings_df.filter("camp IS NULL").selectExpr("*", "0L AS camp_blocks")
    )
    bucket_aggs = {
        "n_nodes": "count(*)",
        "n_mixed": _blocks_needed(block_rows, "camp_blocks = 0"),
        "camps": "collect_set(IF(camp_blocks > 0, struct(hex(camp) id, camp_blocks n), NULL))",
    }
    offset = "aggregate(camps, n_mixed, (total, it) -> total + IF(it.id < hex(camp), it.n, 0))"
    local_block = "pmod(xxhash64(node), IF(camp_blocks > 0, camp_blocks, n_mixed))"
    return (
        with_group_aggregates(
            sized_df, keys, bucket_aggs, spread_by="node", having="n_nodes > 1"
        )
        .selectExpr(
            "*",
            "aggregate(camps, n_mixed, (total, it) -> total + it.n) AS n_blocks",
            f"IF(camp_blocks > 0, {offset}, 0) AS camp_start",
        )
        .selectExpr("*", f"camp_start + {local_block} AS block")
    )


def has_skewed_buckets(nodes: DataFrame, block_rows: int) -> bool:
    """Check for skew using only each node's first bucket, as a large group skews every band."""
    aggs = exprs(f"{_blocks_needed(block_rows)} AS n_blocks")
    return (
        not nodes.groupBy(*exprs("buckets[0]")).agg(*aggs).filter(_IS_SKEWED).isEmpty()
    )


def assign_prepass_tiles(nodes: DataFrame, block_rows: int) -> DataFrame:
    """Assign each node in a skewed bucket to at most two tiles, regardless of bucket size.

    Each bucket is hashed into blocks differently, so blocks overlap and their components merge.
    """
    aggs = {"n_blocks": _blocks_needed(block_rows)}
    members_df = with_group_aggregates(
        _explode_buckets(nodes), ["bucket"], aggs, spread_by="node", having=_IS_SKEWED
    )
    assignments_df = top_n_per_key(
        members_df, ["node"], "bucket", _PREPASS_TILES_PER_NODE
    ).selectExpr(
        "bucket", "pmod(xxhash64(node, bucket), n_blocks) AS tile", "0 AS side", "node"
    )
    return assignments_df.join(prevent_broadcast(nodes), "node")


def assign_tiles(nodes: DataFrame, block_rows: int, scope: Keys = ()) -> DataFrame:
    """Replicate each row of ``nodes`` once per assigned tile, adding ``TILE_ASSIGNMENT_COLUMNS``.

    Each ``node`` has an array of ``buckets`` and ``n_values``, the number of values a task must
    hold to compare it. Only nodes with equal ``scope`` columns are compared. A block has up to
    about ``block_rows`` nodes and a million values. Tiles with identical nodes are deduplicated,
    keeping the lowest bucket id. If a ``camp`` (cluster id) column is present, pairs within a
    cluster may be skipped; all other pairs are still compared.
    """
    keys = [*scope, "bucket"]
    members_df = (
        _assign_cluster_blocks if "camp" in nodes.columns else _assign_blocks
    )(nodes, block_rows, scope)
    tiles_df = (
        members_df.filter("n_blocks > camp_blocks")
        .groupBy(*keys, "n_blocks", "camp_start", "camp_blocks", "block")
        .agg(*exprs("sort_array(collect_list(node)) AS nodes"))
        .selectExpr("*", "explode(sequence(0, n_blocks - camp_blocks - 1)) AS turn")
        .selectExpr("*", "IF(turn < camp_start, turn, turn + camp_blocks) AS facing")
        .groupBy(*keys, *exprs("least(block, facing)", "greatest(block, facing)"))
        .agg(*exprs("sort_array(collect_list(nodes)) AS sides"))
        .groupBy("sides")
        .agg(*exprs("min(bucket) AS bucket"))
    )
    assignments_df = (
        tiles_df.selectExpr("bucket", "xxhash64(sides) AS tile", "sides")
        .selectExpr("bucket", "tile", "posexplode(sides) AS (side, nodes)")
        .selectExpr("bucket", "tile", "side", "explode(nodes) AS node")
    )
    return assignments_df.join(prevent_broadcast(nodes), "node")


class Tile:
    """The rows assigned to a tile, sorted by node. Matrices are ``left`` by ``right`` members."""

    def __init__(self, members: list[tuple]) -> None:
        sides = np.array([member.side for member in members])
        self.members = members
        self.left = np.flatnonzero(sides == 0)
        self.right = np.flatnonzero(sides == sides.max())

    def overlaps(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return the intersection size of each pair, given every member's distinct values."""
        rows = np.repeat(np.arange(len(sets)), [len(values) for values in sets])
        values = np.concatenate(sets)
        order = np.argsort(values)
        is_duplicate = np.diff(values[order]) == 0
        eq_prev = np.append(False, is_duplicate)
        eq_next = np.append(is_duplicate, False)
        is_shared = (eq_prev | eq_next)[: len(values)]
        rows = rows[order][is_shared]
        columns = np.cumsum(eq_next & ~eq_prev)[eq_prev | eq_next] - 1

        counts = np.zeros((len(self.left), len(self.right)), np.int64)
        for offset in range(0, columns.max(initial=-1) + 1, _VALUES_PER_PRODUCT):
            start, end = np.searchsorted(
                columns, (offset, offset + _VALUES_PER_PRODUCT)
            )
            incidence = np.zeros((len(sets), columns[end - 1] - offset + 1), np.float32)
            incidence[rows[start:end], columns[start:end] - offset] = 1
            counts += (incidence[self.left] @ incidence[self.right].T).astype(np.int64)
        return counts

    def all_pairs(self) -> np.ndarray:
        """Return a mask that selects each pair in the tile exactly once."""
        pairs = np.ones((len(self.left), len(self.right)), bool)
        return np.triu(pairs, 1) if self.left[0] == self.right[0] else pairs

    def own_pairs(self) -> np.ndarray:
        """Return a mask of the unique pairs to compare, excluding any that share a lower bucket."""
        lower_buckets = [
            member.buckets[member.buckets < member.bucket] for member in self.members
        ]
        return self.all_pairs() & (self.overlaps(lower_buckets) == 0)

    def links(self, is_linked: np.ndarray) -> Iterator[tuple]:
        """Yield ``LINK_COLUMNS`` rows from a link matrix, weighting neighbours by ``n_copies``."""
        rows, columns = np.nonzero(is_linked)
        src = np.concatenate([self.left[rows], self.right[columns]])
        dst = np.concatenate([self.right[columns], self.left[rows]])
        n_copies = np.array([member.n_copies for member in self.members])
        n_links = np.bincount(src, n_copies[dst], len(n_copies)).astype(np.int64)

        components = np.arange(len(n_copies))
        while (components[src] != components[dst]).any():
            np.minimum.at(components, src, components[dst])
            components = components[components]
        for idx in np.flatnonzero(n_links):
            yield self.members[idx].node, self.members[components[idx]].node, n_links[
                idx
            ]


def map_tiles(
    assignments_df: DataFrame,
    func: Callable[[Tile], Iterable[tuple]],
    columns: ColumnTypes,
) -> DataFrame:
    """Apply ``func`` to every tile, distributing each bucket's tiles across all tasks."""
    return map_groups(
        assignments_df,
        ["bucket", "tile"],
        "node",
        lambda rows: func(Tile(rows)),
        columns,
    )
