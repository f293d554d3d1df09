"""Train gradient-boosted regression trees on millions of rows, with one aggregation per level.

This follows MLlib's algorithm for squared error: the first tree fits the labels, each later tree
fits the pseudo-residuals, and training stops early once validation error stops improving. MLlib
caches several objects per row and reads them at every level. Here rows take one byte per feature in
the blocks of :mod:`~stitchcast.models.large_forest`, and nothing has to stay in memory.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stitchcast.models import large_forest
from stitchcast.models.large_forest import BinnedRows, Node, Region
from stitchcast.scratch import materialize

# Tasks subtract recent trees' predictions on read; older trees are checkpointed into the labels.
_TREES_PER_CHECKPOINT = 20

BoostedTrees = list[tuple[Node, float]]
"""The root of each tree and its weight in the ensemble prediction."""


def _predict_tree(
    root: Node, borders: list[np.ndarray], feature_bins: np.ndarray
) -> np.ndarray:
    """Return one tree's predictions for binned rows."""
    nodes = [root]
    for node in nodes:
        nodes.extend(node.children)
    id_type = np.min_scalar_type(len(nodes)).type
    node_ids = np.zeros(feature_bins.shape[1], id_type)
    left_id = 1
    for idx, node in enumerate(nodes):
        if node.children:
            split_bin = int(np.searchsorted(borders[node.feature], node.threshold))
            node_ids += (node_ids == idx) * (
                id_type(left_id - idx) + (feature_bins[node.feature] > split_bin)
            )
            left_id += 2
    return np.array([node.sums[-1] / node.sums[-2] for node in nodes]).take(node_ids)


def _compute_residuals(
    rows: np.ndarray, borders: list[np.ndarray], trees: BoostedTrees
) -> tuple[np.ndarray, np.ndarray]:
    """Return the residuals after applying ``trees`` and the rows' bins indexed by feature."""
    residuals = rows["label"].copy()
    feature_bins = rows["bins"].T.copy()
    for root, weight in trees:
        residuals -= weight * _predict_tree(root, borders, feature_bins)
    return residuals, feature_bins


def _sum_residuals_by_bin(
    borders: list[np.ndarray],
    trees: BoostedTrees,
    blocks: list[dict],
    regions: dict[Region, list[int]],
) -> Iterator[tuple[Region, np.ndarray]]:
    """Sum the residuals by bin. For validation rows, sum only the weight and squared error."""
    rows = large_forest.block_rows(blocks, len(borders))
    flag_idx = len(borders) - 1
    (residuals, feature_bins), weights = (
        _compute_residuals(rows, borders, trees),
        rows["weight"].copy(),
    )
    values = np.array([weights, weights * residuals])
    binned = BinnedRows(
        feature_bins, large_forest.bin_starts(borders[:flag_idx]), values
    )
    for region in regions:
        if region == _part(borders, is_validation=True):
            val_weights = weights * feature_bins[flag_idx]
            yield region, np.array(
                [[[val_weights.sum()], [(val_weights * residuals**2).sum()]]]
            )
        else:
            yield region, binned.sum_by_bin(region, [np.ones(len(rows), np.uint8)])


def _part(borders: list[np.ndarray], *, is_validation: bool) -> Region:
    """Return the region of validation or training rows. The flag is binned as the last feature."""
    return ((len(borders) - 1, 0, is_validation),)


def _update_residuals(
    blocks: DataFrame, borders: list[np.ndarray], trees: BoostedTrees
) -> DataFrame:
    def update_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in large_forest.each_row(batches):
            rows = large_forest.block_rows([block], len(borders)).copy()
            rows["label"] = _compute_residuals(rows, borders, trees)[0]
            block_id = pa.array([block["block"]], pa.int32())
            yield pa.record_batch({"block": block_id, "rows": [rows.tobytes()]})

    return materialize(blocks.mapInArrow(update_labels, blocks.schema))


def boost_trees(
    df: DataFrame,
    n_rows: int,
    n_training: int,
    *,
    max_trees: int,
    depth: int,
    min_leaf_rows: int,
    step: float,
    tolerance: float,
    bins: int,
) -> BoostedTrees:
    """Train boosted trees on the input format of :func:`~stitchcast.models.large_forest.grow_trees`.

    ``is_validation`` marks the rows used only for early stopping. There must be at least one.
    """
    borders = large_forest.bin_borders(df.filter("NOT is_validation"), n_training, bins)
    all_borders = [*borders, np.array([0.5])]
    flagged_df = df.selectExpr(
        "* EXCEPT (inputs)", "inputs || array(double(is_validation)) inputs"
    )
    blocks = large_forest.binned_blocks(flagged_df, n_rows, all_borders)

    trees, n_checkpointed, best_error = [], 0, np.inf
    while True:
        if len(trees) - n_checkpointed == _TREES_PER_CHECKPOINT:
            blocks = _update_residuals(blocks, all_borders, trees[n_checkpointed:])
            n_checkpointed = len(trees)
        agg_func = partial(_sum_residuals_by_bin, all_borders, trees[n_checkpointed:])
        root = Node(len(trees), _part(all_borders, is_validation=False))
        val_node = Node(len(trees), _part(all_borders, is_validation=True))
        histogram, (val_weight, val_sse) = large_forest.histograms(
            blocks, [root, val_node], agg_func
        )
        if trees:
            error = (val_sse / val_weight).item()
            if best_error - error < tolerance * max(error, 0.01):
                return trees[:-1]
            best_error = error
        if len(trees) == max_trees:
            return trees
        level = [(root, histogram)]
        large_forest.grow_levels(blocks, agg_func, level, borders, depth, min_leaf_rows)
        # The gradient of the squared error is twice the residual.
        trees.append((root, 2 * step if trees else 1.0))
