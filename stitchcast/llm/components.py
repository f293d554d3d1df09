"""Compute connected components and assign each row a cluster ID and link count."""

from pyspark.sql import DataFrame

from stitchcast.functions.expressions import exprs
from stitchcast.partitioning import (
    salted_lookup,
    prevent_broadcast,
    with_group_aggregates,
)
from stitchcast.scratch import materialize


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    aggs = {"lowest": "least(node, min(other))"}
    return with_group_aggregates(edges, ["node"], aggs, spread_by="other")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum node in its neighborhood."""
    neighbors = _with_min_neighbor(_symmetrize_edges(edges))
    return neighbors.filter("other > node").selectExpr(
        "other AS node", "lowest AS other"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum node among them."""
    node_expr = "IF(other = lowest, node, other) AS node"
    return _with_min_neighbor(edges).selectExpr(node_expr, "lowest AS other").distinct()


def _has_converged(edges: DataFrame) -> bool:
    is_intermediate = exprs("count(*) > 1 AND min(other) < node AS is_between")
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(*is_intermediate)
        .filter("is_between")
        .isEmpty()
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has the columns ``node`` and ``other``. Large-star and small-star steps (Kiveris et
    al., SoCC 2014) alternate until every component is a star, which takes a logarithmic number of
    iterations even for a long chain. Joins are salted to handle skew from high-degree nodes.
    """
    oriented_edges = edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges = materialize(oriented_edges.filter("node != other").distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.selectExpr("node", "other AS root")


def with_cluster_ids(rows: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``class_id`` (the smallest ``id`` in the cluster) and ``n_links`` (direct link count).

    ``rows`` has ``id`` and ``node`` columns. Exact duplicates share a ``node``, which is null for
    rows that cannot be linked. ``nodes`` has each node's ``n_copies`` and ``first_id``. ``links``
    is the output of the tile comparisons. The added ``root`` column is the same for all rows in a
    cluster, even when IDs are not unique.
    """
    links = materialize(links)
    degrees = links.groupBy("node").agg(*exprs("sum(n_links) AS n_others"))
    linked_nodes = (
        nodes.select("node", "n_copies", "first_id")
        .join(prevent_broadcast(degrees), "node", "left")
        .filter("n_copies > 1 OR n_others > 0")
        .join(prevent_broadcast(find_component_roots(links)), "node", "left")
        .selectExpr(
            "node",
            "first_id",
            "coalesce(root, node) AS root",
            "n_copies - 1 + coalesce(n_others, 0) AS n_links",
        )
    )
    aggs = {"class_id": "min(first_id)"}
    clusters = with_group_aggregates(
        materialize(linked_nodes), ["root"], aggs, spread_by="node"
    )
    return salted_lookup(
        rows, clusters.drop("first_id"), ["node"], spread_by="id"
    ).selectExpr(
        *rows.columns,
        "root",
        "coalesce(class_id, id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
    )
