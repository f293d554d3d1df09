"""Near-duplicate embedding detection with spherical-cap filters (Becker et al., 2016).

A filter is a random direction, and a unit vector passes it if their dot product reaches a cutoff.
Similar vectors share many filters, while unrelated vectors share almost none. The directions form
random product codes: each is the sum of one codeword per block. The few filters that a vector
passes, out of many millions, can therefore be enumerated from its dot products with the codewords
alone. Vectors are joined on filter ID, and each candidate pair is verified with its exact cosine
similarity.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stitchcast.functions.expressions import exprs
from stitchcast.llm.components import with_cluster_ids
from stitchcast.llm.mapping import batch_rows, map_rows, get_arrow_types
from stitchcast.llm.tiles import (
    LINK_COLUMNS,
    TILE_ASSIGNMENT_COLUMNS,
    Tile,
    map_tiles,
    assign_tiles,
)
from stitchcast.partitioning import repartition_for_compute
from stitchcast.scratch import materialize

_WORDS_PER_BLOCK = 256
_PASSES_PER_CODE = 1
_FILTERS_PER_VECTOR = 1000
_VECTORS_PER_PRODUCT = 512
_TRIALS = 2000


def list_decode(
    dot_products: np.ndarray, cutoff: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (vector, filter) pairs whose sum of one dot product per block reaches ``cutoff``.

    ``dot_products`` has shape (vectors, blocks, codewords). A partial combination of codewords is
    pruned as soon as the best codewords of the remaining blocks cannot bring it to the cutoff, so
    the search explores no dead ends.
    """
    block_max = dot_products.max(axis=2)
    vector_idx = np.flatnonzero(block_max.sum(axis=1) >= cutoff)
    slack = block_max.sum(axis=1)[vector_idx] - cutoff
    filter_ids = np.zeros(len(vector_idx), np.int64)
    for block in range(dot_products.shape[1]):
        losses = block_max[vector_idx, block, None] - dot_products[vector_idx, block]
        candidate_idx, codeword_idx = np.nonzero(losses <= slack[:, None])
        vector_idx = vector_idx[candidate_idx]
        slack = slack[candidate_idx] - losses[candidate_idx, codeword_idx]
        filter_ids = filter_ids[candidate_idx] * dot_products.shape[2] + codeword_idx
    return vector_idx, filter_ids


class CapFilters:
    """Product codes sized for ``n_vectors``, with false-negative rate ``miss`` at the threshold.

    Codewords are Gaussian, so their dot products with a unit vector are standard normal in any
    dimension, and the collision rate of one code can be estimated by simulation. The number of
    blocks grows with the number of vectors to keep random collisions per vector low.
    """

    def __init__(
        self, n_vectors: int, threshold: float, miss: float, seed: int
    ) -> None:
        n_filters = _FILTERS_PER_VECTOR * max(n_vectors, 1)
        self.n_blocks = max(3, math.ceil(math.log(n_filters, _WORDS_PER_BLOCK)))
        self._code_size = _WORDS_PER_BLOCK**self.n_blocks
        z_score = -NormalDist().inv_cdf(_PASSES_PER_CODE / self._code_size)
        self.level = z_score * math.sqrt(self.n_blocks)
        self._seed = seed
        self.n_codes = math.ceil(
            math.log(miss) / math.log(1 - self._meeting_rate(threshold))
        )

    def _meeting_rate(self, cosine: float) -> float:
        shape = (2, _TRIALS, self.n_blocks, _WORDS_PER_BLOCK)
        left, noise = np.random.default_rng(self._seed).standard_normal(shape)
        right = cosine * left + math.sqrt(1 - cosine**2) * noise
        decoded = [
            set(zip(*list_decode(side, self.level), strict=True))
            for side in (left, right)
        ]
        n_collisions = len({trial for trial, _ in decoded[0] & decoded[1]})
        if n_collisions < _TRIALS / 100:
            raise ValueError(
                "The threshold is too low for a search for near duplicates."
            )
        return n_collisions / _TRIALS

    def words(self, dimension: int) -> np.ndarray:
        """Generate the random codewords, with shape (codes, blocks, codewords, dimension)."""
        shape = (self.n_codes, self.n_blocks, _WORDS_PER_BLOCK, dimension)
        return np.random.default_rng([self._seed, dimension]).standard_normal(
            shape, np.float32
        )

    def passed(self, unit_vectors: np.ndarray) -> Iterator[np.ndarray]:
        """For each unit vector, yield the IDs of all filters it passes."""
        codebooks = self.words(unit_vectors.shape[1]).reshape(
            self.n_codes, -1, unit_vectors.shape[1]
        )
        for start in range(0, len(unit_vectors), _VECTORS_PER_PRODUCT):
            batch = unit_vectors[start : start + _VECTORS_PER_PRODUCT].astype(
                np.float32
            )
            batch_vector_idx, batch_filter_ids = [], []
            for code_idx, codewords in enumerate(codebooks):
                dot_products = (batch @ codewords.T).reshape(
                    len(batch), self.n_blocks, -1
                )
                vector_idx, filter_ids = list_decode(dot_products, self.level)
                batch_vector_idx.append(vector_idx)
                batch_filter_ids.append(code_idx * self._code_size + filter_ids)
            batch_vector_idx = np.concatenate(batch_vector_idx)
            batch_filter_ids = np.concatenate(batch_filter_ids)
            end_offsets = np.cumsum(np.bincount(batch_vector_idx, minlength=len(batch)))
            yield from np.split(
                batch_filter_ids[np.argsort(batch_vector_idx, kind="stable")],
                end_offsets[:-1],
            )


def _units(rows: list[tuple]) -> np.ndarray:
    """L2-normalize the rows' embeddings, rescaling first to avoid overflow on extreme values."""
    vectors = np.stack([row.embedding for row in rows]).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _with_filter_buckets(nodes: DataFrame, filters: CapFilters) -> DataFrame:
    def assign_buckets(rows: Iterator[tuple]) -> Iterator[tuple]:
        for batch in batch_rows(rows):
            rows_by_dimension = defaultdict(list)
            for row in batch:
                rows_by_dimension[row.n_values].append(row)
            for group in rows_by_dimension.values():
                for row, filter_ids in zip(
                    group, filters.passed(_units(group)), strict=True
                ):
                    yield *row, filter_ids

    output_schema = {
        **get_arrow_types(nodes, *nodes.columns),
        "buckets": pa.list_(pa.int64()),
    }
    return map_rows(nodes, assign_buckets, output_schema)


def cluster_embeddings(
    embeddings: DataFrame,
    *,
    threshold: float = 0.98,
    miss: float = 1e-4,
    block_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Cluster the rows within each ``label`` by the cosine similarity of their ``embedding``.

    Two rows are linked if their similarity is at least ``threshold``. Each output row has
    ``vec_id``, ``n_links``, ``component_id`` (the smallest ID in its connected component) and
    ``kept`` (whether that is the row's own ID). Similarities are exact in double precision, so
    there are no false positives. The false-negative rate is about ``miss`` at the threshold and
    much lower above it. ``block_rows`` limits how many rows a task compares at once and does not
    affect the result.

    A row has no links if its label is null, or if its vector is null, empty, all zeros or contains
    a null or non-finite value. Vectors of different dimensions are never linked. Identical vectors
    are deduplicated before comparison, and duplicate rows are linked to each other. A null ID is
    kept only if its component has no other ID. Empty input produces empty output, and other columns
    are ignored.
    """
    if not (0 < threshold <= 1 and 0 < miss < 1):
        raise ValueError("threshold and miss must lie between 0 and 1.")
    is_valid = """label IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> abs(x) < double('inf'))"""
    hash_exprs = (
        f"lpad(hex(xxhash64({salt}, label, embedding)), 16, '0')" for salt in (0, 1)
    )
    node_expr = f"IF({is_valid}, unhex(concat({', '.join(hash_exprs)})), NULL) AS node"
    rows = embeddings.selectExpr("vec_id AS id", "label", "embedding", node_expr)

    metadata_aggs = (
        "count(*) AS n_copies",
        "min(id) AS first_id",
        "first(label) AS label",
    )
    vector_aggs = (
        "first(embedding) AS embedding",
        "first(size(embedding)) AS n_values",
    )
    distinct_vectors = (
        rows.filter("node IS NOT NULL")
        .groupBy("node")
        .agg(*exprs(*metadata_aggs, *vector_aggs))
    )
    max_rows_per_label = (
        embeddings.groupBy("label").count().agg(F.max("count")).first()[0]
    )
    filters = CapFilters(max_rows_per_label or 0, threshold, miss, seed)
    nodes = materialize(
        _with_filter_buckets(
            repartition_for_compute(distinct_vectors, ["node"]), filters
        )
    )

    def find_links(tile: Tile) -> Iterator[tuple]:
        unit_vectors = _units(tile.members)
        return tile.links(
            (unit_vectors[tile.left] @ unit_vectors[tile.right].T >= threshold)
            & tile.own_pairs()
        )

    assignments = assign_tiles(nodes, block_rows, ["label", "n_values"])
    links = map_tiles(
        assignments.select(
            *TILE_ASSIGNMENT_COLUMNS, "n_copies", "buckets", "embedding"
        ),
        find_links,
        LINK_COLUMNS,
    )
    return with_cluster_ids(rows.select("id", "node"), nodes, links).selectExpr(
        "id AS vec_id", "n_links", "class_id AS component_id", "id <=> class_id AS kept"
    )
