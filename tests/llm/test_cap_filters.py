"""Tests that spherical cap filters find the same similar pairs as a brute-force comparison."""

import itertools

import numpy as np
import pytest

from stitchcast.llm import queries
from stitchcast.llm.cap_filters import CapFilters, cluster_embeddings, list_decode
from tests.llm.corpus import collect_multiset, classes, table

EMBEDDINGS_SCHEMA = (
    "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT, node STRING, kept STRING"
)


def _l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _vectors_at_cosine(rng, unit_vectors, cosine):
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = _l2_normalize(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def _brute_force_clusters(rows):
    vectors = [np.array(vector or [0], float) for _, vector, _ in rows]
    normalized = [
        _l2_normalize(v / abs(v).max()) if np.isfinite(v).all() and v.any() else None
        for v in vectors
    ]

    def are_similar(a, b):
        comparable = (
            normalized[a] is not None
            and normalized[b] is not None
            and len(normalized[a]) == len(normalized[b])
        )
        return (
            comparable
            and rows[a][2] == rows[b][2] is not None
            and normalized[a] @ normalized[b] >= 0.98
        )

    return classes([row[0] for row in rows], are_similar)


def _create_embeddings_df(spark, rows):
    return spark.createDataFrame(
        [(*row, "other", "other") for row in rows], EMBEDDINGS_SCHEMA
    )


def test_list_decode_returns_exactly_the_filters_meeting_threshold():
    products = np.random.default_rng(0).standard_normal((20, 3, 6))
    expected = {
        (vector_idx, filter_id)
        for vector_idx in range(20)
        for filter_id, codeword in enumerate(itertools.product(range(6), repeat=3))
        if products[vector_idx, range(3), codeword].sum() >= 3
    }
    assert set(zip(*list_decode(products, 3), strict=True)) == expected != set()


@pytest.mark.parametrize(
    ("dimension", "n_vectors"), [(8, 1000), (64, 1000), (300, 10**9)]
)
def test_collision_rate_is_high_at_threshold_and_low_for_random_pairs(
    dimension, n_vectors
):
    rng = np.random.default_rng(1)
    filters = CapFilters(n_vectors, 0.98, 1e-3, 0)
    unit_vectors = _l2_normalize(rng.standard_normal((1000, dimension)))
    left, right = (
        list(map(set, filters.passed(v)))
        for v in (unit_vectors, _vectors_at_cosine(rng, unit_vectors, 0.98))
    )
    assert sum(bool(a & b) for a, b in zip(left, right, strict=True)) >= 990
    assert sum(bool(a & b) for a, b in itertools.pairwise(left)) <= 50


@pytest.mark.parametrize("block_rows", [9, 1024])
def test_links_and_components_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(2)
    centre, *random_vectors = _l2_normalize(rng.standard_normal((60, 32)))
    chain = itertools.accumulate(
        random_vectors[:26], lambda vector, _: _vectors_at_cosine(rng, vector, 0.985)
    )
    cluster = [
        _vectors_at_cosine(rng, centre, 0.99) * rng.uniform(0.1, 9) for _ in range(40)
    ]
    below_threshold = [
        _vectors_at_cosine(rng, vector, 0.9799) for vector in random_vectors[30:]
    ]
    vectors = [
        vector.tolist()
        for vector in (*random_vectors, *chain, *cluster, *below_threshold)
    ]
    rows = [
        (int(n), vector, 1)
        for n, vector in zip(rng.permutation(500), vectors, strict=False)
    ]
    rows += [(600, vectors[5], 2), (601, vectors[5], None), (602, vectors[5], None)]
    rows += [
        (603, vectors[6], 1),
        (603, vectors[6], 1),
        (None, vectors[7], 1),
        (None, None, 1),
    ]
    edge_cases = [None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [1.0, np.inf]]
    edge_cases += [[1e300, 2e300], [1.0, 2.0]]
    rows += [(700 + n, vector, 1) for n, vector in enumerate(edge_cases * 2)]

    result = cluster_embeddings(
        _create_embeddings_df(spark, rows), miss=1e-6, block_rows=block_rows
    )
    assert collect_multiset(
        result, "vec_id", "component_id", "n_links"
    ) == _brute_force_clusters(rows)
    assert all(row.kept == (row.vec_id == row.component_id) for row in result.collect())


def test_empty_input(spark):
    assert cluster_embeddings(_create_embeddings_df(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample(spark, sample_dir):
    rows = [tuple(row.values()) for row in table(sample_dir, "embeddings")]
    result = queries.embedding_duplicates(spark, sample_dir)
    assert collect_multiset(
        result, "vec_id", "component_id", "n_links"
    ) == _brute_force_clusters(rows)
