"""Tests that the Jaccard join finds the same near-duplicates as a brute-force comparison."""

import random

import numpy as np
import pytest

from stitchcast.llm import queries
from stitchcast.llm.components import find_component_roots
from stitchcast.llm.jaccard import (
    BayesianMinHash,
    JaccardJoinConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
    posterior_tail_probability,
)
from tests.llm.corpus import (
    collect_multiset,
    classes,
    documents,
    edge_case_rows,
    table,
    words,
)


def _brute_force_clusters(rows, n_words=5, threshold=0.8):
    tokenized = [(text or "").lower().encode().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(tokens[i : i + n_words])
            for i in range(max(len(tokens) - n_words, 0) + 1)
        }
        - {()}
        for tokens in tokenized
    ]

    def are_similar(a, b):
        intersection = shingle_sets[a] & shingle_sets[b]
        return (
            intersection
            and len(intersection) / len(shingle_sets[a] | shingle_sets[b]) >= threshold
        )

    return classes([doc_id for doc_id, _ in rows], are_similar)


def _make_corpus():
    rng = random.Random(1)
    base_doc = words(200, 1)
    long_doc = words(400, 2)
    edited_docs = [
        [word if rng.random() > 0.012 else "x" for word in base_doc] for _ in range(60)
    ]
    chain_docs = [long_doc[i : i + 100] for i in range(0, 300, 8)]
    boundary_doc = words(104, 3)
    shared_prefix_docs = [words(40, 4) + words(30, 100 + n) for n in range(30)]
    docs = [
        *edited_docs,
        *chain_docs,
        boundary_doc,
        boundary_doc[:84],
        boundary_doc[21:],
        *shared_prefix_docs,
        *[["Two", "words"]] * 9,
    ]
    texts = [*map(" ".join, docs), "TWO\n words", "two other words"]
    return [
        *zip(rng.sample(range(1000), len(texts)), texts, strict=True),
        *edge_case_rows(),
    ]


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoinConfig(),
        JaccardJoinConfig(block_rows=7, max_bands=64),
        JaccardJoinConfig(n_words=2, threshold=0.4),
    ],
)
def test_clusters_and_links_match_brute_force(spark, join):
    rows = _make_corpus()
    expected = _brute_force_clusters(rows, join.n_words, join.threshold)
    assert (
        collect_multiset(cluster_near_duplicates(documents(spark, rows), join))
        == expected
    )


def test_keeps_one_row_per_cluster(spark):
    rows = _make_corpus()
    df = documents(spark, rows)
    deduped_df = drop_near_duplicates(df)
    expected_ids = [
        doc_id
        for doc_id, root_id, _ in _brute_force_clusters(rows).elements()
        if doc_id == root_id
    ]
    for duplicate_or_blank_id in (9005, 9000, 9001, 9002):
        expected_ids.remove(duplicate_or_blank_id)
    assert deduped_df.dtypes == df.dtypes and collect_multiset(
        deduped_df
    ) <= collect_multiset(df)
    assert sorted((row.doc_id for row in deduped_df.collect()), key=str) == sorted(
        expected_ids, key=str
    )


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_posterior_matches_beta_tail_probability():
    grid = np.linspace(0, 1, 200_001)
    density = grid**20 * (1 - grid) ** 12
    tail = density[grid >= 0.8].sum() / density.sum()
    assert posterior_tail_probability(20, 32, 0.8) == pytest.approx(tail, rel=1e-3)


@pytest.mark.parametrize(("n_shared", "n_surviving"), [(800, 300), (300, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    n_shared, n_surviving
):
    minhash = BayesianMinHash(JaccardJoinConfig())
    n_exclusive = (1000 - n_shared) // 2
    unions = np.random.default_rng(5).integers(2**64, size=(300, 1000), dtype=np.uint64)
    signatures = np.stack(
        [*map(minhash.signature, [*unions[:, n_exclusive:], *unions[:, :-n_exclusive]])]
    )
    assert (
        len(minhash.survivors(signatures, np.arange(300), np.arange(300, 600)))
        == n_surviving
    )


def test_finds_component_roots_for_chain_and_hub_graphs(spark):
    chain = random.Random(2).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((5000, n) for n in range(1000, 3000)),
        (7, 7),
    ]
    roots = dict(
        find_component_roots(
            spark.createDataFrame(edges, "node INT, other INT")
        ).collect()
    )
    expected_hub_roots = dict.fromkeys([*range(1001, 3000), 5000], 1000)
    assert roots == dict.fromkeys(range(1, 300), 0) | expected_hub_roots


def test_query_matches_brute_force_on_sample(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in table(sample_dir)]
    assert collect_multiset(
        queries.near_duplicate_classes(spark, sample_dir).drop("kept")
    ) == _brute_force_clusters(rows)
