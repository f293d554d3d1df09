"""Document self-join on the Jaccard similarity of word n-grams.

Candidate pairs share at least one MinHash band. Their MinHash values are then compared in small
batches, and a pair is pruned as soon as the posterior probability that it reaches the threshold
falls below a tolerance (BayesLSH-Lite: Satuluri and Parthasarathy, VLDB 2012). Only the remaining
candidates are joined back to their texts and verified with their exact similarity.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from stitchcast.functions.expressions import exprs
from stitchcast.llm.columns import ROW_KEY, TEXT, pack_columns, unpack_columns
from stitchcast.llm.components import find_component_roots, with_cluster_ids
from stitchcast.llm.mapping import map_rows, get_arrow_types
from stitchcast.llm.tiles import (
    LINK_COLUMNS,
    TILE_ASSIGNMENT_COLUMNS,
    Tile,
    has_skewed_buckets,
    map_tiles,
    assign_tiles,
    assign_prepass_tiles,
)
from stitchcast.partitioning import prevent_broadcast, top_n_per_key
from stitchcast.scratch import materialize

_BAND_BITS = 56
_HASHES_PER_ROUND = 16
_SHINGLES_PER_BLOCK = 4096
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Settings for linking texts whose shingles have a Jaccard similarity of at least ``threshold``.

    ``n_words`` is the shingle size. There are no false positives. The false-negative rate is on the
    order of ``tolerance`` at the threshold and much lower above it. A larger ``max_bands`` allows
    longer bands, which cost more per text but produce fewer candidates from shared boilerplate.
    ``block_rows`` limits how many rows a task compares at once and does not affect the result.
    """

    n_words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-6
    max_bands: int = 32
    block_rows: int = 1024
    seed: int = 0


_DEFAULT_JOIN_CONFIG = JaccardJoinConfig()


def hash_shingles(text: str, n_words: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of the text's distinct lowercase word n-grams.

    A text with fewer than ``n_words`` words has one shingle, and a text with no words has none.
    """
    words = text.lower().encode().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    shingle_size = min(n_words, len(words))
    shingles = word_hashes[: len(words) - shingle_size + 1]
    for offset in range(1, shingle_size):
        shingles = (
            shingles * _ODD_MULTIPLIER + word_hashes[offset : offset + len(shingles)]
        )
    shingles = np.sort(shingles)
    return np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])


def posterior_tail_probability(
    n_matches: int, n_compared: int, threshold: float
) -> float:
    """Return P(similarity >= threshold) when ``n_matches`` of ``n_compared`` MinHash values match.

    Assumes a uniform prior, so the posterior is a beta distribution whose tail is a binomial sum.
    """
    n = n_compared + 1
    terms = range(n_matches + 1)
    return sum(
        math.comb(n, k) * threshold**k * (1 - threshold) ** (n - k) for k in terms
    )


class BayesianMinHash:
    """Banded MinHash signatures with Bayesian pruning of candidate pairs.

    The number of bands is chosen so that a pair exactly at ``threshold`` shares no band with
    probability below ``tolerance``. Each band is packed into one 64-bit integer: the band index,
    followed by its truncated hash values.
    """

    def __init__(self, config: JaccardJoinConfig) -> None:
        threshold = config.threshold
        tolerance = config.tolerance
        if not (0 < threshold <= 1 and 0 < tolerance < 1):
            raise ValueError("threshold and tolerance must lie between 0 and 1.")
        for rows_per_band in range(7, 0, -1):
            band_miss_rate = max(1 - threshold**rows_per_band, tolerance)
            n_bands = math.ceil(math.log(tolerance) / math.log(band_miss_rate))
            if n_bands <= config.max_bands:
                break
        if n_bands >= 2 ** (63 - _BAND_BITS):
            raise ValueError("The threshold is too low for this tolerance.")
        bits_per_hash = min(16, _BAND_BITS // rows_per_band)
        self._mask = 2**bits_per_hash - 1
        self._shifts = bits_per_hash * np.arange(rows_per_band)
        self._band_numbers = np.arange(n_bands) << _BAND_BITS
        rng = np.random.default_rng(config.seed)
        self._multipliers = (
            rng.integers(2**32, size=(n_bands * rows_per_band, 1), dtype=np.uint32) | 1
        )

        prefix_lengths = [
            *range(_HASHES_PER_ROUND, n_bands * rows_per_band, _HASHES_PER_ROUND),
            n_bands * rows_per_band,
        ]
        self.min_matches = {
            n: next(
                (
                    m
                    for m in range(n)
                    if posterior_tail_probability(m, n, threshold) >= tolerance
                ),
                n,
            )
            for n in prefix_lengths
        }

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the banded MinHash signature of a non-empty set of shingle hashes."""
        hashes32 = (shingles >> 32).astype(np.uint32)
        block_starts = range(0, len(hashes32), _SHINGLES_PER_BLOCK)
        minima = [
            (self._multipliers * hashes32[start:][:_SHINGLES_PER_BLOCK]).min(1)
            for start in block_starts
        ]
        mixed = (np.minimum.reduce(minima) * _ODD_MULTIPLIER) >> 48
        minhashes = mixed.astype(np.int64).reshape(-1, len(self._shifts)) & self._mask
        return (minhashes << self._shifts).sum(axis=1) + self._band_numbers

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the signature pairs that pass every pruning round."""
        minhashes = (signatures[:, :, None] >> self._shifts) & self._mask
        minhashes = minhashes.astype(np.uint16).reshape(len(signatures), -1)
        active_idx = np.arange(len(left))
        n_matches = 0
        start = 0
        for end, n_required in self.min_matches.items():
            batch = minhashes[:, start:end]
            n_matches = n_matches + (
                batch[left[active_idx]] == batch[right[active_idx]]
            ).sum(axis=1)
            active_idx = active_idx[n_matches >= n_required]
            n_matches = n_matches[n_matches >= n_required]
            start = end
            if not len(active_idx):
                break
        return active_idx


def _compute_signatures(
    documents: DataFrame, minhash: BayesianMinHash, n_words: int
) -> DataFrame:
    """Compute each row's MinHash signature and ``node``, a 128-bit digest of its shingle set."""

    def compute_sketches(rows: Iterator[tuple]) -> Iterator[tuple]:
        for row_key, text in rows:
            shingles = hash_shingles(text, n_words)
            if len(shingles):
                yield row_key, xxhash.xxh3_128_digest(shingles), len(
                    shingles
                ), minhash.signature(shingles)
            else:
                yield row_key, None, 0, None

    texts = documents.selectExpr(f"{ROW_KEY} AS row_key", f"{TEXT} AS text")
    sketch_schema = {
        "node": pa.binary(),
        "n_values": pa.int32(),
        "buckets": pa.list_(pa.int64()),
    }
    return map_rows(
        texts, compute_sketches, {**get_arrow_types(texts, "row_key"), **sketch_schema}
    )


def _prune_candidates(
    assignments: DataFrame,
    minhash: BayesianMinHash,
    get_pair_mask: Callable[[Tile], np.ndarray],
) -> DataFrame:
    """Return the tile assignments that still have a candidate pair after pruning.

    Left-side rows store their remaining candidates in the ``partners`` bitmap.
    """

    def prune_tile(tile: Tile) -> Iterator[tuple]:
        pair_mask = get_pair_mask(tile)
        row_idx, col_idx = np.nonzero(pair_mask)
        signatures = np.stack([member.buckets for member in tile.members])
        candidate_idx = minhash.survivors(
            signatures, tile.left[row_idx], tile.right[col_idx]
        )
        candidate_mask = np.zeros_like(pair_mask)
        candidate_mask[row_idx[candidate_idx], col_idx[candidate_idx]] = True

        has_candidate = np.zeros(len(tile.members), bool)
        has_candidate[tile.left] |= candidate_mask.any(axis=1)
        has_candidate[tile.right] |= candidate_mask.any(axis=0)
        bitmaps = map(
            bytes, np.packbits(candidate_mask[:, has_candidate[tile.right]], axis=1)
        )
        partners = dict(zip(tile.left, bitmaps, strict=True))
        for i in np.flatnonzero(has_candidate):
            member = tile.members[i]
            yield member.bucket, member.tile, member.side, member.node, member.n_copies, partners.get(
                i
            )

    output_schema = {
        **TILE_ASSIGNMENT_COLUMNS,
        "n_copies": pa.int64(),
        "partners": pa.binary(),
    }
    return map_tiles(
        assignments.select(*TILE_ASSIGNMENT_COLUMNS, "n_copies", "buckets"),
        prune_tile,
        output_schema,
    )


def _verify_candidates(
    assignments: DataFrame, threshold: float, n_words: int
) -> DataFrame:
    def verify_tile(tile: Tile) -> Iterator[tuple]:
        bitmaps = np.stack(
            [np.frombuffer(tile.members[i].partners, np.uint8) for i in tile.left]
        )
        candidate_mask = np.unpackbits(bitmaps, axis=1, count=len(tile.right)).view(
            bool
        )
        shingle_sets = [hash_shingles(member.text, n_words) for member in tile.members]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        intersection_sizes = tile.overlaps(shingle_sets)
        similarity = intersection_sizes / (
            sizes[tile.left, None] + sizes[tile.right] - intersection_sizes
        )
        return tile.links(candidate_mask & (similarity >= threshold))

    return map_tiles(assignments, verify_tile, LINK_COLUMNS)


class _SketchedCorpus:
    """Documents and their MinHash sketches, deduplicated to one node per distinct shingle set."""

    def __init__(self, documents: DataFrame, config: JaccardJoinConfig) -> None:
        self._documents = documents
        self._join = config
        self._minhash = BayesianMinHash(config)
        self._sketches = materialize(
            _compute_signatures(documents, self._minhash, config.n_words)
        )
        aggs = exprs(
            "count(*) AS n_copies",
            "min(row_key.doc_id) AS first_id",
            "min(row_key) AS row_key",
            "first(n_values) AS n_values",
            "first(buckets) AS buckets",
        )
        non_empty_sketches = self._sketches.filter("node IS NOT NULL")
        self._nodes = materialize(non_empty_sketches.groupBy("node").agg(*aggs))

    def all_links(self) -> DataFrame:
        """Return all links, each counted once per endpoint."""
        return self._links(self._survivors(self._nodes))

    def connecting_links(self) -> DataFrame:
        """Return enough links to preserve the clusters, skipping most links within large ones."""
        if not has_skewed_buckets(self._nodes, self._join.block_rows):
            return self.all_links()
        assignments = assign_prepass_tiles(self._nodes, self._join.block_rows)
        prepass_candidates = materialize(
            _prune_candidates(assignments, self._minhash, Tile.all_pairs)
        )
        roots = find_component_roots(self._links(prepass_candidates))
        prepass_clusters = roots.selectExpr(
            "explode(array(node, root)) AS node", "root AS camp"
        ).distinct()
        nodes = materialize(
            self._nodes.join(prevent_broadcast(prepass_clusters), "node", "left")
        )
        prepass_links = prepass_clusters.selectExpr(
            "node", "camp AS other", "1L AS n_links"
        )
        return self._links(self._survivors(nodes)).unionByName(prepass_links)

    def classes(self, links: DataFrame) -> DataFrame:
        """Return ``id``, ``row_key``, ``node`` and the :func:`with_cluster_ids` columns per row."""
        rows = self._sketches.selectExpr("row_key.doc_id AS id", "row_key", "node")
        return with_cluster_ids(rows, self._nodes, links)

    def _survivors(self, nodes: DataFrame) -> DataFrame:
        assignments = assign_tiles(nodes, self._join.block_rows)
        return materialize(
            _prune_candidates(assignments, self._minhash, Tile.own_pairs)
        )

    def _links(self, candidates: DataFrame) -> DataFrame:
        candidate_nodes = self._nodes.join(
            prevent_broadcast(candidates), "node", "left_semi"
        )
        texts = (
            self._documents.selectExpr(f"{ROW_KEY} AS row_key", "text")
            .join(
                candidate_nodes.select("node", "row_key").hint("shuffle_hash"),
                "row_key",
            )
            .selectExpr("node", f"{TEXT} AS text")
            .dropDuplicates(["node"])
        )
        assignments = candidates.join(prevent_broadcast(texts), "node")
        return _verify_candidates(assignments, self._join.threshold, self._join.n_words)


def cluster_near_duplicates(
    documents: DataFrame, config: JaccardJoinConfig = _DEFAULT_JOIN_CONFIG
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id``, ``class_id`` and ``n_links`` per row.

    ``class_id`` is the smallest ID in the row's cluster, and ``n_links`` is its number of similar
    rows. Full texts are compared as shingle sets (see :func:`hash_shingles`), and the threshold is
    inclusive. Texts with identical sets are deduplicated before comparison. Because every link is
    counted, the cost of a group of near duplicates is quadratic in its size, but the work is
    distributed across all tasks.

    Null, empty and blank texts have no links. Each input row produces one output row, so duplicate
    rows are linked to each other. ``class_id`` is null only if the cluster has no non-null ID.
    Empty input produces empty output, and other columns are ignored.
    """
    corpus = _SketchedCorpus(documents, config)
    return corpus.classes(corpus.all_links()).selectExpr(
        "id AS doc_id", "class_id", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame, config: JaccardJoinConfig = _DEFAULT_JOIN_CONFIG
) -> DataFrame:
    """Keep exactly one row per :func:`cluster_near_duplicates` cluster, with all columns unchanged.

    The row with the smallest ``doc_id`` is kept, and ties are broken by row hash. Texts with no
    words, including nulls, form one additional cluster in which a null ID sorts first. Links are
    not counted, so texts in a large group are no longer compared once they are connected.
    """
    corpus = _SketchedCorpus(documents, config)
    min_id_rows = corpus.classes(corpus.connecting_links()).filter("id <=> class_id")
    representatives = min_id_rows.groupBy(*exprs("coalesce(root, node)")).agg(
        *exprs("min(row_key) AS row_key")
    )
    representative_keys = representatives.select("row_key").hint("shuffle_hash")
    rows = pack_columns(documents, row_key=ROW_KEY).join(
        representative_keys, "row_key", "left_semi"
    )
    return unpack_columns(
        top_n_per_key(rows, ["row_key"], "xxhash64(string(given))", 1)
    )
