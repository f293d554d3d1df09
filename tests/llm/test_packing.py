"""Tests that packing preserves all tokens, fills sequences, and follows deficit round-robin."""

import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stitchcast.llm import queries
from stitchcast.llm.packing import DeficitRoundRobin, assemble_sequences, pack_mixture
from stitchcast.llm.tokens import TOKEN_ID_DTYPE
from tests.llm.corpus import (
    collect_multiset,
    documents,
    library_ids,
    edge_case_rows,
    generate_text_lines,
    table,
)


def _get_queue_assignments(schedule, totals, chunk_size):
    """Return the queue for each stream position, scheduling in chunks to simulate many tasks."""
    queue_by_position = {}
    for queue, total in enumerate(totals):
        for start in range(0, total, chunk_size):
            boundaries, positions = schedule.place(
                queue, np.array([start, min(start + chunk_size, total)])
            )
            for position, size in zip(positions, np.diff(boundaries), strict=True):
                assert (
                    position // schedule.length
                    == (position + size - 1) // schedule.length
                )
                queue_by_position |= dict.fromkeys(
                    range(position, position + size), queue
                )
    return [queue_by_position[position] for position in range(sum(totals))]


def _sequence_lengths(pieces):
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return [lengths[sequence_id] for sequence_id in range(len(lengths))]


def test_schedule_matches_sequential_deficit_round_robin():
    weights = [1, 3, 5, 23]
    length = 40
    packet_sizes = [4, 4, 1, 1]
    totals = [40 * weight for weight in weights]
    remaining = list(totals)
    deficits = [0] * 4
    expected = []
    while any(remaining):
        for queue, (weight, packet_size) in enumerate(
            zip(weights, packet_sizes, strict=True)
        ):
            deficits[queue] += Fraction(length * weight, sum(weights))
            while remaining[queue] and deficits[queue] >= packet_size:
                expected += [queue] * packet_size
                remaining[queue] -= packet_size
                deficits[queue] -= packet_size
    assert (
        _get_queue_assignments(DeficitRoundRobin(totals, weights, length, 4), totals, 7)
        == expected
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.tuples(st.integers(0, 300), st.floats(1e-12, 1)), min_size=1, max_size=6
    ),
    st.integers(8, 50),
    st.integers(1, 8),
)
def test_schedule_is_contiguous_and_independent_of_task_boundaries(
    queues, length, min_quantum
):
    totals, weights = zip(*queues, strict=True)
    schedule = DeficitRoundRobin(totals, weights, length, min_quantum)
    assert _get_queue_assignments(schedule, totals, 13) == _get_queue_assignments(
        schedule, totals, 1000
    )


def test_packs_edge_case_rows_without_token_loss(spark, bpe):
    rows = [
        (*row, "en", [None, "it's", "b"][i % 3])
        for i, row in enumerate(edge_case_rows())
    ]
    packed_df = pack_mixture(documents(spark, rows), bpe, end_id=70_000, length=256)
    pieces = packed_df.collect()
    *full_lengths, last_length = _sequence_lengths(pieces)
    assert set(full_lengths) == {256} and 0 < last_length <= 256
    packed_tokens = Counter(
        (piece.doc_id, piece.source, piece.doc_tokens, piece.start + i, token)
        for piece in pieces
        for i, token in enumerate(np.frombuffer(piece.ids, TOKEN_ID_DTYPE).tolist())
    )
    encoded = [
        (doc_id, source, [*library_ids(text), 70_000])
        for doc_id, text, _, source in rows
    ]
    assert packed_tokens == Counter(
        (*doc_key, len(ids), *item)
        for *doc_key, ids in encoded
        for item in enumerate(ids)
    )

    last_sequence = max(assemble_sequences(packed_df, pad_id=9, length=256).collect())
    last_pieces = sorted(
        (p.offset, p.ids) for p in pieces if p.sequence_id == last_sequence.sequence_id
    )
    assert last_sequence.ids == b"".join(
        ids for _, ids in last_pieces
    ) + b"\x09\0\0\0" * (256 - last_length)
    assert last_sequence.offsets == [offset for offset, _ in last_pieces]


def test_sequences_match_target_mixture_regardless_of_partitioning(spark, bpe):
    rows = [(n, generate_text_lines(100, n), "en", "abc"[n % 3]) for n in range(150)]
    options = {"end_id": 1, "length": 200, "shares": {"a": 0.613, "b": 0.25}}
    packed_df = pack_mixture(documents(spark, rows), bpe, **options)
    mixtures = defaultdict(Counter)
    for piece in packed_df.collect():
        mixtures[piece.sequence_id][piece.source] += piece.length
    n_with_all_sources = max(
        sequence_id for sequence_id, mixture in mixtures.items() if mixture["a"]
    )
    for source, target in {"a": 122.6, "b": 50, "c": 27.4}.items():
        counts = [
            mixtures[sequence_id][source] for sequence_id in range(n_with_all_sources)
        ]
        assert (
            np.abs(
                np.cumsum(counts) - target * np.arange(1, n_with_all_sources + 1)
            ).max()
            <= 3
        )
    assert mixtures[n_with_all_sources + 2]["b"] == pytest.approx(
        200 * 0.25 / 0.387, abs=3
    )

    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "37")
    assert collect_multiset(
        pack_mixture(documents(session, rows[::-1]), bpe, **options)
    ) == collect_multiset(packed_df)


def test_more_sources_than_queues_and_empty_input(spark, bpe):
    many_sources_df = documents(
        spark, [(n, "a few words", "en", f"site {n}") for n in range(300)]
    )
    assert _sequence_lengths(
        pack_mixture(many_sources_df, bpe, end_id=1).collect()
    ) == [1200]
    assert pack_mixture(documents(spark, []), bpe, end_id=1).collect() == []


def test_query_packs_every_sample_document(spark, sample_dir):
    ids_by_doc = {
        row["doc_id"]: [*library_ids(row["text"]), 1] for row in table(sample_dir)
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    token_counts = Counter()
    for doc_id, start, length, crc, doc_tokens, *_ in sorted(pieces):
        assert (start, doc_tokens) == (token_counts[doc_id], len(ids_by_doc[doc_id]))
        assert crc == zlib.crc32(
            np.array(ids_by_doc[doc_id][start : start + length], TOKEN_ID_DTYPE)
        )
        token_counts[doc_id] += length
    assert token_counts == {
        doc_id: len(tokens) for doc_id, tokens in ids_by_doc.items()
    }
    assert set(_sequence_lengths(pieces)[:-1]) == {2048}
