"""Pack documents into training sequences that each follow the target source mixture.

Each source is a token queue scheduled by deficit round-robin (Shreedhar and Varghese, 1995). A
round allocates one sequence's worth of credit in the target proportions. Each queue then sends as
many whole packets as its credit covers and carries the remainder, its deficit, into the next round.
The output stream is split into sequences, so only the last one needs padding.

The number of tokens a queue has sent before any round depends only on its cumulative credit. A task
can therefore start at any queue offset with the exact deficits, without replaying earlier rounds.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc
from pyspark.sql.pandas.types import from_arrow_schema

from stitchcast.functions.expressions import RUNNING_FRAME, exprs, literals, over
from stitchcast.llm.columns import TEXT
from stitchcast.llm.mapping import batch_rows, map_rows, get_arrow_types
from stitchcast.llm.tokens import TOKEN_ID_DTYPE, ByteBpe
from stitchcast.partitioning import get_partition_count
from stitchcast.scratch import new_scratch_path

_MAX_OWN_QUEUES = 255
_ROUNDS_PER_BLOCK = 4096


class DeficitRoundRobin:
    """A deficit round-robin schedule for queues with the given token ``totals``.

    A queue whose quantum is below ``min_turn`` tokens accumulates credit and sends packets of that
    size; all others use a packet size of one token. When a queue is exhausted, its credit is
    redistributed to the others in proportion to their ``weights``.
    """

    def __init__(
        self,
        totals: Sequence[int],
        weights: Sequence[float],
        length: int,
        min_turn: int,
    ) -> None:
        self.length, self._min_turn = length, min_turn
        self._totals = np.array(totals, np.int64)
        self._weights = np.array(weights, float)
        has_small_quantum = length * self._weights < min_turn * self._weights.sum()
        self._packets = np.where(has_small_quantum, min_turn, 1)
        required_credit = -(-self._totals // self._packets) * self._packets
        # Virtual time is the credit per unit of weight. It advances faster as queues are exhausted.
        order = np.argsort(required_credit / self._weights, kind="stable")
        self._dry_at = (required_credit / self._weights)[order]
        self._spent = np.cumsum(required_credit[order]) - required_credit[order]
        self._weight_left = np.cumsum(self._weights[order][::-1])[::-1]

    def credit(self, rounds: np.ndarray) -> np.ndarray:
        """Return each queue's cumulative credit before each round. Unspent credit is its deficit."""
        virtual_time = (
            (rounds[:, None] * self.length - self._spent) / self._weight_left
        ).max(axis=1)
        return virtual_time[:, None] * self._weights

    def sent(self, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue has sent before each round."""
        usable_credit = np.floor(self.credit(rounds) / self._packets) * self._packets
        return np.minimum(usable_credit, self._totals).astype(np.int64)

    def turns(self, queue: int, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the queue and stream start offsets of the turns that cover ``[start, end)``."""
        step = self._min_turn
        sample_offsets = np.arange(start // step, end // step + 2) * step
        allocated = self._spent + self._dry_at * self._weight_left
        required_credit = np.interp(
            sample_offsets / self._weights[queue], [0, *self._dry_at], [0, *allocated]
        )
        estimated_rounds = np.unique((required_credit / self.length).astype(np.int64))
        rounds = np.unique(np.maximum(estimated_rounds[:, None] + (-1, 0, 1), 0))

        queue_offsets, stream_offsets = [], []
        for block in np.split(
            rounds, range(_ROUNDS_PER_BLOCK, len(rounds), _ROUNDS_PER_BLOCK)
        ):
            before = self.sent(block)
            after = self.sent(block + 1)
            overlaps = np.maximum(before[:, queue], start) < np.minimum(
                after[:, queue], end
            )
            queue_offsets.append(before[overlaps, queue])
            stream_offsets.append(
                after[overlaps, :queue].sum(axis=1)
                + before[overlaps, queue:].sum(axis=1)
            )
        return np.concatenate(queue_offsets), np.concatenate(stream_offsets)

    def place(
        self, queue: int, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split a queue range at ``boundaries`` and at every turn and sequence boundary.

        Return the split points in the queue and the stream offset of each resulting piece.
        """
        queue_offsets, stream_offsets = self.turns(queue, boundaries[0], boundaries[-1])
        splits = np.union1d(boundaries, queue_offsets[1:])
        while True:
            turn_indices = np.searchsorted(queue_offsets, splits[:-1], "right") - 1
            piece_offsets = (
                stream_offsets[turn_indices] + splits[:-1] - queue_offsets[turn_indices]
            )
            remaining_capacity = self.length - piece_offsets % self.length
            overflows = np.diff(splits) > remaining_capacity
            if not overflows.any():
                return splits, piece_offsets
            splits = np.union1d(splits, (splits[:-1] + remaining_capacity)[overflows])


def _encode_to_storage(
    documents: DataFrame, bpe: ByteBpe, end_id: int, storage_dtype: np.dtype
) -> DataFrame:
    """Tokenize each text once into shared storage, with ``turn_order`` as its queue sort key."""

    def encode(rows: Iterator[tuple]) -> Iterator[tuple]:
        end_bytes = np.array([end_id], storage_dtype).tobytes()
        for batch in batch_rows(rows):
            for row, ids in zip(
                batch, bpe.encode_all([row.text for row in batch]), strict=True
            ):
                yield *row[:-1], len(ids) + 1, ids.astype(
                    storage_dtype
                ).tobytes() + end_bytes

    texts = documents.selectExpr(
        "doc_id",
        "source",
        "xxhash64(doc_id, source, text) AS turn_order",
        f"{TEXT} AS text",
    )
    passthrough_types = get_arrow_types(texts, *texts.columns[:-1])
    encoded_df = map_rows(
        texts,
        encode,
        {**passthrough_types, "doc_tokens": pa.int64(), "ids": pa.binary()},
    )
    folder = new_scratch_path(documents.sparkSession, "tokens")
    encoded_df.write.parquet(folder, compression="zstd")
    return documents.sparkSession.read.schema(encoded_df.schema).parquet(folder)


def _plan_queues(
    encoded_df: DataFrame, shares: Mapping[str, float] | None
) -> tuple[list[str], list[int], list[float]]:
    """Return the sources of queues 1 and up, and the token totals and weights of all queues.

    Queue 0 holds every source without a dedicated queue.
    """
    token_counts = encoded_df.groupBy(col("source").cast("string")).agg(
        F.sum("doc_tokens").alias("n")
    )
    eligible_df = (
        token_counts.where(col("source").isin(*shares))
        if shares
        else token_counts.dropna()
    )
    top_sources = eligible_df.orderBy(desc("n"), "source").take(
        len(shares) if shares else _MAX_OWN_QUEUES
    )
    total_tokens = encoded_df.agg(F.sum("doc_tokens")).first()[0] or 0
    sources = [row.source for row in top_sources]
    totals = [row.n for row in top_sources]
    totals = [total_tokens - sum(totals), *totals]
    weights = (
        [1 - sum(shares.values()), *map(shares.get, sources)] if shares else totals
    )
    return sources, totals, [max(weight, 1e-12) for weight in weights]


def _with_queue_positions(queued_df: DataFrame) -> DataFrame:
    """Add each document's queue ``position``, using a prefix sum over ``turn_order`` buckets."""
    bucket_bits = (4 * get_partition_count(queued_df.sparkSession)).bit_length()
    keys = ["queue", "stretch"]
    bucketed_df = queued_df.selectExpr(
        "*", f"shiftright(turn_order, {64 - bucket_bits}) AS stretch"
    )
    bucket_offsets = (
        bucketed_df.groupBy(*keys)
        .agg(*exprs("sum(doc_tokens) AS n"))
        .selectExpr(
            *keys,
            f"sum(n) {over(['queue'], 'stretch', RUNNING_FRAME)} - n AS stretch_start",
        )
    )
    running_total = f"sum(doc_tokens) {over(keys, 'turn_order, doc_id', RUNNING_FRAME)}"
    return bucketed_df.join(bucket_offsets.hint("shuffle_hash"), keys).selectExpr(
        *queued_df.columns, f"stretch_start + {running_total} - doc_tokens AS position"
    )


def _build_piece_columns(
    documents: pa.RecordBatch, schedule: DeficitRoundRobin, storage_dtype: np.dtype
) -> list:
    """Split consecutive documents from one queue into pieces and return the output columns."""
    positions = documents["position"].to_numpy()
    token_counts = documents["doc_tokens"].to_numpy()
    boundaries = np.append(positions, positions[-1] + token_counts[-1])
    splits, piece_offsets = schedule.place(documents["queue"][0].as_py(), boundaries)
    doc_indices = np.searchsorted(positions, splits[:-1], "right") - 1
    ids = np.frombuffer(b"".join(documents["ids"].to_pylist()), storage_dtype).astype(
        TOKEN_ID_DTYPE
    )
    buffers = [
        None,
        pa.py_buffer((splits - splits[0]) * TOKEN_ID_DTYPE.itemsize),
        pa.py_buffer(ids),
    ]
    return [
        documents["doc_id"].take(doc_indices),
        documents["source"].take(doc_indices),
        splits[:-1] - positions[doc_indices],
        np.diff(splits),
        token_counts[doc_indices],
        *np.divmod(piece_offsets, schedule.length),
        pa.Array.from_buffers(pa.large_binary(), len(doc_indices), buffers).cast(
            pa.binary()
        ),
    ]


def pack_mixture(
    documents: DataFrame,
    bpe: ByteBpe,
    *,
    end_id: int,
    length: int = 2048,
    shares: Mapping[str, float] | None = None,
    min_turn: int = 16,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the tokens into sequence pieces.

    Each piece has its document's ``doc_id``, ``source`` and ``doc_tokens``, its ``start`` and
    ``length`` within the document, its ``sequence_id`` and ``offset``, and its binary ``ids``.
    Every token belongs to one piece, and all sequences but the last have exactly ``length`` tokens.

    ``shares`` are the target proportions by source; unlisted sources share the remainder up to 1.
    By default, sources are weighted by token count, so none is exhausted before the final sequence;
    null sources and all but the 255 largest are then treated as one. A source too small to get
    ``min_turn`` tokens in every sequence gets that many in fewer sequences, to limit fragmentation.

    Queue order is pseudo-random and depends only on the row contents. Null or empty text encodes to
    just ``end_id``, and a long text spans as many sequences as needed. Duplicate rows are each
    packed once, and null document IDs are treated like any other. Empty input produces empty
    output. Other columns are ignored.
    """
    if not 1 <= min_turn <= length:
        raise ValueError("min_turn must lie between 1 and the length of a sequence.")
    if shares and (min(shares.values()) <= 0 or sum(shares.values()) > 1 + 1e-9):
        raise ValueError("shares must be positive and add up to at most 1.")
    storage_dtype = (
        np.dtype("<u2") if max(bpe.size - 1, end_id) < 2**16 else TOKEN_ID_DTYPE
    )
    encoded_df = _encode_to_storage(documents, bpe, end_id, storage_dtype)
    sources, totals, weights = _plan_queues(encoded_df, shares)
    schedule = DeficitRoundRobin(totals, weights, length, min_turn)

    sources_expr = f"CAST(array({literals(sources)}) AS ARRAY<STRING>)"
    queue_expr = f"coalesce(array_position({sources_expr}, string(source)), 0) AS queue"
    int_fields = dict.fromkeys(
        ["start", "length", "doc_tokens", "sequence_id", "offset"], pa.int64()
    )
    schema = pa.schema(
        {
            **get_arrow_types(encoded_df, "doc_id", "source"),
            **int_fields,
            "ids": pa.binary(),
        }
    )

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            has_gap = np.diff(batch["position"]) != batch["doc_tokens"].to_numpy()[:-1]
            run_starts = np.flatnonzero(has_gap | (np.diff(batch["queue"]) != 0)) + 1
            for start, end in pairwise([0, *run_starts.tolist(), len(batch)]):
                yield pa.record_batch(
                    _build_piece_columns(batch[start:end], schedule, storage_dtype),
                    schema=schema,
                )

    return _with_queue_positions(encoded_df.selectExpr("*", queue_expr)).mapInArrow(
        split_documents, from_arrow_schema(schema)
    )


def assemble_sequences(
    pieces: DataFrame, *, pad_id: int, length: int = 2048
) -> DataFrame:
    """Return one row per ``sequence_id`` with padded ``ids``, ``n_tokens`` and piece ``offsets``."""
    padding = f"unhex(repeat('{np.array([pad_id], TOKEN_ID_DTYPE).tobytes().hex()}', int({length} - n_tokens)))"
    concatenated_ids = "aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids))"
    sequences = pieces.groupBy("sequence_id").agg(
        *exprs(
            "sort_array(collect_list(struct(offset, ids))) AS parts",
            "sum(length) AS n_tokens",
        )
    )
    return sequences.selectExpr(
        "sequence_id",
        f"concat({concatenated_ids}, {padding}) AS ids",
        "n_tokens",
        "parts.offset AS offsets",
    )
