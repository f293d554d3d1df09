"""BPE encoding by tree concatenation, and decoding.

A long text is recursively split in half, ignoring word boundaries, into short leaves that are
encoded in parallel tasks. Their token ids are then merged pairwise up the same tree. Ids near a
split may be wrong, so a window around each boundary is re-encoded and expanded until its prefix
matches the left side's ids and its suffix matches the right side's. Whether two adjacent tokens are
correct depends only on them and a few bytes of context, so the result is identical to encoding the
whole text at once.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, count, length

from stitchcast.llm.columns import TEXT
from stitchcast.llm.mapping import batch_rows, map_groups, map_rows, get_arrow_types
from stitchcast.llm.tokens import TOKEN_ID_DTYPE, ByteBpe
from stitchcast.partitioning import repartition_for_compute

# The pre-tokenizer looks at most four characters (up to four bytes each) ahead or behind.
_CONTEXT_BYTES = 16

_RESULT_COLUMNS = {"ids": pa.binary(), "text": pa.string()}


def split_into_leaves(text: str, leaf_chars: int) -> Iterator[str]:
    """Recursively split a text in half, yielding leaves of at most ``leaf_chars`` characters."""
    if len(text) <= leaf_chars:
        yield text
    else:
        yield from split_into_leaves(text[: len(text) // 2], leaf_chars)
        yield from split_into_leaves(text[len(text) // 2 :], leaf_chars)


def merge_token_ids(bpe: ByteBpe, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the token ids of two adjacent texts, re-encoding around the boundary."""
    margin = 2 * (_CONTEXT_BYTES + bpe.longest_special)
    n_left = n_right = 2 * margin
    while True:
        start = max(len(left) - n_left, 0)
        stop = min(n_right, len(right))
        while start > 0 and not bpe.starts_character(left[start]):
            start -= 1
        while stop < len(right) and not bpe.starts_character(right[stop]):
            stop += 1
        window = bpe.encode(bpe.decode(np.concatenate([left[start:], right[:stop]])))
        left_differs = start > 0 and not np.array_equal(
            window[:margin], left[start:][:margin]
        )
        right_differs = stop < len(right) and not np.array_equal(
            window[-margin:], right[:stop][-margin:]
        )
        if not (left_differs or right_differs):
            return np.concatenate([left[:start], window, right[stop:]])
        n_left = n_left * (1 + left_differs)
        n_right = n_right * (1 + right_differs)


def merge_leaf_ids(bpe: ByteBpe, leaves: list[np.ndarray]) -> np.ndarray:
    """Recursively merge the leaves' token ids into the encoding of the full text."""
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    return merge_token_ids(
        bpe, merge_leaf_ids(bpe, leaves[:middle]), merge_leaf_ids(bpe, leaves[middle:])
    )


def _build_result_row(bpe: ByteBpe, ids: np.ndarray, decode: bool) -> tuple:
    return (ids.tobytes(), bpe.decode(ids) if decode else None)


def _encode_rows(texts: DataFrame, bpe: ByteBpe, decode: bool) -> DataFrame:
    """Encode ``text``, which must be the last column, and replace it with ``_RESULT_COLUMNS``."""

    def encode(rows: Iterator[tuple]) -> Iterator[tuple]:
        for batch in batch_rows(rows):
            for row, ids in zip(
                batch, bpe.encode_all([row.text for row in batch]), strict=True
            ):
                yield *row[:-1], *_build_result_row(bpe, ids, decode)

    return map_rows(
        texts,
        encode,
        {**get_arrow_types(texts, *texts.columns[:-1]), **_RESULT_COLUMNS},
    )


def _encode_trees(
    texts: DataFrame, bpe: ByteBpe, leaf_chars: int, decode: bool
) -> DataFrame:
    """Split texts into leaves, then repartition, encode and merge them.

    Duplicate rows are counted, encoded once and replicated in the output.
    """

    def split_documents(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, tree_id, text in rows:
            yield from (
                (doc_id, tree_id, *leaf)
                for leaf in enumerate(split_into_leaves(text, leaf_chars))
            )

    def merge_leaves(leaves: list[tuple]) -> Iterator[tuple]:
        ids = merge_leaf_ids(
            bpe, [np.frombuffer(leaf.ids, TOKEN_ID_DTYPE) for leaf in leaves]
        )
        return repeat(
            (leaves[0].doc_id, *_build_result_row(bpe, ids, decode)), leaves[0].n_copies
        )

    id_type = get_arrow_types(texts, "doc_id")
    leaf_schema = {
        **id_type,
        "tree": pa.int64(),
        "leaf_no": pa.int32(),
        "text": pa.string(),
    }
    leaves = map_rows(
        texts.selectExpr("doc_id", "xxhash64(text) AS tree", "text"),
        split_documents,
        leaf_schema,
    )
    leaf_keys = ["doc_id", "tree", "leaf_no"]
    deduped = (
        repartition_for_compute(leaves, leaf_keys)
        .groupBy(*leaf_schema)
        .agg(count("*").alias("n_copies"))
    )
    encoded = _encode_rows(
        deduped.select(*leaf_keys, "n_copies", "text"), bpe, decode=False
    )
    return map_groups(
        encoded,
        ["doc_id", "tree"],
        "leaf_no",
        merge_leaves,
        {**id_type, **_RESULT_COLUMNS},
    )


def encode_documents(
    documents: DataFrame,
    bpe: ByteBpe,
    *,
    leaf_chars: int = 16_384,
    decode: bool = False,
) -> DataFrame:
    """Tokenize each ``text`` without truncation, returning ``doc_id``, ``ids`` and ``n_tokens``.

    ``ids`` is binary: little-endian unsigned 32-bit integers. A text of up to ``leaf_chars``
    characters is a single leaf and is not shuffled. The result does not depend on the leaf size.
    ``decode`` adds the same ``text`` column as :func:`decode_documents` without needing a second
    Python worker per task.

    A null or empty text has no tokens. Each input row yields one output row, even if its ``doc_id``
    is null or duplicated. Empty input yields empty output, and other columns are ignored.
    """
    if leaf_chars < 1:
        raise ValueError("leaf_chars must be at least 1.")
    texts = documents.selectExpr("doc_id", f"{TEXT} AS text")
    is_leaf = length("text") <= leaf_chars
    encoded = _encode_rows(texts.filter(is_leaf), bpe, decode).unionByName(
        _encode_trees(texts.filter(~is_leaf), bpe, leaf_chars, decode)
    )
    with_counts = encoded.selectExpr(
        "doc_id", "ids", f"length(ids) div {TOKEN_ID_DTYPE.itemsize} n_tokens", "text"
    )
    return with_counts if decode else with_counts.drop("text")


def decode_documents(encoded: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Decode the binary ``ids``, including special tokens, into a ``text`` column.

    Null ids yield a null text. An existing ``text`` column is replaced; all others are preserved.
    """

    @arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        texts = (
            (
                bpe.decode(np.frombuffer(ids.as_buffer(), TOKEN_ID_DTYPE))
                if ids.is_valid
                else None
            )
            for ids in column
        )
        return pa.array(texts, pa.string(), size=len(column))

    return encoded.withColumn("text", decode("ids"))
