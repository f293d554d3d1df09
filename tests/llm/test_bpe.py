"""Tests that BPE tree concatenation produces the same token IDs as the tokenizers library."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from stitchcast.llm import queries
from stitchcast.llm.bpe import (
    merge_leaf_ids,
    decode_documents,
    encode_documents,
    split_into_leaves,
)
from stitchcast.llm.tokens import TOKEN_ID_DTYPE, ByteBpe
from tests.llm.corpus import (
    collect_multiset,
    documents,
    library_ids,
    library_tokenizer,
    edge_case_rows,
    table,
)

TEXT_FRAGMENTS = [
    *" \n\t'.!a1é漢😀  　\x85\x1c",
    "  ",
    "'ll",
    "'s",
    " the",
    "<|endoftext|>",
    "<|",
]
runs = st.tuples(st.sampled_from(TEXT_FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 50]))
text_strategy = st.lists(runs, max_size=120).map(
    lambda parts: "".join(fragment * n for fragment, n in parts)
)


def _expected_token_bytes(text):
    return np.array(library_ids(text), TOKEN_ID_DTYPE).tobytes()


@settings(deadline=None, max_examples=150)
@given(st.lists(text_strategy | st.text(), max_size=6))
def test_batch_encoding_with_word_deduplication_matches_library(bpe, batch):
    assert [ids.tolist() for ids in bpe.encode_all(batch)] == list(
        map(library_ids, batch)
    )


def test_encoding_matches_library_on_unicode_and_long_whitespace(bpe):
    code_points = [
        code_point for code_point in range(0x33500) if not 0xD800 <= code_point < 0xE000
    ]
    batch = [
        "".join(f"{chr(code_point)}'s" for code_point in code_points[i::50])
        for i in range(50)
    ]
    batch.append(" " * 1_100_000 + "x")
    assert [ids.tolist() for ids in bpe.encode_all(batch)] == list(
        map(library_ids, batch)
    )


def test_encoding_follows_merge_rank_not_token_id_order(tmp_path):
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    vocabulary = {
        token: token_id for token_id, token in enumerate([*alphabet, "ab", "bc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "made_up.json"))
    assert ByteBpe(str(tmp_path / "made_up.json")).encode("abc").tolist() == [
        vocabulary["a"],
        257,
    ]


@settings(deadline=None, max_examples=150)
@given(text_strategy, st.integers(20, 600))
def test_merged_leaves_match_full_text_encoding(bpe, text, leaf_chars):
    leaves = [bpe.encode(leaf) for leaf in split_into_leaves(text * 3, leaf_chars)]
    assert merge_leaf_ids(bpe, leaves).tolist() == library_ids(text * 3)


@pytest.mark.parametrize(
    "unit", ["a", "ab", "=", " ", "\n", "0", "😀", "<|endoftext|>", "'s"]
)
def test_merge_window_expands_for_periodic_text(bpe, unit):
    text = "x" + unit * 9001 + "y"
    leaves = [bpe.encode(leaf) for leaf in split_into_leaves(text, 3000)]
    assert merge_leaf_ids(bpe, leaves).tolist() == library_ids(text)


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_260), max_size=12))
def test_decoding_arbitrary_ids_matches_library(bpe, ids):
    expected = library_tokenizer().decode(ids, skip_special_tokens=False)
    assert bpe.decode(np.array(ids, TOKEN_ID_DTYPE)) == expected


@pytest.mark.parametrize("decode", [False, True])
@pytest.mark.parametrize("leaf_chars", [300, 16_384])
def test_edge_case_rows_round_trip(spark, bpe, leaf_chars, decode):
    rows = edge_case_rows()
    encoded_df = encode_documents(
        documents(spark, rows), bpe, leaf_chars=leaf_chars, decode=decode
    )
    assert collect_multiset(
        encoded_df if decode else decode_documents(encoded_df, bpe)
    ) == Counter(
        (doc_id, _expected_token_bytes(text), len(library_ids(text)), text or "")
        for doc_id, text in rows
    )


def test_empty_input_and_null_ids(spark, bpe):
    assert (
        decode_documents(encode_documents(documents(spark, []), bpe), bpe).collect()
        == []
    )
    assert (
        decode_documents(spark.sql("SELECT binary(NULL) AS ids"), bpe).first().text
        is None
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a byte-level BPE"):
        ByteBpe(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_query_digests_match_library(spark, sample_dir):
    assert collect_multiset(queries.token_round_trip(spark, sample_dir)) == Counter(
        (
            row["doc_id"],
            len(library_ids(row["text"])),
            hashlib.sha256(_expected_token_bytes(row["text"])).hexdigest(),
            hashlib.sha256(row["text"].encode()).hexdigest(),
        )
        for row in table(sample_dir)
    )
