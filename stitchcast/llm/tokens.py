"""A byte-level BPE tokenizer that can be serialized with Spark tasks."""

import json
import os
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

TOKEN_ID_DTYPE = np.dtype("<u4")
"""Token ids are stored as little-endian unsigned 32-bit integers, which trainers can memory-map."""

_DEFAULT_FILE = "byte_bpe_50k.json"
_WORDS_PER_CALL = 128
_MAX_CHARS_BY_RANK = 100_000

# The pattern that byte-level BPE uses to split text before applying merges.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Bytes that a vocabulary file stores without remapping, and possible lead bytes of whitespace.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


def _token_bytes(config: dict) -> list[bytes]:
    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    byte_decoder = {256 + idx: byte for idx, byte in enumerate(non_printable)}
    vocab = config["model"]["vocab"].items()
    by_id = {
        token_id: token.translate(byte_decoder).encode("latin-1")
        for token, token_id in vocab
    }
    by_id |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return [by_id.get(token_id, b"") for token_id in range(max(by_id) + 1)]


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        (config["model"].get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
    )


def _can_merge_by_rank(config: dict, tokenizer: Tokenizer) -> bool:
    """Return whether greedily merging by lowest token id is equivalent to applying the merge list.

    This holds if ids increase along the merge list and every token's bytes encode to that token.
    Two adjacent tokens that concatenate to another token are then always its listed merge pair.
    """
    vocab = config["model"]["vocab"]
    merges = config["model"]["merges"]
    merged_tokens = ["".join(merge).replace(" ", "") for merge in merges]
    regular_tokens = set(vocab) - {token["content"] for token in config["added_tokens"]}
    return (
        len(regular_tokens) == 256 + len(merged_tokens)
        and all(
            vocab[first] < vocab[second] for first, second in pairwise(merged_tokens)
        )
        and all(len(tokenizer.model.tokenize(token)) == 1 for token in merged_tokens)
    )


def _find_offsets_and_word_starts(
    strings: pa.LargeStringArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' buffer offsets and a mask of the byte positions where words start.

    A space followed by non-whitespace always starts a new token, regardless of context.
    """
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(strings) + 1)
    raw = np.frombuffer(data_buffer, np.uint8, offsets[-1])
    is_non_whitespace = np.isin(np.arange(256), _WHITESPACE_LEAD_BYTES, invert=True)
    is_word_start = np.zeros(len(raw) + 1, bool)
    is_word_start[: len(raw[1:])] = (raw[:-1] == 0x20) & is_non_whitespace[raw[1:]]
    return offsets, is_word_start


def _with_offsets(
    strings: pa.LargeStringArray, offsets: np.ndarray
) -> pa.LargeStringArray:
    """Return a string array over the same data buffer with new offsets."""
    buffers = [None, pa.py_buffer(offsets), strings.buffers()[2]]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


class ByteBpe:
    """A tokenizer that encodes and decodes exactly as ``tokenizers`` does with the given file.

    The file is read at construction and defaults to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``. No
    special tokens are added, and there is no truncation or padding. Most words in a corpus repeat,
    so each distinct word in a batch is encoded only once. The faster ``tiktoken`` is used when the
    vocabulary guarantees that both libraries produce the same output.
    """

    def __init__(self, path: str | None = None) -> None:
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_FILE)
        config = json.loads(Path(path).read_bytes())
        if not _is_plain_byte_level(config):
            raise ValueError(
                f"{path} is not a byte-level BPE that keeps its text as it is."
            )
        self._definition = json.dumps(config | {"truncation": None, "padding": None})
        self._tokens = pa.array(_token_bytes(config), pa.large_binary())
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._is_ranked = _can_merge_by_rank(
            config, Tokenizer.from_str(self._definition)
        )
        self._by_merges = self._by_rank = None
        self.size = len(self._tokens)
        self.longest_special = max(
            (len(token.encode()) for token in self._specials), default=0
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode one text as token ids."""
        # tiktoken's regex engine overflows its stack on a million consecutive spaces.
        if self._is_ranked and len(text) <= _MAX_CHARS_BY_RANK:
            self._by_rank = self._by_rank or self._ranked_encoding()
            return self._by_rank.encode_to_numpy(text, allowed_special="all").astype(
                TOKEN_ID_DTYPE
            )
        self._by_merges = self._by_merges or Tokenizer.from_str(self._definition)
        return np.array(
            self._by_merges.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        )

    def encode_all(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Encode a batch of texts, returning one array of token ids per text."""
        strings = pa.array(texts, pa.large_string())
        text_offsets, is_boundary = _find_offsets_and_word_starts(strings)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = _with_offsets(strings, word_offsets).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        token_offsets = ids.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        flat_ids = ids.values.to_numpy()
        return [flat_ids[start:end] for start, end in pairwise(token_offsets.tolist())]

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, skipping unknown ids. Invalid UTF-8 becomes U+FFFD."""
        tokens = self._tokens.take(ids[ids < self.size])
        return str(
            tokens.buffers()[2][: tokens.total_values_length], "utf-8", "replace"
        )

    def starts_character(self, token_id: int) -> bool:
        """Return whether the token starts at a character boundary, where text can be split."""
        return self._tokens[int(token_id)].as_py()[0] & 0xC0 != 0x80

    def _ranked_encoding(self) -> tiktoken.Encoding:
        tokens = enumerate(self._tokens.to_pylist())
        specials = self._specials
        ranks = {
            token: rank
            for rank, token in tokens
            if token and rank not in specials.values()
        }
        return tiktoken.Encoding(
            "",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=specials,
        )

    def _encode_words(self, words: pa.LargeStringArray) -> pa.LargeListArray:
        """Encode words in concatenated chunks, then split the ids per word using token lengths."""
        offsets, is_word_start = _find_offsets_and_word_starts(words)
        is_chunk_boundary = ~is_word_start[offsets]
        is_chunk_boundary[::_WORDS_PER_CALL] = True
        # A lone space followed by the next entry's first byte would be mistaken for a word start.
        is_chunk_boundary[:-1] |= np.diff(offsets) == 1
        chunks = _with_offsets(words, offsets[is_chunk_boundary]).to_pylist()
        ids = np.concatenate([np.empty(0, TOKEN_ID_DTYPE), *map(self.encode, chunks)])
        token_ends = np.cumsum(pc.binary_length(self._tokens).to_numpy()[ids])
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_ends, offsets, "right"), ids
        )
