"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

Neither operation requires a shuffle. Tokens never span matches of the split pattern, so text can be
split at any guaranteed match boundary. This keeps tiktoken inputs short and allows each distinct
word in a batch to be encoded only once.
"""

import base64
import os
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from quoteloom.llm.batches import (
    map_columns,
    lengths_to_offsets,
    pack_binary,
    unpack_binary,
)
from quoteloom.llm.corpus import valid_utf8_text

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern that the rank files are built for.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# SPLIT_PATTERN never matches or looks across the start of a whitespace run or the end of letters.
_SAFE_BOUNDARY = regex.compile(r"(?<=\P{White_Space})\p{White_Space}|(?<=\p{L})\p{P}")

# A single SPLIT_PATTERN match that is long enough to risk a stack overflow in tiktoken's regex.
_LONG_WHITESPACE = regex.compile(
    r"((?<!\p{White_Space})\p{White_Space}{4096,}(?!\P{White_Space}))"
)

# Larger slices contain more duplicate words, which only need to be encoded once.
SLICE_BYTES = 1 << 22


class Tokenizer:
    """BPE tokenizer for a rank file's vocabulary, without special tokens. Serialized with tasks."""

    def __init__(self, ranks: dict[bytes, int], chunk_chars: int = 1 << 16):
        self._ranks = ranks
        self._chunk_chars = chunk_chars
        self._encoding = self._encoding_for(SPLIT_PATTERN)
        self.vocabulary_size = max(ranks.values()) + 1
        self._token_bytes = np.zeros(self.vocabulary_size, np.int32)
        self._token_bytes[list(ranks.values())] = [len(token) for token in ranks]

    @classmethod
    def load(cls, rank_file: str | None = None, **options: int) -> "Tokenizer":
        """Load a local rank file, defaulting to the multilingual one in ``$TOKENIZER_DIR``."""
        path = Path(rank_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
        lines = (
            line.split() for line in path.read_bytes().splitlines() if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, **options
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode a single text of any length to token ids."""
        ids = [
            self._encode_chunk(chunk)
            for chunk in split_at_safe_boundaries(text, self._chunk_chars)
        ]
        return np.concatenate(ids).astype(np.int32)

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch of valid UTF-8 texts to token ids."""
        data, offsets = unpack_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = _is_word_boundary(data[:-1], data[1:])
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pack_binary(data, word_offsets).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(word_offsets.searchsorted(offsets)), ids.values
        )

    def decode_all(self, ids: pa.ListArray) -> list[bytes]:
        """Decode each list of token ids to raw bytes, which may not be valid UTF-8."""
        id_lists = (
            row.values.drop_null().to_numpy().tolist() if row.is_valid else []
            for row in ids
        )
        return [self._encoding.decode_bytes(tokens) for tokens in id_lists]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, passing adjacent ones to tiktoken together if their boundary is safe."""
        data, offsets = unpack_binary(words)
        boundaries = offsets[1:-1]
        splits = [
            0,
            *boundaries[~_is_word_boundary(data[boundaries - 1], data[boundaries])],
            len(data),
        ]
        ids = np.concatenate(
            [self.encode(str(data[a:b], "utf-8")) for a, b in pairwise(splits)]
        )
        starts = lengths_to_offsets(self._token_bytes[ids]).searchsorted(offsets)
        return pa.ListArray.from_arrays(starts.astype(np.int32), ids)

    def _encode_chunk(self, chunk: str) -> np.ndarray:
        if len(chunk) <= 2 * self._chunk_chars or not (
            match := _LONG_WHITESPACE.search(chunk)
        ):
            return self._encoding.encode_to_numpy(chunk, disallowed_special=())
        whitespace_ids = self._encoding_for("(?s).+").encode_to_numpy(
            match[0], disallowed_special=()
        )
        prefix_ids = self.encode(chunk[: match.start()])
        suffix_ids = self.encode(chunk[match.end() :])
        return np.concatenate([prefix_ids, whitespace_ids, suffix_ids])

    def _encoding_for(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


def split_at_safe_boundaries(text: str, min_chars: int) -> Iterator[str]:
    """Split text into chunks, each ending at the first safe boundary after ``min_chars`` chars."""
    start = 0
    while start + min_chars < len(text) and (
        boundary := _SAFE_BOUNDARY.search(text, start + min_chars)
    ):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id, token_ids`` for every row, including duplicates and rows with a null id.

    Null or empty text produces no tokens. Special token strings are encoded as ordinary text, and
    invalid UTF-8 is replaced with U+FFFD. Chunking a long text does not change its token ids. Other
    columns are ignored, and empty input returns an empty result.
    """
    return _map_texts(
        docs, lambda texts: [tokenizer.encode_all(texts)], "token_ids array<int>"
    )


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` to raw bytes and return ``doc_id, decoded``.

    The bytes may end mid-character. A null list decodes to empty bytes and null token ids are
    skipped. An out-of-vocabulary id raises an error.
    """
    ids_df = encoded_df.select("doc_id", "token_ids")
    schema = "decoded binary"
    return map_columns(
        ids_df, ["token_ids"], lambda ids: [tokenizer.decode_all(ids)], schema
    )


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and decode in a single pass, returning ``doc_id, token_ids, decoded``."""

    def encode_and_decode(texts: pa.Array) -> tuple[pa.ListArray, list[bytes]]:
        ids = tokenizer.encode_all(texts)
        return ids, tokenizer.decode_all(ids)

    return _map_texts(docs, encode_and_decode, "token_ids array<int>, decoded binary")


def _map_texts(docs: DataFrame, func: Callable, schema: str) -> DataFrame:
    return map_columns(
        docs.select("doc_id", valid_utf8_text()), ["text"], func, schema, SLICE_BYTES
    )


def _is_word_boundary(prev_bytes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
    """Detect the most common safe boundary: a space after a visible ASCII character."""
    return (
        (next_bytes == ord(" ")) & (prev_bytes >= ord("!")) & (prev_bytes <= ord("~"))
    )
