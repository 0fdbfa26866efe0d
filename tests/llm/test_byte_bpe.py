"""Tests for byte-level BPE encoding and decoding, compared with tiktoken on unchunked text."""

import base64
import os
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken

from quoteloom.llm import byte_bpe
from tests.llm.samples import EDGE_CASE_TEXTS, corpus, generate_text, table

# Text fragments that exercise the boundary cases of the split pattern.
FRAGMENTS = [
    *"ab1 \n\t'.,!é漢。\u00a0\u2003\u0085\x1c\u0301😀",
    "  ",
    "'s",
    "'ll",
    " the",
    "\r\n",
]


@pytest.fixture(scope="module")
def whole():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], byte_bpe.DEFAULT_RANK_FILE)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    options = {
        "pat_str": byte_bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("whole", **options)


def tangled(seed: int) -> str:
    return "".join(random.Random(seed).choices(FRAGMENTS, k=seed % 60))


def test_splitting_at_safe_boundaries_preserves_regex_matches():
    find_matches = regex.compile(
        byte_bpe.SPLIT_PATTERN.replace(r"\s", r"\p{White_Space}")
    ).findall
    for text in map(tangled, range(2_000)):
        chunks = byte_bpe.split_at_safe_boundaries(text, 1)
        assert [
            match for chunk in chunks for match in find_matches(chunk)
        ] == find_matches(text)


@pytest.mark.parametrize("chunk_chars", [1, 1 << 16])
def test_batch_encoding_matches_unchunked_tiktoken(whole, chunk_chars):
    texts = list(map(tangled, range(5_000)))
    token_ids = byte_bpe.Tokenizer.load(chunk_chars=chunk_chars).encode_all(
        pa.array(texts)
    )
    assert token_ids.to_pylist() == list(map(whole.encode_ordinary, texts))


def test_round_trips_edge_case_and_very_long_texts(spark, tokenizer, whole):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 1_000_000),
        "a" * 300_000,
        "漢字。" * 100_000,
        " " * 200_000 + "x",
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "x")]
    expected = Counter(
        (doc_id, tuple(whole.encode_ordinary(text or "")), (text or "").encode())
        for doc_id, text in rows
    )
    actual = byte_bpe.round_trip(corpus(spark, rows), tokenizer).toArrow().to_pylist()
    assert (
        Counter((r["doc_id"], tuple(r["token_ids"]), r["decoded"]) for r in actual)
        == expected
    )


def test_encodes_whitespace_run_too_long_for_tiktoken(tokenizer):
    text = "a" + "\n" * 1_500_000 + " b"
    assert tokenizer.decode_all(tokenizer.encode_all(pa.array([text]))) == [
        text.encode()
    ]


def test_decode_returns_raw_bytes_for_partial_characters(spark, tokenizer, whole):
    lead_byte_id = whole.encode_single_token(b"\xc3")
    rows = [
        (1, [lead_byte_id]),
        (2, None),
        (3, []),
        (4, [None, lead_byte_id, lead_byte_id]),
    ]
    encoded_df = table(spark, rows, doc_id=pa.int64(), token_ids=pa.list_(pa.int32()))
    decoded = dict(byte_bpe.decode(encoded_df, tokenizer).collect())
    assert decoded == {1: b"\xc3", 2: b"", 3: b"", 4: b"\xc3\xc3"}


def test_encodes_invalid_utf8_as_replacement_character(spark, tokenizer, whole):
    invalid_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    assert byte_bpe.encode(
        invalid_df, tokenizer
    ).first().token_ids == whole.encode_ordinary("a\ufffd")


def test_handles_empty_corpus(spark, tokenizer):
    assert (
        byte_bpe.decode(
            byte_bpe.encode(corpus(spark, []), tokenizer), tokenizer
        ).collect()
        == []
    )
