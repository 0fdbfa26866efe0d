"""Tests for sequence packing, using a naive best-fit search and pack/unpack round trips."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from quoteloom.llm.packing import Packer, best_fit_decreasing, read_sequences
from tests.llm.samples import EDGE_CASE_TEXTS, corpus, generate_text, table


def create_tokenized_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), token_ids=pa.list_(pa.int32()))


def unpack_sequences(sequences: list, packer: Packer) -> dict:
    """Return each document's tokens in offset order, and validate position IDs and padding."""
    segments = defaultdict(list)
    for row in sequences:
        padding, sizes = packer.sequence_length - row.n_tokens, np.diff(row.cu_seqlens)
        assert (row.cu_seqlens[0], row.cu_seqlens[-1]) == (0, row.n_tokens)
        assert row.input_ids[row.n_tokens :] == [packer.pad_id] * padding
        assert (
            row.position_ids
            == [k for size in sizes for k in range(size)] + [0] * padding
        )
        for k, (doc_id, offset) in enumerate(
            zip(row.doc_ids, row.doc_offsets, strict=True)
        ):
            segments[doc_id].append(
                (offset, row.input_ids[row.cu_seqlens[k] : row.cu_seqlens[k + 1]])
            )
    return {
        key: [t for _, part in sorted(parts) for t in part]
        for key, parts in segments.items()
    }


@pytest.mark.parametrize("capacity", [1, 7, 16, 100])
def test_best_fit_decreasing_matches_linear_search(capacity):
    sizes = random.Random(capacity).choices(range(1, capacity + 1), k=300)
    free_space = []
    for size in sorted(sizes, reverse=True):
        best_fit = min(
            (space for space in free_space if space >= size), default=capacity
        )
        free_space = [*free_space, best_fit - size]
        if best_fit < capacity:
            free_space.remove(best_fit)
    bin_indices, _ = best_fit_decreasing(sizes, capacity)
    assert sorted(capacity - np.bincount(bin_indices, sizes)) == sorted(free_space)


def test_packing_is_lossless(spark, tokenizer, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        *(generate_text(k, k % 70) for k in range(600)),
    ]
    rows = [*enumerate(texts), (None, "no id")]
    packer = Packer(64, end_id=50_256, pad_id=7, pool_tokens=20_000)
    packer.write_texts(
        corpus(spark, rows).coalesce(2), tokenizer, str(tmp_path / "out")
    )
    sequences = read_sequences(spark, str(tmp_path / "out")).collect()
    expected = {
        doc_id: [*tokenizer.encode(text or "").tolist(), 50_256]
        for doc_id, text in rows
    }
    assert unpack_sequences(sequences, packer) == expected
    assert len({row.shard for row in sequences}) > 2
    assert sum(row.n_tokens for row in sequences) > 0.97 * 64 * len(sequences)


def test_shard_stores_dense_numpy_arrays(spark, tmp_path):
    rows = [
        (1, [1, 2, 3, 4, 5, 6, 7]),
        (2, [8, None]),
        (3, None),
        (4, []),
        (5, [9, 9]),
        (5, [9, 9]),
    ]
    index = (
        Packer(4)
        .write_ids(create_tokenized_df(spark, rows).coalesce(1), str(tmp_path / "out"))
        .collect()
    )
    assert [row.doc_ids for row in index] == [[1], [1, 2], [5, 5]]
    with np.load(tmp_path / "out" / "shards" / index[0].shard) as shard:
        assert shard["input_ids"].dtype == np.uint16
        assert shard["input_ids"].tolist() == [[1, 2, 3, 4], [5, 6, 7, 8], [9, 9, 9, 9]]
        assert shard["position_ids"].tolist() == [
            [0, 1, 2, 3],
            [0, 1, 2, 0],
            [0, 1, 0, 1],
        ]
        assert shard["cu_seqlens"].tolist() == [[0, 4, 4], [0, 3, 4], [0, 2, 4]]


def test_rejects_token_id_that_overflows_dtype(spark, tmp_path):
    with pytest.raises(Exception, match="70000"):
        Packer(4).write_ids(
            create_tokenized_df(spark, [(1, [70_000])]), str(tmp_path / "out")
        )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, [])]])
def test_input_without_tokens_produces_no_sequences(spark, tmp_path, rows):
    Packer().write_ids(create_tokenized_df(spark, rows), str(tmp_path / "out"))
    assert read_sequences(spark, str(tmp_path / "out")).collect() == []
