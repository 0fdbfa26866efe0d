"""Vectorised operations on the fixed-length byte n-grams of a buffer."""

from collections.abc import Sequence

import numpy as np

from quoteloom.llm.batches import find_run_starts, scramble


def pack_ngrams(data: np.ndarray, starts: np.ndarray, length: int) -> list[np.ndarray]:
    """Pack the n-grams at ``starts`` losslessly into uint64 columns of eight bytes each."""
    words = sliding_uint64(data)
    return [
        words[starts + offset] & _byte_mask(length - offset)
        for offset in range(0, length, 8)
    ]


def hash_ngrams(data: np.ndarray, length: int) -> np.ndarray:
    """Return the hash of every complete n-gram of ``length`` bytes."""
    span = min(length, 8)
    hashes = sliding_uint64(data)[: max(len(data) - span + 1, 0)] & _byte_mask(span)
    while span < length:
        step = min(span, length - span)
        hashes = scramble(hashes[:-step]) + hashes[step:]
        hashes ^= hashes >> 29
        span += step
    return scramble(hashes)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def first_occurrence_indices(keys: Sequence[np.ndarray]) -> np.ndarray:
    """For each row of the 64-bit key columns, return the index of the first identical row.

    Rows are sorted by hash and then compared by value. Hash collisions are resolved in further passes.
    """
    first_indices = np.arange(len(keys[0]))
    index_bits = len(first_indices).bit_length()
    pending, columns = first_indices.copy(), keys
    while len(pending):
        hashes = np.zeros(len(pending), np.uint64)
        for column in columns:
            hashes = scramble(hashes + column.view(np.uint64))
        sort_keys = np.sort(
            hashes >> index_bits << index_bits | pending.view(np.uint64)
        )
        pending = (sort_keys & ((1 << index_bits) - 1)).view(np.int64)
        bucket_starts = find_run_starts(sort_keys >> index_bits)
        bucket_heads = np.repeat(
            pending[bucket_starts], np.diff(bucket_starts, append=len(pending))
        )
        candidates = np.flatnonzero(pending != bucket_heads)
        pending, bucket_heads = pending[candidates], bucket_heads[candidates]
        is_equal = np.logical_and.reduce(
            [key[pending] == key[bucket_heads] for key in keys]
        )
        first_indices[pending[is_equal]] = bucket_heads[is_equal]
        pending = pending[~is_equal]
        columns = [key[pending] for key in keys]
    return first_indices


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end of the buffer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def _byte_mask(length: int) -> np.uint64:
    return np.uint64((1 << 8 * min(length, 8)) - 1)
