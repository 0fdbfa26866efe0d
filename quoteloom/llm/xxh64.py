"""Vectorized XXH64 over many slices of one buffer, following the public specification.

For short strings, the call overhead of the ``xxhash`` package far exceeds the cost of hashing.
Slices of equal length need the same operations, so they are hashed together as arrays.
"""

import numpy as np
import xxhash

from quoteloom.llm.batches import find_run_starts
from quoteloom.llm.grams import sliding_uint64

# The five primes from the specification.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4 = 0x85EBCA77C2B2AE63
_P5 = 0x27D4EB2F165667C5

_STRIPE_BYTES = 32

# Below this number of equal-length slices, calling the xxhash package is faster.
_MIN_VECTORIZED_COUNT = 256


def xxh64(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int
) -> np.ndarray:
    """Return the unsigned hash of each slice given by ``starts`` and ``lengths``. Slices may overlap."""
    lanes = sliding_uint64(data)
    view = memoryview(data)
    hashes = np.empty(len(starts), np.uint64)
    downcast_lengths = lengths.astype(np.min_scalar_type(lengths.max(initial=0)))
    order = downcast_lengths.argsort(kind="stable")
    for indices in np.split(order, find_run_starts(downcast_lengths[order]))[1:]:
        length = int(lengths[indices[0]])
        if len(indices) >= _MIN_VECTORIZED_COUNT:
            hashes[indices] = _hash_fixed_length(lanes, starts[indices], length, seed)
        else:
            slices = (
                view[start : start + length] for start in starts[indices].tolist()
            )
            hashes[indices] = [
                xxhash.xxh64_intdigest(byte_slice, seed) for byte_slice in slices
            ]
    return hashes


def _hash_fixed_length(
    lanes: np.ndarray, starts: np.ndarray, length: int, seed: int
) -> np.ndarray:
    def init_accumulator(constant: int) -> np.ndarray:
        return np.full(len(starts), (seed + constant) % 2**64, np.uint64)

    hashes = init_accumulator(_P5)
    stripes_end = length - length % _STRIPE_BYTES
    if stripes_end:
        accumulators = [
            init_accumulator(constant) for constant in (_P1 + _P2, _P2, 0, -_P1)
        ]
        for offset in range(0, stripes_end, 8):
            accumulators[offset // 8 % 4] = _round(
                accumulators[offset // 8 % 4], lanes[starts + offset]
            )
        hashes = sum(map(_rotate_left, accumulators, (1, 7, 12, 18)))
        for acc in accumulators:
            hashes = (hashes ^ _round(0, acc)) * _P1 + _P4
    hashes += length

    for offset in range(stripes_end, length - 7, 8):
        hashes = (
            _rotate_left(hashes ^ _round(0, lanes[starts + offset]), 27) * _P1 + _P4
        )
    for offset in range(length - length % 8, length - 3, 4):
        hashes = (
            _rotate_left(hashes ^ (lanes[starts + offset] & 0xFFFFFFFF) * _P1, 23) * _P2
            + _P3
        )
    for offset in range(length - length % 4, length):
        hashes = _rotate_left(hashes ^ (lanes[starts + offset] & 0xFF) * _P5, 11) * _P1

    hashes = (hashes ^ hashes >> 33) * _P2
    hashes = (hashes ^ hashes >> 29) * _P3
    return hashes ^ hashes >> 32


def _round(acc: np.ndarray | int, lane: np.ndarray) -> np.ndarray:
    return _rotate_left(acc + lane * _P2, 31) * _P1


def _rotate_left(numbers: np.ndarray, bits: int) -> np.ndarray:
    return numbers << bits | numbers >> (64 - bits)
