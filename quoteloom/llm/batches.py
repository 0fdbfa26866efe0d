"""Utilities for processing Arrow batches in size-bounded slices."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Small enough that arrays with one element per byte of a slice fit in the CPU cache.
SLICE_SIZE = 1 << 18

BATCH_BYTES = 1 << 22
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# The odd integer closest to 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Apply ``mapInArrow`` with a batch size suited to text data.

    Each task holds several off-heap copies of a batch, which is 64 MB by default. This sets a
    lower limit on the session unless one is already configured.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    return df.mapInArrow(func, schema)


def map_columns(
    df: DataFrame,
    columns: Sequence[str],
    func: Callable[..., Sequence],
    schema: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Replace ``columns`` with the output of ``func``, applied one slice at a time.

    ``func`` takes one Arrow array per input column. Slices are sized by the value lengths in the
    first input column.
    """
    added_schema = StructType.fromDDL(schema)
    fields = to_arrow_schema(added_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, columns[0], slice_size):
            result = batch.drop_columns(columns)
            for field, values in zip(
                fields, func(*batch.select(columns).columns), strict=True
            ):
                result = result.append_column(field, pa.array(values, field.type))
            yield result

    return map_batches(
        df,
        map_partition,
        StructType(df.drop(*columns).schema.fields + added_schema.fields),
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices that exceed ``target_size`` by less than their last row's size.

    A row's size is the length of its ``column`` value, or the value itself for an integer column.
    """
    for batch in batches:
        row_sizes = _row_sizes(batch[column]).to_numpy().astype(np.int64) + 1
        starts = find_run_starts((np.cumsum(row_sizes) - row_sizes) // target_size)
        for start, length in zip(
            starts, np.diff(starts, append=len(batch)), strict=True
        ):
            yield batch.slice(start, length)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Combine batches into tables of roughly ``target_bytes`` bytes."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the first index and every index at which any of the columns changes value."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair of start and length."""
    indices = np.repeat(starts - lengths_to_offsets(lengths)[:-1], lengths)
    indices += np.arange(len(indices))
    return indices


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.cumulative_sum(np.asarray(lengths, np.int64), include_initial=True)


def scramble(values: np.ndarray) -> np.ndarray:
    """Apply a collision-free multiplicative hash to unsigned 64-bit integers."""
    hashes = values * _GOLDEN_RATIO_64
    hashes ^= hashes >> 32
    return hashes


def unpack_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the array's bytes and the offsets of its values in that view."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``unpack_binary``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _row_sizes(values: pa.Array) -> pa.Array:
    if pa.types.is_integer(values.type):
        return values
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0)
