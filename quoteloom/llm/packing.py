"""Pack token ids into fixed-length training sequences and write them as binary matrices.

A document longer than a sequence is split into full-length segments and a remainder; nothing is
truncated. Segments are packed with best-fit decreasing, using a segment tree to find the tightest
fit (Ding et al., "Fewer Truncations Improve Language Modeling", 2024). Each task packs its own
partition in pools of bounded size, so there is no shuffle; with thousands of documents per pool,
little padding is needed. Which documents share a sequence therefore depends on input partitioning.

Each pool is written as one shard, readable with ``numpy.load``. A shard holds three matrices with
one row per sequence: ``input_ids``; ``position_ids``, which reset to 0 at each segment; and
``cu_seqlens``, the cumulative segment lengths starting at 0 and padded with the last value. The
Parquet table ``index`` lists the sequences and their documents. Shards missing from the index are
orphans from lost task attempts.
"""

import hashlib
import io
import zipfile
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, coalesce, col

from quoteloom.llm.batches import (
    map_batches,
    lengths_to_offsets,
    coalesce_batches,
    concat_ranges,
    find_run_starts,
    slice_batches,
)
from quoteloom.llm.byte_bpe import SLICE_BYTES, Tokenizer
from quoteloom.llm.corpus import valid_utf8_text
from quoteloom.settings import SHUFFLE_PARTITIONS
from quoteloom.sources.files import Location
from quoteloom.sources.task_files import open_file, publishing

_INDEX_SCHEMA = "shard string, row int, n_tokens int, doc_ids array<bigint>, doc_offsets array<bigint>"
_MATRIX_COLUMNS = ("cu_seqlens", "input_ids", "position_ids")
_TOKENS_PER_BATCH = 1 << 19


class CapacityTree:
    """Max segment tree over the remaining capacities of open sequences."""

    def __init__(self, max_capacity: int):
        self._leaves = 1 << max_capacity.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._sequences = defaultdict(list)

    def put(self, capacity: int, sequence_id: int) -> None:
        """Insert a sequence with the given remaining capacity."""
        self._sequences[capacity].append(sequence_id)
        self._update(capacity)

    def take(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence and return ``(capacity, sequence_id)``, or None if none fits."""
        if self._greatest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._greatest[2 * node] < size)
        capacity = node - self._leaves
        sequence_id = self._sequences[capacity].pop()
        self._update(capacity)
        return capacity, sequence_id

    def _update(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._greatest[node] = capacity if self._sequences[capacity] else 0
        while node := node // 2:
            self._greatest[node] = (
                self._greatest[2 * node + 1] or self._greatest[2 * node]
            )


def best_fit_decreasing(
    sizes: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack segments of 1 to ``capacity`` tokens and return their sequence ids and offsets."""
    placements = np.zeros((len(sizes), 2), np.int64)
    tree = CapacityTree(capacity)
    num_sequences = 0
    for segment in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        remaining, sequence_id = tree.take(sizes[segment]) or (capacity, num_sequences)
        num_sequences = max(num_sequences, sequence_id + 1)
        placements[segment] = sequence_id, capacity - remaining
        if remaining > sizes[segment]:
            tree.put(remaining - sizes[segment], sequence_id)
    return placements[:, 0], placements[:, 1]


@dataclass(frozen=True)
class Packer:
    """Sequence packer. Appends ``end_id``, if set, to every document and pads with ``pad_id``.

    A null or empty document yields only ``end_id``, or nothing if that is unset. Null tokens are
    skipped. Every row is packed, including those with null or duplicate ids. Segments of equal
    length are placed in input order, and padding has position id 0. Other columns are ignored, and
    empty input gives an empty index.
    """

    sequence_length: int = 2048
    end_id: int | None = None
    pad_id: int = 0
    dtype: str = "uint16"
    pool_tokens: int = 1 << 22

    def write_ids(self, encoded: DataFrame, folder: str) -> DataFrame:
        """Pack ``doc_id, token_ids`` rows, write them to ``folder`` and return the index."""
        ids = coalesce(array_compact("token_ids"), array()).cast("array<int>")
        return self._write(encoded.select("doc_id", ids), lambda ids: ids, folder)

    def write_texts(
        self, docs: DataFrame, tokenizer: Tokenizer, folder: str
    ) -> DataFrame:
        """Tokenize and pack the texts in one pass, write them to ``folder`` and return the index."""
        return self._write(
            docs.select("doc_id", valid_utf8_text()), tokenizer.encode_all, folder
        )

    def _write(self, df: DataFrame, encode: Callable, folder: str) -> DataFrame:
        df = df.toDF("doc_id", "content").withColumn(
            "doc_id", col("doc_id").cast("long")
        )

        def write_output(path: str) -> None:
            shard_dir = Location(df.sparkSession, f"{path}/shards").make_folder()

            def pack_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                encoded = (
                    pa.record_batch(
                        {"doc_id": batch["doc_id"], "ids": encode(batch["content"])}
                    )
                    for batch in slice_batches(
                        batches, "content", min(SLICE_BYTES, self.pool_tokens)
                    )
                )
                for pool_id, pool in enumerate(
                    coalesce_batches(encoded, 4 * self.pool_tokens)
                ):
                    matrices, index = self._pack(pool)
                    if len(index):
                        shard_name = (
                            f"{TaskContext.get().partitionId():06d}-{pool_id:04d}"
                        )
                        shard_name = _write_shard(shard_dir, shard_name, matrices)
                        yield index.add_column(
                            0, "shard", pa.repeat(shard_name, len(index))
                        )

            map_batches(df, pack_partition, _INDEX_SCHEMA).write.parquet(
                f"{path}/index"
            )

        Location(df.sparkSession, folder).publish_folder(write_output)
        return read_index(df.sparkSession, folder)

    def _pack(self, pool: pa.Table) -> tuple[dict[str, np.ndarray], pa.RecordBatch]:
        tokens, doc_bounds = self._tokens(pool["ids"].combine_chunks())
        seq_len = self.sequence_length
        doc_lengths = np.diff(doc_bounds)
        segments_per_doc = -(-doc_lengths // seq_len)
        doc_indices = np.repeat(np.arange(len(pool)), segments_per_doc)
        doc_offsets = seq_len * concat_ranges(
            np.zeros_like(segments_per_doc), segments_per_doc
        )
        sizes = np.minimum(doc_lengths[doc_indices] - doc_offsets, seq_len)
        rows, columns = best_fit_decreasing(sizes.tolist(), seq_len)

        order = np.lexsort((columns, rows))
        segments_per_row = np.bincount(rows)
        input_ids = np.full((len(segments_per_row), seq_len), self.pad_id, self.dtype)
        position_ids = np.zeros(input_ids.shape, np.min_scalar_type(seq_len - 1))
        cu_seqlens = np.zeros(
            (len(segments_per_row), segments_per_row.max(initial=0) + 1), np.int32
        )
        position_range = np.arange(seq_len)
        segments = np.stack(
            [rows, columns, sizes, doc_bounds[doc_indices] + doc_offsets], axis=1
        )[order].tolist()
        segment_numbers = concat_ranges(
            np.ones_like(segments_per_row), segments_per_row
        )
        for segment_number, (row, column, size, start) in zip(
            segment_numbers, segments, strict=True
        ):
            input_ids[row, column : column + size] = tokens[start : start + size]
            position_ids[row, column : column + size] = position_range[:size]
            cu_seqlens[row, segment_number:] = column + size

        list_offsets = lengths_to_offsets(segments_per_row).astype(np.int32)
        doc_ids = pool["doc_id"].take(doc_indices[order]).combine_chunks()
        index = {
            "row": np.arange(len(segments_per_row), dtype=np.int32),
            "n_tokens": cu_seqlens[:, -1],
            "doc_ids": pa.ListArray.from_arrays(list_offsets, doc_ids),
            "doc_offsets": pa.ListArray.from_arrays(list_offsets, doc_offsets[order]),
        }
        matrices = {
            "cu_seqlens": cu_seqlens,
            "input_ids": input_ids,
            "position_ids": position_ids,
        }
        return matrices, pa.record_batch(index)

    def _tokens(self, ids: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened tokens and document boundaries. Raises if an id overflows ``dtype``."""
        tokens = ids.flatten().cast(self.dtype).to_numpy()
        doc_bounds = lengths_to_offsets(ids.value_lengths().to_numpy())
        if self.end_id is None:
            return tokens, doc_bounds
        return np.insert(tokens, doc_bounds[1:], self.end_id), doc_bounds + np.arange(
            len(doc_bounds)
        )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per sequence. ``doc_offsets`` holds each segment's offset within its document."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index along with each sequence's ``cu_seqlens``, ``input_ids`` and ``position_ids``."""
    index = read_index(spark, folder)
    shard_dir = Location(spark, f"{folder}/shards").uri()

    def load_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_name, matrices = None, {}
        for batch in slice_batches(batches, "n_tokens", _TOKENS_PER_BATCH):
            starts = find_run_starts(batch["shard"].to_numpy(zero_copy_only=False))
            for start, length in zip(
                starts, np.diff(starts, append=len(batch)), strict=True
            ):
                shard_rows = batch.slice(start, length)
                if shard_name != (shard_name := shard_rows["shard"][0].as_py()):
                    with open_file(shard_dir, shard_name) as file:
                        matrices = dict(np.load(file))
                yield _with_matrices(shard_rows, matrices)

    by_shard = index.repartition(SHUFFLE_PARTITIONS.get(spark), "shard")
    schema = ", ".join(
        [_INDEX_SCHEMA, *(f"{name} array<int>" for name in _MATRIX_COLUMNS)]
    )
    return by_shard.sortWithinPartitions("shard", "row").mapInArrow(load_shards, schema)


def _write_shard(folder: str, name: str, matrices: dict[str, np.ndarray]) -> str:
    """Write a shard and return its file name.

    The name includes a content hash, so a task attempt with different output cannot overwrite it.
    """
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for key, matrix in matrices.items():
            np.save(npy_buffer := io.BytesIO(), matrix)
            # Token ids barely compress, whereas positions compress extremely well.
            compression = (
                zipfile.ZIP_STORED if key == "input_ids" else zipfile.ZIP_DEFLATED
            )
            archive.writestr(
                zipfile.ZipInfo(f"{key}.npy"), npy_buffer.getbuffer(), compression, 1
            )
    name = f"{name}-{hashlib.sha256(buffer.getbuffer()).hexdigest()[:12]}.npz"
    with publishing(folder, name) as file:
        file.write(buffer.getbuffer())
    return name


def _with_matrices(
    batch: pa.RecordBatch, matrices: dict[str, np.ndarray]
) -> pa.RecordBatch:
    segments_per_row = batch["doc_ids"].value_lengths().to_numpy()
    for name in _MATRIX_COLUMNS:
        values = matrices[name][batch["row"].to_numpy()].astype(np.int32)
        lengths = np.full(len(values), values.shape[1])
        if name == "cu_seqlens":
            values = values[np.arange(values.shape[1]) <= segments_per_row[:, None]]
            lengths = segments_per_row + 1
        list_array = pa.ListArray.from_arrays(
            lengths_to_offsets(lengths).astype(np.int32), values.ravel()
        )
        batch = batch.append_column(name, list_array)
    return batch
