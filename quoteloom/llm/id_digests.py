"""SHA-256 digests of sorted id lists that may be too large to fit in a single row."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, collect_list, shiftright, sort_array

from quoteloom.llm.batches import map_batches

# Ids that differ only in this many low bits are serialised in the same block.
_BLOCK_BITS = 16
_ROWS_PER_BATCH = 10_000


def hash_id_lists(df: DataFrame, key_col: str, id_col: str) -> DataFrame:
    """For each binary key, return the ``sha256`` of its comma-separated ids in ascending order.

    Ids are sorted and serialised in parallel, in blocks of bounded size. Hashing is inherently
    sequential, so each key's blocks are streamed through the hash rather than held in memory.
    """
    sorted_ids = sort_array(collect_list(id_col)).cast("array<string>")
    blocks = df.groupBy(key_col, shiftright(id_col, _BLOCK_BITS).alias("block"))
    blocks = blocks.agg(array_join(sorted_ids, ",").cast("binary").alias("ids"))
    sorted_blocks = (
        blocks.repartition(key_col)
        .sortWithinPartitions(key_col, "block")
        .select(key_col, "ids")
    )
    return map_batches(sorted_blocks, _hash_batches, "key binary, sha256 string").toDF(
        key_col, "sha256"
    )


def _hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks = (
        pair
        for batch in batches
        for pair in zip(*batch.to_pydict().values(), strict=True)
    )
    digests = (
        {"key": key, "sha256": _sha256_hex(map(itemgetter(1), group))}
        for key, group in groupby(blocks, itemgetter(0))
    )
    while records := list(islice(digests, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(records)


def _sha256_hex(blocks: Iterator[bytes]) -> str:
    digest = hashlib.sha256(next(blocks))
    for block in blocks:
        digest.update(b"," + block)
    return digest.hexdigest()
