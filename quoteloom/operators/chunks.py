"""Skew-resistant window computations over series that are too long for one task.

A window partitioned by instrument sends all rows of a hot instrument to one task, and an
unpartitioned window does the same with the whole table. ``Chunks`` range-partitions long series
into consecutive chunks instead. An operator runs its windows within each chunk and gets cross-chunk
state (a row count, the last known value) from a summary with one row per chunk.

Chunk boundaries are sampled, then embedded in the plan as literals. A task retried after an
executor loss therefore sees the same chunks, so no checkpointing is needed.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    desc,
    expr,
    from_json,
    lit,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType, StructType

from quoteloom.functions.utc import JSON_TIMESTAMP_OPTIONS
from quoteloom.settings import MIN_CHUNK_ROWS, SHUFFLE_PARTITIONS

CHUNK = "chunk"

# Chunks are hash-partitioned, so partitions are balanced only if each gets several chunks.
CHUNKS_PER_PARTITION = 8

# A single-series table has no other source of parallelism, so it is split even when short.
MIN_DEDICATED_CHUNK_ROWS = 64

# Together these bound the sample size, the literals in the plan and the broadcast summaries.
MAX_CHUNKS = 32_768
SAMPLES_PER_CHUNK = 16


@dataclass(frozen=True)
class Chunks:
    """Chunk boundaries for the series in a table. Short series are not split.

    ``place`` is the schema of the sort key: the series key followed by the order columns. ``cuts``
    holds the boundaries as sorted, JSON-encoded sort keys, and ``split_series`` holds the series
    keys that have a boundary. Results never depend on where the boundaries fall.
    """

    keys: tuple[str, ...]
    place: StructType
    cuts: tuple[str, ...]
    split_series: tuple

    @classmethod
    def of(cls, df: DataFrame, key: str | None, order: Sequence[str]) -> "Chunks":
        """Sample boundaries for each ``key``'s series, or for all of ``df`` as a single series.

        Only rows that tie on all ``order`` columns are guaranteed to share a chunk. The boundaries
        are valid for any DataFrame with these columns, so sample the cheapest one to scan.
        """
        keys = (key,) if key else ()
        sort_keys_df = df.select(*keys, *order)
        row_count = sort_keys_df.count()
        target_chunks = min(
            CHUNKS_PER_PARTITION * SHUFFLE_PARTITIONS.get(df.sparkSession), MAX_CHUNKS
        )
        min_rows = MIN_CHUNK_ROWS.get(df.sparkSession)
        if key is None:
            min_rows = min(min_rows, MIN_DEDICATED_CHUNK_ROWS)
        chunk_rows = max(min_rows, math.ceil(row_count / target_chunks))
        if row_count <= chunk_rows:
            return cls(keys, sort_keys_df.schema, (), ())

        stride = min(SAMPLES_PER_CHUNK, chunk_rows)
        sample = (
            sort_keys_df.sample(stride / chunk_rows, seed=0)
            .limit(2 * SAMPLES_PER_CHUNK * target_chunks)
            .orderBy(*sort_keys_df.columns)
            .select(key or lit(None), to_json(struct("*"), JSON_TIMESTAMP_OPTIONS))
            .collect()
        )
        bounds_by_series = {
            series: [sort_key for _, sort_key in rows][stride::stride]
            for series, rows in groupby(sample, key=lambda row: row[0])
        }
        return cls(
            keys,
            sort_keys_df.schema,
            tuple(
                sort_key for bounds in bounds_by_series.values() for sort_key in bounds
            ),
            tuple(series for series, bounds in bounds_by_series.items() if bounds),
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a ``chunk`` column that is non-decreasing within each series.

        Its value is the number of boundaries at or before the row, found by a binary search with
        one step per projection.
        """
        schema = ArrayType(self.place)
        levels = {
            f"pivots_{height}": from_json(
                lit(f"[{','.join(self._pivots(height))}]"), schema
            )
            for height in reversed(range(len(self.cuts).bit_length()))
        }
        sort_key_sql = ", ".join(f"`{name}`" for name in self.place.names)
        df = df.withColumns({CHUNK: lit(0), **levels})
        for level in levels:
            branch_bit = f"if(get({level}, {CHUNK}) <= struct({sort_key_sql}), 1, 0)"
            df = df.withColumn(CHUNK, expr(f"2 * {CHUNK} + {branch_bit}"))
        return df.drop(*levels)

    def window(self, *order: Column | str) -> WindowSpec:
        """Return a window partitioned by series key and chunk."""
        return Window.partitionBy(*self.keys, CHUNK).orderBy(*order)

    def earlier(self, count: int | None = None) -> WindowSpec:
        """Return a window over a series' preceding chunk summaries: all, or the last ``count``."""
        return self._preceding(asc(CHUNK), count)

    def later(self, count: int | None = None) -> WindowSpec:
        """Like ``earlier``, but in descending order: the next chunk is the frame's last row."""
        return self._preceding(desc(CHUNK), count)

    def carry(
        self,
        df: DataFrame,
        summary_aggs: dict[str, Column],
        *carry_exprs: dict[str, Column],
        windowed: str | None = None,
    ) -> DataFrame:
        """Join each row with state computed from the other chunks of its series.

        ``summary_aggs`` holds per-chunk aggregates. Each dict in ``carry_exprs`` holds window
        functions, over ``earlier()`` or ``later()``, of previously defined columns. Their results
        are added to ``df``, and are null for unsplit series. Only split series are aggregated, so
        at most two rows per boundary are broadcast. For a single series Spark warns about an
        unpartitioned window; that window only processes these summaries.

        If the aggregates depend on the per-chunk window, pass one of its non-negative output
        columns as ``windowed``. This prevents the split-series filter from being pushed below the
        window, so its shuffle is reused.
        """
        in_split_series = (
            col(self.keys[0]).isin(*self.split_series)
            if self.keys
            else lit(bool(self.cuts))
        )
        if windowed and self.cuts:
            in_split_series |= col(windowed) < 0
        summary_df = (
            df.filter(in_split_series)
            .groupBy(*self.keys, CHUNK)
            .agg(*(column.alias(name) for name, column in summary_aggs.items()))
        )
        for columns in carry_exprs:
            summary_df = summary_df.withColumns(columns)
        # A struct join key stops Spark from inferring filters that would prevent shuffle reuse.
        join_key = struct(*self.keys, CHUNK).alias("address")
        summary_df = summary_df.select(
            join_key, *(name for columns in carry_exprs for name in columns)
        )
        keyed_df = df.select("*", join_key)
        return keyed_df.join(broadcast(summary_df), "address", "left").drop("address")

    def _pivots(self, height: int) -> tuple[str, ...]:
        """Return the boundaries on one level of the binary search tree; leaves have height 0."""
        return self.cuts[2**height - 1 :: 2 ** (height + 1)]

    def _preceding(self, sort_order: Column, count: int | None) -> WindowSpec:
        start = Window.unboundedPreceding if count is None else -count
        return Window.partitionBy(*self.keys).orderBy(sort_order).rowsBetween(start, -1)
