"""Distributed prefix doubling to find suffixes that share a prefix with an earlier suffix.

Suffixes are ranked by their first ``seed`` bytes. Each pass then pairs the rank at a position with
the rank at a fixed offset, sorts the pairs in Spark, and re-ranks them, so the ranked prefix length
doubles (32, 64, 100 bytes) until it reaches the threshold. Suffixes with a unique rank are dropped.
The rank of a group of equal prefixes is its first position, which avoids counting the preceding
groups and directly shows whether a suffix is a repeat.

This also makes the ranks within a repeat consecutive, so rows can be run-length encoded:
``position + k`` has the pair ``rank + k, next_rank + k`` for all k below ``length``.

Positions are partitioned into blocks of bounded size. A block emits each distinct key only once and
links every duplicate to its previous occurrence, so frequent strings do not cause task skew.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, length

from quoteloom.llm.batches import (
    map_columns,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    find_run_starts,
    scramble,
    slice_batches,
    unpack_binary,
)
from quoteloom.llm.grams import (
    first_occurrence_indices,
    hash_ngrams,
    pack_ngrams,
    sliding_min,
)
from quoteloom.sources.scratch import materialize

_RUN_SCHEMA = "position bigint, length int"
_RANKED_SCHEMA = f"{_RUN_SCHEMA}, rank bigint, is_link boolean"
_SEED_SCHEMA = f"{_RANKED_SCHEMA}, bucket int, text binary"
_PAIR_SCHEMA = f"{_RANKED_SCHEMA}, bucket int, next_rank bigint"

_UNIQUE_RANK = -1

# Minimum sample count for a bucket to be considered hot, and the maximum number of buckets to split.
_SAMPLES_PER_HOT_KEY = 32
_MAX_HOT_KEYS = 1 << 18


@dataclass(frozen=True)
class PrefixDoubling:
    """Ranks the suffixes of text chunks by their first ``threshold`` bytes.

    Each chunk starts at a multiple of ``stride`` and is shorter than ``stride``. ``task_positions``
    is the approximate limit on positions a task holds at once. Like ``seed``, it affects performance
    but never the result.
    """

    threshold: int
    seed: int
    stride: int
    task_positions: int = 1 << 20

    def repeats(self, chunks: DataFrame) -> DataFrame:
        """Return the repeated runs (``position, length``) in materialized ``position, text`` chunks."""
        seeds = self._by_block(
            chunks, partial(self._seeds, self._crowded_buckets(chunks)), _SEED_SCHEMA
        )
        ranked = _sort_and_rank(seeds, self._seed_keys)
        prefix_length = self.seed
        while prefix_length < self.threshold:
            offset = min(prefix_length, self.threshold - prefix_length)
            pairs = self._by_block(
                ranked, partial(_build_rank_pairs, offset), _PAIR_SCHEMA
            )
            ranked = _sort_and_rank(pairs, _pair_keys)
            prefix_length += offset
        return self._by_block(ranked, _find_repeats, _RUN_SCHEMA)

    def _by_block(self, df: DataFrame, func: Callable, schema: str) -> DataFrame:
        block_size = self.stride * max(self.task_positions // self.stride, 1)
        blocks = df.groupBy(expr(f"position div {block_size}"))
        return blocks.applyInArrow(lambda block: func(block), schema)

    def _seeds(self, hot_buckets: np.ndarray, chunks: pa.Table) -> pa.Table:
        """Build a block's seed rows. Adjacent seeds usually share a minimizer, and therefore a row."""
        chunks = chunks.sort_by("position")
        data, offsets = unpack_binary(chunks["text"].combine_chunks())
        counts = np.diff(offsets) - self.seed + 1
        indices = concat_ranges(offsets[:-1], counts)
        positions = concat_ranges(chunks["position"].to_numpy(), counts)
        is_first, links = _link_duplicates(
            positions, pack_ngrams(data, indices, self.seed)
        )
        indices = indices[is_first]
        positions = positions[is_first]

        buckets = self._minimizers(data)[indices]
        if (is_hot := np.isin(buckets, hot_buckets)).any():
            buckets[is_hot] = hash_ngrams(data, self.seed)[indices[is_hot]].astype(
                np.int32
            )
        starts, runs = _runs(positions, bucket=buckets)
        sizes = runs["length"].to_numpy() + self.seed - 1
        text = pack_binary(
            data[concat_ranges(indices[starts], sizes)], lengths_to_offsets(sizes)
        )
        return _concat_links_and_runs(links, runs.append_column("text", text))

    def _seed_keys(self, runs: pa.RecordBatch) -> list[np.ndarray]:
        data, offsets = unpack_binary(runs["text"])
        return pack_ngrams(
            data, concat_ranges(offsets[:-1], runs["length"].to_numpy()), self.seed
        )

    def _minimizers(self, data: np.ndarray) -> np.ndarray:
        ngram_size = max(3 * self.seed // 8, 1)
        return sliding_min(
            hash_ngrams(data, ngram_size), self.seed - ngram_size + 1
        ).astype(np.int32)

    def _crowded_buckets(self, chunks: DataFrame) -> np.ndarray:
        """Sample to find buckets too large for one task. Their seeds are partitioned individually."""

        def compute_buckets(seeds: pa.Array) -> list[np.ndarray]:
            return [self._minimizers(unpack_binary(seeds)[0])[:: self.seed]]

        sample_interval = max(self.task_positions // _SAMPLES_PER_HOT_KEY, 1)
        seeds = chunks.selectExpr(
            f"substring(text, int(1 + pmod(xxhash64(position), {sample_interval})), {self.seed}) AS seed"
        ).filter(length("seed") == self.seed)
        counts = (
            map_columns(seeds, ["seed"], compute_buckets, "bucket int")
            .groupBy("bucket")
            .count()
        )
        hot_buckets = counts.filter(col("count") >= _SAMPLES_PER_HOT_KEY).orderBy(
            desc("count")
        )
        return hot_buckets.limit(_MAX_HOT_KEYS).toArrow()["bucket"].to_numpy()


def _sort_and_rank(runs: DataFrame, keys_of: Callable) -> DataFrame:
    """Sort runs by bucket and position, then rank them. Equal keys always share a bucket.

    The ranks are materialized, so losing an executor only recomputes part of one pass, and the
    shuffle files of that pass can be released afterwards.
    """
    sorted_runs = runs.repartition("bucket").sortWithinPartitions("bucket", "position")
    return materialize(
        sorted_runs.mapInArrow(partial(_rank_batches, keys_of=keys_of), _RANKED_SCHEMA)
    )


def _rank_batches(
    batches: Iterator[pa.RecordBatch], keys_of: Callable
) -> Iterator[pa.RecordBatch]:
    """Rank each repeated key by its first position, one slice at a time. Links pass through.

    First occurrences in a slice's last bucket are carried over, as later slices may repeat them.
    """
    carryover: list[np.ndarray] = []
    for runs in slice_batches(batches, "length"):
        is_link = runs["is_link"].to_numpy(zero_copy_only=False)
        yield runs.filter(is_link).select(["position", "length", "rank", "is_link"])
        if is_link.all():
            continue
        runs = runs.filter(~is_link)
        lengths = runs["length"].to_numpy()
        columns = [
            concat_ranges(runs["position"].to_numpy(), lengths),
            np.repeat(runs["bucket"].to_numpy(), lengths),
            np.zeros(lengths.sum(), bool),
            *keys_of(runs),
        ]
        if carryover:
            columns = [
                np.concatenate(pair) for pair in zip(carryover, columns, strict=True)
            ]
        positions, buckets, is_ranked, *keys = columns

        first_indices = first_occurrence_indices(keys)
        is_first = first_indices == np.arange(len(first_indices))
        is_repeated = ~is_first
        is_repeated[first_indices[is_repeated]] = True
        to_rank = np.flatnonzero(is_repeated & ~is_ranked)
        ranked = _runs(positions[to_rank], rank=positions[first_indices[to_rank]])[1]
        yield from ranked.append_column(
            "is_link", pa.repeat(False, len(ranked))
        ).to_batches()

        is_ranked |= is_repeated
        carryover_indices = np.flatnonzero(is_first & (buckets == buckets[-1]))
        carryover = [column[carryover_indices] for column in columns]


def _build_rank_pairs(offset: int, ranked: pa.Table) -> pa.Table:
    """Build a block's rank pairs, dropping positions where either rank is unique."""
    base, ranks = _resolve_block_ranks(ranked)
    is_repeated = ranks != _UNIQUE_RANK
    indices = np.flatnonzero(is_repeated[:-offset] & is_repeated[offset:])
    is_first, links = _link_duplicates(
        base + indices, [ranks[indices], ranks[indices + offset]]
    )
    indices = indices[is_first]
    rank = ranks[indices]
    next_rank = ranks[indices + offset]
    # The rank difference is constant within a run, so each run spans few buckets.
    buckets = scramble(
        scramble((rank >> 10).view(np.uint64)) + (next_rank - rank).view(np.uint64)
    )
    runs = _runs(
        base + indices, rank=rank, bucket=buckets.astype(np.int32), next_rank=next_rank
    )[1]
    return _concat_links_and_runs(links, runs)


def _pair_keys(runs: pa.RecordBatch) -> list[np.ndarray]:
    lengths = runs["length"].to_numpy()
    return [
        concat_ranges(runs[name].to_numpy(), lengths) for name in ("rank", "next_rank")
    ]


def _find_repeats(ranked: pa.Table) -> pa.Table:
    base, ranks = _resolve_block_ranks(ranked)
    indices = np.flatnonzero(ranks != _UNIQUE_RANK)
    return _runs(base + indices[ranks[indices] < base + indices])[1]


def _resolve_block_ranks(ranked: pa.Table) -> tuple[int, np.ndarray]:
    """Return the block's first ranked position and the ranks from there on, with links resolved."""
    lengths = ranked["length"].to_numpy()
    positions, values = (
        concat_ranges(ranked[name].to_numpy(), lengths) for name in ("position", "rank")
    )
    is_link = np.repeat(ranked["is_link"].to_numpy(), lengths)
    targets = values[is_link]
    base = targets.min(initial=positions.min())
    ranks = np.full(positions.max() + 1 - base, _UNIQUE_RANK)
    # A key repeated only within this block appeared unique in the sort, so it received no rank.
    ranks[targets - base] = targets
    ranks[positions - base] = values
    unresolved = positions[is_link] - base
    is_pending = np.zeros(len(ranks), bool)
    is_pending[unresolved] = True
    while len(unresolved):
        targets = ranks[unresolved] - base
        ranks[unresolved], is_pending[unresolved] = ranks[targets], is_pending[targets]
        unresolved = unresolved[is_pending[unresolved]]
    return base, ranks


def _link_duplicates(
    positions: np.ndarray, keys: list[np.ndarray]
) -> tuple[np.ndarray, pa.Table]:
    """Return a mask of each key's first occurrence in a block, and link rows for the duplicates.

    Each link points to the previous occurrence of its key, so periodic text encodes as a single run.
    """
    first_indices = first_occurrence_indices(keys)
    is_first = first_indices == np.arange(len(first_indices))
    duplicates = np.flatnonzero(~is_first)
    groups, by_group = np.divmod(
        np.sort(first_indices[duplicates] * len(first_indices) + duplicates),
        max(len(first_indices), 1),
    )
    previous = first_indices.copy()
    previous[by_group[1:]] = np.where(
        groups[1:] == groups[:-1], by_group[:-1], groups[1:]
    )
    links = _runs(positions[duplicates], rank=positions[previous[duplicates]])[1]
    links = links.append_column("is_link", pa.repeat(True, len(links)))
    arbitrary_buckets = links["position"].to_numpy().astype(np.int32)
    return is_first, links.append_column("bucket", pa.array(arbitrary_buckets))


def _concat_links_and_runs(links: pa.Table, runs: pa.Table) -> pa.Table:
    runs = runs.append_column("is_link", pa.repeat(False, len(runs)))
    return pa.concat_tables([links, runs], promote_options="default")


def _runs(positions: np.ndarray, **columns: np.ndarray) -> tuple[np.ndarray, pa.Table]:
    """Run-length encode the positions, returning the run start indices and one row per run.

    Within a run, ``bucket`` is constant and every other column increments by one.
    """
    run_keys = (v if name == "bucket" else v - positions for name, v in columns.items())
    starts = find_run_starts(positions - np.arange(len(positions)), *run_keys)
    lengths = np.diff(starts, append=len(positions)).astype(np.int32)
    start_values = {name: values[starts] for name, values in columns.items()}
    return starts, pa.table(
        {"position": positions[starts], "length": lengths} | start_values
    )
