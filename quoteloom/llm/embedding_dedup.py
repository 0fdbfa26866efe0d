"""Find near-duplicate vectors with sorted random-projection LSH (based on Charikar, 2002).

In each pass, a vector's sort key is the concatenated sign bits of its random projections. Spark
sorts the keys, and each vector is compared with a bounded window of neighbours, so dense clusters
do not cause task skew. Verified pairs from all passes are merged into connected components, and the
links within each component are then counted exactly (see ``link_counts``).

Every vector gets the number of passes required for uniformly distributed data. The initial passes
connect clusters of near-duplicates, and later passes verify only pairs that are not yet connected.
In between, local density is estimated from the length of the key prefix that a component shares
with the one a window away. A match must share a longer prefix to fall within the window, so vectors
in dense regions get extra passes to compensate.

Identical vectors are deduplicated before sorting. The sorts carry a 32-byte sketch instead of the
vector, which is joined back only for rows whose sketch is close to a neighbour's.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    first,
    least,
    lit,
    log1p,
    posexplode,
    size,
    when,
)

from quoteloom.llm.batches import (
    map_batches,
    lengths_to_offsets,
    pack_binary,
    coalesce_batches,
    slice_batches,
    unpack_binary,
)
from quoteloom.llm.components import connected_components
from quoteloom.llm.corpus import with_row_numbers
from quoteloom.llm.link_counts import count_links, normalize_vectors
from quoteloom.operators.graph import compute_kruskal_forest
from quoteloom.operators.groups import (
    left_join_lookup,
    left_join_stored_lookup,
    with_group_aggregates,
)
from quoteloom.settings import SHUFFLE_PARTITIONS
from quoteloom.sources.scratch import materialize

_KEY_BITS = 64
_SKETCH_BITS = 256

# Maximum false-negative rate of the sketch filter for a pair at the similarity threshold.
_SKETCH_MISS_PROBABILITY = 1e-9

# Size of a verification block, in windows.
_WINDOWS_PER_BLOCK = 8

# Number of passes whose keys are computed and stored together. The first set estimates density.
_PASSES_PER_SET = 8
_INITIAL_PASSES = 2

_HASHED_SCHEMA = "node bigint, root bigint, tie int, sketch binary, first_pass int, keys array<bigint>"


@dataclass(frozen=True)
class RandomProjectionSearch:
    """Find pairs with cosine similarity >= ``threshold``, comparing ``window`` neighbours per side.

    The number of passes is chosen so that a pair exactly at the threshold is found with probability
    ``recall``; more similar pairs have higher recall. This holds as long as at most ``window``
    unconnected vectors share a full key. Recall is lower for a vector that matches only a few
    members of a near-duplicate cluster, since each pass compares it with just one window of them.
    """

    threshold: float = 0.95
    window: int = 64
    recall: float = 0.999
    seed: int = 0

    def passes(self, num_vectors: int) -> int:
        """Return the number of passes needed for ``num_vectors`` uniformly distributed vectors."""
        recall_per_pass = self._agreement ** math.ceil(
            math.log2(max(num_vectors / self.window, 2))
        )
        return math.ceil(
            math.log(1 - self.recall) / math.log(max(1 - recall_per_pass, 0.1))
        )

    def verified_links(self, nodes: DataFrame) -> DataFrame:
        """Return ``a, b, cosine`` links for materialized ``node, content, embedding`` rows.

        Each block emits only a spanning forest of its verified pairs, which preserves connectivity.
        """
        initial_links, _, later_links = self._search(nodes)
        return initial_links.union(later_links)

    def components(self, nodes: DataFrame) -> DataFrame:
        """Return the ``connected_components`` of the ``verified_links``."""
        _, roots, later_links = self._search(nodes)
        return connected_components(later_links.select("a", "b").union(roots))

    def _search(self, nodes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the initial passes' links, their components, and the links between components."""
        count = nodes.count()
        base_passes = self.passes(count)
        singletons = nodes.withColumns(
            {"root": col("node"), "passes": lit(base_passes)}
        )
        hashed = self._hash(singletons, seed=(self.seed, 1))
        initial_keys, later_keys = (
            hashed.withColumn(
                "keys", expr(f"filter(keys, (key, k) -> first_pass + k {condition})")
            )
            for condition in (f"< {_INITIAL_PASSES}", f">= {_INITIAL_PASSES}")
        )
        sorted_keys = self._sorted(
            initial_keys, count * _INITIAL_PASSES, "node", "sketch"
        )
        links = materialize(
            self._compare(sorted_keys.withColumn("root", col("node")), singletons)
        )
        roots = connected_components(links)

        def with_root(df: DataFrame) -> DataFrame:
            df = df.drop("root").join(roots, "node", "left")
            return df.withColumn("root", coalesce("root", "node"))

        root_keys = hashed.join(roots, "node", "left_anti")
        extra_passes = materialize(self._further_passes(root_keys, count, base_passes))
        dense_nodes = left_join_stored_lookup(
            with_root(nodes), extra_passes, "root", "node"
        ).filter("passes > 0")
        extra_keys = self._hash(dense_nodes, seed=(self.seed, 2))
        num_keys = count * base_passes + (
            extra_keys.agg(F.sum(size("keys"))).first()[0] or 0
        )
        extra_keys = extra_keys.withColumn(
            "first_pass", col("first_pass") + base_passes
        )
        sorted_keys = self._sorted(
            with_root(later_keys).unionByName(extra_keys),
            num_keys,
            "node",
            "sketch",
            "root",
        )
        return links, roots, self._compare(sorted_keys, with_root(nodes))

    def _hash(self, nodes: DataFrame, seed: tuple[int, int]) -> DataFrame:
        rows = nodes.select(
            "node", "root", F.hash("content").alias("tie"), "passes", "embedding"
        )
        return materialize(
            map_batches(rows, partial(_project, seed=seed), _HASHED_SCHEMA)
        )

    def _sorted(self, hashed: DataFrame, num_keys: int, *columns: str) -> DataFrame:
        """Explode and sort the keys, into partitions large enough that a window spans at most two."""
        max_partitions = num_keys // (64 * self.window) + 1
        order = ("pass", "key", "tie")
        return (
            hashed.select("*", posexplode("keys").alias("pass", "key"))
            .withColumn("pass", expr("first_pass + pass"))
            .select("pass", "key", F.hash("pass", "tie").alias("tie"), *columns)
            .repartitionByRange(
                min(SHUFFLE_PARTITIONS.get(hashed.sparkSession), max_partitions), *order
            )
            .sortWithinPartitions(*order)
        )

    def _compare(self, sorted_keys: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return the verified links between neighbours in different components."""
        sorted_keys = sorted_keys.select("node", "root", "sketch")
        candidates = sorted_keys.mapInArrow(
            self._screen, "part int, block int, place int, node bigint"
        )
        vectors = nodes.select("node", "root", "embedding")
        blocks = candidates.join(vectors, "node").groupBy("part", "block")
        schema = "a bigint, b bigint, cosine double"
        return blocks.applyInArrow(lambda block: self._verify(block), schema)

    def _further_passes(
        self, root_keys: DataFrame, count: int, base_passes: int
    ) -> DataFrame:
        """Return ``root, passes`` for components that need extra passes, using only root keys.

        A group of near-duplicates is already connected, so it counts as one vector. In a cluster,
        the shared prefix length varies widely across passes, so two standard errors are added to
        its mean.
        """
        sorted_keys = self._sorted(
            root_keys.filter("first_pass = 0"), count * _PASSES_PER_SET, "node"
        )
        prefix_lengths = sorted_keys.mapInArrow(
            self._shared_bits, "root bigint, bits int"
        )
        bits = expr(
            f"least(avg(bits) + 2 * nvl(std(bits), 0) / sqrt(count(*)), {_KEY_BITS})"
        )
        recall_per_pass = least(self._agreement ** (bits + 1), lit(0.9))
        passes = ceil(math.log(1 - self.recall) / log1p(-recall_per_pass)) - base_passes
        return (
            prefix_lengths.groupBy("root")
            .agg(passes.alias("passes"))
            .filter("passes > 0")
        )

    def _shared_bits(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the length of the longest prefix each key shares with a key one window away."""
        for rows in coalesce_batches(batches, 1 << 20):
            passes = rows["pass"].to_numpy()
            keys = rows["key"].to_numpy().view(np.uint64)
            ahead = slice(self.window, None)
            behind = slice(None, -self.window)
            prefix_lengths = _KEY_BITS - np.frexp(keys[ahead] ^ keys[behind])[1]
            prefix_lengths[passes[ahead] != passes[behind]] = 0
            bits = np.zeros(len(rows), np.int32)
            bits[ahead] = prefix_lengths
            bits[behind] = np.maximum(bits[behind], prefix_lengths)
            yield pa.record_batch({"root": rows["node"].combine_chunks(), "bits": bits})

    @property
    def _agreement(self) -> float:
        """The per-bit collision probability for a pair at the similarity threshold."""
        return 1 - math.acos(self.threshold) / math.pi

    def _screen(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split a sorted partition into overlapping blocks and keep rows with a close neighbour.

        The first and last windows also go, unfiltered, to blocks shared with adjacent partitions.
        """
        partition_id = TaskContext.get().partitionId()
        window = self.window
        max_distance = self._sketch_limit()

        def build_candidate_batch(
            partition_id: int,
            block_id: int,
            positions: np.ndarray,
            rows: pa.RecordBatch,
        ) -> pa.RecordBatch:
            group_keys = np.repeat(
                np.array([[partition_id], [block_id]], np.int32), len(positions), axis=1
            )
            columns = [
                *group_keys,
                positions.astype(np.int32),
                rows["node"].to_numpy()[positions],
            ]
            return pa.record_batch(columns, ["part", "block", "place", "node"])

        rows = None
        for block_id, rows in enumerate(
            _overlapping_blocks(batches, _WINDOWS_PER_BLOCK * window, window)
        ):
            if block_id == 0:
                yield build_candidate_batch(
                    partition_id, -1, np.arange(min(window, len(rows))), rows
                )
            sketches = (
                unpack_binary(rows["sketch"])[0].view(np.uint64).reshape(len(rows), -1)
            )
            sketches = np.ascontiguousarray(sketches.T)
            is_candidate = np.zeros(len(rows), bool)
            roots = rows["root"].to_numpy()
            for lag in range(1, window + 1):
                distances = np.bitwise_count(
                    sketches[:, lag:] ^ sketches[:, :-lag]
                ).sum(axis=0)
                is_close = (distances <= max_distance) & (roots[lag:] != roots[:-lag])
                is_candidate[lag:] |= is_close
                is_candidate[:-lag] |= is_close
            yield build_candidate_batch(
                partition_id, block_id, np.flatnonzero(is_candidate), rows
            )
        if rows is not None:
            yield build_candidate_batch(
                partition_id + 1, -1, np.arange(-min(window, len(rows)), 0), rows
            )

    def _sketch_limit(self) -> int:
        """Return the maximum Hamming distance expected between the sketches of a matching pair."""
        n, p = _SKETCH_BITS, 1 - self._agreement
        binomial_pmf = [
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        ]
        return int(
            np.searchsorted(np.cumsum(binomial_pmf), 1 - _SKETCH_MISS_PROBABILITY)
        )

    def _verify(self, block: pa.Table) -> pa.Table:
        nodes, roots, positions = (
            block[name].to_numpy() for name in ("node", "root", "place")
        )
        link_tables = []
        for indices, unit_vectors in normalize_vectors(
            block["embedding"].combine_chunks()
        ):
            cosines = unit_vectors @ unit_vectors.T
            in_window = (
                abs(positions[indices, None] - positions[indices]) <= self.window
            )
            is_candidate = in_window & (roots[indices, None] != roots[indices])
            i, j = np.nonzero(np.triu(is_candidate & (cosines >= self.threshold), 1))
            forest_edges = compute_kruskal_forest(len(indices), i, j)[0]
            i, j = i[forest_edges], j[forest_edges]
            link_tables.append(
                pa.table(
                    [nodes[indices[i]], nodes[indices[j]], cosines[i, j]],
                    ["a", "b", "cosine"],
                )
            )
        return pa.concat_tables(link_tables)


def _project(
    batches: Iterator[pa.RecordBatch], seed: tuple[int, int]
) -> Iterator[pa.RecordBatch]:
    """Yield each vector's sketch and sort keys, with one row per set of its ``passes``."""

    def compute_sign_bits(
        unit_vectors: np.ndarray, num_bits: int, stream_id: int
    ) -> np.ndarray:
        """Pack the projection signs. The directions are seeded, so every task uses the same ones."""
        directions = np.random.default_rng((*seed, stream_id)).standard_normal(
            (num_bits, unit_vectors.shape[1])
        )
        return np.packbits(unit_vectors @ directions.T > 0, axis=1)

    for batch in slice_batches(batches, "embedding"):
        for indices, unit_vectors in normalize_vectors(batch["embedding"]):
            sketch_offsets = np.arange(len(unit_vectors) + 1) * (_SKETCH_BITS // 8)
            sketches = pack_binary(
                compute_sign_bits(unit_vectors, _SKETCH_BITS, 0).ravel(), sketch_offsets
            )
            rows = batch.select(["node", "root", "tie"]).take(indices)
            rows = rows.append_column("sketch", sketches)
            passes = batch["passes"].to_numpy()[indices]
            for first_pass in range(0, passes.max(), _PASSES_PER_SET):
                is_active = passes > first_pass
                keys = compute_sign_bits(
                    unit_vectors[is_active], _PASSES_PER_SET * _KEY_BITS, 1 + first_pass
                ).view(">i8")
                key_mask = (
                    first_pass + np.arange(_PASSES_PER_SET) < passes[is_active, None]
                )
                offsets = lengths_to_offsets(key_mask.sum(axis=1)).astype(np.int32)
                key_lists = pa.ListArray.from_arrays(
                    offsets, keys[key_mask].astype(np.int64)
                )
                first_passes = pa.array(np.full(len(key_lists), first_pass, np.int32))
                active_rows = rows.filter(is_active)
                yield active_rows.append_column(
                    "first_pass", first_passes
                ).append_column("keys", key_lists)


def find_near_duplicate_vectors(
    vectors: DataFrame, search: RandomProjectionSearch | None = None
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each ``vec_id, embedding`` row.

    Cosine similarity is computed in double precision between vectors of the same dimension.
    Identical vectors, including duplicate rows, always link. Vectors that are null, empty or zero,
    or contain a null or non-finite element, have no links. ``component_id`` is the minimum ID in
    the connected component, or null if all its IDs are null. Rows with that ID are kept. Extra
    columns are ignored, and empty input produces empty output.
    """
    search = search or RandomProjectionSearch()
    is_valid = expr(
        "exists(embedding, x -> x <> 0) AND forall(embedding, x -> abs(x) < double('infinity'))"
    )
    digest = expr(
        "struct(xxhash64(1, embedding) AS high, xxhash64(2, embedding) AS low)"
    )
    vectors = vectors.select(
        "vec_id", "embedding", when(is_valid, digest).alias("content")
    )
    nodes = with_row_numbers(
        vectors.filter("content IS NOT NULL")
        .groupBy("content")
        .agg(
            F.count("*").alias("copies"),
            F.min("vec_id").alias("least_id"),
            first("embedding").alias("embedding"),
        )
    ).withColumnRenamed("row_number", "node")

    roots = search.components(nodes)
    roots = roots.union(roots.selectExpr("root", "root").distinct())
    aggregates = {"component_id": F.min("least_id"), "members": F.count("*")}
    linked = nodes.drop("embedding").join(roots, "node")
    linked = materialize(with_group_aggregates(linked, "root", "node", aggregates))
    members = linked.select("node", "root", "members", "copies")
    links = count_links(
        members.join(nodes.select("node", "embedding"), "node"), search.threshold
    )

    results = nodes.join(
        linked.select("node", "component_id").join(links, "node"), "node", "left"
    )
    results = results.selectExpr(
        "content",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(component_id, least_id) AS component_id",
    )
    rows = with_row_numbers(vectors.drop("embedding"))
    return (
        left_join_lookup(rows, results, "content", "row_number")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )


def _overlapping_blocks(
    batches: Iterator[pa.RecordBatch], step: int, overlap: int
) -> Iterator[pa.RecordBatch]:
    """Yield blocks that start every ``step`` rows and overlap the next by ``overlap`` rows."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) > step + overlap:
            yield buffer.slice(0, step + overlap)
            buffer = buffer.slice(step)
    if buffer:
        yield buffer
