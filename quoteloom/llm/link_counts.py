"""Count each vector's neighbours by cosine similarity within its connected component.

A windowed neighbour search covers only part of a large component, so the full counts are computed
here. No pairs are materialised: each component is split into tiles, and counts come from matrix
products of tile pairs. Vectors within half the threshold angle of a centroid (the core) are all
neighbours and need no pairwise comparison. The cost of a large cluster of near-duplicates is
therefore dominated by its outliers (the rim).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from quoteloom.llm.batches import map_columns
from quoteloom.operators.groups import left_join_lookup, with_group_aggregates
from quoteloom.settings import TILE_SIZE
from quoteloom.sources.scratch import materialize

# Prevents floating-point error from classifying a vector just outside the core as inside it.
_THRESHOLD_MARGIN = 1e-9

_NODE_COLUMNS = ("node", "copies", "embedding")


def normalize_vectors(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indices and L2-normalised matrix."""
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        matrix = (
            vectors.take(indices)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dim)
        )
        # Scaling by a power of two is exact and avoids overflow when squaring extreme values.
        matrix = np.ldexp(matrix, -np.frexp(abs(matrix).max(axis=1, keepdims=True))[1])
        yield indices, matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(
            1e-300
        )


def count_links(nodes: DataFrame, threshold: float) -> DataFrame:
    """Return ``node, links``, where ``links`` is the total ``copies`` of the node's neighbours.

    Neighbours are other nodes with the same ``root`` and cosine similarity of at least ``threshold``.
    The input has the columns ``node, root, copies, embedding`` and ``members``, the component size.
    """
    tile_size = TILE_SIZE.get(nodes.sparkSession)
    nodes = materialize(nodes)
    small_components = nodes.filter(col("members") <= tile_size)
    cells = small_components.selectExpr(
        "root", "0 AS low", "0 AS high", "0 AS tile", *_NODE_COLUMNS
    )
    large_components = nodes.filter(col("members") > tile_size)
    if not large_components.count():
        return _count_links_in_cells(cells, threshold)

    tiled = _assign_tiles(
        materialize(_with_core_flag(large_components, threshold, tile_size)), tile_size
    )
    num_other_tiles = "if(is_core, rim_tiles, rim_tiles + core_tiles)"
    other_tile = f"explode(sequence(0, {num_other_tiles} - 1)) AS other"
    cell_exprs = ("root", "least(tile, other)", "greatest(tile, other)", "tile")
    paired = (
        tiled.filter(f"{num_other_tiles} > 0")
        .selectExpr("*", other_tile)
        .selectExpr(*cell_exprs, *_NODE_COLUMNS)
    )
    core_counts = tiled.filter("is_core").selectExpr("node", "core_copies - copies")
    counts = _count_links_in_cells(cells.union(paired), threshold).union(core_counts)
    return counts.groupBy("node").agg(F.sum("links").alias("links"))


def _with_core_flag(nodes: DataFrame, threshold: float, tile_size: int) -> DataFrame:
    """Add ``is_core``. Counts are exact for any centroid, so a sample of about one tile suffices."""
    min_cosine = math.cos(math.acos(threshold) / 2) + _THRESHOLD_MARGIN

    def compute_centroid(sample: pa.Table) -> pa.Table:
        ((_, unit_vectors),) = normalize_vectors(sample["embedding"].combine_chunks())
        return pa.table(
            {"root": sample["root"][:1], "centre": [unit_vectors.mean(axis=0)]}
        )

    def flag_core(vectors: pa.ListArray, centroids: pa.ListArray) -> list[np.ndarray]:
        is_core = np.zeros(len(vectors), bool)
        dim_groups = zip(
            normalize_vectors(vectors), normalize_vectors(centroids), strict=True
        )
        for (indices, unit_vectors), (_, unit_centroids) in dim_groups:
            is_core[indices] = (unit_vectors * unit_centroids).sum(axis=1) >= min_cosine
        return [is_core]

    sample = nodes.filter(f"node = root OR pmod(xxhash64(node), members) < {tile_size}")
    centroids = sample.groupBy("root").applyInArrow(
        compute_centroid, "root bigint, centre array<double>"
    )
    with_centroids = left_join_lookup(nodes, centroids, "root", "node").withColumn(
        "vector", col("embedding")
    )
    return map_columns(
        with_centroids, ["vector", "centre"], flag_core, "is_core boolean"
    )


def _assign_tiles(nodes: DataFrame, tile_size: int) -> DataFrame:
    """Hash each node to a tile of its component. Rim tiles are numbered before core tiles."""
    aggregates = {
        "rim_tiles": expr(f"int(ceil(count_if(NOT is_core) / {tile_size}))"),
        "core_tiles": expr(f"int(ceil(count_if(is_core) / {tile_size}))"),
        "core_copies": expr("sum(copies) FILTER (WHERE is_core)"),
    }
    tile_expr = "if(is_core, rim_tiles + pmod(hash(node), core_tiles), pmod(hash(node), rim_tiles))"
    return with_group_aggregates(nodes, "root", "node", aggregates).withColumn(
        "tile", expr(tile_expr)
    )


def _count_links_in_cells(cells: DataFrame, threshold: float) -> DataFrame:
    """Count links per cell: between all nodes of a single tile, or only across a pair of tiles."""

    def count_cell_links(cell: pa.Table) -> pa.Table:
        ((_, unit_vectors),) = normalize_vectors(cell["embedding"].combine_chunks())
        group_ids = cell[
            "node" if cell["low"][0] == cell["high"][0] else "tile"
        ].to_numpy()
        is_link = (unit_vectors @ unit_vectors.T >= threshold) & (
            group_ids[:, None] != group_ids
        )
        return pa.table(
            {"node": cell["node"], "links": is_link @ cell["copies"].to_numpy()}
        )

    return cells.groupBy("root", "low", "high").applyInArrow(
        count_cell_links, "node bigint, links bigint"
    )
