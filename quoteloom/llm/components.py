"""Distributed connected components for graphs of any size with 64-bit integer node ids.

The algorithm follows Kim, Han and Park, "UniCon: A unified star-operation to efficiently find
connected components on a cluster of commodity hardware" (2022). Nodes are hash-partitioned. In each
iteration, a partition receives the edges incident to its nodes and replaces each local component
with a tree: every node points to the smallest node in its own partition, and those point to the
smallest node overall. As a result, no single node accumulates the edges of an entire component.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_distinct, explode

from quoteloom.llm.batches import coalesce_batches
from quoteloom.operators.graph import compute_kruskal_forest
from quoteloom.sources.scratch import materialize

# Buffer size and partition count for the map-side reduction to trees before the first shuffle.
_POOL_BYTES = 1 << 23
_POOL_PARTITIONS = 256

_EDGE_SCHEMA = "node bigint, parent bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for the edges ``a, b``, where ``root`` is the smallest reachable node.

    Root nodes have no row of their own. Self-loops and duplicate edges are allowed; null endpoints
    are not.
    """
    links = edges.selectExpr("bigint(a) AS node", "bigint(b) AS parent")
    forest = materialize(
        _with_partition_ids(links, _POOL_PARTITIONS).mapInArrow(
            _reduce_edges_locally, _EDGE_SCHEMA
        )
    )
    # The root of a giant component receives up to num_partitions ** 2 edges. Using the cube root
    # keeps that within one partition's share of the edges.
    num_partitions = int(forest.count() ** (1 / 3)) + 1
    partition_id = explode(array_distinct(array("node_part", "parent_part")))
    schema = f"{_EDGE_SCHEMA}, root bigint, own boolean, settled boolean"
    while True:
        grouped = (
            _with_partition_ids(forest, num_partitions)
            .withColumn("part", partition_id)
            .groupBy("part")
        )
        forest = materialize(grouped.applyInArrow(_merge_partition, schema))
        if not forest.filter("NOT settled").count():
            return forest.filter("own").select("node", "root")


def _with_partition_ids(links: DataFrame, num_partitions: int) -> DataFrame:
    endpoint_cols = ("node", "parent")
    return links.selectExpr(
        *endpoint_cols,
        *(
            f"pmod(hash({col}), {num_partitions}) AS {col}_part"
            for col in endpoint_cols
        ),
    )


def _reduce_edges_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for table in coalesce_batches(batches, _POOL_BYTES):
        yield from _build_spanning_forest(table, own_part=None).select(
            ["node", "parent"]
        ).to_batches()


def _merge_partition(links: pa.Table) -> pa.Table:
    return _build_spanning_forest(links, own_part=links["part"][0].as_py())


def _build_spanning_forest(links: pa.Table, own_part: int | None) -> pa.Table:
    """Replace the edges with a forest, marked ``settled`` if all cross-partition edges end at a root.

    Once every partition has converged in this way, the two partitions that share an edge agree on
    its root.
    """
    endpoints, endpoint_parts = (
        np.concatenate(
            [links[f"node{suffix}"].to_numpy(), links[f"parent{suffix}"].to_numpy()]
        )
        for suffix in ("", "_part")
    )
    nodes, first_indices, inverse = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    part, (u, v), node_indices = (
        endpoint_parts[first_indices],
        inverse.reshape(2, -1),
        np.arange(len(nodes)),
    )
    root = _first_occurrence_indices(compute_kruskal_forest(len(nodes), u, v)[1])
    local_root = _first_occurrence_indices(part.astype(np.int64) * len(nodes) + root)
    parent = np.where(local_root == node_indices, root, local_root)
    converged = np.all((part[u] == part[v]) | (v == root[u]))
    forest = {
        "node": nodes,
        "parent": nodes[parent],
        "root": nodes[root],
        "own": part == own_part,
    }
    return pa.table(forest | {"settled": np.full(len(nodes), converged)}).filter(
        parent != node_indices
    )


def _first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    _, first_indices, inverse = np.unique(
        values, return_index=True, return_inverse=True
    )
    return first_indices[inverse]
