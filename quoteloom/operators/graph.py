"""Minimum spanning forests and connected components for many disjoint graphs at once.

Edges have the columns ``graph, a, b, cost``, and no node belongs to two graphs. Edges are ordered
by ``cost, a, b``, which makes the minimum spanning forest unique. The input is scanned more than
once, so it should be cheap to read, such as a materialized table.

A graph within the size limit is solved in a single task. While any graph exceeds the limit, joins
contract nodes along their minimum-cost edges (Boruvka's algorithm); each iteration removes about a
quarter of the nodes.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, struct

from quoteloom.operators.groups import left_join_lookup, with_group_aggregates
from quoteloom.settings import MAX_EDGES_PER_TASK
from quoteloom.sources.scratch import materialize

_EDGE_ORDER = ("cost", "a", "b")


def spanning_forest(edges_df: DataFrame) -> DataFrame:
    """Return the edges of the minimum spanning forest, with all input columns."""
    contracted_df, merge_dfs = _contract_graph(edges_df)
    columns = edges_df.columns

    def compute_local_forest(edges: pa.Table) -> pa.Table:
        edges = edges.flatten().sort_by(
            [(f"edge.{name}", "ascending") for name in _EDGE_ORDER]
        )
        nodes, u, v = _index_nodes(edges)
        forest_edges = edges.take(compute_kruskal_forest(len(nodes), u, v)[0])
        return pa.table({name: forest_edges[f"edge.{name}"] for name in columns})

    forest_df = contracted_df.groupBy("graph").applyInArrow(
        compute_local_forest, edges_df.schema
    )
    for merge_df in merge_dfs:
        forest_df = forest_df.unionByName(merge_df.select("edge.*"))
    return forest_df


def components(edges_df: DataFrame) -> DataFrame:
    """Return ``node, component, size`` for every node with an edge.

    Each connected component is labelled with its smallest node.
    """
    contracted_df, merge_dfs = _contract_graph(edges_df)

    def label_local_components(edges: pa.Table) -> pa.Table:
        nodes, u, v = _index_nodes(edges)
        roots = compute_kruskal_forest(len(nodes), u, v)[1]
        _, first_idx, component_idx, sizes = np.unique_all(roots)
        min_nodes = nodes.take(first_idx[component_idx])
        return pa.table(
            {"node": nodes, "component": min_nodes, "size": sizes[component_idx]}
        )

    labels_df = (
        contracted_df.select("graph", "u", "v")
        .groupBy("graph")
        .applyInArrow(
            label_local_components, "node string, component string, size bigint"
        )
    )
    return _propagate_component_labels(labels_df, merge_dfs) if merge_dfs else labels_df


def compute_kruskal_forest(
    num_nodes: int, u: np.ndarray, v: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forest's edge indices and each node's root, given edges sorted by cost."""
    nodes = np.arange(num_nodes)
    roots = nodes
    in_forest = np.zeros(len(u), bool)
    cross_edges = np.arange(len(u))
    while len(
        cross_edges := cross_edges[roots[u[cross_edges]] != roots[v[cross_edges]]]
    ):
        min_edge = np.full(num_nodes, len(u))
        np.minimum.at(min_edge, roots[u[cross_edges]], cross_edges)
        np.minimum.at(min_edge, roots[v[cross_edges]], cross_edges)
        active_roots = np.flatnonzero(min_edge < len(u))
        selected_edges = min_edge[active_roots]
        in_forest[selected_edges] = True
        parents = nodes.copy()
        parents[active_roots] = (
            roots[u[selected_edges]] + roots[v[selected_edges]] - active_roots
        )
        # Break two-cycles: if two trees point at each other, the lower index becomes the root.
        parents = np.where(
            (parents[parents] == nodes) & (nodes < parents), nodes, parents
        )
        while (parents != parents[parents]).any():
            parents = parents[parents]
        roots = parents[roots]
    return np.flatnonzero(in_forest), roots


def _index_nodes(edges: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    nodes = pa.chunked_array(edges["u"].chunks + edges["v"].chunks).unique().sort()
    return nodes, *(pc.index_in(edges[endpoint], nodes).to_numpy() for endpoint in "uv")


def _contract_graph(edges_df: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Contract edges until every graph fits in a single task.

    Returns the remaining edges ``graph, u, v, edge`` between merged nodes, and each iteration's
    merges ``node, host, edge``. ``host`` is the merge target and ``edge`` is the original edge.
    """
    max_edges = MAX_EDGES_PER_TASK.get(edges_df.sparkSession)
    edge = struct(
        *_EDGE_ORDER, *(name for name in edges_df.columns if name not in _EDGE_ORDER)
    )
    contracted_df = edges_df.select(
        "graph", col("a").alias("u"), col("b").alias("v"), edge.alias("edge")
    )
    merge_dfs: list[DataFrame] = []
    while (
        not contracted_df.groupBy("graph")
        .count()
        .filter(col("count") > max_edges)
        .isEmpty()
    ):
        merge_dfs.append(
            materialize(_choose_merge_targets(contracted_df, toss=len(merge_dfs)))
        )
        contracted_df = materialize(_normalize_edges(contracted_df, merge_dfs[-1]))
    return contracted_df, merge_dfs


def _choose_merge_targets(edges_df: DataFrame, toss: int) -> DataFrame:
    """Pair each source node with its minimum-cost neighbour, if that neighbour is a target.

    A hash seeded by ``toss`` makes each node either a source or a target, so no target is itself
    merged into another node in the same iteration.
    """
    directed_df = edges_df.selectExpr("stack(2, u, v, v, u) AS (node, host)", "edge")
    return (
        directed_df.filter(f"xxhash64(node, {toss}) < 0")
        .groupBy("node")
        .agg(F.min(struct("edge", "host")).alias("cheapest"))
        .select("node", "cheapest.*")
        .filter(f"xxhash64(host, {toss}) >= 0")
    )


def _normalize_edges(edges_df: DataFrame, merge_df: DataFrame) -> DataFrame:
    for endpoint in "uv":
        targets_df = merge_df.select(col("node").alias(endpoint), "host")
        joined_df = left_join_lookup(edges_df, targets_df, endpoint, spread_by="edge")
        edges_df = joined_df.withColumn(endpoint, coalesce("host", endpoint)).drop(
            "host"
        )
    return (
        edges_df.filter("u <> v")
        .groupBy("graph", least("u", "v").alias("u"), greatest("u", "v").alias("v"))
        .agg(F.min("edge").alias("edge"))
    )


def _propagate_component_labels(
    labels_df: DataFrame, merge_dfs: list[DataFrame]
) -> DataFrame:
    """Replay the merges in reverse, assigning each merged node to its target's component."""
    members_df = labels_df.selectExpr("node", "component AS root")
    for merge_df in reversed(merge_dfs):
        joined_df = left_join_lookup(
            merge_df,
            members_df.withColumnRenamed("node", "host"),
            "host",
            spread_by="node",
        )
        # A merge target with no remaining edges has no row yet, so it is its own root.
        new_members_df = joined_df.selectExpr(
            "explode(array(node, host))", "coalesce(root, host)"
        )
        members_df = materialize(members_df.union(new_members_df).distinct())
    aggs = {"component": F.min("node"), "size": count("*")}
    return with_group_aggregates(members_df, "root", "node", aggs).drop("root")
