"""Correlate instruments' daily returns with benchmarks and with each other within peer groups.

Two series are compared on the days when both have a return, given at least ``MIN_COMMON_DAYS``.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from quoteloom.functions.aggregates import pearson_corr, slope
from quoteloom.operators import graph
from quoteloom.operators.daily import collect_return_series
from quoteloom.operators.joins import join_lookup
from quoteloom.operators.ragged import build_day_matrix
from quoteloom.operators.tiles import TilePair, assign_tiles, compare_tiles
from quoteloom.sources.scratch import materialize

MIN_COMMON_DAYS = 20

# A variance below this fraction of the sum of squares has lost too much precision to cancellation,
# so the pair is recomputed with the two-pass algorithm.
_MIN_STABLE_VARIANCE = 1e-4

_PAIR_SCHEMA = "instrument_a string, instrument_b string, peer_group string"


def compute_benchmark_exposures(
    returns: DataFrame, benchmarks: Sequence[str]
) -> DataFrame:
    """Compute ``n, r, beta`` per instrument against a few benchmarks, including self-pairs.

    ``returns`` is scanned several times, so it should be materialized.
    """
    benchmark_returns = returns.where(col("instrument").isin(*benchmarks)).selectExpr(
        "instrument AS benchmark", "day", "log_return AS benchmark_return"
    )
    return (
        join_lookup(returns, benchmark_returns, ["day"])
        .groupBy("instrument", "benchmark")
        .agg(
            count("*").alias("n"),
            pearson_corr("benchmark_return", "log_return").alias("r"),
            slope("benchmark_return", "log_return").alias("beta"),
        )
        .where(col("n") >= MIN_COMMON_DAYS)
    )


def compute_peer_correlations(returns: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return one correlation per pair in each peer group; null if either series is constant."""

    def correlate_pairs(tiles: TilePair) -> pa.Table:
        n, r = _correlate(tiles)
        a, b, n, r = tiles.pairs(n >= MIN_COMMON_DAYS, n, r)
        return _build_pair_table(
            tiles, a, b, n=n.astype(np.int64), r=pa.array(r, from_pandas=True)
        )

    return _compare_peers(returns, instruments, correlate_pairs, "n bigint, r double")


def build_correlation_forest(returns: DataFrame, instruments: DataFrame) -> DataFrame:
    """Build the maximum spanning forest of each peer group's correlation graph.

    Edges are ranked by correlation rounded to six decimals, then by name. An edge that is redundant
    within a tile pair is redundant in the whole group, so each task emits only its local forest.
    """

    def build_local_forest(tiles: TilePair) -> pa.Table:
        r = _correlate(tiles)[1]
        a, b, r = tiles.pairs(~np.isnan(r), r)
        cost = -np.rint(r * 1e6).astype(np.int64)
        order = np.lexsort((b, a, cost))
        forest_edges = order[
            graph.compute_kruskal_forest(tiles.members.num_rows, a[order], b[order])[0]
        ]
        return _build_pair_table(
            tiles,
            a[forest_edges],
            b[forest_edges],
            r=r[forest_edges],
            cost=cost[forest_edges],
        )

    candidate_edges = _compare_peers(
        returns, instruments, build_local_forest, "r double, cost bigint"
    )
    forest = graph.spanning_forest(
        materialize(candidate_edges).toDF("a", "b", "graph", "r", "cost")
    )
    return forest.toDF(*candidate_edges.columns).drop("cost")


def assign_clusters(
    returns: DataFrame, instruments: DataFrame, min_r: float = 0.8
) -> DataFrame:
    """Cluster peers into connected components, linked by correlations of at least ``min_r``.

    Each task emits only enough edges to preserve connectivity, along with its nodes' degrees.
    """

    def build_star_edges(tiles: TilePair) -> pa.Table:
        num_nodes = tiles.members.num_rows
        a, b = tiles.pairs(_correlate(tiles)[1] >= min_r)
        degrees = np.bincount(np.concatenate([a, b]), minlength=num_nodes)
        linked_nodes = np.flatnonzero(degrees)
        roots = graph.compute_kruskal_forest(num_nodes, a, b)[1]
        return _build_pair_table(
            tiles, linked_nodes, roots[linked_nodes], n_links=degrees[linked_nodes]
        )

    star_edges = materialize(
        _compare_peers(returns, instruments, build_star_edges, "n_links bigint")
    )
    star_edges = star_edges.toDF("a", "b", "graph", "n_links")
    components = graph.components(
        star_edges.where("a <> b").selectExpr("graph", "a", "b", "0 AS cost")
    )
    degrees = star_edges.groupBy(col("a").alias("instrument")).agg(
        F.sum("n_links").alias("n_links")
    )
    return (
        instruments.join(
            components.withColumnRenamed("node", "instrument"), "instrument", "left"
        )
        .join(degrees, "instrument", "left")
        .selectExpr(
            "instrument",
            "coalesce(component, instrument) AS cluster_id",
            "coalesce(size, 1) AS cluster_size",
            "coalesce(n_links, 0) AS n_links",
        )
    )


def _compare_peers(
    returns: DataFrame,
    instruments: DataFrame,
    compare_fn: Callable[[TilePair], pa.Table],
    metrics_schema: str,
) -> DataFrame:
    members = instruments.select("instrument", "peer_group").where(
        "peer_group IS NOT NULL"
    )
    series = collect_return_series(returns, MIN_COMMON_DAYS)
    tiled = series.join(assign_tiles(members, ["peer_group"]), "instrument")
    return compare_tiles(
        tiled, ["peer_group"], compare_fn, f"{_PAIR_SCHEMA}, {metrics_schema}"
    )


def _build_pair_table(
    tiles: TilePair, a: np.ndarray, b: np.ndarray, **metrics
) -> pa.Table:
    peer_groups = tiles.members["peer_group"].take(a)
    return pa.table({**tiles.named(a, b), "peer_group": peer_groups, **metrics})


def _correlate(tiles: TilePair) -> tuple[np.ndarray, np.ndarray]:
    """Return left-by-right matrices of common day counts and correlations (NaN if undefined)."""
    matrix = build_day_matrix(tiles.members, np.nan)[0]
    mask = 1.0 - np.isnan(matrix)
    values = np.nan_to_num(matrix)
    x, x_mask = values[tiles.left], mask[tiles.left]
    y = values[tiles.right].T
    y_mask = mask[tiles.right].T

    n = x_mask @ y_mask
    x_sum, x_sum_sq = x @ y_mask, x**2 @ y_mask
    y_sum, y_sum_sq = x_mask @ y, x_mask @ y**2
    with np.errstate(divide="ignore", invalid="ignore"):
        sxx = x_sum_sq - x_sum**2 / n
        syy = y_sum_sq - y_sum**2 / n
        r = (x @ y - x_sum * y_sum / n) / np.sqrt(sxx * syy)
        is_unstable = np.minimum(sxx / x_sum_sq, syy / y_sum_sq) < _MIN_STABLE_VARIANCE

    is_unstable &= n >= MIN_COMMON_DAYS
    for row in np.flatnonzero(is_unstable.any(axis=1)):
        other_series = matrix[tiles.right[is_unstable[row]]]
        r[row, is_unstable[row]] = _correlate_two_pass(
            matrix[tiles.left[row]], other_series
        )
    return n, np.where(n >= MIN_COMMON_DAYS, np.clip(r, -1, 1), np.nan)


def _correlate_two_pass(series: np.ndarray, other_series: np.ndarray) -> np.ndarray:
    """Correlate one series with several others, mean-centring each pair first."""
    pairs = np.where(
        np.isnan(series + other_series),
        np.nan,
        np.broadcast_arrays(series, other_series),
    )
    has_variance = (np.nanmin(pairs, axis=2) < np.nanmax(pairs, axis=2)).all(axis=0)
    centred = np.nan_to_num(pairs - np.nanmean(pairs, axis=2, keepdims=True))
    norm_product = np.where(
        has_variance, np.linalg.norm(centred, axis=2).prod(axis=0), np.nan
    )
    return centred.prod(axis=0).sum(axis=1) / norm_product
