"""Reports on return correlations between instruments."""

from pyspark.sql import DataFrame, SparkSession

from quoteloom.operators import peers, similarity
from quoteloom.operators.daily import daily_returns
from quoteloom.plans.shared_sql import DAILY_RETURNS_CTE
from quoteloom.sources.board import read_board
from quoteloom.sources.scratch import materialize
from quoteloom.sources.tables import read_quotes, read_table


def board_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's correlation and beta against each headline indicator."""
    returns = materialize(daily_returns(read_quotes(spark, data_dir)))
    exposures = peers.compute_benchmark_exposures(
        returns, read_board(spark, data_dir).instruments
    )
    return exposures.filter("instrument <> benchmark")


def peer_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of daily returns within each peer group."""
    return peers.compute_peer_correlations(
        *_read_returns_and_instruments(spark, data_dir)
    )


def comovement_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster peers into connected components, linking those with strongly correlated returns."""
    return peers.assign_clusters(*_read_returns_and_instruments(spark, data_dir))


def correlation_spanning_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each peer group's correlation matrix to its maximum spanning tree."""
    return peers.build_correlation_forest(
        *_read_returns_and_instruments(spark, data_dir)
    )


def approx_comoving_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find instrument pairs with highly similar returns, without predefined peer groups."""
    return similarity.find_similar_pairs(daily_returns(read_quotes(spark, data_dir)))


def _read_returns_and_instruments(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return daily_returns(read_quotes(spark, data_dir)), read_table(
        spark, data_dir, "instruments"
    )


BOARD_EXPOSURE_SQL = f"""
WITH {DAILY_RETURNS_CTE},
paired AS (
    SELECT own.instrument, theirs.instrument AS benchmark, theirs.log_return AS x,
           own.log_return AS y
    FROM returns own JOIN returns theirs USING (day)
    WHERE benchmark IN (SELECT instrument FROM board) AND benchmark <> own.instrument
)
SELECT instrument, benchmark, count(*) AS n,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS beta
FROM paired GROUP BY instrument, benchmark HAVING n >= 20
"""

_PEER_PAIRS = f"""{DAILY_RETURNS_CTE},
peers AS (SELECT * FROM returns JOIN instruments USING (instrument)),
pairs AS (
    SELECT a.instrument AS instrument_a, b.instrument AS instrument_b, peer_group, count(*) AS n,
           CASE WHEN min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
                THEN corr(a.log_return, b.log_return) END AS r
    FROM peers a JOIN peers b USING (peer_group, day) WHERE a.instrument < b.instrument
    GROUP BY instrument_a, instrument_b, peer_group HAVING n >= 20
)"""

PEER_CORRELATIONS_SQL = f"WITH {_PEER_PAIRS} SELECT * FROM pairs"

COMOVEMENT_CLUSTERS_SQL = f"""
WITH RECURSIVE {_PEER_PAIRS},
links AS MATERIALIZED (
    SELECT unnest([instrument_a, instrument_b]) AS node,
           unnest([instrument_b, instrument_a]) AS neighbour
    FROM pairs WHERE r >= 0.8
),
reached(instrument, node) AS (
    SELECT instrument, instrument FROM instruments
    UNION
    SELECT instrument, neighbour FROM reached JOIN links USING (node)
)
SELECT instrument, min(node) AS cluster_id, count(*) AS cluster_size,
       (SELECT count(*) FROM links WHERE links.node = instrument) AS n_links
FROM reached GROUP BY instrument
"""
