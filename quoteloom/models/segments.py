"""Segment instruments by k-means clustering on their correlations with a few benchmarks.

A single k-means run often converges to a poor local optimum, so Spark runs several restarts, each
over all instruments, and the model with the lowest training cost is used.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, var_pop, when

from quoteloom.operators.peers import MIN_COMMON_DAYS, compute_benchmark_exposures
from quoteloom.session import side_by_side

_RESTARTS = 8
_MAX_STEPS = 1_000

# A run converges when no centroid moves by more than this fraction of the data's standard deviation.
_TOLERANCE = 0.01


def build_instrument_profiles(
    returns: DataFrame, benchmarks: Sequence[str]
) -> DataFrame:
    """Return one row per instrument with enough returns, with an ``r_<benchmark>`` column per benchmark.

    Undefined correlations are filled with 0. ``returns`` should be materialized.
    """
    eligible = (
        returns.groupBy("instrument").count().filter(col("count") >= MIN_COMMON_DAYS)
    )
    columns = (
        F.max(when(col("benchmark") == name, col("r"))).alias(f"r_{name.lower()}")
        for name in benchmarks
    )
    correlations = (
        compute_benchmark_exposures(returns, benchmarks)
        .groupBy("instrument")
        .agg(*columns)
    )
    return (
        eligible.select("instrument")
        .join(correlations, "instrument", "left")
        .fillna(0.0)
    )


def assign_segments(points: DataFrame, columns: Sequence[str], count: int) -> DataFrame:
    """Cluster rows on ``columns``, which must be finite, adding a ``segment`` from 0 to ``count - 1``.

    Fewer segments are produced only if there are fewer distinct points. ``points`` is scanned
    several times, so it should be materialized.
    """
    (variance,) = points.select(sum(map(var_pop, columns))).first()
    if not variance or count == 1:
        return points.withColumn("segment", lit(0))
    features_df = VectorAssembler(
        inputCols=list(columns), outputCol="features"
    ).transform(points)

    def fit_kmeans(seed: int) -> KMeansModel:
        stop_criteria = {"tol": _TOLERANCE * math.sqrt(variance), "maxIter": _MAX_STEPS}
        # Each initialization step picks a new distinct point if any remain, however close to the others.
        kmeans = KMeans(
            k=count,
            initSteps=count,
            seed=seed,
            predictionCol="segment",
            **stop_criteria,
        )
        model = kmeans.fit(features_df)
        if model.summary.numIter >= _MAX_STEPS:
            raise RuntimeError(f"k-means did not settle within {_MAX_STEPS} steps")
        return model

    models = side_by_side(
        points.sparkSession, *(partial(fit_kmeans, seed) for seed in range(_RESTARTS))
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
