"""Impute missing values in one column of a wide table from its other columns.

Linear interpolation misses any price moves during an outage, but correlated prices capture them.
The target is therefore decomposed into a component explained by regression on the predictors and a
residual. Only the residual is interpolated between the nearest observed rows; the explained
component is computed per row.

Prices are asinh-transformed, which behaves like a log transform but accepts any finite value.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    col,
    greatest,
    isnull,
    lag,
    least,
    when,
    year,
    zeroifnull,
)

from quoteloom.functions.numbers import finite_or_null
from quoteloom.functions.utc import utc_day
from quoteloom.operators.chunks import Chunks
from quoteloom.operators.interpolation import interpolate, with_neighbours
from quoteloom.operators.joins import join_lookup
from quoteloom.sources.scratch import materialize

# A value more than this fraction above both neighbours, or below both, is treated as a bad tick.
_SPIKE_THRESHOLD = 0.03

# Day-over-day changes larger than this fraction are excluded from training.
_MAX_STEP = 0.1

# Shrinks the weights towards zero (plain interpolation) when there is little training data.
_RIDGE_PENALTY = 1e-4

# Levels are clamped to this magnitude so that sinh does not overflow.
_MAX_LEVEL = 710

_ORDER_COLUMNS = ["date"]


def impute_gaps(df: DataFrame, target: str, predictors: Sequence[str]) -> DataFrame:
    """Return rows with a non-null date and a null or non-finite ``target``, adding an ``estimate``.

    Rows with the same timestamp share an estimate. It is null only if the target is never finite.
    """
    dated_df = df.filter("date IS NOT NULL")
    columns = [target, *predictors]
    mean_exprs = (avg(asinh(finite_or_null(name))).alias(name) for name in columns)
    ticks = materialize(dated_df.groupBy("date").agg(*mean_exprs))
    chunks = Chunks.of(ticks, None, _ORDER_COLUMNS)

    cleaned_df = with_neighbours(ticks, chunks, _ORDER_COLUMNS, columns)
    cleaned_df = materialize(cleaned_df.select("date", *map(_mask_spikes, columns)))
    levels = materialize(
        interpolate(cleaned_df, chunks, _ORDER_COLUMNS, predictors, fill_start=True)
    )

    weights = _fit_ridge_weights(levels, target, predictors)
    explained = sum(zeroifnull(name) * weight for name, weight in weights.items())
    residual = (col(target) - explained).alias("rest")
    components = levels.select("date", explained.alias("explained"), residual)
    clamped_level = f"greatest(least(explained + rest, {_MAX_LEVEL}), -{_MAX_LEVEL})"
    estimates = interpolate(
        components, chunks, _ORDER_COLUMNS, ["rest"], fill_start=True
    ).selectExpr("date", f"nvl2(rest, sinh({clamped_level}), NULL) AS estimate")
    gaps = dated_df.filter(isnull(finite_or_null(target)))
    return join_lookup(gaps, materialize(estimates), _ORDER_COLUMNS).select(
        *df.columns, "estimate"
    )


def _mask_spikes(name: str) -> Column:
    prev_diff, next_diff = (
        col(name) - col(f"{name}_{side}") for side in ("before", "after")
    )
    is_spike = (prev_diff * next_diff > 0) & (
        least(F.abs(prev_diff), F.abs(next_diff)) > _SPIKE_THRESHOLD
    )
    return when(is_spike, None).otherwise(col(name)).alias(name)


def _fit_ridge_weights(
    levels: DataFrame, target: str, predictors: Sequence[str]
) -> dict[str, float]:
    """Fit a ridge regression of the target's daily differences on those of the predictors.

    With frequent polling, row-to-row differences would be mostly noise and attenuate the weights.
    """
    columns = [*predictors, target]
    window = Window.partitionBy(year("day")).orderBy("day")
    daily_diffs = (
        levels.dropna(subset=target)
        .fillna(0.0, list(predictors))
        .groupBy(utc_day("date").alias("day"))
        .agg(*(avg(name).alias(name) for name in columns))
        .select(*((col(name) - lag(name).over(window)).alias(name) for name in columns))
        .filter(greatest(*map(F.abs, columns)) <= _MAX_STEP)
    )
    cross_products = (F.sum(col(a) * col(b)) for a in predictors for b in columns)
    sums = np.nan_to_num(
        np.array(daily_diffs.select(*cross_products).first(), float)
    ).reshape(-1, len(columns))
    weights = np.linalg.solve(
        sums[:, :-1] + _RIDGE_PENALTY * np.eye(len(predictors)), sums[:, -1]
    )
    return dict(zip(predictors, weights.tolist(), strict=True))
