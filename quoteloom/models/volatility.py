"""Per-instrument volatility: a sigma-clipped baseline and a GARCH(1, 1) model.

Both require iterating over an instrument's returns. Spark collects the returns, at most one per
day, into arrays, and NumPy vectorizes each iteration across a batch of instruments.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from quoteloom.operators.daily import collect_return_series
from quoteloom.operators.ragged import Ragged

OUTLIER_DEVIATIONS = 3

# Prevents floating-point noise in constant returns from being flagged as outliers.
_OUTLIER_MARGIN = 1e-12

# The search space is (alpha, beta, log(long-run variance / mean squared return)).
_STARTING_POINTS = np.array(
    [(a / 10, b / 10, 0) for a in range(10) for b in range(10 - a)]
)
_SEARCH_AXES = np.array([(1, 0, 0), (0, 1, 0), (1, -1, 0), (0, 0, 4)])
_SEARCH_DIRECTIONS = np.concatenate([_SEARCH_AXES, -_SEARCH_AXES])
_INITIAL_STEP_SIZE = 0.05
_MIN_STEP_SIZE = 0.002
_MAX_PERSISTENCE = 0.999
_MAX_LOG_LEVEL = 8

# Minimum loss reduction to accept a step. With bounded parameters, this guarantees termination.
_MIN_IMPROVEMENT = 1e-4


def sigma_clipped_statistics(returns: DataFrame) -> DataFrame:
    """Compute each instrument's return mean and standard deviation after iterative sigma clipping.

    Clipping repeats until no outliers remain. ``n_rounds`` counts the iterations that removed any.
    """
    clip_udf = arrow_udf(
        _sigma_clip, "n_kept bigint, n_rounds int, mean double, std double"
    )
    return _summarize_series(collect_return_series(returns, 2), clip_udf("values"))


def fit_garch(returns: DataFrame, min_returns: int = 100) -> DataFrame:
    """Fit a GARCH(1, 1) model for each instrument with enough returns, not all of them zero.

    The variance is initialized to the mean squared return and updated as ``omega + alpha * return^2 +
    beta * variance``. The fit minimizes ``loss``, the mean of ``ln(variance) + return^2 / variance``.
    """
    schema = (
        "omega double, alpha double, beta double, loss double, next_variance double"
    )
    fit_udf = arrow_udf(_fit_garch, schema)
    return _summarize_series(
        collect_return_series(returns, min_returns, moving_only=True), fit_udf("values")
    )


def _summarize_series(series_df: DataFrame, stats: Column) -> DataFrame:
    fitted_df = series_df.withColumn("figures", stats)
    return fitted_df.selectExpr("instrument", "bigint(size(values)) AS n", "figures.*")


def _sigma_clip(returns: pa.Array) -> pa.Array:
    series = Ragged.of(returns)
    values, series_ids = series.values, series.owners
    n_rounds = np.zeros(len(returns), np.int32)
    while True:
        count = np.bincount(series_ids)
        mean = np.bincount(series_ids, values) / count
        abs_deviation = np.abs(values - mean[series_ids])
        std = np.sqrt(np.bincount(series_ids, abs_deviation**2) / (count - 1))
        is_outlier = (
            abs_deviation > OUTLIER_DEVIATIONS * std[series_ids] + _OUTLIER_MARGIN
        )
        if not is_outlier.any():
            names = ["n_kept", "n_rounds", "mean", "std"]
            return pa.StructArray.from_arrays([count, n_rounds, mean, std], names)
        n_rounds[np.unique(series_ids[is_outlier])] += 1
        values = values[~is_outlier]
        series_ids = series_ids[~is_outlier]


def _fit_garch(returns: pa.Array) -> pa.Array:
    series = Ragged.of(returns)
    mean_square = np.bincount(series.owners, series.values**2) / series.lengths
    squared_returns = Ragged(
        series.values**2 / mean_square[series.owners], series.lengths
    )

    best_params = _search(squared_returns)
    loss, variance = (
        result[:, 0]
        for result in _evaluate_garch(squared_returns, best_params[:, None])
    )
    omega, alpha, beta = _garch_coefficients(best_params)
    return pa.StructArray.from_arrays(
        [
            omega * mean_square,
            alpha,
            beta,
            loss + np.log(mean_square),
            variance * mean_square,
        ],
        ["omega", "alpha", "beta", "loss", "next_variance"],
    )


def _search(squared_returns: Ragged) -> np.ndarray:
    """Run a pattern search from the best grid point, halving the step size when no step improves."""
    active = np.arange(len(squared_returns.lengths))
    losses = _evaluate_garch(
        squared_returns, np.tile(_STARTING_POINTS, (len(active), 1, 1))
    )[0]
    best_params = _STARTING_POINTS[losses.argmin(axis=1)]
    best_loss = losses.min(axis=1)
    step_size = np.full(len(active), _INITIAL_STEP_SIZE)
    while len(active := np.flatnonzero(step_size >= _MIN_STEP_SIZE)):
        candidates = (
            best_params[active, None]
            + step_size[active, None, None] * _SEARCH_DIRECTIONS
        )
        alpha_beta = candidates[..., :2]
        abs_log_levels = abs(candidates[..., 2])
        feasible = (alpha_beta.min(axis=2) >= 0) & (
            alpha_beta.sum(axis=2) <= _MAX_PERSISTENCE
        )
        feasible &= abs_log_levels <= _MAX_LOG_LEVEL
        candidates = np.where(
            feasible[..., None], candidates, best_params[active, None]
        )
        losses = _evaluate_garch(squared_returns.take(active), candidates)[0]
        improved = losses.min(axis=1) < best_loss[active] - _MIN_IMPROVEMENT
        best_params[active[improved]] = candidates[
            improved, losses.argmin(axis=1)[improved]
        ]
        best_loss[active[improved]] = losses.min(axis=1)[improved]
        step_size[active[~improved]] /= 2
    return best_params


def _garch_coefficients(
    params: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    alpha, beta, log_level = np.moveaxis(params, -1, 0).copy()
    return np.exp(log_level) * (1 - alpha - beta), alpha, beta


def _evaluate_garch(
    squared_returns: Ragged, params: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the loss and final variance for each series (rows) and parameter candidate (columns)."""
    # Sort by descending length so that the active series always form a prefix of the rows.
    order = np.argsort(-squared_returns.lengths)
    starts = squared_returns.starts[order]
    lengths = squared_returns.lengths[order]
    omega, alpha, beta = _garch_coefficients(params[order])
    variance = np.ones_like(omega)
    total_loss = np.zeros_like(omega)
    for step in range(lengths.max(initial=0)):
        active = slice(np.count_nonzero(lengths > step))
        squared_return = squared_returns.values[starts[active] + step, None]
        total_loss[active] += (
            np.log(variance[active]) + squared_return / variance[active]
        )
        variance[active] = (
            omega[active]
            + alpha[active] * squared_return
            + beta[active] * variance[active]
        )
    inverse_order = np.argsort(order)
    return (total_loss / lengths[:, None])[inverse_order], variance[inverse_order]
