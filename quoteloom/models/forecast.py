"""Walk-forward backtest of daily return forecasts based on lagged indicator returns.

Each instrument has its own ridge regression, refitted every month on all earlier months. The
indicator series have at most one value per day, so they are small enough to ship in task closures.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, trunc

from quoteloom.operators.daily import collect_daily_series

# Older returns are considered stale. The limit is enough to span a long weekend.
_MAX_STALENESS_DAYS = 4

# Returns are scaled by their median absolute value and clipped, so bad ticks cannot dominate a fit.
_MAX_SCALED_RETURN = 4
_RIDGE_PENALTY = 100

_Series = tuple[np.ndarray, np.ndarray]


def backtest(
    targets: DataFrame,
    returns: DataFrame,
    indicators: Sequence[str],
    test_days: int = 365,
) -> DataFrame:
    """Return ``instrument, day, actual, forecast`` for ``targets`` over the last ``test_days``.

    The features are the most recent prior return of the instrument and of each indicator. Forecasts
    are 0 until training data is available. Both inputs should be materialized daily return tables.
    """
    (last_day,) = targets.select(F.max("day")).first()
    indicators_df = collect_daily_series(
        returns.filter(col("instrument").isin(*indicators)), "log_return"
    )
    indicator_series = list(_iter_series(indicators_df.toArrow().sort_by("instrument")))

    def backtest_instrument(instrument: pa.Scalar, target: _Series) -> pa.RecordBatch:
        days, actual = target
        features = np.column_stack(
            [_lagged_returns(series, days) for series in (*indicator_series, target)]
        )
        is_test = days >= np.datetime64(last_day) - test_days
        columns = [
            pa.repeat(instrument, len(days)),
            *target,
            _compute_forecasts(days, features, actual, is_test),
        ]
        return pa.record_batch(
            columns, ["instrument", "day", "actual", "forecast"]
        ).filter(is_test)

    def backtest_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(
                backtest_instrument, batch["instrument"], _iter_series(batch)
            )

    schema = "instrument string, day date, actual double, forecast double"
    return collect_daily_series(targets, "log_return").mapInArrow(
        backtest_partition, schema
    )


def compute_monthly_metrics(forecasts: DataFrame) -> DataFrame:
    """Compute monthly directional accuracy, mean absolute error (MAE) and no-change baseline MAE."""
    return forecasts.groupBy(trunc("day", "month").alias("month_start")).agg(
        count("*").alias("n"),
        expr(
            "avg(int(sign(forecast) = sign(actual))) FILTER (WHERE actual <> 0) AS right_signs"
        ),
        expr("avg(abs(forecast - actual)) AS mean_error"),
        expr("avg(abs(actual)) AS no_change_error"),
    )


def _iter_series(table: pa.Table | pa.RecordBatch) -> Iterator[_Series]:
    for days, values in zip(table["days"], table["values"], strict=True):
        yield days.values.to_numpy(zero_copy_only=False), values.values.to_numpy()


def _lagged_returns(series: _Series, days: np.ndarray) -> np.ndarray:
    """Look up the latest return strictly before each day, using 0 if it is missing or stale."""
    series_days, values = series
    lag_idx = series_days.searchsorted(days) - 1
    return np.where(
        (lag_idx >= 0) & (series_days[lag_idx] >= days - _MAX_STALENESS_DAYS),
        values[lag_idx],
        0,
    )


def _compute_forecasts(
    days: np.ndarray, features: np.ndarray, actual: np.ndarray, is_test: np.ndarray
) -> np.ndarray:
    months = days.astype("datetime64[M]")
    forecasts = np.zeros(len(days))
    samples = np.column_stack([features, actual])
    for month in np.unique(months[is_test]):
        start, end = months.searchsorted([month, month + 1])
        if not start:
            continue
        scales = _median_abs_returns(samples[:start])
        scaled = np.clip(
            samples[:end] / scales, -_MAX_SCALED_RETURN, _MAX_SCALED_RETURN
        )
        x, y = scaled[:start, :-1], scaled[:start, -1]
        weights = np.linalg.solve(
            x.T @ x + _RIDGE_PENALTY * np.eye(x.shape[1]), x.T @ y
        )
        forecasts[start:end] = scaled[start:, :-1] @ weights * scales[-1]
    return forecasts


def _median_abs_returns(samples: np.ndarray) -> np.ndarray:
    """Return each column's median absolute value excluding zeros, or 1 for an all-zero column."""
    sorted_desc = np.sort(abs(samples), axis=0)[::-1]
    medians = sorted_desc[
        np.count_nonzero(samples, axis=0) // 2, np.arange(samples.shape[1])
    ]
    return np.where(medians > 0, medians, 1)
