"""Exponential moving averages (EMAs), in NumPy because Spark windows cannot express recurrences."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, arrow_udf, inline

from quoteloom.operators.daily import collect_daily_series
from quoteloom.operators.ragged import Ragged


def compute_exponential_trend(
    daily: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs, their difference ``trend`` (MACD), and its signal line.

    Spans are measured in rows. Each EMA is initialized with the first value of its series.
    """

    @arrow_udf("array<struct<fast double, slow double, signal double>>")
    def compute_emas(values: pa.Array) -> pa.Array:
        series = Ragged.of(values)
        fast_ema = _exponential_moving_average(series, fast)
        slow_ema = _exponential_moving_average(series, slow)
        signal_ema = _exponential_moving_average(
            Ragged(fast_ema - slow_ema, series.lengths), signal
        )
        emas = [fast_ema, slow_ema, signal_ema]
        return series.as_lists(
            pa.StructArray.from_arrays(emas, ["fast", "slow", "signal"])
        )

    return (
        collect_daily_series(daily, "value")
        .withColumn("lines", compute_emas("values"))
        .select("instrument", inline(arrays_zip("days", "values", "lines")))
        .selectExpr(
            "instrument",
            "days AS day",
            "values AS value",
            f"lines.fast AS ema_{fast}",
            f"lines.slow AS ema_{slow}",
            "lines.fast - lines.slow AS trend",
            "lines.signal AS trend_signal",
        )
    )


def _exponential_moving_average(series: Ragged, span: int) -> np.ndarray:
    """Compute the EMA one step at a time, vectorized across all series in the batch."""
    averages = series.values.copy()
    starts = series.starts
    for step in range(1, series.lengths.max(initial=0)):
        indices = starts[series.lengths > step] + step
        previous = averages[indices - 1]
        averages[indices] = previous + 2 / (span + 1) * (averages[indices] - previous)
    return averages
