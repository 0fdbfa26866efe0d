"""Per-instrument AR(1) model that predicts the next daily return from the previous one."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lag, lit

from quoteloom.functions.aggregates import slope
from quoteloom.operators.daily import daily_window


def fit_ar1(returns: DataFrame, min_pairs: int = 20) -> DataFrame:
    """Fit by least squares and forecast the next return. Constant lagged returns give a slope of 0."""
    return (
        returns.withColumn("previous", lag("log_return").over(daily_window()))
        .filter("previous IS NOT NULL")
        .groupBy("instrument")
        .agg(
            coalesce(slope("previous", "log_return"), lit(0.0)).alias("slope"),
            expr("count(*) AS n"),
            expr("avg(previous) AS mean_previous"),
            expr("avg(log_return) AS mean_return"),
            expr("max(day) AS last_day"),
            expr("max_by(log_return, day) AS last_return"),
        )
        .filter(col("n") >= min_pairs)
        .selectExpr(
            "instrument",
            "n",
            "mean_return - slope * mean_previous AS intercept",
            "slope",
            "last_day",
            "mean_return + slope * (last_return - mean_previous) AS forecast_return",
        )
    )
