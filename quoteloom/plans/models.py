"""Reports that fit return, volatility, factor, segmentation and price imputation models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import dayofmonth, when

from quoteloom.catalog import SECTION_COLUMNS
from quoteloom.functions.numbers import finite_or_null
from quoteloom.functions.utc import utc_day
from quoteloom.models import (
    autoregression,
    factors,
    forecast,
    gap_fill,
    large_moves,
    segments,
    volatility,
)
from quoteloom.operators.daily import VALUE_COLUMNS, daily_returns
from quoteloom.operators.joins import join_lookup
from quoteloom.plans.shared_sql import DAILY_RETURNS_CTE
from quoteloom.sources.board import read_board
from quoteloom.sources.families import read_family
from quoteloom.sources.scratch import materialize, create_scratch_folder
from quoteloom.sources.tables import read_quotes, read_table, write_table

SEGMENT_BENCHMARKS = ("USD", "SP500", "GOLD", "CRUDE_OIL")
SEGMENTS = 5

# Inclusive day-of-month range in which silver prices are held out to evaluate the imputation.
HIDDEN_DAYS = (10, 14)


def instrument_autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an AR(1) model per instrument and forecast its next daily return."""
    return autoregression.fit_ar1(daily_returns(read_quotes(spark, data_dir)))


def clipped_return_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each instrument's daily volatility, removing outliers by sigma clipping."""
    return volatility.sigma_clipped_statistics(
        daily_returns(read_quotes(spark, data_dir))
    )


def volatility_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH model per instrument and forecast its next-day variance."""
    return volatility.fit_garch(daily_returns(read_quotes(spark, data_dir)))


def large_move_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model the probability that a daily move exceeds 2%, and score the last 90 days."""
    return large_moves.predict_large_moves(daily_returns(read_quotes(spark, data_dir)))


def instrument_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all instruments by their exposure to USD, the S&P 500, gold and crude oil."""
    returns = materialize(daily_returns(read_quotes(spark, data_dir)))
    profiles = materialize(
        segments.build_instrument_profiles(returns, SEGMENT_BENCHMARKS)
    )
    return segments.assign_segments(
        profiles, profiles.drop("instrument").columns, SEGMENTS
    )


def market_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute instrument loadings on the three factors that explain the most return variance."""
    return factors.factor_loadings(daily_returns(read_quotes(spark, data_dir)))


def currency_forecast_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest daily currency return forecasts from the headline indicators over the last year.

    Writes the forecasts to ``currency_forecasts`` and monthly metrics to ``forecast_scores``.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    board = read_board(spark, data_dir)
    instruments = read_table(spark, data_dir, "instruments")
    currencies = instruments.filter("family = 'fx'").select("instrument")
    required_instruments = materialize(
        currencies.union(board.frame.select("instrument")).distinct()
    )
    quotes = read_quotes(spark, data_dir).select(*VALUE_COLUMNS)
    returns = materialize(
        daily_returns(join_lookup(quotes, required_instruments, ["instrument"]))
    )

    predictions = forecast.backtest(
        returns.join(currencies, "instrument"), returns, board.instruments
    )
    forecasts = write_table(predictions, f"{output_dir}/currency_forecasts")
    write_table(
        forecast.compute_monthly_metrics(forecasts), f"{output_dir}/forecast_scores"
    )
    return forecasts


def learned_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing silver prices from the other commodities.

    Known prices on five days of each month are held out, flagged as ``hidden`` and also imputed.
    Compare their estimates with ``actual`` to evaluate the imputation accuracy.
    """
    is_holdout = dayofmonth(utc_day("date")).between(*HIDDEN_DAYS)
    silver = finite_or_null("silver")
    commodities = read_family(spark, data_dir, "commodities").withColumns(
        {"actual": when(is_holdout, silver), "silver": when(~is_holdout, silver)}
    )
    feature_columns = [
        name for name in SECTION_COLUMNS["commodities"] if name != "silver"
    ]
    imputed = gap_fill.impute_gaps(commodities, "silver", feature_columns)
    return imputed.selectExpr(
        "date", "actual IS NOT NULL AS hidden", "actual", "estimate"
    )


INSTRUMENT_AUTOREGRESSION_SQL = f"""
WITH {DAILY_RETURNS_CTE},
pairs AS (
    SELECT instrument, day, lag(log_return) OVER (PARTITION BY instrument ORDER BY day) AS x,
           log_return AS y
    FROM returns QUALIFY x IS NOT NULL
),
lines AS (
    SELECT instrument, count(*) AS n,
           if(min(x) < max(x), regr_intercept(y, x), avg(y)) AS intercept,
           if(min(x) < max(x), regr_slope(y, x), 0) AS slope, max(day) AS last_day,
           arg_max(y, day) AS last_return
    FROM pairs GROUP BY instrument HAVING n >= 20
)
SELECT * EXCLUDE last_return, intercept + slope * last_return AS forecast_return FROM lines
"""
