"""Downsample quotes to daily series.

An instrument may have billions of quotes, but these series have at most one row per calendar day.
That bound makes it safe to partition a window by instrument, or to collect its days into an array.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import expr, lag, ln, try_divide

from quoteloom.catalog import QUOTE_ORDER
from quoteloom.functions.numbers import QUOTE_VALUE, is_finite
from quoteloom.functions.utc import utc_day
from quoteloom.operators.latest import newest

# The quote columns required to build the daily series.
VALUE_COLUMNS = ("instrument", *QUOTE_ORDER, "close", "rate")


def select_quote_values(quotes_df: DataFrame, id_col: str = "id") -> DataFrame:
    """Select ``instrument, date, <id_col>, value`` from quotes with a date and a finite value."""
    values_df = quotes_df.selectExpr(
        "instrument", "date", id_col, f"{QUOTE_VALUE} AS value"
    )
    return values_df.filter("date IS NOT NULL").filter(is_finite("value"))


def get_daily_values(quotes_df: DataFrame) -> DataFrame:
    """Return the latest finite ``value`` per instrument and UTC ``day``, with its date and id."""
    return get_latest_per_day(select_quote_values(quotes_df))


def get_daily_prices(quotes_df: DataFrame) -> DataFrame:
    """Like ``get_daily_values``, but use only positive values so that ratios are meaningful."""
    return get_latest_per_day(select_quote_values(quotes_df).filter("value > 0"))


def get_latest_per_day(quotes_df: DataFrame) -> DataFrame:
    """Return the latest row, by date and id, for each instrument and UTC ``day``."""
    return newest(
        quotes_df.withColumn("day", utc_day("date")), ["day", "instrument"], QUOTE_ORDER
    )


def daily_window() -> WindowSpec:
    """Return a window partitioned by instrument and ordered by day."""
    return Window.partitionBy("instrument").orderBy("day")


def daily_price_ratio() -> Column:
    """Divide each daily price by the previous one, ignoring gaps; null on the first day."""
    return try_divide("value", lag("value").over(daily_window()))


def daily_returns(quotes_df: DataFrame) -> DataFrame:
    """Compute each instrument's daily ``log_return``, omitting its first day."""
    returns_df = get_daily_prices(quotes_df).select(
        "instrument", "day", ln(daily_price_ratio()).alias("log_return")
    )
    return returns_df.filter(is_finite("log_return"))


def collect_daily_series(daily_df: DataFrame, column: str) -> DataFrame:
    """Collect each instrument's rows into ``days`` and ``values`` arrays, sorted by day."""
    return (
        daily_df.groupBy("instrument")
        .agg(
            expr(f"sort_array(collect_list(struct(day, {column} AS value))) AS points")
        )
        .selectExpr("instrument", "points.day AS days", "points.value AS values")
    )


def collect_return_series(
    returns_df: DataFrame, min_returns: int, moving_only: bool = False
) -> DataFrame:
    """Collect series with at least ``min_returns`` returns; ``moving_only`` drops all-zero ones."""
    series_df = collect_daily_series(returns_df, "log_return").filter(
        f"size(values) >= {min_returns}"
    )
    return (
        series_df.filter("array_min(values) < 0 OR array_max(values) > 0")
        if moving_only
        else series_df
    )
