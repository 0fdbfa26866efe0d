"""Changes, trends and extremes of daily series. See ``daily`` for how the series are built."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    expr,
    row_number,
    stddev_samp,
    struct,
    when,
)

from quoteloom.functions.utc import subtract_hours, utc_day
from quoteloom.operators.daily import (
    daily_window,
    daily_price_ratio,
    select_quote_values,
)
from quoteloom.operators.joins import join_previous_day, join_lookup
from quoteloom.sources.scratch import materialize


def compute_rolling_metrics(prices: DataFrame) -> DataFrame:
    """Compute the daily change, 5- and 30-row moving averages, and volatility over 30 changes.

    Each metric is null until its window is full.
    """
    window = daily_window()

    def rolling(
        aggregate: Callable[[str], Column], column: str, window_size: int
    ) -> Column:
        metric = aggregate(column).over(window.rowsBetween(1 - window_size, 0))
        return when(count(column).over(window) >= window_size, metric)

    changes = prices.select(
        "instrument", "day", "value", (daily_price_ratio() - 1).alias("change")
    )
    return changes.withColumns(
        {
            "mean_5": rolling(avg, "value", 5),
            "mean_30": rolling(avg, "value", 30),
            "volatility_30": rolling(stddev_samp, "change", 30),
        }
    )


def compute_max_drawdown(prices: DataFrame) -> DataFrame:
    """Compute each instrument's maximum drawdown, with its peak, trough and recovery days.

    Ties between drawdowns go to the earliest, and ties between peaks to the one nearest the trough.
    """
    window = daily_window()
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    drawdown = "if(value < peak.value, struct(value / peak.value - 1 AS change, day, peak), NULL)"
    is_recovered = "day > worst.day AND value >= worst.peak.value"
    return (
        prices.withColumn("peak", F.max(struct("value", "day")).over(window))
        .withColumn("worst", F.min(expr(drawdown)).over(unbounded_window))
        .groupBy("instrument")
        .agg(
            expr("coalesce(-min(worst.change), 0) AS drawdown"),
            expr("min(worst.peak.day) AS peak_day"),
            expr("min(worst.day) AS trough_day"),
            expr(f"min(day) FILTER (WHERE {is_recovered}) AS recovery_day"),
        )
    )


def rank_top_movers(
    prices: DataFrame, instruments: DataFrame, top_n: int = 5
) -> DataFrame:
    """Rank the ``top_n`` gainers (side ``up``) and losers (``down``) per section and day."""
    rank_window = Window.partitionBy("section", "day", "side").orderBy(
        F.abs("change").desc(), "instrument"
    )
    return (
        prices.withColumn("change", daily_price_ratio() - 1)
        .filter("change <> 0")
        .join(instruments.select("instrument", "section"), "instrument")
        .withColumn("side", expr("if(change > 0, 'up', 'down')"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("section", "day", "side", "place", "instrument", "value", "change")
    )


def compute_section_index(returns: DataFrame, instruments: DataFrame) -> DataFrame:
    """Compute an equal-weight index (base 100) per section, with advance and decline counts."""
    cumulative_window = Window.partitionBy("section").orderBy("day")
    return (
        returns.join(instruments.select("instrument", "section"), "instrument")
        .groupBy("section", "day")
        .agg(
            expr("count(*) AS n"),
            expr("count_if(log_return > 0) AS n_up"),
            expr("count_if(log_return < 0) AS n_down"),
            expr("avg(log_return) AS mean_return"),
        )
        .withColumn(
            "index_level", 100 * exp(F.sum("mean_return").over(cumulative_window))
        )
    )


def compute_trailing_range(values: DataFrame, days: int = 365) -> DataFrame:
    """Compute each instrument's high, low and change over the ``days`` up to its latest quote.

    ``values`` holds individual quotes with a value, not a daily series. A high or low that occurs
    more than once is reported with its latest date.
    """
    last_dates = materialize(
        values.groupBy("instrument").agg(F.max("date").alias("last_date"))
    )
    return (
        join_lookup(values, last_dates, ["instrument"])
        .filter(col("date") >= subtract_hours("last_date", 24 * days))
        .groupBy("instrument")
        .agg(
            expr("count(*) AS n"),
            expr("min(struct(date, id, value)) AS first"),
            expr("max(struct(date, id, value)) AS last"),
            expr("max(struct(-value AS depth, date, value)) AS low"),
            expr("max(struct(value, date)) AS high"),
        )
        .selectExpr(
            "instrument",
            "last.date AS last_date",
            "n",
            "first.value AS first_value",
            "last.value AS last_value",
            "low.value AS low_value",
            "high.value AS high_value",
            "low.date AS low_date",
            "high.date AS high_date",
            "if(first.value > 0, last.value / first.value - 1, NULL) AS change",
        )
    )


def move_alerts(
    loads: DataFrame, prices: DataFrame, threshold: float = 0.02
) -> DataFrame:
    """Return loads that moved by more than ``threshold`` from the last price of an earlier day.

    ``threshold`` is a fraction of that price. Loads delivered more than once are deduplicated.
    """
    priced_loads = select_quote_values(loads, "load_id").filter("value > 0").distinct()
    baselines = prices.selectExpr(
        "instrument", "day", "date AS baseline_date", "value AS baseline"
    )
    return (
        join_previous_day(
            priced_loads.withColumn("day", utc_day("date")),
            baselines,
            spread_by="load_id",
        )
        .withColumn("change", expr("value / baseline - 1"))
        .filter(F.abs("change") > threshold)
        .select(
            "load_id",
            "instrument",
            "date",
            "value",
            "baseline_date",
            "baseline",
            "change",
        )
    )
