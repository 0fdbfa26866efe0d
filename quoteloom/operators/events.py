"""Event study of instrument returns after policy rate changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    date_add,
    datediff,
    expr,
    inline,
    lag,
    lead,
    lit,
    ln,
    struct,
)

from quoteloom.operators.daily import daily_window, get_daily_values


def detect_rate_changes(quotes_df: DataFrame, policies: Sequence[str]) -> DataFrame:
    """Return ``policy, event_day, step`` for each change in a policy rate's end-of-day value."""
    return (
        get_daily_values(quotes_df.filter(col("instrument").isin(*policies)))
        .withColumn("before", lag("value").over(daily_window()))
        .filter("value <> before")
        .selectExpr(
            "instrument AS policy", "day AS event_day", "value - before AS step"
        )
    )


def compute_post_event_returns(
    quotes_df: DataFrame,
    policies: Sequence[str],
    horizons: Sequence[int] = (1, 5, 20),
    drift_days: int = 30,
    max_age_days: int = 7,
) -> DataFrame:
    """Compute log and excess returns for each rate change, non-policy instrument and horizon.

    Only days with a positive end-of-day value are used. The log return ``move`` starts on the last
    such day before the change, at most ``max_age_days`` earlier, and ends ``horizon`` observations
    later, on ``end_day``. ``excess`` subtracts the drift over the horizon, estimated as the mean
    return of the preceding ``drift_days`` observations, and is null if the history is shorter.

    Each day is exploded into the few event days it could be the baseline for, which turns the range
    join into an equi-join. The rate changes, at most one per policy and calendar day, are broadcast.
    """
    prices_df = get_daily_values(
        quotes_df.filter(~col("instrument").isin(*policies))
    ).filter("value > 0")
    log_price, window = ln("value"), daily_window()
    forward_returns = (
        struct(
            lit(horizon).alias("horizon"),
            lead("day", horizon).over(window).alias("end_day"),
            (lead(log_price, horizon).over(window) - log_price).alias("move"),
        )
        for horizon in horizons
    )
    baseline_df = prices_df.select(
        "instrument",
        "day",
        datediff(lead("day").over(window), "day").alias("gap"),
        ((log_price - lag(log_price, drift_days).over(window)) / drift_days).alias(
            "drift"
        ),
        array(*forward_returns).alias("outcomes"),
    )
    return (
        baseline_df.filter("gap IS NOT NULL")
        .selectExpr("*", f"explode(sequence(1, least(gap, {max_age_days}))) AS age")
        .withColumn("event_day", date_add("day", "age"))
        .join(broadcast(detect_rate_changes(quotes_df, policies)), "event_day")
        .select("*", inline("outcomes"))
        .filter("end_day IS NOT NULL")
        .withColumn("excess", expr("move - horizon * drift"))
        .select(
            "policy",
            "event_day",
            "instrument",
            "horizon",
            "step",
            "end_day",
            "move",
            "excess",
        )
    )
