"""Prices in one currency, so that instruments from different markets can be compared."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    lead,
    lit,
    map_from_arrays,
    struct,
)

from quoteloom.operators.daily import daily_window
from quoteloom.operators.groups import left_join_stored_lookup
from quoteloom.sources.scratch import materialize

HOME_CURRENCY = "KRW"

# The instruments that are currency rates, and how many units of the currency each one prices.
QUOTED_UNITS = {"USD": 1, "JPY": 100, "EUR": 1, "CNY": 1}


def convert_to_krw(prices: DataFrame, instruments: DataFrame) -> DataFrame:
    """Daily prices converted at the currency rate of their day, or of the last day that has one.

    Prices of unknown currency, and those from before their currency's first rate, have a null
    ``value_in_won``. ``prices`` holds the rates too, and should be a stored table.
    """
    market = struct("currency", "day").alias("market")
    rates = materialize(
        _forward_fill_rates(prices).select(market, "rate_day", "won_per_unit")
    )
    priced = prices.join(
        instruments.select("instrument", "currency"), "instrument", "left"
    )
    at_home = f"currency = '{HOME_CURRENCY}'"
    return left_join_stored_lookup(
        priced.select("*", market), rates, "market", "instrument"
    ).selectExpr(
        "instrument",
        "day",
        "currency",
        "value",
        f"if({at_home}, day, rate_day) AS rate_day",
        f"value * if({at_home}, 1, won_per_unit) AS value_in_won",
    )


def _forward_fill_rates(prices: DataFrame) -> DataFrame:
    """The rate in force for each currency on every day, so that a plain join can find it."""
    last_day = prices.select(F.max("day")).scalar()
    units = map_from_arrays(lit(list(QUOTED_UNITS)), lit(list(QUOTED_UNITS.values())))
    until = coalesce(date_sub(lead("day").over(daily_window()), 1), last_day)
    return (
        prices.filter(col("instrument").isin(*QUOTED_UNITS))
        .withColumns({"until": until, "units": units[col("instrument")]})
        .selectExpr("*", "explode(sequence(0, datediff(until, day))) AS age")
        .selectExpr(
            "instrument AS currency",
            "day AS rate_day",
            "date_add(day, age) AS day",
            "value / units AS won_per_unit",
        )
    )
