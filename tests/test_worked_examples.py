"""Operator tests on small inputs with hand-calculated expected results."""

import math
from datetime import date, timedelta

import pyarrow as pa
import pytest

from quoteloom.operators import (
    calendar,
    currencies,
    quality,
    smoothing,
    statistics,
    trends,
)
from quoteloom.operators.daily import get_daily_prices, get_daily_values
from tests.support import get_arrow_schema, collect_rows, utc


def create_quotes_df(spark, *rows: dict):
    """Create a quotes DataFrame with ascending ids and a default instrument of A."""
    records = [
        {"instrument": "A", "id": f"{index:03}"} | row for index, row in enumerate(rows)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, get_arrow_schema("stored_quotes"))
    )


def create_daily_quotes_df(spark, values: list, field: str = "close"):
    """Create a DataFrame with one quote per day, starting on Monday, 1 January 2024."""
    start_date = utc("2024-01-01")
    rows = (
        {"date": start_date + timedelta(day), field: value}
        for day, value in enumerate(values)
    )
    return create_quotes_df(spark, *rows)


def columns(df, *exprs: str) -> list[tuple]:
    return sorted(tuple(row.values()) for row in collect_rows(df.selectExpr(*exprs)))


def test_quartiles_use_linear_interpolation(spark):
    quotes_df = create_daily_quotes_df(spark, [7.0, None, 1.0, math.inf, 5.0, 3.0])
    summary = statistics.summarize(quotes_df, "instrument", "close").first()
    assert summary[1:] == pytest.approx((4, 2, 4, math.sqrt(20 / 3), 1, 2.5, 4, 5.5, 7))


def test_max_drawdown_tie_uses_earliest_trough_and_nearest_peak(spark):
    prices_df = get_daily_prices(
        create_daily_quotes_df(spark, [10.0, 9.0, 10.0, 5.0, 9.0, 10.0, 20.0, 10.0])
    )
    drawdown = trends.compute_max_drawdown(prices_df).first()
    assert drawdown[1:] == (0.5, date(2024, 1, 3), date(2024, 1, 4), date(2024, 1, 6))


def test_missing_days_are_forward_filled_and_interpolated(spark):
    filled_df = calendar.fill_calendar(
        get_daily_values(create_daily_quotes_df(spark, [1.0, None, math.nan, -2.0]))
    )
    assert columns(filled_df, "day(day)", "observed", "carried", "interpolated") == [
        (1, True, 1, 1),
        (2, False, 1, 0),
        (3, False, 1, -1),
        (4, True, -2, -2),
    ]


def test_weekend_quote_does_not_split_missing_weekday_run(spark):
    quotes_df = create_daily_quotes_df(
        spark, [1.0, 1.0, 1.0, None, None, 1.0, None, None, 1.0]
    )
    runs_df = quality.find_missing_weekday_runs(quotes_df)
    assert columns(runs_df, "day(first_day)", "day(last_day)", "n_days") == [(4, 8, 3)]


def test_reverting_to_earlier_rate_starts_new_period(cramped):
    periods_df = calendar.build_rate_periods(
        create_daily_quotes_df(cramped, [1.0, 1.0, None, 1.0, 2.0, 1.0], "rate")
    )
    assert columns(periods_df, "valid_from", "valid_to", "rate", "step", "n") == [
        (utc("2024-01-01"), utc("2024-01-05"), 1, None, 3),
        (utc("2024-01-05"), utc("2024-01-06"), 2, 1, 1),
        (utc("2024-01-06"), None, 1, -1, 1),
    ]


def test_late_quote_restates_only_month_ends_before_its_arrival(spark):
    quotes_df = create_quotes_df(
        spark,
        {"date": utc("2024-01-30"), "close": 1.0},
        {"date": utc("2024-01-31"), "close": 2.0, "created_at": utc("2024-02-01")},
        {"date": utc("2024-03-01"), "close": 3.0},
    )
    assert columns(
        calendar.point_in_time_month_ends(quotes_df), "cutoff", "value", "restated"
    ) == [
        (utc("2024-02-01"), 1, True),
        (utc("2024-03-01"), 2, False),
        (utc("2024-04-01"), 3, False),
    ]


def test_ema_is_seeded_with_first_value(spark):
    daily_df = get_daily_values(create_daily_quotes_df(spark, [8.0, 16.0, None, 0.0]))
    smoothed_df = smoothing.compute_exponential_trend(
        daily_df, fast=3, slow=7, signal=3
    )
    assert columns(
        smoothed_df, "day(day)", "ema_3", "ema_7", "trend", "trend_signal"
    ) == [
        (1, 8, 8, 0, 0),
        (2, 12, 10, 2, 1),
        (4, 6, 7.5, -1.5, -0.25),
    ]


def test_jpy_conversion_uses_as_of_rate_per_100_yen(spark):
    quotes_df = create_quotes_df(
        spark,
        {"instrument": "JPY", "date": utc("2024-01-02"), "rate": 900.0},
        *({"date": utc(f"2024-01-0{day}"), "close": 10.0 * day} for day in (1, 2, 5)),
    )
    currency_df = spark.sql("SELECT 'A' AS instrument, 'JPY' AS currency")
    converted_df = currencies.convert_to_krw(
        get_daily_prices(quotes_df), currency_df
    ).filter("instrument = 'A'")
    assert columns(converted_df, "day(day)", "day(rate_day)", "value_in_won") == [
        (1, None, None),
        (2, 2, 180),
        (5, 2, 450),
    ]
