"""End-to-end tests of reports and jobs on small edge-case inputs with hand-computed results."""

import json
import math
from datetime import date, timedelta
from itertools import accumulate

import pytest

from quoteloom.plans import (
    collect,
    comovement,
    history,
    models,
    quality,
    recent_analysis,
    snapshot,
    store,
    trends,
    year_analysis,
)
from quoteloom.streaming import correlation, loads, quotes
from tests import awkward
from tests.awkward import FX_SECTION, FX_TABLE
from tests.support import collect_rows, utc, write_tables

MONDAY = utc("2024-01-01")
ONE_MICROSECOND = timedelta(microseconds=1)
LN2 = math.log(2)

# Two uncorrelated series of log2 returns.
ZIGZAG, STEPS = [1, -1] * 10, [1, 1, -1, -1] * 5


def at(days: float):
    return MONDAY + timedelta(days)


def quote(
    instrument: str, days: float | None, close: float | None = None, **fields
) -> dict:
    timestamp = None if days is None else at(days)
    return {"instrument": instrument, "date": timestamp, "close": close} | fields


def series(instrument: str, closes: list[float]) -> list[dict]:
    return [quote(instrument, day, close) for day, close in enumerate(closes)]


def make_quotes_from_log2_returns(
    instrument: str, log2_returns: list[float]
) -> list[dict]:
    return series(
        instrument,
        [2.0**log2_price for log2_price in accumulate(log2_returns, initial=0)],
    )


def listed(names, family: str = "ohlcv", **fields) -> list[dict]:
    return [
        {"instrument": name, "section": "stock", "family": family} | fields
        for name in names
    ]


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a helper that runs a plan on the given rows and collects the selected columns.

    Results are sorted by those columns. Stored quotes get increasing ids in input order.
    """

    def run_plan(plan, columns: str, stored=(), **tables) -> list:
        quotes_with_ids = [
            {"id": f"{index:03}"} | row for index, row in enumerate(stored)
        ]
        input_tables = {
            "board": awkward.board(),
            "stored_quotes": quotes_with_ids,
        } | tables
        input_dir = write_tables(
            tmp_path_factory.mktemp("in"),
            dict.fromkeys(awkward.tables(), []) | input_tables,
        )
        rows = collect_rows(
            plan(spark, input_dir).select(columns.split()).orderBy(columns.split())
        )
        return [tuple(map(_approx_if_float, row.values())) for row in rows]

    return run_plan


def _approx_if_float(value):
    return (
        pytest.approx(value, abs=1e-9, nan_ok=True)
        if isinstance(value, float)
        else value
    )


def test_latest_record_comes_from_one_quote_and_keeps_only_family_columns(run):
    stored = [
        quote("A", 1, 1.0, volume=5.0),
        quote("A", 1, math.nan, volume=6.0, rate=9.0),
        quote("A", None, 3.0),
        quote("A", 0, 4.0),
        quote("B", None, 7.0, volume=8.0),
        quote("C", 2, 1.0, rate=1300.0, unit_name="KRW"),
        quote("D", 2, rate=-0.5, unit_name="%"),
        quote("a", 9, 9.0),
    ]
    instruments = (
        listed("AE") + listed("B", "ohlc") + listed("C", "fx") + listed("D", "rate")
    )

    def run_latest(plan, columns):
        return run(plan, f"instrument {columns}", stored, instruments=instruments)

    assert run_latest(
        snapshot.latest_per_instrument, "id close volume rate unit_name"
    ) == [
        ("A", "001", math.nan, 6, None, None),
        ("B", "004", 7, None, None, None),
        ("C", "005", None, None, 1300, "KRW"),
        ("D", "006", None, None, -0.5, None),
        ("E", None, None, None, None, None),
    ]
    assert run_latest(snapshot.latest_ohlcv, "date volume") == [("A", at(1), 6)]
    assert run_latest(snapshot.latest_ohlc, "date close") == [("B", None, 7)]
    assert run_latest(snapshot.latest_fx, "rate unit_name") == [("C", 1300, "KRW")]
    assert run_latest(snapshot.latest_rate, "date rate") == [("D", at(2), -0.5)]
    assert run_latest(quotes.stream_latest, "id n_seen")[:2] == [
        ("A", "001", 4),
        ("B", "004", 1),
    ]


def test_last30_breaks_date_ties_by_id_at_the_row_limit(run):
    stored = [
        quote("A", 0, 1.0),
        *series("A", [2.0] * 30),
        quote("A", None),
        quote("B", None),
    ]
    result = run(history.last30_per_instrument, "instrument pos id", stored)
    assert result == [
        *(("A", pos, f"{pos + 1:03}") for pos in range(30)),
        ("B", 0, "032"),
    ]


def test_snapshot_history_uses_last_quote_before_midnight(run):
    stored = [
        quote("GOLD", 0, 1.0, date=at(1) - ONE_MICROSECOND),
        quote("GOLD", 2),
        quote("USD", 1, rate=5.0),
    ]
    result = run(history.snapshot_history, "instrument day value age_days", stored)
    assert len(result) == 3 * 23
    assert [row[2:] for row in result if row[0] == "GOLD"] == [
        (1, 0),
        (1, 1),
        (None, 0),
    ]
    assert [row[2:] for row in result if row[0] == "USD"] == [
        (None, None),
        (5, 0),
        (5, 1),
    ]


def test_period_bars_end_weeks_on_sunday_and_skip_superseded_quotes(run):
    def make_bar(days, price, volume=None):
        return quote(
            "A",
            days,
            price + 1,
            open=price,
            high=price + 2,
            low=price - 1,
            volume=volume,
        )

    stored = [
        make_bar(0, 90.0, 1.0),
        make_bar(0, 10.0, 2.0),
        make_bar(6, 20.0, 3.0),
        make_bar(7, 5.0),
        quote("A", 8, 1.0),
    ]
    result = run(
        history.period_bars, "grain period_start open high low close volume n", stored
    )
    assert result[3:] == [
        ("month", date(2024, 1, 1), 10, 22, 4, 6, 5, 3),
        ("week", date(2024, 1, 1), 10, 22, 9, 21, 5, 2),
        ("week", date(2024, 1, 8), 5, 7, 4, 6, None, 1),
        ("year", date(2024, 1, 1), 10, 22, 4, 6, 5, 3),
    ]


def test_price_spikes_use_lower_median_for_even_counts(run):
    result = run(
        quality.price_spikes,
        "close local_median",
        series("A", [200.0, 100.0, 90.0, 111.0]),
    )
    assert result == [(111, 100), (200, 100)]


def test_exactly_48_hours_is_not_late_and_exactly_168_is_not_stale(run):
    stored = [
        quote("A", 7, 1.0, created_at=at(9)),
        quote("A", 7, math.inf, created_at=at(9) + ONE_MICROSECOND),
        quote("B", 0, 1.0),
        quote("C", 0, 1.0, date=at(0) - ONE_MICROSECOND),
        quote("D", None, 1.0, created_at=at(99)),
    ]
    columns = "instrument listed n n_undated n_no_value n_repeats n_late status"
    assert run(
        quality.collection_health, columns, stored, instruments=listed("AE")
    ) == [
        ("A", True, 2, 0, 1, 1, 1, "fresh"),
        ("B", False, 1, 0, 0, 0, 0, "fresh"),
        ("C", False, 1, 0, 0, 0, 0, "stale"),
        ("D", False, 1, 1, 0, 0, 0, "stale"),
        ("E", True, 0, 0, 0, 0, 0, "empty"),
    ]


def test_rolling_metrics_are_null_until_window_is_full(run):
    columns = "day change mean_5 mean_30 volatility_30"
    result = run(
        trends.daily_change_and_trend, columns, series("A", [1.0, 2.0] * 15 + [1.0])
    )
    assert [result[day][1:] for day in (0, 3, 4, 28, 29, 30)] == [
        (None, None, None, None),
        (1, None, None, None),
        (-0.5, 1.4, None, None),
        (-0.5, 1.4, None, None),
        (1, 1.6, 1.5, None),
        (-0.5, 1.4, 1.5, 0.75 * math.sqrt(30 / 29)),
    ]


def test_trailing_year_includes_365_day_boundary(run):
    stored = [
        quote("A", 0, 99.0, date=at(0) - ONE_MICROSECOND),
        *(
            quote("A", days, close)
            for days, close in ((0, 2.0), (9, 8.0), (20, 2.0), (365, 3.0))
        ),
        quote("B", 900, -1.0),
    ]
    columns = "instrument n first_value low_value low_date high_value change"
    assert run(trends.trailing_year_range, columns, stored) == [
        ("A", 4, 2, 2, at(20), 8, 0.5),
        ("B", 1, -1, -1, at(900), -1, None),
    ]
    fx_rows = [
        {"date": timestamp}
        for timestamp in (at(0) - ONE_MICROSECOND, at(0), at(365), None)
    ]
    assert run(year_analysis.trailing_window, "date", **{FX_TABLE: fx_rows}) == [
        (at(0),),
        (at(365),),
    ]


def test_top_movers_break_ties_by_name_and_section_index_averages_log_returns(run):
    closes = {
        "a": 2.0,
        "E": 2.0,
        "D": 2.0,
        "C": 2.0,
        "B": 2.0,
        "Z": 4.0,
        "F": 1.0,
        "G": 0.125,
    }
    stored = [
        row for name, close in closes.items() for row in series(name, [1.0, close])
    ]
    tables = {
        "stored": stored + series("unlisted", [1.0, 9.0]),
        "instruments": listed(closes),
    }
    assert run(trends.top_movers, "side place instrument change", **tables) == [
        ("down", 1, "G", -0.875),
        ("up", 1, "Z", 3),
        *(("up", rank, name, 1) for rank, name in enumerate("BCDE", 2)),
    ]
    assert run(
        trends.section_index, "n n_up n_down mean_return index_level", **tables
    ) == [(8, 6, 1, LN2 / 2, 100 * math.sqrt(2))]


def test_correlations_require_at_least_20_overlapping_days(run):
    stored = [
        *make_quotes_from_log2_returns("GOLD", ZIGZAG),
        *make_quotes_from_log2_returns(
            "A", [3 * a + 4 * b for a, b in zip(ZIGZAG, STEPS, strict=True)]
        ),
        *make_quotes_from_log2_returns("B", ZIGZAG[:19]),
        *make_quotes_from_log2_returns("C", [0] * 20),
    ]
    assert run(comovement.board_exposure, "instrument benchmark n r beta", stored) == [
        ("A", "GOLD", 20, 0.6, 3),
        ("C", "GOLD", 20, None, 0),
    ]
    peers = listed(["A", "B", "C", "GOLD"], peer_group="all")
    result = run(
        comovement.peer_correlations,
        "instrument_a instrument_b r",
        stored,
        instruments=peers,
    )
    assert result == [("A", "C", None), ("A", "GOLD", 0.6), ("C", "GOLD", None)]


def test_clusters_are_connected_components_within_a_peer_group(run):
    def make_quotes_at_angle(name: str, degrees: int) -> list[dict]:
        x = math.cos(math.radians(degrees))
        y = math.sin(math.radians(degrees))
        return make_quotes_from_log2_returns(
            name, [x * a + y * b for a, b in zip(ZIGZAG, STEPS, strict=True)]
        )

    angles = {"C": 0, "A": 30, "B": 60, "D": 100, "E": 0}
    stored = [
        row
        for name, degrees in angles.items()
        for row in make_quotes_at_angle(name, degrees)
    ]
    peers = listed("ABCD", peer_group="one") + listed("E", peer_group="other")
    columns = "instrument cluster_id cluster_size n_links"
    assert run(comovement.comovement_clusters, columns, stored, instruments=peers) == [
        ("A", "A", 3, 2),
        ("B", "A", 3, 1),
        ("C", "A", 3, 1),
        ("D", "D", 1, 0),
        ("E", "E", 1, 0),
    ]


def test_autoregression_forecasts_reversal_for_alternating_returns(run):
    stored = [
        *make_quotes_from_log2_returns("A", [2, 0] * 10 + [2]),
        *make_quotes_from_log2_returns("B", ZIGZAG),
        *make_quotes_from_log2_returns("C", [0] * 20 + [20]),
    ]
    columns = "instrument n intercept slope forecast_return"
    result = run(models.instrument_autoregression, columns, stored)
    assert result == [("A", 20, 2 * LN2, -1, 0), ("C", 20, LN2, 0, LN2)]


def test_upsert_overwrites_stored_quote_on_timestamp_tie_but_keeps_newer_one(run):
    stored = [
        quote("A", 0, 1.0, created_at=at(5), volume=1.0),
        quote("A", 1, 2.0, created_at=at(5) + ONE_MICROSECOND),
        quote("A", 2, 3.0),
        quote("A", 3, 4.0, created_at=at(4)),
        quote("A", 3, 5.0),
    ]
    incoming = [
        (1, 0, 10.0),
        (2, 1, 20.0),
        (-3, 2, 30.0),
        (-4, 2, 40.0),
        (16, 4, math.inf),
        (-5, 4, 1.0),
    ]
    staged = [
        quote("A", day, close, load_id=load_id, loaded_at=at(5))
        for load_id, day, close in incoming
    ]
    assert run(
        store.upsert_quotes, "date close volume action", stored, quote_loads=staged * 2
    ) == [
        (at(0), 10, None, "updated"),
        (at(1), 2, None, "kept"),
        (at(2), 30, None, "updated"),
        (at(3), 4, None, "kept"),
        (at(4), None, None, "inserted"),
    ]


def test_revision_check_treats_nan_as_equal_to_nan_but_not_null(run):
    stored = series("A", [math.nan, math.nan, 1.0]) + [quote("A", None, 1.0)]
    reloaded = series("A", [math.nan, None]) + [
        quote("A", 2, 1.0, unit_name="x"),
        quote("A", None, 2.0),
    ]
    result = run(
        store.merge_stored_and_loaded, "date revised", stored, quote_loads=reloaded
    )
    assert result == [(None, True), (at(0), False), (at(1), True), (at(2), False)]


def test_family_tables_use_highest_id_even_if_its_value_is_missing(run):
    stored = [
        *(quote("GOLD", 0, close) for close in (1.0, math.nan)),
        *series("SILVER", [2.0, None]),
        quote("USD", 0, 7.0, rate=3.0),
        quote("gold", 5, 1.0),
    ]
    assert run(store.load_family_tables, "section date gold silver usd", stored) == [
        ("commodities", at(0), None, 2, None),
        ("commodities", at(1), None, None, None),
        (FX_SECTION, at(0), None, None, 3),
    ]


def test_reconciliation_tolerates_one_percent_difference(run):
    wide_rows = [
        {"date": at(day), "gold": gold}
        for day, gold in ((0, 101.0), (1, 100.0), (1, 98.0), (5, 1.0))
    ]
    columns = "instrument n_agreeing n_differing n_only_in_store n_only_in_table largest_difference"
    result = run(
        store.reconcile_family_tables,
        columns,
        series("GOLD", [100.0] * 3),
        wide_commodities=wide_rows,
    )
    assert result == [("GOLD", 1, 1, 1, 1, 2)]


def test_scan_unions_raw_tables_and_pair_scatter_uses_interpolated_values(run):
    tables = {
        FX_TABLE: [
            {"date": at(day), "usd": usd}
            for day, usd in enumerate([1.0, math.nan, 3.0])
        ],
        "wide_commodities": [
            {"date": at(day), "gold": day or None} for day in (0, 1, 2)
        ],
    }
    assert run(recent_analysis.scan_family, "section date usd gold", **tables)[2:5] == [
        ("commodities", at(2), None, 2),
        (FX_SECTION, at(0), 1, None),
        (FX_SECTION, at(1), math.nan, None),
    ]
    assert run(year_analysis.pair_scatter, "var_x var_y x y", **tables) == [
        ("gold", "usd", 1, 2),
        ("gold", "usd", 2, 3),
        ("usd", "gold", 2, 1),
        ("usd", "gold", 3, 2),
    ]


def test_rate_parsing_requires_strict_json_with_string_fields(run):
    def make_response(reply_id: int, kind: str, body: dict) -> dict:
        response = {"http_status": 200, "body": json.dumps(body), "fetched_at": MONDAY}
        return {"reply_id": reply_id, "instrument": "A", "kind": kind} | response

    bank_rows = [
        {"period": "20240101", "amount": "1,000.5", "unit": "KRW"},
        {"period": "20240102", "amount": "2", "unit": {"a": 1}},
        {"period": 20240103, "amount": "3"},
        {"period": "20240104", "amount": 4},
    ]
    jan1_observations, jan5_observations = (
        [{"date": f"2024-01-0{day}", "value": "9"}] for day in (1, 5)
    )
    responses = [
        make_response(1, "series_json", {"observations": jan1_observations}),
        make_response(2, "bank_json", {"result": {"rows": bank_rows}}),
        make_response(
            3, "series_json", {"observations": jan5_observations, "count": math.nan}
        ),
    ]
    columns = "day rate unit_name n_versions"
    assert run(collect.collect_rate_series, columns, provider_replies=responses) == [
        (date(2024, 1, 1), 1000.5, "KRW", 2),
        (date(2024, 1, 2), 2, None, 1),
    ]


def test_hourly_window_end_is_exclusive(run):
    next_hour = MONDAY + timedelta(hours=1)
    ticks = [
        (MONDAY, 2.0),
        (MONDAY, 9.0),
        (next_hour - ONE_MICROSECOND, 1.0),
        (next_hour, 5.0),
        (next_hour, None),
    ]
    stored = [
        quote("GOLD", 0, close, date=timestamp, high=99.0) for timestamp, close in ticks
    ]
    assert run(
        quotes.stream_hourly_bars, "hour_start open high low close n", stored
    ) == [
        (MONDAY, 2, 9, 1, 1, 3),
        (next_hour, 5, 5, 5, 5, 1),
    ]


def test_move_alerts_are_deduplicated_and_use_baseline_from_earlier_day(run):
    stored = [quote("A", 0.5, 100.0), quote("A", 40, 500.0), quote("B", 40, 1.0)]
    incoming = [("A", 101.9), ("A", 102.5), ("A", 50.0), ("B", 9.0)]
    staged = [
        quote(name, 40.5, close, load_id=load_id)
        for load_id, (name, close) in enumerate(incoming)
    ] * 2
    result = run(
        loads.stream_move_alerts,
        "load_id baseline_date change",
        stored,
        quote_loads=staged,
    )
    assert result == [(1, at(0.5), 0.025), (2, at(0.5), -0.5)]
    assert run(loads.stream_drop_redeliveries, "load_id", quote_loads=staged) == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_monthly_correlation_groups_by_month_and_pair(run):
    prices = [
        (0, 1.0, 1.0),
        (1, 2.0, 3.0),
        (2, 3.0, 2.0),
        (3, 9.0, None),
        (31, 1.0, 1.0),
    ]
    wide_rows = [
        {"date": at(day), "gold": gold, "silver": silver}
        for day, gold, silver in prices
    ]
    columns = "var_x var_y month_start n r"
    result = run(
        correlation.stream_monthly_correlation, columns, wide_commodities=wide_rows
    )
    assert len(result) == 20
    assert [row[2:] for row in result if row[3]] == [
        (date(2024, 1, 1), 3, 0.5),
        (date(2024, 2, 1), 1, None),
    ]


def test_panel_forward_fills_each_indicator_independently(run):
    stored = [
        quote("USD", 1, rate=5.0),
        quote("USD", 1, rate=6.0),
        quote("usd", 9, rate=1.0),
    ]
    wide_rows = [
        {"date": at(day), "gold": gold}
        for day, gold in ((0, None), (2, 7.0), (3, math.inf))
    ]
    columns = "date usd gold n_observed oldest_date"
    assert run(store.indicator_panel, columns, stored, wide_commodities=wide_rows) == [
        (at(0), None, None, 0, None),
        (at(1), 6, None, 1, at(1)),
        (at(2), 6, 7, 1, at(1)),
        (at(3), 6, 7, 0, at(1)),
    ]


def test_currency_conversion_keeps_rows_without_an_exchange_rate(run):
    stored = [
        quote("JPY", 1, rate=900.0),
        *series("A", [1.0, 2.0, 3.0]),
        quote("B", 0, 4.0),
    ]
    result = run(
        history.prices_in_won,
        "instrument value value_in_won",
        stored,
        instruments=listed("A", currency="JPY"),
    )
    assert result == [
        ("A", 1, None),
        ("A", 2, 18),
        ("A", 3, 27),
        ("B", 4, None),
        ("JPY", 900, None),
    ]


def test_rate_change_baseline_is_last_positive_daily_price_within_a_week(run):
    rates = ((0, 1.0), (20, 3.0), (20.5, 1.0), (38, 0.75), (39, 0.0))
    stored = [
        *(quote("US_FED_RATE", day, rate=rate) for day, rate in rates),
        *series("A", [2.0**day for day in range(32)]),
        *(
            quote("A", day, close)
            for day, close in ((37, 5.0), (37.5, 0.0), (60, 2.0**34))
        ),
        *(quote("B", day, 2.0**day) for day in range(38, 44)),
    ]
    columns = "instrument event_day horizon step end_day move excess"
    assert run(trends.rate_change_impact, columns, stored) == [
        (
            "A",
            at(38).date(),
            1,
            -0.25,
            at(60).date(),
            *map(pytest.approx, (3 * LN2, 2 * LN2)),
        ),
        ("B", at(39).date(), 1, -0.75, at(39).date(), pytest.approx(LN2), None),
        ("B", at(39).date(), 5, -0.75, at(43).date(), pytest.approx(5 * LN2), None),
    ]
