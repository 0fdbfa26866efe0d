"""Small input tables that cover edge cases. All data, including malformed text, is synthetic."""

import json
import math
import random
from datetime import timedelta
from functools import cache
from itertools import cycle

from quoteloom.catalog import CURRENCIES, QUOTE_FIELDS, SECTION_COLUMNS
from tests.support import utc

# The board can use any name for the FX section, so this one differs from the sample tables.
FX_SECTION = "currencies"
FX_TABLE = f"wide_{FX_SECTION}"
SECTIONS = {FX_SECTION: CURRENCIES} | SECTION_COLUMNS

START = utc("2024-02-01")
NULL_AND_NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)
SECTION_FAMILIES = {
    FX_SECTION: "fx",
    "commodities_index": "ohlc",
    "interest_rate": "rate",
}

# The last two names sort in opposite order by code point and by UTF-16 code unit.
PEER_INSTRUMENTS = (
    "ASH",
    "ELM",
    "FIR",
    "OAK",
    "YEW",
    "ash",
    " ASH",
    'O\'P "x"',
    "\uff30",
    "\U0001d40f",
)


@cache
def tables() -> dict[str, list[dict]]:
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    quotes = _generate_quotes(rng)
    return {
        "board": board(),
        "instruments": instruments(),
        "stored_quotes": quotes,
        "quote_loads": _generate_loads(rng, quotes),
        "landing_lines": _generate_landing_lines(),
        "provider_replies": _generate_replies(),
        **{
            f"wide_{name}": _generate_wide_rows(rng, columns)
            for name, columns in SECTIONS.items()
        },
    }


def board() -> list[dict]:
    """Return the board rows for the 23 headline instruments."""
    section_instruments = [
        (section, name) for section, columns in SECTIONS.items() for name in columns
    ]
    return [
        {
            "instrument": name.upper(),
            "section": section,
            "section_title": section.title(),
            "family": SECTION_FAMILIES.get(section, "ohlcv"),
            "display_rank": rank,
            "label": f' 지표 "{name}", ',
            "list_field": name[0] + name.title().replace("_", "")[1:] + "List",
        }
        for rank, (section, name) in enumerate(section_instruments, start=1)
    ]


def instruments() -> list[dict]:
    """Return the board instruments, a peer group, and instruments with flat, short or no history."""
    peer_groups = dict.fromkeys(
        (*PEER_INSTRUMENTS, "FLAT", "DOUBLING", "TWIN"), "peers"
    ) | {
        "SINGLE": "lonely",
        "NEVER_QUOTED": "peers",
        "OLD": None,
    }
    stock_defaults = {"section": "stock", "family": "ohlcv"}
    currencies = cycle(["JPY", "EUR", "CNY", "USD", "KRW", "GOLD", None])
    return [entry | {"peer_group": entry["section"]} for entry in board()] + [
        stock_defaults
        | {"instrument": name, "peer_group": group, "currency": next(currencies)}
        for name, group in peer_groups.items()
    ]


def _generate_quotes(rng: random.Random) -> list[dict]:
    market_returns = [rng.gauss(0, 0.02) for _ in range(150)]
    rows = []

    def add_quote(instrument: str, day_offset: float | None, **fields) -> None:
        date = None if day_offset is None else START + timedelta(days=day_offset)
        rows.append({"instrument": instrument, "date": date, **fields})

    def add_bar(instrument: str, day_offset: float | None, close: float | None) -> None:
        price = close if close is not None and math.isfinite(close) else 1.0
        high = price + rng.choice([1, 1, 1, 1, 0.125, -3])
        volume = rng.choice([10.0, 250.0, 0.0, -1.0, *NULL_AND_NON_FINITE_VALUES])
        add_quote(
            instrument,
            day_offset,
            close=close,
            open=price,
            high=high,
            low=price - 1,
            volume=volume,
        )

    def generate_random_walk(noise_stddev: float) -> list[tuple[int, float]]:
        price, points = 100.0, []
        for day, market_return in enumerate(market_returns):
            price *= math.exp(market_return + rng.gauss(0, noise_stddev))
            if rng.random() < 0.97 and day % 7 != 3:
                points.append((day, round(price, 3)))
        return points

    for index, name in enumerate(
        (*PEER_INSTRUMENTS, "SP500", "CRUDE_OIL", "VIX", "UNLISTED")
    ):
        for day, close in generate_random_walk(0.002 + 0.0015 * index):
            add_bar(name, day, close)
            if name == "ASH":
                add_bar("TWIN", day, close)
    for day, close in generate_random_walk(0.01):
        for _ in range(8):
            is_missing = 40 <= day < 75 or day < 2 or day > 146 or rng.random() < 0.1
            tick = rng.choice([1] * 20 + [10, 0, -1]) * (close + rng.randrange(8) / 8)
            add_bar(
                "GOLD",
                day + rng.randrange(48) / 48,
                rng.choice(NULL_AND_NON_FINITE_VALUES) if is_missing else tick,
            )
    for duplicate_index in range(600):
        add_bar("GOLD", 100.5, rng.choice([90.0 + duplicate_index % 3, None]))
    for day in range(30):
        add_bar("FLAT", day, 0.1)
        add_bar("DOUBLING", day, 2.0**day)
    for day, close in ((-19_757.25, 5.0), (-19_754.5, 4.0), (-19_740, 5.0)):
        add_bar("OLD", day, close)
    for day, close in (
        (-366, 1.0),
        (-365, -2.0),
        (-365, 3.0),
        (-100, 3.0),
        (0, -2.0),
        (None, 9.0),
    ):
        add_bar("COFFEE", day, close)
    for day in (2, 9, 10, 16, 24):
        add_bar("WEEKENDS", day, 1.005)
    for day in (0, 1 / 48, 2 / 48 + 1e-6 / 86_400):
        add_bar("SILVER", day, -0.001)
    add_bar("SINGLE", 3, 2.675)

    for name, unit in (("JPY", "KRW/100"), ("EUR", " 원 ")):
        for day, rate in generate_random_walk(0.02):
            add_quote(name, day + 0.625, rate=rate, unit_name=unit)
    add_quote("EUR", 200, rate=1.0, unit_name="KRW")
    add_quote("EUR", 200, rate=math.nan, unit_name="KRW/100")
    add_quote("USD", None, rate=1400.0, unit_name="")
    add_quote("CNY", 5, rate=190.0, close=math.nan, unit_name="krw/100")
    rate_metadata = {
        "type": "policy",
        "country": "",
        "source": " 은행\n",
        "series_id": "made-up",
    }
    for poll_index in range(200):
        base_rate = (
            (3.5, 0.0, -0.25, 3.5)[poll_index // 50] if poll_index % 17 else None
        )
        add_quote(
            "KOR_BASE_RATE", poll_index // 2 * 0.75, rate=base_rate, **rate_metadata
        )
        add_quote(
            "US_FED_RATE",
            poll_index * 0.5,
            rate=rng.choice([5.0, 5.25, math.nan]),
            **rate_metadata,
        )
    for _ in range(12):
        add_bar("GOLD", None, 1.0)

    rng.shuffle(rows)
    for index, row in enumerate(rows):
        delay_hours = rng.choice([0, 0, 0, 1, 48, 49, 24 * 45, 24 * 400, -5, None])
        created_at = (
            None
            if delay_hours is None
            else (row["date"] or START) + timedelta(hours=delay_hours)
        )
        row.update(id=f"{index:024x}", created_at=created_at)
    rng.shuffle(rows)
    return rows


def _generate_loads(rng: random.Random, quotes: list[dict]) -> list[dict]:
    loads = []
    undated_quotes = [quote for quote in quotes if quote["date"] is None]
    for load_id, quote in enumerate(rng.choices(quotes, k=300) + undated_quotes):
        load = {name: quote.get(name) for name in ("instrument", "date", *QUOTE_FIELDS)}
        if load["date"] and rng.random() < 0.3:
            load["date"] += timedelta(days=rng.choice([-900, 1, 300]))
        if rng.random() < 0.5:
            load["close"] = rng.choice([50.0, 101.0, 0.0, *NULL_AND_NON_FINITE_VALUES])
        if rng.random() < 0.05:
            load["instrument"] = "RICE"
        loaded_at = (quote["created_at"] or START) + timedelta(
            hours=rng.choice([-1, 0, 1])
        )
        loads.append(load | {"load_id": load_id, "loaded_at": loaded_at})
    return loads + rng.choices(loads, k=61)


# Landing payloads mapped to their expected status. Most are intentionally invalid.
PAYLOAD_STATUSES = {
    '{"instrument": " gold ", "date": "2024-03-10", "close": 1.5, "volume": 7}': "ok",
    '{"date": "2024-03-10T09:00:00+09:00", "instrument": "Gold", "close": 2e0}': "ok",
    '{"instrument": "GOLD", "date": "2024-03-10T10:30:00.123456789Z", "close": -3}': "ok",
    ' {"instrument": "usd", "date": "2024-02-29", "rate": 1, "unit_name": "\\uc6d0 \\"~"}\n': "ok",
    '{"instrument": "größe", "date": "2024-01-31", "rate": 0, "close": NaN, "unit_name": 5}': "ok",
    '{"instrument": "A", "date": "2024-01-31", "close": "x", "close": 1, "low": 1e999}': "ok",
    '{"instrument": "\\t", "date": "2024-01-31", "cl\\u006fse": 1, "a": {"close": "Inf"}}': "ok",
    None: "malformed",
    "": "malformed",
    "null": "malformed",
    "7": "malformed",
    '[{"instrument": "A", "date": "2024-01-31", "close": 1}]': "malformed",
    '{"instrument": "A", "date": "2024-01-31", "close": 1': "malformed",
    '{"instrument": "A", "date": "2024-01-31", "close": 1} and more': "malformed",
    '{"instrument": "A", "date": "2024-01-31", "close": 1},{"_seal": 1}]}': "malformed",
    '{"instrument": "A", "date": "2024-01-31", "close": 1,}': "malformed",
    '{"instrument": "A", "date": "2024-01-31", "close": 01}': "malformed",
    '{"instrument": "A", "date": "2024-01-31", "close": 1, "low": -Infinity}': "malformed",
    '{"instrument": "A\\x,"date": "2024-01-31", "close": 1}': "malformed",
    "{'instrument': 'A', 'date': '2024-01-31', 'close': 1}": "malformed",
    "{}": "no_instrument",
    '{"Instrument": "A", "date": "2024-01-31", "close": 1}': "no_instrument",
    '{"instrument": "  ", "date": "2024-01-31", "close": 1}': "no_instrument",
    '{"instrument": 12, "date": "soon", "close": 1}': "no_instrument",
    '{"instrument": "A", "date": "2023-02-29", "close": "x"}': "bad_date",
    '{"instrument": "A", "date": "2024-1-31", "close": 1}': "bad_date",
    '{"instrument": "A", "date": "2024-01-31\\n", "close": 1}': "bad_date",
    '{"instrument": "A", "date": "2024-01-31T10:00:00", "close": 1}': "bad_date",
    '{"instrument": "A", "date": "2024-01-31T24:00:00Z", "close": 1}': "bad_date",
    '{"instrument": "A", "date": 20240131, "close": 1}': "bad_date",
    '{"instrument": "A", "date": "2024-01-31", "close": "12"}': "bad_number",
    '{"instrument": "A", "date": "2024-01-31", "close": 1, "open": "NaN"}': "bad_number",
    '{"instrument": "A", "date": "2024-01-31", "close": 1, "high": ""}': "bad_number",
    '{"instrument": "A", "date": "2024-01-31", "close": false}': "bad_number",
    '{"instrument": "A", "date": "2024-01-31", "close": 1, "volume": [0]}': "bad_number",
    '{"instrument": "A", "date": "2024-01-31", "close": NaN, "rate": null, "open": 1}': "no_value",
}


def _generate_landing_lines() -> list[dict]:
    return [
        {
            "line_id": line_id,
            "run_id": line_id % 3,
            "fetched_at": START - timedelta(hours=line_id % 3),
            "payload": payload,
        }
        for line_id, payload in enumerate([*PAYLOAD_STATUSES, "", *PAYLOAD_STATUSES])
    ]


def _generate_replies() -> list[dict]:
    header = "Date,Open,High,Low,Close,Volume\n"
    observations = [
        {"date": "2024-01-02", "value": "4.5"},
        {"date": "2024-01-02", "value": "-0.25"},
        {"date": "2024-01-03", "value": "."},
        {"date": "2024-02-30", "value": "1"},
        {"date": "20240104", "value": "1"},
        "not an entry",
        None,
        {"date": "2024-01-05", "value": "0"},
        {"date": "2024-01-06", "value": "nan"},
    ]
    bank_rows = [
        {"period": "20240102", "amount": "1,512.2", "unit": " 원"},
        {"period": "20240108", "amount": "7", "unit": None},
        {"period": "2024-01-09", "amount": "7", "unit": "KRW"},
        {"period": "20240110", "amount": "", "unit": "KRW"},
    ]
    series_body = json.dumps({"observations": observations})
    bank_body = json.dumps({"result": {"rows": bank_rows}})
    csv_bodies = [
        header + "2024-01-02,1,2,0.5,1.5,10\n2024-01-02,,null,nan,1.6,1d\n",
        " Close ,Adj Close,Date,Close\r\n\t7 ,1,2024-01-02,8\r\n\r\n-1,1,2024-01-03,2",
        header + "Ticker,A,A,A,A,A\n2024-02-30,1,1,1,1,1\n2024-01-04,1,1,1,inf,1",
        header + "2024-01-05,1,1,1,1e2,1\n2024-01-08,1,1,1,1,1,1\n2024-01-09,1,1",
        "date,Close\n2024-01-10,1\n",
        header,
        "",
        None,
    ]
    responses = [
        *(("price_csv", 200, body) for body in csv_bodies),
        ("price_csv", 503, header + "2024-01-11,1,1,1,1,1\n"),
        ("price_csv", None, None),
        ("series_json", 200, series_body),
        ("series_json", 200, series_body[:-1]),
        ("series_json", 200, series_body + "x"),
        ("series_json", 200, bank_body),
        ("series_json", 200, '{"observations": []}'),
        ("series_json", 200, '{"observations": {"date": "2024-01-12", "value": "1"}}'),
        ("series_json", 429, series_body),
        ("bank_json", 200, bank_body),
        ("bank_json", 200, '{"result": "busy"}'),
        ("bank_json", 200, None),
        ("unknown_kind", 200, series_body),
    ]
    return [
        {
            "reply_id": reply_id,
            "instrument": "A",
            "kind": kind,
            "fetched_at": START - timedelta(hours=reply_id // 2),
            "http_status": status,
            "body": body,
        }
        for reply_id, (kind, status, body) in enumerate(responses)
    ]


def _generate_wide_rows(rng: random.Random, columns: tuple[str, ...]) -> list[dict]:
    day_offsets = [
        -366,
        -365,
        *(day for day in range(-364, 0, 2) if rng.random() < 0.9),
        0,
    ]
    rows = []
    for day in [*day_offsets, *rng.choices(day_offsets, k=9), *[-200] * 8, None, None]:
        row = {"date": None if day is None else START + timedelta(days=day)}
        for column_index, name in enumerate(columns):
            value = 0.1 if name == "eur" else rng.gauss(100 + (day or 0) / 50, 5)
            in_outage = (
                day is not None
                and -400 + 130 * column_index < day < -300 + 160 * column_index
            )
            row[name] = (
                rng.choice(NULL_AND_NON_FINITE_VALUES)
                if in_outage or rng.random() < 0.15
                else value
            )
        rows.append(row)
    rng.shuffle(rows)
    return [*rows, rows[0]]
