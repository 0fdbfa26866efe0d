"""Tests for the snapshot document and dashboard outputs on a small set of quotes."""

import csv
import json
import math

import pyarrow.parquet as pq
import pytest

from quoteloom.plans import dashboard, snapshot
from quoteloom.plans.shared_sql import LATEST_QUOTES_CTE
from quoteloom.sources.board import MAX_BOARD_ROWS, Board
from quoteloom.sources.files import ARCHIVE_DIR
from tests import awkward
from tests.awkward import FX_SECTION
from tests.support import (
    assert_rows_equal,
    parametrize_all_datasets,
    collect_rows,
    run_sql,
    utc,
    write_tables,
)

MONDAY = utc("2024-03-04T23:30:00.250")
TUESDAY = utc("2024-03-05")
QUOTES = [
    {"id": "9", "instrument": "GOLD", "date": MONDAY, "close": 1.0},
    {"id": "1", "instrument": "GOLD", "date": TUESDAY, "close": 2.0, "open": 5.0},
    {
        "id": "2",
        "instrument": "GOLD",
        "date": TUESDAY,
        "close": 0.125,
        "high": math.nan,
    },
    {"id": "z", "instrument": "GOLD", "date": None, "close": 4.0},
    {"id": "y", "instrument": "gold", "date": utc("2030-01-01"), "close": 5.0},
    {"id": "3", "instrument": "VIX", "date": None, "close": 6.0, "volume": 7.0},
    {
        "id": "4",
        "instrument": "JPY",
        "date": MONDAY,
        "rate": 8.0,
        "unit_name": "KRW/100",
    },
    {
        "id": "5",
        "instrument": "EUR",
        "date": TUESDAY,
        "rate": -math.inf,
        "unit_name": "KRW",
    },
    {
        "id": "6",
        "instrument": "CNY",
        "date": TUESDAY,
        "unit_name": "",
        "created_at": TUESDAY,
    },
    {"id": "7", "instrument": "SP500", "date": MONDAY, "close": 9.0},
]
PRICE_KEYS = ["date", "close", "open", "high", "low", "volume", "price", "created_at"]


@pytest.fixture(scope="module")
def few_quotes(tmp_path_factory):
    tables = {"board": awkward.board()[::-1], "stored_quotes": QUOTES}
    return write_tables(tmp_path_factory.mktemp("few"), tables, files=2)


def test_document_contains_latest_records_with_expected_schema(
    spark, few_quotes, tmp_path
):
    (tmp_path / "snapshot.json").write_text("an earlier document")
    snapshot_df = snapshot.latest_snapshot(spark, few_quotes, str(tmp_path))

    assert {path.name for path in tmp_path.iterdir()} == {"snapshot.json", ARCHIVE_DIR}
    assert [path.read_text() for path in (tmp_path / ARCHIVE_DIR).iterdir()] == [
        "an earlier document"
    ]
    document = json.loads((tmp_path / "snapshot.json").read_text())
    assert list(document) == snapshot_df.columns
    assert " ".join(name.removesuffix("List") for name in document) == (
        "rice wheat corn coffee sugar gold silver copper crudeOil brentOil dxy vix usd jpy eur cny "
        "korBaseRate usFedRate sp500 dowJones nasdaq kospi kosdaq"
    )
    null_record = dict.fromkeys(PRICE_KEYS)
    expected_gold = null_record | {
        "date": "2024-03-05T00:00:00.000Z",
        "close": 0.125,
        "high": "NaN",
    }
    assert document["goldList"] == [expected_gold]
    assert document["vixList"] == [null_record | {"close": 6.0}]
    assert document["riceList"] == []
    assert document["cnyList"][0]["created_at"] is None
    assert "price" not in document["sp500List"][0]


@parametrize_all_datasets(snapshot.latest_snapshot)
def test_snapshot_row_matches_latest_quotes(result, data_dir):
    (document,) = result.to_pylist()
    sql = f"WITH {LATEST_QUOTES_CTE} SELECT * FROM board LEFT JOIN latest USING (instrument)"
    for quote in run_sql(sql, data_dir).to_pylist():
        records = document[quote["list_field"]]
        assert len(records) == (quote["id"] is not None)
        null_fields = {"created_at": None} | (
            {"volume": None} if quote["family"] == "ohlc" else {}
        )
        expected = [
            {key: (quote | null_fields).get(key) for key in record}
            for record in records
        ]
        assert_rows_equal(records, expected)


def test_json_metadata_columns_match_serialized_records(spark, few_quotes):
    rows_by_instrument = {
        row["instrument"]: row
        for row in collect_rows(snapshot.snapshot_json(spark, few_quotes))
    }
    assert len(rows_by_instrument) == 23
    for row in rows_by_instrument.values():
        records = json.loads(row["list_json"])
        record = records[0] if records else {}
        assert row["n_records"] == len(records)
        assert row["field_names"] == ",".join(record)
        assert row["day_text"] == (record.get("date") or "")[:10]
    assert rows_by_instrument["JPY"]["list_json"] == (
        '[{"date":"2024-03-04T23:30:00.250Z","rate":8.0,"currency_code":null,'
        '"unit_name":"KRW/100","created_at":null}]'
    )
    assert json.loads(rows_by_instrument["EUR"]["list_json"])[0]["rate"] == "-Infinity"
    assert rows_by_instrument["VIX"]["field_names"].split(",") == PRICE_KEYS


def test_dashboard_rows_are_written_in_display_order(spark, few_quotes, tmp_path):
    dashboard.dashboard_rows(spark, few_quotes, str(tmp_path))
    (file,) = (tmp_path / "dashboard_rows").glob("*.parquet")
    items = {item["instrument"]: item for item in pq.read_table(file).to_pylist()}
    assert " ".join(items) == (
        "JPY EUR CNY SP500 RICE WHEAT CORN COFFEE SUGAR GOLD SILVER COPPER CRUDE_OIL BRENT_OIL VIX"
    )
    assert "jpy" in items["JPY"]["label"]
    assert (items["RICE"]["placeholder"], items["GOLD"]["placeholder"]) == (" -", None)
    assert (items["GOLD"]["close_text"], items["GOLD"]["high_text"]) == ("0.13", "NaN")


def test_dashboard_headers_use_first_date_and_distinct_units(
    spark, few_quotes, tmp_path
):
    dashboard.dashboard_headers(spark, few_quotes, str(tmp_path))
    (file,) = (tmp_path / "dashboard_headers").glob("*.parquet")
    headers = pq.read_table(file).drop_columns("title").to_pylist()
    assert [tuple(header.values()) for header in headers] == [
        (FX_SECTION, 3, False, "2024-03-04", "KRW/100, KRW"),
        ("stock", 1, False, "2024-03-04", None),
        ("grains", 0, False, "", None),
        ("commodities", 1, False, "2024-03-05", None),
        ("commodities_index", 1, False, "", None),
        ("interest_rate", 0, True, None, None),
    ]


def test_history_export_is_standard_csv(spark, few_quotes, tmp_path):
    dashboard.format_quote_history(spark, few_quotes, str(tmp_path))
    exported = {}
    for file in (tmp_path / "quote_history").glob("*.csv"):
        with file.open(encoding="utf-8", newline="") as csv_file:
            exported |= {row["id"]: row for row in csv.DictReader(csv_file)}
    assert len(exported) == len(QUOTES)
    assert (exported["2"]["label"], exported["2"]["close_text"]) == (
        ' 지표 "gold", ',
        "0.13",
    )
    assert (exported["y"]["label"], exported["z"]["date_text"]) == ("gold", "")


def test_rejects_board_exceeding_max_rows(spark):
    oversized_df = spark.range(MAX_BOARD_ROWS + 1)
    with pytest.raises(ValueError, match="at most"):
        Board(oversized_df.selectExpr("string(id) AS instrument", "id AS display_rank"))
