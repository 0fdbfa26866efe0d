"""Tests that searching the quote store from its latest month partition matches a full scan."""

import re
from pathlib import Path
from unittest.mock import patch

import pytest

from quoteloom.operators.snapshot import get_headline_records
from quoteloom.plans import snapshot
from quoteloom.sources import recent_quotes
from quoteloom.sources.board import Board, read_board
from quoteloom.sources.tables import (
    read_files,
    read_quotes,
    read_table,
    get_table_schema,
)
from quoteloom.sources.versioned import monthly_table
from tests import awkward
from tests.support import (
    assert_tables_equal,
    get_physical_plan,
    run_sql,
    utc,
    write_tables,
)

# GOLD is up to date but has one quote in its latest month, SILVER is discontinued, USD is sparse.
QUOTE_DAYS = {
    "GOLD": [f"{month:02}-{day:02}" for month in range(1, 12) for day in (1, 9, 28)]
    + ["12-01"],
    "SILVER": ["01-05", "03-01", "03-31T23:59:59", "03-31T23:59:59"],
    "USD": ["02-01", "07-01", "12-31"],
    "OFF_BOARD": ["05-05", "12-31"],
}


def create_store(spark, folder: Path, given_dir: str):
    data_dir = write_tables(folder, {"board": awkward.board()})
    store = monthly_table(spark, f"{data_dir}/quote_store", "date")
    store.replace(read_table(spark, given_dir, "stored_quotes"))
    return store


def get_partition_months(paths) -> list[int]:
    return sorted({int(re.search(r"part=2024-(\d\d)", path)[1]) for path in paths})


@pytest.fixture(scope="module")
def given_dir(tmp_path_factory):
    quotes = [
        {
            "id": f"{instrument}{i:02}",
            "instrument": instrument,
            "date": utc(f"2024-{day}"),
        }
        | {"close": i + 0.5, "rate": i + 0.25}
        for instrument, days in QUOTE_DAYS.items()
        for i, day in enumerate(days)
    ]
    tables = {"board": awkward.board(), "stored_quotes": quotes}
    return write_tables(tmp_path_factory.mktemp("given"), tables)


@pytest.fixture(scope="module")
def store_dir(spark, given_dir, tmp_path_factory):
    create_store(spark, data_dir := tmp_path_factory.mktemp("store"), given_dir)
    return str(data_dir)


@pytest.mark.parametrize(
    ("instruments", "count", "searched", "needed"),
    [
        (["GOLD", "USD"], 1, 1, [12]),
        (["GOLD"], 4, 3, [11, 12]),
        (["GOLD"], 5, 3, [10, 11, 12]),
        (["GOLD", "SILVER", "RICE"], 1, 12, [3, 12]),
        (["USD"], 5, 12, [2, 7, 12]),
    ],
)
def test_partition_search_stops_early(
    spark, store_dir, instruments, count, searched, needed
):
    board_df = read_table(spark, store_dir, "board")
    board = Board(board_df.filter(board_df["instrument"].isin(instruments)))
    with patch.object(recent_quotes, "read_files", wraps=read_files) as read_spy:
        quotes_df = recent_quotes.read_recent_quotes(spark, store_dir, board, count)
    scanned_months = get_partition_months(
        path for call in read_spy.call_args_list for path in call.args[2]
    )
    assert scanned_months == list(range(13 - searched, 13))
    assert get_partition_months(quotes_df.inputFiles()) == needed
    pushed_filters = re.findall(
        r"PushedFilters: \[([^\]]*)", get_physical_plan(quotes_df)
    )
    assert pushed_filters and all(
        re.search(r"(In|EqualTo)\(instrument", filters) for filters in pushed_filters
    )


def test_old_partition_is_read_only_for_instruments_that_need_it(spark, store_dir):
    quotes_df = recent_quotes.read_recent_quotes(
        spark, store_dir, read_board(spark, store_dir), 1
    )
    instruments = sorted(row.instrument for row in quotes_df.collect())
    assert instruments == ["GOLD", "SILVER", "SILVER", "SILVER", "USD"]


def test_headline_tails_and_records_match_full_scan(spark, given_dir, store_dir):
    tails = snapshot.headline_tails(spark, store_dir).toArrow()
    assert_tables_equal(tails, run_sql(snapshot.HEADLINE_TAILS_SQL, given_dir))
    board = read_board(spark, store_dir)
    records = snapshot.read_headline_records(spark, store_dir, board).toArrow()
    assert_tables_equal(
        records, get_headline_records(read_quotes(spark, given_dir), board).toArrow()
    )


def test_five_digit_year_sorts_as_latest(spark, given_dir, tmp_path):
    future_df = read_table(spark, given_dir, "stored_quotes").filter("id = 'GOLD00'")
    future_df = future_df.selectExpr(
        "id", "instrument", "date + INTERVAL 9000 YEARS AS date", *future_df.columns[3:]
    )
    create_store(spark, tmp_path, given_dir).append(future_df)
    latest_df = snapshot.headline_tails(spark, str(tmp_path)).filter(
        "instrument = 'GOLD' AND pos = 4"
    )
    assert latest_df.select("value").collect() == [(0.5,)]


def test_empty_store_returns_no_tails(spark, tmp_path):
    data_dir = write_tables(tmp_path, {"board": awkward.board()})
    store = monthly_table(spark, f"{data_dir}/quote_store", "date")
    store.create_if_absent(get_table_schema("quote_store"))
    assert snapshot.headline_tails(spark, data_dir).collect() == []
