"""Tests that searching an append-only directory from its newest file matches a full scan."""

import os
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from quoteloom.plans import recent_analysis, snapshot, year_analysis
from quoteloom.sources.newest_rows import read_newest_quotes, read_newest_rows
from tests import awkward
from tests.support import (
    get_arrow_schema,
    assert_tables_equal,
    run_sql,
    utc,
    write_tables,
)

TABLE = "wide_commodities"
FIRST_FILE_MTIME = 1_700_000_000


def row(hour: int | None, **fields) -> dict:
    return {
        "date": None if hour is None else utc("2024-01-01") + timedelta(hours=hour),
        **fields,
    }


def make_hourly_rows(start: int, stop: int) -> list[dict]:
    return [row(hour, gold=float(hour), usd=float(hour)) for hour in range(start, stop)]


def write_files_in_order(
    folder: Path, table: str, files: list[list[dict]], minutes_apart: int = 1
) -> str:
    """Write Parquet files whose modification times, but not their names, reflect arrival order."""
    (table_dir := folder / f"{table}.parquet").mkdir()
    for index, rows in enumerate(files):
        path = table_dir / f"load [{index * 7 % 101}].parquet"
        pq.write_table(pa.Table.from_pylist(rows, get_arrow_schema(table)), path)
        os.utime(path, (0, FIRST_FILE_MTIME + 60 * minutes_apart * index))
    return write_tables(folder, {"board": awkward.board()})


def count_scanned_rows(df: DataFrame) -> int:
    """Return the number of rows the Parquet scan outputs after predicate pushdown."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


HISTORY_BATCHES = [
    make_hourly_rows(100 * index, 100 * index + 100) for index in range(20)
]


@pytest.mark.parametrize(
    ("files", "minutes_apart", "scanned"),
    [
        pytest.param(HISTORY_BATCHES, 1, 100, id="in order"),
        pytest.param(
            [*HISTORY_BATCHES, make_hourly_rows(2_000, 2_003), []],
            1,
            103,
            id="short last files",
        ),
        pytest.param(
            [[row(None), row(5)], [row(9_000)], *HISTORY_BATCHES],
            1,
            103,
            id="newest came first",
        ),
        pytest.param(
            [[row(1_970, gold=9e9)] * 2, *HISTORY_BATCHES],
            1,
            102,
            id="ties on the bound",
        ),
        pytest.param(
            [*HISTORY_BATCHES, make_hourly_rows(1_750, 1_790)],
            1,
            340,
            id="a backfill came last",
        ),
        pytest.param(HISTORY_BATCHES, 0, 2_000, id="all written at once"),
        pytest.param(
            [make_hourly_rows(0, 5), make_hourly_rows(5, 9)], 1, 9, id="too few rows"
        ),
    ],
)
def test_tail_limits_scanned_rows_and_matches_full_scan(
    spark, tmp_path, files, minutes_apart, scanned
):
    data_dir = write_files_in_order(tmp_path, TABLE, files, minutes_apart)
    assert count_scanned_rows(read_newest_rows(spark, data_dir, TABLE, 30)) == scanned
    tail = recent_analysis.last30_commodities(spark, data_dir).toArrow()
    assert_tables_equal(tail, run_sql(recent_analysis.LAST30_COMMODITIES_SQL, data_dir))


def test_probe_and_scan_skip_data_pages_of_old_files(spark, tmp_path):
    data_dir = write_files_in_order(tmp_path, TABLE, HISTORY_BATCHES)
    expected = run_sql(recent_analysis.LAST30_COMMODITIES_SQL, data_dir)
    # Deliberately corrupt the oldest file so that only its footer is readable.
    with open(
        oldest_path := tmp_path / f"{TABLE}.parquet" / "load [0].parquet", "r+b"
    ) as file:
        file.write(b"PAR1" + b"\xff" * 500)
    os.utime(oldest_path, (0, FIRST_FILE_MTIME))
    assert_tables_equal(
        recent_analysis.last30_commodities(spark, data_dir).toArrow(), expected
    )


def test_trailing_window_uses_max_date_across_all_files(spark, tmp_path):
    data_dir = write_files_in_order(
        tmp_path, awkward.FX_TABLE, [make_hourly_rows(10_000, 10_001), *HISTORY_BATCHES]
    )
    trailing_year = year_analysis.trailing_window(spark, data_dir).toArrow()
    assert len(trailing_year) == 761
    assert_tables_equal(
        trailing_year, run_sql(year_analysis.TRAILING_WINDOW_SQL, data_dir)
    )


def make_quote_rows(instrument: str, *hours: int | None) -> list[dict]:
    row_fields = (
        {"id": f"{hour}-{i}", "close": i + 0.5, "rate": 1.0}
        for i, hour in enumerate(hours)
    )
    return [
        row(hour, instrument=instrument, **fields)
        for hour, fields in zip(hours, row_fields, strict=True)
    ]


@pytest.mark.parametrize("shuffled", [False, True])
def test_date_lower_bound_is_computed_per_instrument(spark, tmp_path, shuffled):
    """GOLD is up to date, USD is stale, SILVER has very few quotes, and RICE has none."""
    files = [
        make_quote_rows("GOLD", *range(10 * index, 10 * index + 10))
        for index in range(20)
    ]
    files[1] += make_quote_rows("SILVER", 11, None)
    files[3] += make_quote_rows("USD", 30, 31)
    files[15] += make_quote_rows("USD", 150, 150, 151, 152, 153, 154)
    files[17] += make_quote_rows("OFF_BOARD", 170)
    if shuffled:
        random.Random(0).shuffle(files)
    data_dir = write_files_in_order(tmp_path, "stored_quotes", files)

    tails = snapshot.headline_tails(spark, data_dir).toArrow()
    assert_tables_equal(tails, run_sql(snapshot.HEADLINE_TAILS_SQL, data_dir))
    if not shuffled:
        instruments = ["GOLD", "USD", "SILVER", "RICE"]
        quotes_df = read_newest_quotes(spark, data_dir, "stored_quotes", instruments, 5)
        assert count_scanned_rows(quotes_df) == sum(
            len(files[index]) for index in (1, 15, 19)
        )
