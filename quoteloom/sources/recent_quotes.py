"""Read the latest quotes of the board instruments by scanning the quote store backward.

The store is partitioned by month. The latest partition is read first, then batches that double in
size, but only for the instruments that still need quotes. That filter is pushed down to the scan,
so searching for a discontinued or never-quoted instrument reads little more than the Parquet
dictionary pages.
"""

import re
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quoteloom.functions.utc import format_month, utc_day
from quoteloom.sources.board import Board
from quoteloom.sources.newest_rows import read_newest_quotes
from quoteloom.sources.tables import (
    empty_table,
    resolve_quote_table,
    read_files,
    get_table_schema,
)
from quoteloom.sources.versioned import VersionedTable

# Only these partition labels sort chronologically. Others (e.g. five-digit years) are always read.
_MONTH = re.compile(r"\d{4}-\d\d")


def read_recent_quotes(
    spark: SparkSession, data_dir: str, board: Board, count: int
) -> DataFrame:
    """Read a superset of the latest ``count`` quotes for each board instrument.

    All quotes come from a single snapshot of the store. An unpartitioned table is searched starting
    with its most recently added files.
    """
    table_name = resolve_quote_table(spark, data_dir)
    store = VersionedTable(spark, f"{data_dir}/{table_name}")
    if table_name == "stored_quotes" or not store.exists():
        return read_newest_quotes(spark, data_dir, table_name, board.instruments, count)
    partitions = store.partitions()

    def read_partitions(labels: Iterable[str], instruments: Iterable[str]) -> DataFrame:
        paths = [
            f"{data_dir}/{table_name}/{path}"
            for label in labels
            for path in partitions[label]
        ]
        df = read_files(spark, table_name, paths, "parquet")
        return df.filter(col("instrument").isin(list(instruments)))

    months = sorted(filter(_MONTH.fullmatch, partitions), reverse=True)
    instruments_by_month = _find_required_months(
        read_partitions, months, dict.fromkeys(board.instruments, count)
    )
    instruments_by_month |= dict.fromkeys(partitions.keys() - months, board.instruments)

    scans: dict[frozenset[str], list[str]] = {}
    for label, instruments in instruments_by_month.items():
        scans.setdefault(frozenset(instruments), []).append(label)
    scan_dfs = (
        read_partitions(labels, sorted(instruments))
        for instruments, labels in scans.items()
    )
    empty_df = empty_table(spark, get_table_schema(table_name))
    return reduce(lambda acc, df: acc.union(df), scan_dfs, empty_df)


def _find_required_months(
    read: Callable[[Iterable[str], Iterable[str]], DataFrame],
    months_desc: list[str],
    remaining: dict[str, int],
) -> dict[str, list[str]]:
    """Map each required month to the instruments to read from it.

    At most one row per board instrument and month is collected to the driver.
    """
    instruments_by_month, num_scanned = {}, 0
    while remaining and num_scanned < len(months_desc):
        batch_df = read(months_desc[num_scanned : 2 * num_scanned + 1], remaining)
        row_counts = (
            batch_df.groupBy(format_month(utc_day("date")), "instrument")
            .count()
            .collect()
        )
        for month, instrument, row_count in sorted(row_counts, reverse=True):
            if remaining[instrument] > 0:
                instruments_by_month.setdefault(month, []).append(instrument)
                remaining[instrument] -= row_count
        remaining = {
            instrument: count for instrument, count in remaining.items() if count > 0
        }
        num_scanned = 2 * num_scanned + 1
    return instruments_by_month
