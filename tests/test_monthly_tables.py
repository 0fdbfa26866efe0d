"""Tests for month-partitioned, bucketed family tables: refresh, pruning and bucketed joins."""

import re
from collections import Counter
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from quoteloom.operators.joins import count_rows_per_key
from quoteloom.plans import (
    imports,
    recent_analysis,
    rolling_year,
    snapshot,
    store,
    year_analysis,
)
from quoteloom.settings import BUCKET_ROWS
from quoteloom.sources import families
from quoteloom.sources.files import Location
from quoteloom.sources.versioned import VersionedTable
from tests import awkward
from tests.awkward import FX_SECTION, FX_TABLE, START
from tests.support import (
    Stop,
    assert_tables_equal,
    get_physical_plan,
    run_sql,
    utc,
    write_tables,
)
from tests.test_imports import format_copy_block

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def quote(instrument: str, day: str, value: float | None) -> dict:
    key = {
        "id": f"{instrument} {day}",
        "instrument": instrument,
        "date": utc(f"2024-{day}"),
    }
    return key | {"close": value, "rate": value, "created_at": utc("2024-06-01")}


def load(
    instrument: str, day: str, value: float | None, loaded_at: str = "2024-07-01"
) -> dict:
    return quote(instrument, day, value) | {"load_id": 1, "loaded_at": utc(loaded_at)}


def get_file_mtimes(folder: Path, pattern: str) -> dict[str, int]:
    files = (file for file in folder.glob(pattern) if file.is_file())
    return {str(file.relative_to(folder)): file.stat().st_mtime_ns for file in files}


def column(spark, folder: Path, section: str, column_name: str) -> list:
    rows = families.read_family(spark, str(folder), section).orderBy("date").collect()
    return [row[column_name] for row in rows]


@pytest.fixture
def refresh(spark, tmp_path):
    """Run an initial refresh and return a function that applies further loads in place.

    The function returns all log rows written after the initial run.
    """
    stored_quotes = [
        quote(name, day, 1.0) for name in ("GOLD", "USD") for day in ("01-31", "02-01")
    ]
    data_dir = write_tables(
        tmp_path, {"board": awkward.board(), "stored_quotes": stored_quotes}
    )

    def run_refresh(*loads: dict) -> list[tuple]:
        write_tables(tmp_path, {"quote_loads": list(loads)} if loads else {})
        log_df = store.refresh_changed_months(spark, data_dir, data_dir)
        return sorted(map(tuple, log_df.filter("run > 0").collect()))

    run_refresh()
    return run_refresh


def test_refresh_processes_only_changed_partitions(spark, refresh, tmp_path):
    mtimes = get_file_mtimes(tmp_path, "wide_*/**/*")
    original_read = VersionedTable.read_partitions
    months_read = []

    def spy_read_partitions(table: VersionedTable, labels):
        labels = list(labels)
        if any(str(tmp_path) in path for path in table.current_paths()):
            months_read.append(labels)
        return original_read(table, labels)

    with patch.object(VersionedTable, "read_partitions", spy_read_partitions):
        log = refresh(load("SILVER", "01-31", 5.0), load("GOLD", "01-02", None))
    assert log == [(1, "commodities", JANUARY, 1, 1, 2, 6.0)]
    assert months_read == [["2024-01"]]
    changed_files = (
        mtimes.items() ^ (mtimes := get_file_mtimes(tmp_path, "wide_*/**/*")).items()
    )
    changed_partitions = {str(Path(name).parent) for name, _ in changed_files}
    assert changed_partitions == {"wide_commodities.parquet/month=2024-01-01"}
    assert column(spark, tmp_path, "commodities", "silver") == [None, 5.0, None]

    duplicate = load("SILVER", "01-31", 5.0)
    stale = load("USD", "02-01", 9.0, "2024-05-01")
    null_value = load("EUR", "02-01", None)
    null_date = load("GOLD", "01-01", 1.0) | {"date": None}
    assert (
        refresh(
            duplicate, stale, null_value, null_date, load("OFF_BOARD", "03-01", 1.0)
        )
        == log
    )
    assert get_file_mtimes(tmp_path, "wide_*/**/*") == mtimes

    store.daily_refresh(spark, str(tmp_path), str(tmp_path))
    all_mtimes = get_file_mtimes(tmp_path, "**/*")
    assert refresh() == log
    summary_df = store.daily_refresh(spark, str(tmp_path), str(tmp_path))
    assert get_file_mtimes(tmp_path, "**/*") == all_mtimes
    assert_tables_equal(
        summary_df.toArrow(), run_sql(store.DAILY_REFRESH_SQL, str(tmp_path))
    )


def test_rolling_year_and_snapshot_handle_late_arriving_data(spark, refresh, tmp_path):
    def get_gold_means() -> list[float]:
        stats_df = rolling_year.rolling_year_statistics(
            spark, str(tmp_path), str(tmp_path)
        )
        return [
            row.mean for row in sorted(stats_df.filter("series = 'gold'").collect())
        ]

    assert get_gold_means() == [1, 1]
    mtimes_before = get_file_mtimes(tmp_path, "month_moments/[!_]*/*")
    refresh(load("GOLD", "01-31", 5.0))
    assert get_gold_means() == [5, 3]
    changed_files = (
        mtimes_before.items()
        ^ get_file_mtimes(tmp_path, "month_moments/[!_]*/*").items()
    )
    assert {Path(name).parent.name for name, _ in changed_files} == {"commodities"}
    (document,) = snapshot.latest_snapshot(spark, str(tmp_path)).collect()
    assert [record.close for record in document.goldList] == [
        1
    ] and not document.riceList


def test_crash_at_any_rename_keeps_partitions_intact_and_rerun_recovers(
    spark, refresh, tmp_path
):
    original_move, expected = Location._move, []
    crash_patterns = (
        "_pending$",
        r"-01\.next$",
        "_months/.*_replaced",
        r"parquet/month=",
        r"/\d{12}$",
    )
    for version, pattern in enumerate(crash_patterns, start=2):

        def move_or_crash(location, source, path, pattern=pattern):
            if re.search(f"{tmp_path}.*{pattern}", path.toString()):
                raise Stop
            original_move(location, source, path)

        with patch.object(Location, "_move", move_or_crash), pytest.raises(Stop):
            refresh(load("GOLD", "02-01", float(version), f"2024-07-0{version}"))
        assert column(spark, tmp_path, "commodities", "gold") in (
            [1, version - 1],
            [1, version],
        )
        filtered_df = families.read_family(
            spark, str(tmp_path), "commodities", lit(utc("2024-01-01"))
        )
        assert filtered_df.count() == 2
        expected.append((version - 1, "commodities", FEBRUARY, 0, 1, 1, version))
        assert refresh() == expected
        assert column(spark, tmp_path, "commodities", "gold") == [1, version]


def test_refresh_reconciles_externally_written_tables_with_store(
    spark, refresh, tmp_path
):
    days = (None, "2023-05-05", "2024-01-31", "2024-01-31", "2024-02-01")
    tables = {
        "wide_commodities": [{"date": day and utc(day), "gold": 1.0} for day in days]
    }
    external_df = families.read_family(
        spark, write_tables(tmp_path / "other", tables), "commodities"
    )
    families.write_families(spark, {"commodities": external_df}, str(tmp_path), rows=5)

    store.refresh_changed_months(spark, str(tmp_path), str(tmp_path))
    expected = run_sql(store.LOAD_FAMILY_TABLES_SQL, str(tmp_path))
    assert_tables_equal(
        recent_analysis.scan_family(spark, str(tmp_path)).toArrow(), expected
    )


@pytest.fixture(scope="module")
def bucketing(spark):
    """Return a session configured to split even small tables into several buckets."""
    session = spark.newSession()
    session.conf.set(BUCKET_ROWS.key, 60)
    return session


@pytest.fixture(scope="module")
def arranged_dir(bucketing, awkward_dir, tmp_path_factory):
    output_dir = write_tables(
        tmp_path_factory.mktemp("arranged"), {"board": awkward.board()}
    )
    imports.arrange_family_tables(bucketing, awkward_dir, output_dir)
    return output_dir


@pytest.mark.parametrize(
    ("count", "months"), [(2, 1), (3, 2), (8, 3), (0, 0), (1_000, 15)]
)
def test_read_tail_prunes_month_partitions(
    spark, awkward_dir, arranged_dir, count, months
):
    """The table has two rows with null dates and one row in its latest month."""
    pruned_df, full_scan_df = (
        families.read_tail(spark, data_dir, "grains", count)
        for data_dir in (arranged_dir, awkward_dir)
    )
    stored_months = families.get_family_table(spark, arranged_dir, "grains").months()
    scanned_months = {
        Path(file).parent.name.removeprefix("month=") for file in pruned_df.inputFiles()
    }
    assert scanned_months == set(stored_months[::-1][:months])
    assert_tables_equal(pruned_df.toArrow(), full_scan_df.toArrow())


def test_bucketed_count_and_join_on_date_avoid_shuffle(
    spark, awkward_dir, arranged_dir
):
    join_inputs = [
        families.read_family(spark, arranged_dir, section, lit(utc("2023-06-01")))
        for section in (FX_SECTION, "commodities")
    ]
    for df in (
        count_rows_per_key(*join_inputs, ["date"]),
        year_analysis._read_joined_year(spark, arranged_dir),
    ):
        plan = get_physical_plan(df)
        assert (
            "SortMergeJoin" in plan
            and plan.count("SelectedBucketsCount: 4 out of 4") == 2
        )
        assert not re.search("partitioning|Broadcast", plan)
    interpolated = year_analysis.interpolate_year(spark, arranged_dir).toArrow()
    assert_tables_equal(
        interpolated, run_sql(year_analysis.INTERPOLATE_YEAR_SQL, awkward_dir)
    )


def test_join_spreads_skewed_date_across_tasks(spark, tmp_path):
    rows = [
        {"date": START + timedelta(minutes=i if i % 3 else 0)} for i in range(3_000)
    ]
    input_dir = write_tables(
        tmp_path / "given", {FX_TABLE: rows, "wide_commodities": rows}
    )
    sections = (FX_SECTION, "commodities")
    tables = {
        section: families.read_family(spark, input_dir, section) for section in sections
    }
    data_dir = write_tables(tmp_path, {"board": awkward.board()})
    families.write_families(spark, tables, data_dir, rows=4 * BUCKET_ROWS.default)

    counts_df = (
        year_analysis._read_joined_year(spark, data_dir)
        .groupBy(spark_partition_id())
        .count()
    )
    partition_sizes = [row["count"] for row in counts_df.collect()]
    assert sum(partition_sizes) == 1_002_000 and max(partition_sizes) < 1_002_000 / 4


@pytest.mark.parametrize(
    "job", [imports.import_family_dump, imports.arrange_family_tables]
)
def test_duplicate_rows_are_sorted_and_written_across_tasks(spark, job, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.quoteloom.rowsPerWriter", 1_000)
    session.conf.set(BUCKET_ROWS.key, 4_000)
    tables = {
        f"wide_{name}": awkward.tables()[f"wide_{name}"] for name in awkward.SECTIONS
    }
    prices = dict.fromkeys(awkward.SECTIONS["stock"], 12_345.678)
    duplicates = [prices | {"date": START}, prices | {"date": None}] * 3_000
    tables["wide_stock"] = tables["wide_stock"] + duplicates
    input_dir = write_tables(tmp_path / "given", tables | {"board": awkward.board()})
    copy_blocks = (
        format_copy_block(name, tables[f"wide_{name}"], ["date", *columns])
        for name, columns in awkward.SECTIONS.items()
    )
    Path(input_dir, "dump.sql").write_text("".join(copy_blocks))

    actual = job(session, input_dir, str(tmp_path)).toArrow()
    assert_tables_equal(actual, run_sql(recent_analysis.SCAN_FAMILY_SQL, input_dir))
    rows_per_task = Counter()
    for file in tmp_path.glob("wide_stock.parquet/*/part-*"):
        rows_per_task[file.name.split("-")[1]] += pq.read_metadata(file).num_rows
    assert max(rows_per_task.values()) < 1_500

    # Each date still maps to a single bucket, so grouping by date needs no shuffle.
    since = lit(START)
    stock_dfs = (
        families.read_family(spark, path, "stock", since)
        for path in (str(tmp_path), input_dir)
    )
    bucketed_counts_df, shuffled_counts_df = (
        df.groupBy("date").count() for df in stock_dfs
    )
    assert "Exchange" not in get_physical_plan(bucketed_counts_df)
    assert_tables_equal(bucketed_counts_df.toArrow(), shuffled_counts_df.toArrow())
