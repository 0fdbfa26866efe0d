"""End-to-end tests of the quote store across runs, from ingestion to the published snapshot."""

import json
import math
from pathlib import Path
from unittest.mock import Mock

import pytest

from quoteloom.catalog import NUMBER_FIELDS
from quoteloom.operators import replies
from quoteloom.plans import collect, quality, recent_analysis, snapshot, store
from quoteloom.sources.tables import read_quotes, read_table
from quoteloom.sources.versioned import VersionedTable
from tests import awkward
from tests.plain_landing import validate_landing_lines
from tests.support import (
    Stop,
    assert_rows_equal,
    assert_tables_equal,
    collect_rows,
    run_sql,
    sql_for,
    stopping,
    utc,
    write_tables,
)


def stored(instrument: str, day: int, close: float, **fields) -> dict:
    row = {"instrument": instrument, "date": utc(f"2024-01-0{day}"), "close": close}
    return {"id": f"{instrument}-{day}"} | row | fields


def load(load_id: int, instrument: str, day: int, close: float) -> dict:
    return stored(instrument, day, close, load_id=load_id, loaded_at=utc("2024-02-01"))


def published(folder: str) -> dict[str, float]:
    document = json.loads(Path(folder, "snapshot.json").read_text())
    records = {name: record for name, entries in document.items() for record in entries}
    return {
        name: record.get("close", record.get("rate"))
        for name, record in records.items()
    }


def test_daily_refresh_is_incremental(spark, tmp_path):
    base_tables = {"board": awkward.board(), "stored_quotes": [stored("GOLD", 1, 1.0)]}
    output_dir = str(tmp_path / "out")
    for day, load_row in enumerate(
        [load(1, "GOLD", 2, 2.0), load(2, "SILVER", 3, 3.0)]
    ):
        data_dir = write_tables(
            tmp_path / str(day), base_tables | {"quote_loads": [load_row]}
        )
        store.daily_refresh(spark, data_dir, output_dir)
    assert published(output_dir) == {"goldList": 2.0, "silverList": 3.0}

    downstream_df = store.upsert_quotes(spark, output_dir, str(tmp_path / "elsewhere"))
    assert sorted(row.close for row in downstream_df.collect()) == [1.0, 2.0, 3.0]


def test_late_arriving_stored_quotes_are_upserted_with_all_columns(spark, tmp_path):
    metadata = {
        "type": "policy",
        "country": "KR",
        "source": "bank",
        "series_id": "made-up",
    }
    for row in (stored("A", 1, 1.0, **metadata), stored("A", 2, 2.0, **metadata)):
        data_dir = write_tables(tmp_path, {"stored_quotes": [row]})
        store.upsert_quotes(spark, data_dir, data_dir)
    merged_df = read_quotes(spark, data_dir)
    assert all("quote_store" in path for path in merged_df.inputFiles())
    assert_rows_equal(
        collect_rows(merged_df),
        collect_rows(read_table(spark, data_dir, "stored_quotes")),
    )

    store.upsert_quotes(spark, data_dir, data_dir)
    assert sorted(read_quotes(spark, data_dir).inputFiles()) == sorted(
        merged_df.inputFiles()
    )


def test_snapshot_includes_output_of_all_collectors(spark, tmp_path):
    def make_payload(instrument: str, close: int) -> str:
        return json.dumps(
            {"instrument": instrument, "date": "2024-01-05", "close": close}
        )

    fetch_metadata = {
        "fetched_at": utc("2024-02-01"),
        "http_status": 200,
        "reply_id": 1,
        "line_id": 1,
    }
    rates_json = json.dumps({"observations": [{"date": "2024-01-05", "value": "4"}]})
    tables = {
        "board": awkward.board(),
        "stored_quotes": [stored("GOLD", 5, 0.5)],
        "landing_lines": [fetch_metadata | {"payload": make_payload("gold", 1)}],
        "provider_replies": [
            fetch_metadata
            | {
                "instrument": "VIX",
                "kind": "price_csv",
                "body": "Date,Close\n2024-01-05,3",
            },
            fetch_metadata
            | {"instrument": "USD", "kind": "series_json", "body": rates_json},
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "run-1.txt").write_text(make_payload("silver", 2))

    for job in (
        collect.collect_batch,
        collect.collect_plain_files,
        collect.collect_price_history,
        collect.collect_rate_series,
        store.upsert_quotes,
        snapshot.latest_snapshot,
    ):
        job(spark, data_dir, data_dir)
    assert published(data_dir) == {
        "goldList": 1,
        "silverList": 2,
        "vixList": 3,
        "usdList": 4,
    }


def compute_expected_store(
    spark, data_dir: str, columns: list[str]
) -> tuple[list[dict], int]:
    """Compute the latest valid row per instrument and date, and the rejected row count, in Python."""
    observations = collect_rows(
        replies.check_replies(read_table(spark, data_dir, "provider_replies"))
    )
    candidates = [
        *(
            (row["created_at"], 0, row["id"], row)
            for row in awkward.tables()["stored_quotes"]
        ),
        *(
            (
                row["fetched_at"],
                1,
                (row["reply_id"], row["place"]),
                row | {"date": utc(str(row["day"]))},
            )
            for row in observations
            if not row["reason"]
        ),
        *(
            (row["fetched_at"], 2, row["line_id"], row)
            for row in validate_landing_lines(data_dir)
        ),
    ]
    latest_by_key = {}
    rejected_count = sum(bool(row["reason"]) for row in observations)
    for written_at, priority, _, row in sorted(
        candidates, key=lambda c: (c[0] is not None, *c[:3])
    ):
        row = {name: row.get(name) for name in columns}
        row |= {
            name: None for name in NUMBER_FIELDS if not math.isfinite(row[name] or 0)
        }
        high_below_low = (
            None not in (row["high"], row["low"]) and row["high"] < row["low"]
        )
        is_missing_value = row["close"] is None and row["rate"] is None
        if (
            not row["date"]
            or is_missing_value
            or high_below_low
            or (row["volume"] or 0) < 0
        ):
            rejected_count += 1
        else:
            lineage = {
                "written_at": written_at,
                "origin": ("stored", "reply", "landing")[priority],
            }
            latest_by_key[row["instrument"], row["date"]] = (
                row | lineage | {"served": False}
            )
    for entry in awkward.board():
        if instrument_keys := [
            key for key in latest_by_key if key[0] == entry["instrument"]
        ]:
            latest_by_key[max(instrument_keys)]["served"] = True
    return list(latest_by_key.values()), rejected_count


def test_pipeline_handles_crashes_and_overlapping_batches(spark, awkward_dir, tmp_path):
    table_names = ("stored_quotes", "provider_replies", "landing_lines")
    output_dir = str(tmp_path / "out")
    input_dir = write_tables(tmp_path / "in", {"board": awkward.board()})
    batches = [
        (slice(1, None, 2), {"after": [f"{output_dir}/clean_store/versions/{1:012}"]}),
        (slice(None), {"before": [f"{output_dir}/snapshot.json"]}),
    ]
    for row_slice, crash_point in batches:
        write_tables(
            tmp_path / "in",
            {name: awkward.tables()[name][row_slice] for name in table_names},
        )
        with stopping(**crash_point), pytest.raises(Stop):
            store.collect_to_snapshot(spark, input_dir, output_dir)
        result_df = store.collect_to_snapshot(spark, input_dir, output_dir)

    expected, rejected_count = compute_expected_store(
        spark, awkward_dir, result_df.columns
    )
    assert_rows_equal(collect_rows(result_df), expected)
    assert (
        VersionedTable(spark, f"{output_dir}/quarantine").read().count()
        == rejected_count
    )
    (gold_row,) = (
        row for row in expected if row["served"] and row["instrument"] == "GOLD"
    )
    assert published(output_dir)["goldList"] == gold_row["close"]


def test_pipeline_writes_store_only_once(spark, tmp_path):
    fetch_metadata = {
        "fetched_at": utc("2024-02-01"),
        "http_status": 200,
        "reply_id": 1,
        "line_id": 1,
    }
    response = {
        "instrument": "GOLD",
        "kind": "price_csv",
        "body": "Date,Close\n2024-01-05,2",
    }
    payload = json.dumps({"instrument": "GOLD", "date": "2024-01-05", "close": 3})
    tables = {
        "board": awkward.board(),
        "stored_quotes": [stored("GOLD", 5, 1.0)],
        "provider_replies": [fetch_metadata | response],
        "landing_lines": [fetch_metadata | {"payload": payload}],
    }
    data_dir = write_tables(tmp_path, tables)
    for _ in range(2):
        (quote,) = store.collect_to_snapshot(spark, data_dir, data_dir).collect()
        written_df = spark.read.parquet(
            f"{data_dir}/clean_store/data", recursiveFileLookup=True
        )
        assert (quote.close, written_df.count()) == (3, 1)


def test_pipeline_computes_merge_sizes_during_validation(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        VersionedTable, "sizes", lambda *_: pytest.fail("the input is read again")
    )
    january = stored("GOLD", 5, 1.0)
    null_close = stored("GOLD", 6, None)
    february = stored("GOLD", 7, 2.0) | {"date": utc("2024-02-07")}
    null_date = stored("GOLD", 8, 3.0) | {"date": None}
    batches = [
        ([january, january, null_date, null_date], [1], 1),
        ([null_close], [1], 2),
        ([], [1], 2),
        ([february, stored("GOLD", 9, 4.0)], [1, 2, 4], 2),
    ]
    data_dir = write_tables(tmp_path, {"board": awkward.board()})
    for quotes, expected_closes, rejected_count in batches:
        write_tables(tmp_path, {"stored_quotes": quotes})
        result_df = store.collect_to_snapshot(spark, data_dir, data_dir)
        assert sorted(row.close for row in result_df.collect()) == expected_closes
        assert (
            VersionedTable(spark, f"{data_dir}/quarantine").read().count()
            == rejected_count
        )


def test_pipeline_splits_valid_and_rejected_lines_in_one_pass(
    spark, tmp_path, monkeypatch
):
    materialize_spy = Mock(wraps=store.materialize)
    monkeypatch.setattr(store, "materialize", materialize_spy)
    # All lines, including the malformed one, are synthetic test data.
    valid_payload = json.dumps({"instrument": "GOLD", "date": "2024-01-05", "close": 3})
    lines = [
        {"line_id": line_id, "fetched_at": utc("2024-02-01"), "payload": payload}
        for line_id, payload in enumerate([valid_payload, valid_payload[:-1], "", None])
    ]
    data_dir = write_tables(tmp_path, {"board": awkward.board()})
    for batch in (lines * 2, []):
        materialize_spy.reset_mock()
        write_tables(tmp_path, {"landing_lines": batch})
        (quote,) = store.collect_to_snapshot(spark, data_dir, data_dir).collect()
        assert quote.close == 3
        assert VersionedTable(spark, f"{data_dir}/quarantine").read().count() == 3
        assert materialize_spy.call_count <= 1


def test_pipeline_ingests_each_text_file_once(spark, tmp_path):
    def write_landing_file(run_id: int, *closes) -> None:
        quotes = (
            {"instrument": "gold", "date": "2024-01-05", "close": close}
            for close in closes
        )
        path = (
            tmp_path / "landing" / f"run-{run_id}_fetched-2024020{run_id}T000000Z.txt"
        )
        path.parent.mkdir(exist_ok=True)
        path.write_text("\n".join(map(json.dumps, quotes)))

    data_dir = write_tables(tmp_path, {"board": awkward.board()})
    for run_id, closes in ((2, [1, 2, "bad"]), (1, [3, "bad"])):
        write_landing_file(run_id, *closes)
        store.collect_to_snapshot(spark, data_dir, data_dir)
    (quote,) = store.collect_to_snapshot(spark, data_dir, data_dir).collect()

    assert (quote.close, quote.origin, published(data_dir)) == (
        2,
        "landing",
        {"goldList": 2},
    )
    counts_df = spark.read.parquet(f"{data_dir}/candidate_counts").filter("count > 0")
    assert dict(counts_df.groupBy("status").sum("count").collect()) == {
        "ok": 3,
        "bad_number": 2,
    }
    assert VersionedTable(spark, f"{data_dir}/quarantine").read().count() == 2


def test_pipeline_publishes_empty_snapshot_for_empty_input(spark, empty_dir, tmp_path):
    assert store.collect_to_snapshot(spark, empty_dir, str(tmp_path)).count() == 0
    assert published(str(tmp_path)) == {}
    assert read_quotes(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("step", [1, -1])
def test_both_merge_strategies_share_a_directory_in_either_order(
    spark, awkward_dir, tmp_path, step
):
    data_dir = write_tables(tmp_path, awkward.tables())
    for job in (store.daily_refresh, store.collect_to_snapshot)[::step]:
        result_df = job(spark, data_dir, data_dir)
        if job is store.collect_to_snapshot:
            expected = compute_expected_store(spark, awkward_dir, result_df.columns)[0]
        else:
            result_df = store.upsert_quotes(spark, data_dir, data_dir)
            expected = run_sql(store.UPSERT_QUOTES_SQL, awkward_dir).to_pylist()
        assert_rows_equal(collect_rows(result_df), expected)
        assert read_quotes(spark, data_dir).count() == len(expected)

    read_incremental = recent_analysis.scan_family
    rebuild = store.load_family_tables
    assert_tables_equal(
        read_incremental(spark, data_dir).toArrow(), rebuild(spark, data_dir).toArrow()
    )


def test_audits_read_raw_quotes_after_in_place_upsert(spark, awkward_dir, tmp_path):
    data_dir = write_tables(tmp_path, awkward.tables())
    store.upsert_quotes(spark, data_dir, data_dir)
    audits = (
        quality.collection_health,
        quality.preprocess_quotes,
        store.merge_stored_and_loaded,
    )
    for audit in audits:
        assert_tables_equal(
            audit(spark, data_dir).toArrow(), run_sql(sql_for(audit), awkward_dir)
        )
