"""Tests for the collectors: validation, quarantining of rejected records and idempotency."""

import json
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from quoteloom.plans import collect, quality
from tests import awkward
from tests.plain_landing import validate_landing_lines
from tests.support import (
    get_arrow_schema,
    assert_rows_equal,
    assert_tables_equal,
    collect_rows,
    run_sql,
    write_tables,
)


def test_reference_validator_matches_expected_statuses(awkward_dir):
    statuses = {
        line["payload"]: line["status"] for line in validate_landing_lines(awkward_dir)
    }
    assert statuses == awkward.PAYLOAD_STATUSES


@pytest.fixture
def garbled_dir(tmp_path):
    """Generate fuzzed landing lines by corrupting well-formed payloads at random offsets."""
    rng = random.Random(5)
    seeds = [
        payload
        for payload, status in awkward.PAYLOAD_STATUSES.items()
        if status != "malformed"
    ]
    tokens = [
        *'"\\{}[],: \t\n-+.0eZ~é',
        "",
        "NaN",
        "Infinity",
        "null",
        '"x"',
        ',"rate":2',
    ]
    lines = []
    for line_id in range(20_000):
        payload = rng.choice(seeds)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(payload) + 1)
            payload = (
                payload[:pos] + rng.choice(tokens) + payload[pos + rng.randrange(3) :]
            )
        lines.append(
            {"line_id": line_id, "fetched_at": awkward.START, "payload": payload}
        )
    return write_tables(tmp_path / "in", {"landing_lines": lines})


@pytest.mark.parametrize("data", ["sample", "awkward", "garbled", "empty"])
def test_every_line_is_parsed_or_quarantined(spark, data_dir, tmp_path):
    lines = validate_landing_lines(data_dir)
    result = collect.collect_batch(spark, data_dir, str(tmp_path))

    expected = [{name: line[name] for name in result.columns} for line in lines]
    assert_rows_equal(collect_rows(result), expected)
    rejected = pq.read_table(tmp_path / "rejected_lines").to_pylist()
    assert Counter(
        (row["line_id"], row["payload"], row["reason"]) for row in rejected
    ) == Counter(
        (row["line_id"], row["payload"], row["status"])
        for row in lines
        if row["status"] != "ok"
    )


def test_plain_files_keep_line_numbers_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 4_000)
    payloads = [
        text
        for text in awkward.PAYLOAD_STATUSES
        if text is not None and "\n" not in text
    ]
    files = {
        ("run-7.txt", 7): payloads * 9,
        ("2024/run_id=-3/a", -3): ["", " ", ""],
        ("x", None): ["{"],
    }
    for (name, _), lines in files.items():
        (tmp_path / "landing" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "landing" / name).write_text("".join(f"{line}\n" for line in lines))

    expected = {
        (run_id, line_no, line, awkward.PAYLOAD_STATUSES.get(line, "malformed"))
        for (_, run_id), lines in files.items()
        for line_no, line in enumerate(lines, 1)
    }
    for _ in range(2):
        result = collect.collect_plain_files(
            session, str(tmp_path), str(tmp_path / "out")
        )
    assert Counter(tuple(row)[:4] for row in result.collect()) == Counter(expected)
    rejected = pq.read_table(tmp_path / "out" / "rejected_file_lines").to_pylist()
    assert len(rejected) == sum(status != "ok" for *_, status in expected)
    assert {row["file"].rsplit("/")[-1] for row in rejected} == {"run-7.txt", "a", "x"}


def test_json_line_not_matching_landing_schema_is_treated_as_payload(spark, tmp_path):
    # The first line is intentionally truncated.
    lines = [
        '{"line_id": 1, "payl',
        '{"instrument": "a", "date": "2024-01-01", "close": 1}',
    ]
    (tmp_path / "landing_lines.json").write_text("\n".join(lines))
    result = collect.collect_batch(spark, str(tmp_path), str(tmp_path / "out"))
    assert {row.status: row.instrument for row in result.collect()} == {
        "malformed": None,
        "ok": "A",
    }
    (rejected,) = pq.read_table(tmp_path / "out" / "rejected_lines").to_pylist()
    assert rejected["payload"] == lines[0] and rejected["file"].endswith(
        "landing_lines.json"
    )


def test_price_history_quarantines_rejects_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        collect.collect_price_history(spark, awkward_dir, str(tmp_path))

    bars = pq.read_table(tmp_path / "price_history").sort_by("day").to_pylist()
    assert [(bar["day"].day, bar["close"], bar["n_versions"]) for bar in bars] == [
        (2, 7.0, 3),
        (3, -1.0, 1),
        (5, 100.0, 1),
    ]
    rejects = pq.read_table(tmp_path / "price_history_rejects").to_pylist()
    assert sorted((row["reply_id"], row["reason"], row["text"]) for row in rejects) == [
        (2, "bad_date", "2024-02-30,1,1,1,1,1"),
        (2, "bad_date", "Ticker,A,A,A,A,A"),
        (2, "no_value", "2024-01-04,1,1,1,inf,1"),
        (3, "wrong_cell_count", "2024-01-08,1,1,1,1,1,1"),
        (3, "wrong_cell_count", "2024-01-09,1,1"),
        (4, "unreadable_body", "date,Close\n2024-01-10,1\n"),
        (6, "unreadable_body", ""),
        (7, "unreadable_body", None),
        (
            8,
            "failed_request",
            "Date,Open,High,Low,Close,Volume\n2024-01-11,1,1,1,1,1\n",
        ),
        (9, "failed_request", None),
    ]


def test_rate_rejects_include_whole_responses_and_single_entries(
    spark, awkward_dir, tmp_path
):
    collect.collect_rate_series(spark, awkward_dir, str(tmp_path))
    rejects = pq.read_table(tmp_path / "rate_series_rejects").to_pylist()
    responses = {
        row["reply_id"]: row["reason"] for row in rejects if row["place"] is None
    }
    entries = {
        (row["reply_id"], row["place"]) for row in rejects if row["place"] is not None
    }
    unreadable = dict.fromkeys([11, 12, 13, 15, 18, 19], "unreadable_body")
    assert responses == unreadable | {16: "failed_request"}
    assert entries == {
        (10, 2),
        (10, 3),
        (10, 4),
        (10, 5),
        (10, 6),
        (10, 8),
        (17, 2),
        (17, 3),
    }


def test_dump_omits_null_fields_and_instrument_name_and_round_trips(
    spark, awkward_dir, tmp_path
):
    collect.dump_collections(spark, awkward_dir, str(tmp_path))
    (file,) = (tmp_path / "collections" / "instrument=USD").glob("*.json")
    document = json.loads(file.read_text())
    assert document.keys() - {"created_at"} == {"id", "rate", "unit_name"}
    assert not (tmp_path / "collections" / "instrument=ASH").exists()

    import_dir = write_tables(tmp_path, {"board": awkward.board()})
    collect.import_collections(spark, import_dir, import_dir)
    sql = collect.DUMP_COLLECTIONS_SQL
    assert_tables_equal(run_sql(sql, import_dir), run_sql(sql, awkward_dir))


def test_preprocessing_accounts_for_every_quote_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    quality.preprocess_quotes(spark, awkward_dir, str(tmp_path))
    clean = pq.read_table(tmp_path / "clean_quotes")
    rejected = pq.read_table(tmp_path / "rejected_quotes")
    counts = dict(
        row.values() for row in pq.read_table(tmp_path / "status_counts").to_pylist()
    )
    assert counts == Counter(rejected["status"].to_pylist()) + Counter(
        clean=clean.num_rows
    )
    assert sum(counts.values()) == len(awkward.tables()["stored_quotes"])

    assert set(clean.column_names) >= set(get_arrow_schema("stored_quotes").names)
    pq.write_table(clean, tmp_path / "stored_quotes.parquet")
    rerun_rows = collect_rows(quality.preprocess_quotes(spark, str(tmp_path)))
    assert Counter(row["status"] for row in rerun_rows) == {"clean": clean.num_rows}
