"""Tests for importing database exports generated in plain Python. All corrupt data is synthetic."""

import json
import math
import re
from collections import Counter
from datetime import datetime, timedelta, timezone
from itertools import cycle

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from quoteloom.operators.documents import validate_documents
from quoteloom.plans import imports, recent_analysis, year_analysis
from quoteloom.session import default_option
from quoteloom.sources.copy_dump import CopyDump
from quoteloom.sources.document_export import read_export
from quoteloom.sources.tables import read_quotes
from tests import awkward
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    get_physical_plan,
    collect_rows,
    run_sql,
    utc,
    write_tables,
)

EPOCH = utc("1970-01-01")
MILLISECOND = timedelta(milliseconds=1)


def to_extended_json(value, is_canonical: bool):
    if isinstance(value, datetime):
        millis = {"$numberLong": str((value - EPOCH) // MILLISECOND)}
        iso_text = value.astimezone(timezone(timedelta(hours=9))).isoformat(
            timespec="milliseconds"
        )
        return {"$date": millis if is_canonical else iso_text}
    if isinstance(value, float) and (is_canonical or not math.isfinite(value)):
        is_int = value.is_integer()
        return (
            {"$numberLong": f"{value:.0f}"}
            if is_int
            else {"$numberDouble": json.dumps(value)}
        )
    return value


def test_import_of_mixed_json_formats_round_trips_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    quotes = collect_rows(read_quotes(spark, awkward_dir))
    format_flags = cycle([True, False, False])
    for quote in quotes:
        timestamps = {
            name: ts for name, ts in quote.items() if isinstance(ts, datetime)
        }
        quote |= {
            name: ts - (ts - EPOCH) % MILLISECOND for name, ts in timestamps.items()
        }
        non_null = {name: value for name, value in quote.items() if value is not None}
        document = {
            name: to_extended_json(value, next(format_flags))
            for name, value in non_null.items()
        }
        document["_id"] = {"$oid": document.pop("id")}
        files = {"GOLD": "GOLD/part-0", 'O\'P "x"': 'O\'P "x".json'}
        name = (
            files[document.pop("instrument")]
            if quote["instrument"] in files
            else "rest.json"
        )
        (file := tmp_path / "export" / name).parent.mkdir(parents=True, exist_ok=True)
        with file.open("a") as handle:
            print(json.dumps(document, ensure_ascii=next(format_flags)), file=handle)

    for _ in range(2):
        imports.import_document_export(spark, str(tmp_path), str(tmp_path))
    assert_rows_equal(collect_rows(read_quotes(spark, str(tmp_path))), quotes)


def test_invalid_documents_are_quarantined_and_counted(spark, tmp_path):
    valid_cases = {
        '"close": {"$numberDecimal": "1.5E+2"}': {"close": 150.0},
        '"volume": {"$numberInt": "-7"}, "low": null, "more": [{"close": "x"}]': {
            "volume": -7.0
        },
        '"rate": 0.12500000000000000000001, "open": 1e300': {
            "rate": 0.125,
            "open": 1e300,
        },
        '"date": {"$date": -1}': {"date": EPOCH - MILLISECOND},
        '"source": " \\u00e9\\n", "type": ""': {"source": " é\n", "type": ""},
    }
    bad_values = [
        *(
            f'"close": {value}'
            for value in ('"1"', "true", "[1]", "{}", '{"$numberInt": "1.5"}')
        ),
        *(f'"low": {{"$numberDouble": "{text}"}}' for text in ("nan", "1d", "")),
        *(
            f'"date": {value}'
            for value in ('"2024-01-01"', "5", '{"$date": "2023-02-29"}')
        ),
        '"created_at": {"$date": {"$numberLong": "9223372036854775807"}}',
    ]
    malformed = [
        "",
        "null",
        "[{}]",
        '{"a": 1',
        "{} x",
        "{}, 1]",
        "{}{}",
        '{"a": NaN}',
        "{'a': 1}",
    ]
    lines = [
        f' {{"_id": 7, {fields}}}\r' for fields in (*valid_cases, *bad_values)
    ] + malformed
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "A+B.json").write_text("\n".join(lines))

    result = imports.import_document_export(spark, str(tmp_path), str(tmp_path))
    expected = [
        *(
            {"status": "ok", "id": "7", "instrument": "A+B"} | row
            for row in valid_cases.values()
        ),
        *[{"status": "bad_value", "id": "7"}] * len(bad_values),
        *[{"status": "malformed"}] * len(malformed),
    ]
    assert_rows_equal(
        collect_rows(result), [dict.fromkeys(result.columns) | row for row in expected]
    )
    rejected = pq.read_table(tmp_path / "rejected_documents")["line"].to_pylist()
    assert sorted(rejected) == sorted(lines[len(valid_cases) :])
    counts = dict(
        row.values() for row in pq.read_table(tmp_path / "document_counts").to_pylist()
    )
    assert counts == Counter(row["status"] for row in expected)


def test_numeric_and_timestamp_fields_are_serialized_to_json_only_once(spark, tmp_path):
    duplicate = '{"_id": "a", "close": 1.5, "date": {"$date": 0}}'
    lines = [
        duplicate,
        duplicate,
        '{"_id": null, "date": null}',
        '{"_id": "b", "close": 1e999}',
        "",
    ]
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "GOLD.json").write_text("\n".join(lines) + "\n")

    validated_df = validate_documents(read_export(spark, str(tmp_path)))
    serialized_cols = [
        name for name, dtype in validated_df.dtypes if dtype in ("double", "timestamp")
    ]
    with default_option(spark, "spark.sql.debug.maxToStringFields", 1_000):
        assert get_physical_plan(validated_df).count("StructsToJson") == len(
            serialized_cols
        )
    actual = validated_df.selectExpr(
        "status", "id", "close", "unix_millis(date)"
    ).collect()
    assert Counter(map(tuple, actual)) == {
        ("ok", "a", 1.5, 0): 2,
        ("ok", None, None, None): 1,
        ("bad_value", "b", None, None): 1,
        ("malformed", None, None, None): 1,
    }


def format_copy_block(table: str, rows: list[dict], columns: list[str]) -> str:
    def format_cell(value) -> str:
        return "\\N" if value is None else json.dumps(value, default=str).strip('"')

    lines = (
        "\t".join(format_cell(row[name]) for name in columns) + "\n" for row in rows
    )
    return f"--\n\nCOPY public.{table} ({', '.join(columns)}) FROM stdin;\n{''.join(lines)}\\.\n"


@pytest.fixture(scope="module")
def dump_dir(tmp_path_factory):
    """Write a single dump file with an empty COPY block and two partitions per table."""
    directory = tmp_path_factory.mktemp("dump")
    blocks = ["SET client_encoding = 'UTF8';\n"]
    for section, value_cols in awkward.SECTIONS.items():
        rows = awkward.tables()[f"wide_{section}"]
        columns = ["date", *value_cols]
        blocks.append(format_copy_block(section, [], columns))
        blocks.append(format_copy_block(f"{section}_2023", rows[:50], columns))
        blocks.append(
            format_copy_block(f'"{section}_default"', rows[50:], columns[::-1])
        )
    (directory / "dump.sql").write_text("".join(blocks))
    return write_tables(directory, {"board": awkward.board()})


def test_all_wide_tables_round_trip_through_dump(spark, awkward_dir, dump_dir):
    loaded = imports.import_family_dump(spark, dump_dir).toArrow()
    assert_tables_equal(loaded, run_sql(recent_analysis.SCAN_FAMILY_SQL, awkward_dir))


def test_date_filter_is_pushed_down_to_reader(spark, awkward_dir, dump_dir):
    year_df = imports.trailing_window_of_dump(spark, dump_dir)
    plan = get_physical_plan(year_df)
    assert "BatchScan postgres_copy" in plan and not re.search(r"Filter .*date", plan)
    assert_tables_equal(
        year_df.toArrow(), run_sql(year_analysis.TRAILING_WINDOW_SQL, awkward_dir)
    )


def test_two_sessions_can_read_dumps_sequentially(spark, dump_dir):
    dumps = [
        CopyDump(session, f"{dump_dir}/dump.sql")
        for session in (spark.newSession(), spark)
    ]
    counts = [dump.read("grains", "date timestamp").count() for dump in dumps]
    assert counts == [len(awkward.tables()["wide_grains"])] * 2


def test_each_line_is_read_exactly_once_across_input_splits(spark, tmp_path):
    lines = [
        "COPY public.trap (a) FROM stdin;",
        "\\.",
        'COPY "My ""schema"""."odd, name" (note, "at", flag, level) FROM stdin;\r',
        "é\\ttab\\\\N\\n\t2024-01-01\tt\tNaN\r",
        "\t2024-01-01 09:30:00.5+09:30\tf\t-Infinity\r",
        "\\N\t2024-01-02 03:04:05\t\\N\t1e-07\r",
        "\\.\r",
        "COPY torso (a) FROM stdin;",
        "1",
    ]
    (file := tmp_path / "a dump.sql").write_text(
        "\n".join(["COPY notes (a) FROM stdin;", *lines])
    )
    dump = CopyDump(spark, str(file), split_bytes=31)
    assert [block.table for block in dump.blocks] == ["notes", "odd, name", "torso"]
    assert dump.read("notes", "a string").collect() == [(lines[0],)]

    schema = "at timestamp, note string, flag boolean, absent int, level double"
    df = dump.read("odd, name", schema)
    assert df.rdd.getNumPartitions() == 4
    assert [tuple(row.values()) for row in collect_rows(df.drop("level"))] == [
        (utc("2024-01-01"), "é\ttab\\N\n", True, None),
        (utc("2024-01-01T00:00:00.5"), "", False, None),
        (utc("2024-01-02T03:04:05"), None, None, None),
    ]
    assert dump.read("odd, name", schema, expr("level > 0")).count() == 2
    with pytest.raises(EOFError):
        dump.read("torso", "a int")
    with pytest.raises(LookupError):
        dump.read("trap", "a int")


@pytest.mark.parametrize("condition", [None, "date IS NOT NULL"])
def test_filters_do_not_leak_between_scans_of_same_table(spark, dump_dir, condition):
    dump = CopyDump(spark, f"{dump_dir}/dump.sql")
    df = dump.read(
        "grains", "date timestamp, rice double", condition and expr(condition)
    )
    expected = [
        row for row in awkward.tables()["wide_grains"] if row["date"] or not condition
    ]
    union_df = df.filter("rice IS NULL").union(df.filter("rice IS NOT NULL"))
    assert union_df.count() == df.count() == len(expected)
