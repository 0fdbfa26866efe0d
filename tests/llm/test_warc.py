"""Tests for WARC round trips and for assembling captures from records written by other tools."""

import gzip
import hashlib
import random
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from quoteloom.llm import warc
from quoteloom.llm.warc_format import format_record, inflate_members, parse_records
from tests.llm.samples import (
    count_rows_by,
    generate_text,
    table,
    with_conflicting_columns,
)


def create_pages_df(spark, rows):
    types = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    return with_conflicting_columns(table(spark, rows, **types))


def record(
    record_type: str,
    record_id: int,
    block: bytes = b"",
    concurrent_to: int | None = None,
) -> bytes:
    headers = {"WARC-Type": record_type, "WARC-Record-ID": f"<urn:test:{record_id}>"}
    headers["Content-Type"] = (
        "application/warc-fields" if record_type == "metadata" else "application/http"
    )
    if concurrent_to:
        headers["warc-concurrent-to"] = f"<urn:test:{concurrent_to}>"
    return format_record(headers, block)


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_pages_round_trip_as_captures(request, session, tmp_path):
    spark = request.getfixturevalue(session)
    archive_dir = str(tmp_path / "web archives")
    shared_html, small_html = "é" * 500, "x" * 999
    # Synthetic page body and URL that embed WARC syntax, to check for record and header injection.
    injected_html = "\ufeff\r\n\r\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00\r\n"
    responses = [
        *[
            (1, None, None),
            (2, "", ""),
            (3, "http://a.example/\r\nWARC-Type: revisit", injected_html),
        ],
        *[
            (4, "http://b.example", small_html),
            (5, "http://b.example", small_html),
            (None, "x", "no id"),
        ],
        *[
            (6, "http://c.example/ü?q=1#top", generate_text(1, 300_000)),
            (99, "z", shared_html),
            (99, "z", shared_html),
        ],
    ]
    revisits = [
        *((i, f"http://d.example/{i}", shared_html) for i in range(10, 40)),
        (None, "y", shared_html),
    ]
    warc.write_archives(create_pages_df(spark, responses + revisits), archive_dir)

    captures_df = warc.resolve_revisits(
        warc.assemble_captures(warc.read_records(spark, archive_dir)),
        warc.get_metadata_field("page-id").cast("long").alias("page_id"),
        "response.record_type",
        "response.payload",
        "response.declared_digest",
        "requests",
    ).selectExpr("*", "size(requests) AS n", "original.page_id AS refers_to")
    expected = Counter()
    for page in responses + revisits:
        html = (page[2] or "").encode()
        record_fields = (
            ("revisit", b"", 99) if page in revisits else ("response", html, None)
        )
        expected[page[0], hashlib.sha1(html).hexdigest(), 1, *record_fields] += 1
    columns = ("page_id", "declared_digest", "n", "record_type", "payload", "refers_to")
    assert count_rows_by(captures_df, *columns) == expected


def test_preserves_line_endings_at_any_stream_offset(spark, tmp_path):
    rng = random.Random(0)
    pages = [
        "".join(rng.choices(["\r\n", "\r", "\n", "x"], k=20_000)) for _ in range(200)
    ]
    warc.write_archives(
        create_pages_df(spark, [(1, "", page) for page in pages]), str(tmp_path / "out")
    )
    responses_df = warc.read_records(spark, str(tmp_path / "out")).filter(
        "record_type = 'response'"
    )
    assert count_rows_by(responses_df, "payload") == Counter(
        (page.encode(),) for page in pages
    )


def test_writes_each_record_as_separate_gzip_member(spark, tmp_path):
    warc.write_archives(
        create_pages_df(spark, [(1, "http://a.example/b?c", "<p>")]),
        str(tmp_path / "out"),
    )
    (archive_path,) = (tmp_path / "out").iterdir()
    remaining, members = archive_path.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert [member.split(b"\r\n")[:2] for member in members] == [
        [b"WARC/1.1", b"WARC-Type: " + record_type]
        for record_type in (b"request", b"response", b"metadata")
    ]
    assert members[0].endswith(b"GET /b?c HTTP/1.1\r\nHost: a.example\r\n\r\n\r\n\r\n")


def test_joins_records_across_files_in_either_direction(spark, tmp_path):
    binary_payload = bytes(range(256)) * 4
    first_file_records = [
        record("warcinfo", 1),
        record("metadata", 2, b"via: one\r\n two\r\n", concurrent_to=10),
        record("request", 3, b"GET /named HTTP/1.1\r\n\r\n"),
        record("request", 4, b"GET /unanswered HTTP/1.1\r\n\r\n", concurrent_to=77),
    ]
    second_file_records = [
        record(
            "response", 10, b"HTTP/1.1 200 OK\r\n\r\n" + binary_payload, concurrent_to=3
        ),
        record("metadata", 5, b"via: three\r\n", concurrent_to=10),
        record("response", 11, b"HTTP/1.1 404 Not Found\r\n\r\n"),
    ]
    (tmp_path / "first.warc").write_bytes(b"".join(first_file_records))
    (tmp_path / "second.warc.gz").write_bytes(
        gzip.compress(b"".join(second_file_records))
    )

    captures = warc.assemble_captures(warc.read_records(spark, str(tmp_path))).collect()
    assert {
        capture.capture_id: (
            capture.response and capture.response.payload,
            [request.start_line for request in capture.requests],
            [field.value for metadata in capture.metadata for field in metadata.fields],
        )
        for capture in captures
    } == {
        "<urn:test:10>": (
            binary_payload,
            ["GET /named HTTP/1.1"],
            ["one two", "three"],
        ),
        "<urn:test:11>": (b"", [], []),
        "<urn:test:4>": (None, ["GET /unanswered HTTP/1.1"], []),
    }


@pytest.mark.parametrize("chunk_size", [1, 7, 10_000])
def test_parser_reports_corrupt_records_and_continues(chunk_size):
    # Deliberately corrupt archive: stray bytes, a wrong Content-Length and a truncated last record.
    valid = [record("resource", record_id, b"\r\n\r\nbody") for record_id in range(3)]
    wrong_length = record("resource", 8, b"0123456789").replace(
        b"Length: 10", b"Length: 25"
    )
    data = b"".join(
        [valid[0], b"stray", valid[1], wrong_length, valid[2], valid[0][:-9]]
    )
    chunks = (
        data[start : start + chunk_size] for start in range(0, len(data), chunk_size)
    )
    actual = [row.get("record_id", "error") for row in parse_records(chunks)]
    assert actual == [
        "<urn:test:0>",
        "error",
        "<urn:test:1>",
        "error",
        "<urn:test:2>",
        "error",
    ]


def test_empty_table_yields_no_captures(spark, tmp_path):
    warc.write_archives(create_pages_df(spark, []), str(tmp_path / "out"))
    assert (
        warc.assemble_captures(
            warc.read_records(spark, str(tmp_path / "out"))
        ).collect()
        == []
    )


def test_truncated_archive_yields_complete_records_and_error(spark, tmp_path):
    members = [
        gzip.compress(record("resource", i, generate_text(i, 200).encode()))
        for i in range(4)
    ]
    (tmp_path / "good.warc.gz").write_bytes(members[0])
    # Deliberately truncate the archive in the middle of its last gzip member.
    (tmp_path / "torso.warc.gz").write_bytes(b"".join(members[1:])[:-150])
    df = warc.read_records(spark, str(tmp_path)).selectExpr(
        "record_id", "isnull(error)"
    )
    assert count_rows_by(df, "*") == {
        **{(f"<urn:test:{i}>", True): 1 for i in range(3)},
        (None, False): 1,
    }


@pytest.mark.parametrize("chunk_size", [1, 50, 100_000])
def test_parser_continues_after_corrupt_gzip_member(chunk_size):
    blocks = [b"a" * 3_000_000, b"b", b"c", b"d"]
    first, second, third, last = (
        gzip.compress(record("resource", *args)) for args in enumerate(blocks)
    )
    # Deliberately corrupt members: an invalid DEFLATE block type and a truncated gzip trailer.
    data = first + second[:10] + b"\xff" + second[11:] + third + last[:-3]
    chunks = (
        data[start : start + chunk_size] for start in range(0, len(data), chunk_size)
    )
    actual = [
        row.get("record_id", "error") for row in parse_records(inflate_members(chunks))
    ]
    assert actual == ["<urn:test:0>", "error", "<urn:test:2>", "<urn:test:3>", "error"]


def test_oversized_content_length_does_not_buffer_rest_of_file():
    oversized = record("resource", 0, b"x").replace(
        b"Length: 1", b"Length: " + b"9" * 5_000
    )
    chunks = iter([oversized, *(record("resource", i) for i in range(1, 100))])
    records = parse_records(chunks)
    assert "error" in next(records) and next(records)["record_id"] == "<urn:test:1>"
    assert len(list(chunks)) > 90
