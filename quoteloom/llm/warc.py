"""Write pages as WARC files, read WARC records, and assemble records into captures.

One fetch produces several records (request, response or revisit, metadata), which may appear in any
order and in different files. They are linked by ``WARC-Concurrent-To``, so assembly is a join on
record ids. Reads and writes are streamed: each file is handled by a single task, one record at a
time.
"""

import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    first,
    flatten,
    get,
    length,
    sha1,
    sort_array,
    struct,
    try_to_timestamp,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quoteloom.llm.batches import BATCH_BYTES, map_batches, slice_batches
from quoteloom.llm.corpus import text_bytes
from quoteloom.llm.warc_format import (
    GZIP_WBITS,
    MAX_RECORD_BYTES,
    format_record,
    inflate_members,
    format_digest,
    parse_records,
)
from quoteloom.operators.groups import left_join_lookup, left_join_stored_lookup
from quoteloom.sources.files import Location
from quoteloom.sources.scratch import materialize
from quoteloom.sources.task_files import list_files, open_buffered, publishing

PAGE_ID_FIELD = "page-id"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_CHUNK_BYTES = 1 << 14

_RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, "
    "concurrent_to array<string>, refers_to string, start_line string, "
    "fields array<struct<name: string, value: string>>, declared_digest string, "
    "payload_digest string, payload_bytes bigint, file string, error string"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    compression_level: int = 1,
) -> None:
    """Write a request, a response and a metadata record for each ``page_id, url, html`` row.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: only the page with the largest id
    (then url) stores the payload, and the others become revisit records. A null html is written as
    an empty payload, a null url as ``about:blank``, and a null id is omitted from the metadata.
    Duplicate rows produce duplicate records with the same ids. Payloads are never truncated, and
    other columns are ignored. Each non-empty partition is written as one file with one gzip member
    per record, so empty input gives an empty folder.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    df = pages.select(struct("page_id", "url").alias("page"), text_bytes("html"))
    df = df.withColumn("digest", unhex(sha1("html")))
    originals = materialize(
        df.where(length("html") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    captures = left_join_stored_lookup(df, originals, "digest", "page")

    def write_partitions(path: str) -> None:
        output_folder = Location(spark, path).make_folder()
        write_file = partial(
            _write_file, folder=output_folder, date=date, level=compression_level
        )
        map_batches(captures, write_file, "file string").count()

    Location(spark, folder).publish_folder(write_partitions)


def read_records(
    spark: SparkSession,
    folder: str,
    payloads: bool = True,
    longest_record: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Recursively read the ``.warc.gz`` and ``.warc`` files in a folder, one row per record.

    ``fields`` holds the HTTP headers, or the content of a metadata record. ``payload_bytes`` and
    ``payload_digest`` are computed from the stored payload, even if ``payloads=False`` omits the
    payload column. Malformed data produces a row with only ``file`` and ``error``, and parsing
    resumes after it. This includes corrupt or truncated gzip members and records whose declared
    length exceeds ``longest_record`` bytes. A folder with no archives gives an empty DataFrame.
    """
    files = list_files(spark, folder, "*.{warc,warc.gz}").select("path")
    schema = StructType.fromDDL(
        _RECORD_SCHEMA + (", payload binary" if payloads else "")
    )
    parse = partial(
        _parse_files, schema=to_arrow_schema(schema), longest=longest_record
    )
    records = map_batches(files, parse, schema)
    return records.withColumn("date", try_to_timestamp("date"))


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return a nested ``capture_id, target_uri, date, response, requests, metadata`` per capture.

    ``response`` is a response, revisit or resource record. The arrays hold the distinct records
    linked to it by ``WARC-Concurrent-To`` in either direction. An unmatched request or metadata
    record becomes its own capture with a null response. Other record types and error rows are
    dropped, and empty input gives empty output.
    """
    records = materialize(records.drop("file", "error"))
    record_struct = struct("*").alias("record")
    responses = records.where("record_type IN ('response', 'revisit', 'resource')")
    related_records = records.where("record_type IN ('request', 'metadata')")

    capture_ids = responses.selectExpr("record_id AS capture_id")
    inbound_links = related_records.select(
        "record_id", explode("concurrent_to").alias("capture_id")
    )
    outbound_links = responses.selectExpr(
        "explode(concurrent_to) AS record_id", "record_id AS capture_id"
    )
    links = (
        inbound_links.join(capture_ids, "capture_id", "left_semi")
        .unionByName(outbound_links)
        .distinct()
    )
    linked = related_records.select("record_id", record_struct).join(
        links, "record_id", "left"
    )

    grouped = linked.where("capture_id IS NOT NULL").groupBy("capture_id")
    grouped = grouped.agg(sort_array(collect_set("record")).alias("others"))
    keyed_responses = responses.select(
        col("record_id").alias("capture_id"), record_struct.alias("response")
    )
    unmatched = linked.where("capture_id IS NULL").selectExpr(
        "record_id AS capture_id", "array(record) AS others"
    )
    captures = keyed_responses.join(grouped, "capture_id", "left")
    return captures.unionByName(unmatched, allowMissingColumns=True).selectExpr(
        "capture_id",
        "coalesce(response.target_uri, get(others, 0).target_uri) AS target_uri",
        "coalesce(response.date, get(others, 0).date) AS date",
        "response",
        "filter(coalesce(others, array()), other -> other.record_type = 'request') AS requests",
        "filter(coalesce(others, array()), other -> other.record_type = 'metadata') AS metadata",
    )


def get_metadata_field(name: str) -> Column:
    """Return the first value of a field in a capture's metadata records, or null if absent."""
    fields = flatten(col("metadata.fields"))
    return get(F.filter(fields, lambda field: field["name"] == name.lower()), 0)[
        "value"
    ]


def resolve_revisits(captures: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` from each capture and, for revisits, from the referenced capture too.

    The referenced values are added as the struct ``original``, which is null if the capture is not
    a revisit or its original is missing.
    """
    projected = materialize(
        captures.select(
            "capture_id", "response.refers_to", struct(*columns).alias("own")
        )
    )
    originals = projected.groupBy(col("capture_id").alias("refers_to"))
    originals = originals.agg(first("own").alias("original"))
    revisits = left_join_lookup(
        projected.where("refers_to IS NOT NULL"), originals, "refers_to", "capture_id"
    )
    non_revisits = projected.where("refers_to IS NULL")
    return revisits.unionByName(non_revisits, allowMissingColumns=True).select(
        "own.*", "original"
    )


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, level: int
) -> Iterator[pa.RecordBatch]:
    """Write a partition to one WARC file, named by partition id so that retries overwrite it."""
    rows = (
        row for batch in slice_batches(batches, "html") for row in batch.to_pylist()
    )
    if (first_row := next(rows, None)) is None:
        return
    file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
    with publishing(folder, file_name) as file:
        for row in chain([first_row], rows):
            for record in _build_capture_records(date=date, **row):
                file.write(zlib.compress(record, level, GZIP_WBITS))
    yield pa.record_batch({"file": [file_name]})


def _build_capture_records(
    page: dict, html: bytes, digest: bytes, original: dict | None, date: str
) -> list[bytes]:
    uri = _target_uri(page)
    response_id = _record_id("response", page, digest)

    def build_record(
        record_type: str, content_type: str, block: bytes, fields: dict[str, str]
    ) -> bytes:
        record_id = (
            _record_id(record_type, page, digest)
            if "WARC-Concurrent-To" in fields
            else response_id
        )
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
        }
        headers |= {"WARC-Target-URI": uri, **fields, "Content-Type": content_type}
        return format_record(headers, block)

    host, _, path = uri.partition("#")[0].partition("://")[2].partition("/")
    request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    http_headers = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_headers = f"{http_headers}Content-Length: {len(html)}\r\n\r\n".encode()
    metadata = (
        "" if page["page_id"] is None else f"{PAGE_ID_FIELD}: {page['page_id']}\r\n"
    )

    record_type, fields = "response", {"WARC-Payload-Digest": format_digest(digest)}
    if original not in (None, page):
        record_type, html = "revisit", b""
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id("response", original, digest),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    concurrent_to = {"WARC-Concurrent-To": response_id}
    return [
        build_record(
            "request", "application/http; msgtype=request", request, concurrent_to
        ),
        build_record(
            record_type,
            "application/http; msgtype=response",
            http_headers + html,
            fields,
        ),
        build_record(
            "metadata", "application/warc-fields", metadata.encode(), concurrent_to
        ),
    ]


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=_URI_SAFE_CHARS)


def _record_id(record_type: str, page: dict, digest: bytes) -> str:
    """Return a deterministic id, so a revisit can reference a response written by another task."""
    name = repr((record_type, page["page_id"], page["url"], digest))
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _read_file_records(path: str, longest: int) -> Iterator[dict]:
    with open_buffered(path) as file:
        chunks = iter(partial(file.read, _CHUNK_BYTES), b"")
        yield from parse_records(
            inflate_members(chunks) if path[-3:] == ".gz" else chunks, longest
        )


def _parse_files(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, longest: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for file_path in (path for batch in batches for path in batch["path"].to_pylist()):
        for record in _read_file_records(file_path, longest):
            rows.append(record | {"file": file_path})
            buffered_bytes += 1024 + record.get("payload_bytes", 0)
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)
