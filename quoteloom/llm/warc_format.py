"""Serialize and parse individual WARC (ISO 28500) records."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator

BLANK_LINE = b"\r\n\r\n"

# The zlib wbits value for reading or writing a single gzip member.
GZIP_WBITS = 31

# Longer records are treated as corrupt, so a bad Content-Length cannot load a whole file into memory.
MAX_RECORD_BYTES = 1 << 28

_GZIP_MAGIC = b"\x1f\x8b\x08"
_INFLATE_CHUNK_BYTES = 1 << 20
_CORRUPT_MEMBER_MARKER = b"<damaged gzip member>"

_WARC_MAGIC = b"WARC/1."
_MAX_HEADER_BYTES = 1 << 24
_LINE_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_SHA1_PATTERN = re.compile(r"sha-?1:(?:([0-9a-f]{40})|([a-z2-7]{32}))", re.IGNORECASE)

Fields = list[tuple[str, str]]


def format_record(fields: dict[str, str], block: bytes) -> bytes:
    """Serialize a WARC record. Header field values must not contain line breaks."""
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return (
        f"WARC/1.1\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + BLANK_LINE
    )


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a ``sha1:<base32>`` header value."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def inflate_members(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress concatenated gzip members, yielding chunks of bounded size.

    The rest of a corrupt or truncated member is replaced by a marker that is not a valid record.
    """
    chunks, pending = iter(chunks), b""
    while pending := pending or next(chunks, b""):
        decompressor = zlib.decompressobj(GZIP_WBITS)
        resync_offset = 1
        try:
            while not decompressor.eof:
                yield (output := decompressor.decompress(pending, _INFLATE_CHUNK_BYTES))
                if not (output or pending):
                    raise EOFError
                remaining = (
                    decompressor.unused_data
                    if decompressor.eof
                    else decompressor.unconsumed_tail
                )
                pending, resync_offset = remaining or next(chunks, b""), 0
        except (zlib.error, EOFError):
            yield _CORRUPT_MEMBER_MARKER
            pending = pending[resync_offset:]
            while _GZIP_MAGIC not in pending and (next_chunk := next(chunks, b"")):
                pending = pending[1 - len(_GZIP_MAGIC) :] + next_chunk
            pending = b"".join(pending.partition(_GZIP_MAGIC)[1:])


def parse_records(
    chunks: Iterable[bytes], longest: int = MAX_RECORD_BYTES
) -> Iterator[dict]:
    """Stream records from one file's arbitrarily chunked bytes, buffering one record at a time.

    Malformed or truncated input yields an ``error`` entry, and parsing resumes at the next record.
    """
    chunks, buffer = iter(chunks), bytearray()

    def read_more() -> bool:
        chunk = next(chunks, None)
        buffer.extend(chunk or b"")
        return chunk is not None

    while buffer or read_more():
        while (
            BLANK_LINE not in buffer and len(buffer) < _MAX_HEADER_BYTES and read_more()
        ):
            continue
        start = buffer.find(BLANK_LINE) + len(BLANK_LINE)
        fields = _parse_fields(buffer[:start]) if buffer.startswith(_WARC_MAGIC) else []
        length = dict(fields).get("content-length", "")
        end = (
            start + int(length)
            if length.isdecimal() and float(length) <= longest
            else 0
        )
        while len(buffer) < end + len(BLANK_LINE) and read_more():
            continue
        if end and buffer.startswith(BLANK_LINE, end):
            yield _parse_record(fields, bytes(buffer[start:end]))
            del buffer[: end + len(BLANK_LINE)]
            continue
        while (next_start := buffer.find(_WARC_MAGIC, 1)) < 0 and len(
            buffer
        ) < _MAX_HEADER_BYTES:
            if not read_more():
                break
        corrupt = buffer[: next_start if next_start > 0 else len(buffer)]
        if corrupt.strip():
            yield {
                "error": f"{len(corrupt)} bytes are no whole record: {bytes(corrupt[:40])}"
            }
        del buffer[: len(corrupt)]


def _parse_record(fields: Fields, block: bytes) -> dict:
    header = dict(fields)
    content_type = header.get("content-type", "").lower()
    start_line = None
    block_fields = []
    payload = block
    if content_type.startswith("application/http"):
        http_header, _, payload = block.partition(BLANK_LINE)
        first_line, _, header_lines = http_header.partition(b"\r\n")
        start_line = first_line.decode(errors="replace")
        block_fields = _parse_fields(header_lines)
    elif content_type.startswith("application/warc-fields"):
        block_fields, payload = _parse_fields(block), b""
    return {
        "record_id": header.get("warc-record-id"),
        "record_type": header.get("warc-type", "").lower(),
        "target_uri": header.get("warc-target-uri"),
        "date": header.get("warc-date"),
        "concurrent_to": [
            value for name, value in fields if name == "warc-concurrent-to"
        ],
        "refers_to": header.get("warc-refers-to"),
        "start_line": start_line,
        "fields": block_fields,
        "declared_digest": _parse_hex_digest(header.get("warc-payload-digest", "")),
        "payload_digest": hashlib.sha1(payload).hexdigest(),
        "payload_bytes": len(payload),
        "payload": payload,
    }


def _parse_fields(lines: bytes) -> Fields:
    """Parse ``name: value`` lines into pairs, lowercasing the names."""
    unfolded = _LINE_FOLD_PATTERN.sub(" ", lines.decode(errors="replace"))
    split_lines = (line.partition(":") for line in unfolded.split("\n"))
    return [
        (name.strip().lower(), value.strip())
        for name, colon, value in split_lines
        if colon
    ]


def _parse_hex_digest(header_value: str) -> str | None:
    match = _SHA1_PATTERN.fullmatch(header_value)
    return match and (match[1] or base64.b32decode(match[2].upper()).hex()).lower()
