"""Reference landing line validation using Python's JSON parser, to cross-check Spark's results."""

import json
import math
import re
from datetime import UTC, datetime

from quoteloom.catalog import NUMBER_FIELDS, QUOTE_FIELDS
from tests.support import run_sql

_ISO_DATE_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d(T(?!24)\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d))?", re.ASCII
)


def validate_landing_lines(data_dir: str) -> list[dict]:
    """Return all landing lines, oldest first, with their validation status and quote fields."""
    lines = run_sql(
        "SELECT * FROM landing_lines ORDER BY fetched_at, line_id", data_dir
    )
    null_fields = dict.fromkeys(("instrument", "date", *QUOTE_FIELDS))
    return [
        line | null_fields | _validate_payload(line["payload"])
        for line in lines.to_pylist()
    ]


def get_latest_valid_lines(data_dir: str) -> list[dict]:
    """Return the latest valid line for each instrument and date."""
    columns = ("instrument", "date", *QUOTE_FIELDS, "line_id", "fetched_at")
    valid_lines = (
        line for line in validate_landing_lines(data_dir) if line["status"] == "ok"
    )
    latest_by_key = {(line["instrument"], line["date"]): line for line in valid_lines}
    return [{name: line[name] for name in columns} for line in latest_by_key.values()]


def _validate_payload(payload: str | None) -> dict:
    try:
        record = json.loads(
            payload, parse_int=float, parse_constant={"NaN": math.nan}.__getitem__
        )
    except (TypeError, ValueError, KeyError):
        record = None
    if not isinstance(record, dict):
        return {"status": "malformed"}
    string_fields = {
        key: value for key, value in record.items() if isinstance(value, str)
    }
    if not string_fields.get("instrument", "").strip(" "):
        return {"status": "no_instrument"}
    if (date := _parse_timestamp(string_fields.get("date", ""))) is None:
        return {"status": "bad_date"}
    numeric_fields = {
        key: record[key] for key in NUMBER_FIELDS if record.get(key) is not None
    }
    if not all(isinstance(value, float) for value in numeric_fields.values()):
        return {"status": "bad_number"}
    finite_fields = {
        key: value for key, value in numeric_fields.items() if math.isfinite(value)
    }
    if "close" not in finite_fields and "rate" not in finite_fields:
        return {"status": "no_value"}
    instrument = string_fields["instrument"].strip(" ").upper()
    unit = string_fields.get("unit_name")
    return {
        "status": "ok",
        "instrument": instrument,
        "date": date,
        "unit_name": unit,
        **finite_fields,
    }


def _parse_timestamp(text: str) -> datetime | None:
    if not _ISO_DATE_PATTERN.fullmatch(text):
        return None
    try:
        return datetime.fromisoformat(
            text if "T" in text else f"{text}T00:00Z"
        ).astimezone(UTC)
    except ValueError:
        return None
