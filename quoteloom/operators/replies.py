"""Parse and validate daily observations from the raw replies of data providers.

``check_replies`` and the ``validate_*`` functions return one row per observation and one per
rejected reply. Invalid rows have a ``reason`` and keep their raw ``text``; valid rows have neither.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    from_json,
    get,
    lit,
    replace,
    split,
    transform,
)

from quoteloom.functions.parsing import (
    STRING_MARK,
    mark_strings,
    marked_string,
    parse_compact_day,
    parse_day,
    parse_decimal,
    strip,
    with_json_object,
)
from quoteloom.operators.latest import newest

# Reasons for rejecting a whole reply or a single observation.
REJECTION_REASONS = (
    "failed_request",
    "unreadable_body",
    "unknown_kind",
    "wrong_cell_count",
    "bad_date",
    "no_value",
)

# Maps each price bar field to its CSV column name.
BAR_COLUMNS = {
    "day": "Date",
    "open": "Open",
    "high": "High",
    "low": "Low",
    "close": "Close",
    "volume": "Volume",
}

_LINEAGE_COLUMNS = ("instrument", "fetched_at", "reply_id", "place")
_REQUEST_FAILED_SQL = "http_status IS DISTINCT FROM 200"


@dataclass(frozen=True)
class RateFormat:
    """A provider's JSON layout: the path to its list of entries and the keys of each entry."""

    body_schema: str
    list_path: str
    day_key: str
    read_day: Callable[[Column], Column]
    rate_key: str
    unit_key: str | None = None


# Entries are first read as strings so that one malformed entry does not invalidate the whole list.
RATE_FORMATS = {
    "series_json": RateFormat(
        "observations array<string>", "observations", "date", parse_day, "value"
    ),
    "bank_json": RateFormat(
        "result struct<rows array<string>>",
        "result.rows",
        "period",
        parse_compact_day,
        "amount",
        "unit",
    ),
}


def validate_price_replies(replies: DataFrame) -> DataFrame:
    """Parse and validate the non-blank data lines of ``price_csv`` replies by header name.

    A line is a valid bar if it has as many cells as the header, a valid date and a finite close.
    """
    column_index_exprs = (
        f"int(array_position(header, '{name}')) - 1 AS {field}_at"
        for field, name in BAR_COLUMNS.items()
    )
    csv_replies = (
        replies.filter("kind = 'price_csv'")
        .withColumn("lines", split("body", "\n"))
        .withColumn("header", transform(split(get("lines", 0), ","), strip))
        .selectExpr("*", "size(header) AS width", *column_index_exprs)
    )
    lines = (
        _explode_or_reject(
            csv_replies, unusable="body IS NULL OR least(day_at, close_at) < 0"
        )
        .withColumn("line", strip(col("line")))
        .filter("reason IS NOT NULL OR (place > 0 AND line <> '')")
        .withColumn("cells", split("line", ","))
    )
    raw_bars = lines.withColumns(
        {name: strip(get("cells", f"{name}_at")) for name in BAR_COLUMNS}
    )
    parsers = dict.fromkeys(BAR_COLUMNS, parse_decimal) | {"day": parse_day}
    typed = raw_bars.withColumns(
        {name: parse(col(name)) for name, parse in parsers.items()}
    )
    reason_sql = """
        CASE WHEN size(cells) <> width THEN 'wrong_cell_count'
             WHEN day IS NULL THEN 'bad_date'
             WHEN close IS NULL THEN 'no_value'
        END
    """
    return _with_rejection_reason(typed, reason_sql).select(
        *_LINEAGE_COLUMNS, "reason", "text", *BAR_COLUMNS
    )


def validate_rate_replies(replies: DataFrame) -> DataFrame:
    """Parse and validate the entries of replies whose kind is in ``RATE_FORMATS``.

    A valid entry has a date and a numeric rate. Both must be JSON strings, as the providers send
    them. A non-string unit becomes null.
    """
    entries_per_kind = (
        _validate_rate_entries(replies.filter(col("kind") == kind), rate_format)
        for kind, rate_format in RATE_FORMATS.items()
    )
    return reduce(lambda acc, df: acc.union(df), entries_per_kind)


def check_replies(replies: DataFrame) -> DataFrame:
    """Parse and validate all replies; missing fields are null, and unknown kinds are rejected."""
    unknown_replies = replies.filter(
        ~col("kind").isin("price_csv", *RATE_FORMATS)
    ).selectExpr(
        "instrument",
        "fetched_at",
        "reply_id",
        "'unknown_kind' AS reason",
        "body AS text",
    )
    parts = (
        validate_price_replies(replies),
        validate_rate_replies(replies),
        unknown_replies,
    )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)


def deduplicate_observations(validated: DataFrame) -> DataFrame:
    """For each instrument and day, keep the last valid observation from the latest reply."""
    valid_rows = validated.filter("reason IS NULL").drop("reason", "text")
    fields = [name for name in valid_rows.columns if name not in _LINEAGE_COLUMNS]
    latest = newest(
        valid_rows,
        ["instrument", "day"],
        ["fetched_at", "reply_id", "place"],
        n_versions=count("*"),
    )
    return latest.select(
        "instrument", *fields, "reply_id", "n_versions", "fetched_at", "place"
    )


def get_rejected_observations(validated: DataFrame) -> DataFrame:
    """Return the rejected rows. ``place`` is null when the whole reply was rejected."""
    return validated.filter("reason IS NOT NULL").select(
        *_LINEAGE_COLUMNS, "reason", "text"
    )


def _validate_rate_entries(replies: DataFrame, rate_format: RateFormat) -> DataFrame:
    parsed = with_json_object(replies, "body", rate_format.body_schema, "document")
    with_entries = parsed.withColumn("lines", col(f"document.{rate_format.list_path}"))
    keys = [
        key
        for key in (rate_format.day_key, rate_format.rate_key, rate_format.unit_key)
        if key
    ]
    entry_fields = {key: marked_string(col("entry")[STRING_MARK + key]) for key in keys}
    entry_schema = ", ".join(f"`{STRING_MARK}{key}` string" for key in keys)
    typed = (
        _explode_or_reject(with_entries, unusable="lines IS NULL")
        .withColumn("entry", from_json(mark_strings("line"), entry_schema))
        .withColumns(
            {
                "day": rate_format.read_day(entry_fields[rate_format.day_key]),
                "rate": parse_decimal(
                    strip(replace(entry_fields[rate_format.rate_key], lit(",")))
                ),
                "unit_name": (
                    entry_fields[rate_format.unit_key]
                    if rate_format.unit_key
                    else lit(None).cast("string")
                ),
            }
        )
    )
    reason_sql = (
        "CASE WHEN day IS NULL THEN 'bad_date' WHEN rate IS NULL THEN 'no_value' END"
    )
    return _with_rejection_reason(typed, reason_sql).select(
        *_LINEAGE_COLUMNS, "reason", "text", "day", "rate", "unit_name"
    )


def _explode_or_reject(replies: DataFrame, unusable: str) -> DataFrame:
    """Explode each reply's ``lines`` into rows, or emit a single row with a rejection ``reason``.

    Only rejected replies keep their body in ``text``, so it is not copied to every line.
    """
    reason_sql = f"CASE WHEN {_REQUEST_FAILED_SQL} THEN 'failed_request' WHEN {unusable} THEN 'unreadable_body' END"
    return (
        replies.withColumn("reason", expr(reason_sql))
        .withColumn("text", expr("nvl2(reason, body, NULL)"))
        .selectExpr(
            "*", "posexplode_outer(if(reason IS NULL, lines, NULL)) AS (place, line)"
        )
        .filter("reason IS NOT NULL OR place IS NOT NULL")
    )


def _with_rejection_reason(lines: DataFrame, reason_sql: str) -> DataFrame:
    """Set ``reason`` and ``text`` on invalid lines or entries, keeping reply-level rejections."""
    return lines.withColumn(
        "reason", expr(f"coalesce(reason, {reason_sql})")
    ).withColumn("text", expr("nvl2(reason, coalesce(line, text), NULL)"))
