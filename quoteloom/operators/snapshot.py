"""Build the snapshot: one document with a list of at most one record per headline instrument.

The functions take *records*: one row per board instrument with the board's columns, the fields of
its latest quote, and a ``present`` flag that is true if it has a quote.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    lit,
    struct,
    to_json,
    unix_micros,
    when,
)

from quoteloom.functions.utc import day_text
from quoteloom.operators.latest import latest_quotes, join_latest_quotes
from quoteloom.sources.board import Board

# Section order in the document. Currencies are positioned by their family, not their section.
DOCUMENT_SECTIONS = (
    "grains",
    "commodities",
    "commodities_index",
    "fx",
    "interest_rate",
    "stock",
)

# The record keys that consumers of the document expect.
_PRICE_KEYS = ("date", "close", "open", "high", "low", "volume", "price", "created_at")
FAMILY_KEYS = {
    "ohlcv": _PRICE_KEYS,
    "ohlc": _PRICE_KEYS,
    "fx": ("date", "rate", "currency_code", "unit_name", "created_at"),
    "rate": ("date", "rate", "created_at"),
}
INSTRUMENT_KEYS = {
    "SP500": ("date", "close", "open", "high", "low", "volume", "created_at")
}

# Keys that are part of the format but always null, mapped to their data types.
RESERVED_KEYS = {
    "price": "double",
    "currency_code": "string",
    "created_at": "timestamp",
}

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
}


def get_headline_records(quotes: DataFrame, board: Board) -> DataFrame:
    """Return the records of all board instruments, read from the same version of the store."""
    return join_latest_quotes(
        board.frame, latest_quotes(_filter_to_latest_dates(quotes, board))
    )


def snapshot(records: DataFrame, board: Board) -> DataFrame:
    """Return the snapshot as exactly one row, with one array column per board instrument."""
    entries = sorted(board.entries, key=_section_sort_key)
    structs_by_keys = {keys: struct(*keys) for keys in set(map(_record_keys, entries))}
    instrument = col("instrument")

    def collect_records(entry: Row) -> Column:
        record = when(
            instrument == entry.instrument, structs_by_keys[_record_keys(entry)]
        )
        return collect_list(record).alias(entry.list_field)

    present_records = _with_reserved_keys(records).filter("present")
    return present_records.coalesce(1).agg(*map(collect_records, entries))


def serialize_snapshot(document: DataFrame) -> str:
    """Serialize the ``snapshot`` row to JSON, keeping nulls and writing dates as ISO 8601 in UTC."""
    return document.select(to_json(struct("*"), JSON_OPTIONS)).first()[0]


def build_json_lists(records: DataFrame, board: Board) -> DataFrame:
    """Return each instrument's list as JSON, with the field names and day that consumers see."""
    instruments_by_keys: dict[tuple[str, ...], list[str]] = {}
    for entry in board.entries:
        instruments_by_keys.setdefault(_record_keys(entry), []).append(entry.instrument)

    is_missing = ~col("present")
    field_names = when(is_missing, "")
    list_json = when(is_missing, "[]")
    for keys, instruments in instruments_by_keys.items():
        uses_keys = col("instrument").isin(instruments)
        field_names = field_names.when(uses_keys, ",".join(keys))
        list_json = list_json.when(
            uses_keys, to_json(array(struct(*keys)), JSON_OPTIONS)
        )
    return _with_reserved_keys(records).select(
        "instrument",
        "list_field",
        expr("int(present) AS n_records"),
        field_names.alias("field_names"),
        day_text("date").alias("day_text"),
        list_json.alias("list_json"),
    )


def _filter_to_latest_dates(quotes: DataFrame, board: Board) -> DataFrame:
    """Filter the store to the quotes that could be the latest for a board instrument.

    A first pass reads two columns to find each instrument's latest date. Filtering on those dates
    lets the full-record scan skip nearly every row group.
    """
    board_quotes = board.keep(quotes)
    latest_dates = (
        board_quotes.groupBy("instrument").agg(unix_micros(F.max("date"))).collect()
    )
    dates = sorted({micros for _, micros in latest_dates if micros is not None})
    undated_instruments = [
        instrument for instrument, micros in latest_dates if micros is None
    ]
    return board_quotes.filter(
        col("date").isin([expr(f"timestamp_micros({micros})") for micros in dates])
        | col("instrument").isin(undated_instruments)
    )


def _record_keys(entry: Row) -> tuple[str, ...]:
    return INSTRUMENT_KEYS.get(entry.instrument) or FAMILY_KEYS[entry.family]


def _section_sort_key(entry: Row) -> int:
    """Return the position of the entry's section in the document. Unknown sections sort last."""
    section = "fx" if entry.family == "fx" else entry.section
    return (*DOCUMENT_SECTIONS, section).index(section)


def _with_reserved_keys(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {key: lit(None).cast(dtype) for key, dtype in RESERVED_KEYS.items()}
    )
