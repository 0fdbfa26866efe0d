"""The latest record of each instrument: as a table, per family, and as the snapshot document."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quoteloom.catalog import FAMILY_FIELDS, QUOTE_FIELDS, QUOTE_ORDER
from quoteloom.functions.numbers import FAMILY_VALUE
from quoteloom.operators import snapshot
from quoteloom.operators.joins import join_lookup
from quoteloom.operators.latest import (
    last_n_rows_per_key,
    latest_quotes,
    join_latest_quotes,
)
from quoteloom.plans.shared_sql import LATEST_QUOTES_CTE
from quoteloom.sources.board import Board, read_board
from quoteloom.sources.files import Location
from quoteloom.sources.recent_quotes import read_recent_quotes
from quoteloom.sources.scratch import materialize, create_scratch_folder
from quoteloom.sources.tables import read_quotes, read_table

DOCUMENT_NAME = "snapshot.json"

TAIL_QUOTES = 5


def latest_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the latest record of every headline instrument as one nested document.

    Writes ``snapshot.json``, atomically replacing any previous version.
    """
    board = read_board(spark, data_dir)
    records = materialize(read_headline_records(spark, data_dir, board))
    return publish_snapshot(records, board, output_dir or create_scratch_folder(spark))


def read_headline_records(spark: SparkSession, folder: str, board: Board) -> DataFrame:
    """Read the headline records from ``folder``, scanning as few month partitions as possible."""
    return snapshot.get_headline_records(
        read_recent_quotes(spark, folder, board, 1), board
    )


def publish_snapshot(records: DataFrame, board: Board, output_dir: str) -> DataFrame:
    """Write the snapshot document for the given headline records and return it as a single row."""
    document = snapshot.snapshot(records, board)
    target = Location(records.sparkSession, f"{output_dir}/{DOCUMENT_NAME}")
    target.publish_text(snapshot.serialize_snapshot(document) + "\n")
    return document


def snapshot_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each list in the snapshot as the JSON string consumed by the dashboard."""
    board = read_board(spark, data_dir)
    return snapshot.build_json_lists(
        read_headline_records(spark, data_dir, board), board
    )


def headline_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest five quotes of each headline instrument, to inspect recent arrivals.

    Rows are numbered oldest first. ``value`` is the rate or the close, depending on the family.
    """
    board = read_board(spark, data_dir)
    quotes = read_recent_quotes(spark, data_dir, board, TAIL_QUOTES)
    tail_quotes = last_n_rows_per_key(quotes, "instrument", QUOTE_ORDER, TAIL_QUOTES)
    return board.annotate(tail_quotes, "section", "family").selectExpr(
        "section", "instrument", "pos", "date", f"{FAMILY_VALUE} AS value"
    )


def latest_per_instrument(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed instrument's latest record with its family's fields, or nulls if none."""
    instruments = read_table(spark, data_dir, "instruments")
    records = join_latest_quotes(
        instruments, latest_quotes(read_quotes(spark, data_dir))
    )
    return records.select(
        "instrument", "section", "family", "id", "date", *QUOTE_FIELDS
    )


def latest_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest prices and volume for each traded instrument."""
    return _read_latest_family_quotes(spark, data_dir, "ohlcv")


def latest_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest levels for each index that has no volume."""
    return _read_latest_family_quotes(spark, data_dir, "ohlc")


def latest_fx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest exchange rate and unit for each currency."""
    return _read_latest_family_quotes(spark, data_dir, "fx")


def latest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each interest rate."""
    return _read_latest_family_quotes(spark, data_dir, "rate")


def _read_latest_family_quotes(
    spark: SparkSession, data_dir: str, family: str
) -> DataFrame:
    fields = FAMILY_FIELDS[family]
    instruments = read_table(spark, data_dir, "instruments").filter(
        col("family") == family
    )
    quotes = read_quotes(spark, data_dir).select("instrument", *QUOTE_ORDER, *fields)
    family_quotes = join_lookup(
        quotes, instruments.select("instrument"), ["instrument"]
    )
    return latest_quotes(family_quotes, fields).select("instrument", "date", *fields)


HEADLINE_TAILS_SQL = f"""
SELECT section, instrument, (max(age) OVER (PARTITION BY instrument) - age)::INT AS pos, date,
       if(family IN ('fx', 'rate'), rate, close) AS value
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY instrument ORDER BY date DESC NULLS LAST, id DESC) AS age
    FROM stored_quotes JOIN board USING (instrument) QUALIFY age <= {TAIL_QUOTES}
)
"""

LATEST_PER_INSTRUMENT_SQL = f"""
WITH {LATEST_QUOTES_CTE}
SELECT instrument, section, family, id, date,
       CASE WHEN family IN ('ohlcv', 'ohlc') THEN close END AS close,
       CASE WHEN family IN ('ohlcv', 'ohlc') THEN open END AS open,
       CASE WHEN family IN ('ohlcv', 'ohlc') THEN high END AS high,
       CASE WHEN family IN ('ohlcv', 'ohlc') THEN low END AS low,
       CASE WHEN family = 'ohlcv' THEN volume END AS volume,
       CASE WHEN family IN ('fx', 'rate') THEN rate END AS rate,
       CASE WHEN family = 'fx' THEN unit_name END AS unit_name
FROM instruments LEFT JOIN latest USING (instrument)
"""

LATEST_OHLCV_SQL = f"""
WITH {LATEST_QUOTES_CTE}
SELECT instrument, date, close, open, high, low, volume
FROM latest JOIN instruments USING (instrument) WHERE family = 'ohlcv'
"""

LATEST_OHLC_SQL = f"""
WITH {LATEST_QUOTES_CTE}
SELECT instrument, date, close, open, high, low
FROM latest JOIN instruments USING (instrument) WHERE family = 'ohlc'
"""

LATEST_FX_SQL = f"""
WITH {LATEST_QUOTES_CTE}
SELECT instrument, date, rate, unit_name
FROM latest JOIN instruments USING (instrument) WHERE family = 'fx'
"""

LATEST_RATE_SQL = f"""
WITH {LATEST_QUOTES_CTE}
SELECT instrument, date, rate
FROM latest JOIN instruments USING (instrument) WHERE family = 'rate'
"""
