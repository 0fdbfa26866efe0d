"""Streaming jobs over quotes: latest records, hourly bars and feed sessions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from quoteloom.catalog import QUOTE_FIELDS
from quoteloom.operators import intraday
from quoteloom.operators.daily import select_quote_values
from quoteloom.operators.latest import latest_quotes, newest
from quoteloom.sources.board import read_board
from quoteloom.sources.scratch import cached, create_scratch_folder
from quoteloom.sources.tables import stream_table
from quoteloom.sources.versioned import VersionedTable, monthly_table
from quoteloom.streaming.runner import run_available_now


def stream_latest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest quote and the quote count for each instrument in ``latest_quotes``.

    The state is one row per instrument.
    """
    path = f"{output_dir or create_scratch_folder(spark)}/latest_quotes"
    latest_df = latest_quotes(
        stream_table(spark, data_dir, "stored_quotes"), n_seen=count("*")
    )
    latest_df = latest_df.select("instrument", "id", "date", *QUOTE_FIELDS, "n_seen")
    table = VersionedTable(spark, path).create_if_absent(latest_df.schema)
    run_available_now(
        latest_df,
        path,
        partial(_upsert_aggregates, table, ["instrument"], "n_seen"),
        "update",
    )
    return table.read()


def stream_hourly_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly OHLC bars for board instruments in ``hourly_bars``; late quotes update them.

    The state is one row per instrument and hour, regardless of the number of quotes.
    """
    path = f"{output_dir or create_scratch_folder(spark)}/hourly_bars"
    bars_df = intraday.hourly_bars(
        select_quote_values(_stream_board_quotes(spark, data_dir))
    )
    table = monthly_table(spark, path, "hour_start").create_if_absent(bars_df.schema)
    process_batch = partial(
        _upsert_aggregates, table, ["hour_start", "instrument"], "n"
    )
    run_available_now(bars_df, path, process_batch, "update", state_partitions=8)
    return table.read()


def stream_feed_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each board instrument's feed activity into ``feed_sessions``.

    The table itself is the state: each batch is merged with the stored sessions and may bridge
    gaps between them.
    """
    path = f"{output_dir or create_scratch_folder(spark)}/feed_sessions"
    quotes_df = _stream_board_quotes(spark, data_dir).select("instrument", "date")
    table = VersionedTable(spark, path).create_if_absent(
        intraday.compute_active_spans(quotes_df).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(intraday.compute_active_spans(batch_df)) as spans_df:
            table.merge(spans_df, intraday.stitch_sessions, batch_id=batch_id)

    run_available_now(quotes_df, path, process_batch)
    return table.read()


def _upsert_aggregates(
    table: VersionedTable,
    keys: list[str],
    counter: str,
    updates: DataFrame,
    batch_id: int,
) -> None:
    """Upsert running aggregates. For each key, the row with the highest ``counter`` is latest."""
    # Spark fails to cache the output of a sort-based aggregate unless it is shuffled first.
    with cached(updates.repartition(*keys)) as changes_df:
        table.merge(
            changes_df, partial(newest, keys=keys, order=[counter]), keys, batch_id
        )


def _stream_board_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_board(spark, data_dir).keep(
        stream_table(spark, data_dir, "stored_quotes")
    )


STREAM_LATEST_SQL = """
SELECT instrument, id, date, close, open, high, low, volume, rate, unit_name,
       count(*) OVER (PARTITION BY instrument) AS n_seen
FROM stored_quotes
QUALIFY row_number() OVER (PARTITION BY instrument ORDER BY date DESC NULLS LAST, id DESC) = 1
"""

STREAM_HOURLY_BARS_SQL = """
WITH valued AS (
    SELECT instrument, date, id, coalesce(close, rate) AS value
    FROM stored_quotes JOIN board USING (instrument) WHERE date IS NOT NULL AND isfinite(value)
)
SELECT instrument, date_trunc('hour', date AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       first(value ORDER BY date, id) AS open, max(value) AS high, min(value) AS low,
       last(value ORDER BY date, id) AS close, count(*) AS n
FROM valued GROUP BY instrument, hour_start
"""

STREAM_FEED_SESSIONS_SQL = """
WITH marked AS (
    SELECT instrument, date,
           date > lag(date) OVER (PARTITION BY instrument ORDER BY date) + INTERVAL 30 MINUTES
               AS after_pause
    FROM stored_quotes JOIN board USING (instrument) WHERE date IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY instrument ORDER BY date) AS session
    FROM marked
)
SELECT instrument, min(date) AS first_date, max(date) AS last_date, count(*) AS n
FROM numbered GROUP BY instrument, session
"""
