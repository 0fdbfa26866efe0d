"""Ingestion jobs that parse raw collector output into typed tables and quarantine invalid input."""

from pyspark.sql import DataFrame, SparkSession

from quoteloom.operators import landing, replies
from quoteloom.operators.metrics import StatusCounts
from quoteloom.sources.board import read_board
from quoteloom.sources.collections import read_collections, write_collections
from quoteloom.sources.scratch import cached, create_scratch_folder
from quoteloom.sources.tables import (
    read_quotes,
    read_table,
    repartition_for_parsing,
    table_path,
    write_table,
)
from quoteloom.sources.text_lines import number_lines, read_lines


def collect_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the landing files into typed quotes and return every line with its validation status.

    Writes the tables ``collected_quotes``, ``rejected_lines`` and ``line_counts``.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    lines = repartition_for_parsing(
        read_table(spark, data_dir, "landing_lines"), "line_id"
    )
    counts = StatusCounts(spark, landing.LINE_STATUSES)
    with cached(landing.check_lines(lines)) as validated:
        valid = landing.accepted_quotes(counts.watch(validated))
        quotes = write_table(valid, f"{output_dir}/collected_quotes")
        rejected = write_table(
            landing.rejected_lines(validated), f"{output_dir}/rejected_lines"
        )
    write_table(counts.table(), f"{output_dir}/line_counts")
    return quotes.selectExpr(
        "line_id", "'ok' AS status", *landing.PAYLOAD_FIELDS
    ).unionByName(
        rejected.selectExpr("line_id", "reason AS status"), allowMissingColumns=True
    )


def collect_plain_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the text files under ``landing``, one raw payload per line, with line-level lineage.

    The run ID is parsed from the file path, e.g. ``run-17.txt`` or ``run_id=17/``. Writes the
    tables ``filed_quotes``, ``rejected_file_lines`` and ``file_line_counts``. To ingest new files
    incrementally, use ``collect_file_ledger``.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    lines = landing.traced_lines(number_lines(read_lines(spark, f"{data_dir}/landing")))
    counts = StatusCounts(spark, landing.LINE_STATUSES)
    with cached(landing.check_lines(lines, keep_payloads=True)) as validated:
        valid = counts.watch(validated).filter("status = 'ok'").drop("status")
        quotes = write_table(valid, f"{output_dir}/filed_quotes")
        rejected = write_table(
            landing.rejected_lines(validated), f"{output_dir}/rejected_file_lines"
        )
    write_table(counts.table(), f"{output_dir}/file_line_counts")
    lineage_columns = ("run_id", "line_no", "payload")
    return quotes.selectExpr(
        *lineage_columns, "'ok' AS status", *landing.PAYLOAD_FIELDS
    ).unionByName(
        rejected.selectExpr(*lineage_columns, "reason AS status"),
        allowMissingColumns=True,
    )


def collect_price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill daily price bars from provider CSV responses.

    Deduplicates by instrument and day, keeping the latest response. Writes the tables
    ``price_history``, ``price_history_rejects`` and ``price_history_counts``.
    """
    validated = replies.validate_price_replies(_read_replies(spark, data_dir))
    return _backfill(
        validated, f"{output_dir or create_scratch_folder(spark)}/price_history"
    )


def collect_rate_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill exchange rates and policy rates from provider JSON responses.

    Deduplicates by instrument and day, keeping the latest response. Writes the tables
    ``rate_series``, ``rate_series_rejects`` and ``rate_series_counts``.
    """
    validated = replies.validate_rate_replies(_read_replies(spark, data_dir))
    return _backfill(
        validated, f"{output_dir or create_scratch_folder(spark)}/rate_series"
    )


def dump_collections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each board instrument's quotes as JSON documents and read them back as one table.

    Writes one JSON Lines directory per collection under ``collections``.
    """
    path = f"{output_dir or create_scratch_folder(spark)}/collections"
    board = read_board(spark, data_dir)
    write_collections(read_quotes(spark, data_dir), board, path)
    return read_collections(spark, board, path)


def import_collections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a quote store from the ``collections`` document dump in the data directory.

    Writes ``stored_quotes.parquet``. ``created_at`` is null because the collection schemas do not
    include it.
    """
    documents = read_collections(
        spark, read_board(spark, data_dir), f"{data_dir}/collections"
    )
    quotes = documents.drop("family").selectExpr("*", "timestamp(NULL) AS created_at")
    return write_table(
        quotes, table_path(output_dir or create_scratch_folder(spark), "stored_quotes")
    )


def _read_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parsing(
        read_table(spark, data_dir, "provider_replies"), "reply_id"
    )


def _backfill(validated: DataFrame, path: str) -> DataFrame:
    """Write the rejects, status counts and deduplicated observations.

    The counts cover every observation, including superseded ones, and every rejected response.
    """
    counts = StatusCounts(validated.sparkSession, ("ok", *replies.REJECTION_REASONS))
    with cached(validated):
        counted = counts.watch(validated, "coalesce(reason, 'ok')")
        write_table(replies.get_rejected_observations(counted), f"{path}_rejects")
        write_table(counts.table(), f"{path}_counts")
        return write_table(replies.deduplicate_observations(validated), path).drop(
            "fetched_at", "place"
        )


def _decimal_sql(text: str) -> str:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    number = f"try_cast({text} AS DOUBLE)"
    return f"if(regexp_full_match({text}, '{pattern}') AND isfinite({number}), {number}, NULL)"


def _cell_sql(name: str) -> str:
    return f"cells[list_position(header, '{name}')]"


def _string_sql(key: str) -> str:
    return f"if(json_type(entry, '{key}') = 'VARCHAR', entry ->> '{key}', NULL)"


COLLECT_PRICE_HISTORY_SQL = rf"""
WITH tables AS (
    SELECT *, [[regexp_replace(cell, '^\s+|\s+$', '', 'g') FOR cell IN string_split(line, ',')]
               FOR line IN string_split(body, chr(10))] AS lines
    FROM provider_replies WHERE kind = 'price_csv' AND http_status = 200
),
lines AS (
    SELECT instrument, fetched_at, reply_id, lines[1] AS header, unnest(lines) AS cells,
           generate_subscripts(lines, 1) AS place
    FROM tables
),
bars AS (
    SELECT *, try_cast({_cell_sql("Date")} AS DATE) AS day,
           {_decimal_sql(_cell_sql("Open"))} AS open, {_decimal_sql(_cell_sql("High"))} AS high,
           {_decimal_sql(_cell_sql("Low"))} AS low, {_decimal_sql(_cell_sql("Close"))} AS close,
           {_decimal_sql(_cell_sql("Volume"))} AS volume
    FROM lines
    WHERE place > 1 AND len(cells) = len(header)
      AND regexp_full_match({_cell_sql("Date")}, '\d\d\d\d-\d\d-\d\d')
)
SELECT instrument, day, open, high, low, close, volume, reply_id,
       count(*) OVER (PARTITION BY instrument, day) AS n_versions
FROM bars WHERE year(day) > 0 AND close IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY instrument, day
                           ORDER BY fetched_at DESC, reply_id DESC, place DESC) = 1
"""

COLLECT_RATE_SERIES_SQL = rf"""
WITH lists AS (
    SELECT *, CASE WHEN NOT json_valid(body) THEN NULL
                   WHEN regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '', 'g'),
                                       '(?i)nan|inf') THEN NULL
                   WHEN kind = 'series_json' THEN json_extract(body, '$.observations[*]')
                   WHEN kind = 'bank_json' THEN json_extract(body, '$.result.rows[*]') END AS list
    FROM provider_replies WHERE http_status = 200
),
texts AS (
    SELECT instrument, fetched_at, reply_id, place, kind = 'bank_json' AS is_bank,
           if(is_bank, {_string_sql("period")}, {_string_sql("date")}) AS day_text,
           if(is_bank, '\d\d\d\d\d\d\d\d', '\d\d\d\d-\d\d-\d\d') AS day_form,
           trim(replace(if(is_bank, {_string_sql("amount")}, {_string_sql("value")}), ',', ''))
               AS rate_text,
           if(is_bank, {_string_sql("unit")}, NULL) AS unit_name
    FROM (SELECT *, unnest(list) AS entry, generate_subscripts(list, 1) AS place FROM lists)
),
entries AS (
    SELECT *, try_strptime(day_text, ['%Y-%m-%d', '%Y%m%d'])::DATE AS day,
           {_decimal_sql("rate_text")} AS rate
    FROM texts
)
SELECT instrument, day, rate, unit_name, reply_id,
       count(*) OVER (PARTITION BY instrument, day) AS n_versions
FROM entries WHERE regexp_full_match(day_text, day_form) AND year(day) > 0 AND rate IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY instrument, day
                           ORDER BY fetched_at DESC, reply_id DESC, place DESC) = 1
"""

DUMP_COLLECTIONS_SQL = """
SELECT id, instrument, family, date,
       CASE WHEN family IN ('ohlcv', 'ohlc') THEN close END AS close,
       CASE WHEN family IN ('ohlcv', 'ohlc') THEN open END AS open,
       CASE WHEN family IN ('ohlcv', 'ohlc') THEN high END AS high,
       CASE WHEN family IN ('ohlcv', 'ohlc') THEN low END AS low,
       CASE WHEN family = 'ohlcv' THEN volume END AS volume,
       CASE WHEN family IN ('fx', 'rate') THEN rate END AS rate,
       CASE WHEN family = 'fx' THEN unit_name END AS unit_name,
       CASE WHEN family = 'rate' THEN type END AS type,
       CASE WHEN family = 'rate' THEN country END AS country,
       CASE WHEN family = 'rate' THEN source END AS source,
       CASE WHEN instrument = 'US_FED_RATE' THEN series_id END AS series_id
FROM stored_quotes JOIN board USING (instrument)
"""
