"""Jobs that write the dashboard's tables and exports."""

from pyspark.sql import DataFrame, SparkSession

from quoteloom.catalog import PRICE_FIELDS
from quoteloom.operators import dashboard
from quoteloom.plans.shared_sql import LATEST_QUOTES_CTE
from quoteloom.plans.snapshot import read_headline_records
from quoteloom.sources.board import read_board
from quoteloom.sources.files import Location
from quoteloom.sources.scratch import create_scratch_folder
from quoteloom.sources.tables import read_quotes, write_table

# Use RFC 4180 quoting and preserve whitespace in labels, which Spark trims by default.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def dashboard_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the labelled, formatted rows for each dashboard section.

    Writes the table ``dashboard_rows`` as a single file in display order.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    records = read_headline_records(spark, data_dir, read_board(spark, data_dir))
    return write_table(dashboard.items(records), f"{output_dir}/dashboard_rows")


def dashboard_headers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each dashboard section's header with its date, units and no-data flag.

    Writes the table ``dashboard_headers`` as a single file in display order.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    records = read_headline_records(spark, data_dir, read_board(spark, data_dir))
    return write_table(
        dashboard.build_section_headers(records), f"{output_dir}/dashboard_headers"
    )


def format_quote_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all quotes with dashboard labels, formatted dates and two-decimal prices.

    Writes UTF-8 CSV files with a header to ``quote_history``.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    history = dashboard.format_history(
        read_quotes(spark, data_dir), read_board(spark, data_dir)
    )
    writer = history.write.options(**CSV_OPTIONS)
    Location(spark, f"{output_dir}/quote_history").publish_folder(writer.csv)
    return history


def _formatted_prices_sql(condition: str) -> str:
    """Build SQL that formats each price field to two decimals where ``condition`` holds.

    ``printf`` rounds half to even, so exact ties are rounded as DECIMAL instead. Ties occur only
    at odd multiples of 1/8, which DECIMAL also represents exactly.
    """
    return ",\n".join(
        f"""CASE WHEN NOT ({condition}) THEN NULL
                 WHEN isnan({field}) THEN 'NaN'
                 WHEN isinf({field}) THEN if({field} > 0, 'Infinity', '-Infinity')
                 WHEN {field} = 0 THEN '0.00'
                 WHEN abs({field}) % 0.25 = 0.125
                     THEN round(printf('%.3f', {field})::DECIMAL(38, 3), 2)::VARCHAR
                 ELSE printf('%.2f', {field}) END AS {field}_text"""
        for field in PRICE_FIELDS
    )


DASHBOARD_ROWS_SQL = f"""
WITH {LATEST_QUOTES_CTE}
SELECT instrument, section, display_rank, label,
       CASE WHEN id IS NULL THEN ' -' END AS placeholder,
       {_formatted_prices_sql("family IN ('ohlcv', 'ohlc')")},
       CASE WHEN family = 'ohlcv' THEN volume END AS volume,
       CASE WHEN family IN ('fx', 'rate') THEN rate END AS rate,
       CASE WHEN family = 'rate' AND id IS NOT NULL
            THEN coalesce(strftime(date AT TIME ZONE 'UTC', '%Y-%m-%d'), '') END AS date_text
FROM board LEFT JOIN latest USING (instrument)
WHERE id IS NOT NULL OR section IN ('grains', 'commodities')
"""

DASHBOARD_HEADERS_SQL = f"""
WITH {LATEST_QUOTES_CTE},
items AS (
    SELECT *, row_number() OVER (ORDER BY display_rank, instrument) AS place,
           row_number() OVER (PARTITION BY section, unit_name ORDER BY display_rank, instrument)
               AS mention
    FROM board LEFT JOIN latest USING (instrument)
)
SELECT section, arg_min(section_title, place) AS title, count(id) AS n_present,
       count(id) = 0 AND section NOT IN ('grains', 'commodities') AS no_data,
       CASE WHEN section <> 'interest_rate' THEN
           coalesce(strftime(arg_min(date, place) AT TIME ZONE 'UTC', '%Y-%m-%d'), '')
       END AS date_text,
       CASE WHEN bool_or(family = 'fx') THEN coalesce(
           string_agg(unit_name, ', ' ORDER BY place) FILTER (unit_name <> '' AND mention = 1), '')
       END AS units
FROM items GROUP BY section
"""

FORMAT_QUOTE_HISTORY_SQL = f"""
SELECT id, coalesce(label, instrument) AS label,
       coalesce(strftime(date AT TIME ZONE 'UTC', '%Y-%m-%d'), '') AS date_text,
       {_formatted_prices_sql("true")}, volume, rate
FROM stored_quotes LEFT JOIN board USING (instrument)
"""
