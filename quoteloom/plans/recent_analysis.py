"""Previews of all six family tables, and analysis of the latest 30 currency and commodity rows.

Currency rates and commodity prices are each limited to their latest 30 rows *before* they are
joined, so the result contains only dates that are recent in both.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from quoteloom.catalog import CURRENCIES, SECTION_COLUMNS
from quoteloom.operators.charts import line_series
from quoteloom.operators.correlation import correlation_cells, correlation_matrix
from quoteloom.operators.joins import merge
from quoteloom.plans import shared_sql
from quoteloom.sources import families
from quoteloom.sources.scratch import materialize, create_scratch_folder
from quoteloom.sources.tables import write_table, write_tables

TAIL_ROWS = 5
RECENT_ROWS = 30
COMMODITIES = SECTION_COLUMNS["commodities"]
SERIES = (*CURRENCIES, *COMMODITIES)


def scan_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all six family tables with their declared schemas and union them."""
    sections = families.family_sections(spark, data_dir)
    tables = {
        section: families.read_family(spark, data_dir, section) for section in sections
    }
    return families.union_families(tables)


def tail_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest five rows of each family table as a quick freshness check.

    An unreadable table does not fail the job; it yields a single row with ``error`` set.
    """
    read_tail = partial(families.read_tail, spark, data_dir, count=TAIL_ROWS)
    return families.read_families(spark, data_dir, read_tail)


def recent_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full analysis, reading each table once, and return the heat map cells.

    Writes ``recent_heat_map``, ``recent_correlation`` and ``recent_lines``.
    """
    prefix = f"{output_dir or create_scratch_folder(spark)}/recent"
    rates = materialize(last30_fx(spark, data_dir))
    prices = materialize(last30_commodities(spark, data_dir))
    cells = write_table(
        correlation_cells(_merge_on_date(rates, prices), SERIES), f"{prefix}_heat_map"
    )
    write_tables(
        spark,
        {
            f"{prefix}_correlation": correlation_matrix(cells, SERIES),
            f"{prefix}_lines": _lines(rates, prices),
        },
    )
    return cells


def last30_fx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 30 rows of currency rates, oldest first."""
    section = families.currency_section(spark, data_dir)
    return families.read_tail(spark, data_dir, section, RECENT_ROWS)


def last30_commodities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 30 rows of commodity prices, oldest first."""
    return families.read_tail(spark, data_dir, "commodities", RECENT_ROWS)


def merge_last30(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the recent currency rates and commodity prices on date, oldest first.

    The join is null-safe: rows with null dates match each other and sort last.
    """
    merged = _merge_on_date(
        last30_fx(spark, data_dir), last30_commodities(spark, data_dir)
    )
    return merged.orderBy(*map(asc_nulls_last, ("date", *SERIES)))


def corr_matrix_last30(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pearson correlation matrix of the recent currency rates and commodity prices."""
    return correlation_matrix(
        correlation_cells(merge_last30(spark, data_dir), SERIES), SERIES
    )


def series_last30(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line chart series for the recent currency rates and commodity prices."""
    return _lines(last30_fx(spark, data_dir), last30_commodities(spark, data_dir))


def _merge_on_date(rates: DataFrame, prices: DataFrame) -> DataFrame:
    return merge(rates, prices, ["date"], spread_hot_keys=False)


def _lines(rates: DataFrame, prices: DataFrame) -> DataFrame:
    return line_series(rates, CURRENCIES).union(line_series(prices, COMMODITIES))


def _tail_sql(table: str, rows: int) -> str:
    return f"SELECT * FROM {table} ORDER BY ALL DESC NULLS FIRST LIMIT {rows}"


SCAN_FAMILY_SQL = shared_sql.SET_CURRENCY_SECTION_SQL + " UNION ALL BY NAME ".join(
    f"SELECT {name} AS section, * FROM {table}"
    for name, table, _ in shared_sql.FAMILY_TABLES
)

TAIL_FAMILIES_SQL = shared_sql.SET_CURRENCY_SECTION_SQL + " UNION ALL BY NAME ".join(
    f"SELECT {name} AS section, NULL::VARCHAR AS error, * FROM ({_tail_sql(table, 5)})"
    for name, table, _ in shared_sql.FAMILY_TABLES
)

LAST30_FX_SQL = shared_sql.SET_CURRENCY_SECTION_SQL + _tail_sql(
    shared_sql.CURRENCY_TABLE, 30
)

LAST30_COMMODITIES_SQL = _tail_sql("wide_commodities", 30)

_WITH_RECENT = f"""{shared_sql.SET_CURRENCY_SECTION_SQL}
WITH rates AS ({_tail_sql(shared_sql.CURRENCY_TABLE, 30)}), prices AS ({LAST30_COMMODITIES_SQL}),
merged AS (
    SELECT rates.*, prices.* EXCLUDE date
    FROM rates JOIN prices ON rates.date IS NOT DISTINCT FROM prices.date
)"""

MERGE_LAST30_SQL = f"{_WITH_RECENT} SELECT * FROM merged"

CORR_MATRIX_LAST30_SQL = (
    f"{_WITH_RECENT} {shared_sql.correlation_matrix_sql('merged', SERIES)}"
)

SERIES_LAST30_SQL = f"""
{_WITH_RECENT} {shared_sql.line_series_sql("rates", CURRENCIES)}
UNION ALL {shared_sql.line_series_sql("prices", COMMODITIES)}
"""
