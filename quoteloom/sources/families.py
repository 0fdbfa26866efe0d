"""Read and write the wide family tables: a date plus one column per instrument in a section."""

from collections.abc import Callable
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quoteloom.catalog import SECTION_COLUMNS, get_family_columns
from quoteloom.functions.utc import utc_month
from quoteloom.operators.latest import tail
from quoteloom.session import side_by_side
from quoteloom.settings import ROWS_PER_WRITER
from quoteloom.sources.board import read_board
from quoteloom.sources.buckets import choose_bucket_count
from quoteloom.sources.monthly import NULL_PARTITION, Layout, MonthlyTable
from quoteloom.sources.newest_rows import read_newest_rows
from quoteloom.sources.scratch import materialize
from quoteloom.sources.tables import empty_table, read_table, get_table_schema


def currency_section(spark: SparkSession, data_dir: str) -> str:
    """Return the name of the currency section, as defined by the data directory's board."""
    return read_board(spark, data_dir).currency_section


def family_sections(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the names of the six sections, in display order."""
    return [currency_section(spark, data_dir), *SECTION_COLUMNS]


def get_family_table(spark: SparkSession, data_dir: str, section: str) -> MonthlyTable:
    """Return a handle to the files of a section's family table."""
    return MonthlyTable(spark, data_dir, f"wide_{section}", get_family_columns(section))


def read_family(
    spark: SparkSession, data_dir: str, section: str, since: Column | None = None
) -> DataFrame:
    """Read a section's family table, optionally from the constant timestamp ``since`` onward."""
    table = get_family_table(spark, data_dir, section)
    if months := table.months():
        df = (
            table.read_months(months)
            if since is None
            else table.read_since(utc_month(since))
        )
    else:
        df = read_table(spark, data_dir, f"wide_{section}")
    return df if since is None else df.filter(col("date") >= since)


def read_newest_part(spark: SparkSession, data_dir: str, section: str) -> DataFrame:
    """Read a minimal subset of a family table that is guaranteed to contain its latest date."""
    table = get_family_table(spark, data_dir, section)
    if non_null_months := [
        month for month in table.months() if month != NULL_PARTITION
    ]:
        return table.read_since(lit(non_null_months[-1]).cast("date"))
    return read_newest_rows(spark, data_dir, f"wide_{section}", 1)


def read_tail(
    spark: SparkSession, data_dir: str, section: str, count: int
) -> DataFrame:
    """Return the latest ``count`` rows of a family table, oldest first; null dates rank as latest.

    A table partitioned by month is scanned backward from its last partition until enough rows are
    found. Any other table is searched starting with its most recently added files.
    """
    table = get_family_table(spark, data_dir, section)
    months = table.months()
    scanned_months = []
    remaining = count
    if not months:
        return tail(read_newest_rows(spark, data_dir, f"wide_{section}", count), count)
    while months and remaining:
        scanned_months.append(months.pop())
        remaining -= len(
            table.read_months(scanned_months[-1:]).select().take(remaining)
        )
    return tail(table.read_months(scanned_months), count)


def read_families(
    spark: SparkSession, data_dir: str, read_section: Callable[[str], DataFrame]
) -> DataFrame:
    """Call ``read_section`` for each section and union the results.

    Sections are materialized independently, so a missing or corrupt table does not fail the others.
    A failed section is reported as a single row with the message in ``error``.
    """

    def try_read_section(section: str) -> DataFrame:
        try:
            df = materialize(read_section(section))
        except (FileNotFoundError, PySparkException, Py4JJavaError) as error:
            error_df = spark.range(1).select(lit(_error_summary(error)).alias("error"))
            empty_df = empty_table(spark, get_table_schema(f"wide_{section}"))
            return error_df.unionByName(empty_df, allowMissingColumns=True)
        return df.selectExpr("string(NULL) AS error", "*")

    sections = family_sections(spark, data_dir)
    section_dfs = side_by_side(
        spark, *(partial(try_read_section, section) for section in sections)
    )
    return union_families(dict(zip(sections, section_dfs, strict=True)))


def write_families(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    output_dir: str,
    rows: int,
    dates_repeat: bool = False,
) -> dict[str, DataFrame]:
    """Write family tables to the paths ``read_family`` expects, and return the written data.

    All tables share a bucket count, sized for up to ``rows`` rows, so any two can be joined without
    a shuffle. Set ``dates_repeat`` for tables read from files, which may contain any number of
    duplicate rows.
    """
    num_buckets = choose_bucket_count(spark, rows)
    num_splits = rows // ROWS_PER_WRITER.get(spark) + 1 if dates_repeat else 1

    def write_section(section: str, df: DataFrame) -> DataFrame:
        table = MonthlyTable(spark, output_dir, f"wide_{section}", df.columns[1:])
        layout = Layout(df.columns[1:], num_buckets)
        table.location.publish_folder(partial(layout.write, df, shares=num_splits))
        return table.read_months(table.months())

    written_dfs = side_by_side(
        spark, *(partial(write_section, *item) for item in tables.items())
    )
    return dict(zip(tables, written_dfs, strict=True))


def union_families(tables: dict[str, DataFrame]) -> DataFrame:
    """Union family tables by name, adding a ``section`` column; missing columns are null."""
    labelled_dfs = (
        df.select(lit(name).alias("section"), "*") for name, df in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def _error_summary(error: Exception) -> str:
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.splitlines()[0]
