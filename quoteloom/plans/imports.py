"""Jobs that ingest operational database exports and optimize their layout for reporting."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quoteloom.operators import documents
from quoteloom.operators.calendar import lookback_cutoff
from quoteloom.operators.metrics import StatusCounts
from quoteloom.plans.recent_analysis import SCAN_FAMILY_SQL
from quoteloom.plans.year_analysis import YEAR_DAYS
from quoteloom.session import side_by_side
from quoteloom.sources import families
from quoteloom.sources.copy_dump import CopyDump
from quoteloom.sources.document_export import read_export
from quoteloom.sources.scratch import cached, create_scratch_folder
from quoteloom.sources.tables import get_table_schema, table_path, write_table

# Approximate minimum size of a family table row in a dump, used to estimate row counts.
_DUMPED_ROW_BYTES = 50


def import_document_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the document store's native export into typed quotes and return every line's status.

    Each collection under ``export`` is a file ``<name>.json`` or a directory ``<name>`` with one
    Extended JSON document per line. Writes ``stored_quotes.parquet``, ``rejected_documents`` and
    ``document_counts``. For documents with an invalid value, only the status and id are returned.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    counts = StatusCounts(spark, documents.DOCUMENT_STATUSES)
    with cached(
        documents.validate_documents(read_export(spark, data_dir))
    ) as validated:
        valid = (
            counts.watch(validated)
            .filter("status = 'ok'")
            .select(*documents.QUOTE_COLUMNS)
        )
        quotes = write_table(valid, table_path(output_dir, "stored_quotes"))
        invalid = validated.filter("status <> 'ok'").selectExpr(
            "file", "line", "status reason", "id"
        )
        rejected = write_table(invalid, f"{output_dir}/rejected_documents")
    write_table(counts.table(), f"{output_dir}/document_counts")
    return quotes.selectExpr("'ok' AS status", "*").unionByName(
        rejected.selectExpr("reason AS status", "id"), allowMissingColumns=True
    )


def import_family_dump(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the six family tables from the PostgreSQL dump ``dump.sql`` and return their union.

    The dump is a file or a directory of files, with one table named after each section. Writes
    ``wide_<section>.parquet``, partitioned by month and bucketed by date.
    """
    dump = CopyDump(spark, f"{data_dir}/dump.sql")
    sections = families.family_sections(spark, data_dir)
    tables = {
        section: dump.read(section, get_table_schema(f"wide_{section}"))
        for section in sections
    }
    estimated_rows = max(map(dump.size, sections)) // _DUMPED_ROW_BYTES
    output_dir = output_dir or create_scratch_folder(spark)
    written = families.write_families(
        spark, tables, output_dir, estimated_rows, dates_repeat=True
    )
    return families.union_families(written)


def trailing_window_of_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the last 365 days of exchange rates directly from ``dump.sql``, without importing it."""
    section = families.currency_section(spark, data_dir)
    dump = CopyDump(spark, f"{data_dir}/dump.sql")
    read_rates = partial(dump.read, section, get_table_schema(f"wide_{section}"))
    return read_rates(col("date") >= lookback_cutoff(read_rates(), YEAR_DAYS))


def arrange_family_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Partition the family tables by month, co-bucket them by date and return their union.

    The rows are unchanged. With this layout, queries for the latest rows scan only the most recent
    partitions, and joins shuffle only skewed dates.
    """
    sections = families.family_sections(spark, data_dir)
    tables = {
        section: families.read_family(spark, data_dir, section) for section in sections
    }
    max_rows = max(side_by_side(spark, *(table.count for table in tables.values())))
    output_dir = output_dir or create_scratch_folder(spark)
    written = families.write_families(
        spark, tables, output_dir, max_rows, dates_repeat=True
    )
    return families.union_families(written)


ARRANGE_FAMILY_TABLES_SQL = SCAN_FAMILY_SQL
