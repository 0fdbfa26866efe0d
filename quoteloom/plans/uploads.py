"""Export jobs for the operational databases: JSON documents and PostgreSQL load scripts.

These jobs never connect to a database. They write files for each database's native loader, so loads
can run asynchronously and be retried after a failure.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quoteloom.operators import documents
from quoteloom.operators.latest import newest
from quoteloom.plans.recent_analysis import SCAN_FAMILY_SQL
from quoteloom.plans.shared_sql import TRUNCATE_TO_MILLIS_SQL
from quoteloom.session import side_by_side
from quoteloom.sources import families
from quoteloom.sources.board import read_board
from quoteloom.sources.copy_dump import CopyDump
from quoteloom.sources.copy_scripts import (
    create_statement,
    delete_statements,
    write_copy_blocks,
)
from quoteloom.sources.document_export import read_export, write_export
from quoteloom.sources.files import Location
from quoteloom.sources.scratch import create_scratch_folder
from quoteloom.sources.tables import empty_table, read_quotes, get_table_schema
from quoteloom.streaming.arrivals import MicroBatch, process_new_files

_UPLOAD_SCHEMA = (
    "upload int, section string, month_start date, n_rows bigint, value_sum double"
)


def export_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the board instruments' quotes for the document store, and read them back.

    Each collection is a folder of canonical Extended JSON lines under ``export``. Null fields are
    omitted and timestamps are truncated to the store's millisecond precision. The export is
    otherwise lossless.
    """
    output_dir = output_dir or create_scratch_folder(spark)
    quotes_df = read_board(spark, data_dir).keep(read_quotes(spark, data_dir))
    write_export(documents.serialize_documents(quotes_df), output_dir)
    exported_df = documents.validate_documents(read_export(spark, output_dir))
    return exported_df.select(*documents.QUOTE_COLUMNS)


def export_family_dump(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the six family tables as full-load scripts for an empty database, and read them back.

    In the ``dump.sql`` folder, ``prepare.sql`` creates the tables. The files under ``rows``
    populate them and can be loaded in any order.
    """
    folder = f"{output_dir or create_scratch_folder(spark)}/dump.sql"
    sections = families.family_sections(spark, data_dir)
    tables = {
        section: families.read_family(spark, data_dir, section) for section in sections
    }
    Location(spark, folder).publish_folder(partial(_write_scripts, spark, tables, {}))
    dump = CopyDump(spark, folder)
    return families.union_families(
        {s: dump.read(s, get_table_schema(f"wide_{s}")) for s in sections}
    )


def upload_changed_months(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write incremental load scripts for the months changed by refreshes.

    Consumes the data folder's ``family_changes`` change log. Each batch of new entries produces a
    folder under ``uploads``: ``prepare.sql`` deletes the changed months, and the files under
    ``rows`` reload their current contents. Apply the folders in name order, one transaction each;
    applying a folder is idempotent. Nothing is written if there are no new changes. An output
    folder must be used with only one data folder.

    Returns the months of all uploads so far, each with the row count and value sum expected in the
    database after the load.
    """
    uploads_dir = f"{output_dir or create_scratch_folder(spark)}/uploads"

    def write_upload(
        batch: MicroBatch, months: dict[str, list[date]], staging_dir: str
    ) -> None:
        tables = {
            name: _read_months(spark, data_dir, name, dates)
            for name, dates in months.items()
        }
        _write_scripts(spark, tables, months, staging_dir)
        totals_df = newest(
            batch.rows, ["section", "month_start"], ["run"], ["n_rows", "value_sum"]
        )
        totals_df = totals_df.selectExpr(f"{batch.batch_id} AS upload", "*")
        totals_df.coalesce(1).write.parquet(f"{staging_dir}/months")

    def process_batch(batch: MicroBatch) -> None:
        # Safe to collect: there is at most one row per section and month.
        changes = batch.rows.select("section", "month_start").distinct().collect()
        months = {}
        for section, month in sorted(changes):
            months.setdefault(section, []).append(month)
        if months:
            folder = Location(spark, f"{uploads_dir}/{batch.batch_id:012d}")
            folder.publish_folder(partial(write_upload, batch, months))

    process_new_files(
        spark, data_dir, ["family_changes"], f"{uploads_dir}/_taken_up", process_batch
    )
    if not Location(spark, uploads_dir).last_name("[0-9]*"):
        return empty_table(spark, _UPLOAD_SCHEMA)
    return spark.read.schema(_UPLOAD_SCHEMA).parquet(f"{uploads_dir}/[0-9]*/months")


def _read_months(
    spark: SparkSession, data_dir: str, section: str, months: list[date]
) -> DataFrame:
    """Read the given month partitions, skipping emptied ones, which no longer have a folder."""
    table = families.get_family_table(spark, data_dir, section)
    return table.read_months(sorted(set(table.months()) & set(map(str, months))))


def _write_scripts(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    replaced: dict[str, list[date]],
    folder: str,
) -> None:
    statements = [create_statement(name, df.schema) for name, df in tables.items()]
    statements += [
        delete_statements(name, "date", months) for name, months in replaced.items()
    ]
    Location(spark, f"{folder}/prepare.sql").publish_text("".join(statements))
    writes = (
        partial(write_copy_blocks, tables[t], t, f"{folder}/rows/{t}") for t in tables
    )
    side_by_side(spark, *writes)


EXPORT_DOCUMENTS_SQL = f"""
SELECT {TRUNCATE_TO_MILLIS_SQL} FROM stored_quotes WHERE instrument IN (SELECT instrument FROM board)
"""

EXPORT_FAMILY_DUMP_SQL = SCAN_FAMILY_SQL
