"""Small monthly summaries of a family table, refreshed incrementally from the changed months.

Alongside its rows, a summary stores a digest of each month's source files. Both are published
atomically, so an interrupted run leaves either the old summary or the new one. Files are listed
before they are read, so a month that is replaced in between is simply reprocessed on the next run.
"""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, expr, xxhash64

from quoteloom.functions.utc import utc_month
from quoteloom.sources.families import get_family_table
from quoteloom.sources.files import Location
from quoteloom.sources.tables import locate_table, read_table

_DIGESTS_FILE = "_digests.json"
_MONTH_FROM_PATH_SQL = "regexp_extract(path, '.*/month=([^/.]+)', 1)"
_UNPARTITIONED_LABEL_SQL = "'all'"


def summarize_months(
    spark: SparkSession,
    data_dir: str,
    section: str,
    summarize: Callable[[DataFrame], DataFrame],
    path: str,
) -> DataFrame:
    """Incrementally refresh the summary at ``path`` from a section's family table, and return it.

    ``summarize`` receives the rows with a non-null date, plus a ``month_start`` column, and must
    aggregate each month independently into a few rows. Always use the same function for a given
    ``path``. If no source file has changed, none is opened and nothing is written. A table that is
    not partitioned by month is fully recomputed on any change.
    """
    target = Location(spark, path)
    table = get_family_table(spark, data_dir, section)
    target.install_successor()
    digests_file = Location(spark, f"{path}/{_DIGESTS_FILE}")
    stored_digests = (
        json.loads(digests_file.read_text()) if digests_file.exists() else None
    )

    if months := table.months():
        digests = _file_digests(spark, table.paths_of(months), _MONTH_FROM_PATH_SQL)
        unchanged_months = {
            month for month, _ in digests.items() & (stored_digests or {}).items()
        }
        changed_df = table.read_months(
            month for month in months if month not in unchanged_months
        )
    else:
        paths, _ = locate_table(spark, data_dir, f"wide_{section}") or ([], None)
        digests, unchanged_months = (
            _file_digests(spark, paths, _UNPARTITIONED_LABEL_SQL),
            set(),
        )
        changed_df = read_table(spark, data_dir, f"wide_{section}")

    summary_df = summarize(
        changed_df.filter("date IS NOT NULL").withColumn(
            "month_start", utc_month("date")
        )
    )
    reader = spark.read.schema(summary_df.schema)

    def write_summary(staging_path: str) -> None:
        unchanged_df = reader.parquet(path) if unchanged_months else summary_df.limit(0)
        unchanged_df = unchanged_df.filter(
            col("month_start").cast("string").isin(unchanged_months)
        )
        summary_df.union(unchanged_df).repartition(1).write.parquet(staging_path)
        Location(spark, f"{staging_path}/{_DIGESTS_FILE}").publish_text(
            json.dumps(digests)
        )

    if digests != stored_digests:
        target.publish_folder(write_summary)
    return reader.parquet(path)


def _file_digests(
    spark: SparkSession, paths: list[str], partition_expr: str
) -> dict[str, int]:
    """Hash the file paths, sizes and modification times for each value of ``partition_expr``."""
    if not paths:
        return {}
    files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return dict(files_df.groupBy(expr(partition_expr)).agg(digest).collect())
