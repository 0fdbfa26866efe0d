"""Read and write document store exports: Extended JSON lines, a file or directory per collection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    replace,
    substr,
    try_url_decode,
    when,
)

from quoteloom.sources.files import Location

# Prefix of a collection's partition directory. Spark percent-encodes the value that follows.
_FOLDER_PREFIX = "collection="


def read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a ``file, collection, line`` row for every line under the ``export`` directory.

    A collection is either an optionally compressed ``<name>.json`` file, or a directory named
    ``<name>`` or ``collection=<name>``.
    """
    file_path = col("_metadata.file_path")
    name = _unescape_path_name(
        regexp_extract(file_path, r".*/export/([^/]+?)(\.jsonl?(\.\w+)?$|/|$)", 1)
    )
    partition_value = _unescape_path_name(substr(name, lit(1 + len(_FOLDER_PREFIX))))
    return spark.read.text(
        f"{data_dir}/export", lineSep="\n", recursiveFileLookup=True
    ).select(
        file_path.alias("file"),
        when(name.startswith(_FOLDER_PREFIX), partition_value)
        .otherwise(name)
        .alias("collection"),
        col("value").alias("line"),
    )


def write_export(lines_df: DataFrame, output_dir: str) -> None:
    """Write ``collection, line`` rows to ``export``; a large collection spans multiple files."""
    writer = lines_df.select("collection", "line").write.partitionBy("collection")
    Location(lines_df.sparkSession, f"{output_dir}/export").publish_folder(writer.text)


def _unescape_path_name(name: Column) -> Column:
    return coalesce(try_url_decode(replace(name, lit("+"), lit("%2B"))), name)
