"""Read and write Parquet folders that are bucketed and sorted by key for shuffle-free joins.

Spark gets bucketing metadata only from its catalog, so each folder is temporarily registered as an
external table. Dropping the table leaves the files intact, so no persistent metastore is needed.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod

from quoteloom.settings import BUCKET_ROWS, SHUFFLE_PARTITIONS
from quoteloom.sources.files import Location
from quoteloom.sources.scratch import create_scratch_folder

_MAX_BUCKETS = 1 << 16


def choose_bucket_count(spark: SparkSession, num_rows: int) -> int:
    """Return a power-of-two bucket count for a table with ``num_rows`` rows."""
    return min(
        1 << (max(num_rows - 1, 0) // BUCKET_ROWS.get(spark)).bit_length(), _MAX_BUCKETS
    )


def write_bucketed(
    df: DataFrame,
    path: str,
    key: str,
    num_buckets: int,
    partition_by: str,
    shares: int = 1,
) -> None:
    """Write a new bucketed folder. Each task writes one file per partition and bucket it holds.

    Spark sizes tasks by compressed bytes, so millions of duplicate rows can end up in one sort.
    With ``shares`` > 1, the data is instead range-partitioned into that many tasks with similar
    row counts. This samples ``df`` first, so its row order must be deterministic, as in a file scan.
    """
    spark = df.sparkSession
    bucketed_df = df.withColumn("bucket", pmod(F.hash(key), lit(num_buckets)))
    if shares > 1:
        indexed_df = bucketed_df.withColumn("place", monotonically_increasing_id())
        shuffled_df = indexed_df.repartitionByRange(
            shares, partition_by, "bucket", key, "place"
        )
    else:
        shuffled_df = bucketed_df.hint("rebalance", partition_by, "bucket")
    writer = (
        shuffled_df.drop("bucket", "place")
        .write.partitionBy(partition_by)
        .bucketBy(num_buckets, key)
    )
    with _temp_table_name(spark) as table:
        writer.sortBy(key).saveAsTable(
            table, "parquet", path=Location(spark, path).uri()
        )


def read_bucketed(
    spark: SparkSession, path: str, schema: str, key: str, num_buckets: int
) -> DataFrame:
    """Read a bucketed folder. ``schema`` includes the partition column, which is used for pruning."""
    location = Location(spark, path).uri().replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table:
        spark.sql(f"""
            CREATE EXTERNAL TABLE {table} ({schema}) USING parquet
            CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS LOCATION '{location}'
        """)
        return spark.table(table)


def materialize_in_buckets(df: DataFrame, key: str) -> DataFrame:
    """Materialize wide rows bucketed by ``key``, so later joins on it need not reshuffle them.

    Uses one bucket per shuffle partition. The key should not be skewed.
    """
    spark = df.sparkSession
    path = Location(spark, f"{create_scratch_folder(spark)}/rows").uri()
    num_buckets = min(SHUFFLE_PARTITIONS.get(spark), _MAX_BUCKETS)
    writer = (
        df.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    with _temp_table_name(spark) as table:
        writer.saveAsTable(table, "parquet", path=path, compression="zstd")
    return read_bucketed(spark, path, df.schema.toNullable().toDDL(), key, num_buckets)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table = f"quoteloom_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
