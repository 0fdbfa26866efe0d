"""Read directly from the operational databases, for ingestion or for in-place analysis.

The connectors are not bundled with Spark: add the database's JDBC driver, or the MongoDB Spark
connector, to the classpath. URLs and credentials come from the caller and are never persisted.
"""

from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from quoteloom.catalog import SECTION_COLUMNS
from quoteloom.sources.board import Board
from quoteloom.sources.collections import union_collections, document_schema


def read_family_from_jdbc(
    spark: SparkSession,
    section: str,
    options: dict[str, str],
    date_range: tuple[date, date],
    num_partitions: int = 8,
) -> DataFrame:
    """Read the relational table named after a section, with the same schema as ``read_family``.

    ``options`` are Spark JDBC options, such as ``url`` and ``user``. ``date_range`` only sets the
    partition bounds for the parallel read; rows outside it or with a null date are still read.
    Dates without a time zone are interpreted in the session time zone.
    """
    default_options = {
        "dbtable": section,
        "partitionColumn": "date",
        "lowerBound": date_range[0].isoformat(),
        "upperBound": date_range[1].isoformat(),
        "numPartitions": str(num_partitions),
    }
    value_exprs = (f"double({name}) AS {name}" for name in SECTION_COLUMNS[section])
    df = spark.read.load(format="jdbc", **default_options | options)
    return df.selectExpr("timestamp(date) AS date", *value_exprs)


def read_collections_from_mongodb(
    spark: SparkSession, board: Board, options: dict[str, str]
) -> DataFrame:
    """Read the board instruments' collections, with the same schema as ``read_collections``.

    ``options`` are MongoDB connector options, such as ``connection.uri`` and ``database``.
    """

    def read_collection(entry: Row) -> DataFrame:
        schema = document_schema(entry).replace("id string", "_id string", 1)
        documents_df = spark.read.load(
            format="mongodb", schema=schema, collection=entry.instrument, **options
        )
        source_columns = {
            "instrument": lit(entry.instrument),
            "family": lit(entry.family),
        }
        return documents_df.withColumnRenamed("_id", "id").withColumns(source_columns)

    return union_collections(spark, map(read_collection, board.entries))
