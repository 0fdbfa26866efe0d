"""Document dumps in JSON Lines, with one ``instrument=<name>`` partition per board instrument."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from quoteloom.functions.utc import JSON_TIMESTAMP_OPTIONS
from quoteloom.sources.board import Board
from quoteloom.sources.files import Location
from quoteloom.sources.tables import empty_table

# Document schemas per record family, plus an override for the one collection with an extra field.
_PRICE_SCHEMA = (
    "id string, date timestamp, close double, open double, high double, low double"
)
_RATE_SCHEMA = (
    "id string, date timestamp, rate double, type string, country string, source string"
)
FAMILY_SCHEMAS = {
    "ohlcv": f"{_PRICE_SCHEMA}, volume double",
    "ohlc": _PRICE_SCHEMA,
    "fx": "id string, date timestamp, rate double, unit_name string",
    "rate": _RATE_SCHEMA,
}
INSTRUMENT_SCHEMAS = {"US_FED_RATE": f"{_RATE_SCHEMA}, series_id string"}

TABLE_SCHEMA = (
    "id string, instrument string, family string, date timestamp, close double, open double, "
    "high double, low double, volume double, rate double, unit_name string, type string, "
    "country string, source string, series_id string"
)


def write_collections(quotes_df: DataFrame, board: Board, path: str) -> None:
    """Write the board instruments' quotes. Documents omit null fields and the instrument name."""
    writer = board.keep(quotes_df).write.options(
        **JSON_TIMESTAMP_OPTIONS, ignoreNullFields=True
    )
    Location(quotes_df.sparkSession, path).publish_folder(
        writer.partitionBy("instrument").json
    )


def read_collections(spark: SparkSession, board: Board, path: str) -> DataFrame:
    """Read a dump into one DataFrame, applying each collection's schema and skipping missing ones.

    Collections with the same family and schema share a scan, which is pruned to their partitions.
    """
    scan_groups: dict[tuple[str, str], list[str]] = {}
    for entry in board.entries:
        scan_groups.setdefault((entry.family, document_schema(entry)), []).append(
            entry.instrument
        )
    dfs = (
        spark.read.json(path, schema=f"{schema}, instrument string")
        .filter(col("instrument").isin(instruments))
        .withColumn("family", lit(family))
        for (family, schema), instruments in scan_groups.items()
    )
    return union_collections(spark, dfs)


def document_schema(entry: Row) -> str:
    """Return the document schema for a board instrument's collection."""
    return INSTRUMENT_SCHEMAS.get(entry.instrument) or FAMILY_SCHEMAS[entry.family]


def union_collections(spark: SparkSession, dfs: Iterable[DataFrame]) -> DataFrame:
    """Union collections with different schemas by name, filling missing columns with null."""
    combined_df = empty_table(spark, TABLE_SCHEMA)
    for df in dfs:
        combined_df = combined_df.unionByName(df, allowMissingColumns=True)
    return combined_df
