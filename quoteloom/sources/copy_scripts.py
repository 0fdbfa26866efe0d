"""Export tables in parallel as PostgreSQL ``psql`` scripts, without a database connection.

Each task writes one complete ``COPY`` block, so the files can be run sequentially in a single
transaction, or concurrently. ``CopyDump`` reads them back.
"""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    posexplode,
    replace,
    to_json,
    when,
)
from pyspark.sql.types import StructField, StructType

from quoteloom.operators.correlation import append_null_row

# Supported Spark types and their PostgreSQL equivalents.
_COLUMN_TYPES = {
    "bigint": "bigint",
    "boolean": "boolean",
    "date": "date",
    "double": "double precision",
    "int": "integer",
    "string": "text",
    "timestamp": "timestamptz",
}

# Escape sequences for the COPY text format. The backslash must be escaped first.
_ESCAPES = {"\\": "\\\\", "\n": "\\n", "\r": "\\r", "\t": "\\t"}

_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSx",
}

# Number of low bits that ``monotonically_increasing_id`` uses for the row index in a partition.
_ROW_BITS = 33


def write_copy_blocks(rows: DataFrame, table: str, folder: str) -> None:
    """Write scripts that load the rows into ``table`` to a new directory, without a shuffle.

    One empty block is always written, so an empty table still produces a ``COPY`` block.
    """
    header = f"COPY {_quote_identifier(table)} ({', '.join(map(_quote_identifier, rows.columns))}) FROM stdin;"
    cells = (coalesce(_format_cell(field), lit("\\N")) for field in rows.schema)
    lines_df = append_null_row(rows.select(concat_ws("\t", *cells).alias("line")))
    # Each partition's first row emits the header and end-of-data marker; a local sort orders them.
    block_lines = array(when(col("opens"), header), "line", when(col("opens"), "\\."))
    (
        lines_df.withColumn("opens", monotonically_increasing_id() % 2**_ROW_BITS == 0)
        .select(posexplode(block_lines).alias("place", "line"))
        .filter("line IS NOT NULL")
        .sortWithinPartitions("place")
        .drop("place")
        .write.option("maxRecordsPerFile", 0)
        .text(folder, compression="none")
    )


def create_statement(table: str, schema: StructType) -> str:
    """Return a ``CREATE TABLE IF NOT EXISTS`` statement for the given schema."""
    columns = ", ".join(
        f"{_quote_identifier(field.name)} {_column_type(field)}" for field in schema
    )
    return f"CREATE TABLE IF NOT EXISTS {_quote_identifier(table)} ({columns});\n"


def delete_statements(table: str, column: str, months: Iterable[date]) -> str:
    """Return one ``DELETE`` statement per UTC month, given the first day of each month."""

    def build_delete(month_start: date) -> str:
        bounds = (month_start, (month_start + timedelta(days=31)).replace(day=1))
        start, end = (f"'{day} 00:00:00+00'" for day in bounds)
        quoted_column = _quote_identifier(column)
        return f"DELETE FROM {_quote_identifier(table)} WHERE {quoted_column} >= {start} AND {quoted_column} < {end};\n"

    return "".join(map(build_delete, months))


def _format_cell(field: StructField) -> Column:
    value = col(f"`{field.name.replace('`', '``')}`")
    pg_type = _column_type(field)
    if pg_type == "timestamptz":
        json_array = to_json(array(value), _TIMESTAMP_OPTIONS)
        return when(value.isNotNull(), btrim(json_array, lit('["]')))
    if pg_type == "boolean":
        return value.cast("string").substr(1, 1)
    if pg_type == "text":
        for character, escaped in _ESCAPES.items():
            value = replace(value, lit(character), lit(escaped))
    return value.cast("string")


def _column_type(field: StructField) -> str:
    if (spark_type := field.dataType.simpleString()) not in _COLUMN_TYPES:
        raise TypeError(
            f"the column {field.name} has the type {spark_type}, which cannot be written"
        )
    return _COLUMN_TYPES[spark_type]


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'
