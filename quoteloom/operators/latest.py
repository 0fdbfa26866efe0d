"""Select the latest rows: one per key, the last N per key, or the tail of a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    desc_nulls_first,
    expr,
    isnotnull,
    row_number,
)

from quoteloom.catalog import QUOTE_FIELDS, QUOTE_ORDER
from quoteloom.functions.numbers import mask_field_by_family


def newest(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    fields: Sequence[str] | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Return the latest row per key by ``order`` (nulls lowest), optionally limited to ``fields``.

    Uses an aggregate rather than a window: partial aggregation reduces each key to one row per task
    before the shuffle, so hot keys cause no skew. ``aggregates`` are computed over all of a key's
    rows and added as columns. Tasks sort by ``keys``, which is fastest with a time column first
    because files are written in time order.
    """
    value_columns = [
        name
        for name in fields or frame.columns
        if name not in (*keys, *order, *aggregates)
    ]
    columns_sql = ", ".join(f"`{name}`" for name in (*order, *value_columns))
    latest_row = expr(f"max(struct({columns_sql})) AS winner")
    return (
        frame.groupBy(*keys)
        .agg(latest_row, *(column.alias(name) for name, column in aggregates.items()))
        .select(*keys, "winner.*", *aggregates)
    )


def latest_quotes(
    quotes: DataFrame, fields: Sequence[str] = QUOTE_FIELDS, **aggregates: Column
) -> DataFrame:
    """Return each instrument's latest quote by date (nulls lowest), breaking ties by highest id."""
    return newest(quotes, ["instrument"], QUOTE_ORDER, fields, **aggregates)


def join_latest_quotes(listing: DataFrame, latest: DataFrame) -> DataFrame:
    """Left join ``listing`` to the ``latest`` quotes, masking fields outside each row's ``family``.

    Instruments without quotes are kept, with ``present`` set to false.
    """
    joined = listing.join(
        latest.selectExpr("*", "true AS present"), "instrument", "left"
    )
    masked_fields = {field: mask_field_by_family(field) for field in QUOTE_FIELDS}
    return joined.withColumns({**masked_fields, "present": isnotnull("present")})


def last_n_rows_per_key(
    frame: DataFrame, key: str, order: Sequence[str], count: int
) -> DataFrame:
    """Return the last ``count`` rows per key, numbered from 0 in ``pos``; nulls sort first.

    Spark pushes the rank filter down below the shuffle, so each task shuffles at most ``count``
    rows of a hot key.
    """
    key_window = Window.partitionBy(key)
    recency_rank = row_number().over(key_window.orderBy(*map(desc, order)))
    return (
        frame.withColumn("age", recency_rank)
        .filter(col("age") <= count)
        .withColumn("pos", F.max("age").over(key_window) - col("age"))
        .drop("age")
    )


def tail(table: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` rows of a family table, oldest first.

    As in PostgreSQL, null dates sort as the latest. The remaining columns break ties.
    """
    order = ["date", *(name for name in table.columns if name != "date")]
    newest_first = table.orderBy(*map(desc_nulls_first, order))
    return newest_first.limit(count).orderBy(*map(asc_nulls_last, order))
