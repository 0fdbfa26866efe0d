"""Intraday aggregations: hourly OHLC bars and sessionization of feed activity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, unix_micros

from quoteloom.functions.utc import time_bucket_index, utc_hour

# An inactivity gap longer than this ends a session.
SESSION_GAP_SECONDS = 30 * 60


def hourly_bars(values_df: DataFrame) -> DataFrame:
    """Aggregate ``value`` into OHLC bars per instrument and UTC hour. Supports streaming input."""
    return values_df.groupBy("instrument", utc_hour("date").alias("hour_start")).agg(
        expr("min(struct(date, id, value)).value AS open"),
        expr("max(value) AS high"),
        expr("min(value) AS low"),
        expr("max(struct(date, id, value)).value AS close"),
        expr("count(*) AS n"),
    )


def compute_active_spans(quotes_df: DataFrame) -> DataFrame:
    """Pre-aggregate dated quotes into spans ``first_date, last_date, n``, each within one session.

    A time bucket as long as the session gap cannot contain a session boundary. Grouping by bucket
    bounds the number of spans by the time range, whereas ``session_window`` would sort all rows of
    a hot instrument in one task.
    """
    return (
        quotes_df.filter("date IS NOT NULL")
        .groupBy(
            "instrument", time_bucket_index("date", SESSION_GAP_SECONDS).alias("slot")
        )
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").alias("n"),
        )
        .drop("slot")
    )


def stitch_sessions(spans: DataFrame) -> DataFrame:
    """Merge spans, or existing sessions, that overlap or are at most the session gap apart."""
    window = Window.partitionBy("instrument").orderBy("first_date", "last_date")
    prev_max_end = F.max("last_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = unix_micros("first_date") - unix_micros(prev_max_end)
    return (
        spans.withColumn("after_pause", gap_micros > SESSION_GAP_SECONDS * 1_000_000)
        .withColumn("session", count_if("after_pause").over(window))
        .groupBy("instrument", "session")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("n").alias("n"),
        )
        .drop("session")
    )
