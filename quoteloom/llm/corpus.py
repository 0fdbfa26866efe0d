"""Helpers for reading corpus tables, identifying rows, and applying keep/drop decisions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from quoteloom.operators.groups import broadcast_if_small
from quoteloom.sources.scratch import materialize
from quoteloom.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, such as ``documents``, with all its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def text_bytes(column: str = "text") -> Column:
    """Return ``text_or_empty`` as UTF-8 bytes, preserving the column name and invalid sequences."""
    return text_or_empty(column).cast("binary").alias(column)


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` as ``text``, with invalid UTF-8 sequences replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty()).alias("text")


def identity() -> Column:
    """Return the ``doc`` key: the ID plus a hash that distinguishes texts with the same ID.

    The struct itself is never null, so it is a null-safe join key: two null IDs compare equal.
    """
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash")).alias("doc")


def with_row_numbers(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame with a unique ``row_number`` that is stable across retries."""
    return materialize(df.withColumn("row_number", monotonically_increasing_id()))


def filter_by_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter ``docs`` by the ``doc, kept`` rows in ``decisions``, preserving all columns.

    Rows with the same ID and text are deduplicated to one if only some of them are marked as kept.
    Texts are not shuffled as long as the keys of the dropped rows are small enough to broadcast.
    """
    dropped_keys = materialize(
        decisions.groupBy("doc")
        .agg(bool_or("kept").alias("once"), bool_and("kept").alias("always"))
        .filter("NOT always")
    )
    keyed_docs = docs.select(identity(), struct("*").alias("row"))
    kept_docs = keyed_docs.join(broadcast_if_small(dropped_keys), "doc", "left_anti")
    duplicate_keys = dropped_keys.filter("once")
    if count := duplicate_keys.count():
        duplicates = keyed_docs.join(
            broadcast_if_small(duplicate_keys, count), "doc", "left_semi"
        )
        kept_docs = kept_docs.union(duplicates.dropDuplicates(["doc"]))
    return kept_docs.select("row.*")
