"""Helpers for building and checking small synthetic test corpora."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

COMMON_WORDS = (
    "the of and a to in is that it was for on are as with his they at be this from have or by one "
    "had not but what all were when we there can an your which their said if do will each about "
    "how up out them then she many some so these would other into has more her two like him see "
    "time could no make than first been its who now people my made over did down only way find "
    "use may water long little very after words called just where most know river market garden"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "ÄÖÜ İ Straße 漢字。 😀\x00 a\u00a0b",
    "<|endoftext|>",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row doc digest score label tags terms kept key size quality copies origin target batch "
    "fingerprint root node row_number group_salt start end position n_bytes token_ids content "
    "page original a.b"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random text from common words, deterministically for a given seed."""
    return " ".join(random.Random(seed).choices(COMMON_WORDS, k=n_words))


def table(
    spark: SparkSession, rows: Iterable[Sequence], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame from rows with the given column names and Arrow types."""
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(column_types)))


def corpus(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with extra columns that test for name collisions."""
    return with_conflicting_columns(
        table(spark, rows, doc_id=pa.int64(), text=pa.string())
    )


def create_labels_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a ``(doc_id, label)`` DataFrame."""
    return table(spark, rows, doc_id=pa.int64(), label=pa.int32())


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each of ``CONFLICTING_COLUMN_NAMES``, with its name as the value."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def count_rows_by(df: DataFrame, *columns: str) -> Counter:
    """Count the rows for each combination of values in the given columns."""
    return Counter(map(tuple, df.select(*columns).collect()))


def preserves_conflicting_columns(df: DataFrame) -> bool:
    """Return whether the columns added by ``with_conflicting_columns`` are unchanged."""
    return all(
        row[name] == name for row in df.collect() for name in CONFLICTING_COLUMN_NAMES
    )


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its component by propagating labels until convergence."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
