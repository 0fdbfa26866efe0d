"""Bounded sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, crc32, sha2, struct, xxhash64

from quoteloom.llm.corpus import text_or_empty


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether ``crc32(string(doc_id)) % num_folds`` equals ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return at most ``max_rows`` documents, with all their columns plus a ``label`` of 0 or 1.

    ``labels`` has the columns ``doc_id, label``; ``docs`` must not already have a ``label`` column.
    Sampling uses a hash of the id, so it is deterministic. Null labels and labels with no matching
    document are ignored. Documents are deduplicated by text and take the majority label, with ties
    resolved to 1.
    """
    sampled_labels = (
        labels.filter("label IS NOT NULL")
        .groupBy("doc_id")
        .agg(avg((col("label").cast("double") > 0).cast("int")).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    doc_structs = docs.withColumn("text", text_or_empty()).select(
        "doc_id", struct("*").alias("row")
    )
    return (
        doc_structs.join(broadcast(sampled_labels), "doc_id")
        .groupBy(sha2("row.text", 256))
        .agg(
            F.min("row").alias("row"), (avg("label") >= 0.5).cast("int").alias("label")
        )
        .select("row.*", "label")
    )
