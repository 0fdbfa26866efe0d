"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. Each batch of documents is reduced to
one row per digest and sort-merge anti-joined with the index, and the new digests are appended. Only
the batch's digests are shuffled, never the texts or the index. No Python runs on the executors.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    struct,
    translate,
    unhex,
    when,
    xxhash64,
)

from quoteloom.llm.corpus import (
    identity,
    filter_by_decisions,
    text_or_empty,
    with_row_numbers,
)
from quoteloom.operators.groups import with_group_aggregates
from quoteloom.settings import SHUFFLE_PARTITIONS
from quoteloom.sources.files import Location
from quoteloom.sources.scratch import materialize


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII text uses ``lower``, which is equivalent and much faster."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


class DigestIndex:
    """An index from the SHA-256 of each text seen so far to the ID of the document kept for it.

    The index is stored in ``folder`` and persists across sessions. ``buckets`` and ``ignore_case``
    are fixed at creation; choose about one bucket per ten million expected texts. Concurrent
    writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int | None = None,
        ignore_case: bool = True,
    ):
        layout_file = Location(spark, f"{folder}/layout.json")
        if not layout_file.exists():
            buckets = buckets or SHUFFLE_PARTITIONS.get(spark)
            layout_file.publish_text(
                json.dumps({"buckets": buckets, "ignore_case": ignore_case})
            )
        self._spark = spark
        self._layout = json.loads(layout_file.read_text())
        self._files = Location(spark, f"{folder}/digests").make_folder()

    def read(self) -> DataFrame:
        """Return ``digest, keep_id, batch``, with one row per distinct text."""
        with self._as_table() as table:
            return self._spark.table(table)

    def unseen(self, entries: DataFrame) -> DataFrame:
        """Return entries not yet indexed. The input must be materialized and unique by ``digest``."""
        return self._merge_join(entries, "left_anti")

    def add(self, docs: DataFrame, batch_id: str | None = None) -> DataFrame:
        """Index documents and return ``doc_id, keep_id, group_size, kept, digest, doc`` per row.

        Texts indexed by an earlier batch are not kept. For a new text, the row with the largest ID
        is kept, with null IDs ranked last. Exactly one of any duplicate rows is kept. Null text is
        treated as empty, and long texts are hashed in full. ``group_size`` counts only rows in this
        batch. Extra columns are ignored, and an empty batch returns and adds no rows.

        This is idempotent: rerunning a batch, for example after a failure, appends only the missing
        digests and returns the same result. ``batch_id`` defaults to a fingerprint of the batch's
        IDs and texts.
        """
        text = (
            lower_ascii(text_or_empty())
            if self._layout["ignore_case"]
            else text_or_empty()
        )
        rows = with_row_numbers(
            docs.select("doc_id", identity(), unhex(sha2(text, 256)).alias("digest"))
        )
        batch_id = batch_id or _content_fingerprint(rows)

        def append_and_join_index(groups: DataFrame) -> DataFrame:
            # Materialize the groups, or Spark pushes the anti-join below the aggregation.
            groups = materialize(groups)
            self._append(
                self.unseen(groups.select("digest", "last.doc_id", lit(batch_id)))
            )
            return self._merge_join(groups, "inner")

        aggregates = {
            "group_size": F.count("*"),
            "last": F.max(struct("doc_id", "row_number")),
        }
        indexed = with_group_aggregates(
            rows, "digest", "row_number", aggregates, refine=append_and_join_index
        )
        is_kept = (col("batch") == batch_id) & (
            col("row_number") == col("last.row_number")
        )
        return indexed.select(
            "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest", "doc"
        )

    def compact(self, folder: str, buckets: int | None = None) -> "DigestIndex":
        """Copy the index to a new folder, with one sorted file per bucket."""
        if Location(self._spark, folder).names():
            raise FileExistsError(folder)
        buckets = buckets or self._layout["buckets"]
        compacted = DigestIndex(
            self._spark, folder, buckets, self._layout["ignore_case"]
        )
        compacted._append(self.read().repartition(buckets, "digest"))
        return compacted

    def _merge_join(self, entries: DataFrame, how: str) -> DataFrame:
        """Sort-merge join with the index, co-partitioning the entries to avoid shuffling it."""
        copartitioned = entries.repartition(self._layout["buckets"], "digest")
        return copartitioned.join(self.read().hint("merge"), "digest", how)

    def _append(self, entries: DataFrame) -> None:
        with self._as_table() as table:
            entries.write.insertInto(table)

    @contextmanager
    def _as_table(self) -> Iterator[str]:
        """Temporarily register the files as a table, since Spark reads bucketing from the catalog.

        The table is external, so dropping it does not delete the files.
        """
        table = f"digest_index_{uuid.uuid4().hex}"
        location = self._files.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(f"""
            CREATE EXTERNAL TABLE {table} (digest binary, keep_id bigint, batch string)
            USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self._layout["buckets"]} BUCKETS
            LOCATION '{location}'
        """)
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE {table}")


def _content_fingerprint(df: DataFrame) -> str:
    """Return a fingerprint of the rows that is independent of their order and partitioning."""
    count, hash_sum = df.agg(
        F.count("*"), F.sum(xxhash64("doc").cast("decimal(28)"))
    ).first()
    return f"{count}-{int(hash_sum or 0) % 2**64:016x}"


def drop_exact_duplicates(
    docs: DataFrame, index: DigestIndex, batch_id: str | None = None
) -> DataFrame:
    """Add ``docs`` to the index and return the deduplicated rows with all their columns."""
    return filter_by_decisions(docs, index.add(docs, batch_id))
