"""Exact substring deduplication by suffix ranking.

Implements the suffix-array deduplication of Lee et al., "Deduplicating Training Data Makes Language
Models Better" (2022), with suffixes ranked by ``prefix_doubling``. Two pruning steps skip suffixes
whose outcome is already known, and neither can miss a match:

- Exact duplicates of a whole text are ranked only once.
- Equal windows have the same minimizer (the substring with the smallest hash), called their anchor.
  A window whose anchor is not an anchor anywhere else in the corpus must therefore be unique.

The texts are shuffled once, into buckets, and all derived data is joined to them there.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    isnull,
    length,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from quoteloom.llm.batches import (
    SLICE_SIZE,
    map_batches,
    map_columns,
    scramble,
    slice_batches,
    unpack_binary,
)
from quoteloom.llm.common_anchors import find_hot_anchors, isin_sorted
from quoteloom.llm.corpus import identity, text_bytes
from quoteloom.llm.grams import first_occurrence_indices, hash_ngrams, sliding_min
from quoteloom.llm.prefix_doubling import PrefixDoubling
from quoteloom.operators.chunks import Chunks
from quoteloom.operators.groups import with_group_aggregates
from quoteloom.operators.interpolation import with_position
from quoteloom.sources.buckets import materialize_in_buckets
from quoteloom.sources.scratch import freeing_shuffles, materialize

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_PART_BYTES = 2 * SLICE_SIZE


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 100,
    seed_bytes: int = 32,
    piece_windows: int = 2048,
    task_positions: int = 1 << 20,
) -> DataFrame:
    """Return ``doc_id, n_bytes, spans, kept`` per row: the removed spans and the remaining bytes.

    A byte is removed if it is covered by a substring of ``window`` bytes that also starts earlier:
    in a document with a smaller id, or at a smaller offset in the same document, including
    overlaps. Texts are processed as UTF-8 bytes, so ``kept`` may contain partial characters. Null
    texts are treated as empty, and texts shorter than ``window`` are unchanged. Null ids sort last,
    and different texts with the same id are ordered by hash. Rows with the same id and text count
    as one document and get the same result. Texts may be of any length. Other columns are ignored,
    and empty input gives empty output. The remaining parameters affect performance only.
    """
    if min(window, seed_bytes, piece_windows) < 1:
        raise ValueError("window, seed_bytes and piece_windows must be at least 1")
    derived_columns = {"n_bytes": length("text"), "digest": unhex(sha2("text", 256))}
    docs = docs.select(identity(), text_bytes()).withColumns(derived_columns)
    seed_length = min(seed_bytes, window)
    stride = piece_windows + window
    doubling = PrefixDoubling(window, seed_length, stride, task_positions)

    with freeing_shuffles(docs.sparkSession):
        docs = materialize_in_buckets(docs, "doc")
        doc_index = _build_document_index(docs.filter(col("n_bytes") >= window))
        originals = doc_index.filter("NOT is_copy")
        texts = docs.select("doc", "text").join(
            originals.hint("merge"), "doc", "left_semi"
        )
        texts = texts.dropDuplicates(["doc"])
        candidate_ranges = _find_candidate_ranges(
            texts, window, seed_length, piece_windows
        )
        pieces = _assign_global_positions(candidate_ranges, originals, window, stride)
        repeats = doubling.repeats(materialize(_extract_piece_texts(texts, pieces)))

    repeated_spans = (
        repeats.withColumn("skip", col("position") % stride)
        .withColumn("position", expr("position - skip"))
        .join(pieces.drop("end"), "position")
        .selectExpr(
            "doc", "int(start + skip)", f"int(start + skip + length + {window - 1})"
        )
    )
    full_doc_spans = doc_index.filter("is_copy").selectExpr(
        "doc", "0 AS start", "n_bytes AS end"
    )
    spans = _collect_per_document(
        materialize(full_doc_spans.union(repeated_spans)), "start", "end"
    )
    joined = docs.join(spans, "doc", "left")
    joined = joined.selectExpr(
        "doc.doc_id", "bigint(n_bytes) AS n_bytes", "text", "listed"
    )
    return map_columns(
        joined, ["text", "listed"], _remove_spans, f"spans {_SPANS_SCHEMA}, kept binary"
    )


def _build_document_index(docs: DataFrame) -> DataFrame:
    """Return ``doc, n_bytes, is_copy`` per distinct document, flagging copies of earlier texts."""
    distinct_docs = docs.select("doc", "n_bytes", "digest").distinct()
    first_doc = F.min(struct(isnull("doc.doc_id"), "doc"))
    with_first_doc = with_group_aggregates(
        distinct_docs, "digest", "doc", {"first": first_doc}
    )
    return materialize(
        with_first_doc.selectExpr("doc", "n_bytes", "doc <> first.doc AS is_copy")
    )


def _find_candidate_ranges(
    texts: DataFrame, window: int, anchor: int, longest: int
) -> DataFrame:
    """Return ``key, start, end`` ranges of up to ``longest`` window starts with repeated anchors.

    ``key`` is a hash of the document. A collision only gives both documents extra ranges to rank.
    """
    candidates = (
        _find_anchor_positions(texts, window, anchor)
        .withColumn("places", count("*").over(Window.partitionBy("anchor")))
        .filter("recurs OR places > 1")
        .selectExpr("key", "start", "start + length AS end")
        .selectExpr(
            "*",
            f"explode(sequence(start div {longest}, (end - 1) div {longest})) AS zone",
        )
    )
    zone_window = Window.partitionBy("key", "zone").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        zone_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        candidates.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("stretch", count_if("after_gap").over(zone_window))
        .groupBy("key", "zone", "stretch")
        .agg(
            expr(f"int(greatest(min(start), zone * {longest})) AS start"),
            expr(f"int(least(max(end), (zone + 1) * {longest})) AS end"),
        )
    )


def _find_anchor_positions(texts: DataFrame, window: int, anchor: int) -> DataFrame:
    def compute_anchors(df: DataFrame, common: np.ndarray) -> DataFrame:
        return map_batches(
            df.select(xxhash64("doc").alias("key"), "text"),
            partial(_extract_anchors, window=window, anchor=anchor, common=common),
            "anchor bigint, key bigint, start int, length int, recurs boolean",
        )

    return compute_anchors(texts, find_hot_anchors(texts, compute_anchors))


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], window: int, anchor: int, common: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of consecutive windows that share the same minimizer position."""
    for batch in slice_batches(batches, "text"):
        (data, offsets), keys = unpack_binary(batch["text"]), batch["key"].to_numpy()
        # Process long texts in overlapping parts. Splitting a run only adds a false candidate.
        for part_start in range(0, len(data) - window + 1, _PART_BYTES):
            part = data[part_start : part_start + _PART_BYTES + window - 1]
            yield _anchor_runs(part, offsets - part_start, keys, window, anchor, common)


def _anchor_runs(
    data: np.ndarray,
    offsets: np.ndarray,
    keys: np.ndarray,
    window: int,
    anchor: int,
    common: np.ndarray,
) -> pa.RecordBatch:
    hashes = hash_ngrams(data, anchor)
    minimizers = sliding_min(hashes, window - anchor + 1)
    last_starts = offsets[1:] - window
    boundaries = np.concatenate([[0], offsets, last_starts + 1])
    is_start = minimizers == hashes[window - anchor :]
    is_start[1:] |= minimizers[1:] != minimizers[:-1]
    is_start[boundaries[(boundaries >= 0) & (boundaries < len(minimizers))]] = True
    starts = np.flatnonzero(is_start)
    lengths = np.diff(starts, append=len(minimizers))
    doc_indices = offsets.searchsorted(starts, "right") - 1
    starts, lengths, doc_indices = (
        x[starts <= last_starts[doc_indices]] for x in (starts, lengths, doc_indices)
    )

    anchors = minimizers[starts]
    keys = keys[doc_indices]
    starts -= offsets[doc_indices]
    first_indices = first_occurrence_indices([anchors])
    # Repeats within this slice are already known, so only the first occurrence is matched against
    # other slices. Later occurrences and all hot anchors get pseudo-random keys to avoid skew.
    is_hot = isin_sorted(anchors.view(np.int64), common)
    is_first = (first_indices == np.arange(len(first_indices))) & ~is_hot
    anchors = np.where(is_first, anchors, scramble((keys + starts).view(np.uint64)))
    return pa.record_batch(
        {
            "anchor": anchors.view(np.int64),
            "key": keys,
            "start": starts.astype(np.int32),
            "length": lengths.astype(np.int32),
            "recurs": is_hot | (np.bincount(first_indices)[first_indices] > 1),
        }
    )


def _assign_global_positions(
    ranges: DataFrame, documents: DataFrame, window: int, stride: int
) -> DataFrame:
    """Return ``doc, start, end, position``: each range's byte span and its corpus-wide position."""
    pieces = materialize(
        ranges.join(documents.withColumn("key", xxhash64("doc")), "key")
        .filter(f"start + {window} <= n_bytes")
        .selectExpr(
            "doc.doc_id IS NULL AS unnamed",
            "doc.*",
            "start",
            f"least(end + {window - 1}, n_bytes) AS end",
        )
    )
    sort_keys = ["unnamed", "doc_id", "text_hash", "start"]
    return materialize(
        with_position(pieces, Chunks.of(pieces, None, sort_keys), sort_keys).selectExpr(
            "struct(doc_id, text_hash) AS doc",
            "start",
            "end",
            f"bigint(pos) * {stride} AS position",
        )
    )


def _extract_piece_texts(texts: DataFrame, pieces: DataFrame) -> DataFrame:
    def slice_text(text: bytes, doc_pieces: list[dict]) -> list[tuple[int, bytes]]:
        return [
            (piece["position"], text[piece["start"] : piece["end"]])
            for piece in doc_pieces
        ]

    def slice_texts(texts: pa.Array, lists: pa.Array) -> list[list]:
        return [list(map(slice_text, texts.to_pylist(), lists.to_pylist()))]

    joined = texts.join(
        _collect_per_document(pieces, "position", "start", "end"), "doc"
    ).drop("doc")
    schema = "pieces array<struct<position: bigint, text: binary>>"
    return map_columns(joined, ["text", "listed"], slice_texts, schema).select(
        inline("pieces")
    )


def _collect_per_document(df: DataFrame, *columns: str) -> DataFrame:
    """Collect ``columns`` into a sorted array per document, as ``doc, listed``.

    The result is hinted for a sort-merge join with the bucketed texts. The length of each array is
    bounded by the length of its document.
    """
    sorted_structs = sort_array(collect_list(struct(*columns))).alias("listed")
    return df.groupBy("doc").agg(sorted_structs).hint("merge")


def _remove_spans(texts: pa.Array, lists: pa.Array) -> tuple[list, list[bytes]]:
    """Merge each text's sorted spans where they overlap or touch, and remove them from the text."""
    all_spans, remaining_texts = [], []
    for text, spans in zip(texts.to_pylist(), lists.to_pylist(), strict=True):
        merged_spans, fragments, prev_end = [], [], 0
        for span in spans or []:
            if merged_spans and span["start"] <= prev_end:
                merged_spans[-1]["end"] = max(prev_end, span["end"])
            else:
                fragments.append(text[prev_end : span["start"]])
                merged_spans.append(span)
            prev_end = merged_spans[-1]["end"]
        all_spans.append(merged_spans)
        remaining_texts.append(b"".join([*fragments, text[prev_end:]]))
    return all_spans, remaining_texts
