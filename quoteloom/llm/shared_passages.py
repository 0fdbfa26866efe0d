"""Removing the passages that an earlier document has too, by seed and extend.

*Seed.* Winnowing (Schleimer, Wilkerson and Aiken, 2003) picks in every window of words the short
phrase with the least hash, so equal windows pick the same anchor. Only the anchors' hashes are
shuffled at first. An anchor that several documents have becomes a seed, which carries the words of
all the windows that picked it.

*Extend.* Every seed is joined with the first seed of its anchor, never with all the others, and the
match is extended word by word in both directions. A window that lies outside this match may still
be in some other document. Such windows are seeded once more, each as an anchor of its own, so no
match is lost. Overlapping matches on one diagonal are then united into maximal repeats.

The texts are shuffled once, into buckets, and all that is learned about them is sent there. A later
copy of a whole text is one repeat of the first, and needs no seeds.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    count,
    count_if,
    decode,
    expr,
    inline,
    sha2,
    size,
    split,
    struct,
    unhex,
    when,
    xxhash64,
)

from quoteloom.llm.batches import (
    map_batches,
    map_columns,
    find_run_starts,
    scramble,
    slice_batches,
)
from quoteloom.llm.common_anchors import find_hot_anchors, isin_sorted
from quoteloom.llm.corpus import identity, text_bytes
from quoteloom.llm.grams import sliding_min
from quoteloom.llm.word_arrays import Words
from quoteloom.operators.groups import with_group_aggregates
from quoteloom.settings import SHUFFLE_PARTITIONS
from quoteloom.sources.buckets import materialize_in_buckets
from quoteloom.sources.scratch import freeing_shuffles, materialize

_SEED_SCHEMA = (
    "doc_id bigint, key bigint, anchor bigint, is_common boolean, start int, lead int, length int, "
    "words binary"
)

# Occurrences are ordered by document id first, with null ids last.
_POSITION_FIELDS = "doc_id IS NULL AS unnamed, doc_id, key, start"
_FIRST_IS_EARLIER = "NOT first.unnamed AND NOT first.doc_id <=> doc_id"


class Anchors(NamedTuple):
    """Each anchor's hash, text index and position, and the word span of the windows selecting it."""

    hashes: np.ndarray
    texts: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class Winnowing:
    """Selects an n-gram of ``anchor_words`` words in each ``window``. Ties go to the leftmost."""

    window: int
    anchor_words: int

    def anchors(self, words: Words) -> Anchors:
        """Return the anchors of all windows that lie within a single text."""
        text_indices = words.owners
        hashes = words.hashes()
        n_windows = max(len(text_indices) - self.window + 1, 0)
        starts = np.flatnonzero(
            text_indices[:n_windows] == text_indices[self.window - 1 :]
        )

        ngram_hashes = hashes
        n_candidates = self.window - self.anchor_words + 1
        for shift in range(1, self.anchor_words):
            ngram_hashes = scramble(ngram_hashes[:-1]) + hashes[shift:]
        min_hashes = sliding_min(ngram_hashes, n_candidates)
        anchor_offsets = np.zeros(n_windows, np.int32)
        for offset in reversed(range(n_candidates)):
            anchor_offsets[ngram_hashes[offset : offset + n_windows] == min_hashes] = (
                offset
            )

        positions = starts + anchor_offsets[starts]
        run_starts = find_run_starts(positions)
        lengths = np.diff(run_starts, append=len(positions)) + self.window - 1
        positions = positions[run_starts]
        starts = starts[run_starts]
        return Anchors(
            ngram_hashes[positions].view(np.int64),
            text_indices[starts],
            positions,
            starts,
            lengths,
        )


def remove_shared_passages(
    docs: DataFrame, min_words: int = 13, anchor_words: int = 7
) -> DataFrame:
    """Remove shared passages, returning ``doc_id, repeats, n_words, n_removed, kept`` for each row.

    A word is removed if it is part of ``min_words`` consecutive words that also occur in the original
    text of a document with a smaller id. ``kept`` is the remaining words joined by single spaces.
    ``repeats`` lists the passages as ``start, end, source_id, source_start`` in 0-based word offsets;
    they may overlap. Words are split on ASCII whitespace and compared exactly.

    Repeats within a document or between rows with the same id are retained. Duplicate rows get the
    same result. Null ids sort last. Null or empty text has no words, and long texts are not
    truncated. Other columns are ignored, and empty input produces empty output. ``anchor_words``
    affects performance and how a passage is attributed to its sources, but not what is removed.
    """
    if min(min_words, anchor_words) < 1:
        raise ValueError("min_words and anchor_words must be at least 1")
    winnowing = Winnowing(min_words, min(anchor_words, min_words))
    texts = docs.select(
        col("doc_id").cast("long"), xxhash64(identity()).alias("key"), text_bytes()
    ).withColumn("digest", unhex(sha2("text", 256)))

    with freeing_shuffles(docs.sparkSession):
        texts = materialize_in_buckets(texts, "key")
        texts = _with_annotations(
            texts.drop("digest"), materialize(_find_duplicate_texts(texts)), "copied"
        )
        originals = texts.filter("size(copied) = 0").drop("copied")
        extended = materialize(_extend_seeds(_seeds(originals, winnowing), min_words))
        matches = extended.filter("match IS NOT NULL").select(
            "doc_id", "key", "match.*"
        )
        repeats = materialize(
            _merge_matches(matches.union(_match_remaining_windows(extended, min_words)))
        )

    annotated = _with_annotations(texts, repeats, "repeats")
    annotated = annotated.withColumns(
        {"spans": col("repeats"), "is_copy": size("copied") > 0}
    )
    schema = "n_words bigint, n_removed bigint, kept binary"
    remove_spans = partial(_remove_spans, min_words=min_words)
    to_full_span = (
        "c -> struct(0 AS start, int(n_words) AS end, c.source_id, 0 AS source_start)"
    )
    return map_columns(
        annotated, ["text", "spans", "is_copy"], remove_spans, schema
    ).selectExpr(
        "doc_id",
        f"repeats || transform(filter(copied, c -> n_removed > 0), {to_full_span}) AS repeats",
        "n_words",
        "n_removed",
        "string(kept) AS kept",
    )


def _with_annotations(
    texts: DataFrame, annotations: DataFrame, column_name: str
) -> DataFrame:
    """Add each text's annotations as a sorted array. Join on the bucket key, then filter by id."""
    annotation = struct(*annotations.drop("doc_id", "key").columns).alias("note")
    grouped = annotations.groupBy("key").agg(
        collect_set(struct("doc_id", annotation)).alias(column_name)
    )
    doc_annotations = f"filter({column_name}, entry -> entry.doc_id <=> doc_id).note"
    joined = texts.join(grouped.hint("merge"), "key", "left")
    return joined.withColumn(
        column_name, expr(f"coalesce(sort_array({doc_annotations}), array())")
    )


def _find_duplicate_texts(texts: DataFrame) -> DataFrame:
    """Return ``doc_id, key, source_id`` for rows whose entire text duplicates an earlier document."""
    digests = texts.select("doc_id", "key", "digest")
    return (
        with_group_aggregates(digests, "digest", "key", {"source_id": F.min("doc_id")})
        .filter("NOT source_id <=> doc_id")
        .drop("digest")
    )


def _seeds(texts: DataFrame, winnowing: Winnowing) -> DataFrame:
    """Return each occurrence of an anchor shared by multiple rows, with ``length`` words from ``start``.

    ``lead`` is the anchor's offset within those words. Hot anchors bypass the shuffle of the hashes.
    """

    def extract_anchors(df: DataFrame, skipped: np.ndarray) -> DataFrame:
        batch_func = partial(_distinct_anchors, winnowing=winnowing, skipped=skipped)
        return map_batches(df.drop("doc_id"), batch_func, "anchor bigint, key bigint")

    common = find_hot_anchors(texts, extract_anchors)
    shared_anchors = materialize(
        extract_anchors(texts, common)
        .withColumn("holders", count("*").over(Window.partitionBy("anchor")))
        .filter("holders > 1")
        .groupBy("key")
        .agg(collect_set("anchor").alias("shared"))
    )
    batch_func = partial(_extract_seeds, winnowing=winnowing, common=common)
    return map_batches(
        texts.join(shared_anchors.hint("merge"), "key", "left"),
        batch_func,
        _SEED_SCHEMA,
    )


def _distinct_anchors(
    batches: Iterator[pa.RecordBatch], winnowing: Winnowing, skipped: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        anchors = winnowing.anchors(Words.of(batch["text"]))
        pairs = pa.table(
            {"anchor": anchors.hashes, "key": batch["key"].take(anchors.texts)}
        )
        pairs = pairs.filter(~isin_sorted(anchors.hashes, skipped))
        yield from pairs.group_by(pairs.column_names, use_threads=False).aggregate(
            []
        ).to_batches()


def _extract_seeds(
    batches: Iterator[pa.RecordBatch], winnowing: Winnowing, common: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        words = Words.of(batch["text"])
        anchors = winnowing.anchors(words)
        is_common = isin_sorted(anchors.hashes, common)
        is_seed = is_common | isin_sorted(
            anchors.hashes, np.sort(batch["shared"].flatten().to_numpy())
        )
        seeds = Anchors(*(column[is_seed] for column in anchors))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(seeds.texts),
                "key": batch["key"].take(seeds.texts),
                "anchor": seeds.hashes,
                "is_common": is_common[is_seed],
                "start": (seeds.starts - words.offsets[seeds.texts]).astype(np.int32),
                "lead": (seeds.places - seeds.starts).astype(np.int32),
                "length": seeds.lengths.astype(np.int32),
                "words": words.passages(seeds.starts, seeds.lengths),
            }
        )


def _with_first_seed(seeds: DataFrame) -> DataFrame:
    """Add the ``first`` seed of each anchor. Hot anchors are salted and get one per salt value."""
    n_salts = SHUFFLE_PARTITIONS.get(seeds.sparkSession)
    anchor_window = Window.partitionBy(
        "anchor", expr(f"if(is_common, pmod(key, {n_salts}), 0)")
    )
    ordered_window = anchor_window.orderBy(asc_nulls_last("doc_id"), "key", "start")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return seeds.withColumn(
        "first",
        expr(f"first(struct({_POSITION_FIELDS}, lead, words))").over(running_window),
    )


def _extend_seeds(seeds: DataFrame, min_words: int) -> DataFrame:
    """A seed's ``match`` with an earlier document, if long enough, and its ``leftovers``.

    Those are its windows that the first seed lacks, each with a 128-bit digest of its words. The
    document that opens one part of a common anchor leaves all its windows over, to meet the others.
    """

    def count_matching_words(slice_template: str, full_length: str) -> Column:
        own_words = slice_template.format("own", "lead")
        other_words = slice_template.format("other", "first.lead")
        is_equal = f"zip_with({own_words}, {other_words}, (a, b) -> a <=> b)"
        prefix_length = (
            f"int(array_position(array_append({is_equal}, false), false)) - 1"
        )
        return expr(
            f"CASE WHEN opens_part THEN 0 WHEN is_same THEN {full_length} ELSE {prefix_length} END"
        )

    is_same = expr("NOT opens_part AND lead = first.lead AND words = first.words")
    word_columns = {"own": "words", "other": "first.words"}
    window_words = f"slice(own, k + 1, {min_words})"
    return (
        _with_first_seed(seeds)
        .withColumn("opens_part", expr(f"is_common AND NOT ({_FIRST_IS_EARLIER})"))
        .withColumn("is_same", is_same)
        .filter(f"NOT is_same OR {_FIRST_IS_EARLIER}")
        .withColumns(
            {
                name: when(~is_same, _split_words(column))
                for name, column in word_columns.items()
            }
        )
        .withColumn(
            "back",
            count_matching_words("reverse(slice({0}, 1, {1}))", full_length="lead"),
        )
        .withColumn(
            "ahead",
            count_matching_words(
                "slice({0}, {1} + 1, size({0}))", full_length="length - lead"
            ),
        )
        .selectExpr(
            "doc_id",
            "key",
            "is_common",
            f"""CASE WHEN back + ahead >= {min_words} AND {_FIRST_IS_EARLIER} THEN struct(
                    start + lead - back AS start, start + lead + ahead AS end,
                    first.doc_id AS source_id, first.start + first.lead - back AS source_start)
                END AS match""",
            f"""transform(
                    filter(sequence(0, length - {min_words}),
                           k -> k < lead - back OR k + {min_words} > lead + ahead),
                    k -> struct(start + k AS start,
                                struct(xxhash64(1, {window_words}), xxhash64(2, {window_words})) AS anchor)
                ) AS leftovers""",
        )
    )


def _split_words(column: str) -> Column:
    """Split on spaces. Latin-1 decodes every byte, so words that are invalid UTF-8 stay distinct."""
    return split(decode(column, "ISO-8859-1"), " ")


def _match_remaining_windows(extended: DataFrame, min_words: int) -> DataFrame:
    """Match each leftover window to its first occurrence, using the entire window as the anchor.

    A window is no more frequent than the anchor it selected, so only hot anchors need salting.
    """
    windows = extended.select("doc_id", "key", "is_common", inline("leftovers"))
    first_occurrence = expr(f"min(struct({_POSITION_FIELDS}))")
    rare = windows.filter("NOT is_common")
    rare = rare.withColumn("first", first_occurrence.over(Window.partitionBy("anchor")))
    common = with_group_aggregates(
        windows.filter("is_common"),
        "anchor",
        "key",
        {"first": first_occurrence, "places": count("*")},
        refine=lambda groups: groups.filter("places > 1").drop("places"),
    )
    return (
        rare.unionByName(common)
        .filter(_FIRST_IS_EARLIER)
        .selectExpr(
            "doc_id",
            "key",
            "start",
            f"start + {min_words}",
            "first.doc_id",
            "first.start",
        )
    )


def _merge_matches(matches: DataFrame) -> DataFrame:
    """Merge a document's overlapping or adjacent matches that share a source and diagonal."""
    diagonal_keys = ["doc_id", "key", "source_id", "shift"]
    diagonal_window = Window.partitionBy(*diagonal_keys).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        diagonal_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn("shift", expr("source_start - start"))
        .withColumn("after_gap", col("start") > previous_max_end)
        .withColumn("repeat", count_if("after_gap").over(diagonal_window))
        .groupBy(*diagonal_keys, "repeat")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .selectExpr(
            "doc_id",
            "key",
            "start",
            "end",
            "source_id",
            "start + shift AS source_start",
        )
    )


def _remove_spans(
    texts: pa.Array, spans: pa.ListArray, is_copy: pa.BooleanArray, min_words: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    words = Words.of(texts)
    base_offsets = np.repeat(words.offsets[:-1], spans.value_lengths().to_numpy())
    fully_removed = np.flatnonzero(
        is_copy.to_numpy(zero_copy_only=False) & (words.counts >= min_words)
    )
    starts, ends = (
        np.append(
            base_offsets + spans.flatten().field(name).to_numpy(),
            words.offsets[indices],
        )
        for name, indices in (("start", fully_removed), ("end", fully_removed + 1))
    )
    remaining_texts = words.without(starts, ends)
    n_remaining = pc.count_substring(remaining_texts, " ").to_numpy() + (
        pc.binary_length(remaining_texts).to_numpy() > 0
    )
    return words.counts, words.counts - n_remaining, remaining_texts
