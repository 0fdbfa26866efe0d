"""Near-duplicate detection with SimHash and deletion-variant signatures.

For a Hamming distance of k, fingerprints are split into k // 2 + 1 segments, at least one of which
differs by at most one bit (Zhang et al., "HmSearch", 2013). Each distinct segment is indexed by its
variants with one bit replaced by a wildcard, and an equi-join on the variants finds segments that
are one bit apart. Fingerprints with equal or neighbouring segments are then verified as candidates.

Exact duplicates share a fingerprint and are linked once. A variant belongs to at most two segments,
so the join has no hot keys. If too many fingerprints share a segment or variant to verify every
pair, the method is applied recursively to the remaining bits until the buckets are small enough.
"""

import json
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    expr,
    from_json,
    inline,
    isnull,
    lit,
    struct,
)

from quoteloom.llm.batches import map_columns, lengths_to_offsets, concat_ranges
from quoteloom.llm.components import connected_components
from quoteloom.llm.corpus import (
    identity,
    filter_by_decisions,
    text_bytes,
    with_row_numbers,
)
from quoteloom.llm.word_arrays import Words
from quoteloom.llm.xxh64 import xxh64
from quoteloom.operators.groups import left_join_lookup, with_group_aggregates
from quoteloom.sources.scratch import materialize

_FINGERPRINT_BITS = 64

# Bit counts are packed as four 16-bit counters per long, which limits the shingles per batch.
_COUNTER_BITS = 16
_COUNTER_LSB_MASK = 0x0001_0001_0001_0001
_MAX_SHINGLES_PER_BATCH = (1 << _COUNTER_BITS) - 1


def compute_fingerprints(
    texts: pa.Array, shingle_words: int = 3, seed: int = 42
) -> np.ndarray:
    """Return the SimHash fingerprint of each text as a signed long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. Words
    are split on ASCII whitespace, and A-Z is lowercased. A text with too few words forms a single
    shingle, and a text with no words has fingerprint 0. Shingles are never copied: each is a slice
    of one buffer that holds all the words.
    """
    words = Words.in_lower_case(texts)
    buffer, word_offsets = words.in_line()
    shingle_sizes = np.minimum(words.counts, shingle_words)
    shingle_counts = words.counts - shingle_sizes + (shingle_sizes > 0)
    offsets = lengths_to_offsets(shingle_counts)
    bit_counts = np.zeros((len(texts), _FINGERPRINT_BITS), np.int64)
    for batch_start in range(0, offsets[-1], _MAX_SHINGLES_PER_BATCH):
        batch_offsets = offsets.clip(batch_start, batch_start + _MAX_SHINGLES_PER_BATCH)
        counts = np.diff(batch_offsets)
        first_words = concat_ranges(
            (words.offsets + batch_offsets - offsets)[:-1], counts
        )
        starts = word_offsets[first_words]
        ends = word_offsets[first_words + np.repeat(shingle_sizes, counts)] - 1
        hashes = xxh64(buffer, starts, ends - starts, seed)
        bit_counts[counts > 0] += _count_set_bits(
            hashes, batch_offsets[:-1][counts > 0] - batch_start
        )
    return np.packbits(
        2 * bit_counts > shingle_counts[:, None], bitorder="little"
    ).view("<i8")


def find_near_duplicates(
    docs: DataFrame,
    max_distance: int = 2,
    shingle_words: int = 3,
    seed: int = 42,
    crowd_size: int = 64,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, fingerprint, component_id, kept, doc`` per row.

    ``component_id`` is the smallest id in the connected component, or null if all its ids are null.
    The row with that id is kept; among duplicate rows, exactly one is kept. Null, empty and blank
    texts have fingerprint 0, which is matched like any other. Long texts are not truncated. Other
    columns are ignored, and empty input gives empty output. ``crowd_size`` is the bucket size above
    which buckets are split further; it affects performance only.
    """

    def fingerprint_batch(texts: pa.Array) -> list[np.ndarray]:
        return [compute_fingerprints(texts, shingle_words, seed)]

    texts = docs.select(identity(), text_bytes())
    fingerprints = with_row_numbers(
        map_columns(texts, ["text"], fingerprint_batch, "fingerprint bigint")
    )
    edges = link_fingerprints(fingerprints, max_distance, crowd_size)
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    clustered = left_join_lookup(
        fingerprints, components, "fingerprint", "row_number"
    ).withColumn("root", coalesce("root", "fingerprint"))
    first_row = F.min(struct(isnull("doc.doc_id"), "doc.doc_id", "row_number"))
    return with_group_aggregates(
        clustered, "root", "row_number", {"first": first_row}
    ).selectExpr(
        "doc.doc_id",
        "fingerprint",
        "first.doc_id AS component_id",
        "row_number = first.row_number AS kept",
        "doc",
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep one row, with all its columns, per cluster found by ``find_near_duplicates``."""
    return filter_by_decisions(docs, find_near_duplicates(docs, **options))


def link_fingerprints(df: DataFrame, max_distance: int, crowd_size: int) -> DataFrame:
    """Return edges ``a, b`` between ``fingerprint`` values.

    The edges give the same connected components as linking every pair within ``max_distance``.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError(f"max_distance must lie between 0 and 6, not {max_distance}")
    searches, edge_dfs = [(-1, max_distance)], []
    initial_state = ("0L AS fixed", "-1L AS free", f"{max_distance} AS slack")
    pending = (
        df.select("fingerprint").distinct().selectExpr("fingerprint", *initial_state)
    )
    while searches:
        members = pending.withColumn("segment", explode(_segment_masks(searches)))
        buckets = materialize(_assign_buckets(members))
        is_small = (col("size") <= crowd_size) | (col("free") == 0)
        edge_dfs.append(_verify(buckets.filter(is_small), max_distance))
        pending = buckets.filter(~is_small).drop("size").distinct()
        searches = pending.select("free", "slack").distinct().collect()
    return reduce(lambda left, right: left.union(right), edge_dfs)


def _count_set_bits(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Count set bits per bit position (LSB first) in each group of hashes split at ``starts``."""
    sums = [
        np.add.reduceat(hashes >> shift & _COUNTER_LSB_MASK, starts).view("<u2")
        for shift in range(_COUNTER_BITS)
    ]
    return np.stack(sums, axis=1).reshape(-1, _FINGERPRINT_BITS)


def _segment_masks(searches: list[tuple[int, int]]) -> Column:
    """Return the segment bitmasks for a row's ``free`` bits, of which ``slack`` may differ.

    The number of searches is bounded by the number of ways to recursively split 64 bits.
    """
    masks = {}
    for free, slack in searches:
        bits = [
            bit for bit in np.int64(1) << np.arange(_FINGERPRINT_BITS) if free & bit
        ]
        segments = filter(len, np.array_split(bits, slack // 2 + 1))
        masks[f"{free} {slack}"] = [int(segment.sum()) for segment in segments]
    masks_by_search = from_json(lit(json.dumps(masks)), "map<string, array<bigint>>")
    return masks_by_search[concat_ws(" ", "free", "slack")]


def _assign_buckets(members: DataFrame) -> DataFrame:
    """Return ``fingerprint, fixed, free, slack, size`` for each member of a non-singleton bucket.

    Fingerprints in a bucket agree on the ``fixed`` bits. Their segments are either equal or differ
    in one wildcard bit, which is then neither fixed nor free and reduces the slack by one.
    """
    key = "struct(xxhash64(fixed, free, segment) AS masks, fingerprint & (fixed | segment) AS bits)"
    members = members.withColumn("key", expr(key))
    segments = materialize(
        members.groupBy("key", "segment", "slack").agg(expr("count(*) size"))
    )

    variants = (
        segments.filter("slack > 0")
        .selectExpr(
            "key.*",
            "segment",
            "size",
            f"explode(sequence(0, {_FINGERPRINT_BITS - 1})) AS place",
        )
        .filter("getbit(segment, place) = 1")
        .withColumn("variant", expr("bits & ~shiftleft(1L, place)"))
    )
    join_keys = ["variant", "place", "masks"]
    bit_unset = variants.filter("variant = bits").select(*join_keys, "size")
    bit_set = variants.filter("variant <> bits").selectExpr(*join_keys, "size AS other")
    neighbours = (
        bit_unset.join(bit_set.hint("merge"), join_keys)
        .withColumn("wildcard", expr("shiftleft(1L, place)"))
        .withColumn("bits", expr("explode(array(variant, variant | wildcard))"))
        .selectExpr("struct(masks, bits) AS key", "wildcard", "size + other AS size")
    )
    buckets = neighbours.union(
        segments.filter("size > 1").selectExpr("key", "0L", "size")
    )
    buckets_by_key = buckets.groupBy("key").agg(
        collect_list(struct("wildcard", "size")).alias("shared")
    )
    return (
        left_join_lookup(members, buckets_by_key, "key", "fingerprint")
        .select("*", inline("shared"))
        .selectExpr(
            "fingerprint",
            "(fixed | segment) & ~wildcard AS fixed",
            "free & ~segment AS free",
            "slack - bit_count(wildcard) AS slack",
            "size",
        )
    )


def _verify(buckets: DataFrame, max_distance: int) -> DataFrame:
    is_within_distance = f"b -> a < b AND bit_count(a ^ b) <= {max_distance}"
    return (
        buckets.groupBy("fixed", "free", expr("fingerprint & fixed"))
        .agg(collect_set("fingerprint").alias("prints"))
        .select(explode("prints").alias("a"), "prints")
        .selectExpr("a", f"explode(filter(prints, {is_within_distance})) AS b")
    )
