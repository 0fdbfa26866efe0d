"""Tests for source mixing: hand-computed targets, and sampling checked against a simple sort."""

import random
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from quoteloom.llm import mixing
from quoteloom.llm.corpus import read_corpus_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    count_rows_by,
    corpus,
    preserves_conflicting_columns,
    generate_text,
    table,
    with_conflicting_columns,
)


def create_doc_stats_df(spark, rows):
    types = {"doc_id": pa.int64(), "source": pa.string(), "size": pa.int64()}
    return table(spark, rows, **types, quality=pa.float64())


def get_targets_by_source(mix: mixing.Mix) -> dict:
    return {row.origin.source: row.target for row in mix.plan.collect()}


def test_excess_budget_of_capped_sources_is_redistributed_iteratively(spark):
    # Code point order: B, a, U+FF30, U+1D40F, null. "a" reaches its cap only after "B" does.
    sizes = {"B": 10, "a": 250, "\uff30": 240, "\U0001d40f": 0, None: 500}
    stats_df = create_doc_stats_df(
        spark, [(k, *source, 1.0) for k, source in enumerate(sizes.items())]
    )
    expected = dict(zip(sizes, [20, 500, 980 / 3, 0, 1960 / 3], strict=True))
    assert get_targets_by_source(
        mixing.Mix.of(stats_df, [5, 2, 1], 1.5, 2)
    ) == pytest.approx(expected)

    named_mix = mixing.Mix.of(stats_df, {"a": 1, None: 3, "absent": 9}, budget_ratio=5)
    assert get_targets_by_source(named_mix) == dict(
        zip(sizes, [0, 250, 0, 0, 500], strict=True)
    )


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_samples_full_epochs_then_closest_prefix_in_key_order(request, session):
    rng = random.Random(0)
    qualities = [0.1, 1.0, 7.0, None, float("nan"), -1.0, float("inf")]
    documents = [
        (
            k,
            rng.choice(["hot"] * 5 + ["b", "c", None]),
            rng.randrange(300),
            rng.choice(qualities),
        )
        for k in range(3_000)
    ]
    stats_df = create_doc_stats_df(
        request.getfixturevalue(session), [*documents, (None, "b", None, 1.0)]
    )
    decisions = (
        mixing.Mix.of(stats_df, [5, 2, 1], 1.2, 2, seed=3).decide(stats_df).collect()
    )
    keys = dict(
        stats_df.select("doc_id", mixing._sampling_key(col("quality"), 3)).collect()
    )

    for source in ("hot", "b", "c", None):
        source_rows = sorted(
            (row for row in decisions if row.source == source),
            key=lambda r: keys[r.doc_id],
        )
        epochs, budget = divmod(
            source_rows[0].target, sum(row.size for row in source_rows)
        )
        errors = [
            abs(total - budget)
            for total in accumulate((row.size for row in source_rows), initial=0)
        ]
        prefix_length = errors.index(min(errors))
        assert [row.copies for row in source_rows] == [
            epochs + (k < prefix_length) for k in range(len(source_rows))
        ]
        assert abs(sum(row.taken for row in source_rows) - source_rows[0].target) <= 150


def test_sampling_rate_is_roughly_proportional_to_quality(spark):
    stats_df = spark.range(40_000).selectExpr(
        "id doc_id", "'a' source", "1 size", "1 + id % 2 * 2 quality"
    )
    sampled_df = (
        mixing.Mix.of(stats_df, [1], 0.05).decide(stats_df).filter("copies = 1")
    )
    counts = dict(sampled_df.groupBy(col("doc_id") % 2).count().collect())
    assert counts[0] + counts[1] == 2_000
    assert counts[1] / counts[0] == pytest.approx(3, rel=0.15)


def test_word_count_splits_on_ascii_whitespace_only(spark):
    texts = [*EDGE_CASE_TEXTS, "a\u00a0b\u2003c\x1fd e", generate_text(0, 300_000)]
    word_counts = dict(
        corpus(spark, enumerate(texts)).select("doc_id", mixing.word_count()).collect()
    )
    assert word_counts == {
        k: len((text or "").encode().split()) for k, text in enumerate(texts)
    }


def test_mixed_corpus_replicates_full_rows_by_copy_count(spark):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(k, 20) for k in range(40))]
    rows = [(k or None, text, ["a", "b", None][k % 3]) for k, text in enumerate(texts)]
    types = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    docs_df = with_conflicting_columns(table(spark, rows + rows[10:20], **types))
    stats_df = mixing.measure_documents(
        docs_df, mixing.word_count(), mixing.prose_quality()
    )
    mix = mixing.Mix.of(stats_df, [5, 2, 1], 1.5, 2)

    expected = Counter(
        (row.doc_id,)
        for row in mix.decide(stats_df).collect()
        for _ in range(row.copies)
    )
    mixed_df = mix.draw(docs_df, mixing.prose_quality())
    assert count_rows_by(mixed_df, "doc_id") == expected and len(expected) < len(rows)
    assert mixed_df.columns == docs_df.columns and preserves_conflicting_columns(
        mixed_df
    )


def test_empty_corpus_returns_no_rows(spark):
    assert (
        mixing.Mix.of(create_doc_stats_df(spark, []), [1])
        .decide(create_doc_stats_df(spark, []))
        .collect()
        == []
    )


def test_quality_weight_ranks_high_quality_above_low_quality(spark, sample_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    weighted_df = docs_df.select("doc_id", mixing.prose_quality().alias("weight")).join(
        labels_df, "doc_id"
    )
    rows = weighted_df.collect()
    positives, negatives = (
        [row.weight for row in rows if row.quality == label] for label in (1, 0)
    )
    assert all(0 <= row.weight <= 1 for row in rows) and len(
        set(positives)
    ) > 0.9 * len(positives)
    assert sum(a > b for a in positives for b in negatives) > 0.9 * len(
        positives
    ) * len(negatives)
