"""Tests for exact deduplication with the digest index, within and across batches."""

import hashlib
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from quoteloom.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from quoteloom.sources.scratch import materialize
from tests.llm.samples import (
    count_rows_by,
    corpus,
    preserves_conflicting_columns,
    generate_text,
)
from tests.support import get_physical_plan

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")
LONG_TEXT = generate_text(0, 500_000)
EDGE_CASE_ROWS = [
    *[
        (1, None),
        (2, ""),
        (3, " "),
        (4, "Äb"),
        (5, "ÄB"),
        (6, "äb"),
        (None, "äB"),
        (None, "alone"),
    ],
    *[
        (7, LONG_TEXT),
        (8, LONG_TEXT.upper()),
        (9, f"{LONG_TEXT}."),
        (10, "twice"),
        (10, "twice"),
        (10, "other"),
    ],
]


def test_ignores_only_ascii_case_and_keeps_largest_id(spark, tmp_path):
    result_df = DigestIndex(spark, str(tmp_path)).add(corpus(spark, EDGE_CASE_ROWS))
    assert count_rows_by(result_df, *RESULT_COLUMNS) == Counter(
        [
            *[
                (1, 2, 2, False),
                (2, 2, 2, True),
                (3, 3, 1, True),
                (4, 5, 2, False),
                (5, 5, 2, True),
            ],
            *[(6, 6, 2, True), (None, 6, 2, False), (None, None, 1, True)],
            *[(7, 8, 2, False), (8, 8, 2, True), (9, 9, 1, True)],
            *[(10, 10, 2, True), (10, 10, 2, False), (10, 10, 1, True)],
        ]
    )
    digests = (
        (doc_id, hashlib.sha256((text or "").encode().lower()))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert count_rows_by(result_df, "doc_id", "digest") == Counter(
        (doc_id, d.digest()) for doc_id, d in digests
    )


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_keeps_one_row_per_text_with_all_columns(request, session, tmp_path):
    spark = request.getfixturevalue(session)
    deduplicated_df = drop_exact_duplicates(
        corpus(spark, EDGE_CASE_ROWS), DigestIndex(spark, str(tmp_path))
    )
    dropped_rows = [(1, None), (4, "Äb"), (None, "äB"), (7, LONG_TEXT), (10, "twice")]
    assert count_rows_by(deduplicated_df, "doc_id", "text") == Counter(
        EDGE_CASE_ROWS
    ) - Counter(dropped_rows)
    assert preserves_conflicting_columns(deduplicated_df)


def test_index_persists_across_sessions_and_batches_are_idempotent(spark, tmp_path):
    index_dir = str(tmp_path / "it's an index")
    initial_index = DigestIndex(spark, index_dir, buckets=3)
    initial_index.add(corpus(spark, [(1, "old"), (2, "older")]), "monday")

    spark = spark.newSession()
    index = DigestIndex(spark, index_dir)
    batch_rows = [(1, "old"), (7, "OLDER"), (8, "new"), (9, "New")]
    for _ in range(2):
        assert count_rows_by(
            index.add(corpus(spark, batch_rows), "tuesday"), *RESULT_COLUMNS
        ) == Counter(
            [(1, 1, 1, False), (7, 2, 1, False), (8, 9, 2, False), (9, 9, 2, True)]
        )
    expected_entries = {(1, "monday"): 1, (2, "monday"): 1, (9, "tuesday"): 1}
    assert count_rows_by(index.read(), "keep_id", "batch") == expected_entries
    assert (
        count_rows_by(
            index.compact(str(tmp_path / "compact"), 1).read(), "keep_id", "batch"
        )
        == expected_entries
    )


def test_index_is_sorted_and_not_shuffled_in_join(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    index.add(spark.range(500).selectExpr("id AS doc_id", "string(id) AS text"))
    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist()
        for file in tmp_path.glob("digests/*.parquet")
    ]
    assert len(digests_per_file) == 3 and all(
        digests == sorted(digests) for digests in digests_per_file
    )

    batch_df = materialize(
        spark.range(490, 510).selectExpr("unhex(sha2(string(id), 256)) AS digest")
    )
    unseen_df = index.unseen(batch_df)
    plan = get_physical_plan(unseen_df)
    assert (
        re.search("SortMergeJoin.*LeftAnti", plan)
        and plan.count("hashpartitioning") == 1
    )
    assert "Bucketed: true" in plan
    assert unseen_df.count() == 10


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        drop_exact_duplicates(
            corpus(spark, []), DigestIndex(spark, str(tmp_path))
        ).collect()
        == []
    )


def test_unnamed_batch_is_treated_as_retry_only_when_rows_match(spark, tmp_path):
    rows = [(1, "a"), (2, "A"), (3, "b"), (3, "b")]
    index = DigestIndex(spark, str(tmp_path), 2)
    for attempt_rows in (rows, rows[::-1]):
        assert count_rows_by(
            drop_exact_duplicates(corpus(spark, attempt_rows), index), "doc_id"
        ) == {(2,): 1, (3,): 1}
    next_batch_df = corpus(spark, [*rows[:2], (4, "b"), (5, "c")])
    assert count_rows_by(drop_exact_duplicates(next_batch_df, index), "doc_id") == {
        (5,): 1
    }
