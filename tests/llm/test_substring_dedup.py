"""Tests for substring deduplication, checked against a brute-force sliding-window search."""

import random

import numpy as np
import pytest

from quoteloom.llm import grams, substring_dedup
from quoteloom.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.samples import EDGE_CASE_TEXTS, count_rows_by, corpus, generate_text


def deduplicate_brute_force(rows: list[tuple], window: int) -> dict:
    """Return the byte length, removed spans and remaining bytes for each document ID."""
    seen, expected = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            removed[start : start + window] |= data[start : start + window] in seen
            seen.add(data[start : start + window])
        spans = np.flatnonzero(np.diff(removed, prepend=False, append=False)).reshape(
            -1, 2
        )
        remaining_bytes = np.frombuffer(data, np.uint8)[~removed].tobytes()
        expected[doc_id] = (
            len(data),
            [tuple(span) for span in spans.tolist()],
            remaining_bytes,
        )
    return expected


def assert_matches_brute_force(
    spark, rows: list[tuple], window: int, **options: int
) -> None:
    actual = remove_duplicate_substrings(
        corpus(spark, rows), window, **options
    ).collect()
    expected = deduplicate_brute_force(rows, window)
    assert len(actual) == len(rows)
    for row in actual:
        assert (row.n_bytes, list(map(tuple, row.spans)), row.kept) == expected[
            row.doc_id
        ]


def test_handles_duplicates_shared_passages_and_edge_cases(spark):
    passage = generate_text(1, 60)
    full_window = "".join(map(str, range(1000, 1025)))
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(2, 130_000),
        generate_text(2, 130_000).replace("garden", "meadow"),
        *(
            f"{generate_text(10 + k, k * 7)} {passage} {generate_text(30 + k, 20)}"
            for k in range(12)
        ),
        *(
            f"{a}{full_window[:size]}{b}"
            for size in (100, 99)
            for a, b in ("[]", "<>", "{}")
        ),
        *[
            "a" * 99,
            "a" * 99,
            "b" * 100,
            "b" * 100,
            "c" * 101,
            "é漢" * 90,
            "ab " * 3000,
        ],
        *[generate_text(3, 80)] * 15,
    ]
    ids = random.Random(0).sample(range(-50, 1000), len(texts))
    rows = [
        *zip(ids, texts, strict=True),
        (None, f"{passage}!"),
        (2**62, f"?{passage}"),
    ]
    assert_matches_brute_force(
        spark,
        [
            *rows,
            *rows[8:12],
            (5000, generate_text(4, 50)),
            (5000, generate_text(4, 50)),
        ],
        100,
    )


@pytest.mark.parametrize(("window", "seed_bytes"), [(13, 1), (21, 9), (8, 32)])
def test_matches_brute_force_across_round_counts_with_small_chunks(
    cramped, window, seed_bytes
):
    rng = random.Random(window)
    rows = [
        (k, "".join(rng.choices("ab", (3, 1), k=rng.randrange(300)))) for k in range(25)
    ]
    options = {"seed_bytes": seed_bytes, "piece_windows": 17, "task_positions": 150}
    assert_matches_brute_force(cramped, rows, window, **options)


def test_keeps_passage_once_when_doc_ids_are_duplicated(spark):
    passage = generate_text(1, 60)
    result_df = remove_duplicate_substrings(
        corpus(spark, [(1, f"<{passage}>"), (1, f"[{passage}]")])
    )
    assert count_rows_by(result_df.selectExpr("length(kept)"), "*") == {
        (2,): 1,
        (len(passage) + 2,): 1,
    }


def test_empty_corpus_returns_no_rows(spark):
    assert remove_duplicate_substrings(corpus(spark, [])).collect() == []


def test_finds_duplicate_rows_when_all_hashes_collide(monkeypatch):
    monkeypatch.setattr(grams, "scramble", np.zeros_like)
    keys = np.random.default_rng(0).integers(0, 4, (2, 200))
    rows = keys.T.tolist()
    assert grams.first_occurrence_indices(list(keys)).tolist() == [
        rows.index(row) for row in rows
    ]


def test_common_footer_does_not_cause_anchor_skew(spark):
    text_expr = f"binary(sha2(string(id), 512) || '{generate_text(0, 60)}') AS text"
    docs_df = spark.range(8_000, numPartitions=16).selectExpr("id AS doc", text_expr)
    positions_df = substring_dedup._find_anchor_positions(
        docs_df, window=100, anchor=32
    )
    anchor_counts_df = positions_df.filter("start >= 128").groupBy("anchor").count()
    assert (
        anchor_counts_df.count() >= 8_000
        and anchor_counts_df.filter("count > 1").isEmpty()
    )
