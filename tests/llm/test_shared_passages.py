"""Tests for seed-and-extend passage removal, checked against a brute-force index of all windows."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import concat_ws, lit

from quoteloom.llm import shared_passages
from quoteloom.llm.shared_passages import Winnowing, remove_shared_passages
from quoteloom.llm.word_arrays import Words
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, count_rows_by, corpus, generate_text
from tests.support import get_physical_plan

RESULT_COLUMNS = ("doc_id", "n_words", "n_removed", "kept")


def generate_overlapping_docs() -> list[tuple]:
    """Generate documents with overlaps near the length threshold, duplicates and edge cases."""
    rng = random.Random(0)
    footer = generate_text(-1, 30)
    texts = [generate_text(k, 80) for k in range(10)]
    for index in range(80):
        words = []
        for source in rng.choices(texts, k=3):
            start = rng.randrange(len(source.split()))
            words += [
                *source.split()[start : start + rng.choice([7, 12, 13, 14, 40])],
                "und",
            ]
        texts.append(
            rng.choice([" ", "\n", " \t"]).join([*words, footer * (index % 3 == 0)])
        )
    texts += [" ".join(rng.choices("ab", k=120)) for _ in range(12)]
    texts += [
        *EDGE_CASE_TEXTS,
        *[texts[20]] * 15,
        "a " * 13,
        "a " * 50,
        f"{generate_text(99, 20)} " * 2,
    ]
    rng.shuffle(texts)
    repeated_text = generate_text(98, 20)
    edge_case_rows = [
        (None, texts[3]),
        (None, generate_text(97, 20)),
        (None, generate_text(97, 20)),
        (5, texts[9]),
    ]
    return [
        *enumerate(texts, -4),
        *edge_case_rows,
        (500, repeated_text),
        (500, f"{repeated_text} more"),
        (501, repeated_text),
    ]


@pytest.mark.parametrize(
    ("session", "min_words", "anchor_words"),
    [("spark", 13, 7), ("cramped", 13, 7), ("spark", 5, 1), ("cramped", 1, 7)],
)
def test_removes_exactly_the_windows_seen_in_earlier_docs(
    request, session, min_words, anchor_words
):
    docs_df = corpus(request.getfixturevalue(session), generate_overlapping_docs())
    actual = remove_shared_passages(docs_df, min_words, anchor_words).collect()
    expected = plain.remove_shared_windows(generate_overlapping_docs(), min_words)
    assert Counter(
        tuple(row[name] for name in RESULT_COLUMNS) for row in actual
    ) == Counter(expected)

    words_by_id = {
        doc_id: plain.split_words(text) for doc_id, text in generate_overlapping_docs()
    }
    for row in (row for row in actual if row.doc_id not in (None, 500)):
        for start, end, source_id, source_start in row.repeats:
            assert source_id < row.doc_id and end - start >= min_words
            assert (
                words_by_id[row.doc_id][start:end]
                == words_by_id[source_id][source_start:][: end - start]
            )


def test_match_is_extended_in_both_directions(spark):
    passage = " ".join(f"w{k}" for k in range(200))
    rows = [(1, f"one two {passage} three"), (2, f"four {passage} five")]
    second_doc = (
        remove_shared_passages(corpus(spark, rows)).filter("doc_id = 2").first()
    )
    assert (second_doc.repeats, second_doc.kept) == ([(1, 201, 1, 2)], "four five")


def test_finds_window_missing_from_first_doc_with_same_anchor(spark):
    words = [f"w{k}" for k in range(13)]
    texts = map(" ".join, [words[:12] + ["x"], ["y"] + words[1:], words, words])
    result_df = remove_shared_passages(corpus(spark, enumerate(texts)))
    assert dict(result_df.select("doc_id", "n_removed").collect()) == {
        0: 0,
        1: 0,
        2: 0,
        3: 13,
    }


def test_long_texts_are_searched_without_truncation(spark):
    long_text = generate_text(1, 150_000)
    suffix = generate_text(2, 13)
    rows = [
        (1, f"{long_text} {suffix}"),
        (2, f"{generate_text(3, 150_000)} {suffix}"),
        (3, f"new {long_text}"),
    ]
    result_df = remove_shared_passages(corpus(spark, rows))
    assert count_rows_by(result_df, *RESULT_COLUMNS) == Counter(
        plain.remove_shared_windows(rows, 13)
    )


def test_winnowing_selects_a_quarter_of_positions_and_covers_every_window():
    anchors = Winnowing(13, 7).anchors(
        Words.of(pa.array([generate_text(0, 20_000).encode(), b"short"]))
    )
    assert 0.23 < len(anchors.hashes) / 20_000 < 0.27
    assert (anchors.lengths - 12).sum() == 20_000 - 12


def test_common_footer_does_not_cause_key_skew(spark):
    text = concat_ws(" ", "id", lit(generate_text(0, 30))).cast("binary")
    docs_df = spark.range(5_000).selectExpr("id", "id AS doc_id", "id AS key")
    seeds_df = shared_passages._seeds(
        docs_df.withColumn("text", text).drop("id"), Winnowing(13, 7)
    )
    anchor_counts_df = seeds_df.filter("NOT is_common").groupBy("anchor").count()
    assert (
        seeds_df.count() > 10_000 and anchor_counts_df.filter("count > 1500").isEmpty()
    )
    group_counts_df = (
        shared_passages._with_first_seed(seeds_df).groupBy("anchor", "first").count()
    )
    assert group_counts_df.filter("count > 1500").isEmpty()


def test_common_passage_is_kept_in_first_doc_when_seeds_span_partitions(cramped):
    footer = generate_text(0, 25).split()
    rng = random.Random(1)
    passages = (
        " ".join(footer[rng.randrange(8) : rng.randrange(17, 26)]) for _ in range(300)
    )
    rows = [(k, f"{passage} no{k} {passage}") for k, passage in enumerate(passages)]
    result_df = remove_shared_passages(corpus(cramped, rng.sample(rows, len(rows))))
    assert count_rows_by(result_df, *RESULT_COLUMNS) == Counter(
        plain.remove_shared_windows(rows, 13)
    )


def test_exact_duplicate_is_a_single_repeat_unless_shorter_than_window(spark):
    long_text = generate_text(1, 40)
    short_text = generate_text(2, 12)
    rows = [
        (3, long_text),
        (3, long_text),
        (7, long_text),
        (None, long_text),
        (4, short_text),
        (5, short_text),
    ]
    result_df = remove_shared_passages(corpus(spark, rows))
    assert Counter(
        (row.doc_id, *map(tuple, row.repeats), row.kept) for row in result_df.collect()
    ) == {
        (3, long_text): 2,
        (7, (0, 40, 3, 0), ""): 1,
        (None, (0, 40, 3, 0), ""): 1,
        (4, short_text): 1,
        (5, short_text): 1,
    }
    scans = re.findall(r"FileScan .*text#.*", get_physical_plan(result_df))
    assert scans and all("Bucketed: true" in scan for scan in scans)


def test_empty_corpus_returns_no_rows(spark):
    assert remove_shared_passages(corpus(spark, [])).collect() == []
