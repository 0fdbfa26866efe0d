"""Tests for periodic run detection, checked against a brute-force comparison at every lag."""

import random
from collections import Counter
from itertools import chain, product

import numpy as np
import pytest

from quoteloom.llm.periodic_runs import RunRule, _iter_lag_bands, find_runs, scan_runs
from quoteloom.llm.reports import summarize_runs
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, corpus, generate_text
from tests.support import assert_rows_equal, get_physical_plan, collect_rows


def generate_nested_repeats(rng: random.Random, depth: int) -> list[int]:
    """Generate nested repeats over a small vocabulary, randomly trimmed at both ends."""
    if not depth:
        return rng.choices(range(rng.randint(1, 3)), k=rng.randint(1, 4))
    parts = [
        generate_nested_repeats(rng, rng.randrange(depth))
        for _ in range(rng.randint(1, 3))
    ]
    words = sum(parts, []) * rng.randint(1, 7)
    return words[rng.randrange(3) : len(words) - rng.randrange(3)][:600] or [0]


@pytest.mark.parametrize(
    ("min_words", "min_repeats"), [(6, 4), (1, 2), (9, 2), (4, 3), (40, 5)]
)
def test_finds_all_nested_and_overlapping_runs(min_words, min_repeats):
    rng = random.Random(min_words)
    for _ in range(150):
        words = generate_nested_repeats(rng, 3) + generate_nested_repeats(rng, 2)
        actual = sorted(scan_runs(np.array(words), RunRule(min_words, min_repeats)))
        expected = plain.find_periodic_runs(words, min_words, min_repeats)
        assert [(start, length, period) for start, period, length in actual] == expected


def generate_fibonacci_words(count: int) -> list[int]:
    """Return a prefix of the Fibonacci word, a binary sequence with repeats at every scale."""
    previous, current = [0], [0, 1]
    while len(current) < count:
        previous, current = current, current + previous
    return current[:count]


@pytest.mark.parametrize(("min_words", "min_repeats"), [(6, 4), (1, 2), (1, 3)])
def test_binary_sequences_match_brute_force(min_words, min_repeats):
    short_sequences = (
        list(words) for size in range(12) for words in product((0, 1), repeat=size)
    )
    for words in (
        *short_sequences,
        generate_fibonacci_words(700),
        ([0] * 30 + [1]) * 20,
    ):
        actual = sorted(
            scan_runs(np.array(words, np.int64), RunRule(min_words, min_repeats))
        )
        expected = plain.find_periodic_runs(words, min_words, min_repeats)
        assert [(start, length, period) for start, period, length in actual] == expected


def test_work_per_word_is_bounded_on_highly_repetitive_input():
    rng = random.Random(0)
    mostly_zeros = rng.choices((0, 1), weights=(200, 1), k=100_000)
    nested_runs = ([0] * 999 + [1]) * 100
    for words in (rng.choices((0, 1), k=100_000), mostly_zeros, nested_runs):
        cells = chain.from_iterable(_iter_lag_bands(np.array(words), RunRule()))
        assert sum(1 for _ in cells) < 3 * len(words)
    inner_runs = [(start, 1, 999) for start in range(0, 100_000, 1_000)]
    assert list(scan_runs(np.array(nested_runs), RunRule())) == [
        *inner_runs,
        (0, 1_000, 100_000),
    ]


def test_runs_are_ordered_by_end_position():
    words = ([0] * 6 + [1]) * 4
    ends = [
        (start + length, period)
        for start, period, length in scan_runs(np.array(words), RunRule())
    ]
    assert ends == [(6, 1), (13, 1), (20, 1), (27, 1), (28, 7)]


def test_run_rule_boundary_cases(spark):
    cases = {
        "a a a a a": ([], "a a a a a"),
        "x a\ta\na  a\ra a y": ([(1, 6, 1)], "x a y"),
        "a b a b a b a": ([], "a b a b a b a"),
        "a b a b a b a b a c": ([(0, 9, 2)], "a b c"),
        "a A a A a a": ([], "a A a A a a"),
        "a a a a a a b a b a b a b": ([(0, 6, 1), (5, 8, 2)], "a b"),
    }
    actual = sorted(find_runs(corpus(spark, enumerate(cases))).collect())
    assert [(row.runs, row.collapsed) for row in actual] == list(cases.values())


def test_summary_handles_edge_cases_and_ties(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a",
        "a " * 6 + "b c " * 6,
        "b c " * 6 + "ü " * 6,
    ]
    texts += [" ".join(map(str, generate_nested_repeats(rng, 3))) for _ in range(40)]
    texts += [
        f"{generate_text(k, 30)} {(generate_text(-k, k) + ' ') * 5}{generate_text(k, 9)}"
        for k in range(1, 40)
    ]
    rows = [*enumerate(texts), (None, "z " * 9), (7, texts[7]), (7, "y " * 7)]
    expected = [
        plain.run_summary(doc_id, plain.split_words(text)) for doc_id, text in rows
    ]
    assert_rows_equal(
        collect_rows(summarize_runs(corpus(spark, rows).coalesce(1))), expected
    )


def test_long_texts_are_scanned_without_truncation(spark):
    line = generate_text(1, 40_000)
    texts = [
        "la " * 200_000,
        f"{line} " * 4,
        f"{generate_text(2, 400_000)} {'end ' * 6}",
    ]
    runs_df = find_runs(corpus(spark, enumerate(texts)))
    assert "partitioning" not in get_physical_plan(runs_df)
    assert Counter(
        (*row.runs, len(row.collapsed.split())) for row in runs_df.collect()
    ) == {
        ((0, 200_000, 1), 1): 1,
        ((0, 160_000, 40_000), 40_000): 1,
        ((400_000, 6, 1), 400_001): 1,
    }


def test_empty_corpus_returns_no_rows(spark):
    assert summarize_runs(corpus(spark, [])).collect() == []


def test_rejects_min_repeats_below_two():
    with pytest.raises(ValueError, match="two periods"):
        RunRule(min_repeats=1)
