"""Tests for the factorisation machine and the quality classifier, using synthetic data."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from quoteloom.llm.factorisation import FactorisationMachine, SparseRows
from quoteloom.llm.labelled import sample_labelled_docs
from quoteloom.llm.quality import QualityClassifier, extract_features
from tests.llm.plain import compute_quality_features
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    count_rows_by,
    corpus,
    preserves_conflicting_columns,
    create_labels_df,
    generate_text,
    table,
)


def document(seed: int) -> tuple[str, int]:
    """Return a synthetic (text, label) pair. Even seeds produce low-quality text."""
    words = generate_text(seed, 30 + seed % 200).split()
    low_quality_texts = [
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(sorted(words[:5] * 20)),
    ]
    return (" ".join(words), 1) if seed % 2 else (low_quality_texts[seed % 3], 0)


@pytest.fixture(scope="module")
def classifier(spark):
    docs = [
        *((k, document(k)[0]) for k in range(200)),
        (None, "no id"),
        (1, document(1)[0]),
    ]
    labels = [
        *((k, document(k)[1]) for k in range(200)),
        (None, 1),
        (3, None),
        (999, 0),
    ]
    return QualityClassifier.fit(corpus(spark, docs), create_labels_df(spark, labels))


@pytest.fixture
def random_machine():
    rng = np.random.default_rng(0)
    rows = [
        (rng.choice(12, size, replace=False), rng.random(size)) for size in (1, 3, 7)
    ]
    return FactorisationMachine(0.3, rng.normal(0, 0.5, (4, 12))), rows


def test_linear_time_score_matches_pairwise_sum(random_machine):
    model, rows = random_machine
    weights = model.parameters[0]
    vectors = model.parameters[1:].T

    def compute_margin(features: np.ndarray, values: np.ndarray) -> float:
        pairs = combinations(vectors[features] * values[:, None], 2)
        return weights[features] @ values + sum(left @ right for left, right in pairs)

    margins = [compute_margin(*row) for row in rows]
    expected = 1 / (1 + np.exp(-model.bias - np.array(margins)))
    np.testing.assert_allclose(model.probabilities(SparseRows.of(rows)), expected)


def test_gradient_matches_finite_differences(random_machine):
    model = random_machine[0]
    rows = SparseRows.of(random_machine[1])
    labels = np.array([1, 0, 1])

    def log_loss(delta: np.ndarray) -> float:
        probs = FactorisationMachine(
            model.bias, model.parameters + delta
        ).probabilities(rows)
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    expected = [
        (log_loss(delta) - log_loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(48).reshape(48, 4, 12)
    ]
    np.testing.assert_allclose(
        model.gradient(rows, labels).ravel(), expected, atol=1e-6
    )


@pytest.mark.parametrize(
    "part", [slice(None), slice(1), slice(3), slice(2, 9), slice(-9, -2)]
)
def test_batch_features_match_per_document_features(part):
    lines = [b"a\r\na\ra\n\n\nb\n", b"\n", b"\r\r\n", b"x", b"x x", b"x X\n\xff\n\xff"]
    texts = [*((text or "").encode() for text in EDGE_CASE_TEXTS), *lines, b"x y x y x"]
    texts += [
        generate_text(1, 70_000).encode(),
        *(document(k)[0].encode() for k in range(12)),
    ]
    tags = [[k, k + 1][: k % 3] for k in range(len(texts))]
    rows = extract_features(
        pa.array(texts)[part], pa.array(tags, pa.list_(pa.int32()))[part]
    )
    assert len(rows.offsets) == len(texts[part]) + 1
    for index, inputs in enumerate(zip(texts[part], tags[part], strict=True)):
        row, expected = rows.take(np.array([index])), compute_quality_features(*inputs)
        assert sorted(row.features) == sorted(expected)
        np.testing.assert_allclose(
            row.values, [expected[k] for k in row.features], atol=1e-6
        )


def test_filter_drops_unseen_low_quality_docs_and_preserves_the_rest(spark, classifier):
    rows = [(k, document(k)[0]) for k in range(1_000, 1_100)]
    filtered_df = classifier.keep(corpus(spark, rows), 0.3)
    assert count_rows_by(filtered_df, "doc_id", "text") == Counter(
        row for row in rows if row[0] % 2
    )
    assert preserves_conflicting_columns(filtered_df)


def test_edge_case_scores_depend_only_on_full_text(spark, classifier):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 100_000),
        generate_text(0, 100_000) + " JUNK!! |" * 500_000,
    ]
    rows = [*enumerate(texts), (None, "x"), (3, "x")]
    scored_rows = classifier.score(corpus(spark, rows)).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[0] == scores[1] and scores[None] == scores[3]
    assert scores[len(texts) - 1] < scores[len(texts) - 2] / 2


def test_learns_interactions_between_words_and_metadata(spark):
    """Neither feature is predictive alone: the label is 1 when the topic matches the site."""
    topics = ("river", "market")
    sites = ("boats", None)
    rows = [
        (k, f"{topics[k % 2]} " * 5 + generate_text(k, 5), sites[k // 2 % 2])
        for k in range(400)
    ]
    labels = {k: int(k % 2 == k // 2 % 2) for k in range(400)}
    docs_df = table(spark, rows, doc_id=pa.int64(), text=pa.string(), site=pa.string())
    model = QualityClassifier.fit(
        docs_df, create_labels_df(spark, list(labels.items())[:300]), ["site"]
    )
    assert {
        doc_id: round(score) for doc_id, score in model.score(docs_df).collect()
    } == labels


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = spark.range(500).selectExpr("id AS doc_id", "string(id) AS text")
    labels_df = spark.range(2_000).selectExpr("id AS doc_id", "id % 2 AS label")
    samples = [
        count_rows_by(sample_labelled_docs(docs_df.repartition(n), labels_df, 40), "*")
        for n in (1, 5)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 40


def test_score_defaults_to_one_half_without_labels(spark):
    empty_model = QualityClassifier.fit(corpus(spark, []), create_labels_df(spark, []))
    assert empty_model.score(corpus(spark, [])).collect() == []
    assert empty_model.score(corpus(spark, [(1, "text")])).first().score == 0.5


def test_fit_uses_every_row_each_epoch_and_raises_if_not_converged():
    indices = np.arange(30_001)
    rows = SparseRows(np.arange(len(indices) + 1), indices % 2, 1 + indices / 1e6)
    seen = Counter()

    class SpyFactorisationMachine(FactorisationMachine):
        def gradient(self, batch, labels):
            seen.update(batch.values.tolist())
            return super().gradient(batch, labels)

    SpyFactorisationMachine.fit(rows, indices % 2, width=2)
    assert len(seen) == len(indices) and len(set(seen.values())) == 1
    with pytest.raises(RuntimeError, match="not settled"):
        FactorisationMachine.fit(rows, indices % 2, width=2, max_epochs=1)


def test_scores_match_pairwise_sum_over_document_features(spark, classifier):
    def reference_score(text: str | None) -> float:
        features, values = zip(
            *compute_quality_features((text or "").encode()).items(), strict=True
        )
        weights, *vectors = (
            classifier.machine.parameters[:, features].astype(float) * values
        )
        interactions = np.triu(np.transpose(vectors) @ vectors, 1)
        return 1 / (
            1 + np.exp(-classifier.machine.bias - weights.sum() - interactions.sum())
        )

    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{document(k)[0]} {document(3 * k + 1)[0]}" for k in range(300, 340)),
    ]
    scores = dict(classifier.score(corpus(spark, enumerate(texts))).collect())
    assert scores == pytest.approx(
        dict(enumerate(map(reference_score, texts))), abs=1e-5
    )
