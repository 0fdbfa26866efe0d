"""Tests for SimHash, checked against per-bit vote counts and all-pairs Hamming distances."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from quoteloom.llm import simhash
from quoteloom.llm.components import connected_components
from quoteloom.llm.xxh64 import xxh64
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    count_rows_by,
    corpus,
    preserves_conflicting_columns,
    find_connected_components,
    generate_text,
    table,
)


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[k : k + 3])
        for k in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def find_fingerprint_components(fingerprints: set[int], limit: int) -> dict[int, int]:
    return find_connected_components(
        fingerprints,
        (p for p in combinations(fingerprints, 2) if hamming_distance(*p) <= limit),
    )


def compute_unsigned_fingerprints(texts: list[str | None]) -> list[int]:
    encoded = pa.array([(text or "").encode() for text in texts], pa.binary())
    return simhash.compute_fingerprints(encoded).view(np.uint64).tolist()


def test_fingerprints_match_reference_for_texts_with_few_words():
    for text in [
        *EDGE_CASE_TEXTS,
        "a B",
        "a b c",
        "a b c d",
        "a" + " " * 600_000 + "b",
    ]:
        assert compute_unsigned_fingerprints([text]) == [plain_fingerprint(text)]


def test_batched_fingerprints_respect_text_boundaries_and_do_not_overflow():
    texts = [
        "ha " * 65_537,
        "",
        "a B",
        generate_text(0, 140_000),
        None,
        "ho " * 200_000,
        *EDGE_CASE_TEXTS,
        " ",
    ]
    assert compute_unsigned_fingerprints(texts) == list(map(plain_fingerprint, texts))


@pytest.mark.parametrize("seed", [0, 42, 2**64 - 1])
def test_vectorized_xxh64_matches_xxhash_across_lengths(seed):
    rng = np.random.default_rng(0)
    data = rng.bytes(5_000)
    lengths = rng.permutation([*np.repeat([*range(100), 257], 300), 101, 1_000, 5_000])
    starts = rng.integers(0, len(data) - np.maximum(lengths, 1), endpoint=True)
    chunks = (
        data[start:][:length] for start, length in zip(starts, lengths, strict=True)
    )
    actual = xxh64(np.frombuffer(data, np.uint8), starts, lengths, seed)
    assert actual.tolist() == [xxhash.xxh64_intdigest(chunk, seed) for chunk in chunks]


@pytest.mark.parametrize(
    ("limit", "crowd_size"), [(2, 64), (2, 2), (0, 2), (1, 2), (3, 3)]
)
def test_edges_yield_same_components_as_all_pairs_search(spark, limit, crowd_size):
    rng = random.Random(limit)
    fingerprints = [0, -1, *(rng.randrange(-(2**63), 2**63) for _ in range(20))]
    for _ in range(500):
        bits = rng.sample(
            rng.choice([range(64), range(32), range(28, 36)]), rng.randint(1, 4)
        )
        flip_mask = sum(-(2**63) if bit == 63 else 1 << bit for bit in bits)
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)

    fingerprints_df = table(spark, zip(fingerprints), fingerprint=pa.int64())
    edges = simhash.link_fingerprints(fingerprints_df, limit, crowd_size).collect()
    assert all(0 < hamming_distance(*edge) <= limit for edge in edges)
    assert find_connected_components(
        fingerprints, edges
    ) == find_fingerprint_components(set(fingerprints), limit)


def test_skewed_bucket_is_linked_without_all_pairs_comparison(spark):
    """All fingerprints share their upper 32 bits; comparing all pairs takes over a billion steps."""
    skewed_df = spark.range(50_000).selectExpr(
        "xxhash64(id) & 4294967295 AS fingerprint"
    )
    edges_df = (
        simhash.link_fingerprints(skewed_df, 1, crowd_size=64)
        .selectExpr("a | b", "a & b")
        .distinct()
    )
    fingerprints = np.unique(skewed_df.toArrow()["fingerprint"])
    assert 2 * edges_df.count() == sum(
        np.isin(fingerprints ^ 1 << bit, fingerprints).sum() for bit in range(32)
    )


def test_clusters_exact_duplicates_near_duplicates_and_edge_cases(spark):
    base = generate_text(1, 1_500)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 200_000),
        *(generate_text(k, 50) for k in range(2, 30)),
    ]
    texts += [
        *(f"{base} {generate_text(k, k)}" for k in range(40)),
        *[base.upper()] * 30,
    ]
    rows = [
        *enumerate(texts, -5),
        (None, base),
        (None, "no id at all"),
        (-2, "x"),
        (-5, "same id"),
    ]
    docs_df = corpus(spark, rows)

    fingerprints = [plain_fingerprint(text) for _, text in rows]
    roots = find_fingerprint_components(set(fingerprints), 2)
    representatives = {}
    ordered = sorted(
        zip(rows, fingerprints, strict=True), key=lambda p: (p[0][0] is None, p[0][0])
    )
    for row, fingerprint in ordered:
        representatives.setdefault(roots[fingerprint], row)
    assert len(representatives) < len(set(fingerprints)) - 5

    actual = simhash.find_near_duplicates(docs_df).collect()
    assert Counter(
        (r.doc_id, r.fingerprint % 2**64, r.component_id) for r in actual
    ) == Counter(
        (row[0], fingerprint, representatives[roots[fingerprint]][0])
        for row, fingerprint in ordered
    )
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert count_rows_by(deduped_df, "doc_id", "text") == Counter(
        representatives.values()
    )
    assert preserves_conflicting_columns(deduped_df)


def test_empty_corpus_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(corpus(spark, [])).collect() == []


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(-(2**61), 2**61), 3_000)
    chain = nodes[:1_000]
    star = nodes[1_000:2_000]
    rest = nodes[2_000:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((max(star), leaf) for leaf in star),
        *(tuple(rng.choices(rest, k=2)) for _ in range(450)),
    ]
    components_df = connected_components(
        table(spark, edges * 2, a=pa.int64(), b=pa.int64())
    )
    expected = find_connected_components(nodes, edges).items()
    assert count_rows_by(components_df, "*") == Counter(
        (node, root) for node, root in expected if node != root
    )
