"""Check all report columns against reference implementations, on samples with injected duplicates."""

import base64
import os
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken

from quoteloom.llm import byte_bpe, reports
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, find_connected_components
from tests.llm.test_embedding_dedup import make_vector_with_cosine
from tests.llm.test_simhash import find_fingerprint_components, plain_fingerprint
from tests.llm.test_substring_dedup import deduplicate_brute_force
from tests.support import assert_rows_equal, assert_tables_equal, sql_for

REPORTS = (
    reports.exact_duplicates,
    reports.archived_pages,
    reports.embedding_groups,
    reports.source_mix,
    reports.repeated_passages,
    reports.borrowed_passages,
    reports.repetitive_runs,
    reports.token_round_trip,
    reports.simhash_groups,
    reports.shared_openings,
)
CHAT_COLUMNS = ("conv_id", "turn", "role", "text")


@pytest.fixture(scope="module")
def planted_dir(sample_dir, tmp_path_factory):
    """Return a directory with the first rows of each sample table plus synthetic test rows."""
    data_dir = tmp_path_factory.mktemp("planted")
    rng = np.random.default_rng(0)

    def write_augmented_table(name: str, make_extra_rows) -> None:
        sample = pq.read_table(f"{sample_dir}/{name}.parquet")[:300]
        rows, id_column = sample.to_pylist(), sample.column_names[0]
        rows += [
            row | {id_column: row_id}
            for row_id, row in enumerate(make_extra_rows(rows), 10_000)
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, sample.schema), data_dir / f"{name}.parquet"
        )

    def make_near_duplicate_texts(rows: list[dict]) -> list[dict]:
        longest = sorted((row["text"] for row in rows), key=len)[-4:]
        variants = [
            variant
            for text in longest
            for variant in (text, text.title(), f"{text} and more")
        ]
        return [
            {"text": text} for text in (*variants, *EDGE_CASE_TEXTS, "to and fro " * 9)
        ]

    def make_near_duplicate_vectors(rows: list[dict]) -> list[dict]:
        pairs = zip(rows, [0.9499, 0.9501, 0.98, 1.0] * 10, strict=False)
        return [
            {"embedding": make_vector_with_cosine(np.array(r["embedding"]), c, rng)}
            for r, c in pairs
        ]

    write_augmented_table("documents", make_near_duplicate_texts)
    write_augmented_table("embeddings", make_near_duplicate_vectors)
    write_augmented_table(
        "pages",
        lambda rows: [{"html": html} for html in (None, "x" * 999, "é" * 500)] * 3,
    )
    write_augmented_table("conversations", lambda rows: rows[:30])
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, planted_dir):
    with ThreadPoolExecutor(5) as pool:
        submit_report = partial(
            pool.submit, lambda report: report(spark, planted_dir).toArrow()
        )
        return {report: submit_report(report) for report in REPORTS}


def read_rows(planted_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{planted_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def assert_rows(result: pa.Table, expected) -> None:
    assert Counter(tuple(row.values()) for row in result.to_pylist()) == Counter(
        expected
    )


@pytest.fixture
def texts(planted_dir):
    return read_rows(planted_dir, "documents", "doc_id", "text")


@pytest.mark.parametrize("plan", [reports.exact_duplicates, reports.archived_pages])
def test_duplicate_and_revisit_reports_match_reference_sql(plan, planted_dir, results):
    result = results[plan].result()
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.read_parquet(f"{planted_dir}/{name}.parquet").create_view(name)
        assert_tables_equal(result, pa.table(conn.sql(sql_for(plan))))
    assert len(set(result.column(3).to_pylist())) == 2


def test_embedding_groups(planted_dir, results):
    result = results[reports.embedding_groups].result()
    ids, vectors = map(
        np.array, zip(*read_rows(planted_dir, "embeddings", "vec_id", "embedding"))
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    roots = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    degrees = dict(zip(roots, (adjacency.sum(axis=1) - 1).tolist(), strict=True))
    assert sum(degrees.values()) >= 40
    assert_rows(
        result,
        (
            (vec_id, degrees[vec_id], root, vec_id == root)
            for vec_id, root in roots.items()
        ),
    )


def test_source_mix(planted_dir, results):
    result = results[reports.source_mix].result()
    docs = read_rows(planted_dir, "documents", "doc_id", "source", "text")
    sizes = {
        doc_id: (source, len(plain.split_words(text))) for doc_id, source, text in docs
    }
    sources = sorted(
        {source for source, _ in sizes.values()}, key=lambda s: (s is None, s)
    )
    weights = np.resize([5, 2, 1], len(sources))
    totals = np.array(
        [sum(n for s, n in sizes.values() if s == source) for source in sources]
    )
    is_capped = np.zeros(len(sources), bool)
    for _ in sources:
        remaining_budget = 1.5 * totals.sum() - 2 * totals[is_capped].sum()
        targets = np.where(
            is_capped,
            2 * totals,
            remaining_budget * weights / weights[~is_capped].sum(),
        )
        is_capped |= targets > 2 * totals

    actual = result.to_pylist()
    assert {row["doc_id"]: (row["source"], row["size"]) for row in actual} == sizes
    for source, total, target in zip(sources, totals, targets, strict=True):
        source_rows = [row for row in actual if row["source"] == source]
        assert all(
            (r["source_size"], r["target"]) == (total, pytest.approx(target))
            for r in source_rows
        )
        assert all(
            row["taken"] in (0, row["size"], 2 * row["size"]) for row in source_rows
        )
        assert (
            abs(sum(r["taken"] for r in source_rows) - target)
            <= max(r["size"] for r in source_rows) / 2
        )


def test_repeated_passages(texts, results):
    result = results[reports.repeated_passages].result()
    expected = [
        (doc_id, size, size - len(deduplicated), len(spans), plain.sha256(deduplicated))
        for doc_id, (size, spans, deduplicated) in deduplicate_brute_force(
            texts, 100
        ).items()
    ]
    assert_rows(result, expected)


def test_borrowed_passages(texts, results):
    result = results[reports.borrowed_passages].result()
    expected = plain.remove_shared_windows(texts, 13)
    assert_rows(
        result,
        ((*counts, plain.sha256(deduplicated)) for *counts, deduplicated in expected),
    )


def test_repetitive_runs(texts, results):
    result = results[reports.repetitive_runs].result()
    expected = [
        plain.run_summary(doc_id, plain.split_words(text)) for doc_id, text in texts
    ]
    assert_rows_equal(result.to_pylist(), expected)


def test_token_round_trip(texts, results):
    result = results[reports.token_round_trip].result()
    lines = (
        Path(os.environ["TOKENIZER_DIR"], byte_bpe.DEFAULT_RANK_FILE)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    options = {
        "pat_str": byte_bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    encode = tiktoken.Encoding("whole", **options).encode_ordinary

    def build_expected_row(doc_id: int, text: str) -> tuple:
        token_ids = encode(text)
        return (
            doc_id,
            len(token_ids),
            plain.sha256(",".join(map(str, token_ids))),
            plain.sha256(text),
        )

    assert_rows(
        result, (build_expected_row(doc_id, text or "") for doc_id, text in texts)
    )


def test_simhash_groups(texts, results):
    result = results[reports.simhash_groups].result()
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in sorted(texts)}
    roots = find_fingerprint_components(set(fingerprints.values()), 2)
    min_doc_ids = {}
    groups = {
        doc_id: min_doc_ids.setdefault(roots[value], doc_id)
        for doc_id, value in fingerprints.items()
    }
    assert len(min_doc_ids) < len(set(fingerprints.values()))
    assert_rows(
        result,
        ((k, f"{fingerprints[k]:016x}", root, k == root) for k, root in groups.items()),
    )


def test_shared_openings(planted_dir, results):
    result = results[reports.shared_openings].result()
    conversations = {}
    for conv_id, _, *turn in sorted(
        read_rows(planted_dir, "conversations", *CHAT_COLUMNS)
    ):
        conversations.setdefault(conv_id, []).append(tuple(turn))
    assert_rows_equal(result.to_pylist(), plain.trie_summary(conversations))
