"""Tests for near-duplicate vector detection, compared with brute-force pairwise cosine similarity."""

import numpy as np
import pyarrow as pa
import pytest

from quoteloom.llm.embedding_dedup import (
    RandomProjectionSearch,
    find_near_duplicate_vectors,
)
from tests.llm.samples import (
    count_rows_by,
    find_connected_components,
    table,
    with_conflicting_columns,
)


def create_embeddings_df(spark, rows):
    column_types = {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
    return with_conflicting_columns(table(spark, rows, **column_types))


def make_vector_with_cosine(
    vector: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    unit_vector = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(unit_vector))
    orthogonal -= (orthogonal @ unit_vector) * unit_vector
    return cosine * unit_vector + np.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal)


def planted(n_random: int, cluster_size: int) -> np.ndarray:
    """Generate pairs on both sides of the threshold, a chain, a dense cluster with outliers, and exact duplicates."""
    rng = np.random.default_rng(1)
    vectors = list(rng.standard_normal((n_random, 32)))
    cosines = (0.9499, 0.9501, 0.97, 0.99) * 8
    vectors += [
        3 * make_vector_with_cosine(vectors[i], cosine, rng)
        for i, cosine in enumerate(cosines)
    ]
    for _ in range(15):
        vectors.append(make_vector_with_cosine(vectors[-1], 0.96, rng))
    centre = rng.standard_normal(32)
    vectors += [
        make_vector_with_cosine(centre, 0.995 if i % 10 else 0.96, rng)
        for i in range(cluster_size)
    ]
    return rng.permutation(
        vectors + [vectors[-1]] * 20 + [vectors[1]] * 3 + [vectors[40]]
    )


@pytest.mark.parametrize(
    ("session", "loners", "crowd"), [("spark", 1500, 700), ("cramped", 60, 30)]
)
def test_links_and_components_match_brute_force(request, session, loners, crowd):
    vectors = planted(loners, crowd)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    roots = find_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    expected = {
        (i, int(adjacency[i].sum()) - 1, root, i == root): 1
        for i, root in roots.items()
    }

    embeddings_df = create_embeddings_df(
        request.getfixturevalue(session), enumerate(vectors.tolist())
    )
    assert (
        count_rows_by(
            find_near_duplicate_vectors(
                embeddings_df, RandomProjectionSearch(window=8, recall=0.9999)
            ),
            "*",
        )
        == expected
    )


@pytest.mark.parametrize(
    ("session", "cluster", "window"), [("spark", 1200, 8), ("cramped", 120, 1)]
)
def test_finds_pairs_within_cluster_of_unlinked_vectors(
    request, session, cluster, window
):
    """A third of the vectors share a topic, including pairs and one dense group of near-duplicates."""
    rng = np.random.default_rng(3)
    centre = rng.standard_normal(64)
    topic_vectors = [
        make_vector_with_cosine(centre, 0.95, rng) for _ in range(cluster // 2)
    ]
    near_duplicates = [
        make_vector_with_cosine(vector, 0.9501, rng)
        for vector in topic_vectors[: cluster // 4]
    ]
    dense_group = [
        make_vector_with_cosine(topic_vectors[0], 0.995, rng)
        for _ in range(cluster // 4)
    ]
    vectors = np.vstack(
        [
            topic_vectors,
            near_duplicates,
            dense_group,
            rng.standard_normal((2 * cluster, 64)),
        ]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    roots = find_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    expected = {
        (i, int(adjacency[i].sum()) - 1, root, i == root): 1
        for i, root in roots.items()
    }

    embeddings_df = create_embeddings_df(
        request.getfixturevalue(session), enumerate(vectors.tolist())
    )
    search = RandomProjectionSearch(window=window, recall=0.9999)
    assert (
        count_rows_by(find_near_duplicate_vectors(embeddings_df, search), "*")
        == expected
    )


def test_meets_target_recall_at_similarity_threshold(spark):
    rng = np.random.default_rng(2)
    originals = rng.standard_normal((10_000, 32))
    near_duplicates = [
        make_vector_with_cosine(vector, 0.95001, rng) for vector in originals
    ]
    embeddings_df = create_embeddings_df(
        spark, enumerate(np.vstack([originals, near_duplicates]).tolist())
    )
    nodes_df = embeddings_df.selectExpr(
        "vec_id AS node", "vec_id AS content", "embedding"
    )
    links_df = (
        RandomProjectionSearch(recall=0.99)
        .verified_links(nodes_df)
        .filter("abs(a - b) = 10000")
    )
    assert links_df.selectExpr("least(a, b)").distinct().count() >= 0.985 * len(
        originals
    )


def test_cost_grows_subquadratically_with_cluster_size(spark, monkeypatch):
    """All vectors have a pairwise cosine similarity of about 0.8, and 500 have a near-duplicate."""
    sorted_key_counts = []
    original_sorted = RandomProjectionSearch._sorted

    def sorted_spy(search, hashed_df, n_entries, *columns):
        if search.seed == 7:
            sorted_key_counts[-1] += n_entries
        return original_sorted(search, hashed_df, n_entries, *columns)

    monkeypatch.setattr(RandomProjectionSearch, "_sorted", sorted_spy)
    rng = np.random.default_rng(4)
    centre = rng.standard_normal(64)
    for cluster_size in (5_000, 20_000):
        sorted_key_counts.append(0)
        cluster = [
            make_vector_with_cosine(centre, 0.8**0.5, rng) for _ in range(cluster_size)
        ]
        near_duplicates = [
            make_vector_with_cosine(vector, 0.95001, rng) for vector in cluster[:500]
        ]
        embeddings_df = create_embeddings_df(
            spark, enumerate(np.vstack([cluster, near_duplicates]).tolist())
        )
        nodes_df = embeddings_df.selectExpr(
            "vec_id AS node", "vec_id AS content", "embedding"
        )
        components_df = RandomProjectionSearch(seed=7).components(nodes_df)
        assert components_df.filter(
            f"node - root = {cluster_size}"
        ).count() >= 0.99 * len(near_duplicates)
    assert sorted_key_counts[1] < 8 * sorted_key_counts[0]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [
        *enumerate(invalid_vectors * 2, 100),
        *[
            (1, [1.0, 1.0]),
            (1, [1.0, 1.0]),
            (2, [1e300, 1e300]),
            (None, [1e-300, 1e-300]),
        ],
        *[(3, [1.0, 1.0, 0.0]), (4, [-1.0, -1.0]), (None, [1.0, -1.0])],
    ]
    assert count_rows_by(
        find_near_duplicate_vectors(create_embeddings_df(spark, rows)), "*"
    ) == {
        **{(i, 0, i, True): 1 for i in range(100, 112)},
        (1, 3, 1, True): 2,
        (2, 3, 1, False): 1,
        (None, 3, 1, False): 1,
        (3, 0, 3, True): 1,
        (4, 0, 4, True): 1,
        (None, 0, None, True): 1,
    }


def test_handles_empty_table(spark):
    assert find_near_duplicate_vectors(create_embeddings_df(spark, [])).collect() == []


def test_pass_count_grows_slowly_with_vector_count():
    small_input_passes, large_input_passes = (
        RandomProjectionSearch().passes(count) for count in (10**4, 10**10)
    )
    assert small_input_passes < large_input_passes < 12 * small_input_passes
