"""Tests that sketches and LSH similarity search stay within error bounds of exact results."""

import math
from collections import defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from quoteloom.operators.similarity import choose_lsh_parameters
from quoteloom.operators.statistics import (
    ESTIMATED_QUANTILES,
    estimate_coverage,
    estimate_quantiles,
)
from quoteloom.plans import statistics
from quoteloom.plans.comovement import approx_comoving_pairs
from quoteloom.plans.shared_sql import VALUED_QUOTES_CTE
from tests.support import (
    assert_tables_equal,
    parametrize_all_datasets,
    parametrize_datasets,
    build_return_matrix,
    run_sql,
)


@parametrize_all_datasets(statistics.approx_quartiles)
def test_quantile_rank_error_is_within_half_a_percent(result, data_dir):
    values_by_group = defaultdict(list)
    for quote in run_sql(
        f"WITH {VALUED_QUOTES_CTE} FROM valued ORDER BY value", data_dir
    ).to_pylist():
        for period in (str(quote["day"].year), "all"):
            values_by_group[quote["instrument"], period].append(quote["value"])

    rows = result.to_pylist()
    assert sorted((row["instrument"], row["period"]) for row in rows) == sorted(
        values_by_group
    )
    for row in rows:
        values = values_by_group[row["instrument"], row["period"]]
        n = len(values)
        assert (row["n"], row["min_value"], row["max_value"]) == (
            n,
            values[0],
            values[-1],
        )
        estimates = [row[name] for name in ESTIMATED_QUANTILES]
        assert estimates == sorted(estimates)
        for estimate, q in zip(estimates, ESTIMATED_QUANTILES.values(), strict=True):
            min_rank = max(1, math.floor((q - 0.005) * n))
            max_rank = min(n, math.ceil((q + 0.005) * n) + 1)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


@parametrize_all_datasets(statistics.approx_coverage_counts)
def test_distinct_counts_are_within_five_percent(result, data_dir):
    estimated, exact = (
        table.to_pandas().set_index(["section", "period"]).sort_index()
        for table in (result, run_sql(statistics.EXACT_COVERAGE_COUNTS_SQL, data_dir))
    )
    pd.testing.assert_series_equal(estimated.n_quotes, exact.n_quotes)
    assert ((estimated - exact).abs() <= np.maximum(0.05 * exact, 2)).all(axis=None)


def test_error_bounds_hold_when_input_far_exceeds_sketch_size(spark):
    n_rows = 1_000_000
    history_df = spark.range(n_rows).selectExpr(
        "'GOLD' AS instrument",
        "timestamp_seconds(id DIV 2 * 150) AS date",
        f"double(id * 7919 % {n_rows}) AS value",
    )
    overall = estimate_quantiles(history_df).where("period = 'all'").first()
    ranks = {name: overall[name] / n_rows for name in ESTIMATED_QUANTILES}
    assert overall.n == n_rows
    assert ranks == pytest.approx(ESTIMATED_QUANTILES, abs=0.005)

    sections_df = spark.sql("SELECT 'GOLD' AS instrument, 'commodities' AS section")
    total = (
        estimate_coverage(history_df, sections_df)
        .where("section = 'all' AND period = 'all'")
        .first()
    )
    assert total[2:] == pytest.approx((n_rows, 1, n_rows / 2), rel=0.05)


@parametrize_all_datasets(approx_comoving_pairs)
def test_similar_pairs_have_exact_cosines_and_high_recall(result, data_dir):
    returns = build_return_matrix(data_dir)
    vectors = returns.loc[
        :, (returns.count() >= 20) & (returns.abs().sum() > 0)
    ].fillna(0)
    normalized = vectors / np.linalg.norm(vectors, axis=0)
    cosines = {
        (a, b): normalized[a] @ normalized[b]
        for a, b in combinations(sorted(normalized), 2)
    }
    expected = {pair: cosine for pair, cosine in cosines.items() if cosine >= 0.8}

    actual = {(a, b): cosine for a, b, cosine in map(dict.values, result.to_pylist())}
    assert len(actual) == result.num_rows
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})
    assert len(actual) >= 0.9 * len(expected)


@parametrize_datasets(["awkward"], approx_comoving_pairs)
def test_similar_pairs_do_not_depend_on_the_tile_size(result, spark, data_dir):
    assert_tables_equal(result, approx_comoving_pairs(spark, data_dir).toArrow())


@pytest.mark.parametrize("buckets", [0, 3, 1_000, 10**7])
def test_lsh_parameters_meet_false_negative_rate_for_any_bucket_count(buckets):
    bands, bits = choose_lsh_parameters(buckets, 0.8, 0.01)
    collision_prob = 1 - math.acos(0.8) / math.pi
    assert 2**bits >= buckets
    assert (
        (1 - collision_prob**bits) ** bands
        <= 0.01
        < (1 - collision_prob**bits) ** (bands - 1)
    )
