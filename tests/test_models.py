"""Tests for the models, checked against reference implementations and held-out data."""

import math
import statistics
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from quoteloom.models import forecast, gap_fill, large_moves, segments
from quoteloom.plans import models
from quoteloom.plans.shared_sql import DAILY_RETURNS_CTE
from tests import awkward
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    parametrize_all_datasets,
    parametrize_datasets,
    build_return_matrix,
    collect_rows,
    run_sql,
    write_tables,
)


@parametrize_all_datasets(models.clipped_return_statistics)
def test_sigma_clipping_matches_reference_implementation(result, data_dir):
    expected = []
    for instrument, returns in (
        build_return_matrix(data_dir).dropna(axis=1, thresh=2).items()
    ):
        values, n_rounds = returns.dropna().tolist(), 0
        while True:
            mean, std = statistics.mean(values), statistics.stdev(values)
            inliers = [
                value for value in values if abs(value - mean) <= 3 * std + 1e-12
            ]
            if inliers == values:
                break
            values, n_rounds = inliers, n_rounds + 1
        counts = {"n": returns.count(), "n_kept": len(values), "n_rounds": n_rounds}
        expected.append({"instrument": instrument, **counts, "mean": mean, "std": std})
    assert_rows_equal(result.to_pylist(), expected)


def run_garch_recursion(squares: list[float], omega: float, alpha: float, beta: float):
    variance, loss = statistics.fmean(squares), 0.0
    for square in squares:
        loss += (math.log(variance) + square / variance) / len(squares)
        variance = omega + alpha * square + beta * variance
    return loss, variance


@parametrize_all_datasets(models.volatility_models)
def test_garch_fits_match_reference_and_are_no_worse_than_grid_search(result, data_dir):
    squared = build_return_matrix(data_dir).dropna(axis=1, thresh=100) ** 2
    assert sorted(result["instrument"].to_pylist()) == sorted(
        squared.columns[squared.sum() > 0]
    )
    for fit in result.to_pylist():
        squares = squared[fit["instrument"]].dropna().tolist()
        omega = fit["omega"]
        alpha = fit["alpha"]
        beta = fit["beta"]
        assert fit["n"] == len(squares)
        assert omega > 0 and min(alpha, beta) >= 0 and alpha + beta < 1
        actual = (fit["loss"], fit["next_variance"])
        assert actual == pytest.approx(
            run_garch_recursion(squares, omega, alpha, beta), rel=1e-9
        )
        mean = statistics.fmean(squares)
        grid = ((a / 10, b / 10) for a in range(10) for b in range(10 - a))
        best_loss = min(
            run_garch_recursion(squares, mean * (1 - a - b), a, b)[0] for a, b in grid
        )
        assert fit["loss"] <= best_loss + 1e-9


@parametrize_all_datasets(models.large_move_model)
def test_large_moves_are_predicted_for_the_last_90_days(result, data_dir):
    labels = {
        (instrument, day): abs(value) > 0.02
        for instrument, returns in build_return_matrix(data_dir).items()
        for day, value in returns.dropna().iloc[5:].items()
    }
    last_day = max((day for _, day in labels), default=None)
    held_out = {
        key: label for key, label in labels.items() if last_day - key[1] < timedelta(90)
    }

    predictions = result.to_pandas()
    assert len(predictions) == len(held_out)
    assert predictions.set_index(["instrument", "day"]).large.to_dict() == held_out
    assert predictions.probability.between(0, 1).all()


@parametrize_datasets(["sample"], models.large_move_model)
def test_large_move_roc_auc_is_well_above_chance(result):
    predictions = result.to_pandas()
    ranks = predictions.probability.rank()
    n_positive = predictions.large.sum()
    auc = (ranks[predictions.large].mean() - (n_positive + 1) / 2) / (
        len(ranks) - n_positive
    )
    assert auc >= 0.62


def test_large_move_probabilities_have_no_lookahead_bias(spark, awkward_dir):
    returns = (
        build_return_matrix(awkward_dir).stack().rename("log_return").reset_index()
    )
    cutoff = returns.day.max() - timedelta(days=30)
    perturbed = returns.assign(
        log_return=returns.log_return.where(returns.day < cutoff, 0.5)
    )

    def predict_through_cutoff(pdf: pd.DataFrame) -> list[dict]:
        predictions = large_moves.predict_large_moves(
            spark.createDataFrame(pa.table(pdf))
        )
        return [
            row
            for row in collect_rows(predictions.drop("large"))
            if row["day"] <= cutoff
        ]

    assert_rows_equal(
        predict_through_cutoff(perturbed), predict_through_cutoff(returns)
    )


def compute_inertia(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = (points[labels == label] for label in set(labels))
    return sum(cluster.var(axis=0).sum() * len(cluster) for cluster in clusters)


def find_best_inertia(points: np.ndarray, tries: int = 200) -> float:
    rng = np.random.default_rng(1)
    best_inertia = math.inf
    for _ in range(tries):
        centroids = rng.permutation(points)[:5]
        for _ in range(15):
            labels = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        best_inertia = min(best_inertia, compute_inertia(points, labels))
    return best_inertia


@parametrize_all_datasets(models.instrument_segments)
def test_segments_have_exact_correlations_and_near_optimal_inertia(result, data_dir):
    returns = build_return_matrix(data_dir).dropna(axis=1, thresh=20)
    expected = (
        returns.corr(min_periods=20)
        .reindex(columns=models.SEGMENT_BENCHMARKS)
        .fillna(0)
    )

    actual = result.to_pandas().set_index("instrument").sort_index()
    assert list(actual.columns) == [
        "r_usd",
        "r_sp500",
        "r_gold",
        "r_crude_oil",
        "segment",
    ]
    assert list(actual.index) == list(expected.index)
    points = actual.drop(columns="segment").to_numpy()
    labels = actual.segment.to_numpy()
    np.testing.assert_allclose(points, expected, atol=1e-9)
    if len(actual):
        assert set(labels) == set(range(5))
        assert compute_inertia(points, labels) <= 1.1 * find_best_inertia(points)


def test_segment_count_is_capped_by_distinct_points(spark):
    points_df = spark.range(30).selectExpr("id % 3 * 0.1D AS x", "-0.5D AS y")
    actual = {
        (row.x, row.segment)
        for row in segments.assign_segments(points_df, "xy", 5).collect()
    }
    assert sorted(segment for _, segment in actual) == [0, 1, 2]


def test_segments_recover_well_separated_clusters(spark):
    blobs_df = spark.range(30_000).selectExpr(
        "id % 5 AS blob",
        "id % 5 * 0.4D - 0.9D + rand(1) * 0.2D AS x",
        "rand(2) * 0.3D AS y",
    )
    actual = (
        segments.assign_segments(blobs_df, "xy", 5)
        .select("blob", "segment")
        .distinct()
        .collect()
    )
    assert sorted(row.segment for row in actual) == list(range(5))


def test_densely_packed_points_give_five_segments_with_low_inertia(spark):
    points = 0.9 + np.random.default_rng(2).normal(0, 1e-4, (6_000, 4)) * [1, 2, 3, 4]
    df = spark.createDataFrame(pa.table(list(points.T), list("abcd")))
    actual = segments.assign_segments(df, "abcd", 5).toPandas()
    assert set(actual.segment) == set(range(5))
    inertia = compute_inertia(
        actual[list("abcd")].to_numpy(), actual.segment.to_numpy()
    )
    assert inertia <= 1.1 * find_best_inertia(points, tries=20)


def test_fit_raises_when_it_does_not_converge(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(segments, "_MAX_STEPS", 1)
    monkeypatch.setattr(large_moves, "_MAX_STEPS", 1)
    with pytest.raises(RuntimeError, match="settle"):
        segments.assign_segments(spark.range(50).selectExpr("sqrt(id) AS x"), "x", 2)
    with pytest.raises(RuntimeError, match="settle"):
        models.large_move_model(spark, awkward_dir)


def load_silver_rows(data_dir: str) -> pd.DataFrame:
    pdf = pd.read_parquet(f"{data_dir}/wide_commodities.parquet").dropna(subset="date")
    pdf = pdf.sort_values("date", ignore_index=True).replace([np.inf, -np.inf], np.nan)
    return pdf.assign(hidden=pdf.date.dt.day.between(10, 14) & pdf.silver.notna())


@parametrize_all_datasets(models.learned_gap_fill)
def test_every_held_out_or_missing_silver_price_is_imputed(result, data_dir):
    pdf = load_silver_rows(data_dir).rename(columns={"silver": "actual"})
    expected = pdf[pdf.hidden | pdf.actual.isna()][["date", "hidden", "actual"]]
    expected = pa.Table.from_pandas(expected, preserve_index=False)
    assert_rows_equal(result.drop_columns("estimate").to_pylist(), expected.to_pylist())
    assert np.isfinite(result["estimate"].to_numpy()).all()


@parametrize_datasets(["sample"], models.learned_gap_fill)
def test_gap_imputation_beats_linear_interpolation(result, data_dir):
    pdf = load_silver_rows(data_dir)
    estimates = result.to_pandas()
    baseline = pdf.silver.mask(pdf.hidden).interpolate(limit_direction="both")
    baseline_mae = (baseline - pdf.silver)[pdf.hidden].abs().mean()
    assert (estimates.estimate - estimates.actual).abs().mean() <= 0.9 * baseline_mae


def test_single_value_imputation_beats_linear_interpolation(spark, sample_dir):
    pdf = load_silver_rows(sample_dir).drop(columns="hidden")
    pdf["actual"] = pdf.silver.where(pdf.index % 9 == 4)
    pdf["silver"] = pdf.silver.mask(pdf.actual.notna())
    baseline_mae = (pdf.silver.interpolate() - pdf.actual).abs().mean()

    feature_cols = ["gold", "copper", "crude_oil", "brent_oil"]
    imputed_df = gap_fill.impute_gaps(
        spark.createDataFrame(pa.table(pdf)), "silver", feature_cols
    )
    assert (
        imputed_df.selectExpr("avg(abs(estimate - actual))").first()[0]
        <= 0.9 * baseline_mae
    )


@parametrize_datasets(["awkward"], models.learned_gap_fill)
def test_held_out_prices_do_not_leak_into_estimates(result, spark, tmp_path):
    perturbed = [
        row | {"silver": 1e6} if row["date"] and 10 <= row["date"].day <= 14 else row
        for row in awkward.tables()["wide_commodities"]
    ]
    rerun_df = models.learned_gap_fill(
        spark, write_tables(tmp_path, {"wide_commodities": perturbed})
    )
    columns = ["date", "estimate"]
    assert_rows_equal(
        collect_rows(rerun_df.select(columns)), result.select(columns).to_pylist()
    )


@parametrize_all_datasets(models.market_factors)
def test_factor_loadings_match_numpy_svd(result, data_dir):
    returns = build_return_matrix(data_dir)
    returns = returns.loc[:, (returns.count() >= 20) & (returns.abs().sum() > 0)]
    actual = result.to_pandas().set_index("instrument").sort_index()
    assert actual.n.to_dict() == returns.count().to_dict()
    if len(actual):
        vectors = returns.fillna(0).to_numpy()
        u, singular_values, _ = np.linalg.svd(
            (vectors / np.linalg.norm(vectors, axis=0)).T
        )
        loadings = u[:, :3] * singular_values[:3] * np.sign(u[:, :3].sum(axis=0))
        np.testing.assert_allclose(actual.filter(like="loading"), loadings, atol=1e-9)
        np.testing.assert_allclose(
            actual.explained, (loadings**2).sum(axis=1), atol=1e-9
        )


@parametrize_all_datasets(models.currency_forecast_backtest)
def test_backtest_forecasts_every_currency_return_in_trailing_year(result, data_dir):
    targets_sql = f"""
        WITH {DAILY_RETURNS_CTE}
        SELECT instrument, day, log_return AS actual
        FROM returns JOIN instruments USING (instrument)
        WHERE family = 'fx' QUALIFY day >= max(day) OVER () - 365
    """
    assert_tables_equal(result.drop_columns("forecast"), run_sql(targets_sql, data_dir))
    assert np.isfinite(result["forecast"].to_numpy()).all()


@parametrize_datasets(["sample"], models.currency_forecast_backtest)
def test_major_currency_forecasts_meet_directional_accuracy_threshold(result):
    pdf = result.to_pandas().query(
        "instrument in ['USD', 'JPY', 'EUR', 'CNY'] and actual != 0"
    )
    assert len(pdf) >= 800
    assert (np.sign(pdf.forecast) == np.sign(pdf.actual)).mean() >= 0.6


def test_forecasts_have_no_lookahead_bias(spark, awkward_dir):
    returns = (
        build_return_matrix(awkward_dir).stack().rename("log_return").reset_index()
    )
    cutoff = returns.day.max() - timedelta(days=45)
    perturbed = returns.assign(
        log_return=returns.log_return.where(returns.day < cutoff, 0.5)
    )

    def forecast_through_cutoff(pdf: pd.DataFrame) -> list[dict]:
        df = spark.createDataFrame(pa.table(pdf))
        forecasts_df = forecast.backtest(
            df.where("instrument = 'JPY'"), df, ["SP500", "JPY", "RICE"]
        )
        return [
            row
            for row in collect_rows(forecasts_df.drop("actual"))
            if row["day"] <= cutoff
        ]

    assert_rows_equal(
        forecast_through_cutoff(perturbed), forecast_through_cutoff(returns)
    )
