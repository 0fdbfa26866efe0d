"""Tests that the selection algorithm computes exact quartiles, using NumPy as the reference."""

from dataclasses import astuple

import numpy as np
import pyarrow as pa
import pytest

from quoteloom.operators.selection import Selection, detect_long_series
from quoteloom.operators.statistics import QUARTILES, summarize
from quoteloom.sources.scratch import materialize
from tests.support import get_physical_plan

RNG = np.random.default_rng(0)
SERIES = {
    "hot": RNG.normal(size=120_002),
    "ties": RNG.integers(-2, 3, 20_000).astype(float),
    "two halves": np.repeat([-1e9, 1e9], 5_000) + RNG.random(10_000),
    "constant": np.full(9_000, 0.1),
    "ascending": np.arange(10_003.0),
    "nearly all missing": np.append(np.full(9_000, np.nan), [1.0, 3.0, 5.0, 7.0]),
    **{f"short {size}": RNG.random(size) for size in (1, 2, 3, 4, 500)},
}


@pytest.fixture(scope="module")
def quotes(spark):
    instruments = np.repeat(list(SERIES), list(map(len, SERIES.values())))
    table = pa.table(
        {"instrument": instruments, "close": np.concatenate(list(SERIES.values()))}
    )
    return materialize(spark.createDataFrame(table).repartition(5))


def assert_quartiles_match_numpy(quotes_df, selection: Selection) -> list:
    """Assert that the quartiles match NumPy and return the tally DataFrame of each attempt."""
    tally_dfs = []

    class RecordingSelection(Selection):
        def tally(self, *args):
            tally_dfs.append(super().tally(*args))
            return tally_dfs[-1]

    summary = summarize(
        quotes_df, "instrument", "close", RecordingSelection(*astuple(selection))
    ).collect()
    assert {row.instrument for row in summary} == set(SERIES)
    for row in summary:
        expected = np.nanquantile(SERIES[row.instrument], list(QUARTILES.values()))
        np.testing.assert_allclose(
            [row[name] for name in QUARTILES], expected, 1e-12, 1e-7
        )
    return tally_dfs


def test_long_series_shuffle_only_values_within_quantile_bounds(quotes):
    long_series = detect_long_series(quotes, "instrument")["instrument"].to_pylist()
    assert set(long_series) == {
        name for name, values in SERIES.items() if len(values) > 500
    }
    (tally_df,) = assert_quartiles_match_numpy(
        quotes, Selection.of(quotes.sparkSession, QUARTILES.values())
    )
    assert tally_df.count() < 0.02 * quotes.count()
    plan = get_physical_plan(tally_df)
    assert plan.count("hashpartitioning") == 1 and "partial_count" in plan


def test_retries_with_wider_bounds_when_quantile_is_missed(quotes):
    coarse_selection = Selection(tuple(QUARTILES.values()), margin=0.002, accuracy=4)
    tally_dfs = assert_quartiles_match_numpy(quotes, coarse_selection)
    first_count, last_count = (
        tally_dfs[i].select("instrument", "share").distinct().count() for i in (0, -1)
    )
    assert len(tally_dfs) > 1 and 0 < last_count < first_count
