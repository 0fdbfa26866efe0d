"""Tests for pooling moments across months and refreshing monthly summaries incrementally."""

from datetime import date
from functools import partial
from pathlib import Path

import numpy as np
import pytest

from quoteloom.operators import moments
from quoteloom.sources import families
from quoteloom.sources.month_summaries import summarize_months
from tests.support import Stop, stopping, utc, write_tables

SECTION = "commodities_index"


def pooled(spark, rows: list[tuple], months: int):
    df = spark.createDataFrame(rows, "month_start date, a double, b double")
    return moments.compute_trailing_moments(
        moments.monthly_moments(df, ["a", "b"]), months
    )


def test_correlation_is_numerically_stable_for_large_values(spark):
    rng = np.random.default_rng(0)
    a = 1e9 + rng.normal(size=240)
    b = a + rng.normal(size=240)
    rows = [(date(2024, 1 + i % 12, 1), float(a[i]), float(b[i])) for i in range(240)]
    year_df = pooled(spark, rows, 12).filter("month_start = '2024-12-01'")
    expected = pytest.approx(np.corrcoef(a, b)[0, 1], rel=1e-6)
    assert moments.compute_correlations(year_df, []).collect() == [
        ("a", "b", 240, expected)
    ]


def test_window_spans_calendar_months_and_includes_between_month_variance(spark):
    values_by_month = {
        1: [0.1, 0.1, 0.1],
        2: [0.1],
        4: [0.3],
        7: [None, float("nan")],
        8: [5.0],
    }
    rows = [
        (date(2024, month, 1), x, x)
        for month, values in values_by_month.items()
        for x in values
    ]
    moments_df = pooled(spark, rows, 3)
    stats = sorted(
        moments.compute_column_statistics(moments_df, ["month_start"]).collect()
    )[::2]
    assert [(row.month_start.month, row.n, row.std) for row in stats] == [
        (1, 3, 0.0),
        (2, 4, 0.0),
        (4, 2, pytest.approx(0.02**0.5)),
        (7, 0, None),
        (8, 1, None),
    ]
    correlations = sorted(
        moments.compute_correlations(moments_df, ["month_start"]).collect()
    )
    assert [row.r for row in correlations] == [None, None, pytest.approx(1), None, None]
    with pytest.raises(ValueError, match="at least one month"):
        pooled(spark, rows, 0)


def make_wide_table(values: dict[str | None, float]) -> dict[str, list[dict]]:
    rows = [
        {"date": day and utc(f"2024-{day}"), "vix": value}
        for day, value in values.items()
    ]
    return {f"wide_{SECTION}": rows}


def monthly_totals(spark, folder: Path) -> tuple[dict[int, float], list[str]]:
    """Return the summary's total per month and the input directories passed to the aggregation."""
    input_dirs = set()

    def sum_by_month(df):
        input_dirs.update(Path(file).parent.name for file in df.inputFiles())
        return df.groupBy("month_start").sum("vix")

    summary_df = summarize_months(
        spark, str(folder), SECTION, sum_by_month, f"{folder}/totals"
    )
    return {start.month: value for start, value in summary_df.collect()}, sorted(
        input_dirs
    )


def test_only_replaced_partitions_are_reread(spark, tmp_path):
    def create_family_df(name: str, values: dict):
        return families.read_family(
            spark, write_tables(tmp_path / name, make_wide_table(values)), SECTION
        )

    initial_df = create_family_df(
        "first", {"01-31T23:59:59": 1.0, "02-01": 2.0, "03-01": 3.0, None: 9.0}
    )
    families.write_families(spark, {SECTION: initial_df}, str(tmp_path), rows=4)
    get_totals = partial(monthly_totals, spark, tmp_path)
    assert get_totals()[0] == {1: 1, 2: 2, 3: 3}

    files_before = set(tmp_path.rglob("*"))
    assert get_totals() == ({1: 1, 2: 2, 3: 3}, [])
    assert set(tmp_path.rglob("*")) == files_before

    table = families.get_family_table(spark, str(tmp_path), SECTION)
    table.layout().write(
        create_family_df("late", {"02-01": 7.0, "04-01": 4.0}), f"{tmp_path}/months"
    )
    table.take_months(f"{tmp_path}/months", dropped=["2024-03-01"])
    with stopping(after=[f"{tmp_path}/.draft"]), pytest.raises(Stop):
        get_totals()
    assert get_totals() == (
        {1: 1, 2: 7, 4: 4},
        ["month=2024-02-01", "month=2024-04-01"],
    )


def test_unpartitioned_table_is_reread_only_when_files_change(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        monthly_totals(spark, tmp_path)
    write_tables(tmp_path, make_wide_table({"01-01": 1.0}))
    assert (
        monthly_totals(spark, tmp_path)[0]
        == monthly_totals(spark, tmp_path)[0]
        == {1: 1}
    )
    assert not (tmp_path / "_replaced").exists()
    write_tables(tmp_path, make_wide_table({"01-02": 2.0}))
    assert monthly_totals(spark, tmp_path)[0] == {1: 3}
