"""Tests for the wide-table analyses, checked against pandas and hand-computed rows."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quoteloom.operators.charts import histograms
from quoteloom.operators.chunks import Chunks
from quoteloom.operators.interpolation import interpolate
from quoteloom.operators.joins import merge
from quoteloom.operators.latest import tail
from quoteloom.plans import recent_analysis, year_analysis
from quoteloom.sources.families import currency_section
from tests import awkward
from tests.awkward import FX_SECTION, FX_TABLE
from tests.support import assert_tables_equal, collect_rows, run_sql, utc, write_tables


def read_wide_as_pandas(data_dir, section):
    return pd.read_parquet(f"{data_dir}/wide_{section}.parquet").replace(
        [np.inf, -np.inf], np.nan
    )


def test_year_report_matches_pandas(spark, sample_dir, tmp_path):
    series = list(year_analysis.SERIES)
    rates = read_wide_as_pandas(sample_dir, currency_section(spark, sample_dir))
    rates = rates[rates.date >= rates.date.max() - timedelta(days=365)]
    joined = rates.merge(read_wide_as_pandas(sample_dir, "commodities"))
    year_pdf = joined.sort_values(["date", *series], na_position="first")[
        series
    ].interpolate()

    year_analysis.year_report(spark, sample_dir, str(tmp_path))

    def read_output(name):
        return pd.read_parquet(tmp_path / f"year_{name}")

    np.testing.assert_allclose(
        read_output("interpolated").sort_values("pos")[series], year_pdf, rtol=1e-12
    )
    matrix = read_output("correlation").set_index("variable")
    pd.testing.assert_frame_equal(matrix, year_pdf.corr(), check_names=False, rtol=1e-9)
    statistics = read_output("statistics").set_index("statistic")
    pd.testing.assert_frame_equal(
        statistics, year_pdf.describe(), check_names=False, rtol=1e-9
    )
    assert_matches_numpy_histogram(read_output("histograms"), year_pdf)
    assert len(read_output("lines")) == year_pdf.size
    assert set(read_output("simplified_lines").series.value_counts()) == {
        year_analysis.LINE_POINTS
    }
    pair_counts = (
        read_output("heat_map").query("var_x != var_y").set_index(["var_x", "var_y"]).n
    )
    assert (
        read_output("density").groupby(["var_x", "var_y"]).n.sum().to_dict()
        == pair_counts.to_dict()
    )


def assert_matches_numpy_histogram(
    bins: pd.DataFrame, source_pdf: pd.DataFrame
) -> None:
    for name, values in source_pdf.items():
        counts, edges = np.histogram(values.dropna())
        actual = bins[bins.series == name].sort_values("bin")
        assert actual.n.tolist() == counts.tolist()
        np.testing.assert_allclose(
            [actual.lower_bound, actual.upper_bound], [edges[:-1], edges[1:]]
        )


def test_histograms_keep_empty_bins_and_match_numpy_edge_handling(spark):
    columns = {
        "edges": np.arange(11) / 10,
        "ends": [0.0] * 10 + [7.0],
        "flat": 3.0,
        "none": np.nan,
    }
    pdf = pd.DataFrame(columns)
    df = spark.createDataFrame(pa.table(pdf.assign(date=utc("2024-01-01"))))
    assert_matches_numpy_histogram(histograms(df, list(columns)).toPandas(), pdf)


def test_disjoint_dates_give_full_shape_results_with_nulls(spark, tmp_path):
    days = {FX_TABLE: "2024-01-01", "wide_commodities": "2024-01-02"}
    row = {"usd": 1.0, "gold": 1.0}
    tables = {name: [row | {"date": utc(day)}] for name, day in days.items()}
    data_dir = write_tables(tmp_path, tables | {"board": awkward.board()})
    joined = read_wide_as_pandas(data_dir, FX_SECTION).merge(
        read_wide_as_pandas(data_dir, "commodities")
    )
    year_pdf = joined[list(year_analysis.SERIES)]
    for report, expected in (
        (
            recent_analysis.corr_matrix_last30,
            joined[list(recent_analysis.SERIES)].corr(),
        ),
        (year_analysis.corr_matrix_year, year_pdf.corr()),
        (year_analysis.describe_year, year_pdf.describe()),
    ):
        actual = report(spark, data_dir).toArrow().to_pandas()
        pd.testing.assert_frame_equal(
            actual.set_index(actual.columns[0]), expected, check_names=False
        )


def test_merge_last30_sorts_by_date_with_nulls_last(spark, awkward_dir):
    dates = [
        row["date"]
        for row in collect_rows(recent_analysis.merge_last30(spark, awkward_dir))
    ]
    assert dates == [*sorted(filter(None, dates)), None, None, None, None]


def test_recent_report_matches_pandas(spark, awkward_dir, tmp_path):
    rates, prices = (
        pdf.sort_values(list(pdf.columns), na_position="last").tail(30)
        for pdf in (
            read_wide_as_pandas(awkward_dir, FX_SECTION),
            read_wide_as_pandas(awkward_dir, "commodities"),
        )
    )
    expected = rates.merge(prices)[list(recent_analysis.SERIES)].corr()

    recent_analysis.recent_report(spark, awkward_dir, str(tmp_path))

    matrix = pd.read_parquet(tmp_path / "recent_correlation").set_index("variable")
    pd.testing.assert_frame_equal(matrix, expected, check_names=False, rtol=1e-9)
    expected_lines = run_sql(recent_analysis.SERIES_LAST30_SQL, awkward_dir)
    assert_tables_equal(pq.read_table(tmp_path / "recent_lines"), expected_lines)


def test_missing_or_corrupt_table_does_not_block_other_tables(spark, tmp_path):
    valid_tables = {
        name: awkward.tables()[name] for name in ("board", FX_TABLE, "wide_stock")
    }
    data_dir = write_tables(tmp_path, valid_tables)
    # Simulate a corrupt table with a file that is not valid Parquet.
    (tmp_path / "wide_grains.parquet").write_text("damaged beyond repair")

    rows = collect_rows(recent_analysis.tail_families(spark, data_dir))

    assert [row["section"] for row in rows if not row["error"]] == [FX_SECTION] * 5 + [
        "stock"
    ] * 5
    errors = {row["section"]: row["error"] for row in rows if row["error"]}
    assert errors.keys() == {
        "grains",
        "commodities",
        "commodities_index",
        "interest_rate",
    }
    assert all(f"wide_{section}.parquet" in error for section, error in errors.items())


def test_tail_treats_null_dates_as_latest_and_sorts_them_last(spark):
    dates = [
        utc("2024-01-03"),
        None,
        utc("2024-01-01"),
        utc("2024-01-04"),
        None,
        utc("2024-01-02"),
    ]
    df = spark.createDataFrame(
        pa.table({"date": dates, "x": [3.0, 6.0, 1.0, 4.0, 5.0, 2.0]})
    )
    assert [row.x for row in tail(df, 4).collect()] == [3, 4, 5, 6]


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_merge_is_null_safe_and_fans_out_duplicate_keys(session, request):
    spark = request.getfixturevalue(session)
    left = pa.table({"key": ["a", "a", None, "b"], "id": [1, 2, 3, 4]})
    right = pa.table({"key": ["a", "a", "a", None, None], "id": [5, 6, 6, 7, 8]})
    merged_df = merge(
        spark.createDataFrame(left), spark.createDataFrame(right), ["key"]
    )
    assert merged_df.columns == ["key", "id_x", "id_y"]
    pairs = sorted((row.id_x, row.id_y) for row in merged_df.collect())
    assert pairs == [(1, 5), (1, 6), (1, 6), (2, 5), (2, 6), (2, 6), (3, 7), (3, 8)]


def test_interpolation_uses_row_position_not_time(cramped):
    series = {"day": [1, 2, 10, 11, 12, 13], "x": [None, 1.0, None, np.nan, 4.0, None]}
    df = cramped.createDataFrame(pa.table(series))
    filled_df = interpolate(df, Chunks.of(df, None, ["day"]), ["day"], ["x"])
    assert [tuple(row) for row in sorted(filled_df.collect())] == [
        (1, None, 0),
        (2, 1, 1),
        (10, 2, 2),
        (11, 3, 3),
        (12, 4, 4),
        (13, 4, 5),
    ]
