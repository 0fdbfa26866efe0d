"""Tests for column expressions, checked against hand-computed values or exact arithmetic."""

import math
import random
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

import pyarrow as pa
import pytest
from quoteloom.functions import utc as calendar
from quoteloom.functions.aggregates import pearson_corr, slope
from quoteloom.functions.formatting import format_two_decimals
from tests.support import utc


def evaluate(spark, expression, values):
    df = spark.createDataFrame(pa.table({"x": list(values)}))
    return df.select(expression).toArrow().column(0).to_pylist()


def test_format_two_decimals_handles_edge_cases(spark):
    cases = [
        (1.005, "1.00"),
        (2.675, "2.67"),
        (0.125, "0.13"),
        (-0.125, "-0.13"),
        (0.005, "0.01"),
        (0.995, "0.99"),
        (99.999, "100.00"),
        (-0.001, "-0.00"),
        (-0.0, "0.00"),
        (1234567.891, "1234567.89"),
        (1e23, "99999999999999991611392.00"),
        (math.nan, "NaN"),
        (math.inf, "Infinity"),
        (-math.inf, "-Infinity"),
        (None, None),
    ]
    values, expected = zip(*cases, strict=True)
    assert evaluate(spark, format_two_decimals("x"), values) == list(expected)


def test_format_two_decimals_matches_exact_decimal_rounding(spark):
    rng = random.Random(1)
    midpoints = [
        rng.randrange(10 ** rng.randrange(1, 15)) / 100 + 0.005 for _ in range(2_000)
    ]
    boundaries = [*midpoints, *(2.0**power for power in (*range(-12, 70), 500, 1023))]
    values = [
        math.nextafter(x, towards) for x in boundaries for towards in (0, x, math.inf)
    ]
    values += [rng.uniform(-1, 1) * 10.0 ** rng.randrange(-5, 308) for _ in range(40)]
    context = Context(prec=400, rounding=ROUND_HALF_UP)
    expected = [
        str(context.quantize(Decimal(value), Decimal("0.01"))) for value in values
    ]
    assert evaluate(spark, format_two_decimals("x"), values) == expected


def test_date_functions_use_utc_regardless_of_session_time_zone(spark):
    instants = [
        utc("2024-03-01T00:00"),
        utc("2024-02-29T23:59:59.999999"),
        utc("1969-12-31T23:59"),
    ]
    days = [date(2024, 3, 1), date(2024, 2, 29), date(1969, 12, 31)]
    assert evaluate(spark, calendar.utc_day("x"), instants) == days
    assert evaluate(spark, calendar.day_start("x"), days[:1]) == instants[:1]
    assert evaluate(spark, calendar.day_text("x"), [instants[0], None]) == [
        "2024-03-01",
        "",
    ]


def test_subtract_hours_uses_elapsed_time_across_dst_transition(spark):
    actual = evaluate(
        spark, calendar.subtract_hours("x", 48), [utc("2024-03-11T12:00")]
    )
    assert actual == [utc("2024-03-09T12:00")]


def test_correlation_and_slope_are_null_for_constant_column(spark):
    df = spark.range(0, 1_000, 1, 7).selectExpr(
        "0.1D AS flat", "id * 0.3D AS x", "1 - id * 0.6D AS y"
    )
    stats = df.select(
        pearson_corr("flat", "x"),
        slope("flat", "x"),
        pearson_corr("x", "y"),
        slope("x", "y"),
    ).first()
    assert stats[:2] == (None, None)
    assert stats[2:] == pytest.approx((-1, -2))
    assert stats[2] >= -1
