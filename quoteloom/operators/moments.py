"""Statistics over multi-month windows, computed by merging small monthly aggregates.

Each month is summarized by the central moments of every column pair. These merge exactly across
months (Chan, Golub and LeVeque, 1983) and avoid the catastrophic cancellation of raw sums of
squares. Each row is therefore read once, however many overlapping windows contain it.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, expr, try_divide

from quoteloom.operators.correlation import explode_column_pairs, pair_name_columns

_EXTREMES = [(agg, axis) for agg in ("min", "max") for axis in "xy"]


def monthly_moments(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute moments per ``month_start`` and column pair ``var_x, var_y``, including self-pairs.

    Each result row covers the ``n`` rows in which both values are finite: the mean, min and max of
    each column, and the centred sums of squares and cross-products ``sxx, syy, sxy``.
    """
    pairs = combinations_with_replacement(range(len(columns)), 2)
    moment_exprs = [
        "count(x) AS n",
        *(f"avg({axis}) AS mean_{axis}" for axis in "xy"),
        *(f"{agg}({axis}) AS {agg}_{axis}" for agg, axis in _EXTREMES),
        *(f"regr_{name}(y, x) AS {name}" for name in ("sxx", "syy", "sxy")),
    ]
    aggregated = (
        explode_column_pairs(table, columns, pairs, ["month_start"])
        .groupBy("month_start", "i", "j")
        .agg(*map(expr, moment_exprs))
    )
    return aggregated.select(*pair_name_columns(columns), "*").drop("i", "j")


def compute_trailing_moments(
    monthly: DataFrame, num_months: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Merge ``monthly_moments`` per key over a trailing window of ``num_months`` calendar months.

    A month without rows counts towards the window length but produces no output row of its own.
    """
    if num_months < 1:
        raise ValueError(f"a period needs at least one month, not {num_months}")
    group_keys = [*keys, "month_start", "var_x", "var_y"]
    window = Window.partitionBy(*group_keys)
    pooled_means = {
        axis: try_divide(
            expr(f"sum(n * mean_{axis})").over(window), F.sum("n").over(window)
        )
        for axis in "xy"
    }
    moment_exprs = [
        "min(age) AS age",
        "sum(n) AS n",
        *(f"max({axis}) AS mean_{axis}" for axis in "xy"),
        *(f"{agg}({agg}_{axis}) AS {agg}_{axis}" for agg, axis in _EXTREMES),
        *(
            f"sum(s{a}{b} + n * (mean_{a} - {a}) * (mean_{b} - {b})) AS s{a}{b}"
            for a, b in ("xx", "yy", "xy")
        ),
    ]
    return (
        monthly.withColumn("age", expr(f"explode(sequence(0, {num_months - 1}))"))
        .withColumn("month_start", add_months("month_start", "age"))
        .withColumns(pooled_means)
        .groupBy(*group_keys)
        .agg(*map(expr, moment_exprs))
        .filter("age = 0")
        .drop("age")
    )


def compute_correlations(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``var_x, var_y, n, r`` per distinct-column pair; ``r`` is null if one is constant."""
    r_sql = "try_divide(sxy, sqrt(sxx) * sqrt(syy))"
    return moments.filter("var_x <> var_y").selectExpr(
        *keys,
        "var_x",
        "var_y",
        "n",
        f"if(min_x < max_x AND min_y < max_y, sign({r_sql}) * least(abs({r_sql}), 1), NULL) AS r",
    )


def compute_column_statistics(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample stddev, min and max of the finite values per ``series``."""
    return moments.filter("var_x = var_y").selectExpr(
        *keys,
        "var_x AS series",
        "n",
        "mean_x AS mean",
        "sqrt(try_divide(if(min_x = max_x, 0, sxx), n - 1)) AS std",
        "min_x AS min_value",
        "max_x AS max_value",
    )
