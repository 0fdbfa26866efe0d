"""The data behind line charts, scatter grids and histograms of a wide table."""

import math
from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
)

from quoteloom.functions.numbers import finite_or_null, min_max_scale_sql
from quoteloom.operators.correlation import (
    explode_column_pairs,
    pair_name_columns,
    append_null_row,
)


def line_series(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``date, series, value`` for every row and column. A null value is a break in the line."""
    long = table.unpivot("date", list(columns), "series", "value")
    return long.withColumn("value", finite_or_null("value"))


def scatter_points(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The points of a scatter grid: each row's finite values, for all ordered pairs of columns."""
    points = explode_column_pairs(
        table, columns, permutations(range(len(columns)), 2), ["date"]
    )
    return points.filter("x IS NOT NULL").select(
        "date", *pair_name_columns(columns), "x", "y"
    )


def scatter_density(
    table: DataFrame, columns: Sequence[str], width: int = 30
) -> DataFrame:
    """The scatter grid as counts in hexagons: ``var_x, var_y, cell_x, cell_y, x, y, n``.

    Each axis spans its column's finite values, ``width`` hexagons across. A point counts for the
    nearest centre ``x, y``, so a pair's counts add up to its points, and their number is bounded by
    the grid. ``cell_x, cell_y`` count half steps from the lower left, and are both even or both
    odd. Of equally near centres an odd one wins, and then the one further right. Empty hexagons
    have no row. ``table`` is read twice.
    """
    finite = table.select(*(finite_or_null(name).alias(name) for name in columns))
    ends = (
        array(*map(end, columns)).alias(f"{end.__name__}s") for end in (F.min, F.max)
    )
    extent = {
        name: lit(values).cast("array<double>")
        for name, values in finite.agg(*ends).first().asDict().items()
    }
    shares = finite.withColumns(extent).selectExpr(
        *(
            f"{min_max_scale_sql(c, f'mins[{k}]', f'maxs[{k}]')} AS {c}"
            for k, c in enumerate(columns)
        )
    )
    steps = {"x": width, "y": max(round(width / math.sqrt(3)), 1)}

    # The centres form two rectangular lattices, one in the middles of the other's cells.
    even = {axis: f"floor({axis} * {n} + 0.5D)" for axis, n in steps.items()}
    odd = {
        axis: f"(least(floor({axis} * {n}), {n - 1}) + 0.5D)"
        for axis, n in steps.items()
    }

    def distance(centre: dict[str, str]) -> str:
        across, up = (f"({axis} * {n} - {centre[axis]})" for axis, n in steps.items())
        return f"{across} * {across} + 3 * {up} * {up}"

    def centre(axis: str, column: str) -> Column:
        share = f"cell_{axis} / {2 * steps[axis]}"
        return expr(
            f"mins[{column}] * (1 - {share}) + maxs[{column}] * ({share}) AS {axis}"
        )

    cells = (
        expr(f"int(2 * if(is_even, {even[a]}, {odd[a]})) AS cell_{a}") for a in steps
    )
    return (
        explode_column_pairs(shares, columns, permutations(range(len(columns)), 2), [])
        .filter("x IS NOT NULL")
        .withColumn("is_even", expr(f"{distance(even)} < {distance(odd)}"))
        .groupBy("i", "j", *cells)
        .agg(count("*").alias("n"))
        .withColumns(extent)
        .select(
            *pair_name_columns(columns),
            "cell_x",
            "cell_y",
            centre("x", "i"),
            centre("y", "j"),
            "n",
        )
    )


def histograms(table: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Count each column's finite values in ``bins`` equal steps from its least to its greatest.

    As in ``numpy.histogram``, every bin has a row, and the greatest value belongs to the last. The
    range of a constant column reaches 0.5 to either side, and that of an empty one from 0 to 1.
    """
    values = line_series(append_null_row(table), columns)
    margin = "if(min(value) < max(value), 0, 0.5D)"
    low, high = (f"coalesce({end}(value), 0.5D)" for end in ("min", "max"))
    edges = (
        f"transform(sequence(0, {bins}), k -> if(k < {bins}, low + k * width, high))"
    )
    # One row per column.
    ranges = (
        values.groupBy("series")
        .agg(expr(f"{low} - {margin} AS low"), expr(f"{high} + {margin} AS high"))
        .withColumn("width", expr(f"(high - low) / {bins}"))
        .selectExpr("series", f"{edges} AS edges")
    )
    passed = sum((col("value") >= col("edges")[k]).cast("int") for k in range(bins))
    placed = values.filter("value IS NOT NULL").join(broadcast(ranges), "series")
    counts = placed.groupBy("series", (passed - 1).alias("bin")).count()
    return (
        ranges.withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
        .join(counts, ["series", "bin"], "left")
        .selectExpr(
            "series",
            "bin",
            "edges[bin] AS lower_bound",
            "edges[bin + 1] AS upper_bound",
            "coalesce(count, 0) AS n",
        )
    )
