"""Pearson correlation between the columns of a wide table.

Uses pairwise-complete observations: each pair of columns uses the rows where both are finite, so
means are computed per pair.
"""

from collections.abc import Iterable, Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_position, col, count, first, get, lit

from quoteloom.functions.aggregates import pearson_corr
from quoteloom.functions.numbers import finite_or_null


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row. Aggregates ignore it, but per-column groups survive empty input."""
    null_row_df = df.sparkSession.range(0, 1, numPartitions=1).drop("id")
    return df.unionByName(null_row_df, allowMissingColumns=True)


def explode_column_pairs(
    df: DataFrame,
    columns: Sequence[str],
    pairs: Iterable[tuple[int, int]],
    keep_cols: Sequence[str],
) -> DataFrame:
    """Explode each row into one row per column index pair ``i, j``, with the values as ``x, y``.

    Both values are null unless both are finite.
    """
    pairs_sql = ", ".join(f"struct({i} AS i, {j} AS j)" for i, j in pairs)
    return (
        df.select(*keep_cols, array(*map(finite_or_null, columns)).alias("cells"))
        .selectExpr("*", f"inline(array({pairs_sql}))")
        .selectExpr(
            "*",
            "nvl2(cells[j], cells[i], NULL) AS x",
            "nvl2(cells[i], cells[j], NULL) AS y",
        )
        .drop("cells")
    )


def pair_name_columns(columns: Sequence[str]) -> list[Column]:
    """Map the column indices from ``explode_column_pairs`` to column names ``var_x, var_y``."""
    names = lit(list(columns))
    return [get(names, "i").alias("var_x"), get(names, "j").alias("var_y")]


def column_correlations(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    diagonal: bool = False,
) -> DataFrame:
    """Return ``var_x, var_y, n, r`` for each column pair, grouped by ``keys``.

    Within a pair, ``var_x, var_y`` follow the order of ``columns``. ``r`` is null if either column
    is constant. Pairs are exploded into rows before aggregation, so the size of the aggregate does
    not depend on the number of columns. ``df`` may be a streaming DataFrame.
    """
    make_pairs = combinations_with_replacement if diagonal else combinations
    return (
        explode_column_pairs(df, columns, make_pairs(range(len(columns)), 2), keys)
        .groupBy(*keys, "i", "j")
        .agg(count("x").alias("n"), pearson_corr("x", "y").alias("r"))
        .select(*keys, *pair_name_columns(columns), "n", "r")
    )


def correlation_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per correlation matrix cell, with a two-decimal heat map ``label``.

    Empty input still yields every cell, with ``n`` 0 and a null ``r``.
    """
    symmetric_pairs = (
        "array(struct(var_x, var_y), struct(var_y AS var_x, var_x AS var_y))"
    )
    return column_correlations(append_null_row(df), columns, diagonal=True).selectExpr(
        f"inline(array_distinct({symmetric_pairs}))",
        "n",
        "r",
        "format_number(r, 2) AS label",
    )


def correlation_matrix(cells_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pivot ``correlation_cells`` to a square matrix: one row per ``variable``, in column order."""
    return (
        cells_df.repartition(1)
        .groupBy(col("var_x").alias("variable"))
        .pivot("var_y", list(columns))
        .agg(first("r"))
        .sortWithinPartitions(array_position(lit(list(columns)), col("variable")))
    )
