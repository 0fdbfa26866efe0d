"""Row numbering and position-based linear interpolation for series of any length."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnotnull, isnull, row_number, when

from quoteloom.functions.numbers import is_finite
from quoteloom.operators.chunks import Chunks


def with_position(df: DataFrame, chunks: Chunks, order: Sequence[str]) -> DataFrame:
    """Add ``pos``, the zero-based row number within each series by ``order``, nulls first.

    ``order`` must begin with the order columns that ``chunks`` was built from.
    """
    numbered_df = chunks.carry(
        _with_chunk_row_number(df, chunks, order),
        {"size": count("*")},
        {"rows_before": F.sum("size").over(chunks.earlier())},
    )
    return numbered_df.select(*df.columns, _global_position())


def interpolate(
    df: DataFrame,
    chunks: Chunks,
    order: Sequence[str],
    columns: Sequence[str],
    fill_start: bool = False,
    mark: bool = False,
) -> DataFrame:
    """Linearly interpolate missing values in ``columns`` by row position, and add ``pos``.

    Rows are treated as equally spaced, regardless of their timestamps. Null, NaN and infinite
    values count as missing. Trailing gaps are forward-filled. Leading gaps stay null, or are
    backfilled if ``fill_start`` is set. ``mark`` adds a ``<column>_filled`` flag for each column.
    """
    points_df = _with_boundary_points(df, chunks, order, columns)
    filled_cols = {
        column: _interpolated_value(idx, fill_start)
        for idx, column in enumerate(columns)
    }
    flag_cols = [
        (isnull(f"point_{idx}") & isnotnull(column)).alias(f"{column}_filled")
        for idx, column in enumerate(columns)
        if mark
    ]
    return points_df.withColumns(filled_cols).select(*df.columns, "pos", *flag_cols)


def with_neighbours(
    df: DataFrame, chunks: Chunks, order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_before`` and ``<column>_after``: the previous and next finite values."""
    neighbour_cols = (
        expr(_neighbour_sql(f"{side}_{idx}")[0]).alias(f"{column}_{suffix}")
        for idx, column in enumerate(columns)
        for side, suffix in (("left", "before"), ("right", "after"))
    )
    return _with_boundary_points(df, chunks, order, columns).select(
        *df.columns, *neighbour_cols
    )


def _with_boundary_points(
    df: DataFrame, chunks: Chunks, order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    window = chunks.window(*order)
    col_indices = range(len(columns))

    # A point is a struct of a finite value and its position relative to the start of its chunk.
    point_cols = {
        f"point_{idx}": _finite_point(column) for idx, column in enumerate(columns)
    }
    neighbour_cols = {
        f"{side}_{idx}": expr(f"{function}(point_{idx}) IGNORE NULLS").over(window)
        for idx in col_indices
        for side, function in (("left", "lag"), ("right", "lead"))
    }
    points_df = (
        _with_chunk_row_number(df, chunks, order)
        .withColumns(point_cols)
        .withColumns(neighbour_cols)
    )

    # A gap that reaches a chunk boundary falls back to the nearest point in another chunk.
    earlier, later = chunks.earlier(), chunks.later()
    summary_aggs = {"size": count("*")}
    carry_exprs = {}
    for idx in col_indices:
        summary_aggs[f"first_{idx}"] = F.min(f"point_{idx}")
        summary_aggs[f"last_{idx}"] = F.max(f"point_{idx}")
        carry_exprs[f"far_left_{idx}"] = expr(
            f"max({_global_point_sql(f'last_{idx}')})"
        ).over(earlier)
        carry_exprs[f"far_right_{idx}"] = expr(
            f"min({_global_point_sql(f'first_{idx}')})"
        ).over(later)
    offsets = {"rows_before": F.sum("size").over(earlier)}
    return chunks.carry(
        points_df, summary_aggs, offsets, carry_exprs, windowed="place"
    ).select("*", _global_position())


def _with_chunk_row_number(
    df: DataFrame, chunks: Chunks, order: Sequence[str]
) -> DataFrame:
    return chunks.assign(df).withColumn(
        "place", row_number().over(chunks.window(*order)) - 1
    )


def _global_position() -> Column:
    return expr("place + coalesce(rows_before, 0) AS pos")


def _finite_point(column: str) -> Column:
    return when(is_finite(column), expr(f"struct(place AS pos, {column} AS value)"))


def _global_point_sql(point_col: str) -> str:
    """Build SQL that converts a point's position from chunk-relative to series-relative."""
    global_point = f"struct({point_col}.pos + coalesce(rows_before, 0) AS pos, {point_col}.value AS value)"
    return f"if({point_col} IS NULL, NULL, {global_point})"


def _interpolated_value(idx: int, fill_start: bool) -> Column:
    (left, left_dist), (right, right_dist) = _neighbour_sql(
        f"left_{idx}"
    ), _neighbour_sql(f"right_{idx}")
    interpolated = (
        f"{left} + ({right} - {left}) * {left_dist} / ({left_dist} + {right_dist})"
    )
    backfill = right if fill_start else "NULL"
    return expr(f"coalesce(point_{idx}.value, {interpolated}, {left}, {backfill})")


def _neighbour_sql(point_col: str) -> tuple[str, str]:
    """Build SQL for the nearest finite value on one side, and for its distance in rows."""
    value = f"coalesce({point_col}.value, far_{point_col}.value)"
    return value, f"abs(coalesce({point_col}.pos - place, far_{point_col}.pos - pos))"
