"""Downsample time series of any length to a few points that preserve their shape.

Implements Largest-Triangle-Three-Buckets (LTTB; Steinarsson, 2013). The points between the first
and the last are split, in order, into equal-sized buckets. Each bucket contributes the point that
forms the largest triangle with the previously selected point and the mean of the next bucket.

Each selection depends on the previous one, but the selected point is always a vertex of its
bucket's convex hull. Hulls are mergeable, so tasks reduce their rows to hulls in any order and only
the hulls are shuffled. Points are quantized to an integer canvas, which makes every area exact and
bounds the number of hull vertices by the canvas size rather than the data size.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, unix_micros

from quoteloom.functions.numbers import is_finite, min_max_scale_sql

# Canvas resolution along each axis, far above that of any screen.
CANVAS_SIZE = 1 << 20

_BUCKETS_PER_GROUP = 32
_SUM_COLUMNS = ("n", "sum_x", "sum_y")


def simplify_lines(lines: DataFrame, num_points: int) -> DataFrame:
    """Downsample each series in ``series, pos, date, value`` to at most ``num_points`` rows.

    Rows with a null date or non-finite value are dropped; ``pos`` must number a series' remaining
    rows consecutively. Ties in triangle area go to the earlier point. ``lines`` is scanned twice.
    One row per series is broadcast, so ``series`` must have low cardinality, comparable to a
    table's column count.
    """
    if num_points < 3:
        raise ValueError(f"a line needs at least 3 points, not {num_points}")
    lines = lines.select("series", "pos", "date", "value")
    scaled = _scale_to_canvas(
        lines.filter("date IS NOT NULL").filter(is_finite("value")), num_points
    )
    return (
        scaled.mapInArrow(_reduce_batches, scaled.schema)
        .groupBy("series", expr(f"bucket div {_BUCKETS_PER_GROUP}"))
        .applyInArrow(_reduce_to_hulls, scaled.schema)
        .groupBy("series")
        .applyInArrow(_select_points, scaled.schema)
        .selectExpr("series", "pos", "timestamp_micros(time) AS date", "value")
    )


def _scale_to_canvas(lines: DataFrame, num_points: int) -> DataFrame:
    rows = lines.withColumn("time", unix_micros("date")).drop("date")
    extent_exprs = (
        f"{agg}({c}) AS {agg}_{c}"
        for c in ("pos", "time", "value")
        for agg in ("min", "max")
    )
    extents = rows.groupBy("series").agg(*map(expr, extent_exprs))
    x, y = (
        expr(
            f"floor({min_max_scale_sql(name, f'min_{name}', f'max_{name}')} * {CANVAS_SIZE})"
        )
        for name in ("time", "value")
    )
    bucket_sql = f"""
        CASE WHEN max_pos - min_pos < {num_points} THEN pos - min_pos
             WHEN pos = max_pos THEN {num_points - 1}
             ELSE (bigint(pos - min_pos) * {num_points - 2} + between - 1) div between
        END AS bucket
    """
    return (
        rows.join(broadcast(extents), "series")
        .withColumns({"x": x, "y": y, "between": expr("max_pos - min_pos - 1")})
        .selectExpr(
            *rows.columns, bucket_sql, "x", "y", "1L AS n", "x AS sum_x", "y AS sum_y"
        )
    )


def _reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a task's batches to one set of hulls, compacting whenever the buffer has doubled."""
    buffer, num_new_rows = [], 0
    for batch in filter(len, batches):
        buffer.append(pa.Table.from_batches([batch]))
        num_new_rows += len(batch)
        if num_new_rows >= len(buffer[0]):
            buffer = [_reduce_to_hulls(pa.concat_tables(buffer))]
            num_new_rows = 0
    if buffer:
        yield from _reduce_to_hulls(pa.concat_tables(buffer)).to_batches()


def _reduce_to_hulls(rows: pa.Table) -> pa.Table:
    """Reduce each bucket to its convex hull vertices and its first point.

    The first point stores the bucket's sums, and is the one selected when all areas are equal.
    """
    series_ids = rows["series"].combine_chunks().dictionary_encode().indices.to_numpy()
    bucket, pos, x, y = (rows[name].to_numpy() for name in ("bucket", "pos", "x", "y"))
    group_ids = np.unique(
        bucket * (series_ids.max() + 1) + series_ids, return_inverse=True
    )[1]
    order = np.lexsort((pos, group_ids))
    first_indices = order[np.diff(group_ids[order], prepend=-1) > 0]
    for name in _SUM_COLUMNS:
        sums = np.zeros(len(rows), np.int64)
        np.add.at(sums, first_indices[group_ids], rows[name].to_numpy())
        rows = rows.set_column(rows.column_names.index(name), rows.field(name), [sums])
    corners = (_upper_hulls(group_ids, pos, x, sign * y) for sign in (1, -1))
    return rows.take(np.unique(np.concatenate([first_indices, *corners])))


def _upper_hulls(
    group_ids: np.ndarray, pos: np.ndarray, x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Return the indices of each group's upper hull vertices.

    Repeatedly drops points on or below the line between their neighbours until none remain.
    """
    hull = np.lexsort((pos, -y, x, group_ids))
    hull = hull[np.diff(group_ids[hull] * (CANVAS_SIZE + 1) + x[hull], prepend=-1) > 0]
    while True:
        a, b, c = hull[:-2], hull[1:-1], hull[2:]
        is_below = (y[b] - y[a]) * (x[c] - x[a]) <= (y[c] - y[a]) * (x[b] - x[a])
        if not len(
            non_convex := np.flatnonzero(is_below & (group_ids[a] == group_ids[c]))
        ):
            return hull
        hull = np.delete(hull, non_convex + 1)


def _select_points(corners: pa.Table) -> pa.Table:
    corners = corners.sort_by("pos")
    rows = corners.select(["bucket", "x", "y", *_SUM_COLUMNS]).to_pylist()
    indexed_rows = (row | {"number": index} for index, row in enumerate(rows))
    buckets = [
        list(bucket_rows)
        for _, bucket_rows in groupby(indexed_rows, itemgetter("bucket"))
    ]
    selected = [buckets[0][0]]
    for candidates, next_bucket in pairwise(buckets[1:]):
        n, sum_x, sum_y = (
            sum(row[name] for row in next_bucket) for name in _SUM_COLUMNS
        )
        x, y = selected[-1]["x"], selected[-1]["y"]
        areas = [
            abs((sum_x - n * x) * (row["y"] - y) - (sum_y - n * y) * (row["x"] - x))
            for row in candidates
        ]
        selected.append(candidates[areas.index(max(areas))])
    return corners.take(sorted({row["number"] for row in selected} | {len(rows) - 1}))
