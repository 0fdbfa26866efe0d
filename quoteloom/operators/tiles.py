"""Pairwise comparison of the instruments in a group, without a self-join.

Each group is hash-partitioned into tiles of bounded size. A task takes two tiles, compares them
with a matrix product, and emits only the results the caller selects. Candidate pairs are never
materialized as rows, and a large group is spread over as many tasks as it has tile pairs.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from quoteloom.operators.groups import with_group_aggregates
from quoteloom.settings import TILE_SIZE


def assign_tiles(members: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add the number of ``tiles`` in each instrument's group and the instrument's ``tile`` index."""
    tile_size = TILE_SIZE.get(members.sparkSession)
    aggregates = {"tiles": expr(f"int(ceil(count(*) / {tile_size}))")}
    keyed = members.withColumn("group", struct(*group_cols))
    return (
        with_group_aggregates(
            keyed,
            "group",
            "instrument",
            aggregates,
            lambda rows: rows.filter("tiles > 1"),
        )
        .drop("group")
        .fillna({"tiles": 1})
        .withColumn("tile", expr("int(pmod(xxhash64(instrument), tiles))"))
    )


class TilePair:
    """The members of two tiles, or of one tile paired with itself, sorted by instrument.

    ``left`` and ``right`` hold the row indices of the two sides.
    """

    def __init__(self, rows: pa.Table):
        self.members = rows.sort_by("instrument")
        tile_ids = self.members["tile"].to_numpy()
        left_tile = self.shared("left_tile")
        right_tile = self.shared("right_tile")
        self.left = np.flatnonzero(tile_ids == left_tile)
        self.right = np.flatnonzero(tile_ids == right_tile)
        self._meets_itself = left_tile == right_tile

    def shared(self, column: str):
        """Return the value of a column that is constant across members, such as a grouping key."""
        return self.members[column][0].as_py()

    def pairs(self, mask: np.ndarray, *metrics: np.ndarray) -> tuple[np.ndarray, ...]:
        """Extract ``a, b, *metrics`` from left-by-right matrices for the pairs selected by ``mask``.

        ``a`` and ``b`` are row indices with ``a < b``. Each pair appears once.
        """
        rows, columns = np.nonzero(np.triu(mask, 1) if self._meets_itself else mask)
        left, right = self.left[rows], self.right[columns]
        selected = (matrix[rows, columns] for matrix in metrics)
        return np.minimum(left, right), np.maximum(left, right), *selected

    def named(self, a: np.ndarray, b: np.ndarray) -> dict[str, pa.ChunkedArray]:
        """Return the ``instrument_a`` and ``instrument_b`` columns for the given row indices."""
        instruments = self.members["instrument"]
        return {
            "instrument_a": instruments.take(a),
            "instrument_b": instruments.take(b),
        }


def compare_tiles(
    tiled: DataFrame,
    group_cols: Sequence[str],
    compare: Callable[[TilePair], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``compare`` on every tile pair within each group of the ``assign_tiles`` output."""

    def compare_tile_pair(rows: pa.Table) -> pa.Table:
        return compare(TilePair(rows))

    return (
        tiled.selectExpr("*", "explode(sequence(0, tiles - 1)) AS other")
        .selectExpr(
            "*",
            "least(tile, other) AS left_tile",
            "greatest(tile, other) AS right_tile",
        )
        .groupBy(*group_cols, "left_tile", "right_tile")
        .applyInArrow(compare_tile_pair, schema)
    )
