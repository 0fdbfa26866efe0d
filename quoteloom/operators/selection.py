"""Exact quantiles of long series by selection, without sorting or shuffling all their values.

A sketch gives a bracket (lower and upper bound) for each quantile. One scan then counts the values
below and above each bracket, and only the values inside it are shuffled and sorted. If the target
rank falls outside, the search is retried with a wider bracket; the widest covers the whole series.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    lit,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
)

from quoteloom.settings import MIN_CHUNK_ROWS, SHUFFLE_PARTITIONS

# Caps the keys collected and broadcast. Any further series holds too small a fraction to matter.
MAX_LONG_SERIES = 1 << 18

# A series is long once it reaches this fraction of ``MIN_CHUNK_ROWS``. The sampling rate is chosen
# so that a series of that length yields the given number of samples on average.
_LONG_SERIES_FRACTION = 1 / 16
_SAMPLES_PER_LONG_SERIES = 16

_WIDENING_FACTOR = 4


def detect_long_series(values: DataFrame, key: str) -> pa.Table:
    """Sample for keys with too many rows for one task. Affects performance only, never results."""
    min_rows = _LONG_SERIES_FRACTION * MIN_CHUNK_ROWS.get(values.sparkSession)
    sample_rate = min(_SAMPLES_PER_LONG_SERIES / min_rows, 1.0)
    counts = values.select(key).sample(sample_rate, seed=0).groupBy(key).count()
    long_series = counts.filter(col("count") >= sample_rate * min_rows).orderBy(
        desc("count")
    )
    return long_series.limit(MAX_LONG_SERIES).select(key).toArrow()


@dataclass(frozen=True)
class Selection:
    """Computes exact quantiles at the probabilities in ``shares``, with linear interpolation.

    ``margin`` is the half-width of the first bracket, as a fraction of the ranks. ``accuracy`` is
    the accuracy of the sketch. Both affect performance only.
    """

    shares: tuple[float, ...]
    margin: float
    accuracy: int

    @classmethod
    def of(cls, spark: SparkSession, shares: Sequence[float]) -> "Selection":
        """Size the brackets so that none, even for the hottest key, exceeds a partition's share."""
        resolution = max(4 * SHUFFLE_PARTITIONS.get(spark), 500)
        return cls(tuple(shares), 1 / resolution, resolution)

    def brackets(self, value: Column) -> Column:
        """Return an aggregate of the bracket bounds for every quantile, ordered by margin."""
        bounds = [
            min(max(probability + sign * margin, 0.0), 1.0)
            for margin in self._margins()
            for probability in self.shares
            for sign in (-1, 1)
        ]
        bounds_array = expr(f"array({', '.join(f'{bound}D' for bound in bounds)})")
        return percentile_approx(value, bounds_array, self.accuracy)

    def select(self, values: DataFrame, key: str, sketches: DataFrame) -> DataFrame:
        """Return ``key, quantiles`` for the long series in ``sketches`` (``key, n, brackets``).

        ``values`` holds their ``value`` (finite or null) and is scanned once unless a bracket misses.
        """
        spark, resolved = values.sparkSession, []
        shares = posexplode(lit(list(self.shares))).alias("number", "share")
        searches = sketches.select("*", shares)
        for attempt in range(len(self._margins())):
            result = self._resolve(
                self.tally(values, key, searches, attempt), key
            ).toArrow()
            is_resolved = result["quantile"].is_valid()
            resolved.append(result.filter(is_resolved))
            if len(resolved[-1]) == len(result):
                break
            unresolved = spark.createDataFrame(result).filter("quantile IS NULL")
            searches = searches.join(broadcast(unresolved), [key, "share"], "left_semi")
        quantile_array = sort_array(collect_list(struct("share", "quantile")))[
            "quantile"
        ]
        quantiles = spark.createDataFrame(
            pa.concat_tables(resolved).combine_chunks()
        ).coalesce(1)
        return quantiles.groupBy(key).agg(quantile_array.alias("quantiles"))

    def tally(
        self, values: DataFrame, key: str, searches: DataFrame, attempt: int
    ) -> DataFrame:
        """Build a histogram: a bin per distinct value in a bracket, plus one below and one above."""
        offset = f"2 * ({attempt * len(self.shares)} + number)"
        brackets = searches.selectExpr(
            key,
            "share",
            "n",
            f"brackets[{offset}] AS low",
            f"brackets[{offset} + 1] AS high",
        )
        bin_expr = "if(value < low, double('-inf'), if(value > high, double('inf'), value)) AS slot"
        return (
            values.filter("value IS NOT NULL")
            .join(broadcast(brackets), key)
            .groupBy(key, "share", "n", expr(bin_expr))
            .agg(
                *map(
                    expr,
                    ["count(*) AS size", "min(value) AS least", "max(value) AS most"],
                )
            )
        )

    def _resolve(self, histogram: DataFrame, key: str) -> DataFrame:
        """Compute each ``quantile`` from the histogram, or null if it cannot be determined.

        A bin gives the values at its first and last rank, or at all ranks if its min equals its max.
        """

        def value_at(rank: str) -> str:
            return f"""max(CASE WHEN {rank} = through - 1 THEN most
                                WHEN {rank} = through - size THEN least
                                WHEN {rank} BETWEEN through - size AND through - 1 AND least = most
                                    THEN least END)"""

        lower = value_at("floor(place)")
        upper = value_at("ceil(place)")
        running_count = F.sum("size").over(
            Window.partitionBy(key, "share").orderBy("slot")
        )
        return (
            histogram.withColumns(
                {"through": running_count, "place": expr("share * (n - 1)")}
            )
            .groupBy(key, "share")
            .agg(expr(f"{lower} + ({upper} - {lower}) * (max(place) % 1) AS quantile"))
        )

    def _margins(self) -> list[float]:
        margins = [self.margin]
        while margins[-1] < 1:
            margins.append(_WIDENING_FACTOR * margins[-1])
        return margins
