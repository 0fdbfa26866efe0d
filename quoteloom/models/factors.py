"""Common return factors: the leading singular vectors, over days, of all instruments' returns.

The number of instruments is unbounded, but the number of days is small. Spark therefore aggregates
the day-by-day Gram matrix, whose eigenvectors are the factors, and a second pass over the
instruments computes their loadings.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from quoteloom.operators.daily import collect_return_series
from quoteloom.operators.ragged import Ragged, build_day_matrix
from quoteloom.sources.scratch import materialize

MIN_RETURNS = 20


def factor_loadings(returns: DataFrame, count: int = 3) -> DataFrame:
    """Return ``n``, the ``loading_<k>`` columns and their sum of squares ``explained`` per instrument.

    Each return vector is zero-filled on missing days and L2-normalized without centring. Each
    factor's sign is chosen so that its loadings have a non-negative sum.
    """
    series_df = materialize(
        collect_return_series(returns, MIN_RETURNS, moving_only=True)
    )
    distinct_days = series_df.select(explode("days")).distinct().toArrow().column(0)
    calendar = np.sort(distinct_days.cast(pa.int32()).to_numpy())
    factors = _extract_factors(_gram_matrix_and_sums(series_df, calendar), count)
    loading_columns = [f"loading_{i}" for i in range(1, count + 1)]

    def compute_loadings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            loadings = _build_unit_vectors(batch, calendar) @ factors
            counts = batch["values"].value_lengths().cast(pa.int64())
            columns = [
                batch["instrument"],
                counts,
                *loadings.T,
                (loadings**2).sum(axis=1),
            ]
            yield pa.record_batch(
                columns, ["instrument", "n", *loading_columns, "explained"]
            )

    metrics_ddl = ", ".join(
        f"{name} double" for name in (*loading_columns, "explained")
    )
    return series_df.mapInArrow(
        compute_loadings, f"instrument string, n bigint, {metrics_ddl}"
    )


def _build_unit_vectors(batch: pa.RecordBatch, calendar: np.ndarray) -> np.ndarray:
    matrix, days = build_day_matrix(batch, 0.0)
    vectors = np.zeros((len(matrix), len(calendar)))
    vectors[:, calendar.searchsorted(days)] = matrix / np.linalg.norm(
        matrix, axis=1, keepdims=True
    )
    return vectors


def _gram_matrix_and_sums(series_df: DataFrame, calendar: np.ndarray) -> np.ndarray:
    """Return the day-by-day Gram matrix, with the per-day sums appended as the last row."""
    shape = (len(calendar) + 1, len(calendar))
    schema = "row int, sums array<double>"

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            unit_vectors = _build_unit_vectors(batch, calendar)
            sums += np.vstack([unit_vectors.T @ unit_vectors, unit_vectors.sum(axis=0)])
        yield pa.record_batch(
            {"row": np.arange(len(sums), dtype=np.int32), "sums": list(sums)}
        )

    def merge_sums(partials: pa.Table) -> pa.Table:
        sums = Ragged.of(partials["sums"]).values.reshape(len(partials), -1).sum(axis=0)
        return pa.table({"row": partials["row"][:1], "sums": [sums]})

    sums_df = (
        series_df.mapInArrow(compute_partial_sums, schema)
        .groupBy("row")
        .applyInArrow(merge_sums, schema)
    )
    return Ragged.of(sums_df.toArrow().sort_by("row")["sums"]).values.reshape(shape)


def _extract_factors(gram_and_sums: np.ndarray, count: int) -> np.ndarray:
    factors = np.linalg.eigh(gram_and_sums[:-1]).eigenvectors[:, : -count - 1 : -1]
    return np.where(gram_and_sums[-1] @ factors < 0, -factors, factors)
