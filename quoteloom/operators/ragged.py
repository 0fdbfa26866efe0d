"""Convert Arrow list columns to NumPy arrays for code that runs on executors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class Ragged:
    """A ragged array: variable-length series concatenated in a flat ``values`` array."""

    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, list_column: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged array from a list column that contains no nulls."""
        values = pc.list_flatten(list_column).to_numpy(zero_copy_only=False)
        return cls(values, pc.list_value_length(list_column).to_numpy())

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each series in ``values``."""
        return np.cumsum(self.lengths) - self.lengths

    @property
    def owners(self) -> np.ndarray:
        """The series index of each element of ``values``."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select the series at ``indices``, which must be in ascending order."""
        return Ragged(self.values[np.isin(self.owners, indices)], self.lengths[indices])

    def as_lists(self, flat_values: pa.Array) -> pa.ListArray:
        """Split an array of the same length as ``values`` into lists matching ``lengths``."""
        return pa.ListArray.from_arrays(
            np.append(self.starts, len(self.values)), flat_values
        )


def build_day_matrix(
    histories: pa.Table | pa.RecordBatch, fill_value: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with a row per history and a column per distinct day, and the epoch days."""
    series = Ragged.of(histories["values"])
    all_days = pc.list_flatten(histories["days"])
    distinct_days = all_days.unique().sort()
    matrix = np.full((histories.num_rows, len(distinct_days)), fill_value)
    matrix[series.owners, pc.index_in(all_days, distinct_days).to_numpy()] = (
        series.values
    )
    return matrix, distinct_days.cast(pa.int32()).to_numpy()
