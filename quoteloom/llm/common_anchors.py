"""Detect hot anchors from boilerplate, which would cause data skew if grouped in a single task."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from quoteloom.settings import MIN_CHUNK_ROWS

# Expected sample count for an anchor that is just frequent enough to be split across tasks.
_SAMPLES_PER_HOT_ANCHOR = 256

# In any corpus, an anchor ranked below this limit accounts for a small share of all occurrences.
_MAX_ANCHORS = 1 << 16


def find_hot_anchors(
    texts_df: DataFrame, extract_anchors: Callable[[DataFrame, np.ndarray], DataFrame]
) -> np.ndarray:
    """Return the most frequent ``anchor`` values in a sample of the texts, sorted by value.

    These anchors are known to repeat, so no shuffle is needed to confirm it. The selection affects
    performance only, not results. ``extract_anchors`` takes texts and the hot anchors known so far.
    """
    fraction = min(
        _SAMPLES_PER_HOT_ANCHOR / MIN_CHUNK_ROWS.get(texts_df.sparkSession), 0.5
    )
    sampled = extract_anchors(texts_df.sample(fraction, seed=0), np.zeros(0, np.int64))
    counts = sampled.groupBy("anchor").count()
    most_common = counts.filter("count > 1").orderBy(desc("count")).limit(_MAX_ANCHORS)
    return np.sort(most_common.toArrow()["anchor"].to_numpy())


def isin_sorted(anchors: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the anchors present in ``sorted_values``, using binary search."""
    if not len(sorted_values):
        return np.zeros(len(anchors), bool)
    return (
        sorted_values.take(sorted_values.searchsorted(anchors), mode="clip") == anchors
    )
