"""Detect and collapse periodic runs, where a text repeats the same word sequence consecutively.

The algorithm is sparse dynamic programming over the diagonals of a text's self-comparison matrix.
Words are scanned once, left to right. Each earlier occurrence of a word increments the match length
for its lag, and the match ends when the next word does not extend it. If it is long enough at that
point, the run is emitted immediately. The state is one counter per active lag.

Two pruning rules skip cells without missing any run:

- An occurrence counts only if its context (the preceding words) also matches, as with the k-tuples
  of Wilbur and Lipman (1983). Its diagonal then starts with that many matches. The context length
  doubles along with the lags and never exceeds the match length required for a run at that lag.
- Of the occurrences within one context length, only the nearest counts. By the periodicity lemma
  (Fine and Wilf, 1965), the other lags are multiples of it and would find the same run again.

If a run requires at least three periods, each word therefore has at most one cell per doubling, even
in tables of digits or nested runs. No shuffle is needed.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quoteloom.llm.batches import map_columns, find_run_starts
from quoteloom.llm.corpus import text_bytes
from quoteloom.llm.grams import first_occurrence_indices
from quoteloom.llm.word_arrays import Words

_RESULT_SCHEMA = (
    "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, "
    "collapsed binary"
)

# At the shortest lags, a longer context would prune very few additional cells.
_MAX_INITIAL_CONTEXT = 8

# (word position, lag to an earlier occurrence, number of words already known to match)
_Cell = tuple[int, int, int]


@dataclass(frozen=True)
class RunRule:
    """Thresholds for a run: at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError(
                f"a run needs at least two periods, not {self.min_repeats}"
            )

    @property
    def context(self) -> int:
        """Number of consecutive words guaranteed to match on the diagonal of any run."""
        periods = range(1, _MAX_INITIAL_CONTEXT + 1)
        return min(
            _MAX_INITIAL_CONTEXT,
            *(self.shortest(period) - period for period in periods),
        )

    def shortest(self, period: int) -> int:
        """Return the minimum length of a run with the given period."""
        return max(self.min_words, self.min_repeats * period)


def find_runs(docs: DataFrame, rule: RunRule | None = None) -> DataFrame:
    """Return ``doc_id, n_words, runs, collapsed`` for each row.

    A run is a maximal span of words: extending it would break its smallest ``period``. ``runs`` is
    sorted by ``start`` (a zero-based word index) and then by period; runs may overlap or be nested.
    ``collapsed`` is the text with every word after the first period of any run removed, joined by
    single spaces. Words are split on ASCII whitespace and compared exactly. Null, empty and blank
    texts have no runs, and long texts are not truncated. Rows are processed independently, so ids
    may be null or duplicated. Other columns are ignored, and empty input gives empty output.
    """
    rule = rule or RunRule()

    def find_batch_runs(texts: pa.Array) -> tuple[np.ndarray, pa.ListArray, pa.Array]:
        words = Words.of(texts)
        doc_indices = words.owners
        # Make word ids distinct across documents so that no match crosses a document boundary.
        run_tuples = sorted(scan_runs(words.codes() * len(texts) + doc_indices, rule))
        starts, periods, lengths = np.array(run_tuples, np.int64).reshape(-1, 3).T
        fields = [starts - words.offsets[doc_indices[starts]], lengths, periods]
        runs = pa.ListArray.from_arrays(
            starts.searchsorted(words.offsets).astype(np.int32),
            pa.StructArray.from_arrays(fields, ["start", "length", "period"]),
        )
        return words.counts, runs, words.without(starts + periods, starts + lengths)

    runs_df = map_columns(
        docs.select("doc_id", text_bytes()), ["text"], find_batch_runs, _RESULT_SCHEMA
    )
    return runs_df.withColumn("collapsed", runs_df["collapsed"].cast("string"))


def scan_runs(word_ids: np.ndarray, rule: RunRule) -> Iterator[tuple[int, int, int]]:
    """Scan integer word ids and yield ``start, period, length`` for each run as soon as it ends."""
    next_word_ids = np.append(word_ids[1:], -1)
    active_matches: dict[int, int] = {}
    last_start = last_end = 0
    for position, lag, context_len in heapq.merge(*_iter_lag_bands(word_ids, rule)):
        match_len = active_matches.pop(lag, context_len - 1) + 1
        if next_word_ids[position] == next_word_ids[position - lag]:
            active_matches[lag] = match_len
        elif (length := match_len + lag) >= rule.shortest(lag):
            # Lags are ascending, so a span inside the previous run has that run's smaller period.
            start, end = position + 1 - length, position + 1
            if start < last_start or end > last_end:
                last_start, last_end = start, end
                yield start, lag, length


def _iter_lag_bands(word_ids: np.ndarray, rule: RunRule) -> Iterator[Iterator[_Cell]]:
    """Yield a cell iterator for each successive range of lags, until no context is repeated."""
    context_len, min_lag = rule.context, 1
    positions = np.arange(context_len - 1, len(word_ids))
    key_columns = [
        word_ids[shift : shift + len(positions)] for shift in range(context_len)
    ]
    while len(positions) > 1:
        context_ids = first_occurrence_indices(key_columns)
        is_repeated = np.bincount(context_ids)[context_ids] > 1
        positions, context_ids = positions[is_repeated], context_ids[is_repeated]

        # From this lag onwards, any run matches at least twice the context length.
        next_lag = context_len + 1 if rule.min_repeats > 2 else 2 * context_len
        for lags in (range(min_lag, context_len + 1), range(context_len + 1, next_lag)):
            if lags:
                yield _cells(positions, context_ids, lags, context_len)

        prev_context_ids = np.full(len(word_ids) + context_len, -1)
        prev_context_ids[positions + context_len] = context_ids
        can_extend = prev_context_ids[positions] >= 0
        positions = positions[can_extend]
        key_columns = [prev_context_ids[positions], context_ids[can_extend]]
        context_len, min_lag = 2 * context_len, next_lag


def _cells(
    positions: np.ndarray, context_ids: np.ndarray, lags: range, context_len: int
) -> Iterator[_Cell]:
    """Return the cells, in ascending order, whose context id also occurs at a lag in ``lags``."""
    stride = positions.max(initial=0) + lags.stop
    keys = context_ids * stride + positions
    sorted_keys = np.sort(keys)
    lows, highs = (
        sorted_keys.searchsorted(keys - lag, "right") for lag in (lags.stop, lags.start)
    )
    if lags[-1] <= context_len:
        lows = np.maximum(lows, sorted_keys.searchsorted(keys) - 1)
    if not (has_cells := lows < highs).any():
        return iter(())
    return (
        (int(position), int(position - sorted_keys[i] % stride), context_len)
        for position, low, high in zip(
            *(x[has_cells] for x in (positions, lows, highs)), strict=True
        )
        for i in reversed(range(low, high))
    )
