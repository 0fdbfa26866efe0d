"""Character-level 5-gram language model that scores each symbol given the previous four.

Characters are mapped to 32 symbols, and the context resets at each word boundary. Spark counts
5-grams over the whole corpus; the model size is bounded by the alphabet rather than the corpus.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, shiftright, struct

from quoteloom.llm.batches import (
    SLICE_SIZE,
    map_batches,
    map_columns,
    pack_binary,
    coalesce_batches,
    slice_batches,
    unpack_binary,
)
from quoteloom.llm.corpus import valid_utf8_text
from quoteloom.sources.scratch import materialize

BOUNDARY, DIGIT = 0, 1
SYMBOL_BITS = 5
CONTEXT_LENGTH = 4
CONTEXT_BITS = CONTEXT_LENGTH * SYMBOL_BITS

# Costs are quantized to integer units of 1/16 nat so that ties resolve the same on every machine.
UNITS_PER_NAT = 16

_SYMBOL_COUNT = 1 << SYMBOL_BITS
_NUM_SHORT_CONTEXTS = _SYMBOL_COUNT**3

# Probability floor, so that an unseen word is not so costly that any edit would improve its score.
_MIN_PROBABILITY = 1e-4


def _char_to_symbol(character: str) -> int:
    if "a" <= character <= "z":
        return 2 + ord(character) - ord("a")
    if character.isalpha():
        return 28 + ord(character) % 4
    return DIGIT if character.isdigit() else BOUNDARY


_SYMBOL_TABLE = np.array(
    [_char_to_symbol(chr(point)) for point in range(1 << 16)], np.int8
)


def to_code_points(texts: Iterable[str]) -> np.ndarray:
    """Convert texts to a single array of code points, with a newline after each text."""
    return np.frombuffer(
        "".join(f"{text}\n" for text in texts).encode("utf-32-le"), "<i4"
    )


def to_symbols(code_points: np.ndarray) -> np.ndarray:
    """Map code points to symbols.

    Each of a-z has its own symbol and all other letters share four. Everything else maps to
    ``DIGIT`` or ``BOUNDARY``.
    """
    return _SYMBOL_TABLE.take(code_points, mode="clip")


def advance(contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Shift the next symbol into each context, resetting the context at a boundary."""
    return ((contexts << SYMBOL_BITS | symbols) & ((1 << CONTEXT_BITS) - 1)) * (
        symbols != BOUNDARY
    )


@dataclass(frozen=True)
class CharacterModel:
    """Cost lookup: ``table`` holds per-symbol costs and ``rows`` maps each context to its row."""

    rows: np.ndarray
    table: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> "CharacterModel":
        """Count n-grams in the full lowercased texts and smooth with Witten-Bell interpolation."""
        partial_counts = map_batches(
            docs.select(valid_utf8_text()), _count_ngrams, "gram int, n bigint"
        )
        ngram_counts = materialize(
            partial_counts.groupBy("gram").agg(F.sum("n").alias("n"))
        )
        short_counts = ngram_counts.groupBy(col("gram") % (1 << CONTEXT_BITS)).sum("n")
        probs = _short_context_probabilities(
            *(column.to_numpy() for column in short_counts.toArrow().columns)
        )

        # Smooth the long contexts on the executors so the driver collects only one byte per cost.
        long_costs = map_columns(
            ngram_counts.groupBy(shiftright("gram", SYMBOL_BITS).alias("context")).agg(
                collect_list(struct("gram", "n")).alias("counts")
            ),
            ["counts", "context"],
            lambda counts, contexts: [
                contexts,
                _long_context_costs(counts, contexts, probs),
            ],
            "context int, costs binary",
        )
        contexts, costs = long_costs.toArrow().sort_by("context").columns
        costs = unpack_binary(costs.combine_chunks())[0].reshape(-1, _SYMBOL_COUNT)

        rows = np.arange(1 << CONTEXT_BITS, dtype=np.uint32) % _NUM_SHORT_CONTEXTS
        rows[contexts.to_numpy()] = _NUM_SHORT_CONTEXTS + np.arange(len(contexts))
        table = np.vstack([_probabilities_to_costs(probs), costs])
        table[rows[BOUNDARY], BOUNDARY] = 0
        return cls(rows, table)

    def costs(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return each symbol's negative log probability. A repeated boundary has zero cost."""
        return self.table[self.rows[contexts], symbols]


def _short_context_probabilities(ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the probability of every symbol given each three-symbol context."""
    counts = np.bincount(ngrams, counts, 1 << CONTEXT_BITS)
    probs = np.full((1, _SYMBOL_COUNT), 1 / _SYMBOL_COUNT)
    for length in range(4):
        count_matrix = counts.reshape(-1, _SYMBOL_COUNT**length, _SYMBOL_COUNT).sum(0)
        probs = _interpolate(
            count_matrix, probs[np.arange(len(count_matrix)) % len(probs)]
        )
    return probs


def _long_context_costs(
    counts: pa.ListArray, contexts: pa.Array, backoff_probs: np.ndarray
) -> pa.Array:
    """Compute the cost table rows for four-symbol contexts from their ``gram, n`` lists."""
    ngrams, n = (field.to_numpy() for field in counts.flatten().flatten())
    row_indices = np.repeat(np.arange(len(contexts)), counts.value_lengths().to_numpy())
    count_matrix = np.zeros((len(contexts), _SYMBOL_COUNT))
    count_matrix[row_indices, ngrams % _SYMBOL_COUNT] = n
    costs = _probabilities_to_costs(
        _interpolate(
            count_matrix, backoff_probs[contexts.to_numpy() % _NUM_SHORT_CONTEXTS]
        )
    )
    return pack_binary(costs.ravel(), np.arange(len(contexts) + 1) * _SYMBOL_COUNT)


def _probabilities_to_costs(probs: np.ndarray) -> np.ndarray:
    return np.rint(-UNITS_PER_NAT * np.log(probs.clip(_MIN_PROBABILITY))).astype(
        np.uint8
    )


def _interpolate(counts: np.ndarray, backoff_probs: np.ndarray) -> np.ndarray:
    num_distinct = np.count_nonzero(counts, axis=1, keepdims=True).clip(1)
    return (counts + num_distinct * backoff_probs) / (
        counts.sum(1, keepdims=True) + num_distinct
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts = (
        "\n".join(batch["text"].to_pylist()).lower()
        for batch in slice_batches(batches, "text")
    )
    slice_counts = (
        _extract_ngrams(text, start)
        for text in texts
        for start in range(0, len(text) + 1, SLICE_SIZE)
    )
    for table in coalesce_batches(slice_counts, 1 << 24):
        totals = table.group_by("gram", use_threads=False).aggregate([("n", "sum")])
        yield from totals.select(["gram", "n_sum"]).rename_columns(
            ["gram", "n"]
        ).to_batches()


def _extract_ngrams(text: str, start: int) -> pa.RecordBatch:
    """Count the n-grams that end in one slice of a text, using the previous slice for context."""
    overlap = min(start, CONTEXT_LENGTH)
    symbols = to_symbols(
        to_code_points([text[start - overlap : start + SLICE_SIZE]])
    ).astype(np.int32)
    contexts = np.zeros_like(symbols)
    for _ in range(CONTEXT_LENGTH):
        contexts[1:] = advance(contexts[:-1], symbols[:-1])
    ngrams = (contexts << SYMBOL_BITS | symbols)[overlap : overlap + SLICE_SIZE]
    ngrams, counts = np.unique(ngrams, return_counts=True)
    return pa.record_batch({"gram": ngrams, "n": counts}).filter(ngrams != 0)
