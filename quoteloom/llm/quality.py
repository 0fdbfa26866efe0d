"""Document quality classifier using a factorisation machine over words, structure and metadata.

The model is fitted on a bounded sample of labelled documents, with features extracted in Spark.
Scoring reads each full text once and requires no shuffle. Feature extraction is vectorised over
batches of documents.
"""

import string
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from quoteloom.llm.batches import (
    map_columns,
    lengths_to_offsets,
    find_run_starts,
    unpack_binary,
)
from quoteloom.llm.corpus import text_bytes, text_or_empty
from quoteloom.llm.factorisation import FactorisationMachine, SparseRows
from quoteloom.llm.labelled import sample_labelled_docs
from quoteloom.llm.word_arrays import Words

# Byte classes whose relative frequencies in a text are used as statistics.
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b"#$%&*+<=>@\\^_`{|}~",
    b"!?",
    b".,;:",
    b"\n",
)

# Lookup table for ``bytes.translate`` that maps each byte to its 1-based class id (0 if none).
_BYTE_CLASS_TABLE = bytes(
    sum(
        class_id
        for class_id, byte_class in enumerate(_BYTE_CLASSES, 1)
        if byte in byte_class
    )
    for byte in range(256)
)

_NUM_STATISTICS = len(_BYTE_CLASSES) + 7
_NUM_KNOTS = 12

# Feature layout: hashed words, then the knots of each statistic, then hashed metadata.
_WORD_BITS = 14
_WORD_BUCKETS = 1 << _WORD_BITS
_METADATA_BUCKETS = 1 << 10
_METADATA_OFFSET = _WORD_BUCKETS + _NUM_STATISTICS * _NUM_KNOTS
_NUM_FEATURES = _METADATA_OFFSET + _METADATA_BUCKETS


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted factorisation machine and the expressions for its categorical metadata features."""

    machine: FactorisationMachine
    metadata: tuple[Column | str, ...] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[Column | str] = (),
        max_training_rows: int = 10_000,
        **options: float,
    ) -> "QualityClassifier":
        """Train on at most ``max_training_rows`` documents, given ``doc_id, label`` labels.

        ``options`` are passed to ``FactorisationMachine.fit``. With no labels, every score is 0.5.
        """

        def featurize(texts: pa.Array, hashed_metadata: pa.Array) -> list[pa.ListArray]:
            rows = extract_features(texts, hashed_metadata)
            offsets = rows.offsets.astype(np.int32)
            return [
                pa.ListArray.from_arrays(offsets, x)
                for x in (rows.features, rows.values)
            ]

        sample = sample_labelled_docs(
            _select_inputs(docs, metadata), labels, max_training_rows
        )
        sample = sample.select(
            xxhash64("text").alias("order"), "label", text_bytes(), "tags"
        )
        schema = "features array<int>, values array<float>"
        table = (
            map_columns(sample, ["text", "tags"], featurize, schema)
            .toArrow()
            .sort_by("order")
        )
        features, values = (
            table[name].combine_chunks() for name in ("features", "values")
        )
        arrays = (features.offsets, features.values, values.values)
        rows = SparseRows(*(array.to_numpy() for array in arrays))
        model = FactorisationMachine.fit(
            rows, table["label"].to_numpy(), _NUM_FEATURES, **options
        )
        return cls(model, tuple(metadata))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, score`` per row, where the score is the probability of good quality.

        Null text is scored as empty text, using only its statistics and metadata. Null metadata is
        a separate category. The id is not a feature, so it may be null or duplicated. Long texts are
        not truncated. Other columns are ignored, and empty input produces empty output.
        """
        return self._scored(_select_inputs(docs, self.metadata))

    def keep(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score at least ``threshold``, preserving all columns."""
        df = docs.select(
            struct("*").alias("row"), text_bytes(), _hash_metadata(self.metadata)
        )
        return self._scored(df).filter(col("score") >= threshold).select("row.*")

    def _scored(self, df: DataFrame) -> DataFrame:
        model = self.machine

        def score_batch(texts: pa.Array, hashed_metadata: pa.Array) -> list[np.ndarray]:
            return [model.probabilities(extract_features(texts, hashed_metadata))]

        df = df.withColumn("text", text_bytes())
        return map_columns(df, ["text", "tags"], score_batch, "score double")


def extract_features(texts: pa.Array, hashed_metadata: pa.ListArray) -> SparseRows:
    """Build one sparse feature row per text from its bytes and hashed metadata.

    Word counts are L2-normalised. Each statistic is linearly interpolated between its two adjacent
    knots, which lets the model learn a piecewise linear function of it.
    """
    bag = _BagOfWords(Words.in_lower_case(texts))
    knots, fractions = np.divmod(
        _statistics(texts, bag).clip(0, 1) * (_NUM_KNOTS - 1.001), 1
    )
    knots += _WORD_BUCKETS + _NUM_KNOTS * np.arange(_NUM_STATISTICS)
    structure = SparseRows(
        2 * _NUM_STATISTICS * np.arange(len(texts) + 1),
        np.hstack([knots, knots + 1]).ravel(),
        np.hstack([1 - fractions, fractions]).ravel(),
    )
    buckets = hashed_metadata.flatten().to_numpy() + _METADATA_OFFSET
    metadata = SparseRows(
        lengths_to_offsets(hashed_metadata.value_lengths()),
        buckets,
        np.ones(len(buckets)),
    )
    return SparseRows.side_by_side(bag.scaled_counts(), structure, metadata)


class _BagOfWords:
    """Hashed words for a batch of texts. Each word's key packs its text index, bucket and CRC-32."""

    def __init__(self, words: Words):
        self.sizes = words.counts
        self._owners = words.owners
        self._hashes = words.hashes(zlib.crc32).view(np.int64)
        self._keys = (self._owners << _WORD_BITS | self._hashes % _WORD_BUCKETS) << 32
        self._keys |= self._hashes
        unique_keys, self._frequencies = np.unique(self._keys, return_counts=True)
        self._cells = unique_keys >> 32

    def scaled_counts(self) -> SparseRows:
        """Return each text's L2-normalised word counts per bucket."""
        starts = find_run_starts(self._cells)
        text_indices, buckets = np.divmod(self._cells[starts], _WORD_BUCKETS)
        counts = np.add.reduceat(self._frequencies, starts)
        norms = np.sqrt(self._per_text(text_indices, counts**2))
        return SparseRows(
            lengths_to_offsets(self._per_text(text_indices)),
            buckets,
            counts / norms[text_indices],
        )

    def distinct(self) -> np.ndarray:
        """Return the number of distinct words in each text."""
        return self._per_text(self._cells >> _WORD_BITS)

    def repetitions(self) -> np.ndarray:
        """Count each text's top word frequency, consecutive duplicate words and repeated bigrams."""
        max_frequencies = np.zeros(len(self.sizes), np.int64)
        np.maximum.at(max_frequencies, self._cells >> _WORD_BITS, self._frequencies)
        adjacent_duplicates = self._owners[1:][self._keys[1:] == self._keys[:-1]]
        bigrams = (
            self._owners[1:] << 32
            | (3 * self._hashes[1:] + self._hashes[:-1]) & 0xFFFFFFFF
        )
        bigrams = np.sort(bigrams[self._owners[1:] == self._owners[:-1]])
        repeated_bigrams = bigrams[1:][bigrams[1:] == bigrams[:-1]] >> 32
        return np.array(
            [
                max_frequencies,
                self._per_text(adjacent_duplicates),
                self._per_text(repeated_bigrams),
            ]
        )

    def _per_text(
        self, text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(self.sizes))


def _statistics(texts: pa.Array, bag: _BagOfWords) -> np.ndarray:
    """Compute each text's structural statistics on a 0-1 scale. Square roots spread small ratios."""
    n_bytes = np.maximum(pc.binary_length(texts).to_numpy(), 1)
    n_words = np.maximum(bag.sizes, 1)
    ratios = [
        *_count_byte_classes(texts) / n_bytes,
        *bag.repetitions() / n_words,
        _duplicate_line_ratio(texts),
    ]
    word_stats = [
        bag.distinct() / n_words,
        np.log2(n_bytes / n_words) / 6,
        np.log2(n_words) / 16,
    ]
    return np.vstack([np.sqrt(ratios), word_stats]).T


def _count_byte_classes(texts: pa.Array) -> np.ndarray:
    """Count the bytes in each text that belong to each of ``_BYTE_CLASSES``."""
    data, offsets = unpack_binary(texts)
    class_ids = np.frombuffer(data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8)
    positions_by_class = (
        np.flatnonzero(class_ids == i + 1) for i in range(len(_BYTE_CLASSES))
    )
    return np.diff(
        [positions.searchsorted(offsets) for positions in positions_by_class]
    )


def _duplicate_line_ratio(texts: pa.Array) -> np.ndarray:
    """Return the fraction of each text's lines that repeat an earlier one. Lines end at LF, CR or CRLF."""
    if (unpack_binary(texts)[0] == ord("\r")).any():
        texts = pc.replace_substring(
            pc.replace_substring(texts, "\r\n", "\n"), "\r", "\n"
        )
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    last_indices = line_lists.offsets.to_numpy()[1:] - 1
    is_line = np.ones(len(lines), bool)
    is_line[last_indices] = pc.binary_length(lines).to_numpy()[last_indices] > 0
    text_indices = line_lists.value_parent_indices().to_numpy()[is_line]
    keys = np.sort(
        text_indices << 32 | lines.dictionary_encode().indices.to_numpy()[is_line]
    )
    duplicate_counts = np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts)
    )
    return duplicate_counts / np.maximum(
        np.bincount(text_indices, minlength=len(texts)), 1
    )


def _select_inputs(docs: DataFrame, metadata: Sequence[Column | str]) -> DataFrame:
    return docs.select(
        "doc_id", text_or_empty().alias("text"), _hash_metadata(metadata)
    )


def _hash_metadata(metadata: Sequence[Column | str]) -> Column:
    hashes = (
        xxhash64(lit(field_index), value) for field_index, value in enumerate(metadata)
    )
    buckets = F.array(*(pmod(value, lit(_METADATA_BUCKETS)) for value in hashes))
    return buckets.cast("array<int>").alias("tags")
