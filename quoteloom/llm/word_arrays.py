"""Array representation of tokenized texts, for operators that address words by index."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from quoteloom.llm.batches import lengths_to_offsets, concat_ranges, unpack_binary


@dataclass(frozen=True)
class Words:
    """Texts tokenized on ASCII whitespace. The ``tokens`` of text ``k`` start at ``offsets[k]``."""

    tokens: pa.BinaryArray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize non-null binary texts without normalizing the tokens."""
        token_lists = pc.ascii_split_whitespace(
            texts.cast(pa.binary()).view(pa.string())
        )
        tokens = token_lists.values.view(pa.binary())
        is_word = pc.binary_length(tokens).to_numpy() > 0
        return cls(
            tokens.filter(is_word),
            lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()],
        )

    @classmethod
    def in_lower_case(cls, texts: pa.Array) -> "Words":
        """Tokenize like ``of``, lowercasing A-Z and leaving all other bytes unchanged."""
        return cls.of(pc.ascii_lower(texts.cast(pa.binary()).view(pa.string())))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words as integers. Codes are only comparable within this batch."""
        return self.tokens.dictionary_encode().indices.to_numpy().astype(np.int64)

    def hashes(
        self, hash_func: Callable[[bytes], int] = xxhash.xxh3_64_intdigest
    ) -> np.ndarray:
        """Return a hash per word that is stable across tasks. Each distinct word is hashed once."""
        encoded = self.tokens.dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(hash_func, vocabulary), np.uint64, len(vocabulary))
        return hashes[encoded.indices.to_numpy()]

    def in_line(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all words joined by single spaces, and each word's byte offset.

        A final extra offset marks where the next word would start.
        """
        joined, _ = unpack_binary(
            _join_tokens(self.tokens, np.array([0, len(self.tokens)]))
        )
        return joined, lengths_to_offsets(pc.binary_length(self.tokens).to_numpy() + 1)

    def passages(self, starts: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
        """Return the word spans given by ``starts`` and ``lengths``, joined by single spaces."""
        return _join_tokens(
            self.tokens.take(concat_ranges(starts, lengths)),
            lengths_to_offsets(lengths),
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        """Remove the given word spans, which may overlap, and rejoin each text with single spaces."""
        size = len(self.tokens) + 1
        coverage_deltas = np.bincount(starts, minlength=size) - np.bincount(
            ends, minlength=size
        )
        keep_mask = np.cumsum(coverage_deltas[:-1]) == 0
        return _join_tokens(
            self.tokens.filter(keep_mask), lengths_to_offsets(keep_mask)[self.offsets]
        )


def _join_tokens(tokens: pa.BinaryArray, offsets: np.ndarray) -> pa.BinaryArray:
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets.astype(np.int32), tokens), b" "
    )
