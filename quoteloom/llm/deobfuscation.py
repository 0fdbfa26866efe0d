"""Restore words obfuscated with leetspeak, inserted separators or repeated characters.

Text is modeled as plain words passed through a noisy channel. Each character has up to four
candidates (keep it, substitute one of two letters, or delete it), and all but the first have a
cost. The Viterbi algorithm finds the path through this lattice that minimizes the sum of channel
and language model costs. The model's context resets at each word, so words are decoded
independently: all words in a batch advance together, one character per step, and unambiguous words
are skipped.

Long texts and long words are decoded in chunks, but are split only where all paths converge, so the
result matches a single pass. A span with no such split point is decoded whole, whatever its length.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from quoteloom.llm.batches import (
    map_columns,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)
from quoteloom.llm.character_model import (
    BOUNDARY,
    CONTEXT_BITS,
    CONTEXT_LENGTH,
    DIGIT,
    UNITS_PER_NAT,
    CharacterModel,
    advance,
    to_code_points,
    to_symbols,
)
from quoteloom.llm.corpus import valid_utf8_text
from quoteloom.llm.grams import sliding_min

# Maps each leetspeak character to the letters it can represent.
LEET = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "tl",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "li",
}

# Characters that may be inserted between letters, including soft hyphen and zero-width characters.
SEPARATORS = " *,-./_~\u00ad\u200b\u200c\u200d"

# Channel costs, in nats.
_LEET_COST = 2.0
_SPELLED_OUT_COST = 1.0
_INNER_SEPARATOR_COST = 3.0
_DOUBLED_COST = 6.0
_STRETCHED_COST = 0.25

# Maximum number of separators between two letters of a spelled-out word.
_WIDEST_GAP = 3

# Target chunk lengths for texts and words. These do not affect the result.
_TEXT_PIECE = 1 << 17
_WORD_PIECE = 512

_ITSELF, _NOTHING = 0, 3
_IMPOSSIBLE = -1

_LETTERS_FOR = np.array(
    [list(LEET.get(chr(code), "").ljust(2, "\0").encode()) for code in range(128)],
    np.int32,
)
_IS_LEET = _LETTERS_FOR[:, 0] > 0
_IS_SEPARATOR = np.isin(np.arange(1 << 16), [ord(char) for char in SEPARATORS])


def deobfuscate(docs: DataFrame, model: CharacterModel) -> DataFrame:
    """Return ``doc_id, restored``: the full text, lowercased and deobfuscated. Null becomes empty."""
    return map_columns(
        docs.select("doc_id", valid_utf8_text()),
        ["text"],
        lambda texts: [deobfuscate_texts(texts.to_pylist(), model)],
        "restored string",
    )


def deobfuscate_texts(texts: Sequence[str], model: CharacterModel) -> list[str]:
    """Return the most likely plain form of each text, independently of the other texts.

    Ties are broken by the sort order of the letters where the paths merge, and then by preferring
    to keep or substitute a character rather than delete it.
    """
    decoded_short = iter(
        _decode([text for text in texts if len(text) <= _TEXT_PIECE], model)
    )
    return [
        (
            next(decoded_short)
            if len(text) <= _TEXT_PIECE
            else "".join(
                _decode([chunk], model)[0] for chunk in _split_text(text.lower())
            )
        )
        for text in texts
    ]


def viterbi(
    symbols: np.ndarray,
    channel_costs: np.ndarray,
    lengths: np.ndarray,
    model: CharacterModel,
) -> np.ndarray:
    """Return each slot's candidate on the lowest-cost path, for consecutive words of ``lengths``.

    ``symbols`` and ``channel_costs`` have one row per slot and one column per candidate. The last
    slot of each word must be an unambiguous boundary, where all its paths converge. Ties between
    paths into a state are broken by the smallest previous context, then by the first candidate.
    """
    offsets = lengths_to_offsets(lengths)
    is_last = np.zeros(offsets[-1], bool)
    is_last[offsets[1:] - 1] = True
    is_possible = channel_costs != _IMPOSSIBLE

    slots = offsets[:-1]
    contexts = np.zeros_like(slots)
    costs = np.zeros_like(slots)
    paths = np.zeros_like(slots)
    backpointers = []
    while len(slots):
        parents, choices = np.nonzero(is_possible[slots])
        slots = slots[parents]
        contexts = contexts[parents]
        emitted = symbols[slots, choices]
        emits = choices != _NOTHING
        costs = (
            costs[parents]
            + channel_costs[slots, choices]
            + emits * model.costs(contexts, emitted)
        )
        contexts = np.where(emits, advance(contexts, emitted), contexts)

        states = slots << CONTEXT_BITS | contexts
        order = np.lexsort((costs, states))
        best = order[find_run_starts(states[order])]
        backpointers.append(
            np.array([paths[parents[best]], slots[best], choices[best]], np.int32)
        )
        paths = np.flatnonzero(~is_last[slots[best]])
        active = best[paths]
        slots = slots[active] + 1
        contexts = contexts[active]
        costs = costs[active]

    best_choices = np.zeros(len(is_last), np.int64)
    for parents, slots, choices in reversed(backpointers):
        paths = np.concatenate([paths, np.flatnonzero(is_last[slots])])
        best_choices[slots[paths]] = choices[paths]
        paths = parents[paths]
    return best_choices


def _split_text(text: str) -> Iterator[str]:
    """Split after a boundary character no obfuscation uses, or a space between multi-letter words."""
    start = 0
    for offset in range(0, len(text) - _TEXT_PIECE, _TEXT_PIECE):
        codes = to_code_points([text[offset : offset + _TEXT_PIECE]])[:-1]
        is_alnum = to_symbols(codes) != BOUNDARY
        is_ambiguous = _IS_LEET.take(codes, mode="clip") | _IS_SEPARATOR.take(
            codes, mode="clip"
        )
        is_split_point = ~(is_alnum | is_ambiguous)
        in_word = is_alnum[:-1] & is_alnum[1:]
        is_split_point[2:-2] |= (codes[2:-2] == ord(" ")) & in_word[:-3] & in_word[3:]
        if is_split_point.any():
            end = offset + np.flatnonzero(is_split_point)[-1] + 1
            yield text[start:end]
            start = end
    yield text[start:]


def _decode(texts: Sequence[str], model: CharacterModel) -> list[str]:
    texts = [text.lower() for text in texts]
    codes = to_code_points(["", *texts]).copy()
    starts, lengths, deletion_costs = _find_ambiguous_words(codes)

    positions = concat_ranges(starts, lengths + 1)
    is_end = np.zeros(len(positions), bool)
    is_end[np.cumsum(lengths + 1) - 1] = True
    candidates = np.zeros((len(positions), 4), np.int32)
    candidates[:, _ITSELF] = np.where(is_end, ord("\n"), codes[positions])
    candidates[:, 1:_NOTHING] = _LETTERS_FOR.take(
        candidates[:, _ITSELF], axis=0, mode="clip"
    )
    channel_costs = np.where(
        candidates > 0, np.int8(_LEET_COST * UNITS_PER_NAT), np.int8(_IMPOSSIBLE)
    )
    channel_costs[:, _ITSELF] = 0
    channel_costs[:, _NOTHING] = np.where(
        is_end, _IMPOSSIBLE, deletion_costs[positions]
    )

    choices = viterbi(to_symbols(candidates), channel_costs, lengths + 1, model)
    changed = np.flatnonzero(choices != _ITSELF)
    codes[positions[changed]] = candidates[changed, choices[changed]]
    deleted = positions[choices == _NOTHING]
    restored = np.delete(codes, deleted).tobytes().decode("utf-32-le")
    offsets = 1 + lengths_to_offsets([len(text) + 1 for text in texts])
    return [
        restored[a : b - 1]
        for a, b in pairwise(offsets - deleted.searchsorted(offsets))
    ]


def _find_ambiguous_words(
    codes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts and lengths of ambiguous words, and the deletion cost at each position.

    ``codes`` must begin and end with a newline. Tokens without a letter are not treated as words.
    """
    symbols = to_symbols(codes)
    is_leet = _IS_LEET.take(codes, mode="clip")
    is_separator = _IS_SEPARATOR.take(codes, mode="clip")
    is_alnum = symbols != BOUNDARY
    is_word_char = is_alnum | is_leet

    isolated = np.flatnonzero(
        is_word_char & ~np.roll(is_alnum, 1) & ~np.roll(is_alnum, -1)
    )
    gaps = np.diff(isolated) - 1
    segment_bounds = np.stack([isolated, isolated + 1], axis=1).ravel()
    only_separators = np.logical_and.reduceat(is_separator, segment_bounds)[1:-1:2]
    is_spelled_out = (gaps > 0) & (gaps <= _WIDEST_GAP) & only_separators
    left = isolated[:-1][is_spelled_out]
    right = isolated[1:][is_spelled_out]

    # Normalize leetspeak first, since a repeated letter may mix forms, as in "o0o".
    letters = codes.copy()
    letters[is_leet] = _LETTERS_FOR[codes[is_leet], 0]
    is_repeat = is_word_char & (letters == np.roll(letters, 1))
    is_repeat[right] = letters[left] == letters[right]
    is_stretched = is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))
    is_inner = (
        is_separator
        & (codes != ord(" "))
        & np.roll(is_word_char, 1)
        & np.roll(is_word_char, -1)
    )
    deletion_costs = np.full(len(codes), _IMPOSSIBLE, np.int8)
    for selector, cost in (
        (is_repeat, _DOUBLED_COST),
        (is_stretched, _STRETCHED_COST),
        (is_inner, _INNER_SEPARATOR_COST),
        (concat_ranges(left + 1, gaps[is_spelled_out]), _SPELLED_OUT_COST),
    ):
        deletion_costs[selector] = cost * UNITS_PER_NAT

    is_deletable = deletion_costs != _IMPOSSIBLE
    starts, ends = find_run_starts(is_word_char | is_deletable)[1:].reshape(-1, 2).T
    is_ambiguous = np.logical_or.reduceat(is_deletable | is_leet, starts)
    has_letter = np.logical_or.reduceat(symbols > DIGIT, starts)
    mask = is_ambiguous & has_letter
    return (
        *_split_long_words(starts[mask], ends[mask], ~(is_deletable | is_leet)),
        deletion_costs,
    )


def _split_long_words(
    starts: np.ndarray, ends: np.ndarray, is_unambiguous: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split long words at fully unambiguous contexts. Adjacent chunks overlap by that context."""
    is_long = ends - starts > _WORD_PIECE
    if is_long.any():
        positions = concat_ranges(
            starts[is_long] + 1, (ends - starts)[is_long] - CONTEXT_LENGTH - 1
        )
        positions = positions[sliding_min(is_unambiguous, CONTEXT_LENGTH)[positions]]
        splits = positions[find_run_starts(positions // _WORD_PIECE)]
        starts, ends = np.sort(
            [np.append(starts, splits), np.append(ends, splits + CONTEXT_LENGTH)]
        )
    return starts, ends - starts
