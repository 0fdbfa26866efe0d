"""Single-process reference implementations of the corpus operators."""

import hashlib
import math
import string
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np


def sha256(content: str | bytes) -> str:
    """Return the SHA-256 digest as a lowercase hex string."""
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def split_words(text: str | None) -> list[bytes]:
    """Split the text on ASCII whitespace into UTF-8 encoded words."""
    return (text or "").encode().split()


def compute_quality_features(text: bytes, tags: Sequence[int] = ()) -> dict[int, float]:
    """Return a document's sparse features: hashed words, statistics interpolated between knots, and metadata tags."""
    word_hashes = [zlib.crc32(word) for word in text.lower().split()]
    lines = text.splitlines()
    n_bytes = max(len(text), 1)
    n_words = max(len(word_hashes), 1)
    bigram_hashes = [
        (first + 3 * second) % 2**32 for first, second in pairwise(word_hashes)
    ]
    char_classes = (
        string.ascii_uppercase,
        string.digits,
        "#$%&*+<=>@\\^_`{|}~",
        "!?",
        ".,;:",
        "\n",
    )
    ratios = [
        *(
            sum(map(text.count, char_class.encode())) / n_bytes
            for char_class in char_classes
        ),
        max(Counter(word_hashes).values(), default=0) / n_words,
        sum(first == second for first, second in pairwise(word_hashes)) / n_words,
        (len(bigram_hashes) - len(set(bigram_hashes))) / n_words,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
    ]
    word_stats = [
        len(set(word_hashes)) / n_words,
        math.log2(n_bytes / n_words) / 6,
        math.log2(n_words) / 16,
    ]

    bucket_counts = Counter(word_hash % 16_384 for word_hash in word_hashes)
    norm = math.hypot(*bucket_counts.values())
    features = {bucket: count / norm for bucket, count in bucket_counts.items()}
    for stat_index, statistic in enumerate([*map(math.sqrt, ratios), *word_stats]):
        knot, upper_weight = divmod(min(max(statistic, 0), 1) * 10.999, 1)
        lower_index = 16_384 + 12 * stat_index + int(knot)
        features |= {lower_index: 1 - upper_weight, lower_index + 1: upper_weight}
    return features | {16_384 + 12 * 13 + tag: 1.0 for tag in tags}


def find_periodic_runs(
    words: Sequence, min_words: int = 6, min_repeats: int = 4
) -> list[tuple]:
    """Return ``(start, length, period)`` for every periodic run by comparing all words at every lag."""
    vocabulary = {word: index for index, word in enumerate(words)}
    word_ids = np.array([vocabulary[word] for word in words])
    periods = {}
    for lag in range(1, len(words) // min_repeats + 1):
        boundaries = np.diff(
            word_ids[lag:] == word_ids[:-lag], prepend=False, append=False
        )
        starts, ends = np.flatnonzero(boundaries).reshape(-1, 2).T
        lengths = ends - starts + lag
        is_run = lengths >= max(min_words, min_repeats * lag)
        for span in zip(starts[is_run].tolist(), lengths[is_run].tolist(), strict=True):
            periods.setdefault(span, lag)
    return sorted(
        ((*span, lag) for span, lag in periods.items()), key=lambda r: (r[0], r[2])
    )


def collapsed(words: list[bytes], runs: list[tuple]) -> str:
    """Return the text with every run collapsed to its first period."""
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return b" ".join(
        word for i, word in enumerate(words) if i not in dropped_positions
    ).decode()


def run_summary(doc_id: int | None, words: list[bytes]) -> dict:
    """Return the expected periodic run report row for one document."""
    runs = find_periodic_runs(words)
    start, length, period = max(
        runs, key=lambda r: Fraction(r[1], r[2]), default=[None] * 3
    )
    return {
        "doc_id": doc_id,
        "n_runs": len(runs),
        "start": start,
        "length": length,
        "period": period,
        "exponent_milli": length and 1000 * length // period,
        "runs_sha256": sha256("".join("{},{},{}\n".format(*run) for run in runs)),
        "collapsed_sha256": sha256(collapsed(words, runs)),
    }


def remove_shared_windows(rows: Sequence[tuple], window_size: int) -> list[tuple]:
    """Return ``(doc_id, n_words, n_removed, kept)`` for every row, using an index of all word windows."""

    def iter_windows(words: list[bytes]) -> Iterable[tuple]:
        return zip(*(words[offset:] for offset in range(window_size)), strict=False)

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: r[0]
    ):
        for window in iter_windows(split_words(text)):
            first_doc_ids.setdefault(window, doc_id)
    results = []
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = (
            i
            for i, window in enumerate(iter_windows(words))
            if first_doc_ids.get(window, doc_id) != doc_id
        )
        removed_positions = {
            i for start in duplicate_starts for i in range(start, start + window_size)
        }
        remaining_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results.append(
            (doc_id, len(words), len(removed_positions), remaining_text.decode())
        )
    return results


def trie_summary(conversations: dict[int, list[tuple[str, str]]]) -> list[dict]:
    """Return the expected trie report rows, given each conversation's ``(role, text)`` turns."""
    conv_ids_by_node = defaultdict(list)
    child_counts = defaultdict(int)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_node[tuple(turns[:depth])].append(conv_id)
    for node in filter(None, conv_ids_by_node):
        child_counts[node[:-1]] += 1
    leaf_counts = defaultdict(int)
    saved_tokens = defaultdict(int)
    for node, conv_ids in conv_ids_by_node.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not child_counts[node]
            saved_tokens[node[:depth]] += (
                (len(conv_ids) - 1) * len(node[-1][1].encode()) if node else 0
            )
    return [
        {
            "conv_id": conv_ids[0],
            "depth": len(node),
            "parent_conv_id": conv_ids_by_node[node[:-1]][0] if node else None,
            "n_convs": len(conv_ids),
            "n_children": child_counts[node],
            "n_leaves": leaf_counts[node],
            "saved_tokens": saved_tokens[node],
            "ends_sha256": sha256(
                ",".join(
                    str(member_id)
                    for member_id in conv_ids
                    if len(conversations[member_id]) == len(node)
                )
            ),
        }
        for node, conv_ids in conv_ids_by_node.items()
    ]
