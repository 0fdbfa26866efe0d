"""Tests for deobfuscation and toxicity scoring. All insults and obfuscations are synthetic."""

import fnmatch
import random
import re
from functools import reduce
from itertools import product

import numpy as np
import pytest

from quoteloom.llm import deobfuscation
from quoteloom.llm.character_model import (
    CharacterModel,
    advance,
    to_code_points,
    to_symbols,
)
from quoteloom.llm.deobfuscation import deobfuscate, deobfuscate_texts, viterbi
from quoteloom.llm.toxicity import ToxicityScorer
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    count_rows_by,
    corpus,
    create_labels_df,
    generate_text,
)

INSULTS = ("idiot", "stupid", "loser", "worthless", "scum")

OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "$TUP!D": "stupid",
    "l0s3r": "loser",
    "10ser": "loser",
    "s t u p i d": "stupid",
    "i.d.i.o.t": "idiot",
    "s - c - u - m": "scum",
    "stu\u200bpid": "stupid",
    "stuuuuupiiid": "stupid",
    "worthlesssss": "worthless",
    "w 0 r 7 h l 3 $ $": "worthless",
    "l000ooser": "loser",
}


@pytest.fixture(scope="module")
def scorer(spark):
    """Fit a scorer on texts where every fourth has three insults, so no insult appears alone."""
    texts = [generate_text(k, 60).split() for k in range(400)]
    for k, words in enumerate(texts[::4]):
        words[10:40:10] = random.Random(k).sample(INSULTS, 3)
    rows = [
        *enumerate(map(" ".join, texts)),
        *enumerate(EDGE_CASE_TEXTS, 400),
        (None, "no id"),
    ]
    labels = [
        *((k, int(k % 4 == 0)) for k in range(400)),
        (400, None),
        (None, 1),
        (1, 0),
        (999, 1),
    ]
    return ToxicityScorer.fit(corpus(spark, rows), create_labels_df(spark, labels))


@pytest.mark.parametrize("disguise", OBFUSCATED_INSULTS)
def test_restores_obfuscated_words(scorer, disguise):
    restored = deobfuscate_texts(
        [f"What a {disguise}, she said!", disguise], scorer.characters
    )
    assert restored == [
        f"what a {OBFUSCATED_INSULTS[disguise]}, she said!",
        OBFUSCATED_INSULTS[disguise],
    ]


def test_segments_letter_spaced_sentence_into_words(scorer):
    sentence = (
        "people know about water which they called worthless after their stupid market"
    )
    assert deobfuscate_texts(
        [" ".join(sentence.replace(" ", ""))], scorer.characters
    ) == [sentence]


def test_plain_text_is_only_lowercased(spark, scorer):
    texts = [
        *EDGE_CASE_TEXTS[:4],
        "All will see 1000 little words (in 2024), been called!",
        generate_text(7, 50_000),
    ]
    restored_df = deobfuscate(corpus(spark, enumerate(texts)), scorer.characters)
    assert dict(restored_df.collect()) == {
        k: (text or "").lower() for k, text in enumerate(texts)
    }


def test_character_model_retains_costs_for_rare_contexts(spark):
    """The synthetic words yield over 40,000 contexts. "xyz" usually precedes r, but "wxyz" q."""
    common_text = " ".join(map("".join, product("abcdefghijklmn", repeat=4)))
    texts = [common_text] * 3 + ["vxyzr " * 50, "wxyzq " * 2]
    model = CharacterModel.fit(corpus(spark, enumerate(texts)))

    def last_char_cost(word: str) -> int:
        *prefix, last, _ = to_symbols(to_code_points([word])).tolist()
        return int(model.costs(reduce(advance, prefix, 0), last))

    assert last_char_cost("wxyzq") < last_char_cost("wxyzr")
    assert last_char_cost("uxyzq") > last_char_cost("uxyzr")


def test_viterbi_finds_minimum_cost_path(scorer):
    rng = np.random.default_rng(0)
    model = scorer.characters
    length = 7
    symbols = rng.integers(0, 28, (10 * length, 4))
    channel_costs = np.where(
        rng.random(symbols.shape) < 0.5, rng.integers(0, 60, symbols.shape), -1
    )
    channel_costs[:, 0] = 0
    symbols[length - 1 :: length], channel_costs[length - 1 :: length, 1:] = 0, -1

    def path_cost(positions: range, candidates) -> int:
        total, context = 0, 0
        for position, candidate in zip(positions, candidates, strict=True):
            total += int(channel_costs[position, candidate])
            if candidate < 3:
                total += int(model.costs(context, symbols[position, candidate]))
                context = advance(context, symbols[position, candidate])
        return total

    decoded = viterbi(symbols, channel_costs, np.full(10, length), model)
    for start in range(0, len(symbols), length):
        positions = range(start, start + length)
        paths = list(
            product(
                *(
                    np.flatnonzero(channel_costs[position] >= 0)
                    for position in positions
                )
            )
        )
        assert tuple(decoded[positions]) in paths
        assert path_cost(positions, decoded[positions]) == min(
            path_cost(positions, path) for path in paths
        )


def test_single_insult_scores_as_toxic_even_when_obfuscated(spark, scorer):
    toxic = [
        f"{generate_text(1000 + k, 30)} {word} of"
        for k, word in enumerate([*INSULTS, *OBFUSCATED_INSULTS])
    ]
    toxic.append(f"{generate_text(0, 100_000)} 1d10t")
    clean = [
        *EDGE_CASE_TEXTS,
        "a " * 100_000,
        "l1" * 2000,
        *(generate_text(2000 + k, 200) for k in range(30)),
    ]
    rows = [*((1, text) for text in toxic), *((None, text) for text in clean)]
    scores_df = scorer.score(corpus(spark, rows))
    predictions_df = scores_df.selectExpr(
        "doc_id", "score BETWEEN 0.8 AND 1", "score BETWEEN 0 AND 0.05"
    )
    assert count_rows_by(predictions_df, "*") == {
        (1, True, False): len(toxic),
        (None, False, True): len(clean),
    }


def test_nothing_is_toxic_without_training_data(spark):
    empty_model = ToxicityScorer.fit(corpus(spark, []), create_labels_df(spark, []))
    assert empty_model.score(corpus(spark, [])).collect() == []
    assert empty_model.score(
        corpus(spark, [(1, "1d10t")])
    ).first().score == pytest.approx(0.1)


def test_deobfuscates_at_any_offset_in_long_word_or_text(scorer):
    long_words = [f"{'water-' * 83}{'o' * offset}n-the-5tup1d" for offset in range(16)]
    filler = generate_text(1, 40_000)[: deobfuscation._TEXT_PIECE]
    long_texts = [
        f"{filler[offset:]}ly water s t u p i d people" for offset in range(6, 24, 2)
    ]
    for restored in deobfuscate_texts(long_words + long_texts, scorer.characters):
        assert re.search(r"\bstupid\b", restored[-20:])


def test_chunk_size_does_not_affect_deobfuscation(scorer, monkeypatch):
    rng = random.Random(0)
    parts = [
        *OBFUSCATED_INSULTS,
        *"aa1l!$ -.\n。İΣ",
        "  ",
        "water",
        "market",
        "2024",
        " the ",
    ]
    texts = ["".join(rng.choices(parts, k=150)) for _ in range(20)]
    expected = deobfuscate_texts(texts, scorer.characters)
    monkeypatch.setattr(deobfuscation, "_WORD_PIECE", 6)
    assert deobfuscate_texts(texts, scorer.characters) == expected
    monkeypatch.setattr(deobfuscation, "_TEXT_PIECE", 23)
    assert deobfuscate_texts(texts, scorer.characters) == expected


def test_viterbi_breaks_ties_by_smallest_symbols():
    uniform_model = CharacterModel(
        np.zeros(1 << 20, np.uint32), np.zeros((1, 32), np.uint8)
    )
    symbols = np.array([[9, 5, 5, 0], [0, 0, 0, 0]])
    channel_costs = np.array([[0, 0, 0, -1], [0, -1, -1, -1]])
    assert viterbi(symbols, channel_costs, np.array([2]), uniform_model).tolist() == [
        1,
        0,
    ]


def test_scores_match_reference_noisy_or_over_deobfuscated_words(spark, scorer):
    def reference_score(text: str) -> float:
        clean_prob = 1 - scorer.base_rate
        words = set(text.replace(",", "").split())
        for term, strength in scorer.lexicon.items():
            match_count = len(fnmatch.filter(words, term))
            clean_prob *= (1 - strength) ** min(match_count, 4)
        return 1 - clean_prob

    doc_parts = [
        random.Random(k).sample(list(OBFUSCATED_INSULTS), k % 3)
        + [generate_text(k, 20)]
        for k in range(40)
    ]
    scores_df = scorer.score(corpus(spark, enumerate(map(", ".join, doc_parts)))).drop(
        "terms"
    )
    deobfuscated_texts = (
        ", ".join(OBFUSCATED_INSULTS.get(part, part) for part in parts)
        for parts in doc_parts
    )
    assert dict(scores_df.collect()) == pytest.approx(
        dict(enumerate(map(reference_score, deobfuscated_texts)))
    )
