"""Toxicity scoring that is robust to obfuscated spellings.

Each text is deobfuscated (see ``deobfuscation``) and then matched against a learned lexicon of
words and stems. Each match independently makes the text toxic with its own probability (a noisy-OR
model), so a slur has the same weight in a long text as in a short one.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from quoteloom.llm.batches import SLICE_SIZE, map_batches, map_columns, slice_batches
from quoteloom.llm.character_model import CharacterModel
from quoteloom.llm.corpus import valid_utf8_text
from quoteloom.llm.deobfuscation import deobfuscate_texts
from quoteloom.llm.labelled import sample_labelled_docs
from quoteloom.operators.ragged import Ragged
from quoteloom.sources.scratch import materialize

_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_STEM_LENGTHS = range(3, 9)

# A stem counts once per distinct word that starts with it, up to this limit.
_MAX_HITS = 4

# Additive smoothing: treat every term as if it appeared in this many extra clean documents.
_CLEAN_PSEUDOCOUNT = 4

# A high-precision term needs at least this precision, and at least this many toxic documents that
# it does not share with any single term already selected.
_HIGH_PRECISION_THRESHOLD = 0.9
_MIN_SUPPORT = 3

# EM stops when no strength changes by more than _TOLERANCE. Terms below _MIN_STRENGTH are dropped.
_TOLERANCE = 2e-4
_MIN_STRENGTH = 0.01


@dataclass(frozen=True)
class ToxicityScorer:
    """Noisy-OR toxicity classifier.

    ``lexicon`` maps words, and stems ending in ``*``, to the probability that they indicate abuse.
    """

    characters: CharacterModel
    lexicon: dict[str, float]
    base_rate: float

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_training_rows: int = 20_000
    ) -> "ToxicityScorer":
        """Fit the character model on all ``docs``, and the lexicon on the ``doc_id, label`` rows.

        The lexicon is trained on at most ``max_training_rows`` documents and selected from all
        their terms. It is empty if there are no labels.
        """
        character_model = CharacterModel.fit(docs)

        def extract_distinct_words(texts: pa.Array) -> list[list[str]]:
            deobfuscated = deobfuscate_texts(texts.to_pylist(), character_model)
            return [
                [" ".join(set(_WORD_PATTERN.findall(text))) for text in deobfuscated]
            ]

        sample = sample_labelled_docs(
            docs.select("doc_id", "text"), labels, max_training_rows
        )
        sample = sample.select(
            xxhash64("text").alias("example"), "label", valid_utf8_text()
        )
        sample = materialize(
            map_columns(sample, ["text"], extract_distinct_words, "words string")
        )
        return cls(character_model, *_Evidence.of(sample).choose_lexicon())

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, score, terms`` per row: the toxicity probability and the matched terms.

        A text with no matches, such as a null or empty one, gets the base rate. The id does not
        affect the score, so it may be null or duplicated. Long texts are not truncated. Other
        columns are ignored, and empty input gives empty output.
        """
        matcher = _TermMatcher(self.lexicon)

        def score_batch(texts: pa.Array) -> tuple[list[float], list[list[str]]]:
            matches = list(
                map(matcher.hits, deobfuscate_texts(texts.to_pylist(), self.characters))
            )
            clean_probs = [
                math.prod(1 - self.lexicon[term] for term in terms) for terms in matches
            ]
            return [1 - (1 - self.base_rate) * prob for prob in clean_probs], matches

        texts = docs.select("doc_id", valid_utf8_text())
        return map_columns(
            texts, ["text"], score_batch, "score double, terms array<string>"
        )


class _TermMatcher:
    """Finds the given terms in texts, prefiltering words by prefix."""

    def __init__(self, terms: Iterable[str]):
        self._terms = set(terms)
        self._beginnings = {term[: _STEM_LENGTHS.start] for term in self._terms}

    def hits(self, text: str) -> list[str]:
        """Return the terms matched in a deobfuscated text, repeated once per counted hit."""
        words = [
            w
            for w in set(_WORD_PATTERN.findall(text))
            if w[: _STEM_LENGTHS.start] in self._beginnings
        ]
        return sorted(term for term in _terms(words).elements() if term in self._terms)


def _terms(words: list[str]) -> Counter[str]:
    hits = Counter(
        f"{word[:n]}*" for n in _STEM_LENGTHS for word in words if len(word) >= n
    )
    hits.subtract(
        {stem: count - _MAX_HITS for stem, count in hits.items() if count > _MAX_HITS}
    )
    hits.update(words)
    return hits


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "words", 8 * SLICE_SIZE):
        doc_counts, toxic_counts = Counter(), Counter()
        for row in batch.to_pylist():
            terms = _terms(row["words"].split()).keys()
            doc_counts.update(terms)
            toxic_counts.update(terms if row["label"] else ())
        columns = {
            "term": list(doc_counts),
            "docs": list(doc_counts.values()),
            "toxic": [toxic_counts[t] for t in doc_counts],
        }
        if doc_counts:
            yield pa.record_batch(columns)


@dataclass(frozen=True)
class _Evidence:
    """Training labels and a sparse document-term matrix in coordinate (COO) format.

    Document ``doc[k]`` has ``hits[k]`` hits of ``terms[term[k]]``.
    """

    is_toxic: np.ndarray
    terms: list[str]
    term: np.ndarray
    doc: np.ndarray
    hits: np.ndarray

    @classmethod
    def of(cls, sample: DataFrame) -> "_Evidence":
        candidate_terms = (
            map_batches(sample, _count_terms, "term string, docs bigint, toxic bigint")
            .groupBy("term")
            .agg(F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs"))
            .filter("toxic > 1 AND 3 * toxic >= docs")
        )
        # Sort order breaks ties between terms: prefer the longest stem, then the longest word.
        terms = candidate_terms.toArrow()["term"].to_pylist()
        terms.sort(key=lambda term: (not term.endswith("*"), -len(term), term))
        matcher = _TermMatcher(terms)
        term_ids = {term: term_id for term_id, term in enumerate(terms)}

        def encode_terms(texts: pa.Array) -> list[list[list[int]]]:
            return [
                [
                    [term_ids[term] for term in matcher.hits(text)]
                    for text in texts.to_pylist()
                ]
            ]

        examples = (
            map_columns(sample, ["words"], encode_terms, "uses array<int>")
            .toArrow()
            .sort_by("example")
        )
        matches = Ragged.of(examples["uses"])
        term_doc_pairs, hits = np.unique(
            [matches.values, matches.owners], axis=1, return_counts=True
        )
        return cls(examples["label"].to_numpy() == 1, terms, *term_doc_pairs, hits)

    def choose_lexicon(self) -> tuple[dict[str, float], float]:
        """Return the term strengths and the base rate of toxicity for documents with no terms.

        The noisy-OR fit underweights slurs that always co-occur with other terms, so high-precision
        terms use their precision as their strength instead.
        """
        strengths, base_rate = self._fit_noisy_or()
        for term_id, precision in self._sure_terms():
            strengths[term_id] = precision
        selected_ids = np.flatnonzero(strengths >= _MIN_STRENGTH)
        return {
            self.terms[term_id]: float(strengths[term_id]) for term_id in selected_ids
        }, base_rate

    def _fit_noisy_or(self) -> tuple[np.ndarray, float]:
        """Fit the term strengths and base rate by expectation maximisation (EM).

        Responsibility for a toxic document is split among its terms in proportion to strength, so
        benign words in toxic texts gradually lose weight to more predictive terms.
        """
        toxic_hits = self.hits * self.is_toxic[self.doc]
        total_hits = self._per_term(self.hits)
        # Terms with identical hits would split their strength, so keep only the first of each set.
        random_weights = np.random.default_rng(0).random(len(self.is_toxic))[self.doc]
        distinct_ids = np.unique(
            self._per_term(self.hits * random_weights), return_index=True
        )[1]
        strengths = np.zeros(len(self.terms))
        base_rate = self._rate(self.is_toxic.sum())
        strengths[distinct_ids] = base_rate
        while True:
            log_clean_probs = self.hits * np.log1p(-strengths[self.term])
            toxic_probs = 1 - (1 - base_rate) * np.exp(
                np.bincount(self.doc, log_clean_probs, len(self.is_toxic))
            )
            responsibilities = strengths * self._per_term(
                toxic_hits / toxic_probs[self.doc]
            )
            prev_strengths = strengths
            strengths = responsibilities / (total_hits + _CLEAN_PSEUDOCOUNT)
            base_rate = self._rate(base_rate * (self.is_toxic / toxic_probs).sum())
            if abs(strengths - prev_strengths).max(initial=0) <= _TOLERANCE:
                return strengths, base_rate

    def _sure_terms(self) -> Iterator[tuple[int, float]]:
        """Yield the id and precision of each statistically significant high-precision term.

        Rare words in a heavily duplicated toxic text would also qualify, so a term is skipped if
        it rarely occurs without a term that has already been selected.
        """
        in_toxic_doc = self.is_toxic[self.doc]
        n_docs = len(self.is_toxic)
        n_toxic = self._per_term(in_toxic_doc)
        n_clean = self._per_term(~in_toxic_doc)
        precision = (n_toxic + 0.5) / (n_toxic + n_clean + 1)
        prior = self._rate(self.is_toxic.sum())
        log_likelihood_ratio = n_toxic * np.log(precision / prior) + n_clean * np.log(
            (1 - precision) / (1 - prior)
        )
        is_candidate = (precision >= max(_HIGH_PRECISION_THRESHOLD, prior)) & (
            log_likelihood_ratio >= 2 * np.log(n_docs + 1)
        )
        while is_candidate.any():
            best_id = int(
                np.argmax(
                    is_candidate * n_toxic / (n_toxic + n_clean + _CLEAN_PSEUDOCOUNT)
                )
            )
            yield best_id, precision[best_id]
            lacks_best_term = (
                np.bincount(self.doc[self.term == best_id], minlength=n_docs) == 0
            )
            independent_support = self._per_term(
                in_toxic_doc & lacks_best_term[self.doc]
            )
            is_candidate &= independent_support >= np.maximum(n_toxic / 4, _MIN_SUPPORT)

    def _per_term(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.term, values, len(self.terms))

    def _rate(self, n_toxic: float) -> float:
        return float((n_toxic + 0.5) / (len(self.is_toxic) + 5))
