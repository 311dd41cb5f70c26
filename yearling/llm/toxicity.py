"""Score toxicity by comparing Kneser-Ney trigram models of toxic and ordinary text.

The models share a vocabulary of words and stems significantly associated with toxic documents.
All other words map to one out-of-vocabulary symbol, because sampling noise in their estimates
would outweigh a few insults in a long text. Both models also back off to the same pooled
continuation counts, so an n-gram unseen in one class has a small but nonzero probability there.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, log

from yearling.llm.arrays import (
    find,
    mix64,
    parent_indices,
    concat_ranges,
    runs,
    unique_counts,
)
from yearling.llm.frames import annotate_texts, sample_labelled_texts, map_chunks
from yearling.llm.text import CHUNK_ROWS, DROP_PUNCTUATION, Words

NGRAM_ORDER = 3
DISCOUNT = 0.75
STEM_BYTES = 6

_SYMBOL_BITS = 20
# Symbol 0 marks the start or end of a text.
_OTHER, _FIRST_TERM = 1, 2
# Reserve the low bits of a term's hash for the document index within a chunk.
_TERM_MASK = ~np.uint64(CHUNK_ROWS - 1)
_COUNT_SCHEMA = "key bigint, ordinary bigint, toxic bigint"
_COUNTING_CHUNK_BYTES = 2**21


class KneserNey:
    """Interpolated Kneser-Ney model over integer-packed n-grams (last symbol in the low bits)."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, backoff: np.ndarray):
        """`ngrams` must be sorted ascending; `backoff` is the distribution unigrams back off to."""
        self.backoff = backoff
        self.levels = []
        ngrams = ngrams[counts > 0]
        counts = counts[counts > 0]
        for order in range(NGRAM_ORDER, 0, -1):
            starts, n_successors = runs(ngrams >> _SYMBOL_BITS)
            totals = np.add.reduceat(counts, starts)
            # Append default values for unseen n-grams and contexts.
            discounted_probs = np.append(
                (counts - DISCOUNT) / np.repeat(totals, n_successors), 0.0
            )
            backoff_weights = np.append(DISCOUNT * n_successors / totals, 1.0)
            self.levels.insert(
                0,
                (
                    ngrams,
                    discounted_probs,
                    ngrams[starts] >> _SYMBOL_BITS,
                    backoff_weights,
                ),
            )
            ngrams, counts = unique_counts(_ngram_suffix(ngrams, order - 1))

    def log_probability(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the log probability of each n-gram's last symbol given its context."""
        probability = self.backoff[_ngram_suffix(ngrams, 1)]
        for order, (
            known_ngrams,
            discounted_probs,
            contexts,
            backoff_weights,
        ) in enumerate(self.levels, 1):
            suffixes = _ngram_suffix(ngrams, order)
            probability *= backoff_weights[find(contexts, suffixes >> _SYMBOL_BITS)]
            probability += discounted_probs[find(known_ngrams, suffixes)]
        return np.log(probability)


@dataclass(frozen=True)
class ClassModels:
    vocabulary: np.ndarray
    ordinary: KneserNey
    toxic: KneserNey

    def margins(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's margin and symbol count (its words plus the end marker).

        The margin is the toxic minus ordinary log-likelihood per symbol, relative to a text of
        the same length with no vocabulary terms.
        """
        ngrams, lengths = _trigrams(texts, self.vocabulary)
        unique_ngrams, _ = unique_counts(ngrams)
        ratios = self._log_ratio(unique_ngrams) - self._log_ratio(
            _mask_terms(unique_ngrams)
        )
        totals = np.bincount(
            parent_indices(lengths), ratios[np.searchsorted(unique_ngrams, ngrams)]
        )
        return totals / lengths, lengths

    def _log_ratio(self, ngrams: np.ndarray) -> np.ndarray:
        return self.toxic.log_probability(ngrams) - self.ordinary.log_probability(
            ngrams
        )


@dataclass(frozen=True)
class Calibration:
    """Logistic calibration from margin to probability. Confidence increases with text length."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls, margins: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> "Calibration":
        features = cls._terms(margins, lengths)
        weights = np.zeros(3)
        penalty = 0.1
        # Newton's method with the curvature at its upper bound for the current logits, which
        # cannot overshoot when the classes are separable.
        for _ in range(200):
            logits = np.abs(features @ weights) + 1e-9
            curvature = (features.T * (np.tanh(logits / 2) / (2 * logits))) @ features
            weights = np.linalg.solve(
                curvature + penalty * np.eye(3), features.T @ (labels - 0.5)
            )
        return cls(weights)

    def probability(self, margins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(
            (self._terms(margins, lengths) * self.weights).sum(axis=1) / 2
        )

    @staticmethod
    def _terms(margins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        features = np.arcsinh(10 * margins), np.arcsinh(margins * lengths / 10)
        return np.column_stack([np.ones(len(margins)), *features])


@dataclass(frozen=True)
class ToxicityModel:
    classes: ClassModels
    calibration: Calibration


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 200_000,
    max_terms: int = 50_000,
    max_grams: int = 1_000_000,
) -> ToxicityModel:
    """Fit a model on the documents in `labels` (`doc_id`, `label`): 1 is toxic, 0 is ordinary.

    Samples at most `max_rows` labels, ignoring nulls. Keeps the `max_terms` most discriminative
    terms and the `max_grams` most frequent trigrams, which bounds the size of the model sent to
    the executors. With no labelled documents, the model scores every text 0.5.
    """
    if max_terms + _FIRST_TERM > 2**_SYMBOL_BITS:
        raise ValueError(f"max_terms must be below {2**_SYMBOL_BITS - _FIRST_TERM}")
    examples = sample_labelled_texts(docs, labels, max_rows)
    class_models = _fit_class_models(
        examples, _select_toxic_terms(examples, max_terms), max_grams
    )
    scores = map_chunks(
        examples,
        lambda chunk: (*class_models.margins(chunk["text"]), chunk["label"]),
        "margin double, length bigint, label int",
    ).toArrow()
    scores = scores.sort_by([(name, "ascending") for name in scores.column_names])
    return ToxicityModel(
        class_models, Calibration.fit(*(c.to_numpy() for c in scores.columns))
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `toxicity` (0 to 1) and `toxic_margin` (log-likelihood ratio per word) to `docs`.

    Null texts and texts with no words score like typical ordinary text.
    """

    def score(texts: pa.Array):
        margins, lengths = model.classes.margins(texts)
        return model.calibration.probability(margins, lengths), margins

    return annotate_texts(docs, score, "toxicity double, toxic_margin double")


def _ngram_suffix(ngrams: np.ndarray, n_symbols: int) -> np.ndarray:
    return ngrams & ((1 << n_symbols * _SYMBOL_BITS) - 1)


def _mask_terms(ngrams: np.ndarray) -> np.ndarray:
    shifts = range(0, NGRAM_ORDER * _SYMBOL_BITS, _SYMBOL_BITS)
    return sum(
        np.minimum(_ngram_suffix(ngrams >> shift, 1), _OTHER) << shift
        for shift in shifts
    )


def _terms(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return the lowercased words, their hashes, and the hashes of their stems."""
    words = Words.of(pc.utf8_lower(texts), DROP_PUNCTUATION)
    word_hashes = words.hashes() & _TERM_MASK
    stem_hashes = mix64(words.heads(STEM_BYTES)) & _TERM_MASK
    return words, word_hashes.view(np.int64), stem_hashes.view(np.int64)


def _trigrams(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each word and end marker, and the n-gram count per text."""
    words, word_hashes, stem_hashes = _terms(texts)
    # Look up the stem first so that unseen forms of a word share the counts of seen forms.
    term_ids = find(vocabulary, stem_hashes)
    term_ids = np.where(term_ids < 0, find(vocabulary, word_hashes), term_ids)
    symbols, starts = words.padded(
        np.where(term_ids < 0, _OTHER, term_ids + _FIRST_TERM), NGRAM_ORDER - 1
    )
    ends = concat_ranges(starts, words.counts + 1)
    ngrams = sum(
        symbols[ends - lag] << lag * _SYMBOL_BITS for lag in range(NGRAM_ORDER)
    )
    return ngrams, words.counts + 1


def _count_by_class(
    examples: DataFrame,
    extract_keys: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Count key occurrences per class. `extract_keys` returns keys and their text indices."""

    def count_chunk(chunk: pa.RecordBatch):
        keys, text_indices = extract_keys(chunk["text"])
        unique_keys, totals = unique_counts(keys)
        toxic_keys = np.sort(keys[chunk["label"].to_numpy()[text_indices] == 1])
        toxic_counts = np.bincount(
            np.searchsorted(unique_keys, toxic_keys), minlength=len(unique_keys)
        )
        return unique_keys, totals - toxic_counts, toxic_counts

    partial_counts = map_chunks(
        examples, count_chunk, _COUNT_SCHEMA, _COUNTING_CHUNK_BYTES
    )
    return partial_counts.groupBy("key").agg(
        *(F.sum(c).alias(c) for c in ("ordinary", "toxic"))
    )


def _select_toxic_terms(
    examples: DataFrame,
    max_terms: int,
    min_ratio: float = 8.0,
    min_g_stat: float = 15.0,
) -> np.ndarray:
    """Select terms at least `min_ratio` times as common in toxic documents that pass a G-test."""
    class_counts = dict(examples.groupBy("label").count().collect())
    if len(class_counts) < 2:
        return np.zeros(0, np.int64)
    toxic_prior = class_counts[1] / (class_counts[0] + class_counts[1])

    def extract_unique_terms(texts: pa.Array):
        words, word_hashes, stem_hashes = _terms(texts)
        text_indices = parent_indices(words.counts)
        has_stem = words.lengths >= STEM_BYTES
        pairs, _ = unique_counts(
            np.concatenate(
                [word_hashes | text_indices, (stem_hashes | text_indices)[has_stem]]
            )
        )
        return pairs & ~(CHUNK_ROWS - 1), pairs & (CHUNK_ROWS - 1)

    ordinary = col("ordinary")
    toxic = col("toxic")

    def g_test_component(observed: Column, prior: float) -> Column:
        return (
            2
            * observed
            * log(greatest(observed, lit(1)) / ((ordinary + toxic) * prior))
        )

    g_stat = g_test_component(toxic, toxic_prior) + g_test_component(
        ordinary, 1 - toxic_prior
    )
    meets_ratio = toxic / toxic_prior >= min_ratio * ordinary / (1 - toxic_prior)
    candidates = _count_by_class(examples, extract_unique_terms).filter(
        meets_ratio & (g_stat >= min_g_stat)
    )
    top_terms = candidates.orderBy(g_stat.desc(), "key").limit(max_terms)
    return np.sort(top_terms.toArrow()["key"].to_numpy())


def _fit_class_models(
    examples: DataFrame, vocabulary: np.ndarray, max_grams: int
) -> ClassModels:
    def extract_trigrams(texts: pa.Array):
        ngrams, lengths = _trigrams(texts, vocabulary)
        return ngrams, parent_indices(lengths)

    counts = _count_by_class(examples, extract_trigrams)
    top_ngrams = counts.orderBy(expr("ordinary + toxic").desc(), "key").limit(max_grams)
    ngrams, ordinary, toxic = (
        c.to_numpy() for c in top_ngrams.toArrow().sort_by("key").columns
    )
    bigrams, _ = unique_counts(_ngram_suffix(ngrams, 2))
    continuations = 1.0 + np.bincount(
        _ngram_suffix(bigrams, 1), minlength=_FIRST_TERM + len(vocabulary)
    )
    backoff = continuations / continuations.sum()
    return ClassModels(
        vocabulary,
        KneserNey(ngrams, ordinary, backoff),
        KneserNey(ngrams, toxic, backoff),
    )
