"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from yearling.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    unique_counts,
)
from yearling.llm.frames import annotate_texts, sample_labelled_texts, temp_column_name
from yearling.llm.text import ISOLATE_PUNCTUATION, Words, ngram_hashes

FEATURE_BITS = 20
NGRAM_SIZES = (1, 2)

# Feature 0 is the intercept; the other reserved features are log2 buckets of text length.
_RESERVED_FEATURES = 64
_REPEATED_WORD_HASH = GOLDEN_GAMMA


@dataclass(frozen=True)
class SparseRows:
    """A row-major sparse matrix in which row i has `sizes[i]` entries. Rows must be non-empty."""

    features: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    def dot(self, entry_weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            self.values * entry_weights, lengths_to_offsets(self.sizes)[:-1]
        )


def hashed_ngrams(texts: pa.Array) -> SparseRows:
    """Featurise texts as square roots of relative n-gram frequencies, length bucket and intercept.

    Runs of punctuation count as words. Consecutive repeats of a word are replaced with a sentinel
    hash, so that repetition is detected regardless of the word.
    """
    words = Words.of(pc.utf8_lower(texts), ISOLATE_PUNCTUATION)
    word_hashes, starts = words.padded(words.hashes(), max(NGRAM_SIZES) - 1)
    word_hashes[1:][
        (word_hashes[1:] == word_hashes[:-1]) & (word_hashes[1:] != 0)
    ] = _REPEATED_WORD_HASH
    row_offsets = np.arange(len(texts)) << FEATURE_BITS
    keys = [row_offsets, row_offsets + 1 + np.frexp(words.counts)[1]]
    totals = np.zeros(len(texts))
    for size in NGRAM_SIZES:
        counts = np.maximum(words.counts - size + 1, 0)
        hashes = mix64(ngram_hashes(word_hashes, size)[concat_ranges(starts, counts)])
        features = (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
        keys.append(
            np.repeat(row_offsets, counts) + np.maximum(features, _RESERVED_FEATURES)
        )
        totals += counts
    unique_keys, counts = unique_counts(
        np.concatenate(keys, dtype=np.int32, casting="unsafe")
    )
    row_idx = unique_keys >> FEATURE_BITS
    features = unique_keys & (2**FEATURE_BITS - 1)
    values = np.where(
        features < _RESERVED_FEATURES,
        1.0,
        np.sqrt(counts / np.maximum(totals, 1)[row_idx]),
    )
    return SparseRows(features, values.astype(np.float32), np.bincount(row_idx))


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader with per-feature learning rates (McMahan et al., 2013)."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.001
    epochs: int = 5
    batch_rows: int = 8

    def weights(self, linear_term: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised cumulative linearised loss."""
        thresholded = np.sign(linear_term) * np.maximum(
            np.abs(linear_term) - self.l1, 0
        )
        return -thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )

    def train(self, batches: list[tuple[SparseRows, np.ndarray]]) -> np.ndarray:
        linear_term, grad_sq_sum = np.zeros((2, 2**FEATURE_BITS))
        for _ in range(self.epochs):
            for rows, labels in batches:
                active_features, inverse = np.unique(rows.features, return_inverse=True)
                prev_sq_sum = grad_sq_sum[active_features]
                weights = self.weights(linear_term[active_features], prev_sq_sum)
                errors = _sigmoid(rows.dot(weights[inverse])) - labels
                gradient = np.bincount(
                    inverse, rows.values * errors[parent_indices(rows.sizes)]
                )
                grad_sq_sum[active_features] = new_sq_sum = prev_sq_sum + gradient**2
                sigma = (np.sqrt(new_sq_sum) - np.sqrt(prev_sq_sum)) / self.alpha
                linear_term[active_features] += gradient - sigma * weights
        return self.weights(linear_term, grad_sq_sum)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 40_000,
    shard_rows: int = 4_000,
    learner: Ftrl = Ftrl(),
) -> np.ndarray:
    """Fit classifier weights from `labels` (`doc_id`, `label`), where 1 is good and 0 is poor.

    Samples at most `max_rows` labels, ignoring nulls. Trains on random shards of about `shard_rows`
    rows in parallel and averages their weights. Training order is independent of partitioning.
    Returns all-zero weights if there are no labelled documents.
    """
    examples = sample_labelled_texts(docs, labels, max_rows)
    n_shards = max(1, math.ceil(examples.count() / shard_rows))

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [(name, "ascending") for name in ("draw", "label", "text")]
        )
        batches = shard.combine_chunks().to_batches(learner.batch_rows)
        train_batches = [
            (hashed_ngrams(batch["text"]), batch["label"].to_numpy())
            for batch in batches
        ]
        weights = learner.train(train_batches)
        nonzero_features = np.flatnonzero(weights)
        return pa.table(
            {"feature": nonzero_features, "weight": weights[nonzero_features]}
        )

    sharded = examples.withColumn("draw", xxhash64("doc_id"))
    sharded = sharded.withColumn("shard", pmod("draw", lit(n_shards)))
    shard_weights = sharded.groupBy("shard").applyInArrow(
        train_shard, "feature bigint, weight double"
    )
    weight_sums = (
        shard_weights.groupBy("feature").agg(F.sum("weight").alias("weight")).toArrow()
    )
    weights = np.zeros(2**FEATURE_BITS, np.float32)
    weights[weight_sums["feature"].to_numpy()] = (
        weight_sums["weight"].to_numpy() / n_shards
    )
    return weights


def score_quality(
    docs: DataFrame, weights: np.ndarray, output_col: str = "quality"
) -> DataFrame:
    """Add the probability of label 1 as `output_col`. Null text is scored as an empty string."""

    def score(texts: pa.Array):
        rows = hashed_ngrams(texts)
        return [_sigmoid(rows.dot(weights[rows.features].astype(float)))]

    return annotate_texts(docs, score, f"{output_col} double")


def drop_low_quality(
    docs: DataFrame, weights: np.ndarray, threshold: float = 0.5
) -> DataFrame:
    """Filter `docs` to rows scoring at least `threshold`, leaving their columns unchanged."""
    score_col = temp_column_name()
    return (
        score_quality(docs, weights, score_col)
        .filter(col(score_col) >= threshold)
        .drop(score_col)
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
