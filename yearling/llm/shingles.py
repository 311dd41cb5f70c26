"""Shingling, MinHash signatures and pairwise comparison of small blocks of shingle sets."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from yearling.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    runs,
)
from yearling.llm.text import SPLIT_ON_WHITESPACE, Words, chunk_slices, ngram_hashes

_MAX_BATCH_CELLS = 2**16
_MATRIX_CELLS = 2**21
_MERGE_STRIDE = 16

# A batch of sets, stored as (flattened elements, per-set offsets).
ShingleSets = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash settings for near-duplicate detection.

    Two texts match if their `words`-word shingle sets have a Jaccard similarity of at least
    `percent` percent. Signatures have `coordinates` values. The false negative rate is at most
    `miss_rate` for pairs exactly at the threshold, and much lower for more similar pairs.
    """

    words: int = 5
    percent: int = 80
    coordinates: int = 96
    miss_rate: float = 1e-6

    @cached_property
    def min_collisions(self) -> int:
        """Minimum number of matching signature values for a pair to be compared exactly."""
        threshold = self.percent / 100
        n = self.coordinates
        cdf = 0.0
        for k in range(n + 1):
            cdf += math.comb(n, k) * threshold**k * (1 - threshold) ** (n - k)
            if cdf > self.miss_rate:
                break
        if k == 0:
            raise ValueError("too few coordinates for this similarity and miss rate")
        return k

    def shingle_sets(self, texts: pa.Array) -> ShingleSets:
        """Return each text's distinct shingles as 64-bit hashes.

        A non-blank text shorter than the shingle size produces a single shingle.
        """
        parts = [self._chunk_sets(texts[chunk]) for chunk in chunk_slices(texts)]
        shingles = np.concatenate(
            [np.zeros(0, np.uint64), *(hashes for hashes, _ in parts)]
        )
        sizes = np.concatenate(
            [np.zeros(0, np.int64), *(np.diff(offsets) for _, offsets in parts)]
        )
        return shingles, lengths_to_offsets(sizes)

    def _chunk_sets(self, texts: pa.Array) -> ShingleSets:
        words = Words.of(pc.ascii_lower(texts), SPLIT_ON_WHITESPACE)
        symbols, starts = words.padded(words.hashes(), self.words - 1)
        counts = np.maximum(words.counts - self.words + 1, np.minimum(words.counts, 1))
        shingles = mix64(
            ngram_hashes(symbols, self.words)[concat_ranges(starts, counts)]
        )
        offsets = lengths_to_offsets(counts)
        for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
            shingles[start:stop].sort()
        unique_idx, _ = runs(shingles, parent_indices(counts))
        return shingles[unique_idx], np.searchsorted(unique_idx, offsets)

    def signatures(self, sets: ShingleSets) -> np.ndarray:
        """Return MinHash signatures with one row per set and one column per permutation.

        Each entry is a hash of both the permutation and its minimum value.
        """
        shingles, offsets = sets
        nonempty = np.flatnonzero(np.diff(offsets))
        multipliers = mix64(
            np.arange(1, self.coordinates + 1, dtype=np.uint64) * GOLDEN_GAMMA
        ) | np.uint64(1)
        minhashes = np.zeros((self.coordinates, len(offsets) - 1), np.uint64)
        step = max(1, _MAX_BATCH_CELLS // max(len(shingles), 1))
        for start in range(0, self.coordinates, step):
            permuted = multipliers[start : start + step, None] * shingles
            minhashes[start : start + step, nonempty] = np.minimum.reduceat(
                permuted, offsets[nonempty], 1
            )
        return (mix64(minhashes.T) + multipliers).view(np.int64)

    def colliding(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs with at least `min_collisions` matching signature values.

        A pair is pruned as soon as it has too many mismatches to qualify.
        """
        budget = np.full(len(left), self.coordinates - self.min_collisions)
        for start in range(0, self.coordinates, _MERGE_STRIDE):
            block = signatures[:, start : start + _MERGE_STRIDE]
            budget -= (block[left] != block[right]).sum(axis=1)
            left = left[budget >= 0]
            right = right[budget >= 0]
            budget = budget[budget >= 0]
        return left, right

    def confirmed(
        self, sets: ShingleSets, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs whose exact Jaccard similarity meets the threshold."""
        if not len(left):
            return left, right
        sizes = np.diff(sets[1])
        overlap = intersection_sizes(sets)[left, right]
        is_match = 100 * overlap >= self.percent * (
            sizes[left] + sizes[right] - overlap
        )
        return left[is_match], right[is_match]


def intersection_sizes(sets: ShingleSets) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are valid."""
    elements, offsets = sets
    num_sets = len(offsets) - 1
    order = np.argsort(elements)
    starts, doc_freqs = runs(elements[order])
    starts = starts[doc_freqs > 1]
    doc_freqs = doc_freqs[doc_freqs > 1]
    set_idx = parent_indices(np.diff(offsets))[order]
    overlap = np.zeros((num_sets, num_sets), np.int64)
    step = max(1, _MATRIX_CELLS // num_sets)
    for start in range(0, len(starts), step):
        chunk = slice(start, start + step)
        incidence = np.zeros((num_sets, len(starts[chunk])), np.float32)
        incidence[
            set_idx[concat_ranges(starts[chunk], doc_freqs[chunk])],
            parent_indices(doc_freqs[chunk]),
        ] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    return overlap
