"""Approximate multi-pattern matching using q-gram filtering and banded alignment.

By the q-gram lemma, a pattern of length m that matches a text with at most k edits shares at least
m + 1 - q * (k + 1) q-grams with it, on k + 1 adjacent diagonals (Jokinen and Ukkonen, 1991).
Diagonals are grouped into strips of k + 1, and hits are counted in overlapping bands of two strips.
Some band therefore contains all the shared q-grams, so there are no false negatives. Only bands
that meet the threshold are aligned.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from yearling.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    parent_indices,
    batch_slices,
    concat_ranges,
    unique_counts,
)
from yearling.llm.text import blank_unless, code_points, ngram_hashes

_HITS_AT_ONCE = 2**19
_ALIGNMENTS_AT_ONCE = 2**11


@dataclass(frozen=True)
class MatchConfig:
    """Approximate matching parameters, with lengths in characters of normalised text.

    Each item is split into passages using a sliding window with the given `length` and `stride`.
    Shorter items form a single passage, and those below `min_length` are skipped as too short to
    match meaningfully. `edit_rate` sets the edit budget, capped so at least one q-gram is intact.
    """

    length: int = 100
    stride: int = 20
    min_length: int = 20
    edit_rate: float = 0.1
    q: int = 8

    def __post_init__(self):
        if not (
            0 < self.stride <= self.length
            and 0 < self.q <= self.min_length <= self.length
        ):
            raise ValueError(
                "expected 0 < stride ≤ length and 0 < q ≤ min_length ≤ length"
            )

    def edits(self, lengths: np.ndarray) -> np.ndarray:
        max_edits = np.floor(lengths * self.edit_rate + 1e-9).astype(np.int64)
        return np.minimum(max_edits, lengths // self.q - 1)

    def shared_grams(self, lengths: np.ndarray) -> np.ndarray:
        return lengths + 1 - self.q * (self.edits(lengths) + 1)


@dataclass(frozen=True)
class Normalised:
    """Lowercased texts with each run of non-alphanumeric characters collapsed to one space."""

    points: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray
    raw_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Normalised":
        points, offsets = code_points(pc.utf8_lower(texts))
        points = blank_unless(points, np.strings.isalnum)
        is_alnum = points != ord(" ")
        follows_alnum = np.concatenate([[False], is_alnum])
        follows_alnum[offsets] = False
        origins = np.flatnonzero(is_alnum | follows_alnum[:-1])
        return cls(points[origins], np.searchsorted(origins, offsets), origins, offsets)

    def grams(self, q: int) -> np.ndarray:
        return ngram_hashes(self.points * GOLDEN_GAMMA, q)


class PassageIndex:
    """A q-gram hash index over the search items, along with their passage boundaries."""

    def __init__(self, items: pa.Array, config: MatchConfig):
        self.tolerance = config
        self.strip = int(config.edits(np.array(config.length))) + 1
        text = Normalised.of(items)
        self.points = text.points
        lengths = np.diff(text.offsets)
        lengths -= (lengths > 0) & (
            np.append(0, text.points)[text.offsets[1:]] == ord(" ")
        )
        lengths[lengths < config.min_length] = 0

        max_shift = np.maximum(lengths - config.length, 0)
        counts = np.where(lengths > 0, 1 - (-max_shift // config.stride), 0)
        self.passage_item = item_idx = parent_indices(counts)
        shifts = np.minimum(
            config.stride * concat_ranges(0, counts), max_shift[item_idx]
        )
        self.passage_start = text.offsets[item_idx] + shifts
        self.passage_length = (lengths - max_shift)[item_idx]
        self.item_bound = config.shared_grams(lengths - max_shift)
        self.item_at = parent_indices(np.diff(text.offsets)).astype(np.int32)

        positions = concat_ranges(
            text.offsets[:-1], np.maximum(lengths - config.q + 1, 0)
        )
        self.shift = np.uint64(64 - max(8 * len(positions), 2).bit_length())
        slots = (text.grams(config.q)[positions] >> self.shift).view(np.int64)
        self.positions = positions[np.argsort(slots)].astype(np.int32)
        slot_sizes = np.bincount(slots, minlength=2 ** (64 - int(self.shift)))
        self.slot_used = slot_sizes > 0
        self.slot_start = lengths_to_offsets(slot_sizes).astype(np.int32)

    def matches(self, texts: pa.Array) -> np.ndarray:
        """Return (text, item, start, end, edits) rows, with code point offsets in the raw text."""
        text = Normalised.of(texts)
        results = [np.zeros((0, 5), np.int64)]
        for text_pos, item_pos in self._hits(text):
            bands = self._full_bands(text, *self._promising(text_pos, item_pos))
            for start in range(0, bands.shape[1], _ALIGNMENTS_AT_ONCE):
                results.append(
                    self._align(text, *bands[:, start : start + _ALIGNMENTS_AT_ONCE])
                )
        return np.concatenate(results)

    def _hits(self, text: Normalised) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield overlapping batches of text and item positions whose q-grams share a hash slot."""
        slots = (text.grams(self.tolerance.q) >> self.shift).view(np.int64)
        text_pos = np.flatnonzero(self.slot_used[slots])
        starts = self.slot_start[slots[text_pos]]
        counts = self.slot_start[slots[text_pos] + 1] - starts
        for batch in batch_slices(counts, _HITS_AT_ONCE):
            window = slice(batch.start, batch.stop + self.tolerance.length + self.strip)
            entries = concat_ranges(starts[window], counts[window])
            yield np.repeat(text_pos[window], counts[window]), self.positions[entries]

    def _promising(
        self, text_pos: np.ndarray, item_pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep hits that have enough other hits for the same item on nearby diagonals."""
        item_idx = self.item_at[item_pos].astype(np.int64)
        diagonals = (item_idx << 34) + (text_pos - item_pos)
        order = np.argsort(diagonals)
        diagonals = diagonals[order]
        min_hits = self.item_bound[item_idx[order]]
        window_end = np.arange(len(order)) + min_hits - 1
        within_strip = diagonals.take(window_end, mode="clip") - diagonals < self.strip
        max_end = np.maximum.accumulate(
            np.where(within_strip & (window_end < len(order)), window_end, -1)
        )
        candidates = order[max_end >= np.arange(len(order))]
        return text_pos[candidates], item_pos[candidates]

    def _full_bands(
        self, text: Normalised, text_pos: np.ndarray, item_pos: np.ndarray
    ) -> np.ndarray:
        """Return the text, passage and minimum diagonal of bands that meet the q-gram threshold."""
        text_idx = np.searchsorted(text.offsets, text_pos, "right") - 1
        last_gram_pos = self.passage_start + self.passage_length - self.tolerance.q
        first_passage = np.searchsorted(last_gram_pos, item_pos)
        counts = np.maximum(
            np.searchsorted(self.passage_start, item_pos, "right") - first_passage, 0
        )
        passage_idx = concat_ranges(first_passage, counts)
        diagonal = np.repeat(text_pos - text.offsets[text_idx] - item_pos, counts)
        diagonal += self.passage_start[passage_idx]

        strip_offset = self.tolerance.length // self.strip + 2
        n_strips = len(text.points) // self.strip + strip_offset + 1
        shape = len(text.offsets), len(self.passage_start), n_strips
        strips = np.ravel_multi_index(
            (
                np.repeat(text_idx, counts),
                passage_idx,
                diagonal // self.strip + strip_offset,
            ),
            shape,
        )
        bands, hit_counts = unique_counts(np.concatenate([strips, strips - 1]))
        text_idx, passage_idx, band_idx = np.unravel_index(bands, shape)
        meets_threshold = hit_counts >= self.item_bound[self.passage_item[passage_idx]]
        return np.stack(
            [text_idx, passage_idx, (band_idx - strip_offset) * self.strip]
        )[:, meets_threshold]

    def _align(
        self,
        text: Normalised,
        text_idx: np.ndarray,
        passage_idx: np.ndarray,
        min_diagonal: np.ndarray,
    ) -> np.ndarray:
        """Align each full passage within its band and return the matches within the edit budget."""
        lengths = self.passage_length[passage_idx]
        text_lengths = np.diff(text.offsets)[text_idx]
        rows = np.arange(lengths.max() + 2 * self.strip)[:, None]
        item_pos = self.passage_start[passage_idx] + rows[: lengths.max()]
        patterns = self.points.take(item_pos, mode="clip")
        regions = text.points.take(
            text.offsets[text_idx] + min_diagonal + rows, mode="clip"
        )
        regions[(min_diagonal + rows < 0) | (min_diagonal + rows >= text_lengths)] = 0
        edits, start, stop = banded_alignment(
            patterns, lengths, regions, 2 * self.strip
        )

        def to_raw_offset(position: np.ndarray) -> np.ndarray:
            text_pos = text.offsets[text_idx] + np.clip(
                min_diagonal + position, 0, text_lengths - 1
            )
            return text.origins[text_pos] - text.raw_offsets[text_idx]

        columns = [
            text_idx,
            self.passage_item[passage_idx],
            to_raw_offset(start),
            to_raw_offset(stop - 1) + 1,
            edits,
        ]
        return np.column_stack(columns)[edits <= self.tolerance.edits(lengths)]


def banded_alignment(
    patterns: np.ndarray, lengths: np.ndarray, regions: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the edit distance, start and end of each pattern's best match within its region.

    Each column holds one pattern/region pair. Pattern character i can only align with region
    characters i through i + `width` - 1.
    """
    # Each cell packs edits * width + path start, so taking the minimum also propagates the start.
    cells = np.repeat(np.arange(width, dtype=np.int32)[:, None], len(lengths), axis=1)
    final_cells = cells.copy()
    edit_cost = np.int32(width)
    for row, characters in enumerate(patterns):
        prev_cells = cells
        cells = cells + edit_cost * (regions[row : row + width] != characters)
        np.minimum(cells[:-1], prev_cells[1:] + edit_cost, out=cells[:-1])
        for gap in (2**power for power in range((width - 1).bit_length())):
            np.minimum(cells[gap:], cells[:-gap] + gap * edit_cost, out=cells[gap:])
        final_cells[:, lengths == row + 1] = cells[:, lengths == row + 1]
    edits, start = np.divmod(final_cells.min(axis=0), width)
    return edits, start, final_cells.argmin(axis=0) + lengths
