"""Re-Pair grammar compression of id sequences (Larsson and Moffat, 2000), with random access."""

from dataclasses import dataclass

import numpy as np

from yearling.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    concat_ranges,
    runs,
    unique_counts,
)

# Storing a rule costs as much as four symbols, so replacing rarer pairs saves no space.
MIN_PAIR_COUNT = 5
# Each pass replaces pairs that meet a count threshold, which shrinks by this factor per pass.
PASS_RATIO = 12
# At the minimum threshold, stop once a pass shortens the sequence by less than this fraction.
MIN_GAIN = 0.05

_SLOT_BITS = 18


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar and its compressed sequence.

    Terminal symbol s maps to the id `alphabet[s]`; subsequent symbols refer to the rules, in order.
    Each rule is a pair of earlier symbols, and `lengths` holds the number of ids it expands to.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> "Grammar":
        is_used = np.bincount(ids) > 0
        alphabet = np.flatnonzero(is_used)
        symbol_type = symbol_type_for(len(alphabet))
        sequence = (np.cumsum(is_used) - 1).astype(symbol_type)[ids]
        rules = np.zeros((0, 2), symbol_type)
        lengths = np.ones(len(alphabet), np.uint32)
        threshold = len(ids)
        while max_new_rules := np.iinfo(symbol_type).max + 1 - len(lengths):
            pairs = _pack_adjacent_pairs(sequence)
            frequent_pairs, threshold = _select_frequent_pairs(
                pairs, threshold, max_new_rules
            )
            if not len(frequent_pairs):
                break
            sequence, new_rules = _replace(
                sequence, pairs, frequent_pairs, first_symbol=len(lengths)
            )
            rules = np.concatenate([rules, new_rules])
            lengths = np.concatenate(
                [lengths, lengths[new_rules[:, 0]] + lengths[new_rules[:, 1]]]
            )
            if threshold == MIN_PAIR_COUNT and len(sequence) > (1 - MIN_GAIN) * len(
                pairs
            ):
                break
        return cls(
            alphabet.astype(np.uint32), rules, lengths[len(alphabet) :], sequence
        )

    def expand(self) -> np.ndarray:
        """Decompress the full sequence, expanding each rule once and reusing the result."""
        lengths = self._symbol_lengths()
        expansions = self._unfold(np.arange(len(lengths)), 0, int(lengths.sum()))
        return expansions[
            concat_ranges(
                lengths_to_offsets(lengths)[self.sequence], lengths[self.sequence]
            )
        ]

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Decompress the ids in `[start, stop)`, expanding only rules that overlap the range."""
        return self._unfold(self.sequence, start, stop)

    def _symbol_lengths(self) -> np.ndarray:
        return np.concatenate([np.ones(len(self.alphabet), np.int64), self.lengths])

    def _unfold(self, symbols: np.ndarray, start: int, stop: int) -> np.ndarray:
        lengths = self._symbol_lengths()
        n_terminals = len(self.alphabet)
        while True:
            offsets = lengths_to_offsets(lengths[symbols])
            first_idx = np.searchsorted(offsets[1:], start, "right")
            symbols = symbols[first_idx : np.searchsorted(offsets, stop)]
            start = start - offsets[first_idx]
            stop = stop - offsets[first_idx]
            is_rule = symbols >= n_terminals
            if not is_rule.any():
                return self.alphabet[symbols]
            children = self.rules[symbols[is_rule] - n_terminals]
            symbols = np.repeat(symbols, 1 + is_rule)
            symbols[np.repeat(is_rule, 1 + is_rule)] = children.ravel()


def symbol_type_for(alphabet_size: int) -> np.dtype:
    """Return uint16 if at least an eighth of its range is left for rules, otherwise uint32."""
    return np.dtype("<u2" if alphabet_size <= 7 * 2**13 else "<u4")


def _pack_adjacent_pairs(sequence: np.ndarray) -> np.ndarray:
    """Pack each pair of adjacent symbols into one double-width integer."""
    width = sequence.itemsize
    n_pairs = max(len(sequence) - 1, 0)
    return np.ndarray(n_pairs, f"<u{2 * width}", sequence, strides=(width,)).copy()


def _select_frequent_pairs(
    pairs: np.ndarray, prev_threshold: int, max_new_rules: int
) -> tuple[np.ndarray, int]:
    """Return the pairs to replace next, most frequent first, and the count threshold used."""
    unique_pairs, counts = unique_counts(pairs)
    threshold = max(
        MIN_PAIR_COUNT, min(prev_threshold, int(counts.max(initial=0))) // PASS_RATIO
    )
    selected = np.flatnonzero(counts >= threshold)
    selected = selected[np.argsort(-counts[selected], kind="stable")][
        : min(max_new_rules, 2**16 - 1)
    ]
    return unique_pairs[selected], threshold


def _hash_to_slots(pairs: np.ndarray) -> np.ndarray:
    bits = 8 * pairs.itemsize
    return (pairs * pairs.dtype.type(int(GOLDEN_GAMMA) >> 64 - bits)) >> (
        bits - _SLOT_BITS
    )


def _replace(
    sequence: np.ndarray,
    pairs: np.ndarray,
    frequent_pairs: np.ndarray,
    first_symbol: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Replace `frequent_pairs` with new symbols and return the compressed sequence and new rules.

    When two pairs overlap or collide in the hash table, the more frequent one is replaced and the
    other is deferred to a later pass. In a run of identical symbols, every other pair is replaced.
    """
    by_priority = np.concatenate([frequent_pairs[:1], frequent_pairs[::-1]])
    hash_table = np.zeros(2**_SLOT_BITS, np.uint16)
    np.maximum.at(
        hash_table,
        _hash_to_slots(by_priority),
        np.arange(len(by_priority), dtype=np.uint16),
    )
    priority = hash_table.take(_hash_to_slots(pairs))
    priority *= by_priority.take(priority) == pairs

    repeats = np.flatnonzero((priority[1:] == priority[:-1]) & (priority[1:] > 0)) + 1
    _, run_lengths = runs(repeats - np.arange(len(repeats)))
    priority[repeats[concat_ranges(0, run_lengths) % 2 == 0]] = 0
    replace_mask = priority > 0
    replace_mask[1:] &= priority[1:] > priority[:-1]
    replace_mask[:-1] &= priority[:-1] > priority[1:]

    positions = np.flatnonzero(replace_mask)
    is_used = np.bincount(priority[positions], minlength=len(by_priority)) > 0
    rewritten = sequence.copy()
    keep_mask = np.ones(len(sequence), bool)
    rewritten[positions] = (first_symbol - 1 + np.cumsum(is_used))[priority[positions]]
    keep_mask[1:] = ~replace_mask
    return rewritten.compress(keep_mask), by_priority[is_used].view(
        sequence.dtype
    ).reshape(-1, 2)
