"""Per-shard suffix arrays, longest common prefix (LCP) arrays and sorted string merging."""

import numpy as np

from yearling.llm.arrays import find, runs
from yearling.llm.text import sliding_uint64


def suffix_array(data: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Return suffix positions sorted by at least the first `depth` bytes, or fully if None.

    Uses prefix doubling (Larsson and Sadakane, 2007): suffixes sharing an h-byte prefix form a
    group, ranked by its position in the array. Sorting a group by the rank h bytes ahead orders
    it by the first 2h bytes. Singleton groups are already sorted and are skipped in later rounds.
    """
    size = len(data)
    order, slots = np.arange(size), np.arange(size)
    # Rank 0 is reserved for the empty suffix.
    ranks = np.zeros(size + 1, np.int32)
    prefixes = sliding_uint64(data)[:size].astype("<u4").byteswap().astype(np.int64)
    keys = prefixes << 3 | np.minimum(size - order, 4)
    prefix_len = 4
    suffixes = order
    while len(slots):
        keys, suffixes = _sort_pairs(keys, suffixes, size.bit_length())
        order[slots] = suffixes
        if depth is not None and prefix_len >= depth:
            break
        starts, sizes = runs(keys)
        ranks[suffixes] = np.repeat(slots[starts] + 1, sizes)
        tied_idx = np.flatnonzero(np.repeat(sizes > 1, sizes))
        slots = slots[tied_idx]
        suffixes = suffixes[tied_idx]
        sizes = sizes[sizes > 1]
        keys = np.repeat(np.arange(len(sizes)) << size.bit_length(), sizes)
        keys |= ranks.take(suffixes + prefix_len, mode="clip")
        prefix_len *= 2
    return order


def _sort_pairs(
    keys: np.ndarray, values: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by key. Pairs that can be packed into an int64 sort several times faster."""
    if int(keys.max()).bit_length() + bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], values[order]
    packed = keys << bits | values
    packed.sort()
    return packed >> bits, packed & (2**bits - 1)


def lcp_array(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each suffix in `order` with its predecessor, capped at `limit`.

    As in Kasai et al. (2001), suffixes are processed in text order: when a suffix and its
    predecessor both advance by one byte, their LCP decreases by one. Each such run therefore
    needs only one explicit comparison, and these comparisons are vectorized.
    """
    size = len(data)
    prev = np.full(size, size)
    prev[order[1:]] = order[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[:-1] = (prev[1:] == prev[:-1] + 1) & (
        data == data.take(prev, mode="clip")
    )[:-1]
    irreducible = np.flatnonzero(~is_reducible)
    match_ends = irreducible + _compare(data, irreducible, prev[irreducible], limit)
    lcp = np.repeat(match_ends, np.diff(irreducible, prepend=-1)) - np.arange(size)
    return np.minimum(lcp, limit)[order]


def _compare(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix pair's LCP length, capped at `limit`, comparing eight bytes at a time."""
    words = sliding_uint64(data).copy()
    max_lcp = np.minimum(len(data) - np.maximum(left, right), limit)
    lcp = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    for offset in range(0, limit, 8):
        active = active[max_lcp[active] > offset]
        diff_bits = words[left[active] + offset] ^ words[right[active] + offset]
        lcp[active] += np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        active = active[diff_bits == 0]
    return np.minimum(lcp, max_lcp)


class MergedStrings:
    """Sorted index of fixed-length strings with the min and max document ID of each.

    New batches are merged in by binary search.
    """

    def __init__(self, length: int):
        self.strings = np.zeros(0, f"S{length}")
        self.lowest = self.highest = np.zeros(0, np.int64)

    def add(self, strings: np.ndarray, doc_ids: np.ndarray) -> None:
        order = np.argsort(strings)
        strings, doc_ids = strings[order], doc_ids[order]
        starts, _ = runs(strings)
        strings = strings[starts]
        min_ids = np.minimum.reduceat(doc_ids, starts)
        max_ids = np.maximum.reduceat(doc_ids, starts)

        idx = np.searchsorted(self.strings, strings)
        exists = idx < len(self.strings)
        exists[exists] = self.strings[idx[exists]] == strings[exists]
        np.minimum.at(self.lowest, idx[exists], min_ids[exists])
        np.maximum.at(self.highest, idx[exists], max_ids[exists])
        self.strings = np.insert(self.strings, idx[~exists], strings[~exists])
        self.lowest = np.insert(self.lowest, idx[~exists], min_ids[~exists])
        self.highest = np.insert(self.highest, idx[~exists], max_ids[~exists])

    def have_lower_holder(self, strings: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the strings that also occur in a document with a lower ID.

        The occurrences must already have been passed to `add`.
        """
        is_shared = self.lowest < self.highest
        idx = find(self.strings[is_shared], strings)
        return (idx >= 0) & (np.append(self.lowest[is_shared], 0)[idx] < doc_ids)
