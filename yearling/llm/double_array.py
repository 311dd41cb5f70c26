"""A double-array trie (Aoe, 1989) with vectorised matching from every position in a text."""

from collections import defaultdict, deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

# Sentinel byte that never occurs in a UTF-8 key. Every text to be searched must end with it.
STOP = 0xFF


@dataclass(frozen=True)
class DoubleArray:
    """A trie over byte strings, stored in flat arrays.

    Byte b transitions from node s to t = base[s] + b if check[t] == s. Terminal nodes have
    value >= 0.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, entries: Mapping[bytes, int]) -> "DoubleArray":
        allocator = _SlotAllocator()
        base, check, value = {}, {}, {}
        queue = deque([(0, 0, sorted(entries))])
        while queue:
            node, depth, subtree_keys = queue.popleft()
            branches = defaultdict(list)
            for key in subtree_keys:
                if len(key) == depth:
                    value[node] = entries[key]
                else:
                    branches[key[depth]].append(key)
            if branches:
                base[node] = allocator.claim(list(branches))
            for byte, child_keys in branches.items():
                check[base[node] + byte] = node
                queue.append((base[node] + byte, depth + 1, child_keys))
        size = max(base.values(), default=0) + 256
        return cls(
            _to_dense_array(base, size, 0),
            _to_dense_array(check, size, -1),
            _to_dense_array(value, size, -1),
        )

    def occurrences(
        self, data: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (length, start offsets, values) of the keys found in `data`, from length 1 up."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        length = 0
        while len(starts):
            children = self.base[nodes] + data[starts + length]
            valid_idx = np.flatnonzero(self.check[children] == nodes)
            starts = starts[valid_idx]
            nodes = children[valid_idx]
            length = length + 1
            values = self.value[nodes]
            terminal_idx = np.flatnonzero(values >= 0)
            yield length, starts[terminal_idx], values[terminal_idx]


class _SlotAllocator:
    """First-fit allocator for a node's child slots."""

    def __init__(self):
        self.taken = bytearray(b"\1" * 256)
        # Last search position, keyed by child count. Earlier gaps were too small for that search.
        self.resume = defaultdict(int)

    def claim(self, labels: list[int]) -> int:
        """Reserve slot `base + label` for each label and return `base`. `labels` must be ascending."""
        slot = self.resume[len(labels)]
        self.taken.extend(bytes(max(0, self.taken.rfind(1) + 512 - len(self.taken))))
        while True:
            slot = self.taken.find(0, slot + 1)
            base = slot - labels[0]
            if not any(self.taken[base + label] for label in labels):
                break
        for label in labels:
            self.taken[base + label] = 1
        self.resume[len(labels)] = slot
        return base


def _to_dense_array(entries: dict[int, int], size: int, fill_value: int) -> np.ndarray:
    array = np.full(size, fill_value, np.int32)
    array[list(entries)] = list(entries.values())
    return array
