"""Convert text columns to byte, code point or word hash arrays. Nulls are treated as empty."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from yearling.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    batch_slices,
    concat_ranges,
)

CHUNK_BYTES = 2**19
CHUNK_ROWS = 2**10

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def _byte_classes(punctuation: int) -> bytes:
    classes = dict.fromkeys(string.whitespace, 0) | dict.fromkeys(
        string.punctuation, punctuation
    )
    return bytes(classes.get(chr(byte), 1) for byte in range(256))


# Tokenization tables: a word is a run of bytes with the same nonzero class.
# Only ASCII whitespace and punctuation are recognized.
SPLIT_ON_WHITESPACE = _byte_classes(punctuation=1)
DROP_PUNCTUATION = _byte_classes(punctuation=0)
ISOLATE_PUNCTUATION = _byte_classes(punctuation=2)


def chunk_slices(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES, max_rows: int = CHUNK_ROWS
) -> Iterator[slice]:
    """Return row slices that limit an operator's memory use without splitting any text."""
    return batch_slices(
        pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes, max_rows
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the per-text offsets."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buf, data = filled.buffers()
    offsets = np.frombuffer(offset_buf, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the per-text offsets."""
    codes = np.frombuffer(str(utf8_bytes(texts)[0], "utf-8").encode("utf-32-le"), "<u4")
    return codes, lengths_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy())


def blank_unless(codes: np.ndarray, predicate: np.ufunc) -> np.ndarray:
    """Replace code points that fail `predicate` (e.g. `np.strings.isalpha`) with spaces."""
    alphabet = np.arange(int(codes.max(initial=0)) + 1, dtype="<u4")
    return np.where(
        predicate(alphabet.view("<U1")), alphabet, np.uint32(ord(" "))
    ).take(codes)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at each byte offset, including `len(data)`."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def ngram_hashes(symbols: np.ndarray, n: int) -> np.ndarray:
    """Compute a polynomial hash of every n-gram of 64-bit symbols in O(log n) passes."""
    if n == 1:
        return symbols
    if n % 2:
        return ngram_hashes(symbols[:-1], n - 1) * GOLDEN_GAMMA + symbols[n - 1 :]
    hashes = ngram_hashes(symbols, n // 2)
    half = n // 2
    return (
        hashes[:-half] * np.uint64(pow(int(GOLDEN_GAMMA), half, 2**64)) + hashes[half:]
    )


@dataclass(frozen=True)
class Words:
    """Tokenized texts, with words stored as byte ranges of `data`. Text i has `counts[i]` words."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, class_table: bytes) -> "Words":
        data, offsets = utf8_bytes(texts)
        classes = np.frombuffer(data.tobytes().translate(class_table), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = classes[1:] != classes[:-1]
        is_boundary[offsets] = True
        in_word = classes != 0
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        lengths = np.flatnonzero(is_boundary[1:] & in_word) + 1 - starts
        return cls(data, starts, lengths, np.diff(np.searchsorted(starts, offsets)))

    @classmethod
    def whole(cls, texts: pa.Array) -> "Words":
        """Treat each text as a single word."""
        data, offsets = utf8_bytes(texts)
        return cls(data, offsets[:-1], np.diff(offsets), np.ones(len(texts), np.int64))

    def heads(self, size: int) -> np.ndarray:
        """Pack the first `size` bytes (at most eight) of each word into a uint64."""
        return (
            sliding_uint64(self.data)[self.starts]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths, size)]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = mix64(self.heads(8)) + self.lengths.view(np.uint64) * GOLDEN_GAMMA
        long_words = np.flatnonzero(self.lengths > 8)
        tail_counts = (self.lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, tail_counts)
        offsets = 8 * concat_ranges(1, tail_counts)
        blocks = sliding_uint64(self.data)[self.starts[word_idx] + offsets]
        blocks &= _LOW_BYTE_MASKS[np.minimum(self.lengths[word_idx] - offsets, 8)]
        blocks = mix64(mix64(blocks) + offsets.view(np.uint64))
        hashes[long_words] += np.add.reduceat(
            blocks, lengths_to_offsets(tail_counts)[:-1]
        )
        return mix64(hashes)

    def padded(
        self, values: np.ndarray, pad_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-word `values` with `pad_width` zeros around each text, and start offsets."""
        starts = lengths_to_offsets(self.counts + pad_width) + pad_width
        padded_values = np.zeros(starts[-1], values.dtype)
        padded_values[concat_ranges(starts[:-1], self.counts)] = values
        return padded_values, starts[:-1]
