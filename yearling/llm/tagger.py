"""Span tagging for texts of any length using a character-level LSTM-CRF."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearling.llm import lstm_crf
from yearling.llm.arrays import lengths_to_offsets, concat_ranges, runs, to_binary_array
from yearling.llm.frames import map_chunks, sample, stored, valid_text
from yearling.llm.text import code_points, utf8_bytes

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"

TRAINING_WIDTH = 96
# Each window predicts tags for CORE characters, with MARGIN characters of context on each side.
CORE, MARGIN = 320, 32

_WINDOWS_PER_BATCH = 512
# ASCII characters map to themselves, except that letters are lowercased and digits map to "0".
_BEYOND_ASCII, _BLANK = 128, ord(" ")
_SYMBOLS = np.uint8(
    [ord("0" if c.isdigit() else c.lower()) for c in map(chr, range(129))]
)

Span = tuple[str, int, int]


@dataclass(frozen=True)
class Tagger:
    """BIO span tagger. The kind at index k has begin tag 2k + 1 and inside tag 2k + 2."""

    kinds: list[str]
    network: lstm_crf.Network

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Predict the spans in each text, with offsets in code points.

        Windows are decoded independently, and their cores are concatenated into one tag sequence
        per text before spans are extracted. A span that crosses a window boundary is therefore
        neither split nor duplicated.
        """
        predictions = [[] for _ in range(len(texts))]
        symbols, starts, lengths = _encode_and_pad(texts, CORE, MARGIN)
        window_counts = -(-lengths // CORE)
        if not self.kinds or not window_counts.any():
            return predictions
        core_starts = np.repeat(starts, window_counts) + CORE * concat_ranges(
            0, window_counts
        )
        windows = np.lib.stride_tricks.sliding_window_view(symbols, CORE + 2 * MARGIN)
        tags = np.zeros(len(symbols), np.uint8)
        for batch_starts in np.array_split(
            core_starts, -(-len(core_starts) // _WINDOWS_PER_BATCH)
        ):
            decoded = self.network.decode(windows[batch_starts - MARGIN].T.copy())[
                MARGIN:-MARGIN
            ]
            tagged = np.flatnonzero(decoded.any(axis=0))
            tags[batch_starts[tagged] + np.arange(CORE)[:, None]] = decoded[:, tagged]

        positions = np.flatnonzero(tags != lstm_crf.OUTSIDE_TAG)
        text_idx = np.searchsorted(starts, positions, "right") - 1
        kind_idx = (tags[positions] - 1) // 2
        span_ids = np.cumsum(tags[positions] % 2)
        for first, size in zip(
            *runs(positions - np.arange(len(positions)), kind_idx, span_ids)
        ):
            start = int(positions[first] - starts[text_idx[first]])
            length = int(lengths[text_idx[first]])
            if start < length:
                span = (
                    self.kinds[kind_idx[first]],
                    start,
                    min(start + int(size), length),
                )
                predictions[text_idx[first]].append(span)
        return predictions


def fit_tagger(
    labelled_df: DataFrame,
    kinds: list[str],
    max_windows: int = 20_000,
    updates: int = 400,
    hidden_size: int = 8,
    seed: int = 0,
) -> Tagger:
    """Train a tagger for the given span `kinds` on `text` and `spans` (`SPANS_TYPE`) columns.

    Spark splits the texts into tagged windows, and up to `max_windows` are sampled for training.
    Null spans and spans of other kinds are ignored. With no training text, the returned tagger
    predicts no spans.
    """
    if len(kinds) > 127:
        raise ValueError("a tagger knows at most 127 kinds")

    def build_windows(chunk: pa.RecordBatch):
        symbols, starts, lengths = _encode_and_pad(chunk["text"], TRAINING_WIDTH, 0)
        tags = np.zeros(len(symbols), np.uint8)
        for text_start, length, spans in zip(
            starts, lengths, chunk["spans"].to_pylist()
        ):
            for span in spans or []:
                span_tags = tags[text_start : text_start + length][
                    span["start"] : span["end"]
                ]
                span_tags[:] = 2 * kinds.index(span["kind"]) + 2
                span_tags[:1] -= 1
        offsets = np.arange(0, len(symbols) + 1, TRAINING_WIDTH)
        return to_binary_array(symbols, offsets), to_binary_array(tags, offsets)

    valid_spans = F.filter(
        "spans", lambda s: s.kind.isin(kinds) & (s.start >= 0) & (s.end > s.start)
    )
    df = labelled_df.select(valid_text(), valid_spans.alias("spans"))
    windows = stored(
        map_chunks(df, build_windows, "symbols binary, tags binary"), "tagged-windows"
    )
    sampled = sample(windows, max_windows, "symbols").toArrow()
    rng = np.random.default_rng(seed)
    network = lstm_crf.Network.initial(
        _init_embedding(rng), hidden_size, 2 * len(kinds) + 1, rng
    )
    if not len(sampled):
        return Tagger([], network)
    columns = (utf8_bytes(column.combine_chunks())[0] for column in sampled.columns)
    symbols, tags = (column.reshape(-1, TRAINING_WIDTH).T for column in columns)
    lstm_crf.train(network, symbols, tags, updates, rng)
    return Tagger(kinds, network)


def _encode_and_pad(
    texts: pa.Array, width: int, margin: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode the texts and return the concatenated symbols, start offsets and unpadded lengths.

    Each text is space-padded to a multiple of `width`, with `margin` extra spaces on each side.
    """
    codes, offsets = code_points(texts)
    lengths = np.diff(offsets)
    starts = margin + lengths_to_offsets(-(-lengths // width) * width + margin)
    symbols = np.full(starts[-1], _BLANK, np.uint8)
    symbols[concat_ranges(starts[:-1], lengths)] = _SYMBOLS.take(codes, mode="clip")
    return symbols, starts[:-1], lengths


def _init_embedding(rng: np.random.Generator, dim: int = 7) -> np.ndarray:
    """Initialize random embeddings, with one cluster for letters and another for whitespace."""
    embedding = rng.normal(size=(dim, len(_SYMBOLS)))
    for char_class in (string.ascii_lowercase + chr(_BEYOND_ASCII), string.whitespace):
        symbol_ids = list(map(ord, char_class))
        embedding[:, symbol_ids] = (
            rng.normal(size=(dim, 1)) + 0.1 * embedding[:, symbol_ids]
        )
    return embedding.astype(np.float32)
