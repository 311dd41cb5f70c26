"""SentencePiece unigram encoding using Viterbi search, with lossless decoding.

The only normalisation is prepending one space to each text. In pieces, the marker ▁ represents
a space. Out-of-vocabulary characters, including a literal ▁, fall back to one id per byte.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from yearling.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    batch_slices,
    to_binary_array,
    to_list_array,
)
from yearling.llm.double_array import STOP, DoubleArray
from yearling.llm.frames import annotate_texts, with_computed_columns
from yearling.llm.text import CHUNK_BYTES, chunk_slices, utf8_bytes

SPACE_MARKER = "▁"
FALLBACK_PENALTY = 10.0

_SPACE = ord(" ")
# Words are deduplicated per chunk before segmentation, so larger chunks save work.
_CHUNK_BYTES = 2**22
_LATTICE_BYTES = 2**16


@dataclass(frozen=True)
class PieceModel:
    """Surface bytes and log scores indexed by piece id, plus the fallback id for each byte."""

    surfaces: pa.BinaryArray
    scores: np.ndarray
    byte_ids: np.ndarray
    trie: DoubleArray
    spans_words: bool

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a SentencePiece model file, which must have byte fallback enabled.

        Unigram models provide log scores. BPE models store integer merge ranks instead, so their
        pieces are assigned Zipf log probabilities in id order.
        """
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = list(range(processor.get_piece_size()))
        surfaces = [b""] * len(ids)
        piece_to_id = {}
        byte_ids = np.full(256, -1, np.int32)
        for piece_id, piece in enumerate(processor.id_to_piece(ids)):
            if processor.is_byte(piece_id):
                surfaces[piece_id] = bytes.fromhex(piece[3:5])
                byte_ids[surfaces[piece_id][0]] = piece_id
            elif not (
                processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
                or processor.is_unused(piece_id)
            ):
                surfaces[piece_id] = piece.replace(SPACE_MARKER, " ").encode()
                piece_to_id[surfaces[piece_id]] = piece_id
        if byte_ids.min() < 0:
            raise ValueError(f"{path} has no byte fallback")
        scores = np.array(processor.get_score(ids))
        normal_ids = list(piece_to_id.values())
        if (scores == scores.round()).all():
            frequencies = 1 / np.arange(1, len(normal_ids) + 1)
            scores[normal_ids] = np.log(frequencies / frequencies.sum()).astype(
                np.float32
            )
        # Apply the fallback penalty once per character, on its leading UTF-8 byte.
        scores[byte_ids] = scores[normal_ids].min(initial=0) - FALLBACK_PENALTY
        scores[byte_ids[0x80:0xC0]] = 0
        spans_words = any(re.search(b"[^ ] ", piece) for piece in piece_to_id)
        return cls(
            pa.array(surfaces),
            scores,
            byte_ids,
            DoubleArray.of(piece_to_id),
            spans_words,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = utf8_bytes(texts)
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], _SPACE)
        offsets = offsets + lengths_to_offsets(non_empty)
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self.spans_words:
            is_boundary[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        chunks = list(
            chunk_slices(words.dictionary, _LATTICE_BYTES, _LATTICE_BYTES)
        ) or [slice(0)]
        segmented = pa.concat_arrays(
            [self._segment(words.dictionary[chunk]) for chunk in chunks]
        )
        ids, id_offsets = from_list_array(segmented.take(words.indices))
        return to_list_array(ids, id_offsets[np.searchsorted(boundaries, offsets)])

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        ids = id_lists.flatten()
        in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.surfaces)))
        data, offsets = utf8_bytes(self.surfaces.take(pc.if_else(in_vocab, ids, None)))
        joined = to_binary_array(
            data,
            offsets[
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )
        texts = (
            raw.decode(errors="replace").removeprefix(" ") for raw in joined.to_pylist()
        )
        return pa.array(texts, pa.string())

    def _segment(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return the piece ids of each word's highest-scoring segmentation."""
        data, offsets = utf8_bytes(words)
        data = np.insert(data, offsets[1:], STOP)
        offsets = offsets + np.arange(len(offsets))
        matches = [
            (1, np.arange(len(data)), self.byte_ids[data]),
            *self.trie.occurrences(data),
        ]
        starts = np.concatenate(
            [positions for _, positions, _ in matches], dtype=np.int32
        )
        ends = np.concatenate(
            [positions + length for length, positions, _ in matches], dtype=np.int32
        )
        ids = np.concatenate([piece_ids for _, _, piece_ids in matches])
        path = best_path(starts, ends, self.scores[ids], len(data))
        path = path[data[starts[path]] != STOP]
        return to_list_array(ids[path], np.searchsorted(starts[path], offsets))


def best_path(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray, size: int
) -> np.ndarray:
    """Return the edge indices of the highest-scoring path from 0 to `size`, in path order.

    Ties go to the edge listed last. Positions that no edge spans are cut points, which every path
    visits. The segments between them are independent, so Viterbi is vectorised across segments.
    """
    max_end = np.arange(size + 1, dtype=ends.dtype)
    np.maximum.at(max_end, starts + 1, ends)
    positions = np.arange(size + 1)
    is_cut_point = np.maximum.accumulate(max_end) == positions
    steps = ends - np.maximum.accumulate(positions * is_cut_point)[starts]
    order = np.argsort(
        steps.astype(np.min_scalar_type(steps.max(initial=0))), kind="stable"
    )
    # Edges leaving a cut point use position 0 as their source, since its score is always 0.
    sources = np.where(is_cut_point[starts], 0, starts)[order]
    targets, scores = ends[order], scores[order]
    best_scores = np.full(size + 1, -np.inf)
    best_scores[0] = 0
    step_offsets = lengths_to_offsets(np.bincount(steps)).tolist()
    for step in map(slice, step_offsets, step_offsets[1:]):
        np.maximum.at(
            best_scores, targets[step], best_scores[sources[step]] + scores[step]
        )
    best_edges = order[best_scores[sources] + scores == best_scores[targets]]
    backpointers = np.zeros(size + 1, np.int64)
    np.maximum.at(backpointers, ends[best_edges], best_edges)
    on_path = np.zeros(size + 1, bool)
    frontier = np.flatnonzero(is_cut_point)[1:]
    while len(frontier):
        on_path[frontier] = True
        frontier = starts[backpointers[frontier]]
        frontier = frontier[~is_cut_point[frontier]]
    return backpointers[on_path]


def encode_pieces(
    docs: DataFrame, model: PieceModel, verify: bool = False
) -> DataFrame:
    """Tokenise each document into an `ids` column. Null or empty text yields an empty array.

    Ties between segmentations go to the one with the longer last piece. If `verify` is set, also
    add a `round_trip` column indicating whether decoding the ids reproduces the text.
    """

    def encode(texts: pa.Array):
        ids = model.encode(texts)
        return (
            [ids, pc.equal(model.decode(ids), texts.fill_null(""))] if verify else [ids]
        )

    schema = "ids array<int>, round_trip boolean" if verify else "ids array<int>"
    return annotate_texts(docs, encode, schema, _CHUNK_BYTES)


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode `ids` into a `text` column. A null or empty array yields an empty string.

    Control, null and out-of-vocabulary ids are skipped. Invalid UTF-8 is replaced with U+FFFD.
    """

    def decode(id_lists: pa.ListArray):
        for batch in batch_slices(
            id_lists.value_lengths().fill_null(0).to_numpy(), CHUNK_BYTES
        ):
            yield [model.decode(id_lists[batch])]

    return with_computed_columns(
        df, decode, "text string", col("ids").cast("array<int>")
    )
