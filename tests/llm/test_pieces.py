import random
import struct

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from yearling.llm import queries
from yearling.llm.double_array import STOP, DoubleArray
from yearling.llm.pieces import PieceModel, decode_pieces, encode_pieces
from yearling.llm.tables import SENTENCEPIECE_MODEL_FILE, resolve_tokenizer_path
from yearling.sources.frames import create_small_df


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))


@settings(deadline=None)
@given(
    st.sets(st.text("abé😀\0", min_size=1, max_size=4)),
    st.text("abcé😀\0", max_size=30),
)
def test_trie_finds_all_key_occurrences(words, text):
    keys = {word.encode(): n for n, word in enumerate(words)}
    data = text.encode()
    occurrences = DoubleArray.of(keys).occurrences(np.array([*data, STOP], np.uint8))
    actual = {
        (pos, value)
        for _, starts, values in occurrences
        for pos, value in zip(starts, values)
    }
    positions = range(len(data))
    expected = {
        (pos, n)
        for key, n in keys.items()
        for pos in positions
        if data.startswith(key, pos)
    }
    assert actual == expected


def build_unigram_proto(pieces: list[str]) -> bytes:
    """Serialize a synthetic unigram model with byte fallback and no normalisation as protobuf."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialize_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    rng = random.Random(0)
    entries = [
        serialize_piece("<unk>", 0, 2),
        *(serialize_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    entries += [serialize_piece(text, -rng.uniform(2, 9), 1) for text in pieces]
    unigram_with_fallback = b"\x18\x01\x98\x02\x01"
    keep_spaces = b"\x20\x00"
    return (
        b"".join(entries)
        + encode_field(2, unigram_with_fallback)
        + encode_field(3, keep_spaces)
    )


@pytest.mark.parametrize("across_words", [[], ["a▁b", "c▁"]])
def test_unigram_token_ids_match_sentencepiece(tmp_path, across_words):
    path = tmp_path / "unigram.model"
    path.write_bytes(
        build_unigram_proto(
            "▁ a b c ab bc ca abc ▁a ▁ab ▁c éa bcab".split() + across_words
        )
    )
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aabbcc  é\nz", k=rng.randrange(40))) for _ in range(300)
    ]
    expected = sentencepiece.SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert PieceModel.load(str(path)).encode(pa.array(texts)).to_pylist() == expected


def test_encode_returns_highest_scoring_segmentation(model):
    fallback_ids = set(model.byte_ids)
    pieces = {
        raw: n
        for n, raw in enumerate(model.surfaces.to_pylist())
        if n not in fallback_ids
    }
    for text in filter(
        None, [*EDGE_CASE_TEXTS, prose(40, 0), "Unbelievably     internationalised"]
    ):
        data, best_scores = f" {text}".encode(), [0.0]
        for end in range(1, len(data) + 1):
            candidates = [(start, pieces.get(data[start:end])) for start in range(end)]
            candidates.append((end - 1, model.byte_ids[data[end - 1]]))
            best_scores.append(
                max(
                    best_scores[pos] + model.scores[n]
                    for pos, n in candidates
                    if n is not None
                )
            )
        ids = model.encode(pa.array([text]))[0].as_py()
        assert model.scores[ids].sum() == pytest.approx(best_scores[-1])


@settings(deadline=None)
@given(texts=st.lists(st.text() | st.text(" ▁a\n"), min_size=1, max_size=5))
def test_encode_decode_round_trip(model, texts):
    assert model.decode(model.encode(pa.array(texts))).to_pylist() == texts


def test_round_trip_of_edge_case_and_long_texts(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(100_000, 0),
        "a" * 20_000,
        " " * 20_000,
        "語" * 200_000,
    ]
    encoded = encode_pieces(documents(spark, enumerate(texts)), model)
    decoded = decode_pieces(encoded.drop("text"), model).select("doc_id", "text")
    assert sorted(collect_rows(decoded)) == [
        (n, text or "") for n, text in enumerate(texts)
    ]


def test_decode_handles_null_special_and_invalid_ids(spark, model):
    rows = [(None,), ([],), ([1, None, -5, 10**6, 2],), ([int(model.byte_ids[0xC3])],)]
    decoded = decode_pieces(create_small_df(spark, rows, "ids array<int>"), model)
    assert [row.text for row in decoded.collect()] == ["", "", "", "�"]


def test_query_verifies_round_trip_for_every_document(spark, small_tables):
    rows = queries.piece_ids(spark, small_tables).collect()
    assert rows and all(
        row.round_trip and row.n_tokens == len(row.ids) > 0 for row in rows
    )
