import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, read_texts
from yearling.llm import queries, tokenizing
from yearling.llm.repair import Grammar
from yearling.llm.tables import WORD_TOKENIZER_FILE, resolve_tokenizer_path
from yearling.llm.token_store import TokenStore
from yearling.llm.tokenizing import TextEncoder

TOKEN_RUNS = st.lists(
    st.tuples(st.lists(st.integers(0, 3), max_size=4), st.integers(1, 30)), max_size=9
)
TEXT_FRAGMENTS = [*"aZÉéß ,'|<\n\x1c\x85̸́İΣ7", "'s", "'LL", "<|endoftext|>", "</w>"]


@settings(deadline=None)
@given(TOKEN_RUNS, st.integers(0, 300), st.integers(0, 300))
def test_grammar_round_trips_ids_and_extracts_any_range(runs, start, count):
    ids = [1000 * value for pattern, n_repeats in runs for value in pattern * n_repeats]
    grammar = Grammar.of(np.array(ids, np.int32))
    assert grammar.expand().tolist() == ids
    assert grammar.extract(start, start + count).tolist() == ids[start : start + count]


def test_grammar_nests_rules_and_replaces_most_frequent_pair_first():
    grammar = Grammar.of(np.array([7, 8, 9, 7, 8] * 4_000))
    assert [0, 1] in grammar.rules[grammar.lengths == 2].tolist()
    assert (
        len(grammar.sequence) + len(grammar.rules) < 50
        and grammar.lengths.max() > 1_000
    )


def test_large_alphabet_uses_32_bit_symbols():
    ids = np.concatenate([np.arange(70_000), np.tile([69_999, 5], 50)])
    grammar = Grammar.of(ids)
    assert grammar.sequence.itemsize == 4 and len(grammar.rules)
    assert np.array_equal(grammar.expand(), ids)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def encoders(request):
    path = resolve_tokenizer_path(request.param)
    encoder = TextEncoder(path)
    assert encoder.wordwise == (request.param == WORD_TOKENIZER_FILE)
    return encoder, Tokenizer.from_file(path)


@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_word_cache_eviction_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 200)
    encoder, tokenizer = encoders
    for text in (prose(50, seed) for seed in range(3)):
        assert encoder.encode(pa.array([text]))[0].as_py() == tokenizer.encode(text).ids


def expected_stream(rows: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER_FILE))
    start = 0
    expected = []
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)
    return expected


def test_sharded_store_supports_full_scan_and_random_access(
    spark, tmp_path, many_pieces
):
    rows = [(7 * n % 101 - 20, prose(n, n)) for n in range(101)] + [
        *enumerate(EDGE_CASE_TEXTS, 2**40)
    ]
    rows += [(None, "no id"), (5, "twice"), (5, "twice"), (30, prose(40_000, 0))]
    store = TokenStore(spark, str(tmp_path))
    store.write(
        documents(spark, rows),
        resolve_tokenizer_path(WORD_TOKENIZER_FILE),
        end_id=2,
        shard_ids=400,
    )
    expected = expected_stream(rows)
    assert_rows(store.documents(), expected)
    assert spark.read.parquet(str(tmp_path / "shards")).count() > 15
    assert_rows(
        store.document(5),
        [(start, ids) for doc_id, start, _, ids in expected if doc_id == 5],
    )
    stream = [token_id for *_, ids in expected for token_id in ids]
    for start, stop in (
        (0, 1),
        (399, 9_000),
        (len(stream) - 3, len(stream) + 3),
        (50, 50),
    ):
        chunks = sorted(collect_rows(store.window(start, stop)))
        assert [token_id for _, ids in chunks for token_id in ids] == stream[start:stop]


def test_stored_tokens_query_matches_reference_tokenizer(spark, small_tables):
    expected = [
        (*row, zlib.crc32(np.array(ids, "<u4").tobytes()))
        for *row, ids in expected_stream(read_texts(small_tables))
    ]
    assert_rows(queries.stored_tokens(spark, small_tables), expected)
