import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    read_texts,
)
from yearling.llm import queries, repeats
from yearling.llm.anchors import window_anchors
from yearling.llm.repeats import remove_repeats
from yearling.llm.suffix_array import MergedStrings, lcp_array, suffix_array

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9]), min_size=1
).map(b"".join)


@settings(deadline=None)
@given(REPETITIVE_BYTES, st.sampled_from([None, 3, 20]))
def test_suffix_and_lcp_arrays_match_brute_force(raw, depth):
    data = np.frombuffer(raw, np.uint8)
    limit = depth or len(raw)
    order = suffix_array(data, depth)
    prefixes = [raw[start : start + limit] for start in order]
    assert sorted(order) == list(range(len(raw))) and prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert lcp_array(data, order, limit).tolist() == expected_lcp


@settings(deadline=None)
@given(st.binary(max_size=90), st.integers(1, 60), st.integers(1, 60))
def test_anchor_depends_only_on_its_window(raw, length_a, length_b):
    data, (seed_length, length) = np.frombuffer(raw, np.uint8), sorted(
        [length_a, length_b]
    )
    windows = [data[start : start + length] for start in range(len(raw) - length + 1)]
    expected = [
        window_anchors(window, length, seed_length).item() for window in windows
    ]
    assert window_anchors(data, length, seed_length).tolist() == expected


def test_merged_runs_track_min_doc_id_per_string():
    rng = np.random.default_rng(0)
    strings = rng.choice([0, 1, 255], (300, 4)).astype(np.uint8).view("S4").ravel()
    doc_ids = rng.integers(-9, 9, 300)
    merged = MergedStrings(4)
    for run in np.array_split(np.arange(300), 5):
        merged.add(strings[run], doc_ids[run])
    expected = [
        doc_ids[strings == value].min() < doc_id
        for value, doc_id in zip(strings, doc_ids)
    ]
    assert merged.have_lower_holder(strings, doc_ids).tolist() == expected


def reference_remove_repeats(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_ids = {}
    results = []
    for doc_id, raw in sorted(row for row in texts if row[0] is not None):
        for start in range(len(raw) - length + 1):
            min_doc_ids.setdefault(raw[start : start + length], doc_id)
    for doc_id, raw in texts:
        repeat_mask = bytearray(len(raw))
        for start in range(len(raw) - length + 1 if doc_id is not None else 0):
            if min_doc_ids[raw[start : start + length]] < doc_id:
                repeat_mask[start : start + length] = b"x" * length
        deduped = bytes(
            byte for byte, is_repeat in zip(raw, repeat_mask) if not is_repeat
        )
        results.append(
            (doc_id, [run.span() for run in re.finditer(b"x+", repeat_mask)], deduped)
        )
    return results


def assert_matches_reference(docs_df, rows: list[tuple], length: int, **kwargs) -> None:
    actual = (
        remove_repeats(docs_df, length, **kwargs)
        .select("doc_id", "removed", "kept")
        .collect()
    )
    assert_rows(map(tuple, actual), reference_remove_repeats(rows, length))


@pytest.mark.parametrize("shard_bytes", [300, repeats.SHARD_BYTES])
def test_handles_edge_case_rows_and_repeats_near_min_length(
    spark, many_pieces, shard_bytes
):
    source = prose(400, 0)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        source,
        source,
        source[:30],
        source[30:60],
    ]
    texts += ["é" * 40, "©" + "é" * 30]
    texts += [
        f"<{source[pos : pos + size]}>"
        for pos, size in ((100, 49), (300, 50), (500, 51))
    ]
    texts += [
        source[:60] + source[900:960],
        prose(20, 1) * 3,
        "\0" * 70,
        "\0" * 60,
        "a" * 30_000,
    ]
    texts += [
        "a" * 50,
        prose(20_000, 2) + source[-50:],
        *(replace_random_words(source, 25, n) for n in range(9)),
    ]
    rows = [
        *enumerate(texts, -3),
        (None, source),
        (70, prose(30, 5)),
        (70, prose(30, 5) + "!"),
    ]
    rows += [(80, source[:200]), (80, source[:200]), (80, prose(30, 6))]
    docs_df = documents(spark, rows).selectExpr(
        "*", "1 AS removed", "2 AS text_key", "3 AS home"
    )
    assert_matches_reference(docs_df, rows, 50, shard_bytes=shard_bytes)


@pytest.mark.parametrize("length", [1, 12, 17])
def test_removes_random_repeats_across_many_shards(spark, length):
    rng = random.Random(length)
    doc_ids = rng.sample(range(99), 70)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(90)))) for n in doc_ids]
    assert_matches_reference(documents(spark, rows), rows, length, shard_bytes=200)


def test_phrase_shared_by_all_documents_does_not_skew_buckets(spark, monkeypatch):
    original_stored, captured_dfs = repeats.stored, {}

    def spy_stored(df, purpose):
        return captured_dfs.setdefault(purpose, original_stored(df, purpose))

    monkeypatch.setattr(repeats, "stored", spy_stored)
    phrase = "a phrase that all of them have in common"
    rows = [(n, f"{prose(4, n)} {phrase} {prose(4, -n)}") for n in range(3_000)]
    assert_matches_reference(documents(spark, rows), rows, 50, shard_bytes=4_000)
    sizes = (
        captured_dfs["findings"]
        .filter("bucket >= 0")
        .selectExpr("bucket", "length(text) AS size")
    )
    sizes = [size for _, size in sizes.groupBy("bucket").sum("size").collect()]
    assert len(sizes) > 30 and max(sizes) < 3 * np.mean(sizes)


def test_repeated_passages_query_matches_reference(spark, small_tables):
    rows = read_texts(small_tables)
    expected = [
        (
            doc_id,
            n := len(text.encode()),
            n - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for (doc_id, spans, deduped), (_, text) in zip(
            reference_remove_repeats(rows, 50), rows
        )
    ]
    assert_rows(queries.repeated_passages(spark, small_tables), expected)
