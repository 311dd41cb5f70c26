import itertools
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    read_texts,
)
from tests.llm.test_components import reference_components
from yearling.llm import frames, minhash, queries
from yearling.llm.minhash import drop_near_duplicates, near_duplicate_groups
from yearling.llm.shingles import SimilarityConfig

TRIGRAMS = SimilarityConfig(words=3, percent=85)


def shingles(text: str | None, size: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_groups(rows: list[tuple], config: SimilarityConfig) -> list[tuple]:
    shingle_sets = [(doc_id, shingles(text, config.words)) for doc_id, text in rows]
    edges = [
        (a, b)
        for (a, x), (b, y) in itertools.combinations(shingle_sets, 2)
        if x and None not in (a, b) and 100 * len(x & y) >= config.percent * len(x | y)
    ]
    component_ids = reference_components([doc_id for doc_id, _ in rows], edges)
    return [
        (key, len(shingle_set), component_ids[key], component_ids[key] == key)
        for key, shingle_set in shingle_sets
    ]


def test_collision_rate_estimates_jaccard_similarity():
    texts = [prose(400, 0), replace_random_words(prose(400, 0), 30, 0)]
    config = SimilarityConfig(words=3, coordinates=4_000)
    left, right = config.signatures(config.shingle_sets(pa.array(texts)))
    a, b = (shingles(text, 3) for text in texts)
    assert np.mean(left == right) == pytest.approx(len(a & b) / len(a | b), abs=0.03)


def test_handles_edge_cases_threshold_ties_and_transitive_matches(spark):
    tokens = [f"w{n}" for n in range(22)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB",
        "É b",
        "é b",
        "a b a b a",
        "b a b a",
    ]
    # 17 of 20 shingles is exactly 85%; 16 of 19 is below the threshold.
    texts += [" ".join(tokens), " ".join(tokens[:19]), " v".join(tokens[:21])]
    texts += [
        " v".join(tokens[:18]),
        prose(60_000, 1),
        replace_random_words(prose(60_000, 1), 900, 1),
    ]
    texts += itertools.accumulate(
        range(25), lambda t, n: replace_random_words(t, 3, n), initial=prose(200, 2)
    )
    rows = [(1000 - 7 * n % 97, text) for n, text in enumerate(texts)]
    rows += [
        (None, "a b"),
        (None, "a b"),
        rows[-1],
        (5, prose(50, 3)),
        (5, "other"),
        (4, "other"),
    ]
    expected = brute_force_groups(rows, TRIGRAMS)
    assert_rows(near_duplicate_groups(documents(spark, rows), TRIGRAMS), expected)


@pytest.mark.parametrize("block_docs", [6, 256])
def test_finds_all_duplicates_near_threshold(
    spark, many_pieces, monkeypatch, block_docs
):
    monkeypatch.setattr(frames, "BROADCAST_KEYS", 0)
    variants = [replace_random_words(prose(200, 0), 3 + n % 3, n) for n in range(90)]
    rows = list(
        enumerate(
            variants + [replace_random_words(text, 4, 99) for text in variants[::4]]
        )
    )
    expected = brute_force_groups(rows, TRIGRAMS)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 90
    assert_rows(
        near_duplicate_groups(documents(spark, rows), TRIGRAMS, block_docs), expected
    )


def test_comparisons_are_linear_in_group_size_and_skip_boilerplate(spark, monkeypatch):
    original_compare, calls = minhash._compare, []

    def spy_compare(blocks, block_pairs, *args):
        calls.append((blocks.agg({"doc_id": "max"}).first()[0], block_pairs.count()))
        return original_compare(blocks, block_pairs, *args)

    monkeypatch.setattr(minhash, "_compare", spy_compare)
    texts = [replace_random_words(prose(300, 0), 1, n) for n in range(800)]
    texts += [f"{prose(100, 1)} {prose(150, 2 + n)}" for n in range(400)]
    groups = near_duplicate_groups(
        documents(spark, enumerate(texts)), TRIGRAMS, block_docs=20
    )
    assert groups.filter("kept").count() == 401
    ((max_compared_id, n_block_pairs),) = calls
    assert max_compared_id < 800 and n_block_pairs < 3 * 800 / 20


def test_large_component_blocks_pair_only_with_other_components(spark):
    size = 200_000
    blocks = spark.range(size + 1).selectExpr(
        "id AS block", "array(7L) AS prefix", f"IF(id = {size}, 1L, 0L) AS component"
    )
    block_pairs = minhash._remaining_block_pairs(blocks)
    assert collect_rows(block_pairs.groupBy("b").count()) == [(size, size)]


def test_similar_documents_outside_large_components_get_small_blocks(spark):
    singletons = spark.range(2_000).selectExpr(
        "id AS doc_id", "id AS component", "array(7L) AS prefix"
    )
    blocks = minhash._assign_blocks(
        minhash._with_large_component(singletons, 100), 100, "crowd"
    )
    sizes = [size for _, size in blocks.groupBy("block").count().collect()]
    assert sum(sizes) == 2_000 and max(sizes) < 150


def test_long_documents_reduce_rows_per_block(spark, monkeypatch):
    original_compare, sizes = minhash._compare, []

    def spy_compare(blocks, *args):
        sizes.extend(size for _, size in blocks.groupBy("block").count().collect())
        return original_compare(blocks, *args)

    monkeypatch.setattr(minhash, "_compare", spy_compare)
    text = prose(16_000, 0)
    docs = documents(spark, [(n, replace_random_words(text, 1, n)) for n in range(32)])
    assert (
        near_duplicate_groups(docs, TRIGRAMS, block_docs=32).filter("kept").count() == 1
    )
    assert max(sizes) < 12


def test_shingling_peak_memory_is_proportional_to_output_size():
    texts = pa.array([prose(10_000, 0)] * 100)
    tracemalloc.start()
    shingles, _ = TRIGRAMS.shingle_sets(texts)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 3 * shingles.nbytes


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = prose(300, 0)
    rows = [
        (3, text),
        (2, replace_random_words(text, 2, 0)),
        (9, prose(300, 1)),
        (9, prose(300, 1)),
        (7, None),
    ]
    docs = documents(spark, rows).selectExpr("'k' AS kept", "*", "1 AS component_id")
    assert sorted(collect_rows(drop_near_duplicates(docs))) == [
        ("k", *rows[n], 1) for n in (1, 4, 2)
    ]


def test_removes_exact_duplicates_with_or_without_id(spark):
    rows = [
        (doc_id, prose(40, seed)) for seed, doc_id in enumerate([1, 2, 2, None, None])
    ]
    deduplicated = collect_rows(
        drop_near_duplicates(documents(spark, rows + rows[2:4]))
    )
    assert sorted(deduplicated, key=str) == sorted(rows, key=str)


def test_query_matches_brute_force(spark, small_tables):
    expected = brute_force_groups(read_texts(small_tables), TRIGRAMS)
    assert_rows(queries.near_duplicate_documents(spark, small_tables), expected)
