import random

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, read_texts
from yearling.llm import qgram, queries
from yearling.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from yearling.llm.qgram import PassageIndex, MatchConfig
from yearling.llm.tables import read_table
from yearling.sources.frames import create_small_df

BENCHMARK_ITEMS = [prose(45, 900 + n) for n in range(6)]


def benchmark(spark, rows):
    return create_small_df(spark, rows, "item_id bigint, text string")


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance from `pattern` to any substring, using the full DP table."""
    chars = np.array(list(text))
    offsets = np.arange(len(text) + 1)
    row = np.zeros_like(offsets)
    for char in pattern:
        row = np.append(row[0] + 1, np.minimum(row[:-1] + (chars != char), row[1:] + 1))
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row.min())


def corrupt_text(text: str, n_edits: int, rng: random.Random) -> str:
    """Apply random character edits to produce deliberately corrupted synthetic text."""
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "a", text[pos] + "b"]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize(
    "alphabet, hits_at_once", [("abcdefgh", 2**19), ("ab", 2**19), ("abc", 50)]
)
def test_qgram_filter_finds_all_matches_within_edit_budget(
    monkeypatch, alphabet, hits_at_once
):
    monkeypatch.setattr(qgram, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(0)
    config = MatchConfig(30, stride=7, min_length=12, edit_rate=0.14, q=4)

    def random_text(size: int) -> str:
        return "".join(rng.choices(alphabet, k=size))

    items = [random_text(size) for size in (11, 12, 22, 30, 31, 58)]
    texts = [
        random_text(rng.choice([0, 25]))
        + corrupt_text(rng.choice(items), n % 8, rng)
        + random_text(n % 3 * 9)
        for n in range(120)
    ]
    expected = {}
    for (t, text), (i, item) in (
        (a, b) for a in enumerate(texts) for b in enumerate(items[1:], 1)
    ):
        last_start = max(len(item) - 30, 0)
        min_edits = min(
            substring_edit_distance(item[pos : pos + 30], text)
            for pos in {*range(0, last_start, 7), last_start}
        )
        if min_edits <= int(0.14 * (len(item) - last_start)):
            expected[t, i] = min_edits
    actual = {}
    for t, i, _, _, edits in PassageIndex(pa.array(items), config).matches(
        pa.array(texts)
    ):
        actual[t, i] = min(edits, actual.get((t, i), edits))
    assert len(expected) > 30 and actual == expected


@pytest.mark.parametrize("index_characters", [700, 10**6])
def test_locates_exact_fuzzy_and_partial_matches(spark, index_characters):
    prefix = "🙂,,  " + prose(60_000, 0) + "\n"
    texts = [
        prefix + BENCHMARK_ITEMS[0],
        BENCHMARK_ITEMS[1].upper().replace(" ", ",\n  ") + "!",
        corrupt_text(BENCHMARK_ITEMS[2], 15, random.Random(0)),
        f"{prose(20, 1)} {BENCHMARK_ITEMS[3][70:190]} {prose(20, 2)}",
        f"{BENCHMARK_ITEMS[4]} {BENCHMARK_ITEMS[5]}",
        f"{prose(20, 3)} {BENCHMARK_ITEMS[0][:60]} {prose(20, 4)}",
    ]
    docs = documents(spark, enumerate(texts))
    items = benchmark(spark, enumerate(BENCHMARK_ITEMS))
    matches = sorted(
        collect_rows(find_contamination(docs, items, index_characters=index_characters))
    )
    assert [match[:2] for match in matches] == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (4, 5),
    ]
    assert matches[0][2:] == (len(prefix), len(texts[0]), 0)
    assert matches[1][2:] == (0, len(texts[1]) - 1, 0)


def test_matches_do_not_span_documents(spark):
    docs = documents(
        spark, [(0, BENCHMARK_ITEMS[0][:55]), (1, BENCHMARK_ITEMS[0][55:110])], 1
    ).sort("doc_id")
    assert find_contamination(
        docs, benchmark(spark, enumerate(BENCHMARK_ITEMS))
    ).isEmpty()


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    clean = [*enumerate(EDGE_CASE_TEXTS[:8]), (20, "ab" * 20_000)]
    rows = [
        *clean,
        (30, BENCHMARK_ITEMS[0]),
        (30, BENCHMARK_ITEMS[0]),
        (None, BENCHMARK_ITEMS[1]),
        (31, "a" * 20_000),
    ]
    docs = documents(spark, rows).selectExpr("*", "7 AS item_id")
    items = [
        *enumerate(EDGE_CASE_TEXTS[:8]),
        (50, BENCHMARK_ITEMS[0]),
        (50, BENCHMARK_ITEMS[0]),
        (None, BENCHMARK_ITEMS[1]),
    ]
    matches = find_contamination(docs, benchmark(spark, [*items, (51, "a" * 120)]))
    flagged = [(30, True, [50], 0)] * 2 + [(None, True, [], 0), (31, True, [51], 0)]
    assert_rows(
        flag_contaminated(docs, matches),
        [(doc_id, False, [], None) for doc_id, _ in clean] + flagged,
    )
    assert_rows(drop_contaminated(docs, matches), [(*row, 7) for row in clean])
    assert find_contamination(docs, benchmark(spark, [])).isEmpty()


def test_query_flags_documents_containing_benchmark_items(spark, medium_tables):
    items = [
        row.text.lower()
        for row in read_table(spark, medium_tables, "benchmark").collect()
    ]
    texts = read_texts(medium_tables)
    expected = [
        (doc_id, any(item in text.lower() for item in items)) for doc_id, text in texts
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows(
        queries.benchmark_leaks(spark, medium_tables)["doc_id", "contaminated"],
        expected,
    )
