"""All addresses and numbers in these tests are synthetic."""

import hashlib
import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, read_texts
from yearling.llm import lstm_crf, queries
from yearling.llm.pii import find_pii, fit_pii_tagger, mask_pii
from yearling.llm.pii_patterns import KINDS, pattern_spans
from yearling.llm.tagger import CORE, SPANS_TYPE, fit_tagger
from yearling.sources.frames import create_small_df

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_spans(text: str) -> list[tuple]:
    def is_valid_match(kind: str, match: str) -> bool:
        digits = [int(c) for c in reversed(match) if c.isdigit()]
        luhn_sum = sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits))
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    matches = (
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    spans = [(kind, *m.span()) for kind, m in matches if is_valid_match(kind, m[0])]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


TEXT_FRAGMENTS = [*"a@._-+ (1é", "b.c", "x@y.z", "0255.", "256.", "1.2.", "+1 555 0100"]
TEXT_FRAGMENTS += ["4111 1111 1111 1111"]


@settings(max_examples=2_000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert pattern_spans(text) == reference_spans(text)


@pytest.mark.parametrize("unit", ["a", "7", "0.", "@a.a", "+1"])
def test_pattern_spans_scans_repetitive_input_in_linear_time(unit):
    assert pattern_spans(unit * 200_000 + " kim@example.org")[-1][0] == "email"


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    network = lstm_crf.Network.initial(rng.normal(size=(2, 5)), 3, 3, rng)
    for param in network.arrays():
        param += rng.normal(0, 0.5, param.shape)
    return network


def path_scores(network, windows) -> dict[tuple, np.ndarray]:
    emissions = network.emissions(windows)
    return {
        path: emissions[range(len(path)), path].sum(axis=0)
        + network.transitions[path[:-1], path[1:]].sum()
        for path in itertools.product(range(3), repeat=len(windows))
    }


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(1)
    windows = rng.integers(5, size=(4, 2))
    tags = rng.integers(3, size=(4, 2))

    def loss() -> float:
        scores = path_scores(network, windows)
        gold_score = sum(
            scores[tuple(path)][column] for column, path in enumerate(tags.T)
        )
        return np.log(np.exp(list(scores.values())).sum(axis=0)).sum() - gold_score

    for param, gradient in zip(network.arrays(), network.gradients(windows, tags)):
        for index in np.ndindex(param.shape):
            base_loss = loss()
            param[index] += 1e-7
            assert (loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            param[index] -= 1e-7


@pytest.mark.parametrize("outside_bias", [0, 1, 2, 3])
def test_decode_returns_highest_scoring_path(network, outside_bias):
    network.output[:] *= 4
    network.output_bias[lstm_crf.OUTSIDE_TAG] += outside_bias
    windows = np.random.default_rng(2).integers(5, size=(5, 200))
    scores = path_scores(network, windows)
    best_paths = np.array(list(scores))[np.argmax(list(scores.values()), axis=0)]
    assert network.decode(windows).T.tolist() == best_paths.tolist()


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_pii_tagger(documents(spark, [(n, prose(200, n)) for n in range(60)]))


@pytest.mark.parametrize(
    "kind, value",
    [
        ("card", "4111 1111 1111 1112"),
        ("phone", "(202) 555-0143"),
        ("email", "kim[at]example.com"),
    ],
)
def test_tagger_detects_spans_across_window_boundaries(spark, tagger, kind, value):
    starts = range(2 * CORE - len(value) - 2, 2 * CORE + 2)
    rows = [
        (start, f"{prose(200, 99)[: start - 1]} {value} {prose(60, 98)}")
        for start in starts
    ]
    for row in find_pii(documents(spark, rows), tagger).collect():
        assert row.pattern_spans == []
        assert row.pii_spans == [(kind, row.doc_id, row.doc_id + len(value))]


def test_texts_without_pii_are_unchanged(spark, tagger):
    numeric_text = "On 2021-03-04, version 2.0. cost $12.50 (or 1,200,000)."
    texts = [*EDGE_CASE_TEXTS, prose(50_000, 7), numeric_text]
    rows = list(enumerate(texts))
    assert sorted(collect_rows(mask_pii(documents(spark, rows), tagger))) == rows


def test_masking_uses_code_point_offsets_and_merges_overlapping_spans(spark, tagger):
    text = "🙂é kim@10.0.0.1 mi +1 (202) 555-0143, lo 10.0.0.2"
    masked = mask_pii(documents(spark, [(0, text)]), tagger).first().text
    assert masked == "🙂é [EMAIL] mi [PHONE], lo [IP]"


def test_masks_adjacent_numbers_missed_by_patterns(spark, tagger):
    texts = [
        f"{prefix} 4111111111111111"
        for prefix in ("+1 (202) 555-0143", "192.168.10.12")
    ]
    rows = [(n, f"{prose(9, n)} {text} {prose(9, n)}") for n, text in enumerate(texts)]
    assert not any(
        kind == "card" for text in texts for kind, _, _ in pattern_spans(text)
    )
    masked = mask_pii(documents(spark, rows), tagger).collect()
    assert not any(re.search("[0-9]", row.text) for row in masked)


def test_tagger_learns_custom_entity_types_from_labelled_spans(spark):
    def make_example(seed: int) -> tuple[str, list]:
        prefix, code = prose(seed % 6 + 1, seed), f"#{seed * 7919 % 100_000}"
        return f"{prefix} {code} ka {seed} lo", [
            ("ticket", len(prefix) + 1, len(prefix) + 1 + len(code))
        ]

    invalid_spans = [None, ("other", 0, 2), ("ticket", 5, 9)]
    rows = [*map(make_example, range(400)), (None, None), ("ka", invalid_spans)]
    labelled_df = create_small_df(spark, rows, f"text string, spans {SPANS_TYPE}")
    texts, spans = zip(*map(make_example, range(500, 540)))
    assert fit_tagger(labelled_df, ["ticket"], updates=150).spans(
        pa.array(texts)
    ) == list(spans)


def test_personal_data_query_counts_and_hashes_pattern_matches(spark, small_tables):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, small_tables).collect()
    }
    for doc_id, text in read_texts(small_tables):
        spans, row = reference_spans(text), rows_by_id[doc_id]
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert bool(row.spans) == bool(spans or re.search(r"\b[0-9]{16}\b", text))
