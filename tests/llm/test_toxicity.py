import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.brute_force import read_rows
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    assign_fold,
    labels,
    prose,
    words,
)
from yearling.llm import queries
from yearling.llm.toxicity import DISCOUNT, KneserNey, fit_toxicity, score_toxicity

# Synthetic insults used only for testing.
TOXIC_TERMS = ["grubnik", "snarfwit", "blorthead"]


def rude(count: int, seed: int, insults: list[str] = TOXIC_TERMS) -> str:
    tokens = words(count, seed) + random.Random(seed).choices(insults, k=3)
    return " ".join(random.Random(seed).sample(tokens, len(tokens)))


TRAINING_ROWS = [
    (n, (rude if n % 5 == 0 else prose)(30 + 7 * n % 400, n)) for n in range(300)
]


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (1, None),
        (None, 1),
        (2, 7),
    ]
    return fit_toxicity(documents(spark, TRAINING_ROWS), labels(spark, label_rows))


def reference_kneser_ney_probability(
    counts: Counter, ngram: tuple, backoff: np.ndarray
) -> float:
    if not ngram[1:]:
        lower_order_prob = backoff[ngram[0]]
    else:
        lower_order_prob = reference_kneser_ney_probability(
            Counter(seen[1:] for seen in counts), ngram[1:], backoff
        )
    successor_counts = [
        count for seen, count in counts.items() if seen[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - DISCOUNT, 0)
        + DISCOUNT * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def test_kneser_ney_matches_reference_and_sums_to_one():
    symbols = random.Random(0).choices(range(4), [8, 4, 2, 1], k=60)
    counts = Counter(zip(symbols, symbols[1:], symbols[2:]))
    backoff = np.array([0.3, 0.3, 0.2, 0.1, 0.1])

    def pack_keys(ngrams) -> np.ndarray:
        return np.array([a << 40 | b << 20 | c for a, b, c in ngrams])

    model = KneserNey(
        pack_keys(sorted(counts)),
        np.array([counts[g] for g in sorted(counts)]),
        backoff,
    )
    for context in np.ndindex(5, 5):
        ngrams = [(*context, symbol) for symbol in range(5)]
        probs = np.exp(model.log_probability(pack_keys(ngrams)))
        assert probs == pytest.approx(
            [reference_kneser_ney_probability(counts, g, backoff) for g in ngrams]
        )
        assert probs.sum() == pytest.approx(1)


def test_detects_insults_at_end_of_long_text_and_in_any_case_or_inflection(
    spark, model
):
    long_text = prose(100_000, 1)
    toxic_suffix = rude(200, 3, ["Grubnik,", "SNARFWIT!"])
    texts = [
        long_text,
        f"{long_text} {toxic_suffix}",
        rude(80, 2, ["grubniks", "snarfwitted"]),
    ]
    scored_df = score_toxicity(documents(spark, enumerate(texts)), model)
    scores = dict(collect_rows(scored_df.select("doc_id", "toxicity")))
    assert scores[0] < 0.1 and scores[1] >= 0.7 and scores[2] >= 0.7


def test_edge_case_texts_are_not_toxic(spark, model):
    rows = score_toxicity(documents(spark, enumerate(EDGE_CASE_TEXTS)), model).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS)
    assert all(
        0 <= row.toxicity < 0.3 and math.isfinite(row.toxic_margin) for row in rows
    )


@pytest.mark.parametrize(
    "label, low, high", [(None, 0.5, 0.5), (0, 0, 0.1), (1, 0.9, 1)]
)
def test_fit_handles_single_class_or_all_null_labels(spark, label, low, high):
    docs_df = documents(spark, TRAINING_ROWS[:40])
    model = fit_toxicity(docs_df, labels(spark, [(n, label) for n in range(40)]))
    assert all(
        low <= row.toxicity <= high for row in score_toxicity(docs_df, model).collect()
    )


def test_label_sampling_is_independent_of_partitioning(spark):
    labels_df = labels(spark, [(n, int(n % 5 == 0)) for n in range(300)])

    def fit_and_score(partitions: int):
        docs_df = documents(spark, TRAINING_ROWS, partitions)
        return score_toxicity(
            docs_df,
            fit_toxicity(docs_df, labels_df.repartition(partitions), max_rows=150),
        )

    assert_rows(fit_and_score(1), collect_rows(fit_and_score(5)), 1e-12)


def test_held_out_accuracy(spark, medium_tables):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(medium_tables, "labels")
    }
    rows = queries.toxicity_scores(spark, medium_tables).collect()
    assert all(r.held_out == (assign_fold(r.doc_id, 3) == 1) for r in rows)
    assert all(r.predicted == (r.score >= 0.7) for r in rows)
    eval_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    confusion = Counter((true_labels[row.doc_id], row.predicted) for row in eval_rows)
    assert (
        confusion[1, 1] > confusion[1, 0] and confusion[0, 1] <= 0.03 * confusion[0, 0]
    )
