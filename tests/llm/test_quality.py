import math

import numpy as np
import pyarrow as pa

from tests.brute_force import read_rows
from tests.compare import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, labels, prose, words
from yearling.llm import queries
from yearling.llm.quality import (
    Ftrl,
    drop_low_quality,
    fit_quality,
    hashed_ngrams,
    score_quality,
)


def make_low_quality_text(seed: int) -> str:
    """Generate synthetic low-quality text with symbol noise or repeated words."""
    if seed % 2:
        return "### ".join(words(90, seed))
    return " ".join(word for word in words(9, seed) for _ in range(10))


def example(number: int) -> tuple[int, str]:
    return number, (
        make_low_quality_text(number) if number % 3 == 0 else prose(90, number)
    )


def fit(spark, partitions: int = 3, **fit_kwargs) -> np.ndarray:
    labels_df = labels(
        spark, [(n, int(n % 3 > 0)) for n in range(240)] + [(1, None), (None, 0)]
    )
    return fit_quality(
        documents(spark, map(example, range(240)), partitions), labels_df, **fit_kwargs
    )


def test_ftrl_matches_published_update_rule():
    learner, z_accum, n_accum = Ftrl(epochs=2), {}, {}
    examples = [
        (hashed_ngrams(pa.array([example(n)[1]])), np.array([n % 3 > 0]))
        for n in range(9)
    ]

    def get_weight(feature: int) -> float:
        z = z_accum.get(feature, 0.0)
        n = n_accum.get(feature, 0.0)
        if abs(z) <= learner.l1:
            return 0.0
        denominator = (learner.beta + math.sqrt(n)) / learner.alpha + learner.l2
        return -(z - math.copysign(learner.l1, z)) / denominator

    for rows, label in examples * learner.epochs:
        entries = list(zip(rows.features.tolist(), rows.values.tolist()))
        error = (
            1 / (1 + math.exp(-sum(get_weight(f) * value for f, value in entries)))
            - label[0]
        )
        for feature, value in entries:
            gradient = error * value
            prev_n = n_accum.get(feature, 0.0)
            sigma = (
                math.sqrt(prev_n + gradient**2) - math.sqrt(prev_n)
            ) / learner.alpha
            z_accum[feature] = (
                z_accum.get(feature, 0.0) + gradient - sigma * get_weight(feature)
            )
            n_accum[feature] = prev_n + gradient**2
    weights = learner.train(examples)
    np.testing.assert_allclose(
        weights[list(z_accum)], list(map(get_weight, z_accum)), atol=1e-9
    )
    assert 0 < np.count_nonzero(weights) < len(z_accum)


def test_hashed_ngrams_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS, "ka ka", "ka lo", prose(50, 0)]
    per_text = [hashed_ngrams(pa.array([text], pa.string())) for text in texts]
    batched = hashed_ngrams(pa.array(texts))
    assert batched.features.tolist() == [f for rows in per_text for f in rows.features]
    assert batched.values.tolist() == [v for rows in per_text for v in rows.values]


def test_shard_averaged_model_drops_only_low_quality_unseen_texts(spark):
    weights = fit(spark, shard_rows=80)
    unseen_df = documents(spark, map(example, range(1000, 1090))).selectExpr(
        "*", "'own' AS quality"
    )
    filtered_df = drop_low_quality(unseen_df, weights)
    assert sorted(collect_rows(filtered_df)) == [
        (*example(n), "own") for n in range(1000, 1090) if n % 3
    ]
    np.testing.assert_allclose(
        fit(spark, partitions=1, shard_rows=80), weights, atol=1e-6
    )


def test_scoring_uses_full_text_and_treats_null_as_empty(spark):
    texts = [None, "", prose(90, 1), prose(90, 1) + " ka" * 300_000]
    scored_df = score_quality(documents(spark, enumerate(texts)), fit(spark))
    scores = [row.quality for row in sorted(scored_df.collect())]
    assert scores[0] == scores[1] and scores[2] > 0.5 > scores[3]


def test_keeps_all_documents_when_labels_are_empty(spark):
    docs_df = documents(spark, enumerate(EDGE_CASE_TEXTS))
    assert drop_low_quality(
        docs_df, fit_quality(docs_df, labels(spark, []))
    ).count() == len(EDGE_CASE_TEXTS)


def test_held_out_accuracy(spark, medium_tables):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(medium_tables, "labels")
    }
    rows = queries.quality_scores(spark, medium_tables).filter("held_out").collect()
    assert (
        np.mean(
            [
                r.predicted == true_labels[r.doc_id]
                for r in rows
                if r.doc_id in true_labels
            ]
        )
        > 0.97
    )
