import math

import numpy as np
import pytest

from tests.compare import assert_rows
from tests.llm.test_components import reference_components
from yearling.llm import nn_descent
from yearling.llm.nn_descent import NNDescentConfig, embedding_groups
from yearling.sources.frames import create_small_df


def vectors(spark, rows):
    schema = "vec_id bigint, embedding array<double>, label int"
    return create_small_df(spark, rows, schema).repartition(3)


def make_cluster(count: int, noise: float, seed: int, width: int = 24) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.normal(size=width) + rng.normal(0, noise, (count, width))


def to_embedding_rows(points: np.ndarray) -> list[tuple]:
    ids = np.random.default_rng(1).permutation(len(points)).tolist()
    return [(key, point.tolist(), 0) for key, point in zip(ids, points)]


def brute_force_groups(rows: list[tuple]) -> list[tuple]:
    ids, points, labels = (np.array(column) for column in zip(*rows))
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    component_ids = reference_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    degrees = adjacency.sum(axis=1).tolist()
    return [
        (key, n, component_ids[key], component_ids[key] == key)
        for key, n in zip(ids.tolist(), degrees)
    ]


def test_groups_pairs_duplicates_and_clusters_larger_than_neighbour_lists(spark):
    clusters = [
        make_cluster(600, 99, 0),
        *(make_cluster(2, 0.15, seed) for seed in range(10, 70)),
    ]
    clusters += [
        make_cluster(20, 0.1, 1),
        make_cluster(300, 0.05, 2),
        make_cluster(200, 0.2, 3),
        make_cluster(150, 0, 4),
    ]
    clusters += [
        make_cluster(5, 0.1, 4),
        np.repeat(make_cluster(3, 0.05, 2), 4, axis=0),
    ]
    rows = to_embedding_rows(np.vstack(clusters))
    groups = embedding_groups(vectors(spark, rows), NNDescentConfig(leaf_points=32))
    assert_rows(groups, [(*row, 1.0) for row in brute_force_groups(rows)])


def test_refinement_recovers_edges_missed_by_seed_trees(spark, monkeypatch):
    original_refine = nn_descent._refine
    edge_counts = []

    def spy_refine(seed_pairs, *args):
        compared_pairs, graph = original_refine(seed_pairs, *args)
        for pairs in (seed_pairs, compared_pairs):
            edge_counts.append(
                pairs.filter("cosine >= 0.93")
                .select("node", "other")
                .distinct()
                .count()
            )
        return compared_pairs, graph

    monkeypatch.setattr(nn_descent, "_refine", spy_refine)
    rows = to_embedding_rows(make_cluster(900, 99, 0, width=5))
    sparse_seed_config = NNDescentConfig(
        leaf_points=8, seed_miss_rate=0.4, attempts=1, min_recall=0
    )
    groups = embedding_groups(vectors(spark, rows), sparse_seed_config).collect()
    true_degrees = {key: degree for key, degree, *_ in brute_force_groups(rows)}
    assert edge_counts[0] < 0.85 * sum(true_degrees.values()) and edge_counts[
        1
    ] > 0.98 * sum(true_degrees.values())
    assert all(row.n_links <= true_degrees[row.vec_id] for row in groups)
    recall = np.mean(
        [
            row.n_links / true_degrees[row.vec_id]
            for row in groups
            if true_degrees[row.vec_id]
        ]
    )
    assert groups[0].audited_recall == pytest.approx(recall)


def test_failed_recall_audit_extends_search_and_warns(spark):
    df = vectors(
        spark,
        to_embedding_rows(
            np.vstack([make_cluster(2, 0.25, n, width=64) for n in range(400)])
        ),
    )
    recalls = []
    for attempts in (1, 2):
        low_recall_config = NNDescentConfig(
            neighbours=1, leaf_points=2, seed_miss_rate=0.9, attempts=attempts
        )
        with pytest.warns(UserWarning, match="audit"):
            recalls.append(
                embedding_groups(df, low_recall_config).first().audited_recall
            )
    assert recalls[0] < recalls[1]


def test_handles_invalid_vectors_label_scoping_and_threshold_boundary(spark):
    def make_unit_vector(cosine: float) -> list[float]:
        return [cosine, math.sqrt(1 - cosine**2)]

    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (20, make_unit_vector(1), None),
        (21, make_unit_vector(1), None),
        (22, make_unit_vector(1), 2),
        (23, [1.0, 0.0, 0.0], 1),
    ]
    rows += [(24, make_unit_vector(1), 3), (25, make_unit_vector(0.93 - 1e-12), 3)]
    connected_rows = [
        (31, [1e300, 0.0], 1),
        (30, [1e-300, 0.0], 1),
        (32, make_unit_vector(0.93 + 1e-12), 1),
    ]
    df = vectors(
        spark,
        [
            *rows,
            *connected_rows,
            connected_rows[0],
            (30, None, 1),
            (None, make_unit_vector(1), 1),
        ],
    )
    groups = embedding_groups(
        df.selectExpr("*", "1 AS node", "2 AS scope", "3 AS kept")
    )
    expected = [(key, 0, key, True) for key, *_ in rows]
    expected += [(key, 2, 30, key == 30) for key, *_ in connected_rows]
    assert_rows(groups.drop("audited_recall"), expected)
