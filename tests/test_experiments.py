"""Compare experiments that have no SQL equivalent with NumPy reference implementations."""

import itertools

import numpy as np
import pytest

from tests import brute_force, made_up
from tests.brute_force import solve_ridge, rmse, add_intercept, with_products
from tests.compare import assert_rows
from yearling.queries import tuning


def fit_reference_model(train, val, reg):
    a = add_intercept(with_products(train.x))
    theta = solve_ridge(a, train.y, np.full(157, reg * len(train)))
    return (
        theta,
        rmse(a @ theta - train.y),
        rmse(add_intercept(with_products(val.x)) @ theta - val.y),
    )


def test_max_stable_step_size(spark, tables):
    x = brute_force.load_valid_songs(tables)["train"].x
    expected = []
    for name, a in ("raw", add_intercept(x)), (
        "interactions",
        add_intercept(with_products(x)),
    ):
        curvature = np.linalg.norm(a, 2) ** 2 / len(a)
        expected.append((name, a.shape[1], curvature, 2 / curvature))
    assert_rows(tuning.max_stable_step_size(spark, tables), expected)


def test_learning_curve(spark, tables):
    songs = brute_force.load_valid_songs(tables)
    expected = []
    hash_fractions = np.array(
        [brute_force.hash_fraction(song_id) for song_id in songs.ids]
    )
    for percent in (1, 2, 5, 10, 25, 50, 100):
        sample = songs[hash_fractions < 0.008 * percent]
        expected.append(
            (percent, len(sample), *fit_reference_model(sample, songs["val"], 1e-5)[1:])
        )
    assert_rows(tuning.learning_curve(spark, tables), expected)


def test_ridge_penalty_path(spark, tables):
    songs = brute_force.load_valid_songs(tables)
    expected = []
    for cell, reg in enumerate((1e-5, 1e-4, 1e-3, 1e-2, 1e-1, 1.0), 1):
        theta, *errors = fit_reference_model(songs["train"], songs["val"], reg)
        expected.append((cell, reg, np.linalg.norm(theta), *errors))
    assert_rows(tuning.ridge_penalty_path(spark, tables), expected)


def forward_selection(songs) -> list[tuple]:
    train = songs["train"]
    val = songs["val"]
    selected = []
    steps = []

    def evaluate(pairs):
        a_train, a_val = (
            add_intercept(
                np.column_stack(
                    [split.x, *(split.x[:, i] * split.x[:, j] for i, j in pairs)]
                )
            )
            for split in (train, val)
        )
        theta = np.linalg.lstsq(a_train, train.labels, rcond=1e-10)[0]
        return rmse(a_train @ theta - train.labels), rmse(a_val @ theta - val.labels)

    for step in range(1, 11):
        all_pairs = itertools.combinations_with_replacement(range(12), 2)
        candidates = (pair for pair in all_pairs if pair not in selected)
        selected.append(
            min(candidates, key=lambda pair: round(evaluate([*selected, pair])[0], 9))
        )
        steps.append((step, *selected[-1], *evaluate(selected)))
    return steps


@pytest.mark.parametrize("data", ["small_tables", "odd_tables"])
def test_forward_selection(spark, request, data):
    folder = request.getfixturevalue(data)
    expected = forward_selection(brute_force.load_valid_songs(folder))
    assert_rows(tuning.forward_select_interactions(spark, folder), expected)


@pytest.mark.parametrize(
    "songs",
    [
        made_up.songs(22),
        [(year, [*x[:10], x[0], 0.5]) for year, x in made_up.songs(200)],
    ],
    ids=["fewer rows than terms", "copied and constant features"],
)
def test_forward_selection_uses_minimum_norm_solution_when_rank_deficient(
    spark, tmp_path, songs
):
    rows = [(song_id, None, *song) for song_id, song in enumerate(songs)]
    folder = made_up.write_tables(tmp_path, {"song_points": rows})
    expected = forward_selection(brute_force.load_valid_songs(folder))
    assert_rows(tuning.forward_select_interactions(spark, folder), expected, 1e-6)


def principal_components(songs) -> list[tuple]:
    train = songs["train"]
    val = songs["val"]
    rows = []
    mean = train.x.mean(axis=0)
    _, singular_values, components = np.linalg.svd(train.x - mean, full_matrices=False)
    for k in (2, 5, 12, 25, 50):
        if k <= np.linalg.matrix_rank(train.x - mean):
            a, a_val = (
                add_intercept((split.x - mean) @ components[:k].T)
                for split in (train, val)
            )
            theta = np.linalg.lstsq(a, train.labels)[0]
            variance_ratio = (
                np.square(singular_values[:k]).sum() / np.square(singular_values).sum()
            )
            rows.append(
                (
                    k,
                    variance_ratio,
                    rmse(a @ theta - train.labels),
                    rmse(a_val @ theta - val.labels),
                )
            )
    return rows


def test_principal_component_regression(spark, tables):
    expected = principal_components(
        brute_force.load_valid_songs(tables, "wide_points", 90)
    )
    assert_rows(tuning.principal_component_regression(spark, tables), expected)


def test_component_count_is_limited_by_matrix_rank(spark, tmp_path):
    rows = [(song_id, *song) for song_id, song in enumerate(made_up.songs(22, 90))]
    folder = made_up.write_tables(tmp_path, {"wide_points": rows})
    expected = principal_components(
        brute_force.load_valid_songs(folder, "wide_points", 90)
    )
    assert [row[0] for row in expected] == [2, 5, 12]
    assert_rows(tuning.principal_component_regression(spark, folder), expected)
