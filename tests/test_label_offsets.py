"""Label offsets are applied only once, and models still predict calendar years."""

import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import rmse, add_intercept
from tests.compare import assert_rows, collect_rows
from yearling.operators import artists, evaluation, influence, selection, training
from yearling.operators.prepare import head_rows, shift_labels, slice_features
from yearling.queries.inputs import load_stored_models, usable_songs


@pytest.mark.parametrize(
    "fit",
    [
        artists.fit_per_artist,
        influence.influential_songs,
        selection.refit_and_test,
        training.fit_decade_balanced,
        training.fit_lasso,
        training.fit_least_squares,
        training.fit_minibatch_ridge,
        training.fit_plain_gd,
        training.fit_robust,
    ],
)
def test_fit_is_invariant_to_label_shift(spark, odd_tables, fit):
    songs = usable_songs(spark, odd_tables)
    assert_rows(fit(shift_labels(songs)), collect_rows(fit(songs)))


@pytest.mark.parametrize(
    "judge", [evaluation.model_leaderboard, evaluation.error_by_decade]
)
def test_evaluation_is_invariant_to_label_shift(spark, odd_tables, judge):
    songs = usable_songs(spark, odd_tables)
    models = load_stored_models(spark, odd_tables)
    assert_rows(judge(shift_labels(songs), models), collect_rows(judge(songs, models)))


@pytest.mark.parametrize("max_moment_terms", [0, 512])
def test_fit_accepts_explicit_label_offset(spark, odd_tables, max_moment_terms):
    songs = usable_songs(spark, odd_tables)
    train = brute_force.load_valid_songs(odd_tables)["train"]
    shifted = songs.withColumn("label", songs.label - 1950)
    fitted = training.fit_ridge_gd(
        shifted, max_moment_terms=max_moment_terms, label_offset=1950
    )
    model = fitted.first()
    theta, _ = brute_force.ridge_gradient_descent(
        add_intercept(train.x), train.labels - 1950, 1, 500, 0.1
    )
    np.testing.assert_allclose([*model.weights, model.intercept], theta, rtol=1e-7)
    assert model.label_offset == 1950


def test_training_curve_on_shifted_subset_preserves_label_offset(spark, odd_tables):
    subset_df = head_rows(shift_labels(usable_songs(spark, odd_tables)), 10).filter(
        "split = 'train'"
    )
    train = brute_force.load_valid_songs(odd_tables)["train"]
    subset = train[np.argsort(train.ids)[:10]]
    weights, expected = np.zeros(3), []
    for t in range(1, 6):
        errors = subset.x[:, :3] @ weights - subset.y
        expected.append((t, rmse(errors)))
        weights -= errors @ subset.x[:, :3] / (10 * np.sqrt(t))
    assert subset.y.min() > 0
    assert_rows(training.training_curve(slice_features(subset_df, 3), 5), expected)
