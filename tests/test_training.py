"""Check individual model fits against reference computations on the full dataset."""

import numpy as np
import pytest
from pyspark.mllib.regression import LabeledPoint, LinearRegressionWithSGD

from tests import brute_force, made_up
from tests.brute_force import rmse, add_intercept, with_products
from tests.compare import assert_rows, collect_rows
from yearling.models import RidgeSettings
from yearling.operators import evaluation, training
from yearling.operators.batches import random_uint16
from yearling.queries import fits
from yearling.queries.inputs import usable_songs
from yearling.solvers.descent import descend_by_products, init_ridge_coefficients
from yearling.sources.frames import create_small_df


def extract_coefficients(df) -> tuple[np.ndarray, dict]:
    rows = sorted(df.collect())
    return np.array([row.coefficient for row in rows]), rows[0].asDict()


def make_training_df(spark, songs):
    df = create_small_df(spark, songs, "label double, features array<double>")
    return df.selectExpr("*", "'train' AS split")


@pytest.mark.filterwarnings("ignore:Deprecated in 2.0.0:FutureWarning")
@pytest.mark.parametrize(
    "cell", [(1, 500, 0.1), (1, 500, 1.0), (1e-5, 500, 1e-5), (10, 5, 0.0)]
)
def test_ridge_gd_matches_mllib_sgd(spark, cell):
    songs = made_up.songs(200)
    offset, (step, iterations, reg) = min(songs)[0], cell
    train_rdd = spark.sparkContext.parallelize(
        [LabeledPoint(y - offset, x) for y, x in songs], 1
    )
    expected = LinearRegressionWithSGD.train(
        train_rdd, iterations, step, regParam=reg, regType="l2", intercept=True
    )
    model = training.fit_ridge_gd(
        make_training_df(spark, songs), RidgeSettings(*cell)
    ).first()
    np.testing.assert_allclose(model.weights, expected.weights, rtol=1e-9)
    assert model.intercept == pytest.approx(expected.intercept, rel=1e-9)


@pytest.mark.parametrize("interactions", [False, True])
@pytest.mark.parametrize("partitions", [2, 40])
def test_multi_pass_fit_matches_moment_based_fit(
    spark, odd_tables, interactions, partitions
):
    songs = usable_songs(spark, odd_tables)
    settings = RidgeSettings(2.0, 300, 1e-4)
    expected = training.fit_ridge_gd(songs, settings, interactions=interactions)
    actual = training.fit_ridge_gd(
        songs.repartition(partitions),
        settings,
        interactions=interactions,
        max_moment_terms=0,
    )
    assert_rows(actual, collect_rows(expected))


@pytest.mark.parametrize("rows", [1, 3, 400])
@pytest.mark.parametrize(
    "cell",
    [
        (1, 500, 1e-10),
        (1, 500, 0, 0),
        (3, 500, 1),
        (1e-5, 500, 0),
        (1, 1, 0),
        (10, 5, 0),
        (90, 99, 0),
    ],
)
def test_matrix_free_descent_matches_reference_in_few_scans(cell, rows):
    rng = np.random.default_rng(0)
    design = add_intercept(rng.normal(0, 0.1, (rows, 150)))
    y = rng.uniform(0, 89, rows)
    theta0, scans = init_ridge_coefficients(150), []

    def gram_matvec(vector):
        scans.append(vector)
        return design @ vector @ design / rows

    result = descend_by_products(
        gram_matvec, (design @ theta0 - y) @ design / rows, theta0, RidgeSettings(*cell)
    )
    theta, iterations = brute_force.ridge_gradient_descent(design, y, *cell)
    assert (result.diverged, result.iterations) == (theta is None, iterations)
    assert len(scans) < min(iterations, 16)
    if theta is not None:
        np.testing.assert_allclose(
            result.theta, theta, atol=1e-9 * np.linalg.norm(theta)
        )


def test_fitted_model_val_rmse_matches_holdout_evaluation(spark, odd_tables):
    songs = usable_songs(spark, odd_tables)
    model = training.fit_interaction_model(songs)
    val_rmse = (
        evaluation.evaluate_holdout(songs, model).filter("split = 'val'").first().rmse
    )
    assert val_rmse == pytest.approx(model.first().val_rmse)


@pytest.mark.parametrize("max_moment_terms", [0, 512])
@pytest.mark.parametrize("size", [1e4, 1e200])
def test_diverged_fit_returns_no_model(spark, size, max_moment_terms):
    songs = make_training_df(spark, [*made_up.songs(20), (1990.0, [size] * 12)])
    assert training.fit_ridge_gd(songs, max_moment_terms=max_moment_terms).isEmpty()


def test_wide_interactions(spark, tables):
    splits = brute_force.load_valid_songs(tables, "wide_points", 90)
    train, val = splits["train"], splits["val"]
    theta, iterations = brute_force.ridge_gradient_descent(
        add_intercept(with_products(train.x)), train.y, 1, 500, 1e-10
    )
    val_rmse = rmse(add_intercept(with_products(val.x)) @ theta - val.y)
    expected = [
        (pos, value, iterations, val_rmse) for pos, value in enumerate(theta.tolist())
    ]
    assert_rows(fits.fit_wide_interactions(spark, tables), expected)


def test_least_squares(spark, tables):
    splits = brute_force.load_valid_songs(tables)
    design = add_intercept(splits["train"].x)
    val = splits["val"]
    theta, (rss,), *_ = np.linalg.lstsq(design, splits["train"].y)
    std_errors = np.sqrt(
        np.diag(np.linalg.inv(design.T @ design)) * rss / (len(design) - 13)
    )
    val_rmse = rmse(add_intercept(val.x) @ theta - val.y)
    expected = [(pos, theta[pos], std_errors[pos], val_rmse) for pos in range(13)]
    assert_rows(fits.fit_least_squares(spark, tables), expected)


@pytest.mark.parametrize(
    "songs",
    [
        made_up.songs(13),
        [(year, [*x[:-1], 0.3]) for year, x in made_up.songs(99)],
        [(year, [*x[:-1], x[0] - 2 * x[1]]) for year, x in made_up.songs(99)],
    ],
    ids=["too few rows", "constant feature", "dependent feature"],
)
def test_least_squares_returns_no_model_without_a_unique_optimum(spark, songs):
    assert training.fit_least_squares(make_training_df(spark, songs)).isEmpty()


@pytest.mark.parametrize("data", ["small_tables", "medium_tables", "odd_tables"])
def test_lasso_satisfies_kkt_conditions(spark, request, data):
    data_dir = request.getfixturevalue(data)
    train = brute_force.load_valid_songs(data_dir, "wide_points", 90)["train"]
    theta, summary = extract_coefficients(fits.fit_lasso(spark, data_dir))
    weights = theta[:-1]
    residuals = add_intercept(train.x) @ theta - train.y
    gradient = residuals @ train.x / len(train)
    active_mask = weights != 0
    assert 0 < active_mask.sum() < 90 and abs(residuals.mean()) < 1e-9
    np.testing.assert_allclose(
        gradient[active_mask], -0.1 * np.sign(weights[active_mask]), atol=1e-8
    )
    assert np.abs(gradient[~active_mask]).max() <= 0.1 + 1e-8
    objective = rmse(residuals) ** 2 / 2 + 0.1 * abs(weights).sum()
    assert summary["objective"] == pytest.approx(objective)


def assert_huber_optimum(theta, objective, x, y):
    residuals = add_intercept(x) @ theta - y
    losses = np.where(abs(residuals) <= 10, residuals**2 / 2, 10 * abs(residuals) - 50)
    assert objective == pytest.approx(losses.mean(), abs=1e-9)
    assert np.abs(residuals.clip(-10, 10) @ add_intercept(x) / len(x)).max() < 1e-4


def test_robust_fit_converges_to_huber_optimum(spark, tables):
    train = brute_force.load_valid_songs(tables)["train"]
    theta, summary = extract_coefficients(fits.fit_robust(spark, tables))
    assert_huber_optimum(theta, summary["objective"], train.x, train.y)


@pytest.mark.parametrize("count", [1, 8, 60])
def test_robust_fit_handles_small_samples_and_label_outliers(spark, count):
    songs = [
        (y + 1e6 * (n % 4 == 1), x) for n, (y, x) in enumerate(made_up.songs(count))
    ]
    model = training.fit_robust(make_training_df(spark, songs).coalesce(1)).first()
    years, x = (np.array(column) for column in zip(*songs))
    assert_huber_optimum(
        [*model.weights, model.intercept], model.objective, x, years - years.min()
    )


@pytest.mark.parametrize("data", ["small_tables", "odd_tables"])
def test_minibatch_fit_approximates_full_batch_and_is_deterministic(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    train = brute_force.load_valid_songs(data_dir)["train"]
    full_batch_theta, _ = brute_force.ridge_gradient_descent(
        add_intercept(train.x), train.y, 1, 150, 0.1, tol=0
    )
    theta, summary = extract_coefficients(fits.fit_minibatch_ridge(spark, data_dir))
    assert summary["n_train"] == len(train)
    assert (
        0
        < np.linalg.norm(theta - full_batch_theta)
        <= 0.05 * np.linalg.norm(full_batch_theta)
    )
    refitted_model = training.fit_minibatch_ridge(
        usable_songs(spark, data_dir).repartition(5)
    ).first()
    np.testing.assert_allclose(refitted_model.weights, theta[:-1], rtol=1e-10)


@pytest.mark.parametrize("count", [6, 400])
def test_minibatch_fit_matches_row_wise_reference(spark, count):
    songs = make_training_df(spark, made_up.songs(count)).selectExpr(
        "*", "hash(features) song_id"
    )
    rows = songs.selectExpr("label", "features", "xxhash64(42, song_id)").collect()
    years, x, seeds = map(np.array, zip(*rows))
    batch_masks = random_uint16(seeds, 150).T < 0.1 * 2**16
    theta, design, y = (
        init_ridge_coefficients(12),
        add_intercept(x),
        years - years.min(),
    )
    for t, mask in enumerate(batch_masks, 1):
        gradients = [
            (row @ theta - label) * row for row, label in zip(design[mask], y[mask])
        ]
        theta = theta - (
            sum(gradients) / max(len(gradients), 1) + 0.1 * theta
        ) / np.sqrt(t)
    model = training.fit_minibatch_ridge(songs).first()
    np.testing.assert_allclose([*model.weights, model.intercept], theta, rtol=1e-9)
    assert batch_masks.mean() == pytest.approx(0.1, abs=0.03)
    assert (batch_masks[1:] & batch_masks[:-1]).mean() == pytest.approx(0.01, abs=0.007)
