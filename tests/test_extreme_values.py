"""Exact fits stay numerically stable when one training song has huge but finite features."""

import itertools

import numpy as np
import pytest

from tests import brute_force, exact, made_up
from tests.brute_force import rmse, add_intercept, with_products
from tests.compare import assert_rows, collect_rows
from tests.exact import to_decimals
from tests.test_experiments import principal_components
from tests.test_training import extract_coefficients
from yearling.functions.errors import TIE_DECIMALS
from yearling.operators import experiments
from yearling.operators.influence import PENALTIES
from yearling.queries import fits, tuning
from yearling.queries.inputs import usable_songs

EXTREME_SONG = 10**9


@pytest.fixture(scope="module", params=[9_999.0, 999_999.0, 999_999_999.0])
def folder(request, tmp_path_factory) -> str:
    assert brute_force.assign_split(EXTREME_SONG) == "train"
    songs = [
        (n, n % 9 if n % 3 else 1, *song) for n, song in enumerate(made_up.songs(400))
    ]
    wide_songs = [(n, *song) for n, song in enumerate(made_up.songs(200, 90))]
    songs.insert(50, (EXTREME_SONG, 1, 1990.0, [request.param] * 12))
    wide_songs.insert(0, (EXTREME_SONG, 1990.0, [request.param] * 90))
    tables = {"song_points": songs, "wide_points": wide_songs}
    return made_up.write_tables(tmp_path_factory.mktemp("extreme"), tables, files=3)


@pytest.fixture(autouse=True)
def many_digits():
    with exact.high_precision_context():
        yield


@pytest.fixture
def songs(folder):
    return brute_force.load_valid_songs(folder)


def problem(songs, expand=lambda x: x) -> tuple[np.ndarray, np.ndarray]:
    return to_decimals(add_intercept(expand(songs.x))), to_decimals(songs.y)


def folded_products(x: np.ndarray) -> np.ndarray:
    """Append unique products; under ridge, one term scaled by sqrt(2) replaces a symmetric pair."""
    i, j = np.triu_indices(x.shape[1])
    return np.hstack([x, x[:, i] * x[:, j] * np.where(i < j, np.sqrt(2), 1)])


def test_penalty_path_and_learning_curve(spark, folder, songs):
    (a, y), (a_val, y_val) = (
        problem(songs[split], folded_products) for split in ("train", "val")
    )
    theta = exact.solve_ridge(a, y, 1e-5 * len(y))
    errors = exact.rmse(a @ theta - y), exact.rmse(a_val @ theta - y_val)
    path = sorted(collect_rows(tuning.ridge_penalty_path(spark, folder)))
    assert_rows(path[:1], [(1, 1e-5, float((theta @ theta).sqrt()), *errors)])
    assert all(
        curr[2] <= prev[2] and curr[3] >= prev[3]
        for prev, curr in itertools.pairwise(path)
    )
    full_sample_df = tuning.learning_curve(spark, folder).filter("percent = 100")
    assert_rows(full_sample_df, [(100, len(y), *errors)])


def test_forward_selection(spark, folder, songs):
    (a, y), (a_val, y_val) = (
        problem(songs[split], with_products) for split in ("train", "val")
    )
    terms, expected = [*range(12), 156], []

    def evaluate(pair: tuple[int, int]) -> tuple[float, float]:
        cols = [*terms, 12 + 12 * pair[0] + pair[1]]
        theta = exact.solve_ridge(a[:, cols], y)
        return exact.rmse(a[:, cols] @ theta - y), exact.rmse(
            a_val[:, cols] @ theta - y_val
        )

    candidates = list(itertools.combinations_with_replacement(range(12), 2))
    for step in (1, 2):
        best = min(candidates, key=lambda pair: round(evaluate(pair)[0], TIE_DECIMALS))
        expected.append((step, *best, *evaluate(best)))
        terms.append(12 + 12 * best[0] + best[1])
        candidates.remove(best)
    assert_rows(
        experiments.forward_select_interactions(usable_songs(spark, folder), 2),
        expected,
    )


def test_least_squares(spark, folder, songs):
    (a, y), (a_val, y_val) = problem(songs["train"]), problem(songs["val"])
    theta = exact.solve_ridge(a, y)
    inverse = exact.solve(a.T @ a, to_decimals(np.eye(13)))
    variance = exact.rmse(a @ theta - y) ** 2 * len(y) / (len(y) - 13)
    std_errors = np.sqrt(variance * np.diag(inverse).astype(float))
    val_rmse = exact.rmse(a_val @ theta - y_val)
    expected = [
        (pos, float(theta[pos]), std_errors[pos], val_rmse) for pos in range(13)
    ]
    assert_rows(fits.fit_least_squares(spark, folder), expected)


def left_out(a: np.ndarray, y: np.ndarray, penalty: float) -> tuple[np.ndarray, ...]:
    inverse = exact.solve(
        a.T @ a + to_decimals(np.diag([penalty] * 12 + [0])), to_decimals(np.eye(13))
    )
    residuals = a @ (inverse @ (y @ a)) - y
    leverages = (a @ inverse * a).sum(axis=1)
    return residuals, leverages, residuals / (1 - leverages)


def test_leave_one_out_error_and_cooks_distance(spark, folder, songs):
    a, y = problem(songs["train"])
    expected = [
        (p, len(y), *map(exact.rmse, left_out(a, y, p)[::2])) for p in PENALTIES
    ]
    assert_rows(tuning.leave_one_out_penalty(spark, folder), expected)

    residuals, leverages, loo_errors = left_out(a, y, 0.0)
    distances = loo_errors**2 * leverages * (len(y) - 13) / (13 * residuals @ residuals)
    expected = sorted(zip(distances.astype(float), songs["train"].ids))[-100:]
    assert expected[-1][1] == EXTREME_SONG
    assert_rows(
        fits.influential_songs(spark, folder).select("cooks_distance", "song_id"),
        expected,
    )


def test_decade_balanced_fit(spark, folder, songs):
    (a, y), (a_val, y_val) = problem(songs["train"]), problem(songs["val"])
    decades = songs["train"].labels.clip(1920, 2010) // 10
    scale = to_decimals([np.sum(decades == decade) ** -0.5 for decade in decades])
    errors = a_val @ exact.solve_ridge(a * scale[:, None], y * scale) - y_val
    decades = songs["val"].labels // 10
    expected = [
        (int(10 * decade), exact.rmse(errors[decades == decade]))
        for decade in set(decades)
    ]
    balanced = fits.fit_decade_balanced(spark, folder).filter("balanced")
    assert_rows(balanced.select("decade", "rmse"), expected)


def test_per_artist_fit_and_artist_offsets(spark, folder, songs):
    artist_songs = songs[songs.artists == 1]
    a = problem(artist_songs)[0]
    years = to_decimals(artist_songs.labels)
    theta = exact.solve_ridge(a, years, [0.1] * 12 + [0])
    *weights, intercept = theta.astype(float).tolist()
    expected = 1, len(artist_songs), weights, intercept, exact.rmse(a @ theta - years)
    assert_rows(fits.fit_per_artist(spark, folder).filter("artist_id = 1"), [expected])

    artist_ids = np.unique(songs["train"].artists)
    a = np.hstack(
        [problem(songs)[0], to_decimals(songs.artists[:, None] == artist_ids)]
    )
    y = to_decimals(songs.y)
    is_train = songs.splits == "train"
    errors = (
        a
        @ exact.solve_ridge(
            a[is_train], y[is_train], [0.1] * 12 + [0] + [5] * len(artist_ids)
        )
        - y
    )
    expected = [
        (split, exact.rmse(errors[songs.splits == split]))
        for split in set(songs.splits)
    ]
    assert_rows(
        fits.fit_artist_offsets(spark, folder).select("split", "rmse"), expected
    )


def test_lasso(spark, folder):
    a, y = problem(brute_force.load_valid_songs(folder, "wide_points", 90)["train"])
    theta, details = extract_coefficients(fits.fit_lasso(spark, folder))
    active = theta != 0
    l1_grad = to_decimals(0.1 * len(y) * np.append(np.sign(theta[:-1]), 0))
    optimum = exact.solve(
        a[:, active].T @ a[:, active], y @ a[:, active] - l1_grad[active]
    )
    residuals = a[:, active] @ optimum - y
    np.testing.assert_allclose(theta[active], optimum.astype(float), rtol=1e-6)
    assert np.abs(residuals @ a[:, ~active] / len(y)).max() <= 0.1
    objective = exact.rmse(residuals) ** 2 / 2 + float(l1_grad[active] @ optimum) / len(
        y
    )
    assert details["objective"] == pytest.approx(objective)


def test_robust_fit(spark, folder, songs):
    a, y = problem(songs["train"])
    theta, details = extract_coefficients(fits.fit_robust(spark, folder))
    residuals = (a @ to_decimals(theta) - y).astype(float)
    is_inlier = np.abs(residuals) <= 10
    outlier_grad = to_decimals(10 * np.sign(residuals[~is_inlier])) @ a[~is_inlier]
    optimum = exact.solve(
        a[is_inlier].T @ a[is_inlier], y[is_inlier] @ a[is_inlier] - outlier_grad
    )
    np.testing.assert_allclose(theta, optimum.astype(float), atol=1e-3)
    losses = np.where(is_inlier, residuals**2 / 2, 10 * np.abs(residuals) - 50)
    assert details["objective"] == pytest.approx(losses.mean())


def test_principal_components(spark, folder):
    expected = principal_components(
        brute_force.load_valid_songs(folder, "wide_points", 90)
    )
    assert len(expected) == 5
    assert_rows(tuning.principal_component_regression(spark, folder), expected, 1e-5)


def test_neural_network_outperforms_linear_model(spark, folder, songs):
    (a, y), (a_test, y_test) = problem(songs["train"]), problem(songs["test"])
    errors = [
        pred - label
        for _, label, pred in collect_rows(fits.nonlinear_year_model(spark, folder))
    ]
    assert rmse(errors) <= 0.95 * exact.rmse(a_test @ exact.solve_ridge(a, y) - y_test)
