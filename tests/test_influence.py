"""Compare closed forms with leave-one-out refits, and balanced fits with weighted least squares."""

import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import solve_ridge, rmse, add_intercept
from tests.compare import assert_rows
from yearling.operators.influence import PENALTIES
from yearling.queries import fits, tuning


@pytest.fixture(scope="module")
def train(odd_tables):
    return brute_force.load_valid_songs(odd_tables)["train"]


def leave_one_out_fits(train, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    a = add_intercept(train.x)
    penalties = np.append(np.full(12, penalty), 0)
    loo_thetas = [
        solve_ridge(np.delete(a, row, axis=0), np.delete(train.y, row), penalties)
        for row in range(len(train))
    ]
    return solve_ridge(a, train.y, penalties), np.array(loo_thetas)


def test_leave_one_out_error(spark, odd_tables, train):
    a, expected = add_intercept(train.x), []
    for penalty in PENALTIES:
        theta, loo_thetas = leave_one_out_fits(train, penalty)
        errors = rmse(a @ theta - train.y), rmse((a * loo_thetas).sum(axis=1) - train.y)
        expected.append((penalty, len(train), *errors))
    assert_rows(tuning.leave_one_out_penalty(spark, odd_tables), expected)


def test_cooks_distance(spark, odd_tables, train):
    a, (theta, loo_thetas) = add_intercept(train.x), leave_one_out_fits(train, 0.0)
    variance = np.square(a @ theta - train.y).sum() / (len(train) - 13)
    distances = np.square((loo_thetas - theta) @ a.T).sum(axis=1) / (13 * variance)
    rows = fits.influential_songs(spark, odd_tables).collect()
    assert [row.cooks_distance for row in rows] == pytest.approx(
        sorted(distances)[::-1][:100]
    )
    for row in rows:
        (index,) = np.flatnonzero(train.ids == row.song_id)
        assert row.cooks_distance == pytest.approx(distances[index])
        assert row.residual == pytest.approx(a[index] @ theta - train.y[index])


def test_balanced_fit_weights_decades_equally(spark, tables):
    songs = brute_force.load_valid_songs(tables)
    train = songs["train"]
    val = songs["val"]
    expected = []
    decades = train.labels.clip(1920, 2010) // 10
    balanced_weights = np.array([1 / np.sum(decades == decade) for decade in decades])
    for balanced, weights in (False, np.ones(len(train))), (True, balanced_weights):
        scale = np.sqrt(weights)
        theta = np.linalg.lstsq(
            add_intercept(train.x) * scale[:, np.newaxis], train.y * scale
        )[0]
        for decade in np.unique(val.labels // 10):
            decade_songs = val[val.labels // 10 == decade]
            e = add_intercept(decade_songs.x) @ theta - decade_songs.y
            expected.append(
                (balanced, int(10 * decade), len(e), e.mean(), abs(e).mean(), rmse(e))
            )
    assert_rows(fits.fit_decade_balanced(spark, tables), expected)
