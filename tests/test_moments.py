import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests import brute_force, made_up
from yearling.models import LinearModel
from yearling.operators.summaries import moments_by, moments_by_groupings
from yearling.solvers.moments import EMPTY_MOMENTS, Moments
from yearling.sources.frames import create_small_df

ROWS = np.random.default_rng(0).normal([0, 5, -3, 1990], [1, 2, 0.1, 12], (200, 4))


def moments_of(rows: np.ndarray) -> Moments:
    return Moments.of(rows.T.copy())


def assert_moments_match(moments: Moments, rows: np.ndarray) -> None:
    assert moments.n == len(rows)
    np.testing.assert_allclose(moments.mean, rows.mean(axis=0), rtol=1e-12)
    np.testing.assert_allclose(
        moments.scatter, np.cov(rows.T, bias=True) * len(rows), atol=1e-8
    )


def test_moments_add_and_subtract():
    assert_moments_match(
        sum(map(moments_of, np.split(ROWS, [1, 50])), EMPTY_MOMENTS), ROWS
    )
    assert_moments_match(moments_of(ROWS) - moments_of(ROWS[:70]), ROWS[70:])
    assert not moments_of(ROWS) - moments_of(ROWS)


def test_weights_are_equivalent_to_repeated_rows():
    weights = np.arange(200) % 3 + 1
    assert_moments_match(
        Moments.of(ROWS.T.copy(), weights.astype(float)), ROWS.repeat(weights, axis=0)
    )


def test_moments_serialization_round_trip():
    assert_moments_match(
        Moments.from_vector(moments_of(ROWS).to_vector().tolist()), ROWS
    )
    assert not Moments.from_vector(EMPTY_MOMENTS.to_vector())


def test_large_means_do_not_lose_precision():
    shifted_rows = ROWS + 1e9
    pooled = moments_of(shifted_rows[:90]) + moments_of(shifted_rows[90:])
    np.testing.assert_allclose(
        np.diag(pooled.scatter), ROWS.var(axis=0) * 200, rtol=1e-5
    )


def test_constant_column_has_exactly_zero_scatter():
    rows = np.column_stack([np.full(200, 0.1), ROWS])
    assert not (moments_of(rows[:7]) + moments_of(rows[7:])).scatter[0].any()


def test_rmse_from_moments_matches_rmse_from_residuals():
    model = LinearModel(np.array([2.0, -1.0]), 3.0, 1980.0)
    residuals = ROWS[:, :2] @ model.weights + 1983 - ROWS[:, -1]
    assert moments_of(ROWS).rmse(model) == pytest.approx(
        brute_force.rmse(residuals), rel=1e-12
    )


def test_perfect_fit_has_zero_rmse():
    weights = np.array([3.0, 0.5, -7.0])
    rows = np.column_stack([ROWS[:, :3], ROWS[:, :3] @ weights + 1950])
    assert moments_of(rows).rmse(LinearModel(weights, 1950.0)) < 1e-11


def test_overflow_in_unused_feature_does_not_affect_rmse():
    moments = moments_of(ROWS * [1e200, 1, 1, 1])
    assert moments.rmse(moments.mean_model()) == pytest.approx(ROWS[:, -1].std())
    assert moments.rmse(LinearModel(np.ones(3))) == np.inf


def test_training_on_empty_input_raises():
    with pytest.raises(ValueError, match="without rows"):
        EMPTY_MOMENTS.normal_equations(0.0)


@pytest.fixture
def songs(spark, many_pieces):
    rows = made_up.songs(700, width=3)
    rows_with_ids = [(song_id, *row) for song_id, row in enumerate(rows)]
    df = create_small_df(
        spark, rows_with_ids, "id int, label double, features array<double>"
    )
    return df, np.array([[*features, year] for year, features in rows])


@pytest.mark.parametrize("partitions", [1, 40])
def test_grouped_moments_include_all_ordered_interactions(songs, partitions):
    df, rows = songs
    groups = moments_by(df.repartition(partitions), col("id") % 2, interactions=True)
    terms = np.column_stack([brute_force.with_products(rows[:, :-1]), rows[:, -1]])
    for key in (0, 1):
        assert_moments_match(groups[key], terms[key::2])
        assert groups[key].min_label == rows[key::2, -1].min()


def test_single_scan_aggregates_multiple_groupings(songs):
    df, rows = songs
    by_remainder, head = moments_by_groupings(
        df, [col("id") % 3, when(col("id") < 300, 0)]
    )
    assert sorted(by_remainder) == [0, 1, 2] and list(head) == [0]
    assert_moments_match(by_remainder[2], rows[2::3])
    assert_moments_match(head[0], rows[:300])
