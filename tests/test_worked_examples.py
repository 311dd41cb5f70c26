"""Test cases small enough to verify by hand."""

import math

import pytest
from pyspark.errors import PySparkException

from tests.compare import assert_rows, collect_rows
from yearling.models import MODEL_COLUMNS
from yearling.operators import evaluation, prepare, profile, scoring, training
from yearling.operators.parsing import parse_labeled_records
from yearling.sources.frames import create_small_df


def points(spark, *rows):
    return create_small_df(spark, rows, "label double, features array<double>")


def model(spark, weights, intercept=0.0, offset=0.0):
    row = 1, weights, intercept, offset
    return create_small_df(spark, [row], f"model_id bigint, {MODEL_COLUMNS}")


def pairs(spark, *rows):
    return create_small_df(spark, rows, "label double, prediction double")


def test_squared_error(spark):
    errors_df = evaluation.squared_error(pairs(spark, (3, 1), (1, 3), (1, math.inf)))
    assert [row.squared_error for row in errors_df.collect()] == [4, 4, None]


def test_rmse_divides_by_n(spark):
    assert_rows(
        evaluation.rmse(pairs(spark, (3, 1), (1, 2), (2, 2))), [(3, math.sqrt(5 / 3))]
    )


def test_rmse_of_empty_input_is_null(spark):
    assert collect_rows(evaluation.rmse(pairs(spark))) == [(0, None)]


@pytest.mark.parametrize(
    "weights, label, features, gradient",
    [
        ([1, 1, 1], 2, [3, 1, 4], [18, 6, 24]),
        ([0.24, 1.2, -1.4], 3, [-1.4, 4.2, 2.1], [1.7304, -5.1912, -2.5956]),
    ],
)
def test_gradient_omits_factor_of_two(spark, weights, label, features, gradient):
    songs = points(spark, (label, features), (label, features))
    model_df = model(spark, weights, 9.0)
    assert scoring.gradient_terms(songs, model_df, 3).first().gradient == pytest.approx(
        gradient
    )
    expected_sums = [(1, pos, 2.0 * value) for pos, value in enumerate(gradient)]
    assert_rows(scoring.gradient_sum(songs, model_df, 3), expected_sums)


def test_linear_prediction_ignores_the_intercept(spark):
    songs = points(spark, (2, [1, 0.5]), (1.5, [0.5, 0.5]))
    scored_df = scoring.predict_linear(songs, model(spark, [1, 1.5], intercept=9.0), 2)
    assert collect_rows(scored_df.select("label", "prediction")) == [
        (2, 1.75),
        (1.5, 1.25),
    ]


def test_model_prediction_is_a_calendar_year(spark):
    model_df = model(spark, [1, 10, 1, 2, 3, 0], intercept=0.5, offset=1900.0)
    assert (
        scoring.predict_model(points(spark, (0, [2, 3])), model_df, 2)
        .first()
        .prediction
        == 1966.5
    )


@pytest.mark.parametrize("known_width", [True, False])
@pytest.mark.parametrize(
    "features, expanded",
    [([2, 3], [2, 3, 4, 6, 6, 9]), ([1, 2, 3], [1, 2, 3, 1, 2, 3, 2, 4, 6, 3, 6, 9])],
)
def test_interaction_terms_are_appended_in_order(
    spark, features, expanded, known_width
):
    num_features = len(features) if known_width else None
    result = prepare.two_way_interactions(points(spark, (1, features)), num_features)
    assert collect_rows(result) == [(1, expanded)]


def test_labels_are_compared_as_numbers(spark):
    lines = create_small_df(spark, [("1000,1",), ("999,2",)], "line_text string")
    records = parse_labeled_records(lines)
    assert collect_rows(profile.label_range(records)) == [(999, 1000)]
    shifted_df = prepare.shift_labels(records.select("label", "features"))
    assert_rows(shifted_df, [(1.0, [1.0], 999.0, 1000.0), (0.0, [2.0], 999.0, 1000.0)])


def test_most_common_width_picks_smaller_on_tie_and_ignores_empty_arrays(spark):
    feature_arrays = [[], [], [], None, [1, 2, 3], [1, 2, 3], [1, None], [1, 2]]
    assert (
        profile.most_common_width(points(spark, *((0, x) for x in feature_arrays))) == 2
    )


@pytest.mark.parametrize("row", [(1, [1]), (1, [1, None]), (1, None), (None, [1, 2])])
def test_training_raises_on_invalid_rows(spark, row):
    songs = (
        points(spark, (1, [1, 2]), row).coalesce(1).selectExpr("*", "'train' AS split")
    )
    with pytest.raises(PySparkException, match="usable_points"):
        training.fit_ridge_gd(songs, width=2)


@pytest.mark.parametrize("features", [[1], [1, 2, 3], None])
def test_scoring_raises_on_wrong_feature_count(spark, features):
    with pytest.raises(PySparkException, match="expected 2 features"):
        scoring.predict_model(
            points(spark, (1, features)), model(spark, [1, 1]), 2
        ).collect()
