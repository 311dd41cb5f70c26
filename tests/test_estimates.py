"""Approximate and randomized results stay within their documented error bounds."""

from collections import defaultdict

import numpy as np
import pytest

from tests import brute_force, made_up
from tests.brute_force import predict, rmse
from tests.compare import assert_rows, collect_rows
from yearling.operators import evaluation, profile, uncertainty
from yearling.queries import observations, run_logs, stored_models
from yearling.queries.inputs import load_serving_models, usable_songs


def assert_quantile(estimate: float, values: np.ndarray, quantile: float) -> None:
    assert estimate in values
    assert np.sum(values < estimate) <= (quantile + 0.001) * len(values) + 1
    assert np.sum(values <= estimate) >= (quantile - 0.001) * len(values) - 1


def test_feature_quantiles(spark, tables):
    x = brute_force.load_valid_songs(tables, "wide_points", 90).x
    rows = sorted(observations.approx_feature_quantiles(spark, tables).collect())
    percents = 1, 5, 25, 50, 75, 95, 99
    assert [row[:2] for row in rows] == [
        (pos, p) for pos in range(90) for p in percents
    ]
    for pos, percent, n_rows, estimate in rows:
        assert n_rows == len(x)
        assert_quantile(estimate, x[:, pos], percent / 100)
    assert all(
        a.estimate <= b.estimate for a, b in zip(rows, rows[1:]) if a.pos == b.pos
    )


def test_feature_quantiles_stay_within_rank_error_on_large_input(spark):
    features = "array(exp(randn(1) * 3), double(id), floor(rand(2) * 50)) AS features"
    points = spark.range(0, 300_000, 1, 9).selectExpr(features)
    x = np.array(collect_rows(points))[:, 0]
    rows = profile.feature_quantiles(points).collect()
    for pos, percent, _, estimate in rows:
        assert_quantile(estimate, x[:, pos], percent / 100)
    assert any(
        abs(row.estimate - 3_000 * row.percent) > 1 for row in rows if row.pos == 1
    )


@pytest.fixture
def long_run(tmp_path) -> str:
    errors = np.random.default_rng(0).standard_cauchy(150_000).tolist()
    pairs = [
        (n, 1, n % 110_000, 1950.0, 1950 + error, None)
        for n, error in enumerate(errors)
    ]
    return made_up.write_tables(tmp_path, {"scored_pairs": pairs}, files=4)


@pytest.mark.parametrize("data", ["medium_tables", "odd_tables", "long_run"])
def test_error_quantiles(spark, request, data):
    tables = request.getfixturevalue(data)
    runs = defaultdict(dict)
    for pair in brute_force.read_rows(tables, "scored_pairs"):
        if brute_force.all_finite(pair["label"], pair["prediction"]):
            runs[pair["run_id"]][pair["score_id"]] = pair
    rows = run_logs.approx_error_quantiles(spark, tables).collect()
    assert sorted(row.run_id for row in rows) == sorted(runs)
    for row in rows:
        pairs = runs[row.run_id].values()
        errors = np.array([abs(pair["prediction"] - pair["label"]) for pair in pairs])
        n_songs = len({pair["song_id"] for pair in pairs} - {None})
        assert row.n_pairs == len(errors) and abs(row.n_songs - n_songs) <= max(
            3, 0.05 * n_songs
        )
        for quantile, estimate in (0.5, row.p50), (0.9, row.p90), (0.99, row.p99):
            assert_quantile(estimate, errors, quantile)


def test_model_screen_is_exact_when_sample_covers_all_rows(spark, tables):
    songs = brute_force.load_valid_songs(tables)
    expected = [
        (
            model["model_id"],
            len(songs),
            len(songs),
            rmse(predict(model, songs.x) - songs.labels),
        )
        for model in brute_force.load_valid_models(tables)
    ]
    assert_rows(stored_models.sampled_model_screen(spark, tables), expected)


def test_model_screen_sample_is_deterministic(spark, medium_tables):
    songs = usable_songs(spark, medium_tables)
    models = load_serving_models(spark, medium_tables)
    exact = {
        row.model_id: row.rmse
        for row in stored_models.rmse(spark, medium_tables).collect()
    }
    rows = collect_rows(
        evaluation.sampled_model_screen(songs, models, sample_rows=9000)
    )
    for model_id, n_rows, n_sampled, estimate in rows:
        assert (n_rows, n_sampled) == (songs.count(), 9000)
        assert 0 < abs(estimate / exact[model_id] - 1) < 0.03
    assert_rows(
        evaluation.sampled_model_screen(songs.repartition(5), models, 9000), rows
    )


@pytest.mark.parametrize("data", ["small_tables", "medium_tables", "odd_tables"])
def test_bootstrap_matches_normal_approximation(spark, request, data):
    folder = request.getfixturevalue(data)
    test = brute_force.load_valid_songs(folder)["test"]
    serving = {
        m["model_id"]: m for m in brute_force.load_valid_models(folder) if m["serving"]
    }
    rows = stored_models.bootstrap_rmse_interval(spark, folder).collect()
    assert sorted(row.model_id for row in rows) == sorted(serving)
    for row in rows:
        errors = predict(serving[row.model_id], test.x) - test.labels
        std_error = np.std(errors**2) / (2 * rmse(errors) * np.sqrt(len(test)))
        assert (row.n_test, row.rmse) == (len(test), pytest.approx(rmse(errors)))
        assert row.rmse_low == pytest.approx(
            row.rmse - 1.96 * std_error, abs=0.75 * std_error
        )
        assert row.rmse_high == pytest.approx(
            row.rmse + 1.96 * std_error, abs=0.75 * std_error
        )


def test_bootstrap_is_independent_of_partitioning(spark, odd_tables, many_pieces):
    songs = usable_songs(spark, odd_tables)
    models = load_serving_models(spark, odd_tables)
    expected = collect_rows(
        uncertainty.bootstrap_rmse_interval(songs.coalesce(1), models)
    )
    assert_rows(
        uncertainty.bootstrap_rmse_interval(songs.repartition(7), models), expected
    )
