import math

import numpy as np
import pytest

from tests import brute_force, made_up
from tests.brute_force import rmse, add_intercept, with_products
from yearling.models import LOW_REG_SETTINGS, RidgeSettings
from yearling.operators import selection
from yearling.operators.training import Trial
from yearling.plans import supplied_search
from yearling.plans.supplied_search import ResumableSearch
from yearling.queries.inputs import usable_songs
from yearling.sources.tables import read_table


@pytest.mark.parametrize(
    "errors, winner",
    [
        ([2.0, 1.0, 1.0], 1),
        ([1.0 + 1e-12, 1.0], 0),
        ([math.nan, math.inf, None, 9e9], 3),
    ],
)
def test_selects_first_trial_with_lowest_finite_rmse(errors, winner):
    trials = [Trial(RidgeSettings(), val_rmse=error) for error in errors]
    assert selection.select_best_trial(trials) is trials[winner]


def test_falls_back_to_untuned_model_if_no_candidate_beats_plain_ridge(
    spark, odd_tables
):
    underfit_grid = [RidgeSettings(1e-5, 5, 1.0)]
    final_model = selection.refit_and_test(
        usable_songs(spark, odd_tables), underfit_grid
    ).first()
    assert (
        final_model.step,
        final_model.max_iter,
        final_model.reg,
    ) == LOW_REG_SETTINGS[:3]


def test_adaptive_search_approaches_grid_search_rmse_within_budget(spark, tables):
    songs = usable_songs(spark, tables)
    candidates = selection.adaptive_search(songs, budget=8000).collect()
    (best,) = [row for row in candidates if row.is_best]
    assert sum(row.iterations_spent for row in candidates) <= 8000
    assert [sum(row.rung >= rung for row in candidates) for rung in (1, 2, 3, 4)] == [
        81,
        27,
        9,
        3,
    ]
    grid_best = selection.search_full_grid(songs).filter("is_best").first()
    assert best.val_rmse <= 1.02 * grid_best.val_rmse

    splits = brute_force.load_valid_songs(tables)
    train, val = splits["train"], splits["val"]
    design = add_intercept(with_products(train.x))
    theta, _ = brute_force.ridge_gradient_descent(
        design, train.y, best.step, best.iterations_run, best.reg
    )
    np.testing.assert_allclose([*best.weights, best.intercept], theta, atol=1e-3)
    expected_rmse = rmse(add_intercept(with_products(val.x)) @ theta - val.y)
    assert best.val_rmse == pytest.approx(expected_rmse, rel=1e-4)


def test_adaptive_search_rejects_budget_too_small_for_all_candidates(spark, odd_tables):
    with pytest.raises(ValueError, match="budget"):
        selection.adaptive_search(usable_songs(spark, odd_tables), budget=100)


def test_interrupted_search_resumes_without_refitting(
    spark, odd_tables, tmp_path, monkeypatch
):
    songs = usable_songs(spark, odd_tables)
    grid_df = read_table(spark, odd_tables, "search_cells")
    search = ResumableSearch(spark, str(tmp_path))
    original_fit = supplied_search.fit_cells
    ids_by_batch = []

    def interrupt_second_batch(batch_df, splits):
        ids_by_batch.append([row.cell_id for row in batch_df.collect()])
        if len(ids_by_batch) == 2:
            raise KeyboardInterrupt
        return original_fit(batch_df, splits)

    monkeypatch.setattr(supplied_search, "fit_cells", interrupt_second_batch)
    with pytest.raises(KeyboardInterrupt):
        search.run(songs, grid_df, cells_per_commit=3)
    assert (
        sorted(row.cell_id for row in search.finished().collect())
        == sorted(ids_by_batch[0])
        != []
    )

    unreadable_df = songs.filter("raise_error('scanned again') IS NULL")
    results = search.run(unreadable_df, grid_df, cells_per_commit=3).collect()
    valid_ids = sorted(row.cell_id for row in results if row.status != "invalid")
    assert len(results) == len(made_up.search_cells())
    assert sorted(ids_by_batch[0] + sum(ids_by_batch[2:], [])) == valid_ids
    assert sorted(row.cell_id for row in search.finished().collect()) == valid_ids
    assert search.finished().filter("status = 'ok' AND weights IS NULL").isEmpty()


def test_changed_hyperparameters_trigger_refit(spark, odd_tables, tmp_path):
    songs = usable_songs(spark, odd_tables)
    search = ResumableSearch(spark, str(tmp_path))
    params_df = read_table(spark, odd_tables, "search_cells").filter("cell_id = 100")
    (before,) = search.run(songs, params_df).collect()
    (after,) = search.run(
        songs, params_df.withColumn("reg", params_df.reg * 100)
    ).collect()
    assert after.val_rmse > before.val_rmse
