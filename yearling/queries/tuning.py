"""Hyperparameter searches and model robustness experiments."""

from pyspark.sql import DataFrame, SparkSession

from yearling.functions.validity import is_finite
from yearling.operators import artists, experiments, influence, selection
from yearling.operators.feed import deduplicate_messages
from yearling.operators.prepare import scorable_points, usable_points
from yearling.operators.scoring import predict_model
from yearling.plans.supplied_search import ResumableSearch
from yearling.queries.inputs import (
    load_catalogue,
    load_wide_songs,
    load_split,
    usable_songs,
)
from yearling.sources.folders import create_temp_dir
from yearling.sources.tables import read_table

_CELL_RESULT = (
    "cell",
    "step",
    "max_iter",
    "reg",
    "iterations_run",
    "val_rmse",
    "diverged",
)


def search_reg(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the initial ridge penalty with three alternatives on the catalogue."""
    results = selection.search_reg(usable_songs(spark, sf_dir))
    return results.select(
        "cell", "reg", "iterations_run", "val_rmse", "diverged", "is_best"
    )


def sweep_step_iters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sweep two extreme step sizes at high and low iteration limits on the catalogue."""
    return selection.sweep_step_iters(usable_songs(spark, sf_dir)).select(*_CELL_RESULT)


def search_full_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the interaction model's validation RMSE for 75 hyperparameter combinations."""
    return selection.search_full_grid(usable_songs(spark, sf_dir)).select(*_CELL_RESULT)


def refit_and_test(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the best of 75 interaction models against the baseline on the test split."""
    best_model = selection.refit_and_test(usable_songs(spark, sf_dir))
    return best_model.select(
        "step", "max_iter", "reg", "val_rmse", "test_rmse", "baseline_rmse"
    )


def predict_unlabelled_songs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the year of each unlabelled catalogue song with the best of 75 interaction models."""
    best_model = selection.refit_and_test(usable_songs(spark, sf_dir))
    unlabelled = scorable_points(
        load_catalogue(spark, sf_dir).filter(~is_finite("label"))
    )
    return predict_model(unlabelled, best_model).select(
        "song_id", "artist_id", "prediction"
    )


def search_custom_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate user-supplied hyperparameter combinations and flag the best in each search."""
    search = ResumableSearch(spark, create_temp_dir(spark, "search"))
    return search.run(
        usable_songs(spark, sf_dir), read_table(spark, sf_dir, "search_cells")
    )


def adaptive_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search 81 random interaction model configurations, pruning within an iteration budget."""
    candidates = selection.adaptive_search(usable_songs(spark, sf_dir))
    return candidates.drop("weights", "intercept", "label_offset")


def max_stable_step_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the largest step size that avoids divergence, with and without interactions."""
    return experiments.stable_step_limit(usable_songs(spark, sf_dir))


def cross_validate_penalty(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare five ridge penalties using five-fold cross-validation."""
    return experiments.cross_validate_penalty(usable_songs(spark, sf_dir))


def leave_one_out_penalty(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare six penalties for the converged linear model by exact leave-one-out error."""
    return influence.leave_one_out_penalty(load_split("train", spark, sf_dir))


def split_seed_stability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the baseline and ridge validation RMSE for ten split seeds."""
    return experiments.split_seed_stability(usable_songs(spark, sf_dir))


def learning_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the interaction model's errors at increasing training set sizes."""
    return experiments.learning_curve(usable_songs(spark, sf_dir))


def feature_count_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the RMSE of plain gradient descent as features are added one at a time."""
    return experiments.feature_count_curve(usable_songs(spark, sf_dir))


def feature_ablation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each feature's importance by refitting the interaction model without it."""
    return experiments.feature_ablation(usable_songs(spark, sf_dir))


def forward_select_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the ten pairwise interactions that most improve the linear model."""
    return experiments.forward_select_interactions(usable_songs(spark, sf_dir))


def ridge_penalty_path(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the interaction model to convergence at six ridge penalties."""
    return experiments.ridge_penalty_path(usable_songs(spark, sf_dir))


def principal_component_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate how many principal components of the 90 features are needed to predict the year."""
    return experiments.principal_component_regression(load_wide_songs(spark, sf_dir))


def artist_holdout_eval(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the ridge model on held-out artists."""
    return artists.evaluate_artist_holdout(usable_songs(spark, sf_dir))


def backtest_daily_refit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each day of the feed with a model fitted on all earlier days."""
    messages = deduplicate_messages(
        usable_points(read_table(spark, sf_dir, "song_feed"))
    )
    return experiments.backtest_daily_refit(messages)
