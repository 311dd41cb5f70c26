"""Fit linear models on the training split.

Each fit takes valid points with a `split` column and returns a single-row model table, or an empty
one if there are no training rows or gradient descent diverges. Features are never rescaled. Labels
are shifted by the minimum label across all splits, unless a `label_offset` column or argument
indicates that they are already shifted. Models predict calendar years in either case.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_append, col, lit, posexplode, xxhash64

from yearling.functions.dates import clamped_decade
from yearling.functions.labels import calendar_year, with_label_offset
from yearling.functions.splits import SEED
from yearling.models import (
    INITIAL_RIDGE_SETTINGS,
    LOW_REG_SETTINGS,
    MODEL_COLUMNS,
    NUM_FEATURES,
    LinearModel,
    RidgeSettings,
    count_terms,
)
from yearling.operators.batches import group_indices_by_key, random_uint16
from yearling.operators.blocks import cached_blocks
from yearling.operators.multipass import (
    fit_huber_multipass,
    fit_ridge_multipass,
    compute_block_rmse,
)
from yearling.operators.scoring import filter_valid_models
from yearling.operators.summaries import (
    SplitMoments,
    get_label_offset,
    moments_by,
    moments_by_membership,
    total_moments,
)
from yearling.solvers.descent import (
    PLAIN_ITERATIONS,
    fixed_descent,
    run_ridge_descent,
    init_ridge_coefficients,
)
from yearling.solvers.factor import Factor
from yearling.solvers.moments import Moments
from yearling.solvers.optimum import lasso, solve_least_squares, compute_standard_errors
from yearling.sources.frames import flat_map_rows, create_small_df

# Moment matrices grow quadratically with the term count. Above this limit, use a multi-pass fit.
MAX_MOMENT_TERMS = 512
HUBER_THRESHOLD_YEARS = 10.0


class Trial(NamedTuple):
    """Result of one ridge training run. All fields except `settings` are None if it diverged."""

    settings: RidgeSettings
    model: LinearModel | None = None
    iterations_run: int | None = None
    val_rmse: float | None = None


def run_ridge_trial(
    train: Moments, val: Moments, settings: RidgeSettings, label_offset: float
) -> Trial:
    """Fit a ridge model on `train` with gradient descent and evaluate it on `val`."""
    result = run_ridge_descent(*train.normal_equations(label_offset), settings)
    if result.diverged:
        return Trial(settings)
    model = LinearModel.from_theta(result.theta, label_offset)
    return Trial(settings, model, result.iterations, val.rmse(model))


def run_trial_on_splits(splits: SplitMoments, settings: RidgeSettings) -> Trial:
    return run_ridge_trial(splits.train, splits.val, settings, splits.label_offset)


def run_plain_descent(
    splits: SplitMoments, iterations: int = PLAIN_ITERATIONS
) -> list[LinearModel]:
    """Run gradient descent from zero weights and return every iterate as a model.

    Uses no intercept, regularization or early stopping.
    """
    offset = splits.label_offset
    equations = splits.train.normal_equations(offset, intercept=False)
    weight_history = fixed_descent(
        [equations] * iterations, np.zeros(splits.train.n_terms)
    )
    return [LinearModel(weights, 0.0, offset) for weights in weight_history]


def build_model_table(
    spark: SparkSession, fits: Sequence[tuple], extra_schema: str
) -> DataFrame:
    """Build a model table from (model, *extras) tuples; `extra_schema` is the DDL for the extras."""
    rows = (
        (model_id, *model, *extras) for model_id, (model, *extras) in enumerate(fits)
    )
    return create_small_df(
        spark, rows, f"model_id bigint, {MODEL_COLUMNS}, {extra_schema}"
    )


def explode_coefficients(models: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each model into rows of `pos`, `coefficient` and `extra_cols`, intercept last."""
    theta = array_append("weights", col("intercept"))
    return models.select(posexplode(theta).alias("pos", "coefficient"), *extra_cols)


def fit_plain_gd(
    points: DataFrame,
    iterations: int = PLAIN_ITERATIONS,
    label_offset: float | None = None,
) -> DataFrame:
    """Fit a model with plain gradient descent and report its `val_rmse`."""
    splits = SplitMoments.of(with_label_offset(points, label_offset))
    models = run_plain_descent(splits, iterations)[-1:] if splits.train else []
    fits = [(model, splits.val.rmse(model)) for model in models]
    return build_model_table(points.sparkSession, fits, "val_rmse double")


def training_curve(
    points: DataFrame,
    iterations: int = PLAIN_ITERATIONS,
    label_offset: float | None = None,
) -> DataFrame:
    """Return the training `rmse` before each `iteration` of plain gradient descent."""
    splits = SplitMoments.of(with_label_offset(points, label_offset))
    return build_training_curve_table(points.sparkSession, splits, iterations)


def build_training_curve_table(
    spark: SparkSession, splits: SplitMoments, iterations: int
) -> DataFrame:
    models = run_plain_descent(splits, iterations)[:-1] if splits.train else []
    rmse_rows = enumerate(map(splits.train.rmse, models), 1)
    return create_small_df(spark, rmse_rows, "iteration int, rmse double")


def fit_ridge_gd(
    points: DataFrame,
    settings: RidgeSettings = INITIAL_RIDGE_SETTINGS,
    width: int = NUM_FEATURES,
    interactions: bool = False,
    max_moment_terms: int = MAX_MOMENT_TERMS,
    label_offset: float | None = None,
) -> DataFrame:
    """Fit a ridge model with an intercept by gradient descent; report `iterations_run` and `val_rmse`."""
    points = with_label_offset(points, label_offset)
    trial = Trial(settings)
    if count_terms(width, interactions) <= max_moment_terms:
        splits = SplitMoments.of(points, interactions)
        if splits.train:
            trial = run_trial_on_splits(splits, settings)
    else:
        trial = _run_wide_trial(points, settings, width, interactions)
    fits = [(trial.model, trial.iterations_run, trial.val_rmse)] if trial.model else []
    return build_model_table(
        points.sparkSession, fits, "iterations_run int, val_rmse double"
    )


def _run_wide_trial(
    points: DataFrame, settings: RidgeSettings, width: int, interactions: bool
) -> Trial:
    with cached_blocks(points, width) as blocks:
        if "train" not in blocks.n_rows:
            return Trial(settings)
        result = fit_ridge_multipass(blocks, settings, interactions)
        if result.diverged:
            return Trial(settings)
        model = LinearModel.from_theta(result.theta, blocks.label_offset)
        return Trial(
            settings,
            model,
            result.iterations,
            compute_block_rmse(blocks, "val", model.theta),
        )


def fit_interaction_model(
    points: DataFrame,
    settings: RidgeSettings = LOW_REG_SETTINGS,
    width: int = NUM_FEATURES,
    label_offset: float | None = None,
) -> DataFrame:
    """Fit a ridge model with all ordered interaction terms, without materializing them."""
    return fit_ridge_gd(
        points, settings, width, interactions=True, label_offset=label_offset
    )


def fit_minibatch_ridge(
    points: DataFrame,
    iterations: int = 150,
    share: float = 0.1,
    reg: float = 0.1,
    seed: int = SEED,
    label_offset: float | None = None,
) -> DataFrame:
    """Fit a ridge model with mini-batch SGD, resampling at each step, and report `n_train`.

    Each song is sampled with probability `share`, using a hash of the seed, song ID and step.
    Sampling does not depend on the model, so one scan computes the moments of all mini-batches.
    A step with an empty mini-batch applies only the regularization update.
    """

    def assign_minibatches(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        for is_train, row_indices in group_indices_by_key(batch[0]):
            yield 0, is_train, row_indices
            if is_train:
                sample_masks = (
                    random_uint16(batch[1].to_numpy()[row_indices], iterations).T
                    < share * 2**16
                )
                yield from (
                    (1, t, row_indices[mask])
                    for t, mask in enumerate(sample_masks)
                    if mask.any()
                )

    keys = (col("split") == "train").cast("int"), xxhash64(lit(seed), "song_id")
    groups = moments_by_membership(
        with_label_offset(points, label_offset), keys, assign_minibatches
    )
    train = groups[0][1]
    offset = get_label_offset(groups[0])
    fits = []
    if train:
        initial_theta = init_ridge_coefficients(train.n_terms)
        zero_equations = np.zeros((len(initial_theta), len(initial_theta))), np.zeros(
            len(initial_theta)
        )
        batches = (groups[1][t] for t in range(iterations))
        batch_equations = [
            batch.normal_equations(offset) if batch else zero_equations
            for batch in batches
        ]
        model = LinearModel.from_theta(
            fixed_descent(batch_equations, initial_theta, reg)[-1], offset
        )
        fits.append((model, train.n_rows))
    return build_model_table(points.sparkSession, fits, "n_train bigint")


def fit_least_squares(
    points: DataFrame, label_offset: float | None = None
) -> DataFrame:
    """Fit ordinary least squares and report `std_errors` and `val_rmse`.

    The result is empty if the solution is not unique.
    """
    splits = SplitMoments.of(with_label_offset(points, label_offset), kind=Factor)
    fits = []
    if splits.train:
        fit = solve_least_squares(splits.train, splits.label_offset)
        std_errors = compute_standard_errors(splits.train, fit)
        if std_errors is not None:
            fits.append((fit.model, std_errors, splits.val.rmse(fit.model)))
    return build_model_table(
        points.sparkSession, fits, "std_errors array<double>, val_rmse double"
    )


def fit_decade_balanced(
    points: DataFrame, label_offset: float | None = None
) -> DataFrame:
    """Fit two least-squares models: model 0 weights songs equally, model 1 weights decades equally.

    Recent songs far outnumber old ones, so model 0 greatly overestimates the year of old songs.
    """
    train_df = with_label_offset(points, label_offset).filter(col("split") == "train")
    decade_summaries = moments_by(
        train_df, clamped_decade(calendar_year(train_df)), kind=Factor
    ).values()
    balanced_summaries = (
        summary.weighted(1 / summary.n) for summary in decade_summaries
    )
    summaries = {
        "by song": sum(decade_summaries, Factor.empty()),
        "by decade": sum(balanced_summaries, Factor.empty()),
    }
    fits = [
        (solve_least_squares(summary).model, name)
        for name, summary in summaries.items()
        if summary
    ]
    return build_model_table(points.sparkSession, fits, "model_name string")


def fit_lasso(
    points: DataFrame, penalty: float = 0.1, label_offset: float | None = None
) -> DataFrame:
    """Fit a lasso model and report its `objective`, MSE / 2 + penalty * sum(abs(weights))."""
    splits = SplitMoments.of(with_label_offset(points, label_offset), kind=Factor)
    fits = []
    if splits.train:
        model, rmse, _ = lasso(splits.train, penalty, splits.label_offset)
        fits.append((model, rmse**2 / 2 + penalty * abs(model.weights).sum()))
    return build_model_table(points.sparkSession, fits, "objective double")


def fit_robust(
    points: DataFrame,
    threshold: float = HUBER_THRESHOLD_YEARS,
    width: int = NUM_FEATURES,
    label_offset: float | None = None,
) -> DataFrame:
    """Fit a model robust to mislabelled years and report its mean Huber loss as `objective`.

    The loss is quadratic for residuals up to `threshold` years and linear beyond that.
    """
    points = with_label_offset(points, label_offset)
    fits = []
    if train := total_moments(points.filter(col("split") == "train"), kind=Factor):
        with cached_blocks(points, width) as blocks:
            initial_fit = solve_least_squares(train, blocks.label_offset)
            theta, loss = fit_huber_multipass(blocks, initial_fit, threshold)
            fits.append((LinearModel.from_theta(theta, blocks.label_offset), loss))
    return build_model_table(points.sparkSession, fits, "objective double")


def warm_start_refit(
    points: DataFrame,
    models: DataFrame,
    iterations: int = PLAIN_ITERATIONS,
    reg: float = LOW_REG_SETTINGS.reg,
    width: int = NUM_FEATURES,
) -> DataFrame:
    """Resume gradient descent from each valid model on all points; report RMSE before and after."""
    moments = total_moments(points, interactions=True)

    def refit(row: dict) -> Iterator[tuple]:
        if moments:
            initial_model = LinearModel.from_row(row)
            equations = moments.select(
                range(len(initial_model.weights))
            ).normal_equations(initial_model.label_offset)
            theta = fixed_descent([equations] * iterations, initial_model.theta, reg)[
                -1
            ]
            updated_model = LinearModel.from_theta(theta, initial_model.label_offset)
            yield row["model_id"], *updated_model, moments.rmse(
                initial_model
            ), moments.rmse(updated_model)

    schema = f"model_id bigint, {MODEL_COLUMNS}, rmse_before double, rmse_after double"
    return flat_map_rows(filter_valid_models(models, width), refit, schema)
