"""Experiments that refit a model on many subsets of rows or terms, each from a single scan.

Row subsets are built by summing the moments of disjoint groups, and term subsets by selecting
sub-matrices.
"""

import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from yearling.functions.dates import day_number
from yearling.functions.errors import TIE_DECIMALS
from yearling.functions.splits import (
    SEED,
    SPLIT_WEIGHTS,
    digest_below_fraction,
    digest_to_int,
    key_digest,
    assign_split,
)
from yearling.models import (
    INITIAL_RIDGE_SETTINGS,
    FIRST_YEAR,
    LOW_REG_SETTINGS,
    RidgeSettings,
)
from yearling.operators.selection import GRID_REGS
from yearling.operators.summaries import (
    SplitMoments,
    get_label_offset,
    moments_by,
    moments_by_groupings,
    product_term_index,
)
from yearling.operators.training import (
    run_plain_descent,
    run_ridge_trial,
    run_trial_on_splits,
)
from yearling.solvers.factor import Factor
from yearling.solvers.moments import EMPTY_MOMENTS
from yearling.solvers.optimum import solve_least_squares, solve_ridge
from yearling.sources.frames import create_small_df

LEARNING_PERCENTS = (1, 2, 5, 10, 25, 50, 100)
PATH_REGS = (1e-5, 1e-4, 1e-3, 1e-2, 1e-1, 1.0)
COMPONENT_COUNTS = (2, 5, 12, 25, 50)


def stable_step_limit(points: DataFrame) -> DataFrame:
    """Compute the constant step size above which gradient descent diverges.

    The limit is reported with and without interactions. It equals 2 / `curvature`, where
    `curvature` is the largest eigenvalue of the Gram matrix (the training mean of a * a^T).
    """
    splits = SplitMoments.of(points.filter(col("split") == "train"), interactions=True)
    rows = []
    if splits.train:
        for name, train in ("raw", splits.without_products().train), (
            "interactions",
            splits.train,
        ):
            gram, _ = train.normal_equations(0.0)
            curvature = (
                np.linalg.eigvalsh(gram)[-1] if np.isfinite(gram).all() else np.inf
            )
            rows.append((name, len(gram), curvature, 2 / curvature))
    schema = "feature_set string, n_terms int, curvature double, step_limit double"
    return create_small_df(points.sparkSession, rows, schema)


def cross_validate_penalty(
    points: DataFrame,
    regs: Sequence[float] = GRID_REGS,
    folds: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Run k-fold cross-validation and return the RMSE for each penalty and fold.

    Songs that `random_split` assigns to the test split under this `seed` are excluded.
    """
    hashed = points.withColumn("digest", key_digest("song_id", seed))
    fold_col = when(assign_split("digest") != "test", digest_to_int("digest") % folds)
    groups = moments_by(hashed, fold_col.otherwise(-1))
    offset = get_label_offset(groups)
    nonempty_folds = [fold for fold in range(folds) if groups[fold]]
    rows = []
    for grid_cell, reg in enumerate(regs, 1):
        errors = dict.fromkeys(nonempty_folds)
        for fold in nonempty_folds:
            if train := sum(
                (groups[other] for other in nonempty_folds if other != fold),
                EMPTY_MOMENTS,
            ):
                errors[fold] = run_ridge_trial(
                    train, groups[fold], RidgeSettings(reg=reg), offset
                ).val_rmse
        valid_errors = [error for error in errors.values() if error is not None]
        mean = sum(valid_errors) / len(valid_errors) if valid_errors else None
        rows += [
            (grid_cell, fold, reg, groups[fold].n_rows, errors[fold], mean)
            for fold in nonempty_folds
        ]
    schema = (
        "cell int, fold int, reg double, n_rows bigint, rmse double, mean_rmse double"
    )
    return create_small_df(points.sparkSession, rows, schema)


def split_seed_stability(
    points: DataFrame,
    seeds: Sequence[int] = range(SEED, SEED + 10),
    settings: RidgeSettings = INITIAL_RIDGE_SETTINGS,
) -> DataFrame:
    """Split, fit and validate with each seed to measure sensitivity to the random split."""
    digests = {
        f"digest_{n}": key_digest("song_id", seed) for n, seed in enumerate(seeds)
    }
    per_seed = moments_by_groupings(
        points.withColumns(digests), [assign_split(name) for name in digests]
    )
    rows = []
    for seed, groups in zip(seeds, per_seed):
        splits = SplitMoments.from_groups(groups, interactions=False)
        baseline_rmse = splits.val.rmse(splits.train.mean_model())
        val_rmse = (
            run_trial_on_splits(splits, settings).val_rmse if splits.train else None
        )
        rows.append(
            (seed, splits.train.n_rows, splits.val.n_rows, baseline_rmse, val_rmse)
        )
    schema = (
        "seed int, n_train bigint, n_val bigint, baseline_rmse double, val_rmse double"
    )
    return create_small_df(points.sparkSession, rows, schema)


def learning_curve(
    points: DataFrame,
    percents: Sequence[int] = LEARNING_PERCENTS,
    reg: float = 1e-5,
    seed: int = SEED,
) -> DataFrame:
    """Compute the converged interaction model's errors for nested, growing training subsets.

    The split matches `random_split` under this `seed`. Each subset takes the training rows with
    the lowest hash values.
    """
    split = assign_split("digest")
    percents = sorted(percents)
    bucket = when(split != "train", split)
    for percent in percents:
        bucket = bucket.when(
            digest_below_fraction("digest", SPLIT_WEIGHTS[0] * percent / 100),
            str(percent),
        )
    hashed = points.withColumn("digest", key_digest("song_id", seed))
    groups = moments_by(
        hashed, bucket.otherwise("unused"), interactions=True, kind=Factor
    )
    offset = get_label_offset(groups)
    train = Factor.empty()
    rows = []
    for percent in percents:
        train += groups[str(percent)]
        if train:
            fit = solve_ridge(train, reg, offset)
            rows.append(
                (percent, train.n_rows, fit.rmse, groups["val"].rmse(fit.model))
            )
    schema = "percent int, n_train bigint, train_rmse double, val_rmse double"
    return create_small_df(points.sparkSession, rows, schema)


def backtest_daily_refit(
    messages: DataFrame,
    settings: RidgeSettings = LOW_REG_SETTINGS,
    label_offset: float = FIRST_YEAR,
) -> DataFrame:
    """Backtest nightly retraining by scoring each UTC day with a model fit on all earlier days."""
    daily_moments = moments_by(messages, day_number("sent_at"))
    history, rows = EMPTY_MOMENTS, []
    for day, current in sorted(daily_moments.items()):
        if history:
            error = run_ridge_trial(history, current, settings, label_offset).val_rmse
            rows.append((day, history.n_rows, current.n_rows, error))
        history += current
    schema = "day date, n_train bigint, n_scored bigint, rmse double"
    return create_small_df(messages.sparkSession, rows, schema)


def feature_count_curve(points: DataFrame) -> DataFrame:
    """Compute the errors of plain gradient descent on the first k features, for every k."""
    splits, rows = SplitMoments.of(points), []
    for k in range(1, splits.train.n_terms + 1):
        model = run_plain_descent(splits.select(range(k)))[-1]
        rows.append((k, splits.train.rmse(model), splits.val.rmse(model)))
    schema = "n_features int, train_rmse double, val_rmse double"
    return create_small_df(points.sparkSession, rows, schema)


def feature_ablation(
    points: DataFrame, settings: RidgeSettings = LOW_REG_SETTINGS
) -> DataFrame:
    """Refit the interaction model, dropping each feature and its products in turn.

    A `dropped_pos` of -1 denotes the full model.
    """
    splits = SplitMoments.of(points, interactions=True)
    rows = []
    width = splits.width
    for dropped_pos in range(-1, width) if splits.can_validate else ():
        remaining = [position for position in range(width) if position != dropped_pos]
        terms = [
            *remaining,
            *(product_term_index(width, i, j) for i in remaining for j in remaining),
        ]
        trial = run_trial_on_splits(splits.select(terms), settings)
        rows.append((dropped_pos, trial.iterations_run, trial.val_rmse))
    schema = "dropped_pos int, iterations_run int, val_rmse double"
    return create_small_df(points.sparkSession, rows, schema)


def forward_select_interactions(points: DataFrame, n_products: int = 10) -> DataFrame:
    """Greedily add the product terms that most reduce the least-squares training RMSE."""
    train_val = points.filter(col("split") != "test")
    splits = SplitMoments.of(train_val, interactions=True, kind=Factor)
    rows = []
    width = splits.width
    terms = list(range(width))
    candidates = (
        list(itertools.combinations_with_replacement(terms, 2))
        if splits.can_validate
        else []
    )

    def evaluate_pair(pair: tuple[int, int]) -> tuple[float, float]:
        subset = splits.select([*terms, product_term_index(width, *pair)])
        fit = solve_least_squares(subset.train)
        return fit.rmse, subset.val.rmse(fit.model)

    while candidates and len(rows) < n_products:
        errors = {pair: evaluate_pair(pair) for pair in candidates}
        best = min(candidates, key=lambda pair: round(errors[pair][0], TIE_DECIMALS))
        rows.append((len(rows) + 1, *best, *errors[best]))
        terms.append(product_term_index(width, *best))
        candidates.remove(best)
    schema = "round_no int, pos_i int, pos_j int, train_rmse double, val_rmse double"
    return create_small_df(points.sparkSession, rows, schema)


def ridge_penalty_path(
    points: DataFrame, regs: Sequence[float] = PATH_REGS
) -> DataFrame:
    """Evaluate the converged interaction model at each penalty.

    Training with early stopping does not reach these solutions.
    """
    splits = SplitMoments.of(points, interactions=True, kind=Factor)
    rows = []
    for grid_cell, reg in enumerate(regs if splits.can_validate else (), 1):
        model, error, _ = solve_ridge(splits.train, reg, splits.label_offset)
        rows.append(
            (grid_cell, reg, np.linalg.norm(model.theta), error, splits.val.rmse(model))
        )
    schema = (
        "cell int, reg double, theta_norm double, train_rmse double, val_rmse double"
    )
    return create_small_df(points.sparkSession, rows, schema)


def principal_component_regression(
    points: DataFrame, counts: Sequence[int] = COMPONENT_COUNTS
) -> DataFrame:
    """Fit least squares on the top principal components, for each count up to the data's rank."""
    splits = SplitMoments.of(points.filter(col("split") != "test"), kind=Factor)
    rows = []
    if train := splits.train:
        _, singular_values, components = np.linalg.svd(
            train.centred_terms(), full_matrices=False
        )
        rank = solve_least_squares(train).rank - 1
        for k in (count for count in counts if count <= rank):
            pca_model, error, _ = solve_least_squares(train.along(components[:k].T))
            model = pca_model._replace(weights=pca_model.weights @ components[:k])
            variances = np.square(singular_values / singular_values[0])
            rows.append(
                (
                    k,
                    variances[:k].sum() / variances.sum(),
                    error,
                    splits.val.rmse(model),
                )
            )
    schema = (
        "n_components int, explained_share double, train_rmse double, val_rmse double"
    )
    return create_small_df(points.sparkSession, rows, schema)
