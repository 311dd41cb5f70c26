"""Tune ridge hyperparameters on the validation split. All trials in a search share one scan."""

import itertools
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from yearling.functions.errors import TIE_DECIMALS
from yearling.functions.splits import SEED
from yearling.models import (
    INITIAL_RIDGE_SETTINGS,
    LOW_REG_SETTINGS,
    MODEL_COLUMNS,
    NULL_MODEL,
    SETTINGS_COLUMNS,
    TOLERANCE,
    RidgeSettings,
)
from yearling.operators.summaries import SplitMoments
from yearling.operators.training import Trial, run_trial_on_splits
from yearling.sources.frames import create_small_df

# Hyperparameter values used in the study, in evaluation order.
CHALLENGER_REGS = (1e-10, 1e-5, 1.0)
SWEEP_STEPS = (1e-5, 10.0)
SWEEP_ITERATIONS = (500, 5)
GRID_STEPS = (1e-5, 1e-2, 1e-1, 1.0, 3.0)
GRID_ITERATIONS = (500, 5, 150)
GRID_REGS = (1e-10, 1e-5, 1e-2, 1e-1, 1.0)

TRIAL_SCHEMA = (
    f"cell int, {SETTINGS_COLUMNS}, iterations_run int, val_rmse double, diverged boolean,"
    f" is_best boolean, model_id bigint, {MODEL_COLUMNS}"
)
FINAL_SCHEMA = (
    f"{SETTINGS_COLUMNS}, val_rmse double, test_rmse double, baseline_rmse double,"
    f" model_id bigint, {MODEL_COLUMNS}"
)


def build_param_grid(
    step_sizes: Sequence[float],
    iterations: Sequence[int],
    regs: Sequence[float],
    tol: float = TOLERANCE,
) -> list[RidgeSettings]:
    """Return all parameter combinations, varying step size slowest and regularization fastest."""
    return [
        RidgeSettings(*params, tol)
        for params in itertools.product(step_sizes, iterations, regs)
    ]


FULL_GRID = tuple(build_param_grid(GRID_STEPS, GRID_ITERATIONS, GRID_REGS))


def compared_error(trial: Trial) -> float:
    """Return the rounded validation RMSE used to rank trials, or infinity if missing or NaN."""
    if trial.val_rmse is None or math.isnan(trial.val_rmse):
        return math.inf
    return round(trial.val_rmse, TIE_DECIMALS)


def select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the lowest validation RMSE, choosing the first in a tie."""
    return min(trials, key=compared_error)


def run_trials(splits: SplitMoments, cells: Sequence[RidgeSettings]) -> list[Trial]:
    """Run one trial per grid cell, or none if the training or validation split is empty."""
    return (
        [run_trial_on_splits(splits, settings) for settings in cells]
        if splits.can_validate
        else []
    )


def run_penalty_trials(
    splits: SplitMoments,
    regs: Sequence[float] = CHALLENGER_REGS,
    incumbent: RidgeSettings = INITIAL_RIDGE_SETTINGS,
) -> list[Trial]:
    """Evaluate `incumbent`, then the same settings with each regularization strength in `regs`."""
    return run_trials(
        splits, [incumbent, *(incumbent._replace(reg=reg) for reg in regs)]
    )


def run_sweep_trials(
    splits: SplitMoments,
    step_sizes: Sequence[float] = SWEEP_STEPS,
    iterations: Sequence[int] = SWEEP_ITERATIONS,
    reg: float | None = None,
    tol: float = TOLERANCE,
) -> list[Trial]:
    """Evaluate each pair of step size and iteration count, tuning `reg` first if it is not given."""
    if reg is None and splits.can_validate:
        incumbent = INITIAL_RIDGE_SETTINGS._replace(tol=tol)
        reg = select_best_trial(
            run_penalty_trials(splits, incumbent=incumbent)
        ).settings.reg
    return run_trials(splits, build_param_grid(step_sizes, iterations, [reg], tol))


def select_final_trial(splits: SplitMoments, trials: Sequence[Trial]) -> Trial:
    """Return the best interaction trial if it outperforms the initial ridge model.

    Otherwise, fall back to the untuned interaction model. The initial and fallback models both
    use the same convergence tolerance as the trials.
    """
    best_trial = select_best_trial(trials)
    initial_settings, fallback_settings = (
        s._replace(tol=best_trial.settings.tol)
        for s in (INITIAL_RIDGE_SETTINGS, LOW_REG_SETTINGS)
    )
    if compared_error(best_trial) < compared_error(
        run_trial_on_splits(splits.without_products(), initial_settings)
    ):
        return best_trial
    return run_trial_on_splits(splits, fallback_settings)


def build_trial_table(
    spark: SparkSession, trials: Sequence[Trial], first_cell: int = 1
) -> DataFrame:
    """Build a model table with one row per trial, numbered by `cell`, including diverged trials."""
    best_trial = select_best_trial(trials) if trials else None
    rows = (
        (
            cell_id,
            *trial.settings[:3],
            trial.iterations_run,
            trial.val_rmse,
            trial.model is None,
            trial is best_trial and trial.val_rmse is not None,
            cell_id,
            *(trial.model or NULL_MODEL),
        )
        for cell_id, trial in enumerate(trials, first_cell)
    )
    return create_small_df(spark, rows, TRIAL_SCHEMA)


def build_final_table(
    spark: SparkSession, splits: SplitMoments, trial: Trial | None
) -> DataFrame:
    """Build a table with the selected model, its test RMSE and the baseline's test RMSE.

    The table is empty if there is no trial or no test split.
    """
    rows = []
    if trial and splits.test:
        test_rmses = splits.test.rmse(trial.model), splits.test.rmse(
            splits.train.mean_model()
        )
        rows.append(
            (
                *trial.settings[:3],
                trial.val_rmse,
                *test_rmses,
                0,
                *(trial.model or NULL_MODEL),
            )
        )
    return create_small_df(spark, rows, FINAL_SCHEMA)


def search_reg(
    points: DataFrame,
    regs: Sequence[float] = CHALLENGER_REGS,
    incumbent: RidgeSettings = INITIAL_RIDGE_SETTINGS,
) -> DataFrame:
    """Compare regularization strengths against the `incumbent` settings, reported as cell 0."""
    trials = run_penalty_trials(SplitMoments.of(points), regs, incumbent)
    return build_trial_table(points.sparkSession, trials, first_cell=0)


def sweep_step_iters(
    points: DataFrame,
    step_sizes: Sequence[float] = SWEEP_STEPS,
    iterations: Sequence[int] = SWEEP_ITERATIONS,
    reg: float | None = None,
) -> DataFrame:
    """Run a parameter sweep over step sizes and iteration counts."""
    trials = run_sweep_trials(SplitMoments.of(points), step_sizes, iterations, reg)
    return build_trial_table(points.sparkSession, trials)


def search_full_grid(
    points: DataFrame, cells: Sequence[RidgeSettings] = FULL_GRID
) -> DataFrame:
    """Run a grid search using the features and their interaction terms."""
    trials = run_trials(SplitMoments.of(points, interactions=True), cells)
    return build_trial_table(points.sparkSession, trials)


def refit_and_test(
    points: DataFrame, cells: Sequence[RidgeSettings] = FULL_GRID
) -> DataFrame:
    """Select a model on the validation split and evaluate it on the test split.

    Gradient descent is deterministic, so the selected model needs no refit on the training split.
    """
    splits = SplitMoments.of(points, interactions=True)
    trials = run_trials(splits, cells)
    return build_final_table(
        points.sparkSession,
        splits,
        select_final_trial(splits, trials) if trials else None,
    )


def adaptive_search(
    points: DataFrame,
    budget: int = 8_000,
    n_candidates: int = 81,
    step_range: tuple[float, float] = (1e-2, 10.0),
    iteration_range: tuple[int, int] = (20, 1_000),
    reg_range: tuple[float, float] = (1e-10, 1.0),
    interactions: bool = True,
    seed: int = SEED,
) -> DataFrame:
    """Run successive halving over settings sampled log-uniformly from the given ranges.

    `budget` caps the total number of gradient descent iterations. It is divided equally among
    the rungs, then among each rung's remaining candidates. Only the top third advance to the next
    rung. The result has each candidate's trial from its last `rung` and its total `iterations_spent`.
    """
    n_rungs = max(1, round(math.log(n_candidates, 3)))
    if budget < n_rungs * n_candidates:
        raise ValueError(
            f"{n_candidates} candidates need a budget of {n_rungs * n_candidates} or more"
        )
    splits = SplitMoments.of(points, interactions)
    log_lows, log_highs = np.log([step_range, iteration_range, reg_range]).T
    samples = np.exp(
        np.random.default_rng(seed).uniform(log_lows, log_highs, (n_candidates, 3))
    ).tolist()
    candidates = [
        RidgeSettings(step, round(max_iter), reg) for step, max_iter, reg in samples
    ]
    active_ids = list(range(n_candidates)) if splits.can_validate else []
    trials = {}
    last_rung = {}
    iterations_spent = dict.fromkeys(active_ids, 0)
    for rung in range(1, n_rungs + 1):
        for model_id in active_ids:
            iteration_limit = min(
                candidates[model_id].max_iter, budget // (n_rungs * len(active_ids))
            )
            trials[model_id] = run_trial_on_splits(
                splits, candidates[model_id]._replace(max_iter=iteration_limit)
            )
            last_rung[model_id] = rung
            iterations_spent[model_id] += (
                trials[model_id].iterations_run or iteration_limit
            )
        ranked_ids = sorted(
            active_ids, key=lambda model_id: compared_error(trials[model_id])
        )
        active_ids = [
            model_id
            for model_id in ranked_ids[: math.ceil(len(active_ids) / 3)]
            if trials[model_id].model
        ]
    rows = (
        (
            model_id,
            *candidates[model_id][:3],
            last_rung[model_id],
            iterations_spent[model_id],
            trial.iterations_run,
            trial.val_rmse,
            trial.model is None,
            model_id in active_ids[:1],
            *(trial.model or NULL_MODEL),
        )
        for model_id, trial in trials.items()
    )
    schema = (
        f"model_id bigint, {SETTINGS_COLUMNS}, rung int, iterations_spent int, iterations_run int,"
        f" val_rmse double, diverged boolean, is_best boolean, {MODEL_COLUMNS}"
    )
    return create_small_df(points.sparkSession, rows, schema)
