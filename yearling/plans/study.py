"""Year prediction study: read text files, tune a model and evaluate it on the test split.

    baseline -> plain gradient descent -> ridge -> penalty tuning -> step size sweep
             -> interaction model -> grid search (75 combinations) -> test

The files are scanned once. Every stage uses the moments from that scan, so all stages share the
same label offset and splits. The test split is used only for the final report.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, coalesce, lit, zeroifnull

from yearling.functions.splits import SEED, SPLIT_WEIGHTS
from yearling.models import (
    INITIAL_RIDGE_SETTINGS,
    LOW_REG_SETTINGS,
    MODEL_COLUMNS,
    NULL_MODEL,
    SETTINGS_COLUMNS,
    TOLERANCE,
    NUM_FEATURES,
    RidgeSettings,
)
from yearling.operators import selection
from yearling.operators.evaluation import build_baseline_table
from yearling.operators.parsing import REJECTED, classify_lines
from yearling.operators.summaries import SplitMoments, moments_by
from yearling.operators.training import (
    Trial,
    build_training_curve_table,
    run_plain_descent,
    run_trial_on_splits,
)
from yearling.solvers.descent import PLAIN_ITERATIONS
from yearling.sources.frames import create_small_df
from yearling.sources.output import CommitStore
from yearling.sources.text import scan_text_records

log = logging.getLogger(__name__)

STAGE_SCHEMA = (
    f"stage string, {SETTINGS_COLUMNS}, val_rmse double, test_rmse double,"
    f" model_id bigint, {MODEL_COLUMNS}"
)
_TESTED_STAGES = ("baseline", "final")


def report_bad_lines(path: str, n_bad: int, n_lines: int) -> None:
    level = logging.WARNING if n_bad else logging.INFO
    log.log(
        level, "%d of %d lines under %s are bad and were left out", n_bad, n_lines, path
    )


@dataclass(frozen=True)
class StudyPlan:
    """Data split, hyperparameter grid and ridge convergence settings for a study."""

    seed: int = SEED
    split_weights: Sequence[float] = SPLIT_WEIGHTS
    steps: Sequence[float] = selection.GRID_STEPS
    iterations: Sequence[int] = selection.GRID_ITERATIONS
    regs: Sequence[float] = selection.GRID_REGS
    tol: float = TOLERANCE


@dataclass(frozen=True)
class Study:
    """The stages of the study, each fitted lazily on first access."""

    spark: SparkSession
    splits: SplitMoments
    n_bad_lines: int = 0
    plan: StudyPlan = StudyPlan()

    @classmethod
    def from_text(
        cls,
        spark: SparkSession,
        path: str,
        interactions: bool = True,
        width: int = NUM_FEATURES,
        plan: StudyPlan = StudyPlan(),
    ) -> "Study":
        """Build a study from text files.

        `interactions=False` is cheaper and is sufficient for the stages up to the step size sweep.
        """
        lines = classify_lines(
            scan_text_records(spark, path), width, plan.split_weights, plan.seed
        )
        # Aggregate invalid lines as zero-filled rows in a separate group. This counts them
        # without a second scan, and the count stays exact even if tasks are retried.
        zero_filled = lines.select(
            "outcome",
            zeroifnull("label").alias("label"),
            coalesce("features", array_repeat(lit(0.0), width)).alias("features"),
        )
        outcome_moments = moments_by(zero_filled, "outcome", interactions)
        splits = SplitMoments.from_groups(outcome_moments, interactions)
        study = cls(spark, splits, outcome_moments[REJECTED].n_rows, plan)
        report_bad_lines(path, study.n_bad_lines, study.n_lines)
        return study

    @property
    def n_lines(self) -> int:
        return self.n_bad_lines + sum(
            moments.n_rows for moments in self.splits.by_name().values()
        )

    @cached_property
    def _features(self) -> SplitMoments:
        return self.splits.without_products()

    @cached_property
    def _penalties(self) -> list[Trial]:
        initial_settings = INITIAL_RIDGE_SETTINGS._replace(tol=self.plan.tol)
        return selection.run_penalty_trials(self._features, incumbent=initial_settings)

    @cached_property
    def _sweep(self) -> list[Trial]:
        return selection.run_sweep_trials(self._features, tol=self.plan.tol)

    @cached_property
    def _plain(self) -> Trial:
        model = run_plain_descent(self._features)[-1]
        settings = RidgeSettings(1.0, PLAIN_ITERATIONS, None)
        return Trial(settings, model, PLAIN_ITERATIONS, self._features.val.rmse(model))

    @cached_property
    def _final(self) -> Trial | None:
        if not self.splits.interactions:
            raise ValueError(
                "the last stages need a study that was scanned with interactions"
            )
        param_grid = selection.build_param_grid(
            self.plan.steps, self.plan.iterations, self.plan.regs, self.plan.tol
        )
        trials = selection.run_trials(self.splits, param_grid)
        return selection.select_final_trial(self.splits, trials) if trials else None

    @cached_property
    def stages(self) -> dict[str, Trial]:
        """Settings, model and validation RMSE for each stage; empty if any split is empty."""
        if not (self.splits.can_validate and self.splits.test):
            return {}
        mean_model = self._features.train.mean_model(self.splits.label_offset)
        return {
            "baseline": Trial(
                RidgeSettings(None, None, None),
                mean_model,
                0,
                self.splits.val.rmse(mean_model),
            ),
            "plain": self._plain,
            "ridge": self._penalties[0],
            "tuned": selection.select_best_trial(self._penalties),
            "interaction": run_trial_on_splits(
                self.splits, LOW_REG_SETTINGS._replace(tol=self.plan.tol)
            ),
            "final": self._final,
        }

    def baseline(self) -> DataFrame:
        """Return each split's error when always predicting the mean (shifted) training label."""
        offset = self.splits.label_offset
        split_stats = [
            (
                name,
                moments.n_rows,
                moments.mean_label - offset,
                math.sqrt(moments.scatter[-1, -1] / moments.n),
            )
            for name, moments in self.splits.by_name().items()
            if moments
        ]
        return build_baseline_table(self.spark, split_stats)

    def plain_model(self) -> DataFrame:
        """Return the plain gradient descent model as one row, or no rows without training data."""
        return self._stage_table({"plain": self._plain} if self.splits.train else {})

    def training_curve(self) -> DataFrame:
        """Return the training error before each iteration of plain gradient descent."""
        return build_training_curve_table(self.spark, self._features, PLAIN_ITERATIONS)

    def penalty_search(self) -> DataFrame:
        """Return the initial ridge model (cell 0) and other penalty trials, flagging the best."""
        return selection.build_trial_table(self.spark, self._penalties, first_cell=0)

    def step_sweep(self) -> DataFrame:
        """Return trials of extreme step sizes by iteration count, at the tuned penalty."""
        return selection.build_trial_table(self.spark, self._sweep)

    def final_model(self) -> DataFrame:
        """Return the best grid search model with its test RMSE and the baseline's."""
        return selection.build_final_table(self.spark, self.splits, self._final)

    def stage_models(self) -> DataFrame:
        """Return one row per stage with its model, settings and errors."""
        return self._stage_table(self.stages)

    def _test_rmse(self, stage: str, trial: Trial) -> float | None:
        return self.splits.test.rmse(trial.model) if stage in _TESTED_STAGES else None

    def _stage_table(self, stages: dict[str, Trial]) -> DataFrame:
        rows = (
            (
                stage,
                *trial.settings[:3],
                trial.val_rmse,
                self._test_rmse(stage, trial),
                model_id,
                *(trial.model or NULL_MODEL),
            )
            for model_id, (stage, trial) in enumerate(stages.items())
        )
        return create_small_df(self.spark, rows, STAGE_SCHEMA)

    def report(self) -> str:
        """Format a text report of line counts, validation RMSE, sweep results and test RMSE."""
        split_sizes = ", ".join(
            f"{moments.n_rows} {name}"
            for name, moments in self.splits.by_name().items()
        )
        lines = [f"Lines: {split_sizes}, {self.n_bad_lines} bad"]
        if not self.stages:
            return "\n".join([*lines, "Nothing was fitted, because a split is empty."])
        lines += [
            f"Labels count years from {self.splits.label_offset:g}",
            "Validation RMSE",
        ]
        lines += [
            _format_report_line(stage, t.val_rmse, t.settings)
            for stage, t in self.stages.items()
        ]
        lines.append("Step sweep, validation RMSE")
        lines += [
            _format_report_line(f"cell {n}", t.val_rmse, t.settings)
            for n, t in enumerate(self._sweep, 1)
        ]
        lines.append("Test RMSE")
        for stage in _TESTED_STAGES:
            trial = self.stages[stage]
            lines.append(
                _format_report_line(
                    stage, self._test_rmse(stage, trial), trial.settings
                )
            )
        return "\n".join(lines)

    def publish(self, output: str) -> None:
        """Write the final model and settings, stages, sweep and training curve in one commit."""
        settings = {
            "seed": lit(self.plan.seed),
            "split_weights": lit(list(map(float, self.plan.split_weights))),
            "tol": lit(float(self.plan.tol)),
        }
        with CommitStore(self.spark, output).commit() as staging_dir:
            self.final_model().withColumns(settings).write.parquet(
                f"{staging_dir}/models"
            )
            self.stage_models().write.parquet(f"{staging_dir}/stages")
            self.step_sweep().write.parquet(f"{staging_dir}/sweep")
            self.training_curve().write.parquet(f"{staging_dir}/training_curve")


def _format_report_line(name: str, rmse: float | None, settings: RidgeSettings) -> str:
    params = zip(("step", "iterations", "penalty"), settings)
    details = ", ".join(
        f"{param} {value:g}" for param, value in params if value is not None
    )
    return f"  {name:<12}{'diverged' if rmse is None else f'{rmse:.3f}':>14}  {details}".rstrip()


def run_study(
    spark: SparkSession,
    path: str,
    output: str | None = None,
    width: int = NUM_FEATURES,
    plan: StudyPlan = StudyPlan(),
) -> Study:
    """Run every stage on the text files under `path`, print the report and optionally publish."""
    study = Study.from_text(spark, path, width=width, plan=plan)
    print(study.report())
    if output:
        study.publish(output)
    return study
