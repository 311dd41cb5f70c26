"""Model lifecycle jobs: training on stored splits, auditing and promotion."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit

from yearling.functions.errors import TIE_DECIMALS
from yearling.models import (
    INITIAL_RIDGE_SETTINGS,
    MODEL_COLUMNS,
    NUM_FEATURES,
    LinearModel,
)
from yearling.operators import selection
from yearling.operators.evaluation import evaluate_holdout
from yearling.operators.scoring import (
    report_invalid_models,
    filter_serving_models,
    filter_valid_models,
)
from yearling.operators.summaries import SplitMoments
from yearling.operators.training import run_plain_descent, run_trial_on_splits
from yearling.plans.intake import PreparedSplits
from yearling.solvers.descent import DIVERGENCE_THRESHOLD
from yearling.solvers.moments import Moments
from yearling.sources.frames import flat_map_rows, create_small_df
from yearling.sources.output import CommitStore

_MODEL_SCHEMA = f"model_id bigint, model_name string, {MODEL_COLUMNS}"
_SPLIT_ERROR_SCHEMA = (
    "model string, split string, label_offset double, n_rows bigint, mean_prediction double,"
    " rmse double"
)
_CANDIDATE_SCHEMA = f"contender string, model_id bigint, val_rmse double, test_rmse double, {MODEL_COLUMNS}"
_PROMOTION_RESULT_SCHEMA = "contender string, n_songs bigint, val_rmse double, test_rmse double, promoted boolean"


def load_published_models(spark: SparkSession, output: str) -> DataFrame:
    """Load the models published by a study, fit or promotion, and mark them all as serving."""
    path = CommitStore(spark, output).latest_path("models")
    return spark.read.parquet(path).withColumn("serving", lit(True))


def fit_stored_splits(spark: SparkSession, splits_path: str, output: str) -> DataFrame:
    """Fit and publish the plain and ridge models on `PreparedSplits`, and evaluate every split.

    The stored labels are already shifted. The models include that offset, so they predict calendar
    years. A model that diverges is not published, and its mean prediction and RMSE are null.
    """
    splits = SplitMoments.of(PreparedSplits(spark, splits_path).read())
    models = {}
    if splits.train:
        iterates = run_plain_descent(splits)
        is_stable = all(
            math.hypot(*model.weights) <= DIVERGENCE_THRESHOLD for model in iterates
        )
        models["plain"] = iterates[-1] if is_stable else None
        models["ridge"] = run_trial_on_splits(splits, INITIAL_RIDGE_SETTINGS).model
    model_rows = (
        (model_id, name, *model)
        for model_id, (name, model) in enumerate(models.items())
        if model
    )
    with CommitStore(spark, output).commit() as staging_dir:
        create_small_df(spark, model_rows, _MODEL_SCHEMA).write.parquet(
            f"{staging_dir}/models"
        )

    def evaluate_model(model: LinearModel | None, moments: Moments) -> tuple:
        if model is None:
            return None, None
        mean_year = (
            moments.mean[:-1] @ model.weights + model.intercept + model.label_offset
        )
        return mean_year, moments.rmse(model)

    metric_rows = (
        (
            name,
            split,
            splits.label_offset,
            moments.n_rows,
            *evaluate_model(model, moments),
        )
        for name, model in models.items()
        for split, moments in splits.by_name().items()
        if moments
    )
    return create_small_df(spark, metric_rows, _SPLIT_ERROR_SCHEMA)


def audit_models(
    points: DataFrame, models: DataFrame, output: str, width: int = NUM_FEATURES
) -> DataFrame:
    """Report invalid models in the `unusable` table, then run `evaluate_holdout`."""
    with CommitStore(models.sparkSession, output).commit() as staging_dir:
        report_invalid_models(models, width).write.parquet(f"{staging_dir}/unusable")
    return evaluate_holdout(points, models, width)


def retrain_and_promote(
    points: DataFrame, models: DataFrame, output: str, width: int = NUM_FEATURES
) -> DataFrame:
    """Compare the best model from a full grid search with the serving models and publish the best.

    The model with the lowest validation RMSE is promoted. Ties go to the serving model with the
    lowest `model_id`, never to the retrained model. The result has one row per candidate; its test
    RMSE is informational only. If any split is empty, the published output is left unchanged.
    """
    spark = points.sparkSession
    splits = SplitMoments.of(points, interactions=True)
    candidates = _build_candidates(
        splits, filter_valid_models(filter_serving_models(models), width)
    )
    sort_keys = F.round("val_rmse", TIE_DECIMALS), asc_nulls_last("model_id")
    best_candidate = (
        candidates.orderBy(*sort_keys).first()
        if splits.can_validate and splits.test
        else None
    )
    if best_candidate is None:
        return create_small_df(spark, [], _PROMOTION_RESULT_SCHEMA)
    n_songs = sum(moments.n_rows for moments in splits.by_name().values())
    results = candidates.select(
        "contender",
        lit(n_songs).cast("bigint").alias("n_songs"),
        "val_rmse",
        "test_rmse",
        (col("contender") == best_candidate.contender).alias("promoted"),
    )
    store = CommitStore(spark, output)
    with store.commit() as staging_dir:
        promoted_row = (
            0,
            best_candidate.contender,
            *LinearModel.from_row(best_candidate),
        )
        create_small_df(spark, [promoted_row], _MODEL_SCHEMA).write.parquet(
            f"{staging_dir}/models"
        )
        results.write.parquet(f"{staging_dir}/standings")
    return store.read_latest("standings", _PROMOTION_RESULT_SCHEMA)


def _build_candidates(splits: SplitMoments, serving_models: DataFrame) -> DataFrame:
    def evaluate_candidate(
        name: str, model_id: int | None, model: LinearModel
    ) -> list[tuple]:
        return [
            (name, model_id, splits.val.rmse(model), splits.test.rmse(model), *model)
        ]

    def evaluate_serving_model(row: dict) -> list[tuple]:
        return evaluate_candidate(
            str(row["model_id"]), row["model_id"], LinearModel.from_row(row)
        )

    valid_trials = [
        trial
        for trial in selection.run_trials(splits, selection.FULL_GRID)
        if trial.model
    ]
    retrained = (
        evaluate_candidate(
            "retrained", None, selection.select_best_trial(valid_trials).model
        )
        if valid_trials
        else []
    )
    challenger = create_small_df(
        serving_models.sparkSession, retrained, _CANDIDATE_SCHEMA
    )
    return flat_map_rows(
        serving_models, evaluate_serving_model, _CANDIDATE_SCHEMA
    ).union(challenger)
