"""Prediction error metrics and selection of the best stored model."""

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    floor,
    inline,
    isnotnull,
    lit,
    min_by,
    posexplode,
    rint,
    sort_array,
    stddev_pop,
    struct,
    when,
)

from yearling.functions.dates import floor_to_decade
from yearling.functions.errors import TIE_DECIMALS, residual, root_mean_square, square
from yearling.functions.labels import calendar_year, restore_calendar_years
from yearling.functions.splits import SEED, hash_fraction
from yearling.functions.validity import is_finite
from yearling.models import NUM_FEATURES, LinearModel
from yearling.operators.grouping import top_k_per_group
from yearling.operators.scoring import predict_model, filter_valid_models
from yearling.operators.summaries import Summary, moments_by, total_moments
from yearling.solvers.factor import Factor
from yearling.sources.frames import flat_map_rows, create_small_df

HOLDOUT_SPLITS = ("val", "test")
SCREEN_ROWS = 30_000


def squared_error(scored: DataFrame) -> DataFrame:
    """Add each row's `squared_error`; null unless label and prediction are both finite."""
    both_finite = is_finite("label") & is_finite("prediction")
    return scored.withColumn("squared_error", when(both_finite, square(residual())))


def rmse(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the root mean squared error per group, or over the whole table."""
    return scored.groupBy(*by).agg(
        count("*").alias("n_rows"), root_mean_square(residual()).alias("rmse")
    )


def baseline_rmse(points: DataFrame) -> DataFrame:
    """Compute each split's RMSE for a baseline that always predicts the mean training label."""
    split_stats = points.groupBy("split").agg(
        count("*"), avg("label"), stddev_pop("label")
    )
    return build_baseline_table(points.sparkSession, split_stats.collect())


def build_baseline_table(
    spark, split_stats: Sequence[tuple[str, int, float, float]]
) -> DataFrame:
    """Build the baseline RMSE table from each split's name, row count, label mean and stddev."""
    train_mean = next(
        (mean for split, _, mean, _ in split_stats if split == "train"), None
    )
    rows = (
        (
            split,
            n_rows,
            train_mean,
            None if train_mean is None else math.hypot(stddev, mean - train_mean),
        )
        for split, n_rows, mean, stddev in split_stats
    )
    return create_small_df(
        spark, rows, "split string, n_rows bigint, mean_label double, rmse double"
    )


def compute_model_errors(
    models: DataFrame, summaries: Mapping[str, Summary], width: int
) -> DataFrame:
    """Return each valid model's id, name and `n_weights`, plus a `<name>_rmse` per summary.

    Only the fixed-size moments are shipped to the tasks that evaluate the models, so the data
    and model tables scale independently.
    """

    def evaluate_model(row: dict) -> list[tuple]:
        model = LinearModel.from_row(row)
        errors = (moments.rmse(model) for moments in summaries.values())
        return [(row["model_id"], row.get("model_name"), len(model.weights), *errors)]

    rmse_fields = "".join(f", {name}_rmse double" for name in summaries)
    schema = f"model_id bigint, model_name string, n_weights int{rmse_fields}"
    return flat_map_rows(filter_valid_models(models, width), evaluate_model, schema)


def _holdout_moments(points: DataFrame) -> dict[str, Factor]:
    holdout = points.filter(col("split") != "train")
    groups = moments_by(holdout, "split", interactions=True, kind=Factor)
    return {split: groups[split] for split in HOLDOUT_SPLITS}


def _model_rank_key() -> Column:
    return struct(F.round("val_rmse", TIE_DECIMALS).alias("error"), "model_id")


def evaluate_holdout(
    points: DataFrame, models: DataFrame, width: int = NUM_FEATURES
) -> DataFrame:
    """Compute each valid model's `rmse` on the validation and test splits."""
    holdout = _holdout_moments(points)
    per_split = (
        struct(
            lit(split).alias("split"),
            lit(moments.n_rows).cast("bigint").alias("n_rows"),
            col(f"{split}_rmse").alias("rmse"),
        )
        for split, moments in holdout.items()
    )
    errors = compute_model_errors(models, holdout, width).select(
        "model_id", inline(array(*per_split))
    )
    return errors.filter(col("n_rows") > 0)


def select_best(
    points: DataFrame, models: DataFrame, width: int = NUM_FEATURES
) -> DataFrame:
    """Select the model with the lowest validation RMSE for each number of weights.

    Ties are broken by lowest `model_id`. Test RMSE is reported but not used for selection.
    """
    errors = compute_model_errors(models, _holdout_moments(points), width).filter(
        isnotnull("val_rmse")
    )
    best = min_by(struct("model_id", "val_rmse", "test_rmse"), _model_rank_key())
    best_models = errors.groupBy("n_weights").agg(
        count("*").alias("n_candidates"), best.alias("best")
    )
    return best_models.select("n_weights", "n_candidates", "best.*")


def model_leaderboard(
    points: DataFrame, models: DataFrame, k: int = 10, width: int = NUM_FEATURES
) -> DataFrame:
    """Rank the k models with the lowest validation RMSE, alongside the mean baseline's RMSE."""
    train, val = (points.filter(col("split") == split) for split in ("train", "val"))
    (mean_year,) = train.agg(avg(calendar_year(train))).first()
    val_moments = total_moments(val, interactions=True, kind=Factor)
    baseline = (
        None
        if mean_year is None
        else val_moments.rmse(LinearModel(np.zeros(0), mean_year))
    )
    top_models = (
        compute_model_errors(models, {"val": val_moments}, width)
        .filter(isnotnull("val_rmse"))
        .select(
            struct(_model_rank_key(), "model_id", "model_name", "val_rmse").alias(
                "entry"
            )
        )
        .orderBy("entry")
        .limit(k)
        .agg(sort_array(collect_list("entry")).alias("entries"))
    )
    return top_models.select(posexplode("entries").alias("index", "entry")).select(
        (col("index") + 1).alias("place"),
        "entry.model_id",
        "entry.model_name",
        "entry.val_rmse",
        lit(baseline).cast("double").alias("baseline_rmse"),
    )


def sampled_model_screen(
    points: DataFrame,
    models: DataFrame,
    sample_rows: int = SCREEN_ROWS,
    seed: int = SEED,
    width: int = NUM_FEATURES,
) -> DataFrame:
    """Estimate each valid model's RMSE from a single uniform sample of the points.

    The sample consists of the songs with the lowest seeded hashes, so it is reproducible.
    """
    n_rows = points.count()
    sample = points
    if n_rows > sample_rows:
        sample_hash = hash_fraction(lit(seed), "song_id")
        # Pre-filter to keep the sort small; a six-sigma margin still leaves enough rows.
        fraction = (sample_rows + 6 * math.sqrt(sample_rows)) / n_rows
        sample = (
            points.filter(sample_hash < fraction)
            .orderBy(sample_hash, "song_id")
            .limit(sample_rows)
        )
    moments = total_moments(sample, interactions=True, kind=Factor)
    errors = compute_model_errors(models, {"sample": moments}, width).filter(
        isnotnull("sample_rmse")
    )
    return errors.select(
        "model_id",
        lit(n_rows).cast("bigint").alias("n_rows"),
        lit(moments.n_rows).cast("bigint").alias("n_sampled"),
        col("sample_rmse").alias("rmse_estimate"),
    )


def error_by_decade(
    points: DataFrame, models: DataFrame, width: int = NUM_FEATURES
) -> DataFrame:
    """Compute each model's `bias`, `mae` and `rmse` by actual release decade.

    A positive `bias` means the predicted years are too late.
    """
    errors = predict_model(restore_calendar_years(points), models, width).withColumn(
        "error", residual()
    )
    return errors.groupBy("model_id", floor_to_decade("label").alias("decade")).agg(
        count("*").alias("n_rows"),
        avg("error").alias("bias"),
        avg(F.abs("error")).alias("mae"),
        root_mean_square("error").alias("rmse"),
    )


def top_errors_per_year(
    points: DataFrame, models: DataFrame, k: int = 5, width: int = NUM_FEATURES
) -> DataFrame:
    """Return each model's k largest absolute errors per release year.

    Ties are broken by lowest `song_id`.
    """
    errors = predict_model(restore_calendar_years(points), models, width).select(
        "model_id",
        floor("label").alias("release_year"),
        "song_id",
        "prediction",
        F.abs(residual()).alias("abs_error"),
    )
    with_sort_key = errors.withColumn(
        "worst_first", -rint(col("abs_error") * 10.0**TIE_DECIMALS)
    )
    top_errors = top_k_per_group(
        with_sort_key, ["model_id", "release_year"], "worst_first", "song_id", k
    )
    return top_errors.select(
        "model_id", "release_year", "place", "song_id", "prediction", "abs_error"
    )
