"""Uncertainty estimates for model errors and for differences between models."""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    expr,
    first,
    greatest,
    lit,
    percentile,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from yearling.functions.errors import residual, square
from yearling.functions.labels import restore_calendar_years
from yearling.functions.splits import SEED
from yearling.models import NUM_FEATURES
from yearling.operators.batches import (
    to_feature_matrix,
    slice_batches,
    to_numeric_vector,
    random_uint16,
)
from yearling.operators.grouping import kth_smallest, settled
from yearling.operators.scoring import (
    MODELS_PER_CHUNK,
    ModelChunk,
    iter_model_chunks,
    predict_model,
    filter_serving_models,
    filter_valid_models,
)
from yearling.sources.folders import materialize
from yearling.sources.frames import ddl_to_arrow_schema, create_small_df

# Absolute tolerance for comparing errors, in years or squared years.
EQUALITY_TOLERANCE = 1e-9
RESAMPLES = 500

_RESAMPLE_BATCH_ROWS = 512
_COMPARISON_BATCH_ROWS = 2_000
_DIFFERENCE_SCHEMA = (
    "serving_id bigint, challenger_id bigint, n bigint, mean double, scatter double,"
    " n_better bigint"
)


def compare_models_paired(
    holdout: DataFrame,
    models: DataFrame,
    width: int = NUM_FEATURES,
    chunk_models: int = MODELS_PER_CHUNK,
) -> DataFrame:
    """Run a paired t-test between each serving model and every other valid model.

    For each song, d is the challenger's squared error minus the serving model's. `mean_diff` is
    the mean of d, `n_better` counts the songs where the challenger has the lower error, and
    `t_value` is null if d has no variance. A `t_value` well below -2 favors the challenger.
    """
    valid_models = filter_valid_models(models, width)
    songs = restore_calendar_years(holdout).select("label", "features")
    challenger_chunks = list(iter_model_chunks(valid_models, width, chunk_models))
    chunk_stats = [
        _compute_paired_differences(songs, serving_chunk, challenger_chunk)
        for serving_chunk in iter_model_chunks(
            filter_serving_models(valid_models), width, chunk_models
        )
        for challenger_chunk in challenger_chunks
    ]
    partial_stats = reduce(
        DataFrame.union,
        chunk_stats,
        create_small_df(models.sparkSession, [], _DIFFERENCE_SCHEMA),
    )

    keys = ["serving_id", "challenger_id"]
    n = col("n")
    mean = col("mean")
    pair_window = Window.partitionBy(*keys)
    overall_mean = F.sum(n * mean).over(pair_window) / F.sum(n).over(pair_window)
    scatter = F.sum(col("scatter") + n * square(mean - col("overall")))
    stddev = sqrt(try_divide(greatest(scatter, lit(0.0)), F.sum(n) - 1))
    t_value = try_divide(first("overall") * sqrt(F.sum(n)), stddev)
    return (
        partial_stats.filter(col("serving_id") != col("challenger_id"))
        .withColumn("overall", overall_mean)
        .groupBy(*keys)
        .agg(
            first("overall").alias("mean_diff"),
            F.sum("n_better").alias("n_better"),
            when(stddev >= EQUALITY_TOLERANCE, t_value).alias("t_value"),
        )
    )


def _compute_paired_differences(
    songs: DataFrame, serving: ModelChunk, challengers: ModelChunk
) -> DataFrame:
    """Score both model chunks in one pass, emitting one summary row per model pair and partition."""
    arrow_schema = ddl_to_arrow_schema(_DIFFERENCE_SCHEMA)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n = 0
        shift, total, sum_squares, n_better = np.zeros(
            (4, len(serving.ids), len(challengers.ids))
        )
        for batch in slice_batches(batches, _COMPARISON_BATCH_ROWS):
            x, labels = to_feature_matrix(batch["features"]), to_numeric_vector(
                batch["label"]
            )
            serving_errors, challenger_errors = (
                np.square(c.years(x).T - labels) for c in (serving, challengers)
            )
            for i, serving_error in enumerate(serving_errors):
                diffs = challenger_errors - serving_error
                n_better[i] += np.count_nonzero(diffs < -EQUALITY_TOLERANCE, axis=1)
                if not n:
                    shift[i] = diffs[:, 0]
                diffs -= shift[i, :, np.newaxis]
                total[i] += diffs.sum(axis=1)
                sum_squares[i] += np.einsum("ij,ij->i", diffs, diffs)
            n += len(batch)
        if n:
            pair_ids = np.meshgrid(serving.ids, challengers.ids, indexing="ij")
            mean = shift + total / n
            scatter = sum_squares - total**2 / n
            stats = np.full(n_better.shape, n), mean, scatter, n_better.astype(int)
            yield pa.record_batch(
                [column.ravel() for column in (*pair_ids, *stats)], schema=arrow_schema
            )

    return songs.mapInArrow(aggregate_partition, _DIFFERENCE_SCHEMA)


def prediction_intervals(
    points: DataFrame, models: DataFrame, percent: int = 90, width: int = NUM_FEATURES
) -> DataFrame:
    """Compute each model's split conformal prediction interval, targeting `percent` coverage.

    `half_width` is the exact k-th smallest absolute validation error in years, where
    k = ceil(percent * (n_val + 1) / 100), or null if there are fewer than k validation rows.
    `coverage` is the fraction of test songs within the interval.
    """
    holdout = restore_calendar_years(points).filter(col("split") != "train")
    scored = predict_model(holdout, models, width)
    is_val, error = col("is_val"), col("error")
    errors = scored.select(
        "model_id",
        (col("split") == "val").alias("is_val"),
        F.abs(residual()).alias("error"),
    )
    errors = materialize(errors, "holdout-errors")
    error_stats = errors.groupBy("model_id").agg(
        count_if(is_val).alias("n_val"),
        count_if(~is_val).alias("n_test"),
        F.min(error).alias("low"),
        F.max(error).alias("high"),
    )
    error_stats = settled(
        error_stats.withColumn("k", expr(f"({percent} * (n_val + 1) + 99) div 100"))
    )
    half_widths = kth_smallest(errors.filter(is_val), "model_id", "error", error_stats)
    is_covered = when(
        ~is_val, (error <= col("half_width") + EQUALITY_TOLERANCE).cast("int")
    )
    coverage = (
        errors.join(half_widths.withColumnRenamed("error", "half_width"), "model_id")
        .groupBy("model_id", "half_width")
        .agg(avg(is_covered).alias("coverage"))
    )
    return (
        filter_valid_models(models, width)
        .select("model_id")
        .join(error_stats.select("model_id", "n_val", "n_test"), "model_id", "left")
        .join(coverage, "model_id", "left")
        .fillna(0, ["n_val", "n_test"])
    )


def bootstrap_rmse_interval(
    holdout: DataFrame,
    models: DataFrame,
    resamples: int = RESAMPLES,
    confidence: float = 0.95,
    seed: int = SEED,
    width: int = NUM_FEATURES,
) -> DataFrame:
    """Compute each model's exact holdout `rmse` and a percentile bootstrap confidence interval.

    Each resample gives every song a Poisson(1) weight derived from a hash of its ID. All resamples
    are therefore computed in one scan without duplicating rows, and are the same on every run.
    """
    schema = "model_id bigint, resample int, n double, total double"
    arrow_schema = ddl_to_arrow_schema(schema)

    def resample_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        quantiles = _poisson_quantiles()
        sums_by_model = {}
        for batch in slice_batches(batches, _RESAMPLE_BATCH_ROWS):
            song_hashes, song_idx = np.unique(
                batch["draw"].to_numpy(), return_inverse=True
            )
            model_ids, model_idx = np.unique(
                batch["model_id"].to_numpy(), return_inverse=True
            )
            song_stats = np.zeros((len(model_ids), 2, len(song_hashes)))
            np.add.at(song_stats, (model_idx, 0, song_idx), 1.0)
            np.add.at(song_stats, (model_idx, 1, song_idx), batch["squared"].to_numpy())
            weighted_sums = song_stats @ _resample_counts(
                song_hashes, resamples, quantiles
            )
            for model_id, batch_sums in zip(model_ids.tolist(), weighted_sums):
                sums_by_model[model_id] = sums_by_model.get(model_id, 0.0) + batch_sums
        resample_ids = np.arange(resamples + 1, dtype=np.int32)
        for model_id, (n, total) in sums_by_model.items():
            yield pa.record_batch(
                [np.full(len(n), model_id), resample_ids, n, total], schema=arrow_schema
            )

    errors = predict_model(restore_calendar_years(holdout), models, width).select(
        "model_id",
        xxhash64(lit(seed), "song_id").alias("draw"),
        square(residual()).alias("squared"),
    )
    resample_stats = (
        errors.mapInArrow(resample_partition, schema)
        .groupBy("model_id", "resample")
        .agg(
            F.sum("n").alias("n"),
            sqrt(try_divide(F.sum("total"), F.sum("n"))).alias("error"),
        )
    )
    is_original = col("resample") == 0
    tail_prob = (1 - confidence) / 2
    resampled_rmse = when(~is_original, col("error"))
    exact_rmse = F.max(when(is_original, col("error")))
    return resample_stats.groupBy("model_id").agg(
        F.max(when(is_original, col("n"))).cast("bigint").alias("n_rows"),
        exact_rmse.alias("rmse"),
        coalesce(percentile(resampled_rmse, tail_prob), exact_rmse).alias("rmse_low"),
        coalesce(percentile(resampled_rmse, 1 - tail_prob), exact_rmse).alias(
            "rmse_high"
        ),
    )


def _poisson_quantiles() -> np.ndarray:
    """Build an inverse CDF lookup table from 16-bit random integers to Poisson(1) counts."""
    cdf = np.cumsum([1 / (math.e * math.factorial(count)) for count in range(12)])
    return np.searchsorted(cdf, (np.arange(2**16) + 0.5) / 2**16).astype(np.uint8)


def _resample_counts(
    song_hashes: np.ndarray, resamples: int, quantiles: np.ndarray
) -> np.ndarray:
    """Return each song's weight in each resample. Column 0 is the original sample (all ones)."""
    counts = quantiles.take(random_uint16(song_hashes, resamples + 1)).astype(float)
    counts[:, 0] = 1.0
    return counts
