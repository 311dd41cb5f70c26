"""Data profiling of labels and features before training."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    posexplode,
    spark_partition_id,
    stddev_samp,
)

from yearling.functions.validity import is_finite, is_vector
from yearling.models import NUM_FEATURES
from yearling.operators.prepare import expand_feature_columns
from yearling.operators.summaries import MERGE_LANES, total_moments
from yearling.sources.frames import create_small_df

PERCENTS = (1, 5, 25, 50, 75, 95, 99)
# This sketch size gives a normalized rank error below 0.04% with 99% confidence.
_SKETCH_SIZE = 8_192


def label_range(df: DataFrame) -> DataFrame:
    return df.agg(F.min("label").alias("min_label"), F.max("label").alias("max_label"))


def label_mean(train_df: DataFrame) -> DataFrame:
    """Compute the mean label, which serves as the constant baseline model."""
    return train_df.agg(avg("label").alias("mean_label"))


def most_common_width(df: DataFrame) -> int | None:
    """Return the most common length of non-empty feature arrays, taking the smallest on ties."""
    widths_df = df.select(array_size("features").alias("width")).filter(
        col("width") > 0
    )
    mode_row = (
        widths_df.groupBy("width").count().orderBy(desc("count"), "width").first()
    )
    return mode_row.width if mode_row else None


def split_profile(df: DataFrame, n_features: int = NUM_FEATURES) -> DataFrame:
    """Report total rows, usable rows and min/max width per split, to detect ragged input."""
    return df.groupBy("split").agg(
        count("*").alias("n_rows"),
        count_if(is_finite("label") & is_vector("features", n_features)).alias(
            "n_usable"
        ),
        F.min(array_size("features")).alias("min_width"),
        F.max(array_size("features")).alias("max_width"),
    )


def feature_sums(
    df: DataFrame, group_col: str = "split", n_features: int = NUM_FEATURES
) -> DataFrame:
    """Sum each feature per group and overall (group 'all'), for use as checksums."""
    expanded_df, feature_cols = expand_feature_columns(df, n_features)
    sums = expr(f"array({', '.join(f'sum({name})' for name in feature_cols)})")
    totals_df = expanded_df.groupBy(group_col).agg(sums.alias("sums"))
    rollup_key = explode(array(col(group_col).cast("string"), lit("all")))
    return (
        totals_df.select(rollup_key.alias(group_col), "sums")
        .select(group_col, posexplode("sums").alias("pos", "total"))
        .groupBy(group_col, "pos")
        .agg(F.sum("total").alias("total"))
    )


def year_profile(df: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max per release year and feature."""
    exploded_df = df.select(
        floor("label").alias("release_year"),
        posexplode("features").alias("pos", "value"),
    )
    return exploded_df.groupBy("release_year", "pos").agg(
        count("*").alias("n_rows"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def feature_correlations(df: DataFrame, n_features: int) -> DataFrame:
    """Compute pairwise Pearson correlations of features, with the label at position `n_features`.

    The correlation is null if either variable is constant.
    """
    moments = total_moments(df)
    scatter = moments.scatter if moments else np.zeros((n_features + 1, n_features + 1))
    norms = np.sqrt(np.diag(scatter))
    scale = np.outer(norms, norms)
    correlations = np.clip(scatter / np.where(scale > 0, scale, 1.0), -1.0, 1.0)
    rows = (
        (i, j, correlations[i, j] if scale[i, j] > 0 else None)
        for i, j in zip(*np.triu_indices(n_features + 1, 1))
    )
    return create_small_df(
        df.sparkSession, rows, "pos_i int, pos_j int, correlation double"
    )


def feature_quantiles(
    df: DataFrame, percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate the percentiles of each feature to within 0.1% rank error.

    Every task builds a KLL sketch per feature, so the sketches are merged in two stages.
    """
    probabilities = lit([percentile / 100 for percentile in percentiles])
    sketch = kll_sketch_agg_double("value", _SKETCH_SIZE)
    merged_sketch = kll_merge_agg_double("sketch", _SKETCH_SIZE)
    quantiles_df = (
        df.withColumn("lane", spark_partition_id() % MERGE_LANES)
        .select("lane", posexplode("features").alias("pos", "value"))
        .groupBy("pos", "lane")
        .agg(count("*").alias("n"), sketch.alias("sketch"))
        .groupBy("pos")
        .agg(
            F.sum("n").alias("n_rows"),
            kll_sketch_get_quantile_double(merged_sketch, probabilities).alias(
                "estimates"
            ),
        )
    )
    exploded_estimates = explode(map_from_arrays(lit(list(percentiles)), "estimates"))
    estimates_df = quantiles_df.select(
        "pos", "n_rows", exploded_estimates.alias("percent", "estimate")
    )
    return estimates_df.select("pos", "percent", "n_rows", "estimate")
