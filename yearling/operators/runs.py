"""Reports on the (label, prediction) pairs logged by prediction runs.

The log is skewed towards a few long-lived runs, so every report pre-aggregates before computing
run-level results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_from_unix_date,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from yearling.functions.dates import day_number, clamped_decade
from yearling.functions.errors import residual, root_mean_square, square
from yearling.functions.validity import is_finite
from yearling.operators.grouping import running_total, partition_by_range

TOLERANCE_YEARS = (1, 2, 5, 10, 20)

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 4_000
# 2^14 HyperLogLog registers count distinct songs with a standard error below 1%.
_SKETCH_BITS = 14


def is_valid_pair() -> Column:
    return is_finite("label") & is_finite("prediction")


def deduplicate_pairs(pairs_df: DataFrame) -> DataFrame:
    """Deduplicate by `score_id`, since a pair may be delivered more than once."""
    return pairs_df.dropDuplicates(["score_id"])


def get_valid_pairs(pairs_df: DataFrame) -> DataFrame:
    """Return deduplicated pairs with a finite label and prediction."""
    return deduplicate_pairs(pairs_df.filter(is_valid_pair()))


def rmse_by_run(pairs_df: DataFrame) -> DataFrame:
    """Compute `rmse`, `mae`, `r2` and the number of skipped invalid pairs for each run."""
    label = when(is_valid_pair(), col("label"))
    error = when(is_valid_pair(), residual())
    unexplained_fraction = try_divide(avg(square("error")), var_pop("label"))
    return (
        deduplicate_pairs(pairs_df.withColumns({"label": label, "error": error}))
        .groupBy("run_id")
        .agg(
            count("error").alias("n_pairs"),
            count_if(isnull("error")).alias("n_skipped"),
            root_mean_square("error").alias("rmse"),
            avg(F.abs("error")).alias("mae"),
            when(F.min("label") < F.max("label"), 1 - unexplained_fraction).alias("r2"),
        )
    )


def accuracy_by_run(
    pairs_df: DataFrame, tolerances: Sequence[int] = TOLERANCE_YEARS
) -> DataFrame:
    """Compute the fraction of each run's predictions within each tolerance, given in years."""
    abs_error = F.abs(residual())
    accuracy_exprs = (
        struct(
            lit(years).alias("years"),
            avg((abs_error <= years).cast("int")).alias("share"),
        )
        for years in tolerances
    )
    return (
        get_valid_pairs(pairs_df)
        .groupBy("run_id")
        .agg(count("*").alias("n_pairs"), array(*accuracy_exprs).alias("shares"))
        .select("run_id", "n_pairs", inline("shares"))
    )


def predicted_vs_actual(pairs_df: DataFrame) -> DataFrame:
    """Build a confusion matrix of actual and predicted decades for each run.

    Out-of-range years are clamped to the first or last decade. `share` is a cell's fraction of
    the run's pairs with the same actual decade.
    """
    counts_df = (
        get_valid_pairs(pairs_df)
        .groupBy(
            "run_id",
            clamped_decade("label").alias("actual_decade"),
            clamped_decade("prediction").alias("predicted_decade"),
        )
        .agg(count("*").alias("n_pairs"))
    )
    decade_total = F.sum("n_pairs").over(Window.partitionBy("run_id", "actual_decade"))
    return counts_df.withColumn("share", col("n_pairs") / decade_total)


def calibration_by_run(pairs_df: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compare mean prediction with mean label in each exact `decile` of a run's predictions.

    Bins are assigned by the number of smaller predictions, so ties share a bin.
    """
    counts_df = (
        get_valid_pairs(pairs_df)
        .groupBy("run_id", "prediction")
        .agg(count("*").alias("n"), F.sum("label").alias("labels"))
    )
    partitioned_df = partition_by_range(counts_df, ["run_id"], "prediction")
    ranked_df = running_total(partitioned_df, ["run_id"], ["prediction"], col("n"), "n")
    decile = expr(f"int({n_bins} * (n_so_far - n) div n_total)")
    return ranked_df.groupBy("run_id", decile.alias("decile")).agg(
        F.sum("n").alias("n_pairs"),
        (F.sum(col("prediction") * col("n")) / F.sum("n")).alias("mean_prediction"),
        (F.sum("labels") / F.sum("n")).alias("mean_label"),
    )


def rolling_rmse(pairs_df: DataFrame) -> DataFrame:
    """Compute each run's daily and trailing seven-day RMSE for every UTC day with data."""
    daily_df = (
        get_valid_pairs(pairs_df.filter(isnotnull("scored_at")))
        .groupBy("run_id", day_number("scored_at").alias("day_number"))
        .agg(count("*").alias("n_pairs"), F.sum(square(residual())).alias("squares"))
    )
    week_window = Window.partitionBy("run_id").orderBy("day_number").rangeBetween(-6, 0)
    week_pairs = F.sum("n_pairs").over(week_window)
    return daily_df.select(
        "run_id",
        date_from_unix_date("day_number").alias("day"),
        "n_pairs",
        sqrt(col("squares") / col("n_pairs")).alias("day_rmse"),
        week_pairs.alias("week_pairs"),
        sqrt(F.sum("squares").over(week_window) / week_pairs).alias("week_rmse"),
    )


def error_quantiles(pairs_df: DataFrame) -> DataFrame:
    """Estimate each run's p50, p90 and p99 absolute error and its distinct song count."""
    quantiles = percentile_approx(
        F.abs(residual()), [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
    )
    n_songs = hll_sketch_estimate(hll_sketch_agg("song_id", _SKETCH_BITS))
    return (
        get_valid_pairs(pairs_df)
        .groupBy("run_id")
        .agg(
            count("*").alias("n_pairs"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ),
            n_songs.alias("n_songs"),
        )
    )
