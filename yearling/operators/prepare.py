"""Filtering, splitting and reshaping observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, struct, to_json

from yearling.functions.splits import SEED, SPLIT_WEIGHTS, key_digest, assign_split
from yearling.functions.validity import is_finite, is_vector
from yearling.functions.vectors import with_products
from yearling.models import NUM_FEATURES
from yearling.operators.grouping import top_k_per_group

# Up to this many features, interaction terms are unrolled so that Spark can use codegen.
_MAX_UNROLLED_WIDTH = 16


def scorable_points(df: DataFrame, n_features: int = NUM_FEATURES) -> DataFrame:
    """Keep rows with exactly `n_features` finite features, regardless of label."""
    return df.filter(is_vector("features", n_features))


def usable_points(df: DataFrame, n_features: int = NUM_FEATURES) -> DataFrame:
    """Keep scorable rows with a finite label, as required for training and evaluation."""
    return df.filter(is_finite("label") & is_vector("features", n_features))


def project_columns(df: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Replace `features` with an `f<position>` column per position, null if out of bounds."""
    feature_cols = {f"f{position}": get("features", position) for position in positions}
    return df.withColumns(feature_cols).drop("features")


def expand_feature_columns(
    df: DataFrame, n_features: int
) -> tuple[DataFrame, list[str]]:
    """Add one non-null column per feature and return the DataFrame and the new column names.

    A feature array of the wrong length fails the job. Arithmetic on plain columns uses codegen,
    whereas higher-order functions are interpreted.
    """
    feature_cols = [f"_x{position}" for position in range(n_features)]
    validated_expr = (
        f"if(array_size(features) = {n_features}, features,"
        f" raise_error('expected {n_features} features; filter with scorable_points first'))"
    )
    feature_exprs = (
        f"coalesce(_checked[{i}], double('NaN')) AS {name}"
        for i, name in enumerate(feature_cols)
    )
    expanded_df = df.selectExpr("*", f"{validated_expr} AS _checked").selectExpr(
        "*", *feature_exprs
    )
    return expanded_df.drop("_checked"), feature_cols


def shift_labels(df: DataFrame) -> DataFrame:
    """Shift labels to start at zero, keeping the original range in `label_offset` and `max_year`."""
    label_bounds = struct(F.min("label").alias("low"), F.max("label").alias("high"))
    with_bounds_df = df.withColumn("_range", df.agg(label_bounds).scalar())
    min_label = col("_range.low")
    max_label = col("_range.high")
    label_cols = {
        "label": col("label") - min_label,
        "label_offset": min_label,
        "max_year": max_label,
    }
    return with_bounds_df.withColumns(label_cols).drop("_range")


def slice_features(df: DataFrame, k: int) -> DataFrame:
    """Keep the first k features. Shorter arrays are unchanged."""
    return df.withColumn("features", F.slice("features", 1, k))


def random_split(
    df: DataFrame,
    weights: Sequence[float] = SPLIT_WEIGHTS,
    seed: int = SEED,
    key: str | None = "song_id",
) -> DataFrame:
    """Assign `split` by hashing the key, or the label and features if `key` is None."""
    digest = key_digest(key or to_json(struct("label", "features")), seed)
    hashed_df = df.withColumn("_digest", digest)
    return hashed_df.withColumn("split", assign_split("_digest", weights)).drop(
        "_digest"
    )


def two_way_interactions(df: DataFrame, n_features: int | None = None) -> DataFrame:
    """Append all ordered pairwise products to the features: [2, 3] becomes [2, 3, 4, 6, 6, 9].

    Passing `n_features`, when it is the same for all rows, makes this several times faster.
    """
    if n_features is None or n_features > _MAX_UNROLLED_WIDTH:
        return df.withColumn("features", with_products("features"))
    expanded_df, feature_cols = expand_feature_columns(df, n_features)
    terms = [
        *feature_cols,
        *(f"{left} * {right}" for left in feature_cols for right in feature_cols),
    ]
    return expanded_df.withColumn("features", expr(f"array({', '.join(terms)})")).drop(
        *feature_cols
    )


def head_rows(df: DataFrame, n: int = 10, order_by: str = "song_id") -> DataFrame:
    """Return the first n rows of each split by a unique column, ranked from 1 in `place`."""
    return top_k_per_group(df, ["split"], order_by, order_by, n)
