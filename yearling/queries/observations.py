"""Queries that validate, transform and profile the catalogue and the wide feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from yearling.models import WIDE_FEATURE_COUNT, NUM_FEATURES
from yearling.operators import evaluation, feed, prepare, profile
from yearling.plans import intake
from yearling.queries.inputs import (
    load_catalogue,
    load_wide_songs,
    load_split,
    usable_songs,
)
from yearling.sources.folders import create_temp_dir
from yearling.sources.tables import read_table

_POINT = ("song_id", "label", "features")


def validate_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count catalogue rows by validation result and quarantine the invalid ones."""
    return intake.validate_points(
        load_catalogue(spark, sf_dir), create_temp_dir(spark, "validation")
    )


def project_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select each song's label and features 2, 3 and 4 as scalar columns."""
    return prepare.project_columns(
        load_catalogue(spark, sf_dir).select(*_POINT), (2, 3, 4)
    )


def shift_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shift valid songs' labels to start at zero, keeping the original range to undo the shift."""
    return prepare.shift_labels(usable_songs(spark, sf_dir).select(*_POINT))


def slice_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep only the first three features of each song."""
    return prepare.slice_features(load_catalogue(spark, sf_dir).select(*_POINT), 3)


def random_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each song to a split: 80% train, 10% validation, 10% test."""
    return prepare.random_split(load_catalogue(spark, sf_dir).select("song_id"))


def two_way_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append all 144 ordered pairwise products to each scorable song's features."""
    songs = prepare.scorable_points(load_catalogue(spark, sf_dir).select(*_POINT))
    return prepare.two_way_interactions(songs, NUM_FEATURES)


def head_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first 10 valid songs in each split by `song_id`."""
    return prepare.head_rows(usable_songs(spark, sf_dir)).select(
        "split", "place", *_POINT
    )


def split_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile row counts and feature vector lengths per split, including invalid rows."""
    return profile.split_profile(prepare.random_split(load_catalogue(spark, sf_dir)))


def feature_sums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum each feature over the valid songs, per split and overall."""
    return profile.feature_sums(usable_songs(spark, sf_dir))


def label_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the minimum and maximum year of the valid songs, and the maximum shifted label."""
    year_range = profile.label_range(usable_songs(spark, sf_dir))
    return year_range.withColumn("max_shifted", col("max_label") - col("min_label"))


def label_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean release year of the training songs."""
    return profile.label_mean(load_split("train", spark, sf_dir))


def baseline_rmse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the RMSE per catalogue split of a baseline that predicts the mean training year."""
    return evaluation.baseline_rmse(usable_songs(spark, sf_dir))


def year_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute song counts and feature summary statistics per release year."""
    return profile.year_profile(usable_songs(spark, sf_dir))


def feature_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise correlations among the 90 wide features and the release year."""
    return profile.feature_correlations(
        load_wide_songs(spark, sf_dir), WIDE_FEATURE_COUNT
    )


def approx_feature_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate quantiles of the 90 wide features to assess their scale and tails."""
    return profile.feature_quantiles(load_wide_songs(spark, sf_dir))


def feature_drift_by_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure per-feature drift between each week's feed messages and the catalogue."""
    songs = prepare.scorable_points(load_catalogue(spark, sf_dir))
    messages = prepare.scorable_points(read_table(spark, sf_dir, "song_feed"))
    return feed.feature_drift_by_week(songs, messages)
