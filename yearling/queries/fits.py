"""Queries that fit individual models on the catalogue, the wide feature table and the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, isnotnull, posexplode

from yearling.models import WIDE_FEATURE_COUNT
from yearling.operators import artists, evaluation, influence, neighbours, training
from yearling.operators.feed import deduplicate_messages
from yearling.operators.nonlinear import fit_year_network
from yearling.operators.prepare import usable_points
from yearling.operators.profile import most_common_width
from yearling.operators.training import explode_coefficients
from yearling.queries.inputs import (
    load_serving_models,
    load_wide_songs,
    load_split,
    usable_songs,
)
from yearling.sources.frames import create_small_df
from yearling.sources.tables import read_table


def _validated_coefficients(models: DataFrame) -> DataFrame:
    return explode_coefficients(
        models.filter(isnotnull("val_rmse")), "iterations_run", "val_rmse"
    )


def fit_plain_gd(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the weights and validation RMSE after 50 iterations of plain gradient descent."""
    model = training.fit_plain_gd(usable_songs(spark, sf_dir))
    return model.select(posexplode("weights").alias("pos", "weight"), "val_rmse")


def training_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training RMSE before each of 50 iterations of plain gradient descent."""
    return training.training_curve(usable_songs(spark, sf_dir))


def fit_ridge_gd(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit ridge regression with the default hyperparameters and return its coefficients."""
    model = training.fit_ridge_gd(usable_songs(spark, sf_dir))
    return explode_coefficients(model, "iterations_run", "label_offset")


def fit_interaction_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit ridge with all pairwise interactions and return its coefficients and validation RMSE."""
    return _validated_coefficients(
        training.fit_interaction_model(usable_songs(spark, sf_dir))
    )


def fit_any_width(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit ridge regression on the wide feature table, using its most common feature count."""
    width = (
        most_common_width(read_table(spark, sf_dir, "wide_points"))
        or WIDE_FEATURE_COUNT
    )
    songs = load_wide_songs(spark, sf_dir, width)
    return _validated_coefficients(training.fit_ridge_gd(songs, width=width))


def fit_wide_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the interaction model on the 90 wide features (8,190 terms)."""
    songs = load_wide_songs(spark, sf_dir)
    return _validated_coefficients(
        training.fit_interaction_model(songs, width=WIDE_FEATURE_COUNT)
    )


def fit_minibatch_ridge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit ridge with 150 mini-batch iterations, each sampling 10% of the training songs."""
    return explode_coefficients(
        training.fit_minibatch_ridge(usable_songs(spark, sf_dir)), "n_train"
    )


def fit_least_squares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit ordinary least squares, with standard errors to assess feature significance."""
    model = training.fit_least_squares(usable_songs(spark, sf_dir))
    return explode_coefficients(model, "std_errors", "val_rmse").select(
        "pos", "coefficient", get("std_errors", "pos").alias("std_error"), "val_rmse"
    )


def influential_songs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 100 training songs that most influence the least-squares fit, for label review."""
    return influence.influential_songs(load_split("train", spark, sf_dir))


def fit_decade_balanced(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare validation error per decade for the unweighted and decade-balanced models."""
    models = training.fit_decade_balanced(usable_songs(spark, sf_dir))
    errors = evaluation.error_by_decade(load_split("val", spark, sf_dir), models)
    return errors.select((col("model_id") == 1).alias("balanced"), *errors.columns[1:])


def fit_lasso(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a lasso model on the 90 wide features for feature selection."""
    return explode_coefficients(
        training.fit_lasso(load_wide_songs(spark, sf_dir)), "objective"
    )


def fit_robust(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a linear model with Huber loss, which is robust to mislabelled years."""
    return explode_coefficients(
        training.fit_robust(usable_songs(spark, sf_dir)), "objective"
    )


def warm_start_refit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train each serving model for 50 more iterations on the feed's labelled messages."""
    messages = deduplicate_messages(
        usable_points(read_table(spark, sf_dir, "song_feed"))
    )
    return training.warm_start_refit(messages, load_serving_models(spark, sf_dir)).drop(
        "label_offset"
    )


def fit_per_artist(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a small ridge model for each artist with at least 20 valid songs."""
    return artists.fit_per_artist(usable_songs(spark, sf_dir))


def fit_artist_offsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a linear model jointly with regularised per-artist offsets and return its errors."""
    model = artists.fit_artist_offsets(usable_songs(spark, sf_dir))
    return (
        model.errors
        if model
        else create_small_df(spark, [], artists.ARTIST_ERROR_SCHEMA)
    )


def nonlinear_year_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each test song's year with a neural network that learns feature interactions."""
    network = fit_year_network(usable_songs(spark, sf_dir))
    if network is None:
        return create_small_df(
            spark, [], "song_id bigint, label double, prediction double"
        )
    scored = network.transform(load_split("test", spark, sf_dir))
    return scored.select("song_id", "label", "prediction")


def neighbour_year_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each test song's year from its 10 nearest neighbours in the training set."""
    train = load_split("train", spark, sf_dir)
    test = load_split("test", spark, sf_dir)
    return neighbours.neighbour_year_estimate(train, test)
