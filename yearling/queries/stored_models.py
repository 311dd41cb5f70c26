"""Queries that score the catalogue with the stored models and evaluate those models."""

from pyspark.sql import DataFrame, SparkSession

from yearling.operators import evaluation, explanation, scoring, uncertainty
from yearling.operators.feed import get_current_songs
from yearling.operators.prepare import random_split, scorable_points
from yearling.plans.lifecycle import audit_models, retrain_and_promote
from yearling.plans.predictions import PredictionTable
from yearling.queries.inputs import (
    load_catalogue,
    load_serving_models,
    load_split,
    load_stored_models,
    usable_songs,
)
from yearling.sources.folders import create_temp_dir
from yearling.sources.tables import read_table


def _publish_predictions(spark: SparkSession, sf_dir: str) -> PredictionTable:
    table = PredictionTable(
        create_temp_dir(spark, "predictions"), load_stored_models(spark, sf_dir)
    )
    return table.publish(load_catalogue(spark, sf_dir))


def predict_linear(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return dot(weights, features) and the shifted label per valid song and serving model."""
    scored = scoring.predict_linear(
        usable_songs(spark, sf_dir), load_serving_models(spark, sf_dir)
    )
    return scored.select("model_id", "song_id", "label", "prediction")


def predict_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and return the predicted year for each scorable song and serving model."""
    return _publish_predictions(spark, sf_dir).published()


def upsert_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert predictions for the feed's new and updated songs and return the merged table."""
    return (
        _publish_predictions(spark, sf_dir)
        .merge(read_table(spark, sf_dir, "song_feed"))
        .read()
    )


def explain_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute feature contributions per serving model and song, in years from the average song."""
    songs = scorable_points(load_catalogue(spark, sf_dir))
    return explanation.explain_predictions(songs, load_serving_models(spark, sf_dir))


def retrain_and_promote_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Retrain on the updated catalogue, compare with the serving models and report promotions."""
    feed, reports = (
        read_table(spark, sf_dir, name) for name in ("song_feed", "year_reports")
    )
    songs = random_split(
        get_current_songs(load_catalogue(spark, sf_dir), feed, reports)
    )
    return retrain_and_promote(
        songs, load_stored_models(spark, sf_dir), create_temp_dir(spark, "models")
    )


def gradient_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the least-squares gradient for each valid song and serving weight vector."""
    gradients = scoring.gradient_terms(
        usable_songs(spark, sf_dir), load_serving_models(spark, sf_dir)
    )
    return gradients.select("model_id", "song_id", "gradient")


def gradient_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum the least-squares gradient over the catalogue for each stored weight vector."""
    return scoring.gradient_sum(
        usable_songs(spark, sf_dir), load_stored_models(spark, sf_dir)
    )


def rmse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each serving model's RMSE over all valid catalogue songs."""
    scored = scoring.predict_model(
        usable_songs(spark, sf_dir), load_serving_models(spark, sf_dir)
    )
    return evaluation.rmse(scored, by=["model_id"])


def evaluate_holdout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute validation and test error per stored model. Invalid models are listed and logged."""
    songs = usable_songs(spark, sf_dir)
    models = load_stored_models(spark, sf_dir)
    return audit_models(songs, models, create_temp_dir(spark, "audit"))


def select_best(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the stored model with the lowest validation error, with and without interactions."""
    return evaluation.select_best(
        usable_songs(spark, sf_dir), load_stored_models(spark, sf_dir)
    )


def model_leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 stored models by validation error, alongside the mean baseline."""
    return evaluation.model_leaderboard(
        usable_songs(spark, sf_dir), load_stored_models(spark, sf_dir)
    )


def sampled_model_screen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each stored model's catalogue-wide error from a single random sample."""
    songs = usable_songs(spark, sf_dir)
    return evaluation.sampled_model_screen(songs, load_stored_models(spark, sf_dir))


def error_by_decade(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each serving model's bias and error per decade on the test set."""
    songs = load_split("test", spark, sf_dir)
    return evaluation.error_by_decade(songs, load_serving_models(spark, sf_dir))


def worst_misses_per_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each serving model's five largest prediction errors per release year."""
    songs = usable_songs(spark, sf_dir)
    return evaluation.top_errors_per_year(songs, load_serving_models(spark, sf_dir))


def compare_models_paired(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test whether stored challengers significantly beat serving models on the validation set."""
    songs = load_split("val", spark, sf_dir)
    return uncertainty.compare_models_paired(songs, load_stored_models(spark, sf_dir))


def prediction_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Calibrate each serving model's 90% interval on validation data and report test coverage."""
    songs = usable_songs(spark, sf_dir)
    return uncertainty.prediction_intervals(songs, load_serving_models(spark, sf_dir))


def bootstrap_rmse_interval(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each serving model's test RMSE."""
    songs = load_split("test", spark, sf_dir)
    intervals = uncertainty.bootstrap_rmse_interval(
        songs, load_serving_models(spark, sf_dir)
    )
    return intervals.withColumnRenamed("n_rows", "n_test")
