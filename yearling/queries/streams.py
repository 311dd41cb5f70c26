"""Queries that run the streaming jobs until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from yearling.operators.training import explode_coefficients
from yearling.queries.inputs import load_serving_models, unpack_text_archive
from yearling.sources.folders import create_temp_dir
from yearling.sources.tables import read_table, stream_table
from yearling.streaming.ingest import LineIngest
from yearling.streaming.learning import OnlineDescent, RidgeRefit
from yearling.streaming.monitoring import HourlyErrorMonitor, ReportMatcher
from yearling.streaming.replay import replay
from yearling.streaming.scoring import FeedScorer

# Number of micro-batches to replay the feed in; the archive does not record batch boundaries.
REPLAYED_DELIVERIES = 6


def stream_ingest_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest all text files and return the line count, label range and mean label per outcome."""
    job = LineIngest(spark, create_temp_dir(spark, "ingest"))
    job.start(unpack_text_archive(spark, sf_dir)).awaitTermination()
    return job.totals()


def stream_score_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one prediction per scorable message and serving model."""
    job = FeedScorer(spark, create_temp_dir(spark, "scoring"))
    feed = stream_table(spark, sf_dir, "song_feed")
    job.start(feed, load_serving_models(spark, sf_dir)).awaitTermination()
    return job.predictions()


def stream_rmse_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each run's RMSE over hourly windows, including late-arriving pairs."""
    job = HourlyErrorMonitor(spark, create_temp_dir(spark, "errors"))
    job.start(stream_table(spark, sf_dir, "scored_pairs")).awaitTermination()
    return job.windows()


def stream_match_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each message to its song's year reports within a week and compute prediction errors."""
    job = ReportMatcher(spark, create_temp_dir(spark, "matching"))
    feed, reports = (
        stream_table(spark, sf_dir, name) for name in ("song_feed", "year_reports")
    )
    job.start(feed, reports, load_serving_models(spark, sf_dir)).awaitTermination()
    return job.matches()


def stream_refit_ridge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refit the ridge model on each song's latest labelled message and return its coefficients."""
    job = RidgeRefit(spark, create_temp_dir(spark, "refit"))
    job.start(stream_table(spark, sf_dir, "song_feed")).awaitTermination()
    return explode_coefficients(job.model(), "n_train", "label_offset")


def stream_online_descent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the online model after each labelled batch, with its pre- and post-update error."""
    job = OnlineDescent(spark, create_temp_dir(spark, "online"), interval="0 seconds")
    replay(
        read_table(spark, sf_dir, "song_feed"),
        "message_id",
        REPLAYED_DELIVERIES,
        job.start,
    )
    return job.updates()
