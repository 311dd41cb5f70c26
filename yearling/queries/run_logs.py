"""Evaluation reports on the predictions logged by external runs."""

from pyspark.sql import DataFrame, SparkSession

from yearling.operators import evaluation, runs
from yearling.sources.tables import read_table


def _load_scored_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "scored_pairs")


def squared_error(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the squared error of each logged prediction."""
    errors = evaluation.squared_error(_load_scored_pairs(spark, sf_dir))
    return runs.deduplicate_pairs(errors.select("score_id", "run_id", "squared_error"))


def rmse_by_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute RMSE, MAE and R-squared for each run."""
    return runs.rmse_by_run(_load_scored_pairs(spark, sf_dir))


def accuracy_by_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each run's fraction of predictions within 1, 2, 5, 10 and 20 years of the label."""
    return runs.accuracy_by_run(_load_scored_pairs(spark, sf_dir))


def predicted_vs_actual(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build each run's confusion matrix of predicted versus actual decades."""
    return runs.predicted_vs_actual(_load_scored_pairs(spark, sf_dir))


def calibration_by_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the mean prediction with the mean label per run and prediction decile."""
    return runs.calibration_by_run(_load_scored_pairs(spark, sf_dir))


def rolling_rmse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each run's daily and trailing 7-day RMSE to detect model degradation."""
    return runs.rolling_rmse(_load_scored_pairs(spark, sf_dir))


def approx_error_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each run's median and tail error quantiles, and the number of songs scored."""
    return runs.error_quantiles(_load_scored_pairs(spark, sf_dir))
