"""Queries over the raw text files: parsing, validation, split preparation and the full study."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, posexplode

from yearling.operators import parsing
from yearling.operators.validation import validate_archived_files
from yearling.plans.intake import PreparedSplits, acceptance_checks
from yearling.plans.lifecycle import fit_stored_splits, load_published_models
from yearling.plans.predictions import PredictionTable
from yearling.plans.study import Study, StudyPlan, run_study
from yearling.queries.inputs import load_catalogue, unpack_text_archive
from yearling.sources import text
from yearling.sources.folders import create_temp_dir
from yearling.sources.tables import read_table

# The default study configuration and one with custom settings.
STUDY_PLANS = {
    "standard": StudyPlan(),
    "custom": StudyPlan(
        seed=7,
        split_weights=(3, 1, 1),
        steps=(0.5, 2.0),
        iterations=(50, 300),
        regs=(1e-8, 1e-3),
        tol=0.0,
    ),
}


def _build_linear_study(spark: SparkSession, sf_dir: str) -> Study:
    return Study.from_text(
        spark, unpack_text_archive(spark, sf_dir), interactions=False
    )


def scan_text_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the raw lines of the text files."""
    return text.scan_text_records(spark, unpack_text_archive(spark, sf_dir))


def parse_labeled_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each archived line into a label and any number of features, or an error status."""
    parsed = parsing.parse_labeled_records(read_table(spark, sf_dir, "song_lines"))
    return parsed.select("line_id", "status", "n_fields", "label", "features")


def validate_text_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each file passes strict validation and, if not, its first invalid line."""
    return validate_archived_files(read_table(spark, sf_dir, "song_lines"))


def acceptance_checks_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the label range, split sizes and feature checksums of the text files."""
    return acceptance_checks(spark, unpack_text_archive(spark, sf_dir))


def prepare_splits_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the text files as three splits with zero-based labels, quarantining invalid lines."""
    splits = PreparedSplits(spark, create_temp_dir(spark, "splits"))
    return splits.prepare(unpack_text_archive(spark, sf_dir)).read()


def baseline_rmse_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the per-split RMSE of a baseline that predicts the mean training year."""
    return _build_linear_study(spark, sf_dir).baseline()


def plain_descent_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the weights and validation RMSE after 50 iterations of plain gradient descent."""
    model = _build_linear_study(spark, sf_dir).plain_model()
    return model.select(posexplode("weights").alias("pos", "weight"), "val_rmse")


def penalty_search_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the initial ridge penalty with three alternatives on the text files."""
    results = _build_linear_study(spark, sf_dir).penalty_search()
    return results.select(
        "cell", "reg", "iterations_run", "val_rmse", "diverged", "is_best"
    )


def step_sweep_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sweep two extreme step sizes at high and low iteration limits on the text files."""
    results = _build_linear_study(spark, sf_dir).step_sweep()
    return results.select(
        "cell", "step", "max_iter", "reg", "iterations_run", "val_rmse", "diverged"
    )


def refit_and_test_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the best of 75 interaction models against the baseline on the test split."""
    best_model = Study.from_text(
        spark, unpack_text_archive(spark, sf_dir)
    ).final_model()
    return best_model.select(
        "step", "max_iter", "reg", "val_rmse", "test_rmse", "baseline_rmse"
    )


def year_prediction_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full study and return one row per stage, from baseline to final model."""
    stages = run_study(spark, unpack_text_archive(spark, sf_dir)).stage_models()
    return stages.select("stage", "step", "max_iter", "reg", "val_rmse", "test_rmse")


def study_and_predict_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the catalogue with the published best models of the default and custom studies."""
    input_path = unpack_text_archive(spark, sf_dir)

    def train_and_predict(name: str) -> DataFrame:
        work_dir = create_temp_dir(spark, "study")
        Study.from_text(spark, input_path, plan=STUDY_PLANS[name]).publish(
            f"{work_dir}/study"
        )
        best_model = load_published_models(spark, f"{work_dir}/study")
        table = PredictionTable(f"{work_dir}/predictions", best_model).publish(
            load_catalogue(spark, sf_dir)
        )
        test_rmse = best_model.select("test_rmse").scalar().alias("test_rmse")
        predictions = table.published().withColumn("study", lit(name))
        return predictions.select("study", "song_id", "prediction", test_rmse)

    return train_and_predict("standard").union(train_and_predict("custom"))


def fit_stored_splits_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the plain and ridge models from stored, label-shifted splits and evaluate per split."""
    work_dir = create_temp_dir(spark, "splits")
    PreparedSplits(spark, f"{work_dir}/splits").prepare(
        unpack_text_archive(spark, sf_dir)
    )
    return fit_stored_splits(spark, f"{work_dir}/splits", f"{work_dir}/fits")
