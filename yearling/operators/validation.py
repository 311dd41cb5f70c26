"""Validation checks and rejection reasons for files, observations and models."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, count_if, when, zeroifnull

from yearling.functions.validity import all_finite, is_finite
from yearling.models import NUM_FEATURES, count_terms
from yearling.operators.grouping import salted_join
from yearling.operators.parsing import classify_lines
from yearling.sources.folders import materialize

OK = "ok"


def feature_status(width: int = NUM_FEATURES) -> Column:
    """Return the first failed check ('no_features', 'wrong_width', 'bad_feature'), or 'ok'."""
    n_features = zeroifnull(array_size("features"))
    return (
        when(n_features == 0, "no_features")
        .when(n_features != width, "wrong_width")
        .when(~all_finite("features"), "bad_feature")
        .otherwise(OK)
    )


def point_status(width: int = NUM_FEATURES) -> Column:
    """Return the feature status if the label is finite, otherwise 'bad_label'."""
    return when(is_finite("label"), feature_status(width)).otherwise("bad_label")


def model_status(width: int = NUM_FEATURES) -> Column:
    """Return the reason a stored model cannot score songs with `width` features, or 'ok'."""
    n_weights = zeroifnull(array_size("weights"))
    return (
        when(n_weights == 0, "no_weights")
        .when(
            ~n_weights.isin(width, count_terms(width, interactions=True)),
            "wrong_length",
        )
        .when(~all_finite("weights"), "bad_weight")
        .when(~is_finite("intercept"), "bad_intercept")
        .when(~is_finite("label_offset"), "bad_label_offset")
        .otherwise(OK)
    )


def get_rejected_rows(df: DataFrame, status: Column) -> DataFrame:
    """Return the rows whose `status` is not 'ok', with the status in a `verdict` column."""
    return df.withColumn("verdict", status).filter(col("verdict") != OK)


def validate_archived_files(lines: DataFrame, width: int = NUM_FEATURES) -> DataFrame:
    """Report the line count, invalid line count and first invalid line of each archived file.

    The line number is computed by counting the file's lines up to its lowest invalid `line_id`,
    which avoids sorting arbitrarily large files.
    """
    is_invalid = ~col("is_good")
    file_stats = (
        classify_lines(lines, width)
        .groupBy("file_name")
        .agg(
            count("*").alias("n_lines"),
            count_if(is_invalid).alias("n_bad"),
            F.min(when(is_invalid, col("line_id"))).alias("first_bad_id"),
        )
    )
    file_stats = materialize(file_stats, "files")
    line_ids = lines.select("file_name", "line_id")
    invalid_files = file_stats.filter(col("n_bad") > 0)
    first_invalid_lines = (
        salted_join(
            line_ids,
            invalid_files,
            "file_name",
            size="n_lines",
            row_id="line_id",
            how="inner",
        )
        .filter(col("line_id") <= col("first_bad_id"))
        .groupBy("file_name")
        .agg(count("*").alias("first_bad_line"))
    )
    return _build_file_report(file_stats.join(first_invalid_lines, "file_name", "left"))


def validate_delivered_files(lines: DataFrame, width: int = NUM_FEATURES) -> DataFrame:
    """Build the per-file report from `scan_text_records_with_metadata` output in a single scan."""
    is_invalid = ~col("is_good")
    block_stats = (
        classify_lines(lines, width)
        .groupBy("file_name", "block_start")
        .agg(
            count("*").alias("n_lines"),
            count_if(is_invalid).alias("n_bad"),
            (F.min(when(is_invalid, col("line_id"))) - F.min("line_id") + 1).alias(
                "place"
            ),
        )
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    with_line_numbers = block_stats.withColumn(
        "place", cumulative_lines - col("n_lines") + col("place")
    )
    file_stats = with_line_numbers.groupBy("file_name").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_bad").alias("n_bad"),
        F.min("place").alias("first_bad_line"),
    )
    return _build_file_report(file_stats)


def _build_file_report(file_stats: DataFrame) -> DataFrame:
    accepted = (col("n_bad") == 0).alias("accepted")
    return file_stats.select(
        "file_name", "n_lines", "n_bad", "first_bad_line", accepted
    )
