"""Input loaders shared by the queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from yearling.models import WIDE_FEATURE_COUNT
from yearling.operators.prepare import random_split, usable_points
from yearling.operators.scoring import filter_serving_models
from yearling.sources.folders import create_temp_dir
from yearling.sources.tables import read_table
from yearling.sources.text import write_text_records


def load_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "song_points")


def usable_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the valid catalogue rows and add a `split` column."""
    return random_split(usable_points(load_catalogue(spark, tables_dir)))


def load_split(split: str, spark: SparkSession, tables_dir: str) -> DataFrame:
    return usable_songs(spark, tables_dir).filter(col("split") == split)


def load_wide_songs(
    spark: SparkSession, tables_dir: str, width: int = WIDE_FEATURE_COUNT
) -> DataFrame:
    """Load the valid rows of the wide feature table and add a `split` column."""
    return random_split(
        usable_points(read_table(spark, tables_dir, "wide_points"), width)
    )


def load_stored_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "linear_models")


def load_serving_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_serving_models(load_stored_models(spark, tables_dir))


def unpack_text_archive(spark: SparkSession, tables_dir: str) -> str:
    """Write the `song_lines` table as text files in a temporary directory and return the path."""
    path = f"{create_temp_dir(spark, 'delivery')}/lines"
    write_text_records(read_table(spark, tables_dir, "song_lines"), path)
    return path
