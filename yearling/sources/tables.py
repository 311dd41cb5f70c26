"""Parquet schemas and readers. Each table is a file or directory at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # Archive of the raw input text files, one row per line.
    "song_lines": "line_id bigint, file_name string, line_text string",
    # Song catalogue: one observation per song, labelled with its release year.
    "song_points": "song_id bigint, artist_id bigint, label double, features array<double>",
    # Extended feature vectors for a subset of the catalogue.
    "wide_points": "song_id bigint, label double, features array<double>",
    # Messages for new or re-measured songs. May contain late or duplicate records.
    "song_feed": (
        "message_id bigint, song_id bigint, sent_at timestamp, label double, features array<double>"
    ),
    # Release years confirmed afterwards. May contain late or duplicate records.
    "year_reports": "report_id bigint, song_id bigint, release_year int, reported_at timestamp",
    # Actual and predicted years from external predictors. May contain late or duplicate records.
    "scored_pairs": (
        "score_id bigint, run_id bigint, song_id bigint, label double, prediction double,"
        " scored_at timestamp"
    ),
    # Stored model coefficients; `serving` flags the models in use.
    "linear_models": (
        "model_id bigint, model_name string, weights array<double>, intercept double,"
        " label_offset double, serving boolean"
    ),
    # User-submitted hyperparameter combinations to evaluate.
    "search_cells": (
        "cell_id bigint, search_name string, interactions boolean, step double, max_iter int,"
        " reg double"
    ),
}

BATCH_BYTES = 2**34


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a table as a file stream, with about `batch_bytes` per micro-batch."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file stream source rejects a path to a single file but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
