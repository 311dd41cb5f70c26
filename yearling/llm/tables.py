"""Access to the corpus tables (`<folder>/<name>.parquet`) and public tokenizer files."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    # Binary (0/1) labels for a subset of the documents.
    "labels": "doc_id bigint, quality int, toxic int",
    # Evaluation items, which must be excluded from training data.
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table's declared columns. Type widths may differ (e.g. float vs. double)."""
    columns = [field.split()[0] for field in SCHEMAS[name].split(",")]
    return spark.read.parquet(f"{folder}/{name}.parquet").select(columns)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to `name` in `folder` (default: the TOKENIZER_DIR environment variable)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def in_fold(fold: int, folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % folds == fold


def label_is_held_out() -> Column:
    """Return a predicate for the one-third of documents held out from all classifier training."""
    return in_fold(1, folds=3)


def read_training_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    """Read `doc_id` and `label_col` (aliased to `label`), excluding the holdout set."""
    labels = read_table(spark, folder, "labels").filter(~label_is_held_out())
    return labels.select("doc_id", col(label_col).alias("label"))
