"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, mask PII and tokenize.

Each stage takes the Spark session, the previous stage's output and the table directory. All
stages except the last preserve their input columns, including any extra ones. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from yearling.llm.decontamination import drop_contaminated, find_contamination
from yearling.llm.frames import stored
from yearling.llm.minhash import drop_near_duplicates
from yearling.llm.pieces import PieceModel, encode_pieces
from yearling.llm.pii import fit_pii_tagger, mask_pii
from yearling.llm.quality import drop_low_quality, fit_quality
from yearling.llm.shingles import SimilarityConfig
from yearling.llm.tables import (
    SENTENCEPIECE_MODEL_FILE,
    read_table,
    resolve_tokenizer_path,
    read_training_labels,
)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in `sf_dir`.

    Null text is treated as empty. If there are no labels, all rows are kept.
    """
    labels = read_training_labels(spark, sf_dir, "quality")
    return drop_low_quality(
        docs, fit_quality(read_table(spark, sf_dir, "documents"), labels)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% or higher similarity of 5-word shingles, keeping the lowest `doc_id`.

    Rows with no words or a null id are kept. Exact duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by the benchmark in `sf_dir`. Null and empty texts are kept."""
    return drop_contaminated(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute `n_chars`, preserving all rows and nulls."""
    masked = mask_pii(docs, fit_pii_tagger(docs))
    return masked.withColumn("n_chars", length("text").cast("bigint"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, SentencePiece `ids` and `n_tokens`. Null or empty text yields no tokens."""
    encoded = encode_pieces(
        docs, PieceModel.load(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    )
    return encoded.select("doc_id", "ids", size("ids").cast("bigint").alias("n_tokens"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("sentencepiece", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
