"""Predefined corpus queries. Each applies one operator to a full table in the given directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from yearling.llm.decontamination import find_contamination, flag_contaminated
from yearling.llm.language import fit_language_profiles, identify_language
from yearling.llm.minhash import near_duplicate_groups
from yearling.llm.nn_descent import NNDescentConfig, embedding_groups
from yearling.llm.pieces import PieceModel, encode_pieces
from yearling.llm.pii import find_pii, fit_pii_tagger
from yearling.llm.pii_patterns import KINDS
from yearling.llm.quality import fit_quality, score_quality
from yearling.llm.repeats import remove_repeats
from yearling.llm.shingles import SimilarityConfig
from yearling.llm.tables import (
    SENTENCEPIECE_MODEL_FILE,
    WORD_TOKENIZER_FILE,
    in_fold,
    label_is_held_out,
    read_table,
    resolve_tokenizer_path,
    read_training_labels,
)
from yearling.llm.token_store import TokenStore
from yearling.llm.toxicity import fit_toxicity, score_toxicity
from yearling.sources.folders import create_temp_dir


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's toxicity probability and its prediction at a 0.7 threshold."""
    docs = read_table(spark, tables, "documents")
    model = fit_toxicity(docs, read_training_labels(spark, tables, "toxic"))
    return _select_predictions(score_toxicity(docs, model), "toxicity", 0.7)


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's probability of good quality and its prediction at a 0.5 threshold."""
    docs = read_table(spark, tables, "documents")
    weights = fit_quality(docs, read_training_labels(spark, tables, "quality"))
    return _select_predictions(score_quality(docs, weights), "quality", 0.5)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    docs = read_table(spark, tables, "documents")
    held_out = in_fold(2, folds=4)
    return identify_language(
        docs, fit_language_profiles(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        col("language").alias("lang_pred"),
        col("language_score").alias("score"),
    )


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's regex match counts, a hash of those matches, and all PII spans."""
    docs = read_table(spark, tables, "documents")

    def count_matches(kind: str) -> Column:
        return size(F.filter("pattern_spans", lambda span: span.kind == kind)).cast(
            "bigint"
        )

    def format_spans(spans_col: str) -> Column:
        formatted = transform(
            spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return find_pii(docs, fit_pii_tagger(docs)).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in KINDS),
        sha2(format_spans("pattern_spans"), 256).alias("base_sha256"),
        format_spans("pii_spans").alias("spans"),
    )


def piece_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    model = PieceModel.load(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    encoded = encode_pieces(read_table(spark, tables, "documents"), model, verify=True)
    n_tokens = size("ids").cast("bigint").alias("n_tokens")
    return encoded.select("doc_id", "ids", n_tokens, "round_trip")


def stored_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Write the corpus to a token store and return each document's offset, length and checksum."""
    store = TokenStore(spark, create_temp_dir(spark, "tokens"))
    store.write(
        read_table(spark, tables, "documents"),
        resolve_tokenizer_path(WORD_TOKENIZER_FILE),
        end_id=2,
    )
    documents = store.documents(packed=True)
    return documents.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents whose 3-word shingle similarity is at least 85%."""
    docs = read_table(spark, tables, "documents")
    return near_duplicate_groups(docs, SimilarityConfig(words=3, percent=85))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Flag benchmark contamination in each document and report the matching benchmark items."""
    docs = read_table(spark, tables, "documents")
    return flag_contaminated(
        docs, find_contamination(docs, read_table(spark, tables, "benchmark"))
    )


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return per-document statistics."""
    deduplicated = remove_repeats(read_table(spark, tables, "documents"), length=50)
    removed_bytes = aggregate(
        "removed", lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )
    return deduplicated.select(
        "doc_id",
        (length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Group embeddings with the same label and a cosine similarity of at least 0.93."""
    return embedding_groups(
        read_table(spark, tables, "embeddings"), NNDescentConfig(threshold=0.93)
    )


def _select_predictions(
    scored_docs: DataFrame, score_col: str, threshold: float
) -> DataFrame:
    return scored_docs.select(
        "doc_id",
        label_is_held_out().alias("held_out"),
        col(score_col).alias("score"),
        (col(score_col) >= threshold).cast("int").alias("predicted"),
    )
