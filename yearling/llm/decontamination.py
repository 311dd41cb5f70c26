"""Detect benchmark contamination in documents using approximate substring matching."""

import math
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    length,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from yearling.llm.frames import filter_by_keys, map_chunks, stored, valid_text
from yearling.llm.qgram import PassageIndex, MatchConfig

INDEX_CHARACTERS = 1_000_000

_MATCH_SCHEMA = "doc_id bigint, item_id bigint, start bigint, end bigint, edits bigint"
_CHUNK_BYTES = 2**19


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    index_characters: int = INDEX_CHARACTERS,
) -> DataFrame:
    """Return one row per matching pair of document and `benchmark` item (`item_id`, `text`).

    `start` and `end` are code point offsets spanning all matched passages, and `edits` is the
    minimum edit distance. Matching ignores case, punctuation and whitespace. Null and empty texts
    never match, and rows with the same id are treated as one.

    The documents are never shuffled. The benchmark is sent to the executors in shards of about
    `index_characters` characters, and each shard requires one scan of the documents.
    """
    items = benchmark.select(col("item_id").cast("bigint"), valid_text()).distinct()
    total_characters = items.agg(F.sum(length("text"))).first()[0] or 0
    num_shards = max(1, math.ceil(total_characters / index_characters))
    shard_expr = pmod(xxhash64("item_id", "text"), lit(num_shards))
    eligible_items = items.filter(length("text") >= config.min_length)
    texts = docs.select("doc_id", valid_text())
    shard_matches = [
        _find_matches(
            texts, eligible_items.filter(shard_expr == shard_id).toArrow(), config
        )
        for shard_id in range(num_shards)
    ]
    return _merge_matches(reduce(DataFrame.union, shard_matches))


def flag_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return `doc_id`, `contaminated`, the matched `item_ids` and `min_edits` per row of `docs`."""
    matches_by_doc = matches.groupBy(col("doc_id").alias("quoting")).agg(
        sort_array(collect_list("item_id")).alias("item_ids"),
        F.min("edits").alias("min_edits"),
    )
    joined = docs.select("doc_id").join(
        matches_by_doc, expr("doc_id <=> quoting"), "left"
    )
    return joined.select(
        "doc_id",
        col("min_edits").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        "min_edits",
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop rows whose `doc_id` is in `matches`. Rows with a null id are treated as one document."""
    contaminated_ids = stored(matches.select("doc_id").distinct(), "quoting")
    clean_docs = filter_by_keys(docs, contaminated_ids, "anti")
    return (
        clean_docs
        if contaminated_ids.filter("doc_id IS NULL").isEmpty()
        else clean_docs.filter("doc_id IS NOT NULL")
    )


def _find_matches(texts: DataFrame, items: pa.Table, config: MatchConfig) -> DataFrame:
    index = PassageIndex(items["text"].combine_chunks(), config)
    item_ids = items["item_id"].combine_chunks()

    def search_chunk(chunk: pa.RecordBatch):
        text_idx, item_idx, start, end, edits = index.matches(chunk["text"]).T
        return (
            chunk["doc_id"].take(text_idx),
            item_ids.take(item_idx),
            start,
            end,
            edits,
        )

    return stored(map_chunks(texts, search_chunk, _MATCH_SCHEMA, _CHUNK_BYTES), "leaks")


def _merge_matches(matches: DataFrame) -> DataFrame:
    return matches.groupBy("doc_id", "item_id").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("edits").alias("edits"),
    )
