"""Near-duplicate document detection using an inverted index on MinHash signature coordinates.

1. Deduplicate documents with identical shingle sets, keeping the lowest `doc_id`.
2. Index each remaining document by its (coordinate, value) pairs, called *tokens*.
3. Apply prefix filtering: two documents with t collisions out of n share a token among the
   n - t + 1 rarest of each. Keeping only these prefixes removes boilerplate from the posting lists.
4. Partition the documents still indexed into blocks of bounded size. Each pair of blocks sharing a
   posting list is compared in one task, which counts collisions, verifies candidates against the
   full shingle sets, and returns a spanning forest instead of all matching pairs.
5. First compare each block only with itself and one other, which connects a duplicate cluster of
   any size in linear work. Then compare the remaining pairs, skipping those within one component.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_agg,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
)

from yearling.llm.arrays import (
    from_list_array,
    mix64,
    lengths_to_offsets,
    to_binary_array,
    to_list_array,
)
from yearling.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    local_connected_components,
)
from yearling.llm.frames import (
    annotate_texts,
    filter_by_keys,
    skew_join_aggregate,
    stored,
    valid_text,
    salt_keys,
)
from yearling.llm.shingles import SimilarityConfig, intersection_sizes

BLOCK_DOCS = 256
# When sizing blocks, a long document counts as one document per this many shingles.
PLACE_SHINGLES = 2_048


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    Texts are split on ASCII whitespace, and A to Z are lowercased. `component_id` is the lowest
    `doc_id` in a connected component of similar texts, and that document is kept. Rows with a null
    `doc_id`, a null text or no words match nothing and are kept. Rows that share a `doc_id` are
    treated as one document, which can match on any of its texts.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    sketches = stored(_compute_sketches(texts, similarity), "sketches")
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    duplicates = stored(
        _find_duplicate_sets(valid_sketches.select("doc_id", "set_key")), "copies"
    )
    deduplicated = filter_by_keys(
        valid_sketches, duplicates.select("doc_id", "set_key"), "anti"
    )

    prefixes = stored(
        _compute_prefixes(deduplicated, similarity.min_collisions), "prefixes"
    )
    candidate_texts = filter_by_keys(texts, prefixes.select("doc_id"), "semi")
    candidate_texts = stored(candidate_texts.select("doc_id", valid_text()), "posted")

    long_docs = _long_documents(valid_sketches)
    blocks = _assign_blocks(
        prefixes.withColumn("component", col("doc_id")), block_docs, long=long_docs
    )
    edges = _compare(blocks, _initial_block_pairs(blocks), candidate_texts, similarity)
    roots = connected_components(edges.union(duplicates.select("doc_id", "root")))

    unresolved = stored(_unresolved_prefixes(blocks, roots), "unsettled")
    if not unresolved.isEmpty():
        blocks = _assign_blocks(
            _with_large_component(unresolved, block_docs),
            block_docs,
            "crowd",
            long=long_docs,
        )
        edges = _compare(
            blocks, _remaining_block_pairs(blocks), candidate_texts, similarity
        )
        roots = connected_components(edges.union(roots))

    groups = _with_component(sketches.select("doc_id", "n_shingles"), roots)
    groups = groups.withColumnRenamed("component", "component_id")
    return groups.withColumn("kept", expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by `near_duplicate_groups`, deduplicated on `doc_id` and `text`."""
    groups = near_duplicate_groups(docs, similarity)
    dropped_ids = stored(groups.filter("NOT kept").select("doc_id"), "dropped")
    return _drop_exact_duplicates(filter_by_keys(docs, dropped_ids, "anti"))


def _drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate on `doc_id` and `text`, comparing only rows with a duplicate or null ID."""
    counts = docs.groupBy("doc_id").agg(count("*").alias("rows"))
    duplicate_ids = stored(counts.filter("rows > 1").select("doc_id"), "repeated")
    if duplicate_ids.isEmpty():
        return docs
    unique_docs = filter_by_keys(
        docs.filter("doc_id IS NOT NULL"), duplicate_ids, "anti"
    )
    candidates = filter_by_keys(docs, duplicate_ids, "semi").union(
        docs.filter("doc_id IS NULL")
    )
    return unique_docs.union(candidates.dropDuplicates(["doc_id", "text"]))


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute the size, 128-bit fingerprint and MinHash signature of each text's shingle set."""

    def sketch_chunk(chunk: pa.Array):
        shingles, offsets = sets = similarity.shingle_sets(chunk)
        sums = [
            lengths_to_offsets(hashes.view(np.int64))[offsets]
            for hashes in (shingles, mix64(shingles))
        ]
        keys = np.diff(np.column_stack(sums), axis=0).ravel()
        row_offsets = np.arange(len(offsets))
        signatures = to_list_array(
            similarity.signatures(sets).ravel(), row_offsets * similarity.coordinates
        )
        return np.diff(offsets), to_binary_array(keys, 2 * row_offsets), signatures

    schema = "n_shingles bigint, set_key binary, signature array<bigint>"
    return annotate_texts(texts, sketch_chunk, schema).drop("text")


def _find_duplicate_sets(set_keys: DataFrame) -> DataFrame:
    """Return rows that share a shingle set with a lower `doc_id`, with the lowest ID as `root`."""
    roots = set_keys.groupBy("set_key").agg(
        F.min("doc_id").alias("root"), count("*").alias("n")
    )
    return skew_join_aggregate(
        set_keys, roots.filter("n > 1").drop("n"), "set_key"
    ).filter("doc_id != root")


def _compute_prefixes(sketches: DataFrame, min_collisions: int) -> DataFrame:
    """Return `doc_id` and `prefix`, dropping unshared tokens and documents with an empty prefix."""
    postings = sketches.select("doc_id", explode("signature").alias("token"))
    shared_tokens = (
        postings.groupBy("token").agg(count("*").alias("holders")).filter("holders > 1")
    )
    rarest_first = sort_array(collect_set(struct("holders", "token")))["token"]
    ranked = (
        skew_join_aggregate(postings, shared_tokens, "token")
        .groupBy("doc_id")
        .agg(rarest_first.alias("all"))
    )
    prefix_length = size("all") - min_collisions + 1
    return ranked.filter(prefix_length > 0).select(
        "doc_id", F.slice("all", 1, prefix_length).alias("prefix")
    )


def _explode_postings(prefixes: DataFrame) -> DataFrame:
    return prefixes.withColumn("token", explode("prefix")).drop("prefix")


def _with_component(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("root", "doc_id")).drop("root")


def _long_documents(sketches: DataFrame) -> DataFrame:
    """Return documents over `PLACE_SHINGLES` shingles, with their block-sizing weight as `places`."""
    long_docs = sketches.filter(col("n_shingles") > PLACE_SHINGLES)
    return long_docs.groupBy("doc_id").agg(
        (F.sum("n_shingles") / PLACE_SHINGLES).alias("places")
    )


def _assign_blocks(
    prefixes: DataFrame,
    block_docs: int,
    *partition_cols: str,
    long: DataFrame | None = None,
) -> DataFrame:
    """Assign each document a `block`. This affects the number of comparisons, not the matches.

    A document's parent is the lowest `doc_id` in its posting lists, and documents are grouped by
    grandparent. Documents that differ in `partition_cols` never share a block, and those in `long`
    count more towards the block size.
    """
    postings = _explode_postings(prefixes)
    heads = postings.groupBy("token").agg(F.min("doc_id").alias("head"))
    parents = skew_join_aggregate(postings, heads, "token").groupBy(
        "doc_id", "component", *partition_cols
    )
    parents = stored(
        parents.agg(F.min("head").alias("head"), array_agg("token").alias("prefix")),
        "led",
    )
    grandparents = parents.selectExpr("doc_id AS head", "head AS home")
    joined = parents.join(grandparents, "head")
    weight = lit(1)
    if long is not None:
        joined = joined.join(long, "doc_id", "left")
        weight = coalesce("places", weight)
    salted = salt_keys(joined, ["home", *partition_cols], "doc_id", block_docs, weight)
    block_id = xxhash64("home", "lane", *partition_cols).alias("block")
    return stored(salted.select("doc_id", "prefix", "component", block_id), "blocks")


def _with_large_component(prefixes: DataFrame, block_docs: int) -> DataFrame:
    """Add `crowd`: the component ID if the component would fill much of a block, otherwise null.

    Each large component gets dedicated blocks, which need not be compared with each other.
    """
    sizes = prefixes.groupBy("component").agg(count("*").alias("size"))
    large_components = sizes.filter(4 * col("size") > max(block_docs, 4))
    large_components = large_components.selectExpr("component", "component AS crowd")
    return skew_join_aggregate(prefixes, large_components, "component", "left")


def _initial_block_pairs(blocks: DataFrame) -> DataFrame:
    """Pair each block with itself and with the lowest block it shares a posting list with."""
    postings = _explode_postings(blocks)
    min_blocks = postings.groupBy("token").agg(F.min("block").alias("first"))
    pairs = (
        skew_join_aggregate(postings, min_blocks, "token")
        .groupBy("block")
        .agg(F.min("first").alias("a"))
    )
    return pairs.selectExpr(
        "explode(array_distinct(array(a, block))) AS a", "block AS b"
    )


def _unresolved_prefixes(blocks: DataFrame, roots: DataFrame) -> DataFrame:
    """Restrict prefixes to tokens whose posting lists span multiple blocks and multiple components."""
    postings = _explode_postings(_with_component(blocks, roots))
    is_unresolved = expr(
        "min(block) != max(block) AND min(component) != max(component)"
    )
    unresolved_tokens = (
        postings.groupBy("token").agg(is_unresolved.alias("open")).filter("open")
    )
    unresolved_postings = skew_join_aggregate(
        postings, unresolved_tokens, "token", "semi"
    )
    return unresolved_postings.groupBy("doc_id", "component").agg(
        collect_list("token").alias("prefix")
    )


def _remaining_block_pairs(blocks: DataFrame) -> DataFrame:
    """Return block pairs that have documents from different components in the same posting list.

    Each block is joined to the list's distinct component ranges first, and then to their blocks.
    This avoids generating all pairs among the many blocks of one large component.
    """
    left = (
        _explode_postings(blocks)
        .groupBy("token", "block")
        .agg(F.min("component"), F.max("component"))
    )
    left = stored(left, "lists").toDF("token", "a", "a_low", "a_high")
    right = left.toDF("token", "b", "b_low", "b_high")
    range_keys = ["token", "b_low", "b_high"]
    spans_components = least("a_low", "b_low") != greatest("a_high", "b_high")
    candidates = skew_join_aggregate(
        left, right.select(range_keys).distinct(), "token"
    ).filter(spans_components)
    return (
        candidates.join(right, range_keys).filter("a <= b").select("a", "b").distinct()
    )


def _compare(
    blocks: DataFrame,
    meetings: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Compare each block pair in `meetings` and return edges that merge near-duplicates' components."""

    def find_edges(docs: pa.Table) -> pa.Table:
        components, labels = np.unique(
            docs["component"].to_numpy(), return_inverse=True
        )
        block_ids = docs["block"].to_numpy()
        is_candidate = np.triu(
            intersection_sizes(from_list_array(docs["prefix"].combine_chunks())) > 0, 1
        )
        is_candidate &= labels[:, None] != labels
        if block_ids.min() != block_ids.max():
            is_candidate &= block_ids[:, None] != block_ids
        left, right = np.nonzero(is_candidate)
        if len(left):
            sets = similarity.shingle_sets(docs["text"].combine_chunks())
            left, right = similarity.colliding(similarity.signatures(sets), left, right)
            left, right = similarity.confirmed(sets, left, right)
        roots = components[
            local_connected_components(len(components), labels[left], labels[right])
        ]
        return pa.table({"node": components, "root": roots}).filter(components != roots)

    exploded_pairs = meetings.withColumn(
        "block", explode(array_distinct(array("a", "b")))
    )
    pair_docs = blocks.join(exploded_pairs, "block").join(texts, "doc_id")
    return pair_docs.groupBy("a", "b").applyInArrow(find_edges, EDGE_SCHEMA)
