"""Near-duplicate embedding detection using NN-descent (Dong, Charikar and Li, 2011).

Identical vectors are deduplicated into one weighted *point*, and two points *match* if their cosine
similarity reaches the threshold. Each point's nearest-neighbour list is initialized from the leaves
of random hyperplane trees and refined by local joins until the number of matches converges. A list
containing only matches doubles in size. If it is still saturated at the maximum size, matches are
counted exactly over its whole component instead. Recall is then estimated by brute force on a
sample, and more trees are added if it is too low.
"""

import math
import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exists,
    expr,
    forall,
    greatest,
    lit,
    log2,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from yearling.llm import cosines
from yearling.llm.components import connected_components
from yearling.llm.frames import (
    Columns,
    skew_join_aggregate,
    map_batches,
    sample,
    stored,
    salt_keys,
    with_computed_columns,
)

_COUNTS = "node bigint, linked bigint"


@dataclass(frozen=True)
class NNDescentConfig:
    """Configuration for the NN-descent search.

    Neighbour lists hold `neighbours` to `max_neighbours` points, and leaves about `leaf_points`.
    The number of trees is chosen so that a pair at the threshold shares no leaf with probability
    `seed_miss_rate`. Refinement stops when an iteration grows the match count by a fraction of at
    most `min_progress`. Recall is estimated on `audit_points` sampled points, and the search runs
    for up to `attempts` rounds to reach `min_recall`.
    """

    threshold: float = 0.93
    neighbours: int = 8
    max_neighbours: int = 32
    leaf_points: int = 256
    seed_miss_rate: float = 0.001
    min_progress: float = 0.001
    audit_points: int = 2_000
    min_recall: float = 0.98
    attempts: int = 4

    def trees(self, depth: int) -> int:
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** depth
        if collision_prob == 1:
            return 1
        return max(
            1, math.ceil(math.log(self.seed_miss_rate) / math.log1p(-collision_prob))
        )


def embedding_groups(
    vectors: DataFrame, descent: NNDescentConfig = NNDescentConfig()
) -> DataFrame:
    """Cluster embeddings, returning `n_links`, `component_id`, `kept` and `audited_recall` per `vec_id`.

    Input rows (`vec_id`, `embedding`, `label`) match if their labels and dimensions are equal and
    their cosine similarity reaches the threshold. `component_id` is the lowest `vec_id` in the
    connected component, and that row is kept. Rows with a null label, or a vector that is null,
    zero or contains a null or non-finite value, match nothing. Rows with a null `vec_id` are
    dropped. If several rows share a `vec_id`, the valid one that sorts last is used.
    """
    deduplicated = stored(_deduplicate_vectors(vectors), "vectors")
    valid_vectors = deduplicated.filter("scope IS NOT NULL")
    points = valid_vectors.groupBy("scope", "embedding").agg(
        F.min("vec_id").alias("node"), count("*").alias("weight")
    )
    points = stored(points, "points")

    pairs = None
    for attempt in range(descent.attempts):
        seed_pairs = _local_join_groups(
            _assign_leaves(points, descent, attempt), points, descent
        )
        pairs, graph = _refine(
            seed_pairs if pairs is None else pairs.union(seed_pairs), points, descent
        )
        match_counts = _count_links(points, pairs, graph, descent)
        recall = _estimate_recall(points, match_counts, descent)
        if recall >= descent.min_recall:
            break
    else:
        warnings.warn(f"the audit found only {recall:.1%} of the links", stacklevel=2)

    assignments = valid_vectors.join(points, ["scope", "embedding"]).join(
        match_counts, "node"
    )
    assignments = assignments.select(
        "vec_id", "component", expr("linked + weight - 1").alias("n_links")
    )
    component = coalesce("component", "vec_id")
    return (
        deduplicated.select("vec_id")
        .join(assignments, "vec_id", "left")
        .select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            component.alias("component_id"),
            (col("vec_id") == component).alias("kept"),
            lit(recall).alias("audited_recall"),
        )
    )


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Return one `embedding` and blocking key (`scope`) per `vec_id`, both null if it is invalid."""
    embedding = col("embedding")
    is_finite = forall(embedding, lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("label").isNotNull()
        & is_finite
        & exists(embedding, lambda value: value != 0)
    )
    scoped_vector = struct(xxhash64("label", size(embedding)).alias("scope"), embedding)
    rows = vectors.filter("vec_id IS NOT NULL").select(
        col("vec_id").cast("bigint"), when(is_valid, scoped_vector).alias("vector")
    )
    return (
        rows.groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
        .select("vec_id", "vector.*")
    )


def _assign_leaves(points: DataFrame, descent: NNDescentConfig, seed: int) -> DataFrame:
    """Assign each `node` to a leaf `group` in each new tree. Oversized leaves are split by salting."""
    depth = greatest(ceil(log2(count("*") / descent.leaf_points)), lit(0)).cast("int")
    depths = stored(points.groupBy("scope").agg(depth.alias("depth")), "depths")
    max_depth = depths.agg(F.max("depth")).first()[0] or 0

    def hash_vectors(vectors: pa.ListArray) -> Iterator[Columns]:
        yield [
            cosines.hyperplane_hashes(
                vectors, descent.trees(max_depth), max_depth, seed
            )
        ]

    hashed = with_computed_columns(
        points, hash_vectors, "codes array<bigint>", col("embedding")
    )
    hashed = hashed.select("scope", "node", "codes").join(depths, "scope")
    paths = hashed.select(
        "scope", "node", "depth", posexplode("codes").alias("tree", "code")
    )
    leaf_id = xxhash64("scope", "tree", expr("code % shiftleft(1L, depth)"))
    leaves = stored(paths.select(leaf_id.alias("leaf"), "node"), "leaves")
    salted = salt_keys(leaves, ["leaf"], "node", 2 * descent.leaf_points)
    return salted.select(xxhash64("leaf", "lane").alias("group"), "node")


def _local_join_groups(
    members: DataFrame, points: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Run `cosines.local_join` on groups of bounded size, given as (`group`, `node`) rows."""
    member_vectors = members.join(points.select("node", "embedding"), "node")
    groups = member_vectors.groupBy("group").agg(
        sort_array(collect_list(struct("node", "embedding"))).alias("members")
    )
    limits = descent.threshold, max(descent.neighbours // 2, 1), descent.max_neighbours

    def run_local_join(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from cosines.local_join(batch["members"], *limits)

    groups = groups.filter(size("members") > 1).select("members")
    return stored(
        map_batches(groups, run_local_join, "node bigint, other bigint, cosine double"),
        "met",
    )


def _neighbour_lists(met: DataFrame, descent: NNDescentConfig) -> DataFrame:
    """Return each node's nearest neighbours among the pairs in `met`, ranked by `place`.

    The list size doubles, up to `max_neighbours`, until the list is no longer filled by matches.
    """
    pairs = met.dropna().groupBy("node", "other").agg(F.max("cosine").alias("cosine"))
    node_window = Window.partitionBy("node")
    ranked = pairs.withColumn(
        "place", row_number().over(node_window.orderBy(desc("cosine"), "other"))
    )
    ranked = ranked.filter(col("place") <= descent.max_neighbours)
    match_count = count_if(col("cosine") >= descent.threshold).over(node_window)
    doublings = greatest(ceil(log2((match_count + 1) / descent.neighbours)), lit(0))
    with_capacity = ranked.withColumn("room", descent.neighbours * F.pow(2, doublings))
    return stored(with_capacity.filter("place <= room").drop("room"), "graph")


def _refine(
    met: DataFrame, points: DataFrame, descent: NNDescentConfig
) -> tuple[DataFrame, DataFrame]:
    """Run local joins until convergence and return all candidate pairs and the neighbour graph."""
    is_match = col("cosine") >= descent.threshold
    graph = _neighbour_lists(met, descent)
    match_count = graph.filter(is_match).count()
    while True:
        reverse_window = Window.partitionBy("other").orderBy(desc("cosine"), "node")
        reverse_neighbours = graph.withColumn(
            "place", row_number().over(reverse_window)
        )
        reverse_neighbours = reverse_neighbours.filter(
            col("place") <= descent.neighbours
        ).select("other", "node")
        neighbourhoods = (
            graph.select("node", "other")
            .union(reverse_neighbours)
            .toDF("group", "node")
            .distinct()
        )
        new_pairs = _local_join_groups(neighbourhoods, points, descent)
        met = met.union(new_pairs)
        graph = _neighbour_lists(graph.drop("place").union(new_pairs), descent)
        prev_count = match_count
        match_count = graph.filter(is_match).count()
        if match_count - prev_count <= descent.min_progress * prev_count:
            return met, graph


def _count_links(
    points: DataFrame, met: DataFrame, graph: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Return each `node`, its `component` and the total weight of other matching points (`linked`)."""
    is_match = col("cosine") >= descent.threshold
    edges = met.filter(is_match | col("cosine").isNull())
    roots = connected_components(edges.select("node", col("other").alias("root")))
    assignments = points.join(roots, "node", "left").withColumn(
        "component", coalesce("root", "node")
    )
    saturated = graph.filter(is_match & (col("place") == descent.max_neighbours))
    dense_components = (
        assignments.join(saturated, "node", "semi").select("component").distinct()
    )
    dense_points = stored(
        skew_join_aggregate(assignments, dense_components, "component", "semi"),
        "crowded",
    )

    symmetric_edges = met.filter(is_match).selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    sparse_edges = symmetric_edges.join(dense_points, "node", "anti").distinct()
    weights = points.select(col("node").alias("other"), col("weight").alias("linked"))
    counts = sparse_edges.join(weights, "other").select("node", "linked")
    if not dense_points.isEmpty():
        counts = counts.union(_count_component_links(dense_points, descent))
    totals = counts.groupBy("node").agg(F.sum("linked").alias("linked"))
    match_counts = (
        assignments.select("node", "component")
        .join(totals, "node", "left")
        .fillna(0, "linked")
    )
    return stored(match_counts, "found")


def _count_component_links(members: DataFrame, descent: NNDescentConfig) -> DataFrame:
    """Return partial counts (`_COUNTS`) of all matches within components, without emitting pairs.

    Points within half the threshold angle of their component's centroid form its *core*. Core
    points all match each other, so only block pairs involving non-core points are compared.
    """
    members = stored(_with_core_flag(members, descent.threshold), "cores")
    core_points = members.filter("core")
    totals = core_points.groupBy("component").agg(F.sum("weight").alias("total"))
    core_counts = skew_join_aggregate(core_points, totals, "component").selectExpr(
        "node", "total - weight"
    )

    salted = salt_keys(members, ["component", "core"], "node", 2 * descent.leaf_points)
    blocks = salted.groupBy("component", "core", "lane").agg(
        collect_list(struct("node", "weight", "embedding")).alias("members")
    )
    left = stored(blocks, "blocks")
    right = left.toDF("component", "other_core", "other_lane", "others")
    left_keys = left.drop("members")
    right_keys = right.drop("others")
    core_to_non_core = left_keys.filter("core").join(
        right_keys.filter("NOT other_core"), "component"
    )
    block_pairs = (
        left_keys.filter("NOT core")
        .join(right_keys, "component")
        .union(core_to_non_core)
    )
    block_pairs = block_pairs.join(left, left.columns[:3]).join(
        right, right.columns[:3]
    )

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for left_block, right_block in zip(batch["members"], batch["others"]):
                yield cosines.sum_neighbour_weights(
                    left_block.values, right_block.values, descent.threshold
                )

    return map_batches(
        block_pairs.select("members", "others"), count_matches, _COUNTS
    ).union(core_counts)


def _with_core_flag(members: DataFrame, threshold: float) -> DataFrame:
    # Counts are correct for any centre, but using the mean gives a large core.
    vector = array_to_vector(col("embedding").cast("array<double>"))
    mean = vector_to_array(Summarizer.mean(vector))
    centroids = members.groupBy("component").agg(mean.alias("centre"))
    min_cosine = math.cos(math.acos(threshold) / 2) + 1e-9

    def is_core(vectors: pa.ListArray, centroid: pa.ListArray) -> Iterator[Columns]:
        yield [cosines.pairwise_row_cosines(vectors, centroid) >= min_cosine]

    joined = skew_join_aggregate(members, centroids, "component")
    flagged = with_computed_columns(
        joined, is_core, "core boolean", col("embedding"), col("centre")
    )
    return flagged.select("component", "core", "node", "weight", "embedding")


def _estimate_recall(
    points: DataFrame, match_counts: DataFrame, descent: NNDescentConfig
) -> float:
    """Return the mean recall over the sampled points that have at least one true match."""
    sampled = sample(points, descent.audit_points, "node").toArrow()
    if not len(sampled):
        return 1.0
    scopes = sampled["scope"].to_numpy()
    queries = sampled.to_struct_array().combine_chunks()
    queries_by_scope = {
        scopes[idx[0]]: queries.take(idx) for idx in cosines.group_indices(scopes)
    }

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            batch_scopes = batch["scope"].to_numpy()
            for idx in cosines.group_indices(batch_scopes):
                if batch_scopes[idx[0]] in queries_by_scope:
                    candidates = batch.take(idx).to_struct_array()
                    yield cosines.sum_neighbour_weights(
                        queries_by_scope[batch_scopes[idx[0]]],
                        candidates,
                        descent.threshold,
                    )

    counts = map_batches(points, count_matches, _COUNTS).filter("linked > 0")
    ground_truth = counts.groupBy("node").agg(F.sum("linked").alias("true_links"))
    recall = (
        ground_truth.join(match_counts, "node")
        .agg(avg(col("linked") / col("true_links")))
        .first()[0]
    )
    return 1.0 if recall is None else recall
