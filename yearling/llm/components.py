"""Connected components of an edge list, using the alternating large-star/small-star algorithm."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from yearling.llm.frames import Columns, skew_join_aggregate, map_batches, stored
from yearling.operators.batches import coalesce_batches

EDGE_SCHEMA = "node bigint, root bigint"
EDGES_PER_PARTITION = 500_000


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to `num_nodes` - 1 of an in-memory graph with their component's minimum id."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots


def connected_components(
    input_edges: DataFrame, edges_per_batch: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Return each non-root `node` with its `root`, the minimum node id in its component.

    `input_edges` has the endpoint columns `node` and `root`; either may be the larger. Each step is
    a per-node minimum followed by a join, so no task collects a node's adjacency list. The number of
    steps is logarithmic in the length of the longest path. Between steps, each task compresses
    paths locally in batches of about `edges_per_batch` edges.
    """
    oriented_edges = input_edges.filter("node != root").select(
        greatest("node", "root").alias("node"), least("node", "root").alias("root")
    )
    edges = _contract_partitions(oriented_edges.distinct(), edges_per_batch)
    while not _is_star_forest(edges):
        edges = _contract_partitions(_small_star(_large_star(edges)), edges_per_batch)
    return edges


def _contract_partitions(edges: DataFrame, edges_per_batch: int) -> DataFrame:
    """Contract each edge batch into stars with the same connectivity and materialise the result."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in coalesce_batches(batches, edges_per_batch):
            endpoints = np.concatenate(
                [batch["node"].to_numpy(), batch["root"].to_numpy()]
            )
            nodes, local_ids = np.unique(endpoints, return_inverse=True)
            roots = nodes[
                local_connected_components(len(nodes), *np.split(local_ids, 2))
            ]
            yield nodes[nodes != roots], roots[nodes != roots]

    return stored(map_batches(edges, contract, EDGE_SCHEMA), "links")


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root")).toDF(join_key, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    joined = skew_join_aggregate(edges, _min_neighbours(edges, "root"), "root", "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = skew_join_aggregate(edges, _min_neighbours(edges, "node"), "node")
    larger_endpoint = when(col("root") == col("lowest"), col("node")).otherwise(
        col("root")
    )
    return joined.select(
        larger_endpoint.alias("node"), col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (end, upper)")
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("degree"), F.max("upper").alias("upper")
    )
    return degrees.filter("upper AND degree > 1").count() == 0
