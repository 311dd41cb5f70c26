"""Partition feature space into similarly sized cells with a k-means tree, and search the cells.

The tree is stored as one table per level, so it scales with the data. Levels with up to
`MAX_SENT_CENTRES` centroids are shipped to the tasks; larger levels are joined to the rows.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    first,
    flatten,
    lit,
    sequence,
    sort_array,
    when,
    zeroifnull,
)

from yearling.functions.splits import hash_bucket, hash_fraction
from yearling.operators.batches import (
    to_feature_matrix,
    coalesce_batches,
    to_list_array,
    group_indices_by_key,
)
from yearling.operators.grouping import settled
from yearling.operators.nearby import (
    SENTINEL_DISTANCE,
    nearest_k_indices,
    ranked_nearest,
)
from yearling.sources.folders import materialize

MAX_FANOUT = 1_024
MAX_SENT_CENTRES = 2**17
# A region with more members or queries than this is searched in multiple tasks.
TASK_ROWS = 1_000_000

_SORTED_ROWS = 500_000
_VISITORS_AT_ONCE = 50_000
_MEETING = ("region", "block", "shard")
_SAMPLE_PER_CENTRE = 64
_KMEANS_STEPS = 4
_CENTRE_SCHEMA = "cell bigint, id bigint, features array<double>"
_FOUND_SCHEMA = "song_id bigint, label double, found array<struct<distance double, id bigint, year double>>"


class _Cell(NamedTuple):
    """The members of one cell, sorted by ascending id."""

    ids: np.ndarray
    years: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class CellTree:
    """A hierarchical k-means index.

    `top` holds the deepest level of centroids that is shipped to the tasks. `levels` holds the
    levels below it, keyed by `cell` and `id`.

    Each range of `region_cells` consecutive cells is searched together. In a multi-level tree,
    these are the children of one parent `cell`.
    """

    ids: np.ndarray
    top: np.ndarray
    levels: list[DataFrame]
    region_cells: int

    @classmethod
    def grow(
        cls,
        songs: DataFrame,
        n_songs: int,
        cell_rows: int,
        min_rows: int,
        max_fanout: int,
    ) -> tuple["CellTree", DataFrame]:
        """Build a tree and return it along with the songs, each assigned to a `cell`.

        Cells contain at least `min_rows` rows where possible.
        """
        n_cells = max(2, math.ceil(n_songs / cell_rows))
        depth = math.ceil(math.log(n_cells, max_fanout))
        fanout = math.ceil(n_cells ** (1 / depth))
        sample_size = fanout * max(_SAMPLE_PER_CENTRE, 4 * min_rows)
        sample_hash = hash_fraction(lit("tree"), "song_id")

        def fit_centroids(sample: pa.Table) -> np.ndarray:
            return kmeans(
                to_feature_matrix(sample.sort_by("song_id")["features"]),
                fanout,
                min_rows,
            )

        def split_cell(sample: pa.Table) -> pa.Table:
            centroids = fit_centroids(sample)
            cell = np.full(len(centroids), sample["cell"][0].as_py())
            ids = cell * fanout + np.arange(len(centroids))
            return pa.table(
                {"cell": cell, "id": ids, "features": to_list_array(centroids)}
            )

        top = fit_centroids(
            songs.filter(sample_hash <= sample_size / n_songs).toArrow()
        )
        tree = cls(
            np.arange(len(top)), top, [], fanout if depth > 1 else math.isqrt(fanout)
        )
        assigned = _assign_primary_cell(tree.visits(songs, beam=1))
        for _ in range(depth - 1):
            sizes = settled(assigned.groupBy("cell").count())
            sample = assigned.join(sizes, "cell").filter(
                sample_hash <= sample_size / col("count")
            )
            level = sample.groupBy("cell").applyInArrow(split_cell, _CENTRE_SCHEMA)
            level = materialize(level, "centres")
            if not tree.levels and level.count() <= MAX_SENT_CENTRES:
                collected = level.toArrow().sort_by("id")
                tree = cls(
                    collected["id"].to_numpy(),
                    to_feature_matrix(collected["features"]),
                    [],
                    fanout,
                )
                assigned = _assign_primary_cell(tree._nearest_child(assigned))
            else:
                tree.levels.append(level)
                queries = assigned.withColumn("cells", array("cell"))
                assigned = _assign_primary_cell(tree._descend(queries, level, beam=1))
        return tree, assigned

    def visits(self, songs: DataFrame, beam: int) -> DataFrame:
        """Add a `cells` column with each song's `beam` nearest cells, nearest first."""
        ids, top = self.ids, self.top

        @arrow_udf("array<bigint>")
        def find_nearest_centroids(features: pa.Array) -> pa.Array:
            return to_list_array(
                ids[ranked_nearest(to_feature_matrix(features), top, beam)[0]]
            )

        queries = songs.withColumn("cells", find_nearest_centroids("features"))
        for level in self.levels:
            queries = self._descend(materialize(queries, "visits"), level, beam)
        return queries

    def _nearest_child(self, assigned: DataFrame) -> DataFrame:
        """Set `cells` to the nearest child of each song's `cell` from the level above `top`."""
        ids, top = self.ids, self.top
        parents = ids // self.region_cells

        @arrow_udf("array<bigint>")
        def find_nearest_child(cell: pa.Array, features: pa.Array) -> pa.Array:
            vectors = to_feature_matrix(features)
            child_ids = np.zeros((len(cell), 1), np.int64)
            for parent, indices in group_indices_by_key(cell):
                children = slice(*np.searchsorted(parents, [parent, parent + 1]))
                child_ids[indices] = ids[children][
                    nearest_k_indices(vectors[indices], top[children], 1)
                ]
            return to_list_array(child_ids)

        return assigned.withColumn("cells", find_nearest_child("cell", "features"))

    def _descend(self, queries: DataFrame, level: DataFrame, beam: int) -> DataFrame:
        parents_per_region = max(1, MAX_SENT_CENTRES // self.region_cells)
        children = find_nearest_members(
            queries, level.withColumn("year", lit(0.0)), beam, parents_per_region
        )
        children = children.select("song_id", col("found.id").alias("cells"))
        return queries.drop("cells").join(children, "song_id")


def _assign_primary_cell(songs: DataFrame) -> DataFrame:
    return materialize(
        songs.withColumn("cell", col("cells")[0]).drop("cells"), "placed-songs"
    )


def kmeans(sample: np.ndarray, k: int, min_members: int) -> np.ndarray:
    """Fit up to `k` centroids, dropping clusters with fewer than `min_members` sample rows.

    If no cluster reaches that size, the largest ones are kept.
    """
    sample = sample.clip(-SENTINEL_DISTANCE, SENTINEL_DISTANCE)
    centroids = np.unique(
        sample[np.random.default_rng(0).permutation(len(sample))[:k]], axis=0
    )
    for _ in range(_KMEANS_STEPS):
        assignments = nearest_k_indices(sample, centroids, 1).ravel()
        _, cluster_ids, sizes = np.unique(
            assignments, return_inverse=True, return_counts=True
        )
        centroids = np.column_stack(
            [np.bincount(cluster_ids, axis) / sizes for axis in sample.T]
        )
    sizes = np.bincount(
        nearest_k_indices(sample, centroids, 1).ravel(), minlength=len(centroids)
    )
    return centroids[sizes >= min(min_members, sizes.max())]


def find_nearest_members(
    queries: DataFrame,
    members: DataFrame,
    k: int,
    region_cells: int,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Return each query's `song_id`, `label` and exact `k` nearest members within its `cells`.

    Members have `cell`, `id`, `year` and `features`. Every `region_cells` consecutive cells form
    a region. A query is shuffled once per region it probes, rather than once per cell, and gets
    one neighbour list from each. Oversized regions are split into member shards and query blocks,
    and every block is searched against every shard.
    """
    regions = expr(
        f"explode(array_distinct(transform(cells, c -> c div {region_cells})))"
    )
    cells_in_region = expr(f"filter(cells, c -> c div {region_cells} = region)")
    queries = queries.select(col("song_id").alias("id"), "label", "features", "cells")
    queries = queries.withColumns({"region": regions, "visiting": lit(True)})
    queries = queries.withColumn("cells", cells_in_region)
    members = members.selectExpr(
        "id",
        "year AS label",
        "features",
        "array(cell) AS cells",
        f"cell div {region_cells} AS region",
        "false AS visiting",
    )
    rows = queries.unionByName(members)
    is_query = col("visiting")
    sizes = rows.groupBy("region").agg(
        ceil(count_if(is_query) / task_rows).cast("int").alias("blocks"),
        ceil(count_if(~is_query) / task_rows).cast("int").alias("shards"),
        count("*").alias("size"),
    )
    sizes = settled(sizes.filter("blocks > 0 AND shards > 0"))
    (n_rows,) = sizes.agg(zeroifnull(F.sum("size"))).first()
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, math.ceil(n_rows / _SORTED_ROWS))

    def explode_buckets(count_col: str, is_salted: Column) -> Column:
        bucket = hash_bucket(col(count_col), "id")
        all_buckets = sequence(lit(0), col(count_col) - 1)
        return explode(when(is_salted, array(bucket)).otherwise(all_buckets))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _search_cogroups(batches, k)

    candidates = (
        rows.join(sizes, "region")
        .withColumn("block", explode_buckets("blocks", is_query))
        .withColumn("shard", explode_buckets("shards", ~is_query))
        .select(*_MEETING, "visiting", "id", "label", "features", "cells")
        .repartition(n_partitions, *_MEETING)
        .sortWithinPartitions(*_MEETING, "visiting")
        .mapInArrow(search, _FOUND_SCHEMA)
        .repartition(n_partitions, "song_id")
    )
    top_k = F.slice(sort_array(flatten(collect_list("found"))), 1, k)
    return candidates.groupBy("song_id").agg(
        first("label").alias("label"), top_k.alias("found")
    )


def _search_cogroups(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Buffer each cogroup's members, which sort first, then stream its queries in batches."""
    buffered_key, members = None, None
    for (*group_key, is_query), group in groupby(
        _split_at_group_boundaries(batches), itemgetter(0)
    ):
        chunks = (chunk for _, chunk in group)
        if not is_query:
            buffered_key = group_key
            members = _group_by_cell(chunks)
        elif group_key == buffered_key:
            for queries in coalesce_batches(chunks, _VISITORS_AT_ONCE):
                yield _search_cells(queries, members, k)


def _split_at_group_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    """Split batches wherever the cogroup key or the row type (member or query) changes."""
    for batch in batches:
        keys = np.column_stack(
            [np.asarray(batch[name]) for name in (*_MEETING, "visiting")]
        )
        starts = np.flatnonzero(np.diff(keys, axis=0, prepend=-1).any(axis=1)).tolist()
        for start, stop in pairwise([*starts, len(batch)]):
            yield keys[start].tolist(), batch[start:stop]


def _group_by_cell(members: Iterator[pa.RecordBatch]) -> dict[int, _Cell]:
    chunks_by_cell = defaultdict(list)
    for batch in members:
        ids = np.asarray(batch["id"])
        years = np.asarray(batch["label"])
        features = to_feature_matrix(batch["features"])
        for cell, indices in group_indices_by_key(batch["cells"].flatten()):
            chunks_by_cell[cell].append(
                (ids[indices], years[indices], features[indices])
            )
    cells = {}
    while chunks_by_cell:
        cell, chunks = chunks_by_cell.popitem()
        ids, years, features = map(np.concatenate, zip(*chunks))
        order = np.argsort(ids, kind="stable")
        cells[cell] = _Cell(ids[order], years[order], features[order])
    return cells


def _search_cells(
    queries: pa.RecordBatch, cells: dict[int, _Cell], k: int
) -> pa.RecordBatch:
    """Return each query's `k` nearest members across its cells, ordered by distance, then id."""
    vectors = to_feature_matrix(queries["features"])
    shape = (len(queries), k)
    probe_to_query = np.repeat(
        np.arange(len(queries)), queries["cells"].value_lengths()
    )
    # Empty slots have a NaN distance, which sorts last.
    top_k = np.full(shape, np.nan), np.zeros(shape, np.int64), np.zeros(shape)
    for cell_id, probe_idx in group_indices_by_key(queries["cells"].flatten()):
        if cell_id not in cells:
            continue
        cell, query_idx = cells[cell_id], probe_to_query[probe_idx]
        member_idx, distances = ranked_nearest(vectors[query_idx], cell.features, k)
        can_improve = ~(distances[:, 0] > top_k[0][query_idx, -1])
        query_idx, member_idx = query_idx[can_improve], member_idx[can_improve]
        candidates = (
            distances[can_improve],
            cell.ids[member_idx],
            cell.years[member_idx],
        )
        merged = [
            np.hstack([field[query_idx], new]) for field, new in zip(top_k, candidates)
        ]
        order = np.lexsort([merged[1], merged[0]])[:, :k]
        for field, values in zip(top_k, merged):
            field[query_idx] = np.take_along_axis(values, order, axis=1)
    is_filled = ~np.isnan(top_k[0])
    fields = [field[is_filled] for field in top_k]
    entries = pa.StructArray.from_arrays(fields, ["distance", "id", "year"])
    offsets = np.append(0, is_filled.sum(axis=1).cumsum()).astype(np.int32)
    columns = (
        queries["id"],
        queries["label"],
        pa.ListArray.from_arrays(offsets, entries),
    )
    return pa.record_batch(list(columns), ["song_id", "label", "found"])
