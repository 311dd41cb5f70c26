"""Release year estimation by approximate k-nearest-neighbour search on audio features.

Each reference song is assigned to a cell once. A query is routed to the regions containing its
nearest cells and compared exactly with the songs in those cells. The number of cells to probe is
calibrated against exact results for a sample of pilot queries. Results do not depend on the number
of cores or partitions.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    lit,
    posexplode,
    row_number,
    xxhash64,
)

from yearling.functions.labels import restore_calendar_years
from yearling.operators.batches import to_feature_matrix, coalesce_batches
from yearling.operators.cells import (
    MAX_FANOUT,
    TASK_ROWS,
    CellTree,
    find_nearest_members,
)
from yearling.operators.grouping import hash_sample
from yearling.operators.nearby import ranked_nearest
from yearling.sources.folders import materialize
from yearling.sources.frames import create_small_df

NEIGHBOURS = 10
CELL_ROWS = 2_000
# Target recall on the pilot queries, which determines how many cells each query probes.
PILOT_RECALL = 0.97
PILOT_QUERIES = 256

_SONG_COLUMNS = ("song_id", "label", "features")
_SCHEMA = "song_id bigint, label double, neighbour_ids array<bigint>, prediction double"
_INITIAL_BEAM_WIDTH = 64
_SCAN_BATCH_ROWS = 50_000


def neighbour_year_estimate(
    reference_df: DataFrame,
    queries_df: DataFrame,
    k: int = NEIGHBOURS,
    cell_rows: int = CELL_ROWS,
    task_rows: int = TASK_ROWS,
    max_fanout: int = MAX_FANOUT,
) -> DataFrame:
    """Return each query's `neighbour_ids`, nearest first, and their mean label as `prediction`.

    The search is approximate, with a recall of about 95%.
    """
    reference_df, queries_df = (
        restore_calendar_years(df).select(*_SONG_COLUMNS)
        for df in (reference_df, queries_df)
    )
    reference_df = materialize(_limit_duplicate_vectors(reference_df, k), "known-songs")
    queries_df = materialize(queries_df, "queries")
    n_reference = reference_df.count()
    pilot_queries = hash_sample(queries_df, "song_id", PILOT_QUERIES)
    if not (n_reference and len(pilot_queries)):
        return create_small_df(reference_df.sparkSession, [], _SCHEMA)
    tree, indexed_df = CellTree.grow(
        reference_df, n_reference, cell_rows, k, max_fanout
    )
    probes_df = materialize(
        tree.visits(
            queries_df, _calibrate_beam_width(tree, indexed_df, pilot_queries, k)
        ),
        "visits",
    )
    members_df = indexed_df.withColumnsRenamed({"song_id": "id", "label": "year"})
    year_sum = aggregate("found.year", lit(0.0), lambda acc, year: acc + year)
    return find_nearest_members(
        probes_df, members_df, k, tree.region_cells, task_rows
    ).select(
        "song_id",
        "label",
        col("found.id").alias("neighbour_ids"),
        (year_sum / array_size("found")).alias("prediction"),
    )


def _limit_duplicate_vectors(reference_df: DataFrame, k: int) -> DataFrame:
    """Keep at most k songs per distinct feature vector.

    Identical vectors cannot be split across cells, but ties are broken by lowest ID, so only the
    first k duplicates can ever be returned. Each task emits at most k of them.
    """
    duplicate_rank = row_number().over(
        Window.partitionBy(xxhash64("features")).orderBy("song_id")
    )
    return (
        reference_df.withColumn("copy", duplicate_rank)
        .filter(col("copy") <= k)
        .drop("copy")
    )


def _calibrate_beam_width(
    tree: CellTree, indexed_df: DataFrame, pilot_queries: pa.Table, k: int
) -> int:
    """Return the number of cells to probe, based on one exact scan for the pilot queries."""
    query_ids = pilot_queries["song_id"].to_numpy()
    query_features = to_feature_matrix(pilot_queries["features"])

    def find_batch_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, _SCAN_BATCH_ROWS):
            indices, distances = ranked_nearest(
                query_features, to_feature_matrix(batch["features"]), k
            )
            cells = batch["cell"].take(indices.ravel())
            columns = query_ids.repeat(indices.shape[1]), distances.ravel(), cells
            yield pa.record_batch(list(columns), ["song_id", "distance", "cell"])

    distance_window = Window.partitionBy("song_id").orderBy("distance", "cell")
    true_neighbour_cells = (
        indexed_df.select("features", "cell")
        .mapInArrow(
            find_batch_neighbours, "song_id bigint, distance double, cell bigint"
        )
        .withColumn("place", row_number().over(distance_window))
        .filter(col("place") <= k)
        .select("song_id", "cell")
        .collect()
    )
    beam_width, pilot_df = _INITIAL_BEAM_WIDTH, indexed_df.sparkSession.createDataFrame(
        pilot_queries
    ).coalesce(1)
    exploded_cells = posexplode("cells").alias("place", "cell")
    while True:
        probes = (
            tree.visits(pilot_df, beam_width)
            .select("song_id", exploded_cells)
            .toArrow()
            .to_pydict()
        )
        probe_ranks = dict(zip(zip(probes["song_id"], probes["cell"]), probes["place"]))
        neighbour_cell_ranks = [
            probe_ranks.get(query_cell, beam_width)
            for query_cell in true_neighbour_cells
        ]
        required_rank = np.quantile(neighbour_cell_ranks, PILOT_RECALL, method="higher")
        if required_rank < beam_width:
            return int(required_rank) + 1
        beam_width *= 4
