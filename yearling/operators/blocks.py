"""Cache points as packed matrices for training algorithms that make multiple passes."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from yearling.functions.labels import calendar_year, label_offset_candidate
from yearling.operators.batches import (
    slice_batches,
    labelled_matrix,
    to_numeric_vector,
    group_indices_by_key,
)
from yearling.operators.summaries import MERGE_LANES
from yearling.sources.frames import ddl_to_arrow_schema, create_record_batch

_BLOCK_SCHEMA = "split string, n_rows int, offset double, packed binary"
_SUM_SCHEMA = "packed binary"
# Keep blocks small to limit the memory used by a full Arrow or cache batch.
_BLOCK_BYTES = 2**14
# Maximum number of blocks per kernel call.
_RUN = 64

# Maps a feature matrix and its labels to a vector that is additive across rows.
Kernel = Callable[[np.ndarray, np.ndarray], np.ndarray]


class PointBlocks:
    """Aggregates a kernel over a split. Packed blocks are read by copy, without row conversion."""

    def __init__(self, blocks: DataFrame, width: int):
        self.width = width
        self._blocks = blocks
        split_stats = (
            blocks.groupBy("split").agg(F.sum("n_rows"), F.min("offset")).collect()
        )
        self.n_rows = {split: n_rows for split, n_rows, _ in split_stats}
        self.label_offset = min(
            (min_offset for _, _, min_offset in split_stats), default=None
        )
        self._needs_lanes = blocks.rdd.getNumPartitions() > MERGE_LANES

    def mean(self, split: str, kernel: Kernel) -> np.ndarray:
        """Average `kernel` over a non-empty split's rows, with labels shifted by `label_offset`."""
        width = self.width
        label_offset = self.label_offset

        def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matrices = (
                _unpack(batch).reshape(-1, width + 1)
                for batch in slice_batches(batches, _RUN)
            )
            return _sum_and_pack(
                kernel(m[:, :-1], m[:, -1] - label_offset) for m in matrices
            )

        blocks = self._blocks.filter(col("split") == split).select("packed")
        partial_sums = blocks.mapInArrow(apply_kernel, _SUM_SCHEMA)
        if self._needs_lanes:
            bucketed_sums = partial_sums.withColumn(
                "lane", spark_partition_id() % MERGE_LANES
            )
            partial_sums = bucketed_sums.repartition("lane").mapInArrow(
                _sum_packed_batches, _SUM_SCHEMA
            )
        return (
            sum(np.frombuffer(row.packed) for row in partial_sums.collect())
            / self.n_rows[split]
        )


@contextmanager
def cached_blocks(points: DataFrame, width: int) -> Iterator[PointBlocks]:
    """Cache points that have a `split` column. Blocks are recomputed if an executor is lost."""
    block_schema = ddl_to_arrow_schema(_BLOCK_SCHEMA)
    block_rows = max(1, _BLOCK_BYTES // (8 * (width + 1)))

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = labelled_matrix(batch).reshape(len(batch), width + 1)
            for split, indices in group_indices_by_key(batch["split"]):
                blocks = np.split(
                    values[indices], range(block_rows, len(indices), block_rows)
                )
                offset = to_numeric_vector(batch["offset"], "label offset")[
                    indices
                ].min()
                yield create_record_batch(
                    ((split, len(b), offset, b.tobytes()) for b in blocks), block_schema
                )

    label_cols = calendar_year(points).alias("label"), label_offset_candidate(
        points
    ).alias("offset")
    blocks = (
        points.select("split", "features", *label_cols)
        .mapInArrow(pack_blocks, _BLOCK_SCHEMA)
        .persist()
    )
    try:
        yield PointBlocks(blocks, width)
    finally:
        blocks.unpersist()


def _unpack(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch["packed"].to_pylist()))


def _sum_and_pack(vectors: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    total = sum(vectors)
    if isinstance(total, np.ndarray):
        yield pa.record_batch({"packed": [total.tobytes()]})


def _sum_packed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _sum_and_pack(
        _unpack(batch).reshape(len(batch), -1).sum(axis=0) for batch in batches
    )
