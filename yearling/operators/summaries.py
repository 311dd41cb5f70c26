"""Aggregate points into moments for a small number of groups in a single scan.

Each task aggregates its partition into one small matrix per group. Only these matrices are
shuffled, never the input rows, so group skew is not a concern. Training, tuning and evaluating
linear models then requires only this scan, regardless of the number of models or iterations.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id

from yearling.functions import ColumnOrName, as_column
from yearling.functions.labels import calendar_year, label_offset_candidate
from yearling.functions.splits import SPLITS
from yearling.operators.batches import (
    slice_batches,
    labelled_matrix,
    to_numeric_vector,
    group_indices_by_key,
)
from yearling.session import default_settings
from yearling.solvers.factor import Factor
from yearling.solvers.moments import Moments
from yearling.sources.frames import ddl_to_arrow_schema, create_record_batch

# Maximum number of tasks that merge partial moments. Each emits one matrix per group.
MERGE_LANES = 32
# Rows per batch during feature expansion, sized to fit in the CPU cache.
_EXPANDED_ROWS = 2_500
# Rows have a fixed width, so Spark's row limit already bounds the Arrow batch size. This value
# disables Spark's per-row batch size check, which reduces scan time by 20%.
_UNMEASURED_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}

# Maps a matrix with one row per feature to a matrix with one row per term.
Expansion = Callable[[np.ndarray], np.ndarray]
Summary = Moments | Factor
Groups = dict[object, Summary]
# Yields (grouping index, group key, row indices) for each group in a batch.
Membership = Callable[[pa.RecordBatch], Iterable[tuple[int, object, np.ndarray]]]


def distinct_products(features: np.ndarray) -> np.ndarray:
    """Return the features followed by the products x_i * x_j for i <= j.

    Skipping the symmetric duplicates avoids most of the computation.
    """
    return np.concatenate(
        [features, *(feature * features[i:] for i, feature in enumerate(features))]
    )


def _mirror_products(moments: Summary) -> Summary:
    """Expand the moments of `distinct_products` to cover the features and all ordered products."""
    width = (math.isqrt(9 + 8 * moments.n_terms) - 3) // 2
    term_indices = np.zeros((width, width), int)
    term_indices[np.triu_indices(width)] = np.arange(width, moments.n_terms)
    return moments.select(
        [*range(width), *np.maximum(term_indices, term_indices.T).ravel()]
    )


def product_term_index(width: int, i: int, j: int) -> int:
    """Return the index of the x_i * x_j term in an interaction model."""
    return width + width * i + j


def _merge_summaries(batches: Iterable[pa.RecordBatch], kind: type[Summary]) -> Groups:
    merged = defaultdict(kind.empty)
    for batch in batches:
        group_keys = zip(batch["grouping"].to_pylist(), batch["key"].to_pylist())
        for group_key, serialized in zip(group_keys, batch["moments"]):
            merged[group_key] += kind.from_vector(np.frombuffer(serialized.as_py()))
    return merged


def moments_by_membership(
    points: DataFrame,
    keys: Sequence[ColumnOrName],
    assign_groups: Membership,
    expand: Expansion | None = None,
    weight: ColumnOrName | None = None,
    kind: type[Summary] = Moments,
) -> dict[int, Groups]:
    """Compute moments for each group in a single scan, indexed by grouping and key.

    `assign_groups` receives batches whose leading columns are `keys`, and must yield keys of the
    same type as the first column. Labels are aggregated as calendar years. If `points` has a
    `label_offset` column, it is used as `min_label`.
    """
    is_weighted = weight is not None
    input_df = points.select(
        *(as_column(key).alias(f"key_{index}") for index, key in enumerate(keys)),
        "features",
        calendar_year(points).alias("label"),
        label_offset_candidate(points).alias("offset"),
        *([as_column(weight).alias("weight")] if is_weighted else []),
    )
    schema = f"grouping int, key {input_df.schema[0].dataType.simpleString()}, moments binary"
    arrow_schema = ddl_to_arrow_schema(schema)

    def serialize_groups(groups: Groups) -> pa.RecordBatch:
        rows = (
            (*group_key, moments.to_vector().tobytes())
            for group_key, moments in groups.items()
        )
        return create_record_batch(rows, arrow_schema)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = defaultdict(kind.empty)
        for batch in slice_batches(batches, _EXPANDED_ROWS) if expand else batches:
            values = labelled_matrix(batch)
            offsets = to_numeric_vector(batch["offset"], "label offset")
            weights = (
                to_numeric_vector(batch["weight"], "weight") if is_weighted else None
            )
            for index, key, row_indices in assign_groups(batch):
                columns = np.ascontiguousarray(values.take(row_indices, axis=0).T)
                if expand:
                    columns = np.concatenate([expand(columns[:-1]), columns[-1:]])
                partial_summary = kind.of(
                    columns, weights[row_indices] if is_weighted else None
                )
                groups[index, key] += replace(
                    partial_summary, min_label=float(offsets[row_indices].min())
                )
        yield serialize_groups(groups)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield serialize_groups(_merge_summaries(batches, kind))

    partial_moments_df = (
        input_df.mapInArrow(aggregate_partition, schema)
        .withColumn("lane", spark_partition_id() % MERGE_LANES)
        .repartition("lane")
        .mapInArrow(merge_partition, schema)
    )
    with default_settings(points.sparkSession, _UNMEASURED_BATCHES):
        merged = _merge_summaries(partial_moments_df.toArrow().to_batches(), kind)
    results = defaultdict(lambda: defaultdict(kind.empty))
    for (index, key), moments in merged.items():
        results[index][key] = moments
    return results


def moments_by_groupings(
    points: DataFrame,
    groupings: Sequence[ColumnOrName],
    expand: Expansion | None = None,
    weight: ColumnOrName | None = None,
    kind: type[Summary] = Moments,
) -> list[Groups]:
    """Compute per-group moments for each grouping column in a single scan.

    The columns must share a data type and have low cardinality, e.g. splits, folds or days. Rows
    with a null key are excluded from that grouping, and missing keys map to an empty summary.
    """
    grouping_indices = range(len(groupings))

    def assign_groups(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[int, object, np.ndarray]]:
        return (
            (index, *group)
            for index in grouping_indices
            for group in group_indices_by_key(batch[index])
        )

    results = moments_by_membership(
        points, groupings, assign_groups, expand, weight, kind
    )
    return [results[index] for index in grouping_indices]


def moments_by(
    points: DataFrame,
    key: ColumnOrName,
    interactions: bool = False,
    kind: type[Summary] = Moments,
) -> Groups:
    """Compute moments by a low-cardinality key, optionally with all ordered interaction terms."""
    expand = distinct_products if interactions else None
    (groups,) = moments_by_groupings(points, [key], expand, kind=kind)
    if interactions:
        groups.update(
            {key: _mirror_products(moments) for key, moments in groups.items()}
        )
    return groups


def total_moments(
    points: DataFrame, interactions: bool = False, kind: type[Summary] = Moments
) -> Summary:
    return moments_by(points, lit(0), interactions, kind)[0]


def get_label_offset(groups: Mapping[object, Summary]) -> float:
    """Return the points' existing label offset, or else the earliest year across all groups."""
    return min((moments.min_label for moments in groups.values()), default=math.inf)


@dataclass(frozen=True)
class SplitMoments:
    """Moments of the training, validation and test splits, with their shared label offset."""

    train: Summary
    val: Summary
    test: Summary
    interactions: bool

    @classmethod
    def of(
        cls,
        points: DataFrame,
        interactions: bool = False,
        kind: type[Summary] = Moments,
    ) -> "SplitMoments":
        """Compute per-split moments from a DataFrame with a `split` column."""
        groups = moments_by(points, "split", interactions, kind)
        return cls(*(groups[split] for split in SPLITS), interactions)

    @classmethod
    def from_groups(
        cls, groups: Mapping[object, Moments], interactions: bool
    ) -> "SplitMoments":
        return cls(
            *(groups.get(split, Moments.empty()) for split in SPLITS), interactions
        )

    def by_name(self) -> dict[str, Summary]:
        return dict(zip(SPLITS, (self.train, self.val, self.test)))

    @property
    def label_offset(self) -> float:
        return get_label_offset(self.by_name())

    @property
    def width(self) -> int:
        n_terms = (self.train or self.val or self.test).n_terms
        return math.isqrt(n_terms) if self.interactions else n_terms

    @property
    def can_validate(self) -> bool:
        return bool(self.train and self.val)

    def select(self, term_indices: Sequence[int]) -> "SplitMoments":
        """Restrict each split to the given terms, treating them as ordinary features."""
        return SplitMoments(
            *(moments.select(term_indices) for moments in self.by_name().values()),
            False,
        )

    def without_products(self) -> "SplitMoments":
        return self.select(range(self.width))
