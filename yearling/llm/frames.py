"""DataFrame transformations shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from yearling.llm.text import CHUNK_BYTES, chunk_slices
from yearling.session import default_settings
from yearling.sources.folders import materialize
from yearling.sources.frames import ddl_to_arrow_schema

BROADCAST_KEYS = 1_000_000
_THIN_INPUT_BYTES_PER_CORE = 2**22

Columns = Sequence[np.ndarray | pa.Array | list]


def valid_text() -> Column:
    """Return the `text` column with invalid UTF-8 bytes replaced by U+FFFD."""
    return make_valid_utf8(col("text").cast("string")).alias("text")


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"working_{uuid.uuid4().hex}"


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def with_computed_columns(
    rows: DataFrame,
    func: Callable[..., Iterable[Columns]],
    schema: str,
    *inputs: Column,
) -> DataFrame:
    """Add the columns in `schema` to `rows` by applying `func` to `inputs` in an Arrow UDF.

    `func` yields the output columns for each batch in one or more chunks. Only `inputs` are
    serialized to Python. Existing columns with the same name as an output are replaced.
    """
    arrow_schema = ddl_to_arrow_schema(schema)

    def compute_batch(*columns: pa.Array) -> pa.Array:
        batches = [to_record_batch(chunk, arrow_schema) for chunk in func(*columns)]
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF nondeterministic, or Spark evaluates it for a filter and again for the projection.
    udf = arrow_udf(compute_batch, StructType.fromDDL(schema)).asNondeterministic()
    temp_column = temp_column_name()
    outputs = {name: col(temp_column)[name] for name in arrow_schema.names}
    return (
        rows.withColumn(temp_column, udf(*inputs))
        .withColumns(outputs)
        .drop(temp_column)
    )


def annotate_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to the `text` column in chunks and add the resulting columns to `docs`."""

    def process_chunks(texts: pa.Array) -> Iterator[Columns]:
        return (func(texts[chunk]) for chunk in chunk_slices(texts, chunk_bytes))

    return with_computed_columns(
        repartition_small_input(docs), process_chunks, schema, valid_text()
    )


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. It must yield columns matching `schema`."""
    arrow_schema = ddl_to_arrow_schema(schema)
    return rows.mapInArrow(
        lambda batches: (to_record_batch(c, arrow_schema) for c in func(batches)),
        schema,
    )


def map_chunks(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each chunk of documents, producing any number of rows per chunk."""

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from (
                func(batch[chunk]) for chunk in chunk_slices(batch["text"], chunk_bytes)
            )

    return map_batches(repartition_small_input(docs), process_chunks, schema)


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition an input of a few megabytes, which a file scan would read as one partition."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    size_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    if size_bytes > cores * _THIN_INPUT_BYTES_PER_CORE or size_bytes < CHUNK_BYTES:
        return rows
    return rows.repartition(min(cores, 1 + size_bytes // CHUNK_BYTES))


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize `rows` in the shared scratch folder and clean up its shuffle files."""
    settings = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with default_settings(rows.sparkSession, settings):
        return materialize(rows, purpose)


def filter_by_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter `rows` with a "semi" or "anti" join against a materialized table of fixed-width keys.

    Preserves column order. Up to `BROADCAST_KEYS` keys are broadcast to avoid shuffling `rows`.
    """
    lookup = keys.toDF(*(temp_column_name() for _ in keys.columns))
    conditions = [
        col(name) == col(alias) for name, alias in zip(keys.columns, lookup.columns)
    ]
    return rows.join(
        broadcast(lookup) if keys.count() <= BROADCAST_KEYS else lookup, conditions, how
    )


def sample(rows: DataFrame, max_rows: int, key: str) -> DataFrame:
    """Sample the `max_rows` rows with the lowest key hashes, independently of partitioning."""
    unit_hash = pmod(xxhash64(key, lit("sample")), lit(2**52)) / 2**52
    # Prefilter so that little more than the sample is sorted, regardless of the number of tasks.
    oversample_fraction = (1.2 * max_rows + 200) / max(rows.count(), 1)
    return (
        rows.filter(unit_hash < oversample_fraction)
        .orderBy(unit_hash, *rows.columns)
        .limit(max_rows)
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample documents labelled 0 or 1 and materialize their `doc_id`, `text` and `label`."""
    non_null_labels = labels.select("doc_id", col("label").cast("int")).dropna()
    sampled_labels = sample(
        non_null_labels.filter(col("label").isin(0, 1)), max_rows, "doc_id"
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return stored(examples.select("doc_id", valid_text(), "label"), "examples")


def skew_join_aggregate(
    rows: DataFrame,
    aggregated: DataFrame,
    on: str | list[str] | list[Column],
    how: str = "inner",
) -> DataFrame:
    """Join a per-key aggregate to rows whose join keys may be skewed.

    Spark splits a skewed join only if both sides come directly from a shuffle, which the output
    of an aggregation does not. Passing the aggregate through a generator forces a new shuffle.
    """
    return rows.join(aggregated.select(inline(array(struct("*")))), on, how)


def salt_keys(
    rows: DataFrame,
    keys: list[str],
    id_column: str,
    lane_rows: int,
    weight: Column | int = 1,
) -> DataFrame:
    """Add a salt column, `lane`, that splits each key group into buckets of about `lane_rows` rows.

    Each row counts as `weight` rows. Groups with null keys are salted like any other.
    """
    aliases = [temp_column_name() for _ in keys]
    group_size = F.sum(lit(weight))
    bucket_counts = (
        rows.groupBy(*keys).agg(ceil(group_size / lane_rows)).toDF(*aliases, "lanes")
    )
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in zip(keys, aliases)]
    salt = coalesce(pmod(xxhash64(id_column, *keys), "lanes"), lit(0))
    joined = skew_join_aggregate(
        rows, bucket_counts.filter("lanes > 1"), conditions, "left"
    )
    return joined.withColumn("lane", salt).drop(*aliases, "lanes")
