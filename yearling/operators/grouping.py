"""Skew-tolerant ranking, running totals and joins."""

import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    get,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    max_by,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from yearling.functions.splits import hash_bucket, hash_fraction
from yearling.sources.folders import materialize
from yearling.sources.frames import create_small_df

# Row limit for broadcasting a table with a few fixed-width columns.
MAX_SETTLED_ROWS = 100_000
# Top-k prunes this many of the largest groups early. Any others are sorted in full.
MAX_PRUNED_GROUPS = 10_000
# Target rows per salt bucket in a salted join. Any key outside the `MAX_HOT_KEYS` largest
# holds less than 1 / `MAX_HOT_KEYS` of the rows.
LANE_ROWS = 100_000
MAX_HOT_KEYS = 1_000
MAX_LANES = 4_096

_RANGE_PARTS = 4096


def settled(rows: DataFrame, max_rows: int = MAX_SETTLED_ROWS) -> DataFrame:
    """Evaluate a narrow DataFrame for later joins: broadcast it if small, else materialize it."""
    collected_rows = rows.take(max_rows + 1)
    if len(collected_rows) > max_rows:
        return materialize(rows, "settled")
    return broadcast(
        create_small_df(rows.sparkSession, collected_rows, rows.schema.toDDL())
    )


def hash_sample(rows: DataFrame, key: str, size: int) -> pa.Table:
    """Sample up to `size` rows with the lowest key hashes, independent of partitioning.

    A pre-filter keeps the sort small. Duplicate keys share a hash, so the sampling fraction may
    have to be increased to get enough rows.
    """
    key_hash = hash_fraction(key)
    fraction = 2 * size / max(rows.count(), 1)
    while True:
        sample = (
            rows.filter(key_hash <= fraction).orderBy(key_hash).limit(size).toArrow()
        )
        if len(sample) == size or fraction >= 1:
            return sample
        fraction *= 16


def explode_salts(n_salts: int | Column) -> Column:
    """Replicate each row once per salt value in [0, n_salts)."""
    return explode(sequence(lit(0), lit(n_salts) - 1))


def find_hot_keys(key_counts_df: DataFrame, key: str, size: str) -> dict[object, int]:
    """Return salt bucket counts for the largest keys that have too many rows for one task."""
    hot_keys_df = key_counts_df.filter(
        isnotnull(key) & (col(size) > LANE_ROWS)
    ).orderBy(desc(size))
    top_keys = hot_keys_df.select(key, size).take(MAX_HOT_KEYS)
    return {value: min(math.ceil(n / LANE_ROWS), MAX_LANES) for value, n in top_keys}


def salt_count(key: str, hot_keys: Mapping[object, int]) -> Column:
    """Return the number of salt buckets for each row: 1 unless its key is hot."""
    if not hot_keys:
        return lit(1)
    salt_counts = map_from_arrays(lit(list(hot_keys)), lit(list(hot_keys.values())))
    return when(
        col(key).isin(list(hot_keys)), try_element_at(salt_counts, key)
    ).otherwise(1)


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, size: str, row_id: str, how: str
) -> DataFrame:
    """Join to a materialized lookup with one row per key, salting keys whose `size` is large."""
    n_salts = salt_count(key, find_hot_keys(lookup_df, key, size))
    # Null join keys never match, so those rows can go to any partition.
    salt = when(isnull(key), F.hash(row_id)).otherwise(hash_bucket(n_salts, row_id))
    salted_lookup_df = lookup_df.withColumn("_lane", explode_salts(n_salts))
    return (
        rows.withColumn("_lane", salt)
        .join(salted_lookup_df, [key, "_lane"], how)
        .drop("_lane")
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version for each key, using map-side aggregation."""
    value_cols = [name for name in rows.columns if name not in keys]
    latest_df = rows.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*version_cols)).alias("_row")
    )
    return latest_df.select(*keys, "_row.*").select(*rows.columns)


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order_col: str, row_id: str, k: int
) -> DataFrame:
    """Return the first k rows per group by (`order_col`, `row_id`), ranked from 1 in `place`.

    To avoid a full sort, each group is hashed into buckets and the k-th smallest bucket minimum
    is used as a cutoff, since at least k rows are at or below it. Only rows up to the cutoff are
    ranked, and each task emits at most k of them per group.
    """
    bucket_stats_df = rows.groupBy(*keys, hash_bucket(4 * k, row_id)).agg(
        F.min(order_col).alias("low"),
        F.max(order_col).alias("high"),
        count("*").alias("size"),
    )
    kth_minimum = get(sort_array(collect_list("low")), k - 1)
    cutoffs = (
        bucket_stats_df.groupBy(*keys)
        .agg(
            coalesce(kth_minimum, F.max("high")).alias("_cut"),
            F.sum("size").alias("size"),
        )
        .orderBy(desc("size"))
        .limit(MAX_PRUNED_GROUPS)
        .drop("size")
        .toArrow()
    )
    if 0 < len(cutoffs) < MAX_PRUNED_GROUPS:
        # An upper bound that holds for all groups can be pushed down to the scan.
        rows = rows.filter(col(order_col) <= cutoffs["_cut"].sort()[-1].as_py())
    candidates_df = (
        rows.join(
            broadcast(rows.sparkSession.createDataFrame(cutoffs)), list(keys), "left"
        )
        .filter(isnull("_cut") | (col(order_col) <= col("_cut")))
        .drop("_cut")
    )
    rank = row_number().over(Window.partitionBy(*keys).orderBy(order_col, row_id))
    return candidates_df.withColumn("place", rank).filter(col("place") <= k)


def partition_by_range(
    rows: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Range-partition the rows by `keys` and `order_col`, adding the partition ID as `_slice`.

    Equal values share a partition, so aggregate duplicates first. Spark resamples the range
    boundaries on each run, so the result is materialized to keep them consistent for all readers.
    """
    partitioned_df = rows.repartitionByRange(*keys, order_col).withColumn(
        "_slice", spark_partition_id()
    )
    return materialize(partitioned_df, "slices")


def running_total(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    amount: Column,
    name: str,
) -> DataFrame:
    """Compute an exact cumulative sum per group over the output of `partition_by_range`.

    Adds `<name>_so_far`, which includes the current row, and `<name>_total`. To handle groups of
    any size, the window runs within one partition, and the sum of preceding partitions is joined
    from an offset table with one row per group and partition.
    """
    partition_keys = [*keys, "_slice"]
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals_df = partitioned_df.groupBy(*partition_keys).agg(
        F.sum(amount).alias("_sum")
    )
    offsets_df = subtotals_df.select(
        *partition_keys,
        zeroifnull(F.sum("_sum").over(preceding_window)).alias("_carried"),
        F.sum("_sum").over(full_window).alias(f"{name}_total"),
    )
    partition_window = Window.partitionBy(*partition_keys).orderBy(*order_cols)
    local_sum = F.sum(amount).over(
        partition_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned_df.withColumn("_local", local_sum)
        .join(offsets_df, partition_keys, "left")
        .withColumn(f"{name}_so_far", col("_carried") + col("_local"))
        .drop("_carried", "_local")
    )


def kth_smallest(
    rows: DataFrame, key: str, value_col: str, targets_df: DataFrame
) -> DataFrame:
    """Find the exact k-th smallest value per key without sorting or shuffling the input rows.

    `rows` should be materialized. `targets_df` has one row per key with the 1-based rank `k` and
    the `low` and `high` bounds of the key's values. Each scan builds an equal-width histogram of
    that range and narrows it to the bucket containing the rank, until a single value is left.
    Keys with fewer than k rows are dropped.
    """
    value = col(value_col)
    low = col("low")
    high = col("high")
    bucket = when(value < high, floor((value - low) / (high - low) * _RANGE_PARTS))
    n_preceding = F.sum("n").over(Window.partitionBy(key).orderBy("low")) - col("n")
    while True:
        narrowed_df = (
            rows.join(targets_df.select(key, "k", low, high), key)
            .filter(value.between(low, high))
            .groupBy(key, "k", bucket)
            .agg(
                count("*").alias("n"),
                F.min(value_col).alias("low"),
                F.max(value_col).alias("high"),
            )
            .select(key, (col("k") - n_preceding).alias("k"), "n", low, high)
            .filter(col("k").between(1, col("n")))
        )
        targets_df = settled(narrowed_df)
        if targets_df.filter(low < high).isEmpty():
            return targets_df.select(key, low.alias(value_col))
