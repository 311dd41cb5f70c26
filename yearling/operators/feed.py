"""Deduplication, versioning and drift detection for the feed of new and re-measured songs."""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    first,
    isnotnull,
    lit,
    max_by,
    posexplode,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from yearling.functions.dates import week_start
from yearling.functions.validity import is_finite, is_vector
from yearling.models import NUM_FEATURES
from yearling.operators.batches import group_indices_by_code, group_indices_by_key
from yearling.operators.grouping import latest_per_key, settled
from yearling.sources.folders import materialize
from yearling.sources.frames import ddl_to_arrow_schema, create_record_batch

# A song's latest message is the one that sorts highest on these columns.
MESSAGE_VERSION = ("sent_at", "message_id")

# Tie-break order for equal feature values when measuring drift.
_BEFORE, _CATALOGUE, _AFTER = -1, 0, 1
_RANKED_SCHEMA = "pos int, week_start date, side int, n bigint, total double, usual bigint, own bigint"


def deduplicate_messages(feed: DataFrame) -> DataFrame:
    """Drop redelivered messages, keeping one row per `message_id`."""
    return feed.dropDuplicates(["message_id"])


def get_latest_messages(feed: DataFrame) -> DataFrame:
    """Return each song's latest message, ignoring messages with a null `song_id` or `sent_at`."""
    valid_messages = feed.filter(isnotnull("song_id") & isnotnull("sent_at"))
    return latest_per_key(valid_messages, ["song_id"], MESSAGE_VERSION)


def get_current_songs(
    catalogue: DataFrame, feed: DataFrame, reports: DataFrame, width: int = NUM_FEATURES
) -> DataFrame:
    """Return the latest valid `features` and `label` for each song that has both.

    The feed overrides the catalogue, and a confirmed year overrides both. The two columns are
    resolved independently, so a row with only one valid value still contributes that value.
    """

    def nullify_invalid(df: DataFrame) -> DataFrame:
        label = when(is_finite("label"), col("label"))
        features = when(is_vector("features", width), col("features"))
        return df.withColumns({"label": label, "features": features})

    def build_version(confirmed: bool, time_col: str, id_col: str) -> Column:
        version = struct(lit(confirmed), time_col, id_col)
        return version.cast("struct<confirmed boolean, at timestamp, id bigint>").alias(
            "version"
        )

    def latest_non_null(name: str) -> Column:
        return max_by(name, when(isnotnull(name), col("version"))).alias(f"new_{name}")

    messages = nullify_invalid(feed.dropna(subset=["song_id", "sent_at"])).select(
        "song_id", build_version(False, *MESSAGE_VERSION), "label", "features"
    )
    confirmed_years = reports.dropna(subset=["song_id", "reported_at"]).select(
        "song_id",
        build_version(True, "reported_at", "report_id"),
        col("release_year").alias("label"),
    )
    updates = messages.unionByName(confirmed_years, allowMissingColumns=True).groupBy(
        "song_id"
    )
    joined = nullify_invalid(catalogue).join(
        updates.agg(latest_non_null("label"), latest_non_null("features")),
        "song_id",
        "full",
    )
    merged_cols = (
        coalesce(f"new_{name}", name).alias(name) for name in ("label", "features")
    )
    return joined.select("song_id", *merged_cols).filter(
        isnotnull("label") & isnotnull("features")
    )


def feature_drift_by_week(catalogue: DataFrame, feed: DataFrame) -> DataFrame:
    """Measure per-feature drift between each week's messages and the catalogue.

    `mean_shift` is the difference in means, and `max_gap` is the exact Kolmogorov-Smirnov
    distance. The catalogue's CDF minus the week's is largest just before one of the week's values
    and smallest just after one. Each weekly value is therefore ranked twice, before and after
    equal catalogue values. Ties need no further handling, so even a heavily skewed value can be
    salted across many partitions.
    """
    messages = deduplicate_messages(feed.filter(isnotnull("sent_at")))
    sides = explode(lit([_BEFORE, _AFTER]))
    baseline = catalogue.select(
        lit(None), lit(_CATALOGUE), F.hash("song_id"), "features"
    )
    weekly = messages.select(
        week_start("sent_at"), sides, F.hash("message_id"), "features"
    )
    rows = baseline.union(weekly).toDF("week_start", "side", "salt", "features")
    values = rows.select("*", posexplode("features").alias("pos", "value")).drop(
        "features"
    )
    sort_keys = "pos", "value", "side"
    sorted_values = (
        values.repartitionByRange(*sort_keys, "salt")
        .drop("salt")
        .sortWithinPartitions(*sort_keys)
    )
    rank_partition = partial(_rank_slice, schema=ddl_to_arrow_schema(_RANKED_SCHEMA))
    local_ranks = sorted_values.mapInArrow(rank_partition, _RANKED_SCHEMA)
    partition_ranks = materialize(
        local_ranks.withColumn("_slice", spark_partition_id()), "slices"
    )

    ranked = partition_ranks.join(
        settled(_compute_slice_offsets(partition_ranks)),
        ["pos", "_slice", "week_start", "side"],
    )
    weekly_cdf = (col("own_before") + col("own")) / col("n_messages")
    baseline_cdf = (col("usual_before") + col("usual")) / col("n_usual")
    return ranked.groupBy("week_start", "pos", "n_messages").agg(
        first("mean_shift").alias("mean_shift"),
        F.abs(F.max(col("side") * (weekly_cdf - baseline_cdf))).alias("max_gap"),
    )


def _rank_slice(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Rank a sorted partition in one pass, reducing catalogue rows to a count and sum per feature.

    Each weekly value gets running counts of catalogue values (`usual`) and of values from the
    same week (`own`).
    """
    counts, totals = Counter(), Counter()
    for batch in batches:
        for pos, row_idx in group_indices_by_code(batch["pos"].to_numpy()):
            chunk = batch[row_idx[0] : row_idx[-1] + 1]
            is_baseline = chunk["side"].to_numpy() == _CATALOGUE
            baseline_ranks = counts[pos] + np.cumsum(is_baseline)
            counts[pos] = baseline_ranks[-1]
            totals[pos] += chunk["value"].to_numpy()[is_baseline].sum()
            weekly = chunk.filter(~is_baseline)
            is_after = weekly["side"].to_numpy() == _AFTER
            weekly_ranks = np.zeros(len(weekly), np.int64)
            for week, indices in group_indices_by_key(
                weekly["week_start"].cast(pa.int32())
            ):
                weekly_ranks[indices] = counts[pos, week] + np.cumsum(is_after[indices])
                counts[pos, week] = weekly_ranks[indices[-1]]
            keys = weekly.select(["pos", "week_start", "side"]).columns
            stats = (
                np.ones_like(weekly_ranks),
                weekly["value"],
                baseline_ranks[~is_baseline],
                weekly_ranks,
            )
            yield pa.record_batch([*keys, *stats], schema=schema)
    summary_rows = (
        (pos, None, _CATALOGUE, counts[pos], totals[pos], 0, 0)
        for pos in totals
        if counts[pos]
    )
    yield create_record_batch(summary_rows, schema)


def _compute_slice_offsets(partition_ranks: DataFrame) -> DataFrame:
    """Compute rank offsets, total counts and the mean shift per feature, partition and week.

    The offsets count the week's values and the catalogue's values in preceding partitions.
    """
    sums = partition_ranks.groupBy("pos", "_slice", "week_start", "side").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )
    by_feature = Window.partitionBy("pos")
    by_week = Window.partitionBy("pos", "week_start", "side")
    baseline_count, baseline_sum = (
        when(col("side") == _CATALOGUE, col(c)) for c in ("n", "total")
    )

    def sum_preceding(column: Column, window) -> Column:
        preceding = window.orderBy("_slice").rangeBetween(Window.unboundedPreceding, -1)
        return zeroifnull(F.sum(column).over(preceding))

    n_messages = F.sum("n").over(by_week)
    n_baseline = F.sum(baseline_count).over(by_feature)
    mean_shift = (
        F.sum("total").over(by_week) / n_messages
        - F.sum(baseline_sum).over(by_feature) / n_baseline
    )
    # A value's two copies may land in different partitions. As in `_rank_slice`, count the second.
    after_count = when(col("side") == _AFTER, col("n"))
    window_cols = {
        "own_before": sum_preceding(
            after_count, Window.partitionBy("pos", "week_start")
        ),
        "usual_before": sum_preceding(baseline_count, by_feature),
        "n_messages": n_messages,
        "n_usual": n_baseline,
        "mean_shift": mean_shift,
    }
    offsets = sums.withColumns(window_cols).drop("n", "total")
    return offsets.filter(isnotnull("week_start") & isnotnull("n_usual"))
