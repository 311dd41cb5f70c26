"""Persistent table of predicted years, with one row per song and serving model."""

import logging
import math
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from yearling.functions.splits import hash_bucket
from yearling.models import NUM_FEATURES
from yearling.operators.feed import MESSAGE_VERSION, get_latest_messages
from yearling.operators.prepare import scorable_points
from yearling.operators.scoring import (
    Scorer,
    report_invalid_models,
    filter_serving_models,
    filter_valid_models,
)
from yearling.operators.validation import feature_status, get_rejected_rows
from yearling.sources.frames import create_small_df
from yearling.sources.output import CommitStore

log = logging.getLogger(__name__)

SONGS_PER_BUCKET = 5_000_000
# Target number of predictions per partition when a bucket is joined, sorted and written.
PART_ROWS = 500_000

# song_id comes first because sorts are faster with a high-cardinality leading column.
_KEY_COLUMNS = ["song_id", "model_id", "bucket"]
_CATALOGUE_SCHEMA = (
    "song_id bigint, label double, prediction double, model_id bigint, bucket int"
)
_MERGED_SCHEMA = (
    "song_id bigint, model_id bigint, prediction double, listed boolean,"
    " version struct<sent_at timestamp, message_id bigint>, bucket int"
)
# Maps each bucket rewritten by a merge to the commit that holds its latest data.
_BUCKET_COMMIT_SCHEMA = "bucket int, commit int"


class PredictionTable:
    """Catalogue predictions, updated incrementally from the feed.

    Songs are stored in hash buckets. A merge rewrites only the buckets that have incoming
    messages, and a read loads each bucket from its latest commit without a join.
    Republishing discards earlier merges, since the models may have changed.
    """

    def __init__(self, output: str, models: DataFrame, width: int = NUM_FEATURES):
        self._serving = filter_serving_models(models)
        self._width = width
        valid_models = filter_valid_models(self._serving, width)
        self._scorer = Scorer(valid_models, width)
        self._n_models = valid_models.count()
        self._spark = models.sparkSession
        self._catalogue = CommitStore(self._spark, f"{output}/catalogue")
        self._output = output

    def publish(
        self, catalogue: DataFrame, bucket_songs: int = SONGS_PER_BUCKET
    ) -> "PredictionTable":
        """Overwrite the predictions, partitioned by model, and record invalid songs and models."""
        songs = catalogue.select("song_id", "label", "features")
        n_songs = songs.count()
        n_buckets = max(1, math.ceil(n_songs / bucket_songs))
        bucketed_songs = _assign_buckets(scorable_points(songs, self._width), n_buckets)
        # Score before repartitioning to avoid shuffling the features.
        scored = self._scorer.predict(bucketed_songs).drop("features")
        n_rows = n_songs * self._n_models
        predictions = _repartition_within_buckets(
            scored, list(range(n_buckets)), n_rows
        ).drop("part")
        invalid_metrics = Observation()
        invalid_songs = get_rejected_rows(songs, feature_status(self._width))
        invalid_songs = invalid_songs.observe(invalid_metrics, count("*").alias("n"))
        invalid_models = report_invalid_models(self._serving, self._width)
        invalid_records = invalid_songs.select(lit("song"), "song_id", "verdict").union(
            invalid_models.select(lit("model"), "model_id", "verdict")
        )
        with self._catalogue.replace() as staging_dir:
            predictions.write.partitionBy("model_id", "bucket").parquet(
                f"{staging_dir}/predictions"
            )
            invalid_records.toDF("kind", "id", "verdict").write.parquet(
                f"{staging_dir}/unusable"
            )
            create_small_df(self._spark, [(n_buckets,)], "buckets int").write.parquet(
                f"{staging_dir}/layout"
            )
        if n_invalid := invalid_metrics.get.get("n"):
            log.warning(
                "%d songs cannot be scored; the table 'unusable' lists them", n_invalid
            )
        return self

    def published(self) -> DataFrame:
        """Read the catalogue predictions. Filtering on `model_id` enables partition pruning."""
        predictions = self._catalogue.read_latest("predictions", _CATALOGUE_SCHEMA)
        return predictions.select("model_id", "song_id", "label", "prediction")

    def unusable(self) -> DataFrame:
        """Return the songs and serving models rejected by the last publish, with the reasons."""
        return self._catalogue.read_latest(
            "unusable", "kind string, id bigint, verdict string"
        )

    def merge(self, feed: DataFrame) -> "PredictionTable":
        """Upsert predictions from the latest scorable message for each song.

        A row is updated only if the message is newer than the stored version, so merges are
        idempotent and can be applied in any order.
        """
        (n_buckets,) = self._catalogue.read_latest("layout", "buckets int").first() or (
            1,
        )
        messages = _assign_buckets(feed.dropna(subset="song_id"), n_buckets)
        bucket_counts = dict(messages.groupBy("bucket").count().collect())
        if not bucket_counts:
            return self
        latest_messages = get_latest_messages(
            scorable_points(messages.drop("label"), self._width)
        )
        updates = self._scorer.predict(latest_messages).select(
            *_KEY_COLUMNS,
            col("prediction").alias("new"),
            struct(*MESSAGE_VERSION).alias("sent"),
        )
        is_newer = isnotnull("sent") & (
            isnull("version") | (col("sent") > col("version"))
        )
        existing = self._current().filter(col("bucket").isin(list(bucket_counts)))
        n_rows = existing.count() + sum(bucket_counts.values()) * self._n_models
        existing, updates = (
            _repartition_within_buckets(df, list(bucket_counts), n_rows)
            for df in (existing, updates)
        )
        merged = existing.join(updates, [*_KEY_COLUMNS, "part"], "full").select(
            *_KEY_COLUMNS,
            when(is_newer, col("new")).otherwise(col("prediction")).alias("prediction"),
            coalesce("listed", lit(False)).alias("listed"),
            when(is_newer, col("sent")).otherwise(col("version")).alias("version"),
        )
        merge_store = self._merges()
        commit_id = max(merge_store.commits(), default=-1) + 1
        bucket_commits = self._places(merge_store) | dict.fromkeys(
            bucket_counts, commit_id
        )
        with merge_store.commit(commit_id) as staging_dir:
            merged.write.partitionBy("bucket").parquet(f"{staging_dir}/predictions")
            manifest = create_small_df(
                self._spark, bucket_commits.items(), _BUCKET_COMMIT_SCHEMA
            )
            manifest.write.parquet(f"{staging_dir}/places")
        return self

    def read(self) -> DataFrame:
        """Return the current predictions with their source `message_id` and merge `action`."""
        action = when(isnull("version"), "kept").when(col("listed"), "updated")
        return self._current().select(
            "model_id",
            "song_id",
            "prediction",
            "version.message_id",
            action.otherwise("inserted").alias("action"),
        )

    def _merges(self) -> CommitStore:
        catalogue_commit = max(self._catalogue.commits(), default="none")
        return CommitStore(
            self._spark, f"{self._output}/merges-into-{catalogue_commit}"
        )

    @staticmethod
    def _places(merge_store: CommitStore) -> dict[int, int]:
        return dict(merge_store.read_latest("places", _BUCKET_COMMIT_SCHEMA).collect())

    def _current(self) -> DataFrame:
        merge_store = self._merges()
        bucket = col("bucket")
        bucket_commits = self._places(merge_store)
        published = self._catalogue.read_latest("predictions", _MERGED_SCHEMA)
        dfs = [
            published.filter(~bucket.isin(list(bucket_commits))).withColumn(
                "listed", lit(True)
            )
        ]
        for commit_id in set(bucket_commits.values()):
            path = merge_store.path(commit_id, "predictions")
            df = self._spark.read.schema(_MERGED_SCHEMA).parquet(path)
            dfs.append(
                df.filter(
                    bucket.isin(
                        [b for b in bucket_commits if bucket_commits[b] == commit_id]
                    )
                )
            )
        return reduce(DataFrame.unionByName, dfs)


def _assign_buckets(songs: DataFrame, n_buckets: int) -> DataFrame:
    return songs.withColumn("bucket", hash_bucket(n_buckets, "song_id"))


def _repartition_within_buckets(
    df: DataFrame, buckets: list[int], n_rows: int
) -> DataFrame:
    """Add a `part` column and repartition by it. `n_rows` is the total row count across `buckets`.

    Each partition belongs to one bucket and holds all rows for its songs, so two co-partitioned
    tables can be joined and written without another shuffle.
    """
    partitions_per_bucket = max(1, math.ceil(n_rows / len(buckets) / PART_ROWS))
    bucket_index = array_position(lit(buckets), col("bucket")).cast("int") - 1
    partition_id = bucket_index * partitions_per_bucket + hash_bucket(
        partitions_per_bucket, "song_id", lit("part")
    )
    return df.withColumn("part", partition_id).repartitionById(
        len(buckets) * partitions_per_bucket, "part"
    )
