"""Streaming jobs that monitor prediction error."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from yearling.functions.dates import HOUR_MICROS, truncate_to_hour, periods_since_epoch
from yearling.functions.errors import residual, root_mean_square, square
from yearling.functions.splits import hash_bucket
from yearling.models import NUM_FEATURES
from yearling.operators.grouping import explode_salts, latest_per_key
from yearling.operators.prepare import scorable_points
from yearling.operators.runs import is_valid_pair
from yearling.operators.scoring import Scorer, predicted_year, filter_valid_models
from yearling.streaming.job import StreamingJob

MATCH_WINDOW_HOURS = 168
NUM_MATCH_BUCKETS = 8

_SPANS_PER_PERIOD = 3
_WINDOW_KEY = ["run_id", "window_start"]
_WINDOW_SCHEMA = (
    "run_id bigint, window_start timestamp, n_pairs bigint, rmse double, max_abs_error double,"
    " batch bigint"
)
_MATCH_SCHEMA = (
    "model_id bigint, message_id bigint, report_id bigint, song_id bigint, release_year int,"
    " prediction double, squared_error double"
)


class HourlyErrorMonitor(StreamingJob):
    """Aggregates error per run and UTC hour. Late pairs emit an updated row for their window."""

    def start(self, pairs: DataFrame) -> StreamingQuery:
        valid_pairs = pairs.filter(isnotnull("scored_at") & is_valid_pair()).drop(
            "song_id"
        )
        windows = (
            self._first_deliveries(valid_pairs, "score_id")
            .groupBy("run_id", truncate_to_hour("scored_at").alias("window_start"))
            .agg(
                count("*").alias("n_pairs"),
                root_mean_square(residual()).alias("rmse"),
                F.max(F.abs(residual())).alias("max_abs_error"),
            )
        )

        def write_batch(
            updated_windows: DataFrame, batch_id: int, output_dir: str
        ) -> None:
            versioned = updated_windows.withColumn(
                "batch", lit(batch_id).cast("bigint")
            )
            versioned.write.parquet(f"{output_dir}/windows")

        return self._start_batches(windows, write_batch)

    def windows(self) -> DataFrame:
        """Return the latest metrics for each run and hourly window."""
        rows = self.output.read_all("windows", _WINDOW_SCHEMA)
        return (
            _get_latest_windows(rows) if len(self.output.parts("windows")) > 1 else rows
        ).drop("batch")

    def _tidy(self) -> None:
        self._compact("windows", _WINDOW_SCHEMA, _get_latest_windows)


def _get_latest_windows(windows: DataFrame) -> DataFrame:
    return latest_per_key(windows, _WINDOW_KEY, ["batch"])


class ReportMatcher(StreamingJob):
    """Joins each message to the years reported for its song in the week after it was sent."""

    def start(
        self,
        feed: DataFrame,
        reports: DataFrame,
        models: DataFrame,
        window_hours: int = MATCH_WINDOW_HOURS,
        num_buckets: int = NUM_MATCH_BUCKETS,
        width: int = NUM_FEATURES,
    ) -> StreamingQuery:
        """Start a stream-stream join on song, time period and salt (the `lane` column).

        `window_hours` and `num_buckets` must not change between runs that share a job folder.

        Each message is keyed by its own period and each report is replicated to every period its
        lookback window overlaps, so rows far apart in time are never compared. Each message is
        hashed to one salt bucket and each report is replicated to all of them, which mitigates
        skew from popular songs. Messages are scored before the join, so the state store holds
        their predictions rather than their features.
        """
        window_micros = window_hours * HOUR_MICROS
        period_micros = _SPANS_PER_PERIOD * window_micros
        lookback_start = timestamp_micros(unix_micros("reported_at") - window_micros)
        lookback_periods = sequence(
            periods_since_epoch(lookback_start, period_micros),
            periods_since_epoch("reported_at", period_micros),
        )
        messages = (
            scorable_points(feed, width)
            .dropna(subset=["song_id", "sent_at"])
            .drop("label")
        )
        messages = self._first_deliveries(messages, "message_id")
        valid_reports = reports.dropna(
            subset=["song_id", "release_year", "reported_at"]
        )
        valid_reports = self._first_deliveries(valid_reports, "report_id")
        scored = (
            Scorer(filter_valid_models(models, width), width)
            .with_outputs(messages)
            .drop("features")
        )
        scored = scored.withColumn(
            "period", periods_since_epoch("sent_at", period_micros)
        )
        valid_reports = valid_reports.withColumn(
            "period", explode(lookback_periods)
        ).withColumn("lane", explode_salts(num_buckets))
        joined = (
            scored.withColumn("lane", hash_bucket(num_buckets, "message_id"))
            .join(valid_reports, ["song_id", "period", "lane"])
            .filter(col("sent_at").between(lookback_start, col("reported_at")))
            .select("*", inline("outputs"))
            .select("*", predicted_year())
        )
        matches = joined.select(
            "model_id",
            "message_id",
            "report_id",
            "song_id",
            "release_year",
            "prediction",
            square(residual("release_year")).alias("squared_error"),
        )
        return self._start(
            matches.writeStream.format("parquet").option("path", self._matches_path)
        )

    def matches(self) -> DataFrame:
        return self.spark.read.schema(_MATCH_SCHEMA).parquet(self._matches_path)

    @property
    def _matches_path(self) -> str:
        return f"{self.folder}/matches"
