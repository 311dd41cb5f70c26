"""Streaming job that predicts a release year for each incoming message."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from yearling.models import NUM_FEATURES
from yearling.operators.prepare import scorable_points
from yearling.operators.scoring import Scorer, filter_valid_models
from yearling.operators.validation import feature_status, get_rejected_rows
from yearling.sources.tables import SCHEMAS
from yearling.streaming.job import StreamingJob

_PREDICTION_SCHEMA = "model_id bigint, message_id bigint, song_id bigint, sent_at timestamp, prediction double"
_UNSCORABLE_SCHEMA = f"{SCHEMAS['song_feed']}, verdict string"


class FeedScorer(StreamingJob):
    """Stores one prediction per model and message."""

    def start(
        self, feed: DataFrame, models: DataFrame, width: int = NUM_FEATURES
    ) -> StreamingQuery:
        scorer = Scorer(filter_valid_models(models, width), width)

        def write_batch(messages: DataFrame, batch_id: int, output_dir: str) -> None:
            messages.persist()
            try:
                scored = scorer.predict(scorable_points(messages, width))
                scored.drop("label", "features").write.parquet(
                    f"{output_dir}/predictions"
                )
                get_rejected_rows(messages, feature_status(width)).write.parquet(
                    f"{output_dir}/unscorable"
                )
            finally:
                messages.unpersist()

        return self._start_batches(
            self._first_deliveries(feed, "message_id"), write_batch
        )

    def predictions(self) -> DataFrame:
        return self.output.read_all("predictions", _PREDICTION_SCHEMA)

    def unscorable(self) -> DataFrame:
        """Return the messages that failed feature validation, with the reason in `verdict`."""
        return self.output.read_all("unscorable", _UNSCORABLE_SCHEMA)

    def _tidy(self) -> None:
        self._compact("predictions", _PREDICTION_SCHEMA)
        self._compact("unscorable", _UNSCORABLE_SCHEMA)
