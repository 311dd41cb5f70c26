"""Streaming ingestion: parse and validate text lines and assign them to dataset splits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from yearling.models import NUM_FEATURES
from yearling.operators.parsing import REJECTED, classify_lines
from yearling.sources.text import stream_text_records
from yearling.streaming.job import StreamingJob

_RECORD_SCHEMA = "split string, label double, features array<double>"
_QUARANTINE_SCHEMA = "line_text string"
_TOTALS_SCHEMA = (
    "outcome string, n_lines bigint, min_label double, max_label double, labels double"
)


class LineIngest(StreamingJob):
    """Appends valid records, quarantines invalid lines and updates totals atomically per batch."""

    def start(self, input_dir: str, width: int = NUM_FEATURES) -> StreamingQuery:
        lines_df = classify_lines(stream_text_records(self.spark, input_dir), width)
        rejected_text = when(~col("is_good"), col("line_text")).alias("line_text")
        parsed_df = lines_df.select("outcome", "label", "features", rejected_text)
        return self._start_batches(parsed_df, self._write)

    def records(self) -> DataFrame:
        """Return all valid records. Labels are not shifted, as the minimum may still decrease."""
        return self.output.read_all("records", _RECORD_SCHEMA)

    def quarantine(self) -> DataFrame:
        return self.output.read_all("quarantine", _QUARANTINE_SCHEMA)

    def totals(self) -> DataFrame:
        """Return the line count, label range and mean label per split, plus the rejected count."""
        totals_df = self.output.read_latest("totals", _TOTALS_SCHEMA)
        return totals_df.withColumn("mean_label", col("labels") / col("n_lines")).drop(
            "labels"
        )

    def _tidy(self) -> None:
        self._compact("records", _RECORD_SCHEMA)
        self._compact("quarantine", _QUARANTINE_SCHEMA)

    def _write(self, batch_df: DataFrame, batch_id: int, staging_dir: str) -> None:
        is_rejected = col("outcome") == REJECTED
        line_stats_df = batch_df.select("outcome", lit(1), "label", "label", "label")
        totals_df = (
            self.output.read_latest("totals", _TOTALS_SCHEMA)
            .union(line_stats_df)
            .groupBy("outcome")
            .agg(
                F.sum("n_lines").alias("n_lines"),
                F.min("min_label").alias("min_label"),
                F.max("max_label").alias("max_label"),
                F.sum("labels").alias("labels"),
            )
        )
        valid_df = batch_df.filter(~is_rejected).select(
            col("outcome").alias("split"), "label", "features"
        )
        batch_df.persist()
        try:
            valid_df.write.parquet(f"{staging_dir}/records")
            batch_df.filter(is_rejected).select("line_text").write.parquet(
                f"{staging_dir}/quarantine"
            )
            totals_df.write.parquet(f"{staging_dir}/totals")
        finally:
            batch_df.unpersist()
