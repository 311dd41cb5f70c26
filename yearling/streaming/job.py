"""Base class for streaming jobs: query startup and exactly-once micro-batch commits."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from yearling.session import default_settings
from yearling.sources.output import CommitStore

# Without a watermark, state outgrows the heap, so use RocksDB with changelog checkpointing.
# Values already set on the session take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Compaction fan-in: the number of segments of an append-only table merged at a time.
COMPACTED_AT_ONCE = 32


class StreamingJob:
    """A streaming job that stores its checkpoint and output under `folder`.

    With a trigger `interval` such as '1 minute', it runs indefinitely. Otherwise it processes the
    available data and stops.
    """

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        self.spark = spark
        self.folder = folder
        self.output = CommitStore(spark, f"{folder}/batches")
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def _first_deliveries(self, stream_df: DataFrame, key: str) -> DataFrame:
        """Deduplicate by `key` with no time limit, keeping all seen keys in state.

        Streaming `dropDuplicates` shuffles every duplicate to the task that owns its key, so each
        Arrow batch is deduplicated locally before the shuffle.
        """

        def deduplicate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

        return stream_df.mapInArrow(
            deduplicate_batches, stream_df.schema
        ).dropDuplicates([key])

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        # The query copies the session config on start, so the settings can be restored afterwards.
        with default_settings(self.spark, STATE_SETTINGS):
            return writer.trigger(**self._trigger).start()

    def _start_batches(
        self, stream_df: DataFrame, write_batch: Callable[[DataFrame, int, str], None]
    ) -> StreamingQuery:
        """Start a query that calls `write_batch(batch_df, batch_id, staging_dir)` per micro-batch.

        The output of each call is published as one atomic commit.
        """

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id in self.output.commits():
                # Spark replays a batch that was committed just before a shutdown. Write it to the
                # noop sink, because the state store only advances if the batch is computed.
                batch_df.write.format("noop").mode("append").save()
                return
            with self.output.commit(batch_id) as staging_dir:
                write_batch(batch_df, batch_id, staging_dir)
            self._tidy()

        return self._start(
            stream_df.writeStream.outputMode("update").foreachBatch(commit_batch)
        )

    def _tidy(self) -> None:
        """Maintenance hook that runs after every commit."""

    def _compact(
        self,
        table: str,
        schema: str,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        self.output.compact(table, schema, COMPACTED_AT_ONCE, transform)
