"""Track each song's latest message in keyed state and emit a changelog per micro-batch.

State is keyed by buckets of consecutive song IDs (the `shelf` column). This limits a state row to
a few hundred songs and avoids one Python call per song.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_micros
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from yearling.operators.batches import to_feature_matrix, to_list_array
from yearling.sources.frames import ddl_to_arrow_schema

SIGNED_SCHEMA = (
    "sign int, song_id bigint, sent_at timestamp, message_id bigint, label double,"
    " features array<double>"
)

_BUCKET_BITS = 9
_SORT_COLUMNS = ("song_id", "sent_at", "message_id")


def build_latest_changelog(messages_df: DataFrame, width: int) -> DataFrame:
    """Return a changelog stream of the latest valid message per song.

    `sign` is 1 for a new latest message and -1 to retract the message it replaces. A micro-batch
    only accesses the state buckets that contain its songs.
    """
    record_dtype = np.dtype(
        [
            *((key, "<i8") for key in _SORT_COLUMNS),
            ("label", "<f8"),
            ("x", "<f8", (width,)),
        ]
    )
    arrow_schema = ddl_to_arrow_schema(SIGNED_SCHEMA)

    def serialize_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            songs = np.empty(len(batch), record_dtype)
            for name in (*_SORT_COLUMNS, "label"):
                songs[name] = batch[name].to_numpy()
            songs["x"] = to_feature_matrix(batch["features"])
            songs = songs[_get_latest_indices(songs)]
            bucket_ids, offsets = np.unique(
                songs["song_id"] >> _BUCKET_BITS, return_index=True
            )
            payloads = [bucket.tobytes() for bucket in np.split(songs, offsets[1:])]
            yield pa.record_batch([bucket_ids, payloads], ["shelf", "songs"])

    def update_state(
        _, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        state_bytes = bytes(state.get[0]) if state.exists else b""
        songs = np.frombuffer(
            b"".join([state_bytes, *(b"".join(pdf["songs"]) for pdf in pdfs)]),
            record_dtype,
        )
        latest_indices = _get_latest_indices(songs)
        signs = np.zeros(len(songs), np.int32)
        signs[latest_indices] += 1
        signs[: len(state_bytes) // record_dtype.itemsize] -= 1
        if signs.any():
            state.update((songs[latest_indices].tobytes(),))
            row = signs[signs != 0].tobytes(), songs[signs != 0].tobytes()
            yield pd.DataFrame([row], columns=["signs", "changed"])

    def deserialize_changes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs = np.frombuffer(b"".join(batch["signs"].to_pylist()), np.int32)
            songs = np.frombuffer(b"".join(batch["changed"].to_pylist()), record_dtype)
            fields = (songs[name] for name in (*_SORT_COLUMNS, "label"))
            columns = [signs, *fields, to_list_array(songs["x"])]
            yield pa.record_batch(columns, schema=arrow_schema)

    valid_df = messages_df.dropna(subset=["song_id", "sent_at"])
    return (
        valid_df.withColumn("sent_at", unix_micros("sent_at"))
        .mapInArrow(serialize_buckets, "shelf bigint, songs binary")
        .groupBy("shelf")
        .applyInPandasWithState(
            update_state,
            outputStructType="signs binary, changed binary",
            stateStructType="songs binary",
            outputMode="update",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
        .mapInArrow(deserialize_changes, SIGNED_SCHEMA)
    )


def _get_latest_indices(songs: np.ndarray) -> np.ndarray:
    """Return the index of each song's latest message, ordered by song ID. Ties keep the first."""
    order = np.lexsort(
        [-np.arange(len(songs)), *(songs[name] for name in reversed(_SORT_COLUMNS))]
    )
    song_ids = songs["song_id"][order]
    return order[np.append(song_ids[1:] != song_ids[:-1], True)]
