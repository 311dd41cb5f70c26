"""Exact substring deduplication across documents using suffix arrays.

1. `anchors.find_shared_passages` filters out text that provably occurs in no other document.
2. The passages are sorted to colocate duplicates, then split into shards. Each shard's suffix and
   LCP arrays group identical windows; all but those in the earliest document are duplicates.
3. The remaining windows are hash-partitioned into buckets by content, with each run of windows
   shuffled as one text segment. Each bucket merges its segments by binary search to find windows
   that occur in an earlier document in another shard.

Steps 2 and 3 compare raw bytes; hashes are only used for partitioning. Heavy duplication does not
cause skew: the copies fill normal-sized shards, and each shard emits one of them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    flatten,
    lit,
    struct,
    xxhash64,
)

from yearling.llm.anchors import find_shared_passages, window_anchors
from yearling.llm.arrays import (
    from_list_array,
    merge_intervals,
    mix64,
    lengths_to_offsets,
    parent_indices,
    batch_slices,
    concat_ranges,
    runs,
    unique_counts,
    to_binary_array,
    to_list_array,
)
from yearling.llm.frames import (
    Columns,
    map_batches,
    map_chunks,
    stored,
    with_computed_columns,
)
from yearling.llm.suffix_array import MergedStrings, lcp_array, suffix_array
from yearling.llm.text import chunk_slices, utf8_bytes

SHARD_BYTES = 2**19

# A run of `windows` consecutive windows in one text, beginning at byte offset `start`.
_RUN = np.dtype(
    [("doc_id", "<i8"), ("text_key", "<i8"), ("start", "<i4"), ("windows", "<i4")]
)
_SETTLED = -1
_FINDINGS = "bucket bigint, runs binary, text binary"
_SPANS = "doc_id bigint, text_key bigint, start bigint, end bigint"
_PIECE_WINDOWS = 2**10
_STRINGS_AT_ONCE = 2**18
_SAMPLED_ONE_IN = 32


def remove_repeats(
    docs: DataFrame, length: int = 50, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return `docs` with duplicate spans in `removed` and the remaining bytes in `kept`.

    Texts are treated as UTF-8 bytes, and nulls as empty. A byte is removed if it falls within a
    `length`-byte substring that also occurs in the original text of a document with a lower
    `doc_id`. Spans are maximal, end-exclusive byte ranges; they may split a character, so `kept`
    is binary. Rows with the same `doc_id` are not deduplicated against each other, and rows with
    a null `doc_id` are excluded from matching.
    """
    if length < 1:
        raise ValueError("length must be positive")
    content = coalesce(col("text").cast("string"), lit("")).cast("binary")
    text_key = xxhash64(content)
    texts = docs.select(
        col("doc_id").cast("bigint"), text_key.alias("text_key"), content.alias("text")
    ).filter(col("doc_id").isNotNull() & (F.length("text") >= length))

    passages = stored(find_shared_passages(texts, length, 16 * shard_bytes), "passages")
    spans = stored(_repeated_spans(passages, length, shard_bytes), "repeats")

    doc_spans = spans.groupBy("doc_id", "text_key").agg(
        flatten(collect_list(array("start", "end"))).alias("bounds")
    )
    doc_spans = doc_spans.select(struct("*").alias("removed"))
    join_cond = [
        col("doc_id") == col("removed.doc_id"),
        text_key == col("removed.text_key"),
    ]
    joined = docs.drop("removed").join(doc_spans, join_cond, "left")
    schema = "removed array<struct<start: bigint, end: bigint>>, kept binary"
    return with_computed_columns(joined, _cut, schema, content, col("removed.bounds"))


@dataclass(frozen=True)
class _Dealer:
    """Hash partitioner that colocates identical windows, and adjacent ones unless skewed."""

    length: int
    buckets: int
    crowded: np.ndarray

    @classmethod
    def of(cls, passages: DataFrame, length: int, bucket_size: int) -> "_Dealer":
        """Build a partitioner, sampling for hot anchors that would overflow a bucket.

        The number of hot anchors is capped at the number of buckets.
        """
        total_bytes = passages.agg(F.sum(F.length("text"))).first()[0] or 0
        base = cls(
            length, max(1, math.ceil(total_bytes / bucket_size)), np.zeros(0, np.uint64)
        )

        def count_anchors(chunk: pa.RecordBatch):
            anchors, window_counts = unique_counts(
                base.anchors(utf8_bytes(chunk["text"])[0])
            )
            return anchors.view(np.int64), window_counts

        sampled = passages.filter(xxhash64("doc_id", "start") % _SAMPLED_ONE_IN == 0)
        counts = map_chunks(
            sampled.select("text"), count_anchors, "anchor bigint, windows bigint"
        )
        totals = counts.groupBy("anchor").agg(
            (_SAMPLED_ONE_IN * F.sum("windows")).alias("windows")
        )
        skewed = totals.filter(col("windows") > bucket_size).orderBy(desc("windows"))
        hot_anchors = skewed.limit(base.buckets).toArrow()["anchor"].to_numpy()
        return cls(length, base.buckets, hot_anchors.view(np.uint64))

    def anchors(self, data: np.ndarray) -> np.ndarray:
        return window_anchors(
            data, self.length, seed_length=math.ceil(0.32 * self.length)
        )

    def keys(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each window's partition key: its anchor, or its full hash if the anchor is hot."""
        keys = self.anchors(data)[positions]
        is_hot = np.isin(keys, self.crowded)
        if is_hot.any():
            keys[is_hot] = window_anchors(data, self.length, self.length)[
                positions[is_hot]
            ]
        return keys

    def bucket_of(self, keys: np.ndarray) -> np.ndarray:
        return (mix64(keys) % np.uint64(self.buckets)).view(np.int64)


def _repeated_spans(passages: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Return spans (schema `_SPANS`) whose union covers exactly the duplicate windows."""
    partitioner = _Dealer.of(passages, length, shard_bytes)

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for shard in batch_slices(
                np.diff(utf8_bytes(batch["text"])[1]), shard_bytes
            ):
                yield from _search_shard(batch[shard], partitioner)

    def decode_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _to_span_batch(utf8_bytes(batch["runs"])[0].view(_RUN), length).columns
            for batch in batches
        )

    def merge(bucket: pa.Table) -> pa.Table:
        return pa.Table.from_batches(list(_merge_bucket(bucket, length)))

    sort_cols = "anchor", "doc_id", "start"
    shards = passages.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    results = stored(map_batches(shards, search_shards, _FINDINGS), "findings")
    intra_shard = map_batches(
        results.filter(col("bucket") == _SETTLED), decode_spans, _SPANS
    )
    cross_shard = results.filter(col("bucket") != _SETTLED).groupBy("bucket")
    return intra_shard.union(cross_shard.applyInArrow(merge, _SPANS))


def _search_shard(shard: pa.RecordBatch, partitioner: _Dealer) -> Iterator[Columns]:
    """Yield a shard's duplicate runs, then its remaining windows and their text by bucket."""
    length, (data, offsets) = partitioner.length, utf8_bytes(shard["text"])
    windows = concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)
    passage_idx = parent_indices(np.diff(offsets) - length + 1)
    # Suffixes too close to the end of their passage for a full window rank after every document.
    doc_ranks = np.full(len(data), len(shard), np.int32)
    doc_ranks[windows] = np.unique(shard["doc_id"].to_numpy(), return_inverse=True)[1][
        passage_idx
    ]

    order = suffix_array(data, depth=length)
    groups = np.flatnonzero(lcp_array(data, order, length) < length)
    ranks = doc_ranks[order]
    min_ranks = np.repeat(
        np.minimum.reduceat(ranks, groups), np.diff(groups, append=len(data))
    )
    is_duplicate = np.empty(len(data), bool)
    is_duplicate[order] = ranks > min_ranks
    is_duplicate = is_duplicate[windows]

    def build_runs(
        selected: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        row_idx = passage_idx[selected[starts]]
        records = np.empty(len(starts), _RUN)
        for name in ("doc_id", "text_key", "start"):
            records[name] = shard[name].to_numpy()[row_idx]
        records["start"] += windows[selected[starts]] - offsets[row_idx]
        records["windows"] = sizes
        return records

    dup_idx = np.flatnonzero(is_duplicate)
    dup_runs = build_runs(
        dup_idx, *runs(dup_idx - np.arange(len(dup_idx)), passage_idx[dup_idx])
    )
    yield [_SETTLED], [dup_runs.tobytes()], [b""]

    pending = np.flatnonzero(~is_duplicate)
    keys = partitioner.keys(data, windows[pending])
    starts, sizes = runs(
        pending - np.arange(len(pending)),
        passage_idx[pending],
        keys,
        pending // _PIECE_WINDOWS,
    )
    buckets = partitioner.bucket_of(keys[starts])
    bucket_order = np.argsort(buckets, kind="stable")
    starts, sizes, buckets = (
        starts[bucket_order],
        sizes[bucket_order],
        buckets[bucket_order],
    )
    bucket_offsets = lengths_to_offsets(runs(buckets)[1])
    text = data[concat_ranges(windows[pending[starts]], sizes + length - 1)]
    yield (
        buckets[bucket_offsets[:-1]],
        to_binary_array(
            build_runs(pending, starts, sizes).view(np.uint8),
            bucket_offsets * _RUN.itemsize,
        ),
        to_binary_array(text, lengths_to_offsets(sizes + length - 1)[bucket_offsets]),
    )


def _merge_bucket(bucket: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    segments = utf8_bytes(bucket["runs"].combine_chunks())[0].view(_RUN)
    data, _ = utf8_bytes(bucket["text"].combine_chunks())
    strings = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=(1,))
    byte_offsets = lengths_to_offsets(segments["windows"] + length - 1)[:-1]

    def get_occurrences(chunk: slice) -> tuple[np.ndarray, np.ndarray]:
        counts = segments["windows"][chunk]
        return strings[concat_ranges(byte_offsets[chunk], counts)], np.repeat(
            segments["doc_id"][chunk], counts
        )

    merged = MergedStrings(length)
    chunks = list(batch_slices(segments["windows"], _STRINGS_AT_ONCE))
    for chunk in chunks:
        merged.add(*get_occurrences(chunk))
    for chunk in chunks:
        dup_idx = np.flatnonzero(merged.have_lower_holder(*get_occurrences(chunk)))
        offsets = lengths_to_offsets(segments["windows"][chunk])
        segment_idx = np.searchsorted(offsets, dup_idx, "right") - 1
        starts, sizes = runs(dup_idx - np.arange(len(dup_idx)), segment_idx)
        dup_runs = segments[chunk][segment_idx[starts]]
        dup_runs["start"] += dup_idx[starts] - offsets[segment_idx[starts]]
        dup_runs["windows"] = sizes
        yield _to_span_batch(dup_runs, length)


def _to_span_batch(records: np.ndarray, length: int) -> pa.RecordBatch:
    starts = records["start"].astype(np.int64)
    columns = [
        records["doc_id"],
        records["text_key"],
        starts,
        starts + records["windows"] + length - 1,
    ]
    return pa.record_batch(columns, names=["doc_id", "text_key", "start", "end"])


def _cut(texts: pa.Array, bounds: pa.ListArray) -> Iterator[Columns]:
    """Yield the merged spans and the bytes outside them. `bounds` alternates starts and ends."""
    for chunk in chunk_slices(texts):
        data, offsets = utf8_bytes(texts[chunk])
        endpoints, list_offsets = from_list_array(bounds[chunk])
        # Pad each text by one position so that spans from adjacent texts are not merged.
        padded_offsets = offsets + np.arange(len(offsets))
        endpoints = endpoints + np.repeat(padded_offsets[:-1], np.diff(list_offsets))
        starts, ends = merge_intervals(endpoints[::2], endpoints[1::2])
        list_offsets = np.searchsorted(starts, padded_offsets)
        text_idx = parent_indices(np.diff(list_offsets))
        sizes = ends - starts
        starts = starts - padded_offsets[text_idx]
        keep_mask = np.ones(len(data), bool)
        keep_mask[concat_ranges(offsets[text_idx] + starts, sizes)] = False
        spans = pa.StructArray.from_arrays([starts, starts + sizes], ["start", "end"])
        yield to_list_array(spans, list_offsets), to_binary_array(
            data[keep_mask], offsets - lengths_to_offsets(sizes)[list_offsets]
        )
