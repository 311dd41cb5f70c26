"""Prefilter a corpus to candidate passages that may share a substring with another document.

A *window* is the fixed-length substring at a given position. Its *anchor* (a minimizer) is the
minimum hash of its n-grams of a shorter length, so identical windows have identical anchors and
adjacent windows usually share one. If an anchor is unique to a document, so are its windows.
Only anchors are shuffled for this check, as four-byte *tags*. Hash collisions can cause false
positives but never false negatives.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from yearling.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    runs,
    unique_counts,
    to_binary_array,
)
from yearling.llm.text import (
    CHUNK_ROWS,
    chunk_slices,
    ngram_hashes,
    sliding_uint64,
    utf8_bytes,
)

PASSAGE_SCHEMA = (
    "anchor bigint, doc_id bigint, text_key bigint, start bigint, text binary"
)

_MESSAGE_SCHEMA = "bucket bigint, home bigint, tags binary"
_CHUNK_BYTES = 2**16
# Longer passages are split into overlapping ones so that no single passage can overflow a shard.
_PASSAGE_WINDOWS = 2**14
_TAG_BITS = np.uint64(32)


def window_anchors(
    data: np.ndarray, window_length: int, seed_length: int
) -> np.ndarray:
    """Return the minimum hash of the n-grams of length `seed_length` in each window."""
    if seed_length < 8:
        hashes = mix64(ngram_hashes(data * GOLDEN_GAMMA, seed_length))
    else:
        hashes = sliding_uint64(data)[: max(len(data) - 7, 0)] * GOLDEN_GAMMA
        hashes ^= hashes >> _TAG_BITS
        for step in _doubling_shifts(8, seed_length, step=8):
            hashes = (
                hashes[:-step] * (GOLDEN_GAMMA + np.uint64(2 * step)) + hashes[step:]
            )
    for step in _doubling_shifts(seed_length, window_length, step=1):
        hashes = np.minimum(hashes[:-step], hashes[step:])
    return hashes


def _doubling_shifts(length: int, target_length: int, step: int) -> Iterator[int]:
    """Yield shifts that grow a span from `length` to `target_length`, at most doubling each time."""
    while length < target_length:
        yield min(step, target_length - length)
        length, step = length + step, 2 * step


def find_shared_passages(
    texts: DataFrame, window_length: int, partition_bytes: int
) -> DataFrame:
    """Return passages (`PASSAGE_SCHEMA`) covering the windows whose anchor occurs in multiple rows.

    `texts` has `doc_id`, `text_key` and a binary `text`. Rows are hashed into partitions (`home`)
    of about `partition_bytes`, and anchors into the same number of buckets. Each partition sends
    its anchors to the buckets, which respond with those received more than once.

    A passage's `anchor` is a hash of its minimum anchor. Near-duplicate passages share this value,
    and unlike the raw minimum it is uncorrelated with passage length.
    """
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    num_partitions = max(
        math.ceil(total_bytes / partition_bytes),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned = texts.withColumn(
        "home", pmod(xxhash64("doc_id", "text_key"), lit(num_partitions))
    )

    def build_requests(partition: pa.Table) -> pa.Table:
        return _build_tag_messages(partition, window_length, num_partitions)

    def extract_passages(partition: pa.Table, responses: pa.Table) -> pa.Table:
        return _extract_passages(partition, responses, window_length)

    requests = partitioned.groupBy("home").applyInArrow(build_requests, _MESSAGE_SCHEMA)
    responses = requests.groupBy("bucket").applyInArrow(
        _build_responses, "asker bigint, tags binary"
    )
    return (
        partitioned.groupBy("home")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(extract_passages, PASSAGE_SCHEMA)
    )


def _anchor_runs(texts: pa.Array, window_length: int) -> tuple[np.ndarray, ...]:
    """Return the anchor, text index, start and window count of each run of equal anchors."""
    data, offsets = utf8_bytes(texts)
    anchors = window_anchors(
        data, window_length, seed_length=math.ceil(0.64 * window_length)
    )
    stops = np.maximum(offsets[1:] - window_length + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1 : len(anchors)] = anchors[1:] != anchors[:-1]
    is_boundary[offsets] = is_boundary[stops] = is_boundary[::_PASSAGE_WINDOWS] = True
    boundaries = np.flatnonzero(is_boundary)
    first_runs = np.searchsorted(boundaries, offsets[:-1])
    run_counts = np.searchsorted(boundaries, stops) - first_runs
    run_idx = concat_ranges(first_runs, run_counts)
    text_idx = np.repeat(np.arange(len(texts)), run_counts)
    starts = boundaries[run_idx]
    return (
        mix64(anchors[starts]),
        text_idx,
        starts - offsets[text_idx],
        boundaries[run_idx + 1] - starts,
    )


def _iter_chunks(table: pa.Table) -> Iterator[pa.RecordBatch]:
    for batch in table.to_batches():
        yield from (batch[chunk] for chunk in chunk_slices(batch["text"], _CHUNK_BYTES))


def _build_tag_messages(
    partition: pa.Table, window_length: int, num_buckets: int
) -> pa.Table:
    """Build one message per destination bucket, holding the tags of this partition's anchors."""
    partition_id = partition["home"][0].as_py()
    anchor_chunks = []
    for batch in _iter_chunks(partition):
        anchors, text_idx, _, _ = _anchor_runs(batch["text"], window_length)
        index_mask = np.uint64(CHUNK_ROWS - 1)
        anchor_chunks.append(
            unique_counts(anchors & ~index_mask | text_idx.view(np.uint64))[0]
            & ~index_mask
        )
    anchors, doc_counts = unique_counts(np.concatenate(anchor_chunks))
    tags = anchors >> _TAG_BITS
    # An anchor shared within this partition is sent to its hash bucket once, regardless of
    # frequency. To guarantee a response, it is also sent twice to the bucket with this partition's id.
    routed_tags = (mix64(anchors) % np.uint64(num_buckets)) << _TAG_BITS | tags
    local_duplicates = np.uint64(partition_id) << _TAG_BITS | tags[doc_counts > 1]
    bucket_ids, messages = _group_tags_by_address(
        np.concatenate([routed_tags, local_duplicates, local_duplicates])
    )
    return pa.table(
        {
            "bucket": bucket_ids,
            "home": np.full(len(bucket_ids), partition_id),
            "tags": messages,
        }
    )


def _group_tags_by_address(
    routed_tags: np.ndarray,
) -> tuple[np.ndarray, pa.BinaryArray]:
    """Return the distinct addresses (high 32 bits) and the encoded tags (low 32 bits) for each."""
    routed_tags = np.sort(routed_tags)
    addresses = (routed_tags >> _TAG_BITS).view(np.int64)
    starts, sizes = runs(addresses)
    return addresses[starts], to_binary_array(
        routed_tags.astype("<u4"), lengths_to_offsets(sizes)
    )


def _decode_tags(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8_bytes(messages["tags"].combine_chunks())
    return data.view("<u4"), np.diff(offsets) // 4


def _build_responses(messages: pa.Table) -> pa.Table:
    tags, sizes = _decode_tags(messages)
    senders = np.repeat(messages["home"].to_numpy(), sizes).view(np.uint64)
    tag_sender_pairs = np.sort(tags.astype(np.uint64) << _TAG_BITS | senders)
    _, counts = runs(tag_sender_pairs >> _TAG_BITS)
    shared_pairs, _ = unique_counts(tag_sender_pairs[np.repeat(counts > 1, counts)])
    requester_ids, responses = _group_tags_by_address(
        shared_pairs << _TAG_BITS | shared_pairs >> _TAG_BITS
    )
    return pa.table({"asker": requester_ids, "tags": responses})


def _extract_passages(
    partition: pa.Table, responses: pa.Table, window_length: int
) -> pa.Table:
    shared_tags, _ = unique_counts(_decode_tags(responses)[0])
    # Prefilter on the high bits so that most tags skip the binary search.
    prefix_filter = np.zeros(2**22, bool)
    prefix_filter[shared_tags >> 10] = True
    passage_tables = []
    for batch in _iter_chunks(partition):
        anchors, text_idx, starts, counts = _anchor_runs(batch["text"], window_length)
        tags = (anchors >> _TAG_BITS).astype(np.uint32)
        match_idx = np.flatnonzero(prefix_filter[tags >> 10])
        match_idx = match_idx[
            shared_tags.take(np.searchsorted(shared_tags, tags[match_idx]), mode="clip")
            == tags[match_idx]
        ]
        text_idx, starts, ends = (
            text_idx[match_idx],
            starts[match_idx],
            starts[match_idx] + counts[match_idx] + window_length - 1,
        )
        span_ids = np.cumsum(starts >= np.roll(ends, 1))
        first_runs, run_counts = runs(text_idx, span_ids, starts // _PASSAGE_WINDOWS)
        text_idx = text_idx[first_runs]
        starts = starts[first_runs]
        ends = ends[first_runs + run_counts - 1]
        data, offsets = utf8_bytes(batch["text"])
        content = data[concat_ranges(offsets[text_idx] + starts, ends - starts)]
        passages = {
            "anchor": mix64(np.minimum.reduceat(anchors[match_idx], first_runs)).view(
                np.int64
            ),
            "doc_id": batch["doc_id"].take(text_idx),
            "text_key": batch["text_key"].take(text_idx),
            "start": starts,
            "text": to_binary_array(content, lengths_to_offsets(ends - starts)),
        }
        passage_tables.append(pa.table(passages))
    return pa.concat_tables(passage_tables).combine_chunks()
