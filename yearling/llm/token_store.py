"""Store a corpus as one stream of token IDs, ordered by `doc_id` and compressed with Re-Pair.

A store is a directory with two Parquet tables. `shards` has one row per grammar, each covering
about a million tokens from consecutive whole documents; its binary columns hold little-endian
integers. Each task writes one partition (`part`), and each shard records its offset within that
partition. `parts` holds each partition's start offset in the stream. It is written last as a
commit marker, so a store without it is incomplete.
"""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from yearling.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    to_binary_array,
    to_list_array,
)
from yearling.llm.frames import Columns, map_batches, valid_text
from yearling.llm.repair import Grammar, symbol_type_for
from yearling.llm.text import chunk_slices
from yearling.llm.tokenizing import TextEncoder
from yearling.sources.frames import create_small_df

TOKENS_PER_SHARD = 2**20

_SHARD_SCHEMA = (
    "part int, offset bigint, n_ids bigint, first_doc_id bigint, last_doc_id bigint,"
    " doc_ids array<bigint>, doc_lengths array<bigint>,"
    " alphabet binary, rules binary, rule_lengths binary, sequence binary"
)
_PART_SCHEMA = "part int, part_start bigint, part_ids bigint"
# Shards are large rows. Small row groups bound a reader's memory and let it skip most of a file.
_WRITE_OPTIONS = {"parquet.block.size": 2**24, "parquet.page.size.row.check.min": 1}
_CHUNK_BYTES = 2**22


class TokenStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        shard_ids: int = TOKENS_PER_SHARD,
    ) -> None:
        """Tokenize each text, append `end_id` and write the IDs. The store must not already exist.

        Null texts are treated as empty. Every row is written, sorted by `doc_id` (nulls first)
        with ties broken by text.
        """
        new_encoder = TextEncoder(tokenizer_path)
        # Python workers reuse broadcast values across tasks, which preserves the encoder's word
        # cache. This is only an optimization: a new worker produces the same IDs.
        worker_cache = self.spark.sparkContext.broadcast({})

        def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            # Default to single-threaded tokenization, since Spark allocates one core to this task.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            encoder = worker_cache.value.setdefault("encoder", new_encoder)
            partition_id = TaskContext.get().partitionId()
            offset = 0
            for doc_ids, id_lists in _encode_shards(batches, encoder, shard_ids):
                ids, offsets = from_list_array(id_lists)
                ids = np.insert(ids, offsets[1:], end_id)
                row = [
                    partition_id,
                    offset,
                    len(ids),
                    doc_ids[0],
                    doc_ids[-1],
                    doc_ids,
                    np.diff(offsets) + 1,
                ]
                yield [[value] for value in row + _serialize_grammar(Grammar.of(ids))]
                offset += len(ids)

        df = docs.select(col("doc_id").cast("bigint"), "text").repartitionByRange(
            "doc_id"
        )
        sorted_df = df.sortWithinPartitions("doc_id", "text").select(
            "doc_id", valid_text()
        )
        shards = map_batches(sorted_df, compress, _SHARD_SCHEMA)
        shards.write.options(**_WRITE_OPTIONS).parquet(f"{self.path}/shards")

        sizes = sorted(
            self._table("shards", _SHARD_SCHEMA).groupBy("part").sum("n_ids").collect()
        )
        starts = lengths_to_offsets([size for _, size in sizes])
        parts = [(part, start, size) for (part, size), start in zip(sizes, starts)]
        create_small_df(self.spark, parts, _PART_SCHEMA).coalesce(1).write.parquet(
            f"{self.path}/parts"
        )

    def documents(self, packed: bool = False) -> DataFrame:
        """Return `doc_id`, `start` (stream offset), `n_tokens` and `ids` for every document.

        If `packed` is true, `ids` is a binary column of little-endian uint32 values.
        """

        def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for shard in _iter_rows(batches):
                ids = _deserialize_grammar(shard).expand()
                offsets = lengths_to_offsets(shard["doc_lengths"])
                id_lists = (
                    to_binary_array(ids, offsets)
                    if packed
                    else to_list_array(ids, offsets)
                )
                yield shard["doc_ids"], shard["start"] + offsets[:-1], np.diff(
                    offsets
                ), id_lists

        ids_type = "binary" if packed else "array<int>"
        schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}"
        return map_batches(self._shards(), decompress, schema)

    def document(self, doc_id: int) -> DataFrame:
        """Return `start` and `ids` for rows matching `doc_id`, without decoding other documents."""

        def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for shard in _iter_rows(batches):
                grammar = _deserialize_grammar(shard)
                offsets = lengths_to_offsets(shard["doc_lengths"])
                for stored_id, start, stop in zip(
                    shard["doc_ids"], offsets, offsets[1:]
                ):
                    if stored_id == doc_id:
                        yield [shard["start"] + start], [
                            grammar.extract(start, stop).view("<i4")
                        ]

        meets_lower_bound = col("first_doc_id").isNull() | (
            col("first_doc_id") <= doc_id
        )
        shards = self._shards().filter(
            meets_lower_bound & (col("last_doc_id") >= doc_id)
        )
        return map_batches(shards, extract, "start bigint, ids array<int>")

    def window(self, start: int, stop: int) -> DataFrame:
        """Return the token range [`start`, `stop`) as one row of `start` and `ids` per shard."""

        def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for shard in _iter_rows(batches):
                slice_start = max(start, shard["start"])
                ids = _deserialize_grammar(shard).extract(
                    slice_start - shard["start"], stop - shard["start"]
                )
                yield [slice_start], [ids.view("<i4")]

        def filter_overlapping(
            df: DataFrame, start_col: str, size_col: str
        ) -> DataFrame:
            return df.filter(
                (col(start_col) < stop) & (col(start_col) + col(size_col) > start)
            )

        parts = filter_overlapping(
            self._table("parts", _PART_SCHEMA), "part_start", "part_ids"
        ).collect()
        shards = self._shards().filter(col("part").isin([row.part for row in parts]))
        shards = filter_overlapping(shards, "start", "n_ids")
        return map_batches(shards, extract, "start bigint, ids array<int>")

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")

    def _shards(self) -> DataFrame:
        """Return the shards with their stream offset in `start`.

        The broadcast `parts` table is small, with only one row per write task.
        """
        parts = broadcast(self._table("parts", _PART_SCHEMA))
        shards = self._table("shards", _SHARD_SCHEMA).join(parts, "part")
        return shards.withColumn("start", col("part_start") + col("offset"))


def _encode_shards(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, shard_ids: int
) -> Iterator[tuple[list, pa.ListArray]]:
    """Yield (document IDs, token ID lists) in shards of at least `shard_ids` tokens.

    The last shard may be smaller.
    """
    doc_ids, id_lists, num_tokens = [], [], 0
    for batch in batches:
        for chunk in chunk_slices(batch["text"], min(_CHUNK_BYTES, 4 * shard_ids)):
            doc_ids += batch["doc_id"][chunk].to_pylist()
            id_lists.append(encoder.encode(batch["text"][chunk]))
            num_tokens += len(id_lists[-1].values) + len(id_lists[-1])
            if num_tokens >= shard_ids:
                yield doc_ids, pa.concat_arrays(id_lists)
                doc_ids, id_lists, num_tokens = [], [], 0
    if id_lists:
        yield doc_ids, pa.concat_arrays(id_lists)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _serialize_grammar(grammar: Grammar) -> list[bytes]:
    alphabet = grammar.alphabet.astype("<u4")
    lengths = grammar.lengths.astype("<u4")
    return [
        array.tobytes()
        for array in (alphabet, grammar.rules, lengths, grammar.sequence)
    ]


def _deserialize_grammar(shard: dict) -> Grammar:
    alphabet = np.frombuffer(shard["alphabet"], "<u4")
    symbol_type = symbol_type_for(len(alphabet))
    return Grammar(
        alphabet,
        np.frombuffer(shard["rules"], symbol_type).reshape(-1, 2),
        np.frombuffer(shard["rule_lengths"], "<u4"),
        np.frombuffer(shard["sequence"], symbol_type),
    )
