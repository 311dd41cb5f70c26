"""Small test corpora. All texts, insults and PII in them are synthetic."""

import random
import zlib
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from yearling.llm.tables import SCHEMAS
from yearling.sources.frames import (
    ddl_to_arrow_schema,
    create_record_batch,
    create_small_df,
)

SYLLABLES = "ka lo mi ren tu sha vel dor in pe qua zo".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "a",
    "\x00",
    "12345 !?",
    "  two  spaces ",
    "İstanbul ẞ ΟΔΟΣ é     ﻿",
    "日本語のテキスト 🙂🙂 \U0010ffff",
    "▁marker▁ <s> </s> <0x41> <|endoftext|> <|ENDOFTEXT|> it's",
]


def words(count: int, seed: int, syllables: list[str] = SYLLABLES) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def prose(count: int, seed: int, syllables: list[str] = SYLLABLES) -> str:
    return " ".join(words(count, seed, syllables))


def replace_random_words(text: str, n_replacements: int, seed: int) -> str:
    """Return the text with `n_replacements` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), n_replacements):
        tokens[index] = f"x{rng.randrange(10**6)}"
    return " ".join(tokens)


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    return create_small_df(spark, rows, "doc_id bigint, text string").repartition(
        partitions
    )


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_df(spark, rows, "doc_id bigint, label int")


def read_texts(sf_dir: str) -> list[tuple[int, str | None]]:
    table = pq.read_table(f"{sf_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    output_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        batch = create_record_batch(tables.get(name, []), ddl_to_arrow_schema(schema))
        pq.write_table(pa.Table.from_batches([batch]), output_dir / f"{name}.parquet")
    return str(output_dir)
