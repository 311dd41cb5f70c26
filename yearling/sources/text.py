"""Read and write directories of headerless text files with one record per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, monotonically_increasing_id, when

from yearling.sources.tables import BATCH_BYTES

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# `monotonically_increasing_id` starts every partition at a multiple of this.
_IDS_PER_PARTITION = 2**33


def scan_text_records(spark: SparkSession, path: str) -> DataFrame:
    """Read one `line_text` row per line under `path`, including blank lines."""
    return spark.read.text(path).withColumnRenamed("value", "line_text")


def scan_text_records_with_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with the `file_name` and `block_start` offset of their input split.

    Within a split, `line_id` values are consecutive and follow line order.
    """
    return spark.read.text(path).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block_start"),
        monotonically_increasing_id().alias("line_id"),
        col("value").alias("line_text"),
    )


def stream_text_records(
    spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream lines from text files as they arrive under `path`."""
    lines_df = spark.readStream.option("maxBytesPerTrigger", batch_bytes).text(path)
    return lines_df.withColumnRenamed("value", "line_text")


def write_text_records(lines_df: DataFrame, path: str) -> None:
    """Write `line_text` to a new directory so that the lines round-trip exactly.

    Readers strip a byte order mark (BOM) at the start of a file, so an extra BOM is prepended
    when a file's first line already starts with one.
    """
    text = col("line_text")
    is_first_line = monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    escaped_text = when(
        is_first_line & text.startswith(_BYTE_ORDER_MARK),
        concat(lit(_BYTE_ORDER_MARK), text),
    ).otherwise(text)
    lines_df.select(escaped_text.alias("line_text")).write.option(
        "maxRecordsPerFile", 0
    ).text(path)
