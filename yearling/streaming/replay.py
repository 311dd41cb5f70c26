"""Replay an archived table as a stream to backfill or test a job."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from yearling.operators.grouping import hash_sample
from yearling.sources.folders import resolve_hadoop_path, list_names, create_temp_dir

_SAMPLE_SIZE_PER_BATCH = 500


def replay(
    table: DataFrame,
    arrival_col: str,
    num_batches: int,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Stream all rows of `table` through the query created by `start_query`, then stop it.

    Rows are split by the integer column `arrival_col` into up to `num_batches` micro-batches of
    roughly equal size, which are processed in ascending order.
    """
    spark = table.sparkSession
    sample = hash_sample(
        table.select(arrival_col), arrival_col, num_batches * _SAMPLE_SIZE_PER_BATCH
    )
    sorted_arrivals = np.sort(sample[arrival_col])
    boundaries = [
        int(chunk[0])
        for chunk in np.array_split(sorted_arrivals, num_batches)[1:]
        if len(chunk)
    ]
    batch_index_expr = sum(
        (when(col(arrival_col) >= boundary, 1).otherwise(0) for boundary in boundaries),
        lit(0),
    )
    staging_dir = f"{create_temp_dir(spark, 'replay')}/rows"
    input_dir = create_temp_dir(spark, "inbox")
    table.withColumn("_delivery", batch_index_expr).write.partitionBy(
        "_delivery"
    ).parquet(staging_dir)

    query = start_query(spark.readStream.schema(table.schema).parquet(f"{input_dir}/*"))
    try:
        staged_names = list_names(spark, staging_dir)
        for batch_index in (
            n for n in range(num_batches) if f"_delivery={n}" in staged_names
        ):
            fs, source_path = resolve_hadoop_path(
                spark, f"{staging_dir}/_delivery={batch_index}"
            )
            if not fs.rename(
                source_path, resolve_hadoop_path(spark, f"{input_dir}/{batch_index}")[1]
            ):
                raise OSError(f"could not move delivery {batch_index} into {input_dir}")
            query.processAllAvailable()
    finally:
        query.stop()
