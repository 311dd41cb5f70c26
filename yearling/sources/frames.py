"""Convert small results, such as fitted models, between Python values and DataFrames."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def create_record_batch(rows: Iterable[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few tuples, using Arrow so reading it needs no Python worker."""
    return spark.createDataFrame(
        pa.Table.from_batches([create_record_batch(rows, ddl_to_arrow_schema(schema))])
    )


def flat_map_rows(
    df: DataFrame, func: Callable[[dict], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply `func` to each row on the executors and flatten the results into a DataFrame.

    Intended for tables of models or settings, where each row requires a matrix computation.
    """
    arrow_schema = ddl_to_arrow_schema(schema)

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield create_record_batch(
                (out for row in batch.to_pylist() for out in func(row)), arrow_schema
            )

    return df.mapInArrow(flat_map_batches, schema)
