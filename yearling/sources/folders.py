"""Hadoop file system helpers for paths, checkpoint directories and temporary storage."""

import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory for data that must survive executor loss."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    # In local mode all tasks run on this machine, so they can share a local temp directory.
    fs, hadoop_path = resolve_hadoop_path(
        spark, Path(tempfile.mkdtemp(prefix="yearling-")).as_uri()
    )
    fs.deleteOnExit(hadoop_path)
    sc.setCheckpointDir(hadoop_path.toString())
    return sc.getCheckpointDir()


def create_temp_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory under the checkpoint directory, deleted on application exit."""
    temp_dir = f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to a temporary Parquet table and read it back, so it survives executor loss."""
    spark = df.sparkSession
    path = f"{create_temp_dir(spark, prefix)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
