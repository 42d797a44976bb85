"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, and make it the checkpoint directory if none is set.

    The folder must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        folder = _create_local_temp_folder()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` so that multiple consumers, or the next iteration, can use it without recomputing it."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back. Unlike a checkpoint, this gives Spark accurate size statistics.

    In a join, Spark broadcasts the result if it is small. Otherwise it can split the other side's skewed
    partitions, which it cannot do while one side is an aggregate.
    """
    return _write_and_read(df, new_temp_path(df.sparkSession, "table"))


@contextmanager
def scratch_table(df: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the temporary folder on exit. Intended for jobs that run indefinitely."""
    spark = df.sparkSession
    path = new_temp_path(df.sparkSession, "scratch")
    try:
        yield _write_and_read(df, path)
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for work that is compute-heavy relative to its input size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _create_local_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="tallycast-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
