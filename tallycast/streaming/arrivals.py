"""Streaming file sources and the base class for jobs that write a stream to stored tables."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallycast.sources.lines import name_of_file
from tallycast.sources.tables import SCHEMAS


def read_file_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read files arriving in `folder` as a stream, using the declared schema of the given input table."""
    return spark.readStream.load(
        folder, file_format, SCHEMAS[table_name], **_rate_limit_options(files_per_batch)
    )


def read_line_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read text files arriving in `folder` as a stream of lines.

    Streams do not support row numbering, so `line_id` is a hash of the file name and line text.
    Duplicate lines in a file share an ID until `assign_unique_line_ids` is applied.
    """
    raw_lines = spark.readStream.options(**_rate_limit_options(files_per_batch)).text(
        folder
    )
    lines = raw_lines.select(
        name_of_file().alias("file_name"), F.col("value").alias("line")
    )
    return lines.select(
        F.xxhash64("file_name", "line").alias("line_id"), "file_name", "line"
    )


def assign_unique_line_ids(df: DataFrame) -> DataFrame:
    """Make `line_id` unique within a batch by rehashing each duplicate after the first with its occurrence number."""
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    numbered = row_counts.withColumn(
        "occurrence", F.explode(F.sequence(F.lit(1), "copies"))
    )
    line_id = F.when(F.col("occurrence") == 1, F.col("line_id")).otherwise(
        F.xxhash64("line_id", "occurrence")
    )
    return numbered.withColumn("line_id", line_id).select(*df.columns)


def _rate_limit_options(files_per_batch: int | None) -> dict[str, int]:
    return {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}


class StreamJob(ABC):
    """Base class for a streaming job that keeps its checkpoint and tables in a dedicated directory.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. The tables track their
    committed batch IDs, so every row is applied exactly once.
    """

    def __init__(self, folder: str) -> None:
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply streaming transformations before the sink. By default, return the stream unchanged."""
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of new or changed rows from `prepare`."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored result as of the last committed batch."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger `interval` such as `10 minutes`, or with `availableNow` if none is given."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.folder}/progress").start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, blocking until it is committed."""
        self.start(stream).awaitTermination()
