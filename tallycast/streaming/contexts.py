"""Streaming job that maintains each series' latest context window for scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.functions.arrays import tail
from tallycast.operators.cells import clean_histories
from tallycast.operators.records import HISTORY_SCHEMA, merge_histories, with_span
from tallycast.sources.batch_tables import KeyedTable
from tallycast.streaming.arrivals import StreamJob
from tallycast.timeline import Timeline


class SeriesContexts(StreamJob):
    """Maintain the last `context` cells of each series from a stream of raw panel rows.

    Older cells are discarded because they can never re-enter the window.
    """

    def __init__(
        self, spark: SparkSession, folder: str, context: int = Timeline.context
    ) -> None:
        super().__init__(folder)
        self.context = context
        self.table = KeyedTable(spark, f"{folder}/contexts", HISTORY_SCHEMA, ["series"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(
            batch_id,
            self._cut(clean_histories(batch_df)),
            lambda df: self._cut(merge_histories(df)),
        )

    def read(self) -> DataFrame:
        context = F.col("cells.target").alias("context")
        return with_span(self.table.read()).select(
            "series", "start", "last_week", context
        )

    def _cut(self, histories: DataFrame) -> DataFrame:
        return histories.withColumn("cells", tail(F.col("cells"), self.context))
