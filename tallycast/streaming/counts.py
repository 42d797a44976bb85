"""Streaming jobs that count offenses per category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.operators.panel import count_events
from tallycast.operators.quality import load_delay_days
from tallycast.sources.batch_tables import AppendOnlyTable, KeyedTable
from tallycast.sources.tables import SCHEMAS
from tallycast.streaming.arrivals import StreamJob
from tallycast.workspace import scratch_table


class WeeklyCounts(StreamJob):
    """Maintain the sparse weekly panel, keeping all late rows. State is one count per cell and needs no watermark."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        schema = "year_week string, series string, target bigint"
        self.table = KeyedTable(
            spark, f"{folder}/counts", schema, ["year_week", "series"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = stream.withColumnRenamed("offense_category_id", "series")
        return count_events(
            events,
            "year_week",
            time="reported_date",
            series=["series"],
            counted="offense_id",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize even an already committed batch: Spark's state store only advances if the batch is computed.
        with scratch_table(batch_df) as counts:
            self.table.commit(batch_id, counts)

    def read(self) -> DataFrame:
        return self.table.read()


class DistinctDailyCounts(StreamJob):
    """Count distinct offenses per day, routing rows loaded over `late_days` after their reported date to `late`.

    Deduplication uses a table of counted offenses instead of a watermark, which would evict the state of
    an offense loaded before its reported date. Each batch looks up only the dates it spans.
    """

    CELL = ["date", "series"]
    OFFENSE = [*CELL, "offense_id"]

    def __init__(self, spark: SparkSession, folder: str, late_days: int = 28) -> None:
        super().__init__(folder)
        self.late_days = late_days
        cell_schema = "date date, series string"
        self.late = AppendOnlyTable(spark, f"{folder}/late", SCHEMAS["offenses"])
        self.counted = KeyedTable(
            spark,
            f"{folder}/counted",
            f"{cell_schema}, offense_id bigint",
            self.OFFENSE,
        )
        self.table = KeyedTable(
            spark, f"{folder}/counts", f"{cell_schema}, target bigint", self.CELL
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.dropna(
            subset=["offense_id", "reported_date", "offense_category_id"]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = load_delay_days() > self.late_days
        self.late.append(batch_id, batch_df.filter(is_late))
        self._note_uncounted(batch_df.filter(~is_late), batch_id)
        new_counts = (
            self.counted.written_by(batch_id)
            .groupBy(*self.CELL)
            .agg(F.count("*").alias("target"))
        )
        self.table.merge(
            batch_id,
            new_counts,
            lambda df: df.groupBy(*self.CELL).agg(F.sum("target").alias("target")),
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _note_uncounted(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate the batch and record the offenses not yet counted for their date and series."""
        cell_cols = {
            "date": F.to_date("reported_date"),
            "series": F.col("offense_category_id"),
        }
        with scratch_table(
            batch_df.withColumns(cell_cols).select(*self.OFFENSE).distinct()
        ) as offenses:
            self.counted.commit(
                batch_id,
                offenses.join(self.counted.lookup(offenses), self.OFFENSE, "left_anti"),
            )
