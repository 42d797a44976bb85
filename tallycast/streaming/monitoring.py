"""Streaming jobs that compare forecasts with actual counts as either arrives."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.functions.arrays import error_sums, expand_struct_once
from tallycast.functions.numbers import band_breach_direction, rmse_from_sums
from tallycast.operators.evaluation import get_cells_with_step
from tallycast.operators.forecasts import get_latest_forecasts
from tallycast.operators.records import pack_histories
from tallycast.sources.batch_tables import AppendOnlyTable, KeyedTable
from tallycast.sources.forecast_json import FINISHED_FILES, parse_median_lines
from tallycast.sources.lines import (
    REJECTED_SCHEMA,
    drop_accepted_text,
    file_matches,
    split_by_status,
)
from tallycast.streaming.arrivals import StreamJob, assign_unique_line_ids
from tallycast.timeline import Timeline
from tallycast.workspace import materialize, scratch_table


class ForecastScores(StreamJob):
    """Compute the RMSE of each forecast record in a stream of raw lines against a static delivered panel."""

    SCHEMA = "line_id bigint, series string, n_points bigint, rmse double"

    def __init__(
        self, delivered_df: DataFrame, folder: str, timeline: Timeline = Timeline()
    ) -> None:
        super().__init__(folder)
        self.delivered = delivered_df
        self.timeline = timeline
        self.table = AppendOnlyTable(
            delivered_df.sparkSession, f"{folder}/scores", self.SCHEMA
        )
        self.quarantine = AppendOnlyTable(
            delivered_df.sparkSession, f"{folder}/quarantine", REJECTED_SCHEMA
        )

    @cached_property
    def actuals(self) -> DataFrame:
        """Per series, the lists `step` and `target` of its cells in the horizon; built once for all batches."""
        histories_df = pack_histories(
            get_cells_with_step(self.delivered, self.timeline.weeks)
        )
        return materialize(histories_df.select("series", "cells.step", "cells.target"))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_median_lines(stream_df.filter(file_matches(FINISHED_FILES)))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_table(drop_accepted_text(batch_df)) as parsed_df:
            records_df, rejected_df = split_by_status(parsed_df)
            self.quarantine.append(batch_id, assign_unique_line_ids(rejected_df))
            self.table.append(
                batch_id, assign_unique_line_ids(self._scores(records_df))
            )

    def _scores(self, records_df: DataFrame) -> DataFrame:
        predicted = F.transform("step", lambda step: F.get("median", step - 1))
        return (
            records_df.join(self.actuals.hint("merge"), "series", "left")
            .select(
                "line_id",
                "series",
                expand_struct_once(error_sums(predicted, F.col("target"))),
            )
            .withColumn(
                "rmse", rmse_from_sums(F.col("squared_error"), F.col("n_points"))
            )
            .drop("squared_error")
        )

    def read(self) -> DataFrame:
        return self.table.read()


class BandAlerts(StreamJob):
    """Alert on cells in a stream of delivered panel rows that fall outside their series' latest 10-90% band.

    Spark keeps the maximum count for each cell in the horizon. An alert is upserted when it is first raised or
    its count changes, and deleted when a higher count brings the cell inside the band.
    """

    SCHEMA = "series string, year_week string, target double, q10 double, q90 double, direction string"
    CELL = ["series", "year_week"]

    def __init__(
        self, archive_df: DataFrame, folder: str, timeline: Timeline = Timeline()
    ) -> None:
        super().__init__(folder)
        self.archive = archive_df
        self.timeline = timeline
        self.table = KeyedTable(
            archive_df.sparkSession, f"{folder}/alerts", self.SCHEMA, self.CELL
        )

    @cached_property
    def bands(self) -> DataFrame:
        """The `q10` and `q90` arrays of each series' latest forecast, materialized once for all batches."""
        return materialize(
            get_latest_forecasts(self.archive, ["q10", "q90"], keys=["series"])
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return get_cells_with_step(stream_df, self.timeline.weeks)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Compute the batch even if it is already committed; otherwise Spark's streaming state does not advance.
        with scratch_table(batch_df) as cells_df:
            self.table.commit(batch_id, self._changed_alerts(cells_df))

    def _changed_alerts(self, cells_df: DataFrame) -> DataFrame:
        """Return the alerts to upsert or delete.

        Uses sort-merge joins because cells, bands and alerts all grow with the number of series, and compress
        too well for Spark's broadcast size estimates to be reliable.
        """
        direction = F.col("direction")
        existing_alerts_df = self.table.lookup(cells_df).select(
            *self.CELL, F.col("target").alias("alerted")
        )
        return (
            cells_df.join(self.bands.hint("merge"), "series")
            .withColumns(
                {bound: F.get(bound, F.col("step") - 1) for bound in ("q10", "q90")}
            )
            .withColumn(
                "direction",
                band_breach_direction(F.col("target"), F.col("q10"), F.col("q90")),
            )
            .join(existing_alerts_df.hint("merge"), self.CELL, "left")
            .filter(
                ~F.col("alerted").eqNullSafe(
                    F.when(direction.isNotNull(), F.col("target"))
                )
            )
            .select(
                *self.CELL,
                "target",
                "q10",
                "q90",
                direction,
                direction.isNull().alias("deleted"),
            )
        )

    def read(self) -> DataFrame:
        return self.table.read()
