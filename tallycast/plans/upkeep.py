"""Incrementally maintained tables.

Each class merges one numbered batch at a time into a directory. Committed batches are skipped, so an
interrupted job can be rerun with the same batches. The result does not depend on batch order.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.functions.numbers import is_finite
from tallycast.functions.periods import week_label
from tallycast.operators.cells import clean_histories
from tallycast.operators.forecasts import explode_forecast_steps
from tallycast.operators.records import HISTORY_SCHEMA, align_histories, merge_histories
from tallycast.operators.relational import get_latest_rows, broadcast_cross_join
from tallycast.sources.batch_tables import AppendOnlyTable, KeyedTable
from tallycast.sources.tables import SCHEMAS
from tallycast.timeline import ForecastDates
from tallycast.workspace import scratch_table


class IncrementalTable(Protocol):
    """Common interface for incrementally maintained tables."""

    def merge(self, batch_id: int, batch_df: DataFrame, /) -> None:
        """Merge one batch, skipping it if its ID is already committed."""

    def read(self) -> DataFrame:
        """Return the table as of its last committed batch."""


def catch_up(table: IncrementalTable, batches: Sequence[DataFrame]) -> DataFrame:
    """Number the batches from 0, merge those not yet committed, and return the table's contents."""
    for batch_id, batch_df in enumerate(batches):
        table.merge(batch_id, batch_df)
    return table.read()


def split_into_batches(
    df: DataFrame, arrival_col: Column, bounds: Sequence[object]
) -> list[DataFrame]:
    """Split rows into batches at ascending `bounds`. The first batch holds rows with an earlier or null arrival."""
    at_or_after = [
        F.lit(True),
        *(arrival_col.isNotNull() & (arrival_col >= F.lit(bound)) for bound in bounds),
        F.lit(False),
    ]
    return [df.filter(ge_start & ~ge_end) for ge_start, ge_end in pairwise(at_or_after)]


class CurrentOffenses:
    """The latest version of each offense. Rows with a null `offense_id` are written to `quarantine`."""

    # Versions are ordered lexicographically by these columns, nulls first.
    VERSION = (
        "loaded_at",
        "reported_date",
        "offense_category_id",
        "precinct_id",
        "incident_id",
    )
    SCHEMA = (
        "offense_id bigint, incident_id bigint, offense_category_id string, reported_date timestamp_ntz, "
        "precinct_id bigint, loaded_at timestamp_ntz, first_loaded_at timestamp_ntz"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = KeyedTable(
            spark, f"{folder}/offenses", self.SCHEMA, ["offense_id"]
        )
        self.quarantine = AppendOnlyTable(
            spark, f"{folder}/quarantine", SCHEMAS["offenses"]
        )

    def merge(self, batch_id: int, offenses: DataFrame) -> None:
        self.quarantine.append(batch_id, offenses.filter(F.col("offense_id").isNull()))
        versions = offenses.filter(F.col("offense_id").isNotNull()).withColumn(
            "first_loaded_at", F.col("loaded_at")
        )
        self.table.merge(batch_id, self._latest(versions), self._latest)

    def read(self) -> DataFrame:
        return self.table.read()

    def _latest(self, versions: DataFrame) -> DataFrame:
        first_loaded_at = F.min("first_loaded_at").alias("first_loaded_at")
        latest = versions.groupBy("offense_id").agg(
            F.max(F.struct(*self.VERSION)).alias("version"), first_loaded_at
        )
        return latest.select("offense_id", "version.*", "first_loaded_at")


class CurrentPanel:
    """The zero-filled weekly panel, counting only the latest version of each offense.

    A ledger tracks each offense's current and previous cell. The panel is updated from the resulting deltas,
    so only changed cells are read and written. The `totals` per series and per week detect when one is new
    and needs zero-filling, or has become empty and needs its cells deleted.
    """

    VERSION = ("loaded_at", "reported_date", "offense_category_id")
    VERSION_TYPE = "struct<loaded_at: timestamp_ntz, reported_date: timestamp_ntz, offense_category_id: string>"
    CELL = ["year_week", "series"]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        ledger_schema = f"offense_id bigint, version {self.VERSION_TYPE}, replaced {self.VERSION_TYPE}"
        self.ledger = KeyedTable(
            spark, f"{folder}/ledger", ledger_schema, ["offense_id"]
        )
        totals_schema = "axis string, name string, total double, change double"
        self.totals = KeyedTable(
            spark, f"{folder}/totals", totals_schema, ["name", "axis"]
        )
        self.table = KeyedTable(
            spark,
            f"{folder}/panel",
            "year_week string, series string, target double",
            self.CELL,
        )

    def merge(self, batch_id: int, offenses: DataFrame) -> None:
        if batch_id not in self.ledger.batches():
            self._note_versions(batch_id, offenses)
        # After an interrupted run, the ledger may be more than one batch ahead of the panel.
        for pending_id in self.ledger.batches()[len(self.table.batches()) :]:
            with scratch_table(self._moves(pending_id)) as deltas:
                self._move_totals(pending_id, deltas)
                self.table.commit(pending_id, self._changed_cells(pending_id, deltas))

    def read(self) -> DataFrame:
        return self.table.read()

    def _move_totals(self, batch_id: int, deltas: DataFrame) -> None:
        """Upsert the running `total` and this batch's net `change` for each affected series and week."""
        axes = (
            F.struct(F.lit(axis).alias("axis"), F.col(axis).alias("name"), "target")
            for axis in self.CELL
        )
        changes = (
            deltas.select(F.inline(F.array(*axes)))
            .groupBy("axis", "name")
            .agg(F.sum("target").alias("change"))
        )
        previous = self.totals.lookup(changes).drop("change")
        total = F.zeroifnull("total") + F.col("change")
        self.totals.commit(
            batch_id,
            changes.join(previous, self.totals.keys, "left").withColumn("total", total),
        )

    def _changed_cells(self, batch_id: int, deltas: DataFrame) -> DataFrame:
        """Return the cells a batch updates, plus all cells of any series or week that it adds or empties."""

        def build_zero_grid(series: DataFrame, weeks: DataFrame) -> DataFrame:
            series = series.filter(F.col("axis") == "series").select(
                F.col("name").alias("series"), "total"
            )
            weeks = (
                weeks.filter(F.col("axis") == "year_week")
                .select("name", "total")
                .toDF("year_week", "week_total")
            )
            is_empty = F.least("total", "week_total") == 0
            return broadcast_cross_join(series, weeks).select(
                *self.CELL, F.lit(0.0).alias("target"), is_empty.alias("deleted")
            )

        new_or_empty = self.totals.written_by(batch_id).filter(
            F.col("total").isin(0, F.col("change"))
        )
        zeros = build_zero_grid(new_or_empty, self.totals.read()).unionByName(
            build_zero_grid(self.totals.read(), new_or_empty)
        )
        updates = (
            self.table.lookup(deltas)
            .unionByName(deltas)
            .withColumn("deleted", F.lit(False))
        )
        cells = updates.unionByName(zeros).groupBy(*self.CELL)
        return cells.agg(
            F.sum("target").alias("target"), F.max("deleted").alias("deleted")
        )

    def _note_versions(self, batch_id: int, offenses: DataFrame) -> None:
        """Upsert new offenses and newer versions into the ledger, storing the previous version in `replaced`."""
        version = F.col("version")
        replaced = F.col("replaced")
        valid_offenses = offenses.filter(F.col("offense_id").isNotNull())
        latest = valid_offenses.groupBy("offense_id").agg(
            F.max(F.struct(*self.VERSION)).alias("version")
        )
        if not self.ledger.batches():
            self.ledger.commit(
                batch_id,
                latest.withColumn("replaced", F.lit(None).cast(self.VERSION_TYPE)),
            )
            return
        with scratch_table(latest) as incoming:
            existing = self.ledger.lookup(incoming).select(
                "offense_id", version.alias("replaced")
            )
            joined = incoming.join(existing.hint("merge"), "offense_id", "left")
            self.ledger.commit(
                batch_id, joined.filter(replaced.isNull() | (version > replaced))
            )

    def _moves(self, batch_id: int) -> DataFrame:
        """Return the nonzero net deltas per cell: +1 for each new version and -1 for each replaced version."""
        delta_structs = (
            F.struct(
                week_label(F.col(col_name).reported_date).alias("year_week"),
                F.col(col_name).offense_category_id.alias("series"),
                F.lit(delta).alias("target"),
            )
            for col_name, delta in (("version", 1.0), ("replaced", -1.0))
        )
        deltas = (
            self.ledger.written_by(batch_id)
            .select(F.inline(F.array(*delta_structs)))
            .dropna()
        )
        return (
            deltas.groupBy(*self.CELL)
            .agg(F.sum("target").alias("target"))
            .filter(F.col("target") != 0)
        )


class CurrentRecords:
    """One record per series, upserted with new and restated weeks.

    Values are stored with their week, so late-arriving weeks do not shift existing records.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = KeyedTable(
            spark, f"{folder}/histories", HISTORY_SCHEMA, ["series"]
        )

    def merge(self, batch_id: int, raw_panel: DataFrame) -> None:
        self.table.merge(batch_id, clean_histories(raw_panel), merge_histories)

    def read(self) -> DataFrame:
        return align_histories(self.table.read())


class PublishedForecasts:
    """The most recently scored finite median forecast per series and week, across all models."""

    SCHEMA = "series string, week_of date, predicted double, model_name string, forecast_id bigint, scored_at timestamp_ntz"

    def __init__(
        self, spark: SparkSession, folder: str, dates: ForecastDates = ForecastDates()
    ) -> None:
        self.table = KeyedTable(
            spark, f"{folder}/medians", self.SCHEMA, ["series", "week_of"]
        )
        self.dates = dates

    def merge(self, batch_id: int, archive: DataFrame) -> None:
        medians = archive.filter(F.col("series").isNotNull()).withColumn(
            "predicted", F.col("quantiles.q50")
        )
        forecasts = explode_forecast_steps(medians, "predicted", self.dates).filter(
            is_finite(F.col("predicted"))
        )
        forecasts = forecasts.select(
            "series", "week_of", "predicted", "model_name", "forecast_id", "scored_at"
        )
        self.table.merge(batch_id, self._newest(forecasts), self._newest)

    def read(self) -> DataFrame:
        year_week = week_label(F.col("week_of")).alias("year_week")
        return self.table.read().select(
            "series", "week_of", year_week, "predicted", "model_name", "forecast_id"
        )

    def _newest(self, forecasts: DataFrame) -> DataFrame:
        return get_latest_rows(forecasts, self.table.keys, ["scored_at", "forecast_id"])
