"""Incremental backfills of the stored tables, one batch at a time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.plans.upkeep import (
    CurrentOffenses,
    CurrentPanel,
    CurrentRecords,
    PublishedForecasts,
    catch_up,
    split_into_batches,
)
from tallycast.queries.inputs import CELLS_SQL, TIMELINE, dense_panel_sql
from tallycast.sources.tables import read_table
from tallycast.workspace import new_temp_path


def _read_offense_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read offenses in three batches by load date: before the forecast year, in its first half, and later."""
    bounds = [date(TIMELINE.year, 1, 1), date(TIMELINE.year, 7, 1)]
    return split_into_batches(
        read_table(spark, data_dir, "offenses"), F.to_date("loaded_at"), bounds
    )


def offense_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert batches containing duplicates and corrections into the current offenses table."""
    return catch_up(
        CurrentOffenses(spark, new_temp_path(spark, "current-offenses")),
        _read_offense_batches(spark, data_dir),
    )


CURRENT_OFFENSES_SQL = """
SELECT offense_id, incident_id, offense_category_id, reported_date, precinct_id, loaded_at,
       min(loaded_at) OVER (PARTITION BY offense_id) AS first_loaded_at
FROM offenses WHERE offense_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY offense_id
    ORDER BY loaded_at DESC, reported_date DESC NULLS LAST, offense_category_id DESC NULLS LAST,
             precinct_id DESC NULLS LAST, incident_id DESC NULLS LAST
) = 1
"""


def panel_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the stored zero-filled weekly panel with late-arriving and corrected offenses."""
    return catch_up(
        CurrentPanel(spark, new_temp_path(spark, "current-panel")),
        _read_offense_batches(spark, data_dir),
    )


CURRENT_PANEL_SQL = f"""
WITH standing AS (
    SELECT strftime(reported_date, '%Y-%V') AS year_week, offense_category_id AS series, offense_id
    FROM ({CURRENT_OFFENSES_SQL}) WHERE reported_date IS NOT NULL AND offense_category_id IS NOT NULL
), {dense_panel_sql("year_week", "standing")}
SELECT * FROM panel
"""


def series_records_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new and restated weeks into the stored series records, keeping each value aligned with its week."""
    bounds = [TIMELINE.cutoff, TIMELINE.weeks[TIMELINE.horizon // 2]]
    batches = split_into_batches(
        read_table(spark, data_dir, "weekly_counts"), F.col("year_week"), bounds
    )
    return catch_up(
        CurrentRecords(spark, new_temp_path(spark, "current-records")), batches
    )


ALIGNED_RECORDS_SQL = f"""
WITH {CELLS_SQL},
spans AS (SELECT series, min(year_week) AS start, max(year_week) AS last_week FROM cells GROUP BY series)
SELECT series, start, last_week, list(target ORDER BY year_week) AS target
FROM spans JOIN (SELECT DISTINCT year_week FROM cells) ON year_week BETWEEN start AND last_week
LEFT JOIN cells USING (series, year_week) GROUP BY ALL
"""


def forecast_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert archived forecasts in three batches, in arrival order, keeping the latest median per series and week."""
    forecasts = read_table(spark, data_dir, "forecast_records")
    min_id, max_id = forecasts.agg(
        F.zeroifnull(F.min("forecast_id")), F.zeroifnull(F.max("forecast_id"))
    ).first()
    batches = split_into_batches(
        forecasts,
        F.col("forecast_id"),
        [min_id + (max_id - min_id) * i // 3 for i in (1, 2)],
    )
    return catch_up(
        PublishedForecasts(spark, new_temp_path(spark, "published-forecasts")), batches
    )


PUBLISHED_MEDIANS_SQL = """
SELECT series, DATE '2020-01-01' + 7 * k::INT AS week_of, strftime(week_of, '%Y-%V') AS year_week, predicted,
       model_name, forecast_id
FROM (SELECT *, unnest(quantiles.q50) AS predicted, unnest(range(54)) AS k FROM forecast_records)
WHERE series IS NOT NULL AND k IS NOT NULL AND isfinite(predicted)
QUALIFY row_number() OVER (PARTITION BY series, k ORDER BY scored_at DESC, forecast_id DESC) = 1
"""
