"""Panels of event counts at each grain."""

from pyspark.sql import DataFrame, SparkSession

from tallycast.operators import panel
from tallycast.operators.features import with_category_group
from tallycast.plans.panel import build_panel
from tallycast.queries.ingestion import OFFENSE_FIELDS_SQL
from tallycast.queries.inputs import (
    BY_CATEGORY,
    OFFENSE_EVENTS_SQL,
    read_category_counts,
    dense_panel_sql,
    read_offense_events,
)
from tallycast.sources.tables import read_table, store_table, table_path
from tallycast.workspace import new_temp_path


def weekly_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a zero-filled weekly panel from the raw offense CSV lines and write it as CSV."""
    input_path = table_path(data_dir, "offense_lines")
    output_path = new_temp_path(spark, "weekly-panel")
    return build_panel(spark, input_path, output_path, by_header=False).rows


PANEL_FROM_LINES_SQL = f"""
WITH {OFFENSE_FIELDS_SQL},
accepted AS (
    SELECT strftime(time, '%Y-%V') AS year_week, fields[3] AS series, fields[1] AS offense_id
    FROM offense_fields WHERE time IS NOT NULL AND fields[3] IS NOT NULL
), {dense_panel_sql("year_week", "accepted")}
SELECT * FROM panel
"""


def period_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a period column for each time grain from every offense's reported date."""
    offenses = read_table(spark, data_dir, "offenses").select(
        "offense_id", "reported_date"
    )
    grains = ["date", "year_week", "year", "month", "iso_year_week", "year_month"]
    return panel.with_periods(offenses, "reported_date", grains)


PERIOD_FIELDS_SQL = """
SELECT offense_id, reported_date, reported_date::DATE AS date, strftime(reported_date, '%Y-%V') AS year_week,
       strftime(reported_date, '%Y') AS year, strftime(reported_date, '%m') AS month,
       strftime(reported_date, '%G-%V') AS iso_year_week, strftime(reported_date, '%Y-%m') AS year_month
FROM offenses
"""


def panel_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled offense counts per category and day."""
    return panel.build_dense_panel(
        read_offense_events(spark, data_dir), "date", **BY_CATEGORY
    )


PANEL_BY_DATE_SQL = (
    f"WITH {OFFENSE_EVENTS_SQL}, {dense_panel_sql('date')} SELECT * FROM panel"
)


def panel_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled offense counts per category and week label."""
    return panel.build_dense_panel(
        read_offense_events(spark, data_dir), "year_week", **BY_CATEGORY
    )


PANEL_BY_WEEK_SQL = (
    f"WITH {OFFENSE_EVENTS_SQL}, {dense_panel_sql('year_week')} SELECT * FROM panel"
)


def panel_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled offense counts per category and month of the year, aggregated across years."""
    return panel.build_dense_panel(
        read_offense_events(spark, data_dir), "month", **BY_CATEGORY
    )


PANEL_BY_MONTH_SQL = (
    f"WITH {OFFENSE_EVENTS_SQL}, {dense_panel_sql('month')} SELECT * FROM panel"
)


def panel_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled offense counts per category and calendar year."""
    return panel.build_dense_panel(
        read_offense_events(spark, data_dir), "year", **BY_CATEGORY
    )


PANEL_BY_YEAR_SQL = (
    f"WITH {OFFENSE_EVENTS_SQL}, {dense_panel_sql('year')} SELECT * FROM panel"
)


def panel_iso_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an evenly spaced panel of ISO weeks, with no partial year-end weeks or gaps."""
    return panel.build_iso_week_panel(
        read_offense_events(spark, data_dir), **BY_CATEGORY
    )


PANEL_ISO_CALENDAR_SQL = f"""
WITH {OFFENSE_EVENTS_SQL},
by_week AS (SELECT date_trunc('week', date)::DATE AS week_start, series, offense_id FROM offense_events),
grid AS (
    SELECT series,
           unnest((SELECT generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)::DATE[] FROM by_week))
               AS week_start
    FROM by_week GROUP BY series
)
SELECT week_start, series, strftime(week_start, '%G-%V') AS iso_year_week, count(offense_id)::DOUBLE AS target,
       week_start IN (SELECT week_start FROM by_week) AS week_observed
FROM grid LEFT JOIN by_week USING (week_start, series) GROUP BY week_start, series
"""


def panel_sparse_by_precinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incident IDs per precinct and week, without zero-filling."""
    offenses = read_table(spark, data_dir, "offenses")
    series_cols = ["precinct_id"]
    return panel.count_events(
        offenses,
        "year_week",
        time="reported_date",
        series=series_cols,
        counted="incident_id",
    )


PANEL_SPARSE_BY_PRECINCT_SQL = """
SELECT strftime(reported_date, '%Y-%V') AS year_week, precinct_id, count(incident_id) AS target
FROM offenses WHERE reported_date IS NOT NULL AND precinct_id IS NOT NULL GROUP BY ALL
"""


def panel_dense_by_precinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the zero-filled weekly panel per precinct and category."""
    offenses = read_table(spark, data_dir, "offenses")
    series_cols = ["precinct_id", "offense_category_id"]
    dense_panel = panel.build_dense_panel(
        offenses,
        "year_week",
        time="reported_date",
        series=series_cols,
        counted="offense_id",
    )
    return store_table(dense_panel, new_temp_path(spark, "precinct-panel"))


PANEL_DENSE_BY_PRECINCT_SQL = f"""
WITH {OFFENSE_EVENTS_SQL},
located AS (
    SELECT year_week, struct_pack(precinct_id, offense_category_id) AS series, offense_id
    FROM offense_events WHERE precinct_id IS NOT NULL
), {dense_panel_sql("year_week", "located")}
SELECT year_week, series.precinct_id, series.offense_category_id, target FROM panel
"""


def panel_from_other_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled counts per user and day from the generic `events` table."""
    events = read_table(spark, data_dir, "events")
    return panel.build_dense_panel(
        events, "date", time="ts", series=["user_id"], counted="event_id"
    )


DAILY_USER_PANEL_SQL = f"""
WITH by_user AS (
    SELECT ts::DATE AS date, user_id AS series, event_id AS offense_id
    FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL
), {dense_panel_sql("date", "by_user")}
SELECT date, series AS user_id, target FROM panel
"""


def panel_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the weekly panel from categories to category groups."""
    categories = read_table(spark, data_dir, "offense_categories")
    counts_with_group = with_category_group(
        read_category_counts(spark, data_dir, "year_week"),
        categories,
        category="series",
    )
    return panel.roll_up(counts_with_group, "year_week", "category_group")


PANEL_ROLLUP_SQL = f"""
WITH {OFFENSE_EVENTS_SQL}, {dense_panel_sql("year_week")}
SELECT year_week, coalesce(category_group, 'unassigned') AS category_group, sum(target) AS target,
       count(*) AS n_series
FROM panel LEFT JOIN offense_categories ON series = offense_category_id GROUP BY 1, 2
"""


def panel_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size of the dense panel at each of the four grains without building it."""
    return panel.compute_panel_sizes(
        read_category_counts(spark, data_dir, "date"),
        ["date", "year_week", "month", "year"],
    )


PANEL_SHAPE_SQL = f"""
WITH {OFFENSE_EVENTS_SQL},
periods AS (
    UNPIVOT (SELECT series, offense_id, date::VARCHAR AS date, year_week, month, year FROM offense_events)
    ON date, year_week, month, year INTO NAME grain VALUE period
)
SELECT grain, count(DISTINCT series) AS n_series, count(DISTINCT period) AS n_periods,
       min(period) AS first_period, max(period) AS last_period, n_series * n_periods AS grid_cells,
       count(DISTINCT period || series) AS observed_cells, grid_cells - observed_cells AS filled_cells,
       count(offense_id) AS total
FROM (SELECT unnest(['date', 'year_week', 'month', 'year']) AS grain) LEFT JOIN periods USING (grain)
GROUP BY grain
"""
