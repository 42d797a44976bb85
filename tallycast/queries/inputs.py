"""Shared views of the input tables and their equivalent SQL CTEs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.functions.numbers import parse_counts
from tallycast.operators.cells import filter_train_split
from tallycast.operators.features import with_category_group
from tallycast.operators.panel import count_events
from tallycast.operators.records import get_latest_records, with_holdout
from tallycast.sources.tables import read_table
from tallycast.timeline import Timeline

TIMELINE = Timeline()

# Column mapping for building a panel from the output of `read_offense_events`.
BY_CATEGORY = {"time": "reported_date", "series": ["series"], "counted": "offense_id"}

COUNT_SQL = "'[0-9]{1,9}([.]0)?'"
LABEL_SQL = "'[0-9]{4}-[0-9]{2}'"


def read_offense_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the offenses table with the category column renamed to `series`."""
    return read_table(spark, data_dir, "offenses").withColumnRenamed(
        "offense_category_id", "series"
    )


OFFENSE_EVENTS_SQL = """
offense_events AS (
    SELECT *, offense_category_id AS series, reported_date::DATE AS date,
           strftime(reported_date, '%Y-%V') AS year_week, strftime(reported_date, '%Y-%m') AS year_month,
           strftime(reported_date, '%Y') AS year, strftime(reported_date, '%m') AS month
    FROM offenses WHERE reported_date IS NOT NULL AND offense_category_id IS NOT NULL
)"""


def read_category_counts(spark: SparkSession, data_dir: str, grain: str) -> DataFrame:
    """Return the sparse panel of offense counts by category at the given grain."""
    return count_events(read_offense_events(spark, data_dir), grain, **BY_CATEGORY)


def dense_panel_sql(period: str, events: str = "offense_events") -> str:
    """Build the `panel` CTE: zero-filled counts of the `events` view by series and the `period` column."""
    return f"""
panel AS (
    SELECT {period}, series, count(offense_id)::DOUBLE AS target
    FROM (SELECT series, unnest((SELECT list(DISTINCT {period}) FROM {events})) AS {period}
          FROM {events} GROUP BY series)
    LEFT JOIN {events} USING ({period}, series) GROUP BY ALL
)"""


def read_raw_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw panel rows as reported by the agencies."""
    return read_table(spark, data_dir, "weekly_counts")


def read_raw_train_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw panel rows before the training cutoff."""
    return filter_train_split(read_raw_panel(spark, data_dir), TIMELINE.cutoff)


CELLS_SQL = f"""
cells AS (
    SELECT series, year_week, max(try_cast(target AS DOUBLE)) AS target FROM weekly_counts
    WHERE series IS NOT NULL AND regexp_full_match(year_week, {LABEL_SQL})
      AND regexp_full_match(target, {COUNT_SQL})
    GROUP BY ALL
)"""


def read_channel_records(spark: SparkSession, data_dir: str, channel: str) -> DataFrame:
    """Read the latest record for each series in a channel, with counts parsed as numbers."""
    records = get_latest_records(read_table(spark, data_dir, "series_records"), channel)
    return records.withColumn("target", parse_counts(F.col("target")))


def read_holdout_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse each series' latest training record, with the subsequent test values as `actual`."""
    holdouts = with_holdout(
        read_table(spark, data_dir, "series_records"), TIMELINE.horizon
    )
    return holdouts.withColumns(
        {col_name: parse_counts(F.col(col_name)) for col_name in ("target", "actual")}
    )


RECORDS_SQL = f"""
records AS (
    SELECT channel, series, start, coalesce(target, []) AS texts, len(coalesce(target, [])) AS n,
           [CASE WHEN regexp_full_match(x, {COUNT_SQL}) THEN x::DOUBLE END FOR x IN coalesce(target, [])] AS target
    FROM series_records WHERE series IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY channel, series ORDER BY record_id DESC) = 1
),
known AS (
    SELECT * FROM (SELECT channel, series, n, unnest(range(n)) AS i, unnest(target) AS y FROM records)
    WHERE y IS NOT NULL
)"""


def read_series_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the series catalog, enriched with each series' category group."""
    catalog = read_table(spark, data_dir, "series_catalog")
    return with_category_group(
        catalog, read_table(spark, data_dir, "offense_categories")
    )


SERIES_GROUPS_SQL = """
series_groups AS (
    SELECT series, agency_id, offense_category_id, coalesce(category_group, 'unassigned') AS category_group
    FROM series_catalog LEFT JOIN offense_categories USING (offense_category_id)
)"""

EVENT_DAYS_SQL = """
event_days AS (
    SELECT DISTINCT kind, day::DATE AS date, strftime(day, '%Y-%V') AS year_week
    FROM (SELECT kind, unnest(generate_series(first_date, coalesce(last_date, first_date), INTERVAL 1 DAY)) AS day
          FROM scheduled_events)
)"""
