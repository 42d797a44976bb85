"""Train/holdout splits, series records and their features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.functions.numbers import parse_count
from tallycast.operators import cells, features
from tallycast.operators.panel import build_dense_panel
from tallycast.operators.records import extract_context_windows, unpack_records
from tallycast.plans.records import assign_codes, build_featured_records
from tallycast.queries.inputs import (
    BY_CATEGORY,
    CELLS_SQL,
    COUNT_SQL,
    EVENT_DAYS_SQL,
    OFFENSE_EVENTS_SQL,
    RECORDS_SQL,
    SERIES_GROUPS_SQL,
    TIMELINE,
    read_channel_records,
    read_raw_panel,
    read_raw_train_panel,
    dense_panel_sql,
    read_offense_events,
)
from tallycast.sources.tables import read_table
from tallycast.workspace import new_temp_path


def panel_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic five-row preview of the input panel."""
    return cells.preview_cells(read_raw_panel(spark, data_dir), 5)


PANEL_PREVIEW_SQL = f"""
WITH {CELLS_SQL}
SELECT row_number() OVER (ORDER BY year_week, series)::INT AS row_no, year_week, series, target
FROM cells QUALIFY row_no <= 5
"""


def split_with_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the series start week to each cell and label it as train or holdout based on the cutoff."""
    return cells.with_start_and_split(
        cells.clean_cells_by_series(read_raw_panel(spark, data_dir)), TIMELINE.cutoff
    )


SPLIT_WITH_START_SQL = f"""
WITH {CELLS_SQL}
SELECT *, min(year_week) OVER (PARTITION BY series) AS mindate, if(year_week < '2020-01', 'train', 'holdout') AS split
FROM cells
"""


def split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute series and period counts, period range and mean target for the train, holdout and full sets."""
    return cells.profile_splits(
        cells.clean_cells(read_raw_panel(spark, data_dir)), TIMELINE.cutoff
    )


SPLIT_PROFILE_SQL = f"""
WITH {CELLS_SQL}
SELECT split, count(series) AS n_cells, count(DISTINCT series) AS n_series, count(DISTINCT year_week) AS n_periods,
       min(year_week) AS min_period, max(year_week) AS max_period, avg(target) AS mean_target
FROM (SELECT unnest(['train', 'holdout', 'full']) AS split)
LEFT JOIN (SELECT *, unnest([if(year_week < '2020-01', 'train', 'holdout'), 'full']) AS split FROM cells) USING (split)
GROUP BY split
"""


def approx_split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw train and full sets, using approximate distinct counts of series and periods for speed."""
    return cells.approx_profile_splits(read_raw_panel(spark, data_dir), TIMELINE.cutoff)


def series_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running count, running total and latest value of each series as of every week."""
    return cells.compute_running_stats(
        cells.clean_cells_by_series(read_raw_panel(spark, data_dir))
    )


SERIES_PREFIX_SQL = f"""
WITH {CELLS_SQL}
SELECT series, year_week, count(*) OVER so_far AS prefix_size, sum(target) OVER so_far AS running_sum,
       target AS last_value
FROM cells WINDOW so_far AS (PARTITION BY series ORDER BY year_week)
"""


def series_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode stored records into panel rows, deriving each value's week from the record's start week."""
    exploded = unpack_records(read_table(spark, data_dir, "series_records"))
    target = parse_count(F.col("target")).alias("target")
    return exploded.select(
        "record_id", "position", "channel", "series", "year_week", target
    )


UNPACKED_RECORDS_SQL = f"""
WITH calendar AS (
    SELECT strftime(day, '%Y-%V') AS label, row_number() OVER (ORDER BY label) AS place
    FROM range(DATE '1900-01-01', DATE '2100-01-01', INTERVAL 1 DAY) AS days(day) GROUP BY 1
)
SELECT record_id, position::INT AS position, channel, series, own.label AS year_week,
       CASE WHEN regexp_full_match(element, {COUNT_SQL}) THEN element::DOUBLE END AS target
FROM (SELECT *, unnest(range(len(target))) AS position, unnest(target) AS element FROM series_records)
LEFT JOIN calendar AS opening ON opening.label = start
LEFT JOIN calendar AS own ON own.place = opening.place + position
"""


def context_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each training series to the model's context window."""
    return extract_context_windows(
        read_channel_records(spark, data_dir, "train"), TIMELINE.context
    )


CONTEXT_WINDOW_SQL = f"""
WITH {RECORDS_SQL}
SELECT series, n::INT AS train_length, greatest(n - 155, 0)::INT AS first_position,
       target[first_position + 1:] AS context, len([y FOR y IN context IF y IS NULL])::INT AS n_missing
FROM records WHERE channel = 'train'
"""


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign dense integer codes to each series and its agency, category and category group."""
    catalog, categories = (
        read_table(spark, data_dir, name)
        for name in ("series_catalog", "offense_categories")
    )
    return assign_codes(catalog, categories, new_temp_path(spark, "category-codes"))


CATEGORY_CODES_SQL = f"""
WITH {SERIES_GROUPS_SQL}
SELECT series, dense_rank() OVER (ORDER BY series) - 1 AS series_code,
       dense_rank() OVER (ORDER BY agency_id) - 1 AS agency_code,
       dense_rank() OVER (ORDER BY coalesce(offense_category_id, 'unassigned')) - 1 AS category_code,
       dense_rank() OVER (ORDER BY category_group) - 1 AS group_code
FROM series_groups
"""


def dynamic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training records with month and year features that align with the target and cover the horizon."""
    return features.build_calendar_feature_records(
        cells.clean_histories(read_raw_train_panel(spark, data_dir)), TIMELINE
    )


DYNAMIC_FEATURES_SQL = f"""
WITH {CELLS_SQL},
months AS (
    SELECT strftime(day, '%Y-%V') AS year_week, month(day)::INT AS month
    FROM range(DATE '1900-01-01', DATE '2100-01-01', INTERVAL 1 DAY) AS days(day) GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY year_week ORDER BY count(*) DESC, month) = 1
),
weeks AS (
    SELECT * FROM cells WHERE year_week < '2020-01'
    UNION ALL
    SELECT series, printf('2020-%02d', unnest(generate_series(1, 52))), NULL
    FROM cells WHERE year_week < '2020-01' GROUP BY series
)
SELECT series, min(year_week) AS start, list(target ORDER BY year_week) FILTER (target IS NOT NULL) AS target,
       list(month ORDER BY year_week) AS month_list, list(year_week[:4]::INT ORDER BY year_week) AS year_list
FROM weeks LEFT JOIN months USING (year_week) GROUP BY series
"""


def event_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each cell whose week has a holiday, a political event or any scheduled event."""
    scheduled_events = read_table(spark, data_dir, "scheduled_events")
    return features.with_event_flags(
        cells.clean_cells(read_raw_panel(spark, data_dir)), scheduled_events
    )


EVENT_INDICATOR_SQL = f"""
WITH {CELLS_SQL}, {EVENT_DAYS_SQL}
SELECT *, (year_week IN (SELECT year_week FROM event_days WHERE kind = 'holiday'))::INT AS is_holiday,
       (year_week IN (SELECT year_week FROM event_days WHERE kind = 'political'))::INT AS is_political,
       (year_week IN (SELECT year_week FROM event_days))::INT AS is_any_event
FROM cells
"""


def featured_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write train and test records for the category panel, with category codes and event indicators."""
    panel = build_dense_panel(
        read_offense_events(spark, data_dir), "year_week", **BY_CATEGORY
    )
    categories, scheduled_events = (
        read_table(spark, data_dir, name)
        for name in ("offense_categories", "scheduled_events")
    )
    return build_featured_records(
        panel, categories, scheduled_events, new_temp_path(spark, "featured-records")
    )


FEATURED_RECORDS_SQL = f"""
WITH {OFFENSE_EVENTS_SQL}, {dense_panel_sql("year_week")}, {EVENT_DAYS_SQL},
described AS (
    SELECT *, [dense_rank() OVER (ORDER BY series) - 1,
               dense_rank() OVER (ORDER BY coalesce(category_group, 'unassigned')) - 1]::INT[] AS cat,
           (year_week IN (SELECT year_week FROM event_days WHERE kind = 'holiday'))::INT AS holiday,
           (year_week IN (SELECT year_week FROM event_days WHERE kind = 'political'))::INT AS political
    FROM panel LEFT JOIN offense_categories ON series = offense_category_id
)
SELECT channel, series, min(year_week) AS start, list(target ORDER BY year_week) AS target, cat,
       [list(holiday ORDER BY year_week), list(political ORDER BY year_week)] AS dynamic_feat
FROM (SELECT *, unnest(if(year_week < '2020-01', ['train', 'test'], ['test'])) AS channel FROM described)
GROUP BY channel, series, cat
"""
