"""Data quality checks for offenses, raw panels, series records and forecasts."""

from pyspark.sql import DataFrame, SparkSession

from tallycast.operators import quality
from tallycast.plans.audits import audit_forecasts, audit_panel
from tallycast.queries.inputs import (
    COUNT_SQL,
    LABEL_SQL,
    OFFENSE_EVENTS_SQL,
    RECORDS_SQL,
    TIMELINE,
)
from tallycast.sources.tables import read_table
from tallycast.workspace import new_temp_path


def offense_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, duplicate and late-arriving offense rows per load month."""
    categories = read_table(spark, data_dir, "offense_categories")
    return quality.profile_load_quality(
        read_table(spark, data_dir, "offenses"), categories
    )


OFFENSE_QUALITY_SQL = """
SELECT strftime(loaded_at, '%Y-%m') AS load_month, count(*) AS n_rows,
       count(*) - count(offense_id) AS null_ids, count(*) - count(reported_date) AS null_dates,
       count(*) - count(offense_category_id) AS null_categories,
       count(offense_id) FILTER (reported_date IS NOT NULL AND offense_category_id IS NOT NULL) AS countable_rows,
       count(offense_category_id) FILTER (
           offense_category_id NOT IN (SELECT offense_category_id FROM offense_categories)
       ) AS unlisted_categories,
       count(offense_id) FILTER (delivery > 1) AS repeated_ids,
       count(*) FILTER (loaded_at::DATE - reported_date::DATE > 7) AS late_rows
FROM (SELECT *, row_number() OVER (PARTITION BY offense_id ORDER BY loaded_at) AS delivery FROM offenses)
GROUP BY 1
"""


def panel_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the completeness of each weekly count after 1, 7 and 28 days and at the training cutoff."""
    return quality.compute_completeness(
        read_table(spark, data_dir, "offenses"), TIMELINE
    )


LATE_ARRIVALS_SQL = f"""
WITH {OFFENSE_EVENTS_SQL}
SELECT year_week, series, count(offense_id) AS target,
       count(offense_id) FILTER (loaded_at::DATE - date <= 1) AS within_1_day,
       count(offense_id) FILTER (loaded_at::DATE - date <= 7) AS within_7_days,
       count(offense_id) FILTER (loaded_at::DATE - date <= 28) AS within_28_days,
       count(offense_id) FILTER (loaded_at < '2020-01-01') AS known_at_cutoff
FROM offense_events GROUP BY ALL
"""


def week_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag week labels that cover a partial year-end week or merge two weeks, and count mislabeled offenses."""
    return quality.audit_week_labels(
        read_table(spark, data_dir, "offenses"), "reported_date"
    )


WEEK_LABEL_AUDIT_SQL = """
WITH observed AS (
    SELECT strftime(reported_date, '%Y-%V') AS year_week, count(*) AS n_rows,
           min(reported_date)::DATE AS first_date, max(reported_date)::DATE AS last_date,
           count(*) FILTER (isoyear(reported_date) <> year(reported_date)) AS misplaced_rows
    FROM offenses WHERE reported_date IS NOT NULL GROUP BY 1
),
calendar AS (
    SELECT strftime(day, '%Y-%V') AS year_week, count(*)::INT AS calendar_days,
           count(DISTINCT date_trunc('week', day))::INT AS calendar_weeks
    FROM range(DATE '1900-01-01', DATE '2100-01-01', INTERVAL 1 DAY) AS days(day) GROUP BY 1
)
SELECT *, calendar_days = 7 AND calendar_weeks = 1 AS is_regular FROM observed JOIN calendar USING (year_week)
"""


def panel_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each series in the raw panel for issues that would misalign or corrupt its records."""
    return audit_panel(
        read_table(spark, data_dir, "weekly_counts"),
        new_temp_path(spark, "panel-audit"),
    ).rows


PANEL_VALIDATION_SQL = f"""
WITH delivered AS (
    SELECT series, CASE WHEN regexp_full_match(year_week, {LABEL_SQL}) THEN year_week END AS week,
           CASE WHEN regexp_full_match(target, {COUNT_SQL}) THEN target::DOUBLE END AS y
    FROM weekly_counts
),
by_series AS (
    SELECT series, count(*) AS n_rows, count(*) - count(week) AS bad_labels, count(*) - count(y) AS bad_targets,
           min(week) AS first_week, max(week) AS last_week,
           count(DISTINCT week) FILTER (copies > 1) AS repeated_weeks,
           count(DISTINCT week) FILTER (y < highest) AS conflicting_weeks, list(week) AS weeks
    FROM (SELECT *, count(*) OVER cell AS copies, max(y) OVER cell AS highest
          FROM delivered WINDOW cell AS (PARTITION BY series, week))
    WHERE series IS NOT NULL GROUP BY series
),
gaps AS (
    SELECT * EXCLUDE (weeks, calendar),
           len([w FOR w IN calendar IF w BETWEEN first_week AND last_week AND NOT list_contains(weeks, w)])
               AS missing_weeks
    FROM (SELECT *, (SELECT list(DISTINCT week) FROM delivered) AS calendar FROM by_series)
)
SELECT *, bad_labels + bad_targets + repeated_weeks + conflicting_weeks + missing_weeks = 0 AS is_clean FROM gaps
"""


def channel_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each train record is a prefix of its test record and long enough for the context and horizon."""
    return quality.check_channels(
        read_table(spark, data_dir, "series_records"), TIMELINE
    )


CHANNEL_CONSISTENCY_SQL = f"""
WITH {RECORDS_SQL},
counted AS (
    SELECT series, count(*) FILTER (channel = 'train') AS train_rows, count(*) FILTER (channel = 'test') AS test_rows
    FROM series_records WHERE series IS NOT NULL AND channel IN ('train', 'test') GROUP BY series
)
SELECT counted.*, train.n::INT AS train_length, test.n::INT AS test_length,
       (train.start = test.start) IS TRUE AS same_start,
       (train.n <= test.n AND to_json(test.texts[:train.n]) = to_json(train.texts)) IS TRUE AS is_prefix,
       train_length - 52 AS max_context, (max_context >= 155) IS TRUE AS fits_context,
       (test.n - train.n >= 52) IS TRUE AS has_holdout
FROM counted
LEFT JOIN records AS train ON train.series = counted.series AND train.channel = 'train'
LEFT JOIN records AS test ON test.series = counted.series AND test.channel = 'test'
"""


def forecast_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each forecast for wrong lengths, missing or non-finite values, negative counts and quantile crossing."""
    return audit_forecasts(
        read_table(spark, data_dir, "forecast_records"),
        new_temp_path(spark, "forecast-audit"),
    )


FORECAST_VALIDATION_SQL = """
WITH lists AS (
    SELECT *, [coalesce(q, []) FOR q IN [quantiles.q10, quantiles.q50, quantiles.q90]] AS raw,
           [[CASE WHEN isfinite(x) THEN x END FOR x IN q] FOR q IN raw] AS f
    FROM forecast_records
)
SELECT forecast_id, len([q FOR q IN raw IF len(q) <> 52])::INT AS wrong_lengths,
       len([x FOR x IN flatten(f) IF x IS NULL])::INT AS bad_values,
       len([x FOR x IN flatten(f) IF x < 0])::INT AS negative_values,
       len([k FOR k IN generate_series(1, len(flatten(f)))
            IF f[1][k] > f[2][k] OR f[2][k] > f[3][k] OR f[1][k] > f[3][k]])::INT AS crossed_steps,
       series IS NOT NULL AND row_number() OVER (
           PARTITION BY model_name, series ORDER BY scored_at DESC, forecast_id DESC
       ) > 1 AS is_superseded,
       series IS NOT NULL AND wrong_lengths + bad_values + negative_values + crossed_steps = 0 AS is_valid
FROM lists
"""
