"""Exploratory queries on the counts: dispersion, seasonality, change over time and correlation."""

from pyspark.sql import DataFrame, SparkSession

from tallycast.operators import exploration
from tallycast.operators.cells import (
    clean_cells,
    clean_cells_by_series,
    clean_histories,
)
from tallycast.operators.correlation import (
    find_correlated_groups,
    compute_span_correlations,
)
from tallycast.operators.neighbors import find_nearest_neighbors
from tallycast.operators.pooling import fit_week_factors
from tallycast.plans.audits import count_incidents
from tallycast.queries.inputs import (
    CELLS_SQL,
    EVENT_DAYS_SQL,
    OFFENSE_EVENTS_SQL,
    TIMELINE,
    read_category_counts,
    read_channel_records,
    read_raw_panel,
    read_raw_train_panel,
    dense_panel_sql,
)
from tallycast.sources.tables import read_table
from tallycast.workspace import new_temp_path


def count_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training series' mean, variance and overdispersion to assess a negative binomial fit."""
    return exploration.compute_moments(
        clean_cells(read_raw_train_panel(spark, data_dir))
    )


COUNT_MOMENTS_SQL = f"""
WITH {CELLS_SQL}
SELECT series, count(*) AS n_weeks, count(*) FILTER (target = 0) AS zero_weeks, avg(target) AS mean,
       var_samp(target) AS variance, (variance - mean) / nullif(mean * mean, 0) AS dispersion
FROM cells WHERE year_week < '2020-01' GROUP BY series
"""


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' seasonal index: its mean per week of the year relative to its overall mean."""
    return exploration.compute_seasonal_profile(
        clean_cells_by_series(read_raw_train_panel(spark, data_dir))
    )


SEASONAL_PROFILE_SQL = f"""
WITH {CELLS_SQL}
SELECT series, year_week[6:]::INT AS week, count(*) AS n_years, avg(target) AS mean_target,
       mean_target / nullif(any_value(usual), 0) AS seasonal_index
FROM (SELECT *, avg(target) OVER (PARTITION BY series) AS usual
      FROM cells WHERE year_week < '2020-01' AND year_week[6:] BETWEEN '01' AND '52')
GROUP BY 1, 2
"""


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' year-over-year change, using only weeks present in both years."""
    return exploration.compute_year_over_year(
        clean_cells_by_series(read_raw_panel(spark, data_dir))
    )


YEAR_OVER_YEAR_SQL = f"""
WITH {CELLS_SQL},
weeks AS (SELECT *, try_cast(year_week[:4] AS INT) AS year, try_cast(year_week[6:] AS INT) AS week FROM cells)
SELECT series, year, count(*) AS n_weeks, sum(target) AS total, sum(previous) AS previous_total,
       (total - previous_total) / nullif(previous_total, 0) AS change
FROM weeks JOIN (SELECT series, year + 1 AS year, week, target AS previous FROM weeks) USING (series, year, week)
WHERE week BETWEEN 1 AND 52 GROUP BY 1, 2
"""


def level_shift_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the week of each series' largest level shift, e.g. from a shutdown or a recording change."""
    return exploration.detect_level_shifts(
        clean_cells_by_series(read_raw_panel(spark, data_dir))
    )


LEVEL_SHIFTS_SQL = f"""
WITH {CELLS_SQL},
splits AS (
    SELECT series, year_week, count(*) OVER so_far - 1 AS k, sum(target) OVER so_far - target AS earlier,
           count(*) OVER (PARTITION BY series) AS n, sum(target) OVER (PARTITION BY series) AS total
    FROM cells WINDOW so_far AS (PARTITION BY series ORDER BY year_week)
)
SELECT series, year_week AS shift_week, earlier / k AS mean_before, (total - earlier) / (n - k) AS mean_after,
       pow(n * earlier - k * total, 2) / (n * k * (n - k)) AS gain
FROM splits WHERE k >= 13 AND n - k >= 13 QUALIFY row_number() OVER (PARTITION BY series ORDER BY gain DESC, k) = 1
"""


def approx_weekly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each week's counts across all series."""
    return exploration.compute_weekly_quantiles(
        clean_cells(read_raw_panel(spark, data_dir))
    )


def common_week_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a common factor for each week, controlling for the scale of the series that report in it."""
    return fit_week_factors(clean_histories(read_raw_panel(spark, data_dir)))


def grain_noise_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's noise by day, week and month to help choose the forecast grain."""
    return exploration.compute_noise_by_grain(
        read_category_counts(spark, data_dir, "date"),
        ["date", "year_week", "year_month"],
    )


GRAIN_NOISE_SQL = " UNION ALL ".join(f"""(
WITH {OFFENSE_EVENTS_SQL}, {dense_panel_sql(grain)}
SELECT '{grain}' AS grain, series, count(*) AS n_periods, avg(target) AS mean, avg((target = 0)::INT) AS zero_share,
       stddev_samp(target) / nullif(mean, 0) AS variation
FROM panel GROUP BY series
)""" for grain in ("date", "year_week", "year_month"))


def event_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift in daily counts for each kind of scheduled event to help select indicator features."""
    scheduled_events = read_table(spark, data_dir, "scheduled_events")
    return exploration.compute_event_lift(
        read_category_counts(spark, data_dir, "date"), scheduled_events
    )


EVENT_LIFT_SQL = f"""
WITH {OFFENSE_EVENTS_SQL}, {dense_panel_sql("date")}, {EVENT_DAYS_SQL},
plain AS (
    SELECT series, count(*) AS n, avg(target) AS plain_mean FROM panel ANTI JOIN event_days USING (date) GROUP BY ALL
)
SELECT series, kind, count(*) AS event_days, avg(target) AS event_mean, coalesce(n, 0) AS plain_days, plain_mean,
       event_mean / nullif(plain_mean, 0) AS lift
FROM panel JOIN event_days USING (date) LEFT JOIN plain USING (series)
WHERE kind IS NOT NULL GROUP BY series, kind, n, plain_mean
"""


def approx_distinct_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct incidents per category by week, year and overall from stored weekly sketches."""
    return count_incidents(
        read_table(spark, data_dir, "offenses"), new_temp_path(spark, "incidents")
    )


def category_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise category correlations before the cutoff, after it and overall."""
    return compute_span_correlations(
        read_category_counts(spark, data_dir, "year_week"), TIMELINE.cutoff
    )


CATEGORY_CORRELATION_SQL = f"""
WITH {OFFENSE_EVENTS_SQL}, {dense_panel_sql("year_week")},
spans AS (SELECT *, unnest([if(year_week < '2020-01', 'before', 'after'), 'all']) AS span FROM panel)
SELECT span, a.series AS series_a, b.series AS series_b, count(*) AS n_weeks,
       CASE WHEN var_pop(a.target) * var_pop(b.target) > 0 THEN corr(a.target, b.target) END AS correlation
FROM spans AS a JOIN panel AS b ON a.year_week = b.year_week AND a.series < b.series GROUP BY 1, 2, 3
"""


def correlated_series_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each agency's series into connected components of the correlation graph."""
    histories = clean_histories(read_raw_train_panel(spark, data_dir))
    return find_correlated_groups(
        histories, read_table(spark, data_dir, "series_catalog")
    )


CORRELATED_GROUPS_SQL = f"""
WITH RECURSIVE {CELLS_SQL},
placed AS (SELECT * FROM cells JOIN series_catalog USING (series) WHERE year_week < '2020-01'),
links AS (
    SELECT a.series, b.series AS other FROM placed AS a JOIN placed AS b USING (agency_id, year_week) GROUP BY 1, 2
    HAVING count(*) >= 52 AND var_pop(a.target) * var_pop(b.target) > 0 AND corr(a.target, b.target) >= 0.4
),
reached AS (
    SELECT DISTINCT series, agency_id, series AS relative FROM placed
    UNION
    SELECT reached.series, agency_id, other FROM reached JOIN links ON links.series = relative
)
SELECT series, agency_id, min(relative) AS group_series, count(*) AS group_size FROM reached GROUP BY 1, 2
"""


def approx_similar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' five approximate nearest neighbors among all series, based on two years of history."""
    return find_nearest_neighbors(read_channel_records(spark, data_dir, "train"))
