"""Queries for rule-based forecasts, backtests and mapping forecast steps to dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.models.smoothing import smoothing_forecast
from tallycast.operators import seasonal
from tallycast.operators.forecasts import (
    FREQUENCIES,
    explode_forecast_steps,
    generate_future_periods,
)
from tallycast.operators.pooling import top_down_forecast
from tallycast.plans.end_to_end import EventTable, forecast_seasonally
from tallycast.plans.scoring import score_seasonally
from tallycast.plans.studies import search_candidates
from tallycast.queries.inputs import (
    CELLS_SQL,
    OFFENSE_EVENTS_SQL,
    RECORDS_SQL,
    SERIES_GROUPS_SQL,
    TIMELINE,
    read_channel_records,
    read_raw_panel,
    dense_panel_sql,
    read_holdout_records,
    read_offense_events,
    read_series_groups,
)
from tallycast.sources.tables import read_table, table_path
from tallycast.timeline import QUANTILES, ForecastDates
from tallycast.workspace import new_temp_path


def end_to_end_seasonal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the resumable seasonal median pipeline, from offenses to actual and predicted counts."""
    offenses = EventTable(table_path(data_dir, "offenses"))
    return forecast_seasonally(spark, offenses, new_temp_path(spark, "seasonal-run"))


SEASONAL_RESULTS_SQL = f"""
WITH {OFFENSE_EVENTS_SQL}, {dense_panel_sql("year_week")},
history AS (
    SELECT *, row_number() OVER (PARTITION BY series ORDER BY year_week DESC) AS age
    FROM panel WHERE year_week < '2020-01'
),
medians AS (
    SELECT series, DATE '2020-01-01' + 7 * (51 - (age - 1) % 52)::INT AS week_of, median(target) AS predicted
    FROM history WHERE age <= 155 GROUP BY ALL
)
SELECT panel.*, predicted, week_of
FROM panel LEFT JOIN medians ON panel.series = medians.series AND year_week = strftime(week_of, '%Y-%V')
"""


def horizon_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the forecast periods for each category at daily, weekly and monthly frequency."""
    start_date = TIMELINE.dates.first
    past_events = read_offense_events(spark, data_dir).filter(
        (F.to_date("reported_date") < start_date) & F.col("series").isNotNull()
    )
    return generate_future_periods(
        past_events.select("series").distinct(),
        start_date,
        TIMELINE.horizon,
        list(FREQUENCIES),
    )


HORIZON_CALENDAR_SQL = f"""
WITH {OFFENSE_EVENTS_SQL},
steps AS (
    SELECT series, unnest(generate_series(1, 52))::INT AS step
    FROM offense_events WHERE date < '2020-01-01' GROUP BY series
)
SELECT series, freq, step,
       (DATE '2020-01-01' + CASE freq WHEN 'D' THEN to_days(step - 1) WHEN 'W' THEN to_weeks(step - 1)
                                      ELSE to_months(step - 1) END)::DATE AS period_start,
       CASE freq WHEN 'D' THEN period_start::VARCHAR WHEN 'W' THEN strftime(period_start, '%Y-%V')
                 ELSE strftime(period_start, '%Y-%m') END AS period
FROM (SELECT *, unnest(['D', 'W', 'M']) AS freq FROM steps)
"""


def forecast_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the archived forecasts into dated rows with the median and prediction interval."""
    forecasts = read_table(spark, data_dir, "forecast_records").select(
        "forecast_id", "model_name", "series", "quantiles.*"
    )
    week = F.weekofyear("week_of").alias("week")
    year = F.year("week_of").alias("year")
    steps = explode_forecast_steps(
        forecasts, "q50", ForecastDates(), beside=["q10", "q90"]
    )
    return steps.select(
        "forecast_id",
        "step",
        "model_name",
        "series",
        "week_of",
        week,
        year,
        "year_week",
        *QUANTILES,
    )


FORECAST_ROWS_SQL = """
SELECT forecast_id, step, model_name, series, DATE '2020-01-01' + 7 * (step - 1) AS week_of,
       week(week_of)::INT AS week, year(week_of)::INT AS year, strftime(week_of, '%Y-%V') AS year_week,
       quantiles.q10[step] AS q10, quantiles.q50[step] AS q50, quantiles.q90[step] AS q90
FROM (SELECT *, unnest(generate_series(1, len(quantiles.q50)))::INT AS step FROM forecast_records)
WHERE step <= 54
"""


def seasonal_quantile_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series from quantiles of the same week in prior years and write the result as JSON Lines."""
    return score_seasonally(
        read_channel_records(spark, data_dir, "train"),
        new_temp_path(spark, "seasonal-forecast"),
    )


SEASONAL_QUANTILES_SQL = f"""
WITH {RECORDS_SQL},
by_step AS (
    SELECT series, (i - n + 156) % 52 AS k, quantile_cont(y, [0.1, 0.5, 0.9]) AS q
    FROM known WHERE channel = 'train' AND i >= n - 155 GROUP BY ALL
)
SELECT series, list(q[1] ORDER BY k) AS q10, list(q[2] ORDER BY k) AS q50, list(q[3] ORDER BY k) AS q90
FROM (SELECT series, unnest(range(52)) AS k FROM records WHERE channel = 'train')
LEFT JOIN by_step USING (series, k) GROUP BY series
"""


def seasonal_smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series with seasonal exponential smoothing, a baseline that adapts to level shifts."""
    return smoothing_forecast(
        read_channel_records(spark, data_dir, "train"), TIMELINE.horizon
    )


def backtest_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the seasonal median on the holdout weeks, reporting RMSE per series and overall."""
    return seasonal.backtest(read_holdout_records(spark, data_dir), TIMELINE)


BACKTEST_RMSE_SQL = f"""
WITH {RECORDS_SQL},
medians AS (
    SELECT series, n + (i - n + 156) % 52 AS i, median(y) AS predicted
    FROM known WHERE channel = 'train' AND i >= n - 155 GROUP BY 1, 2
),
errors AS (SELECT series, predicted - y AS e FROM medians JOIN known USING (series, i) WHERE channel = 'test')
SELECT series, count(e) AS n_points, sqrt(avg(e * e)) AS rmse, (SELECT sqrt(avg(e * e)) FROM errors) AS overall_rmse
FROM records LEFT JOIN errors USING (series) WHERE channel = 'train' GROUP BY series
"""


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the seasonal median from rolling origins so that one atypical year does not dominate."""
    return seasonal.rolling_backtest(
        read_channel_records(spark, data_dir, "test"), TIMELINE
    )


ROLLING_BACKTEST_SQL = f"""
WITH {RECORDS_SQL}
SELECT series, origin::INT AS origin, list_count(squares) AS n_points, sqrt(list_avg(squares)) AS rmse
FROM (
    SELECT series, origin, [
        pow(list_median([target[i + 1] FOR i IN [t - 52, t - 104, t - 156] IF i >= greatest(0, origin - 155)])
            - target[t + 1], 2)
        FOR t IN range(origin, origin + 52)
    ] AS squares
    FROM (SELECT series, target, unnest(range(104, n, 13)) AS origin FROM records WHERE channel = 'test')
)
"""


def candidate_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each candidate's context and season lengths on all series and select the one with the lowest RMSE."""
    candidates = read_table(spark, data_dir, "tuning_candidates")
    return search_candidates(
        read_holdout_records(spark, data_dir),
        candidates,
        new_temp_path(spark, "candidates"),
    ).rows


CANDIDATE_ERRORS_SQL = f"""
{RECORDS_SQL},
candidates AS (SELECT * FROM tuning_candidates WHERE context_length > 0 AND season_length > 0),
overall AS (SELECT series, n, median(y) AS fallback FROM known WHERE channel = 'train' GROUP BY ALL),
medians AS (
    SELECT cand_id, series, i % season_length AS place, median(y) AS predicted
    FROM known JOIN candidates ON i >= n - context_length WHERE channel = 'train' GROUP BY ALL
),
points AS (
    SELECT series, i, y, fallback, unnest((SELECT list(cand_id) FROM candidates)) AS cand_id
    FROM known JOIN overall USING (series) WHERE channel = 'test' AND i - overall.n BETWEEN 0 AND 51
),
errors AS (
    SELECT cand_id, series, coalesce(predicted, fallback) - y AS e, (2 * e)::HUGEINT * (2 * e)::HUGEINT AS quarters
    FROM (SELECT *, i % season_length AS place FROM points JOIN candidates USING (cand_id))
    LEFT JOIN medians USING (cand_id, series, place)
)"""

CANDIDATE_SCORES_SQL = f"""
WITH {CANDIDATE_ERRORS_SQL}
SELECT cand_id, context_length, season_length, count(e) AS n_points, sqrt(avg(quarters) / 4) AS rmse,
       row_number() OVER (ORDER BY rmse NULLS LAST, cand_id) = 1 AS is_best
FROM candidates LEFT JOIN errors USING (cand_id) GROUP BY 1, 2, 3
"""


def best_candidate_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best context length and season length for each series."""
    candidates = read_table(spark, data_dir, "tuning_candidates")
    return seasonal.select_best_candidates(
        read_holdout_records(spark, data_dir), candidates, TIMELINE.horizon
    )


BEST_CANDIDATES_SQL = f"""
WITH {CANDIDATE_ERRORS_SQL}
SELECT series, cand_id, count(e) AS n_points, sqrt(avg(quarters) / 4) AS rmse FROM errors GROUP BY 1, 2
QUALIFY row_number() OVER (PARTITION BY series ORDER BY rmse, cand_id) = 1
"""


def group_top_down_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each agency's category groups and disaggregate, so sparse series inherit the group's seasonality."""
    return top_down_forecast(
        read_raw_panel(spark, data_dir), read_series_groups(spark, data_dir), TIMELINE
    )


TOP_DOWN_FORECAST_SQL = f"""
WITH {CELLS_SQL}, {SERIES_GROUPS_SQL},
grouped AS (SELECT * FROM cells JOIN series_groups USING (series)),
medians AS (
    SELECT agency_id, category_group, '2020' || label[5:] AS year_week, median(total) AS group_forecast
    FROM (SELECT agency_id, category_group, year_week AS label, sum(target) AS total FROM grouped GROUP BY ALL)
    WHERE label[:4] IN ('2017', '2018', '2019') AND label[6:] BETWEEN '01' AND '52' GROUP BY ALL
),
shares AS (
    SELECT series, agency_id, category_group,
           sum(target) / nullif(sum(sum(target)) OVER (PARTITION BY agency_id, category_group), 0) AS share
    FROM grouped WHERE year_week LIKE '2019%' GROUP BY 1, 2, 3
)
SELECT series, year_week, agency_id, category_group, share, group_forecast, share * group_forecast AS predicted
FROM shares JOIN medians USING (agency_id, category_group) WHERE share IS NOT NULL
"""
