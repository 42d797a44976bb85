"""Queries that evaluate archived forecasts against the actual counts reported by agencies."""

from pyspark.sql import DataFrame, SparkSession

from tallycast.operators import evaluation
from tallycast.queries.inputs import (
    CELLS_SQL,
    SERIES_GROUPS_SQL,
    TIMELINE,
    read_raw_panel,
    read_series_groups,
)
from tallycast.sources.tables import read_table


def _read_forecast_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_records")


def _read_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.get_cells_with_step(
        read_raw_panel(spark, data_dir), TIMELINE.weeks
    )


def _compute_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.compute_median_forecast_errors(
        _read_actuals(spark, data_dir), _read_forecast_archive(spark, data_dir)
    )


POINTS_SQL = f"""
{CELLS_SQL},
steps AS (
    SELECT model_name, series, step, printf('2020-%02d', step) AS year_week,
           quantiles.q10[step] AS q10, quantiles.q50[step] AS q50, quantiles.q90[step] AS q90
    FROM (SELECT *, unnest(generate_series(1, 52))::INT AS step FROM forecast_records WHERE series IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY model_name, series ORDER BY scored_at DESC, forecast_id DESC) = 1)
),
points AS (SELECT * FROM steps JOIN cells USING (series, year_week)),
errors AS (SELECT *, q50 - target AS e FROM points WHERE isfinite(q50))"""


def forecast_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched actuals and forecasts that an inner join would silently drop."""
    return evaluation.compute_coverage(
        read_raw_panel(spark, data_dir),
        _read_forecast_archive(spark, data_dir),
        TIMELINE,
    )


FORECAST_COVERAGE_SQL = f"""
WITH {POINTS_SQL},
expected AS (SELECT *, unnest((SELECT list(DISTINCT model_name) FROM forecast_records)) AS model_name FROM cells)
SELECT model_name, series, count(target) FILTER (year_week BETWEEN '2020-01' AND '2020-52') AS actual_weeks,
       count(*) FILTER (isfinite(q50)) AS forecast_weeks, count(target) FILTER (isfinite(q50)) AS matched_weeks,
       CASE WHEN forecast_weeks = 0 THEN 'no_forecast' WHEN actual_weeks = 0 THEN 'no_actuals'
            WHEN matched_weeks = 52 THEN 'complete' ELSE 'partial' END AS status
FROM expected FULL JOIN steps USING (model_name, series, year_week) GROUP BY 1, 2
"""


def forecast_accuracy_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of the median forecasts per model and series."""
    return evaluation.compute_accuracy(
        _compute_errors(spark, data_dir), ["model_name", "series"]
    )


ACCURACY_BY_SERIES_SQL = f"""
WITH {POINTS_SQL}
SELECT model_name, series, count(*) AS n_points, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
       sum(target) AS actual_total, sum(q50) AS predicted_total
FROM errors GROUP BY ALL
"""


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models by RMSE relative to a seasonal naive baseline (last year's counts)."""
    return evaluation.build_leaderboard(
        read_raw_panel(spark, data_dir),
        _read_forecast_archive(spark, data_dir),
        TIMELINE,
    )


MODEL_LEADERBOARD_SQL = f"""
WITH {POINTS_SQL}
SELECT model_name, count(*) AS n_points, sqrt(avg(e * e)) AS rmse,
       sqrt(avg(pow(naive.target - errors.target, 2))) AS naive_rmse, rmse / nullif(naive_rmse, 0) AS relative_rmse,
       row_number() OVER (ORDER BY round(relative_rmse, 6) NULLS LAST, model_name)::INT AS place
FROM errors JOIN cells AS naive ON naive.series = errors.series AND naive.year_week = printf('2019-%02d', step)
GROUP BY model_name
"""


def error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast error per model, category group and horizon step."""
    by_step = evaluation.compute_accuracy_by_step(
        _compute_errors(spark, data_dir), read_series_groups(spark, data_dir)
    )
    metric_cols = ["n_points", "actual_total", "predicted_total", "rmse"]
    return by_step.select("model_name", "category_group", "step", *metric_cols)


ERROR_BY_HORIZON_SQL = f"""
WITH {POINTS_SQL}, {SERIES_GROUPS_SQL}
SELECT model_name, coalesce(category_group, 'unassigned') AS category_group, step, count(*) AS n_points,
       sum(target) AS actual_total, sum(q50) AS predicted_total, sqrt(avg(e * e)) AS rmse
FROM errors LEFT JOIN series_groups USING (series) GROUP BY 1, 2, 3
"""


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's error quantiles over all series and weeks, showing typical and tail errors RMSE hides."""
    return evaluation.compute_error_quantiles(_compute_errors(spark, data_dir))


def quantile_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute empirical coverage and quantile loss for each model's forecast quantiles."""
    return evaluation.compute_calibration(
        _read_actuals(spark, data_dir), _read_forecast_archive(spark, data_dir)
    )


QUANTILE_CALIBRATION_SQL = f"""
WITH {POINTS_SQL}
SELECT model_name, p::VARCHAR AS quantile, count(*) AS n_points, avg((target <= f)::INT) AS coverage,
       avg(greatest(p * (target - f), (p - 1) * (target - f))) AS mean_loss,
       2 * mean_loss * n_points / nullif(sum(target), 0) AS weighted_loss
FROM (SELECT model_name, target, unnest([0.1, 0.5, 0.9]) AS p, unnest([q10, q50, q90]) AS f FROM points)
WHERE isfinite(f) GROUP BY model_name, p
"""


def forecast_breach_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive weeks in which actuals stay above or below the prediction interval."""
    return evaluation.find_breach_runs(
        _read_actuals(spark, data_dir), _read_forecast_archive(spark, data_dir)
    )


BREACH_RUNS_SQL = f"""
WITH {POINTS_SQL},
breaches AS (
    SELECT *, if(target > q90, 'above', 'below') AS direction,
           step - row_number() OVER (PARTITION BY model_name, series, target > q90 ORDER BY step) AS run
    FROM points WHERE isfinite(q10) AND isfinite(q90) AND q10 <= q90 AND target NOT BETWEEN q10 AND q90
)
SELECT model_name, series, min(year_week) AS first_week, max(year_week) AS last_week, direction,
       count(*)::INT AS n_weeks, sum(if(direction = 'above', target - q90, q10 - target)) AS excess
FROM breaches GROUP BY model_name, series, direction, run HAVING count(*) >= 2
"""
