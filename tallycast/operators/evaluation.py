"""Evaluate delivered forecasts against actuals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.functions.arrays import array_literal, count_where, length
from tallycast.functions.numbers import (
    band_breach_direction,
    is_finite,
    percentiles,
    rmse,
)
from tallycast.operators.cells import clean_cells_by_series, filter_valid_rows
from tallycast.operators.features import UNASSIGNED
from tallycast.operators.forecasts import get_latest_forecasts
from tallycast.operators.relational import broadcast_cross_join
from tallycast.timeline import QUANTILES, Timeline


def horizon_step(weeks: Sequence[str]) -> Column:
    """Return the 1-based position of `year_week` in `weeks`, or null if it is absent."""
    position = F.array_position(
        array_literal(list(weeks), "array<string>"), F.col("year_week")
    )
    return F.nullif(position, F.lit(0)).cast("int")


def _get_cells_for_weeks(raw_panel: DataFrame, weeks: Sequence[str]) -> DataFrame:
    """Return the cleaned cells for the given weeks. The range predicate lets the scan skip other weeks' row groups."""
    week = F.col("year_week")
    return clean_cells_by_series(
        raw_panel.filter(week.between(min(weeks), max(weeks)) & week.isin(*weeks))
    )


def get_cells_with_step(raw_panel: DataFrame, weeks: Sequence[str]) -> DataFrame:
    """Return the cleaned cells for the given weeks, each with its horizon `step`."""
    return _get_cells_for_weeks(raw_panel, weeks).withColumn(
        "step", horizon_step(weeks)
    )


def join_actuals_to_forecasts(
    actuals: DataFrame, archive: DataFrame, forecast_cols: Sequence[str]
) -> DataFrame:
    """Join each actual to every model's latest forecast for its series, taking that step's element from each array.

    The join key is the series, so forecasts are shuffled as arrays rather than exploded rows. A sort-merge join is
    hinted because both sides grow with the number of series and compress too well for reliable size estimates.
    """
    points = actuals.join(
        get_latest_forecasts(archive, forecast_cols).hint("merge"), "series"
    )
    return points.withColumns(
        {name: F.get(name, F.col("step") - 1) for name in forecast_cols}
    )


def compute_median_forecast_errors(actuals: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the points with a finite median forecast `q50`, adding its `error` (forecast minus actual)."""
    points = join_actuals_to_forecasts(actuals, archive, ["q50"]).filter(
        is_finite(F.col("q50"))
    )
    return points.withColumn("error", F.col("q50") - F.col("target"))


def compute_accuracy(errors: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate `compute_median_forecast_errors` output into per-group RMSE, MAE and totals that indicate bias."""
    return errors.groupBy(*group_cols).agg(
        F.count("*").alias("n_points"),
        rmse(F.col("error")).alias("rmse"),
        F.avg(F.abs("error")).alias("mae"),
        F.sum("target").alias("actual_total"),
        F.sum("q50").alias("predicted_total"),
    )


def compute_accuracy_by_step(errors: DataFrame, series_groups: DataFrame) -> DataFrame:
    """Compute accuracy per model, category group and step. Series missing from `series_groups` are unassigned."""
    labeled_errors = errors.join(
        series_groups.select("series", "category_group"), "series", "left"
    )
    return compute_accuracy(
        labeled_errors.fillna({"category_group": UNASSIGNED}),
        ["model_name", "category_group", "step"],
    )


def compute_error_quantiles(
    errors: DataFrame,
    percents: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Compute approximate percentiles of each model's absolute errors using mergeable quantile sketches."""
    return errors.groupBy("model_name").agg(
        F.count("*").alias("n_points"),
        *percentiles(F.abs("error"), percents, rank_error)
    )


def build_leaderboard(
    raw_panel: DataFrame, archive: DataFrame, timeline: Timeline
) -> DataFrame:
    """Rank models by RMSE relative to a seasonal naive (prior-year) baseline evaluated on the same points."""
    weeks = timeline.weeks
    prior_year_weeks = timeline.weeks_before(1)
    step_by_role = F.create_map(
        F.lit("target"),
        horizon_step(weeks),
        F.lit("naive"),
        horizon_step(prior_year_weeks),
    )
    pivot_cols = (
        F.max(F.when(F.col("role") == role, F.col("target"))).alias(role)
        for role in ("target", "naive")
    )
    actuals = (
        _get_cells_for_weeks(raw_panel, prior_year_weeks + weeks)
        .select("series", "target", F.explode(step_by_role).alias("role", "step"))
        .filter(F.col("step").isNotNull())
        .groupBy("series", "step")
        .agg(*pivot_cols)
        .dropna()
    )
    # An unpartitioned window is safe here because it sorts only one row per model.
    rank_window = Window.orderBy(
        F.round("relative_rmse", 6).asc_nulls_last(), "model_name"
    )
    return (
        compute_median_forecast_errors(actuals, archive)
        .groupBy("model_name")
        .agg(
            F.count("*").alias("n_points"),
            rmse(F.col("error")).alias("rmse"),
            rmse(F.col("naive") - F.col("target")).alias("naive_rmse"),
        )
        .withColumn("relative_rmse", F.try_divide("rmse", "naive_rmse"))
        .withColumn("place", F.row_number().over(rank_window))
    )


def compute_errors_on_common_points(
    holdouts: DataFrame, forecasts: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute each forecaster's pooled error metrics over the `actual` values that all forecasters cover.

    Each DataFrame in `forecasts` has two columns: the series and an array of forecasts ordered by step.
    """
    joined = holdouts.select("series", "actual")
    for name, forecast in forecasts.items():
        joined = joined.join(forecast.toDF("series", name).hint("merge"), "series")

    def build_metrics(name: str) -> Column:
        error = F.col(name) - F.col("actual")
        return F.struct(
            F.lit(name).alias("forecaster"),
            F.count("*").alias("n_points"),
            rmse(error).alias("rmse"),
            F.avg(F.abs(error)).alias("mae"),
            F.avg(error).alias("bias"),
        )

    points = joined.select(F.inline(F.arrays_zip("actual", *forecasts))).dropna()
    return points.agg(F.array(*map(build_metrics, forecasts)).alias("scores")).select(
        F.inline("scores")
    )


def compute_calibration(actuals: DataFrame, archive: DataFrame) -> DataFrame:
    """Compute coverage (the fraction of actuals at or below the forecast) and pinball loss per model and quantile."""
    bounds = (
        F.struct(F.lit(level).alias("level"), F.col(name).alias("bound"))
        for name, level in QUANTILES.items()
    )
    level = F.col("level")
    residual = F.col("target") - F.col("bound")
    loss = F.greatest(level * residual, (level - 1) * residual)
    return (
        join_actuals_to_forecasts(actuals, archive, list(QUANTILES))
        .select("model_name", "target", F.inline(F.array(*bounds)))
        .filter(is_finite(F.col("bound")))
        .groupBy("model_name", level.alias("quantile"))
        .agg(
            F.count("*").alias("n_points"),
            F.avg((residual <= 0).cast("double")).alias("coverage"),
            F.avg(loss).alias("mean_loss"),
            F.try_divide(2 * F.sum(loss), F.sum("target")).alias("weighted_loss"),
        )
        .withColumn("quantile", F.col("quantile").cast("string"))
    )


def find_breach_runs(
    actuals: DataFrame, archive: DataFrame, min_weeks: int = 2
) -> DataFrame:
    """Find runs of consecutive weeks in which a series breaches a model's 10-90% interval in the same direction."""
    target = F.col("target")
    lower = F.col("q10")
    upper = F.col("q90")
    direction_window = Window.partitionBy("series", "model_name", "direction").orderBy(
        "step"
    )
    return (
        join_actuals_to_forecasts(actuals, archive, ["q10", "q90"])
        .withColumn("direction", band_breach_direction(target, lower, upper))
        .filter(F.col("direction").isNotNull())
        # Gaps and islands: step minus row number is constant within a run of consecutive weeks.
        .withColumn("run", F.col("step") - F.row_number().over(direction_window))
        .groupBy("series", "model_name", "direction", "run")
        .agg(
            F.min("year_week").alias("first_week"),
            F.max("year_week").alias("last_week"),
            F.count("*").cast("int").alias("n_weeks"),
            F.sum(F.greatest(target - upper, lower - target)).alias("excess"),
        )
        .filter(F.col("n_weeks") >= min_weeks)
        .select(
            "model_name",
            "series",
            "first_week",
            "last_week",
            "direction",
            "n_weeks",
            "excess",
        )
    )


def compute_coverage(
    raw_panel: DataFrame, archive: DataFrame, timeline: Timeline
) -> DataFrame:
    """Count the horizon weeks that have an actual, a forecast, and both, per model and series."""
    observed_series = filter_valid_rows(raw_panel).select("series").distinct()
    steps = (
        get_cells_with_step(raw_panel, timeline.weeks)
        .groupBy("series")
        .agg(F.collect_list("step").alias("steps"))
    )
    expected = broadcast_cross_join(
        observed_series.join(steps, "series", "left"),
        archive.select("model_name").distinct(),
    )
    counts = {
        "actual_weeks": length(F.col("steps")),
        "forecast_weeks": count_where(F.slice("q50", 1, timeline.horizon), is_finite),
        "matched_weeks": count_where(
            F.col("steps"), lambda step: is_finite(F.get("q50", step - 1))
        ),
    }
    status = (
        F.when(F.col("forecast_weeks") == 0, "no_forecast")
        .when(F.col("actual_weeks") == 0, "no_actuals")
        .when(F.col("matched_weeks") == timeline.horizon, "complete")
        .otherwise("partial")
    )
    return (
        expected.join(
            get_latest_forecasts(archive, ["q50"]), ["model_name", "series"], "full"
        )
        .select(
            "model_name",
            "series",
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )
        .withColumn("status", status)
    )
