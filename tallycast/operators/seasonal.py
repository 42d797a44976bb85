"""Seasonal forecasts based on quantiles of the same week in previous years, and their backtests.

Each forecast depends on a single record, so input already partitioned by series needs no further shuffle.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.arrays import bind, quantile_of_sorted, sort_non_null
from tallycast.functions.numbers import rmse_from_sums
from tallycast.operators.relational import broadcast_cross_join
from tallycast.timeline import QUANTILES, WEEKS_PER_YEAR, Timeline
from tallycast.workspace import checkpoint


def seasonal_sample(
    values: Column, origin: Column, step: Column, context: int, season: int
) -> Column:
    """Return the non-missing values at seasonal lags of index `origin + step`, sorted ascending.

    Only the `context` values before `origin` are used.
    """
    lags = (
        cycle * season - step % season
        for cycle in range(1, math.ceil(context / season) + 1)
    )
    # Unlike nulls, NaNs can be removed without a higher-order function, which would disable Spark's codegen.
    lagged = (
        F.coalesce(F.when(lag <= context, F.get(values, origin - lag)), F.lit(math.nan))
        for lag in lags
    )
    return F.sort_array(F.array_remove(F.array(*lagged), math.nan))


def quantile_forecast(
    records: DataFrame, timeline: Timeline, season: int = WEEKS_PER_YEAR
) -> DataFrame:
    """Forecast `q10`, `q50` and `q90` arrays per series. Steps with no seasonal observations are null."""
    values = F.col("target")
    steps = F.sequence(F.lit(0), F.lit(timeline.horizon - 1))
    samples = F.transform(
        steps,
        lambda step: seasonal_sample(
            values, F.size(values), step, timeline.context, season
        ),
    )

    def compute_step_quantiles(level: float) -> Column:
        return F.transform("samples", lambda sample: quantile_of_sorted(sample, level))

    quantile_cols = (
        compute_step_quantiles(level).alias(name) for name, level in QUANTILES.items()
    )
    return records.withColumn("samples", samples).select("series", *quantile_cols)


def _explode_actuals(holdouts: DataFrame) -> DataFrame:
    """Explode `actual` into a zero-based `step` and its `observed` value, keeping rows with null or empty arrays."""
    return holdouts.select("*", F.posexplode_outer("actual").alias("step", "observed"))


def _score_predictions(
    steps: DataFrame, keys: Sequence[str], predicted: Column
) -> DataFrame:
    """Compute `n_points`, `squared_error` and `rmse` per key over steps with both a prediction and an observation."""
    error = F.col("error")
    return (
        steps.select(*keys, (predicted - F.col("observed")).alias("error"))
        .groupBy(*keys)
        .agg(
            F.count(error).alias("n_points"),
            F.sum(error * error).alias("squared_error"),
        )
        .withColumn("rmse", rmse_from_sums(F.col("squared_error"), F.col("n_points")))
    )


def _score_medians(
    holdouts: DataFrame, keys: Sequence[str], context: int, season: int
) -> DataFrame:
    sample = seasonal_sample(
        F.col("target"), F.col("origin"), F.col("step"), context, season
    )
    return _score_predictions(
        _explode_actuals(holdouts).withColumn("sample", sample),
        keys,
        quantile_of_sorted(F.col("sample"), 0.5),
    )


def backtest(
    holdouts: DataFrame, timeline: Timeline, season: int = WEEKS_PER_YEAR
) -> DataFrame:
    """Compute the seasonal median's RMSE against `actual`, both per series and pooled over all series."""
    with_origin = holdouts.withColumn("origin", F.size("target"))
    scores = checkpoint(
        _score_medians(with_origin, ["series"], timeline.context, season)
    )
    overall_rmse = scores.agg(rmse_from_sums(F.sum("squared_error"), F.sum("n_points")))
    return scores.select(
        "series", "n_points", "rmse", overall_rmse.scalar().alias("overall_rmse")
    )


def rolling_backtest(
    records: DataFrame,
    timeline: Timeline,
    first_origin: int = 104,
    stride: int = 13,
    season: int = WEEKS_PER_YEAR,
) -> DataFrame:
    """Backtest the seasonal median from rolling origins `stride` steps apart, using only values before each origin."""
    length = F.size("target")
    origins = F.when(
        length > first_origin,
        F.sequence(F.lit(first_origin), length - 1, F.lit(stride)),
    )
    holdouts = records.withColumn("origin", F.explode(origins)).withColumn(
        "actual", F.slice("target", F.col("origin") + 1, timeline.horizon)
    )
    return _score_medians(
        holdouts, ["series", "origin"], timeline.context, season
    ).drop("squared_error")


def filter_valid_candidates(candidates: DataFrame) -> DataFrame:
    """Keep candidates whose context and season lengths are both at least one week."""
    return candidates.filter(
        (F.col("context_length") > 0) & (F.col("season_length") > 0)
    )


def score_candidates(
    holdouts: DataFrame, candidates: DataFrame, horizon: int
) -> DataFrame:
    """Compute the seasonal median's error per series for each candidate's context and season lengths.

    Steps with no seasonal observations fall back to the median of the whole record, so that all candidates
    are evaluated on the same points.
    """
    values = F.col("target")
    season = F.col("season_length")
    max_lag = F.least("context_length", F.size(values))

    def get_sample(step: Column) -> Column:
        lags = F.when(
            season - step <= max_lag, F.sequence(season - step, max_lag, season)
        )
        return sort_non_null(
            F.transform(lags, lambda lag: F.get(values, F.size(values) - lag))
        )

    first_cycle = F.sequence(F.lit(0), F.least(season, F.lit(horizon)) - 1)
    overall_median = bind(
        sort_non_null(values),
        lambda sorted_values: quantile_of_sorted(sorted_values, 0.5),
    )
    trials = broadcast_cross_join(
        holdouts.withColumn("fallback", overall_median),
        filter_valid_candidates(candidates),
    )
    steps = _explode_actuals(
        trials.withColumn("samples", F.transform(first_cycle, get_sample))
    )
    median = quantile_of_sorted(F.get("samples", F.col("step") % season), 0.5)
    return _score_predictions(
        steps, ["series", "cand_id"], F.coalesce(median, "fallback")
    )


def rank_candidates(
    holdouts: DataFrame, candidates: DataFrame, horizon: int
) -> DataFrame:
    """Compute each candidate's RMSE pooled over all series, and flag the lowest with `is_best`.

    Errors are summed as decimals so that nondeterministic aggregation order cannot affect ties.
    """
    n_points = F.sum("n_points")
    squared_error = F.sum(F.col("squared_error").cast("decimal(38, 4)"))
    pooled = (
        score_candidates(holdouts, candidates, horizon)
        .groupBy("cand_id")
        .agg(
            n_points.alias("n_points"),
            rmse_from_sums(squared_error.cast("double"), n_points).alias("rmse"),
        )
    )
    scores = checkpoint(
        filter_valid_candidates(candidates)
        .join(pooled, "cand_id", "left")
        .fillna({"n_points": 0})
    )
    best = scores.agg(
        F.min_by("cand_id", F.struct(F.isnull("rmse"), "rmse", "cand_id"))
    )
    return scores.withColumn("is_best", F.col("cand_id") == best.scalar())


def select_best_candidates(
    holdouts: DataFrame, candidates: DataFrame, horizon: int
) -> DataFrame:
    """Select the candidate with the lowest RMSE for each series that has at least one evaluation point."""
    scores = score_candidates(holdouts, candidates, horizon).filter(
        F.col("n_points") > 0
    )
    best = scores.groupBy("series").agg(
        F.min(F.struct("rmse", "cand_id", "n_points")).alias("best")
    )
    return best.select("series", "best.cand_id", "best.n_points", "best.rmse")
