"""Model selection jobs: hyperparameter search, forecaster comparison and series clustering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.functions.arrays import mean_non_null
from tallycast.models import shapes
from tallycast.models.per_series import fit_each_series
from tallycast.models.shared import score_records
from tallycast.models.smoothing import smoothing_forecast
from tallycast.operators.evaluation import compute_errors_on_common_points
from tallycast.operators.seasonal import quantile_forecast, rank_candidates
from tallycast.plans.outcome import Outcome, finish
from tallycast.plans.scoring import fit_model
from tallycast.sources.tables import store_table
from tallycast.timeline import Timeline
from tallycast.workspace import checkpoint


def search_candidates(
    holdouts: DataFrame,
    candidates: DataFrame,
    output_dir: str,
    horizon: int = Timeline.horizon,
) -> Outcome:
    """Evaluate each candidate configuration of the seasonal forecaster, write `scores` and report the best one."""
    scores = store_table(
        rank_candidates(holdouts, candidates, horizon), f"{output_dir}/scores"
    )
    best_candidate = scores.filter("is_best").drop("is_best").first()
    return finish(output_dir, scores, chosen=best_candidate and best_candidate.asDict())


def fit_series_models(
    records: DataFrame, output_dir: str, horizon: int = Timeline.horizon
) -> Outcome:
    """Fit one model per series, writing parameters and forecasts to `fits` and non-converged series to `failed`."""
    fits = store_table(fit_each_series(records, horizon), f"{output_dir}/fits")
    failed = store_table(
        fits.filter(~F.col("converged")).select("series"), f"{output_dir}/failed"
    )
    return finish(output_dir, fits, failed=failed.count())


def compare_forecasters(
    holdouts: DataFrame, timeline: Timeline = Timeline()
) -> DataFrame:
    """Fit the baselines, per-series models and untuned shared regression, and evaluate them on common points."""
    holdouts = checkpoint(holdouts)
    horizon = timeline.horizon
    records = holdouts.select("series", "target")
    forecasts = {
        "train_mean": records.select(
            "series", F.array_repeat(mean_non_null(F.col("target")), horizon)
        ),
        "seasonal_median": quantile_forecast(records, timeline).select("series", "q50"),
        "seasonal_smoothing": smoothing_forecast(records, horizon).select(
            "series", "forecast"
        ),
        "per_series_model": fit_each_series(records, horizon).select(
            "series", "forecast"
        ),
        "shared_regression": score_records(
            records, fit_model(records, timeline=timeline)
        ).select("series", "q50"),
    }
    return compute_errors_on_common_points(holdouts, forecasts)


def cluster_seasonal_profiles(
    cells: DataFrame, output_dir: str, clusters: int = 6
) -> DataFrame:
    """Cluster the series by yearly profile and write the centroids to `profiles`."""
    clustered = shapes.cluster_profiles(shapes.compute_yearly_profiles(cells), clusters)
    return shapes.compute_centroid_distances(
        clustered,
        store_table(shapes.compute_centroids(clustered), f"{output_dir}/profiles"),
    )
