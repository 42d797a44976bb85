"""Per-series Poisson regression: yearly seasonality multiplied by a recency-weighted level."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallycast.batches import flatten, list_sizes, map_batches, to_lists
from tallycast.timeline import WEEKS_PER_YEAR

HARMONICS = 3
# Prior scale of the first harmonic's coefficients. The k-th harmonic uses this scale divided by k**2.
PRIOR_SCALE = 0.3
# Assumed overdispersion relative to Poisson noise, which limits how far a high-volume series can outweigh the prior.
DISPERSION = 0.03
# Half-life, in weeks, of the recency weights used to estimate the level.
HALF_LIFE = 26
NEWTON_STEPS = 12

FIT_SCHEMA = "series string, n_values int, converged boolean, level double, wave array<double>, forecast array<double>"


def fit_each_series(
    records: DataFrame, horizon: int, newton_steps: int = NEWTON_STEPS
) -> DataFrame:
    """Return the fitted parameters and `forecast` for each record with at least a year of observed values.

    `wave` holds the cosine coefficients followed by the sine coefficients, with the first forecast week at phase 0.
    A fit that has not `converged` falls back to zero coefficients, and so forecasts its recency-weighted mean.
    """
    fit = partial(_fit_batch, horizon=horizon, newton_steps=newton_steps)
    return map_batches(records.select("series", "target"), fit, FIT_SCHEMA)


def _fit_batch(
    batch: pa.RecordBatch, horizon: int, newton_steps: int
) -> pa.RecordBatch:
    rows, indexes, values = flatten(batch["target"])
    is_observed = np.isfinite(values)
    rows, ages, values = (
        rows[is_observed],
        (list_sizes(batch["target"])[rows] - indexes)[is_observed],
        values[is_observed],
    )

    def sum_by_week_of_year(terms: np.ndarray) -> np.ndarray:
        bins = rows * WEEKS_PER_YEAR + -ages % WEEKS_PER_YEAR
        return np.bincount(bins, terms, len(batch) * WEEKS_PER_YEAR).reshape(
            len(batch), WEEKS_PER_YEAR
        )

    n_observed = sum_by_week_of_year(np.ones_like(values))
    is_eligible = n_observed.sum(axis=1) >= WEEKS_PER_YEAR
    coefficients, converged = _fit_harmonics(
        sum_by_week_of_year(values)[is_eligible], n_observed[is_eligible], newton_steps
    )
    seasonality = np.exp(coefficients @ _build_design_matrix()[:, 1:].T)
    weights = 0.5 ** (ages / HALF_LIFE) + 1e-9
    weighted_totals, weight_sums = (
        sum_by_week_of_year(terms)[is_eligible] for terms in (weights * values, weights)
    )
    level = weighted_totals.sum(axis=1) / (weight_sums * seasonality).sum(axis=1)
    forecast = level[:, None] * seasonality[:, np.arange(horizon) % WEEKS_PER_YEAR]
    return pa.record_batch(
        {
            "series": batch["series"].filter(is_eligible),
            "n_values": n_observed[is_eligible].sum(axis=1).astype(np.int32),
            "converged": converged,
            "level": level,
            "wave": to_lists(coefficients),
            "forecast": to_lists(forecast.round(6)),
        }
    )


def _build_design_matrix() -> np.ndarray:
    """Build the design matrix with one row per week of the year: intercept, cosine terms, then sine terms."""
    angles = (
        2
        * np.pi
        / WEEKS_PER_YEAR
        * np.outer(np.arange(WEEKS_PER_YEAR), np.arange(1, HARMONICS + 1))
    )
    return np.column_stack([np.ones(WEEKS_PER_YEAR), np.cos(angles), np.sin(angles)])


def _fit_harmonics(
    totals: np.ndarray, n_observed: np.ndarray, newton_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit all series at once with penalised Newton steps, given totals and observation counts by week of the year."""
    design = _build_design_matrix()
    mean = totals.sum(axis=1, keepdims=True) / n_observed.sum(axis=1, keepdims=True)
    precision = np.tile((np.arange(1, HARMONICS + 1) ** 2 / PRIOR_SCALE) ** 2, 2)
    penalty = (1 + DISPERSION * mean) * np.concatenate([[1e-6], precision])
    coefficients = np.zeros_like(penalty)
    step = np.ones_like(penalty)
    for _ in range(newton_steps):
        expected = n_observed * mean * np.exp(coefficients @ design.T)
        information = (design.T * expected[:, None, :]) @ design + penalty[
            :, :, None
        ] * np.eye(design.shape[1])
        score = (totals - expected) @ design - penalty * coefficients
        step = np.linalg.solve(information, score[:, :, None])[:, :, 0]
        coefficients += step / np.maximum(1, np.abs(step).max(axis=1, keepdims=True))
    converged = np.abs(step).max(axis=1) < 1e-6
    return np.where(converged[:, None], coefficients[:, 1:], 0.0), converged
