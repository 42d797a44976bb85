"""Per-category event effects, estimated separately so that any global model can account for them.

A record's `dynamic_feat` holds one array per event type, and `cat` holds its category codes, ordered from most to
least specific. A *lift* is the relative increase in counts caused by an event type, compared with the surrounding
periods. Each category's lift is shrunk towards its parent group's lift, which is in turn shrunk towards the overall
lift. Event effects are removed from the histories passed to the global model and reapplied to its forecasts.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.batches import map_batches, to_lists
from tallycast.functions.arrays import bind, tail
from tallycast.workspace import materialize, checkpoint

LIFT_SCHEMA = "codes array<int>, lifts array<double>"

# Gaussian weights used to estimate a period's local level from the surrounding periods.
SMOOTHING_KERNEL = np.exp(-0.5 * (np.arange(-18, 19) / 6) ** 2)
# Prior strength: with about this many events in flagged periods, the data and the parent lift have equal weight.
PRIOR_EVENTS = 100.0
TYPICAL_DISPERSION = 0.04
MIN_LIFT = -0.95


def fit_lifts(records: DataFrame, n_codes: int, n_features: int) -> DataFrame:
    """Estimate `lifts` per event type for every suffix of `cat`, including the empty one, keyed by `codes`."""

    def compute_batch_stats(batch: pa.RecordBatch) -> pa.RecordBatch:
        pairs = zip(batch["target"], batch["dynamic_feat"])
        sums = np.array(
            [
                _compute_slope_stats(_to_numpy(target), list(map(_to_numpy, flags)))
                for target, flags in pairs
            ]
        )
        return pa.record_batch({"cat": batch["cat"], "sums": to_lists(sums)})

    def sum_stats(df: DataFrame, key: Column) -> DataFrame:
        return df.groupBy(key).agg(
            F.array(*(F.sum(F.col("sums")[k]) for k in range(2 * n_features))).alias(
                "sums"
            )
        )

    def estimate_lift(parent_lift: Column, feature_idx: Column) -> Column:
        excess = F.col("sums")[feature_idx]
        weight = F.col("sums")[feature_idx + n_features]
        return F.greatest(
            (excess + PRIOR_EVENTS * parent_lift) / (weight + PRIOR_EVENTS),
            F.lit(MIN_LIFT),
        )

    valid_records = records.filter(F.array_max("target").isNotNull()).select(
        "cat", "target", "dynamic_feat"
    )
    category_stats = checkpoint(
        sum_stats(
            map_batches(
                valid_records, compute_batch_stats, "cat array<int>, sums array<double>"
            ),
            F.col("cat"),
        )
    )
    all_lifts = level_lifts = None
    for depth in range(n_codes + 1):
        sums = sum_stats(category_stats, tail(F.col("cat"), depth).alias("codes"))
        if level_lifts is None:
            sums = sums.withColumn("broader", F.array_repeat(F.lit(0.0), n_features))
        else:
            sums = sums.join(
                level_lifts.toDF("parent", "broader"),
                tail(F.col("codes"), depth - 1) == F.col("parent"),
            )
        level_lifts = materialize(
            sums.select("codes", F.transform("broader", estimate_lift).alias("lifts"))
        )
        all_lifts = (
            level_lifts if all_lifts is None else all_lifts.unionByName(level_lifts)
        )
    return all_lifts


def remove_event_effects(
    records: DataFrame, lifts: DataFrame, n_codes: int, n_features: int
) -> DataFrame:
    """Divide each `target` by its multiplicative event factors, and add the `factors` for future periods.

    A category missing from `lifts` falls back to its parent group's lifts.
    """
    lift_cols = [f"lifts_{depth}" for depth in reversed(range(n_codes + 1))]
    for depth, name in enumerate(reversed(lift_cols)):
        records = records.withColumn("codes", tail(F.col("cat"), depth)).join(
            lifts.toDF("codes", name), "codes", "left"
        )
    resolved_lifts = F.coalesce(*lift_cols, F.array_repeat(F.lit(0.0), n_features))

    def compute_factor(period: Column, log_factors: Column) -> Column:
        return F.exp(
            sum(
                F.col("dynamic_feat")[k][period] * log_factors[k]
                for k in range(n_features)
            )
        )

    # Without `bind`, Spark may inline these arrays into the lambdas and recompute them for every period.
    all_factors = bind(
        F.transform(resolved_lifts, lambda lift: F.log1p(lift)),
        lambda log_factors: F.transform(
            F.col("dynamic_feat")[0],
            lambda _, period: compute_factor(period, log_factors),
        ),
    )
    factors = F.col("factors")
    history_length = F.size("target")
    adjusted_cols = {
        "target": bind(
            factors,
            lambda period_factors: F.transform(
                "target", lambda count, i: count / period_factors[i]
            ),
        ),
        "factors": F.slice(
            factors, history_length + 1, F.size(factors) - history_length
        ),
    }
    with_factors = records.withColumn("factors", all_factors)
    return with_factors.withColumns(adjusted_cols).drop("codes", *lift_cols)


def _to_numpy(values: pa.ListScalar) -> np.ndarray:
    """Convert an Arrow list to a float array with NaN for nulls, without creating a Python object per element."""
    return values.values.to_numpy(zero_copy_only=False).astype(float)


def _compute_slope_stats(counts: np.ndarray, features: list[np.ndarray]) -> np.ndarray:
    """Compute the weighted sums for regressing one record's relative counts on each feature.

    The result holds the slope numerators (excesses) followed by the denominators (weights). The local level is
    first subtracted from both counts and features, so that seasonality and trend are not attributed to events.
    """
    is_observed = np.isfinite(counts)
    radius = len(SMOOTHING_KERNEL) // 2

    def smooth(values: np.ndarray) -> np.ndarray:
        return np.convolve(np.where(is_observed, values, 0), SMOOTHING_KERNEL)[
            radius:-radius
        ][is_observed]

    kernel_mass = smooth(is_observed)
    level = smooth(counts) / kernel_mass
    detrended_features = np.array(
        [
            x[is_observed] - smooth(x) / kernel_mass
            for x in np.array(features)[:, : len(counts)]
        ]
    )
    weights = 1 / (1 + TYPICAL_DISPERSION * level)
    return np.concatenate(
        [
            detrended_features @ (weights * (counts[is_observed] - level)),
            detrended_features**2 @ (weights * level),
        ]
    )
