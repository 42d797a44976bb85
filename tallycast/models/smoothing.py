"""Additive seasonal exponential smoothing, a baseline that adapts to level shifts.

The recurrence must be evaluated sequentially. Spark's array functions would copy the seasonal state for every week,
so each task instead iterates over the weeks, vectorised across a batch of series.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallycast.batches import flatten, list_sizes, map_batches, to_lists, to_matrix
from tallycast.timeline import WEEKS_PER_YEAR


def smoothing_forecast(
    records: DataFrame,
    horizon: int,
    season: int = WEEKS_PER_YEAR,
    level_gain: float = 0.1,
    season_gain: float = 0.3,
) -> DataFrame:
    """Return the final `level` and the `forecast` for each record.

    The first cycle initialises the level and seasonal offsets; records with no observations in it are dropped.
    Each later observation updates both by their gain times the one-step error. Missing values leave them unchanged.
    """
    smooth = partial(
        _smooth,
        horizon=horizon,
        season=season,
        level_gain=level_gain,
        season_gain=season_gain,
    )
    schema = "series string, level double, forecast array<double>"
    return map_batches(records.select("series", "target"), smooth, schema)


def _smooth(
    batch: pa.RecordBatch,
    horizon: int,
    season: int,
    level_gain: float,
    season_gain: float,
) -> pa.RecordBatch:
    first_cycle = to_matrix(pc.list_slice(batch["target"], 0, season), season)
    n_observed = np.isfinite(first_cycle).sum(axis=1)
    level = np.nansum(first_cycle, axis=1) / np.maximum(n_observed, 1)
    offsets = np.nan_to_num(first_cycle - level[:, None])

    sizes = list_sizes(batch["target"])
    values = flatten(batch["target"]).values
    starts = np.cumsum(sizes) - sizes
    for index in range(season, sizes.max()):
        rows = np.flatnonzero(sizes > index)
        season_idx = index % season
        errors = np.nan_to_num(
            values[starts[rows] + index] - level[rows] - offsets[rows, season_idx]
        )
        level[rows] += level_gain * errors
        offsets[rows, season_idx] += season_gain * errors

    future_offsets = np.take_along_axis(
        offsets, (sizes[:, None] + np.arange(horizon)) % season, axis=1
    )
    forecast = to_lists(np.maximum(level[:, None] + future_offsets, 0))
    return pa.record_batch(
        {"series": batch["series"], "level": level, "forecast": forecast}
    ).filter(n_observed > 0)
