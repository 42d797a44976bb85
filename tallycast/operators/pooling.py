"""Pooled estimates that share information across series by group, category or common weeks."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.functions.arrays import (
    array_literal,
    count_non_null,
    mean_non_null,
    quantile_of_sorted,
    sort_non_null,
    sum_non_null,
)
from tallycast.functions.periods import label_week
from tallycast.operators.cells import (
    clean_cells,
    clean_cells_by_series,
    filter_train_split,
)
from tallycast.operators.features import UNASSIGNED
from tallycast.operators.panel import build_period_calendar
from tallycast.operators.records import unpack_records
from tallycast.operators.relational import create_literal_df
from tallycast.timeline import WEEKS_PER_YEAR, Timeline
from tallycast.workspace import materialize, checkpoint

# The category hierarchy used for pooling, from coarsest to finest.
_CATEGORY_KEYS = ["category_group", "offense_category_id"]


def top_down_forecast(
    raw_cells: DataFrame, series_groups: DataFrame, timeline: Timeline, years: int = 3
) -> DataFrame:
    """Forecast each agency's category groups, then disaggregate by each series' share of last year's total.

    A group's forecast for a week is the median of its totals for the same week number in previous years.
    """
    group_keys = ["agency_id", "category_group"]
    # Force a shuffle hash join: cells compress so well that Spark would underestimate their size and broadcast them.
    group_lookup = series_groups.select("series", *group_keys).hint("shuffle_hash")
    recent = filter_train_split(
        raw_cells.filter(F.col("year_week") >= f"{timeline.year - years:04d}"),
        timeline.cutoff,
    )
    last_year = recent.filter(F.col("year_week").startswith(f"{timeline.year - 1:04d}"))
    totals = clean_cells(last_year).groupBy("series").agg(F.sum("target").alias("size"))
    totals = checkpoint(totals.join(group_lookup, "series"))

    forecasts = _compute_group_medians(
        clean_cells_by_series(recent).join(group_lookup, "series"),
        group_keys,
        timeline,
        years,
    )
    group_totals = (
        totals.groupBy(*group_keys)
        .agg(F.sum("size").alias("group_size"))
        .filter(F.col("group_size") > 0)
    )
    return (
        totals.join(materialize(forecasts.join(group_totals, group_keys)), group_keys)
        .select(
            "series",
            *group_keys,
            (F.col("size") / F.col("group_size")).alias("share"),
            F.inline("weeks"),
        )
        .select("series", "year_week", *group_keys, "share", "group_forecast")
        .withColumn("predicted", F.col("share") * F.col("group_forecast"))
    )


def _compute_group_medians(
    cells: DataFrame, group_keys: Sequence[str], timeline: Timeline, years: int
) -> DataFrame:
    """Build a `weeks` array per group, pairing each horizon week with the median of its totals in previous years."""
    year_lags = range(1, years + 1)
    week_mapping = [
        {"year_week": source_week, "forecast_week": forecast_week, "back": lag}
        for lag in year_lags
        for source_week, forecast_week in zip(
            timeline.weeks_before(lag), timeline.weeks
        )
    ]
    source_weeks = create_literal_df(
        cells.sparkSession,
        week_mapping,
        "year_week string, forecast_week string, back int",
    )
    totals = F.array(
        *(F.sum(F.when(F.col("back") == lag, F.col("target"))) for lag in year_lags)
    )
    return (
        cells.join(F.broadcast(source_weeks), "year_week")
        .groupBy(*group_keys, F.col("forecast_week").alias("year_week"))
        .agg(sort_non_null(totals).alias("totals"))
        .withColumn("group_forecast", quantile_of_sorted(F.col("totals"), 0.5))
        .groupBy(*group_keys)
        .agg(F.collect_list(F.struct("year_week", "group_forecast")).alias("weeks"))
    )


def pooled_seasonal_forecast(
    records: DataFrame,
    series_groups: DataFrame,
    timeline: Timeline,
    prior_count: float = 300.0,
) -> DataFrame:
    """Forecast cold-start series (under a year of values) using the seasonality of similar established series.

    A week's seasonal index is the established series' observed count for that week of the year, divided by
    the count expected from their means. A category's index is shrunk towards its group's, and the group's
    towards the global index, each with a prior weight of `prior_count` events. A cold-start series' level is
    its total divided by the sum of the indexes of its observed weeks.
    """
    target = F.col("target")
    n_values = F.col("n_values")
    enriched = checkpoint(
        records.join(series_groups.select("series", *_CATEGORY_KEYS), "series", "left")
        .fillna(UNASSIGNED, _CATEGORY_KEYS)
        .withColumns(
            {
                "n_values": count_non_null(target),
                "mean": mean_non_null(target),
                "length": F.size(target),
            }
        )
    )
    established = _explode_by_week_of_year(
        enriched.filter(n_values >= WEEKS_PER_YEAR), timeline
    ).filter(target.isNotNull())
    padded = F.concat(
        target, F.array_repeat(F.lit(None).cast("double"), timeline.horizon)
    )
    cold_start = enriched.filter(n_values.between(1, WEEKS_PER_YEAR - 1)).withColumn(
        "target", padded
    )
    weeks = _with_seasonal_index(
        _explode_by_week_of_year(cold_start, timeline), established, prior_count
    )

    horizon_index = F.when(
        F.col("position") >= F.col("length"), F.struct("position", "index")
    )
    fitted = weeks.groupBy("series", "n_values").agg(
        (F.sum(target) / F.sum(F.when(target.isNotNull(), F.col("index")))).alias(
            "level"
        ),
        F.sort_array(F.collect_list(horizon_index)).alias("ahead"),
    )
    forecast = F.transform("ahead.index", lambda index: index * F.col("level"))
    return fitted.select("series", "n_values", forecast.alias("forecast"))


def _explode_by_week_of_year(records: DataFrame, timeline: Timeline) -> DataFrame:
    """Explode records and add the `week` of the year. A record with no valid start is assumed to end at the cutoff."""
    weeks_after_cutoff = F.col("position") - F.col("length")
    fallback_week = F.pmod(timeline.week - 1 + weeks_after_cutoff, WEEKS_PER_YEAR) + 1
    return unpack_records(records).withColumn(
        "week", F.coalesce(label_week(F.col("year_week")), fallback_week)
    )


def _with_seasonal_index(
    weeks: DataFrame, established: DataFrame, prior_count: float
) -> DataFrame:
    """Add the seasonal `index`: a prior of 1, updated from `established` at the global, group and category levels."""
    grouping_sets = [
        ["week", *_CATEGORY_KEYS[:depth]] for depth in range(len(_CATEGORY_KEYS) + 1)
    ]
    totals = materialize(
        established.groupBy("week", *_CATEGORY_KEYS)
        .agg(F.sum("target").alias("seen"), F.sum("mean").alias("expected"))
        .groupingSets(grouping_sets, "week", *_CATEGORY_KEYS)
        .agg(F.sum("seen").alias("seen"), F.sum("expected").alias("expected"))
    )
    smoothed_index = (F.col("seen") + prior_count * F.col("index")) / (
        F.col("expected") + prior_count
    )
    weeks = weeks.withColumn("index", F.lit(1.0))
    for depth, keys in enumerate(grouping_sets):
        level_totals = totals.filter(
            count_non_null(F.array(*_CATEGORY_KEYS)) == depth
        ).select(*keys, "seen", "expected")
        weeks = weeks.join(level_totals, keys, "left").withColumn(
            "index", F.coalesce(smoothed_index, "index")
        )
        weeks = weeks.drop("seen", "expected")
    return weeks


def fit_week_factors(histories: DataFrame, n_iterations: int = 10) -> DataFrame:
    """Fit a common factor per week, modelling each cell as its series level times its week factor.

    Levels and factors are fitted alternately to the totals of the observed cells. Each iteration is one pass
    over the series, and only one value per week label is exchanged between the driver and the tasks.
    """
    histories = checkpoint(histories)
    cells = histories.select(F.inline("cells"))
    totals = cells.groupBy("year_week").agg(
        F.count("*").alias("n_series"), F.sum("target").alias("total")
    )
    weeks = checkpoint(
        totals.join(
            F.broadcast(build_period_calendar(totals, "year_week")), "year_week"
        )
    )
    # A level is proportional to its series' total, so series with the same observed weeks can be fitted together.
    patterns = checkpoint(
        histories.groupBy(F.col("cells.year_week").alias("labels"))
        .agg(
            F.min("series").alias("pattern"),
            F.sum(sum_non_null(F.col("cells.target"))).alias("total"),
        )
        .select("pattern", "total", F.explode("labels").alias("year_week"))
        .join(F.broadcast(weeks.select("year_week", "position")), "year_week")
        .groupBy("pattern", "total")
        .agg(F.collect_list("position").alias("positions"))
    )
    week_totals = _collect_by_position(weeks, "total")
    factors = np.ones_like(week_totals)
    for _ in range(n_iterations):
        level_sums = _sum_levels_by_week(patterns, factors)
        factors = np.divide(
            week_totals, level_sums, out=np.zeros_like(factors), where=level_sums > 0
        )
    if factors.any():
        factors /= factors.mean()
    factor = F.get(array_literal(factors.tolist(), "array<double>"), "position")
    return weeks.select("year_week", "n_series", "total", factor.alias("factor"))


def _sum_levels_by_week(patterns: DataFrame, factors: np.ndarray) -> np.ndarray:
    """Fit the series levels given `factors`, then sum them per week over the series observed in that week."""
    factor_array = array_literal(factors.tolist(), "array<double>")
    exposure = F.aggregate(
        "positions",
        F.lit(0.0),
        lambda acc, position: acc + F.get(factor_array, position),
    )
    levels = patterns.withColumn("level", F.zeroifnull(F.try_divide("total", exposure)))
    by_week = levels.select(F.explode("positions").alias("position"), "level").groupBy(
        "position"
    )
    return _collect_by_position(by_week.agg(F.sum("level").alias("level")), "level")


def _collect_by_position(weeks: DataFrame, value_col: str) -> np.ndarray:
    return (
        weeks.select("position", value_col)
        .toArrow()
        .sort_by("position")[value_col]
        .to_numpy()
    )
