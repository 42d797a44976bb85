"""Aggregate events into panels of counts per period and series, zero-filling periods without events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallycast.functions.periods import (
    iso_week_label,
    period_key,
    period_label,
    period_of,
)
from tallycast.workspace import checkpoint


def with_periods(events: DataFrame, time: str, grains: Sequence[str]) -> DataFrame:
    """Add one column per grain, named after the grain, holding the period that contains `time`."""
    return events.withColumns(
        {grain: period_of(grain, F.col(time)) for grain in grains}
    )


def count_events(
    events: DataFrame, grain: str, *, time: str, series: Sequence[str], counted: str
) -> DataFrame:
    """Build a sparse panel whose `target` counts the non-null values of `counted` per period and series.

    Events with a null time or series key are dropped. The period column is named after the grain.
    """
    for key in (time, *series):
        events = events.filter(F.col(key).isNotNull())
    counts = events.groupBy(period_key(grain, F.col(time)).alias(grain), *series).agg(
        F.count(counted).alias("target")
    )
    return counts.withColumn(grain, period_label(grain, F.col(grain)))


def build_period_calendar(df: DataFrame, period_col: str) -> DataFrame:
    """Build a calendar of the distinct periods in `df`, with a zero-based `position` and the total `n_periods`.

    The result is safe to broadcast: its size is bounded by the number of days or week labels, not by data volume.
    """
    periods = (
        df.select(period_col)
        .distinct()
        .agg(F.sort_array(F.collect_list(period_col)).alias("periods"))
    )
    periods_with_count = periods.withColumn("n_periods", F.size("periods"))
    return periods_with_count.select(
        F.posexplode("periods").alias("position", period_col), "n_periods"
    )


def zero_fill(
    sparse_panel: DataFrame,
    period_col: str,
    series: Sequence[str],
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Densify the panel to one row per series and period. Other columns must be numeric and are 0.0 in new rows.

    Uses the observed periods unless a `calendar` from `build_period_calendar` is given. Each sparse row is
    exploded to fill the gap before the series' next row, so only sparse rows are shuffled, never the dense panel.
    """
    if calendar is None:
        sparse_panel = checkpoint(sparse_panel)
        calendar = build_period_calendar(sparse_panel, period_col)
    position = F.col("position")
    ordered_window = Window.partitionBy(*series).orderBy(position)
    first_slot = F.when(F.lag(position).over(ordered_window).isNull(), 0).otherwise(
        position
    )
    last_slot = (
        F.coalesce(F.lead(position).over(ordered_window), F.col("n_periods")) - 1
    )
    filled_cols = (
        F.when(F.col("slot") == position, F.col(name).cast("double"))
        .otherwise(0.0)
        .alias(name)
        for name in sparse_panel.columns
        if name not in (period_col, *series)
    )
    return (
        sparse_panel.join(F.broadcast(calendar), period_col)
        .drop(period_col)
        .withColumns({"first_slot": first_slot, "last_slot": last_slot})
        .withColumn("slot", F.explode(F.sequence("first_slot", "last_slot")))
        .join(F.broadcast(calendar.select(position.alias("slot"), period_col)), "slot")
        .select(period_col, *series, *filled_cols)
    )


def build_dense_panel(
    events: DataFrame, grain: str, *, time: str, series: Sequence[str], counted: str
) -> DataFrame:
    """Build a zero-filled panel with one count per observed period and observed series."""
    return zero_fill(
        count_events(events, grain, time=time, series=series, counted=counted),
        grain,
        series,
    )


def build_iso_week_panel(
    events: DataFrame, *, time: str, series: Sequence[str], counted: str
) -> DataFrame:
    """Build a zero-filled panel covering every ISO week (Monday to Sunday) from the first event to the last.

    `week_observed` is false where no series has an event, which suggests an outage rather than true zeros.
    """
    sparse_panel = checkpoint(
        count_events(events, "week_start", time=time, series=series, counted=counted)
    )
    day = F.unix_date("week_start")
    mondays = sparse_panel.agg(
        F.sequence(F.min(day), F.max(day), F.lit(7)).alias("days")
    )
    weeks = mondays.select(
        F.explode(F.transform("days", F.date_from_unix_date)).alias("week_start")
    )
    observed_weeks = sparse_panel.select(
        "week_start", F.lit(True).alias("week_observed")
    ).distinct()
    return (
        zero_fill(
            sparse_panel,
            "week_start",
            series,
            build_period_calendar(weeks, "week_start"),
        )
        .join(F.broadcast(observed_weeks), "week_start", "left")
        .select(
            "week_start",
            *series,
            iso_week_label(F.col("week_start")).alias("iso_year_week"),
            "target",
            F.col("week_observed").isNotNull().alias("week_observed"),
        )
    )


def roll_up(sparse_panel: DataFrame, period_col: str, group_col: str) -> DataFrame:
    """Aggregate series by `group_col` into a zero-filled panel, with each group's `n_series`."""
    sparse_panel = checkpoint(sparse_panel)
    totals = sparse_panel.groupBy(period_col, group_col).agg(
        F.sum("target").alias("target")
    )
    sizes = sparse_panel.groupBy(group_col).agg(
        F.count_distinct("series").alias("n_series")
    )
    filled = zero_fill(
        totals.join(sizes, group_col),
        period_col,
        [group_col, "n_series"],
        build_period_calendar(sparse_panel, period_col),
    )
    return filled.select(period_col, group_col, "target", "n_series")


def aggregate_to_grains(daily_panel: DataFrame, grains: Sequence[str]) -> DataFrame:
    """Sum a sparse daily panel into sparse counts by `grain`, `period` (as a string) and `series`."""
    periods = (
        F.struct(
            F.lit(grain).alias("grain"),
            period_of(grain, F.col("date")).cast("string").alias("period"),
        )
        for grain in grains
    )
    by_grain = daily_panel.select(F.inline(F.array(*periods)), "series", "target")
    return by_grain.groupBy("grain", "period", "series").agg(
        F.sum("target").alias("target")
    )


def compute_panel_sizes(daily_panel: DataFrame, grains: Sequence[str]) -> DataFrame:
    """Compute the dense panel size and the number of cells that would be zero-filled, per grain."""
    by_grain = aggregate_to_grains(daily_panel, grains).groupBy("grain")
    grain_stats = by_grain.agg(
        F.count_distinct("series").alias("n_series"),
        F.count_distinct("period").alias("n_periods"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.count("*").alias("observed_cells"),
        F.sum("target").alias("total"),
    )
    requested_grains = daily_panel.sparkSession.range(1).select(
        F.explode(F.lit(list(grains))).alias("grain")
    )
    grid_cells = F.col("n_series") * F.col("n_periods")
    return (
        requested_grains.join(F.broadcast(grain_stats), "grain", "left")
        .fillna(0)
        .select(
            "grain",
            "n_series",
            "n_periods",
            "first_period",
            "last_period",
            grid_cells.alias("grid_cells"),
            "observed_cells",
            (grid_cells - F.col("observed_cells")).alias("filled_cells"),
            "total",
        )
    )
