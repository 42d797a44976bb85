"""Exploratory statistics for modelling: dispersion, seasonality, level shifts, noise by grain and event lift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallycast.functions.numbers import percentiles
from tallycast.functions.periods import label_week, label_year, period_key, period_label
from tallycast.operators.cells import SKETCH_BITS
from tallycast.operators.features import explode_event_days
from tallycast.operators.panel import aggregate_to_grains
from tallycast.operators.relational import broadcast_cross_join
from tallycast.timeline import WEEKS_PER_YEAR
from tallycast.workspace import checkpoint


def compute_moments(cells: DataFrame) -> DataFrame:
    """Compute the mean, sample variance and `dispersion` per series. Poisson counts have a dispersion near 0."""
    mean, variance = F.col("mean"), F.col("variance")
    return (
        cells.groupBy("series")
        .agg(
            F.count("*").alias("n_weeks"),
            F.count_if(F.col("target") == 0).alias("zero_weeks"),
            F.avg("target").alias("mean"),
            F.var_samp("target").alias("variance"),
        )
        .withColumn("dispersion", F.try_divide(variance - mean, mean * mean))
    )


def filter_full_weeks(cells: DataFrame) -> DataFrame:
    """Add the week number as `week` and keep weeks 1 to 52. Week 53 is a partial week at year end."""
    return cells.withColumn("week", label_week(F.col("year_week"))).filter(
        F.col("week").between(1, WEEKS_PER_YEAR)
    )


def compute_seasonal_profile(cells: DataFrame) -> DataFrame:
    """Compute the mean count and its ratio to the series mean, per series and week of the year."""
    weekly_totals = (
        filter_full_weeks(cells)
        .groupBy("series", "week")
        .agg(F.count("*").alias("n_years"), F.sum("target").alias("total"))
    )
    series_window = Window.partitionBy("series")
    mean = F.col("total") / F.col("n_years")
    series_mean = F.sum("total").over(series_window) / F.sum("n_years").over(
        series_window
    )
    return weekly_totals.select(
        "series",
        "week",
        "n_years",
        mean.alias("mean_target"),
        F.try_divide(mean, series_mean).alias("seasonal_index"),
    )


def compute_year_over_year(cells: DataFrame) -> DataFrame:
    """Compare each series' yearly total with the previous year's, using only the weeks present in both."""
    lag_window = Window.partitionBy("series").orderBy("week", "year")
    prev_week, prev_year, prev_target = (
        F.lag(name).over(lag_window) for name in ("week", "year", "target")
    )
    return (
        filter_full_weeks(cells)
        .withColumn("year", label_year(F.col("year_week")))
        .withColumn(
            "previous",
            F.when(
                (prev_week == F.col("week")) & (prev_year == F.col("year") - 1),
                prev_target,
            ),
        )
        .filter(F.col("previous").isNotNull())
        .groupBy("series", "year")
        .agg(
            F.count("*").alias("n_weeks"),
            F.sum("target").alias("total"),
            F.sum("previous").alias("previous_total"),
        )
        .withColumn(
            "change",
            F.try_divide(F.col("total") - F.col("previous_total"), "previous_total"),
        )
    )


def detect_level_shifts(cells: DataFrame, min_segment_size: int = 13) -> DataFrame:
    """Find the single change point per series that gives the largest reduction in squared error (`gain`).

    With k of n cells before the split, the gain is contrast**2 / (n k (n - k)), where `contrast` is an
    integer. Near-optimal splits are shortlisted in floating point and then ranked with integer arithmetic,
    so ties go to the earliest split regardless of rounding error.
    """
    ordered_window = Window.partitionBy("series").orderBy("year_week")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count = F.col("target").cast("bigint")
    n = F.col("n")
    k = F.col("k")
    sum_before = F.col("before")
    total = F.col("total")
    splits = cells.select(
        "series",
        "year_week",
        (F.row_number().over(ordered_window) - 1).alias("k"),
        (
            F.sum(count).over(ordered_window.rowsBetween(Window.unboundedPreceding, 0))
            - count
        ).alias("before"),
        F.count("*").over(full_window).alias("n"),
        F.sum(count).over(full_window).alias("total"),
    ).filter(F.least(k, n - k) >= min_segment_size)

    contrast = n * sum_before - k * total
    size_product = k * (n - k)
    candidates = (
        splits.withColumn("gain", F.pow(contrast, 2) / size_product / n)
        .withColumn("best_gain", F.max("gain").over(Window.partitionBy("series")))
        .filter(F.col("gain") >= F.col("best_gain") * (1 - 1e-12))
    )
    contrast_sq = contrast.cast("decimal(19, 0)") * contrast.cast("decimal(19, 0)")
    remainder = contrast_sq % size_product
    sort_key = F.struct(
        (contrast_sq - remainder) / size_product,
        remainder.cast("double") / size_product,
        -k,
    )
    shift = F.struct(
        F.col("year_week").alias("shift_week"),
        (sum_before / k).alias("mean_before"),
        ((total - sum_before) / (n - k)).alias("mean_after"),
        "gain",
    )
    return (
        candidates.groupBy("series")
        .agg(F.max_by(shift, sort_key).alias("shift"))
        .select("series", "shift.*")
    )


def compute_weekly_quantiles(
    cells: DataFrame,
    percents: Sequence[int] = (10, 50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate percentiles of each week's counts across all series, using mergeable summaries."""
    return cells.groupBy("year_week").agg(
        F.count("*").alias("n_series"),
        F.max("target").alias("max_target"),
        *percentiles(F.col("target"), percents, rank_error),
    )


def compute_noise_by_grain(daily_panel: DataFrame, grains: Sequence[str]) -> DataFrame:
    """Compute the mean, share of zeros and coefficient of variation per grain and series of a sparse daily panel.

    Zero-filled rows would not affect the sums, so the dense panel is never built.
    """
    sparse_panel = checkpoint(aggregate_to_grains(daily_panel, grains))
    period_counts = sparse_panel.groupBy("grain").agg(
        F.count_distinct("period").alias("n_periods")
    )
    count = F.col("target").cast("decimal(18, 0)")
    sums = sparse_panel.groupBy("grain", "series").agg(
        F.sum(count).alias("total"),
        F.sum(count * count).alias("squares"),
        F.count_if(count > 0).alias("n_positive"),
    )
    n, total = F.col("n_periods"), F.col("total")
    mean = total.cast("double") / n
    variance = F.try_divide(
        (n * F.col("squares") - total * total).cast("double"), n * (n - 1)
    )
    return sums.join(F.broadcast(period_counts), "grain").select(
        "grain",
        "series",
        n,
        mean.alias("mean"),
        ((n - F.col("n_positive")) / n).alias("zero_share"),
        F.try_divide(F.sqrt(variance), mean).alias("variation"),
    )


def compute_event_lift(
    daily_panel: DataFrame, scheduled_events: DataFrame
) -> DataFrame:
    """Compare the mean on event days with the mean on event-free days, per series and kind, in a sparse daily panel."""
    daily_panel = checkpoint(daily_panel)
    event_days = explode_event_days(scheduled_events).withColumn(
        "is_plain", F.lit(False)
    )
    days = checkpoint(
        daily_panel.select("date")
        .distinct()
        .join(event_days, "date", "left")
        .fillna({"is_plain": True})
    )
    days_per_kind = (
        days.filter(F.col("kind").isNotNull())
        .groupBy("kind")
        .agg(F.count("*").alias("event_days"))
    )
    counts = daily_panel.join(days, "date")
    baseline = counts.groupBy("series").agg(
        F.sum(F.when(F.col("is_plain"), F.col("target"))).alias("plain_total")
    )
    event_totals = counts.groupBy("series", "kind").agg(
        F.sum("target").alias("event_total")
    )
    return (
        broadcast_cross_join(baseline, days_per_kind)
        .join(event_totals, ["series", "kind"], "left")
        .withColumn("plain_days", days.agg(F.count_if("is_plain")).scalar())
        .select(
            "series",
            "kind",
            "event_days",
            (F.zeroifnull("event_total") / F.col("event_days")).alias("event_mean"),
            "plain_days",
            F.try_divide(F.zeroifnull("plain_total"), "plain_days").alias("plain_mean"),
        )
        .withColumn("lift", F.try_divide("event_mean", "plain_mean"))
    )


def build_weekly_sketches(
    events: DataFrame, *, time: str, series: str, counted: str
) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of the `counted` column per series and week."""
    return (
        events.filter(
            F.col(time).isNotNull()
            & F.col(series).isNotNull()
            & F.col(counted).isNotNull()
        )
        .groupBy(
            period_key("year_week", F.col(time)).alias("year_week"),
            F.col(series).alias("series"),
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(counted, SKETCH_BITS).alias("sketch"),
        )
        .withColumn("year_week", period_label("year_week", F.col("year_week")))
    )


def estimate_distinct_by_grain(sketches: DataFrame, output_col: str) -> DataFrame:
    """Estimate weekly, yearly and overall distinct counts per series, using only the weekly sketches."""
    week = F.col("year_week")
    periods = F.create_map(
        F.lit("year"), F.substring(week, 1, 4), F.lit("all"), F.lit("all")
    )
    merged = (
        sketches.select(
            "series", F.explode(periods).alias("grain", "period"), "n_rows", "sketch"
        )
        .groupBy("series", "grain", "period")
        .agg(F.sum("n_rows").alias("n_rows"), F.hll_union_agg("sketch").alias("sketch"))
    )
    weekly = sketches.select(
        "series",
        F.lit("year_week").alias("grain"),
        week.alias("period"),
        "n_rows",
        "sketch",
    )
    return (
        weekly.unionByName(merged)
        .withColumn(output_col, F.hll_sketch_estimate("sketch"))
        .drop("sketch")
    )
