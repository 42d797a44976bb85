"""Data quality checks for panels, series records and published forecasts."""

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.arrays import count_where
from tallycast.functions.numbers import is_finite, parse_count
from tallycast.functions.periods import (
    is_week_label,
    iso_year,
    label_days,
    week_label_to_key,
    period_key,
    period_label,
    week_label,
)
from tallycast.operators.panel import build_period_calendar
from tallycast.operators.records import pair_channels
from tallycast.timeline import QUANTILES, Timeline

FORECAST_CHECKS = ("wrong_lengths", "bad_values", "negative_values", "crossed_steps")


def load_delay_days() -> Column:
    """Return the number of calendar days between an offense's report date and its load date."""
    return F.datediff(F.to_date("loaded_at"), F.to_date("reported_date"))


def profile_load_quality(
    offenses: DataFrame, categories: DataFrame, late_days: int = 7
) -> DataFrame:
    """Count nulls, unknown categories, duplicate IDs and late-arriving rows per load month."""
    offense_id = F.col("offense_id")
    reported_date = F.col("reported_date")
    category = F.col("offense_category_id")
    conditions = {
        "n_rows": F.lit(True),
        "null_ids": offense_id.isNull(),
        "null_dates": reported_date.isNull(),
        "null_categories": category.isNull(),
        "countable_rows": offense_id.isNotNull()
        & reported_date.isNotNull()
        & category.isNotNull(),
        "late_rows": load_delay_days() > late_days,
    }
    load_month = period_key("year_month", F.col("loaded_at")).alias("load_month")
    by_category = (
        offenses.groupBy(load_month, category)
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
        .join(
            categories.select(category, F.lit(True).alias("listed")),
            "offense_category_id",
            "left",
        )
        .withColumn(
            "unlisted_categories",
            F.when(category.isNotNull() & F.isnull("listed"), F.col("n_rows")),
        )
    )
    first_loads = (
        offenses.filter(offense_id.isNotNull())
        .groupBy(offense_id)
        .agg(F.min("loaded_at").alias("loaded_at"))
    )
    new_ids = first_loads.groupBy(load_month).agg(F.count("*").alias("new_ids"))
    totals = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in (*conditions, "unlisted_categories", "new_ids")
    )
    return (
        by_category.unionByName(new_ids, allowMissingColumns=True)
        .groupBy("load_month")
        .agg(*totals)
        .select(
            period_label("year_month", F.col("load_month")).alias("load_month"),
            "n_rows",
            "null_ids",
            "null_dates",
            "null_categories",
            "countable_rows",
            "unlisted_categories",
            (F.col("n_rows") - F.col("null_ids") - F.col("new_ids")).alias(
                "repeated_ids"
            ),
            "late_rows",
        )
    )


def compute_completeness(offenses: DataFrame, timeline: Timeline) -> DataFrame:
    """Count offenses per series and week: in total, loaded within 1, 7 and 28 days, and loaded before the cutoff."""
    load_conditions = {
        "target": F.lit(True),
        "within_1_day": load_delay_days() <= 1,
        "within_7_days": load_delay_days() <= 7,
        "within_28_days": load_delay_days() <= 28,
        "known_at_cutoff": F.to_date("loaded_at") < F.lit(timeline.dates.first),
    }
    week = period_key("year_week", F.col("reported_date")).alias("year_week")
    return (
        offenses.dropna(subset=["reported_date", "offense_category_id"])
        .groupBy(week, F.col("offense_category_id").alias("series"))
        .agg(
            *(
                F.count(F.when(cond, F.col("offense_id"))).alias(name)
                for name, cond in load_conditions.items()
            )
        )
        .withColumn("year_week", period_label("year_week", F.col("year_week")))
    )


def audit_week_labels(events: DataFrame, time_col: str) -> DataFrame:
    """Report each observed week label's date coverage and count its events whose ISO and calendar years differ."""
    day = F.col("date")
    daily_counts = (
        events.filter(F.col(time_col).isNotNull())
        .groupBy(F.to_date(time_col).alias("date"))
        .count()
    )
    label_stats = daily_counts.groupBy(week_label(day).alias("year_week")).agg(
        F.sum("count").alias("n_rows"),
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
        F.sum(F.when(iso_year(day) != F.year(day), F.col("count")).otherwise(0)).alias(
            "misplaced_rows"
        ),
    )
    week_starts = F.array_distinct(F.transform("days", lambda d: F.trunc(d, "week")))
    return (
        label_stats.withColumn("days", label_days(F.col("year_week")))
        .select(
            *label_stats.columns,
            F.size("days").alias("calendar_days"),
            F.size(week_starts).alias("calendar_weeks"),
        )
        .withColumn(
            "is_regular", (F.col("calendar_days") == 7) & (F.col("calendar_weeks") == 1)
        )
    )


def validate_panel(panel: DataFrame) -> DataFrame:
    """Count invalid labels and values, and duplicate, conflicting and missing weeks for each series in a panel."""
    week, count = F.col("week"), F.col("count")
    parsed = panel.select(
        "series",
        F.when(
            is_week_label(F.col("year_week")), week_label_to_key(F.col("year_week"))
        ).alias("week"),
        parse_count(F.col("target")).alias("count"),
    )
    by_week = (
        parsed.filter(F.col("series").isNotNull())
        .groupBy("series", week)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(count.isNull()).alias("bad_targets"),
            (F.min(count) < F.max(count)).alias("conflicts"),
        )
    )
    by_series = by_week.groupBy("series").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(F.when(week.isNull(), F.col("n_rows")).otherwise(0)).alias("bad_labels"),
        F.sum("bad_targets").alias("bad_targets"),
        period_label("year_week", F.min(week)).alias("first_week"),
        period_label("year_week", F.max(week)).alias("last_week"),
        F.count(F.when(F.col("n_rows") > 1, week)).alias("repeated_weeks"),
        F.count(F.when(F.col("conflicts"), week)).alias("conflicting_weeks"),
        F.count(week).alias("n_weeks"),
    )
    valid_label_rows = panel.filter(is_week_label(F.col("year_week")))
    calendar = F.broadcast(
        build_period_calendar(valid_label_rows, "year_week").select(
            "year_week", "position"
        )
    )
    missing_weeks = F.zeroifnull(
        F.col("last_position") - F.col("first_position") + 1 - F.col("n_weeks")
    )
    max_error_count = F.greatest(
        "bad_labels",
        "bad_targets",
        "repeated_weeks",
        "conflicting_weeks",
        "missing_weeks",
    )
    return (
        by_series.join(
            calendar.toDF("first_week", "first_position"), "first_week", "left"
        )
        .join(calendar.toDF("last_week", "last_position"), "last_week", "left")
        .select(
            *by_series.drop("n_weeks").columns, missing_weeks.alias("missing_weeks")
        )
        .withColumn("is_clean", max_error_count == 0)
    )


def check_channels(records: DataFrame, timeline: Timeline) -> DataFrame:
    """Check that each series' train record is a prefix of its test record and that both are long enough to use."""

    def get_target(channel: str) -> Column:
        return F.when(
            F.col(channel).isNotNull(), F.coalesce(f"{channel}.target", F.array())
        )

    train = get_target("train")
    test = get_target("test")
    train_length = F.array_size(train)
    test_length = F.array_size(test)
    max_context = train_length - timeline.horizon
    checks = pair_channels(records).select(
        "series",
        "train_rows",
        "test_rows",
        train_length.alias("train_length"),
        test_length.alias("test_length"),
        (F.col("train.start") == F.col("test.start")).alias("same_start"),
        (F.slice(test, 1, train_length) == train).alias("is_prefix"),
        max_context.alias("max_context"),
        (max_context >= timeline.context).alias("fits_context"),
        (test_length - train_length >= timeline.horizon).alias("has_holdout"),
    )
    return checks.fillna(False)


def validate_forecasts(forecasts: DataFrame, horizon: int) -> DataFrame:
    """Add validation error counts to each forecast, and `is_valid` (non-null series and no errors)."""
    arrays = [F.coalesce(F.col("quantiles")[name], F.array()) for name in QUANTILES]
    all_values = F.concat(*arrays)

    def is_crossing(lower: Column, upper: Column) -> Column:
        return (lower > upper) & is_finite(lower) & is_finite(upper)

    def array_or(left_flags: Column, right_flags: Column) -> Column:
        return F.zip_with(left_flags, right_flags, lambda x, y: x | y)

    crossings = reduce(
        array_or,
        (
            F.zip_with(lower, upper, is_crossing)
            for lower, upper in combinations(arrays, 2)
        ),
    )
    negative_count = count_where(
        all_values, lambda value: (value < 0) & is_finite(value)
    )
    checked = forecasts.withColumns(
        {
            "wrong_lengths": count_where(
                F.array(*map(F.size, arrays)), lambda size: size != horizon
            ),
            "bad_values": F.size(all_values) - count_where(all_values, is_finite),
            "negative_values": F.when(
                F.array_min(all_values) < 0, negative_count
            ).otherwise(0),
            "crossed_steps": count_where(crossings, lambda is_crossed: is_crossed),
        }
    )
    return checked.withColumn(
        "is_valid", F.col("series").isNotNull() & (F.greatest(*FORECAST_CHECKS) == 0)
    )


def with_superseded_flag(forecasts: DataFrame) -> DataFrame:
    """Add `is_superseded`, which is true if a newer forecast exists for the same model and series.

    The join key is the unique `forecast_id` rather than `series`, which may be skewed.
    """
    latest_id = F.max(F.struct("scored_at", "forecast_id")).forecast_id.alias(
        "forecast_id"
    )
    latest = (
        forecasts.groupBy("model_name", "series")
        .agg(latest_id)
        .select("forecast_id", F.lit(True).alias("current"))
    )
    is_superseded = F.col("series").isNotNull() & F.col("current").isNull()
    return (
        forecasts.join(latest, "forecast_id", "left")
        .withColumn("is_superseded", is_superseded)
        .drop("current")
    )
