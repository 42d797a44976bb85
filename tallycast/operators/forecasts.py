"""Select the latest delivered forecasts, assign dates to their steps and join them to actuals."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.periods import step_date, week_label, year_month_label
from tallycast.operators.relational import get_latest_rows
from tallycast.timeline import ForecastDates

# Maps each frequency to two functions: one adds n periods to a date, the other returns a date's period label.
FREQUENCIES: dict[
    str, tuple[Callable[[Column, Column], Column], Callable[[Column], Column]]
] = {
    "D": (F.date_add, lambda day: day.cast("string")),
    "W": (lambda start_date, weeks: F.date_add(start_date, weeks * 7), week_label),
    "M": (F.add_months, year_month_label),
}


def generate_future_periods(
    series: DataFrame, start_date: date, steps: int, frequencies: Sequence[str]
) -> DataFrame:
    """Expand each row of `series` to one row per frequency and step, with the period's start date and label."""

    def build_period_struct(frequency: str) -> Column:
        add_periods, to_label = FREQUENCIES[frequency]
        start = add_periods(F.lit(start_date), F.col("step") - 1)
        return F.struct(
            F.lit(frequency).alias("freq"),
            start.alias("period_start"),
            to_label(start).alias("period"),
        )

    return (
        series.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(steps))))
        .select("*", F.inline(F.array(*map(build_period_struct, frequencies))))
        .select(*series.columns, "freq", "step", "period_start", "period")
    )


def get_latest_forecasts(
    archive: DataFrame,
    quantiles: Sequence[str],
    keys: Sequence[str] = ("model_name", "series"),
) -> DataFrame:
    """Return the given quantile arrays of the latest scored record per key, breaking ties by latest arrival."""
    order_cols = ["scored_at", "forecast_id"]
    forecasts = archive.filter(F.col("series").isNotNull()).select(
        *keys, *order_cols, *(f"quantiles.{name}" for name in quantiles)
    )
    return get_latest_rows(forecasts, keys, order_cols).drop(*order_cols)


def explode_forecast_steps(
    forecasts: DataFrame,
    array_col: str,
    dates: ForecastDates,
    beside: Sequence[str] = (),
) -> DataFrame:
    """Explode `array_col` into one row per element, with its `step`, `week_of` and `year_week`.

    Elements are zipped with `dates`, truncating to the shorter of the two. Each array column in `beside` is
    replaced by its element at the same step, or by null if the array is too short.
    """
    other_cols = [name for name in forecasts.columns if name != array_col]
    return (
        forecasts.select(
            *other_cols,
            F.posexplode(F.slice(array_col, 1, dates.steps)).alias("step", array_col),
        )
        .withColumns({name: F.get(name, F.col("step")) for name in beside})
        .withColumn("step", F.col("step") + 1)
        .withColumn("week_of", step_date(dates.first, F.col("step")))
        .withColumn("year_week", week_label(F.col("week_of")))
    )


def join_predictions(
    actuals: DataFrame, medians: DataFrame, dates: ForecastDates
) -> DataFrame:
    """Add `predicted` and `week_of` to every row of `actuals` from the `median` arrays of its series.

    Unmatched rows get nulls, and a row that matches two forecasts is duplicated. Most rows fall outside
    the forecast weeks and bypass the join.
    """
    predictions = explode_forecast_steps(
        medians.select("series", "median"), "median", dates
    ).select("year_week", "series", F.col("median").alias("predicted"), "week_of")
    can_match = F.coalesce(
        F.col("year_week").isin(dates.labels) & F.col("series").isNotNull(),
        F.lit(False),
    )
    # Force a sort-merge join: Spark underestimates the exploded row count and would broadcast too readily.
    joined = actuals.filter(can_match).join(
        predictions.hint("merge"), ["year_week", "series"], "left"
    )
    combined = joined.unionByName(actuals.filter(~can_match), allowMissingColumns=True)
    return combined.select(*actuals.columns, "predicted", "week_of")
