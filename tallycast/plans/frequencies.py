"""Daily and monthly forecasting, with tuning, scoring and output dates based on each frequency's calendar."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.functions.periods import period_of
from tallycast.models.registry import load_model
from tallycast.models.shared import score_records, usable_context
from tallycast.operators.forecasts import FREQUENCIES
from tallycast.plans.tuning import BEST_MODEL, Search, tune_from_files
from tallycast.sources.forecast_json import store_forecasts
from tallycast.sources.panel_csv import store_panel
from tallycast.sources.record_json import check_frequency, read_records, store_channels
from tallycast.timeline import QUANTILES, Timeline
from tallycast.workspace import materialize


def forecast_at_frequency(
    events: DataFrame,
    output: str,
    timeline: Timeline,
    search: Search = Search(),
    *,
    time: str,
    counted: str,
) -> DataFrame:
    """Forecast event counts, returning the actual count and quantiles per `series` and day or month of the horizon.

    Periods with no events in any series are treated as missing rather than zero. Writes the `train` and `test`
    records, the search output to `tuning`, the reloaded best model's `forecasts`, and the `results` as CSV.
    """
    spark = events.sparkSession
    train_path = f"{output}/train"
    test_path = f"{output}/test"
    records = store_channels(_build_channels(events, timeline, time, counted), output)
    tune_from_files(spark, train_path, test_path, f"{output}/tuning", search, timeline)
    model = load_model(spark, f"{output}/tuning/models", BEST_MODEL)

    check_frequency(spark, train_path, model.frequency)
    context = usable_context(F.col("target"), model.context).alias("target")
    contexts = read_records(spark, train_path).select(
        "series", F.size("target").alias("length"), context
    )
    forecasts = store_forecasts(score_records(contexts, model), f"{output}/forecasts")

    joined = forecasts.join(records.filter(F.col("channel") == "test"), "series")
    joined = joined.withColumn(
        "target", F.slice("target", F.col("length") + 1, timeline.horizon)
    )
    steps = joined.select(
        "freq",
        "series",
        F.posexplode(F.arrays_zip("target", *QUANTILES)).alias("step", "values"),
    )
    add_periods, _ = FREQUENCIES[timeline.frequency]
    period_start = add_periods(F.lit(timeline.dates.first), F.col("step")).alias(
        "period_start"
    )
    return store_panel(
        steps.select("freq", "series", period_start, "values.*"), f"{output}/results"
    )


def _build_channels(
    events: DataFrame, timeline: Timeline, time_col: str, count_col: str
) -> DataFrame:
    """Build train and test records. Periods are offsets from the cutoff, and all records start at the earliest one."""
    day = F.to_date(time_col)
    cutoff = F.lit(timeline.dates.first)
    period = F.col("period")
    offsets = {
        "D": F.datediff(day, cutoff),
        "M": F.months_between(F.trunc(day, "month"), cutoff).cast("int"),
    }
    if timeline.frequency not in offsets:
        raise ValueError("this job forecasts days or months")
    indexed = events.select(
        "series",
        offsets[timeline.frequency].alias("period"),
        F.col(count_col).alias("counted"),
    )
    counts = indexed.dropna(subset=["series", "period"]).groupBy("series", period)
    counts = materialize(counts.agg(F.count("counted").cast("double").alias("target")))
    histories = counts.groupBy("series").agg(
        F.collect_list(F.struct(period, "target")).alias("cells")
    )
    histories = histories.filter(F.array_min("cells.period") < 0)
    histories = histories.withColumn(
        "observed", counts.agg(F.collect_set(period)).scalar()
    )

    earliest = F.array_min("observed")
    zero_periods = F.array_except("observed", "cells.period")
    missing_periods = F.array_except(
        F.sequence(earliest, F.greatest(F.array_max("observed"), F.lit(-1))), "observed"
    )
    zeros = F.array_repeat(F.lit(0.0), F.size(zero_periods))
    gaps = F.arrays_zip(
        F.concat(zero_periods, missing_periods).alias("period"), zeros.alias("target")
    )
    add_periods, _ = FREQUENCIES[timeline.frequency]
    channels = F.create_map(
        F.lit("train"), F.slice("whole", 1, -earliest), F.lit("test"), F.col("whole")
    )
    return histories.withColumn(
        "whole", F.sort_array(F.concat("cells", gaps)).target
    ).select(
        "series",
        F.lit(timeline.frequency).alias("freq"),
        period_of(timeline.grain, add_periods(cutoff, earliest))
        .cast("string")
        .alias("start"),
        F.explode(channels).alias("channel", "target"),
    )
