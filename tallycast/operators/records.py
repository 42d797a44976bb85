"""Operators that pack panel cells into sorted per-series arrays, and merge, slice and explode those arrays."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.functions.arrays import bind, count_non_null, tail
from tallycast.functions.periods import (
    label_week,
    label_year,
    labels_of_year,
    week_month,
)
from tallycast.timeline import label_of

# Supported year range for a record's start week.
FIRST_YEAR, LAST_YEAR = 1900, 2099

HISTORY_SCHEMA = "series string, cells array<struct<year_week: string, target: double>>"


def pack_histories(cells: DataFrame) -> DataFrame:
    """Group by series and collect all other columns into a `cells` array, sorted by ascending week."""
    value_cols = (name for name in cells.columns if name not in ("series", "year_week"))
    return cells.groupBy("series").agg(
        F.sort_array(F.collect_list(F.struct("year_week", *value_cols))).alias("cells")
    )


def merge_histories(histories: DataFrame) -> DataFrame:
    """Merge each series' stored and new histories, keeping the higher count for duplicate weeks."""

    def deduplicate_weeks(cells: Column) -> Column:
        return F.filter(
            cells,
            lambda cell, index: ~cell.year_week.eqNullSafe(
                F.get(cells, index + 1).year_week
            ),
        )

    sorted_cells = F.sort_array(F.flatten(F.collect_list("cells")))
    return histories.groupBy("series").agg(
        bind(sorted_cells, deduplicate_weeks).alias("cells")
    )


def align_histories(histories: DataFrame) -> DataFrame:
    """Align each `target`, within its own date range, to the weeks observed in any series, filling gaps with null."""
    weeks = histories.select(F.explode("cells.year_week").alias("year_week")).distinct()
    calendar = weeks.agg(F.sort_array(F.collect_list("year_week"))).scalar()
    first, last = (
        F.array_position("calendar", F.col(bound)).cast("int")
        for bound in ("start", "last_week")
    )
    gaps = F.transform(
        F.array_except(F.slice("calendar", first, last - first + 1), "cells.year_week"),
        lambda week: F.struct(
            week.alias("year_week"), F.lit(None).cast("double").alias("target")
        ),
    )
    cells = F.when(F.size("cells") > last - first, F.col("cells")).otherwise(
        F.sort_array(F.concat("cells", gaps))
    )
    with_calendar = with_span(histories).withColumn("calendar", calendar)
    return with_calendar.select(
        "series", "start", "last_week", cells.target.alias("target")
    )


def with_span(histories: DataFrame) -> DataFrame:
    """Add `start` and `last_week`, the first and last week of each history."""
    return histories.withColumns(
        {
            "start": F.array_min("cells.year_week"),
            "last_week": F.array_max("cells.year_week"),
        }
    )


def split_channels(histories: DataFrame, cutoff: str) -> DataFrame:
    """Split each history into a `train` row (weeks before the cutoff) and a `test` row (the full history).

    Both rows share the series' `start`. A series that starts at or after the cutoff has no `train` row.
    """
    before_cutoff = F.filter("cells", lambda cell: cell.year_week < cutoff)
    channels = F.create_map(
        F.lit("train"), before_cutoff, F.lit("test"), F.col("cells")
    )
    passthrough_cols = (name for name in histories.columns if name != "cells")
    return (
        histories.select(
            *passthrough_cols, F.explode(channels).alias("channel", "cells")
        )
        .filter(F.size("cells") > 0)
        .withColumn("start", F.get("cells", 0).year_week)
    )


def get_latest_records(records: DataFrame, channel: str) -> DataFrame:
    """Return `series`, `start` and `target` from the latest record for each series in `channel`."""
    channel_records = records.filter(
        (F.col("channel") == channel) & F.col("series").isNotNull()
    )
    latest = F.max_by(F.struct("start", "target"), "record_id")
    return (
        channel_records.groupBy("series")
        .agg(latest.alias("record"))
        .select("series", "record.*")
    )


def pair_channels(records: DataFrame) -> DataFrame:
    """Return each series' latest `train` and `test` records (null if absent) and its row count per channel."""
    channel_records = records.filter(
        F.col("channel").isin("train", "test") & F.col("series").isNotNull()
    )
    agg_exprs = []
    for channel in ("train", "test"):
        record_id = F.when(F.col("channel") == channel, F.col("record_id"))
        agg_exprs.append(
            F.max_by(F.struct("start", "target"), record_id).alias(channel)
        )
        agg_exprs.append(F.count(record_id).alias(f"{channel}_rows"))
    return channel_records.groupBy("series").agg(*agg_exprs)


def with_holdout(records: DataFrame, horizon: int) -> DataFrame:
    """Return each series' latest train record, with the next `horizon` test values as `actual`."""
    train, test = (
        F.coalesce(f"{channel}.target", F.array()) for channel in ("train", "test")
    )
    actual = F.slice(test, F.size(train) + 1, horizon)
    paired = pair_channels(records).filter(F.col("train").isNotNull())
    return paired.select(
        "series", "train.start", train.alias("target"), actual.alias("actual")
    )


def extract_context_windows(records: DataFrame, context: int) -> DataFrame:
    """Return the last `context` values of each record, with their start position and null count."""
    windowed = records.withColumns(
        {"train_length": F.size("target"), "context": tail(F.col("target"), context)}
    )
    return windowed.select(
        "series",
        "train_length",
        (F.col("train_length") - F.size("context")).alias("first_position"),
        "context",
        (F.size("context") - count_non_null(F.col("context"))).alias("n_missing"),
    )


def build_week_calendar(spark: SparkSession) -> DataFrame:
    """Build a calendar of week labels from `FIRST_YEAR` through `LAST_YEAR`, indexed by `place` (about 10,500 rows)."""
    labels = F.flatten(
        F.transform(F.sequence(F.lit(FIRST_YEAR), F.lit(LAST_YEAR)), labels_of_year)
    )
    return spark.range(1, numPartitions=1).select(
        F.posexplode(labels).alias("place", "year_week")
    )


def align_to_whole_weeks(records: DataFrame, end_sunday: date) -> DataFrame:
    """Align each `target` to whole weeks ending on `end_sunday`, or set it to null if `start` is not a week label.

    Records that end earlier are padded with nulls. Values for January days labelled week 53 are dropped, because
    those days are only a partial week and sort a year out of order.
    """
    calendar = build_week_calendar(records.sparkSession)
    label = F.col("year_week")
    is_partial_week = (label_week(label) == 53) & (
        week_month(label_year(label), label_week(label)) == 1
    )
    partial_weeks = (
        calendar.filter(is_partial_week).agg(F.collect_list("place")).scalar()
    )
    last_index = (
        calendar.filter(label == label_of(end_sunday - timedelta(days=3)))
        .select("place")
        .scalar()
    )
    indexed = records.join(
        F.broadcast(calendar.toDF("first_place", "start")), "start", "left"
    )
    indexed = indexed.withColumns(
        {"fragments": partial_weeks, "n_weeks": last_index - F.col("first_place") + 1}
    )

    n_weeks = F.col("n_weeks")
    first_index = F.col("first_place")
    padded = F.concat(
        "target", F.array_repeat(F.lit(None).cast("double"), n_weeks - F.size("target"))
    )
    truncated = F.slice(padded, 1, F.greatest(n_weeks, F.lit(0)))
    whole_weeks = F.filter(
        truncated,
        lambda _, position: ~F.array_contains("fragments", first_index + position),
    )
    return indexed.withColumn("target", whole_weeks).select(*records.columns)


def unpack_records(records: DataFrame) -> DataFrame:
    """Explode `target` into one row per element, with its `position` and the `year_week` at that offset from `start`.

    `year_week` is null if `start` is not a valid week label. All other columns are preserved.
    """
    calendar = F.broadcast(build_week_calendar(records.sparkSession))
    passthrough_cols = [name for name in records.columns if name != "target"]
    return (
        records.join(calendar.toDF("first_place", "start"), "start", "left")
        .select(
            *passthrough_cols,
            "first_place",
            F.posexplode("target").alias("position", "target"),
        )
        .withColumn("place", F.col("first_place") + F.col("position"))
        .join(calendar, "place", "left")
        .select(*passthrough_cols, "position", "year_week", "target")
    )
