"""Model features: category groups, ordinal encoding, calendar arrays and scheduled-event indicators."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.arrays import array_literal
from tallycast.functions.periods import label_week, label_year, week_label, week_month
from tallycast.operators.relational import rank_rows
from tallycast.timeline import Timeline

UNASSIGNED = "unassigned"

# The kinds of scheduled event that get a dedicated feature, in feature order.
EVENT_KINDS = ("holiday", "political")


def with_category_group(
    df: DataFrame, categories: DataFrame, category: str = "offense_category_id"
) -> DataFrame:
    """Add `category_group` by joining on the `category` column. Unmatched rows and null groups get `unassigned`."""
    group_lookup = categories.select(
        F.col("offense_category_id").alias(category), "category_group"
    )
    return df.join(group_lookup, category, "left").fillna(
        {"category_group": UNASSIGNED}
    )


def build_code_tables(
    df: DataFrame, feature_cols: Sequence[str]
) -> dict[str, DataFrame]:
    """Build a lookup table of `value` (as a string) and `code` for each given string or integer column.

    A code is the value's zero-based rank among the column's distinct values; integers are ranked numerically.
    """
    dtypes = dict(df.dtypes)

    def build_feature_struct(name: str) -> Column:
        number = (F.lit(None) if dtypes[name] == "string" else F.col(name)).cast(
            "bigint"
        )
        return F.struct(
            F.lit(name).alias("feature"),
            number.alias("number"),
            F.col(name).cast("string").alias("value"),
        )

    distinct_values = df.select(
        F.inline(F.array(*map(build_feature_struct, feature_cols)))
    ).distinct()
    ranked = rank_rows(distinct_values, order=["number", "value"], within=["feature"])
    code = F.col("rank").alias("code")
    return {
        name: ranked.filter(F.col("feature") == name).select("value", code)
        for name in feature_cols
    }


def with_codes(df: DataFrame, code_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Add `NAME_code` for each feature from its code table. Unmatched values get null.

    Store each table separately so that Spark can detect and broadcast small tables with only a few hot keys.
    """
    for name, table in code_tables.items():
        lookup = table.withColumnRenamed("code", f"{name}_code")
        df = (
            df.withColumn("value", F.col(name).cast("string"))
            .join(lookup, "value", "left")
            .drop("value")
        )
    return df


def explode_event_days(scheduled_events: DataFrame) -> DataFrame:
    """Explode event date ranges into distinct `date` and `kind` rows, skipping undated events and reversed ranges."""
    start = F.unix_date("first_date")
    end = F.unix_date(F.coalesce("last_date", "first_date"))
    days = scheduled_events.filter(start <= end).select(
        F.explode(F.sequence(start, end)).alias("day"), "kind"
    )
    return days.select(F.date_from_unix_date("day").alias("date"), "kind").distinct()


def count_event_days_by_week(scheduled_events: DataFrame) -> DataFrame:
    """Count the days covered by each of the `EVENT_KINDS`, for every week that has an event of any kind."""
    day_counts = (
        F.count_if(F.col("kind") == kind).alias(f"{kind}_days") for kind in EVENT_KINDS
    )
    return (
        explode_event_days(scheduled_events)
        .groupBy(week_label(F.col("date")).alias("year_week"))
        .agg(*day_counts)
    )


def with_event_flags(cells: DataFrame, scheduled_events: DataFrame) -> DataFrame:
    """Add `is_KIND` for each of the `EVENT_KINDS` and `is_any_event`: 1 if such an event overlaps the week, else 0."""
    flags = {
        f"is_{kind}": (F.col(f"{kind}_days") > 0).cast("int") for kind in EVENT_KINDS
    }
    flags["is_any_event"] = F.lit(1)
    # Safe to broadcast: at most one row per week label.
    week_flags = F.broadcast(
        count_event_days_by_week(scheduled_events)
        .withColumns(flags)
        .select("year_week", *flags)
    )
    return (
        cells.join(week_flags, "year_week", "left")
        .select(*cells.columns, *flags)
        .fillna(0, list(flags))
    )


def build_calendar_feature_records(
    histories: DataFrame, timeline: Timeline
) -> DataFrame:
    """Build training records with `month_list` and `year_list` extended through the forecast horizon."""
    weeks = F.concat("cells.year_week", array_literal(timeline.weeks, "array<string>"))
    return histories.withColumn("year_list", F.transform(weeks, label_year)).select(
        "series",
        F.get("cells", 0).year_week.alias("start"),
        F.col("cells.target").alias("target"),
        F.zip_with("year_list", F.transform(weeks, label_week), week_month).alias(
            "month_list"
        ),
        "year_list",
    )
