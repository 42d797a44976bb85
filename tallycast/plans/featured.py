"""Train and score a shared model with category and scheduled-event features from record files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.functions.arrays import bind, mean_non_null
from tallycast.models.lifts import LIFT_SCHEMA, fit_lifts, remove_event_effects
from tallycast.models.registry import load_model, model_folder, save_model
from tallycast.models.shared import score_records, usable_context
from tallycast.operators.features import EVENT_KINDS, with_codes, with_event_flags
from tallycast.operators.records import build_week_calendar
from tallycast.plans.records import store_codes
from tallycast.plans.scoring import fit_model
from tallycast.sources.forecast_json import store_forecasts
from tallycast.sources.tables import store_table
from tallycast.timeline import Timeline

# Columns encoded in `cat`, from most to least granular.
CATEGORICAL_COLUMNS = ["offense_category_id", "category_group"]
RECORD_SCHEMA = "series string, start string, target array<double>, cat array<int>, dynamic_feat array<array<int>>"
_FEATURE_DIMS = {"n_codes": len(CATEGORICAL_COLUMNS), "n_features": len(EVENT_KINDS)}


def write_featured_records(
    histories: DataFrame,
    schedule: DataFrame,
    path: str,
    models_dir: str,
    name: str,
    timeline: Timeline = Timeline(),
) -> None:
    """Write train histories as JSON Lines with `CATEGORICAL_COLUMNS` encoded, saving code tables with model `name`.

    Each `target` has one element per week up to the cutoff, and the event flags extend through the horizon. If all
    of a series' week labels are invalid, its `target` is filled with the mean of its counts.
    """
    label, weeks = F.col("year_week"), F.col("weeks")
    calendar = build_week_calendar(histories.sparkSession)
    train_weeks = calendar.filter(label < timeline.cutoff)
    earliest = histories.agg(F.min(F.get("cells", 0).year_week)).scalar()
    latest = train_weeks.agg(F.max(label)).scalar()
    all_weeks = train_weeks.filter(label >= F.least(earliest, latest)).union(
        calendar.filter(label.isin(timeline.weeks))
    )
    flags = [f"is_{kind}" for kind in EVENT_KINDS]
    flagged = (
        with_event_flags(all_weeks, schedule)
        .agg(F.sort_array(F.collect_list(F.struct(label, *flags))))
        .scalar()
    )

    encoded = with_codes(
        histories,
        store_codes(histories, CATEGORICAL_COLUMNS, model_folder(models_dir, name)),
    )
    start = F.least(F.get("cells", 0).year_week, latest)
    with_weeks = encoded.withColumns({"start": start, "weeks": flagged})
    with_weeks = with_weeks.withColumn(
        "weeks", F.filter(weeks, lambda week: week.year_week >= F.col("start"))
    )
    aligned = _align_counts_to_weeks(
        F.col("cells"), F.slice(weeks.year_week, 1, F.size(weeks) - timeline.horizon)
    )
    mean_imputed = F.array_repeat(
        mean_non_null(F.col("cells.target")), F.size("target")
    )
    with_weeks.withColumn("target", aligned).select(
        "series",
        "start",
        F.when(F.array_max("target").isNull(), mean_imputed)
        .otherwise(F.col("target"))
        .alias("target"),
        F.array(*(f"{feature}_code" for feature in CATEGORICAL_COLUMNS)).alias("cat"),
        F.array(*(weeks[flag] for flag in flags)).alias("dynamic_feat"),
    ).write.json(path, mode="overwrite")


def train_featured(
    spark: SparkSession,
    path: str,
    models_dir: str,
    name: str,
    timeline: Timeline = Timeline(),
) -> None:
    """Estimate event lifts per category, fit the shared model with those effects removed, and save both as `name`."""
    records = _read_validated_records(spark, path, timeline.horizon)
    lifts = store_table(
        fit_lifts(records, **_FEATURE_DIMS), f"{model_folder(models_dir, name)}/lifts"
    )
    save_model(
        spark,
        models_dir,
        name,
        fit_model(
            remove_event_effects(records, lifts, **_FEATURE_DIMS), timeline=timeline
        ),
    )


def score_featured(
    spark: SparkSession, models_dir: str, name: str, path: str, output: str
) -> DataFrame:
    """Write each record's quantiles to `forecasts`, along with `q50_no_events`, the baseline median without events."""
    model = load_model(spark, models_dir, name)
    lifts = spark.read.schema(LIFT_SCHEMA).parquet(
        f"{model_folder(models_dir, name)}/lifts"
    )
    records = remove_event_effects(
        _read_validated_records(spark, path, model.horizon), lifts, **_FEATURE_DIMS
    )
    records = records.select(
        "series",
        "factors",
        usable_context(F.col("target"), model.context).alias("target"),
    )
    baseline = score_records(
        records.withColumn("context", F.col("target")),
        model,
        levels={"q50_no_events": 0.5},
    )
    baseline = baseline.withColumnRenamed("context", "target")
    return store_forecasts(
        score_records(baseline, model, F.col("factors")).drop("factors"),
        f"{output}/forecasts",
    )


def _align_counts_to_weeks(cells: Column, weeks: Column) -> Column:
    """Return the count for each of the ascending `weeks`, or null if missing. Sorts once to avoid per-week lookups."""
    gaps = F.transform(
        F.array_except(weeks, cells.year_week),
        lambda week: F.struct(
            week.alias("year_week"), F.lit(None).cast("double").alias("target")
        ),
    )
    unmatched = F.array_except(cells.year_week, weeks)
    matched = bind(
        unmatched,
        lambda labels: F.filter(
            cells, lambda cell: ~F.array_contains(labels, cell.year_week)
        ),
    )
    return F.sort_array(F.concat(matched, gaps)).target


def _read_validated_records(spark: SparkSession, path: str, horizon: int) -> DataFrame:
    records = spark.read.json(path, RECORD_SCHEMA, mode="FAILFAST")
    lengths_match = F.forall(
        "dynamic_feat",
        lambda flags: F.size(F.array_compact(flags)) == F.size("target") + horizon,
    )
    is_valid = lengths_match & (F.size("dynamic_feat") == len(EVENT_KINDS))
    if (
        invalid_row := records.filter(~is_valid.eqNullSafe(True))
        .select("series")
        .first()
    ):
        raise ValueError(
            f"the feature lists of {invalid_row.series!r} do not cover its history and the horizon"
        )
    return records
