"""Forecast every category in every precinct with one model that has group, calendar and event features."""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.functions.arrays import array_literal
from tallycast.functions.numbers import rmse
from tallycast.models import featured
from tallycast.models.featured import (
    EVENT_TERMS,
    SEASON_TERMS,
    SERIES_KEYS,
    WeekEffects,
)
from tallycast.operators.cells import filter_train_split
from tallycast.operators.features import (
    build_code_tables,
    with_category_group,
    with_codes,
)
from tallycast.operators.panel import count_events
from tallycast.plans.outcome import Outcome, finish
from tallycast.sources.files import read_document, write_document
from tallycast.sources.tables import store_table, store_tables
from tallycast.timeline import Timeline
from tallycast.workspace import materialize, checkpoint


def forecast_precincts(
    offenses: DataFrame,
    categories: DataFrame,
    schedule: DataFrame,
    output: str,
    timeline: Timeline = Timeline(),
) -> Outcome:
    """Fit and save the model, then write the saved model's `forecasts` with the actuals.

    The report compares its test RMSE with that of a baseline (`plain`) without group and event features.
    """
    counts = count_events(
        offenses,
        "year_week",
        time="reported_date",
        series=SERIES_KEYS,
        counted="offense_id",
    )
    counts = materialize(
        with_category_group(counts, categories).withColumnRenamed(
            "category_group", "group"
        )
    )
    fit_precinct_model(filter_train_split(counts, timeline.cutoff), schedule, output)

    actuals = (
        counts.filter(F.col("year_week").isin(timeline.weeks))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("year_week", "target"))).alias(
                "actuals"
            )
        )
    )
    target = (
        F.zeroifnull(F.try_element_at("actuals", "year_week"))
        .cast("double")
        .alias("target")
    )
    scored = score_precincts(output, schedule, timeline, beside=actuals)
    forecasts = store_table(
        scored.select(*SERIES_KEYS, "year_week", target, "predicted", "plain"),
        f"{output}/forecasts",
    )
    metrics = forecasts.agg(
        rmse(F.col("predicted") - F.col("target")).alias("rmse"),
        rmse(F.col("plain") - F.col("target")).alias("rmse_without_group_and_events"),
    )
    return finish(output, forecasts.drop("plain"), **metrics.first().asDict())


def fit_precinct_model(train: DataFrame, schedule: DataFrame, path: str) -> None:
    """Fit the model on sparse weekly counts with a `group`; save `codes`, `levels`, `departures` and `effects.json`.

    `effects.json` acts as a commit marker: it is cleared first and written last, so a partial save is never loaded.
    """
    write_document(train.sparkSession, f"{path}/effects.json", {})
    train = with_codes(
        train, store_tables(build_code_tables(train, ["group"]), f"{path}/codes")
    )
    calendar = checkpoint(featured.build_training_calendar(train, schedule))
    levels = store_table(
        featured.compute_series_levels(train, calendar), f"{path}/levels"
    )
    weeks = checkpoint(featured.aggregate_group_weeks(train, levels, calendar))
    common, baseline = (
        featured.fit_common_effects(weeks, terms)
        for terms in (SEASON_TERMS + EVENT_TERMS, SEASON_TERMS)
    )
    store_table(featured.fit_group_deviations(weeks, common), f"{path}/departures")
    write_document(
        train.sparkSession,
        f"{path}/effects.json",
        {"common": asdict(common), "plain": asdict(baseline)},
    )


def score_precincts(
    path: str,
    schedule: DataFrame,
    timeline: Timeline = Timeline(),
    beside: DataFrame | None = None,
) -> DataFrame:
    """Return the saved model's `predicted` and baseline (`plain`) counts per series and week.

    Supports any horizon and event schedule. `beside` holds extra columns with one row per series, and is joined
    before the rows fan out by week.
    """
    spark = schedule.sparkSession
    effects = read_document(spark, f"{path}/effects.json")
    if not effects:
        raise FileNotFoundError(f"no complete precinct model in {path}")
    common = WeekEffects(**effects["common"])
    baseline = WeekEffects(**effects["plain"])
    log_factors = {
        "predicted": common.log_factor() + common.log_factor(F.col("departures")),
        "plain": baseline.log_factor(),
    }

    horizon = F.explode(array_literal(timeline.weeks, "array<string>"))
    deviations = spark.read.parquet(f"{path}/departures")
    weeks = featured.with_week_features(
        deviations.withColumn("year_week", horizon), schedule
    )
    factors = (
        (F.col("length") * F.exp(log_factor)).alias(name)
        for name, log_factor in log_factors.items()
    )
    levels = spark.read.parquet(f"{path}/levels").drop("opened")
    if beside is not None:
        levels = levels.join(beside, list(SERIES_KEYS), "left")
    scored = levels.join(
        materialize(weeks.select("group_code", "year_week", *factors)), "group_code"
    )
    return scored.withColumns(
        {name: F.col("level") * F.col(name) for name in log_factors}
    ).drop("group_code", "level")
