"""Jobs that validate and summarize input data and write a report or table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.operators.exploration import (
    estimate_distinct_by_grain,
    build_weekly_sketches,
)
from tallycast.operators.quality import (
    FORECAST_CHECKS,
    validate_forecasts,
    validate_panel,
    with_superseded_flag,
)
from tallycast.plans.outcome import Outcome, finish
from tallycast.sources.tables import store_table
from tallycast.timeline import Timeline
from tallycast.workspace import checkpoint


def audit_panel(panel: DataFrame, output: str) -> Outcome:
    """Validate each series in a panel. Rows with a null series are counted in the report."""
    return finish(
        output,
        validate_panel(panel),
        rows_without_series=panel.filter(F.isnull("series")).count(),
    )


def audit_forecasts(
    forecasts: DataFrame, output: str, horizon: int = Timeline.horizon
) -> DataFrame:
    """Return validation results for each forecast, and write invalid records in full to `quarantine`."""
    is_invalid = ~F.col("is_valid")
    validated = validate_forecasts(forecasts, horizon)
    validated = checkpoint(
        validated.withColumn("quantiles", F.when(is_invalid, F.col("quantiles")))
    )
    store_table(validated.filter(is_invalid), f"{output}/quarantine")
    return with_superseded_flag(validated).select(
        "forecast_id", *FORECAST_CHECKS, "is_superseded", "is_valid"
    )


def count_incidents(offenses: DataFrame, output: str) -> DataFrame:
    """Write weekly incident `sketches` per category, then estimate distinct counts at every grain from that table."""
    sketches = build_weekly_sketches(
        offenses,
        time="reported_date",
        series="offense_category_id",
        counted="incident_id",
    )
    return estimate_distinct_by_grain(
        store_table(sketches, f"{output}/sketches"), "n_incidents"
    )
