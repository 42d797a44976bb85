"""A pooled Poisson regression for a large number of sparse series, with group, calendar and event features.

A series' expected count is its own level times a factor for its group and the week. All series in a group
share the same weekly features, so their sums by group and week are sufficient statistics. The regression runs
on those aggregates, and its cost does not grow with the number of series. The common coefficients are fitted
first, then each group's deviations from them are fitted independently, so the model scales to many groups.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.batches import to_matrix
from tallycast.functions.arrays import array_literal, sum_non_null
from tallycast.functions.periods import label_days, label_week
from tallycast.operators.features import EVENT_KINDS, count_event_days_by_week
from tallycast.operators.panel import build_period_calendar, zero_fill
from tallycast.timeline import WEEKS_PER_YEAR
from tallycast.workspace import checkpoint

SERIES_KEYS = ("precinct_id", "offense_category_id")
SEASON_TERMS = tuple(
    f"{wave}_{harmonic}" for harmonic in (1, 2, 3) for wave in ("cos", "sin")
)
EVENT_TERMS = tuple(f"{kind}_days" for kind in EVENT_KINDS)
# Weight of each year of history relative to the next. Decaying by whole years avoids seasonal bias in the levels.
YEARLY_DECAY = 0.5
# Ridge penalty, expressed as a number of events, that shrinks small groups toward the common coefficients.
PRIOR_EVENTS = 10.0

DEVIATION_SCHEMA = "group_code bigint, departures array<double>"


@dataclass(frozen=True)
class WeekEffects:
    """The `coefficients` shared by all series: the intercept, then one for each of the `terms`."""

    terms: Sequence[str]
    coefficients: Sequence[float] = ()

    def design(self) -> Column:
        """Build the design matrix row from the columns added by `with_week_features`."""
        return F.array(F.lit(1.0), *(F.col(term).cast("double") for term in self.terms))

    def log_factor(self, coefficients: Column | None = None) -> Column:
        """Return the dot product of the design row and `coefficients`, which default to the common coefficients."""
        coefficients = (
            array_literal(list(self.coefficients), "array<double>")
            if coefficients is None
            else coefficients
        )
        return sum_non_null(
            F.zip_with(
                self.design(),
                coefficients,
                lambda feature, coefficient: feature * coefficient,
            )
        )


def with_week_features(weeks: DataFrame, scheduled_events: DataFrame) -> DataFrame:
    """Add seasonal features, event features and `length` (number of days / 7) to distinct week labels."""
    angle = 2 * math.pi / WEEKS_PER_YEAR * label_week(F.col("year_week"))
    fourier_terms = (
        trig_fn(harmonic * angle)
        for harmonic in (1, 2, 3)
        for trig_fn in (F.cos, F.sin)
    )
    return (
        weeks.join(
            F.broadcast(count_event_days_by_week(scheduled_events)), "year_week", "left"
        )
        .fillna(0, list(EVENT_TERMS))
        .withColumns(
            {
                **dict(zip(SEASON_TERMS, fourier_terms)),
                "length": F.size(label_days(F.col("year_week"))) / 7,
            }
        )
    )


def build_training_calendar(train: DataFrame, scheduled_events: DataFrame) -> DataFrame:
    """Return the observed weeks with their features, `weight` and total weighted `exposure` from that week onward."""
    years_back = F.floor((F.col("n_periods") - 1 - F.col("position")) / WEEKS_PER_YEAR)
    reverse_window = Window.partitionBy("n_periods").orderBy(F.desc("position"))
    return (
        with_week_features(build_period_calendar(train, "year_week"), scheduled_events)
        .withColumn("weight", F.pow(YEARLY_DECAY, years_back))
        .withColumn(
            "exposure", F.sum(F.col("weight") * F.col("length")).over(reverse_window)
        )
    )


def compute_series_levels(train: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute each series' decay-weighted mean weekly count since its precinct's first observed week (`opened`)."""
    series_totals = checkpoint(
        train.join(F.broadcast(calendar), "year_week")
        .groupBy(*SERIES_KEYS, "group_code")
        .agg(
            F.sum(F.col("weight") * F.col("target")).alias("total"),
            F.min("position").alias("first"),
        )
    )
    precinct_starts = series_totals.groupBy("precinct_id").agg(
        F.min("first").alias("position")
    )
    level = F.col("total") / F.col("exposure")
    return (
        series_totals.join(precinct_starts, "precinct_id")
        .join(F.broadcast(calendar), "position")
        .select(
            *SERIES_KEYS,
            "group_code",
            F.col("year_week").alias("opened"),
            level.alias("level"),
        )
    )


def aggregate_group_weeks(
    train: DataFrame, levels: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Sum `target` by group and week, adding features and `offset`, the log of the active series' baseline count."""
    series_starts = levels.select(
        "group_code", F.col("opened").alias("year_week"), "level"
    )
    weekly_totals = (
        train.select("group_code", "year_week", "target")
        .unionByName(series_starts, allowMissingColumns=True)
        .groupBy("group_code", "year_week")
        .agg(
            F.zeroifnull(F.sum("target")).alias("target"),
            F.zeroifnull(F.sum("level")).alias("level"),
        )
    )
    cumulative_level = F.sum("level").over(
        Window.partitionBy("group_code").orderBy("year_week")
    )
    return (
        zero_fill(
            weekly_totals,
            "year_week",
            ["group_code"],
            calendar.select("position", "year_week", "n_periods"),
        )
        .join(F.broadcast(calendar), "year_week")
        .withColumn("offset", F.log(cumulative_level * F.col("length")))
        .filter(F.col("offset").isNotNull())
    )


def fit_common_effects(weeks: DataFrame, terms: Sequence[str]) -> WeekEffects:
    """Fit the common effects to the output of `aggregate_group_weeks`."""
    if weeks.isEmpty():
        return WeekEffects(terms)
    regression = GeneralizedLinearRegression(
        family="poisson",
        labelCol="target",
        offsetCol="offset",
        weightCol="weight",
        regParam=1e-3,
        tol=1e-3,
    )
    features = F.slice(WeekEffects(terms).design(), 2, len(terms))
    model = regression.fit(weeks.withColumn("features", array_to_vector(features)))
    return WeekEffects(terms, [model.intercept, *model.coefficients.toArray().tolist()])


def fit_group_deviations(weeks: DataFrame, common: WeekEffects) -> DataFrame:
    """Fit each group's deviations (`departures`) from the common coefficients, on one row per calendar week."""
    offset = (F.col("offset") + common.log_factor()).alias("offset")
    design_df = weeks.select(
        "group_code",
        "year_week",
        "target",
        "weight",
        offset,
        common.design().alias("design"),
    )
    return design_df.groupBy("group_code").applyInArrow(_fit_group, DEVIATION_SCHEMA)


def _fit_group(weeks: pa.Table) -> pa.Table:
    """Fit a ridge Poisson regression with damped Newton steps, each changing any mean by at most a factor of e."""
    weeks = weeks.sort_by("year_week")
    design = to_matrix(weeks["design"], len(weeks["design"][0]))
    target, weight, offset = (
        weeks[name].to_numpy() for name in ("target", "weight", "offset")
    )
    deviations = np.zeros(design.shape[1])
    max_change = np.inf
    while max_change > 1e-6:
        mean = np.exp(offset + design @ deviations)
        hessian = (design.T * weight * mean) @ design + PRIOR_EVENTS * np.eye(
            len(deviations)
        )
        step = np.linalg.solve(
            hessian, design.T @ (weight * (target - mean)) - PRIOR_EVENTS * deviations
        )
        max_change = np.abs(design @ step).max()
        deviations += step / max(1.0, max_change)
    return pa.table({"group_code": weeks["group_code"][:1], "departures": [deviations]})
