"""Tests that read job side outputs back from disk. All hand-written rows are synthetic."""

import re
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from tallycast.plans.audits import count_incidents
from tallycast.plans.precincts import forecast_precincts, score_precincts
from tallycast.plans.studies import (
    cluster_seasonal_profiles,
    fit_series_models,
    search_candidates,
)
from tallycast.queries.inputs import read_holdout_records
from tallycast.sources.files import read_document
from tallycast.sources.tables import SCHEMAS, read_table
from tests.support import (
    assert_rows_equal,
    create_dataframe,
    pooled_rmse,
    generate_seasonal_counts,
)

RECORD_SCHEMA = "series string, target array<double>"


def test_report_selects_candidate_with_lowest_rmse(spark, sample_dir, output):
    search_candidates(
        read_holdout_records(spark, sample_dir),
        read_table(spark, sample_dir, "tuning_candidates"),
        output,
    )
    best = (
        spark.read.parquet(f"{output}/scores")
        .drop("is_best")
        .dropna()
        .orderBy("rmse", "cand_id")
        .first()
    )
    assert read_document(spark, f"{output}/report.json") == {"chosen": best.asDict()}


def test_stored_parameters_reproduce_first_forecast_step(spark, output):
    records = create_dataframe(
        spark,
        [("a", generate_seasonal_counts(np.random.default_rng(0), 20, 156).tolist())],
        RECORD_SCHEMA,
    )
    report = fit_series_models(records, output).report
    [fit] = spark.read.parquet(f"{output}/fits").collect()
    assert fit.converged and fit.forecast[0] == pytest.approx(
        fit.level * np.exp(sum(fit.wave[:3]))
    )
    assert report == {"failed": 0} and spark.read.parquet(f"{output}/failed").isEmpty()


def test_stored_profiles_match_cluster_means(spark, output):
    expected_profiles = {
        "early": [1.5] * 26 + [0.5] * 26,
        "late": [0.5] * 26 + [1.5] * 26,
    }
    rows = [
        (f"{name}{scale}", f"2018-{week:02d}", scale * factor)
        for name, profile in expected_profiles.items()
        for scale in (10, 50, 400)
        for week, factor in enumerate(profile, start=1)
    ]
    cluster_seasonal_profiles(
        create_dataframe(spark, rows, "series string, year_week string, target double"),
        output,
        clusters=2,
    )
    profiles = spark.read.parquet(f"{output}/profiles").select(
        "n_series", "mean_profile"
    )
    assert_rows_equal(
        profiles, [(3, profile) for profile in expected_profiles.values()]
    )


def test_stored_hll_sketches_can_be_merged_across_weeks(spark, output):
    days = [datetime(2018, 3, 7) + timedelta(weeks=week) for week in range(3)]
    rows = [
        (day, "theft", 10 * week + i)
        for week, day in enumerate(days)
        for i in range(20)
    ]
    schema = (
        "reported_date timestamp_ntz, offense_category_id string, incident_id bigint"
    )
    count_incidents(create_dataframe(spark, rows, schema), output)
    first_two_weeks = spark.read.parquet(f"{output}/sketches").filter(
        "year_week <= '2018-11'"
    )
    assert_rows_equal(
        first_two_weeks.agg(
            F.sum("n_rows"), F.hll_sketch_estimate(F.hll_union_agg("sketch"))
        ),
        [(40, 30)],
    )


def test_precinct_model_with_1000_groups_is_saved_and_reports_rmse(
    spark, sample_dir, output
):
    offenses = spark.range(200_000).selectExpr(
        "id AS offense_id",
        "string(id % 1000) AS offense_category_id",
        "1L AS precinct_id",
        "timestamp_ntz '2018-01-01' + make_dt_interval(int(pmod(xxhash64(id), 1095))) AS reported_date",
    )
    categories = create_dataframe(
        spark, [(str(i), f"g{i}") for i in range(1000)], SCHEMAS["offense_categories"]
    )
    scheduled_events = read_table(spark, sample_dir, "scheduled_events")
    forecast_precincts(offenses, categories, scheduled_events, output)
    forecasts = spark.read.parquet(f"{output}/forecasts")
    target, predicted, baseline = np.array(
        forecasts.select("target", "predicted", "plain").collect()
    ).T
    expected = {
        "rmse": pooled_rmse(predicted - target),
        "rmse_without_group_and_events": pooled_rmse(baseline - target),
    }
    assert len(target) == 52_000 and read_document(
        spark, f"{output}/report.json"
    ) == pytest.approx(expected)
    assert score_precincts(output, scheduled_events).agg(F.sum("predicted")).first()[
        0
    ] == pytest.approx(predicted.sum())
