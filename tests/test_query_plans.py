"""Check that queries scale to large tables by inspecting their physical plans without executing them."""

import re

import pytest

from tallycast.operators.cells import clean_cells
from tallycast.queries import (
    evaluation,
    exploration,
    forecasting,
    panels,
    quality,
    records,
)
from tallycast.queries.inputs import read_raw_panel
from tests.support import get_physical_plan


@pytest.fixture
def plan_of(spark, sample_dir, session_settings):
    """Return a function that gets a query's physical plan, with auto-broadcast disabled to simulate large tables."""
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )
    return lambda query: get_physical_plan(query(spark, sample_dir))


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (panels.period_fields, 0),
        (records.series_unpack, 0),
        (forecasting.forecast_rows, 0),
        (panels.panel_sparse_by_precinct, 1),
        (quality.panel_late_arrivals, 1),
        (quality.channel_consistency_check, 1),
        (records.context_window, 1),
        (forecasting.rolling_origin_backtest, 1),
        (records.series_prefix, 2),
        (exploration.seasonal_profile, 2),
        (exploration.level_shift_detection, 2),
        (evaluation.forecast_breach_runs, 4),
    ],
)
def test_query_has_expected_shuffle_count_and_no_python_udfs(plan_of, query, shuffles):
    plan = plan_of(query)
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert "Python" not in plan and "Arrow" not in plan


def test_best_candidate_shuffles_records_once_and_sends_only_candidates_to_single_partition(
    plan_of,
):
    plan = plan_of(forecasting.best_candidate_per_series)
    candidate_exchanges = re.findall(
        r"Exchange SinglePartition.*\n.*partial_collect_list\(struct\(cand_id", plan
    )
    assert len(re.findall(r"\bExchange ", plan)) - len(candidate_exchanges) == 1
    assert "Exchange hashpartitioning(series" in plan
    assert "Python" not in plan and "Arrow" not in plan


def test_sparse_panel_prunes_columns_and_aggregates_before_shuffle(plan_of):
    pre_shuffle_plan = plan_of(panels.panel_sparse_by_precinct).partition("Exchange ")[
        2
    ]
    assert "partial_count" in pre_shuffle_plan
    assert (
        "PushedFilters: [IsNotNull(reported_date), IsNotNull(precinct_id)]"
        in pre_shuffle_plan
    )
    assert (
        "ReadSchema: struct<incident_id:bigint,reported_date:timestamp_ntz,precinct_id:bigint>"
        in pre_shuffle_plan
    )


def test_duplicates_are_partially_aggregated_before_shuffle(plan_of):
    plan = plan_of(lambda spark, data_dir: clean_cells(read_raw_panel(spark, data_dir)))
    assert "partial_max" in plan.partition("Exchange ")[2]


def test_cutoff_filter_is_pushed_down_to_scan(plan_of):
    assert "LessThan(year_week,2020-01)" in plan_of(exploration.count_moments)


def test_accuracy_pushes_down_horizon_filter_and_reads_only_median(plan_of):
    plan = plan_of(evaluation.forecast_accuracy_by_series)
    assert "GreaterThanOrEqual(year_week,2020-01)" in plan
    assert "quantiles:struct<q50:array<double>>" in plan
    assert "Broadcast" not in plan
