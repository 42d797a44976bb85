"""Test operators on hand-written rows, focusing on code paths that only large or skewed tables would reach."""

import itertools
from datetime import date, datetime

import numpy as np
import pytest

from tallycast.operators.components import connected_components
from tallycast.operators.correlation import (
    find_correlated_groups,
    compute_span_correlations,
)
from tallycast.operators.forecasts import join_predictions
from tallycast.operators.neighbors import find_nearest_neighbors
from tallycast.operators.panel import build_dense_panel, build_iso_week_panel
from tallycast.operators.records import HISTORY_SCHEMA
from tallycast.operators.relational import rank_rows, broadcast_cross_join
from tallycast.operators.seasonal import quantile_forecast
from tallycast.timeline import ForecastDates, Timeline
from tests.odd_tables import EDGE_CASE_NAMES, WEEKS
from tests.support import (
    assert_approx_nearest_neighbors,
    assert_rows_equal,
    create_dataframe,
    generate_seasonal_counts,
)

CELL = "year_week string, series string, target double"
RECORD_SCHEMA = "series string, target array<double>"
COLUMN_ROLES = {"time": "seen", "series": ["shop"], "counted": "sale"}


@pytest.fixture
def sales(spark):
    rows = [
        (datetime(2016, 1, 1), "north", 1),
        (datetime(2016, 1, 3), "north", 1),
        (datetime(2016, 1, 11), "south", None),
        (datetime(2016, 2, 1), None, 2),
        (None, "west", 3),
    ]
    return create_dataframe(spark, rows, "seen timestamp_ntz, shop string, sale int")


def test_panel_fills_observed_weeks_only(sales):
    expected = [
        ("2016-53", "north", 2),
        ("2016-02", "north", 0),
        ("2016-53", "south", 0),
        ("2016-02", "south", 0),
    ]
    assert_rows_equal(build_dense_panel(sales, "year_week", **COLUMN_ROLES), expected)


def test_iso_panel_includes_unobserved_weeks(sales):
    north_df = (
        build_iso_week_panel(sales, **COLUMN_ROLES)
        .filter("shop = 'north'")
        .select("iso_year_week", "target", "week_observed")
    )
    assert_rows_equal(
        north_df, [("2015-53", 2, True), ("2016-01", 0, False), ("2016-02", 0, True)]
    )


def test_forecast_repeats_when_horizon_exceeds_season_length(spark):
    records_df = create_dataframe(
        spark, [("a", [99.0, 1.0, None, 3.0, None])], RECORD_SCHEMA
    )
    medians_df = quantile_forecast(
        records_df, Timeline(context=4, horizon=5), season=2
    ).select("q50")
    assert_rows_equal(medians_df, [([2.0, None, 2.0, None, 2.0],)])


def test_join_predictions_keeps_all_actuals_and_limits_forecasts_to_date_range(spark):
    actuals = [
        ("2020-01", "a", 1.0),
        ("2020-02", "a", 2.0),
        ("2020-03", "a", 3.0),
        ("2020-01", None, 4.0),
    ]
    medians = [("a", [5.0, None, 7.0]), ("a", [8.0]), (None, [9.0]), ("unknown", [9.0])]
    dates = ForecastDates(date(2020, 1, 1), date(2020, 1, 14))
    joined_df = join_predictions(
        create_dataframe(spark, actuals, CELL),
        create_dataframe(spark, medians, "series string, median array<double>"),
        dates,
    )
    expected = [
        (*actuals[0], 5.0, date(2020, 1, 1)),
        (*actuals[0], 8.0, date(2020, 1, 1)),
        (*actuals[1], None, date(2020, 1, 8)),
        (*actuals[2], None, None),
        (*actuals[3], None, None),
    ]
    assert_rows_equal(joined_df, expected)


def test_ranks_are_consecutive_across_partitions(spark, session_settings):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    groups = {
        "large": sorted([*EDGE_CASE_NAMES, *map(str, range(300))]),
        "small": ["only"],
    }
    expected = [
        (group, value, rank)
        for group, values in groups.items()
        for rank, value in enumerate(values)
    ]
    df = create_dataframe(
        spark, [row[:2] for row in reversed(expected)], "kind string, value string"
    )
    assert_rows_equal(rank_rows(df, ["value"], within=["kind"]), expected)


@pytest.mark.parametrize("n_further", [0, 2000])
def test_broadcast_cross_join_handles_small_and_large_right_side(spark, n_further):
    names = [*EDGE_CASE_NAMES, *map(str, range(n_further))]
    left_df = create_dataframe(spark, [(1,), (1,), (None,)], "id int")
    right_df = create_dataframe(spark, [(name,) for name in names], "x string")
    assert_rows_equal(
        broadcast_cross_join(left_df, right_df),
        list(itertools.product([1, 1, None], names)),
    )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = np.random.default_rng(0).permutation(40).tolist()
    edges = [
        *itertools.pairwise(chain),
        *((150, leaf) for leaf in range(100, 200) if leaf != 150),
    ]
    edges_df = create_dataframe(
        spark, [(max(edge), min(edge)) for edge in edges * 2], "member int, anchor int"
    )
    expected = [
        *((node, 0) for node in range(1, 40)),
        *((node, 100) for node in range(101, 200)),
    ]
    assert_rows_equal(connected_components(edges_df), expected)


def test_blockwise_correlations_match_numpy(spark):
    counts = np.random.default_rng(0).poisson(1.5, (9, 12)).astype(float)
    sparse_rows = [
        (WEEKS[week], f"s{series}", count)
        for (series, week), count in np.ndenumerate(counts)
        if count
    ]
    exact_corr = np.corrcoef(counts)
    expected = [
        (span, f"s{i}", f"s{j}", 12, exact_corr[i, j])
        for span in ("before", "all")
        for i, j in itertools.combinations(range(9), 2)
    ]
    assert_rows_equal(
        compute_span_correlations(
            create_dataframe(spark, sparse_rows, CELL), "2020-01", block_series=2
        ),
        expected,
    )


def test_correlated_groups_span_blocks_within_agency(spark):
    rng = np.random.default_rng(0)
    peaks = {
        **{f"summer {i}": 26 for i in range(7)},
        **{f"winter {i}": 0 for i in range(6)},
    }
    counts = {
        name: generate_seasonal_counts(rng, 200, 104, peak)
        for name, peak in (peaks | {"abroad": 0}).items()
    }
    histories = [
        (name, list(zip(WEEKS, values)))
        for name, values in (counts | {"flat": np.ones(104)}).items()
    ]
    catalog_df = create_dataframe(
        spark,
        [(name, int(name == "abroad")) for name, _ in histories],
        "series string, agency_id bigint",
    )
    groups_df = find_correlated_groups(
        create_dataframe(spark, histories, HISTORY_SCHEMA), catalog_df, block_series=3
    )
    expected_groups = [
        (name, 0, *(("summer 0", 7) if peak else ("winter 0", 6)))
        for name, peak in peaks.items()
    ]
    assert_rows_equal(
        groups_df,
        [*expected_groups, ("abroad", 1, "abroad", 1), ("flat", 0, "flat", 1)],
    )


@pytest.mark.parametrize(("n_different", "n_copies"), [(1, 0), (3, 0), (200, 100)])
def test_nearest_neighbors_handles_few_series_and_many_duplicates(
    spark, n_different, n_copies
):
    rng = np.random.default_rng(0)
    vectors = {
        f"s{i}": generate_seasonal_counts(rng, 30, 104, rng.uniform(0, 52))
        for i in range(n_different)
    }
    vectors |= {f"copy {i}": vectors["s0"] for i in range(n_copies)}
    records_df = create_dataframe(
        spark,
        [*vectors.items(), ("flat", [1.0] * 104), ("short", [1.0, 2.0])],
        RECORD_SCHEMA,
    )
    assert_approx_nearest_neighbors(
        find_nearest_neighbors(records_df, block_series=40).collect(), vectors
    )
