"""Compare every SQL-expressible query with its reference SQL on sample, edge-case and empty tables."""

import pytest

from tallycast.queries import (
    evaluation,
    exploration,
    forecasting,
    ingestion,
    panels,
    quality,
    records,
    upkeep,
)
from tests.support import assert_matches_sql, get_physical_plan

CASES = [
    (panels.weekly_panel_job, panels.PANEL_FROM_LINES_SQL),
    (forecasting.end_to_end_seasonal_job, forecasting.SEASONAL_RESULTS_SQL),
    (records.featured_records_job, records.FEATURED_RECORDS_SQL),
    (ingestion.offense_csv_ingest, ingestion.TYPED_OFFENSES_SQL),
    (ingestion.series_json_ingest, ingestion.TYPED_RECORDS_SQL),
    (ingestion.forecast_json_ingest, ingestion.TYPED_FORECASTS_SQL),
    (quality.offense_quality_report, quality.OFFENSE_QUALITY_SQL),
    (quality.panel_validation, quality.PANEL_VALIDATION_SQL),
    (quality.channel_consistency_check, quality.CHANNEL_CONSISTENCY_SQL),
    (quality.forecast_validation, quality.FORECAST_VALIDATION_SQL),
    (quality.week_label_audit, quality.WEEK_LABEL_AUDIT_SQL),
    (quality.panel_late_arrivals, quality.LATE_ARRIVALS_SQL),
    (upkeep.offense_upsert, upkeep.CURRENT_OFFENSES_SQL),
    (upkeep.panel_incremental_merge, upkeep.CURRENT_PANEL_SQL),
    (upkeep.series_records_append, upkeep.ALIGNED_RECORDS_SQL),
    (upkeep.forecast_store_upsert, upkeep.PUBLISHED_MEDIANS_SQL),
    (panels.period_fields, panels.PERIOD_FIELDS_SQL),
    (panels.panel_by_date, panels.PANEL_BY_DATE_SQL),
    (panels.panel_by_week, panels.PANEL_BY_WEEK_SQL),
    (panels.panel_by_month, panels.PANEL_BY_MONTH_SQL),
    (panels.panel_by_year, panels.PANEL_BY_YEAR_SQL),
    (panels.panel_iso_calendar, panels.PANEL_ISO_CALENDAR_SQL),
    (panels.panel_sparse_by_precinct, panels.PANEL_SPARSE_BY_PRECINCT_SQL),
    (panels.panel_dense_by_precinct, panels.PANEL_DENSE_BY_PRECINCT_SQL),
    (panels.panel_from_other_events, panels.DAILY_USER_PANEL_SQL),
    (panels.panel_rollup, panels.PANEL_ROLLUP_SQL),
    (panels.panel_shape, panels.PANEL_SHAPE_SQL),
    (records.panel_preview, records.PANEL_PREVIEW_SQL),
    (records.split_with_start, records.SPLIT_WITH_START_SQL),
    (records.split_profile, records.SPLIT_PROFILE_SQL),
    (records.series_prefix, records.SERIES_PREFIX_SQL),
    (records.series_unpack, records.UNPACKED_RECORDS_SQL),
    (records.context_window, records.CONTEXT_WINDOW_SQL),
    (records.category_codes, records.CATEGORY_CODES_SQL),
    (records.dynamic_features, records.DYNAMIC_FEATURES_SQL),
    (records.event_indicator, records.EVENT_INDICATOR_SQL),
    (forecasting.horizon_calendar, forecasting.HORIZON_CALENDAR_SQL),
    (forecasting.forecast_rows, forecasting.FORECAST_ROWS_SQL),
    (forecasting.seasonal_quantile_forecast, forecasting.SEASONAL_QUANTILES_SQL),
    (forecasting.backtest_rmse, forecasting.BACKTEST_RMSE_SQL),
    (forecasting.rolling_origin_backtest, forecasting.ROLLING_BACKTEST_SQL),
    (forecasting.candidate_search, forecasting.CANDIDATE_SCORES_SQL),
    (forecasting.best_candidate_per_series, forecasting.BEST_CANDIDATES_SQL),
    (forecasting.group_top_down_forecast, forecasting.TOP_DOWN_FORECAST_SQL),
    (evaluation.forecast_coverage_check, evaluation.FORECAST_COVERAGE_SQL),
    (evaluation.forecast_accuracy_by_series, evaluation.ACCURACY_BY_SERIES_SQL),
    (evaluation.model_leaderboard, evaluation.MODEL_LEADERBOARD_SQL),
    (evaluation.error_by_horizon, evaluation.ERROR_BY_HORIZON_SQL),
    (evaluation.quantile_calibration, evaluation.QUANTILE_CALIBRATION_SQL),
    (evaluation.forecast_breach_runs, evaluation.BREACH_RUNS_SQL),
    (exploration.count_moments, exploration.COUNT_MOMENTS_SQL),
    (exploration.seasonal_profile, exploration.SEASONAL_PROFILE_SQL),
    (exploration.year_over_year_change, exploration.YEAR_OVER_YEAR_SQL),
    (exploration.level_shift_detection, exploration.LEVEL_SHIFTS_SQL),
    (exploration.grain_noise_comparison, exploration.GRAIN_NOISE_SQL),
    (exploration.event_lift, exploration.EVENT_LIFT_SQL),
    (exploration.category_correlation, exploration.CATEGORY_CORRELATION_SQL),
    (exploration.correlated_series_groups, exploration.CORRELATED_GROUPS_SQL),
]


@pytest.mark.parametrize(
    ("query", "statement"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_reference_sql(spark, any_dir, query, statement):
    result_df = query(spark, any_dir)
    plan = get_physical_plan(result_df)
    assert not any(
        node in plan
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
    )
    assert_matches_sql(result_df, any_dir, statement)
