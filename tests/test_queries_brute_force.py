"""Test iterative and approximate queries against Python reference implementations and documented error bounds."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tallycast.queries import evaluation, exploration, forecasting, records
from tallycast.queries.inputs import COUNT_SQL, LABEL_SQL, OFFENSE_EVENTS_SQL
from tests.support import (
    assert_approx_nearest_neighbors,
    assert_rows_equal,
    load_cells,
    load_records,
    fetch_sql_rows,
)


def assert_rank_error(values, estimate, level, rank_error):
    assert (
        sum(value < estimate for value in values)
        <= (level + rank_error) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (level - rank_error) * len(values) - 1
    )
    assert estimate in values


def test_seasonal_smoothing_matches_reference_recurrence(spark, any_dir):
    expected = []
    for series, values in load_records(any_dir, "train").items():
        if not np.isfinite(values[:52]).any():
            continue
        level = float(np.nanmean(values[:52]))
        seasonal = [*np.nan_to_num(values[:52] - level), *[0.0] * 52]
        for index in range(52, len(values)):
            if np.isfinite(values[index]):
                error = values[index] - level - seasonal[index % 52]
                level += 0.1 * error
                seasonal[index % 52] += 0.3 * error
        expected.append(
            (
                series,
                level,
                [
                    max(0.0, level + seasonal[(len(values) + step) % 52])
                    for step in range(52)
                ],
            )
        )
    assert_rows_equal(forecasting.seasonal_smoothing_forecast(spark, any_dir), expected)


def test_week_factors_match_reference_alternating_fit(spark, any_dir):
    cells = load_cells(any_dir)
    counts_by_week = defaultdict(dict)
    for series, weekly_counts in cells.items():
        for week, count in weekly_counts.items():
            counts_by_week[week][series] = count

    def fit_factors(groups, fixed_factors):
        divisors = {
            key: sum(fixed_factors[other_key] for other_key in counts)
            for key, counts in groups.items()
        }
        return {
            key: sum(counts.values()) / divisors[key] if divisors[key] else 0.0
            for key, counts in groups.items()
        }

    factors = dict.fromkeys(counts_by_week, 1.0)
    for _ in range(10):
        factors = fit_factors(counts_by_week, fit_factors(cells, factors))
    expected = [
        (
            week,
            len(counts),
            sum(counts.values()),
            factors[week] * len(factors) / sum(factors.values()),
        )
        for week, counts in counts_by_week.items()
    ]
    assert_rows_equal(exploration.common_week_factors(spark, any_dir), expected)


def log_likelihood(values, dispersion):
    shape, mean = 1 / dispersion, values.mean()
    log_coeff_sum = sum(
        math.lgamma(count + shape) - math.lgamma(shape) - math.lgamma(count + 1)
        for count in values
    )
    return (
        log_coeff_sum
        - len(values) * shape * math.log1p(mean / shape)
        - values.sum() * math.log1p(shape / mean)
    )


def test_approx_split_profile_has_close_distinct_counts_and_exact_stats(spark, any_dir):
    profiles = {
        row.split: row for row in records.approx_split_profile(spark, any_dir).collect()
    }
    assert len(profiles) == 2
    for split, cutoff in (("train", "2020-01"), ("full", "z")):
        [(n_series, n_periods, *exact_stats)] = fetch_sql_rows(
            any_dir,
            f"""SELECT count(DISTINCT series), count(DISTINCT year_week), count(*), min(year_week), max(year_week),
                       avg(CASE WHEN regexp_full_match(target, {COUNT_SQL}) THEN target::DOUBLE END)
                FROM weekly_counts
                WHERE series IS NOT NULL AND regexp_full_match(year_week, {LABEL_SQL}) AND year_week < '{cutoff}'""",
        )
        assert profiles[split][1:3] == pytest.approx((n_series, n_periods), rel=0.05)
        assert_rows_equal([profiles[split][3:]], [tuple(exact_stats)])


def test_approx_weekly_quantiles_are_within_rank_error(spark, any_dir):
    counts_by_week = defaultdict(list)
    for weekly_counts in load_cells(any_dir).values():
        for week, count in weekly_counts.items():
            counts_by_week[week].append(count)
    rows = exploration.approx_weekly_quantiles(spark, any_dir).collect()
    assert_rows_equal(
        [row[:3] for row in rows],
        [(week, len(counts), max(counts)) for week, counts in counts_by_week.items()],
    )
    for row in rows:
        for level, estimate in zip((0.1, 0.5, 0.9, 0.99), row[3:], strict=True):
            assert_rank_error(counts_by_week[row.year_week], estimate, level, 0.01)


def test_approx_error_quantiles_are_within_rank_error(spark, any_dir):
    statement = f"WITH {evaluation.POINTS_SQL} SELECT model_name, list(abs(e)) FROM errors GROUP BY 1"
    errors = dict(fetch_sql_rows(any_dir, statement))
    rows = evaluation.approx_error_quantiles(spark, any_dir).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [(model, len(values)) for model, values in errors.items()],
    )
    for row in rows:
        for level, estimate in zip((0.5, 0.9, 0.99), row[2:], strict=True):
            assert_rank_error(errors[row.model_name], estimate, level, 0.002)


def test_approx_distinct_incidents_are_within_tolerance(spark, any_dir):
    exact_rows = fetch_sql_rows(
        any_dir,
        f"""WITH {OFFENSE_EVENTS_SQL}
            SELECT series, grain, period, count(*), count(DISTINCT incident_id)
            FROM (SELECT *, unnest(['year_week', 'year', 'all']) AS grain, unnest([year_week, year, 'all']) AS period
                  FROM offense_events WHERE incident_id IS NOT NULL)
            GROUP BY ALL""",
    )
    estimates = {
        row[:4]: row.n_incidents
        for row in exploration.approx_distinct_incidents(spark, any_dir).collect()
    }
    assert estimates == pytest.approx(
        {row[:4]: row[4] for row in exact_rows}, rel=0.05, abs=2
    )


def test_approx_similar_series_are_close_to_exact_neighbors(spark, any_dir):
    recent_values = {
        series: values[-104:]
        for series, values in load_records(any_dir, "train").items()
    }
    eligible_vectors = {
        series: values
        for series, values in recent_values.items()
        if len(values) == 104 and np.ptp(values) > 0
    }
    assert_approx_nearest_neighbors(
        exploration.approx_similar_series(spark, any_dir).collect(), eligible_vectors
    )
