"""Test column expressions against Python's date handling and arithmetic."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, time, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallycast.functions import arrays, numbers, periods
from tests.odd_tables import BAD_COUNTS, BAD_LABELS
from tests.support import assert_rows_equal, create_dataframe

# The calendar repeats every 28 years, so this range covers every year-boundary case.
DAYS = [date(2000, 1, 1) + timedelta(days) for days in range(28 * 365 + 7)]


def evaluate_expression(spark, values, data_type, expression):
    df = create_dataframe(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression(F.col("value"))).collect()]


@pytest.mark.parametrize(
    ("grain", "expected"),
    [
        ("date", lambda day: day),
        ("year_week", lambda day: day.strftime("%Y-%V")),
        ("year", lambda day: day.strftime("%Y")),
        ("month", lambda day: day.strftime("%m")),
        ("iso_year_week", lambda day: day.strftime("%G-%V")),
        ("year_month", lambda day: day.strftime("%Y-%m")),
        ("week_start", lambda day: day - timedelta(day.weekday())),
    ],
)
def test_end_of_day_timestamps_map_to_correct_period(spark, grain, expected):
    timestamps = [*(datetime.combine(day, time.max) for day in DAYS), None]
    actual = evaluate_expression(
        spark,
        timestamps,
        "timestamp_ntz",
        lambda value: periods.period_of(grain, value),
    )
    assert actual == [*map(expected, DAYS), None]


def test_period_of_rejects_unknown_grain(spark):
    with pytest.raises(ValueError, match="fortnight"):
        periods.period_of("fortnight", F.col("time"))


def test_week_label_maps_to_dates_and_majority_month(spark):
    days_by_label = defaultdict(list)
    for day in DAYS:
        days_by_label[day.strftime("%Y-%V")].append(day)
    labels = [f"{year}-{week:02d}" for year in range(2000, 2028) for week in range(55)]
    majority_months = [
        Counter(day.month for day in days_by_label[label]).most_common(1)
        for label in labels
    ]
    assert evaluate_expression(spark, labels, "string", periods.label_days) == [
        days_by_label[label] for label in labels
    ]

    def get_month(label):
        return periods.week_month(periods.label_year(label), periods.label_week(label))

    assert evaluate_expression(spark, labels, "string", get_month) == [
        top[0][0] if top else None for top in majority_months
    ]


def test_labels_of_year_matches_calendar(spark):
    labels_by_year = evaluate_expression(
        spark, range(2000, 2028), "int", periods.labels_of_year
    )
    assert [label for labels in labels_by_year for label in labels] == sorted(
        {day.strftime("%Y-%V") for day in DAYS}
    )


def test_is_week_label_requires_exact_format(spark):
    actual = evaluate_expression(
        spark, ["2018-07", *BAD_LABELS], "string", periods.is_week_label
    )
    assert actual == [True, *[False] * len(BAD_LABELS)]


def test_parse_count_accepts_only_whole_numbers(spark):
    actual = evaluate_expression(
        spark,
        ["26", "26.0", "007", "999999999", *BAD_COUNTS],
        "string",
        numbers.parse_count,
    )
    assert actual == [26, 26, 7, 999999999, *[None] * len(BAD_COUNTS)]


def test_parse_counts_replaces_invalid_elements_with_null(spark):
    invalid_counts = [*BAD_COUNTS, "1,2", "3,", ",3"]
    inputs = [
        None,
        [],
        *([text] for text in invalid_counts),
        *(["1.0", text, "2"] for text in invalid_counts),
        ["1", ""],
    ]
    expected = [
        [],
        [],
        *[[None]] * len(invalid_counts),
        *[[1, None, 2]] * len(invalid_counts),
        [1, None],
    ]
    assert (
        evaluate_expression(spark, inputs, "array<string>", numbers.parse_counts)
        == expected
    )


@pytest.mark.parametrize("level", [0.0, 0.1, 0.5, 0.9, 1.0])
def test_quantiles_interpolate_between_non_null_values(spark, level):
    def compute_quantile(values):
        return arrays.quantile_of_sorted(arrays.sort_non_null(values), level)

    actual = evaluate_expression(
        spark,
        [[], [None], [4.0], [10.0, None, 1.0, 2.0]],
        "array<double>",
        compute_quantile,
    )
    assert actual == [None, None, 4.0, pytest.approx(np.quantile([1, 2, 10], level))]


def test_tail_returns_short_arrays_unchanged(spark):
    actual = evaluate_expression(
        spark,
        [None, [], [1], [1, None, 3]],
        "array<int>",
        lambda values: arrays.tail(values, 2),
    )
    assert actual == [None, [], [1], [None, 3]]


def test_band_breach_requires_finite_ordered_bounds(spark):
    cases = [
        (0.0, 1.0, 3.0, "below"),
        (4.0, 1.0, 3.0, "above"),
        (1.0, 1.0, 1.0, None),
        (9.0, 3.0, 1.0, None),
        (0.0, 1.0, math.nan, None),
        (0.0, 1.0, math.inf, None),
        (9.0, None, 3.0, None),
    ]
    df = create_dataframe(
        spark, [case[:3] for case in cases], "actual double, low double, high double"
    )
    assert_rows_equal(
        df.withColumn("side", numbers.band_breach_direction(*map(F.col, df.columns))),
        cases,
    )
