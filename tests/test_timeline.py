from datetime import date

import pytest

from tallycast.timeline import ForecastDates, Timeline


def test_default_horizon_is_first_52_weeks_of_year():
    timeline = Timeline()
    assert (timeline.dates.first, timeline.dates.last) == (
        date(2020, 1, 1),
        date(2020, 12, 23),
    )
    assert timeline.weeks == [f"2020-{week:02d}" for week in range(1, 53)]
    assert timeline.weeks_before(2) == [f"2018-{week:02d}" for week in range(1, 53)]


def test_default_forecast_dates_extend_into_next_year():
    assert ForecastDates().steps == 54
    assert ForecastDates().labels[-3:] == ["2020-52", "2020-53", "2021-01"]


@pytest.mark.parametrize("week", [1, 30, 52])
def test_horizon_labels_ascend_from_any_cutoff(week):
    for year in range(2000, 2030):
        weeks = Timeline(f"{year}-{week:02d}", horizon=110).weeks
        assert weeks[0] == f"{year}-{week:02d}"
        assert weeks == sorted(set(weeks)) and len(weeks) == 110


@pytest.mark.parametrize(
    "settings",
    [
        {"cutoff": "2020-1"},
        {"cutoff": "2020-W01"},
        {"cutoff": "2019-53"},
        {"context": 0},
        {"horizon": -1},
    ],
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        Timeline(**settings)


def test_rejects_reversed_date_range():
    with pytest.raises(ValueError):
        ForecastDates(date(2020, 1, 8), date(2020, 1, 1))
