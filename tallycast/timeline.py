"""Forecast timeline configuration: cutoff, context length and horizon."""

import re
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import count, takewhile
from typing import NamedTuple, Self

WEEKS_PER_YEAR = 52

# Column name and level of each published quantile. Forecast files use the level, as a string, as the key.
QUANTILES = {"q10": 0.1, "q50": 0.5, "q90": 0.9}


class FrequencySpec(NamedTuple):
    """Settings for a forecast frequency: panel `grain`, periods per yearly `season`, and timeline defaults."""

    grain: str
    season: int
    cutoff: str
    context: int
    horizon: int


# The daily season is a whole number of weeks, so each day is compared with the same weekday in earlier years.
FREQUENCIES = {
    "D": FrequencySpec("date", 7 * WEEKS_PER_YEAR, "2020-01-01", 1092, 366),
    "W": FrequencySpec("year_week", WEEKS_PER_YEAR, "2020-01", 155, 52),
    "M": FrequencySpec("year_month", 12, "2020-01", 36, 12),
}
WEEKLY = "W"


def label_of(day: date) -> str:
    """Return the week label for a date: its calendar year and two-digit ISO week."""
    return f"{day.year:04d}-{day.isocalendar().week:02d}"


@dataclass(frozen=True)
class ForecastDates:
    """The daily, weekly or monthly dates of a forecast's steps, from `first` to `last` inclusive."""

    first: date = date(2020, 1, 1)
    last: date = date(2021, 1, 6)
    frequency: str = WEEKLY

    def __post_init__(self) -> None:
        _check_frequency(self.frequency)
        if self.last < self.first:
            raise ValueError(
                f"the last forecast date {self.last} lies before the first, {self.first}"
            )
        if self.frequency == "M" and self.first.day != 1:
            raise ValueError(
                f"monthly forecasts begin on the first of a month, not on {self.first}"
            )

    @property
    def steps(self) -> int:
        return len(self.days)

    @property
    def days(self) -> list[date]:
        days = (_add_periods(self.first, self.frequency, step) for step in count())
        return list(takewhile(lambda day: day <= self.last, days))

    @property
    def labels(self) -> list[str]:
        """The period label of each date, as used in a panel at this frequency."""
        format_label = {
            "D": date.isoformat,
            "W": label_of,
            "M": lambda day: day.isoformat()[:7],
        }[self.frequency]
        return [format_label(day) for day in self.days]


def _check_frequency(frequency: str) -> None:
    if frequency not in FREQUENCIES:
        raise ValueError(
            f"unknown frequency {frequency!r}; choose from {', '.join(FREQUENCIES)}"
        )


def _add_periods(day: date, frequency: str, periods: int) -> date:
    if frequency == "M":
        years, month = divmod(day.month - 1 + periods, 12)
        return date(day.year + years, month + 1, 1)
    return day + timedelta(days=periods * (7 if frequency == WEEKLY else 1))


@dataclass(frozen=True)
class Timeline:
    """The context window and horizon of a forecast. `frequency` defaults to weekly.

    `cutoff` is the label of the first held-out period. A forecaster uses the last `context` periods before
    the cutoff and predicts `horizon` periods starting at the cutoff.
    """

    cutoff: str = FREQUENCIES[WEEKLY].cutoff
    context: int = FREQUENCIES[WEEKLY].context
    horizon: int = FREQUENCIES[WEEKLY].horizon
    frequency: str = WEEKLY

    def __post_init__(self) -> None:
        _check_frequency(self.frequency)
        if self.context < 1 or self.horizon < 1:
            raise ValueError("context and horizon must be at least one period")
        example = FREQUENCIES[self.frequency].cutoff
        if not re.fullmatch(re.sub("[0-9]", "[0-9]", example), self.cutoff):
            raise ValueError(
                f"the cut-off must be a {self.grain} label such as {example}, not {self.cutoff!r}"
            )
        try:
            self._first_day()
        except ValueError as error:
            raise ValueError(
                f"no period {self.cutoff} begins in {self.year}, so it cannot be a cut-off"
            ) from error

    @classmethod
    def at(
        cls,
        frequency: str,
        cutoff: str | None = None,
        context: int | None = None,
        horizon: int | None = None,
    ) -> Self:
        """Create a timeline for `frequency`, using that frequency's defaults for omitted arguments."""
        _check_frequency(frequency)
        defaults = FREQUENCIES[frequency]
        values_with_defaults = zip(
            (cutoff, context, horizon),
            (defaults.cutoff, defaults.context, defaults.horizon),
        )
        return cls(
            *(
                default if value is None else value
                for value, default in values_with_defaults
            ),
            frequency,
        )

    @property
    def grain(self) -> str:
        return FREQUENCIES[self.frequency].grain

    @property
    def year(self) -> int:
        return int(self.cutoff[:4])

    @property
    def week(self) -> int:
        return int(self.cutoff[5:])

    @property
    def dates(self) -> ForecastDates:
        """The horizon's dates: every day, every Wednesday or the first of every month, depending on frequency.

        A Wednesday on 31 December is labeled week 01 of the year that is ending, so a weekly horizon containing
        one uses Thursdays instead, whose labels always increase.
        """
        first = self._first_day()
        dates = ForecastDates(
            first, _add_periods(first, self.frequency, self.horizon - 1), self.frequency
        )
        if self.frequency != WEEKLY or all(
            (day.month, day.day) != (12, 31) for day in dates.days
        ):
            return dates
        return ForecastDates(
            dates.first + timedelta(days=1), dates.last + timedelta(days=1)
        )

    @property
    def weeks(self) -> list[str]:
        """The labels of a weekly horizon, in step order."""
        return self.dates.labels

    def weeks_before(self, years: int) -> list[str]:
        """Return the horizon's week labels shifted back by `years` years, keeping the same week numbers."""
        return [f"{int(week[:4]) - years:04d}{week[4:]}" for week in self.weeks]

    def _first_day(self) -> date:
        if self.frequency == WEEKLY:
            return date.fromisocalendar(self.year, self.week, 3)
        return date.fromisoformat(f"{self.cutoff}-01"[:10])
