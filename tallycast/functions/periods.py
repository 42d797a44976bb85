"""Column expressions for period labels.

A week label combines the *calendar* year with the ISO week, so 2016-01-01 is `2016-53` and 2019-12-30 is
`2019-01`. Panels, records and forecasts all use these labels, which sort lexicographically.
`iso_week_label` is the corrected form, which does not split weeks at the year boundary.
"""

import re
from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Grain(NamedTuple):
    """A time granularity. Events are grouped by a cheap date-derived `key`, and `label` is computed once per group."""

    key: Callable[[Column], Column]
    label: Callable[[Column], Column]
    pattern: str


def iso_year(time: Column) -> Column:
    """Return the ISO week-numbering year of `time`."""
    return F.extract(F.lit("YEAROFWEEK"), time)


def _zero_pad(number: Column, width: int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def _format_dashed_key(key: Column) -> Column:
    """Format a key like 201653 as `2016-53`."""
    return F.overlay(_zero_pad(key, 6), F.lit("-"), 5, 0)


_THURSDAY = 3
_DAY = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_PART_OF_YEAR = "[0-9]{4}-[0-9]{2}"

GRAINS = {
    "date": Grain(lambda day: day, lambda day: day, _DAY),
    "year_week": Grain(
        lambda day: F.year(day) * 100 + F.weekofyear(day),
        _format_dashed_key,
        _PART_OF_YEAR,
    ),
    "year": Grain(F.year, lambda year: _zero_pad(year, 4), "[0-9]{4}"),
    "month": Grain(F.month, lambda month: _zero_pad(month, 2), "[0-9]{2}"),
    "iso_year_week": Grain(
        lambda day: iso_year(day) * 100 + F.weekofyear(day),
        _format_dashed_key,
        _PART_OF_YEAR,
    ),
    "year_month": Grain(
        lambda day: F.year(day) * 100 + F.month(day), _format_dashed_key, _PART_OF_YEAR
    ),
    "week_start": Grain(lambda day: F.trunc(day, "week"), lambda monday: monday, _DAY),
}


def _get_grain(name: str) -> Grain:
    if name not in GRAINS:
        raise ValueError(f"unknown grain {name!r}; choose from {', '.join(GRAINS)}")
    return GRAINS[name]


def period_key(grain: str, time: Column) -> Column:
    """Return the numeric or date grouping key for the period of `time`, to be formatted by `period_label`."""
    return _get_grain(grain).key(F.to_date(time))


def period_label(grain: str, key: Column) -> Column:
    """Return the label for a `period_key`: a string, or a date for the `date` and `week_start` grains."""
    return _get_grain(grain).label(key)


def period_of(grain: str, time: Column) -> Column:
    """Return the period label of `time` at one of the `GRAINS`. The `month` grain ignores the year."""
    return period_label(grain, period_key(grain, time))


def week_label(time: Column) -> Column:
    return period_of("year_week", time)


def iso_week_label(time: Column) -> Column:
    return period_of("iso_year_week", time)


def year_month_label(time: Column) -> Column:
    return period_of("year_month", time)


def is_period_label(grain: str, text: Column) -> Column:
    """Check whether `text` matches the label format of `grain`. Null input returns false."""
    return text.isNotNull() & text.rlike(rf"\A{_get_grain(grain).pattern}\z")


def validate_period_label(grain: str, label: str) -> None:
    """Raise ValueError if `label` does not match the format of `grain`, as string comparisons would be wrong."""
    if not re.fullmatch(_get_grain(grain).pattern, label):
        raise ValueError(f"{label!r} is no label of the grain {grain}")


def is_week_label(text: Column) -> Column:
    return is_period_label("year_week", text)


def label_year(label: Column) -> Column:
    return F.substring(label, 1, 4).try_cast("int")


def label_week(label: Column) -> Column:
    return F.substring(label, 6, 2).try_cast("int")


def week_label_to_key(label: Column) -> Column:
    """Convert a week label to its numeric `period_key`, avoiding the sort that Spark needs for min/max on strings."""
    return label_year(label) * 100 + label_week(label)


def step_date(start_date: date, step: Column) -> Column:
    """Return the date of a 1-based weekly forecast step."""
    return F.date_add(F.lit(start_date), (step - 1) * 7)


def _year_start(year: Column) -> Column:
    return F.make_date(year, F.lit(1), F.lit(1))


def _year_end(year: Column) -> Column:
    return F.make_date(year, F.lit(12), F.lit(31))


def labels_of_year(year: Column) -> Column:
    """Return all week labels in a calendar year, in lexicographic order."""
    has_week_53 = (F.weekofyear(_year_start(year)) == 53) | (
        F.weekofyear(_year_end(year)) == 53
    )
    weeks = F.sequence(F.lit(1), F.when(has_week_53, 53).otherwise(52))
    return F.transform(weeks, lambda week: _format_dashed_key(year * 100 + week))


def label_days(label: Column) -> Column:
    """Return the dates that map to a week label. This scans the whole year, so call it on distinct labels."""
    year, week = label_year(label), label_week(label)
    days = F.sequence(F.unix_date(_year_start(year)), F.unix_date(_year_end(year)))
    return F.filter(
        F.transform(days, F.date_from_unix_date), lambda day: F.weekofyear(day) == week
    )


def week_month(year: Column, week: Column) -> Column:
    """Return the month containing most of the dates labelled with `year` and `week`, or null if there are none.

    This is the month of the week's Thursday, unless the label covers only the January days of the prior year's week 53.
    """
    year_start = _year_start(year)
    thursday = F.date_add(
        year_start, F.pmod(_THURSDAY - F.weekday(year_start), 7) + (week - 1) * 7
    )
    has_thursday = week.between(1, 52) | ((week == 53) & (F.month(thursday) == 12))
    contains_year_start = F.weekofyear(year_start) == week
    return F.when(has_thursday, F.month(thursday)).when(contains_year_start, 1)
