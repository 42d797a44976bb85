"""Column expressions for parsing counts from strings and computing forecast error metrics."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default digit limit for an input count, and the maximum number of digits a double represents exactly.
DEFAULT_COUNT_DIGITS = 9
MAX_EXACT_DIGITS = 15


def _count_pattern(max_digits: int) -> str:
    return rf"[0-9]{{1,{max_digits}}}+(?:[.]0)?+"


def is_count(text: Column, max_digits: int = DEFAULT_COUNT_DIGITS) -> Column:
    """Check whether `text` is a valid count like `26` or `26.0`; `NaN`, `-1.0`, `1,204` and `<5` are invalid."""
    return text.rlike(rf"\A{_count_pattern(max_digits)}\z")


def parse_count(text: Column, max_digits: int = DEFAULT_COUNT_DIGITS) -> Column:
    """Parse `text` as a count, returning null if it is invalid."""
    return F.when(is_count(text, max_digits), text.try_cast("double"))


def parse_clean_counts(raw_counts: Column) -> Column:
    """Cast an array to doubles if one regex match on its joined text finds only counts and nulls; else return null.

    An element containing the separator, like `1,204`, may pass the regex but then fails the cast.
    """
    is_clean = F.array_join(raw_counts, ",").rlike(
        rf"\A(?:{_count_pattern(DEFAULT_COUNT_DIGITS)}(?:,|\z))*+\z"
    )
    return F.when(is_clean, raw_counts.try_cast("array<double>"))


def parse_counts(raw_counts: Column) -> Column:
    """Parse an array of count strings. Invalid elements become null in place; a null array becomes empty."""
    return F.coalesce(
        parse_clean_counts(raw_counts),
        F.transform(raw_counts, lambda text: parse_count(text)),
        F.array(),
    )


def is_finite(value: Column) -> Column:
    """Check that `value` is neither infinite nor NaN, which Spark orders above infinity. Null input returns null."""
    return F.abs(value) < float("inf")


def rmse(error: Column) -> Column:
    """Aggregate the non-null errors into a root mean squared error."""
    return F.sqrt(F.avg(error * error))


def rmse_from_sums(squared_error: Column, n_points: Column) -> Column:
    """Compute the RMSE from a sum of squared errors, or null if `n_points` is 0."""
    return F.sqrt(F.try_divide(squared_error, n_points))


def percentiles(
    value: Column, percents: Sequence[int], rank_error: float
) -> list[Column]:
    """Return approximate percentiles named like `p50` from one shared sketch, within a relative `rank_error`."""
    estimates = F.percentile_approx(
        value, [percent / 100 for percent in percents], round(1 / rank_error)
    )
    return [
        estimates[index].alias(f"p{percent}") for index, percent in enumerate(percents)
    ]


def band_breach_direction(actual: Column, low: Column, high: Column) -> Column:
    """Return `below` or `above` if `actual` is strictly outside a finite band with `low <= high`, else null."""
    is_valid_band = is_finite(low) & is_finite(high) & (low <= high)
    return F.when(
        is_valid_band, F.when(actual < low, "below").when(actual > high, "above")
    )
