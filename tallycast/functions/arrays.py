"""Column expressions for arrays in which a null element marks a missing value at that position."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def array_literal(values: list, data_type: str | DataType) -> Column:
    """Build a single literal from a list of any length; `lit` would build one expression per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it for every array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def expand_struct_once(struct_col: Column) -> Column:
    """Expand an expensive struct into its fields so that downstream filters do not re-evaluate it."""
    return F.inline_outer(F.array(struct_col))


def length(values: Column) -> Column:
    """Return the array length, or 0 for a null array."""
    return F.coalesce(F.array_size(values), F.lit(0))


def tail(values: Column, size: int) -> Column:
    """Return the last `size` elements, or the whole array if it is shorter."""
    return F.slice(values, F.greatest(F.array_size(values) - size + 1, F.lit(1)), size)


def count_where(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the elements that satisfy `predicate`, treating a null result as false."""
    return length(F.filter(values, lambda x: predicate(x)))


def count_non_null(values: Column) -> Column:
    return length(F.array_compact(values))


def sum_non_null(values: Column) -> Column:
    return F.aggregate(F.array_compact(values), F.lit(0.0), lambda acc, x: acc + x)


def mean_non_null(values: Column) -> Column:
    """Return the mean of the non-null elements, or null if there are none."""
    return F.try_divide(sum_non_null(values), count_non_null(values))


def sort_non_null(values: Column) -> Column:
    return F.sort_array(F.array_compact(values))


def quantile_of_sorted(sorted_values: Column, quantile: float) -> Column:
    """Return the exact, linearly interpolated quantile of an ascending array, or null if it is empty."""
    rank = (F.array_size(sorted_values) - 1) * quantile
    lower_index = F.floor(rank).cast("int")
    low = F.get(sorted_values, lower_index)
    high = F.get(sorted_values, F.ceil(rank).cast("int"))
    return low + (high - low) * (rank - lower_index)


def error_sums(predicted: Column, actual: Column) -> Column:
    """Return a struct of `n_points` and total `squared_error` over positions where both arrays are non-null."""
    squared_errors = F.zip_with(predicted, actual, lambda x, y: (x - y) * (x - y))
    return bind(
        squared_errors,
        lambda errors: F.struct(
            count_non_null(errors).cast("bigint").alias("n_points"),
            sum_non_null(errors).alias("squared_error"),
        ),
    )
