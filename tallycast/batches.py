"""Helpers for converting between Arrow batches and numpy in tasks, and for aggregating per-task partial sums."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Vectors are shuffled in slices, which takes far fewer rows than one per element but still spreads across reducers.
PARTIAL_SUM_SCHEMA = "key int, offset int, sums array<double>"
SLICE_LENGTH = 16

# Series per batch: large enough to amortize numpy call overhead, small enough to fit in the CPU cache.
MAX_BATCH_ROWS = 512

ListColumn = pa.Array | pa.ChunkedArray


class FlattenedElements(NamedTuple):
    """The row index, list position and value (NaN for null) of each element in a list column."""

    rows: np.ndarray
    indexes: np.ndarray
    values: np.ndarray


def flatten(lists: ListColumn) -> FlattenedElements:
    """Flatten a list column without padding, so one long list does not inflate memory use for the other rows."""
    sizes = list_sizes(lists)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    return FlattenedElements(
        rows,
        np.arange(len(rows)) - (np.cumsum(sizes) - sizes)[rows],
        _flatten_values(lists),
    )


def list_sizes(lists: ListColumn) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)


def _flatten_values(lists: ListColumn) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False).astype(float)


def to_matrix(lists: ListColumn, width: int, align_right: bool = False) -> np.ndarray:
    """Convert lists of at most `width` numbers to matrix rows, using NaN for nulls and padding."""
    columns = np.arange(width)[::-1] if align_right else np.arange(width)
    matrix = np.full((len(lists), width), np.nan)
    matrix[columns < list_sizes(lists)[:, None]] = _flatten_values(lists)
    return matrix


def to_lists(matrix: np.ndarray, null_mask: np.ndarray | None = None) -> pa.ListArray:
    """Convert matrix rows to a list column."""
    offsets = pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32())
    return pa.ListArray.from_arrays(
        offsets, matrix.ravel(), mask=None if null_mask is None else pa.array(null_mask)
    )


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split the input into non-empty batches of at most `MAX_BATCH_ROWS` rows."""
    for batch in batches:
        for offset in range(0, len(batch), MAX_BATCH_ROWS):
            yield batch.slice(offset, MAX_BATCH_ROWS)


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.Table]:
    """Group rows sorted by the numeric column `key` into one table per value, across batch boundaries."""
    return map(pa.Table.from_batches, stream_sorted_groups(batches, key))


def stream_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Like `group_sorted_batches`, but yield batch iterators, for groups that may not fit in memory."""

    def split_by_key() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, offsets, sizes = np.unique(
                batch[key].to_numpy(), return_index=True, return_counts=True
            )
            yield from map(batch.slice, offsets, sizes)

    for _, group in groupby(split_by_key(), lambda chunk: chunk[key][0].as_py()):
        yield group


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `func` to each batch of `df`. The function must process rows independently of each other."""
    return df.mapInArrow(lambda batches: map(func, split_batches(batches)), schema)


def build_partial_sum(key: int, sums: np.ndarray) -> pa.RecordBatch:
    """Encode one task's partial sum of the vector `key` as input for `merge_partial_sums`."""
    offsets = np.append(np.arange(0, sums.size, SLICE_LENGTH), sums.size).astype(
        np.int32
    )
    slices = pa.ListArray.from_arrays(offsets, sums.astype(float).ravel())
    return pa.record_batch(
        {
            "key": np.full(len(slices), key, np.int32),
            "offset": offsets[:-1],
            "sums": slices,
        }
    )


def merge_partial_sums(partial_sums: DataFrame) -> dict[int, np.ndarray]:
    """Sum the per-task vectors element-wise by key in a shuffle, and collect the totals to the driver.

    The collected result is the size of one task's vectors, regardless of the number of tasks and rows.
    """
    slice_sums = F.array_compact(
        F.array(*(F.sum(F.get("sums", index)) for index in range(SLICE_LENGTH)))
    )
    totals = (
        partial_sums.groupBy("key", "offset")
        .agg(slice_sums.alias("sums"))
        .toArrow()
        .sort_by("offset")
    )
    rows, _, values = flatten(totals["sums"])
    keys = totals["key"].to_numpy()[rows]
    return {int(key): values[keys == key] for key in np.unique(keys)}


def sum_over_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum `func(batch)`, an array of fixed `shape`, over all batches of `df`. Used for one pass of model fitting."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield build_partial_sum(
            0, sum(map(func, split_batches(batches)), np.zeros(shape))
        )

    totals = merge_partial_sums(df.mapInArrow(sum_partition, PARTIAL_SUM_SCHEMA))
    return totals.get(0, np.zeros(shape)).reshape(shape)
