"""Exact pairwise correlations between the series in a group.

To avoid a self-join, each group is split into blocks of bounded size. Each pair of blocks forms a *tile*, which
one task correlates by matrix multiplication. This spreads a very large group across many evenly sized tasks.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallycast.batches import flatten
from tallycast.operators.components import connected_components
from tallycast.operators.records import pack_histories
from tallycast.workspace import materialize, checkpoint, get_task_count

BLOCK_SERIES = 1000


def _group_by_tile(
    histories: DataFrame, group_col: str, block_series: int
) -> GroupedData:
    """Replicate each history to every tile of its `block`. A group of at most `block_series` series is one tile."""
    n_blocks = F.ceil(F.count("*") / block_series).cast("int").alias("n_blocks")
    large_groups = materialize(
        histories.groupBy(group_col).agg(n_blocks).where(F.col("n_blocks") > 1)
    )
    return (
        histories.join(large_groups, group_col, "left")
        .fillna({"n_blocks": 1})
        .withColumn("block", F.pmod(F.hash("series"), "n_blocks"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .withColumns(
            {"weeks": F.col("cells.year_week"), "counts": F.col("cells.target")}
        )
        .drop("cells", "partner", "n_blocks")
        .repartition(get_task_count(histories.sparkSession), group_col, "low", "high")
        .groupBy(group_col, "low", "high")
    )


class _Tile:
    """A tile's sorted series names, series-by-week count matrix (NaN if missing) and row indexes of its two blocks."""

    def __init__(self, table: pa.Table) -> None:
        table = table.sort_by("series")
        weeks = pc.list_flatten(table["weeks"]).combine_chunks().dictionary_encode()
        rows, _, counts = flatten(table["counts"])
        self.names = table["series"]
        self.counts = np.full((len(table), len(weeks.dictionary)), np.nan)
        self.counts[rows, weeks.indices.to_numpy()] = counts
        block, low, high = (table[name].to_numpy() for name in ("block", "low", "high"))
        self.left = np.flatnonzero(block == low)
        self.right = np.flatnonzero(block == high)
        # A block paired with itself contains every pair twice, so keep only the upper triangle.
        self.is_own_pair = (low[0] != high[0]) | (self.left[:, None] < self.right)


def compute_span_correlations(
    sparse_panel: DataFrame, cutoff: str, block_series: int = BLOCK_SERIES
) -> DataFrame:
    """Compute the correlation matrix of a weekly panel `before` the cutoff, `after` it and over `all` weeks.

    Cells missing from `sparse_panel` are treated as zero. The result has a row for every pair of series, so this suits
    category-level panels; for many series see `find_correlated_groups` and `find_nearest_neighbors`.
    """

    def get_spans(week: Column) -> Column:
        return F.array(F.when(week < cutoff, "before").otherwise("after"), F.lit("all"))

    sparse_panel = checkpoint(sparse_panel)
    weeks = (
        sparse_panel.select("year_week")
        .distinct()
        .select(F.explode(get_spans(F.col("year_week"))).alias("span"))
    )
    span_sizes = weeks.groupBy("span").agg(F.count("*").alias("n_weeks"))
    span_cells = F.filter(
        "cells", lambda cell: F.array_contains(get_spans(cell.year_week), F.col("span"))
    )
    histories = checkpoint(
        pack_histories(sparse_panel)
        .withColumn("span", F.explode(F.lit(["before", "after", "all"])))
        .join(F.broadcast(span_sizes), "span")
        .withColumn("cells", span_cells)
    )
    schema = "span string, series_a string, series_b string, n_weeks bigint, correlation double"
    return _group_by_tile(histories, "span", block_series).applyInArrow(
        _correlate_zero_filled, schema
    )


def _correlate_zero_filled(table: pa.Table) -> pa.Table:
    tile = _Tile(table)
    span = table["span"][0]
    n_weeks = table["n_weeks"][0]
    counts = np.pad(
        np.nan_to_num(tile.counts),
        ((0, 0), (0, n_weeks.as_py() - tile.counts.shape[1])),
    )
    centred = counts - counts.mean(axis=1, keepdims=True)
    norms = np.where(
        np.ptp(counts, axis=1) > 0, np.linalg.norm(centred, axis=1), np.nan
    )
    left, right = np.nonzero(tile.is_own_pair)
    rows_a = tile.left[left]
    rows_b = tile.right[right]
    products = (centred[tile.left] @ centred[tile.right].T)[left, right]
    return pa.table(
        {
            "span": pa.repeat(span, len(rows_a)),
            "series_a": tile.names.take(np.minimum(rows_a, rows_b)),
            "series_b": tile.names.take(np.maximum(rows_a, rows_b)),
            "n_weeks": pa.repeat(n_weeks, len(rows_a)),
            "correlation": pa.array(
                np.clip(products / (norms[rows_a] * norms[rows_b]), -1, 1),
                from_pandas=True,
            ),
        }
    )


def find_correlated_groups(
    histories: DataFrame,
    catalog: DataFrame,
    min_correlation: float = 0.4,
    min_weeks: int = 52,
    block_series: int = BLOCK_SERIES,
) -> DataFrame:
    """Group each agency's series into connected components, linking pairs correlated over their overlapping weeks.

    A group is identified by its smallest series name. Each tile emits at most one edge per series, which is
    enough to preserve connectivity within the tile.
    """
    histories = checkpoint(
        histories.join(catalog.select("series", "agency_id"), "series")
    )
    build_edges = partial(
        _link_tile, min_correlation=min_correlation, min_weeks=min_weeks
    )
    tiles = _group_by_tile(
        histories.where(F.size("cells") >= min_weeks), "agency_id", block_series
    )
    anchors = connected_components(
        tiles.applyInArrow(
            lambda table: build_edges(table), "member string, anchor string"
        )
    )
    member_counts = materialize(
        anchors.groupBy(F.col("anchor").alias("group_series")).count()
    )
    return (
        histories.join(anchors.withColumnRenamed("member", "series"), "series", "left")
        .withColumn("group_series", F.coalesce("anchor", "series"))
        .join(member_counts, "group_series", "left")
        .select(
            "series",
            "agency_id",
            "group_series",
            (F.zeroifnull("count") + 1).alias("group_size"),
        )
    )


def _link_tile(table: pa.Table, min_correlation: float, min_weeks: int) -> pa.Table:
    tile = _Tile(table)
    n_overlap, correlation = _correlate_pairwise_complete(
        tile.counts[tile.left], tile.counts[tile.right]
    )
    left, right = np.nonzero(
        tile.is_own_pair
        & (n_overlap >= min_weeks)
        & (correlation >= min_correlation - 1e-12)
    )
    anchors = _label_components(len(tile.counts), tile.left[left], tile.right[right])
    members = np.flatnonzero(anchors != np.arange(len(anchors)))
    return pa.table(
        {
            "member": tile.names.take(members),
            "anchor": tile.names.take(anchors[members]),
        }
    )


def _correlate_pairwise_complete(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row pair's number of overlapping weeks and its correlation over them (NaN if either is constant)."""
    has_x = np.isfinite(left).astype(float)
    has_y = np.isfinite(right).astype(float)
    # Shifting by an integer keeps the sums small and exact.
    x, y = (
        np.nan_to_num(side - np.rint(np.nanmean(side, axis=1, keepdims=True)))
        for side in (left, right)
    )
    n = has_x @ has_y.T
    sum_x = x @ has_y.T
    sum_y = has_x @ y.T
    squares_x = n * ((x * x) @ has_y.T)
    squares_y = n * (has_x @ (y * y).T)
    scaled_var_x = squares_x - sum_x**2
    scaled_var_y = squares_y - sum_y**2
    both_vary = (scaled_var_x > 1e-14 * squares_x) & (scaled_var_y > 1e-14 * squares_y)
    return n, (n * (x @ y.T) - sum_x * sum_y) / np.sqrt(
        np.where(both_vary, scaled_var_x * scaled_var_y, np.nan)
    )


def _label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label nodes 0 to n_nodes - 1 with the smallest node in their component, given edges between `src` and `dst`."""
    labels = np.arange(n_nodes)
    while (is_unmerged := labels[src] != labels[dst]).any():
        roots = labels[src[is_unmerged]], labels[dst[is_unmerged]]
        np.minimum.at(labels, np.maximum(*roots), np.minimum(*roots))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
