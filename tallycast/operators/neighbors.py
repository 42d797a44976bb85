"""Approximate nearest-neighbor search by correlation, avoiding an all-pairs comparison.

The n series are clustered into sqrt(n) regions with k-means. Each query series probes the regions whose centroid
correlation is within a *margin* of the nearest centroid's: one region if it is well inside a cluster, several if it
is near a boundary. The required margin depends on the data, so it is tuned: an exact search is run for a sample of
trial series, and the smallest margin that comes within tolerance of the exact result is used.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.batches import (
    ListColumn,
    map_batches,
    split_batches,
    sum_over_batches,
    to_lists,
    to_matrix,
)
from tallycast.functions.arrays import count_non_null, tail
from tallycast.operators.relational import create_literal_df
from tallycast.workspace import materialize, checkpoint, get_task_count

# With this many series on each side, a tile's correlation matrix takes 32 MB.
BLOCK_SERIES = 2000
# Candidate margins, from the nearest region only to all regions (correlations differ by at most 2).
MARGINS = np.array([0.0, *np.geomspace(0.005, 0.6, 22), 2.5])

_MATCH_SCHEMA = "series string, neighbor string, correlation double"


def find_nearest_neighbors(
    records: DataFrame,
    k: int = 5,
    weeks: int = 104,
    tolerance: float = 0.02,
    block_series: int = BLOCK_SERIES,
    n_trials: int = 1000,
) -> DataFrame:
    """Find the `k` most correlated series for each record whose last `weeks` values are non-null and not constant.

    Reported correlations are exact. On average they are within about `tolerance` of the true top-k correlations,
    as measured by an exact search for `n_trials` series sampled by hash.
    """
    eligible = _select_eligible_series(records, weeks, k)
    n_candidates = eligible.filter("findable").count()
    if n_candidates < 2:
        return _select_top_matches(
            create_literal_df(records.sparkSession, [], _MATCH_SCHEMA), k
        )

    centroids = _fit_centroids(
        eligible.filter("findable"), math.isqrt(n_candidates), weeks
    )
    candidates = _with_regions(
        eligible.filter("findable"), centroids, _nearest_region_mask
    )
    candidates = checkpoint(
        candidates.select("series", "counts", F.get("regions", 0).alias("region"))
    )
    margin = _tune_margin(
        _sample_rows(eligible, n_trials, seed=2), candidates, centroids, k, tolerance
    )
    region_sizes = np.zeros(len(centroids), int)
    for region, size in candidates.groupBy("region").count().collect():
        region_sizes[region] = size
    queries = checkpoint(
        _with_regions(
            eligible,
            centroids,
            partial(_within_margin_mask, margin, region_sizes, k + 1),
        )
    )
    probes = queries.select("series", "counts", F.explode("regions").alias("region"))

    tiles = _assign_tiles(probes, candidates, block_series).groupBy(
        "region", "row", "column"
    )
    matches = tiles.applyInArrow(
        lambda tile: _match_tile(tile, weeks, k), _MATCH_SCHEMA
    )
    return _select_top_matches(matches, k)


def _select_eligible_series(records: DataFrame, weeks: int, k: int) -> DataFrame:
    """Return eligible `series` and `counts`, with `findable` true for only the first `k` + 1 identical arrays.

    No query needs more than `k` duplicates of an array, so further duplicates do not grow the candidate set.
    """
    counts = F.col("counts")
    recent = checkpoint(
        records.select("series", tail(F.col("target"), weeks).alias("counts"))
    )
    eligible = recent.filter(
        (count_non_null(counts) == weeks) & (F.array_min(counts) < F.array_max(counts))
    )
    # Spark applies the window limit in each task before the shuffle, so duplicates do not cause partition skew.
    first_copies = (
        eligible.select("series", F.xxhash64(counts).alias("content"))
        .withColumn(
            "copy", F.row_number().over(Window.partitionBy("content").orderBy("series"))
        )
        .filter(F.col("copy") <= k + 1)
    )
    joined = eligible.join(first_copies, "series", "left")
    return checkpoint(
        joined.select("series", counts, F.col("copy").isNotNull().alias("findable"))
    )


def _select_top_matches(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("series").orderBy(F.desc("correlation"), "neighbor")
    )
    return matches.select(
        "series", rank.alias("place"), "neighbor", "correlation"
    ).filter(F.col("place") <= k)


def _center_and_normalize(counts: ListColumn, weeks: int) -> np.ndarray:
    """Return mean-centered unit vectors, whose dot products equal their Pearson correlations."""
    matrix = to_matrix(counts, weeks)
    centered = matrix - matrix.mean(axis=1, keepdims=True)
    return centered / np.linalg.norm(centered, axis=1, keepdims=True)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the unordered column indices of each row's `k` highest scores, or all columns if there are fewer."""
    k = min(k, scores.shape[1])
    return np.argpartition(-scores, k - 1, axis=1)[:, :k]


def _sample_rows(df: DataFrame, sample_size: int, seed: int) -> pa.Table:
    """Collect a deterministic, hash-based sample of at most `sample_size` rows."""
    return df.orderBy(F.xxhash64("series", F.lit(seed))).limit(sample_size).toArrow()


def _fit_centroids(
    df: DataFrame, n_regions: int, weeks: int, n_iterations: int = 2
) -> np.ndarray:
    """Fit spherical k-means, initialized from randomly sampled series so that dense areas get more centroids."""
    centroids = _center_and_normalize(
        _sample_rows(df, n_regions, seed=1)["counts"], weeks
    )
    for _ in range(n_iterations):
        sums = sum_over_batches(
            df.select("counts"), partial(_sum_by_region, centroids), centroids.shape
        )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 1e-9)
    return centroids


def _sum_by_region(centroids: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    vectors = _center_and_normalize(batch["counts"], centroids.shape[1])
    sums = np.zeros_like(centroids)
    np.add.at(sums, (vectors @ centroids.T).argmax(axis=1), vectors)
    return sums


def _with_regions(
    df: DataFrame, centroids: np.ndarray, mask_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Return `series` and `counts` with the `regions` that `mask_fn` selects from the centroid correlations."""

    def add_regions(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, regions = np.nonzero(
            mask_fn(
                _center_and_normalize(batch["counts"], centroids.shape[1]) @ centroids.T
            )
        )
        offsets = np.searchsorted(rows, np.arange(len(batch) + 1)).astype(np.int32)
        return batch.append_column(
            "regions", pa.ListArray.from_arrays(offsets, regions.astype(np.int32))
        )

    schema = "series string, counts array<double>, regions array<int>"
    return map_batches(df.select("series", "counts"), add_regions, schema)


def _nearest_region_mask(scores: np.ndarray) -> np.ndarray:
    return np.arange(scores.shape[1]) == scores.argmax(axis=1, keepdims=True)


def _within_margin_mask(
    margin: float, region_sizes: np.ndarray, needed: int, scores: np.ndarray
) -> np.ndarray:
    """Select the regions within `margin`, then add the next nearest until they cover `needed` series or all series."""
    mask = scores >= scores.max(axis=1, keepdims=True) - margin
    while len(
        underfilled := np.flatnonzero(
            mask @ region_sizes < min(needed, region_sizes.sum())
        )
    ):
        mask[underfilled] |= _nearest_region_mask(
            np.where(mask[underfilled], -np.inf, scores[underfilled])
        )
    return mask


def _tune_margin(
    trials: pa.Table,
    candidates: DataFrame,
    centroids: np.ndarray,
    k: int,
    tolerance: float,
) -> float:
    """Return the smallest of `MARGINS` whose mean correlation on `trials` is within `tolerance` of an exact search."""
    search = partial(_search_trial_neighbors, trials, centroids, k)
    rank = F.row_number().over(
        Window.partitionBy("margin", "trial").orderBy(F.desc("correlation"))
    )
    mean_by_margin = dict(
        candidates.mapInArrow(search, "margin double, trial bigint, best array<double>")
        .select("margin", "trial", F.explode("best").alias("correlation"))
        .withColumn("place", rank)
        .filter(F.col("place") <= k)
        .groupBy("margin")
        .agg(F.avg("correlation"))
        .collect()
    )
    return min(
        margin
        for margin, mean in mean_by_margin.items()
        if mean >= mean_by_margin[MARGINS[-1]] - tolerance
    )


def _search_trial_neighbors(
    trials: pa.Table,
    centroids: np.ndarray,
    k: int,
    candidate_batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's top `k` correlations as `best`, for each margin and trial series."""
    weeks = centroids.shape[1]
    ids = trials["series"]
    vectors = _center_and_normalize(trials["counts"], weeks)
    nearest_scores = np.array([(centroids @ vector).max() for vector in vectors])
    top_scores = np.full((len(MARGINS), len(ids), k), -1.0)
    for batch in split_batches(candidate_batches):
        scores = vectors @ _center_and_normalize(batch["counts"], weeks).T
        scores[
            np.arange(len(ids))[:, None]
            == pc.index_in(batch["series"], ids).fill_null(-1).to_numpy()
        ] = -1
        gaps = (
            nearest_scores[:, None] - vectors @ centroids[batch["region"].to_numpy()].T
        )
        for margin_scores, margin in zip(top_scores, MARGINS):
            merged_scores = np.hstack(
                [margin_scores, np.where(gaps <= margin + 1e-12, scores, -1)]
            )
            margin_scores[:] = np.partition(merged_scores, -k, axis=1)[:, -k:]
    yield pa.record_batch(
        {
            "margin": np.repeat(MARGINS, len(ids)),
            "trial": np.tile(np.arange(len(ids)), len(MARGINS)),
            "best": to_lists(top_scores.reshape(-1, k)),
        }
    )


def _assign_tiles(
    queries: DataFrame, candidates: DataFrame, block_series: int
) -> DataFrame:
    """Hash each region's queries into row blocks and its candidates into column blocks to split skewed regions."""
    combined = queries.withColumn("seeks", F.lit(True)).unionByName(
        candidates.withColumn("seeks", F.lit(False))
    )
    is_query = F.col("seeks")
    block_counts = combined.groupBy("region").agg(
        F.ceil(F.count_if(is_query) / block_series).cast("int").alias("n_rows"),
        F.ceil(F.count_if(~is_query) / block_series).cast("int").alias("n_columns"),
    )

    def explode_block_ids(n_blocks: str, is_hashed_side: Column) -> Column:
        hashed_id = F.array(F.pmod(F.hash("series"), n_blocks))
        all_ids = F.sequence(F.lit(0), F.col(n_blocks) - 1)
        return F.explode(F.when(is_hashed_side, hashed_id).otherwise(all_ids))

    return (
        combined.join(
            materialize(block_counts.filter(F.least("n_rows", "n_columns") > 0)),
            "region",
        )
        .withColumn("row", explode_block_ids("n_rows", is_query))
        .withColumn("column", explode_block_ids("n_columns", ~is_query))
        .repartition(get_task_count(queries.sparkSession), "region", "row", "column")
    )


def _match_tile(tile: pa.Table, weeks: int, k: int) -> pa.Table:
    """Return each query's top `k` matches among the candidates in one tile, excluding self-matches."""
    is_query = tile["seeks"].to_numpy()
    vectors = _center_and_normalize(tile["counts"], weeks)
    ids = tile["series"].combine_chunks().dictionary_encode().indices.to_numpy()
    query_indices = np.flatnonzero(is_query)
    candidate_indices = np.flatnonzero(~is_query)
    scores = vectors[query_indices] @ vectors[candidate_indices].T
    scores[ids[query_indices, None] == ids[candidate_indices]] = -np.inf
    is_top_k = np.zeros(scores.shape, bool)
    if scores.size:
        np.put_along_axis(is_top_k, _top_k_indices(scores, k), True, axis=1)
    rows, columns = np.nonzero(is_top_k & np.isfinite(scores))
    return pa.table(
        {
            "series": tile["series"].take(query_indices[rows]),
            "neighbor": tile["series"].take(candidate_indices[columns]),
            "correlation": np.clip(scores[rows, columns], -1, 1),
        }
    )
