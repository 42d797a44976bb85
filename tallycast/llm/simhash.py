"""Cluster near-duplicate documents by SimHash, using Golay-code join keys and exact Hamming distance checks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.batches import map_batches
from tallycast.llm import golay
from tallycast.llm.corpus import broadcast_if_small, hash_bucket, row_key, text_or_empty
from tallycast.llm.words import (
    sizes_to_offsets,
    enumerate_groups,
    apply_numeric_text_udf,
    to_raw_bytes,
    split_words,
)
from tallycast.operators.components import connected_components
from tallycast.workspace import materialize, get_task_count

HASH_SEED = 42
HASHES_PER_CALL = 1 << 16

# Target number of fingerprints per home cell. Cell keys get longer as the corpus grows to stay near it.
HOMES_PER_CELL = 256
# Target rows per group that a task holds in memory, and comparisons per vectorized step within a group.
GROUP_ROWS = 100_000
COMPARISONS_PER_STEP = 1 << 18


def near_duplicate_groups(
    documents: DataFrame,
    shingle_size: int = 4,
    max_distance: int = 4,
    tile_size: int = 4096,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (64 bits as a bigint) and `component_id` for every row.

    Fingerprints are linked if their Hamming distance is at most `max_distance`, with no false negatives.
    `component_id` is the smallest id in the connected component. Null texts and texts without words have
    fingerprint 0 and are linked like any other. Duplicate rows each produce an output row. Rows with a null id are
    linked too, but `component_id` is null only if all ids in the component are null.
    """
    return _assign_components(documents, shingle_size, max_distance, tile_size).select(
        "document.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_size: int = 4,
    max_distance: int = 4,
    tile_size: int = 4096,
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id, preserving all columns.

    Ties on the id are broken by the text hash, and any remaining ties are broken arbitrarily.
    """
    is_leader = (F.col("document") == F.col("leader")).alias("stays")
    key_counts = (
        _assign_components(documents, shingle_size, max_distance, tile_size)
        .groupBy("document", is_leader)
        .count()
    )
    duplicate_keys = materialize(
        key_counts.filter(~F.col("stays") | (F.col("count") > 1))
    )
    n_duplicate_keys, n_duplicated_leaders = duplicate_keys.agg(
        F.count("*"), F.count_if("stays")
    ).first()

    def join_on_row_key(keys: DataFrame, n_keys: int, how: str) -> DataFrame:
        keys = broadcast_if_small(keys.select("document"), n_keys)
        return documents.join(keys, row_key(documents) == keys["document"], how)

    unique_df = join_on_row_key(duplicate_keys, n_duplicate_keys, "left_anti")
    if not n_duplicated_leaders:
        return unique_df
    leaders_df = join_on_row_key(
        duplicate_keys.filter("stays"), n_duplicated_leaders, "left_semi"
    )
    return unique_df.union(
        leaders_df.groupBy(row_key(leaders_df))
        .agg(F.first(F.struct("*")).alias("row"))
        .select("row.*")
    )


def fingerprint(text: Column, shingle_size: int = 4) -> Column:
    """Compute the SimHash: a bit is set if it is set in over half the shingles' XXH64 hashes, counting duplicates.

    A shingle is `shingle_size` ASCII-lowercased words joined by spaces. A shorter text forms a single shingle.
    """
    return apply_numeric_text_udf(
        lambda texts: _compute_fingerprints(texts, shingle_size), "bigint", text
    )


def link_fingerprints(
    nodes: DataFrame, max_distance: int, tile_size: int = 4096
) -> DataFrame:
    """Return edges (`member`, smaller `anchor`) that connect all pairs of fingerprints within `max_distance`.

    `nodes` must have distinct `fingerprint` values. A cell with more than `tile_size` home or probe entries is split
    into tiles. Each task returns a spanning forest of its matches, so a dense cluster of near-duplicates produces
    about as many edges as it has members.
    """
    n_nodes = nodes.count()
    n_tasks = get_task_count(nodes.sparkSession)
    second_bits = min(
        (int(n_nodes / HOMES_PER_CELL) >> golay.INDEX_BITS).bit_length(),
        golay.INDEX_BITS,
    )
    decoder = golay.Decoder.build(2 * max_distance // 3)

    def assign_cells(batch: pa.RecordBatch) -> pa.RecordBatch:
        fingerprints = batch["fingerprint"].to_numpy()
        home_cells = golay.cells(decoder, fingerprints, 0, second_bits)
        probe_cells = np.sort(
            golay.cells(decoder, fingerprints, max_distance, second_bits), axis=1
        )
        rows, columns = np.nonzero(np.diff(probe_cells, axis=1, prepend=-1))
        cell = probe_cells[rows, columns]
        is_home = (home_cells[rows].T == cell).any(axis=0)
        return pa.record_batch(
            {"cell": cell, "is_home": is_home, "fingerprint": fingerprints[rows]}
        )

    def find_edges(group: pa.Table) -> pa.Table:
        return _find_spanning_edges(group, max_distance)

    partitioned_df = nodes.select("fingerprint").repartition(n_tasks, "fingerprint")
    entries = materialize(
        map_batches(
            partitioned_df,
            assign_cells,
            "cell int, is_home boolean, fingerprint bigint",
        )
    )
    tiles = _assign_tiles(entries, tile_size).withColumn(
        "group", hash_bucket(entries.count() // GROUP_ROWS + n_tasks, "tile")
    )
    return (
        tiles.repartition(n_tasks, "group")
        .groupBy("group")
        .applyInArrow(find_edges, "member bigint, anchor bigint")
    )


def _assign_components(
    documents: DataFrame, shingle_size: int, max_distance: int, tile_size: int
) -> DataFrame:
    """Return `document`, `fingerprint` and the component's `leader`. Fingerprints are deduplicated before any join."""
    fingerprint_col = fingerprint(text_or_empty(), shingle_size).alias("fingerprint")
    fingerprints_df = materialize(
        documents.select(row_key(documents).alias("document"), fingerprint_col)
    )
    rank = F.struct(F.col("document.doc_id").isNull().alias("is_unnamed"), "document")
    nodes = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(rank).alias("rank"))
    )
    components = connected_components(link_fingerprints(nodes, max_distance, tile_size))
    node_roots = nodes.join(
        components.withColumnRenamed("member", "fingerprint"), "fingerprint", "left"
    )
    node_roots = materialize(
        node_roots.select(
            "fingerprint", "rank", F.coalesce("anchor", "fingerprint").alias("root")
        )
    )
    leaders = materialize(
        node_roots.groupBy("root").agg(F.min("rank")["document"].alias("leader"))
    )
    return fingerprints_df.join(
        node_roots.join(leaders, "root").select("fingerprint", "leader"), "fingerprint"
    )


def _compute_fingerprints(texts: pa.Array, shingle_size: int) -> np.ndarray:
    words = split_words(texts)
    joined = pc.binary_join(
        pa.ListArray.from_arrays(
            [0, len(words.values)], words.values.cast(pa.binary())
        ),
        b" ",
    )
    joined = joined[0].as_py()
    word_starts = to_raw_bytes(words.values)[1] + np.arange(len(words.values) + 1)
    widths = np.minimum(words.counts, shingle_size)
    n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
    rows, starts = enumerate_groups(n_shingles)
    starts += words.bounds[rows]
    hashes = np.fromiter(
        _hash_shingles(
            joined, word_starts[starts], word_starts[starts + widths[rows]] - 1
        ),
        np.uint64,
    )

    fingerprints = np.zeros(len(texts), np.uint64)
    nonempty_rows = np.flatnonzero(n_shingles)
    offsets = sizes_to_offsets(n_shingles)[nonempty_rows]
    for shift in map(np.uint64, range(32)):
        # Count two bit positions per sum by packing the counters into the low and high 32 bits.
        bit_counts = np.add.reduceat(hashes >> shift & np.uint64(1 << 32 | 1), offsets)
        for lane_shift in map(np.uint64, (0, 32)):
            is_majority = (
                2 * (bit_counts >> lane_shift & np.uint64(0xFFFFFFFF))
                > n_shingles[nonempty_rows]
            )
            fingerprints[nonempty_rows] |= (
                is_majority.astype(np.uint64) << shift + lane_shift
            )
    return fingerprints.view(np.int64)


def _hash_shingles(
    joined: bytes, starts: np.ndarray, ends: np.ndarray
) -> Iterator[int]:
    digest = xxhash.xxh64_intdigest
    for batch_start in range(0, len(starts), HASHES_PER_CALL):
        spans = zip(
            *(
                offsets[batch_start : batch_start + HASHES_PER_CALL].tolist()
                for offsets in (starts, ends)
            )
        )
        yield from [digest(joined[start:end], HASH_SEED) for start, end in spans]


def _assign_tiles(entries: DataFrame, tile_size: int) -> DataFrame:
    """Split skewed cells into one tile per (home bucket, probe bucket) pair. Every entry is a probe of its cell."""
    bucket_counts = entries.groupBy("cell").agg(
        F.greatest(F.ceil(F.count_if("is_home") / tile_size), F.lit(1)).alias(
            "home_shares"
        ),
        F.ceil(F.count("*") / tile_size).alias("probe_shares"),
    )
    entries = entries.join(
        materialize(bucket_counts.filter("probe_shares > 1")), "cell", "left"
    ).fillna(1, bucket_counts.columns[1:])
    home_bucket = hash_bucket(F.col("home_shares"), "fingerprint")
    probe_bucket = hash_bucket(F.col("probe_shares"), "fingerprint")

    def list_buckets(count_col: str) -> Column:
        return F.sequence(F.lit(0), F.col(count_col) - 1)

    def build_tile_entry(home_idx: Column, probe_idx: Column) -> Column:
        return F.struct(
            F.xxhash64("cell", home_idx, probe_idx).alias("tile"),
            (F.col("is_home") & (home_idx == home_bucket)).alias("is_home"),
            (probe_idx == probe_bucket).alias("is_probe"),
        )

    probe_tiles = F.transform(
        list_buckets("home_shares"),
        lambda bucket: build_tile_entry(bucket, probe_bucket),
    )
    other_buckets = F.filter(
        list_buckets("probe_shares"),
        lambda bucket: F.col("is_home") & (bucket != probe_bucket),
    )
    home_tiles = F.transform(
        other_buckets, lambda bucket: build_tile_entry(home_bucket, bucket)
    )
    return entries.select("fingerprint", F.inline(F.concat(probe_tiles, home_tiles)))


def _find_spanning_edges(group: pa.Table, max_distance: int) -> pa.Table:
    group = group.sort_by("tile")
    tiles, is_home, is_probe = (
        group[name].to_numpy() for name in ("tile", "is_home", "is_probe")
    )
    fingerprints, nodes = np.unique(
        group["fingerprint"].to_numpy(), return_inverse=True
    )
    bits = fingerprints.view(np.uint64)
    parents = np.arange(len(fingerprints))
    for start, end in pairwise(
        [0, *(np.flatnonzero(tiles[1:] != tiles[:-1]) + 1).tolist(), len(tiles)]
    ):
        home_nodes = nodes[start:end][is_home[start:end]]
        probe_nodes = nodes[start:end][is_probe[start:end]]
        if len(home_nodes) and end - start > 1:
            for src, dst in _find_unconnected_close_pairs(
                bits, parents, home_nodes, probe_nodes, max_distance
            ):
                _union_components(parents, src, dst)
    roots = _find_roots(parents, np.arange(len(fingerprints)))
    is_non_root = roots != np.arange(len(fingerprints))
    return pa.table(
        {
            "member": fingerprints[is_non_root],
            "anchor": fingerprints[roots[is_non_root]],
        }
    )


def _find_unconnected_close_pairs(
    bits: np.ndarray,
    parents: np.ndarray,
    home_nodes: np.ndarray,
    probe_nodes: np.ndarray,
    max_distance: int,
) -> Iterable[tuple[np.ndarray, np.ndarray]]:
    """Compare a tile's candidates in batches, yielding pairs within `max_distance` that are not yet connected."""
    batch_size = COMPARISONS_PER_STEP // len(home_nodes) + 1
    for start in range(0, len(probe_nodes), batch_size):
        batch = probe_nodes[start : start + batch_size]
        distances = np.bitwise_count(bits[batch, None] ^ bits[home_nodes])
        is_close = (distances > 0) & (distances <= max_distance)
        if is_close.any():
            rows, columns = np.nonzero(
                is_close
                & (
                    _find_roots(parents, batch)[:, None]
                    != _find_roots(parents, home_nodes)
                )
            )
            yield batch[rows], home_nodes[columns]


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Find each node's root in a union-find forest, applying path halving in place."""
    while not np.array_equal(parent_nodes := parents[nodes], nodes):
        parents[nodes] = parents[parent_nodes]
        nodes = parents[nodes]
    return nodes


def _union_components(parents: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    while len(src):
        src = _find_roots(parents, src)
        dst = _find_roots(parents, dst)
        src, dst = np.maximum(src, dst)[src != dst], np.minimum(src, dst)[src != dst]
        np.minimum.at(parents, src, dst)
