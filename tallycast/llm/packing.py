"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity."""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.llm.corpus import broadcast_if_small, hash_bucket, select_texts
from tallycast.llm.tokenization import broadcast_encoder
from tallycast.llm.words import (
    sizes_to_offsets,
    from_raw_bytes,
    enumerate_groups,
    split_text_batches,
)
from tallycast.workspace import materialize, get_task_count

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
SEQUENCE_BITS = 32


def split_into_pieces(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the result into pieces of at most `capacity` tokens.

    Each output row has the `doc_id`, the `piece` index, the `start` and `length` of its tokens in the document, and
    the token `ids` as little-endian uint32 values. Null or empty text yields one piece containing only `end_id`.
    Duplicate rows and rows with a null id are processed like any other.
    """
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_path, end_id)

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            token_ids, doc_offsets = encoder.value.encode(batch["text"])
            row_indices, piece_indices = enumerate_groups(
                -(-np.diff(doc_offsets) // capacity)
            )
            piece_offsets = np.append(
                doc_offsets[row_indices] + piece_indices * capacity, len(token_ids)
            )
            columns = {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": np.diff(piece_offsets),
                "ids": from_raw_bytes(token_ids.astype("<u4"), 4 * piece_offsets).cast(
                    pa.binary()
                ),
            }
            yield pa.record_batch(columns)

    return select_texts(documents).mapInArrow(tokenize_and_split, PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int, pool_size: int = 50_000) -> DataFrame:
    """Assign each piece a `sequence_id` and a contiguous `offset` in that sequence, preserving its other columns.

    Pieces are hash-partitioned into pools of about `pool_size`, regardless of source or length, and each pool is
    packed by `best_two_fit`. Each pool follows the corpus length distribution, so partitioning adds about one
    sequence per pool. Only lengths are shuffled to the pools. Equal-length pieces are assigned in stored order.
    """
    payloads = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("payload")
    )
    indexed = materialize(payloads.withColumn("row", F.monotonically_increasing_id()))
    n_pieces = indexed.count()

    def pack_pool(key: tuple[pa.Scalar, ...], pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("row")
        sequence_ids, offsets = best_two_fit(pool["length"].to_numpy(), capacity)
        sequence_ids |= key[0].as_py() << SEQUENCE_BITS
        return pa.table(
            {"row": pool["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    pools = indexed.select(
        "row",
        "payload.length",
        hash_bucket(n_pieces // pool_size + 1, "row").alias("pool"),
    )
    pools = pools.repartition(get_task_count(pieces.sparkSession), "pool").groupBy(
        "pool"
    )
    assignments = pools.applyInArrow(
        pack_pool, "row bigint, sequence_id bigint, offset bigint"
    )
    return indexed.join(broadcast_if_small(assignments, n_pieces), "row").select(
        "payload.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with concatenated `ids`, plus per-piece `doc_ids` and `offsets` for masking."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id and offset using Best-Two-Fit bin packing (Friesen and Langston, 1991).

    Each bin is filled greedily with the longest items that fit. If it then holds several items and is not full, its
    smallest item is replaced by the best-fitting pair of unpacked items, provided the pair leaves less free space.
    Single-item bins are left unchanged, as nothing would fit alongside that item in a later bin either.
    """
    if len(lengths) and not 0 < lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"every length must lie between 1 and {capacity}")
    unpacked, bins = _UnpackedItems(lengths), []
    while unpacked.sizes:
        items, free_space = [], capacity
        while size := unpacked.longest_within(free_space):
            items.append(unpacked.take(size))
            free_space -= size
        if (
            free_space
            and len(items) > 1
            and sum(pair := unpacked.best_pair_within(free_space + items[-1]))
            > items[-1]
        ):
            unpacked.put_back(items.pop())
            items.extend(map(unpacked.take, pair))
        bins.append(items)

    sizes = np.array([size for items in bins for size in items], np.int64)
    bin_ids, indices_in_bin = enumerate_groups(
        np.array([len(items) for items in bins], np.int64)
    )
    global_offsets = sizes_to_offsets(sizes)[:-1]
    slots = np.empty(len(lengths), np.int64)
    slots[np.argsort(lengths, kind="stable")] = np.argsort(sizes, kind="stable")
    return (
        bin_ids[slots],
        (global_offsets - global_offsets[np.arange(len(sizes)) - indices_in_bin])[
            slots
        ],
    )


class _UnpackedItems:
    """Multiset of unpacked items, with `counts` per size and the distinct remaining `sizes` in ascending order."""

    def __init__(self, lengths: np.ndarray):
        self.counts = np.bincount(lengths)
        self.sizes = np.flatnonzero(self.counts).tolist()

    def take(self, size: int) -> int:
        self.counts[size] -= 1
        if not self.counts[size]:
            del self.sizes[bisect_left(self.sizes, size)]
        return size

    def put_back(self, size: int) -> None:
        if not self.counts[size]:
            insort(self.sizes, size)
        self.counts[size] += 1

    def longest_within(self, free_space: int) -> int:
        """Return the largest remaining size that fits in `free_space`, or 0 if none fits."""
        index = bisect_right(self.sizes, free_space)
        return self.sizes[index - 1] if index else 0

    def best_pair_within(self, free_space: int) -> tuple[int, ...]:
        """Return the pair of sizes with the largest sum that fits, or `()`. Ties leave the smallest items unpacked."""
        sizes = np.flatnonzero(self.counts[:free_space])
        smaller = sizes[2 * sizes <= free_space][::-1]
        larger = sizes[np.searchsorted(sizes, free_space - smaller, side="right") - 1]
        sums = np.where(
            (larger > smaller) | (self.counts[smaller] > 1), larger + smaller, 0
        )
        if not sums.any():
            return ()
        return int(larger[sums.argmax()]), int(smaller[sums.argmax()])
