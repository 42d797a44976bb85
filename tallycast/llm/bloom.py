"""Find candidate duplicate keys with a pair of Bloom filters that track hashes seen once and seen twice.

These are blocked Bloom filters: each hash sets `BITS_PER_HASH` bits in one 64-bit block. Tasks build partial pairs
that merge in any order: a bit is seen twice if either pair saw it twice, or if both saw it once. No single node holds
a full filter during the build, and there are no false negatives.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.llm.corpus import broadcast_if_small
from tallycast.workspace import materialize, get_task_count

BLOCK_BITS = 64
BITS_PER_HASH = 3
MAX_SHARD_BLOCKS = 1 << 19


@dataclass(frozen=True)
class DuplicateBloomFilter:
    """The seen-twice Bloom filter, stored as a DataFrame of its non-zero blocks."""

    blocks: DataFrame
    n_blocks: int

    def suspects(self, df: DataFrame, hash_col: Column) -> DataFrame:
        """Return rows whose hash may be a duplicate. A small enough filter is broadcast to avoid a shuffle."""
        blocks = broadcast_if_small(self.blocks, self.blocks.count())
        mask = F.lit(0)
        for bit in _bit_positions(hash_col):
            mask = mask.bitwiseOR(
                F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
            )
        is_set = (blocks["block"] == _block_index(hash_col, self.n_blocks)) & (
            blocks["bits"].bitwiseAND(mask) == mask
        )
        return df.join(blocks, is_set, "left_semi")


def build_duplicate_filter(
    df: DataFrame, hash_col: Column, n_bits: int
) -> DuplicateBloomFilter:
    """Build a duplicate filter from each row's 64-bit hash, using two Bloom filters of about `n_bits` each."""
    n_blocks = n_bits // BLOCK_BITS + 1
    shard_blocks = min(
        n_blocks // get_task_count(df.sparkSession) + 1, MAX_SHARD_BLOCKS
    )
    shard_bits = shard_blocks * BLOCK_BITS

    def build_partials(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit each batch's filter pair as set-bit positions grouped by shard, since per-batch filters are sparse."""
        for batch in batches:
            positions, counts = np.unique(
                batch["places"].flatten().to_numpy(), return_counts=True
            )
            shards = np.unique(positions // shard_bits)

            def group_by_shard(set_bits: np.ndarray) -> pa.ListArray:
                offsets = np.append(
                    np.searchsorted(set_bits, shards * shard_bits), len(set_bits)
                )
                return pa.ListArray.from_arrays(
                    offsets.astype(np.int32), (set_bits % shard_bits).astype(np.int32)
                )

            yield pa.record_batch(
                {
                    "shard": shards,
                    "once": group_by_shard(positions),
                    "twice": group_by_shard(positions[counts > 1]),
                }
            )

    def merge_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        seen_once, seen_twice = np.zeros((2, shard_bits), bool)
        for batch in batches:
            positions, counts = np.unique(
                batch["once"].flatten().to_numpy(), return_counts=True
            )
            seen_twice[positions[seen_once[positions] | (counts > 1)]] = True
            seen_twice[batch["twice"].flatten().to_numpy()] = True
            seen_once[positions] = True
        bits = np.packbits(seen_twice, bitorder="little").view("<i8")
        nonzero_blocks = np.flatnonzero(bits)
        yield pa.record_batch(
            {
                "block": key[0].as_py() * shard_blocks + nonzero_blocks,
                "bits": bits[nonzero_blocks],
            }
        )

    positions = F.array(
        *(
            _block_index(hash_col, n_blocks) * BLOCK_BITS + bit
            for bit in _bit_positions(hash_col)
        )
    )
    partials_df = df.select(positions.alias("places")).mapInArrow(
        build_partials, "shard bigint, once array<int>, twice array<int>"
    )
    return DuplicateBloomFilter(
        materialize(
            partials_df.groupBy("shard").applyInArrow(
                merge_shard, "block bigint, bits bigint"
            )
        ),
        n_blocks,
    )


def _block_index(hash_col: Column, n_blocks: int) -> Column:
    return F.shiftrightunsigned(hash_col, 6 * BITS_PER_HASH) % n_blocks


def _bit_positions(hash_col: Column) -> list[Column]:
    return [
        F.shiftright(hash_col, 6 * index).bitwiseAND(BLOCK_BITS - 1).cast("int")
        for index in range(BITS_PER_HASH)
    ]
