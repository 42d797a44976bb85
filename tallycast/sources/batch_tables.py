"""Single-writer Parquet tables with exactly-once batch writes.

Each batch is written to its own directory and becomes visible only once it has a marker in `commits`. A
failure at any point therefore leaves the last committed state readable, and a replayed batch is detected
by its ID. Batch IDs may arrive in any order. This module never modifies or deletes a committed batch.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.sources.files import glob_paths, write_document
from tallycast.workspace import scratch_table

# Number of key ranges in a lookup filter. More ranges improve data skipping but lengthen the predicate.
KEY_RANGES = 16
# Sorted keys compress so well in Parquet that Spark would broadcast millions of them, so cap broadcasts by row count.
MAX_BROADCAST_ROWS = 100_000


class AppendOnlyTable:
    """An append-only table, read as the union of its committed batches."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    def batches(self) -> list[int]:
        """Return the committed batch IDs in commit order."""
        markers = glob_paths(self.spark, f"{self.path}/commits/*-batch-*")
        return [int(marker.rpartition("-batch-")[2]) for marker in markers]

    def append(self, batch: int, df: DataFrame) -> None:
        """Write `df` under the given batch ID, unless that batch is already committed."""
        committed_ids = self.batches()
        if batch not in committed_ids:
            df.write.mode("overwrite").parquet(self._folder(batch))
            write_document(
                self.spark,
                f"{self.path}/commits/{len(committed_ids):012d}-batch-{batch}",
                {"batch": batch},
            )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        paths = [
            self._folder(batch)
            for batch in (self.batches() if batch_ids is None else batch_ids)
        ]
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _folder(self, batch: int) -> str:
        return f"{self.path}/batch-{batch}"


class KeyedTable:
    """A merge-on-read table with one row per key, where each batch writes only the affected rows.

    Reads apply subsequent batches on top of the latest snapshot. A new snapshot is written every `copy_every`
    batches to keep reads cheap; earlier batch directories are then no longer read and may be expired.
    Every file is sorted by key, so lookups can skip row groups and pages outside the requested key ranges.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        copy_every: int = 16,
    ) -> None:
        self.keys = list(keys)
        self.copy_every = copy_every
        versioned_schema = f"{schema}, deleted boolean, serial int"
        self._changes = AppendOnlyTable(spark, f"{path}/changes", versioned_schema)
        self._copies = AppendOnlyTable(spark, f"{path}/copies", versioned_schema)

    def batches(self) -> list[int]:
        """Return the committed batch IDs in commit order."""
        return self._changes.batches()

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._standing(F.lit(True)).drop("deleted", "serial")

    def lookup(self, df: DataFrame) -> DataFrame:
        """Return the stored rows whose key is in `df`, which must have one row per key and is read several times."""
        candidates = self._standing(_build_key_range_filter(df, self.keys[0])).drop(
            "deleted", "serial"
        )
        return candidates.join(
            _hint_sort_merge_if_large(df.select(*self.keys)), self.keys, "left_semi"
        )

    def written_by(self, batch: int) -> DataFrame:
        """Return the rows inserted or updated by the given batch."""
        return (
            self._changes.read([batch])
            .filter(~F.col("deleted"))
            .drop("deleted", "serial")
        )

    def commit(self, batch: int, df: DataFrame) -> None:
        """Upsert `df`, which must have one row per key. Rows with `deleted` set to true are tombstones."""
        committed_ids = self.batches()
        if batch in committed_ids:
            return
        if "deleted" not in df.columns:
            df = df.withColumn("deleted", F.lit(False))
        version = len(committed_ids) + 1
        self._changes.append(
            batch,
            df.withColumn("serial", F.lit(version)).sortWithinPartitions(*self.keys),
        )
        # A snapshot's ID is the number of batches it includes.
        if version - max(self._copies.batches(), default=0) >= self.copy_every:
            self._copies.append(
                version, self._standing(F.lit(True)).sortWithinPartitions(*self.keys)
            )

    def merge(
        self, batch: int, df: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Upsert `df` (one row per key), using `combine` to reduce incoming and matching stored rows to one per key.

        The batch is materialized first so that Spark knows its size and can look up a small batch without
        shuffling the table.
        """
        committed_ids = self.batches()
        if not committed_ids:
            self.commit(batch, df)
        elif batch not in committed_ids:
            with scratch_table(df) as incoming:
                self.commit(batch, combine(self.lookup(incoming).unionByName(incoming)))

    def _standing(self, key_filter: Column) -> DataFrame:
        """Return the current row for each key matching `key_filter`. The anti join needs only later batches' keys."""
        batch_ids = self.batches()
        snapshot_ids = self._copies.batches()
        if snapshot_ids:
            versions, delta_ids = (
                self._copies.read(snapshot_ids[-1:]),
                batch_ids[snapshot_ids[-1] :],
            )
        else:
            versions, delta_ids = self._changes.read(batch_ids[:1]), batch_ids[1:]
        if delta_ids:
            versions, deltas = versions.unionByName(
                self._changes.read(delta_ids)
            ), self._changes.read(delta_ids)
            deltas = _hint_sort_merge_if_large(deltas.filter(key_filter))
            key_conditions = [versions[key] == deltas[key] for key in self.keys]
            versions = versions.join(
                deltas,
                [*key_conditions, versions["serial"] < deltas["serial"]],
                "left_anti",
            )
        return versions.filter(key_filter & ~F.col("deleted"))


def _hint_sort_merge_if_large(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join if the materialized `df` is large. Unlike a hash join, it can spill to disk."""
    return df.hint("merge") if df.count() > MAX_BROADCAST_ROWS else df


def _build_key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a Parquet pushdown filter covering every `key` value in `df`, using ranges with similar key counts."""
    partitioned_keys = (
        df.select(key).dropna().distinct().repartitionByRange(KEY_RANGES, key)
    )
    bounds = (
        partitioned_keys.groupBy(F.spark_partition_id())
        .agg(F.min(key), F.max(key))
        .collect()
    )
    return reduce(
        or_, (F.col(key).between(low, high) for _, low, high in bounds), F.lit(False)
    )
