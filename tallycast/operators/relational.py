"""Generic relational operators that avoid single-task execution and Cartesian products."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallycast.functions.arrays import array_literal
from tallycast.workspace import checkpoint


def create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a small DataFrame from a plan literal. Unlike `createDataFrame`, reading it needs no Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(array_literal(rows, f"array<struct<{schema}>>"))
    )


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the row with the greatest `order` per key. Partial aggregation makes this safe for skewed keys."""
    values = F.struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(F.max_by(values, F.struct(*order)).alias("row"))
        .select(*keys, "row.*")
    )


def rank_rows(
    df: DataFrame, order: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based `rank` by `order` in each `within` group. Input rows must be distinct.

    Rows are range-partitioned and numbered per partition. Only per-partition counts go through the window.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*within, *order)
        .sortWithinPartitions(*within, *order)
        .withColumns(
            {"range": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
    window = Window.partitionBy(*within).orderBy("range")
    offsets = (
        partitioned.groupBy(*within, "range")
        .agg(F.count("*").alias("size"), F.min("serial").alias("first"))
        .select(
            *within,
            "range",
            (F.sum("size").over(window) - F.col("size") - F.col("first")).alias(
                "shift"
            ),
        )
    )
    # Broadcast the offsets: with one row per partition and group, they scale with partition count, not row count.
    with_offsets = partitioned.join(F.broadcast(offsets), [*within, "range"])
    return with_offsets.select(
        *df.columns, (F.col("serial") + F.col("shift")).alias("rank")
    )


def broadcast_cross_join(df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Cross join `df` with a small `dimension`, such as models or settings to compare, without shuffling `df`."""
    dimension_rows = dimension.agg(
        F.collect_list(F.struct(*dimension.columns))
    ).scalar()
    return df.withColumn("members", dimension_rows).select(
        *df.columns, F.inline("members")
    )
