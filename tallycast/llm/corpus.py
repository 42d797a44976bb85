"""Corpus table reader and DataFrame helpers shared by the operators."""

import pickle
import string

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.sources.tables import table_path

WHITE_SPACE = " \t\n\x0b\x0c\r"

MAX_BROADCAST_BYTES = 64 << 20
# Estimated size of a row with a few numeric columns in a join's hash table.
NARROW_ROW_BYTES = 64


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `pages` table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return documents.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )


def row_key(documents: DataFrame) -> Column:
    """Build a document join key. Unlike `doc_id`, it is never null and distinguishes texts that share an id."""
    text = F.coalesce(documents["text"].cast("string"), F.lit(""))
    return F.struct(
        documents["doc_id"].cast("bigint").alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
    )


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if `n_rows` narrow rows fit in `MAX_BROADCAST_BYTES`, to avoid shuffling document text.

    `n_rows` may be an upper bound. Larger tables use a shuffle join; materialize them so Spark can split skewed keys.
    """
    return F.broadcast(df) if n_rows * NARROW_ROW_BYTES <= MAX_BROADCAST_BYTES else df


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size model together with its code, so executors do not need this package installed."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def hash_bucket(n_buckets: int | Column, *columns: str | Column) -> Column:
    """Hash `columns` uniformly into `n_buckets` buckets, deterministically across runs and task attempts."""
    return F.pmod(F.xxhash64(*columns), F.lit(n_buckets))
