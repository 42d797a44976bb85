"""Score whole documents by their probability under a recurrent language model trained on the corpus."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.batches import stream_sorted_groups
from tallycast.llm.corpus import share, text_or_empty
from tallycast.llm.gated_network import Network, log_likelihoods, train
from tallycast.llm.lm_vocabulary import (
    MIN_WORD_COUNT,
    Vocabulary,
    build_vocabulary,
    encode,
)
from tallycast.llm.words import to_raw_bytes
from tallycast.workspace import materialize

# Weight deltas are quantized to integer multiples of this step so that their sum is independent of summation order.
DELTA_QUANTIZATION_STEP = 2**-11
# Number of weights per shuffled row.
WEIGHTS_PER_BLOCK = 1 << 16
BLOCK_SCHEMA = "first bigint, size int, sums binary"


@dataclass(frozen=True)
class ModelSettings:
    """Model size and training hyperparameters.

    Every word with at least `min_word_count` training occurrences gets its own vocabulary unit, so the network grows
    with the corpus. Units are arranged in `classes` classes of `classes` slots each, and a binary tree distinguishes
    units that share a slot.

    Training texts are hash-partitioned into shards of about `shard_tokens` tokens, which are split across `stages`.
    In each stage, every shard trains a copy of the weights it uses, and the copies are averaged. All texts are used,
    and a corpus with fewer shards than stages is read multiple times. The result is independent of the number of
    cores and partitions.
    """

    cells: int = 16
    classes: int = 16
    head_words: int = 250_000
    shard_tokens: int = 1_000_000
    stages: int = 4
    learning_rate: float = 0.03
    min_updates: int = 100
    min_word_count: int = MIN_WORD_COUNT


def score_with_language_model(
    documents: DataFrame, is_training: Column, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train on the rows where `is_training` is true, then score all rows.

    Text is split on whitespace, with ASCII letters lowercased and an end token appended. Each output row has
    `doc_id`, `is_training`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, and the log10
    probability of the full text under an add-one smoothed unigram model (`base_score`) and the network (`score`).

    Null or empty text becomes a single end token. Duplicate rows and rows with a null id each count in training and
    each produce an output row. With no training rows, `base_score` is 0 and the network is uniform over its units.
    """
    is_training = F.coalesce(is_training, F.lit(False)).alias("is_training")
    corpus = documents.select(
        F.col("doc_id").cast("bigint"), is_training, text_or_empty().alias("text")
    )
    training = corpus.filter("is_training")
    vocabulary = build_vocabulary(
        training, settings.classes**2, settings.head_words, settings.min_word_count
    )
    encoded = materialize(
        encode(corpus, vocabulary.units).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    network = fit_network(encoded.filter("is_training"), vocabulary, settings)

    scored = _with_unit_scores(encoded, network, vocabulary.units.masses)
    scored = scored.join(_aggregate_tail_words(encoded, vocabulary), "row", "left")
    log_count_sum = F.col("head_log") + F.coalesce("tail_log", F.lit(0.0))
    total_mass = vocabulary.n_tokens + vocabulary.n_types + 1
    return scored.select(
        "doc_id",
        "is_training",
        "n_tokens",
        (F.col("n_head") + F.coalesce("n_tail", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.n_tokens).cast("bigint").alias("train_tokens"),
        (log_count_sum - F.col("n_tokens") * float(np.log10(total_mass))).alias(
            "base_score"
        ),
        (log_count_sum + F.col("unit_log")).alias("score"),
    )


def fit_network(
    encoded: DataFrame, vocabulary: Vocabulary, settings: ModelSettings
) -> Network:
    """Train on all `encoded` texts by parameter averaging. Only aggregated updates are collected to the driver."""
    network = Network.untrained(
        vocabulary.units.masses, settings.cells, side=settings.classes
    )
    n_shards = -(-vocabulary.n_tokens // settings.shard_tokens)
    if not n_shards:
        return network
    n_rounds = min(settings.stages, n_shards)
    shard = F.col("shard")
    sharded = _with_shards(encoded, n_shards).withColumns(
        {"turn": shard % n_rounds, "shard": F.floor(shard / n_rounds)}
    )
    for stage in range(settings.stages):
        stage_texts = sharded.filter(F.col("turn") == stage % n_rounds).drop("turn")
        _train_and_average(
            stage_texts, network, vocabulary.n_tokens / n_shards, settings
        )
    return network


def _with_shards(encoded: DataFrame, n_shards: int) -> DataFrame:
    """Return `units`, `order` and `shard`. The hash includes the id to spread duplicate texts across shards."""
    sort_key = F.xxhash64("doc_id", "units")
    return encoded.select(
        "units",
        sort_key.alias("order"),
        F.pmod(sort_key, F.lit(n_shards)).alias("shard"),
    )


def _train_and_average(
    sharded: DataFrame,
    network: Network,
    avg_shard_tokens: float,
    settings: ModelSettings,
) -> None:
    """Update the weights in place by the mean shard delta, weighting each by its token count over `avg_shard_tokens`.

    Each partition sums its shards' deltas before the shuffle. An extra block after the last weight holds the token
    count, split into high and low parts to avoid overflow.
    """
    spark = sharded.sparkSession
    n_weights = len(network.weights)
    broadcast_layout = share(spark, network._replace(weights=None))
    broadcast_weights = spark.sparkContext.broadcast(network.weights)

    def train_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial_network = broadcast_layout.value._replace(
            weights=broadcast_weights.value
        )
        delta_sums = np.zeros(n_weights, np.int32)
        n_tokens = 0
        for shard in stream_sorted_groups(batches, "shard"):
            for chunk in _iter_shard_chunks(
                shard, max_bytes=32 * settings.shard_tokens
            ):
                units = to_raw_bytes(chunk["units"].combine_chunks())[0].view("<u4")
                _accumulate_weight_deltas(
                    delta_sums,
                    initial_network,
                    units,
                    len(units) / avg_shard_tokens,
                    settings,
                )
                n_tokens += len(units)
        if n_tokens:
            yield from (
                _compress_block(offset, delta_sums[offset:][:WEIGHTS_PER_BLOCK])
                for offset in range(0, n_weights, WEIGHTS_PER_BLOCK)
            )
            yield _compress_block(
                n_weights, np.array(divmod(n_tokens, 1 << 16), np.int32)
            )

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for offset, blocks in groupby(_decompress_blocks(batches), itemgetter(0)):
            yield _compress_block(offset, sum(block for _, block in blocks))

    n_partitions = spark.sparkContext.defaultParallelism
    partitioned = sharded.repartitionById(
        n_partitions, F.col("shard").cast("int")
    ).sortWithinPartitions("shard", "order")
    blocks = partitioned.mapInArrow(train_shards, BLOCK_SCHEMA).repartition(
        n_partitions, "first"
    )
    totals = (
        blocks.sortWithinPartitions("first")
        .mapInArrow(sum_blocks, BLOCK_SCHEMA)
        .toArrow()
    )
    broadcast_layout.destroy()
    broadcast_weights.destroy()
    for _, (high, low) in _decompress_blocks(
        totals.filter(pc.field("first") == n_weights).to_batches()
    ):
        scale = (
            DELTA_QUANTIZATION_STEP * avg_shard_tokens / ((int(high) << 16) + int(low))
        )
        for offset, delta_sums in _decompress_blocks(totals.to_batches()):
            if offset < n_weights:
                network.weights[offset : offset + len(delta_sums)] += scale * delta_sums


def _accumulate_weight_deltas(
    delta_sums: np.ndarray,
    network: Network,
    units: np.ndarray,
    scale: float,
    settings: ModelSettings,
) -> None:
    """Train the subnetwork used by `units`, then scale and quantize its weight deltas and add them to `delta_sums`."""
    is_used = np.bincount(units) > 0
    subnetwork, row_indices = network.part(np.flatnonzero(is_used))
    remapped_units = (np.cumsum(is_used, dtype=np.int32) - 1).take(units)
    deltas = train(
        subnetwork, remapped_units, settings.learning_rate, settings.min_updates
    ).weights
    deltas -= subnetwork.weights
    deltas *= scale / DELTA_QUANTIZATION_STEP
    for table, rows, values in zip(
        network.tables(delta_sums),
        row_indices,
        subnetwork.tables(np.rint(deltas, out=deltas)),
    ):
        table[rows] += values.astype(np.int32)


def _compress_block(offset: int, sums: np.ndarray) -> pa.RecordBatch:
    """Compress `sums` into a `BLOCK_SCHEMA` row. Values are mostly small, so byte shuffling improves compression."""
    byte_planes = sums.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()
    compressed = pa.compress(byte_planes, "zstd", asbytes=True)
    return pa.record_batch(
        {
            "first": [offset],
            "size": pa.array([len(sums)], pa.int32()),
            "sums": [compressed],
        }
    )


def _decompress_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for offset, size, compressed in zip(*batch.columns):
            byte_planes = np.frombuffer(
                pa.decompress(compressed.as_buffer(), 4 * size.as_py(), "zstd"),
                np.uint8,
            )
            yield offset.as_py(), np.stack(byte_planes.reshape(4, -1), axis=1).view(
                "<i4"
            ).ravel()


def _iter_shard_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Yield a shard as one table, or in chunks if skew from duplicate rows pushes it over `max_bytes`."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch["units"].nbytes
        if buffered_bytes > max_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _with_unit_scores(
    encoded: DataFrame, network: Network, masses: np.ndarray
) -> DataFrame:
    """Add `unit_log`, the sum of log10(P(unit | preceding units) / unit mass) over each text."""
    broadcast_metadata = share(
        encoded.sparkSession, (network._replace(weights=None), np.log(masses))
    )
    broadcast_weights = encoded.sparkSession.sparkContext.broadcast(network.weights)

    def score(texts: pa.Array) -> pa.Array:
        (data, offsets), (layout, log_masses) = (
            to_raw_bytes(texts),
            broadcast_metadata.value,
        )
        units, bounds = data.view("<u4"), offsets // 4
        log_mass_sums = [
            log_masses[text].sum() for text in np.split(units, bounds[1:-1])
        ]
        return pa.array(
            (
                log_likelihoods(
                    layout._replace(weights=broadcast_weights.value), units, bounds
                )
                - log_mass_sums
            )
            / np.log(10)
        )

    return encoded.withColumn("unit_log", F.arrow_udf(score, "double")("units")).drop(
        "units", "tail_words"
    )


def _aggregate_tail_words(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count the known tail words per `row` and sum their log counts. Hot keys are in the head, so they skip this join."""
    words = encoded.select("row", F.explode("tail_words").alias("word")).join(
        vocabulary.counts, "word"
    )
    return words.groupBy("row").agg(
        F.count("*").alias("n_tail"), F.sum(F.log10(F.col("n") + 1)).alias("tail_log")
    )
