"""Compute exact word counts for a training corpus and map words to the recurrent network's vocabulary units.

Every word that reaches a minimum count gets its own unit, with no cap on their number. Rarer words are bucketed into
units by shape (first two bytes and trailing punctuation) and split the unit's probability in proportion to their
add-one smoothed counts. The full counts stay in a table. Tasks receive only its head (the most frequent words),
which includes all single-word units.
"""

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.llm.corpus import share
from tallycast.llm.words import (
    Words,
    from_raw_bytes,
    to_raw_bytes,
    split_words,
    split_text_batches,
)
from tallycast.workspace import materialize

# Classifies a word's last byte as sentence-ending punctuation (2), other punctuation (1) or neither (0).
ENDINGS = np.array(
    [(chr(code) in string.punctuation) + (chr(code) in ".!?") for code in range(256)]
)
N_SHAPES = 3 << 16
MAX_HEAD_WORD_BYTES = 64
# Each unit has dozens of weights and needs more occurrences than weights to train them.
MIN_WORD_COUNT = 100
# Each lookup rehashes the entire head, which costs more than looking up one chunk's words, so lookups are batched.
PIECES_PER_LOOKUP = 4

ENCODED_SCHEMA = (
    "doc_id bigint, is_training boolean, units binary, n_tokens bigint, n_head bigint, head_log double, "
    "tail_words array<binary>"
)


@dataclass(frozen=True)
class Units:
    """Head words and their counts, word-to-unit and shape-to-unit mappings, and each unit's total smoothed count."""

    head_words: pa.LargeBinaryArray
    head_counts: np.ndarray
    head_units: np.ndarray
    shape_units: np.ndarray
    masses: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """Training vocabulary. `counts` has `word`, `shape` and `n` for all `n_types` words. The end token is empty."""

    counts: DataFrame
    n_tokens: int
    n_types: int
    units: Units


def build_vocabulary(
    training: DataFrame, n_units: int, head_size: int, min_count: int = MIN_WORD_COUNT
) -> Vocabulary:
    """Count the words in `training.text` and assign them to units. The number of units is a perfect square.

    A small corpus gets `n_units` units, half of which are single words. The units and the head grow as needed so
    that every word with at least `min_count` occurrences has its own unit.
    """
    partial_counts = training.select("text").mapInArrow(
        _count_batches, "word binary, shape int, n bigint"
    )
    # Batches are already pre-aggregated, so skip Spark's partial aggregation before the shuffle.
    counts = materialize(
        partial_counts.repartition("word")
        .groupBy("word", "shape")
        .agg(F.sum("n").alias("n"))
    )
    shape_stats = (
        counts.groupBy("shape")
        .agg(F.sum("n").alias("tokens"), F.count("*").alias("types"))
        .toArrow()
    )
    head, n_frequent = _select_top_words(counts, head_size, min_count)
    n_word_units = max(n_units // 2, n_frequent)
    grid_size = math.ceil(math.sqrt(n_word_units + n_units / 2))
    token_counts = shape_stats["tokens"].to_numpy()
    type_counts = shape_stats["types"].to_numpy()
    shape_masses = np.bincount(
        shape_stats["shape"].to_numpy(), token_counts + type_counts, N_SHAPES
    )
    units = _choose_units(
        head, shape_masses, grid_size**2, min(len(head), n_word_units)
    )
    return Vocabulary(counts, int(token_counts.sum()), int(type_counts.sum()), units)


def encode(documents: DataFrame, units: Units) -> DataFrame:
    """Encode documents as `ENCODED_SCHEMA`: 32-bit unit ids, summed log10(count + 1) of head words, and tail words."""
    broadcast_units = share(documents.sparkSession, units)
    return documents.mapInArrow(
        lambda batches: _encode_batches(batches, broadcast_units.value), ENCODED_SCHEMA
    )


def _select_top_words(
    counts: DataFrame, head_size: int, min_count: int
) -> tuple[pa.Table, int]:
    """Return the top `head_size` words (or all frequent words, if there are more) and the number of frequent words.

    Most words are too rare to qualify, so a histogram of the counts is used to filter them out before sorting.
    """
    is_frequent = (F.col("n") >= min_count) | (F.length("word") == 0)
    eligible = counts.filter(is_frequent | (F.length("word") <= MAX_HEAD_WORD_BYTES))
    capped_count = F.when(is_frequent, min_count).otherwise(F.col("n"))
    histogram = dict(
        sorted(eligible.groupBy(capped_count).count().collect(), reverse=True)
    )
    cutoff = next(
        (
            count
            for count, n_words in zip(histogram, accumulate(histogram.values()))
            if n_words >= head_size
        ),
        0,
    )
    n_frequent = histogram.get(min_count, 0)
    ranked = eligible.filter(is_frequent | (F.col("n") >= cutoff)).orderBy(
        F.length("word") > 0, F.desc("n"), "word"
    )
    return ranked.limit(max(head_size, n_frequent)).toArrow(), n_frequent


def _choose_units(
    head: pa.Table, shape_masses: np.ndarray, n_units: int, n_word_units: int
) -> Units:
    """Assign head words and shapes to units.

    Unit 0 is the end token, and the last unit pools the rarest shapes. Each shape unit reserves a mass of one for
    unseen words.
    """
    counts = head["n"].to_numpy()
    shapes = head["shape"].to_numpy()
    shape_masses = shape_masses - np.bincount(
        shapes[:n_word_units], counts[:n_word_units] + 1, N_SHAPES
    )
    dedicated_units = np.arange(max(n_word_units, 1), n_units - 1)
    shape_units = np.full(N_SHAPES, n_units - 1, np.uint32)
    shape_units[np.argsort(-shape_masses, kind="stable")[: len(dedicated_units)]] = (
        dedicated_units
    )
    masses = np.bincount(shape_units, shape_masses, n_units) + 1
    masses[:n_word_units] += counts[:n_word_units]
    head_units = shape_units[shapes]
    head_units[:n_word_units] = np.arange(n_word_units)
    return Units(
        head["word"].combine_chunks().cast(pa.large_binary()),
        counts,
        head_units,
        shape_units,
        masses,
    )


def _count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Arrow groups by `binary` keys about twice as fast as by `large_binary` keys.
        word_arrays = [
            split_words(chunk["text"]).with_ends().values.cast(pa.binary())
            for chunk in split_text_batches([batch])
        ]
        table = pa.table({"word": pa.chunked_array(word_arrays, pa.binary())})
        for totals in (
            table.group_by("word", use_threads=False)
            .aggregate([([], "count_all")])
            .to_batches()
        ):
            yield pa.record_batch(
                {
                    "word": totals["word"],
                    "shape": _shapes(totals["word"]),
                    "n": totals["count_all"],
                }
            )


def _encode_batches(
    batches: Iterable[pa.RecordBatch], units: Units
) -> Iterator[pa.RecordBatch]:
    chunks = split_text_batches(batches)
    head_log_counts = np.log10(units.head_counts + 1)
    while group := list(islice(chunks, PIECES_PER_LOOKUP)):
        tokenized = [split_words(chunk["text"]).with_ends() for chunk in group]
        ranks = pc.index_in(
            pa.chunked_array([words.values for words in tokenized]), units.head_words
        )
        for chunk, words in zip(group, tokenized):
            chunk_ranks = ranks[: len(words.values)]
            ranks = ranks[len(words.values) :]
            yield _encode_batch(
                chunk,
                words,
                chunk_ranks.fill_null(-1).to_numpy(),
                units,
                head_log_counts,
            )


def _encode_batch(
    batch: pa.RecordBatch,
    words: Words,
    ranks: np.ndarray,
    units: Units,
    head_log_counts: np.ndarray,
) -> pa.RecordBatch:
    """Encode one batch. `ranks` holds each word's index in the head, or -1 for tail words."""
    tail_indices = np.flatnonzero(ranks < 0)
    tail_words = words.values.take(tail_indices)
    tail_bounds = np.searchsorted(tail_indices, words.bounds).astype(np.int32)
    unit_ids = np.append(units.head_units, np.uint32(0))[ranks]
    unit_ids[tail_indices] = units.shape_units[_shapes(tail_words)]
    unit_ids[words.bounds[1:] - 1] = 0
    columns = {
        "doc_id": batch["doc_id"],
        "is_training": batch["is_training"],
        "units": from_raw_bytes(unit_ids.astype("<u4"), 4 * words.bounds).cast(
            pa.binary()
        ),
        "n_tokens": words.counts,
        "n_head": words.counts - np.diff(tail_bounds),
        "head_log": np.add.reduceat(
            np.append(head_log_counts, 0)[ranks], words.bounds[:-1]
        ),
        "tail_words": pa.ListArray.from_arrays(
            tail_bounds, tail_words.cast(pa.binary())
        ),
    }
    return pa.record_batch(columns)


def _shapes(words: pa.Array) -> np.ndarray:
    data, offsets = to_raw_bytes(words)
    data = np.append(data, np.zeros(2, np.uint8))
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    prefixes = data[starts].astype(np.int32) << 8 | data[starts + 1] * (lengths > 1)
    return ((ENDINGS[data[offsets[1:] - 1]] << 16 | prefixes) * (lengths > 0)).astype(
        np.int32
    )
