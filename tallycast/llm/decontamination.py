"""Find benchmark passages in a training corpus using a positional inverted index.

The index is partitioned by document, as in a search engine: each stored segment holds the complete postings for a
few megabytes of text. This spreads a frequent word's posting list across all segments, and neither indexing nor
searching needs a shuffle. Once built, the index can be reused for any number of benchmarks.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null text has no words.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.llm.corpus import (
    broadcast_if_small,
    hash_bucket,
    row_key,
    share,
    text_or_empty,
)
from tallycast.llm.postings import (
    POSITION_BITS,
    POSITION_MASK,
    Phrases,
    Postings,
    find_phrases,
    build_postings,
    build_item_phrases,
)
from tallycast.llm.words import (
    SPACES_AND_PUNCTUATION,
    sizes_to_offsets,
    from_raw_bytes,
    to_raw_bytes,
    split_words,
    split_text_batches,
)
from tallycast.workspace import new_temp_path

DOCUMENT_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
# The last three fields are packed arrays of little-endian 32-bit integers.
SEGMENT_SCHEMA = (
    f"documents array<{DOCUMENT_TYPE}>, n_words array<bigint>, "
    "terms binary, term_lengths binary, frequencies binary, positions binary"
)
MATCH_SCHEMA = f"document {DOCUMENT_TYPE}, item_id string, start bigint, end bigint"

# Segments are large rows. These settings keep Parquet from buffering, and readers from loading, hundreds at once.
LARGE_ROW_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}


def build_index(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Build the inverted index, write it to `path` (a new shared temp path by default) and return it."""
    spark = documents.sparkSession
    path = path or new_temp_path(spark, "postings")
    keyed_texts = documents.select(
        row_key(documents).alias("document"), text_or_empty().alias("text")
    )
    segments = keyed_texts.mapInArrow(
        lambda batches: map(_build_segment, split_text_batches(batches)), SEGMENT_SCHEMA
    )
    segments.write.options(**LARGE_ROW_OPTIONS).parquet(path)
    return spark.read.schema(SEGMENT_SCHEMA).parquet(path)


def find_matches(
    index: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    slop: int = 0,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return `document`, `item_id` (as a string) and word offsets `start` and `end` (exclusive) per matching span.

    A span is a maximal run of overlapping or adjacent matches of an item's n-grams; an item with fewer than
    `ngram_size` words is a single n-gram. Up to `slop` extra words may appear between the words of a match.
    Items are broadcast in blocks of about `block_bytes`, with one index scan per block. An item with no words
    matches nothing, and items that share an id are treated as one.
    """
    spark = index.sparkSession
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    n_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    n_blocks = n_bytes // block_bytes + 1
    path = new_temp_path(spark, "matches")
    for block_id in range(n_blocks):
        block = items.filter(hash_bucket(n_blocks, "item_id") == block_id).toArrow()
        _append_matches(index, block, ngram_size, slop, path)
    return spark.read.schema(MATCH_SCHEMA).parquet(path)


def summarize_contamination(index: DataFrame, matches: DataFrame) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit` (words covered by any span) and sorted `item_ids` for each indexed row.

    Duplicate rows and rows with a null id each get their own result. An item with a null id counts toward `n_hit`
    but is omitted from `item_ids`.
    """
    hits = matches.groupBy("document").agg(
        _count_covered_words(F.collect_set(F.struct("start", "end"))).alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    word_counts = index.select(
        F.inline(F.arrays_zip("documents", "n_words")).alias("document", "n_words")
    )
    return word_counts.join(hits, "document", "left").select(
        "document.doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, ngram_size: int = 10, slop: int = 0
) -> DataFrame:
    """Drop rows that contain an n-gram from any benchmark item, preserving all columns."""
    matches = find_matches(build_index(documents), benchmark, ngram_size, slop).select(
        "document"
    )
    matches = broadcast_if_small(matches, matches.count())
    return documents.join(
        matches, row_key(documents) == matches["document"], "left_anti"
    )


def _build_segment(piece: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(piece["text"], SPACES_AND_PUNCTUATION)
    postings = build_postings(words)
    term_bytes, offsets = to_raw_bytes(postings.terms)
    int_cols = {
        "term_lengths": np.diff(offsets),
        "frequencies": postings.frequencies,
        "positions": postings.positions,
    }
    columns = {
        "documents": pa.ListArray.from_arrays([0, len(piece)], piece["document"]),
        "n_words": pa.ListArray.from_arrays([0, len(piece)], words.counts),
        "terms": [term_bytes.tobytes()],
        **{name: [values.astype("<i4").tobytes()] for name, values in int_cols.items()},
    }
    return pa.record_batch(columns)


def _decode_postings(segment: pa.RecordBatch) -> Postings:
    lengths, frequencies, positions = (
        np.frombuffer(segment[name][0].as_py(), "<i4")
        for name in ("term_lengths", "frequencies", "positions")
    )
    return Postings(
        from_raw_bytes(segment["terms"][0].as_py(), sizes_to_offsets(lengths)),
        frequencies,
        positions,
    )


def _append_matches(
    index: DataFrame, block: pa.Table, ngram_size: int, slop: int, path: str
) -> None:
    ids = block["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    terms, groups = build_item_phrases(
        split_words(block["text"].combine_chunks(), SPACES_AND_PUNCTUATION), ngram_size
    )
    phrases = Phrases(
        terms, [(ids.indices.to_numpy()[items], ngrams) for items, ngrams in groups]
    )
    phrases_broadcast = share(index.sparkSession, (phrases, ids.dictionary))

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield _search_segment(
                    batch.slice(row, 1), *phrases_broadcast.value, slop
                )

    index.mapInArrow(search_partition, MATCH_SCHEMA).write.mode("append").parquet(path)
    phrases_broadcast.destroy()


def _search_segment(
    segment: pa.RecordBatch, phrases: Phrases, item_ids: pa.Array, slop: int
) -> pa.RecordBatch:
    """Return the merged matching spans in one segment.

    Positions are offset by item and padded after each document, so spans never merge across items or documents.
    """
    doc_offsets = sizes_to_offsets(segment["n_words"].flatten().to_numpy())
    lows = highs = np.zeros(0, np.int64)
    for items, starts, ends in find_phrases(_decode_postings(segment), phrases, slop):
        rows = np.searchsorted(doc_offsets, starts, side="right") - 1
        in_doc = ends <= doc_offsets[rows + 1]
        shifts = (items.astype(np.int64) << POSITION_BITS) + rows
        lows, highs = _merge_intervals(
            np.append(lows, (starts + shifts)[in_doc]),
            np.append(highs, (ends + shifts)[in_doc]),
        )
    padded_offsets = doc_offsets + np.arange(len(doc_offsets))
    rows = np.searchsorted(padded_offsets, lows & POSITION_MASK, side="right") - 1
    starts = (lows & POSITION_MASK) - padded_offsets[rows]
    columns = {
        "document": segment["documents"].flatten().take(rows),
        "item_id": item_ids.take(lows >> POSITION_BITS),
        "start": starts,
        "end": starts + highs - lows,
    }
    return pa.record_batch(columns)


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals."""
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = starts[1:] > ends[:-1]
    return np.append(starts[:1], starts[1:][has_gap]), np.append(
        ends[:-1][has_gap], ends[-1:]
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of one document's spans."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        n_covered = acc["words"] + max_end - F.greatest(acc["reach"], span["start"])
        return F.struct(n_covered.alias("words"), max_end.alias("reach"))

    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        F.sort_array(spans),
        F.struct(zero.alias("words"), zero.alias("reach")),
        add_span,
    )["words"]
