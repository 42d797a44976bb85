"""Remove lines repeated across many documents, such as licence notices, menus and signatures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.arrays import bind, length
from tallycast.llm.bloom import build_duplicate_filter
from tallycast.llm.corpus import (
    WHITE_SPACE,
    ascii_lower,
    broadcast_if_small,
    row_key,
    text_or_empty,
)
from tallycast.workspace import materialize


def drop_repeated_lines(
    documents: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    keep_first: bool = False,
    bits_per_line: int = 16,
    with_counts: bool = False,
) -> DataFrame:
    """Remove repeated lines from `text` and rejoin the rest with newlines, preserving all rows and other columns.

    The deduplication key is the line with surrounding whitespace trimmed and ASCII letters lowercased. A line is
    dropped if its key has at least `min_length` code points and occurs in at least `min_documents` documents.
    `keep_first` retains the first occurrence in the document with the lowest id. `with_counts` adds or replaces
    the columns `n_lines` and `n_dropped`.

    Bloom filters sized by `bits_per_line` select candidate duplicates. Only candidates are shuffled and compared
    as text, so the filter size affects cost but not the result.

    Null or empty text counts as one empty line and is left unchanged. Text with all its lines dropped becomes empty.
    Rows with the same id and text count as one document and get the same result. Null ids sort first.
    """
    if min_documents < 2:
        raise ValueError("a repeated line occurs in at least two documents")
    candidates = materialize(find_candidate_lines(documents, min_length, bits_per_line))
    lines_to_drop = materialize(
        _find_lines_to_drop(candidates, min_documents, keep_first)
    )
    n_dropped = lines_to_drop.agg(F.sum(F.size("numbers"))).first()[0] or 0
    lines_to_drop = broadcast_if_small(lines_to_drop, n_dropped)

    line_numbers = lines_to_drop["numbers"]
    is_unchanged = line_numbers.isNull() | F.col("text").isNull()
    updated_columns = {
        "text": F.when(is_unchanged, F.col("text")).otherwise(
            _remove_lines(line_numbers)
        )
    }
    if with_counts:
        updated_columns["n_lines"] = F.size(_split_lines()).cast("bigint")
        updated_columns["n_dropped"] = length(line_numbers).cast("bigint")
    joined = documents.join(
        lines_to_drop, row_key(documents) == lines_to_drop["document"], "left"
    )
    return joined.withColumns(updated_columns).drop(
        lines_to_drop["document"], line_numbers
    )


def find_candidate_lines(
    documents: DataFrame, min_length: int = 1, bits_per_line: int = 16
) -> DataFrame:
    """Return `document`, line `number` and `key` for every line with a duplicate key, plus a few false positives."""
    n_lines = documents.agg(F.sum(F.size(_split_lines()))).first()[0] or 0
    trimmed = F.transform(
        _split_lines(), lambda line: F.btrim(line, F.lit(WHITE_SPACE))
    )
    lines = documents.select(row_key(documents).alias("document"), "text")
    lines = lines.select("document", F.posexplode(trimmed).alias("number", "line"))
    lines = lines.filter(F.length("line") >= min_length)
    # Unicode lowercasing is several times faster than ASCII-only lowercasing, and can only add false positives.
    line_hash = F.xxhash64(F.lower(F.collate("line", "UTF8_LCASE")).cast("binary"))
    candidates = build_duplicate_filter(
        lines, line_hash, n_lines * bits_per_line
    ).suspects(lines, line_hash)
    return candidates.select(
        "document", "number", ascii_lower(F.col("line")).alias("key")
    )


def _find_lines_to_drop(
    candidates: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """Return the line `numbers` to drop per `document`. Pre-aggregating by document limits skew from hot keys."""
    per_document = candidates.groupBy("key", "document").agg(
        F.min("number").alias("number")
    )
    position = F.struct("document", "number")
    key_stats = per_document.groupBy("key").agg(
        F.count("*").alias("n_documents"), F.min(position).alias("first")
    )
    lines = candidates.join(
        materialize(key_stats.filter(F.col("n_documents") >= min_documents)), "key"
    )
    if keep_first:
        lines = lines.filter(position != F.col("first"))
    return lines.groupBy("document").agg(F.collect_set("number").alias("numbers"))


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _remove_lines(line_numbers: Column) -> Column:
    def join_retained_lines(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n")

    return bind(_split_lines(), join_retained_lines)
