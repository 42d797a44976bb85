"""Phrase and proximity search in one segment of a positional index."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallycast.llm.words import (
    Words,
    sizes_to_offsets,
    enumerate_groups,
    split_ranges_by_size,
)

POSITION_BITS = 32
POSITION_MASK = (1 << POSITION_BITS) - 1

# Number of candidate start positions to intersect per batch.
CANDIDATES_PER_TURN = 1 << 20


class Postings(NamedTuple):
    """Posting lists. Term `i` occurs `frequencies[i]` times, and `positions` is sorted by term id, then position."""

    terms: pa.Array
    frequencies: np.ndarray
    positions: np.ndarray


class Phrases(NamedTuple):
    """Query phrases grouped by length. Each group holds source item indices and a matrix of indices into `terms`."""

    terms: pa.Array
    groups: list[tuple[np.ndarray, np.ndarray]]


def build_postings(words: Words) -> Postings:
    """Build posting lists for a batch of texts, numbering word positions consecutively across texts."""
    terms, term_ids = words.encoded()
    entries = np.sort(
        term_ids.astype(np.int64) << POSITION_BITS | np.arange(len(term_ids))
    )
    return Postings(
        terms, np.bincount(term_ids, minlength=len(terms)), entries & POSITION_MASK
    )


def build_item_phrases(items: Words, width: int) -> Phrases:
    """Build each item's distinct n-grams of `width` words. Shorter items yield one phrase; empty items yield none."""
    terms, term_ids = items.encoded()
    widths = np.minimum(items.counts, width)
    groups = []
    for size in np.unique(widths[widths > 0]):
        item_indices, offsets = enumerate_groups(
            np.where(widths == size, items.counts - size + 1, 0)
        )
        ngrams = np.lib.stride_tricks.sliding_window_view(term_ids, size)[
            items.bounds[item_indices] + offsets
        ]
        distinct = np.unique(
            np.column_stack([item_indices.astype(np.int32), ngrams]), axis=0
        )
        groups.append((distinct[:, 0], distinct[:, 1:]))
    return Phrases(terms, groups)


def find_phrases(
    postings: Postings, phrases: Phrases, slop: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield arrays of item index, start and exclusive end for every position where a phrase match begins.

    A phrase matches when its words occur in order with at most `slop` intervening words in total.
    """
    term_offsets = sizes_to_offsets(postings.frequencies)
    term_ids = np.repeat(np.arange(len(postings.frequencies)), postings.frequencies)
    entries = np.append(
        term_ids << POSITION_BITS | postings.positions, np.iinfo(np.int64).max
    )
    segment_term_ids = (
        pc.index_in(phrases.terms, postings.terms.cast(phrases.terms.type))
        .fill_null(-1)
        .to_numpy()
    )
    for item_indices, ngrams in phrases.groups:
        ngrams = segment_term_ids[ngrams]
        has_all_terms = (ngrams >= 0).all(axis=1)
        item_indices = item_indices[has_all_terms]
        ngrams = ngrams[has_all_terms].astype(np.int64)
        freq_order = np.argsort(postings.frequencies[ngrams], axis=1, kind="stable")
        rarest_terms = np.take_along_axis(ngrams, freq_order[:, :1], axis=1)[:, 0]
        for lo, hi in split_ranges_by_size(
            postings.frequencies[rarest_terms] * (slop + 1), CANDIDATES_PER_TURN
        ):
            rows, posting_indices = enumerate_groups(
                postings.frequencies[rarest_terms[lo:hi]]
            )
            rows += lo
            starts = (
                postings.positions[term_offsets[rarest_terms[rows]] + posting_indices]
                - freq_order[rows, 0]
            )
            rows = np.repeat(rows, slop + 1)
            starts = (starts[:, None] - np.arange(slop + 1)).ravel()
            rows, starts = _intersect(
                entries,
                ngrams,
                freq_order,
                rows[starts >= 0],
                starts[starts >= 0],
                slop,
            )
            rows, starts, ends = _match_in_order(entries, ngrams, rows, starts, slop)
            yield item_indices[rows], starts, ends


def _intersect(
    entries: np.ndarray,
    ngrams: np.ndarray,
    freq_order: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep candidates where each remaining term occurs at most `slop` words after its expected position."""
    for rank in range(1, ngrams.shape[1]):
        offsets = freq_order[rows, rank]
        is_match = (
            _gap_to_next(entries, ngrams[rows, offsets], starts + offsets) <= slop
        )
        rows, starts = rows[is_match], starts[is_match]
    return rows, starts


def _match_in_order(
    entries: np.ndarray,
    ngrams: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Filter candidates by word order and compute their ends. With no slop, intersection already ensures order."""
    if not slop:
        return rows, starts, starts + ngrams.shape[1]
    slop_used = np.zeros_like(starts)
    for offset in range(ngrams.shape[1]):
        gaps = _gap_to_next(entries, ngrams[rows, offset], starts + offset + slop_used)
        is_match = gaps <= (slop - slop_used if offset else 0)
        rows = rows[is_match]
        starts = starts[is_match]
        slop_used = slop_used[is_match] + gaps[is_match]
    return rows, starts, starts + ngrams.shape[1] + slop_used


def _gap_to_next(
    entries: np.ndarray, terms: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return each position's distance to its term's next occurrence: 0 for an exact match, very large if none."""
    search_keys = terms << POSITION_BITS | positions
    return entries[np.searchsorted(entries, search_keys)] - search_keys
