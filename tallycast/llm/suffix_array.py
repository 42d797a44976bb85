"""Find token n-grams shared across pages, using a suffix array over the concatenated tokens."""

import numpy as np


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first `depth` tokens using prefix doubling, breaking ties by position.

    Returns the sorted positions and a mask of the suffixes that differ from their predecessor within those tokens.
    Each marked suffix starts an interval containing all occurrences of one substring of `depth` tokens.
    """
    keys, sorted_depth = tokens.astype(np.int64), 1
    while True:
        order = np.argsort(keys, kind="stable")
        is_new_prefix = np.diff(keys[order], prepend=-1) != 0
        if sorted_depth == depth or is_new_prefix.all():
            return order, is_new_prefix
        ranks = np.empty_like(order)
        ranks[order] = np.cumsum(is_new_prefix)
        step = min(sorted_depth, depth - sorted_depth)
        keys = ranks * (len(ranks) + 1)
        keys[:-step] += ranks[step:]
        sorted_depth += step


def index_ngrams(
    tokens: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the id of the n-gram starting at each token, and the number of pages containing each n-gram.

    Page `i` is `tokens[offsets[i]:offsets[i + 1]]`, and tokens must be non-negative. N-grams that cross a page
    boundary are not counted for any page.
    """
    n_pages = len(offsets) - 1
    stream = np.insert(
        tokens.astype(np.int64) + n_pages, offsets[1:], np.arange(n_pages)
    )
    order, is_new_prefix = suffix_array(stream, ngram_size)
    page_ids = np.repeat(np.arange(n_pages), np.diff(offsets) + 1)[order]
    intervals = np.cumsum(is_new_prefix) - 1
    ngram_ids = np.empty_like(order)
    ngram_ids[order] = intervals
    is_within_page = order + ngram_size <= (offsets[1:] + np.arange(n_pages))[page_ids]
    is_first_in_page = is_within_page & (
        is_new_prefix | (np.diff(page_ids, prepend=-1) != 0)
    )
    return ngram_ids[stream >= n_pages], np.bincount(
        intervals[is_first_in_page], minlength=is_new_prefix.sum()
    )


def count_pages_sharing_ngrams(
    tokens: np.ndarray, offsets: np.ndarray, min_length: int
) -> np.ndarray:
    """Return, for each token, the highest page count of any n-gram of at least `min_length` tokens covering it.

    A longer shared n-gram consists of shared n-grams of exactly `min_length`, so sorting to that depth is enough.
    """
    ngram_ids, page_counts = index_ngrams(tokens, offsets, min_length)
    counts_by_start = page_counts[ngram_ids]
    max_counts = np.maximum(counts_by_start, 1)
    for shift in range(1, min_length):
        np.maximum(max_counts[shift:], counts_by_start[:-shift], out=max_counts[shift:])
    return max_counts
