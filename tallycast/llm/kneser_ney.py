"""Interpolated Kneser-Ney bigram models for non-toxic and toxic text, with pooled counts for rare n-grams.

If fitted independently, the two models would differ by chance on every rare n-gram, and over a document that noise
would outweigh the few informative words. Class-specific counts are therefore used only to the extent that they show
a real difference. Otherwise both models use the pooled count, and the n-gram cancels out of the likelihood ratio.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

DISCOUNT = 0.75

# Mixture prior on an n-gram's log rate ratio between classes. Most n-grams differ only by topic and language, with
# standard deviation `INCIDENTAL_SPREAD`. A fraction `INFORMATIVE_PRIOR` is class-specific, uniform over `LOG_RATIOS`.
LOG_RATIOS = np.linspace(-8, 8, 33)
INCIDENTAL_SPREAD = 0.7
INFORMATIVE_PRIOR = 0.005


class WordCounts(NamedTuple):
    """Counts per word hash: distinct bigrams ending in it (total and toxic) and bigram occurrences starting with it."""

    word: np.ndarray
    continuations: np.ndarray
    toxic_continuations: np.ndarray
    as_context: np.ndarray


class PairCounts(NamedTuple):
    """Bigram counts in all texts and in toxic texts, keyed by a pair of word hashes."""

    previous: np.ndarray
    word: np.ndarray
    total: np.ndarray
    toxic: np.ndarray


@dataclass(frozen=True)
class ClassModels:
    """Log probabilities for non-toxic (row 0) and toxic (row 1) text. Index `len(words)` is the unknown word."""

    words: np.ndarray
    pairs: np.ndarray
    word_logs: np.ndarray
    backoff_logs: np.ndarray
    pair_logs: np.ndarray

    def index(self, hashes: np.ndarray) -> np.ndarray:
        return _find_sorted_indices(self.words, hashes)

    def log_probabilities(
        self, previous: np.ndarray, current: np.ndarray
    ) -> np.ndarray:
        """Return log P(current | previous, class) for arrays of word indices."""
        log_probs = self.backoff_logs.take(previous, axis=1) + self.word_logs.take(
            current, axis=1
        )
        pair_indices = _find_sorted_indices(
            self.pairs, previous * (len(self.words) + 1) + current
        )
        matched = np.flatnonzero(pair_indices < len(self.pairs))
        log_probs[:, matched] = self.pair_logs.take(pair_indices[matched], axis=1)
        return log_probs


def estimate_class_models(words: WordCounts, pairs: PairCounts) -> ClassModels:
    """Estimate both models from counts sorted by hash. The mass of bigrams missing from `pairs` goes to the backoff."""
    vocab_size = len(words.word) + 1
    toxic_prior = (words.toxic_continuations.sum() + 1) / (
        words.continuations.sum() + 2
    )
    prior_log_odds = np.log(toxic_prior / (1 - toxic_prior))

    def estimate_class_counts(total: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
        """Estimate per-class counts, scaling each class to the size of the combined corpus."""
        toxic_prob = 1 / (1 + np.exp(-log_odds))
        return total * np.stack(
            [(1 - toxic_prob) / (1 - toxic_prior), toxic_prob / toxic_prior]
        )

    word_log_odds = prior_log_odds + _posterior_log_ratio(
        words.toxic_continuations, words.continuations, prior_log_odds
    )
    continuations = np.append(
        estimate_class_counts(words.continuations, word_log_odds),
        np.ones((2, 1)),
        axis=1,
    )
    discounted = np.maximum(continuations - DISCOUNT, 0) / continuations.sum(
        axis=1, keepdims=True
    )
    word_probs = discounted + (1 - discounted.sum(axis=1, keepdims=True)) / vocab_size

    previous, current = _find_sorted_indices(
        words.word, pairs.previous
    ), _find_sorted_indices(words.word, pairs.word)
    in_vocab = np.maximum(previous, current) < vocab_size - 1
    previous, current, total, toxic = (
        previous[in_vocab],
        current[in_vocab],
        pairs.total[in_vocab],
        pairs.toxic[in_vocab],
    )
    expected_log_odds = (
        word_log_odds[previous] + word_log_odds[current] - prior_log_odds
    )
    counts = estimate_class_counts(
        total,
        word_log_odds[current] + _posterior_log_ratio(toxic, total, expected_log_odds),
    )

    def sum_by_context(values: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(previous, row, vocab_size) for row in values])

    pruned_counts = np.append(words.as_context, 0) - np.bincount(
        previous, total, vocab_size
    )
    discounted_pair_probs = (
        np.maximum(counts - DISCOUNT, 0)
        / np.maximum(sum_by_context(counts) + pruned_counts, 1)[:, previous]
    )
    backoff = 1 - sum_by_context(discounted_pair_probs)
    pair_probs = discounted_pair_probs + backoff[:, previous] * word_probs[:, current]
    return ClassModels(
        words.word,
        previous * vocab_size + current,
        *map(np.log, (word_probs, backoff, pair_probs))
    )


def _posterior_log_ratio(
    toxic: np.ndarray, total: np.ndarray, expected_log_odds: np.ndarray | float
) -> np.ndarray:
    """Return the posterior mean of each n-gram's log rate ratio, treating incidental differences as zero."""
    incidental_weights = np.exp(-0.5 * (LOG_RATIOS / INCIDENTAL_SPREAD) ** 2)
    informative_prob = INFORMATIVE_PRIOR / len(LOG_RATIOS)
    prior = (
        1 - INFORMATIVE_PRIOR
    ) * incidental_weights / incidental_weights.sum() + informative_prob

    def log_likelihood(log_ratio: float) -> np.ndarray:
        return toxic * (expected_log_odds + log_ratio) - total * np.logaddexp(
            0, expected_log_odds + log_ratio
        )

    log_evidence = np.full(len(total), -np.inf)
    for log_ratio, prior_prob in zip(LOG_RATIOS, prior):
        log_evidence = np.logaddexp(
            log_evidence, log_likelihood(log_ratio) + np.log(prior_prob)
        )
    return sum(
        log_ratio * informative_prob * np.exp(log_likelihood(log_ratio) - log_evidence)
        for log_ratio in LOG_RATIOS
    )


def _find_sorted_indices(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in `sorted_values`, or `len(sorted_values)` if it is not found."""
    indices = np.searchsorted(sorted_values, keys)
    if len(sorted_values):
        indices[sorted_values.take(indices, mode="clip") != keys] = len(sorted_values)
    return indices
