"""Fuzzy matching keys for 64-bit fingerprints, based on the perfect (23, 12) Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one codeword, whose 12-bit index is the word's hash key.
If another word is at most r bits away, that codeword is within r + 3 bits of the other word too. The indexes of the
few codewords within r + 3 bits therefore serve as probe keys, and include the hash key of every word within r bits.

A fingerprint is split into three segments in cyclic order. If two fingerprints differ in d bits, then by the
pigeonhole principle some segment has at most d / 3 of the errors, and one such segment and its successor together
have at most 2 d / 3 (Qin and Xiao, 2018). A bucket key (cell) concatenates the keys of these two segments, so that
no close pair is missed.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
GENERATOR = 0xC75
WORD_BITS, INDEX_BITS, PARITY_BITS = 23, 12, 11
CORRECTED_BITS = 3

# Bit offset and width of each segment. Segments are zero-padded to 23 bits.
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is 0 for codewords."""
    words = words.astype(np.int32)
    for shift in reversed(range(INDEX_BITS)):
        words ^= (words >> (shift + PARITY_BITS) & 1) * (GENERATOR << shift)
    return words


@dataclass(frozen=True)
class Decoder:
    """XOR masks, indexed by radius and syndrome, that map a word's upper 12 bits to the indexes of nearby codewords."""

    corrections: list[np.ndarray]

    @classmethod
    def build(cls, max_radius: int) -> "Decoder":
        messages = np.arange(1 << INDEX_BITS, dtype=np.int32) << PARITY_BITS
        codewords = messages | syndromes(messages)
        error_bits = (
            bits
            for weight in range(CORRECTED_BITS + 1)
            for bits in combinations(range(WORD_BITS), weight)
        )
        errors = np.array(
            [sum(1 << bit for bit in bits) for bits in error_bits], np.int32
        )
        errors = errors[np.argsort(syndromes(errors))]
        distances = np.bitwise_count(errors[:, None] ^ codewords)
        corrections = []
        for radius in range(max_radius + 1):
            rows, indexes = np.nonzero(distances <= radius + CORRECTED_BITS)
            counts = np.bincount(rows)
            padded = (np.cumsum(counts) - counts)[:, None] + np.arange(
                counts.max()
            ) % counts[:, None]
            corrections.append(
                (indexes[padded] ^ errors[:, None] >> PARITY_BITS).astype(np.int16)
            )
        return cls(corrections)

    def keys(self, words: np.ndarray, radius: int) -> np.ndarray:
        """Return one row per word with the hash keys of all words within `radius` bits, padded by repeating keys."""
        return (
            self.corrections[radius][syndromes(words)]
            ^ (words >> PARITY_BITS).astype(np.int32)[:, None]
        )


def cells(
    decoder: Decoder, fingerprints: np.ndarray, distance: int, suffix_bits: int
) -> np.ndarray:
    """Return one row of bucket keys per fingerprint, covering a home bucket of every neighbor within `distance` bits.

    A fingerprint's home buckets are those for distance 0. A bucket key packs a segment id, that segment's key and
    `suffix_bits` bits of the next segment's key. More suffix bits mean smaller buckets but more keys to probe.
    """
    words = [
        (fingerprints >> offset & (1 << width) - 1).astype(np.int32)
        for offset, width in SEGMENTS
    ]
    columns = []
    for segment_id, word in enumerate(words):
        for radius in range(distance // 3 + 1):
            prefix = segment_id << INDEX_BITS | decoder.keys(word, radius)
            suffix = (
                decoder.keys(words[(segment_id + 1) % 3], 2 * distance // 3 - radius)
                & (1 << suffix_bits) - 1
            )
            columns.append(
                (prefix[:, :, None] << INDEX_BITS | suffix[:, None, :]).reshape(
                    len(word), -1
                )
            )
    return np.hstack(columns)
