"""Shingle sets, MinHash signatures, and the LSH band keys and odd sketches derived from them.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) is a bitmap in which every MinHash sample flips
one bit. Samples shared by two sets cancel in the XOR of their sketches, so its popcount measures
only their difference, and the estimate becomes more precise as their similarity increases.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tantiem.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    change_mask,
    mix64,
    concat_ranges,
    rolling_hashes,
)
from tantiem.llm.texts import hash_words

MINHASH_SAMPLES = 256
SKETCH_BITS = 512
SKETCH_WORDS = SKETCH_BITS // 64

# Maximum probability that a pair exactly at the threshold shares no LSH band (a false negative).
BAND_MISS_RATE = 1e-5
# Prune a pair only if its sketch estimate is this many standard deviations below the threshold.
SKETCH_ERROR_MARGIN = 5.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the Jaccard similarity of their shingle sets is at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "shingles need a word, and odd sketches a threshold of 50 to 100"
            )

    @property
    def band_rows(self) -> int:
        """The largest band size within ``BAND_MISS_RATE``, which minimises false positives."""
        return max(
            rows
            for rows in range(1, MINHASH_SAMPLES + 1)
            if (1 - (self.percent / 100) ** rows) ** (MINHASH_SAMPLES // rows)
            <= BAND_MISS_RATE
        )

    def differing_bits(self, n_std: float = 0) -> int:
        """Return the expected XOR popcount at ``n_std`` standard deviations below the threshold."""
        similarity = self.percent / 100
        similarity -= n_std * math.sqrt(similarity * (1 - similarity) / MINHASH_SAMPLES)
        flips = 2 * MINHASH_SAMPLES * (1 - similarity)
        return math.ceil(SKETCH_BITS / 2 * (1 - math.exp(-2 * flips / SKETCH_BITS)))

    def holds(self, shared, left_size, right_size):
        """Check the Jaccard threshold with exact integer arithmetic on arrays or columns of sizes."""
        return 100 * shared >= self.percent * (left_size + right_size - shared)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as flat values and offsets.

    A text with at least one but fewer than ``width`` words produces a single shingle.
    """
    words, word_offsets = hash_words(texts)
    lengths = np.diff(word_offsets)
    counts = np.maximum(lengths - width + 1, lengths > 0)
    padded = np.insert(words, np.repeat(word_offsets[1:], width - 1), 0)
    starts = word_offsets[:-1] + (width - 1) * np.arange(len(texts))
    shingles = mix64(rolling_hashes(padded, width)[concat_ranges(starts, counts)])
    offsets = lengths_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = change_mask(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def minhash_samples(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each set's MinHash signature, hashing each minimum with its permutation id."""
    permutation_ids = np.arange(1, MINHASH_SAMPLES + 1, dtype=np.uint64)
    non_empty = offsets[1:] > offsets[:-1]
    starts = offsets[:-1][non_empty]
    elements = shingles.astype(np.uint32) | 1
    min_hashes = np.zeros((MINHASH_SAMPLES, len(non_empty)), np.uint64)
    for row, multiplier in zip(
        min_hashes, mix64(permutation_ids * GOLDEN_RATIO_64).astype(np.uint32) | 1
    ):
        row[non_empty] = np.minimum.reduceat(elements * multiplier, starts)
    return mix64(np.ascontiguousarray(min_hashes.T) | permutation_ids << 32)


def band_keys(samples: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Return an LSH key per set and band. Keys match when all samples in the band match."""
    n_bands = MINHASH_SAMPLES // rows_per_band
    return (
        samples[:, : n_bands * rows_per_band]
        .reshape(-1, n_bands, rows_per_band)
        .sum(axis=2)
        .view(np.int64)
    )


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Return each set's odd sketch (the sample count parity per bit), packed into 64-bit words."""
    bits = (samples % SKETCH_BITS).astype(np.int64) + SKETCH_BITS * np.arange(
        len(samples)
    )[:, None]
    parities = np.zeros(len(samples) * SKETCH_BITS, np.uint8)
    np.bitwise_xor.at(parities, bits.ravel(), np.uint8(1))
    return np.packbits(parities).view(np.int64).reshape(-1, SKETCH_WORDS)


def sketch_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise Hamming distances (XOR popcounts) between two arrays of sketches."""
    distances = np.zeros((len(left), len(right)), np.uint16)
    for left_words, right_words in zip(left.view(np.uint64).T, right.view(np.uint64).T):
        distances += np.bitwise_count(left_words[:, None] ^ right_words)
    return distances
