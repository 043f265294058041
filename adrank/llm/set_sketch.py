"""SetSketch (Ertl, 2021): a mergeable, locality-sensitive sketch with one byte per register.

Each element is hashed to an exponentially distributed value for every register. A register stores
only the negated logarithm of the minimum value, rounded down and clipped to a byte.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from adrank.llm.words import (
    SPLITMIX_INCREMENT,
    Words,
    differs_from_previous,
    mix64,
    run_start_offsets,
)

REGISTERS = 256

# With this base and rate, one byte covers cardinalities from one to a billion.
BASE, RATE = 1.12, 20.0

# Elements are sketched in batches of this size so that their hash values fit in the CPU cache.
ELEMENTS_PER_BATCH = 512

LIKELIHOOD_GRID = np.linspace(0, 1, 101, dtype=np.float32)


def _generate_odd_constants(count: int) -> np.ndarray:
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * SPLITMIX_INCREMENT) | 1


_MULTIPLIERS = _generate_odd_constants(REGISTERS).astype(np.uint32)


def hash_shingles(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct ``width``-word shingles.

    A text with fewer than ``width`` words has a single shingle, and a text with no words has none.
    """
    words = Words.of(texts)
    counts, padding = words.per_text(), width - 1
    # Zero-pad each text so that shingles do not cross text boundaries.
    padded = np.zeros(counts.sum() + padding * (len(counts) + 1), np.uint64)
    offsets = np.repeat(np.arange(len(counts)) * padding, counts)
    padded[np.arange(len(offsets)) + offsets] = words.hashes()
    factors = enumerate(_generate_odd_constants(width))
    shingles = mix64(
        sum(padded[i : len(padded) - padding + i] * factor for i, factor in factors)
    )
    for start, count in zip(
        run_start_offsets(counts + padding).tolist(), counts.tolist()
    ):
        text_shingles = np.sort(
            shingles[start : start + max(count - padding, min(count, 1))]
        )
        yield text_shingles[differs_from_previous(text_shingles)]


def sketch(elements: np.ndarray) -> np.ndarray:
    """Compute the sketch registers for a non-empty set of well-mixed hashes."""
    seeds = elements.astype(np.uint32) | 1
    starts = range(0, len(seeds), ELEMENTS_PER_BATCH)
    hash_batches = (
        _MULTIPLIERS[:, None] * seeds[start : start + ELEMENTS_PER_BATCH]
        for start in starts
    )
    min_hashes = np.minimum.reduce([hashes.min(axis=1) for hashes in hash_batches])
    # Hashes are uniform. The exponential transform is monotonic, so only the minimum needs it.
    exponential = np.log1p(min_hashes * -(2.0**-32)) / -RATE
    return np.maximum(1 - np.log(exponential) / math.log(BASE), 0).astype(np.uint8)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate the Jaccard similarity of one set to each of several others, given their sizes.

    Maximises the likelihood of the observed counts of greater, smaller and equal registers.
    """
    size_fraction = (size / (size + other_sizes)).astype(np.float32)[:, None]
    other_fraction = 1 - size_fraction
    similarity = LIKELIHOOD_GRID * np.minimum(
        size_fraction / other_fraction, other_fraction / size_fraction
    )

    def compute_prob_greater(exclusive_fraction: np.ndarray) -> np.ndarray:
        return np.log1p(exclusive_fraction * (1 / BASE - 1)) / -math.log(BASE)

    p_greater = compute_prob_greater(size_fraction - other_fraction * similarity)
    p_less = compute_prob_greater(other_fraction - size_fraction * similarity)
    outcomes = (
        registers > other_registers,
        registers < other_registers,
        registers == other_registers,
    )
    log_likelihood = sum(
        observed.sum(axis=1, keepdims=True, dtype=np.float32)
        * np.log(np.maximum(prob, 1e-9))
        for observed, prob in zip(outcomes, (p_greater, p_less, 1 - p_greater - p_less))
    )
    return similarity[np.arange(len(other_registers)), log_likelihood.argmax(axis=1)]


def choose_band_width(threshold: float, false_negative_rate: float) -> int:
    """Return the widest LSH band, in registers, that meets ``false_negative_rate`` at the threshold.

    This is conservative: registers match with probability at least the sets' Jaccard similarity.
    """
    for width in range(REGISTERS, 1, -1):
        if (1 - threshold**width) ** (REGISTERS // width) <= false_negative_rate:
            return width
    return 1


def min_plausible_estimate(threshold: float) -> float:
    """Return the pruning cutoff: six standard errors and a few grid steps below the threshold."""
    return threshold - 6 * math.sqrt(threshold * (1 - threshold) / REGISTERS) - 0.03
