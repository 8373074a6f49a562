"""Deterministic, platform-independent 64-bit fingerprints of words and sliding windows."""

from __future__ import annotations

from itertools import chain

import numpy as np
from xxhash import xxh3_64_intdigest

from biotarn.llm.corpus import iter_word_chunks

# Odd multipliers with well-distributed bits, from the SplitMix64 generator.
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)
_HALF_BITS = np.uint64(32)
_LOW_HALF_MASK = np.uint64(2**32 - 1)


def fingerprint_words(data: bytes) -> np.ndarray:
    """Return the fingerprint of each word in a text."""
    return np.fromiter(
        map(xxh3_64_intdigest, chain.from_iterable(iter_word_chunks(data))), np.uint64
    )


def combine_fingerprints(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two fingerprint arrays element-wise with an order-sensitive hash."""
    mixed = left * _FIRST_MULTIPLIER
    mixed += right
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> _HALF_BITS
    return mixed


def fingerprint_windows(
    symbols: np.ndarray, length: int, current_length: int = 1
) -> np.ndarray:
    """Extend fingerprints of ``current_length``-symbol sliding windows to windows of ``length`` symbols.

    Each step hashes a window by combining the two, possibly overlapping, shorter windows that cover it.
    """
    fingerprints = symbols.astype(np.uint64, copy=False)
    while current_length < length:
        step = min(current_length, length - current_length)
        fingerprints = combine_fingerprints(fingerprints[:-step], fingerprints[step:])
        current_length += step
    return fingerprints


def find_minimizers(fingerprints: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum, by upper 32 bits, in each window of ``width`` fingerprints.

    Identical windows always select the same relative offset, and adjacent windows usually share a minimizer.
    """
    sort_keys = (fingerprints & ~_LOW_HALF_MASK) | np.arange(
        len(fingerprints), dtype=np.uint64
    )
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        sort_keys = np.minimum(sort_keys[:-step], sort_keys[step:])
        current_width += step
    return (sort_keys & _LOW_HALF_MASK).view(np.int64)


def find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values in a non-empty array."""
    change_points = np.flatnonzero(values[1:] != values[:-1]) + 1
    bounds = np.concatenate(([0], change_points, [len(values)]))
    return bounds[:-1], bounds[1:] - bounds[:-1]
