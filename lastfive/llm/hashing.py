"""Vectorised 64-bit hash functions that are deterministic across machines and runs."""

import numpy as np
import pyarrow as pa

from lastfive.llm.batches import flatten_bytes

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function, a bijection on unsigned 64-bit integers."""
    mixed = values.astype(np.uint64) + GOLDEN_RATIO_64
    mixed = (mixed ^ (mixed >> 30)) * _MIX_FIRST
    mixed = (mixed ^ (mixed >> 27)) * _MIX_SECOND
    return mixed ^ (mixed >> 31)


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    data, offsets = flatten_bytes(strings)
    positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mix64(positions << 8 | data), out=prefix_sums[1:])
    return mix64(np.diff(prefix_sums[offsets]))


def ngram_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each n-gram of `width` consecutive integers. Intended for small widths."""
    num_ngrams = max(len(values) - width + 1, 0)
    values = values.astype(np.uint64, copy=False)
    hashes = np.full(num_ngrams, width, np.uint64)
    for shift in range(width):
        hashes *= GOLDEN_RATIO_64
        hashes += values[shift : shift + num_ngrams]
    return mix64(hashes)
