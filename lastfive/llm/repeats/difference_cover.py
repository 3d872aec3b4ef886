"""Suffix sorting with the difference cover {1, 2} modulo 3 (Kärkkäinen and Sanders, 2003).

For any two positions, a common shift of at most two puts both in the sample. Once the sampled
suffixes are ranked, any two suffixes can be compared using at most two symbols and one rank.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_COMPARED_BYTES = 1 << 20


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. Symbols are non-negative integers."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.zeros(size + 3, np.int64)
    text[:size] = symbols
    text[:size] += 1
    return _merge_remaining(text, _sort_sample_suffixes(text, size), size)


def repeated_prefixes(
    data: np.ndarray, is_start: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the `is_start` positions that share a `length`-byte prefix with another.

    Suffixes with equal prefixes are adjacent in the suffix array, so only neighbours are compared.
    """
    order = suffix_array(data)
    order = order[is_start[order]]
    is_repeated = np.zeros(len(data), bool)
    batch_size = _COMPARED_BYTES // length + 1
    for start in range(0, len(order) - 1, batch_size):
        positions = order[start : start + batch_size + 1]
        prefixes = sliding_window_view(data, length)[positions]
        is_match = (prefixes[1:] == prefixes[:-1]).all(axis=1)
        is_repeated[positions[1:][is_match]] = is_repeated[positions[:-1][is_match]] = (
            True
        )
    return is_repeated


def _sort_sample_suffixes(text: np.ndarray, size: int) -> np.ndarray:
    """Sort the suffixes at 1 and 2 modulo 3 by ranking their triples, recursing if ranks tie."""
    # The empty suffix may act as a sentinel, so comparisons never cross into the second half.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    ranks = _dense_ranks(_sort_key(text[sample], text[sample + 1], text[sample + 2]))
    order = np.argsort(ranks) if ranks.max() == len(sample) - 1 else suffix_array(ranks)
    sorted_sample = sample[order]
    return sorted_sample[sorted_sample < size]


def _merge_remaining(text: np.ndarray, sample: np.ndarray, size: int) -> np.ndarray:
    """Sort the suffixes at 0 modulo 3 and merge them into the sorted sample."""
    rank = np.zeros(len(text), np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    def build_keys(positions: np.ndarray, shift: int) -> np.ndarray:
        symbols = (text[positions + i] for i in range(shift))
        return _sort_key(*symbols, rank[positions + shift])

    remaining = np.arange(0, size, 3)
    remaining = remaining[np.argsort(build_keys(remaining, 1))]
    output_indices = np.arange(len(remaining))
    residues = sample % 3
    for shift in (1, 2):
        keys = build_keys(np.concatenate([remaining, sample[residues == shift]]), shift)
        output_indices += np.searchsorted(
            keys[len(remaining) :], keys[: len(remaining)]
        )

    merged = np.full(size, -1)
    merged[output_indices] = remaining
    merged[merged < 0] = sample
    return merged


def _sort_key(key: np.ndarray, *tiebreakers: np.ndarray) -> np.ndarray:
    """Pack the columns into one integer per row, preserving their lexicographic order."""
    for column in tiebreakers:
        base = int(column.max()) + 1
        if (int(key.max()) + 1) * base >= 2**63:
            key = _dense_ranks(key)
        key = key * base + column
    return key


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1]
