"""Assign each suffix to a bucket of the distributed suffix array.

A suffix's *window* is its first `length` bytes. Its *anchor* is the window's minimizer: the minimum
hash among its `reach` substrings of `length - reach + 1` bytes. Identical windows have the same
anchor, so bucketing by anchor always co-locates them. Consecutive suffixes usually share an anchor,
so they are shuffled as a single *segment* of the text instead of one row per suffix.
"""

import numpy as np
import pyarrow as pa

from lastfive.llm.batches import to_list_array, lengths_to_offsets, flatten_bytes
from lastfive.llm.hashing import GOLDEN_RATIO_64, mix64

# `recurs` is true if the anchor occurs at multiple positions within the same segment.
SEGMENTS_TYPE = "array<struct<anchor: long, start: int, windows: int, recurs: boolean>>"

_POSITION_BITS = 16
_POSITION_MASK = np.uint64(2**_POSITION_BITS - 1)
_STRIDE = 2 ** (_POSITION_BITS - 1)
MAX_REACH = _STRIDE

_BYTE_HASHES = mix64(np.arange(256))


def anchored_segments(texts: pa.Array, length: int, reach: int) -> pa.Array:
    """Split each text's windows into segments of at most `reach` windows that share an anchor."""
    data, offsets = flatten_bytes(texts)
    is_start = window_starts(offsets, length)
    stride_starts = range(0, len(data) + 1, _STRIDE)
    stride_segments = [
        _find_segments(data, is_start, stride_start, length, reach)
        for stride_start in stride_starts
    ]
    anchors, starts, window_counts, anchor_recurs = map(
        np.concatenate, zip(*stride_segments)
    )
    segment_offsets = np.searchsorted(starts, offsets)
    starts -= np.repeat(offsets[:-1], np.diff(segment_offsets))
    fields = [
        anchors.view(np.int64),
        starts.astype(np.int32),
        window_counts.astype(np.int32),
        anchor_recurs,
    ]
    names = ["anchor", "start", "windows", "recurs"]
    return to_list_array(segment_offsets, pa.StructArray.from_arrays(fields, names))


def window_starts(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of positions in concatenated texts where `length` bytes fit within one text."""
    sizes = np.diff(offsets)
    window_counts = np.maximum(sizes - length + 1, 0)
    run_lengths = np.column_stack([window_counts, sizes - window_counts]).ravel()
    return np.repeat(np.tile([True, False], len(sizes)), run_lengths)


def _find_segments(
    data: np.ndarray, is_start: np.ndarray, stride_start: int, length: int, reach: int
) -> tuple[np.ndarray, ...]:
    """Return the anchor, start, window count and `recurs` flag of each segment in one stride."""
    starts = np.flatnonzero(is_start[stride_start : stride_start + _STRIDE])
    if not len(starts):
        return np.zeros(0, np.uint64), starts, starts, np.zeros(0, bool)
    hashes = _substring_hashes(
        data[stride_start : stride_start + _STRIDE + length - 1], length - reach + 1
    )
    tagged_hashes = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    anchor_positions = (
        _sliding_minimum(tagged_hashes, reach)[starts] & _POSITION_MASK
    ).view(np.int64)
    anchors = hashes[anchor_positions]

    is_boundary = (anchors[1:] != anchors[:-1]) | (np.diff(starts) > 1)
    run_offsets = np.concatenate([[0], np.flatnonzero(is_boundary) + 1, [len(starts)]])
    segments_per_run = -(-np.diff(run_offsets) // reach)
    segment_starts = np.repeat(
        run_offsets[:-1] - reach * lengths_to_offsets(segments_per_run)[:-1],
        segments_per_run,
    )
    segment_starts += reach * np.arange(len(segment_starts))
    window_counts = np.diff(segment_starts, append=len(starts))
    anchor_recurs = (
        anchor_positions[segment_starts]
        != anchor_positions[segment_starts + window_counts - 1]
    )
    return (
        anchors[segment_starts],
        stride_start + starts[segment_starts],
        window_counts,
        anchor_recurs,
    )


def _substring_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every substring of `width` bytes using prefix doubling."""
    hashes, current_width = _BYTE_HASHES[data], 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = (hashes[:-step] ^ (hashes[:-step] >> 29)) * GOLDEN_RATIO_64 + hashes[
            step:
        ]
        current_width += step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
