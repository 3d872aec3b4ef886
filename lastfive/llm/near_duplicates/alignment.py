"""Verify near-duplicate candidates using word-level banded alignment."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from lastfive.llm.batches import lengths_to_offsets
from lastfive.llm.near_duplicates.sketches import SimilarityConfig, labelled_shingles

# Tolerance so that floating-point error cannot push a product such as 0.8 * 35 past an integer.
EPSILON = 1e-9

_STRIP_WORDS = 128
_INITIAL_BAND_WIDTH = 64


def banded_distance(first: np.ndarray, second: np.ndarray, band: int) -> int:
    """Return the edit distance if it is at most `band`, otherwise some value greater than `band`.

    Only cells within `band` of the diagonal are computed. Each column is stored as two bit vectors,
    the positive and negative vertical deltas (`vp`, `vn`), and is updated in a few integer operations
    (Myers, 1999). After each strip of columns, the row window slides down to follow the diagonal.
    """
    if abs(len(first) - len(second)) > band:
        return band + 1
    top = bottom = top_distance = vp = vn = 0
    for start in range(0, len(second), _STRIP_WORDS):
        strip = second[start : start + _STRIP_WORDS]
        shift = max(start - band, 0) - top
        dropped_mask = (1 << shift) - 1
        top_distance += (
            (vp & dropped_mask).bit_count()
            - (vn & dropped_mask).bit_count()
            + len(strip)
        )
        top, overlap_mask = top + shift, (1 << (bottom - top - shift)) - 1
        bottom = min(start + len(strip) + band, len(first))
        row_mask = (1 << (bottom - top)) - 1
        vp = (vp >> shift) | (row_mask ^ overlap_mask)
        vn = vn >> shift

        for matches in np.packbits(
            strip[:, None] == first[top:bottom], axis=1, bitorder="little"
        ):
            match_mask = int.from_bytes(matches.tobytes(), "little")
            diagonal_zero = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
            hp = (vn | ~(diagonal_zero | vp)) << 1 | 1
            hn = (vp & diagonal_zero) << 1
            vp = (hn | ~(diagonal_zero | hp)) & row_mask
            vn = diagonal_zero & hp & row_mask
    return top_distance + vp.bit_count() - vn.bit_count() + len(first) - bottom


def one_gap_distance(first: np.ndarray, second: np.ndarray) -> int:
    """Return the minimum alignment cost with at most one gap, an upper bound on the edit distance.

    The sequences are aligned from their starts before the gap and from their ends after it.
    """
    shorter, longer = sorted((first, second), key=len)
    gap = len(longer) - len(shorter)
    start_costs = lengths_to_offsets(shorter != longer[: len(shorter)])
    end_costs = lengths_to_offsets(shorter != longer[gap:])
    return int(gap + end_costs[-1] + (start_costs - end_costs).min())


def meets_edit_similarity(
    first: np.ndarray, second: np.ndarray, min_similarity: float
) -> bool:
    """Return whether the edit similarity is at least `min_similarity`.

    Tries the one-gap bound first, which confirms most near-duplicates, then widens the band as needed.
    """
    max_distance = int((1 - min_similarity) * max(len(first), len(second)) + EPSILON)
    if one_gap_distance(first, second) <= max_distance:
        return True
    band = min(_INITIAL_BAND_WIDTH, max_distance)
    while (
        distance := banded_distance(first, second, band)
    ) > band and band < max_distance:
        band = min(4 * band, max_distance)
    return distance <= band


def find_spanning_edges(
    texts: list[np.ndarray], is_probe: np.ndarray, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield enough verified index pairs to connect each probe to all of its near-duplicates.

    A single pass counts the shingles a probe shares with every text. Alignment runs only on texts
    that meet the Jaccard threshold and are not already in the probe's connected component.
    """
    shingles = [labelled_shingles(words, similarity.shingle_words) for words in texts]
    sizes = np.array([len(text_shingles) for text_shingles in shingles])
    offsets = lengths_to_offsets(sizes)
    shingle_ids = (
        pa.array(np.concatenate(shingles)).dictionary_encode().indices.to_numpy()
    )
    components = np.arange(len(texts))
    in_probe = np.zeros(len(shingle_ids), bool)
    for probe in np.flatnonzero(is_probe):
        is_candidate = components != components[probe]
        is_candidate[:probe] &= ~is_probe[:probe]
        if not is_candidate.any():
            continue
        probe_shingle_ids = shingle_ids[offsets[probe] : offsets[probe + 1]]
        in_probe[probe_shingle_ids] = True
        overlap = np.add.reduceat(
            in_probe.take(shingle_ids), offsets[:-1], dtype=np.int32
        )
        in_probe[probe_shingle_ids] = False
        min_overlap = (
            similarity.min_shingle_similarity * (sizes + sizes[probe] - overlap)
            - EPSILON
        )
        for candidate in np.flatnonzero(is_candidate & (overlap >= min_overlap)):
            if components[candidate] == components[probe]:
                continue
            if meets_edit_similarity(
                texts[probe], texts[candidate], similarity.min_edit_similarity
            ):
                components[components == components[candidate]] = components[probe]
                yield probe, candidate
