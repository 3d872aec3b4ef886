"""Order MinHash sketches of word sequences (Marçais et al., 2019).

Each shingle is labelled with its occurrence number, so repeats count separately. A sketch selects
the k labelled shingles with the smallest hash values and lists them in text order. Two texts have
the same sketch only if they contain those shingles in the same order.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lastfive.llm.batches import Words, to_binary_array
from lastfive.llm.hashing import ngram_hashes, mix64, string_hashes

WORD_BYTES = 4

_RANKED_CELLS = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity thresholds and sketch parameters for near-duplicate detection.

    Near-duplicates must meet both `min_shingle_similarity` (Jaccard similarity of their labelled
    shingles) and `min_edit_similarity` (1 - word edit distance / longer length), so a text with its
    paragraphs reordered is not a near-duplicate. With the defaults, the probability that a pair at
    the threshold shares no sketch is (1 - 0.8**3)**24, or 3 in 100 million, provided their shared
    shingles are in the same order.
    """

    shingle_words: int = 5
    min_shingle_similarity: float = 0.8
    min_edit_similarity: float = 0.8
    sketches: int = 24
    shingles_per_sketch: int = 3

    def __post_init__(self) -> None:
        if not (
            0 < self.min_shingle_similarity <= 1 and 0 < self.min_edit_similarity <= 1
        ):
            raise ValueError("Similarities lie above 0 and up to 1")


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text offsets and a 32-bit hash of each word, ignoring case and punctuation."""
    words = Words.split(texts)
    lowercased = pc.utf8_lower(words.vocabulary)
    has_non_alnum = pc.invert(pc.utf8_is_alnum(lowercased))
    stripped = pc.replace_substring_regex(
        lowercased.filter(has_non_alnum), r"[^\pL\pM\pN]+", ""
    )
    words = words.respelled(pc.replace_with_mask(lowercased, has_non_alnum, stripped))
    return words.offsets, string_hashes(words.vocabulary).astype(np.uint32)[words.ids]


def packed_words(texts: pa.Array) -> pa.Array:
    """Pack each text's word hashes into a binary value, using `WORD_BYTES` bytes per word."""
    return to_binary_array(*hash_words(texts))


def unpack_words(packed: pa.Array) -> list[np.ndarray]:
    """Unpack the output of `packed_words` into one array of word hashes per text."""
    return [np.frombuffer(words, np.uint32) for words in packed.to_pylist()]


def labelled_shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hash each (shingle, occurrence number) pair, in text order. A short text yields one shingle."""
    shingles = ngram_hashes(words, min(width, len(words)))
    sorted_shingles = np.sort(shingles)
    if (sorted_shingles[1:] == sorted_shingles[:-1]).any():
        occurrence = np.arange(len(shingles)) - np.searchsorted(
            sorted_shingles, sorted_shingles
        )
        shingles[np.argsort(shingles, kind="stable")] += occurrence.astype(np.uint64)
    return mix64(shingles)


def order_sketches(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    """Return each text's Order MinHash sketch hashes, or an empty list for a text without words."""
    multipliers = mix64(np.arange(similarity.sketches)) | np.uint64(1)
    offsets, word_hashes = hash_words(texts)
    sketches = [
        (
            _compute_sketch(word_hashes[start:end], multipliers, similarity)
            if start < end
            else []
        )
        for start, end in pairwise(offsets)
    ]
    return pa.array(sketches, pa.list_(pa.int64()))


def _compute_sketch(
    words: np.ndarray, multipliers: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    shingles = labelled_shingles(words, similarity.shingle_words)
    k = min(similarity.shingles_per_sketch, len(shingles))
    batch_size = _RANKED_CELLS // len(shingles) + 1
    indices = [
        _k_smallest_indices(
            np.outer(multipliers[start : start + batch_size], shingles), k
        )
        for start in range(0, len(multipliers), batch_size)
    ]
    sketches = multipliers
    for positions in np.sort(np.hstack(indices), axis=0):
        sketches = mix64(sketches ^ shingles[positions])
    return sketches.view(np.int64)


def _k_smallest_indices(hashes: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's `k` smallest values, smallest first. Mutates `hashes`."""
    indices = np.empty((k, len(hashes)), np.int64)
    for min_indices in indices:
        min_indices[:] = hashes.argmin(axis=1)
        hashes[np.arange(len(hashes)), min_indices] = 2**64 - 1
    return indices
