"""Extract hashed word and character n-gram features as a sparse matrix."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lastfive.llm.batches import Words, flatten_code_points, offsets_to_parent_indices
from lastfive.llm.hashing import ngram_hashes, string_hashes

FEATURE_BITS = 18
NUM_FEATURES = 2**FEATURE_BITS
WORD_NGRAM_SIZES = (1, 2)
CHAR_NGRAM_SIZES = (3,)


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row and then by feature."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray


def hashed_ngrams(texts: pa.Array, words: Words) -> SparseRows:
    """Return the square root of each feature's relative frequency per text, giving unit L2 norm rows.

    Case and punctuation are preserved, since all-caps text and stray symbols indicate low quality.
    """
    code_points, code_point_offsets = flatten_code_points(texts)
    sequences = [
        (string_hashes(words.vocabulary)[words.ids], words.owners(), WORD_NGRAM_SIZES),
        (code_points, offsets_to_parent_indices(code_point_offsets), CHAR_NGRAM_SIZES),
    ]
    flat_indices = [
        _ngram_flat_indices(tokens, text_indices, n)
        for tokens, text_indices, widths in sequences
        for n in widths
    ]
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows = flat_indices >> FEATURE_BITS
    frequencies = counts / np.bincount(rows, counts)[rows]
    return SparseRows(rows, flat_indices & (NUM_FEATURES - 1), np.sqrt(frequencies))


def _ngram_flat_indices(
    tokens: np.ndarray, text_indices: np.ndarray, width: int
) -> np.ndarray:
    """Return the flat (row, feature) index of each n-gram that does not cross a text boundary."""
    features = (ngram_hashes(tokens, width) >> (64 - FEATURE_BITS)).view(np.int64)
    rows = text_indices[: len(features)]
    return (rows << FEATURE_BITS | features)[rows == text_indices[width - 1 :]]
