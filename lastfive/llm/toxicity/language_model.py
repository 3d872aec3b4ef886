"""A character 4-gram language model of word spellings, fitted on the full corpus.

Characters map to a fixed number of classes, so the model size is independent of the corpus. A
*state* encodes the last three classes of the current word as one integer; it is 0 between words.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastfive.llm.batches import flatten_code_points, iter_slices
from lastfive.llm.columns import text_or_empty

NGRAM_ORDER = 4
# Class 0 is every non-letter, 1 to 26 are a to z, and all other letters share the rest.
NUM_CLASSES = 40
NUM_STATES = NUM_CLASSES ** (NGRAM_ORDER - 1)

# Non-letter code point ranges: ASCII and Latin-1 symbols, punctuation, other symbols and emoji.
_NON_LETTERS = [
    (0x00, 0xBF),
    (0xD7, 0xD7),
    (0xF7, 0xF7),
    (0x2000, 0x2BFF),
    (0x3000, 0x303F),
    (0xFE00, 0xFE6F),
    (0xFEFF, 0xFEFF),
    (0x1F000, 0x1FFFF),
]
# Smoothing weight of the next lower-order model, as a pseudocount.
_BACK_OFF_WEIGHT = 20.0


def letter_classes(code_points: np.ndarray) -> np.ndarray:
    """Map each lowercase code point to its character class."""
    lookup = (
        27 + np.arange(max(code_points.max(initial=0), 127) + 1) % (NUM_CLASSES - 27)
    ).astype(np.int32)
    for first, last in _NON_LETTERS:
        lookup[first : last + 1] = 0
    lookup[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return lookup[code_points]


def fit_language_model(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Fit the model and return n-gram costs in nats, indexed by `state * NUM_CLASSES + class`.

    Documents are neither sampled nor truncated. An empty corpus produces a uniform model.
    """
    totals = (
        docs.select(text_or_empty(text))
        .mapInArrow(_count_partition_ngrams, "gram int, count long")
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros(NUM_STATES * NUM_CLASSES)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
    return smoothed_costs(counts)


def count_ngrams(texts: pa.Array) -> np.ndarray:
    """Count how often each character class follows each state."""
    padded = pc.binary_join_element_wise(pc.utf8_lower(texts), "", " ")
    classes = np.pad(
        letter_classes(flatten_code_points(padded)[0]), (NGRAM_ORDER - 1, 0)
    )
    ngrams = classes[NGRAM_ORDER - 1 :].copy()
    in_word = True
    for lag in range(1, NGRAM_ORDER):
        prev_classes = classes[NGRAM_ORDER - 1 - lag : -lag] * in_word
        ngrams += prev_classes * NUM_CLASSES**lag
        in_word = prev_classes > 0
    return np.bincount(ngrams[ngrams > 0], minlength=NUM_STATES * NUM_CLASSES)


def smoothed_costs(counts: np.ndarray) -> np.ndarray:
    """Convert counts to negative log probabilities, interpolating with lower-order models."""
    probs = np.full(NUM_CLASSES, 1 / NUM_CLASSES)
    for order in range(1, NGRAM_ORDER + 1):
        ngram_counts = counts.reshape(-1, *[NUM_CLASSES] * order).sum(axis=0)
        context_counts = ngram_counts.sum(axis=-1, keepdims=True)
        probs = (ngram_counts + _BACK_OFF_WEIGHT * probs) / (
            context_counts + _BACK_OFF_WEIGHT
        )
    costs = -np.log(probs).astype(np.float32).ravel()
    # Consecutive non-letters count as a single word boundary.
    costs[0] = 0
    return costs


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(NUM_STATES * NUM_CLASSES, np.int64)
    for batch in batches:
        for texts in iter_slices(batch.column(0)):
            counts += count_ngrams(texts)
    ngrams = np.flatnonzero(counts)
    yield pa.record_batch({"gram": ngrams.astype(np.int32), "count": counts[ngrams]})
