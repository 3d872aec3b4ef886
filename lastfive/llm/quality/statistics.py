"""Exact word, symbol and repetition counts per text, and the heuristic filter based on them."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from lastfive.llm.batches import Words, flatten_bytes, segment_sums

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW_WORDS = 5
SYMBOLS = b"#*$%&|<>"

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def split_ascii_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace (spaces, tabs, line breaks and form feeds)."""
    return Words.of_lists(pc.ascii_split_whitespace(texts))


def text_statistics(texts: pa.Array, words: Words) -> list[np.ndarray]:
    """Compute the `STATISTICS` for each text.

    In order, these count words, code points in words, symbols, non-blank lines that duplicate an
    earlier line, and words covered by an n-gram that occurs more than once in the text.
    """
    data, offsets = flatten_bytes(words.vocabulary)
    symbol_counts = segment_sums(np.isin(data, list(SYMBOLS)), offsets)
    return [
        np.diff(words.offsets),
        segment_sums(
            pc.utf8_length(words.vocabulary).to_numpy()[words.ids], words.offsets
        ),
        segment_sums(symbol_counts[words.ids], words.offsets),
        _count_duplicate_lines(texts),
        _count_repeated_words(words),
    ]


def fails_base_rule(statistics: Column) -> Column:
    """Return whether a text is too short or too repetitive to keep, regardless of classifier score."""
    num_words = statistics.n_words
    return (num_words < MIN_WORDS) | (
        100 * statistics.n_repeat_words > MAX_REPEAT_PERCENT * num_words
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = Words.of_lists(pc.split_pattern(texts, "\n"))
    has_word = ~pc.ascii_is_space(lines.vocabulary).to_numpy(zero_copy_only=False)[
        lines.ids
    ]
    keys = np.sort((lines.owners() << 32 | lines.ids)[has_word])
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count each text's words in repeated n-grams, extending word by word and pruning unique prefixes."""
    text_indices = words.owners()
    remaining_words = words.offsets[text_indices + 1] - np.arange(len(text_indices))
    starts = np.flatnonzero(remaining_words >= REPEAT_WINDOW_WORDS)
    prefix_ids = text_indices[starts]
    for shift in range(REPEAT_WINDOW_WORDS):
        encoded = pa.array(
            prefix_ids << 32 | words.ids[starts + shift]
        ).dictionary_encode()
        prefix_ids = encoded.indices.to_numpy().astype(np.int64)
        is_repeated = np.bincount(prefix_ids)[prefix_ids] > 1
        starts = starts[is_repeated]
        prefix_ids = prefix_ids[is_repeated]
    is_covered = np.zeros(len(text_indices), bool)
    is_covered[starts[:, None] + np.arange(REPEAT_WINDOW_WORDS)] = True
    return segment_sums(is_covered, words.offsets)
