"""Learn a toxicity lexicon from labelled documents and use it to score texts.

A *cue* is a word or word prefix. In this noisy-OR model, each cue has a probability of making a
text toxic, and a text is non-toxic only if none of its cues does. A slur therefore has the same
weight regardless of text length, and harmless words that co-occur with it are explained away.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastfive.llm.batches import (
    Words,
    to_list_array,
    map_slices,
    lengths_to_offsets,
    offsets_to_parent_indices,
)

MAX_CUES = 20_000

_STEM_LETTERS = range(4, 9)
_MIN_TOXIC_TEXTS = 2
# Subtracted from each cue's expected count to allow for noise, which prunes uninformative cues.
_DISCOUNT = 0.5
_EM_ITERATIONS = 150


@dataclass(frozen=True)
class Lexicon:
    """Per-cue toxicity probabilities and the baseline probability for a text without cues."""

    cues: pa.Array
    chances: np.ndarray
    base_chance: float

    def score(self, restored: pa.Array) -> pa.Array:
        """Return the probability that each deobfuscated text is toxic."""
        words = Words.split(restored)
        parent_indices = words.owners()
        stride = len(self.cues) + 1
        matches = []
        for cues in _extract_cues(words.vocabulary):
            cue_ids = pc.index_in(cues, self.cues).fill_null(-1).to_numpy()[words.ids]
            matches.append(
                parent_indices[cue_ids >= 0] * stride + cue_ids[cue_ids >= 0]
            )
        text_indices, cues = np.divmod(np.unique(np.concatenate(matches)), stride)
        return pa.array(
            _noisy_or(text_indices, self.chances[cues], self.base_chance, len(restored))
        )


def fit_lexicon(sample: DataFrame, max_cues: int = MAX_CUES) -> Lexicon:
    """Fit a lexicon on a bounded, materialized sample of deobfuscated (id, text, label) rows.

    Cues are counted in Spark, so expectation maximisation needs only the top `max_cues` cues and
    their occurrences in toxic texts. If the sample has no toxic rows, every text scores near 0.
    """
    num_rows, num_toxic_rows = sample.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    cue = F.explode(map_slices(F.col("text"), _distinct_cues, "array<string>")).alias(
        "cue"
    )
    toxic_count = F.col("toxic")
    toxic_rate = F.col("toxic") / F.col("texts")
    top_cues = (
        sample.select("label", cue)
        .groupBy("cue")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("texts"))
        .where(
            (toxic_count >= _MIN_TOXIC_TEXTS) & (toxic_rate * num_rows > num_toxic_rows)
        )
        .orderBy(F.desc(toxic_count / (F.col("texts") + 2)), "cue")
        .limit(max_cues)
        .toArrow()
    )
    cues = top_cues["cue"].combine_chunks()

    def lookup_cue_ids(texts: pa.Array) -> pa.Array:
        cue_lists = _distinct_cues(texts)
        cue_ids = pc.index_in(cue_lists.flatten(), cues).fill_null(-1).to_numpy()
        return to_list_array(
            lengths_to_offsets(cue_ids >= 0)[cue_lists.offsets.to_numpy()],
            cue_ids[cue_ids >= 0],
        )

    toxic_doc_cues = sample.where("label = 1").select(
        map_slices(F.col("text"), lookup_cue_ids, "array<int>")
    )
    probs, base_prob = _maximise_likelihood(
        toxic_doc_cues.toArrow().column(0).combine_chunks(), top_cues, num_rows
    )
    return Lexicon(cues.filter(probs > 0), probs[probs > 0], base_prob)


def _maximise_likelihood(
    toxic_doc_cues: pa.ListArray, counts: pa.Table, num_rows: int
) -> tuple[np.ndarray, float]:
    """Estimate the per-cue and baseline probabilities by expectation maximisation.

    Longer cues get higher initial probabilities and the discount ramps up gradually. When a word
    and its prefixes occur in exactly the same texts, this retains the most specific cue.
    """
    cue_ids = toxic_doc_cues.flatten().to_numpy()
    text_indices = offsets_to_parent_indices(
        lengths_to_offsets(pc.list_value_length(toxic_doc_cues).to_numpy())
    )
    doc_freqs = counts["texts"].to_numpy()
    length_penalty = np.maximum(
        _STEM_LETTERS.stop - pc.utf8_length(counts["cue"]).to_numpy(), 0
    )
    probs = (counts["toxic"].to_numpy() / (doc_freqs + 1)) ** 4 / 2.0**length_penalty
    base_prob = (len(toxic_doc_cues) + 0.1) / (num_rows + 10) / 2
    for iteration in range(_EM_ITERATIONS):
        scores = _noisy_or(text_indices, probs[cue_ids], base_prob, len(toxic_doc_cues))
        expected_counts = probs * np.bincount(
            cue_ids, 1 / scores[text_indices], len(doc_freqs)
        )
        discount = _DISCOUNT * min(1.5 * iteration / _EM_ITERATIONS, 1) ** 2
        probs = np.maximum(expected_counts - discount, 0) / (doc_freqs + 1)
        base_prob = (base_prob * np.sum(1 / scores) + 0.1) / (num_rows + 10)
    return probs, float(base_prob)


def _noisy_or(
    text_indices: np.ndarray, probs: np.ndarray, base_prob: float, num_texts: int
) -> np.ndarray:
    return -np.expm1(
        np.bincount(text_indices, np.log1p(-probs), num_texts) + np.log1p(-base_prob)
    )


def _extract_cues(vocabulary: pa.Array) -> list[pa.Array]:
    """Return the words with a trailing space, followed by their prefixes at each stem length."""
    full_words = pc.binary_join_element_wise(vocabulary, "", " ")
    return [
        full_words,
        *(pc.utf8_slice_codeunits(full_words, 0, length) for length in _STEM_LETTERS),
    ]


def _distinct_cues(restored: pa.Array) -> pa.ListArray:
    words = Words.split(restored)
    cue_arrays = _extract_cues(words.vocabulary)
    cues = pa.concat_arrays(cue_arrays).dictionary_encode()
    stride = len(cues.dictionary) + 1
    cue_ids = cues.indices.to_numpy().reshape(len(cue_arrays), -1)[:, words.ids]
    pairs, _ = np.unique(words.owners() * stride + cue_ids, return_counts=True)
    offsets = np.searchsorted(pairs, np.arange(len(restored) + 1) * stride)
    return to_list_array(offsets, cues.dictionary.take(pairs % stride))
