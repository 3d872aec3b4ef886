"""Deobfuscate words with a noisy-channel model.

Each input character has a few candidates: itself, a letter that it substitutes for, or a deletion
if it only separates letters or elongates a word. The candidates form a lattice. The Viterbi
algorithm finds the path that minimises the sum of the channel cost (how unlikely the obfuscation
is) and the character language model cost (how unlikely the resulting spelling is).
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lastfive.llm.batches import (
    Words,
    flatten_code_points,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    segment_sums,
)
from lastfive.llm.toxicity.language_model import NUM_CLASSES, NUM_STATES, letter_classes

# Leetspeak characters and Cyrillic homoglyphs, mapped to the letters that each can represent.
CHAR_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
    "\N{CYRILLIC SMALL LETTER A}": "a",
    "\N{CYRILLIC SMALL LETTER IE}": "e",
    "\N{CYRILLIC SMALL LETTER O}": "o",
    "\N{CYRILLIC SMALL LETTER ER}": "p",
    "\N{CYRILLIC SMALL LETTER ES}": "c",
    "\N{CYRILLIC SMALL LETTER BYELORUSSIAN-UKRAINIAN I}": "i",
}

# Channel model costs, in nats.
_SUBSTITUTION_COST = 2.0
_NO_SUBSTITUTION_COST = 8.0
_SEPARATOR_AS_BREAK_COST = 4.0
_SEPARATOR_DROPPED_COST = 0.2
_DOUBLING_DROPPED_COST = 3.0
_ELONGATION_DROPPED_COST = 0.1

_MIN_SPACED_LETTERS = 3
# Longer words are decoded in chunks of this length, which bounds the number of Viterbi steps.
_LATTICE_LENGTH = 256
_OPENING_MARKS = (
    "".join(sorted(set(string.punctuation) - set("!$+@|"))) + "«»“”„‘’¡¿…–—"
)
_CLOSING_MARKS = _OPENING_MARKS + "!"
_MAX_CANDIDATES = 2 + max(map(len, CHAR_SUBSTITUTIONS.values()))
_EMPTY_CODE_POINT = 0


def deobfuscate(texts: pa.Array, letter_costs: np.ndarray) -> pa.Array:
    """Return each text as lowercase, deobfuscated words separated by single spaces."""
    words = Words.split(texts)
    normalized = pc.utf8_lower(pc.utf8_normalize(words.vocabulary, "NFKC"))
    stripped = pc.utf8_rtrim(pc.utf8_ltrim(normalized, _OPENING_MARKS), _CLOSING_MARKS)
    words = _join_spaced_letters(words.respelled(stripped))
    is_ambiguous = pa.array(_is_ambiguous(words.vocabulary))
    decoded = decode(words.vocabulary.filter(is_ambiguous), letter_costs)
    vocabulary = pc.replace_with_mask(words.vocabulary, is_ambiguous, decoded)
    return Words(vocabulary, words.ids, words.offsets).joined()


def decode(spans: pa.Array, letter_costs: np.ndarray) -> pa.Array:
    """Return the lowest-cost decoding of each lowercase span, with single spaces between words."""
    code_points, offsets = flatten_code_points(spans)
    positions = (
        np.arange(len(code_points)) - offsets[offsets_to_parent_indices(offsets)]
    )
    is_start = positions % _LATTICE_LENGTH == 0
    decoded = viterbi_decode(
        *build_lattice(code_points, is_start), is_start, letter_costs
    )
    text = (
        decoded[decoded != _EMPTY_CODE_POINT]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    bounds = lengths_to_offsets(decoded != _EMPTY_CODE_POINT)[offsets].tolist()
    decoded_spans = (
        " ".join(text[start:end].split()) for start, end in zip(bounds, bounds[1:])
    )
    return pa.array(decoded_spans, pa.string())


def build_lattice(
    code_points: np.ndarray, is_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's candidates and their costs. `is_start` marks where spans begin.

    Column 0 keeps the character (a non-letter becomes a space), column 1 deletes it, and the
    remaining columns are letter substitutions.
    """
    candidates = np.full(
        (len(code_points), _MAX_CANDIDATES), _EMPTY_CODE_POINT, np.int32
    )
    costs = np.full(candidates.shape, np.inf, np.float32)
    is_letter = letter_classes(code_points) > 0
    candidates[:, 0] = np.where(is_letter, code_points, ord(" "))
    costs[:, 0] = np.where(is_letter, 0, _SEPARATOR_AS_BREAK_COST)
    costs[~is_letter, 1] = _SEPARATOR_DROPPED_COST
    for char, letters in CHAR_SUBSTITUTIONS.items():
        matches = np.flatnonzero(code_points == ord(char))
        candidates[matches, 2 : 2 + len(letters)] = [*map(ord, letters)]
        costs[matches, 2 : 2 + len(letters)] = _SUBSTITUTION_COST
        if not char.isalpha():
            costs[matches, :2] = _NO_SUBSTITUTION_COST

    is_repeat = (code_points == np.roll(code_points, 1)) & ~is_start
    # Ordinary words may double some letters, but doubling all of them indicates obfuscation.
    span_ids = np.cumsum(is_start)
    all_doubled = (
        np.bincount(span_ids, ~(is_repeat | np.roll(is_repeat, -1)))[span_ids] == 0
    )
    is_elongation = is_repeat & (
        np.roll(is_repeat, 1) | np.roll(is_repeat, -1) | all_doubled
    )
    costs[is_repeat, 1] = np.minimum(costs[is_repeat, 1], _DOUBLING_DROPPED_COST)
    costs[is_elongation, 1] = _ELONGATION_DROPPED_COST
    return candidates, costs


def viterbi_decode(
    candidates: np.ndarray,
    costs: np.ndarray,
    is_start: np.ndarray,
    letter_costs: np.ndarray,
) -> np.ndarray:
    """Return each character's candidate on the lowest-cost path, vectorised across all spans."""
    classes = letter_classes(candidates)
    is_end = np.roll(is_start, -1)
    pos = np.flatnonzero(is_start)
    state = np.zeros(len(pos), np.int64)
    path_cost = np.zeros(len(pos))
    path = np.arange(len(pos))
    steps = []
    while len(pos):
        source, arc = np.nonzero(np.isfinite(costs[pos]))
        pos = pos[source]
        state = state[source]
        path_cost = path_cost[source]
        candidate = candidates[pos, arc]
        letter_class = classes[pos, arc]
        ngram = state * NUM_CLASSES + letter_class
        path_cost += costs[pos, arc] + np.where(
            candidate == _EMPTY_CODE_POINT, 0, letter_costs[ngram]
        )
        state = np.where(
            candidate == _EMPTY_CODE_POINT,
            state,
            ngram % NUM_STATES * (letter_class > 0),
        )
        is_final = is_end[pos]
        path_cost[is_final] += letter_costs[state[is_final] * NUM_CLASSES]
        state[is_final] = 0

        node = pos * NUM_STATES + state
        order = np.lexsort((path_cost, node))
        best = order[np.diff(node[order], prepend=-1) > 0]
        steps.append((pos[best], candidate[best], path[source[best]]))
        path = np.flatnonzero(~is_final[best])
        pos = pos[best[path]] + 1
        state = state[best[path]]
        path_cost = path_cost[best[path]]

    decoded = np.empty(len(candidates), np.int32)
    for pos, candidate, backpointers in reversed(steps):
        path = np.concatenate([path, np.flatnonzero(is_end[pos])])
        decoded[pos[path]] = candidate[path]
        path = backpointers[path]
    return decoded


def _join_spaced_letters(words: Words) -> Words:
    """Merge each long enough run of single-character words into one space-separated entry."""
    is_single_char = (pc.utf8_length(words.vocabulary).to_numpy() == 1)[words.ids]
    positions = np.flatnonzero(is_single_char)
    is_run_start = (np.diff(positions, prepend=-2) > 1) | np.isin(
        positions, words.offsets
    )
    lengths = np.diff(np.flatnonzero(is_run_start), append=len(positions))
    is_long = lengths >= _MIN_SPACED_LETTERS
    run_positions = positions[np.repeat(is_long, lengths)]
    offsets = lengths_to_offsets(lengths[is_long])
    runs = pc.binary_join(
        to_list_array(offsets, words.vocabulary.take(words.ids[run_positions])), " "
    )

    ids = words.ids.copy()
    ids[run_positions] = -1
    ids[run_positions[offsets[:-1]]] = len(words.vocabulary) + np.arange(len(runs))
    vocabulary = pa.concat_arrays([words.vocabulary, runs])
    return Words(vocabulary, ids[ids >= 0], lengths_to_offsets(ids >= 0)[words.offsets])


def _is_ambiguous(spans: pa.Array) -> np.ndarray:
    """Flag spans that contain a Latin letter plus a non-letter, homoglyph or doubled character."""
    code_points, offsets = flatten_code_points(spans)
    is_suspicious = (letter_classes(code_points) == 0) | np.isin(
        code_points, [*map(ord, CHAR_SUBSTITUTIONS)]
    )
    span_ids = offsets_to_parent_indices(offsets)
    is_suspicious[1:] |= (code_points[1:] == code_points[:-1]) & (
        span_ids[1:] == span_ids[:-1]
    )
    is_latin = (code_points >= ord("a")) & (code_points <= ord("z"))
    return (segment_sums(is_suspicious, offsets) > 0) & (
        segment_sums(is_latin, offsets) > 0
    )
