"""Tests that offsets derived from token lengths match those tracked by the tokenizers library."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lastfive.llm.tables import tokenizer_file
from lastfive.llm.token_spans import (
    ByteTokenizer,
    OffsetTrackingTokenizer,
    load_span_tokenizer,
)

CONTROL_TOKEN = "<|turn|>"
FRAGMENTS = [
    CONTROL_TOKEN,
    "<|endoftext|>",
    "\n",
    " ",
    "\t",
    "'ll",
    "é",
    "🏀",
    "篮球",
    "ok",
    "42",
    "?!",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.characters(max_codepoint=0x52F)).map(
    "".join
)


@pytest.fixture(scope="module")
def by_length() -> ByteTokenizer:
    tokenizer = load_span_tokenizer(
        tokenizer_file("byte_bpe_50k.json"), [CONTROL_TOKEN]
    )
    assert isinstance(tokenizer, ByteTokenizer)
    return tokenizer


@pytest.fixture(scope="module")
def tracked() -> OffsetTrackingTokenizer:
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.add_special_tokens([CONTROL_TOKEN])
    return OffsetTrackingTokenizer(tokenizer)


@settings(database=None, deadline=None, max_examples=300)
@given(TEXTS)
def test_ids_and_offsets_match_offset_tracking_tokenizer(by_length, tracked, text):
    tokens = by_length.encode(text)
    assert np.array_equal(tokens, tracked.encode(text))
    assert by_length.decode(tokens.ids) == text


@pytest.mark.parametrize("unit", ["a", " ", "\n", "7", "-", "é"])
def test_run_of_over_a_million_characters_round_trips(by_length, unit):
    text = unit * 1_100_000 + "x"
    tokens = by_length.encode(text)
    assert by_length.decode(tokens.ids) == text and tokens.ends[-1] == len(text)


def test_normalizing_tokenizer_offsets_map_to_original_text():
    text = f"GOOD   shot{CONTROL_TOKEN}"
    tokens = load_span_tokenizer(
        tokenizer_file("word_bpe_49k.json"), [CONTROL_TOKEN]
    ).encode(text)
    token_texts = [text[start:end] for start, end in zip(tokens.starts, tokens.ends)]
    assert token_texts == ["GOOD", "shot", CONTROL_TOKEN]
