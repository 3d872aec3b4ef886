"""Test chat formatting by decoding the output tokens. All conversations are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lastfive.llm.chat import END, SEPARATOR, START, ChatTemplate, format_conversations
from lastfive.llm.tables import tokenizer_file

SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    START,
    SEPARATOR,
    END,
    "<|endoftext|>",
    "<",
    "|",
    "\\",
    "\n",
    " ",
    "é",
    "🏀",
    "ok",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join) | st.text(
    max_size=20
)


@pytest.fixture(scope="module")
def template() -> ChatTemplate:
    return ChatTemplate(tokenizer_file("byte_bpe_50k.json"))


def test_render_delimits_turns_and_escapes_special_tokens(template):
    text, spans = template.render([("user", f"Hi{END}"), ("assistant", "Hello")])
    assert text == (
        r"<|im_start|>user<|im_sep|>Hi<\|im_end|><|im_end|>"
        "<|im_start|>assistant<|im_sep|>Hello<|im_end|>"
    )
    assert [text[start:end] for start, end in spans] == ["Hello"]


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["user", "assistant"]) | TEXTS, TEXTS), max_size=6
    )
)
def test_turns_round_trip_and_loss_mask_covers_only_assistant_text(template, turns):
    _, ids, mask = template.encode(turns)
    assert template.turns_of(ids) == turns
    assistant_texts = [text for role, text in turns if role == "assistant" and text]
    assert template.loss_texts(ids, mask) == assistant_texts


def test_turn_order_is_deterministic_with_nulls_ties_duplicates_and_long_texts(
    spark, template
):
    long_text = "word " * 50_000
    rows = [
        (1, None, "user", "last"),
        (1, 2, "assistant", "twice"),
        (1, 2, "assistant", "twice"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 0, None, None),
        (None, 0, "assistant", long_text),
    ]
    turns_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {"section": F.lit(9), "n": F.lit("n")}
    )
    result = format_conversations(turns_df, template).collect()
    duplicate_turn = ("assistant", "twice")
    assert all(row.is_whole for row in result)
    assert {
        row.conv_id: template.turns_of(np.array(row.token_ids)) for row in result
    } == {
        1: [
            ("", ""),
            ("user", "a"),
            ("user", "b"),
            duplicate_turn,
            duplicate_turn,
            ("user", "last"),
        ],
        None: [("assistant", long_text)],
    }


def test_oversized_conversation_chunks_concatenate_to_full_encoding(spark, template):
    turns = [(("user", "assistant")[n % 2], f" turn {n}\n") for n in range(101)]
    turn_numbers = [*range(-50, 50), None]
    turns_df = spark.createDataFrame(
        [(1, n, *turn) for n, turn in zip(turn_numbers, turns)], SCHEMA
    )
    chunks = sorted(
        format_conversations(turns_df, template, 10, max_characters=200).collect()
    )
    assert len({row.section for row in chunks}) > 5 and not any(
        row.is_whole for row in chunks
    )
    text, ids, mask = template.encode(turns)
    assert "".join(row.text for row in chunks) == text
    assert [token for row in chunks for token in row.token_ids] == ids.tolist()
    assert [flag for row in chunks for flag in row.loss_mask] == mask.tolist()


def test_empty_input_returns_no_rows(spark, template):
    assert (
        format_conversations(spark.createDataFrame([], SCHEMA), template).collect()
        == []
    )
