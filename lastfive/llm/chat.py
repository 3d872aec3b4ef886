"""Format conversations for fine-tuning, with a loss mask aligned to token offsets.

Each conversation is rendered in full and tokenized once. The character spans of the turns to train
on are then mapped to token spans by binary search. Each turn's text is delimited by special tokens,
so no token crosses a span boundary.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastfive.llm.columns import join_lookup, text_or_empty
from lastfive.llm.token_spans import load_span_tokenizer
from lastfive.operators.partitions import shuffle_partitions
from lastfive.workspace import broadcast_model, store

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>"
MAX_TURNS = 10_000
MAX_CHARACTERS = 1 << 20

Turn = tuple[str, str]

_SCHEMA = (
    "conv_id long, section long, piece int, is_whole boolean,"
    " text string, token_ids array<int>, loss_mask array<boolean>"
)
_ARROW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "piece": pa.int32(),
        "is_whole": pa.bool_(),
        "text": pa.string(),
        "token_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)
_TURN_PATTERN = re.compile(
    "(.*?)".join(map(re.escape, (START, SEPARATOR, END))), re.DOTALL
)


def escape(text: str) -> str:
    """Insert a backslash between each '<' and '|' separated by zero or more backslashes."""
    return re.sub(r"<(\\*\|)", r"<\\\1", text)


def unescape(text: str) -> str:
    """Undo `escape`."""
    return re.sub(r"<\\(\\*\|)", r"<\1", text)


class ChatTemplate:
    """Render and parse turns in the `<|im_start|>role<|im_sep|>text<|im_end|>` format."""

    def __init__(
        self, tokenizer_path: str, loss_roles: Iterable[str] = ("assistant",)
    ) -> None:
        """Load the tokenizer and add the special tokens. Decoding requires a lossless tokenizer."""
        self._loss_roles = frozenset(loss_roles)
        self._tokenizer = load_span_tokenizer(tokenizer_path, [START, SEPARATOR, END])

    def render(self, turns: Iterable[Turn]) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered conversation and the sorted character spans included in the loss."""
        parts, loss_spans, offset = [], [], 0
        for role, text in turns:
            header = f"{START}{escape(role)}{SEPARATOR}"
            body = escape(text)
            if role in self._loss_roles:
                loss_spans.append(
                    (offset + len(header), offset + len(header) + len(body))
                )
            parts += [header, body, END]
            offset += len(header) + len(body) + len(END)
        return "".join(parts), loss_spans

    def encode(self, turns: Iterable[Turn]) -> tuple[str, np.ndarray, np.ndarray]:
        """Return the rendered text, its token ids and the loss mask."""
        text, loss_spans = self.render(turns)
        tokens = self._tokenizer.encode(text)
        mask = np.zeros(len(tokens.ids), bool)
        for start, end in loss_spans:
            mask[
                tokens.ends.searchsorted(start, "right") : tokens.starts.searchsorted(
                    end
                )
            ] = True
        return text, tokens.ids, mask

    def turns_of(self, token_ids: np.ndarray) -> list[Turn]:
        """Decode token ids into (role, text) turns."""
        matches = _TURN_PATTERN.findall(self._tokenizer.decode(token_ids))
        return [(unescape(role), unescape(text)) for role, text in matches]

    def loss_texts(self, token_ids: np.ndarray, mask: np.ndarray) -> list[str]:
        """Return the original text of each contiguous token span where `mask` is true."""
        token_spans = np.flatnonzero(
            np.diff(mask, prepend=False, append=False)
        ).reshape(-1, 2)
        return [
            unescape(self._tokenizer.decode(token_ids[start:end]))
            for start, end in token_spans
        ]


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate,
    max_turns: int = MAX_TURNS,
    max_characters: int = MAX_CHARACTERS,
) -> DataFrame:
    """Build each conversation's text, token_ids and loss_mask from (conv_id, turn, role, text) rows.

    A conversation normally produces one row, with `is_whole` true. One with more than `max_turns`
    rows is distributed across tasks in sections spanning that many turn numbers, and a section
    longer than `max_characters` is split into pieces at turn boundaries. Concatenating these rows
    in (section, piece) order reproduces the full text, ids and mask. Text is never truncated.

    Null roles and texts become empty strings. Rows with a null conv_id form one conversation. Null
    turns sort last, ties are broken by role and text, and duplicate rows are kept. Other columns
    are dropped, and empty input produces no rows.
    """
    normalized_df = turns_df.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    join_key = F.struct("conv_id")
    long_counts_df = (
        normalized_df.groupBy("conv_id").count().where(F.col("count") > max_turns)
    )
    lookup_df = store(long_counts_df.select(join_key.alias("key"), "count"))
    joined_df = join_lookup(normalized_df, join_key, lookup_df, "long_size")
    is_long = F.col("long_size").isNotNull()
    turn_bucket = F.coalesce(F.expr(f"turn div {max_turns:d}"), F.lit(2**63 - 1))
    broadcast_template = broadcast_model(normalized_df.sparkSession, template)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            _pieces(batches, broadcast_template.value, max_characters)
        )

    return (
        joined_df.withColumns(
            {"is_long": is_long, "section": F.when(is_long, turn_bucket).otherwise(0)}
        )
        .repartition(shuffle_partitions(normalized_df), "conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", F.asc_nulls_last("turn"), "role", "text"
        )
        .select("conv_id", "section", "is_long", "role", "text")
        .mapInArrow(encode_partition, _SCHEMA)
    )


def _pieces(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate, max_characters: int
) -> Iterator[dict]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for (conv_id, section, is_long), section_rows in groupby(
        rows, key=itemgetter(0, 1, 2)
    ):
        chunks = _chunk_turns(map(itemgetter(3, 4), section_rows), max_characters)
        for piece, (turns, is_last) in enumerate(chunks):
            is_whole = is_last and piece == 0 and not is_long
            values = (conv_id, section, piece, is_whole, *template.encode(turns))
            yield dict(zip(_ARROW_SCHEMA.names, values))


def _chunk_turns(
    turns: Iterator[Turn], max_characters: int
) -> Iterator[tuple[list[Turn], bool]]:
    """Group consecutive turns into size-limited chunks and yield (chunk, is_last) pairs."""
    chunk, chunk_size = [], 0
    for role, text in turns:
        turn_size = len(START + role + SEPARATOR + END) + len(text)
        if chunk and chunk_size + turn_size > max_characters:
            yield chunk, False
            chunk, chunk_size = [], 0
        chunk.append((role, text))
        chunk_size += turn_size
    yield chunk, True


def _to_record_batches(records: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_chars = [], 0
    for record in records:
        buffer.append(record)
        buffered_chars += len(record["text"])
        if buffered_chars >= MAX_CHARACTERS:
            yield pa.RecordBatch.from_pylist(buffer, _ARROW_SCHEMA)
            buffer, buffered_chars = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _ARROW_SCHEMA)
