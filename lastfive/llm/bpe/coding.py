"""Encode and decode text columns with a BPE tokenizer. Neither operation requires a shuffle.

Token ids are *packed* into one binary value as little-endian unsigned 32-bit integers. Training
data loaders read this layout directly, and Spark can transfer it without serializing each id.
"""

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lastfive.llm.batches import (
    to_binary_array,
    to_list_array,
    map_slices,
    flatten_bytes,
)
from lastfive.llm.bpe.tokenizer import BpeTokenizer
from lastfive.llm.columns import text_or_empty
from lastfive.workspace import broadcast_model

ID_BYTES = 4

# Larger slices contain a higher proportion of duplicate words.
_SLICE_BYTES = 2 << 20


class BpeCoder:
    """Column expressions for a BPE tokenizer. Only the driver needs access to its file."""

    def __init__(self, spark: SparkSession, tokenizer_path: str) -> None:
        self._tokenizer = broadcast_model(spark, BpeTokenizer(tokenizer_path))

    def encode(self, text: Column | str) -> Column:
        """Encode text as packed token ids, without truncation. Null or empty text yields no ids.

        Special tokens are not added, but any that appear in the text are mapped to their ids. Rows
        are encoded independently, so duplicates get the same ids and an empty table stays empty.
        """
        tokenizer = self._tokenizer

        def encode_batch(texts: pa.Array) -> pa.Array:
            ids = tokenizer.value.encode(texts)
            return to_binary_array(
                ids.offsets.to_numpy(), ids.flatten().to_numpy().astype("<u4")
            )

        return map_slices(text_or_empty(text), encode_batch, "binary", _SLICE_BYTES)

    def decode(self, packed: Column | str) -> Column:
        """Decode packed token ids to text. Null or empty input yields an empty string."""
        tokenizer = self._tokenizer
        return map_slices(
            _bytes_or_empty(packed),
            lambda values: tokenizer.value.decode(_unpack_id_lists(values)),
            "string",
        )


def token_count(packed: Column | str) -> Column:
    """Return the number of token ids in a packed value."""
    return (F.length(_bytes_or_empty(packed)) / ID_BYTES).cast("long")


def unpack_token_ids(packed: Column | str) -> Column:
    """Unpack token ids into an integer array."""
    return map_slices(_bytes_or_empty(packed), _unpack_id_lists, "array<int>")


def _bytes_or_empty(packed: Column | str) -> Column:
    return F.coalesce(packed, F.lit(b""))


def _unpack_id_lists(packed: pa.Array) -> pa.ListArray:
    data, offsets = flatten_bytes(packed)
    return to_list_array(offsets // ID_BYTES, data.view("<i4"))
