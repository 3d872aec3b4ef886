"""Tokenize text in a single pass and return the character offsets of each token."""

import json
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from lastfive.llm.batches import lengths_to_offsets
from lastfive.llm.bpe.tokenizer import token_bytes

# Byte-level pre-tokenization pattern. The regex engine's stack is limited, so only whitespace runs
# may backtrack, and those are matched at most 100,000 characters at a time.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s{1,100000}(?!\S)|\s"


class TokenSpans(NamedTuple):
    """Token `t` has the ID `ids[t]` and covers all or part of `text[starts[t]:ends[t]]`."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class OffsetTrackingTokenizer:
    """Wrapper for any `tokenizers` tokenizer that uses the library's built-in offset tracking."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._library = tokenizer

    def encode(self, text: str) -> TokenSpans:
        """Encode the full text into token IDs and character offsets."""
        encoding = self._library.encode(text, add_special_tokens=False)
        offsets = np.array(encoding.offsets, np.int64).reshape(-1, 2)
        return TokenSpans(np.array(encoding.ids, np.int32), *offsets.T)

    def decode(self, ids: np.ndarray) -> str:
        """Decode token IDs to text, keeping special tokens."""
        return self._library.decode(ids.tolist(), skip_special_tokens=False)


class ByteTokenizer:
    """A byte-level BPE tokenizer that derives offsets from the byte length of each token.

    It skips offset tracking, so it is several times faster than `OffsetTrackingTokenizer`.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        added_tokens = {
            token.content: token_id
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        ranks = {
            token_bytes(token): token_id
            for token, token_id in vocabulary.items()
            if token not in added_tokens
        }
        self._encoding = tiktoken.Encoding(
            "bytes",
            pat_str=_WORD_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=added_tokens,
        )
        bytes_to_id = ranks | {
            token.encode(): token_id for token, token_id in added_tokens.items()
        }
        self._lengths = np.zeros(self._encoding.n_vocab, np.int64)
        self._lengths[list(bytes_to_id.values())] = list(map(len, bytes_to_id))

    def encode(self, text: str) -> TokenSpans:
        """Encode the full text into token IDs and character offsets."""
        ids = self._encoding.encode_to_numpy(text, allowed_special="all").astype(
            np.int32
        )
        byte_offsets = lengths_to_offsets(self._lengths[ids])
        if text.isascii():
            return TokenSpans(ids, byte_offsets[:-1], byte_offsets[1:])
        # Every byte other than a UTF-8 continuation byte starts a character.
        char_counts = lengths_to_offsets(
            np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        )
        return TokenSpans(
            ids, char_counts[byte_offsets[:-1] + 1] - 1, char_counts[byte_offsets[1:]]
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token IDs to text, keeping special tokens."""
        return self._encoding.decode(ids.tolist())


def load_span_tokenizer(
    path: str, special_tokens: Sequence[str]
) -> ByteTokenizer | OffsetTrackingTokenizer:
    """Load a tokenizer from JSON, add the special tokens, and disable truncation and padding."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens(list(special_tokens))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    is_byte_bpe = _is_plain_byte_bpe(json.loads(tokenizer.to_str()))
    return (
        ByteTokenizer(tokenizer) if is_byte_bpe else OffsetTrackingTokenizer(tokenizer)
    )


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check for byte-level BPE that leaves the text unmodified and assigns IDs in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    component_types = (
        model["type"],
        pre_tokenizer.get("type"),
        (config["decoder"] or {}).get("type"),
    )
    if (
        component_types != ("BPE", "ByteLevel", "ByteLevel")
        or not pre_tokenizer["use_regex"]
    ):
        return False
    flags = ("single_word", "lstrip", "rstrip")
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer["add_prefix_space"],
        *(
            model[name]
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(token[flag] for token in config["added_tokens"] for flag in flags),
    ]
    merged_ids = [model["vocab"][left + right] for left, right in model["merges"]]
    return not any(unsupported_options) and all(
        prev_id < next_id for prev_id, next_id in pairwise(merged_ids)
    )
