"""Byte-level BPE tokenizer for Arrow arrays, loaded from a `tokenizers` JSON file.

Pre-tokenization depends on that library's Unicode tables, so it is delegated to the library except
for text that all Unicode versions treat the same. The `merges` module encodes words into tokens.
"""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from lastfive.llm.batches import Words, to_list_array, lengths_to_offsets, flatten_bytes
from lastfive.llm.bpe.merges import MergeTable

# Vocabularies map printable Latin-1 bytes to themselves and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_CODE_POINT_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(_NON_PRINTABLE_BYTES, 0x100)
)

# Word-level preprocessing: NFC-normalize, collapse whitespace, lowercase and split.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Code points below the combining marks are already NFC and behave the same in all Unicode versions.
_NON_LATIN_PATTERN = r"[^\x{0000}-\x{02FF}]"


class BpeTokenizer:
    """Batch tokenizer matching the library's `encode(text, add_special_tokens=False)` and `decode`."""

    def __init__(self, path: str) -> None:
        hf_tokenizer = Tokenizer.from_file(path)
        config = json.loads(hf_tokenizer.to_str())
        _validate_config(config)
        vocabulary = config["model"]["vocab"]
        word_suffix = config["model"]["end_of_word_suffix"] or ""
        alphabet = [
            chr(code_point)
            for code_point in sorted(_CODE_POINT_TO_BYTE, key=_CODE_POINT_TO_BYTE.get)
        ]
        symbols = alphabet + [char + word_suffix for char in alphabet if word_suffix]
        merges = [
            (left, right, left + right) for left, right in config["model"]["merges"]
        ]
        self.merges = MergeTable(
            [vocabulary[symbol] for symbol in symbols],
            [tuple(vocabulary[token] for token in merge) for merge in merges],
        )
        self._marks_word_end = bool(word_suffix)
        self._normalizer = hf_tokenizer.normalizer
        self._pre_tokenizer = hf_tokenizer.pre_tokenizer
        self._is_word_level = _get_preprocessing_steps(config) == _WORD_STEPS

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._added_pattern = f"({'|'.join(longest_first)})" if self._added else None
        self._decodes_bytes = config["decoder"] is not None
        tokens = [
            hf_tokenizer.id_to_token(token_id) or ""
            for token_id in range(hf_tokenizer.get_vocab_size())
        ]
        self._spellings = pa.array(map(self._decoded_token, tokens), pa.binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Repeated chunks are encoded only once."""
        if self._is_word_level:
            chunks = Words.of_lists(pc.ascii_split_whitespace(texts))
        else:
            chunks = Words.of_lists(to_list_array(np.arange(len(texts) + 1), texts))
        words = self._words(chunks.vocabulary)
        chunk_token_ids = _concat_lists(
            self._word_ids(words.flatten()), words.offsets.to_numpy()
        )
        return _concat_lists(chunk_token_ids.take(chunks.ids), chunks.offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, including special tokens. Unknown ids raise an error."""
        decoded_tokens = to_list_array(
            _list_offsets(ids), self._spellings.take(ids.flatten())
        )
        if not self._decodes_bytes:
            return pc.binary_join(decoded_tokens, b" ").cast(pa.string())
        joined = pc.binary_join(decoded_tokens, b"").to_pylist()
        return pa.array([data.decode(errors="replace") for data in joined], pa.string())

    def _words(self, chunks: pa.Array) -> pa.ListArray:
        """Pre-tokenize each chunk into (data, added) structs: word bytes or an added token's id."""
        use_fast_path = np.full(len(chunks), self._is_word_level)
        for pattern in filter(None, (_NON_LATIN_PATTERN, self._added_pattern)):
            use_fast_path &= ~pc.match_substring_regex(chunks, pattern).to_numpy(
                zero_copy_only=False
            )
        fast_words = _pretokenize_latin(chunks.filter(use_fast_path))
        fallback_words = pa.array(
            map(self._any_words, chunks.filter(~use_fast_path).to_pylist()),
            fast_words.type,
        )
        indices = (
            np.where(
                use_fast_path,
                np.cumsum(use_fast_path),
                len(fast_words) + np.cumsum(~use_fast_path),
            )
            - 1
        )
        return pa.concat_arrays([fast_words, fallback_words]).take(indices)

    def _any_words(self, chunk: str) -> list[tuple[bytes | None, int | None]]:
        words = []
        for segment in re.split(self._added_pattern, chunk) if self._added else [chunk]:
            if segment in self._added:
                words.append((None, self._added[segment]))
            elif segment:
                normalized = (
                    self._normalizer.normalize_str(segment)
                    if self._normalizer
                    else segment
                )
                pre_tokens = self._pre_tokenizer.pre_tokenize_str(normalized)
                words.extend((token_bytes(word), None) for word, _ in pre_tokens)
        return words

    def _word_ids(self, words: pa.StructArray) -> pa.ListArray:
        word_bytes, added_ids = words.flatten()
        dict_encoded = word_bytes.dictionary_encode()
        symbols, offsets = flatten_bytes(dict_encoded.dictionary)
        symbols = symbols.astype(np.int64)
        symbols[offsets[1:] - 1] += 256 * self._marks_word_end
        ids = self.merges.encode(symbols, offsets).take(dict_encoded.indices)
        if not word_bytes.null_count:
            return ids
        return pc.coalesce(ids, to_list_array(np.arange(len(added_ids) + 1), added_ids))

    def _decoded_token(self, token: str) -> bytes:
        is_escaped = self._decodes_bytes and token not in self._added
        return token_bytes(token) if is_escaped else token.encode()


def _pretokenize_latin(chunks: pa.Array) -> pa.ListArray:
    """Apply word-level preprocessing to a batch of Latin text chunks in a single pass."""
    lines = str(
        flatten_bytes(pc.binary_join_element_wise(chunks, "", "\n"))[0], "utf-8"
    )
    matches = pa.array(
        regex.findall(rf"\n|{_WORD_PATTERN}", lines.lower()), pa.string()
    )
    is_delimiter = pc.equal(matches, "\n").to_numpy(zero_copy_only=False)
    word_bytes = matches.filter(~is_delimiter).cast(pa.binary())
    words = pa.StructArray.from_arrays(
        [word_bytes, pa.nulls(len(word_bytes), pa.int32())], ["data", "added"]
    )
    return to_list_array(
        lengths_to_offsets(np.diff(np.flatnonzero(is_delimiter), prepend=-1) - 1), words
    )


def _list_offsets(lists: pa.ListArray) -> np.ndarray:
    return lengths_to_offsets(pc.list_value_length(lists).to_numpy())


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate each group of consecutive lists delimited by `offsets`."""
    return to_list_array(_list_offsets(lists)[offsets], lists.flatten())


def token_bytes(token: str) -> bytes:
    """Convert a byte-level vocabulary entry to its raw bytes."""
    return token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


def _get_preprocessing_steps(config: dict) -> list[dict]:
    normalizer = config["normalizer"] or {}
    pre_tokenizer = config["pre_tokenizer"] or {}
    return normalizer.get("normalizers", [normalizer]) + pre_tokenizer.get(
        "pretokenizers", [pre_tokenizer]
    )


def _validate_config(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    if (
        model["type"] != "BPE"
        or _get_preprocessing_steps(config)[-1].get("type") != "ByteLevel"
    ):
        raise ValueError("Only byte-level BPE tokenizers are supported")
    if decoder and decoder["type"] != "ByteLevel":
        raise ValueError(f"The decoder {decoder['type']} is not supported")
    for option in ("dropout", "continuing_subword_prefix", "ignore_merges"):
        if model[option]:
            raise ValueError(f"The BPE option {option} is not supported")
    for token in config["added_tokens"]:
        flags = (
            token[flag] for flag in ("single_word", "lstrip", "rstrip", "normalized")
        )
        if any(flags) or re.search(r"\s", token["content"]):
            raise ValueError(
                f"The added token {token['content']!r} is not one plain string"
            )
