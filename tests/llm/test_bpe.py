"""Test BPE encoding and decoding against the tokenizers library."""

import hashlib
from collections import Counter
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lastfive.llm import queries
from lastfive.llm.batches import lengths_to_offsets
from lastfive.llm.bpe.coding import BpeCoder, unpack_token_ids, token_count
from lastfive.llm.bpe.merges import MergeTable
from lastfive.llm.bpe.tokenizer import BpeTokenizer
from lastfive.llm.tables import tokenizer_file
from tests.llm.texts import make_documents_df, read_local_table, generate_text

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
EDGE_CASE_TEXTS = [
    "",
    " \t\n",
    "It's 2024: they'll win!!! I'M 'sure'",
    "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|> <|endoftext",
    "İSTANBUL ΟΔΟΣ e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT} ẞ 篮球 🏀 ½²",
    "no\N{NO-BREAK SPACE}break\x85next\x1cfile\N{LINE SEPARATOR}line\0",
    "a" * 3001,
    generate_text(1500, "one word").replace(" ", ""),
    " ".join(f"A{chr(code_point)}b {chr(code_point)}" for code_point in range(0x400)),
]


@cache
def both(name: str) -> tuple[BpeTokenizer, Tokenizer]:
    return BpeTokenizer(tokenizer_file(name)), Tokenizer.from_file(tokenizer_file(name))


def expected_tokens(name: str, text: str | None) -> tuple[list[int], str]:
    reference = both(name)[1]
    ids = reference.encode(text or "", add_special_tokens=False).ids
    return ids, reference.decode(ids, skip_special_tokens=False)


def assert_matches_reference_tokenizer(name: str, texts: list[str]) -> None:
    tokenizer = both(name)[0]
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    actual = list(zip(ids.to_pylist(), tokenizer.decode(ids).to_pylist()))
    assert actual == [expected_tokens(name, text) for text in texts]


def test_only_words_with_incompatible_pairs_fall_back_to_exact_merge(monkeypatch):
    a, b, c, bc, ab = range(5)
    table = MergeTable([a, b, c], [(b, c, bc), (a, b, ab)])
    fallback_symbols = []
    merge = table.merge
    monkeypatch.setattr(
        table, "merge", lambda *args: fallback_symbols.extend(args[0]) or merge(*args)
    )
    symbols = np.array([a, b, a, a, b, c])
    offsets = np.array([0, 3, 6])
    assert table.propose(symbols, offsets)[0].tolist() == [ab, a, ab, c]
    assert table.encode(symbols, offsets).to_pylist() == [[ab, a], [a, bc]]
    assert fallback_symbols == [a, b, c]


def test_speculative_encoding_matches_exact_merge_on_all_short_words():
    # Token 7 is unreachable because a higher-priority merge spans the boundary between its parts.
    pairs = [(0, 0), (0, 1), (1, 0), (2, 0), (2, 2), (0, 3), (3, 3), (1, 2)]
    table = MergeTable([0, 1], [(*pair, token) for token, pair in enumerate(pairs, 2)])
    words = [word for length in range(1, 11) for word in product((0, 1), repeat=length)]
    symbols = np.concatenate(words)
    offsets = lengths_to_offsets(np.array([*map(len, words)]))
    merged, _ = table.merge(symbols, offsets)
    assert table.encode(symbols, offsets).flatten().to_pylist() == merged.tolist()


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError):
        MergeTable([0, 1], [(2, 0, 3), (0, 1, 2)])


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
def test_edge_case_texts_match_reference_tokenizer(name):
    assert_matches_reference_tokenizer(name, EDGE_CASE_TEXTS)


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
@settings(database=None, deadline=None)
@given(
    texts=st.lists(st.text(max_size=30) | st.text("aeinst' .", max_size=40), max_size=5)
)
def test_random_texts_match_reference_tokenizer(name, texts):
    assert_matches_reference_tokenizer(name, texts)


def test_encodes_null_long_and_duplicate_rows_without_truncation(spark):
    rows = [
        (None, None),
        (1, "twice"),
        (1, "twice"),
        (2, generate_text(100_000, 0)),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    coder = BpeCoder(spark, tokenizer_file(WORD_LEVEL))
    encoded_df = make_documents_df(spark, rows, extra=["ids"]).withColumn(
        "ids", coder.encode("text")
    )
    result_df = encoded_df.select(
        "doc_id", token_count("ids"), unpack_token_ids("ids"), coder.decode("ids")
    )
    expected = [(doc_id, *expected_tokens(WORD_LEVEL, text)) for doc_id, text in rows]
    actual = Counter(
        (doc_id, count, tuple(ids), text)
        for doc_id, count, ids, text in result_df.collect()
    )
    assert actual == Counter(
        (doc_id, len(ids), tuple(ids), text) for doc_id, ids, text in expected
    )
    assert (
        make_documents_df(spark, [])
        .select(coder.decode(coder.encode("text")))
        .collect()
        == []
    )


def test_report_matches_reference_tokenizer(spark, corpus_dir):
    expected = []
    for doc in read_local_table(corpus_dir, "documents").itertuples():
        ids, text = expected_tokens(WORD_LEVEL, doc.text)
        contents = (np.array(ids, "<u4").tobytes(), text.encode())
        digests = (hashlib.sha256(content).hexdigest() for content in contents)
        expected.append((doc.doc_id, len(ids), *digests))
    assert sorted(queries.token_digests(spark, corpus_dir).collect()) == sorted(
        expected
    )
