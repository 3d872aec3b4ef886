"""Tests for repeated passage detection against a brute-force Python reference."""

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lastfive.llm import queries
from lastfive.llm.repeats.anchors import anchored_segments
from lastfive.llm.repeats.dedup import find_repeats, remove_repeats
from lastfive.llm.repeats.difference_cover import suffix_array
from tests.llm.texts import (
    make_documents_df,
    replace_words,
    read_local_table,
    generate_text,
)


def brute_force_spans(
    texts: list[str | None], length: int
) -> list[list[tuple[int, int]]]:
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [data[pos : pos + length] for pos in range(len(data) - length + 1)]
        for data in encoded
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    result = []
    for doc_windows in windows:
        spans = []
        for pos in (
            pos for pos, window in enumerate(doc_windows) if counts[window] > 1
        ):
            start = spans.pop()[0] if spans and spans[-1][1] >= pos else pos
            spans.append((start, pos + length))
        result.append(spans)
    return result


def assert_finds_all_repeats(spark, rows, length, **options):
    docs_df = make_documents_df(
        spark, rows, extra=["key", "data", "copy", "found_key", "repeats"]
    )
    result_df = find_repeats(docs_df, length, **options)
    assert result_df.columns == docs_df.columns
    spans = brute_force_spans([text for _, text in rows], length)
    expected = Counter(
        (*row, "key", tuple(doc_spans)) for row, doc_spans in zip(rows, spans)
    )
    actual = Counter(
        (r.doc_id, r.text, r.key, tuple(r.repeats)) for r in result_df.collect()
    )
    assert actual == expected


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 2), max_size=120)
    | st.lists(st.integers(0, 2**40), max_size=30)
)
def test_suffixes_are_sorted(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64)).tolist() == expected


def test_segments_cover_each_window_once_and_equal_windows_share_an_anchor():
    passage = generate_text(12_000, "long")
    texts = [
        text.encode() for text in ("", passage, "x" + passage, "ab" * 900, "short")
    ]
    anchor_by_window = {}
    for data, segments in zip(
        texts, anchored_segments(pa.array(texts), 200, 120).to_pylist()
    ):
        starts = []
        for segment in segments:
            assert 0 < segment["windows"] <= 120
            for pos in range(segment["start"], segment["start"] + segment["windows"]):
                starts.append(pos)
                anchor = segment["anchor"]
                assert (
                    anchor_by_window.setdefault(data[pos : pos + 200], anchor) == anchor
                )
        assert starts == list(range(len(data) - 199))


def test_edge_case_rows_match_brute_force(spark):
    shared = generate_text(80, "shared")
    long_text = generate_text(30_000, "long")
    ascii_text = generate_text(90, "exact").encode("ascii", "ignore").decode()
    texts = [
        None,
        "",
        "short",
        "short",
        f"{generate_text(40, 1)} {shared} {generate_text(40, 2)}",
        f"{shared}!{generate_text(5, 3)}",
        f"1{ascii_text[:200]}2{ascii_text[210:409]}3",
        f"4{ascii_text[:200]}5{ascii_text[210:409]}6",
        "a" * 200,
        "b" * 201,
        "echo " * 700,
        "\0é" * 150,
        f"{generate_text(50, 4)} and {generate_text(50, 4)}",
        long_text,
        replace_words(long_text, 600, 5),
        generate_text(60, 6)[:150],
        generate_text(60, 6)[150:300],
        generate_text(60, 6),
    ]
    repeated_rows = [(50, generate_text(70, 7))] * 3 + [
        (None, generate_text(70, 8)),
        (None, f"-{generate_text(70, 8)}"),
    ]
    assert_finds_all_repeats(spark, [*enumerate(texts), *repeated_rows], 200)


def test_oversized_buckets_are_split_without_losing_a_match(spark):
    passage = generate_text(12, "everywhere")
    texts = [
        f"{generate_text(6, n % 40)} {passage} {generate_text(6, -n)}"
        for n in range(1, 60)
    ] + ["z" * 900]
    assert_finds_all_repeats(spark, list(enumerate(texts)), 19, max_bucket_bytes=100)


def test_removal_respects_utf8_boundaries_and_preserves_unique_texts(spark):
    shared = "x" + generate_text(60, "shared") + "x"
    rows = [
        (1, f"aé{shared}éb"),
        (2, f"c©{shared}èd"),
        (3, None),
        (4, "own"),
        (5, shared),
    ]
    result = remove_repeats(make_documents_df(spark, rows, extra=["repeats"])).collect()
    expected = [(1, "ab"), (2, "cd"), (3, None), (4, "own"), (5, "")]
    assert sorted(result) == [(*row, "repeats") for row in expected]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []


def test_report_matches_brute_force(spark, data_root):
    docs = read_local_table(f"{data_root}/sf0.001", "documents")
    expected = []
    for doc_id, text, spans in zip(
        docs.doc_id, docs.text, brute_force_spans(list(docs.text), 200)
    ):
        deduplicated = bytearray(data := text.encode())
        for start, end in reversed(spans):
            del deduplicated[start:end]
        digest = hashlib.sha256(deduplicated).hexdigest()
        expected.append(
            (doc_id, len(data), len(data) - len(deduplicated), len(spans), digest)
        )
    report_df = queries.repeated_passages(spark, f"{data_root}/sf0.001")
    assert sorted(report_df.collect()) == sorted(expected)
