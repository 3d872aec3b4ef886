"""Test benchmark decontamination against exact containment for every item-document pair."""

import re
from collections import Counter

import pytest

from lastfive.llm import decontamination, queries
from lastfive.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.texts import (
    make_documents_df,
    replace_words,
    read_local_table,
    generate_text,
    generate_words,
)

SHORT = generate_text(5, "short")
MEDIUM = generate_text(24, "medium")
LONG = generate_text(400, "long")
ITEMS = [
    (1, SHORT),
    (2, MEDIUM),
    (2, MEDIUM),
    (3, LONG),
    (4, "too short"),
    (5, None),
    (6, MEDIUM),
]


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def brute_force_leaks(
    text: str | None, items: dict[int, set]
) -> tuple[tuple[int, float], ...]:
    doc_shingles = shingles(text)
    containments = [
        (item_id, len(item & doc_shingles) / len(item))
        for item_id, item in items.items()
        if item
    ]
    return tuple(sorted(pair for pair in containments if pair[1] >= 0.8))


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items, extra=["shingles"]).withColumnRenamed(
        "doc_id", "item_id"
    )


@pytest.mark.parametrize("is_broadcast", [True, False])
def test_edge_case_rows_match_brute_force(spark, monkeypatch, set_conf, is_broadcast):
    if not is_broadcast:
        monkeypatch.setattr(decontamination, "MAX_BROADCAST_ROWS", 0)
        set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    texts = [
        None,
        "",
        "too short",
        generate_text(300, "clean"),
        f"{generate_text(30_000, 1)} {SHORT} {generate_text(30_000, 2)} {replace_words(LONG, 10, 0)}",
        MEDIUM.upper().replace(" ", ",\n  "),
        " ".join(generate_words(20, "medium")),
        " ".join(generate_words(19, "medium")),
        replace_words(LONG, 40, 0),
    ]
    rows = [*enumerate(texts), (None, SHORT), (None, SHORT)]
    docs_df = make_documents_df(
        spark, rows, extra=["hash", "items", "suspected_items", "leaks"]
    )
    result_df = find_contamination(docs_df, make_benchmark_df(spark, ITEMS))
    assert result_df.columns == docs_df.columns
    items = {item_id: shingles(text) for item_id, text in ITEMS}
    expected = Counter(
        (doc_id, brute_force_leaks(text, items)) for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, tuple(row.leaks)) for row in result_df.collect())
        == expected
    )


def test_only_contaminated_rows_are_dropped(spark):
    rows = [
        (1, f"Quiz: {MEDIUM}."),
        (2, generate_text(50, 0)),
        (2, generate_text(50, 0)),
        (None, None),
    ]
    docs_df = make_documents_df(spark, rows, extra=["leaks", "row"])
    clean_rows = drop_contaminated(
        docs_df, make_benchmark_df(spark, [(None, MEDIUM)])
    ).collect()
    assert Counter(clean_rows) == Counter((*row, "leaks", "row") for row in rows[1:])


def test_empty_tables_have_no_contamination(spark):
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, LONG)]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, ITEMS)
        ).collect()
        == []
    )


def test_report_matches_brute_force(spark, corpus_dir):
    benchmark_pdf = read_local_table(corpus_dir, "benchmark")
    items = dict(zip(benchmark_pdf.item_id, map(shingles, benchmark_pdf.text)))
    expected = []
    for doc in read_local_table(corpus_dir, "documents").itertuples():
        leaks = dict(brute_force_leaks(doc.text, items))
        max_containment = max(leaks.values(), default=0.0)
        expected.append(
            (
                doc.doc_id,
                bool(leaks),
                len(leaks),
                max_containment,
                ",".join(map(str, leaks)),
            )
        )
    assert any(row[1] for row in expected)
    assert sorted(queries.benchmark_leaks(spark, corpus_dir).collect()) == sorted(
        expected
    )
