"""Test near-duplicate clustering against a brute-force pairwise comparison in plain Python."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lastfive.llm import queries
from lastfive.llm.near_duplicates import buckets
from lastfive.llm.near_duplicates.alignment import (
    meets_edit_similarity,
    banded_distance,
    one_gap_distance,
)
from lastfive.llm.near_duplicates.dedup import (
    drop_near_duplicates,
    with_duplicate_class,
)
from lastfive.llm.near_duplicates.sketches import SimilarityConfig, order_sketches
from tests.llm.texts import (
    make_documents_df,
    replace_words,
    read_local_table,
    generate_text,
)


def edit_distance(first: list, second: list) -> int:
    offsets = np.arange(len(second) + 1)
    row, target = offsets, np.array(second)
    for item in first:
        costs = np.concatenate(
            [[row[0] + 1], np.minimum(row[1:] + 1, row[:-1] + (target != item))]
        )
        row = np.minimum.accumulate(costs - offsets) + offsets
    return int(row[-1])


def brute_force_components(texts: list[str | None]) -> list[int]:
    """Label each text with the smallest index in its connected component."""
    words = [re.sub(r"[^\w\s]|_", "", (text or "").lower()).split() for text in texts]
    shingle_counts = [
        Counter(tuple(doc[i : i + 5]) for i in range(max(len(doc) - 4, 1)))
        for doc in words
    ]
    shingle_sets = [
        {hash((shingle, n)) for shingle, count in counts.items() for n in range(count)}
        for counts in shingle_counts
    ]

    def is_near_duplicate(a: int, b: int) -> bool:
        if not words[a] or not words[b] or texts[a] == texts[b]:
            return (texts[a] or "") == (texts[b] or "")
        if 9 * len(shingle_sets[a] & shingle_sets[b]) < 4 * (
            len(shingle_sets[a]) + len(shingle_sets[b])
        ):
            return False
        return 5 * edit_distance(words[a], words[b]) <= max(
            len(words[a]), len(words[b])
        )

    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if labels[a] != labels[b] and is_near_duplicate(a, b):
            new_label, old_label = sorted((labels[a], labels[b]))
            labels = [new_label if label == old_label else label for label in labels]
    return labels


@pytest.mark.parametrize("seed", range(25))
def test_banded_distance_is_exact_within_band(seed):
    rng = random.Random(seed)
    first = rng.choices(range(4), k=rng.choice([0, 1, 20, 128, 129, 400]))
    second = list(first)
    for _ in range(rng.randrange(40)):
        start = rng.randint(0, len(second))
        second[start : start + rng.randrange(3)] = rng.choices(
            range(4), k=rng.randrange(3)
        )
    distance = edit_distance(first, second)
    for band in (0, max(distance - 1, 0), distance, distance + 1, 500):
        actual = banded_distance(np.array(first), np.array(second), band)
        assert actual == distance if distance <= band else actual > band
    assert one_gap_distance(np.array(first), np.array(second)) >= distance
    is_similar = 5 * distance <= max(len(first), len(second))
    assert meets_edit_similarity(np.array(first), np.array(second), 0.8) == is_similar


@pytest.mark.parametrize("start", [0, 40, 93])
def test_one_gap_distance_equals_gap_length_plus_substitutions(start):
    first = np.arange(100)
    second = np.delete(first, slice(start, start + 7))
    second[[10, 70]] = -1
    assert one_gap_distance(first, second) == one_gap_distance(second, first) == 9


def test_sketches_are_sensitive_to_order_and_repetition():
    parts = [generate_text(100, n) for n in range(10)]
    texts = [
        parts,
        [replace_words(part, 1, 0) for part in parts],
        parts[::-1],
        parts * 4,
    ]
    sketches = order_sketches(
        pa.array(map(" ".join, texts)), SimilarityConfig(sketches=400)
    )
    original, *variants = map(set, sketches.to_pylist())
    edited, reordered, repeated = (
        len(original & variant) / 400 for variant in variants
    )
    assert edited > 0.6 and reordered < 0.05 and repeated < 0.05


def test_edge_case_rows_match_brute_force(spark):
    base = generate_text(200, "base")
    long_text = generate_text(12_000, "long")
    halves = generate_text(150, "first"), generate_text(150, "second")
    chain = [generate_text(100, "chain")]
    for step in range(5):
        chain.append(replace_words(chain[-1], 2, step))
    texts = [
        None,
        "",
        "?!",
        "?!",
        "...",
        "Tiny text",
        "tiny, TEXT",
        "tiny",
        base,
        base.upper(),
    ]
    texts += [
        replace_words(base, num_edits, num_edits) for num_edits in (1, 3, 4, 6, 9, 40)
    ]
    texts += [
        " ".join(halves),
        " ".join(halves[::-1]),
        "la " * 50,
        "la " * 55,
        "la " * 200,
    ]
    texts += [long_text, replace_words(long_text, 150, 1), *chain]
    docs_df = make_documents_df(
        spark, enumerate(texts), extra=["node", "text_key", "id", "class_id"]
    )
    result = sorted(with_duplicate_class(docs_df).collect())
    assert [row.class_id for row in result] == brute_force_components(texts)
    assert {(row.node, row.text_key, row.id) for row in result} == {
        ("node", "text_key", "id")
    }


def test_oversized_buckets_do_not_miss_duplicates(spark, monkeypatch):
    monkeypatch.setattr(buckets, "MAX_GROUP_TEXTS", 3)
    monkeypatch.setattr(buckets, "BLOCK_SHINGLES", 1000)
    base = generate_text(150, "family")
    boilerplate = generate_text(120, "boilerplate")
    texts = [replace_words(base, 1 + n % 5, n) for n in range(80)]
    # Shared boilerplate puts these clusters in the same buckets, but they are not near-duplicates.
    texts += [
        f"{boilerplate} {replace_words(generate_text(24, n % 6), 1, n)}"
        for n in range(60)
    ]
    texts += [
        f"{replace_words(generate_text(20, ('pair', n // 2)), 1, n)} {boilerplate}"
        for n in range(40)
    ]
    result = sorted(
        with_duplicate_class(make_documents_df(spark, enumerate(texts))).collect()
    )
    assert [row.class_id for row in result] == brute_force_components(texts)


def test_keeps_exactly_one_row_per_duplicate_class(spark):
    base = generate_text(100, 1)
    other = generate_text(100, 2)
    tied = generate_text(100, 3)
    rows = [
        (None, base),
        (5, base),
        (5, base),
        (9, replace_words(base, 1, 0)),
        *[(None, other)] * 2,
    ]
    rows += [
        (7, tied),
        (7, replace_words(tied, 1, 0)),
        (7, "unrelated"),
        (2, None),
        (3, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, rows, extra=["chosen_key", "keeper"])
    )
    assert deduplicated_df.columns == ["doc_id", "text", "chosen_key", "keeper"]
    result = [row[:2] for row in deduplicated_df.collect()]
    assert len(result) == 5 and set(result) <= set(rows)
    assert {(5, base), (None, other), (7, "unrelated"), (2, None)} < set(result)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_report_matches_brute_force(spark, corpus_dir):
    docs_pdf = read_local_table(corpus_dir, "documents").sort_values("doc_id")
    ids = list(docs_pdf.doc_id)
    class_ids = [ids[index] for index in brute_force_components(list(docs_pdf.text))]
    expected = [
        (doc_id, class_id, doc_id == class_id)
        for doc_id, class_id in zip(ids, class_ids)
    ]
    assert (
        sorted(queries.near_duplicate_classes(spark, corpus_dir).collect()) == expected
    )
