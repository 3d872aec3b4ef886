"""Tests for deobfuscation and toxicity scoring. All insults and obfuscations are synthetic."""

import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from lastfive.llm import queries
from lastfive.llm.batches import flatten_code_points
from lastfive.llm.toxicity.deobfuscation import decode, build_lattice, deobfuscate
from lastfive.llm.toxicity.language_model import (
    NUM_CLASSES,
    NUM_STATES,
    fit_language_model,
    count_ngrams,
    letter_classes,
    smoothed_costs,
)
from lastfive.llm.toxicity.model import drop_toxic, fit_toxicity
from tests.llm.texts import make_documents_df, read_local_table, generate_text

SENTENCE = (
    "You are a stupid idiot and a loser, but I see that all the good books sell well. "
)
NGRAM_COSTS = smoothed_costs(count_ngrams(pa.array([SENTENCE] * 200)))


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("You $tup1d 1d10t!", "you stupid idiot"),
        ("s.t.u.p.i.d l-o-s-e-r", "stupid loser"),
        ("you are a l o s e r and", "you are a loser and"),
        ("s t u p i d  i d 1 0 t", "stupid idiot"),
        ("STUUUUPIDDD l000ser idiiot", "stupid loser idiot"),
        ("st*pid id\N{ZERO WIDTH SPACE}i\N{CYRILLIC SMALL LETTER O}t", "stupid idiot"),
        ("ssttuuppiidd iiddiioott lloosseerr", "stupid idiot loser"),
        ("stupid,idiot", "stupid idiot"),
        ("All good books sell well: 2024.", "all good books sell well 2024"),
        ("", ""),
    ],
)
def test_deobfuscates_text_and_preserves_correct_spellings(written, meant):
    assert deobfuscate(pa.array(["x", written, "y z"]), NGRAM_COSTS).to_pylist() == [
        "x",
        meant,
        "y z",
    ]


@pytest.mark.parametrize("span", ["5e11", "g00d", "a.1l", "i 5 e e", "b*t!!", "xq7"])
def test_viterbi_finds_minimum_cost_path(span):
    code_points, _ = flatten_code_points(pa.array([span]))
    candidates, costs = build_lattice(code_points, np.arange(len(code_points)) == 0)

    def score_path(path):
        total_cost = sum(cost for _, cost in path)
        state = 0
        text = "".join(chr(code_point) for code_point, _ in path if code_point)
        for letter in letter_classes(np.array([*map(ord, text + " ")])):
            total_cost += NGRAM_COSTS[state * NUM_CLASSES + letter]
            state = (state * NUM_CLASSES + letter) % NUM_STATES if letter else 0
        return total_cost, " ".join(text.split())

    arcs = [
        [arc for arc in zip(*row) if np.isfinite(arc[1])]
        for row in zip(candidates, costs)
    ]
    assert decode(pa.array([span]), NGRAM_COSTS).to_pylist() == [
        min(map(score_path, product(*arcs)))[1]
    ]


def test_language_model_counts_every_document(spark):
    docs_df = make_documents_df(
        spark, [*enumerate([SENTENCE] * 200), (None, None)]
    ).repartition(3)
    assert np.array_equal(fit_language_model(docs_df), NGRAM_COSTS)


def test_edge_case_rows_are_scored_and_obfuscated_insults_are_dropped(spark):
    train_rows = [
        (n, f"{generate_text(30, n)} {'idiot' * (n % 4 == 0)}") for n in range(200)
    ]
    label_rows = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    model = fit_toxicity(
        make_documents_df(spark, train_rows * 2, extra=["label"]),
        labels(spark, label_rows),
    )
    long_text = generate_text(100_000, "long")
    clean_rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (None, "hello"),
        (None, "hello"),
        (4, "x1" * 5000),
    ]
    toxic_rows = [(5, f"{long_text} 1d10t"), (6, "an i d i o t here"), (7, "IDIOOOOT!")]
    result = drop_toxic(
        make_documents_df(spark, clean_rows + toxic_rows, extra=["toxicity"]), model
    ).collect()
    assert Counter(result) == Counter((*row, "toxicity") for row in clean_rows)


def test_model_trained_on_empty_tables_drops_no_rows(spark):
    model = fit_toxicity(make_documents_df(spark, []), labels(spark, []))
    assert drop_toxic(make_documents_df(spark, [(1, "idiot")]), model).count() == 1
    assert drop_toxic(make_documents_df(spark, []), model).count() == 0


def test_held_out_recall_and_precision_exceed_thresholds(spark, large_corpus_dir):
    scores = queries.toxicity_scores(spark, large_corpus_dir).toPandas()
    assert len(scores) == len(read_local_table(large_corpus_dir, "documents"))
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.3)).all()
    )
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in scores.doc_id
    ]
    holdout = scores[scores.held_out].merge(
        read_local_table(large_corpus_dir, "labels")
    )
    assert holdout.predicted[holdout.toxic == 1].mean() > 0.8
    assert holdout.toxic[holdout.predicted == 1].mean() > 0.9
