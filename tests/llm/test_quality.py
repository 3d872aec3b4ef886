"""Test text statistics against SQL and manual counts, and the classifier on held-out labels."""

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from lastfive.llm import queries
from lastfive.llm.quality.model import fit_quality, platt_scaling, with_quality
from lastfive.llm.quality.statistics import STATISTICS
from lastfive.llm.statements import TEXT_STATISTICS_SQL
from lastfive.llm.tables import read_table
from tests.llm.texts import make_documents_df, generate_text

FORTY_WORDS = " ".join(f"w{n:02}" for n in range(40))
# (text, (words, word characters, symbols, duplicate lines, repeated words, base_failed))
QUALITY_METRIC_CASES = [
    (None, (0, 0, 0, 0, 0, True)),
    ("", (0, 0, 0, 0, 0, True)),
    (" \n \n\x0b\x0c", (0, 0, 0, 0, 0, True)),
    ("é🏀\N{NO-BREAK SPACE}#\x1c <b>\t|", (3, 9, 4, 0, 0, True)),
    ("a\n\na\r\n\na\n a\na", (5, 5, 0, 2, 0, True)),
    ("x x x x x", (5, 5, 0, 0, 0, True)),
    ("x x x x x", (5, 5, 0, 0, 0, True)),
    ("x x x x x x y", (7, 7, 0, 0, 6, True)),
    ("a b c d e f g h i j", (10, 10, 0, 0, 0, False)),
    (f"a b c d e {FORTY_WORDS} a b\nc d e", (50, 130, 0, 0, 10, False)),
    (f"a b c d e {FORTY_WORDS[4:]} a b c d e", (49, 127, 0, 0, 10, True)),
    ("on and\n" * 200_000, (400_000, 1_000_000, 0, 199_999, 400_000, True)),
]


def test_computes_edge_case_statistics_and_falls_back_to_base_rule_without_labels(
    spark,
):
    rows = [(n, text) for n, (text, _) in enumerate(QUALITY_METRIC_CASES)]
    docs_df = make_documents_df(spark, rows, extra=["measures", "kept", "quality"])
    labels_df = spark.createDataFrame(
        [(0, None), (None, 1)], "doc_id long, quality int"
    )
    model = fit_quality(docs_df, labels_df)
    for row in with_quality(docs_df, model).collect():
        actual = tuple(row[name] for name in (*STATISTICS, "base_failed"))
        assert actual == QUALITY_METRIC_CASES[row.doc_id][1]
        assert (row.kept, row.quality, row.measures) == (
            not row.base_failed,
            0.5,
            "measures",
        )
    empty_df = make_documents_df(spark, [])
    assert with_quality(empty_df, fit_quality(empty_df, labels_df)).collect() == []


def test_platt_scaling_recovers_slope_and_intercept():
    rng = np.random.default_rng(0)
    log_odds = rng.normal(size=20_000)
    labels = rng.random(20_000) < 1 / (1 + np.exp(1 - 3 * log_odds))
    assert platt_scaling(log_odds, labels) == pytest.approx((3, -1), abs=0.15)


def test_held_out_scores_are_accurate_and_calibrated(spark, large_corpus_dir):
    docs_df = read_table(spark, large_corpus_dir, "documents")
    labels_df = read_table(spark, large_corpus_dir, "labels")
    is_held_out = F.col("doc_id") % 3 == 0
    scored_df = with_quality(
        docs_df.where(is_held_out), fit_quality(docs_df, labels_df.where(~is_held_out))
    )
    ground_truth_df = labels_df.select("doc_id", F.col("quality").alias("good"))
    eval_pdf = (
        scored_df.join(ground_truth_df, "doc_id")
        .select("quality", "good", "base_failed")
        .toPandas()
    )
    assert ((eval_pdf.quality >= 0.5) == eval_pdf.good).mean() > 0.96
    assert ((eval_pdf.quality - eval_pdf.good) ** 2).mean() < 0.03
    assert eval_pdf.quality.mean() == pytest.approx(eval_pdf.good.mean(), abs=0.02)
    assert (
        eval_pdf.quality[(eval_pdf.good == 1) & ~eval_pdf.base_failed] >= 0.5
    ).mean() > 0.99


def test_quality_filter_learns_from_labels(spark):
    rows = [
        (n, generate_text(40, n).upper() if n % 2 else generate_text(40, n))
        for n in range(120)
    ]
    labels_df = spark.createDataFrame(
        [(n, n % 2) for n in range(80)], "doc_id long, quality int"
    )
    docs_df = make_documents_df(spark, rows)
    result = with_quality(docs_df, fit_quality(docs_df, labels_df)).collect()
    assert all(row.kept == row.text.isupper() for row in result)


def test_report_matches_reference_sql(spark, corpus_dir):
    report = queries.quality_verdicts(spark, corpus_dir).collect()
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'"
        )
        expected = connection.sql(TEXT_STATISTICS_SQL).fetchall()
    assert sorted(row[:7] for row in report) == sorted(expected)
    assert all(
        row.kept == (not row.base_failed and row.quality >= 0.5) for row in report
    )
