"""Test the pipeline end to end on a corpus with injected defects. The toxic text is synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from lastfive.llm.queries import WORD_TOKENIZER
from lastfive.llm.tables import tokenizer_file
from tests.llm.texts import replace_words, generate_text

ITEM = generate_text(20, "item")
PASSAGE = generate_text(60, "passage")
EXTRA_COLUMNS = ("toxicity", "repeats", "leaks", "a.b")


def write_corpus(output_dir, rows, toxic_ids) -> str:
    ids = pa.array([doc_id for doc_id, _ in rows], pa.int64())
    toxic_labels = pa.array(
        [int(doc_id in toxic_ids) for doc_id, _ in rows], pa.int32()
    )
    tables = {
        "documents": {
            "doc_id": ids,
            "text": pa.array([text for _, text in rows], pa.string()),
            "n_chars": pa.nulls(len(rows), pa.int64()),
            **{name: pa.repeat(name, len(rows)) for name in EXTRA_COLUMNS},
        },
        "labels": {"doc_id": ids, "toxic": toxic_labels},
        "benchmark": {"item_id": [1], "text": [ITEM]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    return str(output_dir)


def test_applies_all_stages_and_retains_clean_documents(spark, tmp_path):
    clean_docs = {n: generate_text(100, n) for n in range(40)} | {
        40: None,
        None: generate_text(30_000, "long"),
    }
    toxic_docs = {n: f"{generate_text(30, n)} idiot" for n in range(50, 60)}
    defective_docs = {
        60: clean_docs[0],
        61: replace_words(clean_docs[1], 1, 0),
        62: "",
        63: f"{generate_text(40, 63)}[{PASSAGE}]",
        64: f"({PASSAGE}){generate_text(40, 64)}",
        65: f"{generate_text(50, 65)} {ITEM}",
    }
    rows = [
        *clean_docs.items(),
        *toxic_docs.items(),
        *defective_docs.items(),
        (2, clean_docs[2]),
    ]
    result = corpus_pipeline.run_pipeline(
        spark, write_corpus(tmp_path, rows, toxic_docs)
    ).collect()

    expected = clean_docs | {
        63: f"{generate_text(40, 63)}[]",
        64: f"(){generate_text(40, 64)}",
    }
    reference = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
    assert len(result) == len(expected) and {row.doc_id for row in result} == set(
        expected
    )
    for row in result:
        text = expected[row.doc_id]
        assert (
            np.frombuffer(row.token_ids, "<u4").tolist()
            == reference.encode(text or "").ids
        )
        assert row.n_chars == (None if text is None else len(text))
        assert (row.toxicity, row.repeats, row.leaks) == (
            "toxicity",
            "repeats",
            "leaks",
        )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(spark, write_corpus(tmp_path, [], ())).collect()
        == []
    )
