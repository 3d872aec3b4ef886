"""Helpers for building small synthetic text corpora."""

import random
from collections.abc import Iterable

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we zä ñu ré".split()


def generate_words(num_words: int, seed: object) -> list[str]:
    """Generate random words, some containing multibyte characters."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: object) -> str:
    return " ".join(generate_words(num_words, seed))


def replace_words(text: str, num_replacements: int, seed: object) -> str:
    """Return the text with `num_replacements` randomly chosen words replaced."""
    words = text.split()
    indices = random.Random(str(seed)).sample(range(len(words)), num_replacements)
    for index, word in zip(indices, generate_words(num_replacements, ("edit", seed))):
        words[index] = word
    return " ".join(words)


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    extra: Iterable[str] = (),
) -> DataFrame:
    """Create a (doc_id, text) DataFrame, filling each `extra` column with its own name."""
    ids, texts = list(zip(*rows)) or ([], [])
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).select(
        "*", *(F.lit(name).alias(name) for name in extra)
    )


def read_local_table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")
