"""Turn raw documents into training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the input columns, including extra ones. Null text is treated as empty, text is
never truncated, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastfive.llm.decontamination import drop_contaminated
from lastfive.llm.near_duplicates.dedup import drop_near_duplicates
from lastfive.llm.queries import with_tokens
from lastfive.llm.repeats.dedup import remove_repeats
from lastfive.llm.tables import read_table
from lastfive.llm.toxicity.model import drop_toxic, fit_toxicity
from lastfive.operators.passes import IterationStore


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the `labels` table and drop the documents it classifies as toxic."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest doc_id per cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes, keeping rows whose text becomes empty."""
    deduplicated = remove_repeats(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def filter_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text column with packed token ids, a token count and verification digests."""
    return with_tokens(docs).drop("text")


STAGES = [
    ("toxicity", filter_toxic),
    ("minhash_near_dedup", keep_one_copy),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", filter_contaminated),
    ("bpe_encoding", encode_tokens),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is checkpointed as Parquet in the shared directory, so losing an executor
    only reruns tasks from one stage. Each checkpoint is deleted once the next one is written.
    """
    checkpoints = IterationStore(kept=1)
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoints.store(stage(spark, docs, sf_dir))
    return docs
