"""Sample labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastfive.llm.columns import text_or_empty
from lastfive.operators.partitions import shuffle_partitions


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_rows: int,
    text: str,
    doc_id: str,
) -> DataFrame:
    """Sample at most `max_rows` (id, text, label) rows deterministically by hashing the ID.

    Null IDs and labels other than 0 or 1 are ignored. Conflicting labels for an ID resolve to 1,
    and an ID with several texts keeps the lexicographically greatest.
    """
    sampled_labels = (
        labels.select(
            F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")
        )
        .where(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_rows)
    )
    return (
        docs.select(F.col(doc_id).alias("id"), text_or_empty(text).alias("text"))
        .join(F.broadcast(sampled_labels), "id")
        .repartition(min(shuffle_partitions(docs), max_rows // 1000 + 1), "id")
        .groupBy("id")
        .agg(F.max("text").alias("text"), F.max("label").alias("label"))
    )
