"""Cluster documents into classes of exact and near-duplicates, and keep one document per class.

Exact duplicates are collapsed first. Distinct texts that share an Order MinHash sketch become
candidates (see `sketches`) and are verified by banded alignment (see `buckets` and `alignment`).
Each class is a connected component of the verified edges. Only the candidates' words are
materialized for verification.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastfive.llm.batches import map_slices
from lastfive.llm.columns import (
    content_hash,
    salted_content_key,
    join_lookup,
    select_rows_by_key,
    text_or_empty,
)
from lastfive.llm.near_duplicates.buckets import find_verified_edges
from lastfive.llm.near_duplicates.sketches import (
    SimilarityConfig,
    order_sketches,
    packed_words,
)
from lastfive.operators.components import connected_components
from lastfive.operators.partitions import splittable
from lastfive.workspace import Materializer, scratch_tables, store


def with_duplicate_class(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Add `class_id`, the minimum id in the document's transitive class of exact and near-duplicates.

    Case, punctuation and whitespace are ignored. Null and empty texts are duplicates of each other;
    any other text without words matches only its exact duplicates. Texts are never truncated.
    Duplicate rows are preserved, each with its class. `class_id` is null only if every id in the
    class is null. Empty input produces empty output.
    """
    classes = _build_duplicate_classes(docs, similarity, text, doc_id).select(
        "text_key", "keeper.id"
    )
    return join_lookup(docs, content_hash(text_or_empty(text)), classes, "class_id")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Keep exactly one unmodified row per `with_duplicate_class` class, choosing the minimum id.

    Ties between different texts with that id are broken by content hash.
    """
    classes = _build_duplicate_classes(docs, similarity, text, doc_id)
    canonical_keys = classes.where("text_key = keeper.text_key").select(
        salted_content_key("text_key", "keeper.id")
    )
    return select_rows_by_key(
        docs,
        salted_content_key(content_hash(text_or_empty(text)), doc_id),
        canonical_keys,
    )


def _build_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig, text: str, doc_id: str
) -> DataFrame:
    """Materialize a lookup from each text key to the id and text key of its canonical document."""
    rows = docs.select(F.col(doc_id).alias("id"), text_or_empty(text).alias("text"))
    with scratch_tables(docs.sparkSession) as materialize:
        texts = materialize(_sketch_distinct_texts(rows, similarity))
        components = connected_components(
            _find_duplicate_edges(rows, texts, similarity, materialize)
        )
        members = texts.join(components, "node", "left").select(
            "text_key", "id", F.coalesce("component", "node").alias("component")
        )
        canonical = F.min(
            F.struct(F.col("id").isNull().alias("lacks_id"), "id", "text_key")
        )
        canonical_docs = members.groupBy("component").agg(canonical.alias("keeper"))
        return store(
            members.join(splittable(canonical_docs), "component").select(
                "text_key", "keeper"
            )
        )


def _sketch_distinct_texts(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the key, minimum id, sketches and a unique `node` id for each distinct text."""
    text = F.col("text")
    sketches = map_slices(
        text, partial(order_sketches, similarity=similarity), "array<long>"
    )
    return (
        rows.select(
            content_hash(text).alias("text_key"), "id", sketches.alias("sketches")
        )
        .groupBy("text_key")
        .agg(F.min("id").alias("id"), F.first("sketches").alias("sketches"))
        .withColumn("node", F.monotonically_increasing_id())
    )


def _find_duplicate_edges(
    rows: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    materialize: Materializer,
) -> DataFrame:
    buckets = texts.select("node", F.explode("sketches").alias("bucket"))
    shared_buckets = (
        buckets.groupBy("bucket").agg(F.count("*").alias("texts")).where("texts > 1")
    )
    members = materialize(buckets.join(splittable(shared_buckets), "bucket"))

    text = F.col("text")
    candidates = texts.join(members, "node", "semi").select(
        salted_content_key("text_key", "id"), "node"
    )
    words = materialize(
        select_rows_by_key(
            rows, salted_content_key(content_hash(text), "id"), candidates
        ).select("node", map_slices(text, packed_words, "binary").alias("words"))
    )
    return find_verified_edges(members, words, similarity, materialize)
