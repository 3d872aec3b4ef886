"""Find near-duplicate edges among texts that share a sketch, without enumerating all bucket pairs.

A small bucket is verified in a single task. An oversized bucket holds a large near-duplicate
cluster, texts that only share boilerplate, or both. Three steps split it without losing recall:

1. Prefix filtering: near-duplicates share one of their rarest shingles. If that shingle is rare
   across the oversized buckets, the few texts containing it form a small candidate group. This
   covers every text with distinctive content.
2. The remaining texts are boilerplate (`is_stock`): nearly all of their shingles are common. Each
   bucket's most representative text, its pivot, is verified against the others in blocks. This
   resolves a cluster in linear time.
3. The few texts that do not match the pivot are verified against their whole bucket, block by block.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastfive.llm.batches import map_slices, rebatch_by_key
from lastfive.llm.near_duplicates.alignment import EPSILON, find_spanning_edges
from lastfive.llm.near_duplicates.sketches import (
    WORD_BYTES,
    SimilarityConfig,
    labelled_shingles,
    unpack_words,
)
from lastfive.operators.partitions import shuffle_partitions, splittable
from lastfive.operators.ranking import top_n_per_group
from lastfive.workspace import Materializer

MAX_GROUP_TEXTS = 64
BLOCK_SHINGLES = 250_000


def find_verified_edges(
    members: DataFrame,
    words: DataFrame,
    similarity: SimilarityConfig,
    materialize: Materializer,
) -> DataFrame:
    """Return verified edges (a, b) from `members` (bucket, node, texts) and `words` (node, words)."""
    verify = partial(_verify_candidates, words=words, similarity=similarity)
    groups = _node_sets(members.where(F.col("texts") <= MAX_GROUP_TEXTS), "bucket")
    oversized = members.where(F.col("texts") > MAX_GROUP_TEXTS).select("bucket", "node")
    if oversized.isEmpty():
        return verify(_all_pairs_groups(groups))

    prefix_index = materialize(
        _build_prefix_index(
            words.join(oversized, "node", "semi"), similarity, materialize
        )
    )
    postings = prefix_index.select("node", F.explode("rare_shingles").alias("shingle"))
    groups = groups.union(_node_sets(postings, "shingle"))
    boilerplate = materialize(
        _assign_pivots(
            oversized.join(prefix_index.where("is_stock"), "node"), similarity
        )
    )
    edges = materialize(
        verify(_all_pairs_groups(groups).union(_pivot_groups(boilerplate)))
    )
    return edges.union(verify(_unmatched_groups(boilerplate, edges)))


def _node_sets(members: DataFrame, key: str) -> DataFrame:
    nodes = F.sort_array(F.collect_set("node")).alias("nodes")
    return members.groupBy(key).agg(nodes).select("nodes").where(F.size("nodes") > 1)


def _all_pairs_groups(groups: DataFrame) -> DataFrame:
    """Return (group, node, is_probe) rows, deduplicating groups so that each is verified once."""
    return groups.distinct().select(
        F.xxhash64("nodes").alias("group"),
        F.explode("nodes").alias("node"),
        F.lit(True).alias("is_probe"),
    )


def _build_prefix_index(
    words: DataFrame, similarity: SimilarityConfig, materialize: Materializer
) -> DataFrame:
    """Return each text's total and common shingle counts, rare prefix shingles and boilerplate flag.

    A text whose prefix contains only unique shingles has no near-duplicate here and is dropped.
    """
    uncommon = materialize(_uncommon_shingles(words, similarity.shingle_words))
    doc_freq = F.size("nodes")
    size = F.col("size")
    unique_count = F.col("own")
    num_shingles = F.length("words") / WORD_BYTES - (similarity.shingle_words - 1)
    sizes = words.select(
        "node", F.greatest(num_shingles.cast("int"), F.lit(1)).alias("size")
    )
    unique = uncommon.where(doc_freq == 1).selectExpr("nodes[0] AS node", "true AS own")
    shared = uncommon.where(doc_freq > 1).select(
        F.explode("nodes").alias("node"), F.struct(doc_freq, "shingle").alias("rare")
    )
    remaining_slots = (
        size
        - F.ceil(size * similarity.min_shingle_similarity - EPSILON)
        + 1
        - unique_count
    )
    return (
        sizes.unionByName(unique, allowMissingColumns=True)
        .unionByName(shared, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.max(size).alias("size"),
            F.count(unique_count).alias("own"),
            F.sort_array(F.collect_list("rare")).alias("rare"),
        )
        .where(remaining_slots > 0)
        .select(
            "node",
            F.col("size").cast("long"),
            (size - unique_count - F.size("rare")).alias("common"),
            F.slice("rare.shingle", 1, remaining_slots).alias("rare_shingles"),
            (F.size("rare") < remaining_slots).alias("is_stock"),
        )
    )


def _uncommon_shingles(words: DataFrame, width: int) -> DataFrame:
    """Return each shingle that occurs in at most `MAX_GROUP_TEXTS` texts, with their `nodes`.

    `MAX_GROUP_TEXTS + 1` rows prove a shingle is common, so no task shuffles more per shingle.
    """
    hashes = map_slices(
        F.col("words"), partial(_shingle_lists, width=width), "array<long>"
    )
    shingles = (
        words.repartition(shuffle_partitions(words))
        .select("node", hashes.alias("shingles"))
        .select("node", F.explode("shingles").alias("shingle"))
    )
    return (
        top_n_per_group(shingles, ["shingle"], ["node"], MAX_GROUP_TEXTS + 1)
        .groupBy("shingle")
        .agg(F.collect_list("node").alias("nodes"))
        .where(F.size("nodes") <= MAX_GROUP_TEXTS)
    )


def _assign_pivots(boilerplate: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Attach the bucket's pivot to each boilerplate text that could match on common shingles alone.

    Other texts are dropped. Those that share a rare shingle are already in a candidate group, since
    a boilerplate text's prefix contains all of its rare shingles.
    """
    threshold = similarity.min_shingle_similarity
    pivot_order = F.struct(F.col("size") - F.col("common"), -F.col("size"), "node")
    buckets = boilerplate.groupBy("bucket").agg(
        F.min_by("node", pivot_order).alias("pivot"), F.min("size").alias("least_size")
    )
    min_overlap = (F.col("size") + F.col("least_size")) * threshold / (
        1 + threshold
    ) - EPSILON
    return (
        boilerplate.join(splittable(buckets), "bucket")
        .where(F.col("common") >= min_overlap)
        .select("bucket", "node", "size", "pivot")
    )


def _pivot_groups(boilerplate: DataFrame) -> DataFrame:
    """Build candidate groups that pair a pivot, as the probe, with each block of its buckets' texts."""
    pairs = (
        boilerplate.where("node != pivot").select("pivot", "node", "size").distinct()
    )
    pivots = pairs.groupBy("pivot").agg(_block_count(F.col("size")).alias("blocks"))
    probes = pivots.select(
        "pivot", _explode_blocks("blocks"), F.col("pivot").alias("node")
    )
    candidates = pairs.join(splittable(pivots), "pivot").select(
        "pivot", _assign_block("blocks"), "node"
    )
    return (
        probes.union(candidates)
        .toDF("pivot", "block", "node")
        .select(F.xxhash64("pivot", "block"), "node", F.col("node") == F.col("pivot"))
    )


def _unmatched_groups(boilerplate: DataFrame, edges: DataFrame) -> DataFrame:
    """Group each block of texts that did not match their pivot with each block of their bucket."""
    matched = edges.toDF("pivot", "node").distinct().withColumn("matched", F.lit(True))
    members = boilerplate.join(matched, ["pivot", "node"], "left")
    is_unmatched = F.col("matched").isNull() & (F.col("node") != F.col("pivot"))
    grids = members.groupBy("bucket").agg(
        _block_count(F.when(is_unmatched, F.col("size"))).alias("rows"),
        _block_count(F.col("size")).alias("columns"),
    )
    grid_members = members.join(splittable(grids.where("rows > 0")), "bucket")
    probes = grid_members.where(is_unmatched).select(
        "bucket", _assign_block("rows"), _explode_blocks("columns"), "node", F.lit(True)
    )
    candidates = grid_members.select(
        "bucket",
        _explode_blocks("rows"),
        _assign_block("columns"),
        "node",
        F.lit(False),
    )
    return (
        probes.union(candidates)
        .toDF("bucket", "row", "column", "node", "is_probe")
        .select(
            F.xxhash64("bucket", "row", "column").alias("group"), "node", "is_probe"
        )
    )


def _block_count(size: Column) -> Column:
    return F.ceil(F.sum(size) / BLOCK_SHINGLES).cast("int")


def _assign_block(blocks: str) -> Column:
    return F.pmod(F.hash("node"), F.col(blocks))


def _explode_blocks(blocks: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))


def _verify_candidates(
    groups: DataFrame, words: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges (a, b) from probes to their near-duplicates, given (group, node, is_probe) rows."""
    return (
        groups.join(words, "node")
        .repartition(shuffle_partitions(groups), "group")
        .sortWithinPartitions("group")
        .mapInArrow(partial(_verify_groups, similarity), "a long, b long")
    )


def _verify_groups(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for group in rebatch_by_key(batches, "group", "words", slice_bytes=1):
        is_probe = group["is_probe"].to_numpy(zero_copy_only=False)
        if edges := list(
            find_spanning_edges(unpack_words(group["words"]), is_probe, similarity)
        ):
            yield pa.record_batch(
                list(group["node"].to_numpy()[np.transpose(edges)]), ["a", "b"]
            )


def _shingle_lists(packed: pa.Array, width: int) -> pa.Array:
    shingles = [
        labelled_shingles(words, width).view(np.int64) for words in unpack_words(packed)
    ]
    return pa.array(shingles, pa.list_(pa.int64()))
