"""Detect benchmark contamination in documents with size-partitioned MinHash containment search.

A document is contaminated if it contains at least `min_containment` of an item's distinct shingles.
For a fixed containment, Jaccard similarity decreases as the document grows, so no single signature
length suits all sizes (Zhu et al., "LSH Ensemble", 2016). Documents are therefore partitioned by
size, and each partition uses a bottom-k MinHash signature sized for its upper bound. Candidate
pairs with colliding signatures are verified against the exact shingles.

Implemented entirely with native Spark expressions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastfive.llm.columns import (
    content_hash,
    let,
    join_lookup,
    select_rows_by_key,
    text_or_empty,
)
from lastfive.workspace import scratch_tables, store

# An index row is 24 bytes, so this caps a broadcast index at about 50 MB. A larger one is shuffled.
MAX_BROADCAST_ROWS = 2_000_000

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class ContaminationConfig:
    """Shingle size, containment threshold and maximum false negative rate."""

    shingle_words: int = 5
    min_containment: float = 0.8
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_containment <= 1:
            raise ValueError(
                "A shingle needs a word, and containment lies above 0 and up to 1"
            )


def find_contamination(
    docs_df: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
    text: str = "text",
) -> DataFrame:
    """Add `leaks`, a sorted array of (item_id, containment) for benchmark items in each document.

    `benchmark` must have item_id and text columns. Words are lowercased runs of letters and digits,
    so matching ignores case, punctuation and whitespace. Null or empty text, text shorter than one
    shingle and an empty benchmark all produce no matches. Text is never truncated. Duplicate
    documents each get a result; benchmark items are deduplicated.
    """
    doc_text = text_or_empty(text)
    with scratch_tables(docs_df.sparkSession) as materialize:
        items_df = materialize(_prepare_benchmark_items(benchmark, config))
        candidates_df = materialize(
            _find_candidates(docs_df.select(doc_text.alias("text")), items_df, config)
        )
        matches_df = store(
            candidates_df.select("text_key", F.explode("item_nos").alias("item_no"))
            .join(items_df, "item_no")
            .groupBy("text_key")
            .agg(
                F.collect_list(F.struct("item_id", "needed", "shingles")).alias("items")
            )
            .join(candidates_df, "text_key")
            .select(
                "text_key",
                _verify_candidates(F.col("text"), F.col("items"), config).alias(
                    "leaks"
                ),
            )
        )
    annotated_df = join_lookup(docs_df, content_hash(doc_text), matches_df, "leaks")
    return annotated_df.withColumn("leaks", F.coalesce("leaks", F.array()))


def drop_contaminated(
    docs_df: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
    text: str = "text",
) -> DataFrame:
    """Drop the documents flagged by `find_contamination` and return the rest unchanged."""
    nested_df = docs_df.select(F.struct("*").alias("row"))
    annotated_df = find_contamination(nested_df, benchmark, config, f"row.{text}")
    return annotated_df.where(F.size("leaks") == 0).select("row.*")


def _prepare_benchmark_items(
    benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Compute each item's shingles, minimum overlap for a match, and signature.

    A contaminated document is missing at most `num_shingles - min_overlap` of the item's shingles,
    so it must contain one of the `num_shingles - min_overlap + 1` with the smallest hashes.
    """
    num_shingles = F.size("shingles")
    text = F.col("text")
    min_overlap = F.ceil(num_shingles * config.min_containment - 1e-9).cast("int")
    return (
        benchmark.select("item_id", text_or_empty("text").alias("text"))
        .distinct()
        .withColumn("shingles", _shingles(text, config))
        .where(num_shingles > 0)
        .select(
            F.monotonically_increasing_id().alias("item_no"),
            "item_id",
            "shingles",
            min_overlap.alias("needed"),
            F.slice(
                _sorted_hashes(text, config), 1, num_shingles - min_overlap + 1
            ).alias("signature"),
        )
    )


def _find_candidates(
    texts: DataFrame, items_df: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return each distinct text with a signature collision, its key and the colliding item numbers."""
    index_df = items_df.select(
        "item_no", "needed", F.explode("signature").alias("hash")
    )
    num_index_rows, global_min_overlap = index_df.agg(
        F.count("*"), F.min("needed")
    ).first()
    text = F.col("text")

    def get_signature_length(min_overlap: Column) -> Column:
        """Return k so the bottom-k hashes miss all shared shingles with probability <= `miss_rate`."""
        fraction = 1 - F.pow(F.lit(config.miss_rate), 1 / min_overlap)
        return F.ceil(F.col("size_bound") * fraction).cast("int")

    def find_collisions(group_key: Column, lookup_df: DataFrame) -> DataFrame:
        # Keep the bound non-nullable, or Spark shingles every text a second time to filter on it.
        size_bucket = F.zeroifnull(F.ceil(F.log2(F.size("hashes"))))
        signature = F.slice(
            "hashes", 1, get_signature_length(F.lit(global_min_overlap or 1))
        )
        return (
            texts.select(
                group_key.alias("label"), _sorted_hashes(text, config).alias("hashes")
            )
            .withColumn(
                "size_bound", F.call_function("shiftleft", F.lit(1), size_bucket)
            )
            .select(
                "label", "size_bound", F.posexplode(signature).alias("place", "hash")
            )
            .join(lookup_df, "hash")
            .where(F.col("place") < get_signature_length(F.col("needed")))
            .groupBy("label")
            .agg(F.collect_set("item_no").alias("item_nos"))
        )

    if num_index_rows <= MAX_BROADCAST_ROWS:
        # The broadcast join runs in the scan stage, so only texts with a collision are shuffled.
        candidates_df = find_collisions(text, F.broadcast(index_df)).withColumnRenamed(
            "label", "text"
        )
    else:
        candidates_df = select_rows_by_key(
            texts, content_hash(text), find_collisions(content_hash(text), index_df)
        )
    return candidates_df.withColumn("text_key", content_hash(text))


def _verify_candidates(
    text: Column, items: Column, config: ContaminationConfig
) -> Column:
    """Return the candidate items that meet the threshold, with their exact containment."""

    def verify_item(item: Column, overlap: Column) -> Column:
        containment = (overlap / F.size(item.shingles)).alias("containment")
        return F.when(
            overlap >= item.needed, F.struct(item.item_id.alias("item_id"), containment)
        )

    def verify_items(shared_shingles: Column) -> Column:
        return F.transform(
            items,
            lambda item: verify_item(
                item, F.size(F.array_intersect(shared_shingles, item.shingles))
            ),
        )

    shared_shingles = F.array_intersect(
        _shingles(text, config), F.flatten(items.shingles)
    )
    return F.sort_array(F.array_compact(let(shared_shingles, verify_items)))


def _shingles(text: Column, config: ContaminationConfig) -> Column:
    return _distinct_ngrams(
        text, config.shingle_words, lambda *words: F.concat_ws(" ", *words)
    )


def _sorted_hashes(text: Column, config: ContaminationConfig) -> Column:
    return F.sort_array(_distinct_ngrams(text, config.shingle_words, F.xxhash64))


def _distinct_ngrams(
    text: Column, width: int, combine: Callable[..., Column]
) -> Column:
    """Apply `combine` to each n-gram of `width` words and return the distinct results."""

    def build_ngrams(words: Column) -> Column:
        start_words = F.slice(
            words, 1, F.greatest(F.size(words) - (width - 1), F.lit(0))
        )
        return F.transform(
            start_words,
            lambda word, i: combine(
                word, *(words[i + offset] for offset in range(1, width))
            ),
        )

    return F.array_distinct(
        let(F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0), build_ngrams)
    )
