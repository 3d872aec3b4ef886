"""Queries that run each corpus operator on a full table in a data directory, with per-row results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastfive.llm.bpe.coding import BpeCoder, token_count
from lastfive.llm.columns import utf8
from lastfive.llm.decontamination import find_contamination
from lastfive.llm.extraction.main_text import main_text
from lastfive.llm.near_duplicates.dedup import with_duplicate_class
from lastfive.llm.quality.model import fit_quality, with_quality
from lastfive.llm.repeats.dedup import find_repeats, remove_spans
from lastfive.llm.sharding import assign_shards, shard_for_key
from lastfive.llm.tables import read_table, tokenizer_file
from lastfive.llm.toxicity.model import THRESHOLD, fit_toxicity
from lastfive.llm.warc.pages import archive_pages, read_pages
from lastfive.workspace import new_folder, scratch_tables

NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
WORD_TOKENIZER = "word_bpe_49k.json"


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document is in repeated 200-byte substrings, and hash the remainder."""
    text_bytes = utf8("text")
    removed_bytes = F.aggregate(
        "repeats",
        F.lit(0).cast("long"),
        lambda total, span: total + (span.end - span.start),
    )
    return find_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.length(text_bytes).cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2(remove_spans(text_bytes, F.col("repeats")), 256).alias("kept_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 40 shards, and its shard after resharding to 41."""
    records = _read_documents(spark, data_dir).select(
        "doc_id",
        (F.length(utf8("text")).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(utf8("text")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    # Range partitioning samples its input first; materialize the narrow rows to scan the texts once.
    with scratch_tables(spark) as materialize:
        sharded = assign_shards(
            materialize(records), "doc_id", NUM_SHARDS, then_by=["size", "text_crc32"]
        )
    return sharded.withColumn("grown_shard", shard_for_key("doc_id", NUM_SHARDS + 1))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class of exact and near-duplicates, and whether it is the canonical one."""
    return with_duplicate_class(_read_documents(spark, data_dir)).select(
        "doc_id",
        "class_id",
        F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", main_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum containment."""
    contamination = find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.coalesce(F.array_max("leaks.containment"), F.lit(0.0)).alias("containment"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through WARC files with revisit records, and report payload sizes and digests."""
    warc_dir = new_folder(spark, "warc")
    archive_pages(read_table(spark, data_dir, "pages"), warc_dir)
    payload_metrics = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    return read_pages(spark, warc_dir, payload_metrics).drop("url")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with a quarter of the labels held out."""
    docs = _read_documents(spark, data_dir)
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    ).eqNullSafe(2)
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    scored = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return with_tokens(_read_documents(spark, data_dir)).drop("text", "token_ids")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, quality score and whether it passes the filter."""
    docs = _read_documents(spark, data_dir)
    return with_quality(
        docs, fit_quality(docs, read_table(spark, data_dir, "labels"))
    ).drop("text")


def with_tokens(docs: DataFrame) -> DataFrame:
    """Add packed word-level `token_ids`, the token count, and digests of the ids and decoded text."""
    tokenizer = BpeCoder(docs.sparkSession, tokenizer_file(WORD_TOKENIZER))
    return docs.withColumn("token_ids", tokenizer.encode("text")).withColumns(
        {
            "n_tokens": token_count("token_ids"),
            "ids_sha256": F.sha2("token_ids", 256),
            "decoded_sha256": F.sha2(tokenizer.decode("token_ids"), 256),
        }
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
