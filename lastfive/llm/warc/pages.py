"""Archive web pages as WARC files with deduplicated payloads, and read them back."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastfive.llm.columns import join_lookup, utf8
from lastfive.llm.warc.source import read_warc, write_warc
from lastfive.operators.partitions import splittable
from lastfive.workspace import scratch_tables, store

MIN_REVISIT_BYTES = 100

_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# The WARC 1.1 profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Placeholder for a null url, since response records require a target URI.
_UNKNOWN_URL = "urn:lastfive:unknown-url"


def archive_pages(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one WARC record per (page_id, url, html) row, dated `fetched_at` (default: now).

    The payload is the full html in UTF-8, or empty if null. Payloads of at least
    `min_revisit_bytes` are deduplicated: the row with the lowest page_id becomes a response record
    and the rest become revisit records. Null ids sort last, ties are broken by url, and exact
    duplicate rows produce a single response. Other columns are ignored, and empty input produces
    an empty folder. Deduplication groups by digest, never by the payload itself.
    """
    payload = F.col("payload")
    payloads = pages.select(
        F.col("page_id").cast("long"), "url", utf8("html").alias("payload")
    )
    payloads = payloads.withColumn("digest", F.sha2(payload, 256))
    with scratch_tables(pages.sparkSession) as store_scratch:
        originals = store_scratch(
            _find_original_pages(payloads.where(F.length(payload) >= min_revisit_bytes))
        )
        joined_df = join_lookup(
            payloads, F.col("digest"), originals, "original"
        ).withColumn("twin", F.lit(0))
        if not originals.where("original.rows > 1").isEmpty():
            joined_df = _number_duplicate_rows(joined_df)
        write_warc(
            _build_warc_records(joined_df, fetched_at or datetime.now(UTC)), folder
        )


def read_pages(
    spark: SparkSession,
    folder: str,
    derived_columns: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per archived page: page_id, url, `derived_columns`, record_type and refers_to.

    `derived_columns` are expressions over the full `payload` and default to the html. A revisit
    inherits its response's values, and `refers_to` is that response's page_id; both are null if
    the response is missing. Only responses are decompressed, once each, and only the derived
    values are materialised.
    """
    derived_columns = derived_columns or {"html": F.col("payload").cast("string")}
    url = F.nullif(F.col("target_uri"), F.lit(_UNKNOWN_URL)).alias("url")

    def read_records(record_type: str, extra_fields: str) -> DataFrame:
        schema = f"page_id long, target_uri string, record_type string, {extra_fields}"
        return read_warc(spark, folder, F.col("record_type") == record_type, schema)

    content = F.struct(
        *(expr.alias(name) for name, expr in derived_columns.items())
    ).alias("content")
    responses = store(
        read_records("response", "record_id string, payload binary").select(
            "page_id", url, content, "record_type", "record_id"
        )
    )
    response_lookup = responses.groupBy("record_id").agg(
        F.first(F.struct("content", "page_id"))
    )
    revisits = read_records("revisit", "refers_to string")
    resolved_revisits = join_lookup(
        revisits, F.col("refers_to"), splittable(response_lookup), "target"
    ).select(
        "page_id",
        url,
        "target.content",
        "record_type",
        F.col("target.page_id").alias("refers_to"),
    )
    all_pages = responses.unionByName(resolved_revisits, allowMissingColumns=True)
    return all_pages.select("page_id", "url", "content.*", "record_type", "refers_to")


def _page_sort_key() -> Column:
    """Return the sort key for rows that share a payload."""
    return F.struct(F.col("page_id").isNull().alias("lacks_id"), "page_id", "url")


def _find_original_pages(df: DataFrame) -> DataFrame:
    """Return the first page for each duplicated digest, with that page's row count."""
    return (
        df.groupBy("digest", _page_sort_key().alias("page"))
        .agg(F.count("*").alias("rows"))
        .groupBy("digest")
        .agg(
            F.min(F.struct("page", "rows")).alias("original"),
            F.sum("rows").alias("total"),
        )
        .where("total > 1")
        .drop("total")
    )


def _number_duplicate_rows(df: DataFrame) -> DataFrame:
    """Assign a zero-based index to exact duplicates of an original page to distinguish them."""
    is_duplicate = F.col("original.page").eqNullSafe(_page_sort_key()) & (
        F.col("original.rows") > 1
    )
    duplicate_index = (
        F.row_number().over(Window.partitionBy("digest").orderBy("page_id")) - 1
    )
    return df.where(~is_duplicate).union(
        df.where(is_duplicate).withColumn("twin", duplicate_index)
    )


def _build_warc_records(df: DataFrame, fetched_at: datetime) -> DataFrame:
    original = F.col("original.page")
    payload = F.col("payload")
    is_revisit = original.isNotNull() & (
        (original != _page_sort_key()) | (F.col("twin") > 0)
    )
    http_headers = F.format_string(_HTTP_HEAD, F.length(payload)).cast("binary")
    return df.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(_page_sort_key(), F.col("twin")).alias("record_id"),
        F.lit(f"{fetched_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        F.coalesce("url", F.lit(_UNKNOWN_URL)).alias("target_uri"),
        "page_id",
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.when(is_revisit, _REVISIT_PROFILE).alias("profile"),
        F.when(is_revisit, _record_id(original, F.lit(0))).alias("refers_to"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.when(is_revisit, http_headers)
        .otherwise(F.concat(http_headers, payload))
        .alias("block"),
    )


def _record_id(page_key: Column, duplicate_index: Column) -> Column:
    """Derive a deterministic UUID from the page and digest, so revisits can reference it."""
    hash_input = F.to_json(
        F.struct(page_key.alias("page"), duplicate_index.alias("twin"), "digest")
    )
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(
        F.sha2(hash_input, 256), uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )
