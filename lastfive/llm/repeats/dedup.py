"""Find and remove duplicate substrings of a given minimum length across a corpus.

Spark partitions the suffixes of the corpus into buckets by anchor (see `anchors`), so suffixes with
equal prefixes are colocated. Each task sorts its suffixes with the difference-cover algorithm and
compares adjacent prefixes (see `difference_cover`). Three optimisations keep this cheap:

* Identical texts are counted and deduplicated, so only one copy is sorted.
* An anchor that occurs once cannot produce a match, so its bytes are never shuffled.
* Buckets too large for one task are processed recursively with finer anchors.

None of them loses a match. Anchors are only used for partitioning; matching compares the bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastfive.llm.batches import (
    to_list_array,
    map_slices,
    flatten_bytes,
    rebatch_by_key,
)
from lastfive.llm.columns import (
    content_hash,
    salted_content_key,
    let,
    join_lookup,
    select_rows_by_key,
    unique_column_name,
    utf8,
)
from lastfive.llm.repeats.anchors import (
    MAX_REACH,
    SEGMENTS_TYPE,
    anchored_segments,
    window_starts,
)
from lastfive.llm.repeats.difference_cover import repeated_prefixes
from lastfive.operators.partitions import shuffle_partitions, splittable
from lastfive.workspace import Materializer, scratch_tables, store

MIN_REPEAT_BYTES = 200
MAX_BUCKET_BYTES = 1 << 20

_SUFFIX_ARRAY_BATCH_BYTES = 1 << 16
_SPANS_SCHEMA = "key binary, offset int, spans array<struct<start: int, end: int>>"


def find_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    text: str = "text",
    doc_id: str = "doc_id",
    output: str = "repeats",
    max_bucket_bytes: int = MAX_BUCKET_BYTES,
) -> DataFrame:
    """Add a column of the sorted, maximal byte spans (start, end) covered by repeated substrings.

    A substring of `min_bytes` UTF-8 bytes is repeated if it also starts at any other position, in
    the same row or another, overlapping or not. Every occurrence is marked, including the first, so
    duplicate rows are marked in full. Substrings never cross rows, so null, empty and shorter texts
    have no spans. Long texts are not truncated. IDs are only used to distribute the work and may be
    null or duplicated. Empty input returns an empty DataFrame.
    """
    if min_bytes < 2:
        raise ValueError("A repeat must be at least two bytes long")
    search = _Search(min_bytes, min(min_bytes * 3 // 5, MAX_REACH), max_bucket_bytes)
    texts = docs.select(utf8(text).alias("data"), F.xxhash64(doc_id).alias("copy"))
    with scratch_tables(docs.sparkSession) as materialize:
        spans = store(_find_repeated_spans(texts, search, materialize))
    docs_with_spans = join_lookup(docs, content_hash(utf8(text)), spans, output)
    return docs_with_spans.withColumn(output, F.coalesce(output, F.array()))


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Remove the spans found by `find_repeats` from each text, keeping all rows.

    Partially covered characters are removed too, so texts remain valid UTF-8. Texts without spans,
    including nulls, are unchanged, and fully repeated texts become empty.
    """
    spans_col = unique_column_name(docs, "repeats")
    spans = F.col(spans_col)
    remainder = remove_spans(
        utf8(text), _expand_to_char_boundaries(utf8(text), spans)
    ).cast("string")
    deduplicated = F.when(F.size(spans) > 0, remainder).otherwise(F.col(text))
    return (
        find_repeats(docs, min_bytes, text, doc_id, spans_col)
        .withColumn(text, deduplicated)
        .drop(spans_col)
    )


def remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the given spans, which must be sorted."""

    def extract_gaps(content: Column, excluded_spans: Column) -> Column:
        starts = F.array_prepend(excluded_spans.end, 0)
        ends = F.array_append(excluded_spans.start, F.length(content))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: content.substr(start + 1, end - start).cast("string"),
        )

    # `array_join` only accepts strings. The casts do not change the underlying bytes.
    gaps = let(data, lambda content: let(spans, partial(extract_gaps, content)))
    return F.array_join(gaps, "").cast("binary")


@dataclass(frozen=True)
class _Search:
    length: int
    reach: int
    max_bucket_bytes: float

    def finer(self) -> "_Search":
        """Return finer search settings for oversized buckets. Single windows cannot be split."""
        if self.reach == 1:
            return replace(self, max_bucket_bytes=float("inf"))
        return replace(self, reach=max(self.reach // 6, 1))


def _find_repeated_spans(
    texts: DataFrame, search: _Search, materialize: Materializer
) -> DataFrame:
    """Given (data, copy) rows, return (key, spans) for each distinct value that has repeats."""
    distinct_texts = materialize(_distinct_texts(texts, search))
    segments = materialize(
        _extract_segments(
            texts, materialize(_shared_segments(distinct_texts, search)), search
        )
    )
    matches = (
        segments.where(~F.col("oversized"))
        .repartition(shuffle_partitions(segments), "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(partial(_search_buckets, search.length), _SPANS_SCHEMA)
    )
    oversized = segments.where("oversized")
    if not oversized.isEmpty():
        subcorpus = oversized.select("data", F.xxhash64("key", "offset").alias("copy"))
        subcorpus_spans = materialize(
            _find_repeated_spans(subcorpus, search.finer(), materialize)
        )
        oversized_matches = join_lookup(
            oversized, content_hash(F.col("data")), subcorpus_spans, "spans"
        )
        matches = matches.union(oversized_matches.select(*matches.columns))

    offset = F.col("offset")
    spans = matches.select("key", offset, F.inline("spans")).select(
        "key", _span(offset + F.col("start"), offset + F.col("end")).alias("span")
    )
    exact_duplicates = distinct_texts.where("copies > 1").select(
        "key", _span(F.lit(0), F.col("size")).alias("all")
    )
    merged = let(F.sort_array(F.collect_list("span")), _merged)
    return (
        spans.unionByName(exact_duplicates, allowMissingColumns=True)
        .groupBy("key")
        .agg(
            F.when(F.count("all") > 0, F.array(F.max("all")))
            .otherwise(merged)
            .alias("spans")
        )
    )


def _distinct_texts(texts: DataFrame, search: _Search) -> DataFrame:
    """Deduplicate texts that are at least one window long.

    Each row holds the text's size, its number of copies, a representative copy and its segments.
    """
    data = F.col("data")
    split_segments = partial(
        anchored_segments, length=search.length, reach=search.reach
    )
    return (
        texts.where(F.length(data) >= search.length)
        .select(
            content_hash(data).alias("key"),
            F.length(data).alias("size"),
            "copy",
            map_slices(data, split_segments, SEGMENTS_TYPE).alias("segments"),
        )
        .groupBy("key", "size")
        .agg(
            F.count("*").alias("copies"),
            F.min("copy").alias("copy"),
            F.first("segments").alias("segments"),
        )
        .withColumn("text_no", F.monotonically_increasing_id())
    )


def _shared_segments(distinct_texts: DataFrame, search: _Search) -> DataFrame:
    """Return the segments whose anchor occurs more than once, for one copy of each text."""
    segments = distinct_texts.select("text_no", F.inline("segments"))
    bucket_bytes = F.sum(F.col("windows") + (search.length - 1))
    buckets = (
        segments.groupBy("anchor")
        .agg(
            ((F.count("*") > 1) | F.bool_or("recurs")).alias("shared"),
            (bucket_bytes > search.max_bucket_bytes).alias("oversized"),
        )
        .where("shared")
    )
    return (
        segments.join(splittable(buckets), "anchor")
        .groupBy("text_no")
        .agg(
            F.collect_list(F.struct("anchor", "start", "windows", "oversized")).alias(
                "wanted"
            )
        )
        .join(distinct_texts, "text_no")
        .select(salted_content_key("key", "copy").alias("copy_key"), "key", "wanted")
    )


def _extract_segments(
    texts: DataFrame, shared_segments: DataFrame, search: _Search
) -> DataFrame:
    """Return one (key, anchor, oversized, offset, data) row per shared segment."""

    def extract_segment(data: Column, segment: Column) -> Column:
        segment_data = data.substr(
            segment.start + 1, segment.windows + (search.length - 1)
        )
        return F.struct(segment.anchor, segment.oversized, segment.start, segment_data)

    segments = let(
        F.col("data"),
        lambda data: F.transform(
            "wanted", lambda segment: extract_segment(data, segment)
        ),
    )
    return (
        select_rows_by_key(
            texts,
            salted_content_key(content_hash(F.col("data")), "copy"),
            shared_segments,
        )
        .select("key", F.inline(segments))
        .toDF("key", "anchor", "oversized", "offset", "data")
    )


def _search_buckets(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find the repeated spans within each segment. Small buckets share one suffix array."""
    for batch in rebatch_by_key(batches, "anchor", "data", _SUFFIX_ARRAY_BATCH_BYTES):
        segments = batch["data"].dictionary_encode()
        data, offsets = flatten_bytes(segments.dictionary)
        is_start = window_starts(offsets, length)
        is_duplicate = np.repeat(
            np.bincount(segments.indices.to_numpy()) > 1, np.diff(offsets)
        )
        is_repeated = repeated_prefixes(data, is_start, length) | (
            is_duplicate & is_start
        )

        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
        )
        span_offsets = np.searchsorted(run_starts, offsets)
        segment_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
        bounds = np.array(
            [run_starts - segment_starts, run_ends - segment_starts + length - 1],
            np.int32,
        )
        spans = to_list_array(
            span_offsets, pa.StructArray.from_arrays(list(bounds), ["start", "end"])
        )
        yield batch.select(["key", "offset"]).append_column(
            "spans", spans.take(segments.indices)
        )


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(left.end < right.start, F.lit(True))

    first_spans = F.filter(spans, lambda span, i: has_gap(F.get(spans, i - 1), span))
    last_spans = F.filter(spans, lambda span, i: has_gap(span, F.get(spans, i + 1)))
    return F.zip_with(
        first_spans, last_spans, lambda first, last: _span(first.start, last.end)
    )


def _expand_to_char_boundaries(data: Column, spans: Column) -> Column:
    """Expand UTF-8 byte spans to the nearest character boundaries."""

    def find_boundary(content: Column, position: Column, direction: int) -> Column:
        def boundary_or_null(offset: Column) -> Column:
            return F.when(
                ~content.substr(offset + 1, F.lit(1)).between(b"\x80", b"\xbf"), offset
            )

        return F.coalesce(
            *(boundary_or_null(position + direction * n) for n in range(4)), position
        )

    def expand_spans(content: Column) -> Column:
        return F.transform(
            spans,
            lambda span: _span(
                find_boundary(content, span.start, -1),
                find_boundary(content, span.end, 1),
            ),
        )

    return let(data, expand_spans)
