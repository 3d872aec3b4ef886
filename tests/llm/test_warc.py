"""Round-trip tests for the WARC data source. All pages and file corruption are synthetic."""

import gzip
import hashlib
import io
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import datasource
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

from lastfive.llm import queries
from lastfive.llm.warc.pages import archive_pages, read_pages
from lastfive.llm.warc.records import compress_record, scan_records
from lastfive.llm.warc.source import WarcReader, WarcWriter, read_warc
from tests.llm.texts import read_local_table, generate_text

PAGE_SCHEMA = "page_id long, url string, html string"
BLOCKS = [
    b"",
    b"WARC/1.1\r\nContent-Length: 3\r\n\r\n\x1f\x8b",
    generate_text(20_000, 0).encode(),
]
GZIP_MEMBERS = [
    compress_record({"WARC-Type": record_type, "WARC-Page-ID": page_id}, block, 3)
    for record_type, page_id, block in zip(
        ["warcinfo", "request", "response"], [None, 1, 2], BLOCKS
    )
]
UNCOMPRESSED_WARC = gzip.decompress(b"".join(GZIP_MEMBERS))
COMPRESSION_VARIANTS = {
    "with lengths": b"".join(GZIP_MEMBERS),
    "plain": UNCOMPRESSED_WARC,
    "one member": gzip.compress(UNCOMPRESSED_WARC),
    "mixed": GZIP_MEMBERS[0]
    + b"".join(gzip.compress(gzip.decompress(member)) for member in GZIP_MEMBERS[1:]),
}


def make_reader(path, min_partitions=1) -> WarcReader:
    schema = StructType().add("record_type", StringType()).add("page_id", LongType())
    return WarcReader(
        str(path), schema.add("payload", BinaryType()), True, min_partitions
    )


def read_record_types(reader: WarcReader) -> list[str]:
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return [
        record_type
        for batch in batches
        for record_type in batch["record_type"].to_pylist()
    ]


@pytest.mark.parametrize("form", COMPRESSION_VARIANTS)
def test_blocks_are_read_or_skipped_and_truncated_file_raises(form):
    assert [
        read() for _, read in scan_records(io.BytesIO(COMPRESSION_VARIANTS[form]))
    ] == BLOCKS
    record_types = [
        headers["warc-type"]
        for headers, _ in scan_records(io.BytesIO(COMPRESSION_VARIANTS[form]))
    ]
    assert record_types == ["warcinfo", "request", "response"]
    with pytest.raises((ValueError, EOFError)):
        list(scan_records(io.BytesIO(COMPRESSION_VARIANTS[form][:-100])))


@pytest.mark.parametrize(
    ("condition", "expected"),
    [
        (datasource.StringStartsWith(("record_type",), "re"), ["request", "response"]),
        (datasource.GreaterThan(("page_id",), 1), ["response"]),
        (datasource.IsNull(("page_id",)), ["warcinfo"]),
        (datasource.Not(datasource.EqualTo(("page_id",), 1)), ["response"]),
        (datasource.In(("page_id",), (1, None)), ["request"]),
        (datasource.Not(datasource.In(("page_id",), (1, None))), []),
    ],
)
def test_header_filters_are_pushed_down_with_sql_null_semantics(
    tmp_path, condition, expected
):
    (tmp_path / "a.warc").write_bytes(UNCOMPRESSED_WARC)
    reader = make_reader(tmp_path)
    payload_filter = datasource.IsNotNull(("payload",))
    assert list(reader.pushFilters([condition, payload_filter])) == [payload_filter]
    assert read_record_types(reader) == expected


def test_files_are_packed_into_partitions(tmp_path):
    for name in [*(f"{n}.warc" for n in range(6)), "notes.txt"]:
        (tmp_path / name).write_bytes(UNCOMPRESSED_WARC)
    assert [
        len(partition.value) for partition in make_reader(tmp_path, 3).partitions()
    ] == [2, 2, 2]
    with pytest.raises(FileNotFoundError):
        make_reader(tmp_path / "missing").partitions()


def test_task_retry_does_not_duplicate_records(tmp_path):
    writer = WarcWriter(str(tmp_path), file_bytes=1)
    batch = pa.record_batch({"record_type": ["resource"] * 2, "block": [b"one", None]})
    writer.write(iter([batch]))
    writer.commit([writer.write(iter([batch]))])
    assert len(list(tmp_path.glob("*.warc.gz"))) == 2
    assert read_record_types(make_reader(tmp_path)) == ["resource"] * 2


def test_filtered_out_payloads_are_not_decompressed(spark, tmp_path):
    corrupt_member = GZIP_MEMBERS[2][:2000] + bytes(len(GZIP_MEMBERS[2]) - 2000)
    (tmp_path / "a.warc.gz").write_bytes(
        GZIP_MEMBERS[0] + corrupt_member + GZIP_MEMBERS[1]
    )
    requests_df = read_warc(spark, str(tmp_path), F.col("record_type") == "request")
    assert [row.payload for row in requests_df.collect()] == [BLOCKS[1]]


def test_downstream_filter_does_not_leak_into_source_dataframe(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(UNCOMPRESSED_WARC)
    records_df = read_warc(spark, str(tmp_path / "a.warc"))
    assert records_df.where("record_type = 'request'").count() == 1
    assert records_df.count() == 3


def test_edge_case_pages_round_trip(spark, tmp_path):
    large_html = "é" * 50
    small_html = "x" * 99
    duplicate_html = "t" * 200
    long_text = generate_text(200_000, 1)
    expected = [
        (3, "http://a.example/3", large_html, "response", None),
        (8, None, large_html, "revisit", 3),
        (None, "", large_html, "revisit", 3),
        (4, "http://a.example/é", small_html, "response", None),
        (5, "http://a.example/5", small_html, "response", None),
        (6, "http://a.example/6", duplicate_html, "response", None),
        (6, "http://a.example/6", duplicate_html, "revisit", 6),
        (6, "http://b.example/6", duplicate_html, "revisit", 6),
        (
            -7,
            "http://a.example/7",
            f"\r\n\r\nWARC/1.1\r\n{long_text}",
            "response",
            None,
        ),
    ]
    rows = [row[:3] for row in expected] + [(9, "a\r\nWARC-Type: revisit", None)]
    expected.append((9, "a%0D%0AWARC-Type: revisit", "", "response", None))
    conflicting_columns = {"digest": F.lit(1), "payload": F.lit(2)}
    pages_df = spark.createDataFrame(rows, PAGE_SCHEMA).withColumns(conflicting_columns)
    archive_dir = str(tmp_path / "web archive")
    archive_pages(pages_df, archive_dir)
    assert Counter(read_pages(spark, archive_dir).collect()) == Counter(expected)


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive_pages(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path / "archive"))
    assert read_pages(spark, str(tmp_path / "archive")).collect() == []


def test_report_describes_every_page(spark, corpus_dir):
    expected, first_id_by_payload = [], {}
    for page in (
        read_local_table(corpus_dir, "pages").sort_values("page_id").itertuples()
    ):
        payload = page.html.encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page.page_id)
            if len(payload) >= 100
            else page.page_id
        )
        dedup_fields = (
            ("response", None)
            if original_id == page.page_id
            else ("revisit", original_id)
        )
        expected.append(
            (
                page.page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *dedup_fields,
            )
        )
    assert sorted(queries.archived_pages(spark, corpus_dir).collect()) == expected
