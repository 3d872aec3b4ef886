"""Tests for jump consistent hashing against the published algorithm."""

import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lastfive.llm import queries
from lastfive.llm.sharding import (
    assign_shards,
    jump_hash,
    find_reassigned_rows,
    write_shards,
)
from tests.llm.texts import make_documents_df, read_local_table


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == sorted(expected)


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(1)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(500)),
    ]
    shard_counts = [1, 2, 3, 40, 41, 100_000]
    keys_df = spark.createDataFrame([(key,) for key in keys], "key long")
    result_df = keys_df.select(
        "key", *(jump_hash(F.col("key"), count) for count in shard_counts)
    )
    for key, *shards in result_df.collect():
        assert shards == [reference_jump_hash(key, count) for count in shard_counts]


def test_adding_a_shard_moves_a_proportional_share_to_the_new_shard_only(spark):
    reassigned_rows = find_reassigned_rows(spark.range(20_500), "id", 40, 41).collect()
    assert {row.new_shard for row in reassigned_rows} == {40}
    assert len(reassigned_rows) == pytest.approx(500, rel=0.2)


def test_slots_are_contiguous_with_null_duplicate_and_hot_keys(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [(7, "same")] * 300 + [(None, None), (None, ""), (1, "long " * 100_000)]
    rows += [(n, f"text {n}") for n in range(200)]
    docs_df = make_documents_df(spark, rows, extra=["place", "shift", "slot", "piece"])
    result = assign_shards(docs_df, "doc_id", 3, then_by=["text"]).collect()
    assert_contiguous_slots(result)
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    assert {(row.place, row.shift, row.piece) for row in result} == {
        ("place", "shift", "piece")
    }
    assert len({(row.doc_id, row.shard) for row in result}) == 201
    keyed_rows = sorted(
        (r.shard, r.slot, r.doc_id, r.text) for r in result if r.doc_id is not None
    )
    assert keyed_rows == sorted(keyed_rows, key=lambda row: (row[0], *row[2:]))


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    assert assign_shards(make_documents_df(spark, []), "doc_id", 4).collect() == []
    with pytest.raises(ValueError):
        jump_hash(F.lit(1), 0)


def test_output_is_partitioned_by_shard(spark, tmp_path):
    write_shards(spark.range(100), "id", 3, str(tmp_path / "shards"))
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 3
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 100


def test_report_describes_every_document(spark, corpus_dir):
    docs = read_local_table(corpus_dir, "documents")
    result = queries.document_shards(spark, corpus_dir).collect()
    encoded = zip(docs.doc_id, map(str.encode, docs.text))
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data), "key") for doc_id, data in encoded
    ]
    assert sorted(row[:4] for row in result) == sorted(expected)
    assert {row.shard for row in result} == set(range(40))
    assert all(row.grown_shard in (row.shard, 40) for row in result)
    assert_contiguous_slots(result)
