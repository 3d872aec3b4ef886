"""Tests that batch writes are atomic, idempotent and preserved by compaction."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lastfive.archive.touched_games import build_game_filter
from lastfive.sources.batch_tables import (
    BatchTable,
    KeyedTable,
    PartitionedTable,
    VersionedTable,
)
from tests.comparing import collect_sorted_rows

COLUMNS = {"key": "int", "value": "string"}


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(
        list(pairs), "key int, value string"
    ).coalesce(1)


def test_committed_batch_is_not_rewritten(spark, tmp_path, rows):
    table = BatchTable(spark, str(tmp_path / "odd [name]"), COLUMNS)
    assert collect_sorted_rows(table.read()) == []
    table.write(3, rows((1, "a")))
    table.write(3, rows((1, "again")))
    table.write(10, rows((2, "b")))
    assert collect_sorted_rows(table.read()) == [(1, "a", 3), (2, "b", 10)]
    assert collect_sorted_rows(table.read(upto=9)) == [(1, "a", 3)]
    with pytest.raises(ValueError, match="cannot follow"):
        table.write(4, rows())


def test_uncommitted_writes_are_invisible_and_can_be_retried(spark, tmp_path, rows):
    table = BatchTable(spark, str(tmp_path), COLUMNS)
    with pytest.raises(PySparkException):
        table.write(
            0, rows((1, "a")).withColumn("value", F.raise_error(F.lit("stopped")))
        )
    table.write(0, rows((1, "stopped before its marker")))
    next(tmp_path.glob("*/*/_SUCCESS")).unlink()
    assert table.finished_batches() == []

    table.write(0, rows((1, "a")))
    assert collect_sorted_rows(table.current()) == [(1, "a")]


def test_upserts_before_and_after_compaction(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), COLUMNS, ["key"])
    table.write(0, rows((1, "a"), (2, "a"), (None, "a")))
    table.write(1, rows((1, None)))
    assert len(table.compact()) == 2
    table.write(1, rows((2, "replayed")))
    table.write(2, rows((None, "c"), (3, "c")))
    table.write(3, rows((3, "d")))
    assert collect_sorted_rows(table.current()) == [
        (1, None),
        (2, "a"),
        (3, "d"),
        (None, "c"),
    ]
    assert collect_sorted_rows(table.current(upto=1)) == [
        (1, None),
        (2, "a"),
        (None, "a"),
    ]


def test_game_filter_prunes_buckets(spark, tmp_path, set_conf):
    def make_games_df(*range_args):
        return spark.range(*range_args).toDF("game_id")

    set_conf("spark.sql.shuffle.partitions", 16)
    table = BatchTable(spark, str(tmp_path), {"game_id": "bigint"}, bucket_by="game_id")
    table.write(0, make_games_df(-200, 200))
    table.compact()
    table.write(1, make_games_df(5, 6).coalesce(1))

    set_conf("spark.sql.shuffle.partitions", 3)
    filtered_df = table.read(only=build_game_filter(make_games_df(-7, 6, 12)))
    assert collect_sorted_rows(filtered_df) == [(-7, 0), (5, 0), (5, 1)]
    assert len(filtered_df.inputFiles()) <= 3 < 16 < len(table.read().inputFiles())


def test_batch_overwrites_entire_partitions(spark, tmp_path, rows):
    table = PartitionedTable(spark, str(tmp_path), COLUMNS, partition_by=["key"])
    table.write(0, rows((1, "a"), (1, "b"), (2, "a"), (None, "a")))
    table.write(1, rows((1, "c")))
    assert collect_sorted_rows(table.current()) == [(1, "c"), (2, "a"), (None, "a")]


def test_input_file_count_stays_bounded_without_explicit_compaction(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), {"game_id": "bigint"}, bucket_by="game_id")
    game_df = spark.range(0, 1, numPartitions=1).toDF("game_id")
    game_filter = build_game_filter(game_df)
    file_counts = []
    for batch_id in range(50):
        table.write(batch_id, game_df)
        file_counts.append(len(table.read(only=game_filter).inputFiles()))
    assert max(file_counts) <= 9 and file_counts[-1] == 5
    assert [table.read(max_batch_id).count() for max_batch_id in (2, 17, None)] == [
        3,
        18,
        50,
    ]


def test_merged_upserts_preserve_latest_rows_and_version_history(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), COLUMNS, ["key"])
    table.write_snapshot(-9, rows((0, "start"), (7, "start")))
    for batch_id in range(-2, 4):
        table.write(batch_id, rows((batch_id % 2, str(batch_id))))
    assert collect_sorted_rows(table.current()) == [(0, "2"), (1, "3"), (7, "start")]
    assert collect_sorted_rows(table.current(upto=1)) == [
        (0, "0"),
        (1, "1"),
        (7, "start"),
    ]
    assert collect_sorted_rows(table.current(upto=-2)) == [(0, "-2"), (7, "start")]


def test_versioned_table_is_never_compacted(spark, tmp_path, rows):
    table = VersionedTable(spark, str(tmp_path), COLUMNS)
    table.write(2023, rows((1, "old")))
    table.write(2024, rows((2, "new")))
    assert table.compact() == []
    assert collect_sorted_rows(table.read()) == [(1, "old", 2023), (2, "new", 2024)]
    assert collect_sorted_rows(table.current()) == [(2, "new")]
