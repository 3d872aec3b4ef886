"""Test that larger inputs increase task count rather than task size, without changing results."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from lastfive.operators.partitions import TASK_ROWS_SETTING, partitions_for
from lastfive.operators.sequences import MAX_GROUP_ROWS_SETTING, running_sum, sequences
from lastfive.plans import quality
from lastfive.plans.catalog import jobs
from lastfive.sources.batch_tables import BatchTable
from lastfive.streaming.replay import ReplayFeed
from lastfive.workspace import checkpoint
from tests.comparing import collect_sorted_rows
from tests.odd_archive import write_tables

GAMES, PLAYS_PER_GAME, TASK_ROWS = 400, 6, 150


@pytest.fixture(scope="module")
def many_games(tmp_path_factory):
    """Write short synthetic games of home-team dunks, including some duplicate plays."""
    start = datetime(2024, 1, 1)
    game_fields = {
        "season": 2024,
        "game_date": start.date(),
        "home_team_id": 1,
        "visitor_team_id": 2,
    }
    plays = [
        {
            "game_id": game_id,
            "eventnum": eventnum,
            "period": 4,
            "pctimestring": f"1:{50 - eventnum}",
            "scoremargin": str(2 * eventnum - 4),
            "eventmsgtype": 1,
            "eventmsgactiontype": 7,
            "homedescription": "Dunk",
            "player1_id": 10 + eventnum,
            "player1_team_id": 1,
            "logged_at": start + timedelta(seconds=eventnum),
            "received_at": start + timedelta(seconds=eventnum),
        }
        for game_id in range(GAMES)
        for eventnum in range(PLAYS_PER_GAME)
    ]
    games = [{"game_id": game_id, **game_fields} for game_id in range(GAMES)]
    tables = {"plays": plays + plays[:20], "games": games}
    return write_tables(tmp_path_factory.mktemp("many"), tables)


@pytest.fixture
def in_small_tasks(spark, many_games, set_conf):
    """Return a job runner that lowers the rows-per-task limit and asserts unchanged results."""

    def run_job(job_name):
        expected = collect_sorted_rows(jobs()[job_name](spark, many_games))
        set_conf(TASK_ROWS_SETTING, TASK_ROWS)
        set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
        set_conf("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
        result_df = jobs()[job_name](spark, many_games)
        assert expected and collect_sorted_rows(result_df) == expected
        assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
        return result_df

    return run_job


@pytest.fixture
def long_game_shuffles(spark, many_games, set_conf, monkeypatch, capsys):
    """Return a job runner that segments all games and reports each play shuffle's partition count.

    The runner also asserts that the results match an unsegmented run.
    """
    play_shuffle_pattern = r"Exchange\nInput .*eventnum.*\nArguments: .*(?:eventnum|_segment|_span).*, (\d+)\)"

    def explain_and_checkpoint(df):
        df.explain("formatted")
        return checkpoint(df)

    def run_job(job_name):
        expected = collect_sorted_rows(jobs()[job_name](spark, many_games))
        set_conf(TASK_ROWS_SETTING, TASK_ROWS)
        set_conf(MAX_GROUP_ROWS_SETTING, 1)
        set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
        monkeypatch.setattr(
            "lastfive.operators.sequences.checkpoint", explain_and_checkpoint
        )
        assert (
            expected
            and collect_sorted_rows(
                explain_and_checkpoint(jobs()[job_name](spark, many_games))
            )
            == expected
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
        return [
            int(count)
            for count in re.findall(play_shuffle_pattern, capsys.readouterr().out)
        ]

    return run_job


def get_max_task_fraction(df, task_id_fn=F.spark_partition_id):
    """Return the largest task's fraction of rows (at least 1/4 with the session's 4 partitions)."""
    counts = [count for _, count in df.groupBy(task_id_fn()).count().collect()]
    return max(counts) / sum(counts)


@pytest.mark.parametrize(
    ("row_count", "partitions"),
    [(0, None), (10, None), (15_000, 2_000), (40_001, 8_000)],
)
def test_partition_count_aligns_with_buckets(spark, set_conf, row_count, partitions):
    set_conf(TASK_ROWS_SETTING, 10)
    set_conf("spark.sql.shuffle.partitions", 4_000)
    assert partitions_for(spark.range(1), row_count) == partitions


def test_large_group_scan_uses_small_tasks(spark, set_conf):
    set_conf(TASK_ROWS_SETTING, TASK_ROWS)
    set_conf(MAX_GROUP_ROWS_SETTING, 10)
    df = spark.range(3_000).selectExpr("7 AS key", "id AS position")
    numbered_df = (
        sequences(df, "key", ["position"]).scan({"number": running_sum(F.lit(1))}).rows
    )
    assert collect_sorted_rows(numbered_df) == [
        (7, position, position + 1) for position in range(3_000)
    ]
    assert get_max_task_fraction(numbered_df) < 1 / 6


def test_repaired_plays_join_uses_small_tasks(in_small_tasks, monkeypatch):
    checkpointed_dfs = []

    def checkpoint_spy(df):
        checkpointed_dfs.append(checkpoint(df))
        return checkpointed_dfs[-1]

    monkeypatch.setattr(quality, "checkpoint", checkpoint_spy)
    in_small_tasks("repaired_clutch_scores")
    assert get_max_task_fraction(checkpointed_dfs[-1]) < 1 / 6


def test_sequence_repair_uses_small_tasks_and_one_shuffle_per_scan(
    in_small_tasks, capsys
):
    repairs_df = in_small_tasks("play_sequence_repair")
    assert get_max_task_fraction(repairs_df) < 1 / 6
    repairs_df.select("*").explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("FileScan") == 2


def test_lineup_repair_uses_small_tasks(in_small_tasks):
    assert (
        get_max_task_fraction(in_small_tasks("lineup_repair"), F.input_file_name)
        < 1 / 6
    )


def test_timeline_uses_small_tasks(in_small_tasks):
    assert get_max_task_fraction(in_small_tasks("play_timeline")) < 1 / 6


def test_large_batch_deduplication_uses_small_tasks(
    spark, many_games, set_conf, monkeypatch
):
    original_write = BatchTable.write
    max_task_fractions = []

    def write_spy(table, batch_id, df):
        max_task_fractions.append(get_max_task_fraction(df))
        original_write(table, batch_id, df)

    monkeypatch.setattr(BatchTable, "write", write_spy)
    set_conf(TASK_ROWS_SETTING, 80)
    archived_df = jobs()["stream_play_ingest"](spark, many_games).select(
        "game_id", "eventnum"
    )
    assert collect_sorted_rows(archived_df) == [
        divmod(n, PLAYS_PER_GAME) for n in range(GAMES * PLAYS_PER_GAME)
    ]
    assert len(max_task_fractions) == 3 and max(max_task_fractions) < 1 / 6


def test_feed_is_split_into_batches_without_sorting(spark, many_games, monkeypatch):
    original_write = DataFrameWriter.parquet
    writer_limits = []

    def write_spy(writer, path):
        writer_limits.append(
            int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    ReplayFeed(
        spark.read.parquet(f"{many_games}/plays.parquet"), "received_at", batches=3
    ).discard()
    # Spark falls back to a sort-based write once a task reaches the concurrent writer limit.
    assert len(writer_limits) == 1 and writer_limits[0] > 3


def test_game_summary_uses_small_tasks_and_one_shuffle(in_small_tasks, capsys):
    summary_df = in_small_tasks("game_flow_summary")
    assert get_max_task_fraction(summary_df) < 1 / 6
    summary_df.select("*").explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_segmented_game_repair_uses_small_tasks(long_game_shuffles):
    assert (
        min(long_game_shuffles("play_sequence_repair"))
        >= GAMES * PLAYS_PER_GAME / TASK_ROWS
    )


def test_segmented_game_timeline_uses_small_tasks(long_game_shuffles):
    assert (
        min(long_game_shuffles("play_timeline")) >= GAMES * PLAYS_PER_GAME / TASK_ROWS
    )


def test_subgroup_scan_of_large_group_uses_small_tasks(spark, set_conf):
    set_conf(TASK_ROWS_SETTING, TASK_ROWS)
    set_conf(MAX_GROUP_ROWS_SETTING, 10)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    df = spark.range(3_000).selectExpr(
        "7 AS key", "id AS position", "nullif(id % 3, 0) AS part"
    )
    ordered = sequences(df, "key", ["position"])
    numbered_df = ordered.scan({"number": running_sum(F.lit(1))}, within=["part"]).rows
    result_df = checkpoint(numbered_df.select("position", "number"))
    assert collect_sorted_rows(result_df) == [
        (position, position // 3 + 1) for position in range(3_000)
    ]
    assert get_max_task_fraction(result_df) < 1 / 6


def test_segmented_game_summary_uses_small_tasks(long_game_shuffles):
    assert (
        min(long_game_shuffles("game_flow_summary"))
        >= GAMES * PLAYS_PER_GAME / TASK_ROWS
    )
