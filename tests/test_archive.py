"""Tests that loads and merges are order-independent, idempotent and resumable."""

import pytest
from pyspark.sql import functions as F

from lastfive.archive.play_archive import PlayArchive
from lastfive.archive.score_store import IncrementalScorer
from lastfive.archive.season_archive import SeasonArchive
from lastfive.archive.touched_games import build_game_filter
from lastfive.plans.inputs import Inputs
from lastfive.plans.statements import statement
from lastfive.scoring.leaderboards import phase_scores
from lastfive.sources.delivery import DeliveryTables
from lastfive.sources.delivery_files import read_lines
from lastfive.sources.schemas import PLAY_COLUMNS, TABLES, to_ddl
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.hand_scored import HEADER, LINES, build_csv_text


def make_dunk_row(game_id, eventnum, margin, player_id):
    return {
        "game_id": game_id,
        "eventnum": eventnum,
        "period": 4,
        "pctimestring": "1:00",
        "scoremargin": margin,
        "eventmsgtype": 1,
        "eventmsgactiontype": 1,
        "homedescription": "Dunk",
        "player1_id": player_id,
    }


def test_revision_merge_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    inputs = Inputs(spark, odd_dir)
    revisions_df = inputs.table("play_revisions")
    archive = PlayArchive(spark, str(tmp_path))
    archive.create(inputs.plays)
    for batch_id, remainder in enumerate([2, 0, 1, 2], 1):
        archive.merge_revisions(
            batch_id, revisions_df.where(F.col("revision_id") % 3 == remainder)
        )
        if batch_id == 2:
            archive.table.compact()
    assert_matches_sql(
        archive.plays().drop("origin"), statement("play_revisions_merge"), odd_dir
    )


def test_delivery_merge_is_idempotent_and_preserves_revisions(spark, odd_dir, tmp_path):
    inputs = Inputs(spark, odd_dir)
    delivery = DeliveryTables(spark, str(tmp_path / "delivery"))
    delivery.load(0, inputs.table("play_file_lines"))
    archive = PlayArchive(spark, str(tmp_path / "archive"))
    archive.create(inputs.plays)
    archive.merge_delivery(1, delivery.plays())
    archive.merge_revisions(2, inputs.table("play_revisions"))
    archive.merge_delivery(3, delivery.plays())
    before_df, after_df = (
        archive.plays(batch_id).select(*PLAY_COLUMNS) for batch_id in (2, 3)
    )
    assert collect_sorted_rows(after_df) == collect_sorted_rows(before_df)


def test_late_arriving_margin_rescores_only_its_game_and_interrupted_load_resumes(
    spark, tmp_path, monkeypatch
):
    schema = to_ddl(PLAY_COLUMNS)
    close_game_rows = [
        make_dunk_row(1, 1, "2", 7),
        make_dunk_row(1, 3, None, 8),
        make_dunk_row(2, 1, "1", 9),
    ]
    initial_df = spark.createDataFrame(close_game_rows, schema)
    blowout_df = spark.createDataFrame([make_dunk_row(1, 2, "20", 7)], schema)
    interrupted = IncrementalScorer(spark, str(tmp_path))
    interrupted.load(1, initial_df)
    monkeypatch.setattr(interrupted.scores.versions, "write", lambda *_: None)
    interrupted.load(2, blowout_df)

    resumed = IncrementalScorer(spark, str(tmp_path))
    assert resumed.scores.versions.finished_batches() == [1]
    with pytest.raises(ValueError, match="Load 2 is unfinished"):
        resumed.load(3, initial_df)
    for batch_id, plays_df in [(1, initial_df), (2, blowout_df), (2, blowout_df)]:
        resumed.load(batch_id, plays_df)

    def get_player_scores(batch_id):
        return dict(
            collect_sorted_rows(
                phase_scores(resumed.scores.totals(batch_id))["player_id", "total_ewpa"]
            )
        )

    assert get_player_scores(1) == {7: 0.022, 8: 0.022, 9: 0.022}
    assert get_player_scores(2) == {7: 0.022, 9: 0.022}
    assert collect_sorted_rows(
        resumed.scores.adjustments.read_batch(2)["game_id", "player_id"]
    ) == [(1, 8)]
    assert collect_sorted_rows(
        resumed.scores.versions.read_batch(2).select("player_id")
    ) == [(8,)]
    assert resumed.scores.versions.compact() == [] and len(get_player_scores(1)) == 3


def test_reloading_a_season_replaces_all_its_phases_and_no_other_season(
    spark, tmp_path
):
    games_df = spark.createDataFrame([(1, 2023), (2, 2024)], "game_id long, season int")
    rows = [
        {**make_dunk_row(game_id, 1, None, 7), "week_of_season": 1}
        for game_id in (1, 2, 2, 3)
    ]
    plays_df = spark.createDataFrame(rows, to_ddl(TABLES["plays"]))
    archive = SeasonArchive(spark, str(tmp_path))
    archive.load(0, plays_df, games_df)
    archive.reload_season(
        1, plays_df.withColumn("week_of_season", F.lit(31)), games_df, 2024
    )
    assert collect_sorted_rows(archive.plays()["game_id", "season", "season_type"]) == [
        (1, 2023, "Regular Season"),
        (2, 2024, "Finals"),
        (3, None, "Regular Season"),
    ]


@pytest.mark.parametrize("max_listed", [1, 100])
def test_game_filter_selects_games_by_id_list_or_join(spark, max_listed):
    ids = [(-(2**63),), (5,), (2**63 - 1,)]
    games_df = spark.createDataFrame([*ids, (6,)], "game_id long")
    game_filter = build_game_filter(
        spark.createDataFrame(ids * 2, "game_id long"), max_listed
    )
    assert collect_sorted_rows(game_filter(games_df)) == ids


def test_line_numbers_are_preserved_across_file_splits(spark, set_conf, tmp_path):
    set_conf("spark.sql.files.maxPartitionBytes", 200)
    lines = [HEADER, "", *LINES]
    (tmp_path / "a+b c.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "notes.txt").write_text("skipped")
    expected = [("a+b c.csv", line_no, text) for line_no, text in enumerate(lines, 1)]
    assert (
        collect_sorted_rows(read_lines(spark, [str(tmp_path)]).drop("file_path"))
        == expected
    )


def test_files_with_the_same_name_are_parsed_independently(spark, tmp_path):
    headers = {"east": HEADER, "west": HEADER, "marked": f"\N{BYTE ORDER MARK}{HEADER}"}
    for subdir, header in headers.items():
        (tmp_path / subdir).mkdir()
        (tmp_path / subdir / "a.csv").write_text(
            build_csv_text(LINES[:5], header), encoding="utf-8"
        )
    tables = DeliveryTables(spark, str(tmp_path / "tables"))
    tables.load(0, read_lines(spark, [str(tmp_path / subdir) for subdir in headers]))
    assert tables.plays().count() == 10
    assert collect_sorted_rows(tables.quarantine()["line_no", "reason"]) == [
        (n, "header") for n in range(2, 7)
    ]
