"""Tests for the CSV report jobs and the CLI, using manually calculated expected scores."""

import pytest
from pyspark.sql import functions as F

from lastfive import Rules, cli
from lastfive.scoring.reports import run_leaderboard, run_reports
from lastfive.sources.csv_files import (
    SCORE_COLUMNS,
    conform_plays,
    read_plays_csv,
    read_scores_csv,
    write_plays_csv,
    write_scores_csv,
)
from lastfive.sources.schemas import PLAY_COLUMNS, to_ddl
from tests.comparing import sort_rows, collect_sorted_rows
from tests.hand_scored import (
    HEADER,
    EXPECTED_LEADERBOARD,
    LINES,
    EXPECTED_PHASE_SCORES,
    build_csv_text,
)


@pytest.fixture
def one_file(tmp_path):
    path = tmp_path / "plays.csv"
    path.write_text(build_csv_text(LINES))
    return str(path)


@pytest.mark.parametrize("infer_types", [False, True])
def test_builds_all_reports_from_single_file(spark, one_file, infer_types):
    reports = run_reports(spark, one_file, "Diaz", infer_types=infer_types)
    assert collect_sorted_rows(reports.overall) == EXPECTED_LEADERBOARD
    assert collect_sorted_rows(reports.scores) == sort_rows(EXPECTED_PHASE_SCORES)
    assert [
        row[1:] for row in collect_sorted_rows(reports.phase)
    ] == EXPECTED_PHASE_SCORES[:10]
    credits = [
        ewpa for _, ewpa in collect_sorted_rows(reports.player.select("place", "ewpa"))
    ]
    assert credits == [0.042, 0.0, -0.030, 0.0, 0.069]


@pytest.mark.parametrize(
    ("rules", "changed"),
    [
        (Rules(fix_missed_two_weight=True), {"Bell": -0.019}),
        (Rules(fix_visitor_side=True), {"Diaz": 0.197, "Cole": 0.0465}),
    ],
)
def test_fix_flags_apply_independently(spark, one_file, rules, changed):
    scores = dict(
        row[2:] for row in collect_sorted_rows(run_leaderboard(spark, one_file, rules))
    )
    assert scores == {**dict(row[2:] for row in EXPECTED_LEADERBOARD), **changed}


def test_custom_thresholds_and_weights_without_phases(spark, one_file):
    rules = Rules(
        max_margin=7, max_seconds=210, phases=(), weights={"Made 2-Point Shot": 1000}
    )
    leaderboard = collect_sorted_rows(run_leaderboard(spark, one_file, rules))
    assert leaderboard == [(1, 1, "Ames", 2.0), (2, 2, "Bell", 1.0)]


def test_reads_only_top_level_csv_files(spark, tmp_path):
    input_dir = tmp_path / "season [1]"
    (input_dir / "nested.csv").mkdir(parents=True)
    for name, lines in [("a{1}.csv", LINES[:9]), ("b.csv", LINES[9:])]:
        (input_dir / name).write_text(
            build_csv_text([f"x,{line}" for line in lines], f"EXTRA,{HEADER}")
        )
    for ignored_file in ["c.txt", "d.CSV", "e.csv.bak", "nested.csv/f.csv"]:
        (input_dir / ignored_file).write_text(build_csv_text(LINES))
    assert (
        collect_sorted_rows(run_leaderboard(spark, str(input_dir)))
        == EXPECTED_LEADERBOARD
    )


@pytest.mark.parametrize("infer_types", [False, True])
def test_parses_decimal_formatted_ids(spark, tmp_path, infer_types):
    (tmp_path / "a.csv").write_text(
        build_csv_text(LINES).replace(",1,Ames,", ",1.0,Ames,")
    )
    assert (
        collect_sorted_rows(
            run_leaderboard(spark, str(tmp_path), infer_types=infer_types)
        )
        == EXPECTED_LEADERBOARD
    )


def test_raises_when_no_file_matches(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No CSV file"):
        read_plays_csv(spark, str(tmp_path))


def test_raises_on_missing_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        build_csv_text(LINES, HEADER.replace("PERIOD", "QUARTER"))
    )
    with pytest.raises(ValueError, match="Missing play columns: period"):
        run_reports(spark, str(tmp_path), "Ames")


def test_raises_on_mismatched_headers(spark, tmp_path):
    swapped_header = HEADER.replace("GAME_ID,EVENTNUM", "EVENTNUM,GAME_ID")
    (tmp_path / "a.csv").write_text(build_csv_text(LINES))
    (tmp_path / "b.csv").write_text(build_csv_text(LINES[:2], swapped_header))
    with pytest.raises(ValueError, match=r"(?s)header.*b\.csv"):
        run_leaderboard(spark, str(tmp_path))


def test_export_overwrites_previous_export(spark, tmp_path):
    schema = to_ddl(SCORE_COLUMNS)
    export_dir = str(tmp_path / "scores")
    write_scores_csv(spark.createDataFrame(EXPECTED_PHASE_SCORES, schema), export_dir)
    write_scores_csv(
        spark.createDataFrame(EXPECTED_PHASE_SCORES[3:5], schema), export_dir
    )
    assert (
        collect_sorted_rows(read_scores_csv(spark, export_dir))
        == EXPECTED_PHASE_SCORES[3:5]
    )


@pytest.mark.parametrize("target", [".", "plays.csv"])
def test_export_does_not_overwrite_unrelated_files(spark, one_file, tmp_path, target):
    scores_df = spark.createDataFrame(EXPECTED_PHASE_SCORES, to_ddl(SCORE_COLUMNS))
    with pytest.raises(FileExistsError, match="plays.csv"):
        write_scores_csv(scores_df, str(tmp_path / target))
    assert read_plays_csv(spark, one_file).count() == len(LINES)


@pytest.fixture
def command_line(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return cli.main


def test_report_command(spark, command_line, one_file, tmp_path, capsys):
    command_line(
        ["report", one_file, "--player", "Ames", "--export", str(tmp_path / "out")]
    )
    stdout = capsys.readouterr().out
    assert "Clutch plays of Ames" in stdout and "0.137" in stdout
    assert collect_sorted_rows(
        read_scores_csv(spark, str(tmp_path / "out"))
    ) == sort_rows(EXPECTED_PHASE_SCORES)


def test_run_command(spark, command_line, odd_dir, tmp_path):
    command_line(
        ["run", "win_probability_table", odd_dir, "--output", str(tmp_path / "out")]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 462


def test_cli_exits_with_error_message_on_invalid_input(command_line, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        command_line(["report", str(tmp_path), "--player", "Ames"])
    assert "No CSV file" in capsys.readouterr().err


def test_default_report_prints_leaderboards_and_unparseable_margin_count(
    command_line, tmp_path, capsys
):
    first_quarter = [
        "9,1,1,10,5:00,n/a,1,1,Dunk,,1,Bell,0,,0,",
        '9,2,1,10,4:00,"",6,1,,,1,,0,,0,',
    ]
    (tmp_path / "a.csv").write_text(
        build_csv_text([LINES[2].replace(",5,", ",5.0,"), *first_quarter])
    )
    command_line(["report", str(tmp_path)])
    stdout = capsys.readouterr().out
    assert "Rows read: 3. Unreadable margins: 1." in stdout
    assert "Ames" in stdout and "Clutch plays of" not in stdout


@pytest.mark.parametrize("infer_types", [False, True])
def test_explicit_and_inferred_schemas_yield_same_values(spark, tmp_path, infer_types):
    line = "1,1,4,10,0:07:00.3,5.0,1,1,Dunk,,1.610612737E9,Ames,12.abc,,1.5,"
    (tmp_path / "a.csv").write_text(build_csv_text([line]))
    play = read_plays_csv(spark, str(tmp_path), infer_types=infer_types).first()
    assert (play.pctimestring, play.scoremargin) == ("0:07:00.3", "5.0")
    assert (play.player1_id, play.player2_id, play.player3_id) == (
        1610612737,
        None,
        None,
    )


def test_missing_path_is_not_treated_as_glob(spark, tmp_path):
    (tmp_path / "p1.csv").write_text(build_csv_text(LINES))
    with pytest.raises(FileNotFoundError):
        read_plays_csv(spark, str(tmp_path / "p[1].csv"))
    assert read_plays_csv(spark, str(tmp_path), pattern="p[1].csv").count() == len(
        LINES
    )


def test_quoted_newline_raises_unless_multi_line_is_enabled(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        build_csv_text(LINES).replace("Bell Dunk", '"Bell\nDunk"')
    )
    with pytest.raises(ValueError, match="Malformed CSV record"):
        run_leaderboard(spark, str(tmp_path))
    assert (
        collect_sorted_rows(run_leaderboard(spark, str(tmp_path), multi_line=True))
        == EXPECTED_LEADERBOARD
    )


def test_parses_backslash_escapes(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        build_csv_text([LINES[4].replace("Ames Dunk", r'"a \"b\", c"')])
    )
    play = read_plays_csv(spark, str(tmp_path), backslash_escapes=True).first()
    assert play.homedescription == 'a "b", c'


def test_backslash_escaped_export_round_trips(spark, one_file, tmp_path):
    names = [
        "\\",
        "a\\",
        "a,\\",
        "a\\\\b",
        'a\\"b',
        '"',
        '""',
        '"a" b',
        'a "b",',
        " a ",
        "",
        None,
    ]
    single_play_df = read_plays_csv(spark, one_file).limit(1)
    plays_df = single_play_df.withColumn("player1_name", F.explode(F.lit(names)))
    export_dir = str(tmp_path / "export")
    assert not write_plays_csv(plays_df, export_dir, backslash_escapes=True)
    assert collect_sorted_rows(
        read_plays_csv(spark, export_dir, backslash_escapes=True)
    ) == collect_sorted_rows(plays_df)


def test_single_file_is_split_into_multiple_partitions(spark, one_file, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", 300)
    plays_df = read_plays_csv(spark, one_file)
    assert plays_df.rdd.getNumPartitions() > 3 and plays_df.count() == len(LINES)


def test_parses_decimal_ids_without_failed_casts(spark, set_conf, monkeypatch):
    """Failed casts are slow, so replace try_cast with an ANSI cast to make any failure raise."""
    expected_ids = {
        "12": 12,
        "-12.00": -12,
        "9007199254740993.0": 2**53 + 1,
        "1.5E3": 1500,
        "1.5": None,
    }
    ids_df = spark.createDataFrame(
        [(raw_id,) for raw_id in expected_ids], "player1_id string"
    )
    raw_df = ids_df.withColumns(
        {name: F.lit("1") for name in PLAY_COLUMNS if name != "player1_id"}
    )
    column_type = type(F.lit(1))
    monkeypatch.setattr(column_type, "try_cast", column_type.cast)
    set_conf("spark.sql.ansi.enabled", "true")
    assert [play.player1_id for play in conform_plays(raw_df).collect()] == list(
        expected_ids.values()
    )


def test_plain_directory_read_skips_file_path_filter(spark, tmp_path, capsys):
    (tmp_path / "plays.csv").write_text(build_csv_text(LINES))
    read_plays_csv(spark, str(tmp_path)).explain()
    assert "file_path" not in capsys.readouterr().out
