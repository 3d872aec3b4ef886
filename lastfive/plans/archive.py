"""Jobs that ingest deliveries and keep the stored plays and scores up to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastfive.archive.play_archive import FIRST_BATCH, PlayArchive
from lastfive.archive.score_store import IncrementalScorer, ScoreStore
from lastfive.archive.season_archive import SeasonArchive
from lastfive.plans.inputs import Inputs
from lastfive.scoring import leaderboards, ledger
from lastfive.sources import csv_files
from lastfive.sources.delivery import LINEAGE_COLUMNS, DeliveryTables, keep_latest_plays
from lastfive.workspace import new_folder

_SECOND_BATCH = FIRST_BATCH + 1


def csv_folder_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw delivery into a typed table with lineage columns for source file and line."""
    return _load_delivery(spark, data_dir).plays()


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw delivery and return the quarantined lines with their rejection reasons."""
    return _load_delivery(spark, data_dir).quarantine()


def delivered_files_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw delivery, score its plays and publish the phase scores as CSV."""
    valid_plays = _load_delivery(spark, data_dir).plays()
    credits = ledger.player_credits(keep_latest_plays(valid_plays), source=valid_plays)
    totals = leaderboards.phase_totals(credits)
    output_dir = new_folder(spark, "scores-csv")
    csv_files.write_scores_csv(leaderboards.phase_scores(totals), output_dir)
    return csv_files.read_scores_csv(spark, output_dir)


def play_archive_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the plays by season and phase, reload the latest season, and summarise the result."""
    inputs = Inputs(spark, data_dir)
    archive = SeasonArchive(spark, new_folder(spark, "season-archive"))
    archive.load(FIRST_BATCH, inputs.plays, inputs.games)
    latest_season = inputs.games.agg(F.max("season")).first()[0]
    if latest_season is not None:
        archive.reload_season(_SECOND_BATCH, inputs.plays, inputs.games, latest_season)
    return archive.summary()


def delivery_archive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the validated delivery into a play archive and return the archive's contents."""
    archive = _create_archive(spark, data_dir)
    archive.merge_delivery(_SECOND_BATCH, _load_delivery(spark, data_dir).plays())
    return archive.plays().drop("revision_id")


def play_revisions_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the scorers' revisions into a play archive and return the archive's contents."""
    archive = _create_archive(spark, data_dir)
    archive.merge_revisions(
        _SECOND_BATCH, Inputs(spark, data_dir).table("play_revisions")
    )
    return archive.plays().drop("origin")


def rescore_after_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the scores, rescore only the revised games, and return the changed player scores."""
    archive = _create_archive(spark, data_dir)
    score_store = ScoreStore(spark, new_folder(spark, "scores"))
    score_store.rescore(FIRST_BATCH, archive.plays())
    revisions = Inputs(spark, data_dir).table("play_revisions")
    revised_games = archive.merge_revisions(_SECOND_BATCH, revisions)
    unmerged_plays = archive.table.read(only=revised_games)
    score_store.rescore(
        _SECOND_BATCH, archive.plays(only=revised_games), revised_games, unmerged_plays
    )
    return score_store.differences(FIRST_BATCH, _SECOND_BATCH)


def incremental_clutch_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the plays incrementally by year received and return each year's score snapshot."""
    scorer = IncrementalScorer(spark, new_folder(spark, "scores"))
    scorer.load_by_year(Inputs(spark, data_dir).plays)
    versions = scorer.scores.history().withColumn(
        "load_year", F.col("batch").cast("int")
    )
    return leaderboards.phase_scores(versions, "load_year")


def _load_delivery(spark: SparkSession, data_dir: str) -> DeliveryTables:
    tables = DeliveryTables(spark, new_folder(spark, "delivery"))
    tables.load(
        FIRST_BATCH,
        Inputs(spark, data_dir).spread_table("play_file_lines", *LINEAGE_COLUMNS),
    )
    return tables


def _create_archive(spark: SparkSession, data_dir: str) -> PlayArchive:
    archive = PlayArchive(spark, new_folder(spark, "play-archive"))
    archive.create(Inputs(spark, data_dir).plays)
    return archive
