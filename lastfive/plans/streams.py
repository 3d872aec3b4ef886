"""Streaming jobs, each run to completion against a replay of the stored tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from lastfive.plans.inputs import Inputs
from lastfive.scoring.situations import SITUATION_COLUMNS
from lastfive.sources.delivery_files import decode_file_name, write_files
from lastfive.sources.schemas import PLAY_COLUMNS, PLAY_KEY
from lastfive.streaming.games import ClutchSpellAlerts, LiveScoreboard
from lastfive.streaming.ingest import DeliveryWatcher, PlayIngest
from lastfive.streaming.monitoring import COMPARED_COLUMNS, FeedMonitor, RevisionMatcher
from lastfive.streaming.replay import ReplayFeed, replay
from lastfive.streaming.scores import StreamingScores, StreamingLeaderboard
from lastfive.workspace import new_folder, scratch_folder

REPLAY_BATCHES = 3


def stream_clutch_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update all phase scores incrementally from the play stream."""
    job = StreamingScores(spark, new_folder(spark, "live-scores"))
    replay(job.start, _play_feed(spark, data_dir, *PLAY_COLUMNS))
    return job.scores()


def stream_play_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the play stream into an archive that stores each play exactly once."""
    job = PlayIngest(spark, new_folder(spark, "ingest"))
    replay(job.start, _play_feed(spark, data_dir, *PLAY_COLUMNS, "logged_at"))
    return job.plays()


def stream_live_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each game's latest period, clock and margin from the play stream."""
    job = LiveScoreboard(spark, new_folder(spark, "scoreboard"))
    replay(job.start, _play_feed(spark, data_dir, *SITUATION_COLUMNS))
    return job.scoreboard()


def stream_clutch_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clutch-time intervals that were emitted as alerts and not retracted."""
    job = ClutchSpellAlerts(spark, new_folder(spark, "spells"))
    replay(job.start, _play_feed(spark, data_dir, *SITUATION_COLUMNS))
    return job.spells()


def stream_feed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed volume, lateness and unparseable clocks per league and 15-minute window."""
    inputs = Inputs(spark, data_dir)
    job = FeedMonitor(
        spark, new_folder(spark, "monitor"), inputs.games, inputs.table("teams")
    )
    replay(
        job.start, _play_feed(spark, data_dir, "game_id", "pctimestring", "logged_at")
    )
    return job.windows()


def stream_revised_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the overall top 100 from the stream of scorer revisions."""
    job = StreamingLeaderboard(spark, new_folder(spark, "revised-leaderboard"))
    job.create(Inputs(spark, data_dir).plays)
    replay(job.start, _revision_feed(spark, data_dir))
    return job.leaderboard()


def stream_revision_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streamed revisions to the plays they amend within one day and report the changes."""
    job = RevisionMatcher(spark, new_folder(spark, "revision-matches"))
    play_feed = _play_feed(spark, data_dir, *PLAY_KEY, *COMPARED_COLUMNS.values())
    replay(job.start, play_feed, _revision_feed(spark, data_dir))
    return job.matches()


def stream_delivery_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header validation and valid/invalid line counts per file in a watched directory."""
    job = DeliveryWatcher(spark, new_folder(spark, "delivery"))
    with scratch_folder(spark, "delivered-files") as input_dir:
        n_files = write_files(
            Inputs(spark, data_dir).table("play_file_lines"), input_dir
        )
        # Split files evenly, capping the batch size so the last batch gets at least one file.
        batch_size = min(
            math.ceil(n_files / REPLAY_BATCHES), (n_files - 1) // (REPLAY_BATCHES - 1)
        )
        job.start(
            input_dir, files_per_batch=max(batch_size, 1), availableNow=True
        ).awaitTermination()
    return job.tables.file_summary().withColumn(
        "file_name", decode_file_name("file_name")
    )


def _play_feed(spark: SparkSession, data_dir: str, *columns: str) -> ReplayFeed:
    """Build a replay feed of plays in arrival order, selecting only the columns a job needs."""
    plays = Inputs(spark, data_dir).plays.select(*columns, "received_at")
    return ReplayFeed(plays, "received_at", REPLAY_BATCHES)


def _revision_feed(spark: SparkSession, data_dir: str) -> ReplayFeed:
    return ReplayFeed(
        Inputs(spark, data_dir).table("play_revisions"), "revised_at", REPLAY_BATCHES
    )
