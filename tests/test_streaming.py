"""Test that streaming jobs recover from a restart without losing or duplicating records."""

import pytest
from pyspark.sql import functions as F

from lastfive.functions.parsing import epoch_micros
from lastfive.plans.inputs import Inputs
from lastfive.plans.statements import statement
from lastfive.streaming.ingest import DeliveryWatcher
from lastfive.streaming.monitoring import FeedMonitor, RevisionMatcher
from lastfive.streaming.replay import ReplayFeed, replay
from lastfive.streaming.scores import StreamingLeaderboard
from lastfive.streaming.sinks import start_query
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.hand_scored import LINES, build_csv_text


def delete_last_commit(path):
    """Simulate a failure after a batch is written but before it is committed to the checkpoint."""
    commits_dir = path / "progress" / "commits"
    last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def make_out_of_order_feed(df):
    """Build a randomly ordered two-batch feed in which duplicate rows can span both batches."""
    random_timestamp = F.timestamp_seconds(F.rand(seed=1) * 1e6).cast("timestamp_ntz")
    return ReplayFeed(df.withColumn("sent_at", random_timestamp), "sent_at", batches=2)


def run_with_restart(job, path, *feeds):
    for feed in feeds:
        feed.release()
    job.start(*(feed.stream() for feed in feeds), availableNow=True).awaitTermination()
    delete_last_commit(path)
    replay(job.start, *feeds)


def test_window_aggregation_is_idempotent_on_batch_replay(spark, odd_dir, tmp_path):
    inputs = Inputs(spark, odd_dir)
    job = FeedMonitor(spark, str(tmp_path), inputs.games, inputs.table("teams"))
    run_with_restart(job, tmp_path, make_out_of_order_feed(inputs.plays))
    assert_matches_sql(job.windows(), statement("stream_feed_windows"), odd_dir)


def test_leaderboard_applies_out_of_order_revisions(spark, odd_dir, tmp_path):
    inputs = Inputs(spark, odd_dir)
    job = StreamingLeaderboard(spark, str(tmp_path))
    job.create(inputs.plays)
    run_with_restart(
        job, tmp_path, make_out_of_order_feed(inputs.table("play_revisions"))
    )
    assert job.published.finished_batches() == [0, 1, 2]
    assert_matches_sql(
        job.leaderboard(), statement("stream_revised_leaderboard"), odd_dir
    )


def test_matches_revisions_to_plays_regardless_of_arrival_order(
    spark, odd_dir, tmp_path
):
    inputs = Inputs(spark, odd_dir)
    job = RevisionMatcher(spark, str(tmp_path))
    feeds = make_out_of_order_feed(inputs.plays), make_out_of_order_feed(
        inputs.table("play_revisions")
    )
    run_with_restart(job, tmp_path, *feeds)
    assert_matches_sql(job.matches(), statement("stream_revision_match"), odd_dir)


@pytest.mark.parametrize(
    "received", ["received_at", "timestamp_ntz '2024-01-01 00:00:00'"]
)
def test_feed_emits_all_rows_in_timestamp_order(spark, odd_dir, tmp_path, received):
    plays_df = Inputs(spark, odd_dir).plays.withColumn("received_at", F.expr(received))
    batch_stats = []

    def record_batch_stats(batch_df, _):
        received_micros = epoch_micros(F.col("received_at"))
        batch_stats.append(
            batch_df.agg(
                F.min(received_micros), F.max(received_micros), F.count("*")
            ).first()
        )

    def start(stream_df, **trigger):
        return start_query(stream_df, record_batch_stats, str(tmp_path), trigger)

    replay(start, ReplayFeed(plays_df, "received_at", batches=3))
    bounds = [ts for min_ts, max_ts, _ in batch_stats for ts in (min_ts, max_ts)]
    assert len(batch_stats) == 3 and bounds == sorted(bounds)
    assert sum(row_count for _, _, row_count in batch_stats) == plays_df.count()


def test_delivered_files_are_ingested_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    job = DeliveryWatcher(spark, str(tmp_path))
    (landing_dir / "a[1].csv").write_text(build_csv_text([*LINES[:7], "cut off"]))
    (landing_dir / "b.csv").write_text(build_csv_text([]))
    job.start(str(landing_dir), availableNow=True).awaitTermination()
    delete_last_commit(tmp_path)
    (landing_dir / "c.csv").write_text(build_csv_text(LINES[7:], header="not,a,header"))
    job.start(str(landing_dir), availableNow=True).awaitTermination()
    assert collect_sorted_rows(job.tables.file_summary()) == [
        ("a[1].csv", True, 7, 1, 1),
        ("b.csv", True, 0, 0, 0),
        ("c.csv", False, 0, 12, 0),
    ]
