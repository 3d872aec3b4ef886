"""Monitor the health of the live feeds."""

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lastfive.archive.touched_games import (
    append_and_read_games,
    build_game_filter,
    build_value_filter,
)
from lastfive.functions import parsing
from lastfive.functions.events import is_late_arrival
from lastfive.sources.batch_tables import BatchTable, KeyedTable
from lastfive.sources.schemas import PLAY_COLUMNS, PLAY_KEY
from lastfive.streaming.sinks import start_query
from lastfive.workspace import checkpoint

_MICROS_PER_DAY = 24 * 60 * 60 * parsing.MICROS_PER_SECOND

_WINDOW_KEY = ("window_start", "league_id")
_WINDOW_COUNTS = ("row_count", "late_rows", "bad_clocks")
_WINDOW_COLUMNS = {
    "window_start": "timestamp_ntz",
    "league_id": "bigint",
    **dict.fromkeys(_WINDOW_COUNTS, "bigint"),
    "max_delay_seconds": "bigint",
}

# Maps each change flag to the column compared between a revision and the original play.
COMPARED_COLUMNS = {
    "player_changed": "player1_id",
    "clock_changed": "pctimestring",
    "margin_changed": "scoremargin",
}
_DEDUP_STATE_COLUMNS = {
    **{name: PLAY_COLUMNS[name] for name in (*PLAY_KEY, *COMPARED_COLUMNS.values())},
    "moment": "timestamp_ntz",
    "revision_id": "bigint",
    "is_delete": "boolean",
}
_MATCH_COLUMNS = {
    "revision_id": "bigint",
    "game_id": "bigint",
    "eventnum": "bigint",
    "is_delete": "boolean",
    "lag_seconds": "bigint",
    **dict.fromkeys(COMPARED_COLUMNS, "boolean"),
}


class FeedMonitor:
    """Tracks volume, lateness and unparseable clocks per league and 15-minute event-time window.

    This job is meant to surface very late rows, so windows never close. Each batch is aggregated
    by game and window, then merged into the matching stored windows.
    """

    def __init__(
        self, spark: SparkSession, path: str, games: DataFrame, teams: DataFrame
    ) -> None:
        self.path = path
        self.table = KeyedTable(
            spark,
            f"{path}/windows",
            _WINDOW_COLUMNS,
            _WINDOW_KEY,
            bucket_by="window_start",
        )
        home_teams = games.select("game_id", F.col("home_team_id").alias("team_id"))
        self._leagues = home_teams.join(teams, "team_id").select("game_id", "league_id")

    def start(self, plays: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the query on a stream of plays. Rows with a null `logged_at` are excluded."""
        is_invalid_clock = (
            parsing.clock_seconds(F.col("pctimestring")) == parsing.UNREADABLE_CLOCK
        )
        delay = parsing.seconds_between(F.col("logged_at"), F.col("received_at"))
        metrics = plays.select(
            "game_id",
            F.window("logged_at", "15 minutes")["start"].alias("window_start"),
            F.lit(1).alias("row_count"),
            is_late_arrival().cast("int").alias("late_rows"),
            is_invalid_clock.cast("int").alias("bad_clocks"),
            delay.alias("max_delay_seconds"),
        )
        return start_query(metrics, self._take_batch, self.path, trigger)

    def windows(self) -> DataFrame:
        """Return one row of metrics per 15-minute window and league."""
        return self.table.current()

    def _take_batch(self, metrics: DataFrame, batch: int) -> None:
        agg_exprs = [F.sum(column).alias(column) for column in _WINDOW_COUNTS]
        agg_exprs.append(F.max("max_delay_seconds").alias("max_delay_seconds"))
        game_metrics = checkpoint(
            metrics.groupBy("game_id", "window_start").agg(*agg_exprs)
        )

        incoming_df = game_metrics.join(
            build_game_filter(game_metrics)(self._leagues), "game_id", "left"
        )
        existing_df = self.table.current(
            batch - 1, build_value_filter(game_metrics, "window_start")
        )
        merged_df = (
            incoming_df.drop("game_id")
            .unionByName(existing_df)
            .groupBy(*_WINDOW_KEY)
            .agg(*agg_exprs)
        )
        self.table.write(batch, merged_df)


class RevisionMatcher:
    """Joins each revision to its original play if their timestamps are at most a day apart.

    A watermarked join would drop late-arriving revisions. Instead, a few columns of both streams
    are persisted to a table, and each match is appended in the batch where its second side arrives.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self.seen = BatchTable(
            spark, f"{path}/seen", _DEDUP_STATE_COLUMNS, bucket_by="game_id"
        )
        self.table = BatchTable(spark, f"{path}/matches", _MATCH_COLUMNS)

    def start(
        self, plays: DataFrame, revisions: DataFrame, **trigger: Any
    ) -> StreamingQuery:
        """Start the query on streams of plays and revisions, which may both be out of order."""
        common_columns = [*PLAY_KEY, *COMPARED_COLUMNS.values()]
        play_events = plays.select(
            *common_columns, F.col("received_at").alias("moment")
        )
        revision_events = revisions.select(
            *common_columns,
            F.col("revised_at").alias("moment"),
            "revision_id",
            "is_delete",
        )
        events = revision_events.unionByName(play_events, allowMissingColumns=True)
        return start_query(events, self._take_batch, self.path, trigger)

    def matches(self) -> DataFrame:
        """Return one row per matched revision."""
        return self.table.current()

    def _take_batch(self, events: DataFrame, batch: int) -> None:
        history, _ = append_and_read_games(self.seen, batch, events)

        def get_first_occurrences(df: DataFrame) -> DataFrame:
            return df.groupBy(*_DEDUP_STATE_COLUMNS).agg(F.min("batch").alias("batch"))

        def has_changed(column: str) -> Column:
            is_equal = F.col(f"new.{column}").eqNullSafe(F.col(f"old.{column}"))
            return ~F.col("new.is_delete") & ~is_equal

        join_keys = list(PLAY_KEY)
        is_play = F.col("revision_id").isNull()
        revisions = history.where(~is_play)
        original_plays = history.where(is_play).join(revisions, join_keys, "left_semi")
        timestamps = F.col("old.moment"), F.col("new.moment")
        matches = (
            get_first_occurrences(revisions)
            .alias("new")
            .join(get_first_occurrences(original_plays).alias("old"), join_keys)
            .where(F.greatest("new.batch", "old.batch") == batch)
            .where(F.abs(parsing.micros_between(*timestamps)) <= _MICROS_PER_DAY)
            .select(
                "new.revision_id",
                *join_keys,
                "new.is_delete",
                parsing.seconds_between(*timestamps).alias("lag_seconds"),
                *(
                    has_changed(column).alias(flag)
                    for flag, column in COMPARED_COLUMNS.items()
                ),
            )
        )
        self.table.write(batch, matches)
