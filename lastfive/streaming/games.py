"""Track live game state: the scoreboard, and when clutch time begins and ends."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lastfive.archive.touched_games import append_and_read_games
from lastfive.functions.events import game_time
from lastfive.games.flow import clutch_spells
from lastfive.rules import STANDARD, Rules
from lastfive.scoring.situations import (
    SITUATION_COLUMNS,
    is_late_period,
    with_clock_and_margin,
)
from lastfive.sources.batch_tables import ALL_ROWS, BatchTable, KeyedTable, RowFilter
from lastfive.sources.schemas import PLAY_COLUMNS
from lastfive.streaming.sinks import start_query, table_sink

_SCOREBOARD_COLUMNS = {
    "game_id": "bigint",
    "last_eventnum": "bigint",
    "period": "int",
    "seconds_remaining": "int",
    "margin": "int",
    "last_received": "timestamp_ntz",
}
_SPELL_KEY = {"game_id": "bigint", "first_eventnum": "bigint"}
_SPELL_VALUE_COLUMNS = {
    "last_eventnum": "bigint",
    "play_count": "bigint",
    "start_seconds": "int",
    "start_margin": "int",
}


class LiveScoreboard:
    """Tracks each game's latest period, clock and margin by event number, not arrival order.

    The state is one fixed-size row per game, and each batch writes only the games it updated.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self.table = KeyedTable(
            spark, f"{path}/scoreboard", _SCOREBOARD_COLUMNS, ["game_id"]
        )

    def start(self, plays: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the query on a stream of plays."""
        clock_eventnum = F.when(game_time().isNotNull(), F.col("eventnum"))
        margin_eventnum = F.when(F.col("margin").isNotNull(), F.col("eventnum"))
        games = (
            with_clock_and_margin(plays)
            .groupBy("game_id")
            .agg(
                F.max("eventnum").alias("last_eventnum"),
                F.max_by("period", clock_eventnum).alias("period"),
                F.max_by("seconds_remaining", clock_eventnum).alias(
                    "seconds_remaining"
                ),
                F.max_by("margin", margin_eventnum).alias("margin"),
                F.max("received_at").alias("last_received"),
            )
        )
        return start_query(games, table_sink(self.table), self.path, trigger, "update")

    def scoreboard(self) -> DataFrame:
        """Return the current scoreboard, with one row per game."""
        return self.table.current()


class ClutchSpellAlerts:
    """Emits clutch-time spells, and updates or retracts those invalidated by late-arriving plays.

    `announcements` is a changelog: each batch contains only the spells that it changed.
    """

    def __init__(self, spark: SparkSession, path: str, rules: Rules = STANDARD) -> None:
        self.path = path
        self.rules = rules
        situation_schema = {name: PLAY_COLUMNS[name] for name in SITUATION_COLUMNS}
        self.late_plays = BatchTable(
            spark, f"{path}/late_plays", situation_schema, bucket_by="game_id"
        )
        spell_schema = {**_SPELL_KEY, **_SPELL_VALUE_COLUMNS, "is_withdrawn": "boolean"}
        self.announcements = KeyedTable(
            spark, f"{path}/spells", spell_schema, list(_SPELL_KEY), bucket_by="game_id"
        )

    def start(self, plays: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the query on a stream of plays."""
        late_period_plays = plays.where(is_late_period(self.rules)).select(
            *SITUATION_COLUMNS
        )
        return start_query(late_period_plays, self._take_batch, self.path, trigger)

    def spells(
        self, as_of_batch: int | None = None, row_filter: RowFilter = ALL_ROWS
    ) -> DataFrame:
        """Return the spells that are not retracted, as of the latest or a given batch."""
        return (
            self.announcements.current(as_of_batch, row_filter)
            .where("NOT is_withdrawn")
            .drop("is_withdrawn")
        )

    def _take_batch(self, plays: DataFrame, batch: int) -> None:
        history, game_filter = append_and_read_games(self.late_plays, batch, plays)
        spell_values = F.struct(*_SPELL_VALUE_COLUMNS)
        current_spells = clutch_spells(history, self.rules)
        previous_spells = self.spells(batch - 1, game_filter).select(
            *_SPELL_KEY, spell_values.alias("before")
        )
        changes = (
            current_spells.select(*_SPELL_KEY, spell_values.alias("now"))
            .join(previous_spells, list(_SPELL_KEY), "full")
            .where(~F.col("now").eqNullSafe(F.col("before")))
            .select(*_SPELL_KEY, "now.*", F.col("now").isNull().alias("is_withdrawn"))
        )
        self.announcements.write(batch, changes)
