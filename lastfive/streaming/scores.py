"""Live scores and leaderboards.

A margin that arrives a year late still changes its game's credits, so no watermark could safely
evict a game from Spark's state store. Plays are persisted to tables instead, and each batch
rescores the affected games.
"""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lastfive.archive.play_archive import FIRST_BATCH, PlayArchive
from lastfive.archive.score_store import IncrementalScorer, ScoreStore
from lastfive.rules import STANDARD, Rules
from lastfive.scoring.leaderboards import overall_leaderboard, phase_scores
from lastfive.scoring.situations import is_late_period
from lastfive.sources.batch_tables import ALL_ROWS, RowFilter, VersionedTable
from lastfive.streaming.sinks import start_query

_LEADERBOARD_COLUMNS = {
    "place": "int",
    "player_id": "bigint",
    "player_name": "string",
    "total_clutchscore": "double",
}


class StreamingScores:
    """Incrementally updates all phase scores, handling late and out-of-order plays."""

    def __init__(self, spark: SparkSession, path: str, rules: Rules = STANDARD) -> None:
        self.path = path
        self.scorer = IncrementalScorer(spark, path, rules)

    def start(self, plays: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the query on a stream of plays."""
        return start_query(plays, self._take_batch, self.path, trigger)

    def scores(self) -> DataFrame:
        """Return the scores as of the latest committed batch."""
        return phase_scores(self.scorer.scores.totals())

    def _take_batch(self, plays: DataFrame, batch: int) -> None:
        self.scorer.load(batch, plays)


class StreamingLeaderboard:
    """Incrementally updates an archive's overall leaderboard from a stream of revisions."""

    def __init__(
        self, spark: SparkSession, path: str, rules: Rules = STANDARD, limit: int = 100
    ) -> None:
        self.path = path
        self.limit = limit
        self.archive = PlayArchive(spark, f"{path}/plays")
        self.scores = ScoreStore(spark, f"{path}/scores", rules)
        self.published = VersionedTable(
            spark, f"{path}/leaderboards", _LEADERBOARD_COLUMNS
        )

    def create(self, plays: DataFrame) -> None:
        """Store and score the initial plays, unless already initialized."""
        self.archive.create(plays)
        self._publish(FIRST_BATCH, ALL_ROWS)

    def start(self, revisions: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the query on a stream of revisions, which may arrive out of order."""
        if not self.published.has(FIRST_BATCH):
            raise ValueError(
                f"Call create() before following corrections in {self.path}"
            )
        return start_query(revisions, self._take_batch, self.path, trigger)

    def leaderboard(self) -> DataFrame:
        """Return the latest published leaderboard."""
        return self.published.current()

    def _take_batch(self, revisions: DataFrame, stream_batch: int) -> None:
        batch = FIRST_BATCH + 1 + stream_batch
        self._publish(batch, self.archive.merge_revisions(batch, revisions))

    def _publish(self, batch: int, game_filter: RowFilter) -> None:
        sizing_df = self._rows_to_measure(batch, game_filter)
        self.scores.rescore(
            batch, self.archive.plays(batch, game_filter), game_filter, sizing_df
        )
        self.published.write(
            batch, overall_leaderboard(self.scores.totals(batch), self.limit)
        )

    def _rows_to_measure(self, batch: int, game_filter: RowFilter) -> DataFrame:
        """Return rows for estimating the affected games' sizes without scanning early periods.

        Late-period plays are replicated for each early period, so tasks are sized for full games.
        """
        rules = self.scores.rules
        unmerged_plays = self.archive.table.read(batch, game_filter).where(
            is_late_period(rules)
        )
        periods = F.sequence(F.lit(1), F.lit(rules.first_period))
        return unmerged_plays.select("game_id", F.explode(periods))
