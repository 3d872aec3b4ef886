"""The analytics archive: deduplicated plays, partitioned by season and phase."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastfive.scoring.situations import sequence_by_game, with_season_type
from lastfive.sources.batch_tables import PartitionedTable
from lastfive.sources.schemas import PLAY_KEY, TABLES

_PARTITION_COLUMNS = {"season": "int", "season_type": "string"}


class SeasonArchive:
    """A partitioned table of plays. Each load atomically overwrites only the seasons it contains."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        columns = {**TABLES["plays"], **_PARTITION_COLUMNS}
        self.table = PartitionedTable(
            spark, path, columns, partition_by=list(_PARTITION_COLUMNS)
        )

    def load(self, batch: int, plays: DataFrame, games: DataFrame) -> None:
        """Write the deduplicated plays. Those with no match in `games` get a null season."""
        with_season = sequence_by_game(plays, distinct=True).join(
            games.select("game_id", "season"), "left"
        )
        sorted_plays = with_season_type(with_season.rows).sortWithinPartitions(
            *_PARTITION_COLUMNS, *PLAY_KEY
        )
        self.table.write(batch, sorted_plays)

    def reload_season(
        self, batch: int, plays: DataFrame, games: DataFrame, season: int
    ) -> None:
        """Overwrite one season with its rows from `plays`, leaving it unchanged if there are none."""
        season_games = games.where(F.col("season") == season)
        self.load(batch, plays.join(season_games, "game_id", "left_semi"), season_games)

    def plays(self) -> DataFrame:
        """Return the stored plays. Filters on season and phase benefit from partition pruning."""
        return self.table.current()

    def summary(self) -> DataFrame:
        """Return the game count, play count and latest `received_at` per season and phase."""
        return (
            self.plays()
            .groupBy(*_PARTITION_COLUMNS)
            .agg(
                F.count_distinct("game_id").alias("game_count"),
                F.count("*").alias("play_count"),
                F.max("received_at").alias("last_received"),
            )
        )
