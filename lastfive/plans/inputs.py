"""Input tables and the derived DataFrames shared across jobs."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lastfive.games import lineups
from lastfive.players import standings
from lastfive.scoring import leaderboards, ledger, situations
from lastfive.sources.csv_files import write_plays_csv
from lastfive.sources.schemas import PLAY_KEY
from lastfive.sources.tables import read_table

# Default player for the drill-down jobs.
FEATURED_PLAYER = "Orvik Teldrane"


@dataclass(frozen=True)
class Inputs:
    """Reads the tables in a data directory. Derived DataFrames use the standard rules."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read an input table by name."""
        return read_table(self.spark, self.data_dir, name)

    def spread_table(self, name: str, *partition_cols: str) -> DataFrame:
        """Read a table for expensive text processing, repartitioning if needed to use all cores."""
        df = self.table(name)
        cores = self.spark.sparkContext.defaultParallelism
        return (
            df.repartition(cores, *partition_cols)
            if df.rdd.getNumPartitions() < cores
            else df
        )

    @cached_property
    def plays(self) -> DataFrame:
        """One row per recorded play, including duplicates."""
        return self.table("plays")

    @cached_property
    def games(self) -> DataFrame:
        """The game schedule."""
        return self.table("games")

    def export_plays_csv(self, output_dir: str) -> dict[str, bool]:
        """Export the plays as CSV, at least one file per core, and return the read options."""
        return {
            "multi_line": write_plays_csv(
                self.spread_table("plays", *PLAY_KEY), output_dir
            )
        }

    def clutch_plays(self) -> DataFrame:
        """Return the plays that occurred in clutch time."""
        return situations.clutch_plays(self.plays)

    def weighted_labels(self) -> DataFrame:
        """Return the clutch play labels with their weights."""
        return ledger.weighted_labels(self.clutch_plays())

    def credits(self) -> DataFrame:
        """Return the non-zero player credits."""
        return ledger.player_credits(self.plays)

    def phase_totals(self) -> DataFrame:
        """Aggregate credits by player id, name variant and season phase."""
        return leaderboards.phase_totals(self.credits())

    def game_totals(self) -> DataFrame:
        """Aggregate credits by registered player and scheduled game."""
        return standings.game_totals(self.credits(), self.games, self.table("players"))

    def stints(self, *, clutch_only: bool = False) -> DataFrame:
        """Return the stints between substitutions with their lineups."""
        rosters = self.table("game_rosters")
        return lineups.stints(self.plays, self.games, rosters, clutch_only=clutch_only)
