"""End-to-end reporting jobs for CSV input."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lastfive.rules import STANDARD, Rules
from lastfive.scoring import leaderboards, ledger
from lastfive.scoring.situations import (
    is_clutch_relevant,
    clutch_plays,
    is_late_period,
    with_clock_and_margin,
)
from lastfive.sources.csv_files import plain_scan_errors, read_plays_csv
from lastfive.workspace import checkpoint, store

_REPORT_ENTRY_COLUMNS = ("report", "place", *leaderboards.PLAYER_PHASE)


class Reports(NamedTuple):
    """The output of one run: three reports, all phase scores and row counts for the full input."""

    player: DataFrame
    phase: DataFrame
    overall: DataFrame
    scores: DataFrame
    rows_read: int
    unreadable_margins: int

    def stacked(self) -> DataFrame:
        """Union the three reports, identified by `report`, filling missing columns with null."""
        drilldown = self._part("player", "ewpa")
        return drilldown.unionByName(
            self._leaderboards(), allowMissingColumns=True
        ).select(*_REPORT_ENTRY_COLUMNS, "game_id", "eventnum", "event_type", "score")

    def summary(self) -> DataFrame:
        """Return both leaderboards plus `row_count` rows for input rows and unparseable margins."""
        counts = [
            ("rows read", self.rows_read),
            ("unreadable margins", self.unreadable_margins),
        ]
        counts_df = self.overall.sparkSession.createDataFrame(
            counts, "report string, row_count long"
        )
        return self._leaderboards().unionByName(
            counts_df.withColumn("place", F.lit(1)), allowMissingColumns=True
        )

    def _leaderboards(self) -> DataFrame:
        phase_df = self._part("phase", "adjusted_ewpa")
        overall_df = self._part("overall", "total_clutchscore")
        return phase_df.unionByName(overall_df, allowMissingColumns=True).select(
            *_REPORT_ENTRY_COLUMNS, "score"
        )

    def _part(self, report_name: str, score_column: str) -> DataFrame:
        return getattr(self, report_name).withColumns(
            {"report": F.lit(report_name), "score": F.col(score_column)}
        )


def run_leaderboard(
    spark: SparkSession,
    path: str,
    rules: Rules = STANDARD,
    limit: int = 100,
    **csv_options: str | bool,
) -> DataFrame:
    """Build the overall leaderboard from a CSV file or folder. See `read_plays_csv` for options."""
    late_plays, _, _ = _read_late_plays(spark, path, rules, csv_options)
    clutch_df = clutch_plays(late_plays, rules)
    return leaderboards.overall_leaderboard(
        ledger.clutch_credits(clutch_df, rules), limit
    )


def run_reports(
    spark: SparkSession,
    path: str,
    player_name: str | None = None,
    rules: Rules = STANDARD,
    **csv_options: str | bool,
) -> Reports:
    """Build both leaderboards and a player drill-down (empty if no name is given) from CSV files.

    The files are parsed once, eagerly, so invalid input fails before any report is produced.
    """
    late_plays, rows_read, unreadable_margins = _read_late_plays(
        spark, path, rules, csv_options
    )
    clutch_df = checkpoint(clutch_plays(late_plays, rules))
    totals = checkpoint(
        leaderboards.phase_totals(ledger.clutch_credits(clutch_df, rules))
    )
    return Reports(
        player=ledger.drilldown_head(
            ledger.player_drilldown(clutch_df, player_name, rules)
        ),
        phase=leaderboards.phase_leaderboard(totals),
        overall=leaderboards.overall_leaderboard(totals),
        scores=leaderboards.phase_scores(totals),
        rows_read=rows_read,
        unreadable_margins=unreadable_margins,
    )


def _read_late_plays(
    spark: SparkSession, path: str, rules: Rules, csv_options: dict
) -> tuple[DataFrame, int, int]:
    """Materialize the small clutch-relevant subset so that sizing games does not re-parse the CSV.

    The same scan counts all input rows and those with a non-empty but unparseable margin.
    """
    plays = with_clock_and_margin(read_plays_csv(spark, path, **csv_options))
    observation = Observation()
    is_unparseable = (F.col("scoremargin") != "") & F.col("margin").isNull()
    observed_df = plays.observe(
        observation, F.count("*").alias("rows"), F.count_if(is_unparseable).alias("bad")
    )
    with plain_scan_errors():
        late_plays = store(
            observed_df.where(is_late_period(rules) & is_clutch_relevant(rules))
        )
    return late_plays, observation.get.get("rows", 0), observation.get.get("bad", 0)
