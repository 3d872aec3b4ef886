"""Update scores incrementally by rescoring only the games that changed.

A late-arriving or corrected margin can change the credits of any later play in the same game, but
never affects other games, so scores are recomputed per game.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastfive.archive.touched_games import append_and_read_games, build_value_filter
from lastfive.functions.common import any_of
from lastfive.functions.parsing import clock_seconds
from lastfive.functions.weights import units_as_wins
from lastfive.rules import STANDARD, Rules
from lastfive.scoring.leaderboards import PLAYER_PHASE
from lastfive.scoring.ledger import player_credits
from lastfive.scoring.situations import is_clutch_relevant, is_late_period
from lastfive.session import setting
from lastfive.sources.batch_tables import ALL_ROWS, BatchTable, KeyedTable, RowFilter
from lastfive.sources.schemas import PLAY_COLUMNS
from lastfive.workspace import scratch_folder

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 64

_AMOUNTS = ("credit_count", "weight_milli", "score_units")
_TOTAL_COLUMNS = {
    "player_id": "bigint",
    "player_name": "string",
    "season_type": "string",
    **dict.fromkeys(_AMOUNTS, "bigint"),
}


class ScoreStore:
    """Stores phase totals versioned by batch, along with the per-game deltas that produced them."""

    def __init__(self, spark: SparkSession, path: str, rules: Rules = STANDARD) -> None:
        self.rules = rules
        self.versions = KeyedTable(
            spark,
            f"{path}/versions",
            _TOTAL_COLUMNS,
            PLAYER_PHASE,
            bucket_by="player_id",
            keeps_versions=True,
        )
        adjustment_columns = {"game_id": "bigint", **_TOTAL_COLUMNS}
        self.adjustments = BatchTable(
            spark, f"{path}/adjustments", adjustment_columns, bucket_by="game_id"
        )

    def rescore(
        self,
        batch: int,
        plays: DataFrame,
        game_filter: RowFilter = ALL_ROWS,
        source: DataFrame | None = None,
    ) -> None:
        """Write a new version of the totals, given all current plays of the affected games.

        A game's adjustment is its current credits minus the sum of its previous adjustments.
        A version stores totals only for players with an adjustment. It is written last, so it
        also serves as the batch's commit marker. See `sequences` for `source`.
        """
        if self.versions.has(batch):
            return
        group_keys = ("game_id", *PLAYER_PHASE)
        current_credits = player_credits(plays, self.rules, source).withColumn(
            "credit_count", F.lit(1)
        )
        reversals = self.adjustments.read(batch - 1, game_filter).withColumns(
            {amount: -F.col(amount) for amount in _AMOUNTS}
        )
        has_changed = any_of(F.col(amount) != 0 for amount in _AMOUNTS)
        adjustments = _sum_by_key(current_credits, reversals, group_keys).where(
            has_changed
        )
        self.adjustments.write(batch, adjustments)

        batch_adjustments = self.adjustments.read_batch(batch)
        previous_totals = self.versions.current(
            batch - 1, build_value_filter(batch_adjustments, "player_id")
        )
        self.versions.write(
            batch, _sum_by_key(previous_totals, batch_adjustments, PLAYER_PHASE)
        )

    def totals(self, as_of_batch: int | None = None) -> DataFrame:
        """Return the phase totals as of a batch, defaulting to the latest."""
        return self.versions.current(as_of_batch).where(F.col("credit_count") > 0)

    def history(self) -> DataFrame:
        """Return a full snapshot of the phase totals for each committed `batch`."""
        empty_df = self.versions.read().limit(0)
        versions = (
            self.totals(batch).withColumn("batch", F.lit(batch))
            for batch in self.versions.finished_batches()
        )
        return reduce(lambda acc, version: acc.unionByName(version), versions, empty_df)

    def differences(self, old_batch: int, new_batch: int) -> DataFrame:
        """Return the phase scores that were added, removed or changed between two versions."""
        old, new = F.col("old"), F.col("new")
        comparison = _sum_by_key(
            self.totals(old_batch).withColumns(
                {"old": F.col("score_units"), "new": F.lit(None)}
            ),
            self.totals(new_batch).withColumns(
                {"old": F.lit(None), "new": F.col("score_units")}
            ),
            PLAYER_PHASE,
            ("old", "new"),
        )
        return comparison.where(~old.eqNullSafe(new)).select(
            *PLAYER_PHASE,
            units_as_wins(old).alias("old_adjusted"),
            units_as_wins(new).alias("new_adjusted"),
            units_as_wins(F.zeroifnull(new) - F.zeroifnull(old)).alias("difference"),
        )


class IncrementalScorer:
    """Updates scores across successive loads, handling late-arriving and out-of-order plays."""

    def __init__(self, spark: SparkSession, path: str, rules: Rules = STANDARD) -> None:
        self.late_plays = BatchTable(
            spark, f"{path}/late_plays", PLAY_COLUMNS, bucket_by="game_id"
        )
        self.scores = ScoreStore(spark, path, rules)

    def load(self, batch: int, plays: DataFrame) -> None:
        """Ingest one batch, skipping it if already committed and resuming it if interrupted.

        Raises ValueError if an earlier batch was interrupted and has not been rerun.
        """
        if self.scores.versions.has(batch):
            return
        last_batch = self.late_plays.newest_batch()
        if (
            last_batch is not None
            and last_batch < batch
            and not self.scores.versions.has(last_batch)
        ):
            raise ValueError(
                f"Load {last_batch} is unfinished; run it again before load {batch}"
            )
        late_period_plays = plays.where(is_late_period(self.scores.rules))
        self.scores.rescore(
            batch, *append_and_read_games(self.late_plays, batch, late_period_plays)
        )

    def load_by_year(self, plays: DataFrame) -> None:
        """Ingest one batch per calendar year of `received_at`, oldest first, numbered by year.

        Each year is loaded only once, so pass only complete years.
        """
        received_at = F.col("received_at")
        years = plays.select(F.year(received_at)).distinct().collect()
        pending_years = [
            year for (year,) in sorted(years) if not self.scores.versions.has(year)
        ]
        with scratch_folder(plays.sparkSession, "years") as staging_dir:
            if len(pending_years) > 1:
                pending_plays = plays.where(F.year(received_at).isin(pending_years))
                plays = _partition_by_year(self._scorable(pending_plays), staging_dir)
            for year in pending_years:
                in_year = (received_at >= _year_start(year)) & (
                    received_at < _year_start(year + 1)
                )
                self.load(year, plays.where(in_year))

    def _scorable(self, plays: DataFrame) -> DataFrame:
        """Keep plays that may be clutch or supply a margin. No later load can make others relevant."""
        rules = self.scores.rules
        clock = F.col("pctimestring").cast("string")
        parsed_plays = plays.withColumn("seconds_remaining", clock_seconds(clock))
        return parsed_plays.where(is_late_period(rules) & is_clutch_relevant(rules))


def _partition_by_year(plays: DataFrame, path: str) -> DataFrame:
    """Write the plays partitioned by `received_at`, truncated to the year, and read them back.

    Spark does not push `timestamp_ntz` predicates down to Parquet, so filtering the source
    directly would require a full scan for each year.
    """
    spark = plays.sparkSession
    columns = [name for name in plays.columns if name in PLAY_COLUMNS]
    staged = plays.select(*columns, F.trunc("received_at", "year").alias("received_at"))
    # Use one concurrent writer per year so tasks do not have to buffer and sort all their input.
    with setting(spark, _OPEN_FILES_SETTING, str(_MAX_OPEN_FILES)):
        staged.write.partitionBy("received_at").parquet(path)
    return spark.read.schema(staged.schema).parquet(path)


def _sum_by_key(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    amounts: Sequence[str] = _AMOUNTS,
) -> DataFrame:
    """Union two DataFrames and sum by key. Unlike an equi-join, this treats null keys as equal."""
    combined = left.select(*keys, *amounts).union(right.select(*keys, *amounts))
    return combined.groupBy(*keys).agg(
        *(F.sum(amount).alias(amount) for amount in amounts)
    )


def _year_start(year: int) -> Column:
    """Return the start of a year as a constant timestamp that Spark can use for partition pruning."""
    return F.make_date(F.lit(year), F.lit(1), F.lit(1)).cast("timestamp_ntz")
