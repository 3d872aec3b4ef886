"""The system of record: one row per play, updated by deliveries and scorers' corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastfive.archive.touched_games import build_game_filter
from lastfive.functions.common import all_of, null_as_false
from lastfive.operators.ranking import last_per_key
from lastfive.scoring.situations import sequence_by_game, is_late_period
from lastfive.sources.batch_tables import ALL_ROWS, KeyedTable, RowFilter
from lastfive.sources.delivery import keep_latest_plays
from lastfive.sources.schemas import PLAY_COLUMNS, PLAY_KEY, TABLES

FIRST_BATCH = 0

_REVISION_ORDER = ("revised_at", "revision_id")


class PlayArchive:
    """A versioned table of plays. Merges are numbered from 1 and write only changed rows.

    Regardless of arrival order, corrections override deliveries, which override the initial load.
    Corrected and deleted plays retain their revision timestamp and id, so an older revision cannot
    overwrite them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        columns = {**TABLES["play_revisions"], "origin": "string"}
        # Scoring reads only late periods, so cluster those rows into as few Parquet pages as possible.
        in_late_period = null_as_false(is_late_period())
        self.table = KeyedTable(
            spark,
            path,
            columns,
            PLAY_KEY,
            bucket_by="game_id",
            sort_by=[in_late_period],
        )

    def create(self, plays: DataFrame) -> None:
        """Write the deduplicated plays as the initial snapshot, unless it already exists."""
        if not self.table.has(FIRST_BATCH):
            deduplicated = sequence_by_game(
                plays.select(*PLAY_COLUMNS), distinct=True
            ).rows
            snapshot = deduplicated.withColumn("origin", F.lit("kept"))
            self.table.write_snapshot(FIRST_BATCH, snapshot, is_shuffled=True)

    def merge_delivery(self, batch: int, accepted: DataFrame) -> RowFilter:
        """Upsert accepted delivery rows and return a filter for the affected games."""
        game_filter = build_game_filter(accepted)
        existing = self.table.current(batch - 1, game_filter).select(
            *PLAY_KEY, "revision_id", F.lit("replaced").alias("origin")
        )
        changes = (
            keep_latest_plays(accepted)
            .join(existing, list(PLAY_KEY), "left")
            .where(F.col("revision_id").isNull())
            .fillna({"origin": "added"})
        )
        self.table.write(batch, changes)
        return game_filter

    def merge_revisions(self, batch: int, revisions: DataFrame) -> RowFilter:
        """Apply revisions newer than the stored ones and return a filter for the input's games."""
        game_filter = build_game_filter(revisions)
        existing = self.table.read(batch - 1, game_filter).where(
            F.col("revision_id").isNotNull()
        )
        latest = last_per_key(revisions, PLAY_KEY, _REVISION_ORDER)
        existing_version, new_version = (
            F.struct(*(df[column] for column in _REVISION_ORDER))
            for df in (existing, latest)
        )
        keys_match = all_of(existing[column] == latest[column] for column in PLAY_KEY)
        changes = latest.join(
            existing, keys_match & (existing_version >= new_version), "left_anti"
        )
        changes = changes.withColumn("origin", F.lit("revised"))
        self.table.write(batch, changes)
        return game_filter

    def plays(
        self, as_of_batch: int | None = None, only: RowFilter = ALL_ROWS
    ) -> DataFrame:
        """Return the non-deleted plays as of a batch, with their `origin` and `revision_id`."""
        active_plays = self.table.current(as_of_batch, only).where(
            ~null_as_false(F.col("is_delete"))
        )
        return active_plays.select(*PLAY_COLUMNS, "origin", "revision_id")
