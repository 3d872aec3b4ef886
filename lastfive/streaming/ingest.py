"""Ingest live plays and incoming delivery files exactly once."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lastfive.archive.touched_games import build_game_filter
from lastfive.functions.events import is_late_arrival
from lastfive.operators.partitions import partitions_for
from lastfive.operators.sequences import DEFAULT_MAX_GROUP_ROWS, MAX_GROUP_ROWS_SETTING
from lastfive.sources.batch_tables import PreshuffledTable
from lastfive.sources.delivery import DeliveryTables
from lastfive.sources.delivery_files import read_lines
from lastfive.sources.schemas import PLAY_COLUMNS, PLAY_KEY
from lastfive.streaming.sinks import start_query
from lastfive.workspace import checkpoint


class PlayIngest:
    """Appends deduplicated plays to an archive, no matter how late a duplicate arrives.

    Plays are deduplicated against the archive itself. Streaming state would have to retain every
    key indefinitely, or miss late duplicates.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        columns = {**PLAY_COLUMNS, "is_late": "boolean"}
        self.table = PreshuffledTable(
            spark, f"{path}/plays", columns, bucket_by="game_id"
        )

    def start(self, plays: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the query on a stream of plays."""
        flagged_df = plays.select(*PLAY_COLUMNS, is_late_arrival().alias("is_late"))
        return start_query(flagged_df, self._take_batch, self.path, trigger)

    def plays(self) -> DataFrame:
        """Return the archived plays."""
        return self.table.current()

    def _take_batch(self, plays: DataFrame, batch: int) -> None:
        # Each micro-batch scan reads all columns, so get game IDs and counts from one aggregation.
        batch_counts = checkpoint(plays.groupBy("game_id").count())
        seen = checkpoint(
            self.table.read(batch - 1, build_game_filter(batch_counts)).select(
                *PLAY_KEY
            )
        )
        row_count, max_game_rows = _compute_game_stats(batch_counts, seen)
        limit = plays.sparkSession.conf.get(
            MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)
        )
        deduplicate = (
            _deduplicate_by_play if max_game_rows > int(limit) else _deduplicate_by_game
        )
        self.table.write(
            batch, deduplicate(plays, seen, partitions_for(plays, row_count))
        )


class DeliveryWatcher:
    """Loads each '*.csv' file placed atomically in a directory, and quarantines invalid lines."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.tables = DeliveryTables(spark, f"{path}/tables")

    def start(
        self, folder: str, files_per_batch: int = 10_000, **trigger: Any
    ) -> StreamingQuery:
        """Watch a directory. New files are detected by name, regardless of modification time.

        The stream contains only the paths of new files. A text stream would read an entire batch
        twice if any file name in it contained a bracket or an asterisk.
        """
        new_files = (
            self.spark.readStream.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length bigint, content binary"
            )
            .options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")
            .load(folder, pathGlobFilter="*.csv")
            .select("path")
        )
        return start_query(new_files, self._take_batch, self.path, trigger)

    def _take_batch(self, new_files: DataFrame, batch: int) -> None:
        paths = sorted({row.path for row in new_files.collect()})
        if paths:
            self.tables.load(batch, read_lines(self.spark, paths))


def _compute_game_stats(batch_counts: DataFrame, seen: DataFrame) -> tuple[int, int]:
    """Return the total and maximum per-game row counts across incoming and archived plays."""
    counts = batch_counts.unionByName(seen.select("game_id", F.lit(1).alias("count")))
    game_counts = counts.groupBy("game_id").agg(F.sum("count").alias("count"))
    row_count, max_game_rows = game_counts.agg(F.sum("count"), F.max("count")).first()
    return row_count or 0, max_game_rows or 0


def _deduplicate_by_game(
    plays: DataFrame, seen: DataFrame, partitions: int | None
) -> DataFrame:
    """Return distinct plays whose keys are not in `seen`, using one shuffle that also buckets them.

    An existing key sorts before incoming plays with that key, and duplicates end up adjacent.
    """
    df = plays.withColumn("is_new", F.lit(True)).unionByName(
        seen.dropna().withColumn("is_new", F.lit(False)), allowMissingColumns=True
    )
    df = (
        df.repartition(partitions, "game_id")
        if partitions
        else df.repartition("game_id")
    )
    value_columns = [column for column in plays.columns if column not in PLAY_KEY]
    key_window = Window.partitionBy(*PLAY_KEY).orderBy("is_new", *value_columns)
    is_first_occurrence = F.row_number().over(key_window) == F.rank().over(key_window)
    flagged_df = df.withColumn(
        "is_kept", F.first("is_new").over(key_window) & is_first_occurrence
    )
    return flagged_df.where("is_kept").select(*plays.columns)


def _deduplicate_by_play(
    plays: DataFrame, seen: DataFrame, partitions: int | None
) -> DataFrame:
    """Like `_deduplicate_by_game`, for games too large for one task. Bucketing adds a shuffle."""
    if partitions:
        # The distinct and the anti join share one shuffle, and no task buffers its entire input.
        plays, seen = (df.repartition(partitions, *PLAY_KEY) for df in (plays, seen))
    return (
        plays.distinct()
        .join(seen, list(PLAY_KEY), "left_anti")
        .hint("rebalance", "game_id")
    )
