"""Replay stored tables as streams to backfill a streaming job in bounded batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lastfive.functions.parsing import epoch_micros
from lastfive.session import setting
from lastfive.sources.files import (
    escape_glob,
    hadoop_path,
    make_folder,
    glob_paths,
    move,
)
from lastfive.workspace import new_folder

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 16


class ReplayFeed:
    """Splits a table into evenly sized, time-ordered batches, fed to a file stream one at a time.

    If one timestamp has enough rows to fill several batches, they are distributed by row hash.
    """

    def __init__(self, df: DataFrame, time_column: str, batches: int = 3) -> None:
        self._spark = df.sparkSession
        self._schema = df.schema
        self._folder = folder = new_folder(self._spark, "feed")
        self._arrived = make_folder(self._spark, f"{folder}/arrived")

        timestamp = epoch_micros(F.col(time_column))
        quantiles = [index / batches for index in range(1, batches + 1)]
        bounds = (
            df.agg(F.percentile_approx(timestamp, quantiles, 100 * batches)).first()[0]
            or []
        )
        base_index = sum(
            ((timestamp > bound).cast("int") for bound in bounds), F.lit(0)
        )
        tie_count = sum(
            ((timestamp == bound).cast("int") for bound in bounds), F.lit(0)
        )
        batch_index = base_index + F.when(
            tie_count > 1, F.pmod(F.hash(*df.columns), tie_count)
        ).otherwise(0)
        batched_df = df.withColumn(
            "step", F.lpad(batch_index.cast("string"), len(str(batches)), "0")
        )
        # Concurrent writers, one per batch, avoid buffering and sorting each task's entire input.
        with setting(self._spark, _OPEN_FILES_SETTING, str(_MAX_OPEN_FILES)):
            batched_df.write.partitionBy("step").parquet(f"{folder}/waiting")
        self._waiting = glob_paths(self._spark, f"{escape_glob(folder)}/waiting/step=*")

    def stream(self) -> DataFrame:
        """Return the released rows as a streaming DataFrame with the table's schema."""
        reader = self._spark.readStream.schema(self._schema)
        return reader.option("recursiveFileLookup", True).parquet(self._arrived)

    def release(self) -> bool:
        """Move the next batch into the stream's source directory. Returns False if none is left."""
        if not self._waiting:
            return False
        batch_path = self._waiting.pop(0)
        move(
            self._spark, batch_path, f"{self._arrived}/{batch_path.rpartition('=')[2]}"
        )
        return True

    def discard(self) -> None:
        """Delete this feed's staged copy of the table."""
        file_system, folder = hadoop_path(self._spark, self._folder)
        file_system.delete(folder, True)


def replay(start_job: Callable[..., StreamingQuery], *feeds: ReplayFeed) -> None:
    """Run a job until the feeds are exhausted, restarting it for each batch, then discard them."""
    while sum(feed.release() for feed in feeds):
        start_job(
            *(feed.stream() for feed in feeds), availableNow=True
        ).awaitTermination()
    for feed in feeds:
        feed.discard()
