"""Intermediate tables for iterative algorithms."""

from collections import deque

from pyspark.sql import Column, DataFrame, Observation

from lastfive.sources.files import hadoop_path
from lastfive.workspace import new_folder, store


class IterationStore:
    """Materialises each iteration's result in shared storage, retaining the last `kept` tables.

    Tables are used instead of checkpoints because Spark knows their actual size. A checkpoint
    inherits its plan's size estimate, which repeated joins square on every iteration.
    """

    def __init__(self, kept: int = 3) -> None:
        self._kept = kept
        self._own_folders: deque[str] = deque()

    def store(self, df: DataFrame) -> DataFrame:
        """Write `df` and read it back, deleting this store's oldest table if over the limit."""
        spark = df.sparkSession
        self._own_folders.append(new_folder(spark, "pass"))
        stored_df = store(df, self._own_folders[-1])
        if len(self._own_folders) > self._kept:
            file_system, oldest_path = hadoop_path(spark, self._own_folders.popleft())
            file_system.delete(oldest_path, True)
        return stored_df

    def store_and_measure(
        self, df: DataFrame, *aggregates: Column
    ) -> tuple[DataFrame, list]:
        """Store `df` and return it with the aggregate values observed during the write."""
        observation = Observation()
        names = [f"measure_{index}" for index in range(len(aggregates))]
        metric_exprs = [
            aggregate.alias(name) for aggregate, name in zip(aggregates, names)
        ]
        stored_df = self.store(df.observe(observation, *metric_exprs))
        metrics = observation.get
        return stored_df, [metrics.get(name) for name in names]
