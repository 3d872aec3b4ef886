"""Partition sizing and skew handling helpers for adaptive query execution (AQE)."""

import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from lastfive.session import setting

TASK_ROWS_SETTING = "spark.lastfive.taskRows"
DEFAULT_TASK_ROWS = 250_000

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_ADVISORY_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# Approximate size of a row with a few numeric columns in a compressed shuffle file.
_SHUFFLED_ROW_BYTES = 16


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions.

    Passing it to `repartition` stops AQE from coalescing small but compute-heavy partitions.
    """
    return int(df.sparkSession.conf.get(_PARTITIONS_SETTING))


def partitions_for(df: DataFrame, row_count: int) -> int | None:
    """Return the partition count for `row_count` rows, or None if Spark's defaults suffice.

    AQE sizes tasks by compressed bytes, a poor estimate of the memory needed for sorting, and
    never exceeds the session's shuffle partition count. The result is a divisor or a multiple of
    that count, so that tasks align with the buckets of stored tables.
    """
    spark = df.sparkSession
    configured = shuffle_partitions(df)
    required = math.ceil(row_count / _task_rows(spark))
    if required > configured:
        return configured * math.ceil(required / configured)
    if required <= spark.sparkContext.defaultParallelism:
        return None
    return next(
        count for count in range(required, configured + 1) if configured % count == 0
    )


@contextmanager
def sized_shuffles(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Temporarily set the shuffle partition count to a value from `partitions_for`.

    Unlike with `repartition`, AQE can still split skewed partitions and coalesce very small ones.
    """
    with ExitStack() as stack:
        if partitions:
            advisory_bytes = _task_rows(spark) * _SHUFFLED_ROW_BYTES
            stack.enter_context(setting(spark, _PARTITIONS_SETTING, str(partitions)))
            stack.enter_context(
                setting(spark, _ADVISORY_SIZE_SETTING, str(advisory_bytes))
            )
        yield


def splittable(totals: DataFrame) -> DataFrame:
    """Rebalance an aggregate so that AQE can handle skew in a join on its grouping keys.

    AQE splits a skewed join partition only if both sides come directly from a shuffle. Without the
    hint, Spark would reuse the aggregate's partitioning and send all of a hot key to one task.
    """
    return totals.hint("rebalance")


def _task_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
