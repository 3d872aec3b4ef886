"""Skew-tolerant running aggregates over ordered groups.

A window function processes each group in a single task. That is optimal for games of 500 plays, but
a bottleneck for skewed keys, such as a star player's career or a feed with one game id on every
row. `sequences` therefore counts the rows per key first, which reads only the key column.

* Short groups, normally all of them, are shuffled once by key and use plain window functions.
* Long (skewed) groups are split into evenly sized, ordered segments. A scan evaluates its window
  within each segment and then merges in the aggregate of the group's preceding segments.

The row count also sets the number of partitions, so task size stays bounded as the table grows.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any, NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lastfive.operators.partitions import (
    partitions_for,
    shuffle_partitions,
    sized_shuffles,
)
from lastfive.workspace import checkpoint, store

MAX_GROUP_ROWS_SETTING = "spark.lastfive.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

# Segments are hash-partitioned, so several are needed per partition to balance the load.
_SEGMENTS_PER_PARTITION = 32
_SEGMENT = "_segment"

_Transform = Callable[[DataFrame], DataFrame]


class _Reducer(NamedTuple):
    """An associative aggregate function and the function that merges two of its partial results."""

    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


_LAST = _Reducer(lambda value: F.last(value, ignorenulls=True), F.coalesce)
_SUM = _Reducer(
    F.sum, lambda later, earlier: F.coalesce(later + earlier, later, earlier)
)
_MIN = _Reducer(F.min, F.least)
_MAX = _Reducer(F.max, F.greatest)


class RunningAggregate(NamedTuple):
    """A running aggregate that ignores nulls and yields `default` until it sees a value."""

    reducer: _Reducer
    value: Column
    inclusive: bool
    default: Any = None


def last_non_null(value: Column, default: Any = None) -> RunningAggregate:
    """Return the last non-null value up to and including the current row."""
    return RunningAggregate(_LAST, value, True, default)


def previous_non_null(value: Column, default: Any = None) -> RunningAggregate:
    """Return the last non-null value before the current row."""
    return RunningAggregate(_LAST, value, False, default)


def running_sum(value: Column) -> RunningAggregate:
    """Return the cumulative sum up to and including the current row."""
    return RunningAggregate(_SUM, value, True, 0)


def running_min(value: Column, *, inclusive: bool = True) -> RunningAggregate:
    """Return the cumulative minimum."""
    return RunningAggregate(_MIN, value, inclusive)


def running_max(value: Column, *, inclusive: bool = True) -> RunningAggregate:
    """Return the cumulative maximum."""
    return RunningAggregate(_MAX, value, inclusive)


@dataclass(frozen=True)
class Sequences:
    """Rows grouped by `key` and ordered by `order`, partitioned for scans. See `sequences`."""

    key: str
    order: Sequence[str]
    partitions: int | None
    _short: DataFrame
    _long: DataFrame | None = None
    _shuffled_by: frozenset[str] = frozenset()

    @property
    def is_split(self) -> bool:
        """Whether any group is split into segments."""
        return self._long is not None

    @property
    def rows(self) -> DataFrame:
        """All rows as a single DataFrame."""
        return (
            self._short.unionByName(self._long.drop(_SEGMENT))
            if self.is_split
            else self._short
        )

    def where(self, condition: Column) -> Self:
        """Filter rows by `condition`. Subsequent scans see only the matching rows."""
        return self._apply(lambda df: df.where(condition))

    def with_columns(self, columns: Mapping[str, Column]) -> Self:
        """Add or replace columns other than the key and ordering columns."""
        return self._apply(lambda df: df.withColumns(dict(columns)))

    def join(self, lookup_df: DataFrame, how: str) -> Self:
        """Join a table that has at most one row per key, salting skewed keys by segment id."""

        def salted_join(df: DataFrame) -> DataFrame:
            join_keys = [_SEGMENT, self.key]
            salted_lookup_df = (
                df.select(*join_keys).distinct().join(lookup_df, self.key)
            )
            return _repartition_segments(df, self.partitions, *join_keys).join(
                checkpoint(salted_lookup_df), join_keys, how
            )

        return self._apply(lambda df: df.join(lookup_df, self.key, how), salted_join)

    def scan(
        self,
        aggregates: Mapping[str, RunningAggregate],
        *,
        within: Sequence[str] = (),
        backward: bool = False,
    ) -> Self:
        """Add one column per running aggregate.

        `within` lists additional partition columns for this scan only. A `backward` scan runs in
        descending order, so `previous_non_null` returns the next non-null value.
        """
        scan = _Scan(
            aggregates, [self.key, *within], self.order, backward, self.partitions
        )
        return self._gathered(scan.keys)._apply(scan.over_groups, scan.over_segments)

    def number_runs(self, name: str, value: Column) -> Self:
        """Number each group's runs of consecutive equal, non-null values, starting at 1."""
        with_previous = self.scan({name: previous_non_null(value)})
        is_run_start = ~F.col(name).eqNullSafe(value)
        return with_previous.scan({name: running_sum(is_run_start.cast("int"))})

    def reordered(self, order: Sequence[str]) -> Self:
        """Return the same groups with a new sort order."""

        def resegment(df: DataFrame) -> DataFrame:
            return _split_into_segments(df, self.key, order, df.count())

        return replace(self._apply(lambda df: df, resegment), order=order)

    def derive(self, df: DataFrame, order: Sequence[str]) -> "Sequences":
        """Wrap a DataFrame derived from these rows, recounting groups only if any here is split."""
        if self.is_split:
            return sequences(checkpoint(df), self.key, order)
        return Sequences(self.key, order, self.partitions, df)

    def _gathered(self, keys: Sequence[str]) -> Self:
        """Repartition by `keys` as a window would, but with a sufficient partition count."""
        if not self.partitions or (
            self._shuffled_by and self._shuffled_by.issubset(keys)
        ):
            return self
        short_df = self._short.repartition(self.partitions, *keys)
        return replace(self, _short=short_df, _shuffled_by=frozenset(keys))

    def _without_short_copies(self) -> Self:
        """Deduplicate short groups, reusing the scans' sort order to avoid an extra shuffle."""
        window = Window.partitionBy(self.key).orderBy(*self.order)
        is_first = F.row_number().over(window) == F.rank().over(window)
        repartitioned = self._gathered([self.key])
        flagged_df = repartitioned._short.withColumn("_is_first", is_first)
        return replace(
            repartitioned, _short=flagged_df.where("_is_first").drop("_is_first")
        )

    def _apply(self, short_fn: _Transform, long_fn: _Transform | None = None) -> Self:
        long_df = (long_fn or short_fn)(self._long) if self.is_split else None
        return replace(self, _short=short_fn(self._short), _long=long_df)


def sequences(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    *,
    distinct: bool = False,
    source: DataFrame | None = None,
) -> Sequences:
    """Partition `df` for ordered scans per key. Triggers one Spark job to compute group sizes.

    Rows with the same key and order values must be exact duplicates; `distinct` deduplicates them.
    If `df` is expensive to compute, pass a `source` to count instead, with at least as many rows
    per key.
    """
    short_df, long_df = df, None
    row_count, long_row_count, long_keys = _compute_group_stats(
        df if source is None else source, key
    )
    if long_row_count:
        is_long = F.col(key).eqNullSafe(F.col("_long_key"))
        short_df = df.join(long_keys, is_long, "anti")
        long_df = df.join(long_keys, is_long, "semi")
        long_df = _split_into_segments(
            long_df.distinct() if distinct else long_df, key, order, long_row_count
        )
    result = Sequences(key, order, partitions_for(df, row_count), short_df, long_df)
    return result._without_short_copies() if distinct else result


def _compute_group_stats(df: DataFrame, key: str) -> tuple[int, int, DataFrame | None]:
    """Return the total row count, the long groups' row count, and their persisted keys, if any."""
    limit = int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
    )
    sizes_df = df.groupBy(F.col(key).alias("_long_key")).count()
    size = F.col("count")
    row_count, long_row_count = sizes_df.agg(
        F.sum(size), F.sum(F.when(size > limit, size))
    ).first()
    if not long_row_count:
        return row_count or 0, 0, None
    return (
        row_count,
        long_row_count,
        store(sizes_df.where(size > limit).select("_long_key")),
    )


def _split_into_segments(
    df: DataFrame, key: str, order: Sequence[str], row_count: int
) -> DataFrame:
    """Assign ordered segment ids, checkpointing to keep the boundaries stable across retries.

    The input partition id breaks ties, so even duplicates of one row can span segments. Pending
    upstream shuffles, such as deduplication, are also sized by `row_count`.
    """
    required_partitions = partitions_for(df, row_count)
    partitions = max(shuffle_partitions(df), required_partitions or 0)
    rows_per_segment = math.ceil(
        max(row_count, 1) / (partitions * _SEGMENTS_PER_PARTITION)
    )
    with sized_shuffles(df.sparkSession, required_partitions):
        return checkpoint(
            df.withColumn(_SEGMENT, F.spark_partition_id())
            .repartitionByRange(partitions, key, *order, _SEGMENT)
            .sortWithinPartitions(key, *order)
            .withColumn(
                _SEGMENT,
                F.expr(f"monotonically_increasing_id() div {rows_per_segment}"),
            )
        )


def _repartition_segments(
    df: DataFrame, partitions: int | None, *columns: str
) -> DataFrame:
    """Repartition segments using the larger of `partitions` and the session's shuffle partitions.

    Duplicate rows compress so well that Spark would otherwise coalesce their segments into one task.
    """
    return df.repartition(max(shuffle_partitions(df), partitions or 0), *columns)


@dataclass(frozen=True)
class _Scan:
    """Computes running aggregates over either whole groups or segmented groups."""

    folds: Mapping[str, RunningAggregate]
    keys: Sequence[str]
    order: Sequence[str]
    backward: bool
    partitions: int | None

    def over_groups(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self._with_defaults(self._windowed(self.keys)))

    def over_segments(self, df: DataFrame) -> DataFrame:
        partition_cols = [_SEGMENT, *self.keys]
        prefix_df = checkpoint(self._carried_values(df))
        if len(self.keys) == 1:
            # Safe to broadcast: each segment boundary splits at most one group, so there are
            # fewer rows than segments.
            prefix_df = F.broadcast(prefix_df)
            partitioned_df = _repartition_segments(
                df, self.partitions, _SEGMENT
            ).withColumn("_span", F.struct(*partition_cols))
        else:
            # The join and the window must both use the repartition column. Otherwise Spark adds a
            # shuffle for each of them, capped at the session's shuffle partition count.
            partitioned_df = _repartition_segments(
                df.withColumn("_span", F.struct(*partition_cols)),
                self.partitions,
                "_span",
            )
            partition_cols = [*partition_cols, "_span"]
        merged_cols = {
            name: self.folds[name].reducer.merge(segment_value, F.col("_carried")[name])
            for name, segment_value in self._windowed(partition_cols).items()
        }
        return (
            partitioned_df.join(prefix_df, "_span", "left")
            .withColumns(self._with_defaults(merged_cols))
            .drop("_span", "_carried")
        )

    def _carried_values(self, df: DataFrame) -> DataFrame:
        """For each segment after a group's first, aggregate the group's preceding segments."""
        last_by = F.min_by if self.backward else F.max_by

        def aggregate_segment(agg: RunningAggregate) -> Column:
            if agg.reducer is _LAST:
                return last_by(
                    agg.value, F.when(agg.value.isNotNull(), F.struct(*self.order))
                )
            return agg.reducer.aggregate(agg.value)

        prefix_window = self._frame(self.keys, [_SEGMENT], inclusive=False)
        prefix_cols = [
            agg.reducer.aggregate(F.col(name)).over(prefix_window).alias(name)
            for name, agg in self.folds.items()
        ]
        return (
            df.groupBy(_SEGMENT, *self.keys)
            .agg(
                *(
                    aggregate_segment(agg).alias(name)
                    for name, agg in self.folds.items()
                )
            )
            .select(
                F.struct(_SEGMENT, *self.keys).alias("_span"),
                F.when(
                    F.count("*").over(prefix_window) > 0, F.struct(*prefix_cols)
                ).alias("_carried"),
            )
            .dropna()
        )

    def _windowed(self, partition_cols: Sequence[str]) -> dict[str, Column]:
        frames = {
            inclusive: self._frame(partition_cols, self.order, inclusive)
            for inclusive in {agg.inclusive for agg in self.folds.values()}
        }
        return {
            name: agg.reducer.aggregate(agg.value).over(frames[agg.inclusive])
            for name, agg in self.folds.items()
        }

    def _with_defaults(self, values: Mapping[str, Column]) -> dict[str, Column]:
        return {
            name: F.ifnull(value, F.lit(self.folds[name].default))
            for name, value in values.items()
        }

    def _frame(
        self, partition_cols: Sequence[str], order: Sequence[str], inclusive: bool
    ) -> WindowSpec:
        direction = F.desc if self.backward else F.asc
        window = Window.partitionBy(*partition_cols).orderBy(*map(direction, order))
        return window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow if inclusive else -1
        )
