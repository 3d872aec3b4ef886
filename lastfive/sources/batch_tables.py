"""Restart-safe Parquet tables, written incrementally in numbered batches.

Each write goes to its own folder, `batch=<number>/attempt=<random>`, and is committed only when
Spark creates the `_SUCCESS` marker. Writes are atomic and idempotent: readers never see a partial
batch, an interrupted write needs no rollback, and rewriting a committed batch is a no-op. Nothing
is renamed or deleted, so this also holds on object stores. Concurrent writers are not supported.

Two optimizations keep the cost of a batch from growing with the table's history:

* Bucket pruning: if `bucket_by` is set, every write is partitioned by that column's hash, so a
  lookup of a few values scans only the matching partitions.
* Tiered compaction: before a batch is written, recent writes are merged whenever four of a similar
  size have accumulated, so a read combines at most about 3 * log4(batches) writes.
"""

import math
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import KW_ONLY, dataclass
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastfive.functions.common import all_of
from lastfive.operators.partitions import shuffle_partitions
from lastfive.operators.ranking import last_per_key
from lastfive.sources.files import escape_glob, glob_paths, list_names
from lastfive.sources.schemas import Columns, to_ddl

# Write types: a single batch, a compacted range of batches, or a full table snapshot.
_ROWS = "rows"
_SINCE = "since"
_SNAPSHOT = "snapshot"
_SUCCESS_MARKER = re.compile(
    r"(.*/batch=(-?\d+)/attempt=([a-z]+)(-?\d+)?-\w{32})/_SUCCESS"
)
_COMPACTION_FAN_IN = 4


@dataclass(frozen=True)
class RowFilter:
    """A filter that matches a set of values in one column.

    `hashes` holds Spark's `hash` of each value for bucket pruning, if there are few enough to list.
    """

    keep: Callable[[DataFrame], DataFrame]
    hashes: Collection[int] | None = None

    def __call__(self, df: DataFrame) -> DataFrame:
        return self.keep(df)


ALL_ROWS = RowFilter(lambda df: df)


class _CommittedWrite(NamedTuple):
    """A committed write covering batches `first` through `batch`, inclusive."""

    first: float
    batch: int
    folder: str

    @property
    def is_snapshot(self) -> bool:
        return self.first == -math.inf


@dataclass
class BatchTable:
    """An append-only table.

    On read, `batch` holds each row's batch number, or the last batch of its compacted range. With
    `keeps_versions`, the table stays readable as of any batch, even after `compact`. Each bucket
    is sorted by `sort_by` and then `bucket_by`, so filters can skip Parquet pages.
    """

    spark: SparkSession
    path: str
    columns: Columns
    _: KW_ONLY
    partition_by: Sequence[str] = ()
    bucket_by: str | None = None
    sort_by: Sequence[Column] = ()
    keeps_versions: bool = False

    def finished_batches(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        return sorted({write.batch for write in self._writes_of("*")})

    def newest_batch(self) -> int | None:
        """Return the latest committed batch number, or None if nothing has been committed."""
        return next((write.batch for write in self._live_writes()), None)

    def has(self, batch: int) -> bool:
        """Check whether the batch is committed, either directly or as part of a snapshot."""
        return bool(self._writes_of(batch)) or any(
            write.is_snapshot and write.batch > batch for write in self._live_writes()
        )

    def write(self, batch: int, df: DataFrame) -> None:
        """Write a batch unless it is already committed. Missing columns are filled with null."""
        latest_batch = self.newest_batch()
        if latest_batch is None or batch > latest_batch:
            if self._merges_writes():
                self._merge_latest_writes()
            self._save(batch, _ROWS, df)
        elif not self.has(batch):
            raise ValueError(
                f"Batch {batch} cannot follow batch {latest_batch} in {self.path}"
            )

    def write_snapshot(
        self, batch: int, df: DataFrame, *, is_shuffled: bool = False
    ) -> None:
        """Write a full snapshot as of `batch` unless one exists. It supersedes all earlier writes.

        Set `is_shuffled` if `df` is already partitioned by `bucket_by`.
        """
        if not any(write.is_snapshot for write in self._writes_of(batch)):
            self._save(batch, _SNAPSHOT, df, is_shuffled)

    def read(self, upto: int | None = None, only: RowFilter = ALL_ROWS) -> DataFrame:
        """Read all committed batches, or those up to and including `upto`.

        For a bucketed table, `only` must filter on the `bucket_by` column.
        """
        return self._rows(list(self._live_writes(upto)), only)

    def read_batch(self, batch: int) -> DataFrame:
        """Read the rows added by a single batch."""
        batch_writes = [
            write for write in self._writes_of(batch) if write.first == batch
        ]
        return self._rows(batch_writes[:1]).drop("batch")

    def current(self, upto: int | None = None, only: RowFilter = ALL_ROWS) -> DataFrame:
        """Return the current table state, or the state as of batch `upto`."""
        return self._content(list(self._live_writes(upto)), only).drop("batch")

    def compact(self) -> list[str]:
        """Compact the current state into one snapshot so that older writes can be deleted.

        Run this between batches. Returns the obsolete folders, which the table owner is
        responsible for deleting.
        """
        if (batch := self.newest_batch()) is not None:
            self.write_snapshot(batch, self.current())
        live_writes = list(self._live_writes())
        obsolete_folders = [
            write.folder for write in self._writes_of("*") if write not in live_writes
        ]
        return [] if self.keeps_versions else obsolete_folders

    def _content(
        self, writes: Sequence[_CommittedWrite], only: RowFilter = ALL_ROWS
    ) -> DataFrame:
        """Reconstruct the table state from `writes`, which must be ordered newest first."""
        return self._rows(writes, only)

    def _merges_writes(self) -> bool:
        """Return whether to auto-compact, which only benefits tables that serve lookups."""
        return self.bucket_by is not None

    def _merge_latest_writes(self) -> None:
        """Compact the longest run of latest writes whose oldest has at most 1/4 of its batches."""
        writes = [write for write in self._live_writes() if not write.is_snapshot]
        if len(writes) < _COMPACTION_FAN_IN:
            return
        batches = self._begun_batches()
        batch_counts = [
            bisect_right(batches, write.batch) - bisect_left(batches, write.first)
            for write in writes
        ]
        while writes and batch_counts[-1] * _COMPACTION_FAN_IN > sum(batch_counts):
            del writes[-1], batch_counts[-1]
        if writes:
            self._save(
                writes[0].batch, f"{_SINCE}{writes[-1].first}", self._content(writes)
            )

    def _begun_batches(self) -> list[int]:
        name_parts = (name.partition("=") for name in list_names(self.spark, self.path))
        return sorted(
            int(value) for column, _, value in name_parts if column == "batch"
        )

    def _writes_of(self, batch: int | str) -> list[_CommittedWrite]:
        """List the committed writes ending at `batch` ('*' for any), earliest range start first."""
        pattern = f"{escape_glob(self.path)}/batch={batch}/attempt=*/_SUCCESS"
        writes = []
        for marker_match in filter(
            None, map(_SUCCESS_MARKER.fullmatch, glob_paths(self.spark, pattern))
        ):
            folder, last_batch, write_type, since_batch = marker_match.groups()
            first_batch = (
                -math.inf if write_type == _SNAPSHOT else int(since_batch or last_batch)
            )
            writes.append(_CommittedWrite(first_batch, int(last_batch), folder))
        return sorted(writes)

    def _live_writes(self, upto: int | None = None) -> Iterator[_CommittedWrite]:
        """Yield the writes that cover all batches, newest first, skipping superseded writes."""
        max_batch = math.inf if upto is None else upto
        for batch in reversed(self._begun_batches()):
            if batch <= max_batch and (writes := self._writes_of(batch)):
                yield writes[0]
                max_batch = writes[0].first - 1

    def _rows(
        self, writes: Sequence[_CommittedWrite], only: RowFilter = ALL_ROWS
    ) -> DataFrame:
        folders = [write.folder for write in writes]
        if self.bucket_by and only.hashes is not None:
            patterns = (f"{escape_glob(folder)}/bucket=*" for folder in folders)
            bucket_folders = (
                folder
                for pattern in patterns
                for folder in glob_paths(self.spark, pattern)
            )
            folders = [
                folder
                for folder in bucket_folders
                if _bucket_matches_any_hash(folder, only.hashes)
            ]
        return only(self._load(folders))

    def _typed(self, df: DataFrame) -> DataFrame:
        input_columns = set(df.columns)
        return df.selectExpr(
            *(
                f"CAST({name if name in input_columns else 'NULL'} AS {data_type}) AS {name}"
                for name, data_type in self.columns.items()
            )
        )

    def _save(
        self, batch: int, write_type: str, df: DataFrame, is_shuffled: bool = False
    ) -> None:
        df = self._typed(df)
        partition_columns = self.partition_by
        if self.bucket_by:
            num_buckets = shuffle_partitions(df)
            partition_columns = ["bucket", *partition_columns]
            bucket = F.concat(
                F.pmod(F.hash(self.bucket_by), num_buckets), F.lit(f"of{num_buckets}")
            )
            df = df.withColumn("bucket", bucket)
            df = df if is_shuffled else df.hint("rebalance", "bucket")
            df = df.sortWithinPartitions(
                *partition_columns, *self.sort_by, self.bucket_by
            )
        (
            df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .partitionBy(*partition_columns)
            .parquet(
                f"{self.path}/batch={batch}/attempt={write_type}-{uuid.uuid4().hex}"
            )
        )

    def _load(self, folders: Sequence[str]) -> DataFrame:
        columns = {**self.columns, "batch": "bigint"}
        if not folders:
            return self.spark.createDataFrame([], to_ddl(columns)).limit(0)
        return (
            self.spark.read.schema(to_ddl({**columns, "attempt": "string"}))
            .option("basePath", self.path)
            .parquet(*map(escape_glob, folders))
            .selectExpr(*columns)
        )


class PreshuffledTable(BatchTable):
    """A table whose batches are pre-partitioned by `bucket_by`, so `write` skips the shuffle."""

    def _save(
        self, batch: int, write_type: str, df: DataFrame, is_shuffled: bool = False
    ) -> None:
        super()._save(batch, write_type, df, is_shuffled or write_type == _ROWS)


class VersionedTable(BatchTable):
    """A table in which each batch is a complete new version."""

    def current(self, upto: int | None = None, only: RowFilter = ALL_ROWS) -> DataFrame:
        """Return the latest version, optionally as of batch `upto`."""
        return self._rows(list(islice(self._live_writes(upto), 1)), only).drop("batch")

    def compact(self) -> list[str]:
        """Do nothing, since versions are immutable."""
        return []


@dataclass
class KeyedTable(BatchTable):
    """A merge-on-read table in which each batch upserts rows by key.

    An upsert writes only the changed rows. Reads merge them with the snapshot, which is not
    shuffled as long as the change set is small. A `RowFilter` must filter on a key column.
    """

    key: Sequence[str]

    def _content(
        self, writes: Sequence[_CommittedWrite], only: RowFilter = ALL_ROWS
    ) -> DataFrame:
        if len(writes) < 2:
            return self._rows(writes, only)
        upserts = [write for write in writes if not write.is_snapshot]
        changes = self._rows(upserts, only)
        latest_changes = (
            last_per_key(changes, self.key, ["batch"]) if len(upserts) > 1 else changes
        )
        if not writes[-1].is_snapshot:
            return latest_changes
        snapshot = self._rows(writes[-1:], only)
        join_condition = all_of(
            snapshot[column].eqNullSafe(changes[column]) for column in self.key
        )
        return snapshot.join(changes, join_condition, "left_anti").unionByName(
            latest_changes
        )

    def _merges_writes(self) -> bool:
        return True


class PartitionedTable(BatchTable):
    """A table with dynamic partition overwrite semantics on the first partition column."""

    def _content(
        self, writes: Sequence[_CommittedWrite], only: RowFilter = ALL_ROWS
    ) -> DataFrame:
        """Read each partition from the latest batch that contains it, skipping older versions."""
        latest_folders = {}
        for write in writes:
            pattern = f"{escape_glob(write.folder)}/{self.partition_by[0]}=*"
            for folder in glob_paths(self.spark, pattern):
                latest_folders.setdefault(folder.rpartition("/")[2], folder)
        return only(self._load(list(latest_folders.values())))


def _bucket_matches_any_hash(bucket_folder: str, hashes: Collection[int]) -> bool:
    """Check whether any hash maps to the given bucket folder, e.g. '.../bucket=3of200'."""
    bucket_id, num_buckets = map(int, bucket_folder.rpartition("=")[2].split("of"))
    return any(hash_value % num_buckets == bucket_id for hash_value in hashes)
