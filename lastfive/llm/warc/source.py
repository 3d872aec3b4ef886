"""The "warc" Spark data source.

Each row is one record. `block` is its content, `payload` is the content without HTTP headers, and
`file` is the source path. All other columns map to headers: `record_type` to WARC-Type,
`content_type` and `content_length` to Content-Type and Content-Length, and the rest to a
WARC-prefixed name, e.g. `target_uri` to WARC-Target-URI. Header columns are strings or longs;
missing headers and invalid longs are read as null.
"""

import io
import operator
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lastfive.llm.warc.records import (
    Headers,
    compress_record,
    extract_http_body,
    scan_records,
)
from lastfive.sources.files import qualify_path

RECORD_SCHEMA = (
    "record_type string, record_id string, date string, target_uri string, refers_to string,"
    " payload_digest string, content_type string, content_length long, payload binary, file string"
)
SUFFIXES = (".warc", ".warc.gz", ".wet", ".wet.gz")
FILE_BYTES = 128 << 20

_NON_HEADER_COLUMNS = ("block", "payload", "file")
_ACRONYMS = ("id", "ip", "uri")
_BATCH_BYTES = 4 << 20
_ROW_OVERHEAD_BYTES = 512
_BUFFER_BYTES = 1 << 20
_COMPRESSION_LEVEL = 3
_LONG = re.compile(r"-?[0-9]{1,19}")
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
    datasource.In: lambda value, allowed: value in allowed
    or (None if None in allowed else False),
}


def read_warc(
    spark: SparkSession,
    path: str,
    predicate: Column | None = None,
    schema: str = RECORD_SCHEMA,
) -> DataFrame:
    """Read the records matching `predicate` from a WARC file, or recursively from a folder.

    Header filters are evaluated before a record's block is read. Blocks are decoded only for
    matching records, and only if the schema includes `payload` or `block`. A folder without
    archives returns no rows; a missing path or corrupt file raises an error. Enables filter
    pushdown for Python data sources on the session.
    """
    _register(spark)
    records = (
        spark.read.format(WarcSource.name())
        .schema(schema)
        .options(pushdown=True, minPartitions=spark.sparkContext.defaultParallelism)
        .load(qualify_path(spark, path))
    )
    # Spark reuses the filters last pushed down to a Python source on later uses of its DataFrame.
    # This always-true, non-deterministic filter blocks pushdown of anything but `predicate`.
    pushdown_barrier = F.spark_partition_id() >= 0
    return (records if predicate is None else records.where(predicate)).where(
        pushdown_barrier
    )


def write_warc(records: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> None:
    """Append rows with `block` and header columns to a folder as compressed WARC files.

    Files are committed only after every task succeeds, so task retries do not create duplicates.
    """
    spark = records.sparkSession
    _register(spark)
    writer = records.write.format(WarcSource.name()).option("fileBytes", file_bytes)
    writer.mode("append").save(qualify_path(spark, folder))


class WarcSource(datasource.DataSource):
    """Data source for WARC files. Use it through `read_warc` and `write_warc`."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD_SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        pushdown = self.options.get("pushdown") == "true"
        min_partitions = int(self.options.get("minPartitions", 1))
        return WarcReader(self.options["path"], schema, pushdown, min_partitions)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("WARC folders can only be appended to")
        if missing_columns := {"record_type", "record_id", "date", "block"} - set(
            schema.names
        ):
            raise ValueError(f"WARC records need the columns {sorted(missing_columns)}")
        return WarcWriter(
            self.options["path"], int(self.options.get("fileBytes", FILE_BYTES))
        )


class WarcReader(datasource.DataSourceReader):
    """Bin-packs whole files into partitions and filters on headers before reading blocks."""

    def __init__(
        self, path: str, schema: StructType, pushdown: bool, min_partitions: int
    ) -> None:
        self._path = path
        self._pushdown = pushdown
        self._min_partitions = min_partitions
        self._schema = to_arrow_schema(schema)
        self._getters = {
            field.name: _make_header_getter(field)
            for field in schema
            if field.name not in _NON_HEADER_COLUMNS
        }
        self._conditions: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterator[datasource.Filter]:
        for condition in filters:
            base_filter = (
                condition.child if isinstance(condition, datasource.Not) else condition
            )
            is_supported = isinstance(
                base_filter, (*_COMPARISONS, datasource.IsNull, datasource.IsNotNull)
            )
            if (
                self._pushdown
                and is_supported
                and ".".join(base_filter.attribute) in self._getters
            ):
                self._conditions.append(condition)
            else:
                yield condition

    def partitions(self) -> list[datasource.InputPartition]:
        file_system, root = _open(self._path)
        files = [file_system.get_file_info(root)]
        if files[0].type != FileType.File:
            entries = file_system.get_file_info(FileSelector(root, recursive=True))
            files = [
                info
                for info in entries
                if info.is_file and info.base_name.endswith(SUFFIXES)
            ]
        target_bytes = min(
            FILE_BYTES, sum(info.size for info in files) / self._min_partitions
        )
        file_groups, group_bytes = [[]], 0
        for file in sorted(files, key=lambda info: (-info.size, info.path)):
            if file_groups[-1] and group_bytes + file.size > target_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(file.path)
            group_bytes += file.size
        return [datasource.InputPartition(paths) for paths in file_groups]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in self._rows(partition.value):
            rows.append(row)
            batch_bytes += _ROW_OVERHEAD_BYTES + len(row.get("block", b""))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _rows(self, paths: list[str]) -> Iterator[dict]:
        file_system, _ = _open(self._path)
        needs_block = {"block", "payload"} & set(self._schema.names)
        for path in paths:
            with io.BufferedReader(
                file_system.open_input_file(path), _BUFFER_BYTES
            ) as file:
                for headers, read_block in scan_records(file):
                    row = {
                        name: getter(headers) for name, getter in self._getters.items()
                    }
                    if not all(
                        _evaluate_filter(condition, row)
                        for condition in self._conditions
                    ):
                        continue
                    if needs_block:
                        is_http = headers.get("content-type", "").startswith(
                            "application/http"
                        )
                        row["block"] = read_block()
                        row["payload"] = (
                            extract_http_body(row["block"]) if is_http else row["block"]
                        )
                    yield row | {"file": path}


@dataclass
class WrittenFiles(datasource.WriterCommitMessage):
    """Commit message listing the filename stems written by one task."""

    stems: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Streams records to hidden staging files, which roll over by size and are renamed on commit."""

    def __init__(self, folder: str, file_bytes: int) -> None:
        self._folder = folder
        self._file_bytes = file_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        file_system, root = _open(self._folder)
        file_system.create_dir(root)
        stems, file = [], None
        with ExitStack() as open_files:
            for record in _compress_records(iterator):
                if file is None or file.tell() >= self._file_bytes:
                    open_files.close()
                    stems.append(uuid.uuid4().hex)
                    path = f"{root}/.{stems[-1]}.open"
                    stream = file_system.open_output_stream(
                        path, buffer_size=_BUFFER_BYTES
                    )
                    file = open_files.enter_context(stream)
                file.write(record)
        return WrittenFiles(stems)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        file_system, root = _open(self._folder)
        file_system.create_dir(root)
        for stem in _collect_file_stems(messages):
            file_system.move(f"{root}/.{stem}.open", f"{root}/{stem}.warc.gz")

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        file_system, root = _open(self._folder)
        for stem in _collect_file_stems(messages):
            file_system.delete_file(f"{root}/.{stem}.open")


def _register(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def _open(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style location to an Arrow file system and path."""
    if location.startswith("/"):
        location = f"file:{location}"
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", location), safe=":/@"))


def _header_name(column: str) -> str:
    if column == "record_type":
        return "WARC-Type"
    words = [
        word.upper() if word in _ACRONYMS else word.title()
        for word in column.split("_")
    ]
    return "-".join(words if words[0] == "Content" else ["WARC", *words])


def _make_header_getter(field: StructField) -> Callable[[Headers], str | int | None]:
    name = _header_name(field.name).lower()
    if isinstance(field.dataType, StringType):
        return operator.methodcaller("get", name)
    if not isinstance(field.dataType, LongType):
        raise TypeError(f"The header column {field.name} must be a string or a long")

    def parse_long(headers: Headers) -> int | None:
        value = headers.get(name, "")
        return (
            int(value)
            if _LONG.fullmatch(value) and -(2**63) <= int(value) < 2**63
            else None
        )

    return parse_long


def _evaluate_filter(condition: datasource.Filter, row: dict) -> bool | None:
    """Evaluate a filter against a row using SQL's three-valued logic."""
    if isinstance(condition, datasource.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, (datasource.IsNull, datasource.IsNotNull)):
        return (value is None) == isinstance(condition, datasource.IsNull)
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )


def _compress_records(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    excluded_columns = (*_NON_HEADER_COLUMNS, "content_length")
    for batch in batches:
        columns = [name for name in batch.schema.names if name not in excluded_columns]
        header_names = [*map(_header_name, columns)]
        for block, *values in zip(
            batch["block"], *(batch[name].to_pylist() for name in columns)
        ):
            headers = dict(zip(header_names, values))
            yield compress_record(headers, block.as_py() or b"", _COMPRESSION_LEVEL)


def _collect_file_stems(messages: list[WrittenFiles | None]) -> list[str]:
    return [stem for message in messages if message for stem in message.stems]
