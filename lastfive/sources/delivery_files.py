"""Convert between a directory of text files and a table of (file_name, line_no, line_text)."""

import re
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastfive.sources.files import escape_glob, make_folder, list_names
from lastfive.workspace import register_module_by_value, store

register_module_by_value(__name__)

_BLOCK_KEY = ["file_path", "block_start"]
# Path-unsafe characters in output file names are percent-encoded. Names that would be empty or
# hidden from Spark are prefixed with a tilde.
_NEEDS_ESCAPE = re.compile(r"[/:%\x00]")
_NEEDS_TILDE = re.compile(r"^(?=[._~]|\Z)")


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read '*.csv' files, or directories of them, as a delivery with 1-based line numbers.

    Large files stay split across tasks. Row IDs are consecutive within a file block, so only the
    block sizes need a shuffle. The extra `file_path` column distinguishes files with the same
    name.
    """
    text_df = spark.read.text(
        [*map(escape_glob, paths)], lineSep="\n", pathGlobFilter="*.csv"
    )
    lines = store(
        text_df.select(
            "_metadata.file_path",
            "_metadata.file_size",
            _percent_decode(F.col("_metadata.file_name")).alias("file_name"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("row_id"),
            "value",
        )
    )
    file_window = Window.partitionBy("file_path")
    line_offset = F.sum("lines").over(file_window.orderBy("block_start")) - F.col(
        "last_id"
    )
    # The text reader strips the byte-order mark (BOM), so detect it from the missing bytes.
    has_bom = F.sum("bytes").over(file_window) < F.col("file_size")
    blocks = (
        lines.groupBy(*_BLOCK_KEY, "file_size")
        .agg(
            F.count("*").alias("lines"),
            F.max("row_id").alias("last_id"),
            F.sum(F.octet_length("value") + 1).alias("bytes"),
        )
        .select(*_BLOCK_KEY, line_offset.alias("shift"), has_bom.alias("had_mark"))
    )
    line_no = F.col("row_id") + F.col("shift")
    bom = F.when(F.col("had_mark") & (line_no == 1), "\N{BYTE ORDER MARK}")
    line_text = F.concat_ws("", bom, F.regexp_replace("value", r"\r\z", ""))
    return lines.join(blocks, _BLOCK_KEY).select(
        "file_name", line_no.alias("line_no"), line_text.alias("line_text"), "file_path"
    )


def write_files(lines: DataFrame, folder: str) -> int:
    """Write a delivery as files in a new directory and return the number of '.csv' files.

    File names are preserved unless they are unsafe; see `decode_file_name`. Spark's writers
    generate their own names, so tasks stream the lines out through Arrow. Each file is renamed
    into place only once it is complete, so task retries are idempotent.
    """
    if list_names(lines.sparkSession, folder):
        raise FileExistsError(f"{folder} is not empty")
    output_dir = make_folder(lines.sparkSession, folder)
    written_files = (
        lines.repartition("file_name")
        .sortWithinPartitions("file_name", "line_no")
        .select(
            "file_name", "line_no", F.concat("line_text", F.lit("\r\n")).alias("line")
        )
        .mapInArrow(partial(_write_partition, output_dir), "file_name string")
    )
    return written_files.agg(F.count_if(F.col("file_name").endswith(".csv"))).first()[0]


def decode_file_name(file_name: str) -> Column:
    """Decode a file name written by `write_files` to its original name in the delivery."""
    return _percent_decode(F.regexp_replace(file_name, "^~", ""))


def _encode_file_name(name: str) -> str:
    return _NEEDS_TILDE.sub(
        "~", _NEEDS_ESCAPE.sub(lambda match: quote(match[0], safe=""), name)
    )


def _percent_decode(name: Column) -> Column:
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def _write_partition(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = FileSystem.from_uri(
        quote(folder.replace("s3a:", "s3:", 1), safe=":/@")
    )
    for name, chunks in groupby(_split_batches_by_file(batches), key=itemgetter(0)):
        temp_path = f"{root}/.{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path) as file:
            for index, (_, chunk) in enumerate(chunks):
                if index == 0 and chunk["line_no"][0].as_py() > 1:
                    # Leave a missing first line blank so the next line is not read as the header.
                    file.write(b"\r\n")
                lines = pa.ListArray.from_arrays([0, len(chunk)], chunk["line"])
                file.write(pc.binary_join(lines, "")[0].as_buffer())
        file_system.move(temp_path, f"{root}/{_encode_file_name(name)}")
        yield pa.record_batch({"file_name": [name]})


def _split_batches_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["file_name"])
        bounds = pairwise([0, *runs.run_ends.to_pylist()])
        for name, (start, end) in zip(runs.values.to_pylist(), bounds):
            yield name, batch.slice(start, end - start)
