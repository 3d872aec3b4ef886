"""Read and write plays and scores as trusted CSV. For possibly malformed files, see `delivery`."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lastfive.functions.parsing import clock_text, margin_text
from lastfive.sources.files import escape_glob, glob_paths, list_names, qualify_path
from lastfive.sources.schemas import PLAY_COLUMNS, to_ddl

SCORE_COLUMNS = {
    "player_id": "bigint",
    "player_name": "string",
    "season_type": "string",
    "total_ewpa": "double",
    "adjusted_ewpa": "double",
}

# Matches the output of Spark's CSV writer and its commit protocols.
_EXPORTED_FILE = re.compile(r"\.?(part-\d+-.+\.csv|_SUCCESS|_temporary)(\.crc)?")

# Escape embedded quotes by doubling them, and preserve leading and trailing whitespace.
_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Only unquoted empty fields map to this sentinel, so a quoted empty value stays an empty string.
_NULL_MARKER = "\x00null\x00"
_TEXT_COLUMNS = [
    name for name, data_type in PLAY_COLUMNS.items() if data_type == "string"
]

_ZERO_FRACTION = r"^[+-]?[0-9]+\.0*\z"


def read_plays_csv(
    spark: SparkSession,
    path: str,
    *,
    pattern: str = "*.csv",
    infer_types: bool = False,
    multi_line: bool = False,
    backslash_escapes: bool = False,
) -> DataFrame:
    """Read the 16 play columns from CSV files with headers.

    A path ending in '.csv' is read as a single file. Any other path is treated as a directory,
    and the files matching `pattern` are read non-recursively into one DataFrame.

    * `infer_types` lets Spark infer the types of numeric columns, which takes an extra pass.
    * `multi_line` allows line breaks in quoted values, but makes files non-splittable.
    * `backslash_escapes` expects embedded quotes to be backslash-escaped instead of doubled.

    Raises FileNotFoundError if no file matches and ValueError if a column is missing. A mismatched
    header, or a record with too few or too many fields, fails the scan.
    """
    qualified_path = qualify_path(spark, path)
    is_file = path.endswith(".csv")
    input_glob = escape_glob(qualified_path)
    if glob_paths(spark, f"{input_glob}/*=*"):
        # Avoid partition discovery, which would make Spark read only the key=value subdirectories.
        input_glob = f"{input_glob}/{pattern}"
    reader = spark.read.options(**_DIALECT).options(
        pathGlobFilter=pattern,
        header=True,
        enforceSchema=False,
        inferSchema=infer_types,
        multiLine=multi_line,
        escape=_escape_char(backslash_escapes),
        nullValue=_NULL_MARKER,
        mode="FAILFAST",
        # With column pruning, the parser would not detect records with missing fields.
        columnPruning=False,
    )
    try:
        raw_df = reader.csv(input_glob)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise FileNotFoundError(f"No CSV file at {path}") from None
        raise
    if infer_types:
        raw_df = reader.schema(
            StructType([*map(_preserve_string_type, raw_df.schema)])
        ).csv(input_glob)
    # The glob can also match a subdirectory, which pulls in files nested one level too deep.
    # Spark evaluates the filter for every row, so add it only if such files exist.
    expected_depth = _path_depth(qualified_path) + (not is_file)
    if any(_path_depth(file) != expected_depth for file in raw_df.inputFiles()):
        raw_df = raw_df.where(
            F.regexp_count("_metadata.file_path", F.lit("[^/]+")) == expected_depth
        )
    return conform_plays(raw_df)


@contextmanager
def plain_scan_errors() -> Iterator[None]:
    """Re-raise header and record errors from an action on `read_plays_csv` as ValueError."""
    try:
        yield
    except Py4JJavaError as error:
        if header_match := re.search(
            r"CSV header.*?CSV file: \S+", str(error), re.DOTALL
        ):
            raise ValueError(
                f"The files' headers disagree. {header_match[0]}"
            ) from None
        if record_match := re.search(r"Malformed CSV record: .{0,200}", str(error)):
            raise ValueError(
                f"{record_match[0]} (do values span lines, or use backslashes?)"
            ) from None
        raise


def conform_plays(raw_df: DataFrame) -> DataFrame:
    """Select the 16 play columns case-insensitively and cast them to their declared types."""
    source_columns = {
        name.lower(): (name, data_type) for name, data_type in raw_df.dtypes
    }
    missing = [name for name in PLAY_COLUMNS if name not in source_columns]
    if missing:
        raise ValueError(f"Missing play columns: {', '.join(missing)}")
    return raw_df.select(
        *(
            _conform_column(name, *source_columns[name]).alias(name)
            for name in PLAY_COLUMNS
        )
    )


def write_plays_csv(
    plays: DataFrame, folder: str, *, backslash_escapes: bool = False
) -> bool:
    """Export plays to a new directory, one CSV file per partition, with uppercase headers.

    Returns whether any value contains a line break, in which case readers need `multi_line`.
    """
    row_text = F.concat_ws(
        "", *(name for name, data_type in plays.dtypes if data_type == "string")
    )
    observation = Observation()
    is_multiline = row_text.contains("\n") | row_text.contains("\r")
    observed_df = plays.observe(observation, F.count_if(is_multiline).alias("rows"))
    output_df = observed_df.toDF(*(name.upper() for name in plays.columns))
    output_df.write.options(**_DIALECT).csv(
        folder, header=True, escape=_escape_char(backslash_escapes)
    )
    return bool(observation.get.get("rows"))


def write_scores_csv(scores: DataFrame, folder: str) -> None:
    """Export phase scores as headerless CSV files, overwriting the previous export.

    Raises FileExistsError before writing if the directory contains anything but export files.
    """
    for name in list_names(scores.sparkSession, folder):
        if not _EXPORTED_FILE.fullmatch(name):
            raise FileExistsError(f"{folder} is not an export, as it holds {name}")
    scores.select(*SCORE_COLUMNS).write.options(**_DIALECT).csv(
        folder, mode="overwrite"
    )


def read_scores_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read scores exported by `write_scores_csv`."""
    reader = spark.read.schema(to_ddl(SCORE_COLUMNS)).options(**_DIALECT)
    return reader.csv(folder, multiLine=True, nullValue=_NULL_MARKER)


def _path_depth(path: str) -> int:
    return len([segment for segment in path.split("/") if segment])


def _escape_char(backslash_escapes: bool) -> str:
    return "\\" if backslash_escapes else '"'


def _preserve_string_type(field: StructField) -> StructField:
    """Keep text columns as strings; inferring clocks as times or margins as doubles alters them."""
    return (
        StructField(field.name, StringType())
        if field.name.lower() in _TEXT_COLUMNS
        else field
    )


def _conform_column(name: str, raw_name: str, raw_type: str) -> Column:
    column = F.col(raw_name)
    target_type = PLAY_COLUMNS[name]
    if raw_type == target_type:
        return column
    if name == "pctimestring":
        return clock_text(column, raw_type)
    if name == "scoremargin":
        return margin_text(column, raw_type)
    text = column.cast("string")
    if target_type == "string":
        return text
    # DataFrame libraries write integer columns containing nulls as '12.0' or '1.610612737E9'.
    decimal_value = text.try_cast("decimal(38, 18)")
    integer_value = F.when(
        decimal_value == F.floor(decimal_value), decimal_value.try_cast(target_type)
    )
    # Each failed cast costs an exception, so never cast text with a decimal point to an integer.
    integer_text = F.when(~text.contains("."), text).when(
        text.rlike(_ZERO_FRACTION), F.substring_index(text, ".", 1)
    )
    return F.coalesce(integer_text.try_cast(target_type), integer_value)
