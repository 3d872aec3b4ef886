"""Validate raw deliveries of CSV lines. Bad lines and files are quarantined and never fail a run.

A delivery is a table of (file_name, line_no, line_text); `delivery_files` reads one from a
directory. It also has a `file_path` column if file names may not be unique.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastfive.functions.common import any_of
from lastfive.functions.csv_lines import split_fields
from lastfive.operators.ranking import last_per_key
from lastfive.sources.batch_tables import BatchTable
from lastfive.sources.schemas import PLAY_COLUMNS, PLAY_KEY, TABLES

LINEAGE_COLUMNS = ("file_name", "line_no")

_PLAYS = "plays"
_QUARANTINE = "quarantine"
_HEADERS = "headers"
_COLUMNS = {
    **TABLES["play_file_lines"],
    "reason": "string",
    **PLAY_COLUMNS,
    "part": "string",
}


def validate_lines(lines: DataFrame) -> DataFrame:
    """Validate the header and every non-empty line of the '*.csv' files.

    Adds the 16 typed play columns and a `reason`: null if valid, otherwise the first failed check.

    * 'header': line 1 is missing, malformed or does not start with the play columns in order.
    * 'shape': the quoting is malformed, or the field count differs from the header's.
    * 'number': an integer field is not a valid integer, or overflows its type.
    * 'key': game_id or eventnum is empty.
    """
    text = F.col("line_text")
    fields = F.col("fields")
    is_header = F.col("line_no") == 1
    parsed_df = lines.where(
        F.col("file_name").endswith(".csv")
        & (is_header | ((F.col("line_no") > 1) & (text != "")))
    ).withColumn("fields", split_fields(text))

    header_names = F.transform(F.slice(fields, 1, len(PLAY_COLUMNS)), F.lower)
    field_count = F.when(header_names == F.lit(list(PLAY_COLUMNS)), F.size(fields))
    join_key = "file_path" if "file_path" in lines.columns else "file_name"
    headers = parsed_df.where(is_header).select(join_key, field_count.alias("width"))

    field_exprs = [
        f"nullif(get(fields, {index}), '') AS {name}"
        for index, name in enumerate(PLAY_COLUMNS)
    ]
    integer_casts = {
        name: F.col(name).try_cast(data_type)
        for name, data_type in PLAY_COLUMNS.items()
        if data_type != "string"
    }
    # Casting rejects misplaced signs and overflow, but would accept whitespace padding.
    cast_failures = (
        F.col(name).isNotNull() & value.isNull()
        for name, value in integer_casts.items()
    )
    has_invalid_integer = F.concat_ws("", *integer_casts).rlike("[^0-9+-]") | any_of(
        cast_failures
    )
    reason = (
        F.when(F.col("width").isNull(), "header")
        .when(is_header, None)
        .when(~F.array_size(fields).eqNullSafe(F.col("width")), "shape")
        .when(has_invalid_integer, "number")
        .when(any_of(F.col(name).isNull() for name in PLAY_KEY), "key")
    )
    return (
        parsed_df.join(headers, join_key, "left")
        .selectExpr("*", *field_exprs)
        .withColumns({"reason": reason, **integer_casts})
        .drop("fields", "width")
    )


def keep_latest_plays(valid_plays: DataFrame) -> DataFrame:
    """Return the latest record for each play, ordered by file name and then line number."""
    return last_per_key(valid_plays, PLAY_KEY, LINEAGE_COLUMNS).drop(*LINEAGE_COLUMNS)


class DeliveryTables:
    """The typed play table and the quarantine table that deliveries are loaded into.

    Both are partitions of a single write, so lines are parsed once and each load is atomic across
    the two tables.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._stored = BatchTable(spark, path, _COLUMNS, partition_by=["part"])

    def load(self, batch: int, lines: DataFrame) -> None:
        """Validate and write a delivery of complete files, unless already committed as `batch`."""
        partition = (
            F.when(F.col("line_no") == 1, _HEADERS)
            .when(F.col("reason").isNull(), _PLAYS)
            .otherwise(_QUARANTINE)
        )
        rejected_text = F.when(F.col("reason").isNotNull(), F.col("line_text"))
        validated_df = validate_lines(lines).withColumns(
            {"part": partition, "line_text": rejected_text}
        )
        self._stored.write(batch, validated_df)

    def plays(self) -> DataFrame:
        """Return the valid lines as typed plays, with their source file and line number."""
        return (
            self._stored.read()
            .where(F.col("part") == _PLAYS)
            .select(*LINEAGE_COLUMNS, *PLAY_COLUMNS)
        )

    def quarantine(self) -> DataFrame:
        """Return the raw rejected lines with their rejection reasons."""
        rejected_df = self._stored.read().where(F.col("part") == _QUARANTINE)
        return rejected_df.select(*LINEAGE_COLUMNS, "reason", "line_text")

    def file_summary(self) -> DataFrame:
        """Return each file's header validity, accepted and rejected line counts, and game count."""
        partition = F.col("part")
        return (
            self._stored.read()
            .groupBy("file_name")
            .agg(
                F.bool_or((partition == _HEADERS) & F.col("reason").isNull()).alias(
                    "header_ok"
                ),
                F.count_if(partition == _PLAYS).alias("accepted_lines"),
                F.count_if(partition == _QUARANTINE).alias("refused_lines"),
                F.count_distinct(F.when(partition == _PLAYS, F.col("game_id"))).alias(
                    "game_count"
                ),
            )
        )
