"""Native Spark expressions and join helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return text_or_empty(text).cast("binary")


def content_hash(data: Column) -> Column:
    """Return the first 128 bits of a value's SHA-256, for use as a compact shuffle key."""
    return F.unhex(F.substring(F.sha2(data, 256), 1, 32))


def salted_content_key(content_key: Column | str, id_col: str) -> Column:
    """Salt a content key with the row id so heavily duplicated content does not cause skew."""
    return F.concat(content_key, utf8(F.col(id_col).cast("string")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it per array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def join_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join a (key, value) lookup with unique keys, adding the value or null as `output_col`.

    Pass a materialized `lookup_df` so Spark knows its size, broadcasts it only if it is small, and
    can otherwise split skewed keys in `df`. Columns needed only for the join key are not shuffled.
    """
    key_col = unique_column_name(df, "found_key")
    value_col = unique_column_name(df, "found_value")
    joined_df = df.withColumn(key_col, join_key).join(
        lookup_df.toDF(key_col, value_col), key_col, "left"
    )
    return joined_df.withColumn(output_col, F.col(value_col)).drop(key_col, value_col)


def select_rows_by_key(
    df: DataFrame, join_key: Column, keys_df: DataFrame
) -> DataFrame:
    """Inner join on the first column of `keys_df`, add its other columns and keep one row per key."""
    key_col = unique_column_name(df, "chosen_key")
    joined_df = df.withColumn(key_col, join_key).join(
        keys_df.toDF(key_col, *keys_df.columns[1:]), key_col
    )
    return joined_df.dropDuplicates([key_col]).drop(key_col)
