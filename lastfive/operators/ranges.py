"""Explode integer ranges into rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastfive.operators.partitions import shuffle_partitions

CHUNK = "chunk"

_CHUNK_BITS = 10


def expand_ranges(
    df: DataFrame, key: str, output_col: str, first: Column, last: Column
) -> DataFrame:
    """Explode each row into one row per integer in [first, last]. Empty ranges produce no rows.

    Ranges are first split into chunks of 1,024 integers and repartitioned by `key` and `chunk`.
    This spreads long ranges across tasks, and grouping by both columns needs no further shuffle.
    """
    chunks = F.sequence(
        F.shiftright(first, _CHUNK_BITS), F.shiftright(last, _CHUNK_BITS)
    )
    start = F.shiftleft(CHUNK, _CHUNK_BITS)
    values = F.sequence(
        F.greatest(first, start), F.least(last, start + (2**_CHUNK_BITS - 1))
    )
    return (
        df.where(first <= last)
        .withColumn(CHUNK, F.explode(chunks))
        .repartition(shuffle_partitions(df), key, CHUNK)
        .withColumn(output_col, F.explode(values))
    )
