"""Top-N and ranking operators that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastfive.workspace import checkpoint

_BAND_BITS = 14


def top_n(df: DataFrame, order_by: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the top `limit` rows with a 1-based `place`, without sorting the full input."""
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group with a 1-based `place`.

    Spark also applies the limit before the shuffle, so each task emits at most `limit` rows per
    group, even for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= limit)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the greatest `order_by` values."""
    return top_n_per_group(df, keys, [F.desc(column) for column in order_by], 1).drop(
        "place"
    )


def score_distribution(
    df: DataFrame, score: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Count rows equal to (`ties`) and greater than (`above`) each integer score, per group.

    Equal scores are aggregated before the shuffle. The cumulative count then runs at two levels:
    within bands of 16,384 adjacent scores and across band totals. Keys and scores must not be null.
    """

    def sum_above(
        count_col: str, partition_cols: Sequence[str], order_col: str
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(F.desc(order_col))
        return F.sum(count_col).over(window) - F.col(count_col)

    scores = (
        df.groupBy(*keys, score)
        .agg(F.count("*").alias("ties"))
        .withColumn("band", F.shiftright(score, _BAND_BITS))
    )
    bands = (
        scores.groupBy(*keys, "band")
        .agg(F.sum("ties").alias("band_rows"))
        .select(*keys, "band", sum_above("band_rows", keys, "band").alias("above_band"))
    )
    above = F.col("above_band") + sum_above("ties", [*keys, "band"], score)
    return scores.join(bands, [*keys, "band"]).select(
        *keys, score, "ties", above.alias("above")
    )


def with_rank(
    df: DataFrame, score: str, output_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add each row's rank within its group by descending integer score, as in SQL `RANK()`."""
    df = checkpoint(df)
    ranks = score_distribution(df, score, keys).select(
        *keys, score, (F.col("above") + 1).alias(output_col)
    )
    return df.join(ranks, [*keys, score])
