"""Row filters that restrict an incremental update to the affected games."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastfive.sources.batch_tables import BatchTable, RowFilter
from lastfive.workspace import checkpoint

MAX_LISTED_VALUES = 2_000


def build_game_filter(
    df: DataFrame, max_literals: int = MAX_LISTED_VALUES
) -> RowFilter:
    """Build a filter that restricts any table with a `game_id` column to the games in `df`."""
    return build_value_filter(df, "game_id", max_literals)


def build_value_filter(
    df: DataFrame, column: str, max_literals: int = MAX_LISTED_VALUES
) -> RowFilter:
    """Build a filter matching the values of a non-null id or timestamp column in `df`.

    A live batch has few distinct values, which are used for bucket pruning and as an IN predicate
    pushed down to Parquet. With more than `max_literals` values, the filter falls back to a semi
    join and the values stay on the executors.
    """
    values = df.select(column).distinct()
    hashes = dict(
        values.select(F.col(column).cast("string"), F.hash(column)).take(
            max_literals + 1
        )
    )
    if len(hashes) > max_literals:
        values = checkpoint(values)
        return RowFilter(
            lambda table: table.join(values, column, "semi").select(*table.columns)
        )
    literals = ", ".join(
        f"CAST('{value}' AS {values.dtypes[0][1]})" for value in hashes
    )
    predicate = f"{column} IN ({literals})" if hashes else "false"
    return RowFilter(lambda table: table.where(predicate), set(hashes.values()))


def append_and_read_games(
    table: BatchTable, batch: int, plays: DataFrame
) -> tuple[DataFrame, RowFilter]:
    """Append a batch of plays and return its games' rows up to that batch, plus the game filter."""
    table.write(batch, plays)
    game_filter = build_game_filter(table.read_batch(batch))
    return table.read(batch, game_filter), game_filter
