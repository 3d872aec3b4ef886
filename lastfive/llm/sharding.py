"""Assign rows to shards with jump consistent hashing (Lamping and Veach, 2014).

A key's shard depends only on the key and the number of shards, so no lookup table is needed.
Adding a shard moves only a proportional share of the keys, all of them to the new shard. The
implementation uses only native Spark expressions.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastfive.llm.columns import let, join_lookup, unique_column_name
from lastfive.workspace import store

# The multiplier of the algorithm's 64-bit linear congruential generator.
_MULTIPLIER = 2862933555777941757
_LOW_32_MASK = 2**32 - 1
# `monotonically_increasing_id` stores the row number within a partition in its low 33 bits.
_ROW_BITS = 33


def jump_hash(key: Column, num_shards: int) -> Column:
    """Map a 64-bit key to a shard from 0 to `num_shards - 1`, matching the published algorithm.

    A key takes about ln(num_shards) jumps, and at most `num_shards`. SQL cannot exit a loop early,
    so two nested loops cover the worst case while letting a converged key skip the inner loop.
    """
    if not 0 < num_shards < 2**31:
        raise ValueError("The number of shards must be from 1 to 2**31 - 1")
    iterations = F.sequence(F.lit(0), F.lit(math.isqrt(num_shards)))

    def make_state(rng_state: Column, shard: Column, target: Column) -> Column:
        return F.struct(
            rng_state.alias("random"), shard.alias("shard"), target.alias("target")
        )

    def jump(state: Column) -> Column:
        def advance_state(rng_state: Column) -> Column:
            jump_factor = F.lit(2.0**31) / (F.shiftrightunsigned(rng_state, 33) + 1)
            return make_state(
                rng_state, state.target, F.floor((state.target + 1) * jump_factor)
            )

        return let(_next_random(state.random), advance_state)

    def iterate(initial_state: Column, step: Callable[[Column], Column]) -> Column:
        return F.aggregate(
            iterations,
            initial_state,
            lambda acc, _: F.when(acc.target < num_shards, step(acc)).otherwise(acc),
        )

    zero = F.lit(0).cast("long")
    initial_state = make_state(key.cast("long"), zero, zero)
    return iterate(initial_state, lambda state: iterate(state, jump)).shard.cast("int")


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Return the shard for a key of any type. Null is treated as a regular key."""
    return jump_hash(F.xxhash64(key), num_shards)


def assign_shards(
    df: DataFrame, key: str, num_shards: int, then_by: Sequence[str] = ()
) -> DataFrame:
    """Add `shard` and `slot`, a contiguous zero-based row index within the shard.

    Slots are ordered by the key and then by `then_by`; tied or duplicate rows get adjacent slots.
    To avoid sending a whole shard or key to one task, rows are range-partitioned, sorted, numbered
    within each partition, and offset by the row counts of the preceding partitions. Empty input
    returns an empty DataFrame.
    """
    row_id_col = unique_column_name(df, "place")
    offset_col = unique_column_name(df, "shift")
    sort_cols = ["shard", key, *then_by, row_id_col]
    sorted_df = store(
        df.withColumns(
            {
                "shard": shard_for_key(key, num_shards),
                row_id_col: F.monotonically_increasing_id(),
            }
        )
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn(row_id_col, F.monotonically_increasing_id())
    )
    shard_partition = F.struct(
        "shard", F.shiftright(row_id_col, _ROW_BITS).alias("range")
    )
    cumulative_window = Window.partitionBy("piece.shard").orderBy("last")
    offsets_df = store(
        sorted_df.groupBy(shard_partition.alias("piece"))
        .agg(F.count("*").alias("rows"), F.max(row_id_col).alias("last"))
        .select(
            "piece",
            (F.sum("rows").over(cumulative_window) - 1 - F.col("last")).alias("shift"),
        )
    )
    joined_df = join_lookup(sorted_df, shard_partition, offsets_df, offset_col)
    return joined_df.withColumn("slot", F.col(row_id_col) + F.col(offset_col)).drop(
        row_id_col, offset_col
    )


def find_reassigned_rows(
    df: DataFrame, key: str, num_shards: int, new_num_shards: int
) -> DataFrame:
    """Return the rows that move when the shard count changes, with `shard` and `new_shard`."""
    shard_cols = {
        "shard": shard_for_key(key, num_shards),
        "new_shard": shard_for_key(key, new_num_shards),
    }
    return df.withColumns(shard_cols).where(F.col("shard") != F.col("new_shard"))


def write_shards(df: DataFrame, key: str, num_shards: int, output_dir: str) -> None:
    """Write a new Parquet table partitioned by shard. Large shards are split into several files."""
    sharded_df = df.withColumn("shard", shard_for_key(key, num_shards))
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)


def _next_random(rng_state: Column) -> Column:
    """Compute `rng_state * _MULTIPLIER + 1` modulo 2**64.

    The arithmetic uses 32-bit halves to avoid overflow errors in ANSI mode.
    """
    factor_high, factor_low = divmod(_MULTIPLIER + 2**31, 2**32)
    factor_low -= 2**31
    high = F.shiftrightunsigned(rng_state, 32)
    low = rng_state.bitwiseAND(_LOW_32_MASK)
    result_low = low * factor_low + 1
    result_high = (
        F.shiftright(result_low, 32)
        + (high * factor_low).bitwiseAND(_LOW_32_MASK)
        + (low * factor_high).bitwiseAND(_LOW_32_MASK)
    )
    return F.shiftleft(result_high, 32).bitwiseOR(result_low.bitwiseAND(_LOW_32_MASK))
