"""Compare ordered scans with pure Python results, with and without group splitting."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from lastfive.operators.sequences import (
    MAX_GROUP_ROWS_SETTING,
    last_non_null,
    previous_non_null,
    running_max,
    running_min,
    running_sum,
    sequences,
)
from tests.comparing import assert_same_rows, collect_sorted_rows


@pytest.fixture(
    params=[1, 150, 10_000], ids=["all split", "longest split", "none split"]
)
def max_group_rows(request, set_conf):
    set_conf(MAX_GROUP_ROWS_SETTING, request.param)
    return request.param


def make_sparse_rows():
    """Generate rows with a skewed key, a null key and enough nulls to leave segments all-null."""
    rng = random.Random(1)
    return [
        (
            rng.choice([1, 1, 1, 1, 2, None]),
            position * 10**15,
            rng.choice(["a", None]),
            rng.randint(-9, 9) if rng.random() < 0.08 else None,
        )
        for position in range(-150, 150)
    ]


@pytest.mark.parametrize(
    ("backward", "within"), [(False, []), (True, []), (True, ["part"])]
)
def test_running_aggregates_match_python_reference(
    spark, max_group_rows, backward, within
):
    rows = make_sparse_rows()
    value_col = F.col("value")
    schema = "key int, position long, part string, value int"
    df = spark.createDataFrame(rows + rows[:40], schema)
    ordered = sequences(df, "key", ["position"], distinct=True)
    aggregates = {
        "latest": last_non_null(value_col),
        "previous": previous_non_null(value_col, default=99),
        "total": running_sum(value_col),
        "least": running_min(value_col, inclusive=False),
        "most": running_max(value_col),
    }

    expected, values_by_group = [], {}
    for row in reversed(rows) if backward else rows:
        key, _, part, value = row
        group = (key, part) if within else key
        preceding = values_by_group.get(group, [])
        values_by_group[group] = values = (
            preceding if value is None else [*preceding, value]
        )
        aggregated = [None, *values][-1], [99, *preceding][-1], sum(values)
        expected.append(
            (*row, *aggregated, min(preceding, default=None), max(values, default=None))
        )

    assert ordered.is_split == (max_group_rows < len(rows))
    assert_same_rows(
        collect_sorted_rows(
            ordered.scan(aggregates, within=within, backward=backward).rows
        ),
        expected,
    )


@pytest.mark.usefixtures("max_group_rows")
def test_numbers_runs_and_preserves_joined_columns(spark):
    letters = "".join(random.Random(2).choices("aaaaab", k=200))
    rows = [(key, *entry) for key in (1, 2) for entry in enumerate(letters)]
    df = spark.createDataFrame(rows, "key int, position int, letter string")
    numbered = (
        sequences(df, "key", ["position"])
        .join(spark.createDataFrame([(1, "one")], "key int, name string"), "inner")
        .number_runs("run", F.col("letter"))
    )
    run_ids = [
        run_id for run_id, (_, run) in enumerate(groupby(letters), 1) for _ in run
    ]
    assert collect_sorted_rows(numbered.rows.select("position", "run", "name")) == [
        (position, run_id, "one") for position, run_id in enumerate(run_ids)
    ]


@pytest.mark.usefixtures("split_groups")
def test_scan_handles_too_many_large_groups_to_collect(spark):
    df = spark.range(6_000).selectExpr("id div 3 AS key", "id % 3 AS position")
    numbered = sequences(df, "key", ["position"]).scan(
        {"number": running_sum(F.lit(1))}
    )
    assert collect_sorted_rows(numbered.rows) == [
        (i // 3, i % 3, i % 3 + 1) for i in range(6_000)
    ]


@pytest.mark.parametrize(
    "position", ["id", "0"], ids=["distinct rows", "copies of one row"]
)
def test_skewed_group_is_distributed_across_partitions(spark, set_conf, position):
    set_conf("spark.sql.shuffle.partitions", 32)
    range_df = spark.range(0, 120_000, numPartitions=32)
    df = range_df.selectExpr("7 AS key", f"{position} AS position")
    numbered_df = (
        sequences(df, "key", ["position"]).scan({"number": running_sum(F.lit(1))}).rows
    )
    partition_stats = (
        numbered_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("number"))
        .collect()
    )
    assert max(row_count for _, row_count, _ in partition_stats) < 120_000 / 5
    assert sum(total for _, _, total in partition_stats) == sum(range(120_001))
