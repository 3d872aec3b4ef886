"""Test ranks, ranges, components, neighbours and solvers against brute-force results."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lastfive.operators.components import connected_components
from lastfive.operators.fixed_point import solve_fixed_point
from lastfive.operators.neighbours import nearest_neighbours
from lastfive.operators.ranges import CHUNK, expand_ranges
from lastfive.operators.ranking import with_rank
from lastfive.operators.ridge import fit_ridge
from tests.comparing import assert_same_rows, collect_sorted_rows


def test_ranks_across_buckets_and_ties(spark):
    rng = random.Random(3)
    scores = [
        0,
        -1,
        16_383,
        16_384,
        -16_384,
        -16_385,
        2**62,
        -(2**62),
        *range(0, 90_000, 7_000),
    ]
    rows = [(rng.choice("ab"), rng.choice(scores)) for _ in range(200)]
    df = spark.createDataFrame(rows, "key string, score long")
    expected = [
        (key, score, 1 + sum(k == key and s > score for k, s in rows))
        for key, score in rows
    ]
    assert_same_rows(
        collect_sorted_rows(with_rank(df, "score", "rank", ["key"])), expected
    )


def test_expands_long_single_value_and_empty_ranges(spark):
    ranges = [(-3, 9_000), (5, 5), (7, 6)]
    df = spark.createDataFrame(ranges, "first long, last long")
    expanded = expand_ranges(df, "first", "number", F.col("first"), F.col("last")).drop(
        CHUNK
    )
    assert collect_sorted_rows(expanded) == [
        (a, b, n) for a, b in ranges for n in range(a, b + 1)
    ]


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(4).sample(range(1_000, 1_200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 450)),
        *[(-1, 2), (2, 3), (3, -1), (3, 2), (9, 9)],
    ]
    components = [chain, [500, *range(400, 450)], [-1, 2, 3]]
    actual = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert collect_sorted_rows(actual) == sorted(
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node != min(nodes)
    )


@pytest.mark.parametrize("count", [1, 3, 900])
def test_nearest_neighbours_are_exact_with_many_duplicate_points(spark, count):
    vectors = np.random.default_rng(5).normal(size=(count, 4)) * [4, 1, 1, 0]
    vectors[: count // 3] = vectors[0]
    points = spark.createDataFrame(
        enumerate(vectors.tolist()), "id long, vector array<double>"
    )

    expected = []
    for point_id, vector in enumerate(vectors):
        distances = np.linalg.norm(vectors - vector, axis=1)
        neighbours = [i for i in np.argsort(distances, kind="stable") if i != point_id][
            :5
        ]
        expected += [
            (point_id, rank, i, distances[i]) for rank, i in enumerate(neighbours, 1)
        ]
    assert_same_rows(
        collect_sorted_rows(nearest_neighbours(points, 5, cell_size=24)), expected
    )


def test_ridge_with_collinear_features(spark):
    rng = np.random.default_rng(6)
    design = rng.choice([-1.0, 0.0, 1.0], size=(40, 6))
    design[:, 5] = design[:, 4]
    weights = rng.uniform(1, 500, 40)
    targets = rng.normal(0, 30, 40)
    rows = [
        ([(feature, x) for feature, x in enumerate(inputs) if x], weight, target)
        for inputs, weight, target in zip(
            design.tolist(), weights.tolist(), targets.tolist()
        )
    ]
    schema = (
        "cells array<struct<feature: long, x: double>>, weight double, target double"
    )
    fitted = fit_ridge(spark.createDataFrame(rows, schema), penalty=2.0, tolerance=1e-6)

    weighted = design.T * weights
    expected = np.linalg.solve(weighted @ design + 2.0 * np.eye(6), weighted @ targets)
    assert [value for _, value in collect_sorted_rows(fitted)] == pytest.approx(
        expected, abs=1e-6
    )


def test_fixed_point_raises_after_max_iterations(spark):
    def diverge(df):
        return df.withColumns({"image": F.col("value") + 1, "error": F.lit(1.0)})

    with pytest.raises(RuntimeError, match="No convergence"):
        solve_fixed_point(
            spark.range(3).withColumn("value", F.lit(0.0)), diverge, 0.1, max_passes=3
        )


def test_fixed_point_raises_when_error_stalls_above_tolerance(spark):
    def stall(df):
        return df.withColumns({"image": F.col("value"), "error": F.lit(1.0)})

    with pytest.raises(RuntimeError, match="no closer"):
        solve_fixed_point(spark.range(3).withColumn("value", F.lit(0.0)), stall, 0.1)
