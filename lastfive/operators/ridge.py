"""Distributed sparse ridge regression with no limit on the number of features.

Spark ML keeps the coefficient vector in one process, which limits it to a few million features.
Here the coefficients are a table, fitted by a preconditioned conjugate gradient variant that needs
one set of inner products per iteration (Chronopoulos and Gear, 1989).

The table has one row per feature, holding its `coefficient`, `residual`, search `direction` and
`probe`, the Jacobi-preconditioned residual (`residual / diagonal`). The `*_image` columns hold
matrix-vector products with X'WX + penalty * I. X'WX is computed once and stored as an edge table.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastfive.operators.edges import (
    join_nodes,
    checkpoint_edges,
    salt_count,
    salt_edges,
)
from lastfive.operators.passes import IterationStore
from lastfive.workspace import scratch_tables, store


def fit_ridge(
    df: DataFrame, penalty: float, tolerance: float, max_passes: int = 1000
) -> DataFrame:
    """Minimise the sum of `weight * (target - prediction)^2` plus `penalty * coefficient^2`.

    Each row has a `weight`, a `target` and a short `cells` array of non-zero (feature, x) entries.
    Returns (feature, coefficient), with each coefficient within `tolerance` of the exact solution.
    Raises RuntimeError if the solver does not converge within `max_passes` iterations.
    """
    residual = F.col("residual")
    precond = F.col("probe")
    dot_aggs = [
        F.sum(residual**2),
        F.sum(precond * residual),
        F.sum(precond * F.col("probe_image")),
    ]
    state, gram = _normal_equations(df, penalty)
    zeros = dict.fromkeys(["coefficient", "direction", "direction_image"], F.lit(0.0))
    state = state.withColumns(zeros)

    # Every eigenvalue is at least `penalty`, so this threshold bounds the error by `tolerance`.
    residual_threshold = tolerance * penalty
    iteration_store = IterationStore()
    prev_gamma, prev_alpha = math.inf, 1.0
    for _ in range(max_passes):
        matvec_df = _with_matvec_product(state, gram, penalty)
        state, (squared_residual, gamma, delta) = iteration_store.store_and_measure(
            matvec_df, *dot_aggs
        )
        residual_norm = math.sqrt(squared_residual or 0.0)
        if residual_norm <= residual_threshold:
            return state.select("feature", "coefficient")

        beta = gamma / prev_gamma
        alpha = gamma / (delta - beta * gamma / prev_alpha)
        state = _conjugate_gradient_step(state, beta, alpha)
        prev_gamma = gamma
        prev_alpha = alpha
    raise RuntimeError(f"No convergence to {tolerance} in {max_passes} passes")


def _normal_equations(df: DataFrame, penalty: float) -> tuple[DataFrame, DataFrame]:
    """Return the initial state and the Gram matrix X'WX as (feature, other, entry) edges.

    The state holds each feature's diagonal, initial residual and salt count.
    """
    weighted_x = F.col("weight") * F.col("x")
    is_diagonal = F.col("feature") == F.col("other")
    with scratch_tables(df.sparkSession) as store_temp:
        entries = store_temp(
            df.selectExpr("*", "inline(cells)")
            .select("*", F.inline("cells").alias("other", "other_x"))
            .groupBy("feature", "other")
            .agg(
                F.sum(weighted_x * F.col("other_x")).cast("double").alias("entry"),
                F.sum(F.when(is_diagonal, weighted_x * F.col("target"))).alias(
                    "residual"
                ),
            )
        )
        diagonal = (F.sum(F.when(is_diagonal, F.col("entry"))) + penalty).alias(
            "diagonal"
        )
        residual = F.sum("residual").alias("residual")
        features = store(
            entries.groupBy("feature").agg(diagonal, residual, salt_count())
        )
        edges = salt_edges(
            entries.drop("residual"), "other", features.select("feature", "salts")
        )
        return features, checkpoint_edges(store_temp(edges), "other")


def _with_matvec_product(
    state: DataFrame, gram: DataFrame, penalty: float
) -> DataFrame:
    """Add `probe` and `probe_image`, carrying the state through the aggregation to avoid a join."""
    state = state.withColumn("probe", F.col("residual") / F.col("diagonal"))
    vector = state.selectExpr("feature AS other", "salts", "probe")
    products = join_nodes(gram, vector, "other").selectExpr(
        "feature", "entry * probe AS pull"
    )
    passthrough_aggs = [
        F.max(name).alias(name) for name in state.columns if name != "feature"
    ]
    return (
        state.withColumn("pull", F.col("probe") * penalty)
        .unionByName(products, allowMissingColumns=True)
        .groupBy("feature")
        .agg(*passthrough_aggs, F.sum("pull").alias("probe_image"))
    )


def _conjugate_gradient_step(state: DataFrame, beta: float, alpha: float) -> DataFrame:
    """Update the search direction using `beta`, then take a step of size `alpha` along it."""
    direction = F.col("probe") + F.col("direction") * beta
    direction_matvec = F.col("probe_image") + F.col("direction_image") * beta
    return state.select(
        "feature",
        "diagonal",
        "salts",
        (F.col("residual") - direction_matvec * alpha).alias("residual"),
        (F.col("coefficient") + direction * alpha).alias("coefficient"),
        direction.alias("direction"),
        direction_matvec.alias("direction_image"),
    )
