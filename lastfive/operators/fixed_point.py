"""Solve `value = step(value)` for a table with one value per row.

Plain fixed-point iteration takes about 60 iterations on a graph of loosely connected clusters.
Anderson acceleration (Walker and Ni, 2011) takes about a third as many: each iterate is the linear
combination of recent results that minimises the residual. The history is kept in the table, and
only a few inner products per iteration are sent to the driver.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastfive.operators.passes import IterationStore

_HISTORY_SIZE = 8
# Reject an accelerated step if the squared residual grows by more than this factor.
_TOLERATED_GROWTH = 4.0
# Limit of double precision, as a fraction of the initial squared residual.
_PRECISION_FLOOR = 1e-26


def solve_fixed_point(
    initial_df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_passes: int = 300,
) -> DataFrame:
    """Iterate from the initial `value` column until every row's `error` is within `tolerance`.

    `step` must return its input rows with the next value in `image` and an error bound for the
    current value in `error`. Raises RuntimeError if `max_passes` or the floating-point precision
    limit is reached before convergence.
    """
    empty_history = F.array().cast("array<double>")
    residual = F.col("image") - F.col("value")
    history_updates = {
        "_images": F.slice(
            F.array_prepend("_images", F.col("image")), 1, _HISTORY_SIZE
        ),
        "_residuals": F.slice(
            F.array_prepend("_residuals", residual), 1, _HISTORY_SIZE
        ),
    }
    dot_aggs = [
        F.sum(residual * F.get("_residuals", lag)) for lag in range(_HISTORY_SIZE)
    ]

    iteration_store = IterationStore()
    current = accepted = initial_df.withColumns(
        {"_images": empty_history, "_residuals": empty_history}
    )
    gram, noise_floor = np.zeros((0, 0)), 0.0
    for _ in range(max_passes):
        updated = step(current).withColumns(history_updates)
        result, (error, *dot_products) = iteration_store.store_and_measure(
            updated, F.max("error"), *dot_aggs
        )
        squared_residual = dot_products[0]
        if error is None or error <= tolerance:
            return result.select(*initial_df.columns)
        if squared_residual <= noise_floor:
            raise RuntimeError(
                f"No convergence to {tolerance}: doubles get no closer than {error}"
            )
        noise_floor = noise_floor or squared_residual * _PRECISION_FLOOR

        was_accelerated = len(gram) > 1
        if not was_accelerated or squared_residual <= _TOLERATED_GROWTH * gram[0, 0]:
            accepted = result
            gram = _update_gram_matrix(gram, dot_products)
        else:
            # Reset the history to take an unaccelerated step from the last accepted iterate.
            gram = gram[:1, :1]
        current = accepted.withColumn("value", _anderson_mix(gram)).drop(
            "image", "error"
        )
    raise RuntimeError(f"No convergence to {tolerance} in {max_passes} passes")


def _update_gram_matrix(gram: np.ndarray, dot_products: list[float]) -> np.ndarray:
    """Prepend the latest residual's dot products to the Gram matrix; evict the oldest if full."""
    size = min(len(gram) + 1, _HISTORY_SIZE)
    updated = np.empty((size, size))
    updated[1:, 1:] = gram[: size - 1, : size - 1]
    updated[0, :] = updated[:, 0] = dot_products[:size]
    return updated


def _anderson_mix(gram: np.ndarray) -> Column:
    """Return the combination of `_images` that minimises the residual. The weights sum to 1."""
    scale = 1 / np.sqrt(np.diag(gram))
    conditioned = gram * np.outer(scale, scale) + 1e-10 * np.eye(len(scale))
    weights = np.linalg.solve(conditioned, scale) * scale
    terms = F.zip_with(
        "_images", F.lit(weights / weights.sum()), lambda a, b: F.zeroifnull(a * b)
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
