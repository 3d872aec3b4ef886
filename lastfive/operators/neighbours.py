"""Exact k-nearest-neighbour search for low-dimensional vectors.

A k-d tree fitted on a bounded sample partitions the space into cells with similar point counts.
A search within a point's own cell gives an upper bound on the distance to its true neighbours, so
only cells within that radius need to be queried. Duplicate vectors share a single query.
"""

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastfive.operators.partitions import splittable
from lastfive.operators.ranking import top_n_per_group
from lastfive.workspace import checkpoint, register_module_by_value

register_module_by_value(__name__)

_MAX_SAMPLE = 1_000_000
_MIN_SAMPLE_PER_CELL = 8
# Approximate number of distances computed per block, to bound task memory.
_BLOCK_SIZE = 1 << 20


class CellTree(NamedTuple):
    """A k-d tree storing each node's split axis, split value and first child. Leaves are cells."""

    axis: np.ndarray
    cut: np.ndarray
    child: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, min_leaf_size: int) -> "CellTree":
        """Build the tree by median splits on the highest-variance axis `min_leaf_size` allows."""
        subsets, nodes = [sample], []
        while len(nodes) < len(subsets):
            subset = subsets[len(nodes)]
            medians = np.median(subset, axis=0)
            # Assign points equal to the median to whichever side is smaller without them.
            ties_right = (subset > medians).sum(axis=0) < (subset < medians).sum(axis=0)
            thresholds = np.where(ties_right, np.nextafter(medians, -np.inf), medians)
            is_right = subset > thresholds
            smaller_size = np.minimum(is_right.sum(axis=0), (~is_right).sum(axis=0))
            axis = np.argmax(
                np.where(smaller_size >= min_leaf_size, subset.std(axis=0), -1)
            )
            if smaller_size[axis] < min_leaf_size:
                nodes.append((0, 0.0, 0))
            else:
                nodes.append((axis, thresholds[axis], len(subsets)))
                subsets += [subset[~is_right[:, axis]], subset[is_right[:, axis]]]
        return cls(*map(np.array, zip(*nodes)))

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        """Return the cell that contains each point."""
        node = np.zeros(len(points), dtype=np.int64)
        point_idx = np.arange(len(points))
        while (is_internal := self.child[node] > 0).any():
            is_right = points[point_idx, self.axis[node]] > self.cut[node]
            node = np.where(is_internal, self.child[node] + is_right, node)
        return node

    def cells_within(self, points: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return a (point index, cell) row for every cell within each point's search radius."""
        point_idx = np.arange(len(points))
        node = np.zeros(len(points), dtype=np.int64)
        offsets, matches = np.zeros_like(points), []
        while len(point_idx):
            is_internal = self.child[node] > 0
            matches.append(
                np.column_stack([point_idx[~is_internal], node[~is_internal]])
            )
            point_idx = point_idx[is_internal]
            node = node[is_internal]
            offsets = offsets[is_internal]

            delta = points[point_idx, self.axis[node]] - self.cut[node]
            near = self.child[node] + (delta > 0)
            far = self.child[node] + (delta <= 0)
            far_offsets = offsets.copy()
            far_offsets[np.arange(len(point_idx)), self.axis[node]] = delta
            in_radius = np.linalg.norm(far_offsets, axis=1) <= radii[point_idx] * (
                1 + 1e-9
            )
            point_idx = np.concatenate([point_idx, point_idx[in_radius]])
            node = np.concatenate([near, far[in_radius]])
            offsets = np.concatenate([offsets, far_offsets[in_radius]])
        return np.concatenate(matches)


def nearest_neighbours(points: DataFrame, k: int, cell_size: int = 512) -> DataFrame:
    """Find the `k` nearest other points for each (id, vector) row by Euclidean distance.

    Returns (id, place, neighbour_id, distance), breaking ties by id. `points` is read twice, so it
    should be materialised.
    """
    # Allow for the self-match. Among duplicate vectors, only the lowest ids can be selected.
    limit = k + 1
    candidates = checkpoint(top_n_per_group(points, ["vector"], ["id"], limit))
    # The sample cap bounds the tree size. Broadcast plain arrays so any executor can load them.
    tree = points.sparkSession.sparkContext.broadcast(
        [*_fit_tree(candidates, limit, cell_size)]
    )

    @F.pandas_udf("bigint")
    def assign_cell(vectors: pd.Series) -> pd.Series:
        return pd.Series(CellTree(*tree.value).cell_of(np.stack(vectors)))

    def route_queries(cell_points: pd.DataFrame) -> pd.DataFrame:
        queries = cell_points[cell_points["place"] == 1]
        _, distances = _find_nearest_in_cell(queries, cell_points, limit)
        routes = CellTree(*tree.value).cells_within(
            np.stack(queries["vector"]), distances[:, -1]
        )
        routed_queries = queries.iloc[routes[:, 0]].assign(
            cell=routes[:, 1], is_visitor=True
        )
        return pd.concat([cell_points, routed_queries])

    assigned = candidates.withColumns(
        {"cell": assign_cell("vector"), "is_visitor": F.lit(False)}
    )
    cell_matches = (
        assigned.groupBy("cell")
        .applyInPandas(route_queries, assigned.schema)
        .groupBy("cell")
        .applyInPandas(
            lambda pdf: _query_cell(pdf, limit),
            "vector array<double>, distance array<double>, neighbour_id array<bigint>",
        )
    )
    merged = F.sort_array(
        F.flatten(F.collect_list(F.arrays_zip("distance", "neighbour_id")))
    )
    nearest = cell_matches.groupBy("vector").agg(
        F.slice(merged, 1, limit).alias("nearest")
    )
    neighbours = F.slice(
        F.filter("nearest", lambda x: x["neighbour_id"] != F.col("id")), 1, k
    )
    return (
        points.join(splittable(nearest), "vector")
        .select("id", F.posexplode(neighbours))
        .select(
            "id", (F.col("pos") + 1).alias("place"), "col.neighbour_id", "col.distance"
        )
    )


def _fit_tree(candidates: DataFrame, limit: int, cell_size: int) -> CellTree:
    """Fit a tree with at least `limit` sampled points per cell, enough to bound any search."""
    min_leaf_size = max(limit, _MIN_SAMPLE_PER_CELL)
    stride = max(
        cell_size // min_leaf_size, math.ceil(candidates.count() / _MAX_SAMPLE), 1
    )
    sample = candidates.where(F.pmod(F.xxhash64("id"), stride) == 0).take(
        2 * _MAX_SAMPLE
    )
    return CellTree.fit(
        np.array([row.vector for row in sample] or [[0.0]]), min_leaf_size
    )


def _query_cell(pdf: pd.DataFrame, limit: int) -> pd.DataFrame:
    queries = pdf[pdf["is_visitor"]]
    ids, distances = _find_nearest_in_cell(queries, pdf[~pdf["is_visitor"]], limit)
    return queries[["vector"]].assign(distance=list(distances), neighbour_id=list(ids))


def _find_nearest_in_cell(
    queries: pd.DataFrame, cell_points: pd.DataFrame, limit: int
) -> tuple[np.ndarray, ...]:
    """Return the ids and distances of each query's `limit` nearest points in one cell."""
    cell_points = cell_points.sort_values("id")
    cell_vecs = np.stack(cell_points["vector"])
    query_vecs = np.stack(queries["vector"])
    indices, distances = [], []
    for block in np.array_split(
        query_vecs, math.ceil(len(query_vecs) * len(cell_vecs) / _BLOCK_SIZE)
    ):
        distance_matrix = np.linalg.norm(
            block[:, None, :] - cell_vecs[None, :, :], axis=2
        )
        indices.append(
            np.argsort(distance_matrix, axis=1, kind="stable")[:, :limit].copy()
        )
        distances.append(np.take_along_axis(distance_matrix, indices[-1], axis=1))
    return cell_points["id"].to_numpy()[np.concatenate(indices)], np.concatenate(
        distances
    )
