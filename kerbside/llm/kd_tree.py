"""A balanced kd-tree for low-dimensional points. All distances are squared Euclidean."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from kerbside.llm.support.arrays import concat_ranges, is_run_start

LEAF_POINTS = 128


def compute_tree_depth(n_points: int, leaf_size: int) -> int:
    """Return the minimum depth of a balanced tree with at most ``leaf_size`` points per leaf."""
    return (max(n_points - 1, 0) // leaf_size).bit_length()


@dataclass(frozen=True)
class KdTree:
    """Splitting planes in heap order: node 1 is the root, and node n has children 2n and 2n + 1."""

    depth: int
    axes: np.ndarray
    splits: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> "KdTree":
        """Build ``depth`` levels, splitting each node at the median of its highest-variance axis."""
        axes = np.zeros(1 << depth, np.intp)
        splits = np.zeros(1 << depth)
        points_by_node = {1: points}
        for node in range(1, 1 << depth):
            if len(subset := points_by_node.pop(node)):
                axes[node] = subset.var(axis=0).argmax()
                splits[node] = np.median(subset[:, axes[node]])
            is_above = subset[:, axes[node]] > splits[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                subset[~is_above],
                subset[is_above],
            )
        return cls(depth, axes, splits)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] > self.splits[nodes])
        return nodes

    def leaves_within(self, point: np.ndarray, max_distance: float) -> np.ndarray:
        """Return the leaves whose cells are within ``max_distance`` of the point."""
        nodes = np.ones(1, np.int64)
        axis_distances = np.zeros((1, len(point)))
        for _ in range(self.depth):
            axes = self.axes[nodes]
            plane_offsets = point[axes] - self.splits[nodes]
            far_distances = axis_distances.copy()
            far_distances[np.arange(len(nodes)), axes] = plane_offsets**2
            crosses_plane = far_distances.sum(axis=1) <= max_distance
            near_children = 2 * nodes + (plane_offsets > 0)
            nodes = np.concatenate([near_children, near_children[crosses_plane] ^ 1])
            axis_distances = np.concatenate(
                [axis_distances, far_distances[crosses_plane]]
            )
        return nodes


class KdIndex:
    """A kd-tree index for incremental nearest neighbour search."""

    def __init__(self, points: np.ndarray):
        leaves = KdTree.fit(
            points, compute_tree_depth(len(points), LEAF_POINTS)
        ).leaf_of(points)
        self._rows = np.argsort(leaves, kind="stable")
        self._points = points[self._rows]
        self._starts = np.flatnonzero(is_run_start(leaves[self._rows]))
        self._sizes = np.diff(self._starts, append=len(points))
        self._lows = np.minimum.reduceat(self._points, self._starts)
        self._highs = np.maximum.reduceat(self._points, self._starts)

    def nearest_first(
        self, query: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Yield growing batches of (rows, distances, lower bound on all remaining distances).

        Leaves are visited lazily, in order of their bounding box's distance from the query.
        """
        box_distances = (
            np.maximum(self._lows - query, query - self._highs).clip(0) ** 2
        ).sum(axis=1)
        leaves = np.argsort(box_distances)
        n_visited = 0
        batch_size = LEAF_POINTS
        pending_rows = np.empty(0, np.int64)
        distances = np.empty(0)
        while n_visited < len(leaves):
            next_leaves = leaves[n_visited : 4 * n_visited + 1]
            n_visited += len(next_leaves)
            lower_bound = (
                box_distances[leaves[n_visited]] if n_visited < len(leaves) else np.inf
            )
            indices = concat_ranges(self._starts[next_leaves], self._sizes[next_leaves])
            deltas = self._points.take(indices, axis=0) - query
            pending_rows = np.concatenate([pending_rows, self._rows[indices]])
            distances = np.concatenate(
                [distances, np.einsum("ij,ij->i", deltas, deltas)]
            )
            is_ready = distances <= lower_bound
            ready = np.flatnonzero(is_ready)[np.argsort(distances[is_ready])]
            while len(ready) > batch_size:
                yield pending_rows[ready[:batch_size]], distances[
                    ready[:batch_size]
                ], distances[ready[batch_size]]
                ready = ready[batch_size:]
                batch_size = 2 * batch_size
            yield pending_rows[ready], distances[ready], lower_bound
            pending_rows = pending_rows[~is_ready]
            distances = distances[~is_ready]
