"""Exact nearest-centroid search with Orchard's algorithm (1991), for blocks of integer points.

By the triangle inequality, a centroid more than twice as far from the current centroid as the point
is cannot be closer to the point. Each centroid therefore stores the others sorted by distance, and
the search scans the current centroid's list only up to that bound. When it finds a closer centroid,
it restarts from the top of that centroid's list. Visited centroids are tracked so that no distance
is computed twice.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from genestrata.llm import lattice


class NearestCentroids(NamedTuple):
    """Each point's nearest ``centroid``, squared ``distance`` and count of centroids ``visited``."""

    centroid: np.ndarray
    distance: np.ndarray
    visited: np.ndarray


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _cast_to_safe_dtype(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast both arrays to a dtype that can hold four times any squared distance between them."""
    max_difference = lattice.max_abs(points) + lattice.max_abs(centroids)
    dtype = lattice.select_integer_dtype(4 * max_difference**2 * points.shape[1])
    return points.astype(dtype, copy=False), centroids.astype(dtype, copy=False)


@dataclass(frozen=True)
class NeighborLists:
    """Each centroid's ``neighbors``, nearest first, with their squared distances in ``gaps``."""

    centroids: np.ndarray
    neighbors: np.ndarray
    gaps: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray) -> "NeighborLists":
        """Build the sorted neighbor lists. Requires at least one centroid."""
        safe_centroids, _ = _cast_to_safe_dtype(centroids, centroids)
        distances = np.array(
            [_squared_norms(safe_centroids - centroid) for centroid in safe_centroids]
        )
        neighbors = np.argsort(distances, axis=1, kind="stable").astype(np.int32)
        return cls(
            centroids, neighbors, np.take_along_axis(distances, neighbors, axis=1)
        )

    def _first_guess(self, points: np.ndarray) -> np.ndarray:
        """Pick an initial centroid close to each point along the axis of highest centroid variance."""
        axis = self.centroids.std(axis=0).argmax()
        order = np.argsort(self.centroids[:, axis], kind="stable")
        return order.take(
            self.centroids[order, axis].searchsorted(points[:, axis]), mode="clip"
        )

    def nearest(self, points: np.ndarray) -> NearestCentroids:
        """Find each point's nearest centroid in one vectorized search. Ties go to the lowest index.

        A tied centroid can lie at exactly twice the distance, so the search bound is inclusive.
        """
        current = self._first_guess(points)
        active = np.arange(len(points))
        points, centroids = _cast_to_safe_dtype(points, self.centroids)
        distance = _squared_norms(points - centroids[current])
        cursor = np.zeros_like(current)
        visited = np.zeros((len(points), len(centroids)), bool)
        visited[active, current] = True
        while len(active):
            neighbor_distance = self.gaps[current[active], cursor[active]]
            active = active[neighbor_distance <= 4 * distance[active]]
            candidate = self.neighbors[current[active], cursor[active]]
            cursor[active] += 1

            is_unvisited = ~visited[active, candidate]
            to_check = active[is_unvisited]
            candidate = candidate[is_unvisited]
            visited[to_check, candidate] = True
            new_distance = _squared_norms(points[to_check] - centroids[candidate])
            best_distance = distance[to_check]
            is_better = (new_distance < best_distance) | (
                (new_distance == best_distance) & (candidate < current[to_check])
            )
            to_update = to_check[is_better]
            current[to_update], distance[to_update], cursor[to_update] = (
                candidate[is_better],
                new_distance[is_better],
                0,
            )
            active = active[cursor[active] < len(centroids)]
        return NearestCentroids(current, distance, visited.sum(axis=1))
