"""Hierarchical k-means tree with best-bin-first traversal for maximum inner product search."""

import heapq
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cache, cached_property, partial

import numpy as np

# Lloyd's algorithm stops when less than this fraction of the points changes cluster.
_CONVERGENCE_THRESHOLD = 0.005
_QUERIES_PER_BLOCK = 32


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(
        2 * points @ centroids.T - np.square(centroids).sum(axis=1), axis=1
    )


def _run_kmeans(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return the point indices of up to ``k`` k-means clusters, initialized with k-means++."""
    seeds = [points[rng.integers(len(points))]]
    distances = np.square(points - seeds[0]).sum(axis=1)
    while len(seeds) < k and distances.any():
        seeds.append(points[rng.choice(len(points), p=distances / distances.sum())])
        distances = np.minimum(distances, np.square(points - seeds[-1]).sum(axis=1))
    labels, cost = _nearest_centroids(points, np.array(seeds)), np.inf
    while True:
        unique_labels, labels = np.unique(labels, return_inverse=True)
        clusters = [
            np.flatnonzero(labels == label) for label in range(len(unique_labels))
        ]
        centroids = np.array([points[cluster].mean(axis=0) for cluster in clusters])
        previous_cost = cost
        cost = np.square(points - centroids[labels]).sum()
        previous_labels, labels = labels, _nearest_centroids(points, centroids)
        if (
            cost >= previous_cost
            or np.mean(labels != previous_labels) < _CONVERGENCE_THRESHOLD
        ):
            return clusters


@dataclass(frozen=True)
class KMeansTree:
    """An array-backed k-means tree whose root is node 0.

    Attributes:
        centres: The centroid of each node.
        reaches: The expected margin by which a node's best vector outscores its centroid for a
            unit-norm query. This makes nodes at different depths comparable in one priority queue.
        first_child, child_count: Each node's contiguous range of children, empty for a leaf.
    """

    centres: np.ndarray
    reaches: np.ndarray
    first_child: np.ndarray
    child_count: np.ndarray

    @classmethod
    def fit(
        cls, points: np.ndarray, branching: int, leaf_size: int, seed: int
    ) -> "KMeansTree":
        """Split nodes into up to ``branching`` clusters until they have at most ``leaf_size`` points."""
        rng = np.random.default_rng(seed)
        queue = [np.arange(len(points))]
        nodes = []
        while len(nodes) < len(queue):
            indices = queue[len(nodes)]
            node_points = points[indices]
            k = min(branching, -(-len(indices) // leaf_size))
            clusters = _run_kmeans(node_points, k, rng) if k > 1 else []
            children = (
                [indices[cluster] for cluster in clusters] if len(clusters) > 1 else []
            )
            margin = np.sqrt(
                2 * np.log(len(node_points) + 1) * node_points.var(axis=0).mean()
            )
            nodes.append((node_points.mean(axis=0), margin, len(queue), len(children)))
            queue += children
        return cls(*map(np.array, zip(*nodes)))

    def grafted(self, subtrees: Mapping[int, "KMeansTree"]) -> "KMeansTree":
        """Return a copy in which each given leaf takes the children of its subtree's root."""
        first_child = self.first_child.copy()
        child_count = self.child_count.copy()
        parts = [(self.centres, self.reaches, first_child, child_count)]
        node_count = len(self.centres)
        for leaf, subtree in sorted(subtrees.items()):
            reindexed = replace(
                subtree, first_child=subtree.first_child + node_count - 1
            )
            first_child[leaf], child_count[leaf] = (
                reindexed.first_child[0],
                reindexed.child_count[0],
            )
            parts.append([column[1:] for column in reindexed.columns()])
            node_count += len(subtree.centres) - 1
        return KMeansTree(*map(np.concatenate, zip(*parts)))

    def columns(self) -> tuple[np.ndarray, ...]:
        """Return the tree's backing arrays in field order."""
        return self.centres, self.reaches, self.first_child, self.child_count

    @cached_property
    def _child_ranges(self) -> list[range]:
        return list(map(range, self.first_child, self.first_child + self.child_count))

    def _children(self, node: int) -> slice:
        return slice(
            self.first_child[node], self.first_child[node] + self.child_count[node]
        )

    def leaves(self) -> list[int]:
        """Return all leaves in depth-first order, which keeps nearby leaves together."""
        leaf_ids, stack = [], [0]
        while stack:
            children = self._children(node := stack.pop())
            stack += reversed(range(children.start, children.stop))
            if not self.child_count[node]:
                leaf_ids.append(node)
        return leaf_ids

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaf_ids = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            leaf_ids[indices] = node
            if self.child_count[node]:
                children = self._children(node)
                nearest = children.start + _nearest_centroids(
                    vectors[indices], self.centres[children]
                )
                stack += [
                    (child, indices[nearest == child]) for child in np.unique(nearest)
                ]
        return leaf_ids

    def best_bins(self, queries: np.ndarray) -> Iterator[Iterator[int]]:
        """Yield one iterator per query over the leaves in best-bin-first order."""
        for start in range(0, len(queries), _QUERIES_PER_BLOCK):
            block = queries[start : start + _QUERIES_PER_BLOCK]
            get_priorities = cache(
                partial(self._doubts, block, np.linalg.norm(block, axis=1)[:, None])
            )
            yield from (
                self._walk(get_priorities, query_index)
                for query_index in range(len(block))
            )

    def _doubts(self, block: np.ndarray, lengths: np.ndarray, node: int) -> np.ndarray:
        """Return the negated score estimate for each query and child. Cached per block and node."""
        children = self._children(node)
        inner_products = np.einsum("qd,cd->qc", block, self.centres[children])
        return -inner_products - lengths * self.reaches[children]

    def _walk(
        self, get_priorities: Callable[[int], np.ndarray], query_index: int
    ) -> Iterator[int]:
        """Yield the leaves for one query, keeping unexplored branches in a priority queue."""
        queue = [(0.0, 0)]
        child_ranges = self._child_ranges
        while queue:
            _, node = heapq.heappop(queue)
            if children := child_ranges[node]:
                for branch in zip(get_priorities(node)[query_index].tolist(), children):
                    heapq.heappush(queue, branch)
            else:
                yield node
