"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe 2009)."""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_ITERATIONS = 12


@dataclass
class _Branch:
    centres: np.ndarray
    children: list[int]


class KMeansTree:
    """Hierarchical clusters of a sample, numbered depth first so nearby leaves have similar ids.

    The tree stores only centroids. The indexed vectors stay in Spark, each with its leaf id.
    """

    def __init__(
        self, sample: np.ndarray, branching: int, leaf_size: int, seed: int = 0
    ) -> None:
        rng = np.random.default_rng(seed)
        self._branches: dict[int, _Branch] = {}
        self.n_nodes = 0
        stack: list[tuple[np.ndarray, list[int]]] = [(sample, [])]
        while stack:
            points, siblings = stack.pop()
            siblings.append(self.n_nodes)
            if len(points) > leaf_size:
                n_clusters = min(branching, math.ceil(2 * len(points) / leaf_size))
                centroids, labels = _k_means(points, n_clusters, rng)
                if len(centroids) > 1:
                    branch = self._branches[self.n_nodes] = _Branch(centroids, [])
                    for i in reversed(range(len(centroids))):
                        stack.append((points[labels == i], branch.children))
            self.n_nodes += 1

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id, following the nearest centroid at every level."""
        leaves = np.empty(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            if (branch := self._branches.get(node)) is None:
                leaves[indices] = node
            elif len(indices):
                labels = _assign_clusters(vectors[indices], branch.centres)
                stack += [
                    (child, indices[labels == i])
                    for i, child in enumerate(branch.children)
                ]
        return leaves

    def best_bin_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-bin-first order for ``query``.

        Each descent follows the nearest centroids to a leaf and adds the unexplored branches to a
        priority queue by distance. The next descent starts from the nearest queued branch.
        """
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while branch := self._branches.get(node):
                distances = np.square(branch.centres - query).sum(axis=1).tolist()
                (_, node), *unexplored = sorted(zip(distances, branch.children))
                for entry in unexplored:
                    heapq.heappush(queue, entry)
            yield node


def _k_means(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroids of up to ``n_clusters`` non-empty clusters and each point's label."""
    seeds = [points[rng.integers(len(points))]]
    sq_distances = np.square(points - seeds[0]).sum(axis=1)
    while len(seeds) < n_clusters and sq_distances.any():
        seeds.append(
            points[rng.choice(len(points), p=sq_distances / sq_distances.sum())]
        )
        sq_distances = np.minimum(
            sq_distances, np.square(points - seeds[-1]).sum(axis=1)
        )
    centroids = np.array(seeds)
    for _ in range(_LLOYD_ITERATIONS):
        _, labels = np.unique(_assign_clusters(points, centroids), return_inverse=True)
        membership = np.eye(labels.max() + 1)[labels].T
        centroids = membership @ points / membership.sum(axis=1, keepdims=True)
    return centroids, labels


def _assign_clusters(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    # Subtract one centroid so dot products stay precise for points far from the origin.
    points = points - centroids[0]
    centroids = centroids - centroids[0]
    return (np.square(centroids).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)
