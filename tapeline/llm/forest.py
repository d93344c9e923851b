"""A random projection forest, searched with a single priority queue shared by all trees.

Dasgupta and Freund, "Random Projection Trees and Low Dimensional Manifolds", 2008. Each tree is a
complete binary tree: the root is node 1, and node `i` has children `2i` and `2i + 1`.
"""

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_TRIAL_QUERIES = 100


class Forest(NamedTuple):
    """Splitting hyperplanes indexed by `[tree, node]`, and the number of training points per leaf.

    Leaf ids are unique across the forest.
    """

    normals: np.ndarray
    offsets: np.ndarray
    leaf_sizes: np.ndarray

    @classmethod
    def grow(
        cls, points: np.ndarray, trees: int, leaf_size: int, seed: int
    ) -> "Forest":
        """Halve the points again and again, across the line between two of them."""
        rng = np.random.default_rng(seed)
        leaves_per_tree = 1 << max(1, math.ceil(math.log2(len(points) / leaf_size)))
        normals = np.zeros((trees, leaves_per_tree, points.shape[1]))
        offsets = np.zeros((trees, leaves_per_tree))
        for tree in range(trees):
            indices_by_node = {1: np.arange(len(points))}
            for node in range(1, leaves_per_tree):
                indices = indices_by_node.pop(node)
                normals[tree, node], offsets[tree, node], is_above = _split_at_median(
                    points[indices], rng
                )
                indices_by_node[2 * node], indices_by_node[2 * node + 1] = (
                    indices[~is_above],
                    indices[is_above],
                )
        leaf_ids = cls(normals, offsets, None).leaves_of(points)
        return cls(
            normals, offsets, np.bincount(leaf_ids.ravel(), minlength=offsets.size)
        )

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf id of each point in each tree."""
        num_trees, leaves_per_tree = self.offsets.shape
        leaf_ids = np.empty((len(points), num_trees), np.int32)
        for tree, (normals, offsets) in enumerate(zip(self.normals, self.offsets)):
            nodes = np.ones(len(points), np.intp)
            for _ in range(leaves_per_tree.bit_length() - 1):
                nodes = 2 * nodes + (np.vecdot(points, normals[nodes]) > offsets[nodes])
            leaf_ids[:, tree] = nodes + (tree - 1) * leaves_per_tree
        return leaf_ids

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves, ordered by the query's total squared distance to the planes crossed."""
        num_trees, leaves_per_tree = self.offsets.shape
        get_margin = (self.normals @ query - self.offsets).item
        queue = [(0.0, tree, 1) for tree in range(num_trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < leaves_per_tree:
                margin = get_margin(tree, node)
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield node + (tree - 1) * leaves_per_tree

    def probe(self, query: np.ndarray, min_leaves: int, min_points: int) -> list[int]:
        """Return the first `min_leaves` from `walk`, or more until one tree yields `min_points`."""
        num_trees, leaves_per_tree = self.offsets.shape
        visited = []
        point_counts = [0] * num_trees
        max_count = 0
        for leaf in self.walk(query):
            visited.append(leaf)
            point_counts[leaf // leaves_per_tree] += self.leaf_sizes.item(leaf)
            max_count = max(max_count, point_counts[leaf // leaves_per_tree])
            if len(visited) >= min_leaves and max_count >= min_points:
                break
        return visited

    def leaves_needed(self, points: np.ndarray, k: int, recall: float) -> int:
        """Estimate how many leaves to probe to reach `recall` on the `k` nearest neighbours."""
        leaf_ids = self.leaves_of(points)
        probe_counts = []
        for query_index, query in enumerate(points[:_TRIAL_QUERIES]):
            nearest = np.argsort(euclidean_distances(points, query), kind="stable")
            neighbours_by_leaf: dict[int, list[int]] = {}
            missing = set(nearest[nearest != query_index][:k].tolist())
            for point in missing:
                for leaf in leaf_ids[point].tolist():
                    neighbours_by_leaf.setdefault(leaf, []).append(point)
            for num_visited, leaf in enumerate(self.walk(query), 1):
                found = missing.intersection(neighbours_by_leaf.get(leaf, ()))
                probe_counts += [num_visited] * len(found)
                missing -= found
                if not missing:
                    break
        return max(
            len(self.offsets), math.ceil(np.quantile(probe_counts or [0], recall))
        )


def euclidean_distances(points: np.ndarray, query: np.ndarray) -> np.ndarray:
    diffs = points - query
    return np.sqrt(np.einsum("ij,ij->i", diffs, diffs))


def _split_at_median(
    points: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, float, np.ndarray]:
    """Return the normal and offset of a median hyperplane, and a mask of the points above it."""
    if len(points) < 2:
        return np.zeros(points.shape[1]), np.inf, np.zeros(len(points), bool)
    point_a, point_b = points[rng.integers(len(points), size=2)]
    normal = point_a - point_b
    if not 0 < np.linalg.norm(normal) < np.inf:
        normal = rng.normal(size=len(normal))
    normal /= np.linalg.norm(normal)
    projections = points @ normal
    offset = np.sort(projections)[len(points) // 2 - 1 : len(points) // 2 + 1].sum() / 2
    return normal, offset, projections > offset
