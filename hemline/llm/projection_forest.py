"""A forest of random-projection trees stored as NumPy arrays, used within tasks to index and query vectors."""

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_CENTROID_STEPS = 2


class ProjectionForest(NamedTuple):
    """Complete binary trees in heap layout: the root is 1, and node ``n`` has children ``2n`` and ``2n + 1``.

    A vector goes to the right child if its dot product with the node's unit normal exceeds the threshold.
    Leaves are numbered consecutively across the forest, tree by tree.
    """

    normals: np.ndarray
    thresholds: np.ndarray

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector in each tree."""
        num_trees, leaves_per_tree = self.thresholds.shape
        leaves = np.empty((len(vectors), num_trees), np.int32)
        for tree, (normals, thresholds) in enumerate(zip(*self)):
            nodes = np.ones(len(vectors), np.intp)
            for _ in range(leaves_per_tree.bit_length() - 1):
                nodes = 2 * nodes + (
                    np.einsum("ij,ij->i", vectors, normals[nodes]) > thresholds[nodes]
                )
            leaves[:, tree] = (tree - 1) * leaves_per_tree + nodes
        return leaves

    def nearest_leaves(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-first order, using one priority queue across all trees.

        A node's cost is the sum of the query's squared distances to the hyperplanes crossed to reach it.
        """
        num_trees, leaves_per_tree = self.thresholds.shape
        queue = [(0.0, tree, 1) for tree in range(num_trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < leaves_per_tree:
                margin = float(
                    self.normals[tree, node] @ query - self.thresholds[tree, node]
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield (tree - 1) * leaves_per_tree + node


def grow_tree(
    sample: np.ndarray, depth: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one tree and return its normals and thresholds.

    Each node splits its points at the median projection. The direction is initialised from two random
    points and refined using the centroids of the two halves. A node whose points are all identical routes
    every vector to its left child.
    """
    normals = np.zeros((2**depth, sample.shape[1]))
    thresholds = np.full(2**depth, np.inf)
    stack = [(1, np.unique(sample, axis=0))]
    while stack:
        node, points = stack.pop()
        if node >= 2 ** depth or len(points) < 2:
            continue
        right_centroid, left_centroid = points[
            rng.choice(len(points), 2, replace=False)
        ]
        for _ in range(_CENTROID_STEPS + 1):
            normal = (right_centroid - left_centroid) / (
                math.hypot(*(right_centroid - left_centroid)) or 1
            )
            projections = points @ normal
            left, right = np.array_split(np.argsort(projections, kind="stable"), 2)
            right_centroid = points[right].mean(axis=0)
            left_centroid = points[left].mean(axis=0)
        normals[node], thresholds[node] = (
            normal,
            (projections[left[-1]] + projections[right[0]]) / 2,
        )
        stack += [(2 * node, points[left]), (2 * node + 1, points[right])]
    return normals, thresholds
