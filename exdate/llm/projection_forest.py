"""A forest of random-projection trees (Dasgupta and Freund, 2008) over unit vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from exdate.session import register_module_by_value

register_module_by_value(__name__)


@dataclass(frozen=True)
class Forest:
    """Complete binary trees in heap order: the root is 1 and node n has children 2n and 2n + 1.

    Arrays are indexed by tree and node. Leaves are numbered from 0 across the whole forest. The
    cost of a branch is the sum of squared distances from the query to the hyperplanes that must
    be crossed to reach it.
    """

    normals: np.ndarray
    medians: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, trees: int, depth: int, seed: int) -> Forest:
        """Split each node at the median projection onto the line through two of its vectors."""
        rng = np.random.default_rng(seed)
        width = 1 << depth
        # Noise keeps the normal non-zero when a node is empty or its sampled vectors are equal.
        normals = 1e-3 * rng.standard_normal(
            (trees, width, vectors.shape[1]), np.float32
        )
        medians = np.zeros((trees, width))
        for tree in range(trees):
            rows_by_node = {1: np.arange(len(vectors))}
            for node in range(1, width):
                rows = rows_by_node.pop(node)
                normal = normals[tree, node]
                if len(rows):
                    normal += np.subtract(*vectors[rng.choice(rows, 2)])
                normal /= np.linalg.norm(normal)
                projections = vectors[rows] @ normal
                order = np.argsort(projections)
                mid = len(rows) // 2
                medians[tree, node] = (
                    projections[order[mid - 1 : mid + 1]].mean() if mid else 0.0
                )
                rows_by_node[2 * node], rows_by_node[2 * node + 1] = (
                    rows[order[:mid]],
                    rows[order[mid:]],
                )
        return cls(normals, medians)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf ID in every tree."""
        trees, width = self.medians.shape
        nodes = np.ones((trees, len(vectors)), np.int32)
        for tree, node in enumerate(nodes):
            for _ in range(width.bit_length() - 1):
                node += node + (self._margins(vectors, tree, node) > 0)
            node += (tree - 1) * width
        return nodes.T

    def walk(self, vectors: np.ndarray, n_leaves: int) -> np.ndarray:
        """Return each vector's lowest-cost leaves in order, using best-first search.

        Each vector has one priority queue shared across all trees. Steps are vectorized: every
        vector pops its lowest-cost branch, descends to a leaf, and enqueues the sibling of each
        node along the path.
        """
        (trees, width), n_leaves = self.medians.shape, min(n_leaves, self.medians.size)
        rows = np.arange(len(vectors))
        queue_capacity = trees + n_leaves * (width.bit_length() - 1)
        costs = np.full(
            (len(vectors), min(queue_capacity, self.medians.size)), np.inf, np.float32
        )
        branches = np.zeros(costs.shape, np.int32)
        queue_sizes = np.full(len(vectors), trees)
        costs[:, :trees], branches[:, :trees] = 0, np.arange(trees) * 2 * width + 1
        visited = np.empty((len(vectors), n_leaves), np.int64)
        for step in range(n_leaves):
            best_idx = rows, costs[:, : queue_sizes.max()].argmin(axis=1)
            cost, (tree, node) = costs[best_idx], np.divmod(
                branches[best_idx], 2 * width
            )
            costs[best_idx] = np.inf
            while len(active := (node < width).nonzero()[0]):
                margins = self._margins(vectors[active], tree[active], node[active])
                node[active] += node[active] + (margins > 0)
                costs[active, queue_sizes[active]] = cost[active] + margins**2
                branches[active, queue_sizes[active]] = tree[active] * 2 * width + (
                    node[active] ^ 1
                )
                queue_sizes[active] += 1
            visited[:, step] = (tree - 1) * width + node
        return visited

    def costs(self, vectors: np.ndarray) -> np.ndarray:
        """Return every leaf's cost for each vector. ``walk`` visits leaves by ascending cost."""
        trees, width = self.medians.shape
        margins = np.tensordot(vectors, self.normals, (1, 2)) - self.medians
        costs = np.zeros((len(vectors), trees, 1))
        while (n_nodes := costs.shape[2]) < width:
            level = margins[:, :, n_nodes : 2 * n_nodes]
            child_costs = [
                costs + np.maximum(level, 0) ** 2,
                costs + np.minimum(level, 0) ** 2,
            ]
            costs = np.stack(child_costs, axis=3).reshape(len(vectors), trees, -1)
        return costs.reshape(len(vectors), -1)

    def _margins(
        self, vectors: np.ndarray, tree: np.ndarray | int, node: np.ndarray
    ) -> np.ndarray:
        return (
            np.einsum("ij,ij->i", vectors, self.normals[tree, node])
            - self.medians[tree, node]
        )
