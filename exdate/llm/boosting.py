"""Gradient-boosted trees over small non-negative integer features, scored as a SQL expression.

Training uses a bounded sample. The fitted trees compile to nested ``if`` calls, so they can score
array elements in place, without a shuffle or a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from exdate.llm.calibration import sigmoid

_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 0.05


@dataclass(frozen=True)
class Tree:
    """A decision tree node: either a leaf ``value`` or a split on ``feature <= limit``."""

    value: float = 0.0
    feature: int = 0
    limit: int = 0
    branches: tuple[Tree, Tree] | None = None

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        if not self.branches:
            return np.full(len(features), self.value)
        left, right = (branch.predict(features) for branch in self.branches)
        return np.where(features[:, self.feature] <= self.limit, left, right)

    def sql(self, features: str) -> str:
        """Compile the tree to a SQL expression over an array of features."""
        if not self.branches:
            return f"{self.value!r}D"
        left, right = (branch.sql(features) for branch in self.branches)
        return f"if({features}[{self.feature}] <= {self.limit}, {left}, {right})"


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 24,
    max_depth: int = 4,
    learning_rate: float = 0.5,
) -> list[Tree]:
    """Fit trees by Newton boosting on logistic loss; their sum is the positive class's log odds."""
    trees, margins = [], np.zeros(len(labels))
    for _ in range(n_trees):
        probs = sigmoid(margins)
        trees.append(
            _grow_tree(
                features, labels - probs, probs * (1 - probs), max_depth, learning_rate
            )
        )
        margins += trees[-1].predict(features)
    return trees


def predict_margins(trees: Sequence[Tree], features: np.ndarray) -> np.ndarray:
    """Return the ensemble's log odds for each row."""
    return sum(tree.predict(features) for tree in trees)


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    max_depth: int,
    learning_rate: float,
) -> Tree:
    total_sum = residuals.sum()
    weight = hessians.sum() + _L2_PENALTY
    best_gain = total_sum**2 / weight + _MIN_SPLIT_GAIN
    best_split = None
    for feature, values in enumerate(features.T if max_depth and len(features) else ()):
        left_sum = np.bincount(values, residuals).cumsum()
        left_weight = np.bincount(values, hessians).cumsum()
        gains = left_sum**2 / (left_weight + _L2_PENALTY) + (
            total_sum - left_sum
        ) ** 2 / (weight - left_weight)
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (feature, int(gains.argmax()))
    if best_split is None:
        return Tree(float(learning_rate * total_sum / weight))
    left_mask = features[:, best_split[0]] <= best_split[1]
    branches = tuple(
        _grow_tree(
            features[mask],
            residuals[mask],
            hessians[mask],
            max_depth - 1,
            learning_rate,
        )
        for mask in (left_mask, ~left_mask)
    )
    return Tree(0.0, *best_split, branches)
