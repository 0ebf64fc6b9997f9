"""Platt scaling, which turns a classifier's margins into probabilities."""

from __future__ import annotations

import numpy as np

from exdate.session import register_module_by_value

register_module_by_value(__name__)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def fit_platt_slope(margins: np.ndarray, is_positive: np.ndarray) -> float:
    """Find the slope for which ``sigmoid(slope * margin)`` best predicts ``is_positive``.

    Labels are smoothed using the class counts to avoid overconfidence on small samples.
    """
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    low, high = 0.0, 64.0
    for _ in range(40):
        slope = (low + high) / 2
        if margins @ (sigmoid(slope * margins) - targets) < 0:
            low = slope
        else:
            high = slope
    return high
