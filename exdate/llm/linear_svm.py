"""Linear support vector machines trained by dual coordinate descent (Hsieh et al., 2008).

Multiple SVMs over the same examples are trained together as the columns of one weight matrix.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from exdate.llm.calibration import fit_platt_slope
from exdate.session import register_module_by_value

register_module_by_value(__name__)

PENALTY = 4.0

_EPOCHS = 13
# Between full epochs, only support vectors (examples on or within a margin) are visited.
_FULL_EPOCH_EVERY = 4
_FOLDS = 3

# A sparse unit vector as (feature indices, values).
Example = tuple[np.ndarray, np.ndarray]


def fit_svms(
    examples: Sequence[Example],
    signs: np.ndarray,
    n_features: int,
    epochs: int = _EPOCHS,
) -> np.ndarray:
    """Fit one column of hinge-loss weights per column of ``signs``; sign 0 excludes an example."""
    signs = signs.astype(np.float32)
    weights = np.zeros((n_features, signs.shape[1]), np.float32)
    duals = np.zeros_like(signs)
    rng = np.random.default_rng(0)
    for epoch in range(epochs):
        active = duals.any(axis=1) if epoch % _FULL_EPOCH_EVERY else signs.any(axis=1)
        for i in rng.permutation(active.nonzero()[0]):
            (indices, values), sign, dual = examples[i], signs[i], duals[i]
            feature_weights = weights.take(indices, axis=0)
            steps = np.minimum(
                np.maximum(sign * (sign - values @ feature_weights), -dual),
                PENALTY - dual,
            )
            if steps.any():
                dual += steps
                weights[indices] = feature_weights + values[:, None] * (steps * sign)
    return weights


def fit_calibrated_svms(
    examples: Sequence[Example], signs: np.ndarray, n_features: int
) -> np.ndarray:
    """Run ``fit_svms`` with Platt scaling, so margins are the log odds of the positive class.

    The scale is fitted by cross-validation, because margins on training examples are overconfident.
    Examples are assigned to folds round-robin, so they should be sorted by class.
    """
    folds = np.arange(len(examples)) % _FOLDS
    fold_signs = np.hstack(
        [signs * (folds != fold)[:, None] for fold in range(_FOLDS + 1)]
    )
    weights = fit_svms(examples, fold_signs, n_features)
    margins = np.array(
        [values @ weights.take(indices, axis=0) for indices, values in examples]
    )
    held_out = margins.reshape(len(examples), _FOLDS + 1, -1)[
        np.arange(len(examples)), folds
    ]
    slopes = [
        fit_platt_slope(margin[sign != 0], sign[sign != 0] > 0)
        for margin, sign in zip(held_out.T, signs.T, strict=True)
    ]
    return weights[:, -signs.shape[1] :] * np.float32(slopes)
