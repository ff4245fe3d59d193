"""NumPy regressors that fit one monthly series of a few dozen rows inside a single Spark task.

A series has at most one row per month, regardless of sales volume. MLlib would run over a thousand
Spark jobs for gradient boosting, fits one series at a time, and supports neither a minimum split
size nor the minimum-norm solution for a series with fewer months than coefficients.

All three models are stored as a linear term plus tree leaves, so one Spark expression scores them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Hyperparameters for the two tree ensembles.
FOREST_TREES = 300
FOREST_LIMITS = {"depth": 8, "min_split": 5, "min_leaf": 2}
BOOSTING_STAGES = 300
BOOSTING_LEARNING_RATE = 0.03
BOOSTING_LIMITS = {"depth": 3, "min_split": 2, "min_leaf": 1}

RANK_TOLERANCE = 1e-10


class Leaf(NamedTuple):
    """A leaf that adds ``value`` to the prediction if every feature is in ``(above, up_to]``."""

    above: np.ndarray
    up_to: np.ndarray
    value: float


class Regressor(NamedTuple):
    intercept: float
    slopes: np.ndarray
    leaves: list[Leaf]


def fit_linear(features: np.ndarray, target: np.ndarray, seed: int) -> Regressor:
    """Fit least squares with an intercept, using the minimum-norm slopes if rank-deficient.

    Rank is computed on columns scaled to unit norm, as revenue can be many orders of magnitude
    larger than a month number.
    """
    means = features.mean(axis=0)
    centred = np.where(np.ptp(features, axis=0) > 0, features - means, 0.0)
    norms = np.linalg.norm(centred, axis=0)
    norms[norms == 0] = 1.0
    scaled = centred / norms
    solution, _, rank, _ = np.linalg.lstsq(
        scaled, target - target.mean(), rcond=RANK_TOLERANCE
    )
    slopes = solution / norms
    null_space = (np.linalg.svd(np.linalg.qr(scaled, mode="r")).Vh[rank:] / norms).T
    basis = np.linalg.qr(null_space).Q
    slopes -= basis @ (basis.T @ slopes)
    return Regressor(target.mean() - means @ slopes, slopes, [])


def fit_random_forest(features: np.ndarray, target: np.ndarray, seed: int) -> Regressor:
    """Fit a random forest by averaging trees trained on bootstrap samples."""
    rng = np.random.default_rng(seed)
    centred_target = target - target.mean()
    leaves = []
    for _ in range(FOREST_TREES):
        sample = rng.integers(len(target), size=len(target))
        for leaf, _ in grow_tree(
            features[sample], centred_target[sample], **FOREST_LIMITS
        ):
            leaves.append(leaf._replace(value=leaf.value / FOREST_TREES))
    return Regressor(target.mean(), np.zeros(features.shape[1]), leaves)


def fit_boosting(features: np.ndarray, target: np.ndarray, seed: int) -> Regressor:
    """Fit gradient-boosted trees, training each shallow tree on the previous stages' residuals."""
    residuals = target - target.mean()
    leaves = []
    for _ in range(BOOSTING_STAGES):
        for leaf, indices in grow_tree(features, residuals.copy(), **BOOSTING_LIMITS):
            leaves.append(leaf._replace(value=leaf.value * BOOSTING_LEARNING_RATE))
            residuals[indices] -= leaves[-1].value
    return Regressor(target.mean(), np.zeros(features.shape[1]), leaves)


def grow_tree(
    features: np.ndarray, target: np.ndarray, depth: int, min_split: int, min_leaf: int
) -> Iterator[tuple[Leaf, np.ndarray]]:
    """Grow a squared-error regression tree and yield each leaf with its row indices."""
    unbounded = np.full(features.shape[1], np.inf)
    stack = [(np.arange(len(target)), -unbounded, unbounded, depth)]
    while stack:
        indices, lower, upper, remaining_depth = stack.pop()
        can_split = remaining_depth > 0 and len(indices) >= min_split
        split = (
            _find_best_split(features[indices], target[indices], min_leaf)
            if can_split
            else None
        )
        if split is None:
            yield Leaf(lower, upper, target[indices].mean()), indices
            continue
        column, threshold = split
        goes_left = features[indices, column] <= threshold
        column_mask = np.arange(len(lower)) == column
        stack.append(
            (
                indices[goes_left],
                lower,
                np.where(column_mask, threshold, upper),
                remaining_depth - 1,
            )
        )
        stack.append(
            (
                indices[~goes_left],
                np.where(column_mask, threshold, lower),
                upper,
                remaining_depth - 1,
            )
        )


def _find_best_split(
    features: np.ndarray, target: np.ndarray, min_leaf: int
) -> tuple[int, float] | None:
    """Return the column and threshold that most reduce squared error, or None if no split does."""
    order = features.argsort(axis=0, kind="stable")
    values = np.take_along_axis(features, order, axis=0)
    num_left = np.arange(1, len(target))[:, None]
    num_right = len(target) - num_left
    gain = (target - target.mean())[order].cumsum(axis=0)[:-1] ** 2 / (
        num_left * num_right
    )
    gain[(values[:-1] == values[1:]) | (np.minimum(num_left, num_right) < min_leaf)] = (
        0.0
    )
    row, column = np.unravel_index(gain.argmax(), gain.shape)
    if gain[row, column] <= 0:
        return None
    return column, (values[row, column] + values[row + 1, column]) / 2
