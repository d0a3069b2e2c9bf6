"""A small decision tree for binary classification, serialized with the tasks that use it."""

from typing import NamedTuple, Union

import numpy as np

Tree = Union["Split", bool]


class Split(NamedTuple):
    """An internal node that routes rows to `low` if feature <= threshold, otherwise to `high`."""

    feature: int
    threshold: float
    low: Tree
    high: Tree


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int
) -> Tree:
    """Fit a tree by Gini impurity. Leaves predict the majority class, or False if tied or empty."""
    size, positives = len(labels), int(labels.sum())
    majority = 2 * positives > size
    if max_depth == 0 or positives in (0, size):
        return majority

    def impurity(n_positives: np.ndarray | int, n_rows: np.ndarray | int) -> np.ndarray:
        return n_positives * (n_rows - n_positives) / n_rows

    order = np.argsort(features.T, axis=1, kind="stable")
    values = np.take_along_axis(features.T, order, axis=1)
    low_positives = np.cumsum(labels[order], axis=1)[:, :-1]
    n_low = np.arange(1, size)
    costs = impurity(low_positives, n_low) + impurity(
        positives - low_positives, size - n_low
    )
    is_valid = (values[:, 1:] > values[:, :-1]) & (
        np.minimum(n_low, size - n_low) >= min_leaf
    )
    if not is_valid.any():
        return majority

    feature, split_index = np.unravel_index(
        np.where(is_valid, costs, np.inf).argmin(), costs.shape
    )
    threshold = float(values[feature, split_index : split_index + 2].mean())
    is_low = features[:, feature] <= threshold
    low = fit_tree(features[is_low], labels[is_low], max_depth - 1, min_leaf)
    high = fit_tree(features[~is_low], labels[~is_low], max_depth - 1, min_leaf)
    return low if low == high else Split(int(feature), threshold, low, high)


def predict(tree: Tree, features: list[float]) -> bool:
    """Predict the label for one row."""
    while not isinstance(tree, bool):
        tree = tree.low if features[tree.feature] <= tree.threshold else tree.high
    return tree
