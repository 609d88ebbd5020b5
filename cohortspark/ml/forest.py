"""Array-based decision tree models and traversal helpers shared by this library's tree learners."""

import math
from typing import NamedTuple

import numpy as np

from cohortspark.batches import register_pickle_by_value
from cohortspark.ml.training import (
    ArrayClassifier,
    ArrayRegressor,
    add_intercept_column,
)

register_pickle_by_value(__name__)

# Approximate cap on the number of values aggregated per pass, which limits how many leaves a pass evaluates.
SUMS_PER_PASS = 1 << 22


class Nodes(NamedTuple):
    """Tree nodes. Rows go to ``child``, or ``child + 1`` if ``feature`` exceeds ``threshold``. Leaves self-loop."""

    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray

    @classmethod
    def unsplit(cls, n_nodes: int) -> "Nodes":
        return cls(
            np.zeros(n_nodes, int), np.full(n_nodes, math.inf), np.arange(n_nodes)
        )

    def leaves_of(self, x: np.ndarray) -> np.ndarray:
        values = x.ravel()
        row_offsets = np.arange(len(x)) * x.shape[1]
        nodes = np.zeros(len(x), int)
        while True:
            next_nodes = self.child[nodes] + (
                values[row_offsets + self.feature[nodes]] > self.threshold[nodes]
            )
            if np.array_equal(next_nodes, nodes):
                return nodes
            nodes = next_nodes

    def rows_in(
        self, leaves: np.ndarray, x: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the rows that reach one of ``leaves``, and the position of each row's leaf in it."""
        position_by_node = np.full(len(self.child), -1)
        position_by_node[leaves] = np.arange(len(leaves))
        leaf_positions = position_by_node[self.leaves_of(x)]
        return np.flatnonzero(leaf_positions >= 0), leaf_positions[leaf_positions >= 0]


class ForestRegressor(ArrayRegressor):
    """Predicts the mean leaf value across trees."""

    @staticmethod
    def outputs(x: np.ndarray, **arrays: np.ndarray) -> np.ndarray:
        return _average_leaf_values(x, **arrays)


class ForestClassifier(ArrayClassifier):
    """Outputs the leaf class proportions, averaged across trees, as both margins and probabilities."""

    @staticmethod
    def outputs(x: np.ndarray, **arrays: np.ndarray) -> np.ndarray:
        return np.tile(_average_leaf_values(x, **arrays), 2)


def resolve_max_features(
    max_features: int | float | str | None, n_features: int
) -> int:
    """Convert a count, a fraction, 'sqrt', 'log2' or None (all features) to a feature count."""
    presets = {
        "sqrt": math.isqrt(n_features),
        "log2": n_features.bit_length() - 1,
        None: n_features,
    }
    if isinstance(max_features, float):
        return min(max(1, math.floor(max_features * n_features)), n_features)
    return min(max(1, int(presets.get(max_features, max_features))), n_features)


def encode_targets(y: np.ndarray, n_classes: int) -> np.ndarray:
    """Return one-hot labels or the regression target, followed by a column of ones.

    Gini impurity equals the summed variance of the one-hot columns.
    """
    return add_intercept_column(
        np.equal.outer(y, np.arange(n_classes)) if n_classes else y
    )


def tree_by_tree(
    combine: np.ufunc, ours: list[np.ndarray], theirs: list[np.ndarray]
) -> list[np.ndarray]:
    return list(map(combine, ours, theirs))


def _average_leaf_values(
    x: np.ndarray, means: np.ndarray, **nodes: np.ndarray
) -> np.ndarray:
    trees = map(Nodes, *(nodes[name] for name in Nodes._fields))
    return sum(values[tree.leaves_of(x)] for tree, values in zip(trees, means)) / len(
        means
    )
