"""Extremely randomised trees (Geurts, Ernst and Wehenkel, 2006) with a maximum leaf count.

All trees are grown together on the full dataset. Each iteration takes two passes: one for the feature ranges in every
new leaf, from which thresholds are sampled, and one for the gains of those candidate splits. Each tree then applies the
top half of its pending splits, so the leaf budget goes to the highest gains in O(log(max_leaf_nodes)) iterations.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np

from cohortspark.batches import register_pickle_by_value
from cohortspark.ml.forest import (
    SUMS_PER_PASS,
    ForestClassifier,
    ForestRegressor,
    Nodes,
    resolve_max_features,
    encode_targets,
    tree_by_tree,
)
from cohortspark.ml.training import ArrayModel, Passes

register_pickle_by_value(__name__)


class _Split(NamedTuple):
    gain: float
    leaf: int
    feature: int
    threshold: float
    sides: np.ndarray


def fit_extra_trees(
    passes: Passes,
    *,
    max_features: int | float | str | None,
    n_estimators: int = 100,
    max_leaf_nodes: int = 256,
    max_depth: int | None = None,
    min_samples_leaf: int = 1,
    random_state: int = 0,
) -> ArrayModel:
    """Fit extra trees, choosing each split by Gini impurity or variance among ``max_features`` random candidates."""
    shape = passes.shape
    if n_estimators < 1 or not max_leaf_nodes or max_leaf_nodes < 2:
        raise ValueError(
            "Expected at least one tree, and a limit of at least two leaves, which bounds the model"
        )
    n_split_features = resolve_max_features(max_features, shape.n_features)
    n_stats = max(shape.n_classes, 1) + 1
    root_sums = passes.total(
        lambda _, y: encode_targets(y, shape.n_classes).sum(axis=0), n_stats
    )
    rngs = np.random.default_rng(random_state).spawn(n_estimators)
    trees = [
        _GrowingTree(
            root_sums,
            max_leaf_nodes,
            max_depth or max_leaf_nodes,
            min_samples_leaf,
            rng,
        )
        for rng in rngs
    ]

    sums_per_leaf = max(2 * shape.n_features, n_split_features * n_stats)
    while active_trees := list(
        _select_trees_within_budget(trees, SUMS_PER_PASS // sums_per_leaf)
    ):
        n_sums = sums_per_leaf * sum(len(tree.fresh) for tree in active_trees)
        frontiers = [(tree.nodes, tree.fresh) for tree in active_trees]
        ranges = passes.total(
            partial(_ranges, frontiers), n_sums, partial(tree_by_tree, np.minimum)
        )
        candidates = [
            tree.draw_splits(tree_ranges, n_split_features)
            for tree, tree_ranges in zip(active_trees, ranges)
        ]
        left_sums_by_tree = passes.total(
            partial(_compute_left_sums, frontiers, candidates, shape.n_classes),
            n_sums,
            partial(tree_by_tree, np.add),
        )
        for tree, tree_candidates, left_sums in zip(
            active_trees, candidates, left_sums_by_tree
        ):
            tree.grow(*tree_candidates, left_sums)
    nodes = dict(zip(Nodes._fields, zip(*(tree.nodes for tree in trees))))
    means = [tree.sums[:, :-1] / np.maximum(tree.sums[:, -1:], 1) for tree in trees]
    return (ForestClassifier if shape.n_classes else ForestRegressor)(
        means=means, **nodes
    )


class _GrowingTree:
    """A partial tree. ``sums`` holds per-node target sums and row counts; ``fresh`` lists unevaluated leaves."""

    def __init__(
        self,
        root_sums: np.ndarray,
        max_leaf_nodes: int,
        depth: int,
        min_samples_leaf: int,
        rng: np.random.Generator,
    ) -> None:
        max_nodes = 2 * max_leaf_nodes - 1
        self.nodes = Nodes.unsplit(max_nodes)
        self.sums = np.tile(root_sums, (max_nodes, 1))
        self.fresh = np.array([0])
        self._depth_left = np.full(max_nodes, depth)
        self._leaf_rows = max(min_samples_leaf, 1)
        self._draw = rng
        self._used, self._waiting = 1, []

    def draw_splits(
        self, ranges: np.ndarray, n_split_features: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample candidate features and thresholds for each new leaf. Features constant in a leaf are picked last."""
        mins, negated_maxes = np.split(ranges, 2, axis=1)
        features = np.argsort(self._draw.random(mins.shape) + (mins == -negated_maxes))[
            :, :n_split_features
        ]
        low = np.take_along_axis(mins, features, 1)
        high = -np.take_along_axis(negated_maxes, features, 1)
        return features, np.minimum(
            self._draw.uniform(low, high), np.nextafter(high, low)
        )

    def grow(
        self, features: np.ndarray, thresholds: np.ndarray, left_sums: np.ndarray
    ) -> None:
        right_sums = self.sums[self.fresh, None] - left_sums
        n_left = left_sums[..., -1]
        n_right = right_sums[..., -1]
        left_means, right_means = (
            sums[..., :-1] / np.maximum(sums[..., -1:], 1)
            for sums in (left_sums, right_sums)
        )
        gains = (
            n_left
            * n_right
            / (n_left + n_right)
            * ((left_means - right_means) ** 2).sum(axis=2)
        )
        gains[np.minimum(n_left, n_right) < self._leaf_rows] = 0
        for leaf, best_index in zip(self.fresh, enumerate(gains.argmax(axis=1))):
            if gains[best_index] > 0:
                child_sums = np.array([left_sums[best_index], right_sums[best_index]])
                self._waiting.append(
                    _Split(
                        gains[best_index],
                        leaf,
                        features[best_index],
                        thresholds[best_index],
                        child_sums,
                    )
                )

        self._waiting.sort(key=lambda split: split.gain)
        first_new_node = self._used
        for _ in range(
            min(
                math.ceil(len(self._waiting) / 2),
                (len(self.sums) - first_new_node) // 2,
            )
        ):
            self._apply(self._waiting.pop())
        self.fresh = first_new_node + np.flatnonzero(
            self._depth_left[first_new_node : self._used]
        )

    @property
    def is_growing(self) -> bool:
        return self._used < len(self.sums) and bool(len(self.fresh) or self._waiting)

    def _apply(self, split: _Split) -> None:
        children = slice(self._used, self._used + 2)
        for array, value in zip(
            self.nodes, (split.feature, split.threshold, children.start)
        ):
            array[split.leaf] = value
        self.sums[children], self._depth_left[children] = (
            split.sides,
            self._depth_left[split.leaf] - 1,
        )
        self._used = children.stop


def _select_trees_within_budget(
    trees: list[_GrowingTree], leaf_budget: int
) -> Iterator[_GrowingTree]:
    for tree in trees:
        if tree.is_growing and leaf_budget >= 0:
            leaf_budget -= len(tree.fresh)
            yield tree


def _ranges(asked: list[tuple], x: np.ndarray, _: np.ndarray) -> list[np.ndarray]:
    """Return the minimum and negated maximum of every feature, per tree and new leaf."""
    signed_features = np.vstack([x.T, -x.T]).copy()
    ranges = []
    for nodes, new_leaves in asked:
        row_indices, leaf_positions = nodes.rows_in(new_leaves, x)
        mins = np.full((len(signed_features), len(new_leaves)), math.inf)
        for feature_mins, values in zip(mins, signed_features):
            np.minimum.at(feature_mins, leaf_positions, values[row_indices])
        ranges.append(mins.T)
    return ranges


def _compute_left_sums(
    asked: list[tuple],
    trials: list[tuple],
    n_classes: int,
    x: np.ndarray,
    y: np.ndarray,
) -> list:
    """Return the left child's target sums and row count, per tree, new leaf and candidate split."""
    targets, sums = encode_targets(y, n_classes), []
    for (nodes, new_leaves), (features, thresholds) in zip(asked, trials):
        row_indices, leaf_positions = nodes.rows_in(new_leaves, x)
        left_rows, split_indices = np.nonzero(
            x[row_indices[:, None], features[leaf_positions]]
            <= thresholds[leaf_positions]
        )
        flat_indices = leaf_positions[left_rows] * features.shape[1] + split_indices
        totals = [
            np.bincount(flat_indices, column, features.size)
            for column in targets[row_indices[left_rows]].T
        ]
        sums.append(np.column_stack(totals).reshape(*features.shape, len(totals)))
    return sums
