"""Leaf-limited decision trees and random forests, grown best-first by splitting the highest-gain leaf (Shi, 2007).

Splitting one leaf at a time would take one pass per leaf. Instead, each pass aggregates histograms for all open leaves
of all trees, and each tree is then rebuilt best-first from the splits known so far. An earlier split is dropped if
better ones are found in other branches. Once no leaf is open, the tree matches the result of sequential best-first
growth, and the number of passes is roughly its depth.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np

from cohortspark.batches import register_pickle_by_value
from cohortspark.ml.forest import (
    SUMS_PER_PASS,
    ForestClassifier,
    ForestRegressor,
    Nodes,
    encode_targets,
    tree_by_tree,
)
from cohortspark.ml.training import ArrayModel, Passes, TrainingShape, UnfittableError

register_pickle_by_value(__name__)

# Candidate thresholds are quantiles of a sample capped at roughly this many values. Splits are evaluated on all rows.
_SAMPLED_NUMBERS = 1 << 22
_ROUNDING = 1e-12


@dataclass(frozen=True)
class BestFirstTreeBuilder:
    """Grows trees by choosing each split from ``tried`` random features, each with fewer than ``max_bins`` thresholds.

    If ``sampling_rate`` is set, each tree is trained on a Poisson bootstrap sample with that mean count per row.
    """

    max_leaves: int
    tried: int
    max_depth: int | None = None
    split_rows: int = 2
    leaf_rows: int = 1
    max_bins: int = 64
    seed: int = 0
    criterion: str | None = None
    n_trees: int = 1
    sampling_rate: float | None = None

    def fit(self, passes: Passes) -> ArrayModel:
        shape = passes.shape
        criteria = (
            ["gini", "entropy", "log_loss"] if shape.n_classes else ["squared_error"]
        )
        if self.criterion not in (None, *criteria):
            raise ValueError(
                f"Unknown criterion {self.criterion!r}; choose from {criteria}"
            )
        if self.n_trees < 1 or min(self.max_leaves, self.max_bins) < 2:
            raise ValueError("Expected at least one tree, two leaves and two bins")
        thresholds = compute_candidate_thresholds(passes, self.max_bins, self.seed)
        trees = [
            _Tree(self, tree_index, thresholds) for tree_index in range(self.n_trees)
        ]
        sums_per_leaf = self.tried * thresholds.shape[1] * (max(shape.n_classes, 1) + 2)
        while requests := list(
            _build_split_requests(trees, max(1, SUMS_PER_PASS // sums_per_leaf))
        ):
            n_sums = sums_per_leaf * sum(len(request.leaves) for request in requests)
            compute_histograms = partial(self._histograms, requests, thresholds, shape)
            for request, histograms in zip(
                requests,
                passes.total(compute_histograms, n_sums, partial(tree_by_tree, np.add)),
            ):
                trees[request.tree].learn(request, histograms)
        return _build_forest_model(
            [tree for tree in trees if tree.root.sums[-2] > 0], shape
        )

    def _histograms(
        self,
        requests: list["_Request"],
        thresholds: np.ndarray,
        shape: TrainingShape,
        x: np.ndarray,
        y: np.ndarray,
    ) -> list[np.ndarray]:
        """Return the weighted target sums, total weight and row count per tree, leaf, candidate feature and bin."""
        bins = np.column_stack(
            [np.searchsorted(edges, values) for edges, values in zip(thresholds, x.T)]
        )
        targets = encode_targets(y, shape.n_classes)
        if shape.class_weights:
            targets *= np.take(shape.class_weights, y.astype(int))[:, None]
        # Seed with the chunk's checksum so that sampling is deterministic across passes and task retries.
        checksum = zlib.crc32(x.tobytes(), zlib.crc32(y.tobytes()))
        histograms = []
        for tree, nodes, leaves, features in requests:
            rows, leaf_indices = nodes.rows_in(leaves, x)
            sample_counts = np.ones(len(rows))
            if self.sampling_rate:
                sample_counts = np.random.default_rng(
                    [self.seed, tree, checksum]
                ).poisson(self.sampling_rate, len(y))[rows]
                rows = rows[sample_counts > 0]
                leaf_indices = leaf_indices[sample_counts > 0]
                sample_counts = sample_counts[sample_counts > 0]
            histogram_indices = leaf_indices[:, None] * self.tried + np.arange(
                self.tried
            )
            flat_indices = (
                histogram_indices * thresholds.shape[1]
                + bins[rows[:, None], features[leaf_indices]]
            ).ravel()
            columns = [
                *np.repeat(targets[rows].T * sample_counts, self.tried, axis=1),
                None,
            ]
            sums = [
                np.bincount(flat_indices, column, features.size * thresholds.shape[1])
                for column in columns
            ]
            histograms.append(
                np.column_stack(sums).reshape(
                    *features.shape, thresholds.shape[1], len(sums)
                )
            )
        return histograms

    def gains(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each split's weighted impurity decrease given its left and right sums, or 0 for an invalid split."""
        weights = [
            np.where(side[..., -2] > 0, side[..., -2], 1) for side in (left, right)
        ]
        left_mean, right_mean = (
            side[..., :-2] / weight[..., None]
            for side, weight in zip((left, right), weights)
        )
        if self.criterion in ("entropy", "log_loss"):
            gains = _entropy(left + right) - _entropy(left) - _entropy(right)
        else:
            gains = (
                math.prod(weights)
                / sum(weights)
                * ((left_mean - right_mean) ** 2).sum(axis=-1)
            )
        min_sums = np.minimum(left, right)
        n_rows = left[..., -1] + right[..., -1]
        is_valid = (
            (min_sums[..., -2] > 0)
            & (min_sums[..., -1] >= self.leaf_rows)
            & (n_rows >= self.split_rows)
        )
        return np.where(
            is_valid
            & (abs(left_mean - right_mean) > _ROUNDING * abs(left_mean)).any(axis=-1),
            gains,
            0,
        )


class _Request(NamedTuple):
    """The open ``leaves`` of one tree to evaluate in a pass, and the candidate ``features`` for each."""

    tree: int
    nodes: Nodes
    leaves: np.ndarray
    features: np.ndarray


@dataclass
class _Node:
    """A tree node, open while it has ``untried`` features. After its leading 1, ``path`` has one bit per branch."""

    path: int
    untried: int
    sums: np.ndarray | None = None
    gain: float = 0.0
    feature: int = 0
    threshold: float = math.inf
    children: tuple["_Node", ...] = ()


class _Tree:
    """A growing tree. ``root`` holds all splits found so far; ``placed`` lists the nodes within the leaf limit."""

    def __init__(
        self, builder: BestFirstTreeBuilder, tree_index: int, thresholds: np.ndarray
    ) -> None:
        self._growth = builder
        self._number = tree_index
        self._cuts = thresholds
        self.root = _Node(path=1, untried=len(thresholds))
        self._lay_out()

    def nodes(self, size: int) -> Nodes:
        nodes = Nodes.unsplit(size)
        for step, node_index in enumerate(self._split_places):
            for array, value in zip(
                nodes,
                (
                    self.placed[node_index].feature,
                    self.placed[node_index].threshold,
                    2 * step + 1,
                ),
            ):
                array[node_index] = value
        return nodes

    def request(self, n_leaves: int) -> _Request:
        leaves = self.open_leaves[:n_leaves]
        features = [self._next_inputs(self.placed[leaf]) for leaf in leaves]
        return _Request(
            self._number,
            self.nodes(len(self.placed)),
            np.array(leaves),
            np.array(features),
        )

    def learn(self, request: _Request, histograms: np.ndarray) -> None:
        """Record the best split of each evaluated leaf. A leaf without one tries more features in the next pass."""
        left = histograms.cumsum(axis=2)[:, :, :-1]
        right = histograms[:, :, ::-1].cumsum(axis=2)[:, :, -2::-1]
        for row, gains in enumerate(self._growth.gains(left, right)):
            node, (best_candidate, best_bin) = self.placed[
                request.leaves[row]
            ], np.unravel_index(gains.argmax(), gains.shape)
            node.sums, node.untried = histograms[row, 0].sum(axis=0), max(
                node.untried - self._growth.tried, 0
            )
            if gains[best_candidate, best_bin] > 0:
                node.untried, node.gain, node.feature = (
                    0,
                    gains[best_candidate, best_bin],
                    request.features[row, best_candidate],
                )
                node.threshold = self._cuts[node.feature, best_bin]
                child_sums = enumerate(
                    side[row, best_candidate, best_bin].copy() for side in (left, right)
                )
                node.children = tuple(
                    self._leaf(2 * node.path + branch, sums)
                    for branch, sums in child_sums
                )
        self._lay_out()

    def _leaf(self, path: int, sums: np.ndarray) -> _Node:
        builder, target_sums = self._growth, sums[:-2]
        is_pure = len(target_sums) > 1 and np.count_nonzero(target_sums) == 1
        is_at_max_depth = path.bit_length() > (builder.max_depth or math.inf)
        is_terminal = (
            is_pure
            or is_at_max_depth
            or sums[-1] < max(builder.split_rows, 2 * builder.leaf_rows)
        )
        return _Node(path, 0 if is_terminal else len(self._cuts), sums)

    def _next_inputs(self, node: _Node) -> np.ndarray:
        """Return the node's next candidate features, seeded by its path so that they do not depend on the pass."""
        shuffled = np.random.default_rng(
            [self._growth.seed, self._number, node.path]
        ).permutation(len(self._cuts))
        return np.sort(np.roll(shuffled, node.untried)[: self._growth.tried])

    def _lay_out(self) -> None:
        self.placed, self._split_places, leaf_heap = (
            [self.root],
            [],
            [(-self.root.gain, 0)],
        )
        while len(leaf_heap) < self._growth.max_leaves and leaf_heap[0][0] < 0:
            self._split_places.append(heappop(leaf_heap)[1])
            for child in self.placed[self._split_places[-1]].children:
                heappush(leaf_heap, (-child.gain, len(self.placed)))
                self.placed.append(child)
        # At the leaf limit, the last two leaves would never be split regardless of their gain, so skip them.
        candidates = (
            self.placed[:-2]
            if len(leaf_heap) == self._growth.max_leaves
            else self.placed
        )
        self.open_leaves = [
            node_index for node_index, node in enumerate(candidates) if node.untried
        ]


def compute_candidate_thresholds(
    passes: Passes, max_bins: int, seed: int
) -> np.ndarray:
    """Return each feature's upper bin edges in ascending order, padded with infinity."""
    return _compute_thresholds(
        passes.sample(max(_SAMPLED_NUMBERS // passes.shape.n_features, 64), seed),
        max_bins,
    )


def _compute_thresholds(sample: np.ndarray, max_bins: int) -> np.ndarray:
    """Return each feature's upper bin edges, at midpoints between adjacent values. The last edge is infinite."""
    thresholds = []
    for column in sample.T:
        values, counts = np.unique(column, return_counts=True)
        split_indices = np.arange(len(values) - 1)
        if len(values) > max_bins:
            quantile_indices = np.searchsorted(
                counts.cumsum(), np.arange(1, max_bins) * len(column) / max_bins
            )
            split_indices = np.unique(np.minimum(quantile_indices, len(values) - 2))
        midpoints = values[split_indices] / 2 + values[split_indices + 1] / 2
        thresholds.append(
            np.where(
                midpoints < values[split_indices + 1], midpoints, values[split_indices]
            )
        )
    width = max(1, *map(len, thresholds)) + 1
    return np.array(
        [
            np.pad(edges, (0, width - len(edges)), constant_values=math.inf)
            for edges in thresholds
        ]
    )


def _build_split_requests(trees: list[_Tree], n_leaves: int) -> Iterator[_Request]:
    for tree in trees:
        if tree.open_leaves and n_leaves > 0:
            yield tree.request(n_leaves)
            n_leaves -= len(tree.open_leaves)


def _entropy(sums: np.ndarray) -> np.ndarray:
    terms = sums * np.log(np.where(sums > 0, sums, 1))
    return terms[..., -2] - terms[..., :-2].sum(axis=-1)


def _build_forest_model(trees: list[_Tree], shape: TrainingShape) -> ArrayModel:
    if not trees:
        raise UnfittableError("No tree drew a row with any weight")
    size = max(len(tree.placed) for tree in trees)
    nodes = dict(zip(Nodes._fields, zip(*(tree.nodes(size) for tree in trees))))
    sums = [np.array([node.sums for node in tree.placed]) for tree in trees]
    means = [
        np.pad(
            tree_sums[:, :-2] / tree_sums[:, -2:-1],
            ((0, size - len(tree_sums)), (0, 0)),
        )
        for tree_sums in sums
    ]
    return (ForestClassifier if shape.n_classes else ForestRegressor)(
        means=means, **nodes
    )
