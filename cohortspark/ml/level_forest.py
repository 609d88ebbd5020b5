"""A replacement for MLlib's random forest classifier on large tables, trained with one pass per tree level.

MLlib routes each row through every tree, including trees that did not sample it, which scatters memory access across
the histograms of thousands of nodes. Here each task processes one tree at a time, using only that tree's sampled rows.
The hyperparameters have the same meaning as in MLlib, but the random samples differ.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.classification import RandomForestClassifier

from cohortspark.batches import register_pickle_by_value
from cohortspark.ml.best_first import compute_candidate_thresholds
from cohortspark.ml.forest import ForestClassifier, Nodes
from cohortspark.ml.training import Passes, TrainingShape

register_pickle_by_value(__name__)

# Below this value of rows times trees, startup overhead makes this implementation slower than MLlib.
MIN_TREE_ROWS = 10_000_000

# Per-task limits on the histogram counts for one forest level and on the feature values in one chunk of rows.
_MAX_COUNTS, _CHUNK_NUMBERS = 1 << 24, 1 << 23
_MAX_FEATURES, _MAX_BINS = 256, 256
_COUNTS_PER_CONCLUSION = 1 << 20
_ROUNDING = 1e-12


@dataclass(frozen=True)
class LevelForest:
    """Level-wise random forest trainer.

    Each tree samples a fraction ``rate`` of the rows on average and splits on the best of ``tried`` random features.
    """

    n_trees: int
    depth: int
    tried: int
    leaf_rows: int
    max_bins: int
    impurity: str
    bootstrap: bool
    rate: float
    seed: int

    @classmethod
    def replacing(
        cls, estimator: Estimator, shape: TrainingShape
    ) -> "LevelForest | None":
        """Return a trainer equivalent to ``estimator``, or None if it is unsupported.

        Requires a random forest classifier, enough rows, and a deepest level that fits in one task.
        """
        if (
            not isinstance(estimator, RandomForestClassifier)
            or shape.n_rows * estimator.getNumTrees() < MIN_TREE_ROWS
        ):
            return None
        width = shape.n_features
        strategy = estimator.getFeatureSubsetStrategy()
        subset_sizes = {
            "all": width,
            "sqrt": math.ceil(math.sqrt(width)),
            "log2": max(1, (width - 1).bit_length()),
        }
        subset_size = (
            min(int(strategy), width)
            if strategy.isdigit()
            else subset_sizes.get(strategy, 0)
        )
        tree_params = (
            estimator.getMaxDepth(),
            subset_size,
            estimator.getMinInstancesPerNode(),
            estimator.getMaxBins(),
            estimator.getImpurity(),
        )
        sampling_params = (
            estimator.getBootstrap(),
            estimator.getSubsamplingRate(),
            estimator.getSeed() or 0,
        )
        forest = cls(estimator.getNumTrees(), *tree_params, *sampling_params)
        is_supported = (
            forest.impurity in ("gini", "entropy")
            and 0 < forest.rate <= 1
            and forest.seed >= 0
        )
        is_narrow = (
            0 < subset_size
            and width <= _MAX_FEATURES
            and 2 <= forest.max_bins <= _MAX_BINS
        )
        is_shallow = (
            0 < forest.depth
            and forest._n_counts(forest.depth - 1, shape.n_classes) <= _MAX_COUNTS
        )
        return forest if is_supported and is_narrow and is_shallow else None

    def fit(self, passes: Passes) -> ForestClassifier:
        """Fit the forest. Nodes are indexed in level order as in a full tree; thresholds are bin indices until the end."""
        shape = passes.shape
        n_nodes = 2 ** (self.depth + 1) - 1
        bin_edges = compute_candidate_thresholds(passes, self.max_bins, self.seed)
        weights = np.array(shape.class_weights)
        nodes = Nodes(
            *(np.tile(array, (self.n_trees, 1)) for array in Nodes.unsplit(n_nodes))
        )
        counts = np.zeros((self.n_trees, n_nodes, shape.n_classes))
        rng = np.random.default_rng(self.seed)
        with passes.in_blocks() as blocks:
            for level in range(self.depth):
                features = rng.random(
                    (self.n_trees, 2**level, shape.n_features)
                ).argsort()[..., : self.tried]
                n_groups = math.ceil(
                    self._n_counts(level, shape.n_classes) / _COUNTS_PER_CONCLUSION
                )
                groups = np.array_split(
                    np.arange(self.n_trees), min(n_groups, self.n_trees)
                )
                map_fn = partial(
                    self._histograms,
                    nodes,
                    features.astype(np.uint8),
                    groups,
                    bin_edges,
                    shape.n_classes,
                )
                reduce_fns = [partial(self._best_splits, weights)] * len(groups)
                splits = blocks.concluded(
                    map_fn, reduce_fns, _CHUNK_NUMBERS // shape.n_features
                )
                is_split, subset_indices, bins, left, right = map(
                    np.concatenate, zip(*splits)
                )
                trees, positions = np.nonzero(is_split)
                parents = positions + 2**level - 1
                counts[:, 2**level - 1 : 2 ** (level + 1) - 1] = left + right
                counts[trees, 2 * parents + 1], counts[trees, 2 * parents + 2] = (
                    left[is_split],
                    right[is_split],
                )
                nodes.feature[trees, parents] = features[
                    trees, positions, subset_indices[is_split]
                ]
                nodes.threshold[trees, parents], nodes.child[trees, parents] = (
                    bins[is_split],
                    2 * parents + 1,
                )
                if not is_split.any():
                    break
        means = _normalize_counts(counts * weights)
        _prune_redundant_splits(nodes, means.argmax(axis=-1))
        is_internal = np.isfinite(nodes.threshold)
        nodes.threshold[is_internal] = bin_edges[
            nodes.feature[is_internal], nodes.threshold[is_internal].astype(int)
        ]
        nonempty = means[:, 0].any(axis=1)
        return ForestClassifier(
            means=means[nonempty],
            **{name: array[nonempty] for name, array in nodes._asdict().items()},
        )

    def _n_counts(self, level: int, n_classes: int) -> int:
        return self.n_trees * 2**level * self.tried * self.max_bins * n_classes

    def _histograms(
        self,
        nodes: Nodes,
        features: np.ndarray,
        groups: list[np.ndarray],
        bin_edges: np.ndarray,
        n_classes: int,
        x: np.ndarray,
        y: np.ndarray,
    ) -> list[np.ndarray]:
        """For each tree group, count sampled rows by tree, candidate feature, node in this level, class and bin."""
        bins = np.column_stack(
            [
                np.searchsorted(edges, values).astype(np.uint8)
                for edges, values in zip(bin_edges, x.T)
            ]
        )
        bins, classes, n_nodes = bins.ravel(), y.astype(int), features.shape[1]
        # Seed from the chunk's checksum so that sampling is identical across passes and task retries.
        checksum = zlib.crc32(bins, zlib.crc32(classes))
        hist_shape = (n_nodes, n_classes, bin_edges.shape[1])

        def build_histogram(tree: int) -> np.ndarray:
            rows = self._drawn(
                np.random.default_rng([self.seed, tree, checksum]), len(y)
            )
            row_starts, node_ids = rows * x.shape[1], np.zeros(len(rows), int)
            feature, threshold, child = (array[tree] for array in nodes)
            for _ in range(n_nodes.bit_length() - 1):
                node_ids = child[node_ids] + (
                    bins[row_starts + feature[node_ids]] > threshold[node_ids]
                )
            is_active = node_ids >= n_nodes - 1
            positions, row_starts = (
                node_ids[is_active] - (n_nodes - 1),
                row_starts[is_active],
            )
            offsets = (
                positions * n_classes + classes[rows[is_active]]
            ) * bin_edges.shape[1]
            flat_indices = (
                offsets + bins[row_starts + candidates[positions]]
                for candidates in features[tree].T.astype(int)
            )
            return np.array(
                [
                    np.bincount(idx, None, math.prod(hist_shape)).reshape(hist_shape)
                    for idx in flat_indices
                ],
                np.int32,
            )

        return [np.stack([build_histogram(tree) for tree in group]) for group in groups]

    def _drawn(self, rng: np.random.Generator, n_rows: int) -> np.ndarray:
        """Sample row indices for one tree.

        Bootstrapping uses a Poisson sample size, so each row's count is Poisson-distributed regardless of chunking.
        """
        if self.bootstrap:
            return rng.integers(n_rows, size=rng.poisson(self.rate * n_rows))
        return np.flatnonzero(rng.random(n_rows) < self.rate)

    def _best_splits(
        self, weights: np.ndarray, histograms: Iterator[np.ndarray]
    ) -> tuple[np.ndarray, ...]:
        """Return, per tree and node: whether to split, the best candidate feature and bin, and both children's counts."""
        counts = reduce(
            np.add, histograms, next(histograms).astype(np.int64)
        ).transpose(0, 2, 1, 4, 3)
        n_bins = counts.shape[3]
        cumulative = counts.cumsum(axis=3)
        left = cumulative.reshape(*counts.shape[:2], -1, len(weights))
        total = left[:, :, -1:]
        right = total - left
        gains = (
            self._impurity(total * weights)
            - self._impurity(left * weights)
            - self._impurity(right * weights)
        )
        gains[
            np.minimum(left.sum(axis=-1), right.sum(axis=-1)) < max(self.leaf_rows, 1)
        ] = 0
        best = gains.argmax(axis=-1)
        child_counts = (
            np.take_along_axis(side, best[..., None, None], axis=2)[:, :, 0]
            for side in (left, right)
        )
        return (
            gains.max(axis=-1) > _ROUNDING * (total[:, :, 0] @ weights),
            *np.divmod(best, n_bins),
            *child_counts,
        )

    def _impurity(self, sums: np.ndarray) -> np.ndarray:
        """Return the impurity of the weighted class counts, multiplied by their total."""
        proportions = _normalize_counts(sums)
        losses = (
            1 - proportions
            if self.impurity == "gini"
            else -np.log(np.where(proportions > 0, proportions, 1))
        )
        return (sums * losses).sum(axis=-1)


def _prune_redundant_splits(nodes: Nodes, majority_class: np.ndarray) -> None:
    """Prune splits whose two leaves have the same majority class, working bottom-up as MLlib does."""
    for parent in reversed(range(majority_class.shape[1] // 2)):
        left, right = 2 * parent + 1, 2 * parent + 2
        has_two_leaves = (
            (nodes.child[:, parent] == left)
            & (nodes.child[:, left] == left)
            & (nodes.child[:, right] == right)
        )
        prune_mask = has_two_leaves & (
            majority_class[:, left] == majority_class[:, right]
        )
        nodes.threshold[prune_mask, parent], nodes.child[prune_mask, parent] = (
            math.inf,
            parent,
        )


def _normalize_counts(sums: np.ndarray) -> np.ndarray:
    totals = sums.sum(axis=-1, keepdims=True)
    return sums / np.where(totals > 0, totals, 1)
