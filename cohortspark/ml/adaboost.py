"""Multiclass AdaBoost on decision stumps (SAMME; Zhu et al., 2009) with exact split finding.

Sample weights are derived from the stumps fitted so far, so tasks recompute them in every pass: there is no weight
table to rewrite and no lineage to truncate. Each pass builds a weighted histogram per feature. Impurity is concave in
the bin sums, which gives a lower bound for any split inside a bin, and only bins that could beat the best bin edge are
subdivided in another pass. The data is therefore never globally sorted, and a stage takes one or a few passes.
"""

import math
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np

from cohortspark.batches import register_pickle_by_value
from cohortspark.ml.training import ArrayClassifier, Passes, softmax

register_pickle_by_value(__name__)

BINS_PER_PASS = 1 << 16

_SAMPLED_VALUES = 1 << 20
# Splits whose impurities are within this tolerance count as tied.
_TIE = 1e-10


class Stage(NamedTuple):
    """A decision stump that predicts ``left_class`` if ``feature`` is at most ``threshold``, else ``right_class``."""

    feature: int
    threshold: float
    left_class: int
    right_class: int
    error: float
    weight: float = 1.0

    def classes(self, x: np.ndarray) -> np.ndarray:
        return np.where(
            x[:, self.feature] <= self.threshold, self.left_class, self.right_class
        )


class AdaBoostModel(ArrayClassifier):
    """AdaBoost classifier in which a class's margin is the total weight of the stages that vote for it."""

    @property
    def stages(self) -> list[Stage]:
        return _to_stages(self.arrays)

    @staticmethod
    def outputs(
        x: np.ndarray, n_classes: np.ndarray, **fields: np.ndarray
    ) -> np.ndarray:
        votes = np.zeros((len(x), n_classes))
        for stage in _to_stages(fields):
            votes[np.arange(len(x)), stage.classes(x)] += stage.weight
        return np.hstack(
            [
                votes,
                softmax(
                    votes
                    * n_classes
                    / (n_classes - 1) ** 2
                    / (fields["weight"].sum() or 1)
                ),
            ]
        )


def fit_adaboost(
    passes: Passes, *, n_estimators: int = 50, learning_rate: float = 1.0
) -> AdaBoostModel:
    """Boosting ends early after a stage without error, and before one that is no better than chance."""
    if n_estimators < 1 or not learning_rate > 0:
        raise ValueError("The number of stages and the learning rate must be positive")
    with passes.in_blocks() as blocks:
        return _fit_adaboost(blocks, n_estimators, learning_rate)


def _fit_adaboost(
    passes: Passes, n_estimators: int, learning_rate: float
) -> AdaBoostModel:
    n_classes = passes.shape.n_classes
    stages = []
    log_total = math.log(passes.shape.n_rows)
    cuts = _initial_thresholds(
        passes.sample(max(_SAMPLED_VALUES // passes.shape.n_features, 64), seed=0)
    )
    while len(stages) < n_estimators:
        stage = _find_best_split(passes, cuts, stages, log_total)
        if stage is None or stage.error >= 1 - 1 / n_classes - 1e-12:
            break
        if not stage.error:
            stages.append(stage)
            break
        weight = learning_rate * math.log(
            (1 - stage.error) / stage.error * (n_classes - 1)
        )
        stages.append(stage._replace(weight=weight))
        log_total += np.logaddexp(
            math.log1p(-stage.error), math.log(stage.error) + weight
        )
    fields = {
        name: [getattr(stage, name) for stage in stages] for name in Stage._fields
    }
    return AdaBoostModel(n_classes=n_classes, **fields)


def _to_stages(fields: Mapping[str, np.ndarray]) -> list[Stage]:
    return [
        Stage(*values)
        for values in zip(*(fields[name].tolist() for name in Stage._fields))
    ]


def _initial_thresholds(sample: np.ndarray) -> dict[int, np.ndarray]:
    unique_values = [np.unique(column) for column in sample.T]
    stride = math.ceil(sum(map(len, unique_values)) / BINS_PER_PASS)
    return {feature: values[::stride] for feature, values in enumerate(unique_values)}


def _find_best_split(
    passes: Passes, cuts: dict[int, np.ndarray], stages: list[Stage], log_total: float
) -> Stage | None:
    """Return the split with the lowest weighted Gini impurity, or None if all features are constant."""
    n_classes, best_stage, best_impurity = passes.shape.n_classes, None, math.inf
    candidate_ranges = dict.fromkeys(cuts, np.array([[-math.inf, math.inf]]))
    while cuts:
        n_sums = sum(len(edges) + 1 for edges in cuts.values()) * (n_classes + 2)
        totals = passes.total(
            partial(_histograms, cuts, stages, log_total, n_classes),
            n_sums,
            _merge_histograms,
        )
        feature_totals = np.split(
            totals, np.cumsum([len(edges) + 1 for edges in cuts.values()])[:-1]
        )
        histograms = {
            feature: _FeatureHistogram(bin_totals)
            for feature, bin_totals in zip(cuts, feature_totals)
        }
        for feature, histogram in histograms.items():
            impurities = histogram.at_edges()
            if len(impurities) and impurities.min() < best_impurity - 1e-14:
                best_impurity, best_stage = impurities.min(), histogram.stage(
                    feature, int(impurities.argmin())
                )
        candidate_ranges = {
            feature: histogram.able_to_reach(
                best_impurity - _TIE, candidate_ranges[feature]
            )
            for feature, histogram in histograms.items()
        }
        candidate_ranges = {
            feature: ranges
            for feature, ranges in candidate_ranges.items()
            if len(ranges)
        }
        cuts_per_range = np.clip(
            BINS_PER_PASS // (sum(map(len, candidate_ranges.values())) or 1), 3, 1024
        )
        cuts = {
            feature: np.unique(np.linspace(*ranges.T, cuts_per_range))
            for feature, ranges in candidate_ranges.items()
        }
    return best_stage


class _FeatureHistogram:
    """The non-empty bins of one feature: their value ``ranges`` and the cumulative class weights on either side."""

    def __init__(self, histogram: np.ndarray) -> None:
        non_empty = histogram[histogram[:, 0] <= histogram[:, 1]]
        self.ranges = non_empty[:, :2]
        normalized_weights = np.pad(
            non_empty[:, 2:] / non_empty[:, 2:].sum(), ((1, 1), (0, 0))
        )
        self.left = normalized_weights[:-1].cumsum(axis=0)
        self.right = normalized_weights[:0:-1].cumsum(axis=0)[::-1]

    def at_edges(self) -> np.ndarray:
        """Return the impurity of splitting after each bin except the last."""
        return sum(
            _gini(side, _other_class_weights(side)).sum(axis=1)
            for side in (self.left[1:-1], self.right[1:-1])
        )

    def stage(self, feature: int, edge: int) -> Stage:
        left_max = self.ranges[edge, 1]
        right_min = self.ranges[edge + 1, 0]
        midpoint = left_max / 2 + right_min / 2
        sides = (self.left[edge + 1], self.right[edge + 1])
        error = sum(np.sort(side)[:-1].sum() for side in sides)
        return Stage(
            feature,
            midpoint if midpoint < right_min else left_max,
            *(int(side.argmax()) for side in sides),
            error
        )

    def able_to_reach(self, impurity: float, search_ranges: np.ndarray) -> np.ndarray:
        """Return the ranges of the bins within ``search_ranges`` whose impurity lower bound is below ``impurity``."""
        lows, highs = self.ranges.T
        is_in_range = np.searchsorted(
            search_ranges[:, 0], lows, "right"
        ) > np.searchsorted(search_ranges[:, 1], lows, "left")
        bins = np.flatnonzero(is_in_range & (lows < highs))
        corner_impurities = [
            sum(
                _gini(
                    side[bins + class_offset],
                    _other_class_weights(side[bins + other_offset]),
                )
                for side in (self.left, self.right)
            )
            for class_offset, other_offset in product((0, 1), repeat=2)
        ]
        return self.ranges[
            bins[np.min(corner_impurities, axis=0).sum(axis=1) < impurity]
        ]


def _gini(class_weights: np.ndarray, other_weights: np.ndarray) -> np.ndarray:
    """Return each class's contribution to one side's Gini impurity, scaled by that side's share of the weight."""
    return (
        class_weights
        * other_weights
        / np.maximum(class_weights + other_weights, 1e-300)
    )


def _other_class_weights(weights: np.ndarray) -> np.ndarray:
    return weights.sum(axis=1, keepdims=True) - weights


def _histograms(
    cuts: dict[int, np.ndarray],
    stages: Sequence[Stage],
    log_total: float,
    n_classes: int,
    x: np.ndarray,
    y: np.ndarray,
) -> np.ndarray:
    """Return one row per feature and bin with the minimum value, maximum value and total weight of each class."""
    x, labels = np.asfortranarray(x), y.astype(int)
    log_weight_updates = (
        stage.weight * (stage.classes(x) != labels) for stage in stages
    )
    weights = np.exp(sum(log_weight_updates, np.full(len(y), -log_total)))
    histograms = []
    for feature, edges in cuts.items():
        bins = np.searchsorted(edges, x[:, feature])
        n_bins = len(edges) + 1
        lows = np.full(n_bins, math.inf)
        highs = np.full(n_bins, -math.inf)
        np.minimum.at(lows, bins, x[:, feature])
        np.maximum.at(highs, bins, x[:, feature])
        sums = np.bincount(bins * n_classes + labels, weights, n_bins * n_classes)
        histograms.append(
            np.column_stack([lows, highs, sums.reshape(n_bins, n_classes)])
        )
    return np.vstack(histograms)


def _merge_histograms(ours: np.ndarray, theirs: np.ndarray) -> np.ndarray:
    bounds = np.minimum(ours[:, 0], theirs[:, 0]), np.maximum(ours[:, 1], theirs[:, 1])
    return np.column_stack([*bounds, ours[:, 2:] + theirs[:, 2:]])
