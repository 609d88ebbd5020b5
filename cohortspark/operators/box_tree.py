"""A k-d tree over a bounded set of points, used to partition data into cells and to speed up search within a cell.

A point consists of numeric features followed by category codes. Splits on codes are preferred, so nodes group category
combinations, and a query's minimum category mismatch cost for a node counts towards its distance lower bound.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

NO_ID = np.iinfo(np.int64).max

_LEAF_SIZE = 384
_SPLIT_SAMPLE_SIZE = 512
_QUERIES_PER_BLOCK = 512
# Favour categorical splits: they separate all pairs across the split, while numeric ones only separate those far from it.
_GAP_WEIGHT = 4


@dataclass(frozen=True)
class Metric:
    """Euclidean distance that treats a point's last ``n_codes`` entries as one-hot encoded categories.

    The distance between two different codes is the square root of the sum of their costs (their squared indicator
    values). Costs are non-decreasing in the code, and ``costs[i]`` applies from code ``steps[i - 1]`` onwards.
    Distances that are equal when rounded to ``decimals`` are ties. The last ``n_keys`` codes are exact-match keys:
    points that differ in any of them are never neighbours.
    """

    n_codes: int = 0
    steps: Sequence[int] = ()
    costs: Sequence[float] = (1.0,)
    decimals: int | None = None
    n_keys: int = 0

    def between(
        self,
        left: np.ndarray,
        right: np.ndarray,
        lower_bounds: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return row-wise distances, or lower bounds on them if ``lower_bounds`` supplies the right-side code costs."""
        (left_numeric, left_codes), (right_numeric, right_codes) = self.parts(
            left
        ), self.parts(right)
        right_costs = self.cost(
            right_codes if lower_bounds is None else self.parts(lower_bounds)[1]
        )
        mismatch_costs = (
            (left_codes != right_codes) * (self.cost(left_codes) + right_costs)
        ).sum(axis=1)
        mismatch_costs = np.where(
            (self.keys(left) != self.keys(right)).any(axis=1), np.inf, mismatch_costs
        )
        return np.sqrt(_squared_norms(left_numeric - right_numeric) + mismatch_costs)

    def keys(self, points: np.ndarray) -> np.ndarray:
        return points[..., points.shape[-1] - self.n_keys :]

    def parts(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n_numeric = points.shape[-1] - self.n_codes
        return points[..., :n_numeric], points[..., n_numeric:]

    def cost(self, codes: np.ndarray) -> np.ndarray:
        return np.asarray(self.costs)[np.searchsorted(self.steps, codes, side="right")]

    def rounded(self, distances: np.ndarray) -> np.ndarray:
        return (
            distances if self.decimals is None else np.round(distances, self.decimals)
        )

    def with_ties(self, distances: np.ndarray) -> np.ndarray:
        """Return search radii large enough to include all ties with these distances."""
        return distances * (1 + 1e-12) + (
            0 if self.decimals is None else 10.0**-self.decimals
        )


@dataclass
class Box:
    """A tree node with the bounding box of its points: either a numbered leaf or two children split on one axis."""

    low: np.ndarray
    high: np.ndarray
    leaf: int | None = None
    halves: tuple["Box", "Box"] | None = None
    axis: int = 0
    threshold: float = 0.0

    def homes(self, queries: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Route queries to leaves, yielding each leaf id with the row indices of its queries."""
        stack = [(self, np.arange(len(queries)))]
        while stack:
            box, rows = stack.pop()
            if len(rows) and box.halves:
                above = queries[rows, box.axis] > box.threshold
                stack += zip(box.halves, (rows[~above], rows[above]))
            elif len(rows):
                yield box.leaf, rows

    def within(
        self, queries: np.ndarray, radii: np.ndarray, metric: Metric
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf whose bounding box is within a query's radius, with the row indices of those queries."""
        stack = [(self, np.arange(len(queries)))]
        while stack:
            box, rows = stack.pop()
            active_queries = queries[rows]
            min_distances = metric.between(
                active_queries, np.clip(active_queries, box.low, box.high), box.low
            )
            rows = rows[
                (min_distances <= radii[rows])
                & (np.isfinite(min_distances) | (not metric.n_keys))
            ]
            if len(rows) and box.halves:
                stack += [(child, rows) for child in box.halves]
            elif len(rows):
                yield box.leaf, rows

    def widen(self, bounds: dict[int, tuple[np.ndarray, np.ndarray]]) -> None:
        """Update a tree built on a sample with the per-leaf bounds of the full dataset."""
        if self.halves is None:
            self.low, self.high = bounds.get(self.leaf, (self.low, self.high))
            return
        lower, upper = self.halves
        lower.widen(bounds)
        upper.widen(bounds)
        self.low, self.high = np.minimum(lower.low, upper.low), np.maximum(
            lower.high, upper.high
        )


def grow(
    points: np.ndarray, leaf_size: int, metric: Metric
) -> tuple[Box, list[np.ndarray]]:
    """Recursively split nodes with more than ``leaf_size`` points; return the tree and each leaf's row indices."""
    leaves = []

    def build_node(rows: np.ndarray) -> Box:
        node_points = points[rows]
        box = Box(node_points.min(axis=0), node_points.max(axis=0))
        split = (
            _find_best_split(node_points, metric)
            if len(node_points) > leaf_size
            else None
        )
        if split is None:
            box.leaf = len(leaves)
            leaves.append(rows)
        else:
            box.axis, box.threshold = split
            above = node_points[:, box.axis] > box.threshold
            box.halves = build_node(rows[~above]), build_node(rows[above])
        return box

    return build_node(np.arange(len(points))), leaves


def find_nearest_points(
    queries: np.ndarray,
    points: np.ndarray,
    ids: np.ndarray,
    k: int,
    metric: Metric,
    radii: np.ndarray,
    radius_factors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distances and ids of the ``k`` nearest points within each query's radius, padded with ``NO_ID``.

    Ties are broken by the lower id. Leaves are searched up to ``radius_factors`` times the current k-th nearest
    distance; a factor of 1 gives an exact search.
    """
    tree, leaves = grow(points, max(_LEAF_SIZE, 4 * k), metric)
    distances = np.repeat(radii[:, None], k, axis=1)
    neighbour_ids = np.full((len(queries), k), NO_ID)
    max_distances = metric.with_ties(radii)
    query_leaves = np.empty(len(queries), dtype=int)
    search_radii = max_distances * radius_factors

    def search_leaf(leaf: int, rows: np.ndarray) -> None:
        leaf_points = points[leaves[leaf]]
        for start in range(0, len(rows), _QUERIES_PER_BLOCK):
            block = rows[start : start + _QUERIES_PER_BLOCK]
            query_indices, point_indices = _find_candidate_pairs(
                queries[block], leaf_points, k, metric, max_distances[block]
            )
            candidate_distances = metric.between(
                queries[block[query_indices]], leaf_points[point_indices]
            )
            update_top_k(
                block[query_indices],
                candidate_distances,
                ids[leaves[leaf][point_indices]],
            )

    def update_top_k(
        rows: np.ndarray, candidate_distances: np.ndarray, candidate_ids: np.ndarray
    ) -> None:
        unique_rows = np.unique(rows)
        rows = np.append(rows, np.repeat(unique_rows, k))
        candidate_distances = np.append(candidate_distances, distances[unique_rows])
        candidate_ids = np.append(candidate_ids, neighbour_ids[unique_rows])
        order = np.lexsort((candidate_ids, metric.rounded(candidate_distances), rows))
        top_k = order[np.searchsorted(rows[order], unique_rows)[:, None] + np.arange(k)]
        distances[unique_rows], neighbour_ids[unique_rows] = (
            candidate_distances[top_k],
            candidate_ids[top_k],
        )
        max_distances[unique_rows] = metric.with_ties(distances[unique_rows, -1])
        search_radii[unique_rows] = (
            max_distances[unique_rows] * radius_factors[unique_rows]
        )

    for leaf, rows in tree.homes(queries):
        query_leaves[rows] = leaf
        search_leaf(leaf, rows)
    for leaf, rows in tree.within(queries, search_radii, metric):
        search_leaf(leaf, rows[query_leaves[rows] != leaf])
    return distances, neighbour_ids


def _find_best_split(points: np.ndarray, metric: Metric) -> tuple[int, float] | None:
    """Return the axis and near-median threshold that best separate the points, or None if no split is valid."""
    sample = points[:: max(1, len(points) // _SPLIT_SAMPLE_SIZE)]
    size = len(sample)
    median = np.partition(sample, size // 2, axis=0)[size // 2]
    gt_median = sample > median
    ge_median = sample >= median
    is_upper = np.where(
        gt_median.sum(axis=0) >= size - ge_median.sum(axis=0), gt_median, ge_median
    )
    n_upper = is_upper.sum(axis=0)
    is_splittable = (n_upper >= 2) & (n_upper <= size - 2)
    if not is_splittable.any():
        return None
    n_pairs = np.maximum(n_upper * (size - n_upper), 1)
    numeric_gaps, _ = metric.parts(
        (((sample - sample.mean(axis=0)) * is_upper).sum(axis=0) * size / n_pairs) ** 2
    )
    category_gaps = _GAP_WEIGHT * 2 * metric.cost(metric.parts(median)[1])
    split_scores = n_pairs * np.append(numeric_gaps, category_gaps)
    metric.keys(split_scores)[:] = np.inf
    axis = int(np.argmax(np.where(is_splittable, split_scores, -1)))
    lower_max = sample[~is_upper[:, axis], axis].max()
    upper_min = sample[is_upper[:, axis], axis].min()
    midpoint = lower_max / 2 + upper_min / 2
    return axis, midpoint if midpoint < upper_min else lower_max


def _find_candidate_pairs(
    queries: np.ndarray,
    points: np.ndarray,
    k: int,
    metric: Metric,
    max_distances: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and point indices of pairs that may be within ``max_distances`` and among the ``k`` nearest.

    A matrix product computes squared distances quickly but with rounding errors, so it is only used, with a tolerance,
    to select candidates. The caller recomputes their distances from differences, so that duplicates get exactly 0.
    """
    (centred_queries, _), (centred_points, _) = metric.parts(
        queries - points[0]
    ), metric.parts(points - points[0])
    point_norms = _squared_norms(centred_points)
    query_terms = _squared_norms(centred_queries)
    scores = centred_queries @ (-2 * centred_points.T)
    scores += point_norms
    for query_codes, point_codes in zip(
        metric.parts(queries)[1].T, metric.parts(points)[1].T
    ):
        if point_codes.min() == point_codes.max():
            query_terms += (query_codes != point_codes[0]) * (
                metric.cost(query_codes) + metric.cost(point_codes[0])
            )
        elif len(metric.steps):
            scores += np.not_equal.outer(query_codes, point_codes) * np.add.outer(
                metric.cost(query_codes), metric.cost(point_codes)
            )
        else:
            scores += np.not_equal.outer(query_codes, point_codes) * (
                2 * metric.costs[0]
            )
    key_mismatch = False
    for query_codes, point_codes in zip(metric.keys(queries).T, metric.keys(points).T):
        if np.ptp(np.append(query_codes, point_codes)):
            key_mismatch = key_mismatch | np.not_equal.outer(query_codes, point_codes)
    if key_mismatch is not False:
        scores[key_mismatch] = np.inf
    thresholds = max_distances**2 - query_terms
    if len(points) > k and (is_unbounded := np.isinf(max_distances)).any():
        thresholds[is_unbounded] = np.partition(scores[is_unbounded], k - 1)[:, k - 1]
    is_candidate = (
        scores
        <= (thresholds + 1e-12 * (point_norms.max() + query_terms + abs(thresholds)))[
            :, None
        ]
    )
    return np.divmod(
        np.flatnonzero(
            is_candidate if key_mismatch is False else is_candidate & ~key_mismatch
        ),
        len(points),
    )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
