"""Centred random-hyperplane LSH, used to avoid comparing distant vectors.

Each hash table (a "division") uses ``depth`` random hyperplanes ("cuts") through the centre of the data, and a bucket
(a "cell") holds the vectors on the same side of every hyperplane. Centring makes each hyperplane roughly halve the
vectors even if they share a common direction. A hyperplane separates two vectors with probability angle / pi, with the
angle measured from the centre. Each vector is hashed into as many tables as it needs to share a bucket with any vector
within the search radius. Pairs are deduplicated by assigning them to the first bucket they share.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from cohortspark.llm.arrays import lengths_to_offsets

# Sample size used to fit the centre and depth. It affects performance but not recall.
SAMPLE_ROWS = 256


@dataclass(frozen=True)
class Placement:
    """Bucket ids stored as ``cells[starts[vector] + table_idx]``, for the leading hash tables each vector uses."""

    starts: np.ndarray
    cells: np.ndarray

    def meetings(self, n_left: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (table index, left indices, right indices) per bucket with vectors on both sides of index ``n_left``."""
        for table_idx, members in _iter_division_members(np.diff(self.starts)):
            group_keys = 2 * self.cells[self.starts[members] + table_idx] + (
                members >= n_left
            )
            group_ends = np.cumsum(np.bincount(group_keys))
            groups = np.split(
                members[np.argsort(group_keys, kind="stable")], group_ends
            )
            yield from (
                (table_idx, *pair)
                for pair in zip(groups[::2], groups[1::2])
                if all(map(len, pair))
            )

    def new_in(
        self, table_idx: int, left_idx: np.ndarray, right_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Drop the pairs that already share a bucket in an earlier hash table."""
        for prev_table in range(table_idx):
            if not len(left_idx):
                break
            is_new = (
                self.cells[self.starts[left_idx] + prev_table]
                != self.cells[self.starts[right_idx] + prev_table]
            )
            left_idx = left_idx[is_new]
            right_idx = right_idx[is_new]
        return left_idx, right_idx


@dataclass(frozen=True)
class Cuts:
    """Hyperplane LSH with a false-negative rate of at most ``risk`` for unit vectors within ``reach``, at any depth."""

    reach: float
    risk: float
    seed: tuple[int, ...]
    centre: np.ndarray | float = 0.0
    depth: int = 0

    def fitted(self, sample: np.ndarray, crowd: float, deepest: int) -> "Cuts":
        """Return a copy with the centre fitted to ``sample`` and the lowest-cost depth, up to ``deepest``.

        Assigning a vector to a bucket costs 1, and comparing it with all other vectors costs ``crowd``. Depth 0 is
        always a candidate, so the estimated cost never exceeds that of no bucketing.
        """
        if len(sample) < 2:
            return self
        mean = sample.mean(axis=0)
        max_norm = max(1 - self.reach, 0)
        # Keep the centre outside every vector's search radius, so that no close pair subtends a wide angle from it.
        centre = (
            mean * max_norm / max(np.linalg.norm(mean), max_norm, np.finfo(float).tiny)
        )
        directions = (sample - centre) / np.linalg.norm(
            sample - centre, axis=1, keepdims=True
        )
        same_side_prob = (
            1
            - np.arccos(
                (directions @ directions.T)[np.triu_indices(len(sample), 1)].clip(-1, 1)
            )
            / math.pi
        )

        def estimate_cost(cuts: Cuts) -> float:
            return cuts.divisions(sample).mean() * (
                1 + crowd * np.mean(same_side_prob**cuts.depth)
            )

        return min(
            (replace(self, centre=centre, depth=depth) for depth in range(deepest + 1)),
            key=estimate_cost,
        )

    def divisions(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the number of hash tables each vector needs, given the widest angle to any vector within ``reach``."""
        if not self.depth:
            return np.ones(len(unit_vectors), np.int64)
        radii = np.linalg.norm(unit_vectors - self.centre, axis=1)
        min_radius = 1 - np.linalg.norm(self.centre)
        tangent_bound = np.where(
            self.reach < radii, np.arcsin(np.minimum(self.reach / radii, 1)), math.pi
        )
        chord_bound = 2 * np.arcsin(self.reach / (2 * np.sqrt(radii * min_radius)))
        collision_prob = (
            1 - np.minimum(tangent_bound, chord_bound) / math.pi
        ) ** self.depth
        return np.ceil(math.log(self.risk) / np.log1p(-collision_prob)).astype(np.int64)

    def place(self, unit_vectors: np.ndarray) -> Placement:
        table_counts = self.divisions(unit_vectors)
        centred = unit_vectors - self.centre
        starts = lengths_to_offsets(table_counts)
        bit_weights = 1 << np.arange(self.depth)
        bucket_ids = np.empty(starts[-1], np.int32)
        for table_idx, members in _iter_division_members(table_counts):
            normals = np.random.default_rng([*self.seed, table_idx]).normal(
                size=(unit_vectors.shape[1], self.depth)
            )
            projections = (
                centred if len(members) == len(unit_vectors) else centred[members]
            ) @ normals
            bucket_ids[starts[members] + table_idx] = (projections > 0) @ bit_weights
        return Placement(starts, bucket_ids)


def _iter_division_members(
    table_counts: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each hash table's index and the indices of the vectors hashed into it."""
    members = np.arange(len(table_counts))
    for table_idx in range(table_counts.max(initial=0)):
        members = members[table_counts[members] > table_idx]
        yield table_idx, members
