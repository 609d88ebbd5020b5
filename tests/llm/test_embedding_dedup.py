import math

import numpy as np
import pyarrow as pa
import pytest

from cohortspark.llm.embedding_dedup import CollisionSearch, find_near_duplicate_vectors
from cohortspark.llm.projection_cuts import Cuts
from tests.llm.support import connected_components, with_clashing_columns
from tests.support import collect_sorted, table


def group_near_duplicates(rows, **search_options):
    embeddings = with_clashing_columns(
        table("vec_id long, embedding array<double>, label int", *rows)
    )
    return collect_sorted(
        find_near_duplicate_vectors(embeddings, CollisionSearch(0.98, **search_options))
    )


def rotate_to_cosines(
    vectors: np.ndarray, cosines: np.ndarray | float, rng: np.random.Generator
) -> np.ndarray:
    """Return random unit vectors with the given cosine similarities to the unit vectors in ``vectors``."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    return cosines * vectors + np.sqrt(1 - cosines**2) * normalise_vectors(orthogonal)


def normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_anisotropic_vectors(
    count: int, mean_cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return random unit vectors biased towards the first axis."""
    noise = rng.normal(0, math.sqrt((1 - mean_cosine) / 64), (count, 64))
    return normalise_vectors(math.sqrt(mean_cosine) * np.eye(64)[0] + noise)


@pytest.mark.parametrize("recall", [0.9, 0.999999])
def test_collision_counting_meets_target_recall_with_few_false_positives(recall):
    rng = np.random.default_rng(0)
    vectors = normalise_vectors(rng.normal(size=(2000, 64)))
    windows = CollisionSearch(0.98, recall).windows(
        rotate_to_cosines(vectors, 0.98, rng), vectors
    )
    collisions = windows.colliding(np.arange(len(vectors)), np.arange(len(vectors)))
    queries, matches = map(np.concatenate, zip(*collisions))
    assert (queries == matches).sum() >= recall * len(vectors)
    assert (queries != matches).sum() < 1e-3 * len(vectors) ** 2


@pytest.mark.parametrize(
    "tile_rows", [4096, 150, 25], ids=["one tile", "tile pairs", "many tiles"]
)
def test_links_match_brute_force(tile_rows):
    rng = np.random.default_rng(1)
    steps = [normalise_vectors(rng.normal(size=(100, 24)))]
    for _ in range(3):
        steps.append(
            rotate_to_cosines(steps[-1], rng.uniform(0.975, 0.99, (100, 1)), rng)
        )
    vectors = np.vstack(
        [
            *steps,
            rotate_to_cosines(np.tile(steps[0][0], (150, 1)), 0.99, rng),
            np.tile(steps[1][1], (50, 1)),
        ]
    )
    labels = (np.arange(len(vectors)) % 10 == 9).astype(int)
    adjacency = (
        (vectors @ vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    roots = connected_components(range(len(vectors)), np.argwhere(adjacency).tolist())
    rows = [
        (i, (3 * vector).tolist(), int(labels[i])) for i, vector in enumerate(vectors)
    ]
    expected = [
        (i, adjacency[i].sum(), roots[i], roots[i] == i) for i in range(len(vectors))
    ]
    assert group_near_duplicates(rows, tile_rows=tile_rows) == expected


@pytest.mark.parametrize(
    ("mean_cosine", "share"), [(0.0, 0.1), (0.5, 0.15), (0.8, 0.3)]
)
def test_few_cross_tile_pairs_are_compared_regardless_of_anisotropy(mean_cosine, share):
    n_rows = CollisionSearch.tile_rows
    placement = CollisionSearch(0.98).place(
        make_anisotropic_vectors(2 * n_rows, mean_cosine, np.random.default_rng(2)),
        n_rows,
    )
    assert (
        sum(len(left) * len(right) for _, left, right in placement.meetings(n_rows))
        < share * n_rows**2
    )


@pytest.mark.parametrize(
    "mean_cosine", [0.0, 0.8, 0.9999], ids=["far", "typical", "next to the centre"]
)
def test_cuts_respect_miss_rate_at_any_distance_from_centre(mean_cosine):
    rng, miss_counts = np.random.default_rng(3), []
    for seed in range(40):
        cuts = Cuts(0.2, 0.1, (seed,)).fitted(
            make_anisotropic_vectors(256, 0.8, rng), crowd=1000, deepest=6
        )
        vectors = make_anisotropic_vectors(100, mean_cosine, rng)
        candidates = cuts.place(
            np.vstack([vectors, rotate_to_cosines(vectors, 0.98, rng)])
        ).meetings(100)
        miss_counts.append(
            100
            - len(
                {
                    row
                    for _, left, right in candidates
                    for row in np.intersect1d(left, right - 100)
                }
            )
        )
    assert cuts.depth == 6 and np.mean(miss_counts) <= 10


def test_near_duplicates_are_not_split_to_avoid_redundant_pairs():
    near_duplicates = make_anisotropic_vectors(256, 0.99, np.random.default_rng(4))
    assert (
        Cuts(0.2, 1e-6, (0,)).fitted(near_duplicates, crowd=1e6, deepest=30).depth == 0
    )


def test_each_pair_is_linked_once_when_label_is_split_into_tiles(spark):
    rng = np.random.default_rng(5)
    search = CollisionSearch(0.98, tile_rows=25)
    vectors = make_anisotropic_vectors(1000, 0.3, rng)
    vectors = np.vstack([vectors, rotate_to_cosines(vectors[:400], 0.98001, rng)])
    assert (
        search.cuts(0).fitted(vectors[:256], len(vectors) / search.tile_rows, 30).depth
        > 3
    )
    rows = pa.table(
        {
            "vec_id": range(1402),
            "embedding": [*vectors, vectors[0], vectors[1000]],
            "label": [1] * 1400 + [2, 2],
        }
    )
    result = (
        find_near_duplicate_vectors(spark.createDataFrame(rows), search)
        .toArrow()
        .sort_by("vec_id")
    )
    assert result["n_links"].to_pylist() == [1] * 400 + [0] * 600 + [1] * 402
    assert result["component_id"].to_pylist() == [*range(1000), *range(400), 1400, 1400]


def test_handles_edge_case_rows():
    unmatched_vectors = [
        None,
        None,
        [],
        [0.0, -0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 1.0, 0.0],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(unmatched_vectors)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0], 2)]
    linked_rows = [
        (None, [2.0, 2.0], 1),
        (1, [1.0, 1.0], 1),
        (1, [1.0, 1.0], 1),
        (2, [1e300, 1e300], 1),
    ]
    expected = [(None, 3, 1, False), (1, 3, 1, True), (1, 3, 1, True), (2, 3, 1, False)]
    assert group_near_duplicates(rows + linked_rows) == expected + [
        (vec_id, 0, vec_id, True) for vec_id, _, _ in rows
    ]


def test_empty_input_returns_no_rows():
    assert group_near_duplicates([]) == []
