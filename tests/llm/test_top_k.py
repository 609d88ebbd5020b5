import math
from operator import mul

import numpy as np
import pytest

from cohortspark.llm.top_k import Tile, quantize, prune_candidates, top_k
from tests.llm.support import with_clashing_columns
from tests.support import collect_sorted, table


def make_quantized_vectors(rows):
    return quantize(
        with_clashing_columns(table("vec_id long, embedding array<double>", *rows)), 256
    )


def reference_top_k(rows: list[tuple], k: int, query_stride: int) -> list[tuple]:
    quantized = [
        (vec_id, [math.floor(256 * value) for value in vector])
        for vec_id, vector in rows
    ]
    results = set()
    for query_id, query in quantized[::query_stride]:
        scores = sorted(
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in quantized
            if vec_id != query_id
        )
        results |= {
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        }
    return sorted(results)


@pytest.mark.parametrize(
    "layout", [{}, {"block_dimensions": 3, "shard_components": 1500}]
)
def test_search_is_exact_with_many_tied_vectors(layout):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(2400, 10)) * rng.uniform(0, 1, (2400, 1))
    matrix[::3] = 1
    rows = list(enumerate(matrix.tolist()))
    vectors = with_clashing_columns(
        make_quantized_vectors(rows), ["block", "shard", "score"]
    )
    assert collect_sorted(
        top_k(vectors.filter("vec_id % 16 = 0"), vectors, 5, **layout)
    ) == reference_top_k(rows, 5, 16)


def test_handles_edge_case_vectors_and_skips_invalid_rows():
    valid_rows = [
        (1, [-1.0, -0.001]),
        (2, [0.0, 0.0]),
        (3, []),
        (4, [2.0, 1.0, 5.0]),
        (5, [1.0, 1.0]),
        (5, [1.0, 1.0]),
    ]
    valid_rows += [(6, [4_000_001.01, 0.004]), (7, [4_000_003.03, 0.004])]
    invalid_rows = [
        (8, None),
        (9, [1.0, None]),
        (10, [math.nan, 1.0]),
        (11, [1.0, -math.inf]),
        (None, [1.0, 1.0]),
    ]
    vectors = make_quantized_vectors(valid_rows + invalid_rows)
    assert collect_sorted(top_k(vectors, vectors, 20)) == reference_top_k(
        valid_rows, 20, 1
    )


def test_overflowing_scores_are_clamped_to_long_range():
    vectors = make_quantized_vectors([(1, [1e30]), (2, [1e30]), (3, [-1e30])])
    assert collect_sorted(top_k(vectors.filter("vec_id = 1"), vectors, 2)) == [
        (1, 1, 2, 2**63 - 1),
        (1, 2, 3, 1 - 2**63),
    ]


def test_prunes_candidates_that_cannot_reach_score_threshold():
    query = Tile.of(np.array([0]), np.array([[10, 0, 1, 0]]), 2)
    tile = Tile.of(
        np.array([1, 2, 3]), np.array([[-10, 0, 9, 9], [10, 0, 1, 0], [9, 0, 30, 0]]), 2
    )
    remaining_indices, scores = prune_candidates(query, tile, np.array([100]))
    assert remaining_indices.tolist() == [1, 2] and scores.tolist() == [[101, 120]]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_no_rows_without_candidates(rows):
    assert (
        top_k(make_quantized_vectors(rows), make_quantized_vectors(rows), 5).collect()
        == []
    )
