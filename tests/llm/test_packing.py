from collections import Counter
from functools import cache
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortspark.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from cohortspark.llm.packing_plan import (
    solve_knapsack,
    plan_sequences,
    solve_relaxation,
)
from tests.llm.support import assert_packed, with_clashing_columns
from tests.support import collect_sorted, table

PIECES_SCHEMA = "doc_id long, piece int, length long"


@given(st.lists(st.integers(0, 40), min_size=1, max_size=30))
def test_knapsack_finds_highest_value_configuration(prices):
    prices = np.array([0, *prices], float)
    best = [0.0]
    for capacity in range(1, len(prices)):
        best.append(
            max(
                prices[length] + best[capacity - length]
                for length in range(1, capacity + 1)
            )
        )
    configuration = solve_knapsack(prices)
    assert sum(length * count for length, count in configuration) < len(prices)
    assert sum(prices[length] * count for length, count in configuration) == best[-1]


@settings(deadline=None)
@given(st.integers(0, 10_000), st.integers(30, 90))
def test_core_knapsack_finds_best_combination_of_two_pieces_plus_core_pieces(
    seed, capacity
):
    prices = np.arange(capacity + 1) * np.random.default_rng(seed).uniform(
        0.5, 1, capacity + 1
    )
    core = sorted(
        range(1, capacity // 3 + 1), key=lambda length: -prices[length] / length
    )[:8]
    core_values = []
    for space in range(capacity + 1):
        core_values.append(
            max(
                (
                    prices[length] + core_values[space - length]
                    for length in core
                    if length <= space
                ),
                default=0,
            )
        )
    pairs = (
        pair for pair in product(range(capacity + 1), repeat=2) if sum(pair) <= capacity
    )
    best = max(
        prices[first] + prices[second] + core_values[capacity - first - second]
        for first, second in pairs
    )
    configuration = solve_knapsack(prices, core_size=8)
    assert sum(length * count for length, count in configuration) <= capacity
    assert sum(
        prices[length] * count for length, count in configuration
    ) == pytest.approx(best)


def optimal_sequence_count(lengths: list[int], capacity: int) -> int:
    """Return the minimum number of sequences, found by trying every ordering of the pieces."""

    @cache
    def search(remaining: tuple[int, ...], space: int) -> int:
        choices = (
            (length, remaining[:i] + remaining[i + 1 :])
            for i, length in enumerate(remaining)
        )
        counts = (
            search(rest, space - n) if n <= space else 1 + search(rest, capacity - n)
            for n, rest in choices
        )
        return min(counts, default=0)

    return search(tuple(sorted(lengths)), 0)


def best_fit_sequence_count(lengths: list[int], capacity: int) -> int:
    """Return the number of sequences used by best-fit decreasing bin packing."""
    free_spaces = []
    for length in sorted(lengths, reverse=True):
        space = min(
            (space for space in free_spaces if space >= length), default=capacity
        )
        if space < capacity:
            free_spaces.remove(space)
        free_spaces.append(space - length)
    return len(free_spaces)


def test_small_plans_are_usually_optimal_and_use_at_most_one_extra_sequence():
    gap_counts = Counter()
    for lengths in np.random.default_rng(0).integers(3, 25, (200, 10)):
        n_planned = plan_sequences(np.bincount(lengths, minlength=33)).total()
        gap_counts[n_planned - optimal_sequence_count(lengths.tolist(), 32)] += 1
    assert gap_counts.keys() <= {0, 1} and gap_counts[1] <= 10


@pytest.mark.parametrize(
    ("shortest", "longest", "ratio"), [(1, 256, 1.005), (60, 130, 0.97)]
)
def test_packing_is_close_to_best_fit_and_beats_it_without_short_pieces(
    shortest, longest, ratio
):
    lengths = np.random.default_rng(1).integers(shortest, longest + 1, 4000).tolist()
    packed = pack_pieces(
        table(
            PIECES_SCHEMA,
            *[(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
        ),
        256,
    ).collect()
    assert [row.length for row in sorted(packed)] == lengths
    assert assert_packed(packed, 256) <= ratio * best_fit_sequence_count(lengths, 256)


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**10]), min_size=1, max_size=25)
)
def test_plan_satisfies_demand_exactly(counts):
    planned_counts = Counter()
    for configuration, copies in plan_sequences(np.array([0, *counts])).items():
        assert sum(length * count for length, count in configuration) <= len(counts)
        for length, count in configuration:
            planned_counts[length] += count * copies
    assert [planned_counts[length] for length in range(1, len(counts) + 1)] == counts


def test_linear_program_is_near_optimal_on_best_fit_worst_case():
    demand = np.zeros(101, np.int64)
    demand[[51, 27, 26, 23]] = 600, 600, 600, 1200
    # Best-fit decreasing needs 1,100 sequences for this demand; the optimum is 900.
    assert solve_relaxation(demand).total() == pytest.approx(900, rel=0.01)
    assert plan_sequences(demand).total() <= 909


def test_only_long_documents_are_split_and_sequences_contain_every_piece():
    rows = [
        (1, None),
        (2, []),
        (3, [1, 2, 3]),
        (4, [1, 2, 3, 4]),
        (None, list(range(1, 8))),
    ]
    pieces = split_into_pieces(
        with_clashing_columns(
            table("doc_id long, ids array<int>", *rows), ["piece", "start"]
        ),
        4,
        0,
    )
    assert collect_sorted(pieces) == [
        (None, 0, 0, 4, [1, 2, 3, 4]),
        (None, 1, 4, 4, [5, 6, 7, 0]),
        (1, 0, 0, 1, [0]),
        (2, 0, 0, 1, [0]),
        (3, 0, 0, 4, [1, 2, 3, 0]),
        (4, 0, 0, 1, [1]),
        (4, 1, 1, 4, [2, 3, 4, 0]),
    ]
    sequences = sorted(
        (sorted(row.ids), row.offsets)
        for row in assemble_sequences(pack_pieces(pieces, 4)).collect()
    )
    assert len(sequences) == 5 and sequences[:2] == [
        ([0, 0, 1], [0, 1, 2]),
        ([0, 1, 2, 3], [0]),
    ]


def test_handles_skewed_lengths_duplicates_and_invalid_rows():
    rows = [
        (doc_id, 0, 7 if doc_id % 2 else doc_id % 50 + 1) for doc_id in range(3000)
    ] + [(5, 0, 7)] * 40
    invalid_rows = [(None, None, None), (1, 1, 0), (2, 1, 65)]
    pieces = with_clashing_columns(
        table(PIECES_SCHEMA, *rows, *invalid_rows),
        ["row", "key", "offset", "lane", "first"],
    )
    packed = pack_pieces(pieces, 64).collect()
    assert Counter(row[:3] for row in packed if row.sequence_id is None) == Counter(
        invalid_rows
    )
    assigned = [row for row in packed if row.sequence_id is not None]
    assert sorted(row[:3] for row in assigned) == sorted(rows) and {
        row.key for row in packed
    } == {"other"}
    assert (
        assert_packed(assigned, 64) <= 1.02 * sum(row.length for row in assigned) / 64
    )


def test_empty_input_returns_no_sequences():
    assert pack_pieces(table(PIECES_SCHEMA), 8).collect() == []
