"""Plan sequence packing from a length histogram, whose size depends on the sequence length and not on the corpus.

A configuration is a multiset of piece lengths that fits in one sequence. The LP relaxation minimises the number of
sequences needed to cover the demand for every length, allowing fractional amounts of each configuration. It is solved
with multiplicative weights, following Garg and Könemann: each length has a price, a knapsack solver finds the
highest-value configuration, some amount of it is added to the solution, and the prices of its lengths are scaled down
according to the fraction of their demand that was covered.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np

# (length, piece count) pairs.
Configuration = tuple[tuple[int, int], ...]

# Each iteration covers at most this fraction of a length's remaining demand, or one piece if that is more.
_STEP = 0.5
# A length's price is proportional to the uncovered fraction of its demand raised to this power.
_LEARNING_RATE = 0.02
# Initial prices are the length raised to this power, favouring long pieces because they are the hardest to place last.
_LONG_PIECE_BIAS = 1.02
_CORE_SIZE = 8
_EPSILON = 1e-6


def plan_sequences(demand: np.ndarray) -> Counter[Configuration]:
    """Return the number of sequences per configuration that packs exactly ``demand[length]`` pieces of each length >= 1.

    The last index of ``demand`` is the sequence capacity. The fractional solution is rounded down, and the remaining
    pieces are packed with best-fit decreasing.
    """
    remaining, plan = demand.tolist(), Counter()
    for configuration, amount in solve_relaxation(demand).most_common():
        n_sequences = min(
            int(amount + _EPSILON),
            *(remaining[length] // count for length, count in configuration),
        )
        if n_sequences:
            plan[configuration] = n_sequences
            for length, count in configuration:
                remaining[length] -= n_sequences * count
    return _pack_best_fit_decreasing(plan, remaining)


def solve_relaxation(demand: np.ndarray) -> Counter[Configuration]:
    """Return fractional configuration amounts that cover the demand with a near-minimal total."""
    uncovered = demand.tolist()
    prices = np.where(demand > 0, np.arange(len(demand)) ** _LONG_PIECE_BIAS, 0)
    amounts = Counter()
    while configuration := solve_knapsack(prices, _CORE_SIZE):
        amount = min(
            min(max(_STEP * uncovered[length], 1), uncovered[length]) / n
            for length, n in configuration
        )
        amounts[configuration] += amount
        for length, count in configuration:
            remaining = uncovered[length] - amount * count
            prices[length] *= (
                (remaining / uncovered[length]) ** _LEARNING_RATE
                if remaining > _EPSILON
                else 0
            )
            uncovered[length] = remaining
    return amounts


def solve_knapsack(prices: np.ndarray, core_size: int | None = None) -> Configuration:
    """Solve the unbounded knapsack problem by dynamic programming, valuing each piece at ``prices[length]``.

    ``best_value[space]`` is the maximum value that fits in ``space`` tokens. The first and last DP stages each add one
    piece of any length, which covers all lengths above a third of the capacity. The stages in between add any number
    of shorter pieces, considering either all lengths or only the ``core_size`` with the highest price per token.
    Prices per token stay close together, so a small core gives a near-optimal configuration.
    """
    capacity = len(prices) - 1
    short_lengths = np.flatnonzero(prices[: capacity // 3 + 1])
    best_value = np.maximum.accumulate(prices)
    stages = []
    for length in short_lengths[
        np.argsort(-prices[short_lengths] / short_lengths)[:core_size]
    ].tolist():
        for count in (1 << bit for bit in range((capacity // length).bit_length())):
            candidate = best_value[: -count * length] + count * prices[length]
            current = best_value[count * length :]
            stages.append((length, count, candidate > current))
            np.maximum(current, candidate, out=current)

    free_space = int((best_value + prices[::-1]).argmax())
    counts = Counter({capacity - free_space: int(prices[capacity - free_space] > 0)})
    for length, count, is_taken in reversed(stages):
        if count * length <= free_space and is_taken[free_space - count * length]:
            counts[length] += count
            free_space -= count * length
    counts[int(prices[: free_space + 1].argmax())] += 1
    return tuple(
        sorted(
            ((length, count) for length, count in counts.items() if length and count),
            reverse=True,
        )
    )


def _pack_best_fit_decreasing(
    plan: Counter[Configuration], remaining: list[int]
) -> Counter[Configuration]:
    """Pack the remaining pieces with best-fit decreasing, processing identical sequences as a group."""
    capacity = len(remaining) - 1
    groups_by_space: defaultdict[int, list[tuple[Configuration, int]]] = defaultdict(
        list
    )
    sorted_spaces: list[int] = []

    def add_group(configuration: Configuration, n_sequences: int) -> None:
        free_space = capacity - sum(length * count for length, count in configuration)
        if n_sequences:
            if not groups_by_space[free_space]:
                insort(sorted_spaces, free_space)
            groups_by_space[free_space].append((configuration, n_sequences))

    for configuration, n_sequences in [((), sum(remaining)), *plan.items()]:
        add_group(configuration, n_sequences)
    for length in range(capacity, 0, -1):
        n_pieces = remaining[length]
        while n_pieces:
            free_space = sorted_spaces[bisect_left(sorted_spaces, length)]
            configuration, n_sequences = groups_by_space[free_space].pop()
            if not groups_by_space[free_space]:
                sorted_spaces.remove(free_space)
            per_sequence = min(free_space // length, n_pieces)
            n_filled = min(n_sequences, n_pieces // per_sequence)
            add_group((*configuration, (length, per_sequence)), n_filled)
            add_group(configuration, n_sequences - n_filled)
            n_pieces -= per_sequence * n_filled

    final_plan = Counter()
    for groups in groups_by_space.values():
        for configuration, n_sequences in groups:
            final_plan[configuration] += n_sequences
    del final_plan[()]
    return final_plan
