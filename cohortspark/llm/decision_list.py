"""Learning an ordered list of threshold rules by sequential covering (Cohen, "Fast Effective Rule Induction", 1995).

Each rule is grown one condition at a time on two thirds of the examples and pruned on the remaining third. The examples
it covers are then removed, and the next rule is learnt from the rest. Every step is one Spark aggregation over all
remaining examples; only a histogram of bounded size is collected to the driver.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    floor,
    lit,
    log2,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from cohortspark.functions.names import col
from cohortspark.functions.wide import to_double_array

# Candidate thresholds lie between log-scale bins, with this many bins per doubling above the resolution.
_BINS_PER_DOUBLING = 16
_RESOLUTION = 1e-3
_VOTES = ("positives", "negatives")


@dataclass(frozen=True, order=True)
class Condition:
    statistic: str
    is_above: bool
    threshold: float

    def holds(self) -> Column:
        return (
            col(self.statistic) > self.threshold
            if self.is_above
            else col(self.statistic) <= self.threshold
        )

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions. Its string form is a Spark SQL predicate."""

    conditions: tuple[Condition, ...]

    def holds(self) -> Column:
        return reduce(and_, (condition.holds() for condition in self.conditions))

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a CASE expression that returns the first matching rule as a string, or null if none matches."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(), str(rule))
    return case_expr


@dataclass(frozen=True)
class SequentialCovering:
    """Rule learner that stops at ``max_rules``, or when a rule has insufficient support or precision."""

    max_rules: int = 16
    max_conditions: int = 4
    min_support: int = 2
    min_precision: float = 0.8

    def learn(self, examples: DataFrame, statistics: Sequence[str]) -> tuple[Rule, ...]:
        """Learn rules that match the positive examples, and return them in evaluation order.

        ``examples`` is a materialised table of finite, non-negative ``statistics``. Each row is weighted by its
        ``positives`` and ``negatives`` counts, and its ``key`` assigns it to the growing set or the pruning set.
        """
        rules = []
        while len(rules) < self.max_rules:
            is_pruning = pmod(xxhash64("key", lit(len(rules))), 3) == 0
            conditions = self._grow(examples.filter(~is_pruning), statistics)
            rule = self._prune(examples, is_pruning, conditions) if conditions else None
            if rule is None:
                break
            rules.append(rule)
            examples = examples.filter(~rule.holds())
        return tuple(rules)

    def _grow(self, examples: DataFrame, statistics: Sequence[str]) -> list[Condition]:
        """Greedily add the condition with the highest information gain, breaking ties by the widest margin."""
        conditions = []
        while len(conditions) < self.max_conditions:
            best = max(
                _generate_candidates(
                    _collect_histogram(examples, statistics), statistics
                ),
                default=None,
            )
            if best is None:
                break
            *_, condition, is_pure = best
            conditions.append(condition)
            if is_pure:
                break
            examples = examples.filter(condition.holds())
        return conditions

    def _prune(
        self, examples: DataFrame, is_pruning: Column, conditions: list[Condition]
    ) -> Rule | None:
        """Return the eligible rule prefix with the best smoothed precision on the pruning set; ties go to the shortest."""
        prefixes = [
            Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)
        ]
        coverage = posexplode(array(*[rule.holds() for rule in prefixes])).alias(
            "place", "is_covered"
        )
        coverage_counts = (
            examples.select(*_VOTES, is_pruning.cast("int").alias("pruning"), coverage)
            .filter("is_covered")
            .groupBy("place")
            .agg(
                *[
                    F.sum(F.col(name) * weight)
                    for weight in (1, F.col("pruning"))
                    for name in _VOTES
                ]
            )
        )
        scores = {
            index: (pruning_tp + 1) / (pruning_tp + pruning_fp + 2)
            for index, positives, negatives, pruning_tp, pruning_fp in sorted(
                coverage_counts.collect()
            )
            if pruning_tp >= pruning_fp
            and positives
            >= max(self.min_support, self.min_precision * (positives + negatives))
        }
        return prefixes[max(scores, key=scores.get)] if scores else None


def _collect_histogram(examples: DataFrame, statistics: Sequence[str]) -> list[Row]:
    exploded_df = examples.select(
        *_VOTES, posexplode(to_double_array(statistics)).alias("place", "value")
    )
    bin_index = floor(log2(1 + F.col("value") / _RESOLUTION) * _BINS_PER_DOUBLING)
    totals = [F.sum(name).alias(name) for name in _VOTES]
    bins = exploded_df.groupBy("place", bin_index).agg(
        F.min("value").alias("least"), F.max("value").alias("most"), *totals
    )
    return sorted(bins.collect())


def _generate_candidates(
    histogram: list[Row], statistics: Sequence[str]
) -> Iterator[tuple[float, float, Condition, bool]]:
    """Yield ``(gain, margin, condition, is_pure)`` for each condition with positive gain. Pure means no negatives."""
    for statistic_index, rows in groupby(histogram, lambda row: row.place):
        bins = list(rows)
        positives = sum(row.positives for row in bins)
        negatives = sum(row.negatives for row in bins)
        cumulative = (0, 0)
        for lower, upper in pairwise(bins):
            cumulative = (
                cumulative[0] + lower.positives,
                cumulative[1] + lower.negatives,
            )
            margin = (upper.least - lower.most) / (
                upper.least + lower.most + _RESOLUTION
            )
            for is_above, (tp, fp) in (
                (False, cumulative),
                (True, (positives - cumulative[0], negatives - cumulative[1])),
            ):
                if tp * negatives > fp * positives:
                    gain = tp * math.log2(
                        tp * (positives + negatives) / ((tp + fp) * positives)
                    )
                    condition = Condition(
                        statistics[statistic_index],
                        is_above,
                        _rounded_midpoint(lower.most, upper.least),
                    )
                    yield gain, margin, condition, not fp


def _rounded_midpoint(low: float, high: float) -> float:
    """Return the midpoint, rounded to the fewest significant digits (at least two) that keep it in ``[low, high)``."""
    candidates = (float(f"{(low + high) / 2:.{digits}g}") for digits in range(2, 18))
    return next((value for value in candidates if low <= value < high), low)
