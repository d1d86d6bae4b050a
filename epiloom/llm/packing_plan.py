"""Bin-packing planner that turns a length histogram into packing patterns and their counts.

A pattern is a multiset of lengths that fits in one sequence. The configuration linear program (LP) finds
the smallest fractional set of patterns that covers the histogram; it is solved by multiplicative weights
and then rounded. Runtime depends on the sequence length, not on the number of documents.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np

Pattern = tuple[int, ...]

# Fraction of a length's demand that a single step may cover.
_STEP_SIZE = 0.25
# Drop in a length's log price once its demand is fully covered. Also the tolerance for treating patterns as tied.
_PRICE_DECAY_RATE = 0.002
# Exponent that biases the initial prices towards long pieces, which are the hardest to combine with others.
_PRICE_BIAS = 1.004
# Maximum relative gap between a solution and its lower bound.
_GAP_TOLERANCE = 1e-4
# Stop after this many consecutive iterations fail to narrow the duality gap.
_MAX_STALLED_ITERATIONS = 3


class LpSolution(NamedTuple):
    """Fractional pattern ``amounts`` that cover all counts, and a lower ``bound`` on the number of sequences."""

    amounts: dict[Pattern, float]
    bound: float


def plan_patterns(counts: np.ndarray) -> Counter[Pattern]:
    """Return pattern counts that pack exactly ``counts[length]`` pieces of each length.

    The capacity is ``len(counts) - 1``. The few pieces left after rounding are packed by best-fit decreasing.
    """
    rounded, residual = solve_and_round_lp(counts)
    return best_fit(residual, rounded)


def solve_and_round_lp(counts: np.ndarray) -> tuple[Counter[Pattern], np.ndarray]:
    """Return the best rounding of the LP solution and the residual counts.

    Each solution is rounded twice: once with all patterns and once with only those that fill a sequence.
    The LP is re-solved on the residual of the latter for as long as that reduces the number of sequences.
    """
    capacity = len(counts) - 1
    remaining = counts.astype(np.int64)
    amounts, lower_bound = solve_configuration_lp(remaining)
    fixed, min_sequences = Counter(), math.inf
    while True:
        previous_min = min_sequences
        full_amounts = {
            pattern: amount
            for pattern, amount in amounts.items()
            if sum(pattern) == capacity
        }
        for candidate in (amounts, full_amounts):
            rounded, residual = round_solution(candidate, remaining)
            if (
                n_sequences := best_fit(residual, fixed + rounded).total()
            ) < min_sequences:
                min_sequences = n_sequences
                best = (fixed + rounded, residual)
        if (
            not rounded
            or min_sequences == previous_min
            or min_sequences <= math.ceil(lower_bound * (1 + _GAP_TOLERANCE / 10))
        ):
            return best
        fixed, remaining = fixed + rounded, residual
        amounts = solve_configuration_lp(remaining).amounts


def solve_configuration_lp(counts: np.ndarray) -> LpSolution:
    """Solve the LP by alternately covering demand and updating dual prices until the duality gap closes or stalls.

    At the optimum, the prices in every active pattern sum to one. After each iteration, a length's price is
    therefore scaled by how far its patterns fell short of that. Any prices are dual feasible once normalized
    so that no pattern's value exceeds one, which gives the lower bound.
    """
    relative_sizes = np.arange(len(counts)) / max(len(counts) - 1, 1)
    prices = relative_sizes**_PRICE_BIAS * (counts > 0)
    lower_bound = counts @ relative_sizes
    upper_bound = math.inf
    n_iterations = 0
    n_stalled = 0
    while (
        upper_bound > lower_bound * (1 + _GAP_TOLERANCE) + 0.5
        and n_stalled < _MAX_STALLED_ITERATIONS
    ):
        previous_gap = upper_bound - lower_bound
        amounts = _cover_demand(counts, prices)
        if sum(amounts.values()) < upper_bound:
            upper_bound = sum(amounts.values())
            best_amounts = amounts
        shortfalls = np.zeros(len(counts))
        for pattern, amount in amounts.items():
            np.add.at(shortfalls, list(pattern), amount / prices.take(pattern).sum())
        n_iterations += 1
        prices *= (shortfalls / np.maximum(counts, 1)) ** (
            0.5 / math.sqrt(n_iterations)
        )
        lower_bound = max(
            lower_bound, counts @ prices / (_solve_knapsack(prices)[-1] or 1)
        )
        n_stalled = (
            0 if upper_bound - lower_bound < 0.99 * previous_gap else n_stalled + 1
        )
    return LpSolution(best_amounts, lower_bound)


def _cover_demand(counts: np.ndarray, prices: np.ndarray) -> dict[Pattern, float]:
    """Greedily add the highest-value patterns in small steps until all demand is covered.

    A length's price decays exponentially as its demand is covered, so lengths are consumed evenly. Since prices
    only decrease, the knapsack table can be reused until no pattern comes close to its optimal value.
    """
    remaining = counts.astype(float)
    prices = prices.copy()
    amounts = defaultdict(float)
    while prices.any():
        values = _solve_knapsack(prices)
        min_value = (1 - _PRICE_DECAY_RATE) * values[-1]
        for seed_size in np.flatnonzero(prices + values[::-1] >= min_value)[
            ::-1
        ].tolist():
            while (
                prices[seed_size]
                and prices.take(
                    pattern := _build_pattern(seed_size, prices, values)
                ).sum()
                >= min_value
            ):
                size_counts = Counter(pattern).items()
                amount = min(
                    min(remaining[size] / n, max(_STEP_SIZE * counts[size] / n, 1))
                    for size, n in size_counts
                )
                # Prefer integer amounts to reduce rounding loss.
                amount = int(amount) or amount
                amounts[pattern] += amount
                for size, n in size_counts:
                    remaining[size] -= amount * n
                    prices[size] *= (
                        math.exp(-_PRICE_DECAY_RATE * amount * n / counts[size])
                        if remaining[size] > 1e-6
                        else 0
                    )
    return amounts


def _solve_knapsack(prices: np.ndarray) -> np.ndarray:
    """Solve the unbounded knapsack problem, returning the maximum value for each capacity."""
    values = np.zeros(len(prices))
    for capacity in range(1, len(prices)):
        values[capacity] = (prices[capacity:0:-1] + values[:capacity]).max()
    return values


def _build_pattern(seed_size: int, prices: np.ndarray, values: np.ndarray) -> Pattern:
    """Backtrack through the knapsack table to build a pattern containing ``seed_size``, skipping zero-priced lengths."""
    pattern = [seed_size]
    free_space = len(prices) - 1 - seed_size
    while (candidate_prices := prices[free_space:0:-1]).any():
        next_free_space = int(
            np.where(
                candidate_prices > 0, candidate_prices + values[:free_space], 0
            ).argmax()
        )
        pattern.append(free_space - next_free_space)
        free_space = next_free_space
    return tuple(sorted(pattern, reverse=True))


def round_solution(
    solution: dict[Pattern, float], counts: np.ndarray
) -> tuple[Counter[Pattern], np.ndarray]:
    """Round pattern amounts to integers without exceeding ``counts``, and return them with the residual counts.

    Fractional remainders carry over between patterns that have the same longest piece.
    """
    remaining = counts.tolist()
    rounded: Counter[Pattern] = Counter()
    carry: dict[int, float] = defaultdict(float)
    for pattern in sorted(
        solution, key=lambda pattern: (-pattern[0], -solution[pattern])
    ):
        carry[pattern[0]] += solution[pattern]
        n_sequences = min(
            int(carry[pattern[0]] + 1e-6),
            *(remaining[size] // pattern.count(size) for size in set(pattern)),
        )
        if n_sequences:
            rounded[pattern] = n_sequences
            carry[pattern[0]] -= n_sequences
            for size in pattern:
                remaining[size] -= n_sequences
    return rounded, np.array(remaining)


def best_fit(counts: np.ndarray, initial_plan: Counter[Pattern]) -> Counter[Pattern]:
    """Add pieces to ``initial_plan`` by best-fit decreasing, processing identical pieces and sequences in bulk."""
    capacity = len(counts) - 1
    by_free_space: list[list[tuple[Pattern, int]]] = [[] for _ in range(capacity + 1)]
    for pattern, n_sequences in initial_plan.items():
        by_free_space[capacity - sum(pattern)].append((pattern, n_sequences))
    for size in np.flatnonzero(counts)[::-1].tolist():
        remaining, free_space = int(counts[size]), size
        while remaining:
            while free_space < capacity and not by_free_space[free_space]:
                free_space += 1
            pattern, n_sequences = (
                by_free_space[free_space].pop()
                if free_space < capacity
                else ((), remaining)
            )
            pieces_per_sequence = min(free_space // size, remaining)
            n_filled = min(n_sequences, remaining // pieces_per_sequence)
            by_free_space[free_space - pieces_per_sequence * size].append(
                (pattern + (size,) * pieces_per_sequence, n_filled)
            )
            if pattern and n_filled < n_sequences:
                by_free_space[free_space].append((pattern, n_sequences - n_filled))
            remaining -= pieces_per_sequence * n_filled
    plan: Counter[Pattern] = Counter()
    for groups in by_free_space:
        for pattern, n_sequences in groups:
            plan[pattern] += n_sequences
    return plan
