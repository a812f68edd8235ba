"""Solve the cutting-stock problem on a size histogram using column generation (Gilmore and Gomory, 1961).

Item `sizes` are integers in ascending order. A pattern gives the number of items of each size in a bin.
Running time depends only on the capacity, not on the number of items.
"""

from __future__ import annotations

import numpy as np

Plan = list[tuple[np.ndarray, int]]
"""A list of (pattern, bin count) pairs."""

_GAP = 2e-4
_EPSILON = 1e-9
_PIVOTS_PER_PRICING = 12
_MAX_PRICING_ROUNDS = 500


def solve_cutting_stock(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> Plan:
    """Return a packing plan that meets the demand exactly with a near-minimal number of bins.

    The LP bin counts are rounded down, then rounded up in descending order of fractional part while the
    remaining demand allows. The few leftover items are packed greedily, largest first.
    """
    patterns, lp_counts = solve_lp_relaxation(sizes, demand, capacity)
    remaining = demand.copy()
    bin_counts = np.zeros(len(patterns), np.int64)
    rounded_down = [(index, int(lp_count)) for index, lp_count in enumerate(lp_counts)]
    rounded_up = [
        (index, 1)
        for index in np.argsort(-(lp_counts % 1), kind="stable")
        if lp_counts[index] % 1 >= 0.5
    ]
    for index, target_count in rounded_down + rounded_up:
        in_pattern = patterns[index] > 0
        count = min(
            target_count, (remaining[in_pattern] // patterns[index][in_pattern]).min()
        )
        bin_counts[index] += count
        remaining -= count * patterns[index]
    plan = [
        (patterns[index], int(bin_counts[index]))
        for index in np.flatnonzero(bin_counts)
    ]
    while remaining.any():
        pattern = _build_greedy_pattern(sizes, remaining, capacity)
        count = (remaining[pattern > 0] // pattern[pattern > 0]).min()
        plan.append((pattern, int(count)))
        remaining -= count * pattern
    return plan


def solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns and fractional bin counts that meet the demand, optimal to within `_GAP` or half a bin.

    Uses the revised simplex method. The dual prices define a knapsack subproblem whose best solutions are
    the entering columns and whose objective value gives a lower bound on the optimum (Farley, 1990).
    Every basis is feasible, so stopping early when convergence is slow only wastes a little capacity.
    """
    if not len(sizes):
        return np.zeros((0, 0), np.int64), np.zeros(0)
    # Perturb the demand to prevent the simplex method from cycling among degenerate bases.
    perturbed_demand = demand + np.random.default_rng(0).uniform(1e-4, 1e-3, len(sizes))
    patterns, basis_inverse, lp_counts = _build_initial_basis(
        sizes, perturbed_demand, capacity
    )
    lower_bound = sizes @ perturbed_demand / capacity
    for _ in range(_MAX_PRICING_ROUNDS):
        dual_prices = basis_inverse.sum(axis=0)
        columns = find_best_patterns(sizes, dual_prices, capacity).astype(float)
        best_value = (columns @ dual_prices).max()
        lower_bound = max(lower_bound, lp_counts.sum() / best_value)
        if lp_counts.sum() - lower_bound <= max(lower_bound * _GAP, 0.5):
            break
        for _ in range(_PIVOTS_PER_PRICING):
            gains = columns @ dual_prices - 1
            entering = gains.argmax()
            if gains[entering] <= _EPSILON:
                break
            leaving = _pivot(basis_inverse, lp_counts, columns[entering])
            patterns[leaving] = columns[entering]
            dual_prices -= gains[entering] * basis_inverse[leaving]
    return patterns, lp_counts


def find_best_patterns(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size, solving an unbounded knapsack by dynamic programming."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    num_fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for space in range(sizes[0], capacity + 1):
        candidate_values = (
            best_value[space - sizes[: num_fitting[space]]]
            + prices[: num_fitting[space]]
        )
        item = candidate_values.argmax()
        if candidate_values[item] > _EPSILON:
            best_value[space], last_item[space] = candidate_values[item], item

    patterns = np.eye(len(sizes), dtype=np.int64)
    free_space = capacity - sizes
    while len(active_rows := np.flatnonzero(last_item[free_space] >= 0)):
        items = last_item[free_space[active_rows]]
        patterns[active_rows, items] += 1
        free_space[active_rows] -= sizes[items]
    return patterns


def _pivot(basis_inverse: np.ndarray, lp_counts: np.ndarray, column: np.ndarray) -> int:
    """Pivot `column` into the basis, updating `basis_inverse` and `lp_counts` in place. Return the leaving row."""
    nonzero = np.flatnonzero(column)
    direction = basis_inverse[:, nonzero] @ column[nonzero]
    candidate_rows = np.flatnonzero(direction > 1e-7)
    leaving = candidate_rows[
        (lp_counts[candidate_rows] / direction[candidate_rows]).argmin()
    ]
    step = lp_counts[leaving] / direction[leaving]
    pivot_row = basis_inverse[leaving] / direction[leaving]
    affected_rows = np.flatnonzero(np.abs(direction) > 1e-13)
    basis_inverse[affected_rows] -= direction[affected_rows, None] * pivot_row
    np.maximum(lp_counts - step * direction, 0, out=lp_counts)
    lp_counts[leaving], basis_inverse[leaving] = step, pivot_row
    return leaving


def _build_initial_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, ...]:
    """Return the patterns, inverse and fractional bin counts of an initial feasible basis.

    Starting with all demand unmet, each greedy pattern is pivoted in and used until one size is exhausted.
    """
    patterns = np.eye(len(sizes), dtype=np.int64)
    basis_inverse = np.eye(len(sizes))
    lp_counts = demand.copy()
    available = np.full(len(sizes), capacity)
    for _ in sizes:
        pattern = _build_greedy_pattern(sizes, available, capacity)
        leaving = _pivot(basis_inverse, lp_counts, pattern)
        patterns[leaving], available[leaving] = pattern, 0
    return patterns, basis_inverse, lp_counts


def _build_greedy_pattern(
    sizes: np.ndarray, available: np.ndarray, free_space: int
) -> np.ndarray:
    pattern = np.zeros(len(sizes), np.int64)
    while len(
        candidates := np.flatnonzero((sizes <= free_space) & (available > pattern))
    ):
        item = candidates[-1]
        pattern[item] = min(available[item], free_space // sizes[item])
        free_space -= pattern[item] * sizes[item]
    return pattern
