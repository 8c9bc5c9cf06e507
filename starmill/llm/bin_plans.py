"""Bin packing by linear grouping, planned from a histogram of item lengths alone.

See Fernandez de la Vega and Lueker, "Bin packing can be solved within 1 + epsilon in linear time" (1981). Large
items are sorted, split into groups of equal cardinality and rounded up to their group's maximum length. This leaves
few enough sizes for a linear program to find the best mix of bin configurations. The actual items are assigned to
the resulting slots, and the remaining items, mostly small ones, are added by best-fit decreasing.

Identical bins are run-length encoded, so the size of a plan scales with the capacity, not the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-5
_MAX_PRICING_PASSES = 200


class BinGroup(NamedTuple):
    """A run of ``n_bins`` identical bins, each with free capacity ``room`` and ``(length, count)`` contents."""

    room: int
    n_bins: int
    contents: tuple[tuple[int, int], ...]

    def adding(self, length: int, items_per_bin: int, n_bins: int) -> BinGroup:
        """Return ``n_bins`` of these bins, each with ``items_per_bin`` more items of the given length."""
        return BinGroup(
            self.room - length * items_per_bin,
            n_bins,
            (*self.contents, (length, items_per_bin)),
        )


def plan_bins(
    counts: Mapping[int, int], capacity: int, n_groups: int = 512
) -> list[BinGroup]:
    """Build a packing plan for ``counts[length]`` items of each length.

    Items up to a quarter of the capacity count as small. If that leaves over 0.5% of the capacity unused, planning
    is retried with half the threshold, which requires a larger linear program, and the better plan is returned.
    """
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    coarse_plan = _build_plan(counts, capacity, n_groups, longest_small=capacity // 4)
    if _unused_capacity(coarse_plan) <= capacity + 0.005 * sum(
        length * count for length, count in counts.items()
    ):
        return coarse_plan
    return min(
        coarse_plan,
        _build_plan(counts, capacity, n_groups, longest_small=capacity // 8),
        key=_unused_capacity,
    )


def _unused_capacity(runs: list[BinGroup]) -> int:
    return sum(run.room * run.n_bins for run in runs)


def _build_plan(
    counts: Mapping[int, int], capacity: int, n_groups: int, longest_small: int
) -> list[BinGroup]:
    unassigned_counts = Counter(counts)
    large_counts = {
        length: count
        for length, count in counts.items()
        if longest_small < length < capacity
    }
    groups = _build_linear_groups(large_counts, n_groups)
    runs = [
        run
        for allocation in _solve_configuration_lp(groups, capacity)
        for run in _fill_configuration(*allocation, groups, capacity)
    ]
    for run in runs:
        for length, items_per_bin in run.contents:
            unassigned_counts[length] -= items_per_bin * run.n_bins
    return _best_fit_decreasing(runs, +unassigned_counts, capacity)


def _build_linear_groups(
    counts: Mapping[int, int], n_groups: int
) -> dict[int, Counter]:
    """Map each rounded size to the counts of its actual item lengths.

    Groups with the same rounded size are merged. Rounding is skipped for at most ``n_groups`` distinct lengths.
    """
    if len(counts) <= n_groups:
        return {
            length: Counter({length: count})
            for length, count in sorted(counts.items(), reverse=True)
        }
    cardinality = -(-sum(counts.values()) // n_groups)
    groups: dict[int, Counter] = {}
    rounded_size = free_slots = 0
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            if not free_slots:
                rounded_size, free_slots = length, cardinality
            n_assigned = min(count, free_slots)
            groups.setdefault(rounded_size, Counter())[length] += n_assigned
            count, free_slots = count - n_assigned, free_slots - n_assigned
    return groups


def _solve_configuration_lp(
    groups: Mapping[int, Counter], capacity: int
) -> Iterator[tuple[int, list[int]]]:
    """Solve the configuration LP, yielding each configuration's bin count (rounded down) and rounded item sizes.

    Uses the simplex method with column generation, starting from bins that hold one size each. Every
    basis covers all items, so stopping before the optimum may use extra bins but never drops an item.
    """
    if not groups:
        return
    sizes = np.array(list(groups))
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    bin_counts = basis_inverse @ np.array(
        [group.total() for group in groups.values()], float
    )
    for _ in range(_MAX_PRICING_PASSES):
        candidates = _solve_pricing_knapsack(sizes, basis_inverse.sum(axis=0), capacity)
        gains = candidates @ basis_inverse.sum(axis=0) - 1
        if gains.max() <= _TOLERANCE:
            break
        for _ in sizes:
            if gains[entering := gains.argmax()] <= _TOLERANCE:
                break
            direction = basis_inverse @ candidates[entering]
            leaving = np.where(
                direction > _TOLERANCE,
                bin_counts / np.maximum(direction, _TOLERANCE),
                np.inf,
            ).argmin()
            pivot_row = basis_inverse[leaving] / direction[leaving]
            step = bin_counts[leaving] / direction[leaving]
            affected_rows = np.flatnonzero(direction)
            basis_inverse[affected_rows] -= np.outer(
                direction[affected_rows], pivot_row
            )
            bin_counts = np.maximum(bin_counts - step * direction, 0)
            basis[leaving], basis_inverse[leaving], bin_counts[leaving] = (
                candidates[entering],
                pivot_row,
                step,
            )
            gains -= gains[entering] * (candidates @ pivot_row)
    for step, configuration in zip(bin_counts, basis):
        yield int(step + _TOLERANCE), np.repeat(sizes, configuration).tolist()


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value configuration containing each size, as a row of item counts.

    Solves an unbounded knapsack problem for every capacity up to ``capacity``.
    """
    best_value = np.zeros(capacity + 1)
    best_item = np.full(capacity + 1, -1)
    for block_start in range(sizes.min(), capacity + 1, sizes.min()):
        capacities = np.arange(
            block_start, min(block_start + sizes.min(), capacity + 1)
        )
        remaining = capacities[:, None] - sizes
        candidate_values = np.where(
            remaining >= 0, best_value[remaining] + dual_prices, 0
        )
        best_value[capacities] = candidate_values.max(axis=1, initial=0)
        best_item[capacities] = np.where(
            best_value[capacities] > 0, candidate_values.argmax(axis=1), -1
        )
    configurations = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(open_bins := np.flatnonzero(best_item[capacities] >= 0)):
        selected_items = best_item[capacities[open_bins]]
        configurations[open_bins, selected_items] += 1
        capacities[open_bins] -= sizes[selected_items]
    return configurations


def _fill_configuration(
    n_bins: int, sizes: list[int], groups: Mapping[int, Counter], capacity: int
) -> list[BinGroup]:
    """Fill each slot of a configuration by consuming items from its group, splitting runs where lengths differ."""
    runs = [BinGroup(capacity, n_bins, ())]
    for group in (groups[size] for size in sizes):
        updated_runs = []
        for run in runs:
            n_unfilled = run.n_bins
            for length, count in group.items():
                if n_assigned := min(count, n_unfilled):
                    updated_runs.append(run.adding(length, 1, n_assigned))
                    group[length], n_unfilled = (
                        count - n_assigned,
                        n_unfilled - n_assigned,
                    )
            if n_unfilled:
                updated_runs.append(run._replace(n_bins=n_unfilled))
        runs = updated_runs
    return [run for run in runs if run.contents]


def _best_fit_decreasing(
    runs: list[BinGroup], counts: Mapping[int, int], capacity: int
) -> list[BinGroup]:
    """Assign each item, longest first, to the fullest bin that fits it.

    A bin remains the best fit while it has capacity, so items of equal length are assigned in bulk.
    """
    runs = sorted(runs)
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            best_fit_index = bisect_left(runs, (length,))
            run = (
                runs.pop(best_fit_index)
                if best_fit_index < len(runs)
                else BinGroup(capacity, count, ())
            )
            items_per_bin = min(run.room // length, count)
            n_bins = min(run.n_bins, count // items_per_bin)
            insort(runs, run.adding(length, items_per_bin, n_bins))
            if run.contents and n_bins < run.n_bins:
                insort(runs, run._replace(n_bins=run.n_bins - n_bins))
            count -= items_per_bin * n_bins
    return runs
