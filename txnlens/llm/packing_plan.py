"""Bin-packing planner that assigns piece lengths to sequences using only a length histogram.

This is the linear grouping scheme of Fernandez de la Vega and Lueker (1981). Sequences with the
same contents are handled as one *run*, so the cost depends on the capacity, not the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Column generation stops once the LP is provably within this relative gap of its optimum.
_OPTIMALITY_GAP = 1e-4
_MAX_PRICING_ROUNDS = 400
_EPSILON = 1e-9


class Run(NamedTuple):
    """A group of identically packed sequences.

    ``sequences`` is the number of sequences, ``contents`` the ``(length, piece count)`` pairs in
    each, and ``free`` the remaining capacity of each.
    """

    sequences: int
    contents: tuple[tuple[int, int], ...]
    free: int

    def adding(self, num_sequences: int, length: int, num_pieces: int = 1) -> "Run":
        """Return a run of ``num_sequences`` of these sequences, each with ``num_pieces`` added."""
        return Run(
            num_sequences,
            (*self.contents, (length, num_pieces)),
            self.free - length * num_pieces,
        )


def plan_runs(
    counts: Mapping[int, int], capacity: int, num_groups: int, max_small_length: int
) -> list[Run]:
    """Pack ``counts[length]`` pieces of each length into runs of sequences.

    Pieces no longer than ``max_small_length`` are left out of the LP and fill the gaps afterwards.
    """
    large_counts = {
        length: count
        for length, count in counts.items()
        if max_small_length < length < capacity
    }
    groups = _build_linear_groups(large_counts, num_groups)
    sizes = list(groups)
    demand = [sum(count for _, count in groups[size]) for size in sizes]
    runs = []
    for configuration, num_sequences in _solve_configuration_lp(
        np.array(sizes), np.array(demand, float), capacity
    ):
        partial_runs = [Run(num_sequences, (), capacity)]
        for size in configuration:
            partial_runs = [
                part
                for run in partial_runs
                for part in _substitute_actual_lengths(run, groups[size])
            ]
        runs += [run for run in partial_runs if run.contents]
    remaining_counts = Counter(
        {
            length: count
            for length, count in counts.items()
            if length not in large_counts
        }
    )
    for length, count in (entry for group in groups.values() for entry in group):
        remaining_counts[length] += count
    return _best_fit_decreasing(runs, remaining_counts, capacity)


def _build_linear_groups(
    counts: Mapping[int, int], num_groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Split the pieces, longest first, into groups of equal cardinality keyed by maximum length."""
    cardinality = -(-sum(counts.values()) // num_groups)
    groups: dict[int, deque[tuple[int, int]]] = defaultdict(deque)
    rounded_size = free_slots = 0
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            if not free_slots:
                rounded_size, free_slots = length, cardinality
            num_assigned = min(count, free_slots)
            groups[rounded_size].append((length, num_assigned))
            count = count - num_assigned
            free_slots = free_slots - num_assigned
    return groups


def _solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[list[int], int]]:
    """Return configurations of rounded sizes and the number of sequences that use each.

    The linear program over all configurations is solved by column generation (Gilmore and Gomory,
    1961). Rounding the solution down leaves less than one sequence per size unpacked.
    """
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / basis.diagonal())
    solution = basis_inverse @ demand
    for _ in range(_MAX_PRICING_ROUNDS):
        dual_prices = basis_inverse.sum(axis=0)
        candidates = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        if (candidates @ dual_prices).max() <= 1 + _OPTIMALITY_GAP:
            break
        for _ in sizes:
            gains = candidates @ dual_prices - 1
            if gains.max() <= _OPTIMALITY_GAP:
                break
            entering = candidates[gains.argmax()]
            nonzero = np.flatnonzero(entering)
            direction = basis_inverse[:, nonzero] @ entering[nonzero]
            blocking = np.flatnonzero(direction > _EPSILON)
            leaving = blocking[(solution[blocking] / direction[blocking]).argmin()]
            pivot_row = basis_inverse[leaving] / direction[leaving]
            step_size = solution[leaving] / direction[leaving]
            affected_rows = np.flatnonzero(np.abs(direction) > _EPSILON)
            basis_inverse[affected_rows] -= np.outer(
                direction[affected_rows], pivot_row
            )
            solution = (solution - step_size * direction).clip(min=0)
            basis_inverse[leaving], solution[leaving], basis[leaving] = (
                pivot_row,
                step_size,
                entering,
            )
            dual_prices -= gains.max() * pivot_row
    integer_solution = np.floor(solution + _EPSILON)
    return [
        (np.repeat(sizes, size_counts).tolist(), int(n))
        for size_counts, n in zip(basis, integer_solution)
        if n
    ]


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack for the highest-value configuration containing each size."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    min_size = sizes.min()
    for start in range(min_size, capacity + 1, min_size):
        capacities = np.arange(start, min(start + min_size, capacity + 1))
        remaining = capacities[:, None] - sizes
        values = np.where(
            remaining >= 0, best_value[remaining.clip(min=0)] + dual_prices, 0
        )
        best_value[capacities] = values.max(axis=1).clip(min=0)
        last_item[capacities] = np.where(
            best_value[capacities] > 0, values.argmax(axis=1), -1
        )
    configurations = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(unfilled := np.flatnonzero(last_item[capacities] >= 0)):
        items = last_item[capacities[unfilled]]
        configurations[unfilled, items] += 1
        capacities[unfilled] -= sizes[items]
    return configurations


def _substitute_actual_lengths(
    run: Run, group: deque[tuple[int, int]]
) -> Iterator[Run]:
    """Move one piece from ``group`` into each sequence of ``run``, splitting the run by length."""
    remaining_sequences = run.sequences
    while remaining_sequences and group:
        length, count = group.popleft()
        num_assigned = min(remaining_sequences, count)
        if num_assigned < count:
            group.appendleft((length, count - num_assigned))
        remaining_sequences -= num_assigned
        yield run.adding(num_assigned, length)
    if remaining_sequences:
        yield run._replace(sequences=remaining_sequences)


def _best_fit_decreasing(
    runs: list[Run], counts: Mapping[int, int], capacity: int
) -> list[Run]:
    """Place each piece, longest first, in the fullest sequence that fits it, or in a new one."""

    def free_capacity(run: Run) -> int:
        return run.free

    runs = sorted(runs, key=free_capacity)
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            best_fit_index = bisect_left(runs, length, key=free_capacity)
            run = (
                runs.pop(best_fit_index)
                if best_fit_index < len(runs)
                else Run(count, (), capacity)
            )
            # A sequence remains the best fit until no more pieces of this length fit in it.
            pieces_per_sequence = min(run.free // length, count)
            num_filled = min(run.sequences, count // pieces_per_sequence)
            insort(
                runs,
                run.adding(num_filled, length, pieces_per_sequence),
                key=free_capacity,
            )
            if run.contents and num_filled < run.sequences:
                insort(
                    runs,
                    run._replace(sequences=run.sequences - num_filled),
                    key=free_capacity,
                )
            count -= num_filled * pieces_per_sequence
    return runs
