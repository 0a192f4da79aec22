"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, Combinatorica 1981) on a length histogram.

1. Sort the large items, split them into groups of equal cardinality and round each up to its group's maximum length.
2. Solve a linear programme (LP) over the few remaining sizes to find how often to use each configuration.
3. Replace the rounded sizes with the actual lengths.
4. Pack the small items, and the few large ones left over from rounding down the LP solution, using best fit.

Sequences with the same lengths share one `Layout`, so time and memory depend on the capacity and the number of groups,
never on the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Floating-point tolerance: LP values that differ by less than this are treated as equal.
TOLERANCE = 1e-9

# Maximum simplex iterations per size. The solution is feasible after every iteration, so stopping early is safe.
STEPS_PER_SIZE = 8


class Layout(NamedTuple):
    """A group of identically packed sequences. `lengths` maps each item length to its count per sequence."""

    lengths: Counter
    sequences: int

    @property
    def load(self) -> int:
        """The number of tokens in each sequence."""
        return sum(length * count for length, count in self.lengths.items())


def plan_layouts(
    histogram: Mapping[int, int], capacity: int, small_length: int, groups: int
) -> list[Layout]:
    """Return layouts that together pack every item in the histogram exactly once.

    Items longer than `small_length` are treated as large. Returns at most `groups` + 4 * `capacity` layouts.
    """
    lengths_by_size = round_up_lengths(
        {
            length: n
            for length, n in histogram.items()
            if small_length < length < capacity
        },
        groups,
    )
    sizes = np.array(list(lengths_by_size), np.int64)
    demands = np.array(
        [sum(lengths.values()) for lengths in lengths_by_size.values()], np.int64
    )
    queues = {size: deque(lengths.items()) for size, lengths in lengths_by_size.items()}
    layouts, remaining = [], Counter(histogram)
    for configuration, multiplicity in zip(
        *solve_configuration_lp(sizes, demands, capacity), strict=True
    ):
        slot_queues = [
            queues[size] for size in np.repeat(sizes, configuration).tolist()
        ]
        layouts += _fill_configuration(slot_queues, int(multiplicity + TOLERANCE))
    for lengths, n_sequences in layouts:
        remaining.subtract(
            {length: count * n_sequences for length, count in lengths.items()}
        )
    return best_fit(layouts, remaining, capacity)


def round_up_lengths(histogram: Mapping[int, int], groups: int) -> dict[int, Counter]:
    """Map each rounded size, largest first, to the counts of its original lengths. Groups with the same size merge."""
    cardinality = -(-sum(histogram.values()) // groups)
    lengths_by_size = defaultdict(Counter)
    size = 0
    free_slots = 0
    for length, n_items in sorted(histogram.items(), reverse=True):
        while n_items:
            if not free_slots:
                size, free_slots = length, cardinality
            n_assigned = min(n_items, free_slots)
            lengths_by_size[size][length] += n_assigned
            n_items = n_items - n_assigned
            free_slots = free_slots - n_assigned
    return dict(lengths_by_size)


def solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return configurations (rows of counts per size) and the fractional multiplicities that meet the demands.

    Minimises the number of sequences using the simplex method with knapsack column generation (Gilmore and Gomory,
    Operations Research 1961). Stops once the dual prices prove an optimality gap of less than half a sequence.
    `sizes` must be in descending order.
    """
    basis = _greedy_basis(sizes, demands, capacity)
    inverse = np.linalg.inv(basis.T)
    for _ in range(STEPS_PER_SIZE * len(sizes)):
        multiplicities = (inverse @ demands).clip(0)
        dual_prices = inverse.sum(axis=0)
        entering = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        entering_value = entering @ dual_prices
        if (
            entering_value < 1 + TOLERANCE
            or multiplicities.sum() * (1 - 1 / entering_value) < 0.5
        ):
            break
        direction = inverse @ entering
        candidate_rows = np.flatnonzero(direction > TOLERANCE)
        leaving = candidate_rows[
            np.argmin(multiplicities[candidate_rows] / direction[candidate_rows])
        ]
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        inverse[leaving], basis[leaving] = pivot_row, entering
    return basis, np.linalg.solve(basis.T, demands).clip(0)


def best_fit(
    layouts: Iterable[Layout], histogram: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Pack by best-fit decreasing: put each item, longest first, in the fullest sequence it fits, or open a new one."""

    def get_free_space(entry: tuple[int, Layout]) -> int:
        return entry[0]

    by_free_space = sorted(
        ((capacity - layout.load, layout) for layout in layouts), key=get_free_space
    )
    for length, n_items in sorted(histogram.items(), reverse=True):
        while n_items:
            best_index = bisect_left(by_free_space, length, key=get_free_space)
            is_new = best_index == len(by_free_space)
            free_space, layout = (
                (capacity, Layout(Counter(), n_items))
                if is_new
                else by_free_space.pop(best_index)
            )
            # A sequence that has just received an item remains the best fit as long as another one fits.
            per_sequence = min(free_space // length, n_items)
            filled = Layout(
                layout.lengths + Counter({length: per_sequence}),
                min(layout.sequences, n_items // per_sequence),
            )
            insort(
                by_free_space,
                (free_space - per_sequence * length, filled),
                key=get_free_space,
            )
            if not is_new and filled.sequences < layout.sequences:
                insort(
                    by_free_space,
                    (
                        free_space,
                        Layout(layout.lengths, layout.sequences - filled.sequences),
                    ),
                    key=get_free_space,
                )
            n_items -= per_sequence * filled.sequences
    return [layout for _, layout in by_free_space]


def _greedy_basis(sizes: np.ndarray, demands: np.ndarray, capacity: int) -> np.ndarray:
    """Build a feasible initial basis: each configuration packs the largest remaining sizes until one is exhausted."""
    basis = np.zeros((len(sizes), len(sizes)), np.int64)
    unmet_demands = demands.astype(float)
    remaining_sizes = dict(enumerate(sizes.tolist()))
    for configuration in basis:
        free_space = capacity
        for index, size in remaining_sizes.items():
            configuration[index], free_space = divmod(free_space, size)
        used_indices = np.flatnonzero(configuration)
        limiting_index = used_indices[
            np.argmin(unmet_demands[used_indices] / configuration[used_indices])
        ]
        unmet_demands -= (
            configuration
            * unmet_demands[limiting_index]
            / configuration[limiting_index]
        )
        del remaining_sizes[limiting_index]
    return basis


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the configuration with the highest total price. Skips dominated sizes (priced no higher than a smaller one)."""
    best_values = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    max_price = 0.0
    for index in reversed(range(len(sizes))):
        if prices[index] <= max_price + TOLERANCE:
            continue
        size, max_price = sizes[index], prices[index]
        for start in range(size, capacity + 1, size):
            end = min(start + size, capacity + 1)
            candidate_values = best_values[start - size : end - size] + max_price
            improved = start + np.flatnonzero(candidate_values > best_values[start:end])
            best_values[improved], last_item[improved] = (
                candidate_values[improved - start],
                index,
            )
    configuration = np.zeros(len(sizes), np.int64)
    free_space = capacity
    while last_item[free_space] >= 0:
        configuration[last_item[free_space]] += 1
        free_space -= sizes[last_item[free_space]]
    return configuration


def _fill_configuration(slot_queues: list[deque], n_sequences: int) -> Iterator[Layout]:
    """Fill each slot of a configuration from its (length, count) queue, starting a new layout when a length changes."""
    slots = [_dequeue_pieces(queue, n_sequences) for queue in slot_queues]
    while slots := [slot for slot in slots if slot]:
        n_identical = min(slot[0][1] for slot in slots)
        yield Layout(
            Counter(_dequeue_pieces(slot, n_identical)[0][0] for slot in slots),
            n_identical,
        )


def _dequeue_pieces(queue: deque, limit: int) -> deque:
    """Remove and return up to `limit` items from the front of a (length, count) queue."""
    dequeued = deque()
    while queue and limit:
        length, count = queue.popleft()
        if count > limit:
            queue.appendleft((length, count - limit))
        dequeued.append((length, min(count, limit)))
        limit -= dequeued[-1][1]
    return dequeued
