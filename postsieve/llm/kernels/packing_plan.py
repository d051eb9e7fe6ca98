"""Plan sequence packing from a length histogram alone, by linear grouping (Fernandez de la Vega and Lueker, 1981).

Sequences containing the same lengths are represented as a single *layout* with a repeat count. Time and memory
therefore scale with the sequence capacity rather than the number of pieces.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from postsieve.llm.kernels.arrays import sizes_to_offsets

# Refine configurations and plans until they are provably within this fraction of optimal or hit an iteration limit.
_OPTIMALITY_GAP = 1e-4
_PIVOTS_PER_SIZE = 50
_PLANNING_ROUNDS = 3


class SequenceLayout(NamedTuple):
    """`repeats` identical sequences, each containing `lengths` (a count per length) and `room` unused tokens."""

    room: int
    repeats: int
    lengths: Counter


def plan_layouts(histogram, capacity, groups, small_fractions):
    """Plan layouts for a {length: piece count} histogram, using the small-piece threshold with the fewest sequences.

    While the plan wastes sequences, pieces in partially filled sequences are replanned. There are fewer of them, so
    the grouping is finer.
    """
    best, full = None, []
    for _ in range(_PLANNING_ROUNDS):
        plans = [
            full + group_and_fill(histogram, capacity, groups, int(frac * capacity))
            for frac in small_fractions
        ]
        best = min(plans if best is None else [*plans, best], key=count_sequences)
        if sum(
            layout.room * layout.repeats for layout in best
        ) // capacity <= _OPTIMALITY_GAP * count_sequences(best):
            break
        full, histogram = [layout for layout in best if not layout.room], Counter()
        for free_tokens, repeats, lengths in best:
            histogram.update(
                {
                    length: count * repeats
                    for length, count in lengths.items()
                    if free_tokens
                }
            )
    return best


def count_sequences(layouts):
    return sum(layout.repeats for layout in layouts)


def group_and_fill(histogram, capacity, groups, small_threshold):
    """Pack large pieces by linear grouping, then fill the gaps with pieces of at most `small_threshold` tokens."""
    large = {
        length: count
        for length, count in histogram.items()
        if small_threshold < length < capacity
    }
    sizes, demands = round_up_lengths(large, groups)
    layouts, unassigned = assign_lengths_to_slots(
        solve_configurations(sizes, demands, capacity), large, capacity
    )
    others = {
        length: count for length, count in histogram.items() if length not in large
    }
    return best_fit_decreasing(layouts, unassigned | others, capacity)


def round_up_lengths(histogram, groups):
    """Split the pieces, longest first, into equal-sized groups and round each length up to its group's maximum.

    Returns the distinct rounded sizes and the number of pieces of each size.
    """
    lengths = np.array(sorted(histogram, reverse=True), np.int64)
    ranks = sizes_to_offsets([histogram[length] for length in lengths.tolist()])
    bounds = np.unique(
        [int(ranks[-1]) * group // groups for group in range(groups + 1)]
    )
    sizes, size_indices = np.unique(
        lengths[np.searchsorted(ranks, bounds[:-1], "right") - 1], return_inverse=True
    )
    return sizes, np.bincount(size_indices, np.diff(bounds), len(sizes))


def solve_configurations(sizes, demands, capacity):
    """Return (slot sizes, sequence count) pairs that meet demand with the fewest sequences, with counts rounded down.

    Uses Gilmore-Gomory column generation: a configuration whose value at the current dual prices exceeds one sequence
    is pivoted into the basis, until no such configuration remains. Every intermediate solution is also feasible.
    """
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes)
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        inverse = np.linalg.inv(basis)
        value, configuration = _solve_knapsack(sizes, inverse.sum(axis=0), capacity)
        if value <= 1 + _OPTIMALITY_GAP:
            break
        amounts = inverse @ demands
        direction = inverse @ configuration
        leaving = np.where(
            direction > 1e-9,
            np.maximum(amounts, 1e-9) / np.maximum(direction, 1e-9),
            np.inf,
        ).argmin()
        basis[:, leaving] = configuration
    amounts = np.floor(np.linalg.solve(basis, demands) + 1e-6).astype(np.int64).tolist()
    return sorted(
        zip((np.repeat(sizes, slots)[::-1].tolist() for slots in basis.T), amounts),
        reverse=True,
    )


def _solve_knapsack(sizes, prices, capacity):
    """Solve the unbounded knapsack for one sequence by dynamic programming. Returns (value, slot count per size)."""
    values = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for index in np.flatnonzero(prices > 0).tolist():
        size, price = int(sizes[index]), prices[index]
        while size <= capacity:
            candidates = values[: capacity + 1 - size] + price
            improved = candidates > values[size:] + 1e-12
            np.copyto(values[size:], candidates, where=improved)
            np.copyto(last_item[size:], index, where=improved)
            size, price = 2 * size, 2 * price
    slots = np.zeros(len(sizes), np.int64)
    free_tokens = capacity
    while (index := last_item[free_tokens]) >= 0:
        slots[index] += 1
        free_tokens -= sizes[index]
    return slots @ prices, slots


def assign_lengths_to_slots(configurations, histogram, capacity):
    """Assign actual lengths to the slots. Returns the layouts and the pieces left unassigned by rounding down.

    Each slot takes the longest piece that fits, counting unused space from earlier slots, and the final gap is then
    filled greedily. This recovers the space lost by rounding up, and taking a longer piece only frees a larger slot.
    """
    remaining = Counter(histogram)
    available_lengths = sorted(histogram)
    layouts = []
    for slots, n_sequences in configurations:
        while n_sequences > 0:
            lengths, free_tokens = _fill_slots(
                slots, capacity, remaining, available_lengths
            )
            if not lengths:
                break
            repeats = min(
                n_sequences,
                *(remaining[length] // count for length, count in lengths.items()),
            )
            layouts.append(SequenceLayout(free_tokens, repeats, lengths))
            n_sequences -= repeats
            for length, count in lengths.items():
                remaining[length] -= repeats * count
                if not remaining[length]:
                    del available_lengths[bisect_left(available_lengths, length)]
    return layouts, dict(+remaining)


def _fill_slots(slots, capacity, remaining, available_lengths):
    lengths, free_tokens = Counter(), 0

    def take_longest():
        for index in reversed(range(bisect_right(available_lengths, free_tokens))):
            if remaining[length := available_lengths[index]] > lengths[length]:
                lengths[length] += 1
                return length
        return 0

    for slot in [*slots[:-1], capacity - sum(slots[:-1])]:
        free_tokens += slot
        free_tokens -= take_longest()
    while length := take_longest():
        free_tokens -= length
    return lengths, free_tokens


def best_fit_decreasing(layouts, histogram, capacity):
    """Place each piece, longest first, in the fullest sequence it fits in, opening a new sequence if none fits."""

    def get_free(layout):
        return layout.room

    layouts = sorted(layouts, key=get_free)
    for length in sorted(histogram, reverse=True):
        n_pieces = histogram[length]
        while n_pieces:
            index = bisect_left(layouts, length, key=get_free)
            free, repeats, lengths = (
                layouts.pop(index)
                if index < len(layouts)
                else SequenceLayout(capacity, n_pieces, Counter())
            )
            per_seq = min(free // length, n_pieces)
            n_filled = min(repeats, n_pieces // per_seq)
            insort(
                layouts,
                SequenceLayout(
                    free - per_seq * length,
                    n_filled,
                    lengths + Counter({length: per_seq}),
                ),
                key=get_free,
            )
            if lengths and n_filled < repeats:
                insort(
                    layouts,
                    SequenceLayout(free, repeats - n_filled, lengths),
                    key=get_free,
                )
            n_pieces -= n_filled * per_seq
    return layouts


def build_slot_runs(layouts):
    """Return one run of slots per layout and length, sorted by length, and the rank of each run's first slot."""
    runs, first_sequence = [], 0
    for _, repeats, lengths in layouts:
        offset = 0
        for length, count in sorted(lengths.items(), reverse=True):
            runs.append((length, first_sequence, offset, count, repeats))
            offset += length * count
        first_sequence += repeats
    runs = np.array(sorted(runs), np.int64).reshape(-1, 5)
    return runs, sizes_to_offsets(runs[:, 3] * runs[:, 4])


def assign_slots(ranks, runs, first_ranks):
    """Return each piece's sequence_id and offset, given its global rank by ascending length."""
    run_indices = np.searchsorted(first_ranks, ranks, "right") - 1
    length, first_sequence, offset, count, _ = runs[run_indices].T
    sequence, slot = np.divmod(ranks - first_ranks[run_indices], count)
    return pa.StructArray.from_arrays(
        [first_sequence + sequence, offset + slot * length], ["sequence_id", "offset"]
    )
