"""Helpers for flat arrays that store many variable-length rows contiguously."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix(values):
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> np.uint64(30))
    values *= _FIRST
    values ^= values >> np.uint64(27)
    values *= _SECOND
    values ^= values >> np.uint64(31)
    return values


def sizes_to_offsets(sizes):
    """Return the start offsets of consecutive segments with the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts, sizes):
    """Concatenate the ranges [start, start + size) into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def changes(*columns):
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def iter_slices(sizes, target_size):
    """Yield slices of consecutive rows whose sizes add up to about `target_size`. Rows are never split."""
    boundaries = [
        *np.flatnonzero(changes(sizes_to_offsets(sizes)[:-1] // target_size)).tolist(),
        len(sizes),
    ]
    for start, stop in zip(boundaries, boundaries[1:]):
        yield slice(start, stop)


def to_list_array(values, offsets):
    """Build an Arrow list array from flat `values` and their `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
