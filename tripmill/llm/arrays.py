"""NumPy building blocks for work inside tasks: hashes, ragged arrays and spans."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# The odd constants of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIER_1 = 0xBF58476D1CE4E5B9
MIX_MULTIPLIER_2 = 0x94D049BB133111EB


def mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit values in which every bit affects every other."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def rolling_hashes(
    values: np.ndarray, width: int, base: int = GOLDEN_GAMMA
) -> np.ndarray:
    """The polynomial hash of every `width` consecutive unsigned values, in their own type.

    Windows are doubled rather than slid, so it takes about log2(width) passes.
    """
    if len(values) < width:
        return values[:0]
    modulus = 1 << (8 * values.itemsize)
    hashes, reach = values, 1
    for bit in f"{width:b}"[1:]:
        doubled = hashes[:-reach] * pow(base, reach, modulus)
        doubled += hashes[reach:]
        hashes, reach = doubled, 2 * reach
        if bit == "1":
            hashes = hashes[:-1]
            hashes *= base % modulus
            hashes += values[reach:]
            reach += 1
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive groups of these lengths start, and then where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """`start, start + 1, ...` for `length` steps, for one range after the other."""
    offsets = lengths_to_offsets(lengths)
    steps = np.repeat(starts - offsets[:-1], lengths)
    steps += np.arange(offsets[-1])
    return steps


def lengths_to_group_ids(lengths: np.ndarray) -> np.ndarray:
    """The number of its group for each member of consecutive groups of these lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_group_ids(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The group that each position lies in, given where the groups start."""
    return np.searchsorted(offsets, positions, side="right") - 1


def changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it. The first one does."""
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def find_sorted(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in `wanted` of the values that the sorted `keys` hold, and their places there."""
    slots = np.searchsorted(keys, wanted)
    found = np.flatnonzero(slots < len(keys))
    found = found[keys[slots[found]] == wanted[found]]
    return found, slots[found]


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that each weigh less than `limit` without their last item."""
    firsts = np.flatnonzero(changes(lengths_to_offsets(weights)[:-1] // limit))
    return (slice(*bounds) for bounds in pairwise([*firsts.tolist(), len(weights)]))


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that spans cover, in order. Runs never join across one of `offsets`."""
    order = np.argsort(starts)
    starts = starts[order]
    reached = np.maximum.accumulate(ends[order])
    opens = changes(find_group_ids(offsets, starts))
    opens[1:] |= starts[1:] > reached[:-1]
    return starts[opens], reached[np.roll(opens, -1)]


def spans_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of `size` positions lie in one of these ordered, disjoint spans."""
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))
